import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontograde.functions.text import (
    value_text,
    clean_description, clean_ontology_name, is_profiled, join_synonyms, tokens, value_text,
)


def test_tokens_lower_unicode_and_punctuation(spark):
    df = spark.createDataFrame([("Whole-Blood  héllo ÉTÉ x2",), (None,), ("",), (" !! ",)], "t string")
    got = [r[0] for r in df.select(tokens(F.col("t"))).collect()]
    assert got == [["whole", "blood", "héllo", "été", "x2"], None, [], []]


def test_value_text_formats(spark):
    utc = datetime.timezone.utc
    rows = [(
        7, True, datetime.date(2026, 3, 1),
        datetime.datetime(2026, 3, 1, 2, 0, 0, 120000, tzinfo=utc),
        datetime.datetime(2026, 3, 1, 2, 0, 0, tzinfo=utc),
    )]
    schema = "b bigint, f boolean, d date, t1 timestamp, t2 timestamp"
    df = spark.createDataFrame(rows, schema)
    types = {f.name: f.dataType for f in df.schema.fields}
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(*[value_text(F.col(c), types[c]) for c in df.columns]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert tuple(got) == ("7", "true", "2026-03-01", "2026-03-01 02:00:00.12", "2026-03-01 02:00:00")


def test_profiled_types():
    f = T.StructField
    assert is_profiled(f("a", T.StringType()))
    assert is_profiled(f("a", T.LongType()))
    assert is_profiled(f("a", T.TimestampType()))
    assert not is_profiled(f("a", T.IntegerType()))
    assert not is_profiled(f("a", T.DoubleType()))
    assert not is_profiled(f("a", T.ArrayType(T.StringType())))
    assert not is_profiled(f("x_processing_dttm_y", T.StringType()))


def test_cleaning(spark):
    df = spark.createDataFrame(
        [('say "hi"\nthere', ["a", "b"], None), ("", [], ""), ("x", None, "[]")],
        "d string, s array<string>, n string",
    )
    got = df.select(clean_description(F.col("d")), join_synonyms(F.col("s")),
                    clean_ontology_name(F.col("n"))).collect()
    assert [tuple(r) for r in got] == [("say hi there", "a,b", ""), ("", "", ""), ("x", "", "")]


def test_both_hours_of_a_clock_change_stay_apart(spark):
    df = spark.range(2).select((F.lit(1793511000) + F.col("id") * 3600).cast("timestamp").alias("t"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(value_text(F.col("t"), T.TimestampType())).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2026-11-01 05:30:00", "2026-11-01 06:30:00"]

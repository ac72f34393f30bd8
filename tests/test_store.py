from pyspark.sql import types as T

from ontograde.sources.store import ResultStore

SCHEMA = T.StructType([T.StructField("feed_name", T.StringType()),
                       T.StructField("v", T.LongType()), T.StructField("ts", T.StringType())])


def _rows(spark, feed, ts, values):
    return spark.createDataFrame([(feed, v, ts) for v in values], SCHEMA)


def _read(store, **kw):
    return sorted(tuple(r) for r in store.read("t", SCHEMA, **kw).collect())


def test_replace_append_and_empty_replace(spark, scratch):
    store = ResultStore(spark, scratch)
    store.write("t", _rows(spark, "a", "0015", [1, 2]), "a", ["0015"])
    store.write("t", _rows(spark, "a", "0015", [1, 2]), "a", ["0015"])
    store.write("t", _rows(spark, "b", "0015", [9]), "b", ["0015"])
    assert _read(store) == [("a", 1, "0015"), ("a", 2, "0015"), ("b", 9, "0015")]
    store.write("t", _rows(spark, "a", "0015", [3]), "a", ["0015"], mode="append")
    assert _read(store, feed="a") == [("a", 1, "0015"), ("a", 2, "0015"), ("a", 3, "0015")]
    store.write("t", _rows(spark, "a", "0015", []), "a", ["0015"])
    assert _read(store) == [("b", 9, "0015")]
    assert _read(store, feed="a", batches=["15"]) == []


def test_uncommitted_runs_are_invisible(spark, scratch):
    store = ResultStore(spark, scratch)
    store.write("t", _rows(spark, "a", "x", [1]), "a", ["x"])
    store.stage("t", _rows(spark, "a", "x", [5, 6]), "a", ["x"])
    assert _read(store) == [("a", 1, "x")]
    counts = {r.ts: r.rows for r in store.row_counts("t", SCHEMA, "a", ["x", "y"]).collect()}
    assert counts == {"x": 1, "y": 0}


def test_feed_columns_named_run_and_feed_name_round_trip(spark, scratch):
    schema = T.StructType().add("run", "string").add("feed_name", "string").add("processing_dttm", "string")
    rows = [("r1", "other", "1"), ("r2", None, "1")]
    store = ResultStore(spark, scratch)
    store.write("own", spark.createDataFrame(rows, schema), "f", ["1"], batch_col="processing_dttm")
    got = store.read("own", schema, "f", ["1"], batch_col="processing_dttm").collect()
    assert sorted(tuple(r) for r in got) == rows

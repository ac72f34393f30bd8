from collections import Counter

from pyspark.sql import functions as F

import brute
from ontograde.operators import estimates, groups, reports


def test_one_edit_pairs_against_brute_force(spark):
    # Made-up values and phrases around the one-edit boundary.
    values = ["stoool", "stol", "stoal", "tsool", "stool", "xstool", "kidnney", "kidny", "k",
              "amber", "ambre", "ammber", "éclair", "eclair"]
    phrases = [("c:stool", "stool"), ("c:kidney", "kidney"), ("c:amber", "amber"),
               ("c:eclair", "éclair")]
    v = spark.createDataFrame([("f", x, 1, x) for x in values],
                              "field_name string, field_value string, frequency long, norm string")
    p = spark.createDataFrame([(c, ph, ph) for c, ph in phrases], "class_uri string, phrase string, lp string")
    got = sorted((r.field_value, r.class_uri) for r in reports.one_edit_pairs(v, p).collect())
    want = sorted((x, c) for x in values for c, ph in phrases if brute.edit_distance(x, ph) == 1)
    assert got == want


def test_heavy_values_exact_and_complete(spark):
    rows = ([("f", "hot")] * 300 + [("f", "warm")] * 12 + [("f", "edge")] * 9
            + [("f", f"v{i}") for i in range(700)] + [("f", "")] * 50 + [("f", None)] * 5
            + [("g", "x")] * 10)
    cells = spark.createDataFrame(rows, "field_name string, field_value string").repartition(7)
    got = {(r.field_name, r.field_value): r.estimated_count
           for r in estimates.heavy_values(cells, share=0.01, k=1000).collect()}
    n = 300 + 12 + 9 + 700
    exact = Counter((f, v) for f, v in rows if v)
    want = {k: c for k, c in exact.items() if k[0] == "f" and c >= 0.01 * n}
    want[("g", "x")] = 10
    assert got == want


def test_heavy_values_among_many_distinct_ones(spark):
    """Frequent values come out of fixed-size sketches: no row of the feed passes through Python."""
    ids = spark.range(60_000).selectExpr("'f' as field_name", "cast(id as string) as field_value")
    hot = spark.range(1_000).selectExpr("'f' as field_name", "'hot' as field_value")
    found = estimates.heavy_values(ids.unionByName(hot).repartition(5), share=0.01, k=1000)
    assert [tuple(r) for r in found.collect()] == [("f", "hot", 1_000, 61_000)]
    assert "InPandas" not in found._jdf.queryExecution().executedPlan().toString()


def test_components_over_shared_phrases(spark):
    members = [("a", "p1"), ("b", "p1"), ("b", "p2"), ("c", "p2"), ("d", "p3"), ("e", "p4"),
               ("f", "p4"), ("g", "p5")]
    df = spark.createDataFrame(members, "node string, via string")
    linked = groups.connected_components(groups.link_through(df))
    got = {r.node: r.group_id for r in linked.collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "e": "e", "f": "e"}


def test_top_values_ties_and_limit(spark):
    freqs = spark.createDataFrame(
        [("f", "b", 5), ("f", "a", 5), ("f", "c", 1), ("g", "z", 2)],
        "field_name string, field_value string, frequency long")
    got = [tuple(r) for r in reports.top_values(freqs, 2).orderBy("field_name", "rank")
           .select("field_name", "rank", "field_value").collect()]
    assert got == [("f", 1, "a"), ("f", 2, "b"), ("g", 1, "z")]


def test_null_blank_profile(spark):
    freqs = spark.createDataFrame(
        [("t", "f", None, 3), ("t", "f", "", 2), ("t", "f", "  ", 1), ("t", "f", "\t", 1),
         ("t", "f", "x", 4)], "ts string, field_name string, field_value string, frequency long")
    r = reports.null_blank_profile(freqs).first()
    assert (r.rows, r.nulls, r.empties, r.blank_like, r.distinct_values) == (11, 3, 2, 2, 4)


def test_normal_form_trims_unicode_space(spark):
    df = spark.createDataFrame([("  Serum\t",)], "v string")
    assert df.select(reports.normal_form(F.col("v"))).first()[0] == "serum"


def test_rows_that_differ_only_in_where_a_null_stands_have_different_digests(spark):
    rows = spark.createDataFrame(
        [("x", None, ["a", None]), (None, "x", ["a", None]), ("x", None, [None, "a"]), ("x", None, None),
         ("x", None, ["a", None])], "a string, b string, c array<string>")
    assert rows.select(*reports.row_digest(rows)).distinct().count() == 4


def test_one_edit_pairs_are_replacements_insertions_and_deletions(spark):
    values = spark.createDataFrame([(v,) for v in ("plasma", "plazma", "plasm", "plasmas", "plamsa", "plaszms")], "norm string")
    phrases = spark.createDataFrame([("plasma",)], "lp string")
    assert sorted(r.norm for r in reports.one_edit_pairs(values, phrases).collect()) == ["plasm", "plasmas", "plazma"]

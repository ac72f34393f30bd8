from pyspark.sql import functions as F

from fixtures import concepts, items, ontologies
from ontograde.operators import columns, dominance, indicators
from ontograde.operators.dictionary import instance_dictionary, schema_dictionary
from ontograde.operators.vocabulary import Vocabulary
from ontograde.plans import profile as prof
from ontograde.sources.store import ResultStore


def _vocab(spark):
    return Vocabulary(concepts(spark), ontologies(spark))


def _b0(spark):
    return items(spark).where(F.col("processing_dttm") == "b0")


def test_value_frequencies_skip_unprofiled_and_blank(spark):
    freqs = columns.value_frequencies(_b0(spark), nonblank=True)
    assert freqs.count() == 18
    names = {r.field_name for r in freqs.select("field_name").distinct().collect()}
    assert names == {"sku", "shade", "part-kind", "grade", "note"}
    all_freqs = columns.value_frequencies(_b0(spark))
    per_col = all_freqs.groupBy("field_name").agg(F.sum("frequency").alias("n")).collect()
    assert all(r.n == 5 for r in per_col)


def test_instance_dictionary_rows(spark):
    d = instance_dictionary(_b0(spark), _vocab(spark), "items").collect()
    got = {(r.field_name, r.field_value): (r.frequency, r.ontology_uri.split(":")[-1],
                                           r.preferred_type, r.preferred_label) for r in d}
    assert got == {
        ("shade", "red"): (2, "colour", "PREF", "red"),
        ("shade", "Red"): (1, "colour", "PREF", "red"),
        ("shade", "navy"): (1, "colour", "SYN", "navy"),
        ("shade", "bolt"): (1, "hardware", "PREF", "bolt"),
        ("part-kind", "bolt"): (1, "hardware", "PREF", "bolt"),
        ("part-kind", "small widget"): (1, "hardware", "PREF", "small widget"),
        ("part-kind", "gizmo"): (1, "hardware", "SYN", "gizmo"),
        ("part-kind", "red bolt"): (1, "colour", "PREF", "red"),
        ("grade", "SMALL"): (1, "size", "PREF", "SMALL"),
        ("grade", "STANDARD"): (1, "trade", "PREF", "STANDARD"),
    }
    desc = {(r.field_name, r.field_value): r.description for r in d}
    assert desc[("shade", "red")] == "The colour of blood. Warm."
    assert desc[("shade", "navy")] == "blue"
    assert desc[("part-kind", "bolt")] == "A threaded fastener."
    assert {r.ontology_name for r in d} == {"Colours", "Hardware", "Sizes", "Trade terms"}


def test_dominance_and_indicators(spark):
    d = instance_dictionary(_b0(spark), _vocab(spark), "items")
    dom = dominance.dominant_ontology(d)
    got = {r.field_name: r.ontology_uri.split(":")[-1] for r in dom.collect()}
    assert got == {"shade": "colour", "part-kind": "hardware", "grade": "size"}
    valid = indicators.valid_match(d, dom)
    partial = indicators.partial_match(d, valid)
    synonym = indicators.synonym_match(d, dom)
    assert (valid.count(), partial.count(), synonym.count()) == (4, 6, 2)
    gvalid = indicators.valid_match(d, dom, scope="global")
    assert (gvalid.count(), indicators.partial_match(d, gvalid).count()) == (5, 5)
    keys = ["field_name", "field_value"]
    assert valid.select(*keys).intersect(partial.select(*keys)).count() == 0
    assert valid.select(*keys).union(partial.select(*keys)).distinct().count() == d.count()
    assert valid.select(*keys).subtract(gvalid.select(*keys)).count() == 0
    assert {(r.field_name, r.field_value) for r in valid.collect()} == {
        ("shade", "red"), ("part-kind", "bolt"), ("part-kind", "small widget"), ("grade", "SMALL")}


def test_no_match_masks_matched_columns_only(spark):
    b0 = _b0(spark)
    d = instance_dictionary(b0, _vocab(spark), "items")
    nm = indicators.no_match(b0, d)
    assert nm.schema == b0.schema
    rows = nm.collect()
    assert len(rows) == 5
    assert all(r["shade"] is None and r["part-kind"] is None and r["grade"] is None for r in rows)
    assert sorted(r.sku for r in rows) == [100, 101, 102, 103, 104]
    assert {r.note for r in rows} == {"zzz", "it's", "", None}


def test_fallback_when_every_value_is_valid(spark):
    b1 = items(spark).where(F.col("processing_dttm") == "b1")
    d = instance_dictionary(b1, _vocab(spark), "items")
    dom = dominance.dominant_ontology(d)
    valid = indicators.valid_match(d, dom)
    partial = indicators.partial_match(d, valid)
    assert (d.count(), valid.count(), partial.count()) == (3, 3, 0)
    fallback = indicators.partial_fallback(partial, d, dom)
    assert fallback.count() == 3


def test_multi_batch_equals_single_batches(spark):
    vocab = _vocab(spark)
    both = instance_dictionary(items(spark), vocab, "items")
    singles = None
    for b in ("b0", "b1"):
        one = instance_dictionary(items(spark).where(F.col("processing_dttm") == b), vocab, "items")
        singles = one if singles is None else singles.unionByName(one)
    assert sorted(both.collect()) == sorted(singles.collect())
    shuffled = instance_dictionary(items(spark).repartition(5), vocab, "items")
    assert sorted(both.collect()) == sorted(shuffled.collect())


def test_schema_dictionary(spark):
    rows = schema_dictionary(spark, items(spark).schema, _vocab(spark), "items", "b0").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.field_name, r.preferred_type, r.parsed_label, r.pref_label, r.synonyms,
            r.description) == ("unit_price", "SYN", "price", "retail price", "price", "")


def test_profile_store_round_trip_and_rerun(spark, scratch):
    store = ResultStore(spark, scratch)
    feed = items(spark)
    vocab = _vocab(spark)
    prof.profile(spark, feed, "items", vocab, store, ["b0"])
    first = {n: sorted(prof.stored_output(store, "items", feed.schema, n).collect())
             for n in prof.output_names("items")}
    prof.profile(spark, feed, "items", vocab, store, ["b0"])
    again = {n: sorted(prof.stored_output(store, "items", feed.schema, n).collect())
             for n in prof.output_names("items")}
    assert first == again
    counts = {r.output_name: r.rows for r in
              prof.output_row_counts(spark, store, "items", feed.schema, ["b0"]).collect()}
    assert counts == {"dd_schema": 1, "dd_instance": 10, "dominant_ontology": 3,
                      "items_semantic_no_match": 5, "items_semantic_valid_match": 4,
                      "items_semantic_partial_valid_match": 6}
    nm = prof.stored_output(store, "items", feed.schema, "items_semantic_no_match")
    assert nm.schema == feed.schema


def test_stopped_profile_leaves_nothing_and_rerun_is_clean(spark, scratch):
    store = ResultStore(spark, scratch)
    feed = items(spark)
    vocab = _vocab(spark)
    prof.profile(spark, feed, "items", vocab, store, ["b1"])
    prof.profile(spark, feed, "items", vocab, store, ["b0"], commit=False)
    counts = {(r.output_name, r.ts): r.rows for r in
              prof.output_row_counts(spark, store, "items", feed.schema, ["b0", "b1"]).collect()}
    assert all(v == 0 for (o, ts), v in counts.items() if ts == "b0")
    prof.profile(spark, feed, "items", vocab, store, ["b0"], outputs=["dd_instance"])
    prof.profile(spark, feed, "items", vocab, store, ["b0"])
    counts = {(r.output_name, r.ts): r.rows for r in
              prof.output_row_counts(spark, store, "items", feed.schema, ["b0", "b1"]).collect()}
    assert counts[("dd_instance", "b0")] == 10 and counts[("dd_instance", "b1")] == 3
    assert counts[("items_semantic_no_match", "b1")] == 1


def test_request_checks_stop_before_writing(spark, scratch):
    import pytest

    store = ResultStore(spark, scratch)
    with pytest.raises(ValueError):
        prof.profile(spark, items(spark), "items", _vocab(spark), store, ["b0 "])
    assert store.commits().count() == 0
    checks = {r.check_name: (r.passed, r.rows) for r in
              prof.request_checks(spark, items(spark), "items", "b0").collect()}
    assert checks == {"feed_named": (True, None), "batch_named": (True, None),
                      "batch_column": (True, None), "batch_rows": (True, 5)}
    bad = {r.check_name: r.passed for r in
           prof.request_checks(spark, items(spark), "", "b0 ").collect()}
    assert bad["feed_named"] is False and bad["batch_rows"] is False


def test_ontology_peak_is_the_total(spark):
    d = instance_dictionary(_b0(spark), _vocab(spark), "items")
    peaks = dominance.ontology_peak(dominance.ontology_totals(d)).collect()
    assert peaks and all(r.peak_sum == r.total_sum for r in peaks)
    ranked = dominance.rank_ontologies(dominance.ontology_totals(d)).collect()
    assert {(r.field_name, r.ontology_uri) for r in ranked if r.rank == 1} == {
        (r.field_name, r.ontology_uri) for r in dominance.dominant_ontology(d).collect()}

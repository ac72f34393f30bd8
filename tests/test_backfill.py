import datetime

from pyspark.sql import functions as F

import brute
from fixtures import ITEMS, concept_rows, concepts, items, ontologies
from ontograde.operators import responses
from ontograde.operators.vocabulary import Vocabulary
from ontograde.plans import backfill as bf
from ontograde.plans import profile as prof
from ontograde.sources.store import ResultStore


def _vocab(spark):
    return Vocabulary(concepts(spark), ontologies(spark))


def test_backfill_resumes_and_is_idempotent(spark, scratch):
    store = ResultStore(spark, scratch)
    feed = items(spark)
    prof.profile(spark, feed, "items", _vocab(spark), store, ["b1"])
    prof.profile(spark, feed, "items", _vocab(spark), store, ["b0"], outputs=["dd_instance"])
    assert bf.complete_batches(store, "items") == {"b1"}
    done = bf.backfill(spark, feed, "items", _vocab(spark), store, chunk_size=1)
    assert done == ["b0"]
    assert bf.backfill(spark, feed, "items", _vocab(spark), store) == []
    dom = prof.stored_output(store, "items", feed.schema, "dominant_ontology")
    assert dom.where(F.col("ts") == "b0").count() == 3
    assert dom.where(F.col("ts") == "b1").count() == 3


def test_global_scope_gives_the_same_rows_at_any_chunk_size(spark, scratch):
    # "shade" is dominated by colours in b0 and by hardware in b1, so b1's colour counts only
    # because of the batch before it, and b0's hardware value there doesn't count.
    rows = [(1, "red", "b0"), (2, "blue", "b0"), (3, "bolt", "b0"),
            (4, "bolt", "b1"), (5, "gear", "b1"), (6, "red", "b1")]
    feed = spark.createDataFrame(rows, "n int, shade string, processing_dttm string")
    found = []
    for size in (1, 2):
        store = ResultStore(spark, f"{scratch}/{size}")
        bf.backfill(spark, feed, "items", _vocab(spark), store, ["b0", "b1"], chunk_size=size,
                    scope="global")
        valid = prof.stored_output(store, "items", feed.schema, "items_semantic_valid_match")
        found.append({(r.processing_dttm, r.field_value) for r in valid.collect()})
    assert found[0] == found[1] == {
        ("b0", "red"), ("b0", "blue"), ("b1", "bolt"), ("b1", "gear"), ("b1", "red")}


def test_term_store_first_batch_and_no_reannotation(spark, scratch):
    store = ResultStore(spark, scratch)
    feed = items(spark)
    got = bf.incremental_terms(spark, feed, "items", _vocab(spark), store, ["b0", "b1"])
    rows = {r.term: r for r in got.collect()}
    phrases = brute.phrases(concept_rows())
    profiled = [2, 3, 4, 5, 6]
    want_first = {}
    for row in ITEMS:
        for i in profiled:
            v = row[i]
            if v is not None and str(v) != "":
                want_first.setdefault(str(v), row[7])
    assert {t: r.first_ts for t, r in rows.items()} == want_first
    for t, r in rows.items():
        b = brute.best(t, phrases)
        assert (r.ontology_uri, r.class_uri, r.match_type, r.matched_text) == (
            (b[0], b[1], b[2], b[3]) if b else (None, None, None, None))
    commits_before = store.commits().count()
    again = bf.incremental_terms(spark, feed, "items", _vocab(spark), store, ["b0", "b1"])
    assert store.commits().count() == commits_before
    assert again.count() == len(rows)


def test_term_store_reads_the_feed_once_for_all_batches(spark, scratch, monkeypatch):
    reads, cells = [], bf.columns.value_cells
    monkeypatch.setattr(bf.columns, "value_cells", lambda *a, **b: reads.append(1) or cells(*a, **b))
    got = bf.incremental_terms(spark, items(spark), "items", _vocab(spark), ResultStore(spark, scratch), ["b0", "b1"])
    assert len(reads) == 1 and got.select("first_ts").distinct().count() == 2


def test_fetch_health_per_day(spark):
    t0 = datetime.datetime(2026, 3, 1, 23, 30, tzinfo=datetime.timezone.utc)
    later = t0 + datetime.timedelta(hours=1)
    good = '[{"ontologies":[{"@id":"o"}],"coverageResult":{"annotations":[{"text":"x","matchType":"PREF","annotatedClass":{"links":{"self":"c"}}}]}}]'
    # Made-up cache rows on two UTC days.
    rows = [("a", good, None, t0), ("a", None, "e", t0), ("b", "[]", None, t0),
            ("c", "{oops", None, later), ("d", good, None, later)]
    df = spark.createDataFrame(rows, "key string, body string, error string, fetched_at timestamp")
    got = {str(r.fetch_date): tuple(r)[1:] for r in responses.fetch_health(df).collect()}
    assert got == {"2026-03-01": (3, 2, 1, 0, 1, 1, 1), "2026-03-02": (2, 2, 0, 1, 0, 0, 1)}

import json

from pyspark.sql import functions as F

from compare import rows_of_spark
from fixtures import concepts, items, ontologies
from ontograde.operators.columns import value_frequencies
from ontograde.operators.dictionary import changed_dictionary, instance_dictionary
from ontograde.operators.responses import CachedAnswers
from ontograde.operators.vocabulary import Vocabulary
from ontograde.plans import backfill as bf
from ontograde.plans import profile as prof
from ontograde.plans.published import publish
from ontograde.sources.service import vocabulary_answers
from ontograde.sources.store import ResultStore

FEED_DDL = "n int, shade string, who string, processing_dttm string"


def _vocab(spark):
    return Vocabulary(concepts(spark), ontologies(spark))


def _stored(store, feed):
    return {name: rows_of_spark(prof.stored_output(store, "items", feed.schema, name))
            for name in prof.output_names("items")}


def test_signed_counts_change_only_their_values(spark):
    feed = spark.createDataFrame(
        [(1, "red", "a", "1"), (2, "red", "a", "1"), (3, "blue", "b", "1"), (4, "zzz", "b", "1")], FEED_DDL)
    later = spark.createDataFrame([(5, "cog", "c", "1"), (6, "red", "c", "1"), (7, "qqq", "c", "2")], FEED_DDL)
    vocab = _vocab(spark)
    gone = value_frequencies(feed.where("n in (1, 3)"), nonblank=True).withColumn("frequency", -F.col("frequency"))
    changes = gone.unionByName(value_frequencies(later, nonblank=True))
    got = changed_dictionary(instance_dictionary(feed, vocab, "f"), changes, vocab, "f")
    want = instance_dictionary(feed.where("n not in (1, 3)").unionByName(later), vocab, "f")
    assert rows_of_spark(got) == rows_of_spark(want) and want.count() == 2


def test_erased_rows_leave_no_trace_in_the_results(spark, scratch):
    rows = [(1, "bolt", "x", "1"), (2, "bolt", "x", "1"), (3, "red", "y", "1"),
            (4, "gear", "x", "2"), (5, "blue", None, "3"), (6, "cog", "y", "3")]
    feed = spark.createDataFrame(rows, FEED_DDL)
    store = ResultStore(spark, f"{scratch}/erased")
    bf.backfill(spark, feed, "items", _vocab(spark), store)
    assert bf.erase_rows(spark, feed, "items", _vocab(spark), store, F.col("who") == "nobody") == []
    clean = ResultStore(spark, f"{scratch}/clean")
    bf.backfill(spark, feed.where("who is null or who != 'x'"), "items", _vocab(spark), clean)
    want = _stored(clean, feed)
    for _ in range(2):
        assert bf.erase_rows(spark, feed, "items", _vocab(spark), store, F.col("who") == "x") == ["1", "2"]
        assert _stored(store, feed) == want
    replaced = {r.path for r in store.replaced_runs().collect()}
    assert any("items_semantic_no_match" in path for path in replaced)
    live = {r.run for r in store.visible_runs("dd_instance").collect()}
    assert not any(path.endswith(run) for path in replaced for run in live)


def test_profile_from_answers_equals_the_vocabulary_route(spark, scratch):
    feed = items(spark)
    vocab = _vocab(spark)
    batches = ["b0", "b1"]
    local = ResultStore(spark, f"{scratch}/local")
    prof.profile(spark, feed, "items", vocab, local, batches)
    values = {str(v) for row in feed.collect() for v in row if v not in (None, "")}
    names = {c.replace("_", " ") for c in feed.columns}
    keys = spark.createDataFrame([(k,) for k in values | names], "key string")

    def answers(rows):
        return spark.createDataFrame(
            [(key, json.dumps(body)) for key, body in rows], "key string, body string"
        ).withColumn("fetched_at", F.current_timestamp())

    classes = answers({r.class_uri: {"prefLabel": r.pref_label, "definition": r.definitions,
                                     "synonym": r.synonyms} for r in concepts(spark).collect()}.items())
    named = answers([(r.ontology_uri, {"name": r.ontology_name}) for r in ontologies(spark).collect()])
    remote = ResultStore(spark, f"{scratch}/remote")
    source = CachedAnswers(vocabulary_answers(keys, vocab), classes, named)
    prof.profile(spark, feed, "items", source, remote, batches)
    want = _stored(local, feed)
    assert all(want.values())
    assert _stored(remote, feed) == want


def test_published_tables_show_complete_batches_as_they_are_stored(spark, scratch):
    feed = items(spark)
    store = ResultStore(spark, scratch)
    prof.profile(spark, feed, "items", _vocab(spark), store, ["b0"])
    for _ in range(2):
        publish(store, {"items": feed.schema}, "published_items")
    read = lambda name: spark.sql(f"SELECT * FROM published_items.{name}")
    staged = prof.profile(spark, feed, "items", _vocab(spark), store, ["b1"], commit=False)
    assert {r.ts for r in read("dd_instance").collect()} == {"b0"}
    store.commit(staged)
    prof.profile(spark, feed, "items", _vocab(spark), store, ["b0"])
    for name, rows in _stored(store, feed).items():
        assert rows_of_spark(read(name)) == rows
        assert read(name).dtypes == prof.stored_output(store, "items", feed.schema, name).dtypes

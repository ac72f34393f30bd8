from pyspark.sql import functions as F

from fixtures import ITEMS_SCHEMA, concepts, items, ontologies
from ontograde.operators.columns import value_frequencies
from ontograde.operators.dictionary import instance_dictionary
from ontograde.operators import dominance, indicators
from ontograde.operators.vocabulary import Vocabulary
from ontograde.sources.store import ResultStore
from ontograde.streaming.profile import StreamingProfile, read_feed_stream


def test_stream_in_pieces_equals_batch_profile(spark, scratch):
    vocab = Vocabulary(concepts(spark), ontologies(spark))
    feed = items(spark)
    landing = f"{scratch}/landing"
    # Rows arrive out of order: b1 first, then b0 in two pieces (its last row late).
    pieces = [feed.where("id = 6"), feed.where("id in (1, 2)"), feed.where("id in (3, 4, 5)")]
    for i, p in enumerate(pieces):
        p.coalesce(1).write.parquet(f"{landing}/part{i}")
    store = ResultStore(spark, f"{scratch}/store")
    sp = StreamingProfile(spark, "items", ITEMS_SCHEMA, vocab, store)
    for i in range(len(pieces)):
        stream = read_feed_stream(spark, f"{landing}/part{i}", ITEMS_SCHEMA)
        sp.run(stream, f"{scratch}/ckpt{i}")
    d = instance_dictionary(feed, vocab, "items")
    assert sorted(sp.dictionary().collect()) == sorted(d.collect())
    dom = dominance.dominant_ontology(d)
    assert sorted(sp.dominant().collect()) == sorted(dom.collect())
    valid = indicators.drop_feed(indicators.valid_match(d, dom))
    got_valid = sp.indicators().where(F.col("indicator") == "valid").drop("indicator")
    assert sorted(got_valid.collect()) == sorted(valid.collect())
    nm = indicators.no_match(feed, d)
    assert sorted(sp.no_match().collect(), key=repr) == sorted(nm.collect(), key=repr)


def test_replayed_micro_batch_is_skipped(spark, scratch):
    vocab = Vocabulary(concepts(spark), ontologies(spark))
    store = ResultStore(spark, scratch)
    sp = StreamingProfile(spark, "items", ITEMS_SCHEMA, vocab, store)
    feed = items(spark)
    sp.process(feed, 0)
    sp.process(feed, 0)
    got = {(r.field_name, r.field_value): r.frequency for r in sp.frequencies().collect()}
    assert got[("shade", "red")] == 2


def test_small_files_share_a_micro_batch_and_only_wanted_tables_are_kept(spark, scratch):
    feed = items(spark)
    feed.repartition(3).write.parquet(f"{scratch}/landing")
    store = ResultStore(spark, f"{scratch}/store")
    vocab = Vocabulary(concepts(spark), ontologies(spark))
    sp = StreamingProfile(spark, "items", ITEMS_SCHEMA, vocab, store, outputs=["dictionary"])
    sp.run(read_feed_stream(spark, f"{scratch}/landing", ITEMS_SCHEMA), f"{scratch}/ckpt")
    commits = store.commits().select("table_name", "stream_epoch").distinct().collect()
    assert [tuple(r) for r in commits] == [("dd_instance", 0)]
    assert sorted(sp.dictionary().collect()) == sorted(instance_dictionary(feed, vocab, "items").collect())


def test_a_micro_batch_is_counted_once_and_only_where_it_can_match(spark, scratch):
    store = ResultStore(spark, scratch)
    vocab = Vocabulary(concepts(spark), ontologies(spark))
    StreamingProfile(spark, "items", ITEMS_SCHEMA, vocab, store, outputs=["dictionary"]).process(items(spark), 0)
    counted = spark.read.parquet(store.table_path("new_values"))
    assert counted.count() > 0 and counted.where("field_name = 'sku'").count() == 0


def test_new_counts_are_moved_once(spark, scratch):
    store = ResultStore(spark, scratch)
    vocab = Vocabulary(concepts(spark), ontologies(spark))
    moved = []
    stage = store.stage
    store.stage = lambda table, df, *args, **options: moved.append(
        (table, df, options.get("gather", True))) or stage(table, df, *args, **options)
    sp = StreamingProfile(spark, "items", ITEMS_SCHEMA, vocab, store, outputs=["frequencies"])
    sp.process(items(spark), 0)
    assert [(table, gather) for table, _, gather in moved] == [("value_frequencies", False)]
    want = value_frequencies(items(spark), nonblank=True)
    assert sorted(sp.frequencies().collect()) == sorted(want.select(*sp.frequencies().columns).collect())


def test_counts_of_earlier_micro_batches_are_not_written_again(spark, scratch):
    store = ResultStore(spark, scratch)
    vocab = Vocabulary(concepts(spark), ontologies(spark))
    sp = StreamingProfile(spark, "items", ITEMS_SCHEMA, vocab, store, outputs=["frequencies"])
    pieces = [items(spark).where("id in (1, 2)"), items(spark).where("id not in (1, 2)")]
    for epoch, piece in enumerate(pieces):
        sp.process(piece, epoch)
    written = spark.read.parquet(store.table_path("value_frequencies")).count()
    assert written == sum(value_frequencies(piece, nonblank=True).count() for piece in pieces)
    got = sp.frequencies()
    want = value_frequencies(items(spark), nonblank=True).select(*got.columns)
    assert sorted(got.collect()) == sorted(want.collect())

"""Profiling many batches and keeping a store of annotated terms.

`backfill` profiles every batch not yet fully stored, a chunk of batches per job. Each chunk is
one multi-batch profile committed atomically, so a stopped backfill resumes from the first batch
whose six outputs are not all committed, and a finished one does nothing when run again.

`merge_new_terms` keeps one row per distinct value text ever profiled, annotating only texts not
yet stored; texts without a hit are stored too (with NULL annotation) so they are never looked at
again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontograde.functions.text import is_blank
from ontograde.operators import columns
from ontograde.operators.dictionary import INSTANCE_SCHEMA, changed_dictionary
from ontograde.operators.vocabulary import Vocabulary, annotate
from ontograde.plans.profile import output_names, output_specs, profile, read_staged
from ontograde.sources.store import ResultStore

DEFAULT_CHUNK = 16


def complete_batches(store: ResultStore, feed_name: str) -> set[str]:
    """Batches of a feed with all six outputs committed."""
    tables = output_names(feed_name)
    rows = (
        store.commits()
        .where((F.col("feed_name") == feed_name) & F.col("table_name").isin(tables))
        .groupBy("ts")
        .agg(F.countDistinct("table_name").alias("n"))
        .where(F.col("n") == len(tables))
        .collect()
    )
    return {r.ts for r in rows}


def backfill(spark: SparkSession, feed: DataFrame, feed_name: str, vocab: Vocabulary,
             store: ResultStore, batches: Sequence[str] | None = None,
             chunk_size: int = DEFAULT_CHUNK, **options) -> list[str]:
    """Profiles every batch (numeric order) whose outputs are not all stored; returns them."""
    if batches is None:
        batches = columns.batch_ids(feed)
    done = complete_batches(store, feed_name)
    pending = [b for b in batches if b not in done]
    for i in range(0, len(pending), chunk_size):
        profile(spark, feed, feed_name, vocab, store, pending[i:i + chunk_size], **options)
    return pending


def erase_rows(spark: SparkSession, feed: DataFrame, feed_name: str, vocab: Vocabulary,
               store: ResultStore, gone: Column, chunk_size: int = DEFAULT_CHUNK) -> list[str]:
    """Makes a feed's stored profile read as if the rows where `gone` is true had never arrived.

    Only stored batches with such rows change. Their dictionaries are brought up to date by taking away
    the counts of those rows, so no value is counted or annotated again, and the other results follow
    from them; a batch left without rows keeps no results. Returns these batches. Erasing again changes
    nothing. The feed itself isn't changed, so later profiles must leave the rows out too. Replaced runs
    stay on disk until the store's owner deletes the folders that `ResultStore.replaced_runs` names.
    """
    gone = F.coalesce(gone, F.lit(False))
    stored = {r.ts for r in store.visible_runs("dd_instance", feed_name).select("ts").collect()}
    affected = [b for b in columns.batch_ids(feed.where(gone)) if b in stored]
    remaining = feed.where(~gone)
    rows = feed.where(F.col(columns.BATCH_COLUMN).isin(affected)).groupBy(columns.BATCH_COLUMN).agg(
        F.count(F.lit(1)).alias("all"), F.count_if(~gone).alias("rest"))
    counts = {r[0]: r for r in rows.collect()}
    no_match = output_specs(feed_name, feed.schema)[f"{feed_name}_semantic_no_match"]
    held = {r.ts: r.rows for r in store.row_counts(
        no_match.table, no_match.schema, feed_name, affected, no_match.batch_col).collect()}
    present = [b for b in affected if counts[b].rest]
    # The stored rows tell whether a batch was profiled with the rows that go, without them, or otherwise.
    subtract = [b for b in present if held[b] == counts[b]["all"]]
    anew = [b for b in present if held[b] not in (counts[b]["all"], counts[b].rest)]
    for i in range(0, len(subtract), chunk_size):
        some = subtract[i:i + chunk_size]
        counted = columns.value_frequencies(
            feed.where(gone & F.col(columns.BATCH_COLUMN).isin(some)), nonblank=True)
        stored_rows = store.read("dd_instance", INSTANCE_SCHEMA, feed_name, some)
        rest = changed_dictionary(stored_rows, counted.withColumn("frequency", -F.col("frequency")), vocab, feed_name)
        profile(spark, remaining, feed_name, vocab, store, some, validate=False, dictionary=rest)
    for i in range(0, len(anew), chunk_size):
        profile(spark, remaining, feed_name, vocab, store, anew[i:i + chunk_size])
    emptied = [b for b in affected if b not in present]
    if emptied:
        store.commit([
            store.stage(spec.table, spark.createDataFrame([], spec.schema), feed_name, emptied,
                        spec.batch_col)
            for spec in output_specs(feed_name, feed.schema).values()])
    return affected


TERM_STORE = "term_annotations"
TERM_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("ontology_uri", T.StringType()),
        T.StructField("class_uri", T.StringType()),
        T.StructField("match_type", T.StringType()),
        T.StructField("matched_text", T.StringType()),
        T.StructField("first_ts", T.StringType()),
    ]
)


def new_terms(store: ResultStore, feed: DataFrame, feed_name: str, batches: Sequence[str]) -> DataFrame:
    """The distinct non-blank values of `batches` that the term store lacks: term and first_ts, the
    earliest of `batches` (in their order) containing the text. Reads the feed and the store once, and
    keeps the rows of each batch together, so that batches can be merged one by one."""
    rank = F.create_map(*[x for i, b in enumerate(batches) for x in (F.lit(b), F.lit(i))])
    cells = columns.value_cells(feed.where(F.col("processing_dttm").isin(list(batches))))
    seen = store.read(TERM_STORE, TERM_SCHEMA, feed_name, batch_col="first_ts").select("term")
    first = (
        cells.where(~is_blank(F.col("field_value")))
        .groupBy(F.col("field_value").alias("term"))
        .agg(F.min(rank[F.col("ts")]).alias("place"))
        .join(seen, "term", "left_anti")
        .select("term", F.get(F.array(*[F.lit(b) for b in batches]), F.col("place")).alias("first_ts"))
    )
    staged = store.stage("new_terms", first, feed_name, batches, "first_ts")
    return read_staged(store, staged, T.StructType([TERM_SCHEMA["term"], TERM_SCHEMA["first_ts"]]), "first_ts")


def merge_new_terms(store: ResultStore, new: DataFrame, feed_name: str, vocab: Vocabulary,
                    batches: Sequence[str]) -> None:
    """Annotates the `new_terms` that came with `batches` and adds them to the term store, appended for
    the batch they first occur in; stored terms are never annotated again."""
    new = new.where(F.col("first_ts").isin(list(batches)))
    best = annotate(new, "term", ["term", "first_ts"], vocab)
    rows = new.join(best, ["term", "first_ts"], "left").select(*TERM_SCHEMA.fieldNames())
    store.write(TERM_STORE, rows, feed_name, list(batches), batch_col="first_ts", mode="append")


def incremental_terms(spark: SparkSession, feed: DataFrame, feed_name: str, vocab: Vocabulary,
                      store: ResultStore, batches: Sequence[str] | None = None,
                      batches_per_step: int = 1) -> DataFrame:
    """Merges batches into the term store in arrival (numeric) order; returns the store."""
    if batches is None:
        batches = columns.batch_ids(feed)
    done = {
        r.ts
        for r in store.commits()
        .where((F.col("table_name") == TERM_STORE) & (F.col("feed_name") == feed_name))
        .select("ts").distinct().collect()
    }
    pending = [b for b in batches if b not in done]
    new = new_terms(store, feed, feed_name, pending) if pending else None
    for i in range(0, len(pending), batches_per_step):
        merge_new_terms(store, new, feed_name, vocab, pending[i:i + batches_per_step])
    return store.read(TERM_STORE, TERM_SCHEMA, feed_name, batch_col="first_ts")

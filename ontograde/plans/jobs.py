"""Ready-to-run profiling jobs over a folder of tables.

Each job takes a SparkSession and the folder that holds the feeds (`specimen_valid`,
`visit_valid`), the vocabulary (`concept_terms`, `ontology_catalog`) and the cached service answers
(`recommender_responses`, `class_responses`, `ontology_responses`) as `<name>.parquet`, and returns
a DataFrame. Jobs about one batch take its id; jobs that store results write them to a fresh store
in the session's shared folder (`spark.checkpoint.dir`) and return what was stored.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontograde.operators import columns, dictionary, dominance, indicators, vocabulary
from ontograde.operators.vocabulary import Vocabulary
from ontograde.plans import profile as prof
from ontograde.sources.feeds import read_batch, read_table, table_path
from ontograde.sources.partitions import fit_shuffles
from ontograde.sources.store import ResultStore, fresh_store, shared_dir, stored_bytes

SPECIMEN = "specimen_valid"
VISIT = "visit_valid"
FEEDS = (SPECIMEN, VISIT)

# The batch profiled when a job is not given one: 2026-03-08 02:00 UTC, as epoch milliseconds.
EXAMPLE_BATCH = "1772935200000"


class Tables:
    """Lazy access to the tables of one folder and the vocabulary derived from them."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    def feed(self, name: str = SPECIMEN) -> DataFrame:
        """A feed's rows. Shuffles are fitted to its size."""
        fit_shuffles(self.spark, stored_bytes(self.spark, table_path(self.dir, name)))
        return self.table(name)

    def batch(self, batch: str, feed: str = SPECIMEN) -> DataFrame:
        return read_batch(self.feed(feed), batch)

    @cached_property
    def vocab(self) -> Vocabulary:
        return Vocabulary(self.table("concept_terms"), self.table("ontology_catalog"))

    def dictionary(self, batch: str | None = None, feed: str = SPECIMEN) -> DataFrame:
        """Instance dictionary of one batch, or of every batch when `batch` is None."""
        rows = self.feed(feed) if batch is None else self.batch(batch, feed)
        return dictionary.instance_dictionary(rows, self.vocab, feed)

    def stored_dictionary(self, batch: str | None = None, feed: str = SPECIMEN) -> DataFrame:
        """The instance dictionary computed once and checkpointed to the shared checkpoint
        folder, for jobs that read it several times; the lineage ends at the checkpoint."""
        shared_dir(self.spark)
        return self.dictionary(batch, feed).checkpoint()

    def terms(self) -> DataFrame:
        """Distinct non-blank value texts of both feeds' profiled columns, all batches."""
        cells = None
        for name in FEEDS:
            c = columns.value_cells(self.feed(name)).select("field_value")
            cells = c if cells is None else cells.unionByName(c)
        return (
            cells.where(F.col("field_value").isNotNull() & (F.col("field_value") != ""))
            .select(F.col("field_value").alias("term"))
            .distinct()
        )


def _dictionary_and_dominant(t: Tables, batch: str | None, feed: str = SPECIMEN):
    d = t.stored_dictionary(batch, feed)
    return d, dominance.dominant_ontology(d)


# -- reading and column profiling ------------------------------------------------------------


def read_feed_batch(spark: SparkSession, tables_dir: str, batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Every row of one batch of specimen_valid, all columns as declared."""
    return Tables(spark, tables_dir).batch(batch)


def column_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds' columns as their files store them, with position, SQL type and whether values are
    profiled."""
    cats = [columns.column_catalog(spark, spark.read.parquet(table_path(tables_dir, f)), f)
            for f in FEEDS]
    return cats[0].unionByName(cats[1])


def profiled_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of specimen_valid with only the profiled columns."""
    return columns.profiled_columns(Tables(spark, tables_dir).feed())


def value_frequencies(spark: SparkSession, tables_dir: str,
                      batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Row count of every value (NULL included) of every profiled column in one batch."""
    rows = Tables(spark, tables_dir).batch(batch)
    return columns.value_frequencies(rows).select("field_name", "field_value", "frequency")


def nonblank_value_frequencies(spark: SparkSession, tables_dir: str,
                               batch: str = EXAMPLE_BATCH) -> DataFrame:
    """The value histogram of one batch without NULL and empty values."""
    rows = Tables(spark, tables_dir).batch(batch)
    return columns.value_frequencies(rows, nonblank=True).select(
        "field_name", "field_value", "frequency"
    )


# -- vocabulary and annotation ---------------------------------------------------------------


def concept_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per concept with ontology name, descriptions and joined synonyms."""
    t = Tables(spark, tables_dir)
    return vocabulary.concept_reference(t.table("concept_terms"), t.table("ontology_catalog"))


def vocabulary_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every preferred label and synonym as a tokenised phrase."""
    return vocabulary.vocabulary_phrases(Tables(spark, tables_dir).table("concept_terms"))


def annotate_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every whole-word phrase hit in every distinct value of both feeds."""
    t = Tables(spark, tables_dir)
    return vocabulary.annotate_hits(t.terms(), "term", ["term"], t.vocab)


def term_ontology_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage score of each ontology for each distinct value of both feeds."""
    t = Tables(spark, tables_dir)
    return vocabulary.ontology_scores(t.terms(), "term", ["term"], t.vocab)


def best_annotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The annotation every dictionary uses, for each distinct value of both feeds."""
    t = Tables(spark, tables_dir)
    return vocabulary.annotate(t.terms(), "term", ["term"], t.vocab)


# -- dictionaries and dominance --------------------------------------------------------------


def instance_dictionary(spark: SparkSession, tables_dir: str,
                        batch: str = EXAMPLE_BATCH) -> DataFrame:
    """What each distinct non-blank value of one batch of specimen_valid means."""
    return Tables(spark, tables_dir).dictionary(batch)


def schema_dictionary(spark: SparkSession, tables_dir: str,
                      batch: str = EXAMPLE_BATCH) -> DataFrame:
    """What each column name of specimen_valid means."""
    t = Tables(spark, tables_dir)
    return dictionary.schema_dictionary(spark, t.feed().schema, t.vocab, SPECIMEN, batch)


def ontology_totals(spark: SparkSession, tables_dir: str, batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Rows explained by each ontology in each matched column of one batch."""
    totals = dominance.ontology_totals(Tables(spark, tables_dir).dictionary(batch))
    return totals.select("field_name", "ontology_uri", "total_sum")


def rank_ontologies(spark: SparkSession, tables_dir: str, batch: str = EXAMPLE_BATCH) -> DataFrame:
    """All candidate ontologies of each column, ranked by rows explained."""
    totals = dominance.ontology_totals(Tables(spark, tables_dir).dictionary(batch))
    return dominance.rank_ontologies(totals).select(
        "field_name", "ontology_uri", "total_sum", "rank"
    )


def dominant_ontology(spark: SparkSession, tables_dir: str,
                      batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Per matched column of one batch, the ontology covering the most rows."""
    return dominance.dominant_ontology(Tables(spark, tables_dir).dictionary(batch))


def matched_columns(spark: SparkSession, tables_dir: str, batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Columns of one batch with at least one dictionary entry."""
    d = Tables(spark, tables_dir).dictionary(batch)
    return indicators.matched_columns(d).select("field_name")


def flag_columns(spark: SparkSession, tables_dir: str, batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Every column of specimen_valid, marked matched or not in one batch."""
    t = Tables(spark, tables_dir)
    catalog = columns.column_catalog(spark, t.feed(), SPECIMEN)
    return indicators.flag_columns(catalog, indicators.matched_columns(t.dictionary(batch)))


# -- indicators ------------------------------------------------------------------------------


def _profile_one(spark: SparkSession, tables_dir: str, feed: str, batch: str, output: str,
                 store: ResultStore | None = None, **options) -> DataFrame:
    """Profiles one output of a batch into a store and reads it back."""
    t = Tables(spark, tables_dir)
    store = store or fresh_store(spark, output)
    prof.profile(spark, t.feed(feed), feed, t.vocab, store, [batch], outputs=[output], **options)
    return prof.stored_output(store, feed, t.feed(feed).schema, output, [batch])


def no_match_indicator(spark: SparkSession, tables_dir: str,
                       batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Every row of one batch with its matched columns blanked, stored in the feed's schema."""
    return _profile_one(spark, tables_dir, SPECIMEN, batch, f"{SPECIMEN}_semantic_no_match")


def valid_match_indicator(spark: SparkSession, tables_dir: str,
                          batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Values equal to a preferred label of their column's dominant ontology, stored."""
    return _profile_one(spark, tables_dir, SPECIMEN, batch, f"{SPECIMEN}_semantic_valid_match")


def partial_match_indicator(spark: SparkSession, tables_dir: str,
                            batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Matched but not valid values of one batch, stored (also when empty)."""
    return _profile_one(
        spark, tables_dir, SPECIMEN, batch, f"{SPECIMEN}_semantic_partial_valid_match"
    )


def partial_match_with_fallback(spark: SparkSession, tables_dir: str,
                                batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Partial matches of a visit_valid batch; when there are none, its dominant-ontology values."""
    d, dom = _dictionary_and_dominant(Tables(spark, tables_dir), batch, VISIT)
    valid = indicators.valid_match(d, dom)
    partial = indicators.partial_match(d, valid)
    return indicators.drop_feed(indicators.partial_fallback(partial, d, dom))


def synonym_match_indicator(spark: SparkSession, tables_dir: str,
                            batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Synonym matches of a concept in the column's dominant ontology."""
    d, dom = _dictionary_and_dominant(Tables(spark, tables_dir), batch)
    return indicators.drop_feed(indicators.synonym_match(d, dom))


def valid_match_global_scope(spark: SparkSession, tables_dir: str,
                             batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Valid matches where an ontology dominant in any column, feed or batch counts everywhere."""
    t = Tables(spark, tables_dir)
    history = None
    for feed in FEEDS:
        dom = dominance.dominant_ontology(t.dictionary(None, feed))
        history = dom if history is None else history.unionByName(dom)
    d = t.dictionary(batch)
    return indicators.drop_feed(indicators.valid_match(d, history, scope="global"))


def partial_match_against_history(spark: SparkSession, tables_dir: str,
                                  batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Partial matches of a batch, leaving out values valid in any batch of the feed."""
    t = Tables(spark, tables_dir)
    all_d = t.stored_dictionary(None)
    history = indicators.valid_match(all_d, dominance.dominant_ontology(all_d))
    d = all_d.where(F.col("ts") == batch)
    return indicators.drop_feed(indicators.partial_match(d, history, per_batch=False))


# -- whole profile ---------------------------------------------------------------------------


def profile_feed_batch(spark: SparkSession, tables_dir: str,
                       batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Profiles one batch of specimen_valid into six stored tables; returns their row counts."""
    t = Tables(spark, tables_dir)
    store = fresh_store(spark, "profile")
    feed = t.feed()
    prof.profile(spark, feed, SPECIMEN, t.vocab, store, [batch])
    counts = prof.output_row_counts(spark, store, SPECIMEN, feed.schema, [batch])
    return counts.select("output_name", "rows")


# -- storing results -------------------------------------------------------------------------

# Batches used by the storage jobs besides the profiled one (2026-03-01 and 2026-03-02, 02:00 UTC).
FIRST_BATCH = "1772330400000"
SECOND_BATCH = "1772416800000"


def write_result_replace(spark: SparkSession, tables_dir: str,
                         batch: str = EXAMPLE_BATCH, other: str = FIRST_BATCH) -> DataFrame:
    """Stores dictionaries in a shared table, replacing per feed and batch.

    Writes specimen_valid's dictionary of `batch` twice, visit_valid's once, then a non-empty and
    an empty result for specimen_valid and `other`; returns the stored table: one copy of each
    dictionary of `batch` and nothing for `other`.
    """
    t = Tables(spark, tables_dir)
    store = fresh_store(spark, "dd_instance")
    spec = t.dictionary(batch, SPECIMEN)
    store.write("dd_instance", spec, SPECIMEN, [batch])
    store.write("dd_instance", spec, SPECIMEN, [batch])
    store.write("dd_instance", t.dictionary(batch, VISIT), VISIT, [batch])
    store.write("dd_instance", t.dictionary(other, SPECIMEN), SPECIMEN, [other])
    store.write("dd_instance", spec.limit(0), SPECIMEN, [other])
    return store.read("dd_instance", dictionary.INSTANCE_SCHEMA)


def write_no_match_table(spark: SparkSession, tables_dir: str,
                         batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Stores a batch's no-match rows twice in a table of the feed's own schema; reads it back."""
    t = Tables(spark, tables_dir)
    store = fresh_store(spark, "no_match")
    output = f"{SPECIMEN}_semantic_no_match"
    for _ in range(2):
        prof.profile(spark, t.feed(), SPECIMEN, t.vocab, store, [batch], outputs=[output])
    return prof.stored_output(store, SPECIMEN, t.feed().schema, output)


def read_result_history(spark: SparkSession, tables_dir: str,
                        batches: tuple[str, ...] = (FIRST_BATCH, SECOND_BATCH, EXAMPLE_BATCH),
                        batch: str | None = None) -> DataFrame:
    """Stores the dictionaries of several batches, then reads the feed's whole history back
    (or one batch of it)."""
    t = Tables(spark, tables_dir)
    store = fresh_store(spark, "history")
    for b in batches:
        store.write("dd_instance", t.dictionary(b), SPECIMEN, [b])
    return store.read(
        "dd_instance", dictionary.INSTANCE_SCHEMA, SPECIMEN, [batch] if batch else None
    )


def profile_append_mode(spark: SparkSession, tables_dir: str,
                        batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Appends a batch's dictionary twice, as an append-only job would, and shows the doubled
    ontology totals computed from the stored rows."""
    t = Tables(spark, tables_dir)
    store = fresh_store(spark, "append")
    d = t.dictionary(batch)
    for _ in range(2):
        store.write("dd_instance", d, SPECIMEN, [batch], mode="append")
    stored = store.read("dd_instance", dictionary.INSTANCE_SCHEMA, SPECIMEN, [batch])
    return dominance.ontology_totals(stored).select("field_name", "ontology_uri", "total_sum")


def rerun_batch_after_stop(spark: SparkSession, tables_dir: str, first: str = FIRST_BATCH,
                           batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Profiles `first` fully; profiles `batch` but stops after writing part of its outputs
    (some committed, one written but not committed); then runs `batch` again. Returns rows stored
    per output and batch, which equal those of single clean runs."""
    t = Tables(spark, tables_dir)
    store = fresh_store(spark, "rerun")
    feed = t.feed()
    prof.profile(spark, feed, SPECIMEN, t.vocab, store, [first])
    names = prof.output_names(SPECIMEN)
    prof.profile(spark, feed, SPECIMEN, t.vocab, store, [batch], outputs=names[:2])
    prof.profile(spark, feed, SPECIMEN, t.vocab, store, [batch], outputs=names[3:5], commit=False)
    prof.profile(spark, feed, SPECIMEN, t.vocab, store, [batch])
    return prof.output_row_counts(spark, store, SPECIMEN, feed.schema, [first, batch])


def backfill_all_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles every batch of specimen_valid (resuming where a stopped run left off) and
    returns the stored dominant ontology history."""
    from ontograde.plans.backfill import backfill

    t = Tables(spark, tables_dir)
    store = fresh_store(spark, "backfill")
    feed = t.feed()
    backfill(spark, feed, SPECIMEN, t.vocab, store)
    backfill(spark, feed, SPECIMEN, t.vocab, store)
    return prof.stored_output(store, SPECIMEN, feed.schema, "dominant_ontology")


def profile_all_feeds(spark: SparkSession, tables_dir: str, batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Profiles one batch of both feeds into shared tables; returns the stored dominant rows."""
    t = Tables(spark, tables_dir)
    store = fresh_store(spark, "feeds")
    for name in FEEDS:
        prof.profile(spark, t.feed(name), name, t.vocab, store, [batch])
    return store.read("dominant_ontology", prof.DOMINANT_SCHEMA, batches=[batch])


def incremental_term_annotations(spark: SparkSession, tables_dir: str,
                                 batches_per_step: int = 1) -> DataFrame:
    """Keeps a stored table of annotated value texts, adding each arriving step of batches'
    unseen texts only. Merging k batches at once gives the same store as merging them one by
    one, since a text's first batch is the earliest of the step that holds it."""
    from ontograde.plans.backfill import incremental_terms

    t = Tables(spark, tables_dir)
    store = fresh_store(spark, "terms")
    return incremental_terms(
        spark, t.feed(), SPECIMEN, t.vocab, store, batches_per_step=batches_per_step
    )

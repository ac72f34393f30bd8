"""Jobs over stored profiles: from service answers, in order of arrival, published, with rows erased.

Same conventions as `ontograde.plans.jobs`: each job takes (spark, tables_dir) plus optional
parameters, stores its results in a fresh store and returns what was stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontograde.functions.text import qcol
from ontograde.operators.dominance import dominant_ontology
from ontograde.operators.indicators import valid_match
from ontograde.operators.responses import CachedAnswers
from ontograde.plans import profile as prof
from ontograde.plans.backfill import backfill, erase_rows
from ontograde.plans.jobs import EXAMPLE_BATCH, FEEDS, FIRST_BATCH, SPECIMEN, Tables
from ontograde.plans.published import publish
from ontograde.plans.valid_index import ValidIndex
from ontograde.sources.databases import fresh_database
from ontograde.sources.store import ResultStore, fresh_store

#: Batches profiled by one job when a whole feed is. Any number gives the same rows.
TOGETHER = 64


def _filled_cells(stored: DataFrame, batch_col: str) -> DataFrame:
    """(batch, position, column_name, filled_rows) of each batch that has rows."""
    names = stored.columns
    counts = stored.groupBy(qcol(batch_col).alias("batch")).agg(
        F.array(*[F.count(qcol(c)) for c in names]).alias("filled"))
    columns = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.get("filled", F.lit(i)).alias("filled_rows"))
        for i, c in enumerate(names)])
    return counts.select("batch", F.inline(columns))


def full_profile_from_responses(spark: SparkSession, tables_dir: str,
                                batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Profiles one batch from cached service answers alone into the six stored tables; returns the
    rows stored per table and column, and the rows of the feed they stand for."""
    t = Tables(spark, tables_dir)
    answers = CachedAnswers(*[t.table(f"{kind}_responses") for kind in ("recommender", "class", "ontology")])
    store = fresh_store(spark, "answers")
    schema = t.feed().schema
    prof.profile(spark, t.feed(), SPECIMEN, answers, store, [batch])
    parts = []
    for name in prof.output_names(SPECIMEN):
        stored = prof.stored_output(store, SPECIMEN, schema, name, [batch])
        if name == f"{SPECIMEN}_semantic_no_match":
            part = _filled_cells(stored, "processing_dttm").select(
                F.col("column_name").alias("field_name"), F.col("filled_rows").alias("rows"),
                F.lit(None).cast("long").alias("frequency_sum"))
        else:
            frequency = F.sum("frequency") if "frequency" in stored.columns else F.lit(None).cast("long")
            part = stored.groupBy("field_name").agg(
                F.count(F.lit(1)).alias("rows"), frequency.alias("frequency_sum"))
        parts.append(part.select(F.lit(name).alias("output_name"), "field_name", "rows", "frequency_sum"))
    return reduce(DataFrame.unionByName, parts)


def _indicators(store: ResultStore, t: Tables) -> DataFrame:
    """The stored valid and partial matches of specimen_valid."""
    parts = []
    for indicator, output in (("valid", "semantic_valid_match"), ("partial", "semantic_partial_valid_match")):
        stored = prof.stored_output(store, SPECIMEN, t.feed().schema, f"{SPECIMEN}_{output}")
        parts.append(stored.select("processing_dttm", F.lit(indicator).alias("indicator"),
                                   "field_name", "field_value", "frequency"))
    return parts[0].unionByName(parts[1])


def profile_against_history(spark: SparkSession, tables_dir: str, together: int = TOGETHER) -> DataFrame:
    """Profiles every batch of specimen_valid in order of arrival, each judged by the stored results of
    the batches before it; returns the stored indicators."""
    t = Tables(spark, tables_dir)
    store = fresh_store(spark, "arrivals")
    index = ValidIndex(spark, fresh_database(spark, "arrivals"))
    backfill(spark, t.feed(), SPECIMEN, t.vocab, store, chunk_size=together, scope="history", fallback=True,
             valid_index=index)
    return _indicators(store, t)


def first_valid_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first batch of each feed in which each value was valid, from an index that each feed's results
    are added to once."""
    t = Tables(spark, tables_dir)
    index = ValidIndex(spark, fresh_database(spark, "validity"))
    for name in FEEDS:
        found = t.stored_dictionary(None, name)
        index.update(valid_match(found, dominant_ontology(found)))
    return index.first()


def erase_subject_from_results(spark: SparkSession, tables_dir: str,
                               subject: str = "SBJ-0000000") -> DataFrame:
    """Profiles every batch of specimen_valid, then erases one subject from all stored results; returns
    the indicators that remain."""
    t = Tables(spark, tables_dir)
    store = fresh_store(spark, "erasure")
    backfill(spark, t.feed(), SPECIMEN, t.vocab, store, chunk_size=TOGETHER)
    erase_rows(spark, t.feed(), SPECIMEN, t.vocab, store, F.col("subject_code") == subject, TOGETHER)
    return _indicators(store, t)


def publish_result_tables(spark: SparkSession, tables_dir: str, first: str = FIRST_BATCH,
                          second: str = EXAMPLE_BATCH, database: str = "profiles") -> DataFrame:
    """Publishes both feeds' results as named tables after their first batch and stores a second one;
    returns how many rows each column of each table has for both batches, read by name."""
    t = Tables(spark, tables_dir)
    store = fresh_store(spark, "published")
    schemas = {name: t.feed(name).schema for name in FEEDS}
    for name in FEEDS:
        prof.profile(spark, t.feed(name), name, t.vocab, store, [first])
    tables = publish(store, schemas, database)
    for name in FEEDS:
        prof.profile(spark, t.feed(name), name, t.vocab, store, [second])
    filled = reduce(DataFrame.unionByName, [
        _filled_cells(spark.table(f"{database}.{name}"), spec.batch_col).withColumn("table_name", F.lit(name))
        for name, spec in tables.items()])
    columns = spark.createDataFrame(
        [(name, batch, column, i + 1) for name, spec in tables.items() for batch in (first, second)
         for i, column in enumerate(spec.schema.fieldNames())],
        "table_name string, batch string, column_name string, position int")
    return columns.join(filled.drop("position"), ["table_name", "batch", "column_name"], "left").select(
        "table_name", "batch", "column_name", "position",
        F.coalesce("filled_rows", F.lit(0)).cast("long").alias("filled_rows"))

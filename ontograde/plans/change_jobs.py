"""Jobs that compare batches by meaning: shifts in a column's concepts, corrected records, and what notes
say beyond the coded columns.

Same conventions as `ontograde.plans.jobs`: each job takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontograde.functions.text import is_blank
from ontograde.operators import columns, dominance
from ontograde.operators.vocabulary import Vocabulary, annotate, annotate_hits
from ontograde.plans.concept_jobs import CODED_COLUMNS
from ontograde.plans.jobs import FEEDS, SPECIMEN, Tables
from ontograde.sources.store import shared_dir


def arrival(ts: Column) -> list[Column]:
    """The order of batch ids: as numbers."""
    return [ts.cast("double"), ts]


def mix_shift(counts: DataFrame) -> DataFrame:
    """How far each column's mix of concepts has moved from that of all earlier batches.

    `counts` has the cells (`n`) per feed_name, ts, field_name and class_uri, NULL for cells without a
    concept. A concept's rise is its share of the batch less its share of the earlier batches. The rises
    of a batch add up to 0, so half of their absolute sum is the sum of those above 0, and concepts
    that are missing from the batch needn't be looked up. Rises are compared as whole numbers, over the
    common denominator `cells * earlier_cells`.
    """
    column, exact = ["feed_name", "field_name"], "decimal(19,0)"
    before = lambda *keys: Window.partitionBy(*column, *keys).orderBy(*arrival(F.col("ts"))).rowsBetween(
        Window.unboundedPreceding, -1)
    totals = counts.groupBy(*column, "ts").agg(F.sum("n").alias("cells")).withColumn(
        "earlier_cells", F.sum("cells").over(before()))
    seen = counts.withColumn("earlier", F.coalesce(F.sum("n").over(before("class_uri")), F.lit(0)))
    rise = F.col("n").cast(exact) * F.col("earlier_cells").cast(exact) - F.col("earlier").cast(exact) * F.col(
        "cells").cast(exact)
    risen = seen.join(totals.where("earlier_cells > 0"), [*column, "ts"]).withColumn("rise", rise)
    best = F.min(F.when((F.col("rise") > 0) & F.col("class_uri").isNotNull(),
                        F.struct((-F.col("rise")).alias("fall"), "class_uri")))
    whole = F.first("cells").cast("double") * F.first("earlier_cells").cast("double")
    return risen.groupBy("feed_name", F.col("ts").alias("processing_dttm"), "field_name").agg(
        (F.sum(F.greatest("rise", F.lit(0))).cast("double") / whole).alias("shift"),
        best["class_uri"].alias("risen_class"))


def concept_counts(feed: DataFrame, vocab: Vocabulary) -> DataFrame:
    """The non-blank cells (`n`) per ts, field_name and class_uri, NULL for cells without a concept.

    The cells without a concept are what remains of each column's total, so values are counted and matched
    in one pass and never stored.
    """
    key = ["ts", "field_name"]
    shared_dir(feed.sparkSession)
    every = columns.value_cells(feed).where(~is_blank(F.col("field_value"))).groupBy(*key).agg(
        F.count(F.lit(1)).alias("cells"))
    values = columns.value_frequencies(feed, nonblank=True)
    matched = annotate(values, "field_value", [*key, "field_value", "frequency"], vocab).groupBy(
        *key, "class_uri").agg(F.sum("frequency").alias("n"))
    # Stored with one row per batch, column and concept, however large the feed is.
    none = F.lit(None).cast("string").alias("class_uri")
    counts = matched.unionByName(every.select(*key, none, F.col("cells").alias("n"))).checkpoint()
    signed = counts.select(*key, none, F.when(F.col("class_uri").isNull(), F.col("n")).otherwise(-F.col("n")).alias("n"))
    rest = signed.groupBy(*key, "class_uri").agg(F.sum("n").alias("n")).where("n > 0")
    return counts.where(F.col("class_uri").isNotNull()).unionByName(rest)


def concept_mix_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shift of every profiled column and batch of both feeds, and the concept that rose most."""
    t = Tables(spark, tables_dir)
    keys = ["feed_name", "ts", "field_name"]
    return mix_shift(reduce(DataFrame.unionByName, [
        concept_counts(t.feed(name), t.vocab).withColumn("feed_name", F.lit(name)) for name in FEEDS
    ]).select(*keys, "class_uri", "n"))


def corrections(feed: DataFrame, id_col: str, names: tuple[str, ...], vocab: Vocabulary,
                batch_col: str = columns.BATCH_COLUMN) -> DataFrame:
    """What changed in each column when a record was sent again in a later batch.

    A batch may hold several versions of a record; all their texts count. Only texts that differ between
    a batch and the record's batch before it are annotated. `change` is 'meaning', 'wording' (same
    concepts), 'gained' or 'lost' (no concept before or after), or 'unmatched'.
    """
    filled = [F.array_sort(F.collect_set(F.when(~is_blank(F.col(n)), F.col(n)))).alias(n) for n in names]
    versions = feed.groupBy(F.col(id_col), F.col(batch_col).alias("ts")).agg(*filled)
    previous = F.lag(F.struct("ts", *names)).over(Window.partitionBy(id_col).orderBy(*arrival(F.col("ts"))))
    pairs = versions.withColumn("previous", previous).where(F.col("previous").isNotNull())
    cells = F.array(*[F.struct(F.lit(n).alias("field_name"), F.col(f"previous.{n}").alias("old"), F.col(n).alias("new"))
                      for n in names])
    changed = pairs.select(id_col, "ts", F.col("previous.ts").alias("previous_ts"), F.inline(cells)).where(
        F.col("old") != F.col("new")).checkpoint()
    key = [id_col, "ts", "previous_ts", "field_name"]
    texts = changed.select(*key, F.explode(F.concat(
        F.transform("old", lambda t: F.struct(F.lit(True).alias("is_old"), t.alias("text"))),
        F.transform("new", lambda t: F.struct(F.lit(False).alias("is_old"), t.alias("text"))))).alias("cell"),
    ).select(*key, "cell.*")
    classes = annotate(texts, "text", [*key, "is_old", "text"], vocab).groupBy(*key).agg(
        F.array_sort(F.collect_set(F.when(F.col("is_old"), F.col("class_uri")))).alias("previous_classes"),
        F.array_sort(F.collect_set(F.when(~F.col("is_old"), F.col("class_uri")))).alias("classes"))
    none = F.array().cast("array<string>")
    before, after = (F.coalesce(c, none) for c in ("previous_classes", "classes"))
    change = (
        F.when((F.size(before) == 0) & (F.size(after) == 0), "unmatched").when(before == after, "wording")
        .when(F.size(before) == 0, "gained").when(F.size(after) == 0, "lost").otherwise("meaning"))
    return changed.select(*key).join(classes, key, "left").select(
        id_col, "ts", "field_name", "previous_ts", before.alias("previous_classes"), after.alias("classes"),
        change.alias("change"))


def record_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections of meaning and of wording in the coded columns of specimens that were sent again."""
    t = Tables(spark, tables_dir)
    shared_dir(spark)
    return corrections(t.feed(), "record_id", CODED_COLUMNS, t.vocab)


def missing_codes(feed: DataFrame, id_col: str, note_col: str, names: tuple[str, ...], vocab: Vocabulary,
                  batch_col: str = columns.BATCH_COLUMN) -> DataFrame:
    """Concepts that a record's note mentions and its coded columns don't.

    A concept is suggested for the columns that its ontology dominates in that batch. Rows of a batch with
    equal ids are one record. `is_blank` tells whether the record has no text in the column.
    """
    record = [F.col(id_col), F.col(batch_col).alias("ts")]
    cells = feed.select(*record, F.inline(F.array(*[
        F.struct(F.lit(n).alias("field_name"), F.col(n).alias("field_value")) for n in names]))).where(
        ~is_blank(F.col("field_value")))
    key = [id_col, "ts", "field_name"]
    counted = cells.groupBy("ts", "field_name", "field_value").agg(F.count(F.lit(1)).alias("frequency"))
    coded = annotate(counted, "field_value", ["ts", "field_name", "field_value", "frequency"], vocab)
    dominant = dominance.dominant_ontology(coded.withColumn("feed_name", F.lit(""))).select(
        "ts", "field_name", "ontology_uri")
    noted = annotate_hits(feed.select(*record, F.col(note_col).alias("note")), "note", [id_col, "ts", "note"], vocab)
    # One row per batch and column, however large the feed is.
    noted = noted.select(id_col, "ts", "class_uri", "ontology_uri").join(
        F.broadcast(dominant), ["ts", "ontology_uri"]).select(*key, "class_uri").distinct()
    named = annotate_hits(cells, "field_value", [*key, "field_value"], vocab).select(*key, "class_uri")
    filled = cells.select(*key).distinct().withColumn("is_filled", F.lit(True))
    labels = vocab.reference.select("class_uri", "pref_label")
    return noted.join(named, [*key, "class_uri"], "left_anti").join(filled, key, "left").join(
        labels, "class_uri").select(
        id_col, F.col("ts").alias("processing_dttm"), "field_name", "class_uri", "pref_label",
        F.col("is_filled").isNull().alias("is_blank"))


def note_code_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concepts that clinician notes mention and the coded columns of their specimens lack."""
    t = Tables(spark, tables_dir)
    return missing_codes(t.feed(), "record_id", "clinician_note", CODED_COLUMNS, t.vocab)

"""Schema and instance dictionaries: what column names and cell values mean.

The instance dictionary annotates each (batch, column, value) row of the non-blank value histogram.
Annotating at that grain keeps the histogram's hash partitioning, so matching, scoring and the
top-1 pick add no exchange after the histogram's own shuffle. A value repeated across batches is
annotated once per batch; for low-cardinality columns that is a few hundred texts, and for
high-cardinality ones the values rarely repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontograde.operators.columns import BATCH_COLUMN, value_frequencies
from ontograde.operators.responses import CachedAnswers, dictionary_from_responses
from ontograde.operators.vocabulary import Vocabulary, annotate, name_terms

INSTANCE_COLUMNS = [
    "feed_name", "field_name", "field_value", "frequency", "description",
    "preferred_type", "preferred_label", "ontology_uri", "ontology_name", "ts",
]

INSTANCE_SCHEMA = T.StructType(
    [
        T.StructField(c, T.LongType() if c == "frequency" else T.StringType())
        for c in INSTANCE_COLUMNS
    ]
)

SCHEMA_COLUMNS = [
    "feed_name", "field_name", "description", "preferred_type", "parsed_label",
    "ontology_uri", "pref_label", "synonyms", "ts",
]

SCHEMA_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SCHEMA_COLUMNS])

FREQUENCY_KEYS = ["ts", "field_name", "field_value", "frequency"]


def dictionary_from_frequencies(frequencies: DataFrame, vocab: Vocabulary | CachedAnswers,
                                feed_name: str) -> DataFrame:
    """Instance dictionary rows for a non-blank histogram `(ts, field_name, field_value, frequency)`.

    Values without a hit give no row. frequency is carried through the annotation as a key, so no
    join back to the histogram is needed.
    """
    if isinstance(vocab, CachedAnswers):
        return dictionary_from_responses(frequencies, vocab.annotations, vocab.concepts,
                                         vocab.ontology_names, feed_name)
    best = vocab.annotated(frequencies, "field_value", FREQUENCY_KEYS)
    ref = vocab.reference.select("class_uri", "instance_description", "ontology_name")
    return best.join(ref, "class_uri", "left").select(
        F.lit(feed_name).alias("feed_name"),
        "field_name",
        "field_value",
        F.col("frequency").cast("long").alias("frequency"),
        F.coalesce("instance_description", F.lit("")).alias("description"),
        F.col("match_type").alias("preferred_type"),
        F.col("matched_text").alias("preferred_label"),
        "ontology_uri",
        F.coalesce("ontology_name", F.lit("")).alias("ontology_name"),
        "ts",
    )


def instance_dictionary(batch_rows: DataFrame, vocab: Vocabulary | CachedAnswers, feed_name: str,
                        batch_col: str = BATCH_COLUMN) -> DataFrame:
    """For each distinct non-blank value of each profiled column, per batch: its row count and
    the concept it matches. Works for one batch or many; `ts` tells them apart."""
    some = {} if isinstance(vocab, CachedAnswers) else {
        "cells": vocab.relevant_cells(batch_rows), "columns": vocab.relevant_columns(batch_rows)}
    freqs = value_frequencies(batch_rows, batch_col, nonblank=True, **some)
    return dictionary_from_frequencies(freqs, vocab, feed_name)


def changed_dictionary(stored: DataFrame, changes: DataFrame, vocab: Vocabulary | CachedAnswers,
                       feed_name: str) -> DataFrame:
    """The dictionary after rows were added or taken away, from the stored one and signed counts.

    `changes` is a histogram (ts, field_name, field_value, frequency) of the rows that came, with negative
    frequencies for rows that went. Stored values keep their annotation, only new ones are annotated,
    and values without rows disappear.
    """
    key = ["ts", "field_name", "field_value"]
    signed = changes.groupBy(*key).agg(F.sum("frequency").alias("change"))
    frequency = (F.col("frequency") + F.coalesce("change", F.lit(0))).cast("long")
    kept = stored.join(signed, key, "left").withColumn("frequency", frequency)
    new = signed.where("change > 0").withColumnRenamed("change", "frequency").join(stored.select(*key), key, "left_anti")
    added = dictionary_from_frequencies(new.select(*FREQUENCY_KEYS), vocab, feed_name)
    return kept.where("frequency > 0").select(*INSTANCE_COLUMNS).unionByName(added)


def schema_dictionary(spark: SparkSession, schema: T.StructType, vocab: Vocabulary | CachedAnswers,
                      feed_name: str, batch_id: str) -> DataFrame:
    """Each matching column name, with the concept it names. Reads no rows of the feed."""
    terms = name_terms(spark, schema)
    if isinstance(vocab, CachedAnswers):
        best = terms.join(vocab.annotations, "term")
    else:
        best = annotate(terms, "term", ["field_name", "term"], vocab)
    ref = vocab.reference.select("class_uri", "pref_label", "schema_description", "synonyms")
    return best.join(ref, "class_uri", "left").select(
        F.lit(feed_name).alias("feed_name"),
        "field_name",
        F.coalesce("schema_description", F.lit("")).alias("description"),
        F.col("match_type").alias("preferred_type"),
        F.col("matched_text").alias("parsed_label"),
        "ontology_uri",
        F.coalesce("pref_label", F.lit("")).alias("pref_label"),
        F.coalesce("synonyms", F.lit("")).alias("synonyms"),
        F.lit(batch_id).alias("ts"),
    )

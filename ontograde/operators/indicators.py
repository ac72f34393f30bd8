"""Semantic indicators: no-match rows, valid matches, partial matches.

Dictionary rows carry feed_name and ts so that every indicator works for one batch or many.
Indicator tables hold field_name, field_value, frequency and processing_dttm (the batch id).

A value is *valid* when it is a preferred-label match, equals the matched label exactly (case and
spaces included) and belongs to the ontology dominant in its column. Every other dictionary value is
*partial*. "No match" is per column: a column with any dictionary entry is blanked in the no-match
rows, so an unmatched value inside a matched column appears in no indicator.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontograde.functions.text import qcol
from ontograde.operators.columns import BATCH_COLUMN

INDICATOR_COLUMNS = ["field_name", "field_value", "frequency", "processing_dttm"]
VALUE_KEYS = ["feed_name", "ts", "field_name", "field_value"]


def matched_columns(dictionary: DataFrame) -> DataFrame:
    """Columns with at least one dictionary entry: (feed_name, ts, field_name)."""
    return dictionary.select("feed_name", "ts", "field_name").distinct()


def flag_columns(catalog: DataFrame, matched: DataFrame) -> DataFrame:
    """Every column of the catalog with matched = true when the batch has dictionary entries for
    it; names compare exactly and case-sensitively."""
    names = matched.select("field_name").distinct().withColumn("is_matched", F.lit(True))
    return catalog.join(names, "field_name", "left").select(
        "field_name", "position", F.coalesce("is_matched", F.lit(False)).alias("matched")
    )


def mask_columns(batch_rows: DataFrame, matched_pairs: list[tuple[str, str]],
                 batch_col: str = BATCH_COLUMN) -> DataFrame:
    """Replaces each matched column with NULL in the rows of the batches where it is matched.

    `matched_pairs` are (batch id, column name). The result keeps every row, the column order,
    names and types: it is one projection of the batch, with no join.
    """
    batches_by_column: dict[str, set[str]] = defaultdict(set)
    for ts, name in matched_pairs:
        batches_by_column[name].add(ts)
    exprs = []
    for f in batch_rows.schema.fields:
        tss = batches_by_column.get(f.name)
        if tss:
            masked = F.when(
                qcol(batch_col).isin(sorted(tss)), F.lit(None).cast(f.dataType)
            ).otherwise(qcol(f.name))
            exprs.append(masked.alias(f.name))
        else:
            exprs.append(qcol(f.name))
    return batch_rows.select(*exprs)


def matched_pairs(dictionary: DataFrame) -> list[tuple[str, str]]:
    """(batch id, column name) pairs with dictionary entries: at most batches x columns rows."""
    rows = dictionary.select("ts", "field_name").distinct().collect()
    return [(r.ts, r.field_name) for r in rows]


def no_match(batch_rows: DataFrame, dictionary: DataFrame,
             batch_col: str = BATCH_COLUMN) -> DataFrame:
    """Every batch row, with the columns that have any dictionary entry set to NULL."""
    return mask_columns(batch_rows, matched_pairs(dictionary), batch_col)


def preferred_only(dictionary: DataFrame) -> DataFrame:
    """Preferred-label matches whose value equals the matched label exactly."""
    return dictionary.where(
        (F.col("preferred_type") == "PREF") & (F.col("field_value") == F.col("preferred_label"))
    )


def in_dominant(dictionary: DataFrame, dominant: DataFrame, scope: str = "column") -> DataFrame:
    """Dictionary rows whose ontology is dominant.

    scope="column": dominant in the same feed, batch and column. scope="global": dominant in any
    column, feed or batch of `dominant`.
    """
    if scope == "column":
        keys = ["feed_name", "ts", "field_name", "ontology_uri"]
        return dictionary.join(dominant.select(*keys), keys, "left_semi")
    if scope == "global":
        uris = dominant.select("ontology_uri").distinct()
        return dictionary.join(uris, "ontology_uri", "left_semi")
    raise ValueError(f"scope must be 'column' or 'global', not {scope!r}")


def indicator_rows(df: DataFrame) -> DataFrame:
    """feed_name plus the indicator columns, one row per distinct value."""
    return df.select(
        "feed_name", "field_name", "field_value", "frequency",
        F.col("ts").alias("processing_dttm"),
    ).distinct()


def valid_match(dictionary: DataFrame, dominant: DataFrame, scope: str = "column") -> DataFrame:
    """Values equal to a preferred label of their column's dominant ontology."""
    return indicator_rows(in_dominant(preferred_only(dictionary), dominant, scope))


def partial_match(dictionary: DataFrame, valid: DataFrame, per_batch: bool = True) -> DataFrame:
    """Dictionary values with no valid row for the same column and value.

    With `per_batch` the valid rows of the same batch exclude; otherwise a value valid in any batch
    of `valid` (a stored history) is left out everywhere.
    """
    keys = ["feed_name", "field_name", "field_value"]
    v = valid.withColumnRenamed("processing_dttm", "ts")
    if per_batch:
        keys = ["feed_name", "ts", "field_name", "field_value"]
    return indicator_rows(dictionary.join(v.select(*keys).distinct(), keys, "left_anti"))


def synonym_match(dictionary: DataFrame, dominant: DataFrame, scope: str = "column") -> DataFrame:
    """Synonym matches of a concept in the column's dominant ontology."""
    syn = dictionary.where(F.col("preferred_type") == "SYN")
    return indicator_rows(in_dominant(syn, dominant, scope))


def when_empty(primary: DataFrame, alternative: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of `keys`: the rows of `primary` if the group has any, else those of
    `alternative`. Stays lazy; the emptiness test is an anti-join on the group keys."""
    present = primary.select(*keys).distinct()
    return primary.unionByName(alternative.join(present, keys, "left_anti"))


def partial_fallback(partial: DataFrame, dictionary: DataFrame, dominant: DataFrame,
                     scope: str = "column") -> DataFrame:
    """Partial matches; for a batch with none, all its dictionary values in a dominant ontology.

    The choice is made once per feed and batch, not per column.
    """
    fallback = indicator_rows(in_dominant(dictionary, dominant, scope))
    return when_empty(partial, fallback, ["feed_name", "processing_dttm"])


def drop_feed(indicator: DataFrame) -> DataFrame:
    """The stored form of an indicator: without feed_name, which the table name carries."""
    return indicator.select(*INDICATOR_COLUMNS)

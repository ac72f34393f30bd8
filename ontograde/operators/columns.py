"""Column catalog and value histograms of a feed.

A feed is any DataFrame whose batch id sits in a string column (by default `processing_dttm`).
Histograms are computed for any number of batches at once: the batch id is a grouping key, so one
scan and one shuffle profile a single batch or a whole backfill alike.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontograde.functions.text import is_blank, is_profiled, qcol, value_text

BATCH_COLUMN = "processing_dttm"

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("feed_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("profiled", T.BooleanType()),
    ]
)

FREQUENCY_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.StringType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("field_value", T.StringType()),
        T.StructField("frequency", T.LongType()),
    ]
)


def profiled_names(schema: T.StructType) -> list[str]:
    """Names of the columns whose values are profiled, in stored order."""
    return [f.name for f in schema.fields if is_profiled(f)]


def column_catalog(spark: SparkSession, feed: DataFrame, feed_name: str) -> DataFrame:
    """One row per top-level column: 1-based position, name, SQL type and whether it is profiled.

    Built from the schema alone; no rows are read.
    """
    rows = [
        (feed_name, i + 1, f.name, f.dataType.simpleString(), is_profiled(f))
        for i, f in enumerate(feed.schema.fields)
    ]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def profiled_columns(feed: DataFrame) -> DataFrame:
    """The feed with only its profiled columns, in stored order, values unchanged."""
    return feed.select(*[qcol(n) for n in profiled_names(feed.schema)])


def value_cells(
    feed: DataFrame,
    batch_col: str = BATCH_COLUMN,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Long form `(ts, field_name, field_value)`: one row per profiled cell, NULLs included.

    The cast to text happens before the unpivot so that columns of different types share one
    value column. `inline` over an array of structs plans as a single scan and a generator.
    """
    names = list(columns) if columns is not None else profiled_names(feed.schema)
    types = {f.name: f.dataType for f in feed.schema.fields}
    if not names:
        return feed.sparkSession.createDataFrame([], FREQUENCY_SCHEMA.fields[:3]).select(
            "ts", "field_name", "field_value"
        )
    cells = F.array(
        *[
            F.struct(
                F.lit(n).alias("field_name"),
                value_text(qcol(n), types[n]).alias("field_value"),
            )
            for n in names
        ]
    )
    return feed.select(qcol(batch_col).alias("ts"), F.inline(cells))


def value_frequencies(
    feed: DataFrame,
    batch_col: str = BATCH_COLUMN,
    nonblank: bool = False,
    cells: Column | None = None,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Exact row count per (batch, column, value text) of the profiled columns, or of `columns` only.

    NULL forms its own group unless `nonblank` drops NULL and empty values (whitespace-only
    values stay). Only cells (field_name, field_value) that meet the condition `cells` count. Map-side partial aggregation absorbs hot values such as a QC subject.
    """
    values = value_cells(feed, batch_col, columns)
    if nonblank:
        values = values.where(~is_blank(F.col("field_value")))
    if cells is not None:
        values = values.where(cells)
    return values.groupBy("ts", "field_name", "field_value").agg(
        F.count(F.lit(1)).alias("frequency")
    )


def batch_ids(feed: DataFrame, batch_col: str = BATCH_COLUMN) -> list[str]:
    """Distinct batch ids of a feed in numeric order; a small metadata action."""
    rows = feed.select(qcol(batch_col).alias("ts")).distinct().collect()
    ids = [r.ts for r in rows if r.ts is not None]
    return sorted(ids, key=arrival_order)


def arrival_order(ts: str) -> tuple:
    """Sort key of batch ids: as numbers, then ids that are no numbers."""
    try:
        return (0, float(ts), ts)
    except ValueError:
        return (1, 0.0, ts)

"""Reading feeds, vocabularies and cached service answers.

Tables are Parquet datasets named `<table>.parquet` inside one folder. Feeds are read lazily so
that batch filters and column pruning reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ontograde.functions.text import qcol
from ontograde.operators.columns import BATCH_COLUMN
from ontograde.sources.schemas import DECLARED


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder, read with its declared schema when it has one."""
    schema = DECLARED.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_batch(feed: DataFrame, batch_id: str, batch_col: str = BATCH_COLUMN) -> DataFrame:
    """All columns of one batch. The id is compared exactly as text, so '0015' is not '15'.

    The equality on a string column is pushed to the Parquet scan, and to partition pruning when
    the feed is partitioned by its batch column.
    """
    return feed.where(qcol(batch_col) == batch_id)


def read_feed_batch(
    spark: SparkSession,
    tables_dir: str,
    feed_name: str,
    batch_id: str,
    batch_col: str = BATCH_COLUMN,
) -> DataFrame:
    return read_batch(read_table(spark, tables_dir, feed_name), batch_id, batch_col)

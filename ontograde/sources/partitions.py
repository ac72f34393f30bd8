"""How many partitions shuffles start with, by the size of what is read.

A fixed number lets the largest task grow with the table. Adaptive execution merges small partitions but doesn't
split large ones before a join or a grouping, so shuffles should start with enough of them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

INITIAL = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: Bytes of a feed's Parquet files whose cells one partition holds. They take about a hundred times that in memory.
PARTITION_BYTES = 8 << 20


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of partitions that the session's shuffles start with."""
    return int(spark.conf.get(INITIAL, None) or spark.conf.get("spark.sql.shuffle.partitions"))


def fit_shuffles(spark: SparkSession, size: int) -> None:
    """Lets the session's shuffles start with enough partitions for `size` bytes of Parquet files. The number is
    only ever raised; results that are computed later, when the caller reads them, need it too."""
    wanted = -(-size // PARTITION_BYTES)
    if wanted > shuffle_partitions(spark):
        spark.conf.set(INITIAL, wanted)

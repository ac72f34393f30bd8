"""Estimates that bound their work instead of touching every value exactly.

* distinct values per column: HyperLogLog++ sketches merged across partitions;
* heavy values: sketches of frequent items, of fixed size and merged across partitions, name a few
  candidates per column, which are counted exactly with a broadcast join;
* sampled dominant ontology and sampled coverage: the profile of a Bernoulli row sample, scaled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontograde.functions.text import is_blank
from ontograde.operators import columns


def approx_distinct(cells: DataFrame, keys: list[str], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values per group, relative standard deviation `rsd`."""
    return cells.groupBy(*keys).agg(
        F.approx_count_distinct("field_value", rsd).cast("long").alias("estimated_distinct")
    )


def heavy_values(cells: DataFrame, share: float = 0.01, k: int = 1000) -> DataFrame:
    """Values filling at least `share` of their column's non-blank rows, with exact counts.

    A sketch of frequent items per column, with 4k counters, is off by less than 1/k of the column's rows
    N. A value at `share` of N is therefore among the 1 / (share - 1/k) values with the highest estimates;
    these candidates are counted exactly. A sketch keeps its size however many values there are.
    Output: field_name, field_value, estimated_count, n (the column's non-blank rows).
    """
    nonblank = cells.where(~is_blank(F.col("field_value"))).withColumn("h", F.xxhash64("field_value"))
    most = math.ceil(1 / (share - 1 / k)) + 1
    columns_seen = nonblank.groupBy("field_name").agg(
        F.expr(f"approx_top_k(h, {most}, {max(4 * k, most)})").alias("top"), F.count(F.lit(1)).alias("n"))
    candidates = columns_seen.select("field_name", "n", F.explode("top.item").alias("h"))
    return (
        nonblank.join(F.broadcast(candidates), ["field_name", "h"])
        .groupBy("field_name", "field_value", "n")
        .agg(F.count(F.lit(1)).alias("estimated_count"))
        .where(F.col("estimated_count") >= share * F.col("n"))
        .select("field_name", "field_value", "estimated_count", "n")
    )


def sample_rows(rows: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """A Bernoulli sample of rows; the whole input when fraction >= 1."""
    return rows if fraction >= 1 else rows.sample(fraction=fraction, seed=seed)


def nonblank_counts(rows: DataFrame) -> DataFrame:
    """Non-blank rows per profiled column: (field_name, nonblank_rows)."""
    cells = columns.value_cells(rows)
    return cells.where(~is_blank(F.col("field_value"))).groupBy("field_name").agg(
        F.count(F.lit(1)).alias("nonblank_rows")
    )

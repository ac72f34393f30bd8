"""Dominant ontology: per column and batch, the ontology whose matched values cover most rows.

The vote is by rows (summed frequency), not by distinct values; preferred-label and synonym
matches both count and there is no threshold. Ties go to the smallest ontology_uri.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP_KEYS = ["feed_name", "ts", "field_name"]
DOMINANT_COLUMNS = ["feed_name", "field_name", "ontology_uri", "ts"]


def ontology_totals(dictionary: DataFrame) -> DataFrame:
    """Per (feed, batch, column, ontology): total_sum, the rows its dictionary values cover."""
    return dictionary.groupBy(*GROUP_KEYS, "ontology_uri").agg(
        F.sum("frequency").cast("long").alias("total_sum")
    )


def ontology_peak(totals: DataFrame) -> DataFrame:
    """The largest total per (feed, batch, column, ontology), as a window column `peak_sum`.

    With one total per column and ontology the peak equals `total_sum`; ranking therefore uses
    the totals directly and this column only documents that equality.
    """
    key = Window.partitionBy(*GROUP_KEYS, "ontology_uri")
    return totals.withColumn("peak_sum", F.max("total_sum").over(key))


def rank_ontologies(totals: DataFrame) -> DataFrame:
    """Every candidate ontology of a column with its 1-based rank: total desc, then uri asc."""
    order = Window.partitionBy(*GROUP_KEYS).orderBy(
        F.col("total_sum").desc(), F.col("ontology_uri")
    )
    return totals.withColumn("rank", F.row_number().over(order).cast("int"))


def dominant_with_totals(dictionary: DataFrame) -> DataFrame:
    """The winning ontology per column with its total; Spark plans the rank-1 filter as a
    per-partition group limit."""
    return (
        rank_ontologies(ontology_totals(dictionary))
        .where(F.col("rank") == 1)
        .drop("rank")
    )


def dominant_ontology(dictionary: DataFrame) -> DataFrame:
    """One row per matched column and batch: feed_name, field_name, ontology_uri, ts."""
    return dominant_with_totals(dictionary).select(*DOMINANT_COLUMNS)

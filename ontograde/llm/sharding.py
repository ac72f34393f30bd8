"""Balanced sharding on a consistent-hash ring with virtual nodes and bounded loads.

The ring is a circle of equal cells. Every shard owns virtual nodes spread over it, and a cell
belongs to the first virtual node clockwise; a row belongs to the cell its key hashes to. Each shard
may hold its exact fair share of the rows and no more, and spreads that share over its cells in
proportion to their rows. Rows above a cell's share continue clockwise to the next cell with room.
So shards end with counts at most one apart, a row leaves its own shard only when that is full, and
another number of shards moves few rows.

Only row counts per cell are needed to settle where the overflow goes: the passed-on rows and the
free places, both in clockwise order, are matched by their running totals. That table has a few
rows per cell, a number set by `cells` whatever the input, and is broadcast to place the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VIRTUAL_NODES = 64


def _ring(docs: DataFrame, shards: int, cells: int) -> DataFrame:
    """(cell, home): the shard that owns each cell of the ring."""
    spark = docs.sparkSession
    nodes = (
        spark.range(shards).withColumnRenamed("id", "home")
        .select("home", F.explode(F.sequence(F.lit(1), F.lit(VIRTUAL_NODES))).alias("node"))
        .select("home", F.pmod(F.xxhash64("home", "node"), F.lit(cells)).alias("cell"))
        .groupBy("cell").agg(F.min("home").alias("home"))
    )
    ahead = Window.orderBy("cell").rowsBetween(0, Window.unboundedFollowing)
    whole = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return spark.range(cells).withColumnRenamed("id", "cell").join(nodes, "cell", "left").select(
        "cell",
        F.coalesce(F.first("home", True).over(ahead), F.first("home", True).over(whole)).alias("home"),
    )


def _places(counts: DataFrame, ring: DataFrame, shards: int) -> DataFrame:
    """Where the rows of each cell go: (cell, low, high, shard, shift) for the rows that rank from
    `low` up to `high` in their cell, and take the slots `rank + shift` of the shard."""
    exact = "decimal(38,0)"
    on_ring = Window.orderBy("cell")
    everything = Window.partitionBy()
    of_shard = Window.partitionBy("home")
    so_far = of_shard.orderBy("cell")
    cells = (
        ring.join(counts, "cell", "left")
        .select("cell", "home", F.coalesce("rows", F.lit(0)).alias("rows"))
        .withColumn("total", F.sum("rows").over(everything))
        .withColumn("share", F.floor(F.col("total") / shards).cast("long")
                    + F.when(F.col("home") < F.col("total") % shards, 1).otherwise(0))
        # Each cell weighs its rows and one more, so that a shard without rows can still share out.
        .withColumn("weight", F.sum(F.col("rows") + 1).over(so_far).cast(exact))
        .withColumn("weights", F.sum(F.col("rows") + 1).over(of_shard).cast(exact))
        .withColumn("top", F.expr("cast(share as decimal(19,0)) * cast(weight as decimal(19,0)) div weights"))
        .withColumn("base", F.lag("top", 1, 0).over(so_far))
        .withColumn("room", F.col("top") - F.col("base"))
        .withColumn("over", F.greatest(F.col("rows") - F.col("room"), F.lit(0)))
        .withColumn("free", F.greatest(F.col("room") - F.col("rows"), F.lit(0)))
        # The walk begins behind the cell where the free places lead the overflow by most: from
        # there on, every free place is reached by rows that came before it.
        .withColumn("lead", F.sum(F.col("over") - F.col("free")).over(on_ring))
        .withColumn("start", F.min(F.struct("lead", "cell")).over(everything)["cell"])
        .withColumn("turn", F.when(F.col("cell") > F.col("start"), 0).otherwise(1))
    )
    walk = Window.orderBy("turn", "cell")
    cells = cells.withColumn("overs", F.sum("over").over(walk)).withColumn("frees", F.sum("free").over(walk))
    stay = cells.where(F.least("rows", "room") > 0).select(
        "cell", F.lit(0).cast("long").alias("low"), F.least("rows", "room").alias("high"),
        F.col("home").alias("shard"), F.col("base").alias("shift"),
    )
    leaving = cells.where("over > 0").select(
        F.col("overs").alias("end"),
        F.struct("cell", (F.col("room") - F.col("overs") + F.col("over")).alias("ahead")).alias("source"),
        F.lit(None).alias("target"),
    )
    taking = cells.where("free > 0").select(
        F.col("frees").alias("end"), F.lit(None).alias("source"),
        F.struct("home", (F.col("base") + F.col("rows") - F.col("frees") + F.col("free")).alias("ahead"))
        .alias("target"),
    )
    ends = Window.orderBy("end", F.col("source").isNull())
    onward = ends.rowsBetween(0, Window.unboundedFollowing)
    moved = (
        leaving.unionByName(taking)
        .withColumn("begin", F.lag("end", 1, 0).over(ends))
        .withColumn("source", F.first("source", True).over(onward))
        .withColumn("target", F.first("target", True).over(onward))
        .where("begin < end")
        .select(
            F.col("source.cell"),
            (F.col("begin") + F.col("source.ahead")).alias("low"),
            (F.col("end") + F.col("source.ahead")).alias("high"),
            F.col("target.home").alias("shard"),
            (F.col("target.ahead") - F.col("source.ahead")).alias("shift"),
        )
    )
    return stay.unionByName(moved)


def assign_shards(rows: DataFrame, keys: list[str], shards: int, cells: int = 4096) -> DataFrame:
    """Adds `shard` (0 to shards - 1) and `slot` (0, 1, ... within the shard) to every row.

    Shards hold row counts at most one apart. `keys` name the columns that place a row on the ring;
    null keys are keys like any other. Rows with equal keys share a cell, unless that cell is full;
    a key held by very many rows fills several shards. `cells` is the ring's resolution and should
    be at least a few times `shards * VIRTUAL_NODES`. Columns named `shard` or `slot` are replaced.
    """
    rows = rows.drop("shard", "slot")
    spot = F.xxhash64(*[F.col(f"`{k}`") for k in keys])
    cell = F.pmod(spot, F.lit(cells))
    counts = rows.groupBy(cell.alias("cell")).agg(F.count(F.lit(1)).alias("rows"))
    places = _places(counts, _ring(rows, shards, cells), shards)
    own = [F.col(f"`{c}`") for c in rows.columns]
    order = Window.partitionBy("__cell").orderBy("__spot", F.xxhash64(*own))
    ranked = rows.select(*own, cell.alias("__cell"), spot.alias("__spot")).withColumn(
        "__rank", F.row_number().over(order) - 1
    )
    to = F.broadcast(places.select(*[F.col(c).alias(f"__{c}") for c in places.columns])
                     .withColumnRenamed("__cell", "__at"))
    return ranked.join(
        to, (F.col("__cell") == F.col("__at")) & (F.col("__rank") >= F.col("__low"))
        & (F.col("__rank") < F.col("__high"))
    ).select(*own, F.col("__shard").cast("int").alias("shard"),
             (F.col("__rank") + F.col("__shift")).cast("long").alias("slot"))

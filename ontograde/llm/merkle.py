"""A Merkle manifest of a dataset: one digest that proves every row, with a proof for each.

Each row is a leaf. The leaves of a group, ordered by id, form a binary tree whose top is the group's
subroot; the subroots, ordered by group, form another one whose top is the root. In a tree, every two
successive digests are hashed together, an odd last one alone, until a single one remains. Digests are
SHA-256 in lowercase hexadecimal, and are hashed as that text.

Trees are cut into superblocks of 4096 leaves, so that a group of any size is spread over many tasks:

1. each superblock is reduced to its top digest, and these are reduced in the same way;
2. from the top down, the leaves of each superblock are cogrouped with the outer digests that their
   proofs need, which one function reduces, joins to whole proofs and folds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Levels of a tree that a superblock covers.
DEPTH = 12
#: Bits that number the rows of a partition in `monotonically_increasing_id`.
ROW_BITS = 33


def leaf_digest(values: Sequence[Column]) -> Column:
    """The digest of a row: of each value its length in bytes, a colon and the value; '-' for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tiers(digests: list[str], size: int, depth: int) -> list[list[str]]:
    """The levels of one superblock of a tree with `size` leaves, from its leaves to its top."""
    tiers = [digests]
    for _ in range(min(depth, (size - 1).bit_length())):
        below = tiers[-1]
        tiers.append([_hash("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return tiers


def _top(key: tuple, nodes: pd.DataFrame, depth: int) -> pd.DataFrame:
    """The node that a superblock is for the superblocks above it."""
    size = int(nodes["size"].iloc[0])
    top = _tiers(nodes.sort_values("place")["digest"].tolist(), size, depth)[-1][0]
    return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "size": [-(-size >> depth)], "digest": [top]})


def _proven(nodes: pd.DataFrame, outer: pd.DataFrame, depth: int) -> pd.DataFrame:
    """The nodes of a superblock with their proofs up to the root, and what these make of `claimed`."""
    nodes, above = nodes.sort_values("place"), outer.iloc[0]
    tiers = _tiers(nodes["digest"].tolist(), int(nodes["size"].iloc[0]), depth)
    lefts, rights, folded = [], [], []
    for at, digest in enumerate(nodes["claimed"]):
        left, right = [], []
        for tier in tiers[:-1]:
            left.append(tier[at - 1] if at & 1 else "")
            right.append(tier[at + 1] if not at & 1 and at + 1 < len(tier) else "")
            at >>= 1
        left.extend(above["left"])
        right.extend(above["right"])
        for before, after in zip(left, right, strict=True):
            digest = _hash(before + digest + after)
        lefts.append(left)
        rights.append(right)
        folded.append(digest)
    return nodes.assign(subroot=above["subroot"], root=above["root"], left=lefts, right=rights, folded_root=folded)


NODE = "tree long, place long, size long, digest string"
PROOF = "subroot string, root string, left array<string>, right array<string>, folded_root string"


def _placed(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Adds `tree` (a number for the group), `place` (from 0, by `order` within the group) and `size`
    (the group's rows). A group may span any number of partitions."""
    keys = [F.col(c) for c in (group, *order)]
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("at", ROW_BITS).alias("part")
    runs = rows.groupBy(part, group).agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("part").alias("part_"), F.col(group).alias("group_"), F.min("start").over(whole).alias("tree"),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("start")).alias("shift"),
        F.sum("n").over(whole).alias("size"))
    same = (part == F.col("part_")) & F.col(group).eqNullSafe(F.col("group_"))
    return rows.join(runs, same).withColumn("place", F.col("at") + F.col("shift")).drop(
        "at", "part_", "group_", "shift")


def _climb(leaves: DataFrame, depth: int) -> list[DataFrame]:
    """The nodes of all trees at every `depth`-th level, from the leaves to one top for each tree."""
    rounds = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while len(rounds) == 1 or largest > 1:
        blocks = rounds[-1].select("tree", "place", "size", "digest").groupBy(
            "tree", F.shiftright("place", depth).alias("block"))
        rounds.append(blocks.applyInPandas(lambda key, nodes: _top(key, nodes, depth), NODE).checkpoint())
        largest = -(-largest >> depth)
    return rounds


def _descend(rounds: list[DataFrame], outer: DataFrame, depth: int) -> DataFrame:
    """The leaves with their proofs, from the proofs of the tops."""
    for nodes in reversed(rounds[:-1]):
        if "claimed" not in nodes.columns:
            nodes = nodes.withColumn("claimed", F.col("digest"))
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        blocks = nodes.groupBy("tree", F.shiftright("place", depth))
        outer = blocks.cogroup(outer.groupBy("tree", "place")).applyInPandas(
            lambda inner, above: _proven(inner, above, depth), f"{fields}, {PROOF}")
    return outer


def manifest(leaves: DataFrame, group_col: str, id_col: str, leaf_col: str = "leaf",
             claimed_col: str | None = None, depth: int = DEPTH) -> DataFrame:
    """Proves each row of `leaves`, which holds the digest of a row in `leaf_col`.

    Returns id_col, group_col and leaf_col with `subroot`, `root`, the proof and `folded_root`. The
    proof's arrays `left` and `right` tell, level by level, which digest stands before and after the
    row's own; '' for none. `folded_root` is the root that the proof gives for the digest in
    `claimed_col`, and equals `root` only if that is the row's own. Null groups and ids come first; rows
    that repeat an id are ordered by digest. An empty table gives no rows. `depth` is the number of
    levels in a superblock and doesn't change the result.
    """
    kinds = {c: leaves.schema[c].dataType for c in (group_col, id_col)}
    named = leaves.select(
        F.col(f"`{group_col}`").alias("group"), F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{leaf_col}`").alias("digest"), F.col(f"`{claimed_col or leaf_col}`").alias("claimed"))
    # Python gets names as text, in which null and large numbers stay what they are.
    placed = _placed(named, "group", ["id", "digest"]).withColumns(
        {"group": F.col("group").cast("string"), "id": F.col("id").cast("string")})
    trees = _climb(placed, depth)
    groups = placed.where("place = 0").select("tree", F.col("group").cast(kinds[group_col]).alias("name"))
    subroots = trees[-1].select("tree", "digest").join(groups, "tree").select(
        F.lit(0).alias("all"), "name", "digest", F.col("tree").alias("of"))
    crown = _climb(_placed(subroots, "all", ["name"]).drop("name", "all"), depth)
    nothing = F.array().cast("array<string>")
    top = crown[-1].select("tree", "place", F.col("digest").alias("subroot"), F.col("digest").alias("root"),
                           nothing.alias("left"), nothing.alias("right"))
    tops = _descend(crown, top, depth).select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"),
        "root", "left", "right")
    return _descend(trees, tops, depth).select(
        F.col("id").cast(kinds[id_col]).alias(id_col), F.col("group").cast(kinds[group_col]).alias(group_col),
        F.col("digest").alias(leaf_col), "subroot", "root", "left", "right", "folded_root")


def proof_digest(left: Column, right: Column) -> Column:
    """One digest for a whole proof: that of its digests, level by level."""
    return F.sha2(F.array_join(F.zip_with(left, right, lambda before, after: F.concat(before, after)), ""), 256)

"""Hard negatives for training on vectors: rows of another label that score almost like a positive.

Scores are exact inner products of vectors whose components are rounded down to whole steps. They are
looked up instead of multiplied (the method of the Four Russians): the dimensions are taken in groups
of eight, and for each anchor and group a table holds the sums of all 256 subsets of its components. A
candidate's components are split into bit planes, in which the bits of a group make one byte. The
byte picks a sum from the table, and the sums are shifted by the place of their plane and added up.

Anchors and candidates are dealt into blocks of bounded size, and each pair of blocks is scored in a
task of its own, which passes on only the best few of each anchor. A first pass over the rows of the
same label finds the positives, a second one over all other rows the negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most rows, on average, in a block of candidates and of anchors.
CANDIDATES, ANCHORS = 1 << 17, 1 << 14
#: Blocks of candidates for each core, so that few rows keep all cores busy too.
BLOCKS_PER_CORE = 4
#: Anchors whose tables are held at once.
TABLES = 64
GROUP = 8
LARGEST = 1 << 62


def whole_steps(vectors: list[np.ndarray], width: int, scale: float) -> np.ndarray:
    """The components times `scale`, rounded down, with zeros up to `width` dimensions."""
    steps = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(steps, vectors, strict=True):
        scaled = np.floor(scale * np.asarray(vector, dtype=np.float64))
        row[:len(vector)] = np.clip(scaled, -LARGEST, LARGEST).astype(np.int64)
    return steps


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """[group, subset, anchor]: for every subset of a group's dimensions the sum of an anchor's
    components, where bit i of the subset's number stands for dimension i."""
    parts = anchors.T.reshape(-1, GROUP, len(anchors)).astype(kind)
    sums = np.zeros((len(parts), 1 << GROUP, len(anchors)), dtype=kind)
    for i in range(GROUP):
        sums[:, 1 << i:2 << i] = sums[:, :1 << i] + parts[:, i, None]
    return sums


def bit_planes(candidates: np.ndarray) -> np.ndarray:
    """[plane, group, candidate]: the bits of a plane, packed to a byte for each group. The last plane
    holds the sign in two's complement."""
    most = int(np.abs(candidates).max(initial=0)).bit_length() + 1
    parts = candidates.reshape(len(candidates), candidates.shape[1] // GROUP, GROUP)
    return np.stack([np.packbits((parts >> plane & 1).astype(np.uint8), axis=2, bitorder="little")[..., 0].T
                     for plane in range(most)])


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """[candidate, anchor]: the scores, from the anchors' tables and the candidates' planes."""
    total = np.zeros((planes.shape[2], sums.shape[2]), dtype=sums.dtype)
    found = np.empty_like(total)
    for plane in reversed(range(len(planes))):
        total <<= 1
        for group, table in enumerate(sums):
            np.take(table, planes[plane, group], axis=0, out=found, mode="clip")
            if plane == len(planes) - 1:
                total -= found
            else:
                total += found
    return total


def _once(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows by ascending id, each id once."""
    if rows["id"].duplicated().any():
        rows = rows.assign(bytes=[v.tobytes() for v in rows["vector"]]).sort_values(["label", "bytes"])
    return rows.sort_values("id", kind="stable").drop_duplicates("id").reset_index(drop=True)


def _scored(anchors: pd.DataFrame, candidates: pd.DataFrame, same: bool,
            scale: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(anchor, candidates, scores) for each anchor of a block: the candidates of the same label, or of
    the others, from the best score down, ties by id."""
    width = max((len(v) for side in (anchors, candidates) for v in side["vector"]), default=0)
    width = max(GROUP, -(-width // GROUP) * GROUP)
    ours = whole_steps(list(anchors["vector"]), width, scale)
    theirs = whole_steps(list(candidates["vector"]), width, scale)
    most = width * int(np.abs(ours).max(initial=0)) * 2 * int(np.abs(theirs).max(initial=0))
    planes, kind = bit_planes(theirs), np.int32 if most < 1 << 31 else np.int64
    for label, members in anchors.groupby("label").indices.items():
        partners = np.flatnonzero((candidates["label"] == label).to_numpy() == same)
        if not len(partners):
            continue
        chosen = planes[:, :, partners]
        for low in range(0, len(members), TABLES):
            some = members[low:low + TABLES]
            scores = inner_products(subset_sums(ours[some], kind), chosen)
            for anchor, column in zip(some, scores.T.astype(np.int64), strict=True):
                order = np.argsort(-column, kind="stable")
                yield anchor, partners[order], column[order]


def _positives(anchors: pd.DataFrame, candidates: pd.DataFrame, scale: float, most: int) -> pd.DataFrame:
    anchors, candidates = _once(anchors), _once(candidates)
    ids, names, found = candidates["id"].to_numpy(), anchors["id"].to_numpy(), []
    for anchor, partners, scores in _scored(anchors, candidates, True, scale):
        best = [(names[anchor], ids[p], s) for p, s in zip(partners[:most + 1], scores[:most + 1], strict=True)
                if ids[p] != names[anchor]]
        found.extend(best[:most])
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])


def _negatives(anchors: pd.DataFrame, candidates: pd.DataFrame, scale: float, most: int, low: int,
               high: int) -> pd.DataFrame:
    anchors, candidates = _once(anchors), _once(candidates)
    ids, names, found = candidates["id"].to_numpy(), anchors["id"].to_numpy(), []
    for anchor, partners, scores in _scored(anchors, candidates, False, scale):
        for positive in anchors["positives"][anchor]:
            target = int(positive["positive_score"])
            start = int(np.searchsorted(-scores, -(high * target // 100)))
            for at in range(start, min(start + most, len(scores))):
                if 100 * int(scores[at]) < low * target:
                    break
                found.append((names[anchor], positive["positive_id"], target, ids[partners[at]], scores[at]))
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _best(found: DataFrame, keys: list[str], partner: str, most: int) -> DataFrame:
    """The best `most` partners of each key, numbered by `rank`."""
    order = Window.partitionBy(*keys).orderBy(F.col(f"{partner}_score").desc(), f"{partner}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, scale: float = 256.0) -> DataFrame:
    """For each row where `anchor` is true, its best positives and the negatives close to each.

    The positives are the `positives` rows of the anchor's label with the highest scores; the negatives
    of a positive are the best `negatives` rows of other labels whose scores lie between `low` and
    `high` percent of the positive's. Ties go to the smaller id. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part. Of rows
    that repeat an id, that with the smallest label and vector does. Missing dimensions count as 0.
    Scores are exact as long as they fit a 64-bit integer.
    """
    vector, kind = F.col(f"`{vector_col}`"), rows.schema[id_col].dataType.simpleString()
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("label"), vector.alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & vector.isNotNull() & finite)
    counted = usable.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors")).first()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    columns = max(BLOCKS_PER_CORE * cores, -(-counted.rows // CANDIDATES))
    lines = max(1, -(-counted.anchors // ANCHORS))

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    candidates = usable.select("id", "label", "vector", every(lines).alias("line"), block(columns).alias("column"))
    candidates = candidates.groupBy("line", "column")
    anchors = usable.where("anchor").drop("anchor")

    def dealt(side: DataFrame):
        # New column names, as both sides of the cogroup come from the same rows.
        side = side.toDF(*side.columns)
        return side.select("*", block(lines).alias("line"), every(columns).alias("column")).groupBy("line", "column")

    pair = f"anchor_id {kind}, positive_id {kind}, positive_score long"
    near = dealt(anchors).cogroup(candidates).applyInPandas(
        lambda ours, theirs: _positives(ours, theirs, scale, positives), pair)
    of_anchor = _best(near, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = dealt(anchors.join(of_anchor, "id")).cogroup(candidates).applyInPandas(
        lambda ours, theirs: _negatives(ours, theirs, scale, negatives, low, high),
        f"{pair}, negative_id {kind}, negative_score long")
    return _best(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

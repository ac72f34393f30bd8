"""Line deduplication, the dataset manifest and hard negatives against plain Python. All rows are made up
for the tests."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ontograde.llm import hard_negatives, line_dedup, merkle

CAPITALS = {c: c + 32 for c in range(65, 91)}


def line_key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(CAPITALS)


def test_shared_lines_stay_in_the_last_document_only(spark):
    rng = random.Random(1)
    shared = ["A common line that is certainly long enough to count %d" % i for i in range(6)] + ["short", "", "é" * 40]
    rows = [(i, "\n".join(rng.choice([" ", "\t", ""]) + rng.choice([str.upper, str])(rng.choice(shared))
                          for _ in range(rng.randint(0, 9)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\n\n"), (63, (shared[0] + "\n") * 3000)]
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(line_key(line)) >= 40:
                holders[line_key(line)].add(i)
    expected = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [s for s in lines if len(holders[line_key(s)]) < 5 or max(holders[line_key(s)]) == i]
        expected[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, keep string")
    found = line_dedup.keep_bitmaps(docs).withColumn("kept", line_dedup.kept_text(F.col("text"), F.col("keep")))
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in found.collect()} == expected
    assert line_dedup.keep_bitmaps(docs.limit(0)).count() == 0


def test_lines_of_repeated_and_unnamed_rows(spark):
    line = "a line that several rows with odd ids hold, long enough"
    rows = [(None, line), (None, line), (1, line), (1, line + "\nother"), (2, line), (3, line)]
    found = line_dedup.keep_bitmaps(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_dropped) for r in found) == [(0, 1), (0, 1), (1, 1), (1, 1), (2, 1), (3, 0)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tiers(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


@pytest.mark.parametrize("depth", [1, 2, 12])
def test_manifest_equals_a_tree_built_in_one_place(spark, depth):
    rng = random.Random(depth)
    rows = [(i, rng.choice([None, "a", "b", "c"]), sha(str(i))) for i in range(45)] + [(None, "d", sha("x")), (99, "z", sha("y"))]
    rng.shuffle(rows)
    leaves = spark.createDataFrame([(*r, sha("changed") if r[0] == 7 else r[2]) for r in rows],
                                   "key long, root string, leaf string, claimed string")
    found = merkle.manifest(leaves.withColumnRenamed("root", "part"), "part", "key", "leaf", "claimed", depth).collect()
    names = sorted({r[1] for r in rows}, key=lambda n: (n is not None, n or ""))
    trees = {n: tiers([r[2] for r in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]) if r[1] == n]) for n in names}
    root = tiers([trees[n][-1][0] for n in names])[-1][0]
    assert len(found) == len(rows)
    for r in found:
        assert (r.subroot, r.root) == (trees[r.part][-1][0], root)
        digest = r.leaf
        for left, right in zip(r.left, r.right, strict=True):
            digest = sha(left + digest + right)
        assert digest == root and (r.folded_root == root) == (r.key != 7)


def test_leaf_digest_and_empty_manifest(spark):
    row = spark.createDataFrame([(1, None, "é")], "a int, b string, c string")
    assert row.select(merkle.leaf_digest([F.col(c) for c in "abc"])).first()[0] == sha("1:1-2:é")
    empty = spark.createDataFrame([], "part string, key long, leaf string")
    assert merkle.manifest(empty, "part", "key").count() == 0


def expected_negatives(rows, positives=5, negatives=3):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, vector, label in usable:
        if anchor % 3:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, other) for i, v, other in usable)
        near = [(i, -s) for s, i, other in scored if other == label and i != anchor][:positives]
        for i, score in near:
            hard = [(j, -s) for s, j, other in scored if other != label and 50 * score <= -100 * s <= 95 * score]
            out |= {(anchor, i, rank, j, score, s) for rank, (j, s) in enumerate(hard[:negatives], 1)}
    return out


def test_hard_negatives_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=11) * 0.3 + 0.2], int(rng.integers(3))) for i in range(90)]
    rows += [(i, rows[3][1], i % 3) for i in range(90, 110)]
    rows += [(110, None, 1), (111, [None] * 11, 1), (112, [math.nan] * 11, 1), (113, [math.inf] * 11, 1),
             (114, rows[0][1], None), (None, rows[0][1], 1), (115, [], 1), (117, [5e4, -3e5], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 3 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected_negatives(rows))
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_rows_that_repeat_an_id_count_once(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=8) * 0.2 + 0.3], i % 2) for i in range(30)]
    kinds = "vec_id long, embedding array<double>, label int"
    once = hard_negatives.hard_negatives(spark.createDataFrame(rows, kinds), F.lit(True)).collect()
    twice = hard_negatives.hard_negatives(spark.createDataFrame(rows * 2, kinds), F.lit(True)).collect()
    assert sorted(once) == sorted(twice) and once

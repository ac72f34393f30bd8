"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

Every text gets a 64-bit fingerprint: its word shingles are hashed, and a bit is set when it is set
in over half of the hashes. Two texts are linked when their fingerprints differ in at most
`max_distance` bits, and groups are everything reachable over links.

The index splits a fingerprint into segments and enumerates the small Hamming ball of values within
each segment. An entry's key is the whole fingerprint with that one segment exchanged, so that a
lookup also has to agree on the other segments: a large group of near copies that shares a segment
meets in many small entries instead of one crowded bucket, and its members are never paired with
each other. Of two fingerprints up to `max_distance` apart, one's ball reaches a value in the
other's. The members of an entry are linked to one of them once the complete distance is verified.
Equal fingerprints are grouped first, so exact copies cost one index row however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontograde.llm.shingles import slices
from ontograde.operators.groups import connected_components

BITS = 64
SEGMENTS = 2
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
#: Shingles whose bits are counted at once: bounds the memory that one long text takes.
COUNTED = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of one text: words are runs of characters other than ASCII white space,
    with A-Z in lower case; shingles count as often as they occur. A text with fewer words than a
    shingle has one shingle, its whole word sequence; a text without words has fingerprint 0."""
    words = [w for w in (text or "").encode().translate(_SPACES).translate(_LOWER).split(b" ") if w]
    if not words:
        return 0
    line, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *(end + 1 for end in ends[:-1])]
    ends = ends[shingle_words - 1:] or ends[-1:]
    hashed, counts = xxhash.xxh64_intdigest, np.zeros(BITS, dtype=np.int64)
    for low in range(0, len(ends), COUNTED):
        spans = zip(starts[low:low + COUNTED], ends[low:low + COUNTED], strict=False)
        hashes = np.array([hashed(line[a:b], 42) for a, b in spans], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id_col, bits) for each row, where `bits` is the fingerprint as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                bits = [fingerprint(text.as_py(), shingle_words) for text in texts]
                ids = batch.column(0).slice(start, len(texts))
                signed = pa.array(np.array(bits, dtype=np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays([ids, signed], names=[id_col, "bits"])

    rows = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(hashed, f"`{id_col}` {kind}, bits long")


def _flips(most: int) -> list[tuple[int, int]]:
    """(mask, bits set) of the balls within the segments that flip up to `most` bits in all."""
    width = BITS // SEGMENTS
    ball = {0: 0}
    for segment in range(SEGMENTS):
        bits = range(segment * width, (segment + 1) * width)
        within = [sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(bits, n)]
        ball |= {m | w: (m | w).bit_count() for m in ball for w in within if (m | w).bit_count() <= most}
    return [(m - (1 << BITS) if m >> (BITS - 1) else m, n) for m, n in ball.items()]


def linked_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Edges (node, link) between the distinct fingerprints of column `bits` whose connected
    components are those of all pairs at most `max_distance` bits apart."""
    far, near = (max_distance + 1) // 2, max_distance // 2
    ball = F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.lit(n).alias("flips"))
                     for m, n in _flips(far)])
    entries = distinct.select("bits", F.explode(ball).alias("ball")).select(
        F.col("bits").bitwiseXOR(F.col("ball.mask")).alias("key"), "bits", "ball.flips"
    )
    # A member within the smaller ball is close enough to every other member of its entry.
    centre = F.min(F.when(F.col("flips") <= near, F.col("bits"))).over(Window.partitionBy("key"))
    return (
        entries.withColumn("centre", centre)
        .where(F.col("centre") != F.col("bits"))
        .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("centre"))) <= max_distance)
        .select(F.col("bits").alias("node"), F.col("centre").alias("link"))
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, max_distance: int = 3) -> DataFrame:
    """Groups the rows of `docs` whose texts are near copies.

    Returns one row per input row: the id, `fingerprint` (16 hexadecimal digits) and `component_id`,
    the smallest id that is reachable over links, which for a text without near copies is its own.
    Null and empty texts have fingerprint 0 and are linked like any other. Rows with a null id are
    kept and take part; their group is named by its smallest id, null if it has none.
    """
    marks = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    smallest = marks.groupBy("bits").agg(F.min(id_col).alias("low"))
    groups = connected_components(linked_fingerprints(smallest.select("bits"), max_distance))
    linked = smallest.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "group_id", F.coalesce("group_id", "bits")
    )
    named = linked.groupBy("group_id").agg(F.min("low").alias("component_id"))
    of_bits = linked.join(named, "group_id").select("bits", "component_id")
    return marks.join(of_bits, "bits").select(
        id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 5, max_distance: int = 3) -> DataFrame:
    """The rows of `docs` without near copies: of each group, the row with the smallest id stays.
    Of rows that repeat an id, one stays. All columns are kept as they are."""
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    seen = groups.groupBy(id_col).agg(F.min("component_id").alias("component_id"),
                                      F.count(F.lit(1)).alias("times")).checkpoint()
    copies = seen.where(F.col("component_id") != F.col(id_col)).select(id_col)
    repeated = seen.where((F.col("component_id") == F.col(id_col)) & (F.col("times") > 1)).select(id_col)
    once = docs.join(copies.unionByName(repeated), id_col, "left_anti")
    again = docs.join(repeated, id_col, "left_semi").dropDuplicates([id_col])
    return once.unionByName(again).select(docs.columns)

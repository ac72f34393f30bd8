"""Benchmark decontamination: find test items that occur inside documents, however long these are.

An item is contained in a document when at least `threshold` of the item's distinct word shingles
occur in the document. The search keeps a MinHash sketch of each item, its smallest shingle hashes.
Items are partitioned by their number of shingles, and each partition sets the sketch's length: one
more hash than an item of that size may miss and still be contained. So a document that contains an
item always holds at least one hash of its sketch, whatever the document's own length. Documents
that hold one are candidates, and their shingles are then compared with the item's, word by word.
Only letters and digits count, as quotation marks and other punctuation vary around a quoted item.

The items are sent to the tasks in blocks of bounded size, and each block is one pass over the
documents; documents are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontograde.llm.shingles import shingle_hashes, shingles_of, slices, without_marks

#: Bytes of item text that are searched for in one pass over the documents.
BLOCK_BYTES = 4 << 20
_FILTER_BITS = 22


class ItemIndex:
    """MinHash sketches and exact shingles of one block of items."""

    def __init__(self, items: list[tuple], shingle_words: int, threshold: float):
        self.size, self.threshold = shingle_words, threshold
        self.ids = [item for item, _ in items]
        texts = without_marks(pa.array([text or "" for _, text in items], pa.string()))
        self.shingles = [shingles_of(text, shingle_words) for text in texts.to_pylist()]
        rows, hashes = shingle_hashes(texts, shingle_words)
        holders: dict[int, list[int]] = defaultdict(list)
        bounds = np.searchsorted(rows, np.arange(len(items) + 1))
        for item in range(len(items)):
            ordered = np.unique(hashes[bounds[item]:bounds[item + 1]])
            for value in ordered[:self.sketch_length(len(ordered))].tolist():
                holders[value].append(item)
        self.sketch = np.array(sorted(holders), dtype=np.uint64)
        self.holders = [holders[value] for value in self.sketch.tolist()]
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[self.sketch >> np.uint64(64 - _FILTER_BITS)] = True

    def needed(self, shingles: int) -> int:
        """Shingles of an item with `shingles` that a document must hold to contain it."""
        return math.ceil(self.threshold * shingles - 1e-9)

    def sketch_length(self, shingles: int) -> int:
        """Hashes kept for an item: its size partition ends at the next power of two, and of the
        largest item in it, all but the share `threshold` may be missing."""
        largest = 1 << max(0, shingles - 1).bit_length()
        return largest - self.needed(largest) + 1

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(row, item, shingles found) of the items contained in a text column without nulls."""
        texts = without_marks(texts)
        rows, hashes = shingle_hashes(texts, self.size)
        maybe = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
        if not len(maybe):
            return
        at = np.minimum(np.searchsorted(self.sketch, hashes[maybe]), len(self.sketch) - 1)
        met = self.sketch[at] == hashes[maybe]
        candidates: dict[int, set[int]] = defaultdict(set)
        for row, place in zip(rows[maybe][met].tolist(), at[met].tolist(), strict=True):
            candidates[row].update(self.holders[place])
        for row, items in candidates.items():
            held = shingles_of(texts[row].as_py(), self.size)
            for item in sorted(items):
                found = len(self.shingles[item] & held)
                if found >= self.needed(len(self.shingles[item])):
                    yield row, item, found


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """All items with a text, in blocks of about BLOCK_BYTES."""
    items = items.select(F.col(f"`{id_col}`").alias("item"), F.col(f"`{text_col}`").cast("string").alias("text"))
    items = items.where(F.length("text") > 0)
    held = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-held // BLOCK_BYTES)
    for block in range(count):
        mine = F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block
        yield [tuple(r) for r in items.where(mine).collect()]


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text",
                    shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The items contained in each document: the document's id, the item's id (as `item_id`),
    `n_shingles` (distinct shingles of the item), `n_found` (those in the document) and
    `containment`. Null or blank documents and items match nothing; an item with fewer words than a
    shingle is found only in a document with the same word sequence. Repeated rows are all searched.
    """
    doc_kind = docs.schema[id_col].dataType.simpleString()
    item_kind = items.schema[item_id_col].dataType
    fields = f"`{id_col}` {doc_kind}, item_id {item_kind.simpleString()}, n_shingles long, n_found long"
    rows = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string"))
    context = docs.sparkSession.sparkContext
    result = docs.sparkSession.createDataFrame([], fields)
    for block in _blocks(items, item_id_col, item_text_col):
        shared = context.broadcast(ItemIndex(block, shingle_words, threshold))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                for start, texts in slices(batch.column(1)):
                    found = list(index.search(texts))
                    ids = batch.column(0).take(pa.array([start + row for row, _, _ in found], pa.int64()))
                    yield pa.RecordBatch.from_arrays([
                        ids,
                        pa.array([index.ids[item] for _, item, _ in found]).cast(item_type)
                        if found else pa.array([], item_type),
                        pa.array([len(index.shingles[item]) for _, item, _ in found], pa.int64()),
                        pa.array([n for _, _, n in found], pa.int64()),
                    ], names=[id_col, "item_id", "n_shingles", "n_found"])

        item_type = _arrow_type(item_kind)
        result = result.unionByName(rows.mapInArrow(search, fields))
    return result.withColumn("containment", F.col("n_found") / F.col("n_shingles"))


def without_items(docs: DataFrame, items: DataFrame, text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text",
                  shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of `docs` that contain none of the items, with all their columns."""
    context, at = docs.sparkSession.sparkContext, docs.columns.index(text_col)
    for block in _blocks(items, item_id_col, item_text_col):
        shared = context.broadcast(ItemIndex(block, shingle_words, threshold))

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                for start, texts in slices(batch.column(at)):
                    keep[[start + row for row, _, _ in shared.value.search(texts)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def _arrow_type(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)

"""Byte-pair encoding of whole texts to token ids, and decoding back.

A text is split into words by the vocabulary's pattern, and each word's bytes are merged. For the
short words that make up nearly all text, the parts and the merge ranks of adjacent parts lie in two
plain lists: find the smallest rank, join the two parts, drop their boundary, look up the two ranks
beside it, and repeat. A scan is cheaper there than a heap. Long words (unbroken runs without white
space) use a heap over linked parts, which gives the same tokens in time that grows little faster
than their length.
"""

from __future__ import annotations

import heapq
import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies split a text into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Parts of a word up to which the ranks are scanned.
SHORT = 128
#: Words whose tokens a task remembers before it sets them aside; bounds memory, not results.
REMEMBERED = 1 << 18
_NONE = 1 << 60


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary file: printable Latin-1
    characters stand for themselves, the other bytes for the letters from U+0100 on, in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class _Words(dict):
    """Packed token ids of the words seen lately. A full table is set aside, and words found there
    come back, so only words that have become rare are merged again."""

    def __init__(self, encode):
        self.encode = encode
        self.aside = {}

    def __missing__(self, word: str) -> bytes:
        packed = self.aside.get(word)
        if packed is None:
            packed = np.array(self.encode(word.encode()), dtype="<u4").tobytes()
        if len(word) <= SHORT:
            if len(self) >= REMEMBERED:
                self.aside = dict(self)
                self.clear()
            self[word] = packed
        return packed


class Tokenizer:
    """A byte-level BPE vocabulary with its merges and special tokens."""

    def __init__(self, definition: str):
        """`definition` is the text of a tokenizer JSON file of kind BPE."""
        self.definition = definition

    def __getstate__(self):
        return {"definition": self.definition}

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    @cached_property
    def _model(self):
        held = json.loads(self.definition)
        vocab = held["model"]["vocab"]
        special = {t["content"]: t["id"] for t in held.get("added_tokens") or []}
        letters = byte_letters()
        byte_of = {letter: bytes([b]) for b, letter in enumerate(letters)}
        tokens = {i: b"".join(map(byte_of.__getitem__, t)) for t, i in vocab.items() if t not in special}
        tokens |= {i: t.encode() for t, i in special.items()}
        pairs, merged = {}, []
        for rank, merge in enumerate(held["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pairs[vocab[left], vocab[right]] = rank
            merged.append(vocab[left + right])
        return [vocab[letter] for letter in letters], pairs, merged, tokens, special

    @cached_property
    def _remembered(self) -> _Words:
        return _Words(self.merge)

    @cached_property
    def _special_pattern(self):
        names = sorted(self._model[4], key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def merge(self, word: bytes) -> list[int]:
        """The tokens of one word."""
        singles, pairs, merged, _, _ = self._model
        parts = [singles[b] for b in word]
        if len(parts) > SHORT:
            return self._merge_long(parts)
        ranks = [pairs.get(pair, _NONE) for pair in zip(parts, parts[1:], strict=False)]
        while ranks and (low := min(ranks)) != _NONE:
            at = ranks.index(low)
            parts[at:at + 2] = [merged[low]]
            del ranks[at]
            if at:
                ranks[at - 1] = pairs.get((parts[at - 1], parts[at]), _NONE)
            if at < len(ranks):
                ranks[at] = pairs.get((parts[at], parts[at + 1]), _NONE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        _, pairs, merged, _, _ = self._model
        end = len(parts)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        heap = [(pairs[p], at) for at, p in enumerate(zip(parts, parts[1:], strict=False)) if p in pairs]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            right = after[at]
            if right >= end or parts[at] < 0 or pairs.get((parts[at], parts[right])) != rank:
                continue  # one of the two parts has changed since
            parts[at], parts[right] = merged[rank], -1
            after[at] = after[right]
            if after[at] < end:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < end:
                    again = pairs.get((parts[left], parts[after[left]]))
                    if again is not None:
                        heapq.heappush(heap, (again, left))
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as packed little-endian unsigned 32-bit integers. A special
        token's own text becomes that token."""
        words = self._remembered
        if self._special_pattern is None:
            return b"".join(map(words.__getitem__, WORDS.findall(text)))
        packed = []
        for at, piece in enumerate(self._special_pattern.split(text)):
            if at % 2:
                packed.append(self._model[4][piece].to_bytes(4, "little"))
            else:
                packed.extend(map(words.__getitem__, WORDS.findall(piece)))
        return b"".join(packed)

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids; bytes that are not UTF-8 become replacement characters."""
        tokens = self._model[3]
        ids = np.frombuffer(packed, dtype="<u4").tolist()
        return b"".join(map(tokens.__getitem__, ids)).decode("utf-8", "replace")


class TokenColumns:
    """Column expressions that encode texts and decode tokens with one vocabulary, which every
    executor receives once. Null texts count as empty; null token columns decode to empty text."""

    def __init__(self, spark: SparkSession, path: str):
        shared = spark.sparkContext.broadcast(Tokenizer.from_file(path))

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            return pa.array([shared.value.encode(t.as_py() or "") for t in texts], pa.binary())

        @F.arrow_udf("string")
        def decode(tokens: pa.Array) -> pa.Array:
            return pa.array([shared.value.decode(t.as_py() or b"") for t in tokens], pa.string())

        @F.arrow_udf("ids binary, text string")
        def both(texts: pa.Array) -> pa.Array:
            ids = [shared.value.encode(t.as_py() or "") for t in texts]
            return pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), pa.array(map(shared.value.decode, ids), pa.string())],
                names=["ids", "text"])

        # Marked so that Spark evaluates them once where a result is used several times.
        self._encode, self._both = encode.asNondeterministic(), both.asNondeterministic()
        self._decode = decode

    def encode(self, text: Column) -> Column:
        """Packed token ids (little-endian unsigned 32-bit integers) of a text column."""
        return self._encode(text.cast("string"))

    def decode(self, tokens: Column) -> Column:
        """The text of a column of packed token ids."""
        return self._decode(tokens)

    def round_trip(self, text: Column) -> Column:
        """A struct of `ids`, the packed token ids of a text column, and `text`, what they decode to.
        One Python worker does both, which holds the vocabulary once."""
        return self._both(text.cast("string"))

"""Word shingles of whole texts, hashed in bulk over Arrow buffers.

A word is a run of bytes other than the ASCII white space characters; A-Z are lower-cased. A
shingle is `size` successive words of one text. A text with fewer words has one shingle, its whole
word sequence; a text without words has none. Equal word sequences give equal 64-bit hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once, unless a single text is longer: bounds a task's memory.
SLICE_BYTES = 1 << 20

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_MARKS = r"[^\pL\pM\pN\x20\x09-\x0D]+"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def without_marks(texts: pa.Array) -> pa.Array:
    """Texts without punctuation and other marks; words of marks alone vanish."""
    return pc.replace_substring_regex(texts, _MARKS, "")


def words_of(text: str | None) -> list[str]:
    """The lower-cased words of one text, the same words that `shingle_hashes` sees."""
    return WORD.findall((text or "").encode().translate(_LOWER.tobytes()).decode())


def shingles_of(text: str | None, size: int) -> set[tuple[str, ...]]:
    """The distinct shingles of one text as word tuples, for exact comparison."""
    words = words_of(text)
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Successive parts of a text column of about `limit` bytes, with the row each starts at."""
    if pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.string())
    texts = texts.fill_null("")
    _, offsets = _buffers(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(len(texts), max(start + 1, stop))
        yield start, texts.slice(start, stop - start)
        start = stop


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return held[offsets[0]:offsets[-1]], offsets - offsets[0]


def _tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, up to `length`."""
    global _powers, _inverses
    if len(_powers) <= length:
        factors = np.full(2 * length + 1, _BASE, dtype=np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors, dtype=np.uint64)
        factors[1:] = _INVERSE
        _inverses = np.cumprod(factors, dtype=np.uint64)
    return _powers, _inverses


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly over all 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every shingle of a text column without nulls, repeats included, in order."""
    data, offsets = _buffers(texts)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    gap = _SPACE[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    start = np.flatnonzero(~gap & (first[:-1] | np.concatenate(([True], gap[:-1]))))
    end = np.flatnonzero(~gap & (first[1:] | np.concatenate((gap[1:], [True])))) + 1
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    powers, inverses = _tables(len(data) + size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    word = mix((sums[end] - sums[start]) * inverses[start])
    row = np.searchsorted(offsets, start, side="right") - 1
    total, inside = word.copy(), np.ones(len(word), dtype=bool)
    for step in range(1, size):
        reach = max(0, len(word) - step)
        inside = np.zeros(len(word), dtype=bool)
        inside[:reach] = row[:reach] == row[step:]
        total[:reach] += np.where(inside[:reach], word[step:], np.uint64(0)) * powers[step]
    opening = np.concatenate(([True], row[1:] != row[:-1]))
    keep = inside | opening
    return row[keep], mix(total[keep])

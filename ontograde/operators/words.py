"""A Bloom filter of words that tells, inside any expression, which texts can't contain a phrase."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontograde.functions.text import tokens

#: Bits of a filter. Each word sets two; the filter stays small however many words there are, and only lets
#: more foreign words pass when there are very many.
BITS = 1 << 20
WORD_BITS = 64


def _places(word: Column) -> list[Column]:
    return [F.pmod(F.xxhash64(*key), F.lit(BITS)) for key in ((word,), (F.lit(1), word))]


@dataclass(frozen=True)
class WordFilter:
    """The first words of a set of phrases, the most words that one of the phrases has, and whether one
    starts with a number."""

    bits: tuple[int, ...]
    longest: int
    has_numbers: bool

    @classmethod
    def of(cls, phrases: DataFrame) -> WordFilter:
        """Reads `phrases` (tokens_text, n_tokens) once; the driver gets at most BITS / 64 numbers."""
        first = F.substring_index("tokens_text", " ", 1)
        set_bits = phrases.select("n_tokens", first.rlike("^[0-9]+$").alias("is_number"),
                                  F.explode(F.array(*_places(first))).alias("place"))
        words = set_bits.groupBy(F.expr(f"place div {WORD_BITS}").alias("at")).agg(
            F.expr(f"bit_or(shiftleft(1L, cast(place % {WORD_BITS} as int)))").alias("bits"),
            F.max("n_tokens").alias("longest"), F.bool_or("is_number").alias("has_number")).collect()
        bits = [0] * (BITS // WORD_BITS)
        for row in words:
            bits[row["at"]] = row.bits
        return cls(tuple(bits), max((row.longest for row in words), default=0),
                   any(row.has_number for row in words))

    def may_start(self, word: Column) -> Column:
        """False only for words that start no phrase."""
        # A folded constant: the text is parsed once for each query.
        bits = F.split(F.lit(",".join(map(str, self.bits))), ",").cast("array<bigint>")
        held = [F.getbit(F.get(bits, F.floor(place / WORD_BITS).cast("int")), (place % WORD_BITS).cast("int"))
                for place in _places(word)]
        return (held[0] == 1) & (held[1] == 1)

    def may_match(self, text: Column) -> Column:
        """False only for texts in which no phrase occurs."""
        return F.coalesce(F.exists(tokens(text), self.may_start), F.lit(False))

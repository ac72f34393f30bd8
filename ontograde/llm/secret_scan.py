"""Secret scans: find credentials in texts by their form and by their randomness.

Known forms (assignments to password-like names, access keys, long hexadecimal strings) are found by
pattern. Other secrets only look random: for every class of characters that keys are written in, a
window slides along each candidate string and its Shannon entropy is kept up to date from the counts
of the character that enters and the one that leaves. Stretches above the class's threshold are
reported, unless the string is on the allow list of well-known harmless forms.

Everything is computed within the row by Spark's own functions; no row leaves its partition.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
#: Kinds of spans, in the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "entropy"]
SPAN = "struct<start:long,rank:int,end:long,kind:string>"


@dataclass(frozen=True)
class CharacterClass:
    """Candidate strings of one alphabet, and the entropy in bits above which a window is a secret."""

    alphabet: str
    candidate: str
    window: int
    threshold: float
    #: Whether paths and names made of words can be written in this alphabet; see `MIXED_SHARE`.
    words: bool = False


_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LETTERS = _CAPITALS + _SMALL
#: Hexadecimal digits in capitals and in small letters, keys in one letter case that hold other letters
#: too, and keys that mix both cases. 32 or more small hexadecimal digits are a known form.
CLASSES = [
    CharacterClass("0123456789ABCDEF", r"(?<![0-9A-Za-z])(?=[A-F]*[0-9])(?=[0-9]*[A-F])[0-9A-F]{24,}(?![0-9A-Za-z])",
                   24, 3.0),
    CharacterClass("0123456789abcdef", r"(?<![0-9A-Za-z])(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{24,31}(?![0-9A-Za-z])",
                   24, 2.8),
    CharacterClass(_SMALL + "0123456789", r"(?<![0-9A-Za-z])(?=[a-z]*[0-9])(?=[0-9a-f]*[g-z])[0-9a-z]{24,}(?![0-9A-Za-z])",
                   24, 3.5),
    CharacterClass(_CAPITALS + "0123456789", r"(?<![0-9A-Za-z])(?=[A-Z]*[0-9])(?=[0-9A-F]*[G-Z])[0-9A-Z]{24,}(?![0-9A-Za-z])",
                   24, 3.5),
    CharacterClass(_LETTERS + "0123456789+/_-",
                   r"(?<![\w+/-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[\w+/-]{24,}",
                   24, 3.9, words=True),
]
#: Characters of the shortest secret: shorter values, and shorter rests beside known forms, are none.
LEAST = 8
#: Forms that look random but are no secrets: placeholders, identifiers, counted-up alphabets.
ALLOWED = [
    r"(?i)example|sample|placeholder|changeme|x{6}",
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"(?i)0123456789|abcdefghij",
]
#: Words as they stand in addresses, paths and class names, numbers of their own, and what joins them.
WORDS = r"[A-Z]?[a-z]{3,}|[A-Z]{4,}|(?<![A-Za-z0-9])(?:[A-Za-z]{1,3}|[0-9]+)(?![A-Za-z0-9])|[/_-]"
#: A string is harmless when less than this share of it lies outside such words. Of random keys of 40
#: characters 99 % have more, of file paths and class names hardly any.
MIXED_SHARE = 0.4


def _matches(text: Column, pattern: str, keep) -> Column:
    """(start, end, value) of the successive matches of a pattern for which `keep(match, its first
    group, if it has one)` holds. Places count code points from 0; ends are exclusive."""
    found = lambda group: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), found(0).alias("match"),
        found(min(1, re.compile(pattern).groups)).alias("group"),
    )
    kind = "array<struct<start:long,end:long,value:string>>"

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        span = F.array(F.struct(start.alias("start"), end.alias("end"), part["match"].alias("value")))
        wanted = part["match"].isNotNull() & keep(part["match"], part["group"])
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(wanted, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(kind).alias("spans"))
    spans = F.aggregate(parts, start, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(kind))


def _merged(spans: Column) -> Column:
    """(start, end) of spans in order of their start, with those that overlap or touch made one."""

    def merge(done: Column, s: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.concat(F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
            last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))))
        fresh = F.array(F.struct(s["start"].alias("start"), s["end"].alias("end")))
        return F.when((F.size(done) > 0) & (last["end"] >= s["start"]), longer).otherwise(F.concat(done, fresh))

    return F.aggregate(spans, F.array().cast("array<struct<start:long,end:long>>"), merge)


def _outside(spans: Column, known: Column) -> Column:
    """(start, end) of the parts of `spans` that no known span covers, if they are long enough."""
    taken = F.transform(F.array(_merged(F.array_sort(known))), lambda k: F.arrays_zip(
        F.concat(F.array(F.lit(0).cast("long")), F.transform(k, lambda s: s["end"])).alias("low"),
        F.concat(F.transform(k, lambda s: s["start"]), F.array(F.lit(2**62))).alias("high")))
    parts = F.transform(taken, lambda gaps: F.flatten(F.transform(spans, lambda s: F.filter(
        F.transform(gaps, lambda g: F.struct(
            F.greatest(s["start"], g["low"]).alias("start"), F.least(s["end"], g["high"]).alias("end"))),
        lambda part: part["end"] - part["start"] >= LEAST))))
    return F.when((F.size(spans) == 0) | (F.size(known) == 0), spans).otherwise(F.get(parts, F.lit(0)))


def _named(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end"),
        F.lit(kind).alias("kind"),
    ))


def random_stretches(value: Column, cls: CharacterClass) -> Column:
    """(start, end) of the stretches of a string whose windows' entropy exceeds the threshold.

    The state holds the count of every character of the class in the current window and the sum of
    count * log2(count), which each step corrects for the two characters that change."""
    size, kind = cls.window, "array<struct<start:long,end:long>>"
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(cls.alphabet), c))
    moves = F.arrays_zip(codes.alias("into"), F.concat(F.array_repeat(F.lit(0), size), codes).alias("out"))
    weight = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))

    def step(s: Column, move: Column) -> Column:
        into, out = move["into"], move["out"]
        more, less = F.get(s["counts"], into - 1), F.coalesce(F.get(s["counts"], out - 1), F.lit(0))
        same = into == out
        total = F.when(same, s["total"]).otherwise(
            s["total"] + weight(more + 1) - weight(more) + weight(less - 1) - weight(less))
        counts = F.when(same, s["counts"]).otherwise(F.transform(
            s["counts"], lambda n, i: n + F.when(i == into - 1, 1).when(i == out - 1, -1).otherwise(0)))
        return F.struct((s["at"] + 1).alias("at"), counts.alias("counts"), total.alias("total"),
                        s["spans"].alias("spans"))

    def joined(s: Column) -> Column:
        low, last = s["at"] - size, F.element_at(s["spans"], -1)
        fresh = F.array(F.struct(low.alias("start"), s["at"].alias("end")))
        touches = (F.size(s["spans"]) > 0) & (F.get(s["spans"], F.size(s["spans"]) - 1)["end"] >= low)
        longer = F.concat(F.slice(s["spans"], F.lit(1), F.size(s["spans"]) - 1),
                          F.array(F.struct(last["start"].alias("start"), s["at"].alias("end"))))
        high = (s["at"] >= size) & (F.log2(F.lit(float(size))) - s["total"] / size >= cls.threshold)
        spans = F.when(~high, s["spans"]).when(touches, longer).otherwise(F.concat(s["spans"], fresh))
        return F.struct(s["at"].alias("at"), s["counts"].alias("counts"), s["total"].alias("total"),
                        spans.alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array_repeat(F.lit(0), len(cls.alphabet)).alias("counts"),
                     F.lit(0.0).alias("total"), F.array().cast(kind).alias("spans"))
    real = F.filter(moves, lambda move: move["into"].isNotNull())
    return F.aggregate(real, start, lambda s, move: F.element_at(
        F.transform(F.array(step(s, move)), joined), 1), lambda s: s["spans"])


def _entropy_spans(text: Column, cls: CharacterClass, allowed: list[str]) -> Column:
    harmless = "|".join(f"(?:{form})" for form in allowed) or "(?!)"

    def suspicious(match: Column, group: Column) -> Column:
        mixed = F.length(F.regexp_replace(match, WORDS, "")) >= MIXED_SHARE * F.length(match)
        return ~match.rlike(harmless) & mixed if cls.words else ~match.rlike(harmless)

    candidates = _matches(text, cls.candidate, suspicious)
    return F.flatten(F.transform(candidates, lambda c: F.transform(
        random_stretches(c["value"], cls),
        lambda s: F.struct((c["start"] + s["start"]).alias("start"), (c["start"] + s["end"]).alias("end")),
    )))


def find_secrets(docs: DataFrame, text_col: str = "text", spans_col: str = "secrets",
                 allowed: list[str] | None = None) -> DataFrame:
    """Adds the secrets of each whole text as an array of (start, rank, end, kind), ordered by start
    and then by kind. Places count code points from 0 and ends are exclusive.

    Kinds: `assign` (a value of 8 or more characters given to a password-like name), `access` (an
    access key id), `hex` (32 or more hexadecimal digits) and `entropy` (random-looking strings, or what
    of them lies outside the other spans). Null and empty texts have none. `allowed` replaces the patterns
    of harmless strings, which only concern `entropy`; strings made mostly of words never count there. A column named `spans_col` is replaced.
    """
    allowed = ALLOWED if allowed is None else allowed
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    own = [F.col(f"`{c}`") for c in docs.columns if c != spans_col]
    always = lambda match, group: F.lit(True)
    found = docs.select(*own, text.alias("__text")).select(
        *own,
        F.concat(
            _named(_matches(F.col("__text"), ASSIGN, lambda match, group: F.length(group) >= LEAST), "assign"),
            _named(_matches(F.col("__text"), "AKIA[A-Z0-9]{12,}", always), "access"),
            _named(_matches(F.col("__text"), "(?<![0-9a-f])[0-9a-f]{32,}", always), "hex"),
        ).alias("__known"),
        _merged(F.array_sort(F.concat(*[_entropy_spans(F.col("__text"), cls, allowed) for cls in CLASSES])))
        .alias("__random"),
    )
    rest = _named(_outside(F.col("__random"), F.col("__known")), "entropy")
    spans = F.array_sort(F.concat("__known", rest))
    return found.select(*own, spans.cast(f"array<{SPAN}>").alias(spans_col))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The rows of `docs` with each secret in the text replaced by `mark`; overlapping secrets share
    one mark, and texts without secrets stay as they are. All other columns are kept."""
    spans, text = F.col("__secrets"), F.col(f"`{text_col}`").cast("string")
    found = find_secrets(docs, text_col, "__secrets").withColumn(
        "__merged", F.when(F.size(spans) > 0, _merged(spans)))
    gaps = F.arrays_zip(
        F.concat(F.array(F.lit(0).cast("long")), F.transform("__merged", lambda s: s["end"])).alias("low"),
        F.transform("__merged", lambda s: s["start"]).alias("high"),
    )
    piece = lambda g: F.substring(text, (g["low"] + 1).cast("int"), F.coalesce(
        g["high"] - g["low"], F.length(text).cast("long")).cast("int"))
    clean = F.when(F.col("__merged").isNull(), text).otherwise(F.array_join(F.transform(gaps, piece), mark))
    return found.select(*[clean.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])

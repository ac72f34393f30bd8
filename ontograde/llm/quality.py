"""Quality rules for texts: bad lines go first, then documents that lose too much.

Sentences may run over line breaks, so each paragraph (successive lines that aren't blank) should
hold the end of a sentence, in the marks of any script, or a marked heading or list item; else all its
lines fail. Otherwise each line is judged on its own: it should not shout, nor be navigation (menus and
tables of links, told by their separators and symbols) or boilerplate (lines made up largely of phrases
of notices and page furniture; articles may mention them). Failing lines
are removed. A document is rejected when it fails a base rule on its whole text, or when the lines
removed hold too much of it.

Everything is computed within the row by Spark's own functions; no row leaves its partition.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
BLANK_LINES = r"\n[\x20\x09-\x0D]*\n"
SYMBOLS = "[#*$%&|<>]"
#: Code points that end sentences: Unicode's sentence terminals, then colons, semicolons, ellipses and
#: the Tibetan and Khmer marks, then the letters of Thai and Lao, which write no such marks.
SENTENCE_ENDS = (
    "21 2E 3F 589 61D-61F 6D4 700-702 7F9 837 839 83D-83E 964-965 104A-104B 1362 1367-1368 166E 1735-1736 "
    "1803 1809 1944-1945 1AA8-1AAB 1B5A-1B5B 1B5E-1B5F 1B7D-1B7E 1C3B-1C3C 1C7E-1C7F 203C-203D 2047-2049 "
    "2E2E 2E3C 2E53-2E54 3002 A4FF A60E-A60F A6F3 A6F7 A876-A877 A8CE-A8CF A92F A9C8-A9C9 AA5D-AA5F "
    "AAF0-AAF1 ABEB FE52 FE56-FE57 FF01 FF0E FF1F FF61 10A56-10A57 10F55-10F59 10F86-10F89 11047-11048 "
    "110BE-110C1 11141-11143 111C5-111C6 111CD 111DE-111DF 11238-11239 1123B-1123C 112A9 1144B-1144C "
    "115C2-115C3 115C9-115D7 11641-11642 1173C-1173E 11944 11946 11A42-11A43 11A9B-11A9C 11C41-11C42 "
    "11EF7-11EF8 16A6E-16A6F 16AF5 16B37-16B38 16B44 16E98 1BC9F 1DA88 "
    "3A 3B 37E 61B 2026 FF1A FF1B F0D-F11 17D4-17D5 E01-E2E E81-EAE"
)
SENTENCE_END = "[" + re.sub(r"(\w+)", r"\\x{\1}", SENTENCE_ENDS).replace(" ", "") + "]"
#: Phrases of notices and page furniture, in lower case.
BOILERPLATE = [
    "cookie policy", "privacy policy", "terms of use", "terms of service", "enable javascript",
    "lorem ipsum", "subscribe to our", "sign up for our", "click here to", "skip to content",
]
#: A line is boilerplate when such phrases make up more than this share of its characters.
PHRASE_SHARE = 0.4
#: How headings and list items begin in plain text and Markdown.
ITEM = r"^[\x20\t]*(?:#{1,6}|[-*+\x{2022}\x{2013}]|\d{1,3}[.)])[\x20\t]+(?=\S)"
#: A line is navigation when symbols and separators make up more than this share of its characters.
SYMBOL_SHARE = 0.04
#: A document is rejected when the lines removed hold more than this share of its words' characters.
MOST_LOST = 0.3
MIN_WORDS = 50


def bad_line(line: Column, symbols: Column) -> Column:
    """Whether a line shouts or fails the navigation or boilerplate rules. `symbols` is the number of
    symbols in the whole text: without any, no line needs counting."""
    shouting = ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}\S*\s+\S*\p{Lu}")
    count = lambda part: F.regexp_count(part, F.lit(SYMBOLS))
    navigation = (symbols > 0) & (count(line) > F.length(line) * SYMBOL_SHARE) & (
        count(F.regexp_replace(line, ITEM, "")) > F.length(line) * SYMBOL_SHARE)
    initials = "".join(sorted({phrase[0] for phrase in BOILERPLATE}))
    phrases = f"(?=[{initials}])(?:{'|'.join(BOILERPLATE)})"
    rest = F.length(F.regexp_replace(F.lower(line), phrases, ""))
    boilerplate = F.lower(line).rlike(phrases) & (rest < (1 - PHRASE_SHARE) * F.length(line))
    return shouting | navigation | boilerplate


def text_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the counts and verdicts of the quality rules to each row, all computed on whole texts:

    `n_words` and `word_chars` (words are runs without ASCII white space), `n_symbols`,
    `n_dup_lines` (lines with a word that equal an earlier line), `n_repeat_words` (words within
    three-word windows that occur twice or more), `base_failed` (too few words or mostly repeats),
    `clean_text` (the text without its bad lines) and `kept`.

    Null texts count as empty and fail. Existing columns with these names are replaced.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            "clean_text", "kept"]
    own = [F.col(f"`{c}`") for c in docs.columns if c not in made]
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    lines = lambda part: F.filter(F.split(part, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    finished = F.filter(F.split("__text", BLANK_LINES, -1), lambda paragraph: paragraph.rlike(f"(?m){SENTENCE_END}|{ITEM}"))
    steps = docs.select(*own, text.alias("__text")).select(
        *own, "__text", F.array_remove(F.split("__text", SPACE, -1), "").alias("__words"),
        lines(F.col("__text")).alias("__lines"), F.flatten(F.transform(finished, lines)).alias("__finished"),
    )
    word = lambda at: F.get("__words", at)
    windows = F.slice(
        F.transform("__words", lambda w, i: F.xxhash64(w, word(i + 1), word(i + 2))),
        F.lit(1), F.greatest(F.size("__words") - 2, F.lit(0)),
    )
    steps = steps.withColumn("__windows", windows)
    placed = F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    steps = steps.withColumn("__sorted", F.when(repeats, F.sort_array(placed)))
    same = lambda e, at: e["h"].eqNullSafe(F.get("__sorted", at)["h"])
    repeated = F.filter("__sorted", lambda e, k: same(e, k - 1) | same(e, k + 1))
    starts = F.sort_array(F.transform(repeated, lambda e: e["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")),
        lambda s, i: F.struct(i.alias("last"), (s["words"] + F.least(i - s["last"], F.lit(3))).alias("words")),
        lambda s: F.when(s["last"] >= 0, s["words"]).otherwise(0),
    )
    steps = steps.select(
        *own, "__lines", "__finished",
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.regexp_count("__text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    ).withColumn("__good", F.filter("__finished", lambda line: ~bad_line(line, F.col("n_symbols"))))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    lost = F.when(F.size("__good") == F.size("__lines"), 0).otherwise(
        F.col("word_chars") - F.length(F.regexp_replace(F.array_join("__good", ""), SPACE, "")))
    # Spark would move a filter on `kept` below all the steps above, and repeat them in it. It leaves
    # filters where they are when they depend on a row's number, as this one then does.
    here = F.monotonically_increasing_id() >= 0
    return steps.withColumn("base_failed", failed).select(
        *own, *made[:6], F.array_join("__good", "\n").alias("clean_text"),
        (here & ~F.col("base_failed") & (lost <= MOST_LOST * F.col("word_chars"))).alias("kept"),
    )

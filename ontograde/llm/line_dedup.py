"""Lines that many documents share, kept in one document only.

A line's key is the line without the ASCII white space around it and with A-Z in lower case; keys of at
least `min_chars` characters count. A key found in `min_docs` documents or more loses its lines in
all of them but the one with the largest id.

Only hashes of the keys move between machines, never the lines. They are range-partitioned and sorted,
within a key by document and position, so that one pass over a sorted run sees where each document
first holds a key. Keys are cut into slices of documents, which keeps a line that a third of all
documents hold from landing in one task; a second, small table adds up the slices of each key.

The result is a keep bitmap per document, compressed to its runs of kept lines. `kept_text` applies it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ASCII white space.
SPACES = " \t\n\x0b\x0c\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Parts into which the documents that hold a key are dealt.
SLICES = 4096
#: Two hashes of a key with different seeds, 128 bits together.
KEY = ["__high", "__low"]
ROW = ["__id", "__digest"]


def lines_of(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_hashes(rows: DataFrame, min_chars: int) -> DataFrame:
    """(row, place, key, slice) of every line whose key is long enough."""
    lines = rows.select(*ROW, F.posexplode(lines_of(F.col("__text"))).alias("__place", "line"))
    bare = lines.select(*ROW, "__place", F.btrim("line", F.lit(SPACES)).alias("line")).where(
        F.length("line") >= min_chars)
    key = F.translate("line", CAPITALS, SMALL)
    return bare.select(*ROW, "__place", F.xxhash64(key).alias("__high"), F.xxhash64(F.lit(1), key).alias("__low"),
                       F.pmod(F.xxhash64(*ROW), F.lit(SLICES)).alias("__slice"))


def _dropped_places(hashes: DataFrame, min_docs: int) -> DataFrame:
    """(row, dropped): the sorted places of the lines that each document loses."""
    row = F.struct(*ROW)
    run = Window.partitionBy(*KEY, "__slice").orderBy(*[F.col(c).desc() for c in ROW], "__place")
    ordered = hashes.repartitionByRange(*KEY, "__slice").withColumn(
        "__opens", F.when(F.lag(row).over(run).eqNullSafe(row), 0).otherwise(1))
    slices = ordered.groupBy(*KEY, "__slice").agg(F.sum("__opens").alias("docs"), F.max(row).alias("last"))
    whole = Window.partitionBy(*KEY)
    shared = slices.select(
        *KEY, "__slice", F.sum("docs").over(whole).alias("docs"), F.max("last").over(whole).alias("last")
    ).where(F.col("docs") >= min_docs).drop("docs")
    lost = hashes.join(shared, [*KEY, "__slice"]).where(~row.eqNullSafe(F.col("last")))
    return lost.groupBy(*ROW).agg(F.sort_array(F.collect_set("__place")).alias("dropped"))


def _runs(dropped: Column, n_lines: Column) -> Column:
    """The runs of kept lines between the dropped places."""
    gaps = F.arrays_zip(F.concat(F.array(F.lit(-1)), dropped).alias("before"),
                        F.concat(dropped, F.array(n_lines)).alias("after"))
    runs = F.transform(gaps, lambda gap: F.struct(
        (gap["before"] + 1).alias("start"), (gap["after"] - gap["before"] - 1).alias("length")))
    return F.filter(runs, lambda run: run["length"] > 0)


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of a text that its keep bitmap marks, joined by line feeds."""
    # As an element of an array, the split text is made once and not for every run.
    kept = F.transform(F.array(lines_of(text)), lambda lines: F.flatten(F.transform(
        keep, lambda run: F.slice(lines, run["start"] + 1, run["length"]))))
    return F.array_join(kept[0], "\n")


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40,
                 min_docs: int = 5) -> DataFrame:
    """The rows of `docs` with `n_lines`, `n_dropped` and `keep`, the runs (start, length) of the
    lines that stay. Columns of these names are replaced.

    Rows that repeat an id with another text count as documents of their own, equal rows as one. A
    null id is smaller than all others.
    """
    text = F.col(f"`{text_col}`")
    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped", "keep")]
    mark = [F.col(f"`{id_col}`").alias("__id"), F.xxhash64(text).alias("__digest")]
    dropped = _dropped_places(_line_hashes(docs.select(*mark, text.alias("__text")), min_chars), min_docs)
    lost = dropped.select(*[F.col(c).alias(f"{c}_") for c in ROW], F.col("dropped").alias("__dropped"))
    same = F.col("__id").eqNullSafe(F.col("__id_")) & (F.col("__digest") == F.col("__digest_"))
    places = F.coalesce("__dropped", F.array().cast("array<int>"))
    n_lines = F.size(lines_of(text))
    return docs.select(*own, *mark).join(lost, same, "left").select(
        *own, n_lines.cast("long").alias("n_lines"), F.size(places).cast("long").alias("n_dropped"),
        _runs(places, n_lines).alias("keep"))

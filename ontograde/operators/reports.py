"""Data-quality reports built on the profile's relations.

Every report is a DataFrame plan over value histograms, dictionaries, dominant ontologies and
indicators, so it runs on the cluster at any scale. Top-k reports use a ranked window with a
`rank <= k` filter, which Spark plans as a per-partition group limit before the shuffle, so only
k rows per group and partition move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontograde.functions.text import is_blank, qcol, value_text
from ontograde.operators import columns

# Unicode-aware white space, as in "made only of white space" or "surrounding spaces".
BLANK_LIKE = r"(?U)^\s+$"
EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(value: Column) -> Column:
    """Removes leading and trailing white space, Unicode spaces, tabs and line feeds included."""
    return F.regexp_replace(value, EDGE_SPACE, "")


def normal_form(value: Column) -> Column:
    """Trimmed and lower-cased text, for comparisons that ignore case and surrounding spaces."""
    return F.lower(strip_space(value))


def count_when(cond: Column, weight: Column | None = None) -> Column:
    if weight is None:
        return F.count(F.when(cond, F.lit(1)))
    return F.coalesce(F.sum(F.when(cond, weight)), F.lit(0)).cast("long")


def null_blank_profile(frequencies: DataFrame) -> DataFrame:
    """Per batch and column of a histogram that includes NULLs: rows, nulls, empties,
    blank_like (non-empty, only white space) and distinct non-NULL values."""
    v = F.col("field_value")
    f = F.col("frequency")
    return frequencies.groupBy("ts", "field_name").agg(
        F.sum(f).cast("long").alias("rows"),
        count_when(v.isNull(), f).alias("nulls"),
        count_when(v == "", f).alias("empties"),
        count_when(v.rlike(BLANK_LIKE), f).alias("blank_like"),
        F.count(v).cast("long").alias("distinct_values"),
    )


def top_values(frequencies: DataFrame, k: int, keys: Sequence[str] = ("field_name",)) -> DataFrame:
    """The k most frequent values per group: frequency desc, then value asc (byte order)."""
    order = Window.partitionBy(*keys).orderBy(F.col("frequency").desc(), F.col("field_value"))
    return (
        frequencies.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
    )


def feed_histogram(feed: DataFrame, nonblank: bool = True, by_batch: bool = False,
                   string_only: bool = False) -> DataFrame:
    """Value histogram of a whole feed: (field_name, field_value, frequency), plus ts when
    `by_batch`. `string_only` keeps the profiled string columns."""
    names = [
        f.name for f in feed.schema.fields
        if f.name in columns.profiled_names(feed.schema)
        and (not string_only or isinstance(f.dataType, T.StringType))
    ]
    cells = columns.value_cells(feed, columns=names)
    if nonblank:
        cells = cells.where(~is_blank(F.col("field_value")))
    keys = (["ts"] if by_batch else []) + ["field_name", "field_value"]
    return cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("frequency"))


def unmatched_values(histogram: DataFrame, dictionary_keys: DataFrame,
                     keys: Sequence[str] = ("field_name", "field_value")) -> DataFrame:
    """Histogram rows with no dictionary entry."""
    return histogram.join(dictionary_keys.select(*keys).distinct(), list(keys), "left_anti")


def coverage(spark: SparkSession, frequencies: DataFrame, dictionary: DataFrame,
             dominant: DataFrame, valid: DataFrame, profiled: Sequence[str]) -> DataFrame:
    """Per profiled column of one batch: rows, non-blank rows, matched, dominant and valid rows,
    and coverage = matched / non-blank."""
    f = F.col("frequency")
    base = frequencies.groupBy("field_name").agg(
        F.sum(f).cast("long").alias("rows"),
        count_when(~is_blank(F.col("field_value")), f).alias("nonblank_rows"),
    )
    dom_keys = ["feed_name", "ts", "field_name", "ontology_uri"]
    flagged = dictionary.join(
        dominant.select(*dom_keys).withColumn("in_dominant", F.lit(True)), dom_keys, "left"
    )
    matched = flagged.groupBy("field_name").agg(
        F.sum(f).cast("long").alias("matched_rows"),
        count_when(F.col("in_dominant").isNotNull(), f).alias("dominant_rows"),
    )
    valid_rows = valid.groupBy("field_name").agg(F.sum(f).cast("long").alias("valid_rows"))
    names = spark.createDataFrame([(n,) for n in profiled], "field_name string")
    zero = F.lit(0).cast("long")
    out = (
        names.join(base, "field_name", "left")
        .join(matched, "field_name", "left")
        .join(valid_rows, "field_name", "left")
    )
    return out.select(
        "field_name",
        F.coalesce("rows", zero).alias("rows"),
        F.coalesce("nonblank_rows", zero).alias("nonblank_rows"),
        F.coalesce("matched_rows", zero).alias("matched_rows"),
        F.coalesce("dominant_rows", zero).alias("dominant_rows"),
        F.coalesce("valid_rows", zero).alias("valid_rows"),
        F.when(
            F.col("nonblank_rows") > 0,
            F.coalesce("matched_rows", zero) / F.col("nonblank_rows"),
        ).cast("double").alias("coverage"),
    )


def partial_reasons(partial: DataFrame, dictionary: DataFrame, dominant: DataFrame) -> DataFrame:
    """Why each partial match is not valid: minority_ontology, synonym, case_or_space or
    inside_longer_text (the first that applies)."""
    keys = ["feed_name", "ts", "field_name", "field_value"]
    p = partial.withColumnRenamed("processing_dttm", "ts").select(*keys)
    dom = dominant.select(
        "feed_name", "ts", "field_name", F.col("ontology_uri").alias("dominant_uri")
    )
    rows = p.join(dictionary, keys).join(dom, ["feed_name", "ts", "field_name"], "left")
    reason = (
        F.when(~F.col("ontology_uri").eqNullSafe(F.col("dominant_uri")), "minority_ontology")
        .when(F.col("preferred_type") == "SYN", "synonym")
        .when(normal_form(F.col("field_value")) == normal_form(F.col("preferred_label")),
              "case_or_space")
        .otherwise("inside_longer_text")
    )
    return rows.select(*keys, "frequency", "preferred_type", "preferred_label", "ontology_uri",
                       "dominant_uri", reason.alias("reason"))


def row_status(batch_rows: DataFrame, valid: DataFrame, partial: DataFrame) -> DataFrame:
    """Per batch row: how many profiled cells are valid, partial, unmatched or blank.

    Rows get an id right after the scan, where partition contents and order are fixed by the
    input files, so a recomputed partition gets the same ids. Cells are joined with the batch's
    indicator values and counted back per row.
    """
    names = columns.profiled_names(batch_rows.schema)
    types = {f.name: f.dataType for f in batch_rows.schema.fields}
    cells = F.array(
        *[
            F.struct(F.lit(n).alias("field_name"),
                     value_text(qcol(n), types[n]).alias("field_value"))
            for n in names
        ]
    )
    # The id is assigned in its own projection: next to the generator it would be evaluated
    # once per generated cell instead of once per row.
    with_id = batch_rows.select(F.monotonically_increasing_id().alias("row_id"), "*")
    exploded = with_id.select("row_id", qcol("record_id"), F.inline(cells))
    status = (
        valid.select("field_name", "field_value", F.lit("valid").alias("status"))
        .unionByName(partial.select("field_name", "field_value", F.lit("partial").alias("status")))
    )
    joined = exploded.join(status, ["field_name", "field_value"], "left")
    blank = is_blank(F.col("field_value"))
    return joined.groupBy("row_id", "record_id").agg(
        count_when(blank).cast("int").alias("blank_cells"),
        count_when(~blank & (F.col("status") == "valid")).cast("int").alias("valid_cells"),
        count_when(~blank & (F.col("status") == "partial")).cast("int").alias("partial_cells"),
        count_when(~blank & F.col("status").isNull()).cast("int").alias("unmatched_cells"),
    ).select("record_id", "valid_cells", "partial_cells", "unmatched_cells", "blank_cells")


def row_digest(rows: DataFrame) -> list[Column]:
    """128 bits that stand for all values of a row. Hashes pass over NULLs, so these are marked, and nested
    values are hashed as JSON, where NULLs have their place."""
    values = []
    for f in rows.schema.fields:
        nested = isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))
        values += [F.to_json(qcol(f.name)) if nested else qcol(f.name), qcol(f.name).isNull()]
    return [F.xxhash64(F.lit(seed), *values).alias(name) for seed, name in enumerate(("high", "low"))]


def _edit_keys(text: Column, length: Column) -> Column:
    """Hashes of a text and of every string obtained by deleting one of its characters. Two texts that are one
    edit apart share one."""
    shorter = F.transform(F.sequence(F.lit(1), length), lambda i: F.xxhash64(
        F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, length))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), shorter))


def one_edit_pairs(values: DataFrame, phrases: DataFrame) -> DataFrame:
    """Pairs (value row, phrase row) whose normal forms are exactly one edit apart.

    `values` has `norm`; `phrases` has `lp`. Candidates come from one equi-join on the deletion
    neighbourhoods: a replacement deletes the same position from both, an insertion or deletion turns one
    into the other by one deletion. Their edit distance decides.
    """
    v = values.withColumn("n_len", F.length("norm"))
    p = phrases.withColumn("p_len", F.length("lp"))
    lengths = p.select(F.explode(F.array(
        F.col("p_len") - 1, F.col("p_len"), F.col("p_len") + 1)).alias("n_len")).distinct()
    v = v.join(F.broadcast(lengths), "n_len", "left_semi")
    v_keys = v.select(*values.columns, F.explode(_edit_keys(F.col("norm"), F.col("n_len"))).alias("edit_key"))
    p_keys = p.select(*phrases.columns, F.explode(_edit_keys(F.col("lp"), F.col("p_len"))).alias("edit_key"))
    pairs = v_keys.join(p_keys, "edit_key").where(F.levenshtein("norm", "lp") == 1)
    return pairs.select(*values.columns, *phrases.columns).distinct()

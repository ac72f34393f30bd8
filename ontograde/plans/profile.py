"""The whole profile of feed batches, stored as six tables.

Outputs, all keyed by feed and batch:

* `dd_schema`: what the column names mean;
* `dd_instance`: what the non-blank values mean, with their row counts;
* `dominant_ontology`: per matched column, the ontology covering most rows;
* `<feed>_semantic_no_match`: every batch row with matched columns blanked, in the feed's schema;
* `<feed>_semantic_valid_match` and `<feed>_semantic_partial_valid_match`: the indicators.

One profile handles any number of batches with the same jobs: the batch id is a grouping key
throughout. The instance dictionary is written first and read back, which cuts the lineage and
lets every later output start from stored files instead of recomputing the histogram. All six
runs are committed together, so a stopped profile leaves nothing visible and a re-run replaces
the batches cleanly.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontograde.functions.text import qcol
from ontograde.operators.columns import BATCH_COLUMN, arrival_order, batch_ids
from ontograde.operators.dictionary import (
    INSTANCE_SCHEMA,
    SCHEMA_SCHEMA,
    instance_dictionary,
    schema_dictionary,
)
from ontograde.operators.dominance import dominant_ontology
from ontograde.operators.indicators import (
    drop_feed,
    in_dominant,
    indicator_rows,
    mask_columns,
    matched_pairs,
    partial_match,
    preferred_only,
    when_empty,
)
from ontograde.operators.responses import CachedAnswers
from ontograde.operators.vocabulary import Vocabulary
from ontograde.plans.valid_index import ValidIndex
from ontograde.sources.store import RUN_COLUMN, ResultStore, Staged

DOMINANT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("feed_name", "field_name", "ontology_uri", "ts")]
)
INDICATOR_SCHEMA = T.StructType(
    [
        T.StructField("field_name", T.StringType()),
        T.StructField("field_value", T.StringType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("processing_dttm", T.StringType()),
    ]
)

SHARED_OUTPUTS = ("dd_schema", "dd_instance", "dominant_ontology")
FEED_OUTPUTS = ("semantic_no_match", "semantic_valid_match", "semantic_partial_valid_match")


def output_names(feed_name: str) -> list[str]:
    """The six stored tables of a feed's profile, in the order they are written."""
    return list(SHARED_OUTPUTS) + [f"{feed_name}_{o}" for o in FEED_OUTPUTS]


@dataclass
class OutputSpec:
    table: str
    schema: T.StructType
    batch_col: str


def output_specs(feed_name: str, feed_schema: T.StructType,
                 batch_col: str = BATCH_COLUMN) -> dict[str, OutputSpec]:
    """Table name, schema and batch column of each output."""
    no_match, valid, partial = [f"{feed_name}_{o}" for o in FEED_OUTPUTS]
    return {
        "dd_schema": OutputSpec("dd_schema", SCHEMA_SCHEMA, "ts"),
        "dd_instance": OutputSpec("dd_instance", INSTANCE_SCHEMA, "ts"),
        "dominant_ontology": OutputSpec("dominant_ontology", DOMINANT_SCHEMA, "ts"),
        no_match: OutputSpec(no_match, feed_schema, batch_col),
        valid: OutputSpec(valid, INDICATOR_SCHEMA, "processing_dttm"),
        partial: OutputSpec(partial, INDICATOR_SCHEMA, "processing_dttm"),
    }


def staged_rows(store: ResultStore, staged: Staged, schema: T.StructType) -> DataFrame:
    """All rows of a run that is written but not necessarily committed."""
    base = store.table_path(staged.table)
    return store.spark.read.schema(schema).parquet(f"{base}/{RUN_COLUMN}={staged.run}")


def read_staged(store: ResultStore, staged: Staged, schema: T.StructType,
                batch_col: str = "ts") -> DataFrame:
    """The rows that a run has for its batches."""
    return staged_rows(store, staged, schema).where(qcol(batch_col).isin(list(staged.batches))).select(
        *[qcol(f.name) for f in schema.fields]
    )


def in_known_ontologies(store: ResultStore, dictionary: DataFrame, dominant: DataFrame,
                        feed_name: str, batches: Sequence[str]) -> DataFrame:
    """Dictionary rows whose ontology was dominant anywhere by the time of their batch.

    Ontologies dominant in other stored batches, of any feed, count for every row; those of the
    present batches count from their own batch on, in the order of `batches`. Profiling batches
    together therefore gives the same rows as profiling them one after the other.
    """
    spark = store.spark
    order = F.broadcast(spark.createDataFrame(
        [(b, i) for i, b in enumerate(batches)], "ts string, position int"))
    stored = store.read("dominant_ontology", DOMINANT_SCHEMA).where(
        (F.col("feed_name") != feed_name) | ~F.col("ts").isin(list(batches))
    ).select("ontology_uri", F.lit(-1).alias("since"))
    present = dominant.join(order, "ts").select("ontology_uri", F.col("position").alias("since"))
    known = stored.unionByName(present).groupBy("ontology_uri").agg(F.min("since").alias("since"))
    return (
        dictionary.join(order, "ts").join(known, "ontology_uri")
        .where(F.col("since") <= F.col("position"))
        .select(*dictionary.columns)
    )


@dataclass
class History:
    """What a feed's batches knew by the time they arrived.

    Batches count in the order of their ids read as numbers, whether they are stored already or
    belong to the present profile, so profiling them together or one by one gives the same rows.
    """

    store: ResultStore
    feed_name: str
    batches: Sequence[str]
    index: ValidIndex | None = None

    def __post_init__(self) -> None:
        stored = self.store.visible_runs("dominant_ontology", self.feed_name).select("ts").distinct()
        self.earlier = sorted({r.ts for r in stored.collect()} - set(self.batches))
        ids = sorted([*self.earlier, *self.batches], key=arrival_order)
        self.order = F.broadcast(self.store.spark.createDataFrame(
            [(b, i) for i, b in enumerate(ids)], "ts string, position int"))

    def _by_then(self, rows: DataFrame, facts: DataFrame, keys: list[str], how: str) -> DataFrame:
        """`rows` with (left_semi) or without (left_anti) a fact from their batch or an earlier one."""
        since = facts.join(self.order, "ts").groupBy(*keys).agg(F.min("position").alias("since"))
        placed = rows.join(self.order, "ts").join(since, keys, "left")
        known = F.coalesce(F.col("since") <= F.col("position"), F.lit(False))
        return placed.where(known if how == "left_semi" else ~known).select(*rows.columns)

    def established(self, dictionary: DataFrame, dominant: DataFrame) -> DataFrame:
        """Dictionary rows whose ontology dominated any column of their batch or an earlier one."""
        stored = self.store.read("dominant_ontology", DOMINANT_SCHEMA, self.feed_name, self.earlier)
        return self._by_then(dictionary, stored.unionByName(dominant), ["ontology_uri"], "left_semi")

    def never_valid(self, dictionary: DataFrame, valid: DataFrame) -> DataFrame:
        """Dictionary rows whose value was valid neither in their batch nor in an earlier one. With an
        index, which learns of the present batches, no earlier results are read."""
        if self.index:
            self.index.update(valid)
            return self.index.never_valid(dictionary)
        stored = self.store.read(f"{self.feed_name}_semantic_valid_match", INDICATOR_SCHEMA,
                                 self.feed_name, self.earlier, "processing_dttm")
        facts = stored.unionByName(valid.select(*stored.columns)).withColumnRenamed("processing_dttm", "ts")
        return self._by_then(dictionary, facts, ["field_name", "field_value"], "left_anti")


def profile(
    spark: SparkSession,
    feed: DataFrame,
    feed_name: str,
    vocab: Vocabulary | CachedAnswers,
    store: ResultStore,
    batches: Sequence[str] | None = None,
    scope: str = "column",
    fallback: bool = False,
    mode: str = "replace",
    outputs: Iterable[str] | None = None,
    commit: bool = True,
    batch_col: str = BATCH_COLUMN,
    validate: bool = True,
    dictionary: DataFrame | None = None,
    valid_index: ValidIndex | None = None,
) -> list[Staged]:
    """Profiles the given batches of a feed (all batches when None) into `store`.

    `scope` and `fallback` choose the indicator semantics (see `operators.indicators`); the global
    scope also counts ontologies dominant in what `store` already holds. The history scope judges
    each batch by what the feed's batches up to it have shown (see `History`): an ontology that
    dominated any column counts everywhere, and a value once valid is no longer partial. `outputs`
    limits which of the six tables are written; `commit=False` leaves the runs staged and
    invisible. With `validate`, the request is checked before anything is written (see
    `require_valid_request`). `dictionary` passes the batches' instance dictionary when it is known
    already. With `valid_index`, the history scope looks up once valid values there instead of in the
    stored results. Returns the staged runs.
    """
    if batches is None:
        batches = batch_ids(feed, batch_col)
    batches = list(batches)
    if validate:
        require_valid_request(spark, feed, feed_name, batches, batch_col)
    wanted = set(outputs) if outputs is not None else set(output_names(feed_name))
    specs = output_specs(feed_name, feed.schema, batch_col)
    no_match_t, valid_t, partial_t = [f"{feed_name}_{o}" for o in FEED_OUTPUTS]
    rows = feed.where(qcol(batch_col).isin(batches))
    staged: list[Staged] = []

    def stage(name: str, df: DataFrame) -> Staged:
        spec = specs[name]
        s = store.stage(spec.table, df, feed_name, batches, spec.batch_col, mode)
        staged.append(s)
        return s

    needs_dictionary = wanted - {"dd_schema"}
    if "dd_schema" in wanted:
        names = schema_dictionary(spark, feed.schema, vocab, feed_name, batches[0])
        per_batch = names.drop("ts").withColumn(
            "ts", F.explode(F.array(*[F.lit(b) for b in batches]))
        )
        stage("dd_schema", per_batch.select(*SCHEMA_SCHEMA.fieldNames()))
    if needs_dictionary:
        known = dictionary if dictionary is not None else instance_dictionary(rows, vocab, feed_name, batch_col)
        d_run = store.stage("dd_instance", known, feed_name, batches, "ts", mode)
        if "dd_instance" in wanted:
            staged.append(d_run)
        dictionary = read_staged(store, d_run, INSTANCE_SCHEMA)
        dominant = dominant_ontology(dictionary)
        if {"dominant_ontology", valid_t, partial_t} & wanted:
            dom_run = stage("dominant_ontology", dominant)
            if "dominant_ontology" not in wanted:
                staged.remove(dom_run)
            dominant = read_staged(store, dom_run, DOMINANT_SCHEMA)
        if no_match_t in wanted:
            stage(no_match_t, mask_columns(rows, matched_pairs(dictionary), batch_col))
        if {valid_t, partial_t} & wanted:
            history = History(store, feed_name, batches, valid_index) if scope == "history" else None
            if history:
                eligible = history.established(dictionary, dominant)
            elif scope == "global":
                eligible = in_known_ontologies(store, dictionary, dominant, feed_name, batches)
            else:
                eligible = in_dominant(dictionary, dominant, scope)
            valid = indicator_rows(preferred_only(eligible))
            if valid_t in wanted:
                v_run = stage(valid_t, drop_feed(valid))
                valid = read_staged(store, v_run, INDICATOR_SCHEMA, "processing_dttm").withColumn(
                    "feed_name", F.lit(feed_name)
                )
            if partial_t in wanted:
                partial = (indicator_rows(history.never_valid(dictionary, valid)) if history
                           else partial_match(dictionary, valid))
                if fallback:
                    partial = when_empty(partial, indicator_rows(eligible),
                                         ["feed_name", "processing_dttm"])
                stage(partial_t, drop_feed(partial))
    if commit:
        store.commit(staged)
    return staged


def stored_output(store: ResultStore, feed_name: str, feed_schema: T.StructType, output: str,
                  batches: Iterable[str] | None = None,
                  batch_col: str = BATCH_COLUMN) -> DataFrame:
    """The visible rows of one output for a feed."""
    spec = output_specs(feed_name, feed_schema, batch_col)[output]
    return store.read(spec.table, spec.schema, feed_name, batches, spec.batch_col)


def output_row_counts(spark: SparkSession, store: ResultStore, feed_name: str,
                      feed_schema: T.StructType, batches: Sequence[str],
                      batch_col: str = BATCH_COLUMN) -> DataFrame:
    """(output_name, ts, rows) stored now for each output and batch of a feed.

    The commit log is read once for all six outputs; each output's visible runs are then scanned
    and counted per batch in one job.
    """
    specs = output_specs(feed_name, feed_schema, batch_col)
    batches = list(batches)
    visible: dict[str, list] = {name: [] for name in specs}
    for r in store.visible_runs(list(specs), feed_name, batches).collect():
        visible[r.table_name].append((r.feed_name, r.ts, r.run))
    counts = None
    for name, spec in specs.items():
        stored = store.read(spec.table, spec.schema, feed_name, batches, spec.batch_col,
                            visible=visible[name])
        c = stored.groupBy(qcol(spec.batch_col).alias("ts")).agg(
            F.count(F.lit(1)).alias("rows")
        ).select(F.lit(name).alias("output_name"), "ts", "rows")
        counts = c if counts is None else counts.unionByName(c)
    wanted = spark.createDataFrame(
        [(n, b) for n in specs for b in batches], "output_name string, ts string"
    )
    return wanted.join(counts, ["output_name", "ts"], "left").select(
        "output_name", "ts", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


CHECK_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("rows", T.LongType()),
    ]
)


def request_checks(spark: SparkSession, feed: DataFrame, feed_name: str | None,
                   batch: str | None, batch_col: str = BATCH_COLUMN) -> DataFrame:
    """The checks of a profiling request: feed_named, batch_named, batch_column, batch_rows.

    batch_rows counts the rows whose batch column equals the id exactly; it is the only check
    that reads data, and it reads only the batch column.
    """
    field = next((f for f in feed.schema.fields if f.name == batch_col), None)
    has_column = field is not None and isinstance(field.dataType, T.StringType)
    named = [
        ("feed_named", bool(feed_name), None),
        ("batch_named", bool(batch), None),
        ("batch_column", has_column, None),
    ]
    fixed = spark.createDataFrame(named, CHECK_SCHEMA)
    if has_column and batch is not None:
        counted = feed.where(qcol(batch_col) == batch).agg(F.count(F.lit(1)).alias("rows"))
    else:
        counted = spark.createDataFrame([(0,)], "rows long")
    batch_rows = counted.select(
        F.lit("batch_rows").alias("check_name"),
        (F.col("rows") > 0).alias("passed"),
        F.col("rows").cast("long").alias("rows"),
    )
    return fixed.unionByName(batch_rows)


def require_valid_request(spark: SparkSession, feed: DataFrame, feed_name: str | None,
                          batches, batch_col: str = BATCH_COLUMN) -> None:
    """Raises before anything is written when a request names no feed or batch, the feed has
    no string batch column, or a requested batch has no rows."""
    if not feed_name:
        raise ValueError("a feed name is required")
    if not batches or any(not b for b in batches):
        raise ValueError("every batch must be named")
    field = next((f for f in feed.schema.fields if f.name == batch_col), None)
    if field is None or not isinstance(field.dataType, T.StringType):
        raise ValueError(f"the feed has no string column {batch_col!r}")
    present = {
        r.ts for r in feed.where(qcol(batch_col).isin(list(batches)))
        .select(qcol(batch_col).alias("ts")).distinct().collect()
    }
    missing = [b for b in batches if b not in present]
    if missing:
        raise ValueError(f"batches without rows: {missing[:5]}")

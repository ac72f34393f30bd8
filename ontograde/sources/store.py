"""Result tables stored per feed and batch, replaced or appended without deleting anything.

Layout under one root folder (any Hadoop-compatible path shared by the cluster)::

    <root>/<table>/store_run=<run id>/part-*.parquet
    <root>/_commits/commit=<run id>/part-*.parquet

Rows keep their feed and batch columns; a run's files are clustered by them, so reading one batch
of a multi-batch run skips other batches' row groups by their Parquet statistics, and readers only
list the runs the commit log names.

Every write goes to a fresh run folder, so a task retry, a lost executor or a stopped job can only
leave an uncommitted run behind. A run becomes visible when its commit rows are written; one commit
can cover several tables (a whole profile), so a profile is visible entirely or not at all.

For each (table, feed, batch) the visible rows are those of the latest `replace` commit plus any
`append` commits after it. Replacing a batch with an empty result therefore hides the earlier rows,
which Spark's dynamic partition overwrite cannot do. Readers get the visible runs from the commit
log, a small table of one row per write, and prune the scan to those partitions.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
#: The column that the folder layout adds to stored tables. Tables can't have one of their own.
RUN_COLUMN = "store_run"
#: Result tables that several feeds share name the feed and this batch column. A table with another
#: batch column holds one feed's own rows, where `feed_name` would be a column of the feed.
SHARED_BATCH_COLUMN = "ts"
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("feed_name", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("run", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("stream_epoch", T.LongType()),
        T.StructField("stream", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Staged:
    """A written but not yet visible run of one table."""

    table: str
    feed: str
    batches: tuple[str, ...]
    run: str
    mode: str


def new_run_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def with_run_column(schema: T.StructType) -> T.StructType:
    """The data schema plus the run column that the folder layout supplies."""
    return T.StructType([*schema.fields, T.StructField(RUN_COLUMN, T.StringType())])


class ResultStore:
    """Stored result tables for any number of feeds and batches under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- writing -----------------------------------------------------------------------------

    def stage(self, table: str, df: DataFrame, feed: str, batches: Iterable[str],
              batch_col: str = "ts", mode: str = "replace", gather: bool = True) -> Staged:
        """Writes `df` as a new run of `table`; nothing becomes visible until `commit`.

        `batches` are the batch ids the run answers for, given explicitly so that an empty result
        still replaces its batches. Rows of other batches in `df` are written but never visible. Without
        `gather`, rows are written where they are, which saves a shuffle if batches are in order within
        the partitions already or are always read together.
        """
        if mode not in ("replace", "append"):
            raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
        if RUN_COLUMN in df.columns:
            raise ValueError(f"{table} can't be stored: {RUN_COLUMN} is a column of the store")
        run = new_run_id()
        parts = (["feed_name"] if "feed_name" in df.columns else []) + [batch_col]
        # Rebalancing by feed and batch clusters each batch in few files; adaptive execution
        # merges small outputs and splits a large batch over several tasks.
        (df.hint("rebalance", *parts) if gather else df).write.mode("errorifexists").parquet(
            f"{self.table_path(table)}/{RUN_COLUMN}={run}"
        )
        return Staged(table, feed, tuple(batches), run, mode)

    def commit(self, staged: Sequence[Staged], stream_epoch: int | None = None,
               stream: str | None = None) -> None:
        """Makes staged runs visible, all in one commit file. A streaming micro-batch passes its
        stream (checkpoint) and id so that a replay of it can be recognised."""
        seq = time.time_ns()
        rows = [
            (s.table, s.feed, b, s.run, s.mode, seq, stream_epoch, stream)
            for s in staged
            for b in s.batches
        ]
        if not rows:
            return
        name = staged[0].run
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode(
            "errorifexists"
        ).parquet(f"{self.root}/{COMMITS}/commit={name}")

    def write(self, table: str, df: DataFrame, feed: str, batches: Iterable[str],
              batch_col: str = "ts", mode: str = "replace") -> None:
        """Stages and commits one table's result for the given feed and batches."""
        self.commit([self.stage(table, df, feed, batches, batch_col, mode)])

    # -- reading -----------------------------------------------------------------------------

    def commits(self) -> DataFrame:
        path = f"{self.root}/{COMMITS}"
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        schema = T.StructType(COMMIT_SCHEMA.fields + [T.StructField("commit", T.StringType())])
        return self.spark.read.schema(schema).parquet(path).drop("commit")

    def visible_runs(self, table: str | Sequence[str], feed: str | None = None,
                     batches: Iterable[str] | None = None) -> DataFrame:
        """(feed_name, ts, run) of the runs whose rows are visible now; with several tables,
        (table_name, feed_name, ts, run)."""
        tables = [table] if isinstance(table, str) else list(table)
        c = self.commits().where(F.col("table_name").isin(tables))
        if feed is not None:
            c = c.where(F.col("feed_name") == feed)
        if batches is not None:
            c = c.where(F.col("ts").isin(list(batches)))
        key = Window.partitionBy("table_name", "feed_name", "ts")
        last_replace = F.max(F.when(F.col("mode") == "replace", F.col("seq"))).over(key)
        cols = (["table_name"] if not isinstance(table, str) else []) + ["feed_name", "ts", "run"]
        return (
            c.withColumn("last_replace", last_replace)
            .where(F.col("last_replace").isNull() | (F.col("seq") >= F.col("last_replace")))
            .select(*cols)
            .distinct()
        )

    def replaced_runs(self) -> DataFrame:
        """(table_name, run, path) of committed runs of which no batch is visible any more, so that
        their folders can be deleted."""
        committed = self.commits().select("table_name", "run").distinct()
        tables = [r.table_name for r in committed.select("table_name").distinct().collect()]
        runs = committed.join(self.visible_runs(tables), ["table_name", "run"], "left_anti")
        return runs.withColumn("path", F.concat(
            F.lit(f"{self.root}/"), "table_name", F.lit(f"/{RUN_COLUMN}="), "run"))

    def read(self, table: str, schema: T.StructType, feed: str | None = None,
             batches: Iterable[str] | None = None, batch_col: str = "ts",
             visible: list[tuple[str, str, str]] | None = None) -> DataFrame:
        """The visible rows of a table, optionally for one feed and some batches.

        `schema` is the table's schema (batch ids are strings). Only the visible runs are listed
        and scanned; the rows are then matched to their (feed, batch, run) commit. `visible`
        passes (feed, batch, run) triples already read from the commit log.
        """
        batches = list(batches) if batches is not None else None
        if visible is None:
            visible = [tuple(r) for r in self.visible_runs(table, feed, batches).collect()]
        has_feed = batch_col == SHARED_BATCH_COLUMN and "feed_name" in schema.fieldNames()
        if not visible:
            return self.spark.createDataFrame([], schema)
        runs = sorted({r for _, _, r in visible})
        paths = [f"{self.table_path(table)}/{RUN_COLUMN}={r}" for r in runs]
        full = with_run_column(schema)
        data = self.spark.read.schema(full).option("basePath", self.table_path(table)).parquet(
            *paths
        )
        keys = self.spark.createDataFrame(
            visible, "vis_feed string, vis_ts string, vis_run string"
        )
        cond = (data[RUN_COLUMN] == keys["vis_run"]) & (data[batch_col] == keys["vis_ts"])
        if has_feed:
            cond = cond & (data["feed_name"] == keys["vis_feed"])
        rows = data.join(F.broadcast(keys), cond, "left_semi")
        return rows.select(*[F.col(f"`{f.name}`") for f in schema.fields])

    def row_counts(self, table: str, schema: T.StructType, feed: str,
                   batches: Iterable[str], batch_col: str = "ts") -> DataFrame:
        """(ts, rows) stored now for each requested batch, zero included."""
        batches = list(batches)
        stored = self.read(table, schema, feed, batches, batch_col).groupBy(
            F.col(f"`{batch_col}`").alias("ts")
        ).agg(F.count(F.lit(1)).alias("rows"))
        wanted = self.spark.createDataFrame([(b,) for b in batches], "ts string")
        return wanted.join(stored, "ts", "left").select(
            "ts", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
        )


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, through the Hadoop file system of the session."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).getFileStatus(p).isDirectory()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of a file or of all files in a folder, through the Hadoop file system of the session."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).getContentSummary(p).getLength()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables: `spark.checkpoint.dir`.

    On a local master with no folder set, a fresh temporary folder is created and set.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        import tempfile

        folder = tempfile.mkdtemp(prefix="ontograde-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def fresh_store(spark: SparkSession, name: str) -> ResultStore:
    """A new, empty store in the shared folder, for one job run."""
    return ResultStore(spark, f"{shared_dir(spark)}/{name}-{new_run_id()}")


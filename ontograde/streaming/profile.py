"""A feed's profile kept current while its rows arrive as a stream.

Rows of any batch may arrive in any order and any micro-batch split, including rows of a batch
that seemed complete. Each micro-batch (`foreachBatch`) updates, for the batches it touches only:

* the stored rows of the feed (`stream_rows`, appended), from which no-match rows are masked;
* the value histogram (`value_frequencies`): the micro-batch's counts are appended, read from there by all
  that follows and added up when the histogram is read, so earlier counts are never written again;
* the instance dictionary: stored rows with their new counts, plus annotations of the other values
  of the micro-batch (stored values are never annotated again);
* dominant ontologies and the valid and partial indicators, recomputed from the new dictionary;
* no-match rows: the new rows masked and appended while a batch's matched columns stay the same,
  or every stored row of the batch masked again when they change.

A profile keeps all of these or only the wanted ones and what they are made from. Since a micro-batch
rewrites the batches that it touches, files are taken by size and not one by one: many small files then
cost no more than a few large ones.

The stored tables are the state. Every table written by a micro-batch is committed in one commit
tagged with the micro-batch id, so a micro-batch replayed after a failure is recognised and
skipped, and one that failed before its commit leaves nothing visible and is simply redone. With
the stream's checkpoint this gives exactly-once results across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ontograde.functions.text import qcol
from ontograde.operators import dominance, indicators
from ontograde.operators.columns import BATCH_COLUMN, profiled_names, value_frequencies
from ontograde.operators.dictionary import INSTANCE_SCHEMA, changed_dictionary, dictionary_from_frequencies
from ontograde.operators.vocabulary import Vocabulary
from ontograde.plans.profile import DOMINANT_SCHEMA, INDICATOR_SCHEMA, read_staged, staged_rows
from ontograde.sources.store import ResultStore, Staged

ROWS_TABLE = "stream_rows"
FREQUENCY_TABLE = "value_frequencies"
#: The counts of single micro-batches, which are never committed.
NEW_VALUES = "new_values"
FREQUENCY_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.StringType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("field_value", T.StringType()),
        T.StructField("frequency", T.LongType()),
    ]
)
KEYS = ["ts", "field_name", "field_value"]
#: Bytes of Parquet files that one micro-batch takes at most; a larger file comes alone.
MICRO_BATCH_SIZE = 2 << 30
OUTPUTS = ("frequencies", "dictionary", "dominant", "indicators", "no_match")


def read_feed_stream(spark: SparkSession, folder: str, schema: T.StructType,
                     file_pattern: str = "*.parquet", files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of a folder as a stream of feed rows. A micro-batch takes files of up to
    `MICRO_BATCH_SIZE`, or `files_per_trigger` of them."""
    limit = ("maxBytesPerTrigger", MICRO_BATCH_SIZE) if files_per_trigger is None else (
        "maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).option("pathGlobFilter", file_pattern).parquet(folder)


class StreamingProfile:
    """Maintains one feed's stored profile, or the named `outputs` of it, from a stream of its rows."""

    def __init__(self, spark: SparkSession, feed_name: str, feed_schema: T.StructType,
                 vocab: Vocabulary, store: ResultStore, batch_col: str = BATCH_COLUMN,
                 outputs: Sequence[str] = OUTPUTS):
        if unknown := set(outputs) - set(OUTPUTS):
            raise ValueError(f"outputs must be among {OUTPUTS}, not {sorted(unknown)}")
        self.outputs = frozenset(outputs)
        self.spark = spark
        self.feed_name = feed_name
        self.schema = feed_schema
        self.vocab = vocab
        self.store = store
        self.batch_col = batch_col
        self.no_match_table = f"{feed_name}_semantic_no_match"
        self.valid_table = f"{feed_name}_semantic_valid_match"
        self.partial_table = f"{feed_name}_semantic_partial_valid_match"
        self.stream_key: str | None = None

    # -- reading the stored state -----------------------------------------------------------

    def read(self, table: str, batches: list[str] | None = None) -> DataFrame:
        schema, batch_col = {
            ROWS_TABLE: (self.schema, self.batch_col),
            FREQUENCY_TABLE: (FREQUENCY_SCHEMA, "ts"),
            "dd_instance": (INSTANCE_SCHEMA, "ts"),
            "dominant_ontology": (DOMINANT_SCHEMA, "ts"),
            self.no_match_table: (self.schema, self.batch_col),
            self.valid_table: (INDICATOR_SCHEMA, "processing_dttm"),
            self.partial_table: (INDICATOR_SCHEMA, "processing_dttm"),
        }[table]
        visible = [tuple(r) for r in self.store.visible_runs(table, self.feed_name, batches).collect()]
        rows = self.store.read(table, schema, self.feed_name, batches, batch_col, visible)
        if table != FREQUENCY_TABLE or len({ts for _, ts, _ in visible}) == len(visible):
            return rows
        return rows.groupBy(*KEYS).agg(F.sum("frequency").cast("long").alias("frequency"))

    def epoch_done(self, epoch: int) -> bool:
        c = self.store.commits()
        return c.where(
            (F.col("feed_name") == self.feed_name)
            & (F.col("stream_epoch") == epoch)
            & F.col("stream").eqNullSafe(F.lit(self.stream_key))
        ).limit(1).count() > 0

    # -- one micro-batch --------------------------------------------------------------------

    def process(self, rows: DataFrame, epoch: int) -> None:
        """Applies one micro-batch of feed rows to the stored profile (the foreachBatch body)."""
        if self.epoch_done(epoch):
            return
        store, feed = self.store, self.feed_name
        staged: list[Staged] = []
        batches: list[str] = []

        def stage(table: str, df: DataFrame, batch_col: str = "ts", mode: str = "replace",
                  for_batches: list[str] | None = None, gather: bool = True) -> Staged:
            s = store.stage(table, df, feed, for_batches or batches, batch_col, mode, gather)
            staged.append(s)
            return s

        def written(table: str, df: DataFrame, schema: T.StructType, batch_col: str) -> Staged:
            """`df` as a run for the batches that it turns out to have. Files hold whole batches or a few, and
            counts are put in order, so no row is moved."""
            run = store.stage(table, df, feed, [], batch_col, "append", gather=False)
            found = staged_rows(store, run, schema).select(qcol(batch_col)).distinct().collect()
            return replace(run, batches=tuple(r[0] for r in found if r[0] is not None))

        new_rows = rows
        if "no_match" in self.outputs:
            kept = written(ROWS_TABLE, rows, self.schema, self.batch_col)
            staged.append(kept)
            new_rows = read_staged(store, kept, self.schema, self.batch_col)
        every_value = "frequencies" in self.outputs
        relevant = self.vocab.relevant_cells(new_rows) if self.outputs != {"frequencies"} else None
        some = {} if every_value else {"cells": relevant, "columns": self.vocab.relevant_columns(new_rows)}
        counts = value_frequencies(new_rows, self.batch_col, nonblank=True, **some)
        counted = (written(FREQUENCY_TABLE, counts.sortWithinPartitions("ts"), FREQUENCY_SCHEMA, "ts") if every_value
                   else written(NEW_VALUES, counts, FREQUENCY_SCHEMA, "ts"))
        batches += kept.batches if "no_match" in self.outputs else counted.batches
        if not batches:
            return
        delta = read_staged(store, counted, FREQUENCY_SCHEMA)
        if every_value:
            staged.append(replace(counted, batches=tuple(batches)))
        if self.outputs != {"frequencies"}:
            self._stage_meanings(new_rows, delta.where(relevant) if every_value else delta, batches, stage)
        store.commit(staged, stream_epoch=epoch, stream=self.stream_key)

    def _is_stored(self, table: str, batches: list[str]) -> bool:
        return self.store.visible_runs(table, self.feed_name, batches).limit(1).count() > 0

    def _stage_meanings(self, new_rows: DataFrame, delta: DataFrame, batches: list[str],
                        stage: Callable[..., Staged]) -> None:
        """Writes the dictionary after a micro-batch and the wanted outputs that follow from it."""
        store = self.store
        old_dict = self.read("dd_instance", batches)
        if self._is_stored("dd_instance", batches):
            changed_rows = changed_dictionary(old_dict, delta, self.vocab, self.feed_name)
        else:
            changed_rows = dictionary_from_frequencies(delta, self.vocab, self.feed_name)
        d = read_staged(store, stage("dd_instance", changed_rows), INSTANCE_SCHEMA)
        if self.outputs & {"dominant", "indicators"}:
            dom = read_staged(
                store, stage("dominant_ontology", dominance.dominant_ontology(d)), DOMINANT_SCHEMA
            )
        if "indicators" in self.outputs:
            valid = indicators.valid_match(d, dom)
            stage(self.valid_table, indicators.drop_feed(valid), "processing_dttm")
            partial = indicators.partial_match(d, valid)
            stage(self.partial_table, indicators.drop_feed(partial), "processing_dttm")
        if "no_match" in self.outputs:
            self._stage_no_match(new_rows, old_dict, d, batches, stage)

    def _stage_no_match(self, new_rows: DataFrame, old_dict: DataFrame, d: DataFrame,
                        batches: list[str], stage: Callable[..., Staged]) -> None:
        before = set(indicators.matched_pairs(old_dict))
        after = set(indicators.matched_pairs(d))
        changed = sorted(
            {ts for ts, _ in before ^ after if ts in batches}
        )
        unchanged = [b for b in batches if b not in changed]
        pairs = sorted(after)
        if unchanged:
            append_rows = new_rows.where(F.col(self.batch_col).isin(unchanged))
            stage(self.no_match_table,
                  indicators.mask_columns(append_rows, pairs, self.batch_col),
                  self.batch_col, "append", unchanged, gather=False)
        if changed:
            all_rows = self.read(ROWS_TABLE, changed).unionByName(
                new_rows.where(F.col(self.batch_col).isin(changed))
            )
            stage(self.no_match_table,
                  indicators.mask_columns(all_rows, pairs, self.batch_col),
                  self.batch_col, "replace", changed, gather=False)

    # -- running ----------------------------------------------------------------------------

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True,
              process: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
        """Starts the stream with this profile as its foreachBatch sink. Micro-batch ids are
        those of the stream's checkpoint, which identifies the stream in the commit log."""
        self.stream_key = checkpoint
        if "no_match" not in self.outputs:
            # The stream's source reads only these columns.
            stream = stream.select(*[qcol(c) for c in stream.columns
                                     if c == self.batch_col or c in profiled_names(stream.schema)])
        writer = (
            stream.writeStream.foreachBatch(process or self.process)
            .option("checkpointLocation", checkpoint)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        """Processes everything available now, then returns."""
        self.start(stream, checkpoint).awaitTermination()

    # -- stored results ---------------------------------------------------------------------

    def frequencies(self) -> DataFrame:
        return self.read(FREQUENCY_TABLE)

    def dictionary(self) -> DataFrame:
        return self.read("dd_instance")

    def dominant(self) -> DataFrame:
        return self.read("dominant_ontology")

    def indicators(self) -> DataFrame:
        valid = self.read(self.valid_table).withColumn("indicator", F.lit("valid"))
        partial = self.read(self.partial_table).withColumn("indicator", F.lit("partial"))
        return valid.unionByName(partial).select(
            "indicator", "field_name", "field_value", "frequency", "processing_dttm"
        )

    def no_match(self) -> DataFrame:
        return self.read(self.no_match_table)

    def row_counts(self, output_names: dict[str, str]) -> DataFrame:
        """(output_name, ts, rows) for the given {output name: table} pairs."""
        out = None
        for name, table in output_names.items():
            df = self.read(table)
            ts = "processing_dttm" if "processing_dttm" in df.columns and "ts" not in df.columns \
                else "ts"
            c = df.groupBy(F.col(ts).alias("ts")).agg(F.count(F.lit(1)).cast("long").alias("rows"))
            c = c.select(F.lit(name).alias("output_name"), "ts", "rows")
            out = c if out is None else out.unionByName(c)
        return out

"""Stored profile results as named tables that anyone can query in SQL.

Each table is a view over the result store's files and commit log. A query reads both as they are at
that moment, so batches stored after publishing show up by themselves, and batches still being
written, or replaced, don't show.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import types as T

from ontograde.plans.profile import OutputSpec, output_specs
from ontograde.sources.store import COMMITS, RUN_COLUMN, SHARED_BATCH_COLUMN, ResultStore


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _view_sql(store: ResultStore, view: str, spec: OutputSpec) -> str:
    """The view's statement: the stored rows of runs that the commit log makes visible."""
    columns = ", ".join(f"stored.{_quoted(c)}" for c in spec.schema.fieldNames())
    same_feed = "AND stored.feed_name = visible.feed_name" if spec.batch_col == SHARED_BATCH_COLUMN else ""
    table = spec.table.replace("'", "\\'")
    return f"""
        CREATE OR REPLACE VIEW {view} AS
        WITH writes AS (
            SELECT feed_name, ts, run, seq,
                max(CASE WHEN mode = 'replace' THEN seq END) OVER (PARTITION BY feed_name, ts) AS replaced_at
            FROM parquet.{_quoted(f"{store.root}/{COMMITS}")}
            WHERE table_name = '{table}'
        ),
        visible AS (
            SELECT feed_name, ts, run FROM writes WHERE replaced_at IS NULL OR seq >= replaced_at
        )
        SELECT {columns}
        FROM parquet.{_quoted(store.table_path(spec.table))} AS stored
        LEFT SEMI JOIN visible
            ON stored.{RUN_COLUMN} = visible.run
            AND stored.{_quoted(spec.batch_col)} = visible.ts {same_feed}
    """


def publish(store: ResultStore, feeds: Mapping[str, T.StructType],
            database: str = "profiles") -> dict[str, OutputSpec]:
    """Makes the results of `feeds` (name and schema of each) readable as `<database>.<table>`.

    Three tables are shared by all feeds and three belong to each. Every feed must have been profiled
    into `store` once. Publishing again changes nothing. Returns the tables by name.
    """
    specs = {name: spec for feed, schema in feeds.items()
             for name, spec in output_specs(feed, schema).items()}
    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
    for name, spec in specs.items():
        store.spark.sql(_view_sql(store, f"{_quoted(database)}.{_quoted(name)}", spec))
    return specs

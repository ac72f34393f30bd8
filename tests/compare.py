"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "specimen_valid", "visit_valid", "concept_terms", "ontology_catalog",
    "recommender_responses", "class_responses", "ontology_responses",
]


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    import datetime

    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duckdb(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.fetchall()
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in got), key=repr)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"only spark ({sum((ca - cb).values())}): {only_a}\nonly sql ({sum((cb - ca).values())}): {only_b}"

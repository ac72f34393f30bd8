"""A stored cache of annotation-service answers, one current answer per key.

The cache is split into hash buckets of the key. A merge rewrites only the buckets its new rows
fall into: per bucket, the stored answers and the new successful ones are reduced to the latest
body per key (ties: greatest body) and the bucket is replaced as one run. Failed calls never enter
the cache, so their keys stay pending and are retried. Merging is idempotent and order-free,
since the reduction is a maximum.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontograde.operators.responses import current_answers, decode_recommendations, pending_keys
from ontograde.sources.service import fetch_responses
from ontograde.sources.store import ResultStore, new_run_id

CACHE_TABLE = "response_cache"
CACHE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("bucket", T.StringType()),
    ]
)


class ResponseCache:
    def __init__(self, store: ResultStore, buckets: int = 16, name: str = "recommender"):
        self.store = store
        self.buckets = buckets
        self.name = name

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("key"), F.lit(self.buckets)).cast("string")

    def read(self) -> DataFrame:
        return self.store.read(CACHE_TABLE, CACHE_SCHEMA, self.name, batch_col="bucket").drop(
            "bucket"
        )

    def merge(self, fetched: DataFrame) -> None:
        """Upserts fetch results (`key, body, error, fetched_at`) into the cache."""
        new = fetched.where(F.col("body").isNotNull()).withColumn("bucket", self._bucket())
        touched = [r.bucket for r in new.select("bucket").distinct().collect()]
        if not touched:
            return
        old = self.store.read(CACHE_TABLE, CACHE_SCHEMA, self.name, touched, batch_col="bucket")
        both = old.withColumn("error", F.lit(None).cast("string")).unionByName(
            new.select("key", "body", "error", "fetched_at", "bucket")
        )
        merged = current_answers(both).withColumn("bucket", self._bucket())
        self.store.write(CACHE_TABLE, merged, self.name, touched, batch_col="bucket")


FETCH_LOG = "fetched_responses"
LOCAL_ANSWERS = "local_answers"
FETCH_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("ts", T.StringType()),
    ]
)


def fill_caches(store: ResultStore, terms: DataFrame, fetch: Callable[[str, str], str],
                buckets: int = 16, partitions: int = 4) -> DataFrame:
    """Asks a service for the terms (`key`) that the caches in `store` lack, then for the classes and
    ontologies that the cached answers name.

    `fetch(kind, key)` returns a body; `kind` is 'recommender', 'class' or 'ontology', which also names
    the cache. Each call's answer or error is stored before anything reads it, so reading never calls
    the service again. Keys whose calls failed are asked for again next time. Returns what this run
    fetched: kind, key, body, error, fetched_at.
    """
    run = new_run_id()
    keys, fetched = terms, None
    for kind, named_by in (("recommender", "class_uri"), ("class", "ontology_uri"), ("ontology", None)):
        cache = ResponseCache(store, buckets, kind)
        answers = fetch_responses(keys, partial(fetch, kind), cache.read(), partitions)
        store.write(FETCH_LOG, answers.withColumn("ts", F.lit(run)), kind, [run])
        stored = store.read(FETCH_LOG, FETCH_SCHEMA, kind, [run]).drop("ts")
        cache.merge(stored)
        part = stored.select(F.lit(kind).alias("kind"), "*")
        fetched = part if fetched is None else fetched.unionByName(part)
        if named_by:
            annotations = decode_recommendations(ResponseCache(store, buckets, "recommender").read())
            keys = annotations.select(F.col(named_by).alias("key"))
    return fetched


def answer_locally(store: ResultStore, terms: DataFrame, cached: dict[str, DataFrame],
                   answer: dict[str, Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Answers the terms (`key`) that the service's answers in `cached` lack, then the classes and
    ontologies that cached and local recommendations name, without any service.

    Both dicts have the kinds 'recommender', 'class' and 'ontology'; `answer` makes answers for a table
    of keys. They are stored in a table of their own, apart from the caches, so the keys stay pending
    for a real service. Returns them: kind, key, body, error, fetched_at.
    """
    run = new_run_id()

    def stored(kind: str, keys: DataFrame) -> DataFrame:
        pending = pending_keys(keys.where(F.col("key").isNotNull()), cached[kind])
        store.write(LOCAL_ANSWERS, answer[kind](pending).withColumn("ts", F.lit(run)), kind, [run])
        return store.read(LOCAL_ANSWERS, FETCH_SCHEMA, kind, [run]).drop("ts")

    found = {"recommender": stored("recommender", terms)}
    named = decode_recommendations(cached["recommender"].select(*found["recommender"].columns)).unionByName(
        decode_recommendations(found["recommender"]))
    for kind, named_by in (("class", "class_uri"), ("ontology", "ontology_uri")):
        found[kind] = stored(kind, named.select(F.col(named_by).alias("key")))
    first, *others = [answers.select(F.lit(kind).alias("kind"), "*") for kind, answers in found.items()]
    for other in others:
        first = first.unionByName(other)
    return first

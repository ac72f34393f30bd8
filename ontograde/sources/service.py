"""Filling the annotation-service cache for keys it does not hold yet.

`fetch_responses` calls a user-supplied `fetch(key) -> body` for every distinct key without a
cached successful answer, spread over `partitions` tasks with `mapInPandas`, each with several calls in
flight. A key whose calls all fail gives a row with a NULL body and the last error, so it stays pending
and is tried again next time. Spark may run a task twice, so `fetch` must be safe to repeat; store the answers (for
example with `ResponseCache.merge`) before relying on them. Cell values are sent to whatever
`fetch` calls, so calling a remote service is always the caller's explicit choice.

`vocabulary_answers` answers the same keys offline from the vocabulary route, rendered as
recommendation bodies; `concept_answers` and `ontology_answers` do so for classes and ontologies from
their tables. So a cache can be filled without any service.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontograde.operators.responses import pending_keys
from ontograde.operators.vocabulary import Vocabulary, annotate

RESPONSE_DDL = "key string, body string, error string, fetched_at timestamp"


class Pace:
    """Spaces out the calls of one task, and holds all of them back for a while after an error."""

    def __init__(self, per_second: float | None, first_wait: float, longest_wait: float):
        self.gap = 1 / per_second if per_second else 0.0
        self.first_wait, self.longest_wait = first_wait, longest_wait
        self.lock, self.next_call, self.wait = threading.Lock(), 0.0, 0.0

    def take_turn(self) -> None:
        with self.lock:
            start = max(self.next_call, time.monotonic())
            self.next_call = start + self.gap
        time.sleep(max(0.0, start - time.monotonic()))

    def report(self, failed: bool) -> None:
        """After each failure in a row the wait doubles; a success ends it."""
        with self.lock:
            self.wait = min(self.longest_wait, 2 * self.wait or self.first_wait) if failed else 0.0
            self.next_call = max(self.next_call, time.monotonic() + self.wait)


def fetch_responses(keys: DataFrame, fetch: Callable[[str], str],
                    cached: DataFrame | None = None, partitions: int = 4, calls: int = 8,
                    per_second: float | None = None, attempts: int = 3, first_wait: float = 0.5,
                    longest_wait: float = 60.0) -> DataFrame:
    """(key, body, error, fetched_at) for each distinct key not yet answered in `cached`.

    Each of the `partitions` tasks keeps up to `calls` calls in flight and starts at most `per_second` of
    them a second. A call that fails is made again up to `attempts` times in all, after a wait that doubles
    with every failure in a row from `first_wait` to `longest_wait` seconds.
    """
    todo = keys.select("key").distinct() if cached is None else pending_keys(keys, cached)

    def ask(key: str, pace: Pace) -> tuple:
        error = None
        for _ in range(attempts):
            pace.take_turn()
            try:
                body = fetch(key)
            except Exception as exc:
                pace.report(failed=True)
                error = f"{type(exc).__name__}: {exc}"
            else:
                pace.report(failed=False)
                return key, body, None, pd.Timestamp.now(tz="UTC")
        return key, None, error, pd.Timestamp.now(tz="UTC")

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pace = Pace(per_second, first_wait, longest_wait)
        with ThreadPoolExecutor(calls) as pool:
            for pdf in batches:
                answers = list(pool.map(lambda key: ask(key, pace), pdf["key"]))
                yield pd.DataFrame(answers, columns=["key", "body", "error", "fetched_at"])

    return todo.repartition(partitions).mapInPandas(call, RESPONSE_DDL)


def vocabulary_answers(keys: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Recommendation bodies for keys, from the local vocabulary; keys without a hit get '[]'."""
    terms = keys.select(F.col("key").alias("term")).distinct()
    best = annotate(terms, "term", ["term"], vocab)
    body = F.to_json(F.array(F.struct(
        F.array(F.struct(F.col("ontology_uri").alias("@id"))).alias("ontologies"),
        F.struct(F.array(F.struct(
            F.col("matched_text").alias("text"),
            F.col("match_type").alias("matchType"),
            F.struct(F.struct(F.col("class_uri").alias("self")).alias("links"))
            .alias("annotatedClass"),
        )).alias("annotations")).alias("coverageResult"),
    )))
    answered = terms.join(best, "term", "left")
    return answered.select(
        F.col("term").alias("key"),
        F.when(F.col("ontology_uri").isNull(), F.lit("[]")).otherwise(body).alias("body"),
        F.lit(None).cast("string").alias("error"),
        F.current_timestamp().alias("fetched_at"),
    )


def _looked_up(keys: DataFrame, rows: DataFrame, key: str, body: Column) -> DataFrame:
    """One answer per distinct key from the rows that have it; an error for keys without any."""
    known = rows.groupBy(F.col(key).alias("key")).agg(F.min(F.to_json(body)).alias("body"))
    return keys.select("key").distinct().join(known, "key", "left").select(
        "key", "body", F.when(F.col("body").isNull(), F.lit("not in the local tables")).alias("error"),
        F.current_timestamp().alias("fetched_at"))


def concept_answers(keys: DataFrame, concepts: DataFrame) -> DataFrame:
    """Class details for class keys, from a table of concepts."""
    return _looked_up(keys, concepts, "class_uri", F.struct(
        F.col("class_uri").alias("@id"), F.col("pref_label").alias("prefLabel"),
        F.col("definitions").alias("definition"), F.col("synonyms").alias("synonym")))


def ontology_answers(keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ontology details for ontology keys, from a catalog of ontologies."""
    return _looked_up(keys, catalog, "ontology_uri", F.struct(
        F.col("ontology_uri").alias("@id"), "acronym", F.col("ontology_name").alias("name")))

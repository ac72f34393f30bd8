"""From raw documents to training tokens, in stages that each read what the one before has written.

Every stage takes (spark, docs, tables_dir) and works on all of `docs`. All but the last return the
columns of `documents`; the last adds the tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontograde.llm import bpe, decontamination, jobs, quality, secret_scan, simhash
from ontograde.sources.store import new_run_id, shared_dir


def _with_text(docs: DataFrame, columns: list[str], text: str) -> DataFrame:
    """`docs` with its text taken from another column, and `n_chars` counted anew."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return docs.select(*[new.get(c, F.col(f"`{c}`")).alias(c) for c in columns])


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes bad lines, and documents that are bad or lose too much of their text."""
    return _with_text(quality.text_quality(docs).where("kept"), docs.columns, "clean_text")


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest doc_id."""
    shared_dir(spark)
    return simhash.keep_one_of_each(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontamination.without_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces credentials by a mark."""
    return _with_text(secret_scan.redact(docs), docs.columns, "text")


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds `ids`, the packed token ids, and `n_tokens`, and replaces the text by what the tokens
    decode to."""
    tokens = bpe.TokenColumns(spark, os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    coded = docs.withColumn("text", tokens.round_trip(F.col("text")))
    return coded.withColumn("ids", F.col("text.ids")).withColumn("text", F.col("text.text")).withColumn(
        "n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("secret scan", redact_secrets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of `tables_dir`. Each stage's result is written to the
    cluster's shared folder and read again, so a lost executor never repeats earlier stages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{new_run_id()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

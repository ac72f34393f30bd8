"""Ready-made corpus jobs over a folder of Parquet tables.

Each takes (spark, tables_dir), applies one operator to a whole table (`documents`, `pages` or
`benchmark`) and returns a DataFrame. Results carry digests where the full output would repeat the
corpus; the operators themselves return texts, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontograde.llm import bpe, decontamination, html_text, licenses, line_dedup, pseudonyms, quality
from ontograde.llm import secret_scan, sharding, simhash, warc
from ontograde.sources.store import new_run_id, shared_dir

SHARDS = 16
VOCABULARY = "byte_bpe_50k.json"
#: The pseudonym key of a session that doesn't set spark.ontograde.pseudonym.key. Everyone can read
#: it here, so it links values but doesn't protect them.
PUBLIC_KEY = "public-example-key"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that occur in documents: doc_id, item_id, n_shingles, n_found, containment."""
    return decontamination.contained_items(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards with counts at most one apart: doc_id, size (bytes of the text and
    one), text_crc32, law, shard, slot, grown_shard."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(rows, ["doc_id"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies: doc_id, fingerprint, component_id (the group's smallest doc_id)."""
    shared_dir(spark)
    return simhash.near_duplicates(
        _table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in each document: counts of the known forms, a digest of their spans, and
    all spans as kind:start:end."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secret_scan.listed(known), 256).alias("base_sha256"),
        secret_scan.listed(F.col("secrets")).alias("spans"))


def token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: doc_id, n_tokens, ids_sha256, decoded_sha256.
    `vocabulary` is a tokenizer file; by default the one in the folder TOKENIZER_DIR."""
    tokens = bpe.TokenColumns(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id", tokens.round_trip(F.col("text")).alias("coded"))
    return rows.select(
        "doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.text", 256).alias("decoded_sha256"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in documents: doc_id, license, template, first_word, n_shingles, n_found,
    containment."""
    return licenses.license_notices(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives in the shared folder and read back: page_id, payload_bytes,
    payload_digest, record_type, refers_to, intact."""
    pages = _table(spark, tables_dir, "pages")
    folder = f"{shared_dir(spark)}/archives-{new_run_id()}"
    warc.write_archives(pages, folder)
    kind = pages.schema["page_id"].dataType
    return warc.read_archives(spark, folder).select(
        F.col("record_key").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "intact")


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their personal data replaced: doc_id, text, n_replaced. The session's
    spark.ontograde.pseudonym.key decides the pseudonyms."""
    key = spark.conf.get("spark.ontograde.pseudonym.key", PUBLIC_KEY)
    return pseudonyms.pseudonymise(_table(spark, tables_dir, "documents").select("doc_id", "text"), key)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document."""
    return quality.text_quality(_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    return html_text.extract_text(_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the long lines that it shares with later ones: doc_id, n_lines (before),
    n_dropped, kept_sha256 of the text that stays."""
    found = line_dedup.keep_bitmaps(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped",
                        F.sha2(line_dedup.kept_text(F.col("text"), F.col("keep")), 256).alias("kept_sha256"))

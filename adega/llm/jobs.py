"""One runnable function per corpus job: ``job(spark, folder)`` over the Parquet tables of a folder.

Jobs that need a tokenizer read ``byte_bpe_50k.json`` in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adega.llm.curve_packing import pack_along_curve
from adega.llm.decontamination import find_benchmark_passages
from adega.llm.filter_audit import audit_filters
from adega.llm.katz_model import score_texts
from adega.llm.lexical_search import search_documents
from adega.llm.near_duplicates import near_duplicates
from adega.llm.page_archive import base32_sha1, read_headers, read_payloads, write_archive
from adega.llm.quality import score_quality
from adega.llm.repeated_passages import remove_repeated_passages
from adega.llm.secret_scan import PATTERN_KINDS, find_secrets
from adega.llm.source_mix import mix_sources, words_taken
from adega.llm.token_files import read_token_files, write_token_files
from adega.llm.winnowing import compare_with_edits
from adega.session import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_text(name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file in TOKENIZER_DIR."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and report, from those files, where each lies and its ids' checksum."""
    target = fresh_folder(spark, "tokens")
    write_token_files(_table(spark, folder, "documents"), target, tokenizer_text())
    return read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once."""
    found = remove_repeated_passages(_table(spark, folder, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document by a word-pair model of those that are not held out."""
    return score_texts(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and report, from the archive, each page's payload, its kind of record and the page it revisits."""
    target = fresh_folder(spark, "archive")
    captured = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_archive(_table(spark, folder, "pages"), target, captured)
    payloads = read_payloads(spark, target).select(
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    return read_headers(spark, target).join(payloads, "digest").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 1024 ids, similar documents together."""
    pieces = pack_along_curve(_table(spark, folder, "documents"), tokenizer_text())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _entries(fingerprint: str) -> Column:
    return F.array_join(F.col(fingerprint).cast("array<string>"), " ")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, that of an edited copy, and how like they and the next document's are."""
    found = compare_with_edits(_table(spark, folder, "documents"))
    return found.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        _entries("fingerprint").alias("fingerprint"), _entries("edited_fingerprint").alias("edited_fingerprint"),
                        "near_edited", "near_next")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document by a model of the labelled ones."""
    return score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def _span_text(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of each document: counts by kind, a digest of the pattern matches, and all places."""
    found = find_secrets(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("secrets", lambda s: s["kind"].isin(*PATTERN_KINDS))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_span_text(by_pattern), 256).alias("base_sha256"), _span_text(F.col("secrets")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-duplicates that each document belongs to, and the one document kept of each."""
    return near_duplicates(_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights 1, 2, 3, 1, 2, ... takes of each document."""
    docs = _table(spark, folder, "documents")
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = docs.select("source").distinct().select("source", ((number - 1) % 3 + 1).alias("weight"))
    return words_taken(mix_sources(docs, weights)).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that best match each benchmark item by shared terms."""
    return search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source in each of their 120 orders, step by step."""
    return audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))

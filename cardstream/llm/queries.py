"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns one row per document,
page, piece or finding over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.llm import (
    decontaminate, html_text, lexical, line_dedup, minhash, packing, piece_counts, quality, repeats, secret_scan, simhash,
    warc)
from cardstream.llm.frames import Scratch
from cardstream.sources.tables import read_table


def vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without their fuzzily repeated lines, and how many those were."""
    docs = line_dedup.dedupe_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "text", F.coalesce(F.size("removed_lines"), F.lit(0)).alias("n_removed_lines"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row for each pair."""
    hits = decontaminate.benchmark_leaks("text", read_table(spark, data_dir, "benchmark"))
    return read_table(spark, data_dir, "documents").select("doc_id", F.inline(hits))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.judge(docs).select("doc_id", "quality.*")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 1024 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), vocabulary(), keep_ids=False)


def document_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", piece_counts.piece_counts("text", vocabulary()).alias("n")).select("doc_id", "n.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings of 200 bytes that occur
    twice, as sizes and a digest."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", html_text.main_text("html", pages).alias("text")) \
        .select("*", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from WARC archives written for it."""
    with Scratch(spark) as scratch:
        path = scratch.path()
        warc.write_archives(read_table(spark, data_dir, "pages"), path)
        return scratch.result(warc.read_archives(spark, path).select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the pattern
    matches, and all spans as ``kind:start:end``."""
    found = read_table(spark, data_dir, "documents").select("doc_id", secret_scan.secret_spans("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
                        listed("found").alias("spans"), count("entropy").alias("n_entropy"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document among those whose word shingles agree to 85%."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical.top_documents(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents"))

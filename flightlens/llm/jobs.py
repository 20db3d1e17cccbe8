"""Named corpus jobs: each takes the session and a folder of tables and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import (
    decontaminate,
    exact_dedup,
    html_text,
    language,
    near_dedup,
    packing,
    repeated_spans,
    resampling,
    secret_scan,
    token_counts,
    warc,
)
from flightlens.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts among all documents, with the row that stays of each."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    return secret_scan.secret_report(_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files, read the archives back and report each capture."""
    path = scratch_path(spark, "captures")
    warc.write_captures(_table(spark, data_dir, "pages"), path)
    return warc.capture_report(warc.assemble_captures(warc.read_records(spark, path)))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur elsewhere."""
    return repeated_spans.remove_repeated(_table(spark, data_dir, "documents")).drop("kept")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as tokens, packed into training sequences of 2048."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), packing.default_ranks())


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out quarter."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.learn_languages(docs.where("NOT held_out"))
    return language.identify_language(docs.drop("lang"), model).drop("text")


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return html_text.main_text(_table(spark, data_dir, "pages"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items occur in which documents."""
    return decontaminate.contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and token count of every document, and which are longer than a context of 4096 tokens."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), token_counts.default_model())


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's words, with the weights of all."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))

"""Documents to training sequences: the corpus pipeline as named stages.

Each stage takes the session, the documents left by the one before and the folder
of tables. ``run`` writes every stage's result before the next reads it, so a lost
executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.sketch import key_sketch, split_by_sketch
from flightlens.llm import decontaminate, exact_dedup, language, near_dedup, packing
from flightlens.session import checkpoint_dir, scratch_path

#: A document goes if less than this share of its character n-grams is in use in its language.
LEAST_LANGUAGE_SCORE = 0.3

#: Texts that share this much of their five-word shingles are near copies.
NEAR_COPY = 0.8


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``dropped``; only texts that may be dropped are shuffled."""
    checkpoint_dir(docs.sparkSession)
    dropped = dropped.select("doc_id").checkpoint()
    possible, others = split_by_sketch(docs, key_sketch(dropped, ["doc_id"]), ["doc_id"])
    return others.unionByName(possible.join(dropped, "doc_id", "left_anti").select(docs.columns))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill in missing languages; drop documents without letters or in no known language."""
    # Packed in one column, the documents' own columns can't clash with those found.
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = language.identify_language(rows, language.learn_languages(docs)).where(F.col("score") >= LEAST_LANGUAGE_SCORE)
    known = F.coalesce("row.lang", "lang_pred").alias("lang")
    return found.select(*[known if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without(docs, exact_dedup.exact_duplicates(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return without(docs, near_dedup.near_duplicates(docs, NEAR_COPY).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontaminate.contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(docs, leaks)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place what is left in training sequences."""
    return packing.pack_documents(docs, packing.default_ranks())


STAGES = [
    ("language", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontaminate", drop_benchmark_leaks),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Exact duplicates of whole texts, with native operations and no task that holds a whole group of copies.

Copies are combined three times: inside each input task (Spark's partial
aggregation), then among the rows of one salt, then among the winners of all
salts. Each time the full text is part of the grouping key, so two texts that
share a digest are never merged.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalized(text: Column) -> Column:
    """The text with A-Z in lower case and everything else as it is; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_duplicates(docs: DataFrame, salts: int = 16) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its group of equal texts and whether it stays.

    Columns: ``doc_id``, ``keep_id`` (largest ``doc_id`` of the group), ``group_size``,
    ``kept``, ``text_sha256``. A null text equals an empty one. A row without
    ``doc_id`` counts in its group and stays only if the whole group has no id.
    Rows that repeat the winning ``doc_id`` all stay. Other columns are ignored,
    and an empty table gives an empty result.
    """
    rows = docs.select("doc_id", normalized(F.col("text")).alias("text"))
    digest = F.sha2("text", 256).alias("text_sha256")
    winners = (
        rows.select("doc_id", "text", digest, (F.spark_partition_id() % salts).alias("salt"))
        .groupBy("text_sha256", "salt", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .groupBy("text_sha256", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .where("group_size > 1")
        # The second hash keeps apart different texts that share a digest.
        .select("text_sha256", F.xxhash64("text").alias("check"), "keep_id", "group_size")
    )
    keyed = rows.select("doc_id", digest, F.xxhash64("text").alias("check"))
    return keyed.join(winners, ["text_sha256", "check"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )

"""Numbering of results that grow with the data."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from flightlens.functions import numbering


def test_parts_of_the_sort_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(numbering, "ROWS_PER_TASK", 100, raising=False)
    rows = spark.range(0, 2000, 1, 4).select((-F.col("id")).alias("value"))
    found = numbering.number_sorted(rows, [F.col("value").asc()]).withColumn("part", F.spark_partition_id()).collect()
    assert sorted((r.position, r.value) for r in found) == [(i + 1, i - 1999) for i in range(2000)]
    assert max(Counter(r.part for r in found).values()) <= 200

"""The key sketch loses no match and lets few other rows through."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightlens.functions.sketch import key_sketch, split_by_sketch


@pytest.mark.parametrize(("bits", "most"), [(27, 5), (16, 1500), (3, 50_000)])
def test_possible_matches(spark, bits, most):
    rows = spark.range(50_000).select("id", F.when(F.col("id") % 10 > 0, F.col("id") % 7).alias("part"), F.lit("x").alias("_note"))
    batch = rows.where("id % 100 = 3")
    possible, others = split_by_sketch(rows, key_sketch(batch, ["id", "part"], bits), ["id", "part"], bits)
    found = {r.id for r in possible.collect()}
    assert {r.id for r in batch.collect()} <= found and len(found) <= 500 + most
    assert possible.columns == others.columns == rows.columns
    assert possible.count() + others.count() == 50_000 and others.where("id % 100 = 3").count() == 0


def test_nothing_to_match(spark):
    possible, others = split_by_sketch(spark.range(10), key_sketch(spark.range(0), ["id"]), ["id"])
    assert (possible.count(), others.count()) == (0, 10)

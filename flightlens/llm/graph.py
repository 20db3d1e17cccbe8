"""Connected components of links between rows, by joins and partial aggregation only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in the links ``a``, ``b``.

    Alternates two steps until nothing changes: hang a node's larger neighbours
    on its smallest one, then its smaller ones too. The number of passes grows
    with the logarithm of the longest path. A node with very many neighbours is
    a skewed join key, which adaptive execution splits.
    """
    checkpoint_dir(links.sparkSession)
    pairs = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "root"))).first()
        if state == seen:
            return pairs.select("id", F.col("root").alias("component")).union(
                pairs.select("root", F.col("root").alias("component")).distinct()
            )
        seen = state
        both = pairs.union(pairs.select("root", "id"))
        lowest = both.groupBy("id").agg(F.least(F.min("root"), F.col("id")).alias("low"))
        large = both.join(lowest, "id").where("root > id").selectExpr("root AS id", "low AS root")
        lowest = large.groupBy("id").agg(F.min("root").alias("low"))
        small = large.join(lowest, "id").where("root > low").selectExpr("root AS id", "low AS root")
        pairs = small.union(lowest).distinct().checkpoint()

"""Consecutive 1-based positions in a total order.

Small results (a limited listing, a dimension table, a handful of groups) are
numbered with a plain window. Results that grow with the data are numbered
without funnelling them through one task: a range-partitioned sort, a count per
partition, and a broadcast of the per-partition offsets (one row per partition).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.session import checkpoint_dir

# About how many rows one task sorts: some 300 MB of short rows.
ROWS_PER_TASK = 2_000_000


def number_small(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number a result of bounded size (a limit, a dimension, a few groups)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def number_sorted(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number an unbounded result in parallel.

    The rows are counted first, as the parts of the sort grow in number with them and
    not in size. The sorted frame is checkpointed to the shared checkpoint folder so that the
    counting pass and the numbering pass see the same partitions.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_PER_TASK))
    sorted_df = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    fixed = sorted_df.checkpoint(eager=True)
    counts = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    numbered = fixed.join(F.broadcast(offsets), "_part").withColumn(
        name,
        F.col("_offset") + F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33) + 1,
    )
    return numbered.drop("_part", "_row", "_offset")

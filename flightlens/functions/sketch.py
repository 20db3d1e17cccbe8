"""A bit sketch of keys: which rows of a large table can match a batch at all.

The sketch has a bit for every hash value of a fixed range, so its size is bounded
whatever the number of keys: 16 MB for 27 bits. A row whose bit is not set matches no
key for certain and need not be shuffled for a join. With many more keys than bits most
bits are set and little is saved, but no match is ever lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 27


def _place(keys: list[str], bits: int) -> Column:
    return F.xxhash64(*keys).bitwiseAND((1 << bits) - 1)


def key_sketch(rows: DataFrame, keys: list[str], bits: int = BITS) -> DataFrame:
    """The sketch of the key columns of ``rows``: bitmaps of 32,768 places each, those without a key left out."""
    place = _place(keys, bits)
    return rows.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_seen"))


def split_by_sketch(rows: DataFrame, sketch: DataFrame, keys: list[str], bits: int = BITS) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may be in the sketch, and those whose key is certainly not."""
    place = _place(keys, bits)
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_seen", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    seen = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    marked = rows.join(F.broadcast(sketch), F.bitmap_bucket_number(place) == F.col("_bucket"), "left")
    return marked.where(seen).select(rows.columns), marked.where(~seen).select(rows.columns)

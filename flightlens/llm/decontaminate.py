"""Benchmark items inside documents: containment search with MinHash over windows sized like the items.

A short item is a tiny part of a long document, so their similarity is useless.
Items are therefore partitioned by size, and each partition is compared with
overlapping windows of the documents of a matching size, where an item fills a
fifth of a window at least. Found pairs are checked on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.near_dedup import minhashes
from flightlens.llm.shingles import mix, shingle_rows
from flightlens.session import checkpoint_dir

HASHES = 48

#: log2 of the bits of the filter that window keys pass before they are looked up.
FILTER_BITS = 22

_random = np.random.default_rng(29)
_FACTORS = _random.integers(0, 2**64, HASHES, dtype=np.uint64) | np.uint64(1)
_SALTS = _random.integers(0, 2**64, (64, HASHES), dtype=np.uint64)

_SETS = "shingles array<long>, keys array<long>"


def _size_class(n: int) -> int:
    """Items of class c have from 2**c to 2**(c+1) - 1 shingles."""
    return n.bit_length() - 1


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets, keys, classes = [], [], []
        for found in shingle_rows(batch.column("text")):
            unique = np.unique(found)
            size = _size_class(len(unique)) if len(unique) else None
            sets.append(unique.view(np.int64))
            classes.append(size)
            keys.append([] if size is None else mix(minhashes(unique, _FACTORS) ^ _SALTS[size]).view(np.int64))
        kind = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id"), pa.array(classes, pa.int32()), pa.array(sets, kind), pa.array(keys, kind)],
            ["item_id", "size_class", "shingles", "keys"],
        )


def window_keys(values: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Keys of all windows for the given size classes, in ascending order.

    Class c has windows of 4 * 2**c shingles that start every 2 * 2**c. Minima are
    taken over the steps of the smallest class and joined for the larger ones.
    """
    step = 2 << sizes[0]
    part = max(step, 4096 // step * step)
    lowest = np.concatenate([
        np.minimum.reduceat(values[i : i + part, None] * _FACTORS, np.arange(0, min(part, len(values) - i), step), axis=0)
        for i in range(0, len(values), part)
    ])
    keys = []
    for size in range(sizes[0], sizes[-1] + 1):
        if size > sizes[0]:
            second, lowest = lowest[1::2], lowest[::2].copy()
            lowest[: len(second)] = np.minimum(lowest[: len(second)], second)
        if size in sizes:
            window = lowest.copy()
            window[:-1] = np.minimum(lowest[:-1], lowest[1:])
            keys.append(mix(window ^ _SALTS[size]).ravel())
    return np.concatenate(keys)


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places of each key in the filter."""
    return keys >> np.uint64(64 - FILTER_BITS), keys & np.uint64((1 << FILTER_BITS) - 1)


def _documents(classes: list[int], places: bytes):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = np.zeros(1 << FILTER_BITS, bool)
        listed[np.frombuffer(places, np.int32)] = True
        for batch in batches:
            ids, sets, keys = [], [], []
            for row, found in enumerate(shingle_rows(batch.column("text"))):
                if not len(found) or not classes:
                    continue
                own = window_keys(found, classes)
                a, b = _places(own)
                hits = np.unique(own[listed[a] & listed[b]])
                if len(hits):
                    ids.append(row)
                    sets.append(np.unique(found).view(np.int64))
                    keys.append(hits.view(np.int64))
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(ids, pa.int64())), pa.array(sets, kind), pa.array(keys, kind)],
                ["doc_id", "shingles", "keys"],
            )

    return search


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The items of ``items`` (``item_id``, ``text``) that occur in ``docs`` (``doc_id``, ``text``).

    One row per document and item when at least ``threshold`` of the item's
    five-word shingles occur in the whole document: ``doc_id``, ``item_id``,
    ``n_shingles`` (of the item), ``containment``. An item of fewer than five
    words occurs only in a text of just these words. Empty or null texts hold and
    match nothing; rows without an id are left out; repeated rows count once.
    An item spread over a document in parts far from each other is found if a part
    is large enough for its window.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    sets = (
        items.select("item_id", "text")
        .where("item_id IS NOT NULL")
        .mapInArrow(_items, f"item_id {items.schema['item_id'].dataType.simpleString()}, size_class int, {_SETS}")
        .where("size_class IS NOT NULL")
        .checkpoint()
    )
    classes = [r[0] for r in sets.select("size_class").distinct().collect()]
    # At most one number per place of the filter, however many items there are.
    key = F.explode("keys").alias("key")
    low = F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    high = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    listed = sets.select(key).select(F.explode(F.array(low.cast("int"), high.cast("int"))).alias("place")).distinct()
    places = listed.toPandas()["place"].to_numpy(np.int32).tobytes()
    found = (
        docs.select("doc_id", "text")
        .where("doc_id IS NOT NULL")
        .mapInArrow(_documents(sorted(classes), places), f"doc_id long, {_SETS}")
        .checkpoint()
    )
    pairs = found.select("doc_id", key).join(sets.select("item_id", key), "key").select("doc_id", "item_id").distinct()
    shared = F.size(F.array_intersect(F.col("doc.shingles"), F.col("item.shingles")))
    return (
        pairs.join(found.select("doc_id", "shingles").alias("doc"), "doc_id")
        .join(sets.select("item_id", "shingles").alias("item"), "item_id")
        .select(
            "doc_id",
            "item_id",
            F.size("item.shingles").cast("long").alias("n_shingles"),
            (shared / F.size("item.shingles")).alias("containment"),
        )
        .where(F.col("containment") >= threshold)
        .distinct()
    )

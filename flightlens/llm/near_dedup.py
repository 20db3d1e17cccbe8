"""Near-duplicate texts: MinHash tables with tensored keys, then an exact check of every link.

A table key has to combine several minhashes, and many tables are needed to miss
nothing. Here two small collections of combined minhashes are computed, and each
pair of one from either makes a table's key: 2 x 8 combinations of 3 minhashes
give 64 tables of 6, so 48 minhashes do the work of 384. The lower the threshold,
the more combinations are taken.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.sketch import key_sketch, split_by_sketch
from flightlens.llm.graph import connected_components
from flightlens.llm.shingles import mix, shingle_rows
from flightlens.session import checkpoint_dir

ROWS = 3

#: The share of pairs at the threshold that no table may find.
MISSED = 0.001

#: Documents of a family that are compared at once; larger families are compared block by block.
BLOCK = 128

_SET = ["set_a", "set_b", "n_shingles"]


def minhashes(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest product of any value with each factor, modulo 2**64."""
    parts = [(values[i : i + 4096, None] * factors).min(axis=0) for i in range(0, len(values), 4096)]
    return np.min(parts, axis=0)


def collection_size(threshold: float) -> int:
    """Combinations in each collection, so that at most ``MISSED`` of the pairs at ``threshold`` share no table key.

    A pair shares a key if it agrees on a combination in both collections.
    """
    return math.ceil(math.log(MISSED / 2) / math.log1p(-(threshold**ROWS))) if threshold < 1 else 1


def _sketches(collection: int):
    random = np.random.default_rng(17)
    factors = random.integers(0, 2**64, 2 * collection * ROWS, dtype=np.uint64) | np.uint64(1)
    salts = random.integers(0, 2**64, 2 * collection * ROWS, dtype=np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for found in shingle_rows(batch.column("text")):
                unique = np.unique(found)
                if len(unique):
                    parts = mix(minhashes(unique, factors) ^ salts).reshape(2, collection, ROWS)
                    left, right = mix(parts.sum(axis=2, dtype=np.uint64)).view(np.int64)
                    sums = [int(mix(unique ^ salt).sum(dtype=np.uint64).view(np.int64)) for salt in salts[:2]]
                    rows.append((*sums, len(unique), left, right))
                else:
                    rows.append((0, 0, 0, None, None))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", *_SET, "left", "right"])

    return sketch


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([np.unique(s).view(np.int64) for s in shingle_rows(batch.column("text"))], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("family"), batch.column("blocks"), sets],
            ["doc_id", "family", "blocks", "shingles"],
        )


def shared_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(count > 1) - 1
    keep = count[value] > 1
    owner, value = owner[keep], common[value[keep]]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(value[-1]) + 1 if len(value) else 0, 4096):
        a, b = np.searchsorted(value, [low, low + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], value[a:b] - low] = 1
        shared += has @ has.T
    return shared


def _links_of_group(threshold: float):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("doc_id")
        sets, ids = list(group["shingles"]), group["doc_id"].to_numpy()
        sizes = np.array([len(s) for s in sets], np.float64)
        shared = shared_sizes(sets)
        union = sizes[:, None] + sizes - shared
        linked = 100 * shared >= round(100 * threshold) * union
        # One link per document and connected part says the same as all pairs.
        found, left = [], np.ones(len(ids), bool)
        for i in range(len(ids)):
            if left[i]:
                part, front = np.zeros(len(ids), bool), linked[i]
                while (front & ~part).any():
                    new = front & ~part
                    part |= new
                    front = linked[new].any(axis=0)
                left &= ~part
                found += [(ids[i], other) for other in ids[part] if other != ids[i]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return links


def shared_keys(distinct: DataFrame) -> DataFrame:
    """``doc_id`` and ``key`` of all table keys that several documents have, and few others.

    Documents that share a key share both its parts. There are far fewer parts than keys,
    so keys are made only from parts that several documents have.
    """
    parts = distinct.select(
        "doc_id", F.size("left").alias("half"), F.posexplode(F.concat("left", "right")).alias("place", "part")
    )
    shared = parts.groupBy("part").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    side = lambda where: F.collect_list(F.when(F.expr(where), F.col("part")))
    halves = parts.join(shared, "part").groupBy("doc_id").agg(
        side("place < half").alias("left"), side("place >= half").alias("right")
    )
    pair = F.transform("left", lambda a: F.transform("right", lambda b: a.bitwiseXOR(b)))
    return halves.select("doc_id", F.explode(F.flatten(pair)).alias("key"))


def similar_links(docs: DataFrame, distinct: DataFrame, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` that connect all documents of ``distinct`` whose sets are similar enough.

    Documents that share a table key, directly or through others, form a family.
    Within it all full sets are compared, in blocks that spread over tasks. Only texts
    that may be in a family are shuffled.
    """
    keys = shared_keys(distinct)
    ends = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    shared = keys.groupBy("key").agg(*ends).where("first < last")
    candidates = keys.join(shared, "key").where("doc_id > first").selectExpr("doc_id AS a", "first AS b")
    members = connected_components(candidates)
    blocks = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = members.join(blocks, "component").selectExpr("id AS doc_id", "component AS family", "blocks")
    possible, _ = split_by_sketch(docs.select("doc_id", "text"), key_sketch(members, ["doc_id"]), ["doc_id"])
    sets = (
        possible.join(members, "doc_id")
        .mapInArrow(_shingle_sets, "doc_id long, family long, blocks int, shingles array<long>")
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = sets.withColumn("own", own).select(
        "doc_id", "family", "shingles", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    return (
        dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .select("family", "low", "high", "doc_id", "shingles")
        .groupBy("family", "low", "high")
        .applyInPandas(_links_of_group(threshold), "a long, b long")
    )


def near_duplicates(docs: DataFrame, threshold: float = 0.85) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the group of similar texts it is in.

    Texts are linked when the Jaccard similarity of their full sets of five-word
    shingles reaches ``threshold`` (whole per cents). Columns: ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable over links),
    ``kept`` (it is that document). A text without words is linked with nothing,
    null counts as empty, and one with fewer than five words has a single shingle.
    A row without ``doc_id`` has no component and is kept. Repeats of a row share
    its component. Tables miss a pair at the threshold once in a thousand at most, and
    more similar ones far less.
    """
    checkpoint_dir(docs.sparkSession)
    schema = "doc_id long, set_a long, set_b long, n_shingles long, left array<long>, right array<long>"
    sketches = docs.select("doc_id", "text").mapInArrow(_sketches(collection_size(threshold)), schema).checkpoint()
    distinct = (
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(_SET)
        .agg(F.min(F.struct("doc_id", "left", "right")).alias("first"))
        .select(*_SET, "first.*")
    )
    components = connected_components(similar_links(docs, distinct, threshold))
    first = (
        distinct.select(*_SET, F.col("doc_id").alias("first_id"))
        .join(components.withColumnRenamed("id", "first_id"), "first_id", "left")
        .select(*_SET, F.coalesce("component", "first_id").alias("component"))
    )
    found = sketches.select("doc_id", *_SET).join(first, _SET, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )

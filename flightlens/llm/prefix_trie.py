"""The trie of conversation prefixes: who shares which first turns, and what sharing them saves.

Conversations are sorted by their turns, so that those with a common beginning are
neighbours. Within a partition, neighbours are joined by union-find from the deepest
common beginning to the shallowest; each join makes a node where conversations part. Only
nodes that reach over a partition's edge need more: their parts are added up by key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.session import checkpoint_dir

#: Bytes of a turn's digest in a path.
DIGEST = 16

#: Ids of ended conversations that one row carries when a node lies in several partitions.
IDS_A_ROW = 1000

_SCHEMA = (
    "home long, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, parent_home long, parent_conv_id long, part long, piece long, ids string"
)
_FIELDS = [field.split()[0] for field in _SCHEMA.split(", ")]
_ARROW = pa.schema([(f, pa.string() if f in ("ends_sha256", "ids") else pa.int64()) for f in _FIELDS])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``path`` (its turns' digests in order) and ``words`` of each turn."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.struct("turn", digest.alias("digest"), words.alias("words")).alias("of")
    )
    if conversations is not None:
        alone = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"))
        rows = rows.unionByName(alone, allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("of"))  # skips the nulls of conversations without turns
    return (
        rows.groupBy("conv_id")
        .agg(ordered.alias("of"))
        .select("conv_id", F.unhex(F.array_join("of.digest", "")).alias("path"), F.col("of.words").alias("words"))
    )


def common_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // DIGEST
    differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return int(differ.argmax()) // DIGEST


@dataclass
class Edges:
    """The partitions that hold rows, and how many turns the paths at their edges share.

    ``shared`` compares each partition's first path with the path before it, -1 if there
    is none, and has one more entry for the end. ``within`` compares its first and last path.
    """

    parts: list[int]
    shared: list[int]
    within: list[int]

    def home(self, at: int, depth: int) -> int:
        """The place of the first partition that holds part of the node at this depth that partition ``at`` starts in."""
        while self.shared[at] >= depth:
            at -= 1
            if self.within[at] < depth:
                break
        return at


class _Sorted:
    """The sorted conversations of one partition, joined to a forest."""

    def __init__(self, table: pa.Table, at: int, edges: Edges):
        self.at, self.edges = at, edges
        self.ids = table.column("conv_id").to_pylist()
        paths = table.column("path").to_pylist()
        self.size = len(paths)
        self.length = [len(path) // DIGEST for path in paths]
        self.start = np.r_[0, np.cumsum(self.length)]
        words = table.column("words").combine_chunks()
        self.total = np.r_[0, np.cumsum(words.flatten().to_numpy(), dtype=np.int64)]
        self.before, self.after = edges.shared[at], edges.shared[at + 1]
        self.shared = [self.before, *map(common_turns, paths, paths[1:]), self.after]
        # Each component's values are those of the node at its top; it is named by its first row.
        n = self.size
        self.up, self.top, self.count, self.children = list(range(n)), list(self.length), [1] * n, [0] * n
        self.lowest, self.repeated = list(self.ids), [0] * n
        self.leaves = [int(self.shared[i + 1] < self.length[i]) for i in range(n)]

    def words_before(self, row: int, turns: int) -> int:
        """Words in the first ``turns`` turns of a row."""
        return int(self.total[self.start[row] + max(turns, 0)] - self.total[self.start[row]])

    def find(self, row: int) -> int:
        while self.up[row] != row:
            self.up[row] = row = self.up[self.up[row]]
        return row

    def is_open(self, first: int, count: int, depth: int) -> bool:
        """Whether the node of these rows goes on in another partition."""
        return (first == 0 and self.before >= depth) or (first + count == self.size and self.after >= depth)

    def home(self, first: int, depth: int) -> int:
        return self.edges.home(self.at, depth) if first == 0 else self.at

    def join(self) -> Iterator[tuple]:
        """Join neighbours from the deepest shared beginning up; yields the rows of all nodes."""
        order = sorted(range(1, self.size), key=lambda i: -self.shared[i])
        for depth, neighbours in groupby(order, key=self.shared.__getitem__):
            done = []
            for row in neighbours:
                left, right = self.find(row - 1), self.find(row)
                for one in (left, right):
                    if self.top[one] > depth:
                        done.append((one, self.top[one], *self._values(one)))
                        self.top[one], self.children[one] = depth, 1
                self.up[right] = left
                self.count[left] += self.count[right]
                self.children[left] += self.children[right]
                self.leaves[left] += self.leaves[right]
                self.repeated[left] += self.repeated[right] + self.words_before(row, depth)
                self.lowest[left] = min(self.lowest[left], self.lowest[right])
            # Only now are the nodes at this depth whole, and known as parents.
            for first, top, *values in done:
                parent = self.find(first)
                yield from self._chain(first, depth + 1, top, values, parent)
        yield from self._chain(0, 0, self.top[0], self._values(0), None)

    def _values(self, one: int) -> tuple:
        return self.count[one], self.children[one], self.leaves[one], self.repeated[one], self.lowest[one]

    def _chain(self, first: int, low: int, top: int, values: list, parent: int | None) -> Iterator[tuple]:
        """The nodes from depth ``low`` to ``top``, which all have the same rows."""
        count, children, leaves, repeated, lowest = values
        ended = first
        while ended < first + count and self.length[ended] == top:
            ended += 1
        above = (None, None)
        if parent is not None:
            inside = not self.is_open(parent, self.count[parent], low - 1)
            above = (None, self.lowest[parent]) if inside else (self.home(parent, low - 1), None)
        for depth in range(low, top + 1):
            ids = self.ids[first:ended] if depth == top else []
            from_left = first == 0 and self.before >= depth
            edges = count - 1 + from_left
            saved = repeated - edges * self.words_before(first, depth - 1)
            if from_left:
                saved += self.words_before(0, self.before)
            below = children if depth == top else 1
            below -= first == 0 and self.before > depth
            if self.is_open(first, count, depth):
                home = self.home(first, depth)
                yield home, depth, lowest, count, below, leaves, saved, None, *above, None, None, None
                for piece in range(0, len(ids), IDS_A_ROW):
                    joined = ",".join(map(str, ids[piece : piece + IDS_A_ROW]))
                    yield home, depth, *[None] * 8, self.at, piece, joined
                above = home, None
            else:
                digest = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
                yield None, depth, lowest, count, below, leaves, saved, digest, *above, None, None, None
                above = None, lowest


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node of its pieces of ids, which arrive in order; only one node's state is held."""
    node = state = None
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if (row["home"], row["depth"]) == node:
                state.update(b",")
            else:
                if node:
                    found.append((*node, state.hexdigest()))
                node, state = (row["home"], row["depth"]), hashlib.sha256()
            state.update(row["ids"].encode())
        yield _batch(found, _HASHED)
    if node:
        yield _batch([(*node, state.hexdigest())], _HASHED)


_HASHED = pa.schema([("home", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _edges(ordered: DataFrame) -> Edges:
    """What neighbouring partitions share; two paths of each partition reach the driver."""
    ends = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("part").collect()
    shared = [common_turns(a["last"], b["first"]) for a, b in zip(ends, ends[1:], strict=False)]
    within = [common_turns(row["first"], row["last"]) for row in ends]
    return Edges([row["part"] for row in ends], [-1, *shared, -1], within)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row per node, the beginning of ``depth`` turns that ``n_convs`` conversations have
    in common: ``conv_id`` (the smallest of them), ``depth``, ``parent_conv_id`` (that of the
    beginning without its last turn), ``n_convs``, ``n_children``, ``n_leaves`` (longest
    beginnings under it, itself included), ``saved_tokens`` (words that need not be
    processed again if each node under it is processed once) and ``ends_sha256`` (over the
    ids of the conversations that end here, ascending and joined by commas).

    ``conversations`` (``conv_id``) may add some without turns. Turns go by ``turn``, null
    first, and equal ones by content. A null role or text counts as empty; rows without
    ``conv_id`` are left out, repeated rows are turns of their own, other columns are
    ignored, and without any conversation the result is empty. A conversation is held
    as a digest of 16 bytes and a word count for each turn, never with its texts.
    """
    checkpoint_dir(turns.sparkSession)
    ordered = conversation_paths(turns, conversations).orderBy("path", "conv_id")
    ordered = ordered.withColumn("part", F.spark_partition_id()).checkpoint()
    edges = _edges(ordered)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if len(batch)]
        if batches:
            at = edges.parts.index(batches[0].column("part")[0].as_py())
            rows = _Sorted(pa.Table.from_batches(batches), at, edges).join()
            while some := list(islice(rows, 10_000)):
                yield _batch(some, _ARROW)

    found = ordered.mapInArrow(build, _SCHEMA).checkpoint()
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    across = (
        found.where("home IS NOT NULL AND ids IS NULL")
        .groupBy("home", "depth")
        .agg(F.min("conv_id").alias("conv_id"), *sums, F.max("parent_home").alias("parent_home"))
    )
    pieces = found.where("ids IS NOT NULL").select("home", "depth", "part", "piece", "ids")
    ends = pieces.repartition("home", "depth").sortWithinPartitions("home", "depth", "part", "piece")
    ends = ends.mapInArrow(_hashed, "home long, depth long, ends_sha256 string")
    nobody = F.sha2(F.lit(""), 256)
    across = across.join(ends, ["home", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nobody))
    across = across.withColumn("parent_conv_id", F.lit(None).cast("long")).checkpoint()

    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inside = found.where("home IS NULL")
    known = inside.where("parent_home IS NULL").unionByName(across.where("parent_home IS NULL"), allowMissingColumns=True)
    open_parent = inside.where("parent_home IS NOT NULL").unionByName(
        across.where("parent_home IS NOT NULL"), allowMissingColumns=True
    )
    parents = across.select(
        F.col("home").alias("parent_home"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above")
    )
    resolved = open_parent.join(parents, ["parent_home", "depth"]).withColumn("parent_conv_id", F.col("above"))
    return known.select(result).unionByName(resolved.select(result))

"""Repeated passages anywhere in a corpus, by suffix sorting.

Every byte string of a given width that also starts elsewhere is found with the
difference-cover algorithm: two of three suffixes are sorted by triples and, where
these tie, by the recursively sorted names of the triples; the third suffixes are
merged in; neighbours in the order are compared.

To spread this over tasks, each string is assigned to one of its own 32-byte
grams, the one with the smallest hash. Equal strings have the same such anchor at
the same place, so all suffixes that can match meet in one sort, and text
around anchors that occur only once is never sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.shingles import mix
from flightlens.session import checkpoint_dir

WIDTH = 200
GRAM = 32

#: Texts are searched for anchors in parts of this size, and suffixes sorted in such amounts.
PART = 1 << 22
SORT_BYTES = 1 << 21

_random = np.random.default_rng(53)
_BYTES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POSITION_BITS = 23
_powers: list[np.ndarray] = []


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each string of GRAM bytes."""
    if not _powers or len(_powers[0]) < len(data) + 1:
        size = max(2 * len(data), 1 << 16)
        bases = (_BASE, pow(_BASE, -1, 2**64))
        _powers[:] = [np.cumprod(np.r_[np.uint64(1), np.full(size, b, np.uint64)]) for b in bases]
    power, inverse = _powers
    total = np.r_[np.uint64(0), np.cumsum(_BYTES[data] * power[: len(data)])]
    return mix((total[GRAM:] - total[:-GRAM]) * inverse[: len(data) - GRAM + 1])


def _lowest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])


def anchors(text: bytes, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each anchor of the text, and the first start and the number of the strings assigned to it."""
    keys, firsts, counts = [], [], []
    for begin in range(0, len(text) - width + 1, PART):
        data = np.frombuffer(text, np.uint8)[begin : begin + PART + width - 1]
        hashes = _gram_hashes(data)
        # Of equal hashes in a string the leftmost counts, in every copy of the string.
        low = np.uint64((1 << _POSITION_BITS) - 1)
        ranked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        at = (_lowest_in_windows(ranked, width - GRAM + 1) & low).astype(np.int64)
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        keys.append(hashes[at[first]])
        firsts.append(first + begin)
        counts.append(np.diff(np.r_[first, len(at)]))
    if not keys:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(keys), np.concatenate(firsts), np.concatenate(counts)


def _ranked(keys: np.ndarray) -> np.ndarray:
    """Ranks from 1 of numbers from 0; equal ones share a rank."""
    if int(keys.max(initial=0)) < 1 << 25:  # small numbers are counted, not sorted
        return np.cumsum(np.bincount(keys) > 0)[keys]
    order = np.argsort(keys)
    ordered = keys[order]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(np.r_[True, ordered[1:] != ordered[:-1]])
    return rank


def _joined(*columns: np.ndarray) -> np.ndarray:
    """Numbers that order rows as their columns do."""
    rows = columns[0]
    for column in columns[1:]:
        size = int(column.max(initial=0)) + 1
        if int(rows.max(initial=0)) >= (1 << 62) // size:
            rows = _ranked(rows)
        rows = rows * size + column
    return rows


def suffix_ranks(symbols: np.ndarray, reach: int) -> np.ndarray:
    """Ranks from 1 of all suffixes of the positive ``symbols``, right for the first ``reach`` symbols.

    Suffixes that agree so far may share a rank or be ordered by what follows.
    """
    n = len(symbols)
    if reach <= 1:
        return _ranked(symbols)
    padded = np.r_[symbols, np.zeros(3, np.int64)]
    if reach <= 3 or n < 3:
        return _ranked(_joined(padded[:-3], padded[1:-2], padded[2:-1]))
    # Sort the triples at two of three positions.
    one, two, rest = np.arange(1, n, 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sample = np.r_[one, two]
    names = _ranked(_joined(padded[sample], padded[sample + 1], padded[sample + 2]))
    if names.max() < len(names):
        # Where triples tie, the order of the text of their names decides.
        named = suffix_ranks(np.r_[names[: len(one)] + 1, 1, names[len(one) :] + 1], -(-reach // 3))
        names = np.r_[named[: len(one)], named[len(one) + 1 :]]
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = names
    # Merge the rest: each is compared with the first kind by one symbol and a rank, with the second by two.
    # Every kind is walked in its own order, so that the searches move forward.
    both = _joined(padded[:n], rank[1 : n + 1]), _joined(padded[:n], padded[1 : n + 1], rank[2 : n + 2])
    rest = rest[np.argsort(both[0][rest])]
    one, two = one[np.argsort(rank[one])], two[np.argsort(rank[two])]
    order = np.empty(n, np.int64)
    order[rest] = np.searchsorted(both[0][rest], both[0][rest])
    sample_rank = np.sort(names)
    for kind, value in ((one, both[0]), (two, both[1])):
        order[kind] = np.searchsorted(sample_rank, rank[kind]) + np.searchsorted(np.sort(value[rest]), value[kind])
        order[rest] += np.searchsorted(np.sort(value[kind]), value[rest])
    return order + 1


def repeated(text: np.ndarray, starts: np.ndarray, width: int = WIDTH, copies: np.ndarray | int = 1) -> np.ndarray:
    """Whether the string of ``width`` bytes at each start is also at another start.

    ``copies`` tells how often each start's text occurs.
    """
    order = starts[np.argsort(suffix_ranks(text.astype(np.int64) + 1, width)[starts], kind="stable")]
    strings = np.lib.stride_tricks.sliding_window_view(text, width)
    same = np.zeros(len(order) + 1, bool)
    for i in range(1, len(order), 1 << 14):
        now = order[i : i + (1 << 14)]
        same[i : i + len(now)] = (strings[now] == strings[order[i - 1 : i - 1 + len(now)]]).all(axis=1)
    found = np.zeros(len(text), bool)
    found[order] = same[:-1] | same[1:]
    return found[starts] | (copies > 1)


_KEY = ["text_a", "text_b"]


def _anchor_lists(width: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(text.as_buffer().to_pybytes(), width) for text in batch.column("text")]
            lists = [
                pa.array([part[i].view(np.int64).astype(kind) for part in found], pa.list_(pa.from_numpy_dtype(kind)))
                for i, kind in enumerate((np.int64, np.int64, np.int32))
            ]
            keys = [batch.column(k) for k in _KEY]
            yield pa.RecordBatch.from_arrays([*keys, *lists], [*_KEY, "anchor", "first", "strings"])

    return find


def _spans_of_pieces(rows: pd.DataFrame, width: int) -> pd.DataFrame:
    """The runs of repeated strings in each piece. Equal pieces are sorted once and count as often as they occur."""
    codes, pieces = pd.factorize(rows["piece"])
    sizes = np.array([len(piece) for piece in pieces])
    at, counts = np.cumsum(sizes) - sizes, sizes - width + 1
    owner = np.repeat(np.arange(len(pieces)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    hit = repeated(np.frombuffer(b"".join(pieces), np.uint8), at[owner] + within, width, np.bincount(codes)[owner])
    owner, within = owner[hit], within[hit]
    begins = np.ones(len(owner) + 1, bool)
    begins[1:-1] = (owner[1:] != owner[:-1]) | (within[1:] != within[:-1] + 1)
    low, high, owner = within[begins[:-1]], within[begins[1:]] + width, owner[begins[:-1]]
    # Each row takes the runs of its piece.
    runs = np.bincount(owner, minlength=len(pieces))
    first = np.cumsum(runs) - runs
    row = np.repeat(np.arange(len(rows)), runs[codes])
    run = np.arange(len(row)) - np.repeat(np.cumsum(runs[codes]) - runs[codes], runs[codes]) + first[codes[row]]
    start = rows["first"].to_numpy()[row]
    keys = {k: rows[k].to_numpy()[row] for k in _KEY}
    return pd.DataFrame(keys | {"low": start + low[run], "high": start + high[run]})


def _sorted_pieces(width: int) -> Callable:
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come ordered by anchor; those of one anchor are always sorted together."""
        waiting: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            rows = batch.to_pandas()
            waiting.append(rows)
            size += int(rows["piece"].str.len().sum())
            if size >= SORT_BYTES:
                rows = pd.concat(waiting, ignore_index=True)
                last = int(np.searchsorted(rows["anchor"].to_numpy(), rows["anchor"].iloc[-1]))
                bounds = rows["piece"][:last].str.len().cumsum().to_numpy() // SORT_BYTES
                for _, part in rows[:last].groupby(_whole_anchors(rows["anchor"].to_numpy()[:last], bounds)):
                    yield pa.RecordBatch.from_pandas(_spans_of_pieces(part, width), preserve_index=False)
                waiting = [rows[last:]]
                size = int(waiting[0]["piece"].str.len().sum())
        if size:
            rows = pd.concat(waiting, ignore_index=True)
            yield pa.RecordBatch.from_pandas(_spans_of_pieces(rows, width), preserve_index=False)

    return sort


def _whole_anchors(anchor: np.ndarray, part: np.ndarray) -> np.ndarray:
    """The part of each row, where an anchor's rows all belong to the part of its first."""
    first = np.r_[True, anchor[1:] != anchor[:-1]][: len(anchor)]
    return part[first][np.cumsum(first) - 1] if len(anchor) else part


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        columns = batch.column("text"), batch.column("spans").to_pylist(), batch.column("whole").to_pylist()
        for text, spans, whole in zip(*columns, strict=True):
            text = text.as_buffer().to_pybytes()
            merged: list[list[int]] = [[0, len(text)]] if whole else []
            for span in [] if merged else sorted((s["low"], s["high"]) for s in spans or ()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            edges = [0, *[x for span in merged for x in span], len(text)]
            left = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((len(text), len(text) - len(left), len(merged), hashlib.sha256(left).hexdigest(), left))
        kinds = [pa.int64()] * 3 + [pa.string(), pa.binary()]
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column(k) for k in _KEY] + [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
            [*_KEY, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def remove_repeated(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Each text of ``docs`` (``doc_id``, ``text``) without the bytes of any repeated string of ``width`` bytes.

    A string counts as repeated if it starts anywhere else in the given texts, the
    same text included; all its places are removed. Columns: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` and ``kept``, the bytes
    left. Null counts as empty. Equal texts are searched once, and go whole if they
    are long enough; this holds for repeated rows too.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    digest = F.sha2(text, 256)
    # Never null, so that every join below sees the same texts and Spark shuffles them once.
    half = lambda first: F.coalesce(F.conv(F.substring(digest, first, 15), 16, 10).cast("long"), F.lit(0).cast("long"))
    rows = docs.select("doc_id", text.alias("text"), half(1).alias("text_a"), half(16).alias("text_b"))
    checkpoint_dir(docs.sparkSession)
    lists = "text_a long, text_b long, anchor array<long>, first array<long>, strings array<int>"
    listed = rows.select(*_KEY, "text").mapInArrow(_anchor_lists(width), lists).checkpoint()
    listed = listed.dropDuplicates(_KEY).select(*_KEY, F.inline(F.arrays_zip("anchor", "first", "strings")))
    again = listed.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    distinct = rows.groupBy(_KEY).agg(F.any_value("text").alias("text"))
    piece = F.col("text").substr(F.col("first").cast("int") + 1, F.col("strings") + width - 1)
    spans = (
        distinct.join(listed.join(again, "anchor"), _KEY)
        .select(*_KEY, "anchor", "first", piece.alias("piece"))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_sorted_pieces(width), "text_a long, text_b long, low long, high long")
        .groupBy(_KEY)
        .agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    )
    whole = rows.groupBy(_KEY).agg((F.count(F.lit(1)) > 1).alias("copied")).where("copied")
    results = (
        distinct.join(spans, _KEY, "left")
        .join(whole, _KEY, "left")
        .select(*_KEY, "text", "spans", ((F.octet_length("text") >= width) & F.col("copied").isNotNull()).alias("whole"))
        .mapInArrow(
            _without_spans,
            "text_a long, text_b long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary",
        )
    )
    return rows.select("doc_id", *_KEY).join(results, _KEY).drop(*_KEY)

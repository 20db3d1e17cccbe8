"""Importance resampling: drawing documents so that their words are spread like a target's.

Every run of words is a feature and falls in one of a fixed number of buckets. What a
bucket gains is the log ratio of its shares in the target and in the documents. A
document's weight is the sum of its features' gains, and adding Gumbel noise to it turns
the highest scores into a random draw by weight, without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.numbering import number_sorted
from flightlens.session import checkpoint_dir

#: What parts words, once A-Z are in lower case: ASCII but for digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SLICE_BYTES = 4 << 20


def _slices(column: pa.Array) -> Iterator[pa.Array]:
    """The column in slices of a few megabytes of text; a longer text is a slice of its own."""
    column = column.cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(column).to_numpy())
    first = 0
    while first < len(column):
        limit = (ends[first - 1] if first else 0) + SLICE_BYTES
        last = max(first + 1, int(np.searchsorted(ends, limit, "right")))
        yield column[first:last]
        first = last


def text_features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text number of every run of up to ``longest`` words, and the words of each text.

    Words are numbered by their place in a dictionary. A run is a pair of numbers, of
    the run without its last word and of that word, so each distinct run is hashed once.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS)
    owner, flat = pc.list_parent_indices(split), pc.list_flatten(split)
    filled = pc.greater(pc.binary_length(flat), 0)  # a text that starts or ends between words has empty ones there
    owner = owner.filter(filled).to_numpy().astype(np.int64)
    encoded = flat.filter(filled).dictionary_encode()
    word = encoded.indices.to_numpy().astype(np.int64)
    spelled = encoded.dictionary.cast(pa.large_binary()).to_pylist()
    run, crc = word, np.array([zlib.crc32(w) for w in spelled], np.int64)
    found, owners = [crc[run] % buckets], [owner]
    for n in range(1, longest):
        whole = np.flatnonzero(owner[n:] == owner[: len(owner) - n])
        pairs, longer = np.unique(run[whole] * len(spelled) + word[whole + n], return_inverse=True)
        before, last = np.divmod(pairs, max(len(spelled), 1))
        ends = zip(last.tolist(), crc[before].tolist(), strict=True)
        crc = np.array([zlib.crc32(b" " + spelled[i], start) for i, start in ends], np.int64)
        run = np.zeros(len(owner), np.int64)
        run[whole] = longer
        found.append(crc[longer] % buckets)
        owners.append(owner[whole])
    return np.concatenate(found), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _slices(batch.column("text")):
                total += np.bincount(text_features(part, longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in rows.collect():  # a row for each bucket at most
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares in target and source, rounded down."""
    size, s_all, t_all = len(source), float(source.sum()), float(target.sum())
    ratios = ((t + 1.0) * (s_all + size) / ((s + 1.0) * (t_all + size)) for s, t in zip(source, target, strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """1000 times a standard Gumbel value fixed by seed and id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of ``docs`` (``doc_id``, ``text``) so that they resemble ``target`` (``text``).

    One row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``,
    which counts the drawn documents from 1 by falling score, ties by ``doc_id``, and is
    null for the others. Only documents of ``least_words`` words or more are drawn from.
    A null text has no words and weight 0. Rows without ``doc_id`` share one random value
    and come first among ties; rows that repeat a ``doc_id`` are drawn each by itself.
    Other columns are ignored. An empty target favours documents of rare words, and an
    empty ``docs`` gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for part in _slices(batch.column("text")):
                bucket, owner, words = text_features(part, longest, buckets)
                weight = np.zeros(len(part), np.int64)
                np.add.at(weight, owner, gains[bucket])
                columns = {
                    "doc_id": batch.column("doc_id")[first : first + len(part)],
                    "n_words": words,
                    "n_features": np.bincount(owner, minlength=len(part)),
                    "weight": weight,
                }
                yield pa.RecordBatch.from_pydict(columns)
                first += len(part)

    key = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInArrow(
        weigh, f"doc_id {key}, n_words long, n_features long, weight long"
    )
    scored = weighed.select(
        "doc_id",
        "n_features",
        "weight",
        (F.col("weight") + _noise(F.col("doc_id"), seed)).alias("score"),
        (F.col("n_words") >= least_words).alias("eligible"),
    ).checkpoint()
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id")]
    drawn = scored.where("eligible").count() * percent // 100
    return number_sorted(scored, order, "place").select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank")
    )

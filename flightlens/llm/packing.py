"""Packing tokenized documents into training sequences of a fixed length.

Partitions pack on their own by best-fit decreasing and compare their number of
sequences with a lower bound. Where they need more than the bound, the documents
of unfilled sequences are exchanged between partitions and packed again.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.session import checkpoint_dir

#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

END_ID = 0

#: Pieces that one task packs.
GROUP = 100_000

_PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"


class _Merged(dict):
    """Token ids of a text's parts as little-endian bytes; a part is merged when first met."""

    LIMIT = 400_000

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})

    def __missing__(self, part: str) -> bytes:
        ids = np.array(self._encoding.encode_ordinary(part), "<u4").tobytes()
        if len(self) < self.LIMIT:
            self[part] = ids
        return ids


def _tokenizer(ranks: bytes, added: dict[str, int]):
    import regex

    parts, merged = regex.compile(SPLIT), _Merged(ranks)
    whole = {token: id_.to_bytes(4, "little") for token, id_ in added.items()}
    apart = re.compile(f"({'|'.join(map(re.escape, sorted(whole, key=len, reverse=True))) or '(?!)'})")

    def encode(text: str) -> bytes:
        found = []
        for i, between in enumerate(apart.split(text)):
            found += [whole[between]] if i % 2 else [merged[part] for part in parts.findall(between)]
        return b"".join(found)

    return encode


def _added_tokens(ranks_path: str) -> dict[str, int]:
    with open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def token_pieces(docs: DataFrame, ranks_path: str, length: int = 2048) -> DataFrame:
    """The pieces of each text of ``docs`` (``doc_id``, ``text``): token ids and an end id, cut only if too long.

    ``ranks_path`` names the byte-pair vocabulary as ranks; the json of that name beside
    it lists the added tokens, which are never split or merged. Cuts leave pieces of
    exactly ``length`` tokens but for the first, which may be shorter. A null or
    empty text is just its end id.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary's fixed size
    added = _added_tokens(ranks_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(ranks.value, added)
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encode(text.as_py() or "") + END_ID.to_bytes(4, "little")
                n = len(ids) // 4
                edges = [0, *range((n - 1) % length + 1, n + 1, length)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
                    found.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
            columns = list(zip(*found, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], re.findall(r"(\w+) \w+(?:,|$)", _PIECES)
            )

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each length, and the space left in each bin.

    Longest first, each goes where the least space is left that still holds it.
    ``open_at`` has a bit for every amount of space that some bin has left.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_space: list[list[int]] = [[] for _ in range(size + 1)]
    open_at, space = 0, []
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = open_at >> need
        if fitting:
            left = need + (fitting & -fitting).bit_length() - 1
            bin_ = with_space[left].pop()
            if not with_space[left]:
                open_at &= ~(1 << left)
        else:
            left, bin_ = size, len(space)
            space.append(size)
        bins[i], offsets[i] = bin_, size - left
        space[bin_] = left - need
        with_space[left - need].append(bin_)
        open_at |= 1 << (left - need)
    return bins, offsets, np.array(space, np.int64)


def least_bins(lengths: np.ndarray, size: int) -> int:
    """A number of bins that no packing can beat, from dual-feasible functions.

    For each k up to half a bin: lengths under k count nothing, lengths over
    ``size - k`` a whole bin, the rest their size. No filled bin can then count
    more than one, so the sum bounds the number of bins.
    """
    count = np.bincount(lengths, minlength=size + 1).astype(np.int64)
    tokens, many = np.cumsum(count * np.arange(size + 1)), np.cumsum(count)
    k = np.arange(size // 2 + 1)
    middle = tokens[size - k] - np.where(k > 0, tokens[k - 1], 0)
    whole = many[size] - many[size - k]
    return int((-(-middle // size) + whole).max()) if len(lengths) else 0


def _pack_group(size: int, turn: int):
    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"]).reset_index(drop=True)
        lengths = group["length"].to_numpy(np.int64)
        bins, offsets, space = best_fit_decreasing(lengths, size)
        # With a gap to the bound every unfilled sequence is up for exchange, else only the emptiest.
        open_bins = space > 0 if len(space) > least_bins(lengths, size) else np.arange(len(space)) == space.argmax()
        return group.assign(
            sequence_id=(turn << 56) + (int(key[0]) << 24) + bins, offset=offsets, open=(open_bins & (space > 0))[bins]
        )

    return pack


def pack_sequences(pieces: DataFrame, length: int = 2048, turns: int = 4, group: int = GROUP) -> DataFrame:
    """Place ``pieces`` (with ``doc_id``, ``piece``, ``length``) in as few sequences of ``length`` tokens as it can.

    Adds ``sequence_id`` and ``offset``; pieces of a sequence follow each other
    without a gap. Each turn packs groups of about ``group`` pieces. What lies in
    unfilled sequences of a group above its lower bound, and in the emptiest one
    of any other, is dealt to new groups for the next turn, until one group takes
    all that is left or ``turns`` are over.
    """
    checkpoint_dir(pieces.sparkSession)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    done, rest = [], pieces
    for turn in range(turns):
        groups = max(1, -(-rest.count() // group))
        dealt = rest.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups)))
        packed = dealt.groupBy("group").applyInPandas(
            _pack_group(length, turn), f"{schema}, group long, sequence_id long, offset long, open boolean"
        )
        packed = packed.drop("group").checkpoint()
        if groups == 1 or turn == turns - 1:
            done.append(packed.drop("open"))
            break
        done.append(packed.where("NOT open").drop("open"))
        rest = packed.where("open").select(pieces.columns)
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    return result


def pack_documents(docs: DataFrame, ranks_path: str, length: int = 2048) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack all of them; one row per piece.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset``. Rows without ``doc_id`` and repeated rows are
    packed like any other. An empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, ranks_path, length).checkpoint()
    return pack_sequences(pieces, length).withColumn("length", F.col("length").cast("long"))


def default_ranks() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

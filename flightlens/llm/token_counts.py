"""Token counts of whole texts for a byte-pair vocabulary, without making the tokens.

A text is cut where no piece of the vocabulary could reach across. Each part is
merged with a heap of adjacent pairs over a linked list of symbols; a part that
was met before is only looked up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary writes a blank. Pieces hold it at their start only.
BLANK = "▁"

CHUNK = 1 << 20


def merged_symbols(text: str, ranks: dict[str, int]) -> int:
    """Tokens of ``text`` when the adjacent pair of lowest rank is merged until none is left.

    Symbols are a linked list: ``after[i]`` is where the symbol that starts at i ends,
    ``before[i]`` where the symbol that ends at i starts. ``pair[i]`` is the rank of
    that symbol with its successor. Of equal ranks the leftmost pair goes first. A
    character that the vocabulary lacks counts as its UTF-8 bytes.
    """
    n = len(text)
    after, before = list(range(1, n + 1)), list(range(-1, n))
    pair = [ranks.get(text[i : i + 2]) for i in range(n - 1)] + [None]
    heap = [rank * n + i for i, rank in enumerate(pair) if rank is not None]
    heapify(heap)
    count = n
    while heap:
        rank, left = divmod(heappop(heap), n)
        if pair[left] != rank:
            continue  # one of the two was merged with another symbol meanwhile
        middle = after[left]
        after[left] = end = after[middle]
        before[end], pair[middle] = left, None
        count -= 1
        pair[left] = rank = ranks.get(text[left : after[end]]) if end < n else None
        if rank is not None:
            heappush(heap, rank * n + left)
        if left:
            first = before[left]
            pair[first] = rank = ranks.get(text[first:end])
            if rank is not None:
                heappush(heap, rank * n + first)
    if not ranks.keys() >= set(text):
        starts, i = [], 0
        while i < n:
            starts.append(i)
            i = after[i]
        alone = (text[i] for i in starts if after[i] == i + 1 and text[i] not in ranks)
        count += sum(len(c.encode()) - 1 for c in alone)
    return count


class TokenCounter:
    """Counts the tokens of texts for one vocabulary; ``known`` keeps the counts of short parts."""

    KEPT, KEPT_LENGTH = 1_000_000, 40

    def __init__(self, model: bytes, known: dict[str, int] | None = None):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=model)
        self._known = {} if known is None else known
        pieces = range(self._model.vocab_size())
        if not any(map(self._model.is_byte, pieces)):
            raise ValueError("the vocabulary has no byte pieces")
        other = (self._model.is_byte, self._model.is_control, self._model.is_unknown)
        scores = {
            self._model.id_to_piece(i): self._model.get_score(i) for i in pieces if not any(kind(i) for kind in other)
        }
        places = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self._ranks = {piece: places[score] for piece, score in scores.items()}
        self._joined = {piece[i : i + 2] for piece in scores for i in range(len(piece) - 1)}
        if any(pair[1] == BLANK != pair[0] for pair in self._joined):
            raise ValueError("the vocabulary has pieces with a blank after another character")

    def _merged(self, part: str) -> int:
        if len(part) > self.KEPT_LENGTH:
            # Characters that are neighbours in no piece are never merged: a heap for each stretch between them.
            edges = [i for i in range(1, len(part)) if part[i - 1 : i + 1] not in self._joined]
            stretches = zip([0, *edges], [*edges, len(part)], strict=True)
            return sum(merged_symbols(part[start:end], self._ranks) for start, end in stretches)
        count = merged_symbols(part, self._ranks)
        if len(self._known) < self.KEPT:
            self._known[part] = count
        return count

    def count(self, text: str) -> int:
        """The number of tokens of the whole text, a stretch of about a million characters at a time."""
        text, total, begin = self._model.normalize(text), 0, 0
        while begin < len(text):
            cut = _WORD_START.search(text, begin + CHUNK)
            end = cut.start() + 1 if cut else len(text)
            for part in _PART.findall(text, begin, end):
                total += self._known.get(part) or self._merged(part)
            begin = end
        return total


_PART = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
_WORD_START = re.compile(f"[^{BLANK}]{BLANK}")


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Size and token count of each text of ``docs`` (``doc_id``, ``text``), and whether it is over ``limit``.

    ``model_path`` names a SentencePiece byte-pair model. Counts are those of its
    library for the text alone, without begin or end tokens; names of control tokens
    inside a text are ordinary characters. Columns: ``doc_id``, ``n_bytes``, ``n_tokens``,
    ``over_limit``. A null text counts as empty and has no tokens. Rows that repeat or
    have no ``doc_id`` are counted like any other, other columns are ignored, and an
    empty table gives an empty result.
    """
    with open(model_path, "rb") as file:
        # A vocabulary's fixed size. A Python worker keeps the value, and with it the counts, from task to task.
        shared = docs.sparkSession.sparkContext.broadcast((file.read(), {}))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(*shared.value)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def default_model() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

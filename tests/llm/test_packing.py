from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from flightlens.llm import packing
from tests.llm.conftest import prose


def test_tokens_and_places(documents):
    texts = [None, "", " ", "don't  stop\n\n  now", "Ünïcødé 漢字 \U0001f600", prose(1, 900), prose(2, 30), prose(2, 30), " x  y"]
    texts += ["one <|endoftext|> two", "<|endoftext|><|endoftext|>\n", "a  <|endoftext|>  b <|endoftext|", prose(3, 300) + "<|endoftext|>"]
    rows = packing.pack_documents(documents(list(enumerate(texts))), packing.default_ranks(), 256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    assert sum(r.length for r in rows) == sum(map(len, ids))
    for r in rows:
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(piece, "<u4").tobytes())
        assert r.piece == 0 or r.length == 256
    for sequence in {r.sequence_id for r in rows}:
        places = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [p for p, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 256


@pytest.mark.parametrize("seed", range(5))
def test_no_packing_beats_the_bound(seed):
    pick = random.Random(seed)
    size = pick.choice([10, 64, 100])
    lengths = np.array([pick.randint(1, size) for _ in range(200)])
    bins, offsets, space = packing.best_fit_decreasing(lengths, size)
    assert packing.least_bins(lengths, size) <= len(space) == bins.max() + 1
    assert (np.bincount(bins, lengths) + space == size).all()
    assert packing.least_bins(np.array([6] * 4 + [4] * 2), 10) == 4


def test_exchange_between_groups_saves_sequences(spark):
    pick = random.Random(3)
    pieces = spark.createDataFrame([(i, 0, pick.randint(30, 60)) for i in range(400)], "doc_id long, piece int, length int")
    apart = packing.pack_sequences(pieces, 100, turns=1, group=20).select("sequence_id").distinct().count()
    packed = packing.pack_sequences(pieces, 100, turns=4, group=20)
    assert packed.count() == 400 and packed.select("sequence_id").distinct().count() < apart
    assert max(r[1] for r in packed.groupBy("sequence_id").sum("length").collect()) <= 100


def test_empty_table(documents):
    assert packing.pack_documents(documents([]), packing.default_ranks()).count() == 0

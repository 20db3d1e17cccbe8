from __future__ import annotations

import collections
import hashlib

import numpy as np
import pytest

from flightlens.llm import repeated_spans as rs
from tests.llm.conftest import prose


def expected(texts: list[str | None], width: int) -> list[tuple[int, int, int, str]]:
    """By looking at every string of every text."""
    data = [(t or "").encode() for t in texts]
    count = collections.Counter(d[i : i + width] for d in data for i in range(len(d) - width + 1))
    rows = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - width + 1):
            if count[d[i : i + width]] > 1:
                gone[i : i + width] = [True] * width
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        rows.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return rows


@pytest.mark.parametrize("width", [40, 200])
def test_equals_brute_force(documents, width):
    shared, other = prose(1, 60), prose(2, 25)
    texts = [
        prose(3, 50) + shared + prose(4, 40), shared, "Ü" + shared[:-3] + "ß", prose(5, 9) + other * 3, other, None, "",
        "short", "a" * 500, "ab" * 300, prose(6, 80), prose(6, 80), "x" * width, "x" * (width - 1), "é" * 210,
    ]
    rows = rs.remove_repeated(documents(list(enumerate(texts))), width).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows] == expected(texts, width)


@pytest.mark.parametrize("letters", [1, 2, 4, 200])
def test_suffix_order_finds_all_repeats(letters):
    pick = np.random.default_rng(letters)
    for _ in range(40):
        text = pick.integers(0, letters, pick.integers(12, 300)).astype(np.uint8)
        width = int(pick.integers(2, 12))
        starts = np.arange(len(text) - width + 1)
        count = collections.Counter(text[i : i + width].tobytes() for i in starts)
        assert rs.repeated(text, starts, width).tolist() == [count[text[i : i + width].tobytes()] > 1 for i in starts]


def test_small_sorts_and_parts_change_nothing(monkeypatch):
    text = (prose(7, 900) + prose(8, 60) + prose(9, 900) + prose(8, 60)).encode()
    whole = [x.tolist() for x in rs.anchors(text)]
    monkeypatch.setattr(rs, "PART", 1000)
    keys, firsts, counts = rs.anchors(text)
    assert sum(counts) == sum(whole[2]) == len(text) - rs.WIDTH + 1
    assert set(keys.tolist()) == set(whole[0])


def test_empty_table(documents):
    assert rs.remove_repeated(documents([])).count() == 0

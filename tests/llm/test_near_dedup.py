from __future__ import annotations

import random
import re
import string

import numpy as np

from flightlens.llm import near_dedup
from flightlens.llm.near_dedup import near_duplicates
from tests.llm.conftest import prose

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def expected(texts: list[str | None]) -> list[tuple[int, int]]:
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


def varied(text: str, seed: int, edits: int) -> str:
    pick, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"changed{pick.randrange(999)}"
    return " ".join(words)


def test_components_equal_brute_force(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 8)  # so that families span several blocks
    base, short = prose(1, 260), "Just Four words here"
    texts = [varied(base, i, i % 9) for i in range(40)] + [prose(i, 80) for i in range(50, 60)]
    texts += [short, short.upper(), None, "", " \t\n", "one", "ONE", base.upper(), base.replace(" ", "\n\t")]
    rows = near_duplicates(documents(list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == expected(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_repeated_and_missing_ids(documents):
    text = prose(2, 30)
    rows = near_duplicates(documents([(4, text), (4, text), (9, text), (None, text)])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [
        (0, 0, True), (4, 4, True), (4, 4, True), (9, 4, False)]


def test_keys_are_made_of_shared_parts_only(spark):
    rows = [(1, [10, 20], [3, 4]), (2, [10, 21], [3, 5]), (3, [30, 31], [6, 7]), (4, [32, 33], [6, 8])]
    distinct = spark.createDataFrame(rows, "doc_id long, left array<long>, right array<long>")
    # 3 and 4 have a right part in common, but no left one.
    assert sorted(near_dedup.shared_keys(distinct).collect()) == [(1, 10 ^ 3), (2, 10 ^ 3)]


def test_shared_sizes():
    sets = [np.array([1, 2, 3]), np.array([2, 3, 9]), np.array([7]), np.array([], np.int64)]
    assert near_dedup.shared_sizes(sets)[0].tolist()[1:] == [2, 0, 0]


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0

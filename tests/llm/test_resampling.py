from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest

from flightlens.llm import resampling
from tests.llm.conftest import prose

TEXTS = [None, "", " ", "One", "-one, TWO! two\x00three-", "ÄÖ äö Straße 漢字 x1 2y", "Ab\tab\nAB" * 40]


def runs(text: str | None, longest: int) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs: list[tuple], target: list[str | None], percent: int, longest: int, buckets: int) -> dict:
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    source = Counter(bucket(r) for _, text in docs for r in runs(text, longest))
    wanted = Counter(bucket(r) for text in target for r in runs(text, longest))
    s_all, t_all = source.total(), wanted.total()
    gain = {
        b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((source[b] + 1) * (t_all + buckets))))
        for b in source
    }
    rows = {}
    for doc_id, text in docs:
        h = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(r)] for r in runs(text, longest))
        rows[doc_id] = [len(runs(text, longest)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))]
    eligible = sorted((-rows[i][2], i) for i, text in docs if len(runs(text, 1)) >= 20)
    drawn = {i: place for place, (_, i) in enumerate(eligible[: percent * len(eligible) // 100], 1)}
    return {i: (*row, drawn.get(i)) for i, row in rows.items()}


@pytest.mark.parametrize(("longest", "slice_bytes"), [(1, 4 << 20), (3, 500)])
def test_equals_a_plain_version(documents, monkeypatch, longest, slice_bytes):
    monkeypatch.setattr(resampling, "SLICE_BYTES", slice_bytes)
    docs = [*enumerate(TEXTS), *((i, prose(i % 60, 5 + i)) for i in range(10, 90))]
    target = [prose(3, 50), None, "ab ab"]
    frame = documents(list(enumerate(target)))
    rows = resampling.resample(documents(docs), frame, percent=30, longest=longest, buckets=97).collect()
    found = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in rows}
    assert len(rows) == len(docs) and found == expected(docs, target, 30, longest, 97)


def test_draws_what_resembles_the_target(documents):
    docs = [(i, " ".join(["kalo" if i % 4 else "miru"] * 10 + [f"w{i}"] * 15)) for i in range(400)]
    drawn = resampling.resample(documents(docs), documents([(0, "miru " * 1000)]), percent=20).where("rank > 0")
    ids = [r.doc_id for r in drawn.collect()]
    assert len(ids) == 80 and all(i % 4 == 0 for i in ids)


def test_missing_ids_and_repeated_rows(documents):
    rows = resampling.resample(documents([(None, prose(1, 30)), (5, prose(2, 30)), (5, prose(2, 30))]), documents([]), percent=100)
    assert sorted(r["rank"] for r in rows.collect()) == [1, 2, 3]
    assert resampling.resample(documents([]), documents([])).count() == 0


def test_no_words_in_a_slice():
    bucket, owner, words = resampling.text_features(pa.array(["", "--"], pa.large_string()), 2, 10)
    assert len(bucket) == len(owner) == 0 and words.tolist() == [0, 0]

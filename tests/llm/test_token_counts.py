from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceProcessor

from flightlens.llm import token_counts
from tests.llm.conftest import prose

SIGNS = [" ", "  ", "▁", "a", "the", "ing", "t", "09", "\n", "\t", "<s>", "<0x0A>", "é", "漢", "\x00", "ﬁ", "\U0001f600", "==", "-"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=token_counts.default_model())


def test_same_counts_as_the_library(documents, library):
    pick = random.Random(8)
    texts = [None, "", " ", "   ", prose(1, 5000), "na" * 5000, " " * 5000, "</s><unk>", "Xé" * 900]
    texts += ["".join(pick.choices(SIGNS, k=pick.randrange(80))) for _ in range(2000)]
    rows = token_counts.count_tokens(documents(list(enumerate(texts))), token_counts.default_model(), 2000).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text))), repr(text[:90])
        assert r.over_limit == (r.n_tokens > 2000)


def test_stretches_of_a_long_text_add_up(monkeypatch, library):
    monkeypatch.setattr(token_counts, "CHUNK", 50)
    with open(token_counts.default_model(), "rb") as file:
        counter = token_counts.TokenCounter(file.read())
    text = "  ".join(prose(i, 7) for i in range(40)) + "   "
    assert counter.count(text) == len(library.encode(text))


def test_lowest_rank_and_leftmost_first():
    # Made-up ranks: "bc" goes before "ab", and of "aaa" the first two letters are merged.
    assert token_counts.merged_symbols("abc", {"a": 9, "b": 9, "c": 9, "bc": 1, "ab": 2}) == 2
    assert token_counts.merged_symbols("aaab", {"a": 9, "b": 9, "aa": 1, "ab": 2, "aaab": 3}) == 1
    assert token_counts.merged_symbols("aé", {"a": 1}) == 3


def test_missing_and_repeated_ids(documents):
    rows = token_counts.count_tokens(documents([(None, "a"), (1, "a"), (1, "a")]), token_counts.default_model())
    assert [r.n_tokens for r in rows.collect()] == [1, 1, 1]
    assert token_counts.count_tokens(documents([]), token_counts.default_model()).count() == 0

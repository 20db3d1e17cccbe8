from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flightlens.llm import language


def test_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = language.learn_languages(docs.where(~held_out))
    rows = language.identify_language(docs.where(held_out & F.col("lang").isNotNull()), model).collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.fixture
def two(spark):
    # Made-up languages that share no syllables.
    rows = [(i, text * 30, lang, "x") for i in range(20) for text, lang in (("kalo miru ", "aa"), ("шово дежи ", "bb"))]
    rows += [(90, None, "aa", "x"), (91, "kalo", None, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_odd_texts(spark, two):
    model = language.learn_languages(two)
    texts = ["KALO miru", "шово", None, "", "123 ...", "kalo " * 400_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = language.identify_language(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["aa", "bb", "und", "und", "und", "aa"]
    assert rows[2].score == 0


def test_many_languages(spark):
    # Made-up languages, each with letters of its own.
    own = {f"l{i:03}": "".join(chr(0x4E00 + 5 * i + k) for k in range(5)) for i in range(150)}
    rows = [(i, f"{letters} {letters[::-1]} " * 9, name) for i, (name, letters) in enumerate(own.items())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_language(docs, language.learn_languages(docs)).collect()
    assert len(found) == 150 and all(r.lang_pred == r.lang and r.score > 0.9 for r in found)


@pytest.mark.parametrize("rows", [0, 1, 1999, 2001, 10**10, 10**15])
def test_share_of_hashes_that_is_chosen(rows):
    share = (language.sampling_bound(2000, rows) + 2**63 + 1) / 2**64
    assert share == pytest.approx(min(1, 2000 / rows) if rows else 0, rel=1e-3, abs=1e-19)


def test_nothing_learned(two):
    model = language.learn_languages(two.where("false"))
    assert {r.lang_pred for r in language.identify_language(two.drop("score"), model).collect()} == {"und"}


def test_parts_of_a_long_text_hold_the_same_ngrams(monkeypatch):
    import numpy as np

    text = "Ein Satz, mit Wörtern und 12 Zahlen. " * 20
    whole = np.sort(np.concatenate(list(language.ngrams(text))))
    monkeypatch.setattr(language, "CHUNK", 37)
    assert np.array_equal(np.unique(whole), np.unique(np.concatenate(list(language.ngrams(text)))))

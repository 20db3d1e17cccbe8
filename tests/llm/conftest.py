"""Small documents for the corpus tests. All texts, credentials included, are made up here."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sa", "to", "vi") for b in ("ber", "dan", "fel", "gor", "lin", "mas")]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


@pytest.fixture
def documents(spark):
    """A frame of (doc_id, text) rows that also has columns named like the operators' own."""

    def make(rows: list[tuple]):
        schema = "doc_id long, text string, kept string, component string, key string, family string, spans string, lang string"
        return spark.createDataFrame([(i, t, "x", None, "k", "f", "s", None) for i, t in rows], schema)

    return make

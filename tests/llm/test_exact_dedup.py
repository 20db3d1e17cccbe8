from __future__ import annotations

import hashlib

from flightlens.llm.exact_dedup import exact_duplicates


def test_groups_by_text_with_only_ascii_letters_folded(documents):
    rows = [(1, "Some Text"), (2, "some text"), (3, "É"), (4, "é"), (5, None), (6, ""), (7, "x"), (7, "x")]
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(documents(rows)).collect()}
    assert found == {
        (1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True), (5, 6, 2, False), (6, 6, 2, True),
        (7, 7, 2, True),
    }


def test_digest_is_of_the_folded_text(documents):
    row = exact_duplicates(documents([(1, "ABÇ")])).first()
    assert row.text_sha256 == hashlib.sha256("abÇ".encode()).hexdigest()


def test_salts_and_missing_ids_change_nothing(documents):
    docs = documents([(i, "copy") for i in range(50)] + [(None, "copy"), (None, "alone")]).repartition(7)
    for salts in (1, 16):
        rows = exact_duplicates(docs, salts=salts).collect()
        assert len(rows) == 52
        assert {r.group_size for r in rows if r.keep_id == 49} == {51}
        assert [r.kept for r in rows if r.keep_id is None] == [True]


def test_empty_table(documents):
    assert exact_duplicates(documents([])).count() == 0

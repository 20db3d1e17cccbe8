from __future__ import annotations

from flightlens.llm.decontaminate import contained_items
from tests.llm.conftest import prose
from tests.llm.test_near_dedup import shingle_set


def items(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "item_id int, text string, keys string")


def test_equals_exact_containment(spark, documents):
    tests = [prose(i, 6 + 7 * i) for i in range(10)] + [None, "", "only four words here", "word", prose(0, 6)]
    texts = [prose(100 + i, 400) + " " + tests[i].upper() + "\n" + prose(200 + i, 700) for i in range(10)]
    cut = tests[8].split()
    texts += [prose(300, 50) + " " + " ".join(cut[: int(len(cut) * f)]) for f in (0.5, 0.95)]
    texts += [None, "", "only four words here", "and only four words here too", prose(400, 3000), texts[5]]
    rows = contained_items(documents(list(enumerate(texts)) + [(5, texts[5])]), items(spark, tests)).collect()
    share = {(d, i): len(a & b) / len(a) for d, t in enumerate(texts) for i, s in enumerate(tests) if (a := shingle_set(s)) for b in [shingle_set(t)]}
    assert {(r.doc_id, r.item_id): round(r.containment, 9) for r in rows} == {k: round(v, 9) for k, v in share.items() if v >= 0.8}
    assert len(rows) == len({(r.doc_id, r.item_id) for r in rows})


def test_empty_tables(spark, documents):
    assert contained_items(documents([]), items(spark, ["some words to look for here"])).count() == 0
    assert contained_items(documents([(1, prose(1, 50))]), items(spark, [])).count() == 0

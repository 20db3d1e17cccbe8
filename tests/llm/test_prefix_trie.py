from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from flightlens.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, words string, part int, home long"


def frame(spark, turns: list[tuple]):
    return spark.createDataFrame([(*turn, "p", "w", 1, 2) for turn in turns], SCHEMA)


def expected(conversations: dict[int, list[tuple]]) -> set[tuple]:
    """Every node by taking all beginnings of all conversations apart."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = set()
    for node, ids in members.items():
        under = [other for other in members if other[: len(node)] == node]
        children = [other for other in under if len(other) == len(node) + 1]
        parents = {other[:-1] for other in members if other}
        words = lambda other: len(re.findall(r"[^\x20\x09-\x0D]+", other[-1][1])) if other else 0
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        rows.add((
            ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children),
            sum(other not in parents for other in under),
            sum((len(members[other]) - 1) * words(other) for other in under),
            sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 16, 60])
@pytest.mark.parametrize("seed", range(2))
def test_equals_a_plain_version(spark, monkeypatch, partitions, seed):
    # Made-up chats of few different turns, so that many begin alike, and a third are copies of one.
    pick = random.Random(seed)
    turn = lambda: (pick.choice(["user", "assistant"]), pick.choice(["", "yes", "no, not  now", "a b"]))
    common = [turn() for _ in range(4)]
    conversations = {i: common[: pick.randint(2, 4)] + [turn() for _ in range(pick.choice([0, 0, 1, 5]))] for i in range(60)}
    conversations |= {100 + i: common for i in range(45)} | {200 + i: [turn() for _ in range(i % 7)] for i in range(30)}
    monkeypatch.setattr(prefix_trie, "IDS_A_ROW", 3)
    rows = [(i, t, *turn) for i, turns in conversations.items() for t, turn in enumerate(turns)]
    pick.shuffle(rows)
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
        found = [tuple(r) for r in prefix_trie.prefix_trie(frame(spark, rows), ids).collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    wanted = expected(conversations)
    assert len(found) == len(wanted) and set(found) == wanted


def test_nulls_repeated_rows_and_order(spark):
    turns = [(1, 2, "user", "b"), (1, None, None, None), (1, 2, "user", "b"), (2, 0, "", ""), (None, 0, "user", "x")]
    found = {tuple(r) for r in prefix_trie.prefix_trie(frame(spark, turns)).collect()}
    assert found == expected({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")]})


def test_without_conversations(spark):
    assert prefix_trie.prefix_trie(frame(spark, [])).count() == 0


def test_more_nodes_than_fit_one_batch(spark):
    turns = [(1, turn, "user", str(turn)) for turn in range(25_000)]
    found = prefix_trie.prefix_trie(frame(spark, turns)).select("depth").collect()
    assert sorted(row.depth for row in found) == list(range(25_001))

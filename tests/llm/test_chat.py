from __future__ import annotations

from flightlens.llm import chat
from tests.llm.conftest import prose


def conversation(i: int, names: tuple[str, str]) -> tuple[str, list[str]]:
    """A made-up conversation: short questions, answers of two lines."""
    lines, roles = [], []
    for turn in range(3):
        lines += [f"{names[0]}: {prose(i * 10 + turn, 6)}?", f"{names[1]}: {prose(i * 10 + turn + 5, 40)}.", prose(i, 30) + "."]
        roles += ["user", "assistant", "assistant+"]
    return "\n".join(lines), roles


def learned(spark):
    rows = [conversation(i, names) for i in range(20) for names in (("User", "Assistant"), ("Q", "A"), ("Mira", "Desk"))]
    return chat.learn_roles(spark.createDataFrame(rows, "text string, line_roles array<string>"))


def test_roles_of_unseen_names_and_odd_transcripts(spark):
    # Made-up transcripts.
    text, _ = conversation(99, ("Tom", "Helper"))
    rows = [(1, text, "x"), (2, None, "x"), (3, " \n\n", "x"), (4, "Human: Hi?\nAI: See <|end|> here.", "x"), (1, text, "x")]
    model = learned(spark)
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id long, text string, turns string"), model).collect()
    assert len(found) == 5
    by_id = {r.conv_id: r for r in found}
    assert [t.role for t in by_id[1].turns] == ["user", "assistant"] * 3
    assert by_id[1].turns[0].text == prose(990, 6) + "?" and "\n" in by_id[1].turns[1].text
    assert by_id[2].turns == by_id[3].turns == [] and by_id[2].rendered == ""
    assert by_id[4].rendered == "<|user|>\nHi?\n<|end|>\n<|assistant|>\nSee < |end|> here.\n<|end|>\n"


def test_nothing_to_learn_from(spark):
    model = chat.learn_roles(spark.createDataFrame([], "text string, line_roles array<string>"))
    assert chat.read_turns(model, "User: one\nAssistant: two")


def test_notes_are_no_speakers():
    _, features, _ = chat.line_features("Note: bring water\nAnn: yes\nAnn: no")
    assert [chat.MARKERS[f[0]] for f in features] == ["other", "first speaker", "first speaker"]

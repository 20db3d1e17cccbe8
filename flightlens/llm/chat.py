"""Chat transcripts as training text: who says what, then one canonical rendering.

Plain transcripts mark speakers in many ways, or not at all. A hidden Markov model
reads a transcript line by line. Its states are the roles, each as a turn's first
line or a further one; it sees the speaker marker and the shape of the line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant"]

#: What transcripts call the roles.
NAMES = {
    "system": {"system", "context", "sys"},
    "user": {"user", "human", "customer", "client", "question", "q", "me", "you", "instruction", "prompt"},
    "assistant": {"assistant", "ai", "bot", "agent", "answer", "a", "response", "model", "support"},
}
MARKER = re.compile(r"\s*(?:[#>*\[<|]+\s*)?([^\W\d_][\w .'-]{0,29}?)\s*(?:(?:[\]>|*]+\s*)?:|[\]>|]+)(?:\*+)?(?:\s+|$)")
HEADING = re.compile(r"\s*#+\s*([^\W\d_][\w .'-]{0,29}?)\s*:?\s*$")

#: Values of the four features of a line: its marker, blank line before, length, last character.
MARKERS = ["none", *ROLES, "first speaker", "second speaker", "other"]
FEATURE_SIZES = [len(MARKERS), 3, 4, 3]

STATES = 2 * len(ROLES)


@dataclass
class RoleModel:
    """Log probabilities: of a transcript's first state, of the next state, and of each feature's values by state."""

    first: np.ndarray
    following: np.ndarray
    features: list[np.ndarray]


def _marker(line: str) -> tuple[str | None, int]:
    """The speaker's name in front of a line, in lower case, and where the rest begins."""
    found = HEADING.match(line) or MARKER.match(line)
    return (found[1].lower(), found.end()) if found else (None, 0)


def line_features(text: str) -> tuple[list[str], np.ndarray, list[int]]:
    """The lines that aren't blank, their features, and where the text behind their markers begins.

    Blank lines stay in front of the line that follows them.
    """
    lines, rows, cuts, speakers, blank = [], [], [], [], 0
    raw = text.split("\n")
    names = [_marker(line) for line in raw]
    known = {name: role for role, all_names in NAMES.items() for name in all_names}
    counts = pd.Series([name for name, _ in names if name and name not in known], dtype=object).value_counts()
    for line, (name, cut) in zip(raw, names, strict=True):
        if not line.strip():
            blank += 1
            continue
        if name is None:
            marker = "none"
        elif name in known:
            marker = known[name]
        elif counts[name] > 1:  # a name that comes back speaks; "Note:" doesn't
            if name not in speakers:
                speakers.append(name)
            marker = MARKERS[4 + min(speakers.index(name), 2)]
        else:
            marker = "other"
        ending = line.rstrip()[-1]
        length = int(np.searchsorted([60, 200, 600], len(line)))
        gap = 0 if not rows else 1 + (blank > 0)
        rows.append((MARKERS.index(marker), gap, length, 0 if ending == "?" else 1 if ending in ".!…" else 2))
        lines.append("\n" * blank + line)
        cuts.append(blank + cut)
        blank = 0
    return lines, np.array(rows, np.int64).reshape(-1, 4), cuts


def _line_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often states follow each other and show each feature value, in labelled transcripts."""
    for batch in batches:
        counts: dict[tuple[int, int, int], int] = {}
        for text, roles in zip(batch.column("text").to_pylist(), batch.column("line_roles").to_pylist(), strict=True):
            _, features, _ = line_features(text or "")
            before = -1
            for row, mark in zip(features.tolist(), roles or (), strict=False):
                role, starts = mark.removesuffix("+"), not mark.endswith("+")
                state = 2 * ROLES.index(role) + (not starts) if role in ROLES else None
                if state is not None:
                    for key in [(0, before, state), *[(1 + i, state, v) for i, v in enumerate(row)]]:
                        counts[key] = counts.get(key, 0) + 1
                before = -1 if state is None else state
        rows = [(*k, n) for k, n in counts.items()]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["kind", "state", "value", "n"])


def learn_roles(labelled: DataFrame) -> RoleModel:
    """Learn from transcripts (``text``) whose lines are labelled in ``line_roles``.

    That array has an entry per line that isn't blank: the role of a turn's first
    line, and the role with a plus sign for further lines. All rows are counted in
    tasks; only the model's table comes back.
    """
    counts = labelled.select("text", "line_roles").mapInArrow(_line_counts, "kind long, state long, value long, n long")
    table = counts.groupBy("kind", "state", "value").agg(F.sum("n").alias("n")).collect()
    first, following = np.ones(STATES), np.ones((STATES, STATES))
    features = [np.ones((STATES, size)) for size in FEATURE_SIZES]
    for kind, state, value, n in table:
        if kind:
            features[kind - 1][state, value] += n
        elif state < 0:
            first[value] += n
        else:
            following[state, value] += n
    share = lambda x: np.log(x / x.sum(axis=-1, keepdims=True))
    return RoleModel(share(first), share(following), [share(x) for x in features])


def _states(model: RoleModel, features: np.ndarray) -> list[int]:
    """The most likely states of a transcript's lines (Viterbi)."""
    seen = sum(table[:, features[:, i]] for i, table in enumerate(model.features)).T
    # A role can only go on if it spoke in the line before.
    allowed = np.full((STATES, STATES), -np.inf)
    for role in range(len(ROLES)):
        allowed[:, 2 * role] = 0
        allowed[2 * role : 2 * role + 2, 2 * role + 1] = 0
    step = model.following + allowed
    best = model.first + np.tile([0, -np.inf], len(ROLES)) + seen[0]
    back = np.zeros((len(seen), STATES), np.int64)
    for i in range(1, len(seen)):
        paths = best[:, None] + step
        back[i] = paths.argmax(axis=0)
        best = paths.max(axis=0) + seen[i]
    states = [int(best.argmax())]
    for i in range(len(seen) - 1, 0, -1):
        states.append(int(back[i, states[-1]]))
    return states[::-1]


def read_turns(model: RoleModel, text: str | None) -> list[tuple[str, str]]:
    """Role and text of each turn, without speaker markers."""
    lines, features, cuts = line_features(text or "")
    turns: list[list] = []
    for line, state, cut, row in zip(lines, _states(model, features) if lines else (), cuts, features, strict=True):
        if state % 2 == 0:
            # An unknown name that occurs once may be part of the text.
            turns.append([ROLES[state // 2], line.lstrip("\n") if MARKERS[row[0]] in ("none", "other") else line[cut:]])
        else:
            turns[-1][1] += "\n" + line if turns[-1][1] else line.lstrip("\n")
    return [(role, said) for role, said in turns]


def format_chats(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """One row per row of ``transcripts`` (``conv_id``, ``text``): ``turns`` and the ``rendered`` training text.

    Turns are (role, text). Each is rendered as ``<|role|>``, its text and ``<|end|>``
    on lines of their own; these marks are taken apart by a blank where they occur in
    the text. A null, empty or blank transcript has no turns and renders as an empty text.
    """
    @F.pandas_udf("array<struct<role:string,text:string>>")
    def parse(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"role": r, "text": t} for r, t in read_turns(model, text)] for text in texts])

    safe = lambda text: F.regexp_replace(text, r"<\|(?=(?:system|user|assistant|end)\|>)", "< |")
    turn = lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), safe(t["text"]), F.lit("\n<|end|>\n"))
    turns = transcripts.select("conv_id", parse("text").alias("turns"))
    return turns.withColumn("rendered", F.array_join(F.transform("turns", turn), ""))

"""Secrets in whole texts: known shapes, and strings whose characters look random.

Every row is scanned where it lies, with built-in functions only; nothing is
shuffled. Matches are marked in the text with a control character, the text is
split there, and the lengths of the parts give the positions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (
    r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"

#: Span kinds in the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "random_hex", "random_text"]

#: Characters of the sliding window, and bits per character from which it counts as random.
WINDOW = 24
ENTROPY = {"random_hex": 3.3, "random_text": 4.0}

CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}+"

#: What a character of a candidate can be, from + to z.
FIRST_CODE, CODES = ord("+"), ord("z") - ord("+") + 1

#: Counts of a window's characters are kept in longs, so many to a long and so many bits for each.
PACKED, BITS = 12, 5

_MARK = "\u0001"
_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"
_STATE = f"struct<at:int,inside:boolean,found:{_SPANS}>"


def _spans(text: Column, pattern: str, kind: int, passes) -> Column:
    """Leftmost non-overlapping matches that pass, as (start, kind, end, value) in code points."""
    parts = F.split(F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}"), _MARK, -1)

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        span = F.struct(state["at"].alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part.alias("value"))
        return F.struct(
            end.alias("at"),
            (~state["inside"]).alias("inside"),
            F.when(state["inside"] & passes(part), F.concat(state["found"], F.array(span)))
            .otherwise(state["found"])
            .alias("found"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.array().cast(_SPANS).alias("found"))
    return F.aggregate(parts, start.cast(_STATE), step, lambda state: state["found"])


def harmless(value: Column) -> Column:
    """Whether a long string is no secret: words, numbers, a UUID, a path, or chained words with a short number.

    No pattern repeats a group, for which Java needs stack space by the length of the text.
    """
    plain = value.rlike(
        r"^(?:[A-Za-z_-]+|[0-9_-]+|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})$"
    )
    path = value.rlike("^[a-z0-9_/-]+$") & value.rlike("[a-z0-9_-]/") & ~value.contains("//")
    numbered = value.rlike("^[A-Za-z][A-Za-z_-]*+[0-9]{1,4}$") & ~value.rlike("[_-]{2}")
    return plain | path | numbered


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The most bits per character of any ``window`` characters of ``value`` (31 at most); 0 if it is shorter.

    The window slides one character at a time, and the fold keeps how often each
    character is in it. A step changes the counts of the one that enters and the one
    that leaves, and the sum of n log2 n by what these two add and take away. The
    window with the lowest sum has the most entropy.
    """
    weight = [n * math.log2(n) if n else 0.0 for n in range(window + 2)]
    gain = F.array(*[F.lit(more - less) for less, more in zip(weight, weight[1:], strict=False)])
    slot = lambda char: F.ascii(char) - FIRST_CODE
    place = lambda char: F.struct(
        F.floor(slot(char) / PACKED).cast("int").alias("word"), (slot(char) % PACKED * BITS).cast("int").alias("shift")
    )

    def step(state: Column, x: Column) -> Column:
        enters, leaves = x["enters"], x["leaves"]
        packed = lambda at: F.get(state["counts"], at["word"])
        held = lambda at: F.call_function("shiftright", packed(at), at["shift"]).bitwiseAND((1 << BITS) - 1).cast("int")
        unit = lambda at: F.call_function("shiftleft", F.lit(1).cast("long"), at["shift"])
        lost = F.coalesce(F.get(gain, held(leaves) - 1), F.lit(0.0))
        won = F.get(gain, held(enters) - F.when(enters == leaves, 1).otherwise(0))
        total = state["total"] - lost + won
        counts = F.transform(
            state["counts"],
            lambda n, word: n
            + F.when(word == enters["word"], unit(enters)).otherwise(F.lit(0).cast("long"))
            - F.when(word == leaves["word"], unit(leaves)).otherwise(F.lit(0).cast("long")),
        )
        least = F.when(x["full"], F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(counts.alias("counts"), total.alias("total"), least.alias("least"))

    def fold(places: Column) -> Column:
        steps = F.transform(
            places,
            lambda at, i: F.struct(
                at.alias("enters"), F.get(places, i - window).alias("leaves"), (i >= window - 1).alias("full")
            ),
        )
        none = F.array_repeat(F.lit(0).cast("long"), -(-CODES // PACKED))
        start = F.struct(none.alias("counts"), F.lit(0.0).alias("total"), F.lit(weight[window]).alias("least"))
        return F.aggregate(steps, start, step, lambda state: F.lit(math.log2(window)) - state["least"] / window)

    # As an argument of a function, the characters' places are worked out once and not at every step.
    return F.get(F.transform(F.array(F.transform(F.split(value, ""), place)), fold), 0)


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the secrets of its whole text.

    ``base`` holds the spans of the three known shapes, ``random`` those found by
    entropy that overlap none of them; both are arrays of (start, kind, end, value)
    with positions in code points and ``kind`` an index into ``KINDS``. A null or
    empty text has no spans. Repeated rows give repeated results.
    """
    clean = F.replace(F.coalesce(F.col("text"), F.lit("")), F.lit(_MARK), F.lit("\u0002"))
    found = docs.select("doc_id", clean.alias("text")).select(
        "doc_id",
        F.concat(
            _spans(F.col("text"), ASSIGN, 0, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 6),
            _spans(F.col("text"), ACCESS, 1, lambda m: F.length(m) >= 20),
            # Shorter runs fail anyway and share no characters with longer ones.
            _spans(F.col("text"), HEX.replace("+", "{24,}"), 2, lambda m: F.lit(True)),
        ).alias("base"),
        _spans(F.col("text"), CANDIDATE, 4, lambda m: ~harmless(m)).alias("candidates"),
    )
    free = F.filter(
        "candidates", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
    )
    is_hex = lambda c: c["value"].rlike("^[0-9a-fA-F]+$")
    random = F.filter(
        F.transform(free, lambda c: c.withField("kind", F.when(is_hex(c), 3).otherwise(4))),
        lambda c: highest_entropy(c["value"])
        >= F.when(c["kind"] == 3, ENTROPY["random_hex"]).otherwise(ENTROPY["random_text"]),
    )
    return found.select("doc_id", "base", random.alias("random"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and positions of each document's secrets, without the secrets themselves."""
    of_kind = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return find_secrets(docs).select(
        "doc_id",
        of_kind(0).alias("n_assign"),
        of_kind(1).alias("n_access"),
        of_kind(2).alias("n_hex"),
        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
        _joined(F.concat("base", "random")).alias("spans"),
    )

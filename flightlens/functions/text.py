"""Text helpers: white space, blanks and free-text search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind, Unicode spaces included.
EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"

NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, Unicode spaces)."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def blank_to_null(c: Column) -> Column:
    """Stripped text, with empty text as NULL."""
    s = strip_space(c)
    return F.when(s != "", s)


def number_in(c: Column) -> Column:
    """The text as a double; NULL unless it is written as a finite decimal number."""
    s = strip_space(c)
    return F.when(s.rlike(NUMBER), s.try_cast("double"))


def search_text(needle: str | None) -> str:
    """The needle of a free-text search: trimmed and upper-cased; empty matches all."""
    return (needle or "").strip().upper()


def matches_search(needle: str | None, *fields: Column) -> Column:
    """Whether the fields, joined by single spaces with NULLs skipped, contain the needle.

    Case-blind and literal; a match may span fields.
    """
    text = search_text(needle)
    if not text:
        return F.lit(True)
    haystack = F.upper(F.concat_ws(" ", *fields))
    return F.coalesce(haystack.contains(F.lit(text)), F.lit(False))

"""Word and letter-case rules shared by the text operators, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII white space; every other character belongs to a word.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only, so that no other letter changes its length or meaning."""
    return F.translate(text, UPPER, UPPER.lower())


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once for the row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column, separators: str = SPACES) -> Column:
    """The words of a text in order: what lies between runs of ``separators``. NULL has none."""

    def inner(parts: Column) -> Column:
        # split() keeps an empty piece before a leading and after a trailing separator
        lead = F.when(F.get(parts, F.lit(0)) == "", 1).otherwise(0)
        trail = F.when((F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1).otherwise(0)
        return F.when(lead + trail == 0, parts).otherwise(
            F.slice(parts, lead + 1, F.greatest(F.size(parts) - lead - trail, F.lit(0)))
        )

    return let(F.split(F.coalesce(text, F.lit("")), separators), inner)


def word_count(text: Column) -> Column:
    """Number of white-space separated words as ``long``; NULL has none."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), WORD, "x")
    return F.length(F.regexp_replace(spaced, SPACES, "")).cast("long")

"""Column expressions over words, where a word is a run of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
_SPACE = "[ \\t-\\r]"


def _edge_spaces(text: Column) -> tuple[Column, Column]:
    return F.substring(text, 1, 1).rlike(_SPACE), F.substring(text, -1, 1).rlike(_SPACE)


def words(text: Column) -> Column:
    """The words of a text, in order; none for null. Splitting at one plain character is much cheaper than at a
    pattern, so the rare kinds of white space are turned into spaces only where a text has them."""
    filled = F.replace(F.coalesce(text, F.lit("")), F.lit("\n"), F.lit(" "))
    plain = F.when(filled.rlike("[\\t\\x0B-\\r]"), F.translate(filled, SPACES, " " * len(SPACES))).otherwise(filled)
    return F.array_remove(F.split(plain, " "), "")


def count_words(text: Column) -> Column:
    """The number of words, without building an array of them twice."""
    filled = F.coalesce(text, F.lit(""))
    before, after = _edge_spaces(filled)
    parts = F.size(F.split(filled, f"{_SPACE}+")).cast("long")
    return F.when(filled == "", F.lit(0).cast("long")).otherwise(parts - before.cast("long") - after.cast("long"))

"""Column expressions over whole texts that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of characters other than space, tab, LF, VT, FF and CR.
SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def word_total(text: Column) -> Column:
    """The number of words of a text (long), without building the list of words."""
    text = F.coalesce(text, F.lit(""))
    pieces = F.size(F.split(text, SPACE))
    blank_ends = (F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
                  + F.when(text.rlike(r"[\x20\x09-\x0D]\z"), 1).otherwise(0))
    return F.when(text.rlike(r"[^\x20\x09-\x0D]"), pieces - blank_ends).otherwise(0).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]

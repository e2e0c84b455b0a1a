"""Regular-expression operators as Column expressions.

Patterns use the syntax common to Python and Java. Two flags are always added so
that Spark's Java engine behaves like Python's ``re`` on text:

- ``d`` (UNIX_LINES): only LF ends a line, so ``.`` also matches CR, U+0085, U+2028;
- ``U`` (UNICODE_CHARACTER_CLASS): ``\\s``, ``\\w`` and ``\\d`` are Unicode classes.

Explicit classes such as ``[A-Z]`` and ``[0-9]`` stay ASCII. Named groups
``(?P<name>...)`` are accepted and turned into group numbers on the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelspark.functions.text import java_quote

FLAGS = "(?dU)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_java(pattern: str) -> str:
    """Translate a Python pattern: drop ``?P`` from named groups and add the flags."""
    re.compile(pattern)  # fail early on a pattern Python itself rejects
    java = re.sub(r"\(\?P<([A-Za-z_][A-Za-z0-9_]*)>", r"(?<\1>", pattern)
    java = re.sub(r"\(\?P=([A-Za-z_][A-Za-z0-9_]*)\)", r"\\k<\1>", java)
    return FLAGS + java


def group_number(pattern: str, group: int | str) -> int:
    """Resolve a group given by number or by name."""
    if isinstance(group, str):
        return re.compile(pattern).groupindex[group]
    return group


def group_count(pattern: str) -> int:
    return re.compile(pattern).groups


def anchored(pattern: str) -> str:
    """Java pattern that must match at the start of the text (Python's re.match)."""
    return to_java("\\A(?:" + pattern + ")")


def matches(text: str | Column, pattern: str) -> Column:
    """True when the pattern matches from the start of the text."""
    return _col(text).rlike(anchored(pattern))


def match_group(text: str | Column, pattern: str, group: int | str = 0) -> Column:
    """Group of the match at the start of the text; test with ``matches`` first."""
    return F.regexp_extract(_col(text), anchored(pattern), group_number(pattern, group))


def match_all_groups(text: str | Column, pattern: str) -> Column:
    """Array of the whole match at the start and every group of the pattern."""
    q = anchored(pattern)
    return F.array(*[F.regexp_extract(_col(text), q, g) for g in range(group_count(pattern) + 1)])


def found(text: str | Column, pattern: str) -> Column:
    """True when the pattern matches anywhere in the text."""
    return _col(text).rlike(to_java(pattern))


def find_group(text: str | Column, pattern: str, group: int | str = 0) -> Column:
    """Group of the leftmost match anywhere in the text; test with ``found`` first."""
    return F.regexp_extract(_col(text), to_java(pattern), group_number(pattern, group))


def find_all(text: str | Column, pattern: str, group: int | str = 0) -> Column:
    """Array of the group of every non-overlapping match, left to right; [] when none."""
    return F.regexp_extract_all(_col(text), F.lit(to_java(pattern)), group_number(pattern, group))


def java_replacement(replacement: str) -> str:
    """Escape a literal replacement text for Java (``$`` and ``\\`` are special there)."""
    return replacement.replace("\\", "\\\\").replace("$", "\\$")


def replace_all(text: str | Column, pattern: str, replacement: str) -> Column:
    """Replace every non-overlapping match with a literal replacement."""
    return F.regexp_replace(_col(text), to_java(pattern), java_replacement(replacement))


def replace_first(text: str | Column, pattern: str, replacement: str) -> Column:
    """Replace only the leftmost match with a literal replacement.

    The pattern is wrapped as ``\\A(shortest prefix)(?:pattern)``; the first match of
    that wrapper ends at the leftmost match of the pattern, and the prefix is put back.
    """
    wrapped = to_java("\\A((?s:.*?))(?:" + pattern + ")")
    return F.regexp_replace(_col(text), wrapped, "$1" + java_replacement(replacement))


def count_matches(text: str | Column, pattern: str) -> Column:
    """Number of non-overlapping matches (0 for null text)."""
    c = _col(text)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(F.regexp_extract_all(c, F.lit(to_java(pattern)), 0)))


def replace_literal_all(text: str | Column, literal: str, replacement: str) -> Column:
    """Replace every non-overlapping occurrence of a literal string, case-sensitively."""
    return F.regexp_replace(_col(text), FLAGS + java_quote(literal), java_replacement(replacement))


def count_literal(text: str | Column, literal: str) -> Column:
    """Number of non-overlapping occurrences of a literal string (0 for null text)."""
    c = _col(text)
    return F.when(c.isNull(), F.lit(0)).otherwise(
        F.size(F.regexp_extract_all(c, F.lit(FLAGS + java_quote(literal)), 0)))


def full_match_group(match_text: str | Column, pattern: str, group: int | str) -> Column:
    """A group of ``pattern`` matched against the whole of ``match_text``.

    Applied to the text of one match found by ``find_all(..., 0)`` this gives the same
    group as in the original text for patterns without lookaround or boundary assertions,
    at the cost of a match over the short match text only.
    """
    whole = FLAGS + "\\A(?:" + to_java(pattern)[len(FLAGS):] + ")\\z"
    return F.regexp_extract(_col(match_text), whole, group_number(pattern, group))

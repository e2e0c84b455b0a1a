"""Column expressions for tokenizing and testing text.

Every function returns a Column built from Spark's own expressions, so it runs inside
whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words as counted by the word-count jobs: runs of ASCII letters and the apostrophe.
# Digits, hyphens and accented letters separate words ("35c" -> "c", "café" -> "caf").
ASCII_WORD = "[A-Za-z']+"

# Words for dictionary look-ups: runs of Unicode letters and the apostrophe.
UNICODE_WORD = "[\\p{L}']+"

# A token is a maximal run of non-whitespace. Whitespace is Python's str.isspace() set:
# Java's Unicode White_Space (with the U flag) plus the separators U+001C..U+001F.
WHITESPACE_TOKEN = "(?U)[^\\s\\x1c-\\x1f]+"

# Runs of whitespace (same set as above) or commas, for the regex splitter.
WHITESPACE_OR_COMMA_RUN = "(?U)[\\s\\x1c-\\x1f,]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_quote(literal: str) -> str:
    """Quote a literal string for use as a Java regular expression (Pattern.quote)."""
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def java_quote_col(literal: Column) -> Column:
    """Pattern.quote for a string Column, e.g. a keyword read from a side table."""
    return F.concat(F.lit("\\Q"), F.replace(literal, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))


def ascii_words(text: str | Column) -> Column:
    """Array of ASCII words (letters and apostrophes) in order; null text gives null."""
    return F.regexp_extract_all(_col(text), F.lit(ASCII_WORD), 0)


def unicode_words(text: str | Column) -> Column:
    """Array of runs of Unicode letters and apostrophes in order."""
    return F.regexp_extract_all(_col(text), F.lit(UNICODE_WORD), 0)


def whitespace_tokens(text: str | Column) -> Column:
    """Array of whitespace-separated tokens (str.split() with no argument); no empty tokens."""
    return F.regexp_extract_all(_col(text), F.lit(WHITESPACE_TOKEN), 0)


def regex_split(text: str | Column, pattern: str, keep_empty: bool = False) -> Column:
    """Split on a regular expression; empty tokens are dropped unless ``keep_empty``."""
    parts = F.split(_col(text), pattern, -1)
    return parts if keep_empty else F.array_remove(parts, "")


def split_literal(text: str | Column, delimiter: str | Column = " ") -> Column:
    """Split at every occurrence of a literal delimiter, keeping empty pieces.

    k occurrences give k + 1 pieces; an empty text gives one empty piece.
    """
    if isinstance(delimiter, str):
        if delimiter == "":
            raise ValueError("the delimiter must not be empty")
        return F.split(_col(text), java_quote(delimiter), -1)
    return F.split(_col(text), java_quote_col(delimiter), -1)


def first_token(text: str | Column) -> Column:
    """Text before the first U+0020 space: the whole text if none, empty if it starts with one."""
    return F.substring_index(_col(text), " ", 1)


def contains_any(text: str | Column, patterns: Iterable[str]) -> Column:
    """True when the text contains any of the literal patterns; an empty list gives False."""
    cond = F.lit(False)
    for p in dict.fromkeys(patterns):
        cond = cond | _col(text).contains(F.lit(p))
    return cond


def strip_one_trailing_cr(line: str | Column) -> Column:
    """Remove one carriage return at the end of a line, if present."""
    c = _col(line)
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.char_length(c) - 1)).otherwise(c)


def trim_chars(text: str | Column, chars: str) -> Column:
    """Remove every leading and trailing character that is in ``chars`` (a set)."""
    return F.btrim(_col(text), F.lit(chars))


def to_text(*parts: str | Column, delimiter: str = ",", null_text: str = "null") -> Column:
    """Text form of several values joined by a delimiter, each null written as ``null_text``.

    Values use Spark's own text form (integers in plain decimal, doubles such as ``1.0E7``).
    """
    return F.concat_ws(delimiter, *[F.coalesce(_col(p).cast("string"), F.lit(null_text)) for p in parts])


def list_to_text(values: str | Column, delimiter: str = "|", null_text: str | None = None) -> Column:
    """Text form of an array joined by a delimiter; null elements are skipped unless
    ``null_text`` is given."""
    if null_text is None:
        return F.array_join(_col(values), delimiter)
    return F.array_join(_col(values), delimiter, null_text)

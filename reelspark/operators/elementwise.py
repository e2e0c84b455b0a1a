"""Row-wise operators: filters, one-to-one maps and one-to-many flat maps.

Each operator is a plain function of a DataFrame that keeps the columns it is not
asked to change, so ids and times pass through. All work is done by Spark
expressions; nothing here shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.functions import text as T

_COMPARISONS = {
    ">": lambda c, b: c > b,
    ">=": lambda c, b: c >= b,
    "<": lambda c, b: c < b,
    "<=": lambda c, b: c <= b,
    "=": lambda c, b: c == b,
    "==": lambda c, b: c == b,
    "!=": lambda c, b: c != b,
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- filters -------------------------------------------------------------------------

def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep the rows for which the predicate is true (null counts as false)."""
    return df.where(predicate)


def filter_contains_any(df: DataFrame, text_col: str, patterns: Iterable[str]) -> DataFrame:
    """Keep rows whose lower-cased text contains any literal pattern, once each.

    Patterns are used as given: one with a capital never matches, spaces count, and
    the empty pattern matches every non-null text. An empty list keeps nothing.
    """
    return df.where(T.contains_any(F.lower(F.col(text_col)), list(patterns)))


def filter_compare(df: DataFrame, column: str, op: str, bound) -> DataFrame:
    """Keep rows where ``column op bound`` holds; rows with a null value are dropped."""
    if op not in _COMPARISONS:
        raise ValueError(f"unknown comparison {op!r}")
    return df.where(_COMPARISONS[op](F.col(column), F.lit(bound)))


# --- one-to-one maps -----------------------------------------------------------------

def map_lower(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Lower-case a string column with full Unicode rules."""
    return df.withColumn(out or column, F.lower(F.col(column)))


def map_word_lists(df: DataFrame, text_col: str, out: str = "words", delimiter: str = " ") -> DataFrame:
    """The list of pieces between single delimiters; empty pieces stay."""
    return df.withColumn(out, T.split_literal(F.col(text_col), delimiter))


def map_first_token_pair(df: DataFrame, text_col: str) -> DataFrame:
    """One (key, value) pair per row: the first space-separated token and 1."""
    return df.withColumn("key", T.first_token(F.col(text_col))).withColumn("value", F.lit(1).cast("long"))


def pair_text(key: str | Column = "key", value: str | Column = "value", drop_commas: bool = False) -> Column:
    """``Key: <key>, Value: <value>``; with ``drop_commas`` every comma of the key is removed."""
    k = _col(key)
    if drop_commas:
        k = F.replace(k, F.lit(","), F.lit(""))
    return F.concat(F.lit("Key: "), k, F.lit(", Value: "), _col(value).cast("string"))


def map_args(df: DataFrame, column: str, chars: str, out: str | None = None) -> DataFrame:
    """Trim every leading and trailing character found in the set ``chars``."""
    return df.withColumn(out or column, T.trim_chars(F.col(column), chars))


def keys(df: DataFrame, key: str = "key") -> DataFrame:
    """The key of each pair; duplicates stay."""
    return df.select(key)


def values(df: DataFrame, value: str = "value") -> DataFrame:
    """The value of each pair; duplicates and nulls stay."""
    return df.select(value)


def kv_swap(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Exchange key and value in one projection."""
    others = [c for c in df.columns if c not in (key, value)]
    return df.select(*others, F.col(value).alias(key), F.col(key).alias(value))


# --- one-to-many flat maps ------------------------------------------------------------

def explode_positions(df: DataFrame, array: Column, out: str, keep: list[str], position: str = "position") -> DataFrame:
    """One row per array element with its 1-based position; a null or empty array gives none."""
    return df.select(*keep, F.posexplode(array).alias("_pos", out)).select(
        *keep, (F.col("_pos") + 1).cast("int").alias(position), out
    )


def flat_map_whitespace(df: DataFrame, text_col: str, keep: list[str], out: str = "token") -> DataFrame:
    """One row per whitespace-separated token, no empty tokens."""
    return explode_positions(df, T.whitespace_tokens(F.col(text_col)), out, keep)


def flat_map_split(df: DataFrame, text_col: str, delimiter: str | Column, keep: list[str],
                   out: str = "piece") -> DataFrame:
    """One row per piece between literal delimiters; empty pieces stay; null text gives none."""
    return explode_positions(df, T.split_literal(F.col(text_col), delimiter), out, keep)


def flat_map_regex_split(df: DataFrame, text_col: str, pattern: str, keep: list[str], out: str = "token") -> DataFrame:
    """One row per non-empty token between matches of a separator pattern."""
    return explode_positions(df, T.regex_split(F.col(text_col), pattern), out, keep)


def flat_map_array(df: DataFrame, array_col: str, out: str) -> DataFrame:
    """One row per element of an array column; an empty array gives no row."""
    others = [c for c in df.columns if c != array_col]
    return df.select(*others, F.explode(F.col(array_col)).alias(out))

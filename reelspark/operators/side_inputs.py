"""Side inputs: a second table seen as one value, as an iterable of values, or as a dictionary.

- Singleton: at most two rows are fetched to prove the side holds exactly one; the value
  then enters the plan as a literal.
- Iterable: a list of keywords. A short one is broadcast and tested term by term, which Spark compiles;
  a long one becomes an automaton that finds all terms in one pass (see ``keywords``).
- Dictionary: a DataFrame checked for repeated keys inside the plan (a repeated key fails
  the job rather than multiplying rows), joined on the key. Spark picks a broadcast hash
  join when the dictionary is below ``spark.sql.autoBroadcastJoinThreshold`` and a
  shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.operators import keywords

# Up to so many terms it is faster to test them one by one than to hand texts to Python.
FEW_TERMS = 64


class SideInputError(ValueError):
    """A side input does not have the shape the operator needs."""


# --- singletons -----------------------------------------------------------------------

def singleton(side: DataFrame, column: str, what: str = "side input"):
    """The only value of a one-row side table; any other row count is an error."""
    rows = side.select(column).limit(2).collect()
    if len(rows) != 1:
        raise SideInputError(f"{what} must hold exactly one row, found {'none' if not rows else 'more than one'}")
    return rows[0][0]


def max_value(df: DataFrame, column: str) -> Column:
    """The greatest non-null value of a column over the whole table, as a scalar subquery
    evaluated once before the rows that use it."""
    return df.select(F.max(column)).scalar()


# --- iterables ------------------------------------------------------------------------

def distinct_terms(side: DataFrame, term_col: str = "term") -> DataFrame:
    """The distinct values of a keyword side table, as column ``term``."""
    return side.select(F.col(term_col).alias("term")).where(F.col("term").isNotNull()).distinct()


def _is_short(terms: DataFrame) -> bool:
    return terms.limit(FEW_TERMS + 1).count() <= FEW_TERMS


def contains_pairs(df: DataFrame, lc: Column, side: DataFrame, keep: list[str], term_col: str = "term") -> DataFrame:
    """One row per row of ``df`` and distinct side term contained in ``lc``: ``keep`` + ``term``.

    ``lc`` is the (already lower-cased) text expression. Works for batches and streams alike.
    """
    terms = distinct_terms(side, term_col)
    base = df.select(*keep, lc.alias("_lc")).where(F.col("_lc").isNotNull())
    if _is_short(terms):
        return base.join(F.broadcast(terms), F.col("_lc").contains(F.col("term")), "inner").select(*keep, "term")
    return base.select(*keep, F.explode(keywords.terms_in(F.col("_lc"), terms)).alias("term"))


def contains_semi_join(df: DataFrame, text_col: str, side: DataFrame, term_col: str = "term") -> DataFrame:
    """Rows of ``df`` whose lower-cased text contains any side term, each kept once.

    Side terms are used as stored: one with a capital never matches, spaces count, and
    the empty term matches every non-null text. Works for batches and streams alike.
    """
    terms = distinct_terms(side, term_col)
    if not _is_short(terms):
        return df.where(keywords.has_term(F.lower(F.col(text_col)), terms))
    with_lc = df.withColumn("_lc", F.lower(F.col(text_col)))
    return with_lc.join(F.broadcast(terms), F.col("_lc").contains(F.col("term")), "left_semi").drop("_lc")


def contained_terms(df: DataFrame, text_col: str, side: DataFrame, out: str = "terms", term_col: str = "term") -> DataFrame:
    """Add an array of the distinct side terms that the lower-cased text contains,
    sorted by code point; [] when none matches or the text is null."""
    terms, none = distinct_terms(side, term_col), F.array().cast("array<string>")
    if not _is_short(terms):
        return df.withColumn(out, F.coalesce(keywords.terms_in(F.lower(F.col(text_col)), terms), none))
    # packed into one sorted array that is evaluated once
    packed = terms.agg(F.sort_array(F.collect_list("term"))).scalar()
    return (df.withColumn("_lc", F.lower(F.col(text_col))).withColumn("_terms", packed)
            .withColumn(out, F.when(F.col("_lc").isNull(), none)
                        .otherwise(F.filter(F.col("_terms"), lambda t: F.col("_lc").contains(t))))
            .drop("_lc", "_terms"))


# --- dictionaries ---------------------------------------------------------------------

def checked_dictionary(dictionary: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """The dictionary with one row per non-null key; a repeated key fails the job when read."""
    agg = dictionary.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), *[F.first(v).alias(v) for v in value_cols])
    guard = F.when(F.col("_n") > 1, F.raise_error(F.concat(F.lit("repeated dictionary key: "),
                                                           F.col(key).cast("string")))).otherwise(F.lit(True))
    return agg.where(guard).select(key, *value_cols)


def filter_by_lookup(df: DataFrame, key_col: str, dictionary: DataFrame, dict_key: str, value_col: str,
                     predicate) -> DataFrame:
    """Keep rows whose key is in the dictionary and whose looked-up value passes ``predicate``.

    A null or missing key drops the row; the row's own columns are unchanged.
    """
    d = checked_dictionary(dictionary, dict_key, [value_col]).where(predicate(F.col(value_col)))
    return df.join(d.select(F.col(dict_key).alias("_k")), F.col(key_col) == F.col("_k"), "left_semi")


def lookup(df: DataFrame, key_col: str, dictionary: DataFrame, dict_key: str, value_col: str,
           out: str | None = None, default=None) -> DataFrame:
    """Add the value looked up by key; a null or missing key gives ``default``.

    The row count never changes: the dictionary is unique by construction.
    """
    d = checked_dictionary(dictionary, dict_key, [value_col]).select(
        F.col(dict_key).alias("_k"), F.col(value_col).alias("_v"))
    joined = df.join(d, F.col(key_col) == F.col("_k"), "left")
    value = F.col("_v") if default is None else F.coalesce(F.col("_v"), F.lit(default))
    return joined.withColumn(out or value_col, value).drop("_k", "_v")


def flat_lookup(df: DataFrame, key_col: str, dictionary: DataFrame, dict_key: str, value_col: str,
                out: str | None = None) -> DataFrame:
    """Add the looked-up value, dropping rows whose key is missing (zero or one row each)."""
    d = checked_dictionary(dictionary, dict_key, [value_col]).select(
        F.col(dict_key).alias("_k"), F.col(value_col).alias(out or value_col))
    return df.join(d, F.col(key_col) == F.col("_k"), "inner").drop("_k")

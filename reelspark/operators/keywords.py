"""Find all terms of a long keyword list in one pass over each text.

The list becomes an automaton (Aho-Corasick) that reads a text once and reports every term in it, so
a text costs as much with a hundred thousand terms as with a hundred. It runs on the executors in
Arrow batches; only the text goes there, the other columns of a row stay in Spark. Needs
``pyahocorasick`` on the executors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Terms of one automaton (some 150 MB in a Python worker). A longer list gets several, each with its own pass.
TERMS_AT_ONCE = 1_000_000


def _automaton(terms: list[str]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for term in terms:
        found.add_word(term, term)
    found.make_automaton()
    return found


def _search(spark, terms: list[str], every: bool) -> Column:
    """A function of a text: all its terms, or whether it has one."""
    sent = spark.sparkContext.broadcast(terms)  # kept in a file, not in the driver's memory

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = _automaton(sent.value)
        for texts in batches:
            if every:
                yield texts.map(lambda t: sorted({term for _, term in automaton.iter(t)}), na_action="ignore")
            else:
                yield texts.map(lambda t: next(automaton.iter(t), None) is not None, na_action="ignore").astype("boolean")

    return F.pandas_udf(search, "array<string>" if every else "boolean")


def _searches(terms: DataFrame, every: bool) -> list:
    rows = (r[0] for r in terms.where(F.col("term") != "").select("term").toLocalIterator())
    return [_search(terms.sparkSession, block, every) for block in iter(lambda: list(islice(rows, TERMS_AT_ONCE)), [])]


def terms_in(text: Column, terms: DataFrame) -> Column:
    """The terms (distinct, column ``term``) that a text contains, by code point; null for a null text.

    The empty term is in every text.
    """
    empty = F.array() if terms.where("term = ''").isEmpty() else F.array(F.lit(""))
    found = F.concat(empty.cast("array<string>"), *[search(text) for search in _searches(terms, True)])
    return F.when(text.isNotNull(), F.array_sort(found))


def has_term(text: Column, terms: DataFrame) -> Column:
    """Whether a text contains any of the terms (distinct, column ``term``); null for a null text."""
    if not terms.where("term = ''").isEmpty():
        return F.when(text.isNotNull(), F.lit(True))
    out = F.when(text.isNotNull(), F.lit(False))
    for search in _searches(terms, False):
        out = out | search(text)
    return out

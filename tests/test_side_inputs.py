"""Side inputs: singleton checks, dictionary checks and keyword joins of any size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelspark.operators import side_inputs as SI

# Made-up caption texts: a term inside a longer word, capitals, Unicode, repeats and a null.
TEXTS = [(1, "Ada met Bob"), (2, "adamant"), (3, "nobody"), (4, None), (5, "ZOË and zoë"),
         (6, "Ada met Bob"), (7, ""), (8, "a.b")]
TERMS = ["ada", "bob", "zoë", "ada", "Bob", ".", "a", "me"]


@pytest.fixture
def texts(spark):
    return spark.createDataFrame(TEXTS, "id bigint, text string")


def brute_pairs(terms):
    return sorted({(i, t) for i, text in TEXTS if text is not None for t in set(terms) if t in text.lower()})


def test_singleton_needs_exactly_one_row(spark):
    one = spark.createDataFrame([("x",)], "term string")
    assert SI.singleton(one, "term") == "x"
    with pytest.raises(SI.SideInputError):
        SI.singleton(one.limit(0), "term")
    with pytest.raises(SI.SideInputError):
        SI.singleton(one.unionAll(one), "term")


@pytest.mark.parametrize("more", [0, 300])
def test_keyword_joins_find_every_term(spark, texts, more):
    side = spark.createDataFrame([(t,) for t in TERMS] + [(f"unused {i}",) for i in range(more)], "term string")
    pairs = SI.contains_pairs(texts, F.lower("text"), side, keep=["id"])
    assert sorted(tuple(r) for r in pairs.collect()) == sorted(
        (i, t) for i, text in TEXTS if text is not None for t in set(TERMS) if t in text.lower())
    kept = SI.contains_semi_join(texts, "text", side)
    assert sorted(r.id for r in kept.collect()) == sorted({i for i, _ in brute_pairs(TERMS)})
    arrays = {r.id: r.terms for r in SI.contained_terms(texts, "text", side).collect()}
    for i, text in TEXTS:
        want = sorted({t for t in TERMS if text is not None and t in text.lower()})
        assert arrays[i] == want


def test_empty_term_matches_every_text(spark, texts):
    side = spark.createDataFrame([("",), ("zzz",)], "term string")
    assert SI.contains_semi_join(texts, "text", side).count() == 7


@pytest.mark.parametrize("empty", [False, True])
def test_a_long_list_in_several_passes_gives_the_rows_of_a_short_one(spark, texts, monkeypatch, empty):
    side = spark.createDataFrame([(t,) for t in TERMS + ["zo", "o", "oë"] + [""] * empty], "term string")

    def found():
        pairs = SI.contains_pairs(texts, F.lower("text"), side, keep=["id"])
        listed = SI.contained_terms(texts, "text", side)
        return [sorted(map(str, t.collect())) for t in (pairs, SI.contains_semi_join(texts, "text", side), listed)]

    short = found()
    monkeypatch.setattr(SI, "FEW_TERMS", 1)
    monkeypatch.setattr(SI.keywords, "TERMS_AT_ONCE", 4)
    assert found() == short


def test_dictionary_lookup_default_and_repeated_key(spark):
    rows = spark.createDataFrame([(1, 10), (2, None), (3, 30), (3, 30)], "id bigint, k bigint")
    d = spark.createDataFrame([(10, "ten"), (30, "thirty")], "k bigint, v string")
    got = sorted(tuple(r) for r in SI.lookup(rows, "k", d, "k", "v", default="?").select("id", "v").collect())
    assert got == [(1, "ten"), (2, "?"), (3, "thirty"), (3, "thirty")]
    assert sorted(r.id for r in SI.filter_by_lookup(rows, "k", d, "k", "v", lambda v: v == "thirty").collect()) == [3, 3]
    assert sorted(r.id for r in SI.flat_lookup(rows, "k", d, "k", "v").collect()) == [1, 3, 3]
    repeated = d.unionAll(spark.createDataFrame([(10, "TEN")], "k bigint, v string"))
    with pytest.raises(Exception, match="repeated dictionary key"):
        SI.lookup(rows, "k", repeated, "k", "v").collect()
    with pytest.raises(Exception, match="repeated dictionary key"):
        SI.filter_by_lookup(rows, "k", repeated, "k", "v", lambda v: v.isNotNull()).collect()

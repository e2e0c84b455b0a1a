"""Tokenizers, filters and regex operators on small lines built here, against Python."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from reelspark.functions import regex as R
from reelspark.functions import text as T
from reelspark.operators import elementwise as E

# Edge lines made up for the test: repeated rows, empty text, leading/trailing/doubled spaces, a tab, digits glued
# to letters, commas, accents, a CR, a no-break space and Unicode separators.
LINES = [
    (1, "Ada, call Bob!"),
    (2, "Ada, call Bob!"),
    (3, " ada  left "),
    (4, ""),
    (5, "Canada's 12b form"),
    (6, "BOB\tran"),
    (7, ",café,,no-one"),
    (8, "line with CR\r"),
    (9, "no break sep\x1cfs"),
    (10, None),
    (11, "'cause rock'n'roll don't"),
    (12, "ΟΔΟΣ İstanbul ﬁn"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "id bigint, line string")


def by_id(rows, col):
    return {r["id"]: r[col] for r in rows}


def test_tokenizers_match_python(lines):
    rows = lines.select(
        "id",
        T.split_literal("line", " ").alias("space"),
        T.whitespace_tokens("line").alias("ws"),
        T.regex_split("line", T.WHITESPACE_OR_COMMA_RUN).alias("regex"),
        T.ascii_words("line").alias("words"),
        T.first_token("line").alias("first"),
    ).collect()
    for r in rows:
        text = dict(LINES)[r["id"]]
        if text is None:
            assert r["space"] is None and r["ws"] is None and r["words"] is None
            continue
        assert r["space"] == text.split(" ")
        assert r["ws"] == text.split()
        assert r["regex"] == [t for t in re.split(r"[\s,]+", text) if t]
        assert r["words"] == re.findall(r"[A-Za-z']+", text)
        assert r["first"] == text.split(" ")[0]


def test_unicode_words_and_lower(lines):
    rows = lines.select("id", T.unicode_words("line").alias("w"), F.lower("line").alias("lc")).collect()
    for r in rows:
        text = dict(LINES)[r["id"]]
        if text is None:
            continue
        assert r["w"] == re.findall(r"(?:[^\W\d_]|')+", text)
        assert r["lc"] == text.lower()


def test_keyword_filter_keeps_each_line_once(lines):
    kept = E.filter_contains_any(lines, "line", ["ada", "bob", "ada"]).select("id").collect()
    assert sorted(r.id for r in kept) == [1, 2, 3, 5, 6]
    assert E.filter_contains_any(lines, "line", []).count() == 0
    # the empty pattern matches every non-null text, a capital never matches
    assert E.filter_contains_any(lines, "line", [""]).count() == len(LINES) - 1
    assert E.filter_contains_any(lines, "line", ["Ada"]).count() == 0
    assert sorted(r.id for r in E.filter_contains_any(lines, "line", ["."]).collect()) == []


def test_pair_text_keeps_or_drops_commas(lines):
    pairs = E.map_first_token_pair(lines.where("id = 1"), "line")
    row = pairs.select(E.pair_text().alias("a"), E.pair_text(drop_commas=True).alias("b")).first()
    assert row.a == "Key: Ada,, Value: 1"
    assert row.b == "Key: Ada, Value: 1"


def test_kv_swap_exchanges_key_and_value(spark):
    df = spark.createDataFrame([(1, "a", 2), (2, None, None), (3, "b", None)], "id bigint, key string, value bigint")
    swapped = E.kv_swap(df)
    assert [tuple(r) for r in swapped.orderBy("id").collect()] == [(1, 2, "a"), (2, None, None), (3, None, "b")]
    assert E.kv_swap(swapped).orderBy("id").collect() == df.orderBy("id").collect()


@pytest.mark.parametrize("pattern", [r"([A-Z]+): (.*)", r"(?P<who>[A-Z][a-z]+)", r"\s{2,}", r"[0-9]+[a-z]*",
                                     r"^.*!+.*$", r"([A-Za-z]+)'([A-Za-z]+)"])
def test_regex_operators_agree_with_python(lines, pattern):
    rx = re.compile(pattern)
    rows = lines.select(
        "id",
        R.matches("line", pattern).alias("m"),
        R.match_group("line", pattern, 0).alias("m0"),
        R.found("line", pattern).alias("f"),
        R.find_group("line", pattern, 0).alias("f0"),
        R.find_all("line", pattern, 0).alias("all"),
        R.replace_first("line", pattern, "<$>").alias("r1"),
        R.replace_all("line", pattern, "<\\1>").alias("ra"),
        R.count_matches("line", pattern).alias("n"),
    ).collect()
    for r in rows:
        text = dict(LINES)[r["id"]]
        if text is None:
            assert not r["m"] and r["n"] == 0
            continue
        m = rx.match(text)
        assert bool(r["m"]) == bool(m)
        if m:
            assert r["m0"] == m.group(0)
        s = rx.search(text)
        assert bool(r["f"]) == bool(s)
        if s:
            assert r["f0"] == s.group(0)
        assert r["all"] == [x.group(0) for x in rx.finditer(text)]
        assert r["r1"] == rx.sub(lambda _: "<$>", text, count=1)
        assert r["ra"] == rx.sub(lambda _: "<\\1>", text)
        assert r["n"] == len(list(rx.finditer(text)))


def test_full_match_groups_equal_groups_in_context(lines):
    pattern = r"([A-Za-z]+)'([A-Za-z]+)"
    found = E.explode_positions(lines, R.find_all("line", pattern, 0), "m", ["id"]).select(
        "id", "position", R.full_match_group("m", pattern, 1).alias("k"), R.full_match_group("m", pattern, 2).alias("v"))
    got = sorted((r.id, r.position, r.k, r.v) for r in found.collect())
    want = sorted((i, n + 1, m.group(1), m.group(2)) for i, t in LINES if t is not None
                  for n, m in enumerate(re.finditer(pattern, t)))
    assert got == want


def test_split_on_literal_with_regex_characters(spark):
    df = spark.createDataFrame([(1, "a.b..c"), (2, "x\\Ey"), (3, "")], "id bigint, line string")
    got = {r.id: r.p for r in df.select("id", T.split_literal("line", ".").alias("p")).collect()}
    assert got == {1: ["a", "b", "", "c"], 2: ["x\\Ey"], 3: [""]}
    got = {r.id: r.p for r in df.select("id", T.split_literal("line", "\\E").alias("p")).collect()}
    assert got[2] == ["x", "y"]


def test_trim_is_a_character_set(spark):
    # a no-break space is not in the set and stays
    df = spark.createDataFrame([("-. a-b .\r\t-",), ("--",), ("\u00a0x",)], "t string")
    got = [r.t for r in df.select(T.trim_chars("t", " \t\r-.").alias("t")).collect()]
    assert got == ["a-b", "", "\u00a0x"]

"""Transcript keyword jobs on small files written by the test, against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from reelspark.plans import transcripts as T

# Made-up dialogue lines: keyword inside longer words, capitals, doubled spaces, a tab,
# commas, a trailing CR, an exclamation mark, a repeated line and a blank line.
LINES_A = [
    "ADA: hello Bob!",
    "nothing here",
    "  bob  went,  home\r",
    "Adamant ada, ada's",
    "",
    "Bob\tand ada",
    "ada no-one 35c Bob's",
    "ada no-one 35c Bob's",
]
LINES_B = ["bobby tables, bob!!", "ADA ADA", "ok"]

TERMS = [(1, "ada"), (2, "bob"), (3, "ada")]


@pytest.fixture
def root(scratch):
    for rel, lines in {"transcripts/a/e1.txt": LINES_A, "transcripts/b/e1.txt": LINES_B}.items():
        path = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write("\n".join(lines).encode("utf-8") + b"\n")
    return scratch


@pytest.fixture
def terms(spark):
    return spark.createDataFrame(TERMS, "term_id bigint, term string")


def kept_python():
    out = []
    for path, lines in (("transcripts/a/e1.txt", LINES_A), ("transcripts/b/e1.txt", LINES_B)):
        for i, line in enumerate(lines):
            line = line[:-1] if line.endswith("\r") else line
            if any(t in line.lower() for _, t in TERMS):
                out.append((path, i + 1, line))
    return out


def test_keyword_lines_kept_once(spark, root, terms, scratch):
    got = sorted(tuple(r) for r in T.keyword_lines(spark, root, terms, os.path.join(scratch, "kept")).collect())
    assert got == sorted(kept_python())


def test_tokenizers_on_kept_lines(spark, root, terms):
    kept = kept_python()
    lower = sorted(tuple(r) for r in T.keyword_lower_words(spark, root, terms).collect())
    assert lower == sorted((p, n, i + 1, w.lower()) for p, n, line in kept for i, w in enumerate(line.split(" ")))
    ws = sorted(tuple(r) for r in T.keyword_whitespace_tokens(spark, root, terms).collect())
    assert ws == sorted((p, n, i + 1, w) for p, n, line in kept for i, w in enumerate(line.split()))
    rx = sorted(tuple(r) for r in T.keyword_regex_split_words(spark, root, terms).collect())
    assert rx == sorted((p, n, i + 1, w) for p, n, line in kept
                        for i, w in enumerate([t for t in re.split(r"[\s,]+", line) if t]))
    delim = sorted(tuple(r) for r in T.keyword_delimiter_words(spark, root, terms, delimiter=", ").collect())
    assert delim == sorted((p, n, i + 1, w) for p, n, line in kept for i, w in enumerate(line.split(", ")))


def test_first_token_pairs(spark, root, terms):
    got = sorted(tuple(r) for r in T.keyword_first_token_pairs(spark, root, terms).collect())
    want = []
    for p, n, line in kept_python():
        key = line.split(" ")[0]
        want.append((p, n, key, 1, f"Key: {key}, Value: 1", f"Key: {key.replace(',', '')}, Value: 1"))
    assert got == sorted(want)


def test_exclaim_and_name_replace(spark, root, terms):
    got = sorted(tuple(r) for r in T.keyword_exclaim_lines(spark, root, terms).collect())
    assert got == sorted((p, n, line) for p, n, line in kept_python() if "!" in line)
    replaced = sorted(tuple(r) for r in T.keyword_name_replace(spark, root, terms).collect())
    # the second term by term_id is "bob", capitalised "Bob"
    assert replaced == sorted((p, n, line.replace("Bob", "Pip"), line.count("Bob")) for p, n, line in kept_python())


def test_word_counts(spark, root, terms, scratch):
    got = {r.word: r["count"] for r in T.keyword_word_count(spark, root, terms, os.path.join(scratch, "wc")).collect()}
    assert got == Counter(w for _, _, line in kept_python() for w in re.findall(r"[A-Za-z']+", line))
    every = {r.word: r["count"] for r in T.transcript_word_count(spark, root, os.path.join(scratch, "all"), 2).collect()}
    assert every == Counter(w for line in LINES_A + LINES_B for w in re.findall(r"[A-Za-z']+", line))
    assert len([f for f in os.listdir(os.path.join(scratch, "all")) if f.startswith("part-")]) == 2


def test_train_test_split_is_complete_and_repeatable(spark, root, terms, scratch):
    a = T.keyword_train_test_split(spark, root, terms, os.path.join(scratch, "s1"), seed=3).collect()
    b = T.keyword_train_test_split(spark, root, terms, os.path.join(scratch, "s2"), seed=3).collect()
    assert sorted(a) == sorted(b)
    assert sorted((r.path, r.line_no) for r in a) == sorted((p, n) for p, n, _ in kept_python())
    assert {r.split for r in a} <= {"train", "test"}
    assert set(os.listdir(os.path.join(scratch, "s1"))) >= {"split=train"} or set(
        os.listdir(os.path.join(scratch, "s1"))) >= {"split=test"}


def test_bundle_processing_prefixes_and_trailers(spark, root, terms):
    rows = T.keyword_bundle_processing(spark, root, terms).collect()
    body = sorted(r.text for r in rows if r.text != "* finish_bundle")
    trailers = [r for r in rows if r.text == "* finish_bundle"]
    assert body == sorted("* process: " + line for _, _, line in kept_python())
    assert 1 <= len(trailers) <= len(body)
    assert all(r.event_time.timestamp() == 0 for r in trailers)


def test_window_report_contains_window_of_event_time(spark, root, terms):
    for r in T.keyword_window_report(spark, root, terms).collect():
        assert r.window_start <= r.event_time < r.window_end
        assert (r.window_end - r.window_start).total_seconds() == 30
        assert r.report.split("\n")[0] == r.line.split("\n")[0]
        assert r.event_micros % 1 == 0 and r.event_text.endswith("Z")


def test_transcripts_to_parquet_replaces_earlier_run(spark, root, scratch):
    out = os.path.join(scratch, "table")
    first = T.transcripts_to_parquet(spark, root, out).count()
    second = T.transcripts_to_parquet(spark, root, out).count()
    assert first == second == len(LINES_A) + len(LINES_B)


def words_by_line():
    """(path, line number, lower-cased words) of every line of the test's files."""
    for path, lines in (("transcripts/a/e1.txt", LINES_A), ("transcripts/b/e1.txt", LINES_B)):
        for number, line in enumerate(lines, 1):
            yield path, number, [w.lower() for w in re.findall("[A-Za-z']+", line)]


def test_word_index_lists_each_line_once(spark, root, scratch):
    want: dict = {}
    for path, number, words in words_by_line():
        for word in set(words):
            want.setdefault((word, path), []).append(number)
    got = T.transcript_word_index(spark, root, os.path.join(scratch, "index")).collect()
    assert len(got) == len(want) and {(r.word, r.path): r.line_nos for r in got} == want


def test_word_weights(spark, root):
    """A word of every file weighs nothing; files without words change no weight."""
    import math

    for name, content in (("blank.txt", b"\n12 3\n"), ("empty.txt", b"")):
        with open(os.path.join(root, "transcripts/a", name), "wb") as fh:
            fh.write(content)
    counts: dict = {}
    for path, _, words in words_by_line():
        counts.setdefault(path, Counter()).update(words)
    files = Counter(word for c in counts.values() for word in c)
    want = {(path, word): (n, files[word], n / c.total() * math.log(len(counts) / files[word]))
            for path, c in counts.items() for word, n in c.items()}
    got = {(r.path, r.word): (r["count"], r.files, r.weight) for r in T.transcript_word_weights(spark, root).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want) and got["transcripts/a/e1.txt", "bob"][2] == 0


def test_scenes_carry_the_latest_direction(spark, scratch):
    # made up: a script with a byte-order mark, directions within and between scenes, and odd labels
    script = "\ufeff[rain]\nANN: Hi: you\r\n  [a [b]]  \nÉLODIE: \nBo: no\n \u00a0\n\nANN:x\n[]\nANN BO: y\n[\nfoo]\x1c"
    os.makedirs(f"{scratch}/transcripts/a")
    with open(f"{scratch}/transcripts/a/1.txt", "wb") as out:
        out.write(script.encode())
    open(f"{scratch}/transcripts/a/2.txt", "wb").close()
    got = sorted(tuple(r)[1:] for r in T.transcript_scenes(spark, scratch).collect())
    assert got == [(2, 1, "rain", "ANN", "Hi: you"), (4, 1, "a [b]", None, "ÉLODIE:"), (5, 1, "a [b]", None, "Bo: no"),
                   (8, 2, None, None, "ANN:x"), (10, 2, "", None, "ANN BO: y"), (11, 2, "", None, "["), (12, 2, "", None, "foo]\x1c")]

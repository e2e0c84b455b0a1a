"""Subtitle files and script times, on small made-up tables and against plain searches."""

from __future__ import annotations

import datetime as dt
import glob
import itertools
import os
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelspark.plans import subtitles as S

AIRED = dt.datetime(2026, 1, 5, 20, 0, tzinfo=dt.timezone.utc)


def after(ms):
    return None if ms is None else AIRED + dt.timedelta(milliseconds=ms)


def write_captions(spark, folder, rows):
    """Write captions given as id, line number, language, text, cue, spoken ms, duration."""
    spark.createDataFrame(
        [(i, 1, no, lang, text, cue, after(ms), duration) for i, no, lang, text, cue, ms, duration in rows],
        "line_id long, episode_id long, line_no int, lang string, text string, cue string, spoken_at timestamp, duration_ms int",
    ).write.parquet(f"{folder}/caption_lines.parquet")


def test_subtitle_files(spark, scratch):
    write_captions(spark, scratch, [
        (1, 1, "en", " Hi \n there ", "00:00:01,500", None, 250), (1, 1, "en", " Hi \n there ", "00:00:01,500", None, 250),
        (2, 2, "en", "late", "0:00:01,500", 360_000_007, None), (3, 3, "en", "unknown end", None, 2000, -5),
        (4, 4, "en", " \t", "00:00:01,000", None, 1), (5, 5, "en", None, "00:00:01,000", None, 1),
        (6, 6, "en", "early", None, -1, 1), (7, 7, "en", "no time", None, None, 1), (8, 8, "fr", "Né", "00:00:00,000", None, 0)])
    spark.createDataFrame([(1, AIRED)], "episode_id long, aired_at timestamp").write.parquet(f"{scratch}/episodes.parquet")
    for _ in range(2):  # a rerun replaces the files
        got = {(r.episode_id, r.lang): (r.subtitles, r.content) for r in S.caption_subtitle_files(spark, scratch, f"{scratch}/out").collect()}
    english = ("1\n00:00:01,500 --> 00:00:01,750\nHi there\n\n"
               "2\n00:00:02,000 --> 100:00:00,007\nunknown end\n\n"
               "3\n100:00:00,007 --> 100:00:00,007\nlate\n\n")
    assert got == {(1, "en"): (3, english), (1, "fr"): (1, "1\n00:00:00,000 --> 00:00:00,000\nNé\n\n")}
    (path,) = glob.glob(f"{scratch}/out/files/episode_id=1/lang=en/*.txt")
    with open(path, encoding="utf-8", newline="") as file:
        assert file.read() == english
    assert sorted(r.line_id for r in spark.read.parquet(f"{scratch}/out/set_aside").collect()) == [4, 5, 6, 7]


def clock(ms):
    return f"{ms // 3_600_000:02}:{ms // 60_000 % 60:02}:{ms // 1000 % 60:02},{ms % 1000:03}"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_subtitle_files_of_whole_tables(spark, data_root, scratch, folder):
    data_dir = os.path.join(data_root, folder)
    aired = {r["episode_id"]: r["aired_at"] for r in pq.read_table(f"{data_dir}/episodes.parquet").to_pylist()}
    files, aside = {}, set()
    for r in {r["line_id"]: r for r in pq.read_table(f"{data_dir}/caption_lines.parquet").to_pylist()}.values():
        text, start = " ".join((r["text"] or "").split()), None
        if re.fullmatch("[0-9]{2}:[0-5][0-9]:[0-5][0-9],[0-9]{3}", r["cue"] or ""):
            hours, minutes, seconds, ms = map(int, re.split("[:,]", r["cue"]))
            start = ((hours * 60 + minutes) * 60 + seconds) * 1000 + ms
        elif r["spoken_at"] and r["episode_id"] in aired:
            start = (r["spoken_at"] - aired[r["episode_id"]]) // dt.timedelta(milliseconds=1)
        if text and start is not None and start >= 0:
            files.setdefault((r["episode_id"], r["lang"]), []).append((start, r["line_no"], r["line_id"], r["duration_ms"], text))
        else:
            aside.add(r["line_id"])
    want = {}
    for key, lines in files.items():
        lines.sort(key=lambda x: x[:3])
        ends = [x[0] + x[3] if x[3] is not None and x[3] >= 0 else after[0] for x, after in zip(lines, lines[1:] + lines[-1:])]
        want[key] = (len(lines), "".join(f"{n}\n{clock(x[0])} --> {clock(end)}\n{x[4]}\n\n"
                                         for n, (x, end) in enumerate(zip(lines, ends), 1)))
    got = {(r.episode_id, r.lang): (r.subtitles, r.content) for r in S.caption_subtitle_files(spark, data_dir, scratch).collect()}
    assert got == want
    assert {r.line_id for r in spark.read.parquet(f"{scratch}/set_aside").collect()} == aside


def best_alignment(a, b):
    """All alignments, one by one: most pairs, then the earliest places; -1 counts as last."""
    options = [[j for j, y in enumerate(b) if x == y] + [-1] for x in a]
    def rising(places):
        taken = [p for p in places if p >= 0]
        return all(x < y for x, y in zip(taken, taken[1:]))
    return min((p for p in itertools.product(*options) if rising(p)),
               key=lambda p: (sum(x < 0 for x in p), [x if x >= 0 else len(b) for x in p]))


@pytest.mark.parametrize("seed", range(60))
def test_alignment_equals_trying_all(seed):
    draw = random.Random(seed)
    a, b = ([draw.randrange(4) for _ in range(draw.randrange(8))] for _ in range(2))
    assert S.align(np.array(a, dtype=int), np.array(b, dtype=int)).tolist() == list(best_alignment(a, b))


def test_script_lines_take_their_captions_times(spark, scratch):
    write_captions(spark, scratch, [(5, 1, "en", "Well, NO!", None, 10, 1), (5, 1, "en", "Well, NO!", None, 10, 1),
                                    (6, 2, "en", "...", None, 20, 1), (7, 3, "en", "no", None, None, 1), (4, 3, "en", "So?", None, 30, 1)])
    script = b"WELL: no\n\n- so\nno\nwell no\xff"
    spark.createDataFrame([("a.txt", 1, bytearray(script)), ("b.txt", 2, bytearray(b"so")), ("c.txt", 1, bytearray(b""))],
                          "path string, episode_id long, content binary").write.parquet(f"{scratch}/aired_scripts.parquet")
    got = sorted(tuple(r) for r in S.script_line_times(spark, scratch).select("path", "line_no", "line_id", "spoken_at").collect())
    ids = [(path, no, line) for path, no, line, _ in got]
    assert ids == [("a.txt", 1, 5), ("a.txt", 3, 4), ("a.txt", 4, 7), ("a.txt", 5, None), ("b.txt", 1, None)]
    assert [t is None for *_, t in got] == [False, False, True, True, True]


def test_copies_and_missing_values_leave_script_times_as_they_are(spark, scratch):
    yes, no = (1, 1, "en", "Yes.", None, None, 1), (2, 2, "en", "no", None, 10, 1)
    write_captions(spark, scratch, [yes, no, yes, yes, no, (3, 3, "en", None, None, 20, 1), (4, 4, "en", "yes", None, 30, None)])
    scripts = [("a.txt", 1, bytearray(b"yes\nyes\nyes\nno")), ("b.txt", 1, bytearray(b"no\nno")), ("b.txt", 1, bytearray(b"no\nno")),
               ("c.txt", None, bytearray(b"yes")), ("d.txt", 1, None)]
    spark.createDataFrame(scripts, "path string, episode_id long, content binary").write.parquet(f"{scratch}/aired_scripts.parquet")
    got = sorted((r.path, r.line_no, r.line_id or 0) for r in S.script_line_times(spark, scratch).collect())
    # a script that comes twice has each of its lines twice, and a caption still goes to one of them
    assert got == [("a.txt", 1, 1), ("a.txt", 2, 4), ("a.txt", 3, 0), ("a.txt", 4, 0),
                   ("b.txt", 1, 0), ("b.txt", 1, 2), ("b.txt", 2, 0), ("b.txt", 2, 0), ("c.txt", 1, 0)]


def plain_alignment(a, b):
    """The same alignment by the textbook table of longest common subsequences."""
    most = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            most[i][j] = most[i + 1][j + 1] + 1 if a[i] == b[j] else max(most[i + 1][j], most[i][j + 1])
    places, start = [], 0
    for i, x in enumerate(a):
        fits = (j for j in range(start, len(b)) if b[j] == x and most[i + 1][j + 1] + 1 == most[i][start])
        places.append(next(fits, -1))
        start = max(start, places[-1] + 1)
    return places


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_script_times_of_whole_tables(spark, data_root, folder):
    def words(text):
        return " ".join(re.findall("[A-Za-z']+", text or "")).lower()

    data_dir = os.path.join(data_root, folder)
    captions = {}
    for r in {r["line_id"]: r for r in pq.read_table(f"{data_dir}/caption_lines.parquet").to_pylist()}.values():
        if words(r["text"]):
            captions.setdefault(r["episode_id"], []).append((r["line_no"], r["line_id"], words(r["text"]), r["spoken_at"]))
    want = {}
    for r in pq.read_table(f"{data_dir}/aired_scripts.parquet").to_pylist():
        script = [(n, words(x)) for n, x in enumerate(r["content"].decode("utf-8", "replace").split("\n"), 1) if words(x)]
        said = sorted(captions.get(r["episode_id"], []), key=lambda c: c[:2])
        for (n, _), place in zip(script, plain_alignment([x for _, x in script], [c[2] for c in said])):
            want[r["path"], n] = (said[place][1], said[place][3] and said[place][3].timestamp()) if place >= 0 else (None, None)
    got = {(r.path, r.line_no): (r.line_id, r.spoken_at and r.spoken_at.timestamp()) for r in S.script_line_times(spark, data_dir).collect()}
    assert any(line for line, _ in want.values()) and got == want

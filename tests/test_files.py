"""Whole-file reading and line splitting on small files written by the test."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql.utils import AnalysisException

from reelspark.sources import files as io_files

# Made-up file contents covering the line-ending cases: LF, CRLF, a lone CR inside a line,
# blank lines, no final line break, a byte-order mark, invalid UTF-8 bytes and an empty file.
FILES = {
    "transcripts/show-a/ep1.txt": b"first\nsecond\r\n\nlone\rcr inside\nlast without break",
    "transcripts/show-a/ep2.txt": b"\xef\xbb\xbfBOM line\r\n\r\n",
    "transcripts/show-b/ep1.txt": b"caf\xe9 \xff bad bytes\n",
    "transcripts/show-b/empty.txt": b"",
    "transcripts/show-b/ep1.txt.bak": b"not a transcript\n",
    "transcripts/deep/er/ep9.txt": b"too deep\n",
}


def python_lines(content: bytes) -> list[str]:
    """The line rules stated plainly, for comparison."""
    text = content.decode("utf-8", "replace")
    if text == "":
        return []
    parts = text.split("\n")
    if parts[-1] == "":
        parts = parts[:-1]
    return [p[:-1] if p.endswith("\r") else p for p in parts]


@pytest.fixture
def root(scratch):
    for rel, content in FILES.items():
        path = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(content)
    return scratch


def test_read_files_returns_exact_bytes_of_matching_files(spark, root):
    rows = io_files.read_files(spark, root, "transcripts/*/*.txt").collect()
    got = {r.path: (r.length, bytes(r.content)) for r in rows}
    want = {p: (len(c), c) for p, c in FILES.items() if p.endswith(".txt") and p.count("/") == 2}
    assert got == want


def test_glob_without_match_is_an_error(spark, root):
    with pytest.raises(AnalysisException):
        io_files.read_files(spark, root, "transcripts/*/*.srt").collect()


def test_lines_follow_the_line_rules(spark, root):
    rows = io_files.read_text_lines(spark, root, "transcripts/*/*.txt").collect()
    got = sorted((r.path, r.line_no, r.line) for r in rows)
    want = sorted((p, i + 1, line) for p, c in FILES.items() if p.endswith(".txt") and p.count("/") == 2
                  for i, line in enumerate(python_lines(c)))
    assert got == want
    # a byte-order mark stays on the first line; bad bytes become U+FFFD
    assert ("transcripts/show-a/ep2.txt", 1, "﻿BOM line") in got
    assert ("transcripts/show-b/ep1.txt", 1, "caf� � bad bytes") in got


def test_sharded_text_round_trip(spark, scratch):
    df = spark.createDataFrame([(f"w{i}: {i}",) for i in range(50)], "text string")
    out = os.path.join(scratch, "out")
    io_files.write_text_lines(df, "text", out, shards=3)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 3
    assert sorted(r.value for r in io_files.read_text(spark, out).collect()) == sorted(f"w{i}: {i}" for i in range(50))


def test_awkward_and_empty_file_names_are_read(spark, scratch):
    names = {"ep 1.txt": b"a\n", "100%.txt": b"", "caf\u00e9 2.txt": b"", "x%20y.txt": b"b"}
    os.makedirs(f"{scratch}/show")
    for name, content in names.items():
        with open(f"{scratch}/show/{name}", "wb") as f:
            f.write(content)
    got = {r["path"]: bytes(r["content"]) for r in io_files.read_files(spark, scratch, "*/*.txt").collect()}
    assert got == {f"show/{name}": content for name, content in names.items()}


def test_large_files_read_in_splits_keep_their_line_numbers(spark, root):
    folder = os.path.join(root, "transcripts/a b+c%20d")
    os.makedirs(folder)
    texts = {"long.txt": b"\n".join(b"line %d caf\xe9\r" % i if i % 7 else b"" for i in range(5000)) + b"\n",
             "marked.txt": b"\xef\xbb\xbf" + b"x\n" * 900, "open.txt": b"\xef\xbb\xbf" + b"y\n" * 900 + b"last"}
    for name, content in texts.items():
        with open(os.path.join(folder, name), "wb") as out:
            out.write(content)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        got = [io_files.read_text_lines(spark, root, "transcripts/*/*.txt", whole).collect() for whole in (10, 1 << 30)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(got[0]) == sorted(got[1])
    for name, content in texts.items():
        lines = sorted((r.line_no, r.line) for r in got[0] if r.path == f"transcripts/a b+c%20d/{name}")
        assert lines == list(enumerate(python_lines(content), 1))


def processes_started() -> int:
    """By the whole machine since it started, threads included."""
    with open("/proc/stat") as stat:
        return next(int(line.split()[1]) for line in stat if line.startswith("processes"))


def test_many_files_are_written_without_a_process_for_each(spark, scratch):
    rows = spark.range(1500).selectExpr("id", "concat(id, '\n') AS text").repartition(4, "id").localCheckpoint()
    before = processes_started()
    io_files.write_file_per_row(rows, ["id"], "text", f"{scratch}/out")
    assert processes_started() - before < 1500
    assert len(glob.glob(f"{scratch}/out/id=*/*.txt")) == 1500


@pytest.mark.parametrize("mounted", [True, False])
def test_a_file_per_row(spark, scratch, mounted):
    out = f"{scratch}/out"
    if not mounted:  # a file system that only Spark's writers can reach
        spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.rows.link./top", f"file://{scratch}")
        out = "viewfs://rows/top/out"
    texts = {(1, "en"): "a\r\n\nNé\n\n", (1, "a/b=c%[d]"): "\n", (2, "日 本"): "x\n", (3, None): "none\n"}
    for rows in ({(9, "old"): "gone\n"}, texts):  # the second run replaces what the first one left
        table = spark.createDataFrame([(*key, text) for key, text in rows.items()], "id long, lang string, text string")
        io_files.write_file_per_row(table, ["id", "lang"], "text", out)
    written = {}
    for path in glob.glob(f"{scratch}/out/*/*/*.txt"):
        with open(path, encoding="utf-8", newline="") as file:
            written[os.path.relpath(os.path.dirname(path), f"{scratch}/out")] = file.read()
    assert written == {"id=1/lang=en": "a\r\n\nNé\n\n", "id=1/lang=a%2Fb%3Dc%25%5Bd%5D": "\n", "id=2/lang=日 本": "x\n",
                       "id=3/lang=__HIVE_DEFAULT_PARTITION__": "none\n"}
    assert os.path.exists(f"{scratch}/out/_SUCCESS")
    read = spark.read.text(out, wholetext=True)
    assert {(r.id, r.lang): r.value for r in read.collect()} == texts


def test_null_and_empty_keys_have_files_of_their_own(spark, scratch):
    table = spark.createDataFrame([(None, "null\n"), ("", "empty\n")], "lang string, text string")
    io_files.write_file_per_row(table, ["lang"], "text", f"{scratch}/out")
    assert sorted(open(path).read() for path in glob.glob(f"{scratch}/out/*/*.txt")) == ["empty\n", "null\n"]

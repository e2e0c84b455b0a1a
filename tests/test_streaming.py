"""Streaming jobs resume after a stop and end equal to the batch result."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from reelspark.functions import text as T
from reelspark.streaming import captions as S


def write_feed_files(data_dir: str, folder: str, parts: int) -> list[str]:
    """The caption feed cut, in file order, into ``parts`` Parquet files (not yet in ``folder``)."""
    table = pq.read_table(os.path.join(data_dir, "caption_lines.parquet"))
    step = (table.num_rows + parts - 1) // parts
    staged = []
    for i in range(parts):
        path = os.path.join(folder + "-staged", f"feed-{i:03d}.parquet")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(table.slice(i * step, step), path)
        staged.append(path)
    os.makedirs(folder, exist_ok=True)
    return staged


def arrive(staged: list[str], folder: str) -> None:
    for path in staged:
        os.rename(path, os.path.join(folder, os.path.basename(path)))
        time.sleep(0.05)


@pytest.fixture(params=["sf0.001", "odd"])
def feed(request, spark, data_root, scratch):
    """The feed in stored order, which is not the order of receipt: first deliveries come days late."""
    data_dir = os.path.join(data_root, request.param)
    folder = os.path.join(scratch, "feed")
    staged = write_feed_files(data_dir, folder, 6)
    schema = spark.read.parquet(os.path.join(data_dir, "caption_lines.parquet")).schema
    batch = spark.read.parquet(os.path.join(data_dir, "caption_lines.parquet"))
    return folder, staged, schema, batch


def run_twice(spark, feed, scratch, start_job):
    """Run on the first half of the files, stop, let the rest arrive, resume."""
    folder, staged, schema, _ = feed
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    arrive(staged[:2], folder)
    S.run_to_end(start_job(S.caption_stream(spark, folder, schema, max_files_per_trigger=1), out, cp))
    arrive(staged[2:], folder)
    S.run_to_end(start_job(S.caption_stream(spark, folder, schema, max_files_per_trigger=1), out, cp))
    return out


def test_window_counts_resume(spark, feed, scratch):
    out = run_twice(spark, feed, scratch, S.window_counts)
    batch = feed[3]
    want = (batch.where(F.col("spoken_at").isNotNull())
            .groupBy(F.window("spoken_at", "30 seconds").alias("w")).count()
            .select("w.start", "w.end", "count"))
    assert spark_rows(S.read_totals(spark, out, ["window_start", "window_end"], "lines")) == spark_rows(want)


def test_dedup_resume_writes_each_line_once(spark, feed, scratch):
    out = run_twice(spark, feed, scratch, S.caption_dedup)
    got = spark.read.parquet(out).select(*S.CAPTION_COLUMNS)
    assert spark_rows(got) == spark_rows(feed[3].select(*S.CAPTION_COLUMNS).distinct())


def test_keyword_word_counts_resume(spark, feed, scratch):
    terms = spark.createDataFrame([("jockkyndskok",), ("grimnund",)], "term string")
    out = run_twice(spark, feed, scratch, lambda s, o, c: S.keyword_word_counts(s, terms, o, c))
    batch = feed[3]
    lines = batch.where(F.lower("text").contains("jockkyndskok") | F.lower("text").contains("grimnund")).select(
        "line_id", "text").distinct()
    want = lines.select(F.explode(T.ascii_words("text")).alias("word")).groupBy("word").count()
    assert spark_rows(S.read_totals(spark, out, ["word"], "count")) == spark_rows(want)


def test_term_mentions_resume(spark, feed, scratch):
    terms = spark.createDataFrame([("jockkyndskok",), ("grimnund",), ("zoë",)], "term string")
    out = run_twice(spark, feed, scratch, lambda s, o, c: S.term_mentions(s, terms, o, c))
    batch = feed[3].where(F.col("text").isNotNull() & F.col("spoken_at").isNotNull()).select(
        "line_id", "spoken_at", "text").distinct()
    want = (batch.crossJoin(terms).where(F.lower("text").contains(F.col("term")))
            .groupBy(F.window("spoken_at", "30 seconds").alias("w"), "term").count()
            .select("w.start", "w.end", "term", "count"))
    assert spark_rows(S.read_totals(spark, out, ["window_start", "window_end", "term"], "lines")) == spark_rows(want)


def test_keyword_lines_resume_appends_each_row_once(spark, feed, scratch):
    terms = spark.createDataFrame([("jockkyndskok",), ("grimnund",)], "term string")
    out = run_twice(spark, feed, scratch, lambda s, o, c: S.keyword_lines(s, terms, o, c))
    batch = feed[3].where(F.lower("text").contains("jockkyndskok") | F.lower("text").contains("grimnund"))
    assert spark_rows(spark.read.parquet(out)) == spark_rows(batch.select("line_id", "episode_id", "spoken_at", "text"))


def test_late_lines_are_kept_and_late_copies_are_not(spark, scratch):
    """A first delivery that comes days late is written; a copy is not, however late."""
    import datetime as dt

    folder = os.path.join(scratch, "late-feed")
    os.makedirs(folder)
    schema = "line_id bigint, episode_id bigint, line_no int, speaker_id bigint, text string, cue string, " \
             "spoken_at timestamp, received_at timestamp, duration_ms int, lang string"
    t0 = dt.datetime(2026, 1, 5, 10, 0, tzinfo=dt.timezone.utc)
    original = (1, 7, 1, 5, "made-up line", "00:00:01,000", t0, t0, 900, "en")
    later = (2, 7, 2, 5, "another made-up line", "00:00:02,000", t0 + dt.timedelta(hours=2),
             t0 + dt.timedelta(hours=2), 900, "en")
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    df_schema = spark.createDataFrame([original], schema).schema
    spark.createDataFrame([original, later], schema).coalesce(1).write.parquet(os.path.join(folder, "a"))
    stream = S.caption_stream(spark, os.path.join(folder, "*"), df_schema)
    S.run_to_end(S.caption_dedup(stream, out, cp))
    fresh = (3, 7, 3, 5, "a third made-up line", "00:00:03,000", t0 - dt.timedelta(days=9),
             t0 - dt.timedelta(days=9), 900, "en")
    spark.createDataFrame([original, fresh], schema).coalesce(1).write.parquet(os.path.join(folder, "b"))
    stream = S.caption_stream(spark, os.path.join(folder, "*"), df_schema)
    S.run_to_end(S.caption_dedup(stream, out, cp))
    assert sorted(r.line_id for r in spark.read.parquet(out).collect()) == [1, 2, 3]


@pytest.mark.parametrize("job", [S.run_caption_dedup, S.run_keyword_lines, S.run_window_counts,
                                 S.run_keyword_word_counts, S.run_term_mentions])
def test_a_table_folder_streams_like_a_single_file(spark, data_root, scratch, job):
    single = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{single}/caption_lines.parquet").repartition(3).write.parquet(f"{scratch}/caption_lines.parquet")
    spark.read.parquet(f"{single}/watch_terms.parquet").write.parquet(f"{scratch}/watch_terms.parquet")
    rows = spark_rows(job(spark, scratch))
    assert rows and rows == spark_rows(job(spark, single))


@pytest.fixture(autouse=True)
def frequent_merges(monkeypatch):
    """Counts are merged after every second batch, so that short streams merge too."""
    monkeypatch.setattr(S, "MERGE_EVERY", 2)


def test_merged_counts_survive_replays_and_stops(spark, scratch):
    path = os.path.join(scratch, "totals")

    def write(batch_id):
        S.write_counts(spark.createDataFrame([("all", 1), (f"b{batch_id}", 5)], "word string, count long"), path, batch_id, "count")

    def totals():
        return {r["word"]: r["count"] for r in S.read_totals(spark, path, ["word"], "count").collect()}

    for batch_id in [0, 1, 1, 2, 3, 3, 4]:  # a repeated number is a batch that was replayed
        write(batch_id)
    want = {"all": 5, **{f"b{n}": 5 for n in range(5)}}
    assert totals() == want
    assert len(S._complete_parts(spark, path, 4)) == 2
    os.remove(os.path.join(path, "upto=3", "_SUCCESS"))  # as if the job had stopped while merging
    assert totals() == want
    write(3)
    assert totals() == want

"""Jobs about who says what, on small tables made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from reelspark.plans import dialogue as D

AIRED = dt.datetime(2026, 1, 5, 23, 59, 58, tzinfo=dt.timezone.utc)
LINE = ("line_id long, episode_id long, line_no int, speaker_id long, text string, cue string, spoken_at timestamp, "
        "received_at timestamp, duration_ms int, lang string")
#: id, line number, speaker, text, cue: made-up lines of one episode, one of them delivered twice
LINES = [(1, 1, 10, "Bo's here", "00:00:01,500"), (1, 1, 10, "Bo's here", "00:00:01,500"), (2, 3, 10, None, "00:00:02,000"),
         (3, 4, None, "[rain]", "00:00:03,000"), (4, 5, 10, "", "00:00:04,000"), (5, 5, 11, "Ann, BO!", "bad"),
         (6, 9, 11, "ann", None), (7, 10, 99, "boann", "00:00:05,000")]


@pytest.fixture
def feed(spark, scratch):
    rows = [(i, 1, no, who, text, cue, None, AIRED, None if i == 4 else 100, "en") for i, no, who, text, cue in LINES]
    tables = {
        "caption_lines": (rows, LINE),
        "episodes": ([(1, 5, AIRED)], "episode_id long, show_id long, aired_at timestamp"),
        "shows": ([(5, "Rain")], "show_id long, title string"),
        "characters": ([(10, 5, "Ann B.", "ANN"), (11, 5, "Bo", "BO"), (12, None, "Crowd", "")],
                       "character_id long, show_id long, name string, caption_name string"),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_turns_end_at_another_speaker_or_none(spark, feed):
    got = sorted(tuple(r) for r in D.speaker_turns(spark, feed).collect())
    assert got == [(1, 1, 10, 1, 3, 2, 2, 200), (1, 2, 10, 5, 5, 1, 0, 0), (1, 3, 11, 5, 9, 2, 3, 200), (1, 4, 99, 10, 10, 1, 1, 100)]


def test_mentions_leave_out_the_speaker_and_shared_voices(spark, feed):
    got = sorted(tuple(r) for r in D.speaker_mentions(spark, feed).collect())
    assert got == [(10, 11, 1), (11, 10, 2), (99, 10, 1), (99, 11, 1)]


def test_load_takes_time_from_the_cue_and_sets_lines_aside(spark, feed):
    for _ in range(2):  # a rerun replaces the tables
        got = {r.line_id: r for r in D.caption_feed_load(spark, feed, f"{feed}/clean").collect()}
    assert sorted(got) == [1, 3, 4, 7]
    assert (got[1].day, got[3].day) == (dt.date(2026, 1, 5), dt.date(2026, 1, 6))
    assert (got[1].show_title, got[1].speaker_name, got[7].speaker_name, got[4].text) == ("Rain", "Ann B.", None, "")
    aside = spark.read.parquet(f"{feed}/clean/quarantined=true")
    assert sorted(r.line_id for r in aside.collect()) == [2, 5, 6]

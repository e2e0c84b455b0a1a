"""The speaker model: held-out accuracy against the most frequent speaker, and made-up shows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from reelspark.plans import speakers as S

LINE = "line_id long, show_id long, speaker_id long, text string"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_model_beats_the_most_frequent_speaker(spark, data_root, scratch, folder):
    data_dir = os.path.join(data_root, folder)
    rows = S.speaker_guess_model(spark, data_dir, scratch).collect()
    lines = {r.line_id: r for r in spark.read.parquet(f"{data_dir}/caption_lines.parquet").collect()}
    shows = {r.episode_id: r.show_id for r in spark.read.parquet(f"{data_dir}/episodes.parquet").collect()}
    spoken = {i for i, r in lines.items() if r.text is not None and not r.text.strip().startswith(("[", "♪"))}
    assert Counter(r.line_id for r in rows) == Counter(spoken)
    assert all(r.speaker_id == lines[r.line_id].speaker_id and (r.split == "open") == (r.speaker_id is None) for r in rows)

    counts = defaultdict(Counter)
    for r in rows:
        if r.split == "train":
            counts[shows.get(lines[r.line_id].episode_id)][r.speaker_id] += 1
    most = {show: min(c, key=lambda s: (-c[s], s)) for show, c in counts.items()}
    test = [r for r in rows if r.split == "test"]
    right = sum(r.guess == r.speaker_id for r in test)
    assert right >= sum(most.get(shows.get(lines[r.line_id].episode_id)) == r.speaker_id for r in test)
    assert {r.guess for r in rows} <= {s for c in counts.values() for s in c}
    (report,) = spark.read.parquet(f"{scratch}/accuracy").collect()
    assert (report.lines, report.share_right) == (len(test), pytest.approx(right / len(test)))
    train = sum(c for by in counts.values() for c in by.values())
    assert abs(train - 0.7 * (train + len(test))) <= 4 * (0.21 * (train + len(test))) ** 0.5


def test_words_decide_where_they_help(spark, scratch):
    lines = [(i, 1, 7 if i % 3 else 8, "ahoy all" if i % 3 == 0 else "hello all") for i in range(90)]
    lines += [(100 + i, 2, 5 + i % 2, "same") for i in range(20)]
    S.train_speaker_model(spark.createDataFrame(lines, LINE), scratch)
    asked = [(1, 1, None, "AHOY there"), (2, 1, None, "hello"), (3, 1, None, ""), (4, 2, None, "ahoy"), (5, 3, None, "ahoy"),
             (6, None, None, "ahoy")]
    got = S.guess_speakers(spark.createDataFrame(asked, LINE), scratch).collect()
    assert {r.line_id: r.guess for r in got} == {1: 8, 2: 7, 3: 7, 4: 5, 5: 7, 6: 7}


def test_model_of_no_lines_guesses_nobody(spark, scratch):
    S.train_speaker_model(spark.createDataFrame([], LINE), scratch)
    got = S.guess_speakers(spark.createDataFrame([(1, 1, None, "ahoy")], LINE), scratch).collect()
    assert [(r.line_id, r.guess) for r in got] == [(1, None)]

"""Caption jobs without reference SQL, checked against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from compare import spark_rows
from reelspark.plans import captions as C

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def data(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {request.param} folder")
    rows = pq.read_table(os.path.join(data_dir, "caption_lines.parquet")).to_pylist()
    terms = pq.read_table(os.path.join(data_dir, "watch_terms.parquet")).to_pylist()
    return data_dir, rows, terms


def test_sample_sizes_and_membership(spark, data):
    data_dir, rows, _ = data
    got = C.sample(spark, data_dir, seed=5).collect()
    per_episode = Counter(r["episode_id"] for r in rows)
    assert Counter(r.episode_id for r in got) == Counter({e: min(5, n) for e, n in per_episode.items()})
    universe = Counter((r["episode_id"], r["line_id"], r["text"]) for r in rows)
    assert not Counter(tuple(r) for r in got) - universe
    again = C.sample(spark, data_dir, seed=5).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))


def test_train_test_split(spark, data, scratch):
    data_dir, rows, _ = data
    got = C.caption_train_test_split(spark, data_dir, seed=3, out_dir=os.path.join(scratch, "split")).collect()
    assert len(got) == len(rows)
    sides = defaultdict(set)
    for r in got:
        sides[r.line_id].add(r.split)
    assert all(len(s) == 1 for s in sides.values())
    m = len(sides)
    train = sum(1 for s in sides.values() if "train" in s)
    assert abs(train - 0.7 * m) <= 4 * math.sqrt(0.21 * m)
    assert sorted(os.listdir(os.path.join(scratch, "split")))[-2:] == ["split=test", "split=train"]


def test_python_callable(spark, data):
    data_dir, rows, _ = data
    got = Counter(tuple(r) for r in C.python_callable(spark, data_dir).collect())
    want = Counter((r["line_id"], None if r["text"] is None else
                    unicodedata.normalize("NFKC", r["text"]).casefold().strip()) for r in rows)
    assert got == want


def test_combine_custom(spark, data):
    data_dir, rows, _ = data
    words = defaultdict(Counter)
    for r in rows:
        words[r["episode_id"]].update(w.lower() for w in re.findall(r"[A-Za-z']+", r["text"] or ""))
    want = {}
    for e, c in words.items():
        if c:
            w, n = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[0]
            want[e] = (len(c), w, n)
        else:
            want[e] = (0, None, 0)
    got = {r.episode_id: (r.distinct_words, r.top_word, r.top_count) for r in C.combine_custom(spark, data_dir).collect()}
    assert got == want


def test_regex_find_kv_and_replace_first(spark, data):
    data_dir, rows, _ = data
    got = Counter(tuple(r) for r in C.regex_find_kv(spark, data_dir).collect())
    want = Counter((r["line_id"], i + 1, m.group(1), m.group(2)) for r in rows if r["text"] is not None
                   for i, m in enumerate(re.finditer(r"([A-Za-z]+)'([A-Za-z]+)", r["text"])))
    assert got == want
    got = Counter(tuple(r) for r in C.regex_replace_first(spark, data_dir).collect())
    ws = re.compile(r"[^\S\x1c-\x1f]{2,}")
    want = Counter((r["line_id"], None if r["text"] is None else ws.sub(" ", r["text"], count=1)) for r in rows)
    assert got == want


def test_keyword_side_jobs(spark, data):
    data_dir, rows, terms = data
    lead = [t["term"] for t in terms if t["list_name"] == "lead"]
    mixed = [t["term"] for t in terms if t["list_name"] == "mixed"]
    got = Counter(r.line_id for r in C.filter_side_singleton(spark, data_dir).collect())
    assert got == Counter(r["line_id"] for r in rows if r["text"] is not None and lead[0] in r["text"].lower())
    got = Counter(r.line_id for r in C.filter_contains_any(spark, data_dir).collect())
    assert got == Counter(r["line_id"] for r in rows if r["text"] is not None
                          and any(p in r["text"].lower() for p in mixed))
    got = Counter(tuple(r) for r in C.flat_map_side_singleton(spark, data_dir).collect())
    assert got == Counter((r["line_id"], i + 1, p) for r in rows if r["text"] is not None
                          for i, p in enumerate(r["text"].lower().split(lead[0])))


def test_reify_and_flatten(spark, data):
    data_dir, rows, _ = data
    got = C.reify(spark, data_dir).collect()
    assert len(got) == sum(1 for r in rows if r["spoken_at"] is not None)
    for r in got:
        w = r.value.window
        assert w.start <= r.value.event_time < w.end
        assert (w.end - w.start).total_seconds() == 30 and w.start.timestamp() % 30 == 0
    files = pq.read_table(os.path.join(data_dir, "script_files.parquet")).to_pylist()
    n_file_lines = 0
    for f in files:
        if f["path"].endswith(".txt"):
            text = f["content"].decode("utf-8", "replace")
            parts = text.split("\n") if text else []
            n_file_lines += len(parts) - (1 if parts and parts[-1] == "" else 0)
    flat = Counter(r.source for r in C.flatten(spark, data_dir).collect())
    assert flat == Counter({"caption": len(rows), "file": n_file_lines}) - Counter()


def test_global_forms(spark, data):
    data_dir, rows, _ = data
    total = C.total_duration(spark, data_dir).first().total_ms
    assert total == sum(r["duration_ms"] or 0 for r in rows)
    top = [r.line_id for r in C.top_global(spark, data_dir).orderBy("rank").collect()]
    ranked = sorted(((r["duration_ms"], r["line_id"]) for r in rows if r["duration_ms"] is not None), reverse=True)
    assert top == [i for _, i in ranked[:10]]


def test_three_keyword_filters_agree(spark, data):
    """Fixed names, a pattern list and a keyword side table keep the same rows."""
    from reelspark.operators import elementwise as E
    from reelspark.operators import side_inputs
    from reelspark.sources.tables import captions, watch_list

    data_dir, _, terms = data
    leads = [t["term"] for t in terms if t["list_name"] == "leads"]
    fixed = Counter(r.line_id for r in C.filter_rows(spark, data_dir).collect())
    listed = Counter(r.line_id for r in E.filter_contains_any(captions(spark, data_dir), "text", leads).collect())
    joined = Counter(r.line_id for r in side_inputs.contains_semi_join(
        captions(spark, data_dir), "text", watch_list(spark, data_dir, "leads")).collect())
    assert fixed == listed == joined
    assert sorted(leads) == sorted(C.LEAD_NAMES)


@pytest.mark.parametrize("job", [C.sample, C.sample_global])
def test_samples_do_not_depend_on_the_file_layout(spark, data_root, scratch, job):
    single = os.path.join(data_root, "odd")
    table = spark.read.parquet(f"{single}/caption_lines.parquet")
    table.repartition(5).write.parquet(f"{scratch}/caption_lines.parquet")
    rows = spark_rows(job(spark, single))
    assert rows == spark_rows(job(spark, scratch))
    assert rows != spark_rows(job(spark, single, seed=99))
    assert job is C.sample or sum(rows.values()) == 100


def test_window_word_counts_with_a_busy_window_copies_and_gaps(spark, scratch):
    start = dt.datetime(2026, 1, 5, 20, 0, tzinfo=dt.timezone.utc)
    rows = [(i, start + dt.timedelta(milliseconds=i), "so it's so") for i in range(200)]
    rows += [(1000 + i, start + dt.timedelta(seconds=30 * i), f"a {'bcd'[i % 3]}") for i in range(1, 60)]
    rows += rows[::7] + [(1001, start + dt.timedelta(seconds=31), "other text"), (1, None, "gone"), (2, start, None), (3, start, "")]
    spark.createDataFrame(rows, "line_id long, spoken_at timestamp, text string").write.parquet(f"{scratch}/caption_lines.parquet")
    want = Counter()
    for _, at, text in set(rows):
        for word in re.findall("[A-Za-z']+", text or "") if at else []:
            want[int(at.timestamp()) // 30 * 30, word] += 1
    busy = C.busy_windows(spark, scratch, 16)
    assert busy == [int(start.timestamp()) * 1_000_000]
    got = C.windowed_word_count(spark, scratch).selectExpr("unix_seconds(window_start)", "unix_seconds(window_end)", "word", "count").collect()
    assert Counter({(r[0], r[2]): r[3] for r in got}) == want and len(got) == len(want)
    assert all(r[1] - r[0] == 30 for r in got)

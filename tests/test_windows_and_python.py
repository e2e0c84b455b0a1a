"""Windows at their boundaries, window reports, and user Python on executors."""

from __future__ import annotations

import datetime as dt
import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from reelspark.functions import times
from reelspark.operators import windows
from reelspark.operators.python_ops import BatchProcessor, filter_python, flat_map_python, map_python, process_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UTC = dt.timezone.utc
BOUNDARIES = [
    (dt.datetime(2024, 1, 1, 0, 0, 29, 999999, tzinfo=UTC), dt.datetime(2024, 1, 1, 0, 0, 0, tzinfo=UTC)),
    (dt.datetime(2024, 1, 1, 0, 0, 30, tzinfo=UTC), dt.datetime(2024, 1, 1, 0, 0, 30, tzinfo=UTC)),
    (dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC), dt.datetime(1969, 12, 31, 23, 59, 30, tzinfo=UTC)),
]


def test_tumbling_windows_at_boundaries(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(BOUNDARIES)] + [(9, None)], "id int, ts timestamp")
    out = windows.window_report(windows.fixed_windows(df, "ts", 30), "id", "ts").collect()
    assert len(out) == 3
    for r in out:
        t, start = BOUNDARIES[r.id]
        assert r.window_start.replace(tzinfo=UTC) == start
        assert r.window_end - r.window_start == dt.timedelta(seconds=30)
        assert r.window_end - r.window_max == dt.timedelta(microseconds=1)
        assert r.event_text == t.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        assert r.report.split("\n")[1:] == [str(r.event_micros), r.event_text, start.strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
                                            (start + dt.timedelta(seconds=30)).strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
                                            (start + dt.timedelta(seconds=30, microseconds=-1)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")]
    kept = windows.assign_windows(df, "ts", 30).where(F.col("window").isNull()).count()
    assert kept == 1


def test_batch_window_equals_spark_window(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 - 10_000_000).alias("s")).select(F.timestamp_seconds("s").alias("ts"))
    a = df.select(times.tumbling_window("ts", 30).alias("w")).collect()
    b = df.select(times.fixed_window("ts", 30).alias("w")).collect()
    assert a == b


def test_cue_offsets(spark):
    cues = ["00:00:01,500", "01:59:59,999", "00:60:00,000", "0:00:01,000", "", None, "00:00:01,000\n", "00:00:01.000"]
    got = [r.ms for r in spark.createDataFrame([(c,) for c in cues], "cue string")
           .select(times.cue_offset_millis("cue").alias("ms")).collect()]
    assert got == [1500, 7199999, None, None, None, None, None, None]


def test_python_map_keeps_nulls_and_large_ids(spark):
    big = 9007199254740993
    df = spark.createDataFrame([(big, "Straße ﬁne "), (1, None), (2, "ΟΔΟΣ")], "id bigint, t string")
    out = map_python(df, lambda s: s.casefold().strip(), "t", "f", "string").collect()
    assert {(r.id, r.f) for r in out} == {(big, "strasse fine"), (1, None), (2, "οδοσ")}


class Trailered(BatchProcessor):
    """Upper-cases values and counts how often its resource was opened and closed."""

    def setup(self):
        self.opened = True

    def process_batch(self, batch):
        upper = pa.compute.utf8_upper(batch.column("v"))
        return pa.RecordBatch.from_arrays([upper], names=["v"])

    def finish_batch(self):
        return [{"v": "<end>"}]

    def teardown(self):
        self.opened = False


class Failing(Trailered):
    def process_batch(self, batch):
        raise RuntimeError("made-up failure inside a batch")


def test_process_batches_adds_one_trailer_per_non_empty_batch(spark):
    df = spark.createDataFrame([("a",), ("b",)], "v string").repartition(4)
    rows = [r.v for r in process_batches(df, Trailered, "v string").collect()]
    assert sorted(v for v in rows if v != "<end>") == ["A", "B"]
    assert 1 <= rows.count("<end>") <= 2


def test_process_batches_failure_fails_the_job(spark):
    df = spark.createDataFrame([("a",)], "v string")
    with pytest.raises(Exception, match="made-up failure"):
        process_batches(df, Failing, "v string").collect()


def words_of(text):
    for word in text.split():
        if word.isalpha():
            yield word


def test_python_filter_and_generator_flat_map(spark):
    df = spark.createDataFrame([(1, "ab cd 12"), (2, None), (3, ""), (4, "Zoë")], "id bigint, t string")
    kept = sorted(r.id for r in filter_python(df, lambda s: "d" in s or s == "", "t").collect())
    assert kept == [1, 3]
    rows = sorted(tuple(r) for r in flat_map_python(df, words_of, "t", "w", "string", keep=["id"]).collect())
    assert rows == [(1, "ab"), (1, "cd"), (4, "Zoë")]

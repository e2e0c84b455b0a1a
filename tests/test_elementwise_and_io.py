"""Generic row operators and the small readers and writers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reelspark.operators import elementwise as E
from reelspark.sources import io


def test_maps_and_flat_maps(spark):
    df = spark.createDataFrame([(1, "Ab  Cd"), (2, ""), (3, None)], "id bigint, line string")
    lists = {r.id: r.words for r in E.map_word_lists(df, "line").collect()}
    assert lists == {1: ["Ab", "", "Cd"], 2: [""], 3: None}
    flat = sorted((r.id, r.word) for r in E.flat_map_array(E.map_word_lists(df, "line"), "words", "word").collect())
    assert flat == [(1, ""), (1, "Ab"), (1, "Cd"), (2, "")]
    lower = {r.id: r.line for r in E.map_lower(df, "line").collect()}
    assert lower == {1: "ab  cd", 2: "", 3: None}
    pieces = sorted(tuple(r) for r in E.flat_map_split(df, "line", " ", keep=["id"]).collect())
    assert pieces == [(1, 1, "Ab"), (1, 2, ""), (1, 3, "Cd"), (2, 1, "")]


def test_filter_compare_drops_nulls_for_every_comparison(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 7)], "id bigint, v int")
    for op, want in {">": [3], ">=": [1, 3], "<": [], "<=": [1], "=": [1], "!=": [3]}.items():
        assert sorted(r.id for r in E.filter_compare(df, "v", op, 5).collect()) == want


def test_generate_sequence_and_parquet_round_trip(spark, scratch):
    seq = io.generate_sequence(spark, 3, 10, partitions=3)
    assert sorted(r.value for r in seq.collect()) == list(range(3, 10))
    df = seq.withColumn("part", F.col("value") % 2).withColumn("text", F.lit("ünïcode ✓"))
    out = os.path.join(scratch, "pq")
    io.write_parquet(df, out, partition_by=["part"])
    io.write_parquet(df, out, partition_by=["part"])
    back = io.read_parquet(spark, out, like=df)
    assert back.columns == df.columns and back.dtypes == df.dtypes
    assert sorted(back.collect()) == sorted(df.collect())

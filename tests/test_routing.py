"""Weighted splits, checked partitioning and rebalancing."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reelspark.operators import routing


@pytest.fixture
def ids(spark):
    return spark.range(0, 20000).withColumn("copy", F.lit(0))


@pytest.mark.parametrize("weights,inclusive,p0", [([70, 30], False, 0.7), ([70, 30], True, 71 / 101),
                                                  ([1, 1], False, 0.5), ([1, 1], True, 2 / 3), ([0, 1], False, 0.0)])
def test_split_odds(ids, weights, inclusive, p0):
    outs = routing.split_by_weights(ids, 2, weights, 5, ["id"], inclusive=inclusive)
    n0, n1 = outs[0].count(), outs[1].count()
    assert n0 + n1 == 20000
    assert outs[0].join(outs[1], "id").count() == 0
    sd = math.sqrt(20000 * p0 * (1 - p0))
    assert abs(n0 - 20000 * p0) <= 4 * sd + 1


def test_split_ignores_partitioning_and_keeps_copies_together(spark, ids):
    doubled = ids.unionAll(ids.withColumn("copy", F.lit(1)))
    a = routing.with_split_bucket(doubled.repartition(3), [70, 30], 9, ["id"])
    b = routing.with_split_bucket(doubled.repartition(11, "copy"), [70, 30], 9, ["id"])
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.groupBy("id").agg(F.countDistinct("bucket").alias("n")).where("n > 1").count() == 0


def test_split_needs_one_weight_per_output(ids):
    with pytest.raises(ValueError):
        routing.split_by_weights(ids, 3, [70, 30], 1, ["id"])


def test_partition_by_fails_on_unknown_value(spark):
    df = spark.createDataFrame([("en",), ("xx",)], "lang string")
    routed = routing.partition_by(df, routing.bucket_from_map("lang", {"en": 0, "es": 1}), 2)
    with pytest.raises(Exception, match="partition index outside"):
        routed.collect()
    ok = routing.partition_by(df.where("lang = 'en'"), routing.bucket_from_map("lang", {"en": 0}), 1)
    assert [r.bucket for r in ok.collect()] == [0]


def test_reshuffle_balances_a_skewed_input(spark):
    skewed = spark.range(0, 6400).repartition(4, (F.col("id") % 2 == 0))
    out = routing.reshuffle(skewed, 64)
    sizes = out.rdd.glom().map(len).collect()
    assert len(sizes) == 64 and sum(sizes) == 6400
    assert max(sizes) <= 1.1 * (6400 / 64)


def test_flatten_keeps_duplicates(spark):
    a = spark.createDataFrame([("x",), ("x",)], "line string")
    assert routing.flatten(a, a, a).count() == 6

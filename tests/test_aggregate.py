"""Aggregations on small tables built here, against plain Python, under several partitionings."""

from __future__ import annotations

import random
import sys
from collections import Counter, defaultdict

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from reelspark.operators import aggregate as A
from reelspark.operators.python_ops import CombineFn, combine_custom

# Executors receive this module's combiner by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

random.seed(11)
# One hot key holding about a third of the rows, a null key, repeated ids (copies) and ties.
ROWS = []
for i in range(1, 1201):
    key = 1 if i % 3 == 0 else (None if i % 17 == 0 else i % 7)
    ROWS.append((i, key, random.choice([None, 5, 7, 7, 9]), f"t{i % 5}"))
ROWS += [ROWS[5], ROWS[10], ROWS[300]]


@pytest.fixture(params=[1, 7])
def pairs(spark, request):
    return spark.createDataFrame(ROWS, "id bigint, key bigint, value bigint, text string").repartition(request.param)


def test_group_into_batches_matches_sequential_cut(pairs):
    got = sorted((r.key if r.key is not None else -1, r.batch, r.size, tuple(r["values"]))
                 for r in A.group_into_batches(pairs, "key", "id", "id", 50, partitions=5).collect())
    by_key = defaultdict(list)
    for i, k, _, _ in ROWS:
        by_key[k].append(i)
    want = []
    for k, ids in by_key.items():
        ids.sort()
        for b in range(0, len(ids), 50):
            chunk = ids[b:b + 50]
            want.append((k if k is not None else -1, b // 50, len(chunk), tuple(chunk)))
    assert got == sorted(want)


def test_group_by_key_keeps_nulls_and_order(pairs):
    got = {r.key: list(r["values"]) for r in A.group_by_key(pairs, "key", "value", ["id"]).collect()}
    by_key = defaultdict(list)
    for i, k, v, _ in sorted(ROWS, key=lambda r: r[0]):
        by_key[k].append(v)
    assert got == dict(by_key)


def test_co_group_by_key_gives_empty_arrays(spark):
    a = spark.createDataFrame([(1, 10), (1, 11), (None, 12)], "k bigint, v bigint")
    b = spark.createDataFrame([(2, "x"), (1, "y")], "k bigint, w string")
    got = {r.k: (list(r.a), list(r.b)) for r in A.co_group_by_key({"a": a, "b": b}, "k", {"a": "v", "b": "w"}).collect()}
    assert got == {1: ([10, 11], ["y"]), 2: ([], ["x"]), None: ([12], [])}


def test_top_per_key_and_global(pairs):
    order = [F.col("value").desc(), F.col("id").desc()]
    got = sorted((r.key if r.key is not None else -1, r["rank"], r.id)
                 for r in A.top_per_key(pairs.where("value is not null"), "key", order, 3).collect())
    by_key = defaultdict(list)
    for i, k, v, _ in ROWS:
        if v is not None:
            by_key[k].append((v, i))
    want = sorted((k if k is not None else -1, n + 1, i) for k, xs in by_key.items()
                  for n, (v, i) in enumerate(sorted(xs, reverse=True)[:3]))
    assert got == want
    top = [r.id for r in A.top_global(pairs.where("value is not null"), order, 4).orderBy("rank").collect()]
    assert top == [i for v, i in sorted(((v, i) for i, _, v, _ in ROWS if v is not None), reverse=True)[:4]]


def test_sample_has_exact_size_and_ignores_partitioning(spark, pairs):
    one = sorted(tuple(r) for r in A.sample_per_key(pairs, "key", 5, 42, ["id"]).collect())
    other = sorted(tuple(r) for r in A.sample_per_key(pairs.repartition(3, "id"), "key", 5, 42, ["id"]).collect())
    assert one == other
    sizes = Counter(r[1] for r in one)
    groups = Counter(k for _, k, _, _ in ROWS)
    assert sizes == Counter({k: min(5, n) for k, n in groups.items()})
    assert set(one) <= set(ROWS)
    assert one != sorted(tuple(r) for r in A.sample_per_key(pairs, "key", 5, 43, ["id"]).collect())
    assert A.sample_global(pairs, 10, 1, ["id"]).count() == 10


def test_latest_breaks_ties_by_greatest_tie_column(spark):
    df = spark.createDataFrame([(1, 1, 5, "a"), (1, 2, 5, "b"), (1, 3, 4, "c"), (2, 4, None, "d")],
                               "k bigint, id bigint, t bigint, v string")
    got = {r.k: r.v for r in A.latest(df, "k", "t", "id", ["v"]).collect()}
    assert got == {1: "b"}


def test_word_count_per_key_lowered(spark):
    df = spark.createDataFrame([(1, "You you YOU 35c"), (1, None), (2, "no-one's")], "k bigint, t string")
    got = sorted(tuple(r) for r in A.word_count(df, "t", keys=["k"], lower=True).collect())
    assert got == [(1, "c", 1), (1, "you", 3), (2, "no", 1), (2, "one's", 1)]


class Stats(CombineFn):
    def create_accumulator(self):
        return Counter()

    def add_inputs(self, acc, values):
        acc.update(v for v in values if v is not None)
        return acc

    def merge_accumulators(self, accs):
        out = Counter()
        for a in accs:
            out.update(a)
        return out

    def extract_output(self, acc):
        return {"distinct": len(acc), "total": sum(acc.values())}


@pytest.mark.parametrize("max_keys", [100_000, 2])
def test_custom_combine_is_independent_of_partitioning(pairs, max_keys):
    out = combine_custom(pairs, "key", "text", Stats(), "key bigint, distinct bigint, total bigint", max_keys=max_keys)
    got = {r.key: (r.distinct, r.total) for r in out.collect()}
    by_key = defaultdict(Counter)
    for _, k, _, t in ROWS:
        by_key[k][t] += 1
    assert got == {k: (len(c), sum(c.values())) for k, c in by_key.items()}


def test_global_reductions_on_empty_input(spark):
    empty = spark.createDataFrame([], "k bigint, v int, t string")
    n = F.char_length("t")
    row = A.combine_globally(empty, F.count("t").alias("lines"), A.sum_or_zero(n).alias("chars"),
                             F.max(n).alias("longest"), A.sum_or_zero("v").alias("total")).collect()
    assert [tuple(r) for r in row] == [(0, 0, None, 0)]
    modes = sorted((r.mode, r.key, r["count"]) for r in A.count_modes(empty, "k", "t").collect())
    assert modes == [("global", None, 0)]
    assert A.group_into_batches(empty, "k", "v", "v", 3).count() == 0


def test_batches_of_n_for_a_group_of_n_plus_one(spark):
    df = spark.createDataFrame([(9, i) for i in range(4)] + [(None, 1)], "k bigint, id bigint")
    got = sorted((r.k if r.k is not None else -1, r.batch, r.size, list(r["values"]))
                 for r in A.group_into_batches(df, "k", "id", "id", 3, partitions=3).collect())
    assert got == [(-1, 0, 1, [1]), (9, 0, 3, [0, 1, 2]), (9, 1, 1, [3])]

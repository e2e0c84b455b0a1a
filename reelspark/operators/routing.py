"""Routing: weighted splits, partitioning into a fixed number of outputs, union, rebalance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.functions.draws import bucket_by_weights


def with_split_bucket(df: DataFrame, weights: list[int], seed: int, identity: list[str],
                      out: str = "bucket", inclusive: bool = False) -> DataFrame:
    """Add the bucket index drawn for each row from integer weights.

    The draw is a seeded hash of ``identity``, so it repeats on any partitioning, rows
    with the same identity go to the same bucket and equal texts with different identity
    are routed independently. See ``bucket_by_weights`` for ``inclusive``.
    """
    return df.withColumn(out, bucket_by_weights(weights, seed, *identity, inclusive=inclusive))


def split_by_weights(df: DataFrame, n: int, weights: list[int], seed: int, identity: list[str],
                     inclusive: bool = False) -> list[DataFrame]:
    """``n`` DataFrames, one per bucket; n must equal the number of weights."""
    if n != len(weights):
        raise ValueError(f"{n} outputs need {n} weights, got {len(weights)}")
    routed = with_split_bucket(df, weights, seed, identity, "_bucket", inclusive)
    return [routed.where(F.col("_bucket") == i).drop("_bucket") for i in range(n)]


def checked_bucket(index: Column, n: int) -> Column:
    """The bucket index, failing the job for a null index or one outside [0, n)."""
    return F.when(index.isNotNull() & (index >= 0) & (index < n), index.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"partition index outside 0..{n - 1}: "),
                               F.coalesce(index.cast("string"), F.lit("null")))))


def bucket_from_map(column: str, mapping: dict[str, int]) -> Column:
    """The bucket of a value looked up in a fixed mapping; other values give null."""
    expr = None
    for value, index in mapping.items():
        cond = F.col(column) == F.lit(value)
        expr = F.when(cond, F.lit(index)) if expr is None else expr.when(cond, F.lit(index))
    return expr


def partition_by(df: DataFrame, index: Column, n: int, out: str = "bucket") -> DataFrame:
    """Add a checked bucket column in [0, n); any other value fails the job."""
    return df.withColumn(out, checked_bucket(index, n))


def write_partitions(df: DataFrame, bucket_col: str, path: str, fmt: str = "parquet") -> None:
    """Write each bucket to its own folder ``<path>/<bucket_col>=<i>`` in one pass."""
    df.write.mode("overwrite").partitionBy(bucket_col).format(fmt).save(path)


def flatten(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def reshuffle(df: DataFrame, partitions: int) -> DataFrame:
    """The same rows spread evenly over ``partitions`` partitions (round-robin).

    Spark sorts each input partition before dealing rows out, so a retried task sends
    every row to the same place.
    """
    return df.repartition(partitions)

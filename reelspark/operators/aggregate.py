"""Aggregations: global and per-key reductions, counts, distinct, grouping, batching,
latest values, top-k, exact-size sampling, word counts and co-grouping.

Reductions are declared with ``groupBy().agg()`` so Spark runs a partial aggregate
before the shuffle (map-side combine): a hot key costs one partial row per task, not
one row per input row. Operators that must keep whole groups (``group_by_key``,
``co_group_by_key``) are meant for keys whose groups are bounded, such as an episode;
``group_into_batches`` spreads any key, however hot, over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelspark.functions.draws import seeded_hash
from reelspark.functions.text import ascii_words
from reelspark.session import ensure_checkpoint_dir


# --- reductions -----------------------------------------------------------------------

def combine_globally(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Reduce the whole table to exactly one row (also for empty input)."""
    return df.agg(*aggregates)


def combine_per_key(df: DataFrame, key: str | list[str], *aggregates: Column) -> DataFrame:
    """Reduce each key's rows; a null key forms its own group."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(*aggregates)


def combine_values(df: DataFrame, values_col: str, zero, merge, finish=None, out: str = "combined") -> DataFrame:
    """Reduce an already grouped array column row by row, without another shuffle.

    ``merge(acc, x)`` and ``finish(acc)`` are Column lambdas, as for Spark's ``aggregate``.
    """
    start = zero if isinstance(zero, Column) else F.lit(zero)
    if finish is None:
        return df.withColumn(out, F.aggregate(F.col(values_col), start, merge))
    return df.withColumn(out, F.aggregate(F.col(values_col), start, merge, finish))


def sum_or_zero(column: str | Column) -> Column:
    """Sum of non-null values as a 64-bit integer; 0 (not null) when there is none."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.sum(c.cast("long")), F.lit(0).cast("long"))


def count_modes(df: DataFrame, key_col: str, element_col: str) -> DataFrame:
    """Counts in three modes, as (mode, key, count):

    ``global`` one row with a null key; ``per_key`` one row per value of ``key_col``;
    ``per_element`` one row per value of ``element_col``. Nulls are counted and form their
    own row. Each mode is its own aggregate over a one-column scan, so Parquet reads only
    the column that mode needs.
    """
    total = df.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("global").alias("mode"), F.lit(None).cast("string").alias("key"), "count")
    per_key = df.groupBy(key_col).agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("per_key").alias("mode"), F.col(key_col).cast("string").alias("key"), "count")
    per_element = df.groupBy(element_col).agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("per_element").alias("mode"), F.col(element_col).cast("string").alias("key"), "count")
    return total.unionByName(per_key).unionByName(per_element)


def distinct(df: DataFrame) -> DataFrame:
    """One copy of each distinct row (all columns equal, nulls equal to nulls)."""
    return df.distinct()


# --- grouping -------------------------------------------------------------------------

def group_by_key(df: DataFrame, key: str, value: str, order: list[str], out: str = "values") -> DataFrame:
    """All values of each key as one array ordered by ``order``; duplicates and nulls kept.

    Values are wrapped in a struct so that ``collect_list`` keeps nulls. The whole group
    becomes one row, so use this for keys with bounded groups.
    """
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col(value).alias("_v"))
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.transform(F.sort_array(F.collect_list(packed)), lambda s: s["_v"]).alias(out),
    )


def co_group_by_key(inputs: dict[str, DataFrame], key: str, value_cols: dict[str, str],
                    sort_values: bool = True) -> DataFrame:
    """One row per key present in any input, with one array of values per input.

    Each input fills its own struct column and leaves the others null; the inputs are
    unioned and grouped in a single shuffle. ``collect_list`` skips the null structs of
    the other inputs but keeps null values, which sit inside a struct. An input without
    the key gives an empty array; a null key forms its own group.
    """
    names = list(inputs)
    slot_types = {name: T.StructType([T.StructField("v", inputs[name].schema[value_cols[name]].dataType)])
                  for name in names}
    tagged = None
    for name in names:
        cols = [F.col(key)]
        for j, other in enumerate(names):
            if other == name:
                cols.append(F.struct(F.col(value_cols[name]).alias("v")).alias(f"_in{j}"))
            else:
                cols.append(F.lit(None).cast(slot_types[other]).alias(f"_in{j}"))
        part = inputs[name].select(*cols)
        tagged = part if tagged is None else tagged.unionByName(part)
    aggs = []
    for j, name in enumerate(names):
        collected = F.collect_list(F.col(f"_in{j}"))
        if sort_values:
            collected = F.sort_array(collected)
        aggs.append(F.transform(collected, lambda s: s["v"]).alias(name))
    return tagged.groupBy(key).agg(*aggs)


def group_into_batches(df: DataFrame, key: str, order: str, value: str, batch_size: int,
                       partitions: int | None = None) -> DataFrame:
    """Cut each key's values, ordered by ``order``, into batches of ``batch_size``.

    Returns key, batch (from 0), size and the values in order. Every batch but the last
    of its key is full. No key is gathered in one task: rows are range-partitioned on
    (key, order), so a hot key spans many partitions; each row's rank within its key is
    its position in its partition plus the number of the key's rows in earlier partitions,
    which comes from a small per-partition count. The numbered rows are checkpointed to the
    shared folder, so both uses see one numbering and a lost executor cannot change it.
    Only the final batches (at most ``batch_size`` values each) are gathered.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = list(dict.fromkeys([key, order, value]))
    numbered = (df.select(*cols)
                .repartitionByRange(n, F.col(key).asc_nulls_first(), F.col(order).asc_nulls_first())
                .sortWithinPartitions(F.col(key).asc_nulls_first(), F.col(order).asc_nulls_first())
                .withColumn("_rid", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright("_rid", 33))
                .checkpoint(eager=True))
    stats = numbered.groupBy("_part", key).agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(F.col("_part").alias("_p"), F.col(key).alias("_k"), "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    ranked = numbered.join(offsets, (F.col("_part") == F.col("_p")) & F.col(key).eqNullSafe(F.col("_k")), "inner")
    # rank within the key, from 0, cut into batches with integer division
    ranked = ranked.withColumn("batch", F.expr(f"CAST((_before + _rid - _first) DIV {int(batch_size)} AS BIGINT)"))
    return ranked.groupBy(key, "batch").agg(
        F.count(F.lit(1)).cast("int").alias("size"),
        F.transform(F.sort_array(F.collect_list(F.struct(F.col(order).alias("_o"), F.col(value).alias("_v")))),
                    lambda s: s["_v"]).alias("values"),
    )


# --- picking rows ---------------------------------------------------------------------

def latest(df: DataFrame, key: str | None, time_col: str, tie_col: str, value_cols: list[str]) -> DataFrame:
    """Per key (or globally) the row with the greatest time, ties to the greatest ``tie_col``."""
    picked = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(F.col(time_col), F.col(tie_col)))
    clean = df.where(F.col(time_col).isNotNull())
    if key is None:
        return clean.agg(picked.alias("_p")).select("_p.*")
    return clean.where(F.col(key).isNotNull()).groupBy(key).agg(picked.alias("_p")).select(key, "_p.*")


def top_per_key(df: DataFrame, key: str, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each key in ``order``, with their 1-based rank.

    Planned as a window group limit: each task keeps only its own first n rows per key
    before the shuffle, so a hot key sends at most n rows per task.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_global(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows over the whole table in ``order``, with their 1-based rank.

    ``orderBy().limit()`` is planned as a take-ordered: each task keeps its first n rows
    and one task merges them, so the ranking window below sees at most n rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def sample_per_key(df: DataFrame, key: str, n: int, seed: int, identity: list[str]) -> DataFrame:
    """Exactly min(n, group size) rows of each key, without replacement, repeatable per seed.

    Rows are ordered by a seeded hash of their identity columns and the first n are kept,
    so the choice does not depend on partitioning, and only n rows per task and key cross
    the shuffle.
    """
    draw = seeded_hash(seed, *identity)
    return top_per_key(df.withColumn("_draw", draw), key, [F.col("_draw"), *[F.col(c) for c in identity]], n,
                       "_rank").drop("_draw", "_rank")


def sample_global(df: DataFrame, n: int, seed: int, identity: list[str]) -> DataFrame:
    """Exactly min(n, rows) rows of the whole table, repeatable per seed."""
    return df.withColumn("_draw", seeded_hash(seed, *identity)).orderBy("_draw", *identity).limit(n).drop("_draw")


# --- words ----------------------------------------------------------------------------

def word_count(df: DataFrame, text_col: str, keys: list[str] | None = None, lower: bool = False) -> DataFrame:
    """Occurrences of each ASCII word (letters and apostrophes), optionally per key."""
    words = ascii_words(F.col(text_col))
    keys = keys or []
    exploded = df.select(*keys, F.explode(words).alias("word"))
    if lower:
        exploded = exploded.withColumn("word", F.lower("word"))
    return exploded.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))

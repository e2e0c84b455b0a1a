"""Approximate nearest neighbours with a permutation index.

Equal vectors are indexed once, with the smallest ids that have them, so copies neither repeat a
pivot nor crowd out others. Pivots are a fixed number of different vectors drawn from the table.
Every vector is represented by its nearest pivots in order. The table is cut into shards; each shard posts its vectors in one
inverted file per pivot, with the pivot's place in the vector's order. A query adds up, over
the files of its own nearest pivots, how far the places differ (the footrule distance), and the
best vectors of each shard are ranked again by their true distance. Only then do the ids of equal
vectors take their places.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.joins import join_side
from reelspark.operators.aggregate import top_per_key
from reelspark.session import ensure_checkpoint_dir
from reelspark.sources.tables import read_table

#: Number of pivots, how many of them represent a vector, and the share of a shard ranked again.
PIVOTS, PLACES, RERANKED = 256, 64, 0.3
#: Queries compared with a shard at once.
QUERY_BLOCK = 2048


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that are not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def pivot_order(vectors: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    far = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(far, axis=1, kind="stable")[:, :places]


def inverted_files(order: np.ndarray, pivots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per pivot, the vectors that have it among their nearest, and its place in their order."""
    rows, places = np.divmod(np.arange(order.size), order.shape[1])
    by_pivot = np.argsort(order.ravel(), kind="stable")
    ends = np.searchsorted(order.ravel()[by_pivot], np.arange(1, pivots))
    return list(zip(np.split(rows[by_pivot], ends), np.split(places[by_pivot], ends)))


def distinct_vectors(rows: DataFrame, total: int, most: int) -> DataFrame:
    """Each different vector once: id (its smallest), v, ids (its ``most`` smallest), query (if any row asks).

    Ids are cut down in about as many parts as the square root of ``total``, so that a vector
    with very many rows is never gathered.
    """
    def smallest(ids: Column) -> Column:
        return F.slice(F.array_sort(ids), 1, most)

    part = F.pmod(F.xxhash64("id"), F.lit(math.isqrt(total) + 1))
    parts = rows.groupBy("v", part.alias("part")).agg(smallest(F.collect_set("id")).alias("ids"), F.max("query").alias("query"))
    return (parts.groupBy("v").agg(smallest(F.flatten(F.collect_list("ids"))).alias("ids"), F.max("query").alias("query"))
            .select(F.col("ids")[0].alias("id"), "v", "ids", "query"))


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 pivots: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """Query, vector and distance of the ``k`` nearest found in one shard per query.

    ``ids`` must ascend, so that ties go to the smaller one.
    """
    places = min(PLACES, len(pivots))
    files = inverted_files(pivot_order(vectors, pivots, places), len(pivots))
    again = max(8 * k, math.ceil(RERANKED * len(ids))) + 1
    out = []
    for query_id, query, nearest in zip(query_ids, queries, pivot_order(queries, pivots, places)):
        closeness = np.zeros(len(ids))
        for place, pivot in enumerate(nearest):
            rows, at = files[pivot]
            closeness[rows] += places - np.abs(at - place)  # a pivot that is missing counts as last
        if len(ids) > again:
            limit = np.partition(closeness, len(ids) - again)[len(ids) - again]
            better = np.flatnonzero(closeness > limit)
            tied = np.flatnonzero(closeness == limit)[: again - len(better)]
            found = np.sort(np.concatenate([better, tied]))
        else:
            found = np.arange(len(ids))
        found = found[ids[found] != query_id]
        distance = np.sqrt(((vectors[found] - query) ** 2).sum(axis=1))
        best = np.argsort(distance, kind="stable")[:k]
        out += [(int(query_id), int(ids[i]), float(d)) for i, d in zip(found[best], distance[best])]
    return out


def with_equal_ids(found: list[tuple[int, int, float]], equal: dict[int, np.ndarray], most: int) -> list[tuple[int, int, float]]:
    """``found`` with every vector replaced by all its ids, the ``most`` nearest per query; ties go to the smaller id."""
    by_query: dict[int, list[tuple[float, int]]] = {}
    for query, vector, distance in found:
        by_query.setdefault(query, []).extend((distance, int(i)) for i in equal[vector])
    return [(query, i, distance) for query, near in by_query.items() for distance, i in sorted(near)[:most]]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each query row: query_id, rank from 1, vec_id, score.

    The score is the Euclidean distance in double precision; ties go to the smaller id. Vectors
    that are null, zero, or hold null or non-finite components take no part, nor do those whose
    length is not the most common one or that have no id. Copies of a vector under other ids are
    found like any others; a repeated row counts once.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                           F.coalesce(is_query, F.lit(False)).alias("query")).where(F.col("id").isNotNull() & usable(F.col("v"))))
    lengths = rows.groupBy(F.size("v").alias("n")).agg(F.count(F.lit(1)).alias("rows")).collect()
    common = max(lengths, key=lambda r: (r["rows"], r["n"]), default=None)
    length, total = (common["n"], common["rows"]) if common else (0, 0)
    rows = rows.where(F.size("v") == length)
    different = distinct_vectors(rows, total, k + 1).checkpoint()
    total, asked = different.agg(F.count(F.lit(1)), F.count_if("query")).first()
    drawn = different.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    pivots = np.array([r["v"] for r in drawn], dtype=float).reshape(len(drawn), length)
    shards = max(1, math.ceil(total / max(1024, 8 * math.sqrt(total))))
    blocks = max(1, math.ceil(asked / QUERY_BLOCK))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    stored = different.select("id", "v", "ids", F.lit(False).alias("query"),
                              F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), every(blocks).alias("block"))
    queries = different.where("query").select("id", "v", "ids", "query", every(shards).alias("shard"),
                                              F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))

    def search(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        asks = part["query"].to_numpy(dtype=bool)
        ids = part["id"].to_numpy()
        found = []
        if asks.any() and not asks.all():
            v = np.stack(part["v"].to_numpy())
            near = search_shard(ids[~asks], v[~asks], ids[asks], v[asks], pivots, k)
            found = with_equal_ids(near, dict(zip(ids[~asks], part["ids"][~asks])), k)
        return pd.DataFrame(found, columns=["group", "vec_id", "score"])

    near = stored.unionByName(queries).groupBy("shard", "block").applyInPandas(
        search, "group long, vec_id long, score double")
    own = different.where("query").select(F.col("id").alias("group"), F.explode("ids").alias("vec_id"), F.lit(0.0).alias("score"))
    best = (top_per_key(near.unionByName(own), "group", [F.col("score"), F.col("vec_id")], k + 1).groupBy("group")
            .agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("near")).checkpoint())
    # rows with equal vectors share one answer, from which each leaves itself out
    groups = different.where("query").select("v", F.col("id").alias("group")).checkpoint()
    asking = join_side(rows.where("query").select(F.col("id").alias("query_id"), "v").distinct(), groups, "v", "inner", 10_000)
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return (join_side(asking.select("query_id", "group"), best, "group", "inner").select("query_id", F.posexplode(others))
            .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all embeddings."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)

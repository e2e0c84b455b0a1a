"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The edges of one node are joined in up to this many parts (at most 64, the bits of a long).
PARTS = 64


def with_least(edges: DataFrame) -> DataFrame:
    """Every edge (u, v) with m, the smallest v of its u.

    The edges of a node with very many neighbours are spread over ``PARTS`` keys. Its minimum is
    joined to those parts that it has, so a node with one edge still costs one row.
    """
    parted = edges.withColumn("part", F.pmod(F.xxhash64("v"), F.lit(PARTS)).cast("int"))
    used = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.getbit("parts", p) == 1)
    low = (parted.groupBy("u").agg(F.min("v").alias("m"), F.bit_or(F.expr("shiftleft(1L, part)")).alias("parts"))
           .select("u", "m", F.explode(used).alias("part")))
    return parted.join(low, ["u", "part"]).select("u", "v", "m")


def components(edges: DataFrame) -> DataFrame:
    """Node and component (its smallest node) for every node of ``edges`` (columns a, b).

    Alternates large-star and small-star steps: nodes hook on to the smallest neighbour until
    every component is a star. Each round is checkpointed. No edges give no rows.
    """
    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    e = (edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
         .distinct().checkpoint())
    before = state(e)
    while before[0]:
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        # each edge moves its larger end, and its node, to the node's smallest neighbour
        small = with_least(large).select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        e = small.select("e.u", "e.v").where("u <> v").distinct().checkpoint()
        after = state(e)
        if after == before:
            break
        before = after
    return e.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())

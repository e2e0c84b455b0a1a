"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words. Its documents are taken in whole copies as often
as the target allows for all of them; the rest of the target is filled by a fixed-size sample.
The chance of a document to be in it grows with the square root of its length, as longer ones
teach more context; where that reaches one, the document is certain. The documents are ranked by
their random odds divided by their inclusion odds, and the first ones are taken until the words
reach the rest of the target.

No source is gathered: the rank is cut into about as many intervals as the square root of the
source's documents, only the sums per interval are ordered, and only the interval in which the
target falls is ranked document by document. The outcome per source is one threshold, so
documents with their texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.llm.joins import join_side
from reelspark.llm.text import word_total
from reelspark.session import ensure_checkpoint_dir
from reelspark.sources.tables import read_table

#: No source is repeated more often than this.
MAX_COPIES = 3.0


def cyclic_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """Add ``weight``: 1, 2, ... ``cycle``, repeating over the sources in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sizes.withColumn("weight", ((F.row_number().over(order) - 1) % cycle + 1).cast("double"))


def target_sizes(sizes: DataFrame, max_copies: float = MAX_COPIES) -> DataFrame:
    """Add ``target``: the share by weight of all words, at most ``max_copies`` times the source.

    What a source cannot take goes to the others by weight, until none is above its limit.
    ``sizes`` has one row per source (source, n_docs, source_size, weight) and is read a few times.
    """
    limit, weight = F.col("source_size") * F.lit(max_copies), F.col("weight")
    first = sizes.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weights")).first()
    total = float(first["words"] or 0)
    level = total / first["weights"] if first["weights"] else 0.0
    while True:
        full = limit < weight * level
        now = sizes.agg(F.sum(F.when(full, limit).otherwise(0.0)).alias("taken"),
                        F.sum(F.when(~full, weight).otherwise(0.0)).alias("open")).first()
        higher = (total - now["taken"]) / now["open"] if now["open"] else level
        if higher <= level * (1 + 1e-12):
            return sizes.withColumn("target", F.least(limit, weight * level).cast("double"))
        level = higher


def _draw(id_col: str, seed: int) -> Column:
    """A number between 0 and 1, both excluded, that depends on the seed and the id only."""
    high = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11)
    return (high.cast("double") + 0.5) / float(1 << 53)


def _rank(id_col: str, seed: int) -> Column:
    """Random odds over inclusion odds, mapped to 0..1 without changing the order; certain documents have 0.

    ``part`` is the share of the source's words to sample, ``root`` the mean root of a document's length,
    by words, so that the expected sample has the right size.
    """
    u, p = _draw(id_col, seed), F.least(F.lit(1.0), F.col("part") * F.sqrt("size") / F.col("root"))
    return u * (1 - p) / (u * (1 - p) + p * (1 - u))


def mixing_plan(sized: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", seed: int = 17,
                max_copies: float = MAX_COPIES) -> DataFrame:
    """One row per source: source_size, target, whole copies, and the last sampled rank and id.

    ``sized`` holds id, ``source`` and ``size`` and is read three times, so pass a checkpointed
    table. ``weights`` (source, weight) defaults to 1, 2, 3 repeating; sources it lacks get none.
    """
    sizes = sized.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("size").alias("source_size"),
                                         F.greatest(F.sum(F.pow("size", F.lit(1.5))) / F.greatest(F.sum("size"), F.lit(1)), F.lit(1.0))
                                         .alias("root"))
    if weights is None:
        sizes = cyclic_weights(sizes)
    else:
        w = weights.select(F.col("source").alias("_s"), F.col("weight").cast("double"))
        sizes = sizes.join(w, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s").fillna(0.0, ["weight"])
    plan = target_sizes(sizes.checkpoint(), max_copies)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (plan.withColumn("whole", F.floor(rate + 1e-12)).withColumn("part", F.greatest(rate - F.col("whole"), F.lit(0.0)))
            .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
            .withColumn("cells", F.ceil(F.sqrt("n_docs"))).checkpoint())
    cell = F.least(F.floor(F.col("rank") * F.col("cells")), F.col("cells") - 1)
    ranked = (join_side(sized, plan.where("part > 0").select("source", "part", "root", "rest", "cells"), "source", "inner")
              .withColumn("rank", _rank(id_col, seed)).withColumn("cell", cell))
    through = Window.partitionBy("source").orderBy("cell")
    cells = (ranked.groupBy("source", "cell", "rest").agg(F.sum("size").alias("words"))
             .withColumn("before", F.sum("words").over(through) - F.col("words"))
             .where("before <= rest AND rest < before + words")
             .select("source", F.col("cell").alias("last_cell"), "before").checkpoint())
    order = Window.partitionBy("source").orderBy("rank", id_col).rowsBetween(Window.unboundedPreceding, 0)
    # a document is taken if at least half of it fits under the target
    last = (join_side(ranked, cells, "source", "inner").where("cell = last_cell")
            .withColumn("middle", F.col("before") + F.sum("size").over(order) - F.col("size") / 2)
            .where("middle <= rest").groupBy("source")
            .agg(F.max(F.struct("rank", F.col(id_col).alias("id"))).alias("last")))
    start = cells.join(plan.select(F.col("source").alias("_s"), "cells"), F.col("source").eqNullSafe(F.col("_s")))
    floor = start.select("source", (F.col("last_cell") / F.col("cells")).alias("floor"))
    out = plan.select("source", "source_size", "target", "whole", "part", "root")
    for extra in (floor, last):
        named = extra.withColumnRenamed("source", "_s")
        out = out.join(named, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")
    return out.checkpoint()


def with_copies(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", seed: int = 17) -> DataFrame:
    """Add ``copies`` (how often the mix takes the document), ``source_size`` and ``target`` to rows with ``size``.

    Reruns agree, as the draw depends on the id and the seed only. Repeated rows share one fate.
    """
    rank = _rank(id_col, seed)
    inside = F.when(F.col("last").isNotNull(), F.struct(rank.alias("rank"), F.col(id_col).alias("id")) <= F.col("last")
                    ).otherwise(rank < F.coalesce("floor", F.lit(1.0)))
    extra = F.when((F.col("part") > 0) & inside, 1).otherwise(0)
    return (join_side(docs, plan, "source").withColumn("copies", (F.col("whole") + extra).cast("long"))
            .drop("whole", "part", "root", "floor", "last"))


def sized_documents(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Id, source and number of words of each document, checkpointed; a null text has none."""
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.select(id_col, "source", word_total(F.col("text")).alias("size")).checkpoint()


def mix_documents(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", seed: int = 17) -> DataFrame:
    """The mixed documents with the columns of ``docs``: each row as often as the mix takes it.

    Documents without words are never taken by the sample. An empty table gives an empty mix.
    """
    plan = mixing_plan(sized_documents(docs, id_col), weights, id_col, seed)
    row = F.struct(*docs.columns)
    repeated = with_copies(docs.select(F.col(id_col), "source", word_total(F.col("text")).alias("size"), row.alias("_row")), plan, id_col, seed)
    return repeated.where("copies > 0").select(F.explode(F.expr("array_repeat(_row, CAST(copies AS INT))")).alias("r")).select("r.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    sized = sized_documents(read_table(spark, data_dir, "documents"))
    mixed = with_copies(sized, mixing_plan(sized))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))

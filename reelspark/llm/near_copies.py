"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Each permutation of the shingles gives two signature values, its minimum and its maximum, so
64 hash evaluations yield 128 values, cut into 32 bands of 4. Documents with equal sets count
once. Documents that share a band with another are candidates; a pair at the similarity limit
of 0.75 shares none of the bands with a chance of about 5 in a million.

Groups of candidates are compared on their full sets in cells: a large group is cut into blocks
and every pair of blocks is one cell, so no task holds a whole group and no pairs are written
out, only the links that join documents not joined yet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.graph import components
from reelspark.llm.shingles import shingle_set
from reelspark.session import ensure_checkpoint_dir
from reelspark.sources.tables import read_table

PERMUTATIONS, BAND = 64, 4
#: The least number of documents of a block; larger groups get larger blocks.
BLOCK = 128

_DRAW = np.random.default_rng(75)
_FACTORS = _DRAW.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _DRAW.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minima of all permutations, then their maxima; the set must not be empty."""
    low = np.full(PERMUTATIONS, 2**64 - 1, dtype=np.uint64)
    high = np.zeros(PERMUTATIONS, dtype=np.uint64)
    for at in range(0, len(shingles), 8192):  # a bounded table of values, however long the text
        values = _FACTORS[:, None] * shingles[None, at: at + 8192] + _SHIFTS[:, None]
        low, high = np.minimum(low, values.min(axis=1)), np.maximum(high, values.max(axis=1))
    return np.concatenate([low, high])


def band_keys(sig: np.ndarray) -> np.ndarray:
    """One number per band, from its number and values."""
    bands = sig.reshape(-1, BAND)
    key = np.arange(1, len(bands) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for column in bands.T:
        key = (key ^ column) * np.uint64(0xBF58476D1CE4E5B9)
        key ^= key >> np.uint64(31)
    return key.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bands = [], [], []
        for text in batch["text"]:
            s = shingle_set(text.as_py())
            sizes.append(len(s))
            digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
            bands.append(band_keys(signature(s)) if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["id", "n_shingles", "digest", "bands"])


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(text=[shingle_set(t).tobytes() for t in batch["text"]]).rename(columns={"text": "shingles"})


def cell_links(ids: list[int], sets: list[np.ndarray], first: list[bool], within: bool,
               percent: int = 75) -> list[tuple[int, int]]:
    """Links that join the documents of a cell which are similar enough, at most one per document.

    Compares documents of the first block with those of the other one, or all if ``within``.
    One document is compared with all others at once; others already joined to it are left out.
    """
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    marks = np.zeros(codes.max() + 1, dtype=bool)
    group, side = np.arange(len(ids)), np.array(first)
    links = []
    for i in range(len(ids)):
        if not side[i]:
            continue
        open_ = group != group[i]
        open_ &= (np.arange(len(ids)) > i) if within else ~side
        open_ &= 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
        if not open_.any():
            continue
        own = codes[starts[i]: starts[i] + sizes[i]]
        marks[own] = True
        others = np.flatnonzero(open_)
        if len(others) * 4 < len(ids):
            common = np.array([np.count_nonzero(marks[codes[starts[j]: starts[j] + sizes[j]]]) for j in others])
        else:
            common = np.add.reduceat(marks[codes], starts, dtype=np.int64)[others]
        marks[own] = False
        for j in others[100 * common >= percent * (sizes[i] + sizes[others] - common)]:
            if group[i] != group[j]:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def _link_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Read rows sorted by cell and link one cell after the other; holds one cell at a time."""
    key, held = None, []

    def links() -> list[tuple[int, int]]:
        if len(held) < 2:
            return []
        (_, low, high) = key
        return cell_links([h[0] for h in held], [np.frombuffer(h[2], dtype=np.uint64) for h in held],
                          [h[1] == low for h in held], low == high)

    for batch in batches:
        found = []
        for component, low, high, doc_id, block, shingles in zip(*[batch[c] for c in (
                "component", "low", "high", "id", "block", "shingles")]):
            if (component, low, high) != key:
                found += links()
                key, held = (component, low, high), []
            held.append((doc_id, block, shingles))
        yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    yield pd.DataFrame(links(), columns=["a", "b"], dtype="int64")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, n_shingles, component_id (the smallest id reachable over links) and kept, per document.

    A document is kept if it is the smallest of its component. Null, empty and blank texts have
    no shingles and stand alone, as do rows without an id, whose component_id is null. Ids must be
    whole numbers; rows that repeat an id share its fate.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = texts.mapInArrow(_signatures, "id long, n_shingles long, digest binary, bands array<long>").checkpoint()
    firsts = (signed.where("digest IS NOT NULL AND id IS NOT NULL").groupBy("digest")
              .agg(F.min("id").alias("first"), F.min_by("bands", "id").alias("bands")))
    posts = firsts.select("first", F.explode("bands").alias("band"))
    shared = posts.groupBy("band").agg(F.min("first").alias("low"), F.max("first").alias("high")).where("low < high")
    hints = posts.join(shared, "band").where("first <> low").select(F.col("first").alias("a"), F.col("low").alias("b"))
    groups = components(hints)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    blocks = F.ceil(F.col("n") / F.greatest(F.lit(BLOCK), 2 * F.sqrt("n"))).cast("long")
    members = (groups.join(sizes, "component").withColumn("blocks", blocks)
               .select(F.col("node").alias("id"), "component", "blocks",
                       F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block")))
    sets = texts.join(members, "id").mapInPandas(
        _sets, "id long, shingles binary, component long, blocks long, block long")
    cells = (sets.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "id", "block", "shingles"))
    links = (cells.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
             .mapInPandas(_link_cells, "a long, b long"))
    joined = components(links)
    copies = (firsts.select("digest", "first").join(joined, F.col("first") == F.col("node"), "left")
              .select("digest", F.coalesce("component", "first").alias("component_id")))
    linked = F.when(F.col("id").isNotNull(), F.col("digest")).alias("digest")
    out = signed.select("id", "n_shingles", linked).join(copies, "digest", "left")
    return out.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
                      F.coalesce("component_id", "id").eqNullSafe(F.col("id")).alias("kept"))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that are the first of their component, with all their columns."""
    gone = near_copies(docs, id_col, text_col).where(~F.col("kept")).select(F.col(id_col).alias("_gone")).distinct()
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near copies of every document."""
    return near_copies(read_table(spark, data_dir, "documents"))

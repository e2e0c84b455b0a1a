"""Pack tokenized documents into sequences of a fixed length by bin completion.

Tasks tokenize the documents and cut only those longer than a sequence. How many pieces there
are of each length fits in one small table, whatever the number of documents, so the search
for a packing works on counts: around the largest piece left it enumerates the fillings that
no other filling dominates, best fit first, and uses each filling as often as the counts
allow. The first descent is the incumbent; branches that cannot waste less are pruned. Spark
then deals the pieces of each length out to the places the plan has for that length.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.llm.tokens import token_ids
from reelspark.session import ensure_checkpoint_dir
from reelspark.sources.tables import read_table

PIECE = ["doc_id", "piece", "start", "length", "ids_crc32"]


def token_pieces(docs: DataFrame, capacity: int, tokenizer_dir: str, end_id: int = 2) -> DataFrame:
    """Each document's ids and ``end_id``, as one piece or, if longer, as pieces of ``capacity``.

    Only the first piece may be shorter. A null text counts as empty and gives the end id alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.array([*token_ids(tokenizer_dir, text), end_id], dtype="<u4")
                first = len(ids) % capacity or capacity
                ends = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                         for k, (a, b) in enumerate(zip(ends, ends[1:]))]
            columns = list(zip(*rows)) or [()] * len(PIECE)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=PIECE)

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, ", ".join(f"{c} long" for c in PIECE))
    return pieces.withColumn("piece", F.col("piece").cast("int"))


# --- the search over counts -------------------------------------------------------------

def fillings(counts: np.ndarray, room: int, wanted: int = 3, visits: int = 3000) -> list[tuple[int, ...]]:
    """Up to ``wanted`` sets of lengths that fit in ``room``, those with the least waste first.

    Larger pieces are tried first, as a filling of larger pieces dominates one that replaces a
    piece by smaller ones of the same total. A branch ends once it cannot waste less than the
    worst filling kept.
    """
    lengths = [int(s) for s in np.nonzero(counts[: room + 1])[0][::-1]]
    found: list[tuple[int, tuple[int, ...]]] = []
    budget = visits

    def extend(at: int, left: int, chosen: tuple[int, ...]) -> None:
        nonlocal budget
        fits = False
        for i in range(at, len(lengths)):
            size = lengths[i]
            if size > left or chosen.count(size) >= counts[size]:
                continue
            fits = True
            budget -= 1
            if budget < 0 or (len(found) >= wanted and found[-1][0] == 0):
                break
            extend(i, left - size, (*chosen, size))
        if not fits:
            found.append((left, chosen))
            found.sort(key=lambda f: (f[0], len(f[1])))
            del found[wanted:]

    extend(0, room, ())
    return [chosen for _, chosen in found] or [()]


def least_sequences(counts: np.ndarray, capacity: int) -> int:
    """A lower bound: pieces over half a sequence never share one; the rest may fill their gaps."""
    sizes = np.arange(len(counts))
    best = math.ceil(int((counts * sizes).sum()) / capacity)
    for small in range(1, capacity // 2 + 1):
        alone = int(counts[capacity - small + 1:].sum())
        big = slice(capacity // 2 + 1, capacity - small + 1)
        gaps = int((counts[big] * (capacity - sizes[big])).sum())
        rest = int((counts[small: capacity // 2 + 1] * sizes[small: capacity // 2 + 1]).sum())
        best = max(best, alone + int(counts[big].sum()) + max(0, math.ceil((rest - gaps) / capacity)))
    return best


def plan_sequences(counts: dict[int, int], capacity: int, branches: int = 40) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how many sequences use each, placing every counted piece.

    ``branches`` bounds how many other fillings are tried once the first packing stands; the
    search ends early when a packing meets the lower bound.
    """
    start = np.zeros(capacity + 1, dtype=np.int64)
    for size, n in counts.items():
        start[size] = n
    goal = least_sequences(start, capacity)
    best: list[tuple[tuple[int, ...], int]] | None = None
    best_total = 0
    #: (counts left, fillings so far, sequences so far); the last entry is searched first
    open_nodes: list[tuple[np.ndarray, list, int]] = [(start, [], 0)]
    while open_nodes and (best is None or (best_total > goal and branches > 0)):
        left, plan, total = open_nodes.pop()
        if best is not None:
            branches -= 1
        while left.any():
            if best is not None and total + least_sequences(left, capacity) >= best_total:
                break
            largest = int(np.nonzero(left)[0][-1])
            left[largest] -= 1
            options = fillings(left, capacity - largest)
            left[largest] += 1
            nodes = []
            for other in options:
                filling = (largest, *other)
                times = min(int(left[s]) // filling.count(s) for s in set(filling))
                after = left.copy()
                for s in filling:
                    after[s] -= times
                nodes.append((after, [*plan, (filling, times)], total + times))
            if best is None or branches > 0:
                open_nodes = [*open_nodes, *nodes[:0:-1]][-200:]
            left, plan, total = nodes[0]
        if not left.any() and (best is None or total < best_total):
            best, best_total = plan, total
    return best or []


# --- dealing the pieces out --------------------------------------------------------------

def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece; ``pieces`` is read twice, so pass a checkpoint.

    Pieces of one length are numbered in cells of about the square root of their number, so a
    length that most pieces share is numbered by many tasks. Only equal pieces tie in that order,
    so a task that runs again gives the same places.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places, used, sequences = [], dict.fromkeys(counts, 0), 0
    for filling, times in plan_sequences(counts, capacity):
        offset = 0
        for size in filling:
            places.append((size, used[size], used[size] + times, sequences, offset))
            used[size] += times
            offset += size
        sequences += times
    # at most one row per length, and a few per filling: both bounded by the capacity
    plan = spark.createDataFrame(places, "length long, first long, past long, sequence long, offset long")
    cells = spark.createDataFrame([(s, math.ceil(math.sqrt(n))) for s, n in counts.items()], "length long, cells long")
    dealt = (pieces.join(F.broadcast(cells), "length")
             .withColumn("cell", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.col("cells"))))
    before = Window.partitionBy("length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("length", "cell").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    within = Window.partitionBy("length", "cell").orderBy("doc_id", "piece", "start", "ids_crc32")
    numbered = (dealt.withColumn("k", F.row_number().over(within) - 1).join(starts, ["length", "cell"])
                .withColumn("number", F.col("before") + F.col("k")))
    place = F.broadcast(plan.withColumnRenamed("length", "_length"))
    placed = numbered.join(place, (F.col("length") == F.col("_length")) & (F.col("number") >= F.col("first"))
                           & (F.col("number") < F.col("past")))
    return placed.select(*pieces.columns, (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, capacity: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence and its place there, gapless from 0.

    Repeated documents are packed as often as they come; an empty table gives no sequences.
    ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return place_pieces(token_pieces(docs, capacity, folder).checkpoint(), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))

"""Repair the turn structure of conversations at the least cost, with an audit of the edits.

A sound conversation is empty, or has an optional system turn and then user and assistant turns in
pairs. Turns are kept (K), given another role (R), deleted (D) or inserted (I). A cost DP runs over
the turns and four states, the role of the last turn so far. Its optimal edits form a graph in which
nodes are ranked by the audits that start there, of length 1, 2, 4 and so on; of equally cheap repairs the
ranks select the one with the least audit, which is then read off through the doubled pointers.

Conversations are worked on in segments. A conversation of many segments is never gathered: only
the costs of crossing each segment and where its least paths lead are put together.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.llm.order import numbered

#: The least number of turns of a segment, and how many turns are worked on at once.
SEGMENT, BLOCK = 4096, 200_000

#: States: nothing yet, then the last turn's role: system, user, assistant. ``TURN`` is where a user or
#: assistant turn, whichever may follow, leads from each; ``KEPT`` where a turn leads that keeps its role
#: (system, user, assistant, any other), 4 if it may not.
TURN = np.array([2, 2, 3, 2])
KEPT = np.array([[1, 4, 4, 4], [2, 2, 4, 2], [4, 4, 3, 4], [4, 4, 4, 4]])
DELETE, INSERT, REROLE, CUT_SHORT = 3, 2, 2, 1
#: The cost of completing a conversation that ends in each state.
ENDING = [0, 4, 2, 0]
NEVER = 1 << 40
LETTERS = np.frombuffer(b" DIKR", dtype=np.uint8)

#: Faults of a turn; a turn's code is its role's number plus four times its fault.
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)

REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def _row_edits(codes: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per turn and state, the cost of deleting, keeping and reroling it; ``below`` are the costs after it."""
    fault = codes // 4
    price = np.where(fault >= DUPLICATE, NEVER, np.where(fault == TRUNCATED, CUT_SHORT, 0))[:, None]
    padded = np.pad(below, ((0, 0), (0, 1)), constant_values=NEVER)
    return below + DELETE, np.take_along_axis(padded, KEPT[codes % 4], 1) + price, below[:, TURN] + REROLE + price


def edit_costs(codes: np.ndarray, sizes: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The least cost from every turn and state to the end of its segment.

    ``codes`` holds the turns of all segments, each followed by one entry for its end; ``after`` the
    cost of what follows each segment, per state.
    """
    ends = np.cumsum(sizes + 1) - 1
    costs = np.empty((len(codes), 4), dtype=np.int64)
    costs[ends] = after
    longest_first = np.argsort(-sizes, kind="stable")
    open_ = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max() + 1))
    for back in range(1, sizes.max() + 1):
        at = ends[longest_first[: open_[back]]] - back
        best = np.minimum.reduce(_row_edits(codes[at], costs[at + 1]))
        best[:, 2:] = np.minimum(best[:, 2:], best[:, :1:-1] + INSERT)
        best[:, :2] = np.minimum(best[:, :2], best[:, 2:3] + INSERT)
        costs[at] = best
    return costs


def least_audits(codes: np.ndarray, sizes: np.ndarray, after: np.ndarray, last: np.ndarray,
                 entries: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The least audit of each segment from its entry state, and the state it ends in from every state.

    No two edits of a turn in one state share an initial, so every node has one least path of each length.
    """
    costs, ends = edit_costs(codes, sizes, after), np.cumsum(sizes + 1) - 1
    delete, keep, rerole = _row_edits(codes, np.roll(costs, -1, axis=0))
    prices = np.stack([delete, costs[:, TURN] + INSERT, keep, rerole], axis=2)  # in the order of their initials
    prices[ends[:, None], :, [0, 2, 3]] = NEVER
    prices[ends[~last]] = NEVER  # what follows may insert turns itself
    first = 4 * np.arange(len(codes))[:, None]
    state = np.arange(4)
    heads = np.stack(np.broadcast_arrays(first + 4 + state, first + TURN, first + 4 + KEPT[codes % 4], first + 4 + TURN), axis=2)
    optimal = (prices == costs[:, :, None]).reshape(-1, 4)
    heads = np.where(optimal, heads.reshape(-1, 4), 0)
    stops = ~optimal.any(axis=1)
    own = np.arange(len(stops))

    rank = np.where(stops, 0, optimal.argmax(axis=1) + 1)
    jump = np.where(stops, own, heads[own, optimal.argmax(axis=1)])
    while not stops[jump].all():
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]

    edit = np.where(optimal, np.arange(4) * (rank.max() + 1) + rank[heads], NEVER).argmin(axis=1)
    jumps = [np.where(stops, own, heads[own, edit])]
    while not stops[jumps[-1]].all():
        jumps.append(jumps[-1][jumps[-1]])
    begins = 4 * (ends - sizes)
    nodes, owner, step = begins + entries, np.arange(len(sizes)), np.zeros(len(sizes), dtype=np.int64)
    for k in reversed(range(len(jumps))):
        going = ~stops[nodes]
        nodes, owner, step = nodes[going], owner[going], step[going]
        nodes, owner, step = np.append(nodes, jumps[k][nodes]), np.append(owner, owner), np.append(step, step + (1 << k))
    going = ~stops[nodes]
    nodes, owner, step = nodes[going], owner[going], step[going]
    order = np.lexsort((step, owner))
    text = LETTERS[edit[nodes[order]] + 1].tobytes().decode("ascii")
    cuts = np.searchsorted(owner[order], np.arange(len(sizes) + 1))
    return [text[a:b] for a, b in zip(cuts, cuts[1:])], jumps[-1][begins[:, None] + state] % 4


def _bounded(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Segments in blocks of at most ``BLOCK`` turns (or one segment), with their joined codes and sizes."""
    for batch in batches:
        if not len(batch):
            continue
        sizes = np.array([len(c) for c in batch["codes"]])
        block = np.cumsum(sizes) // BLOCK
        for cut in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(block)) + 1):
            part = batch.iloc[cut]
            yield part, np.frombuffer(b"".join(bytes(c) + b"\0" for c in part["codes"]), dtype=np.uint8).astype(np.int64), sizes[cut]


def _crossings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cost of crossing each segment from each state to each state."""
    for part, codes, sizes in _bounded(batches):
        exits = [edit_costs(codes, sizes, np.where(np.arange(4) == s, 0, NEVER))[np.cumsum(sizes + 1) - 1 - sizes] for s in range(4)]
        yield pd.DataFrame({"conv_id": part["conv_id"], "segment": part["segment"],
                            "crossing": list(np.minimum(np.stack(exits, axis=2), NEVER).reshape(-1, 16))})


def _audits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part, codes, sizes in _bounded(batches):
        texts, exits = least_audits(codes, sizes, np.stack(part["after"].to_numpy()), part["last"].to_numpy(dtype=bool),
                                    part["entry"].to_numpy())
        yield pd.DataFrame({"conv_id": part["conv_id"], "segment": part["segment"], "audit": texts, "exits": list(exits)})


def _outlooks(conversation: pd.DataFrame) -> pd.DataFrame:
    """What follows each segment of one conversation costs, per state."""
    conversation = conversation.sort_values("segment")
    after = [np.array(ENDING)]
    for crossing in conversation["crossing"][:0:-1]:
        after.append((np.reshape(crossing, (4, 4)) + after[-1]).min(axis=1))
    return pd.DataFrame({"conv_id": conversation["conv_id"], "segment": conversation["segment"], "after": after[::-1],
                         "last": np.arange(len(after)) == len(after) - 1})


def _entries(conversation: pd.DataFrame) -> pd.DataFrame:
    """The state in which the least path of one conversation enters each segment."""
    conversation = conversation.sort_values("segment")
    states = [0]
    for exits in conversation["exits"][:-1]:
        states.append(int(exits[states[-1]]))
    return pd.DataFrame({"conv_id": conversation["conv_id"], "segment": conversation["segment"], "entry": states})


def segment_audits(segments: DataFrame) -> DataFrame:
    """Conv_id, segment, codes and the least audit of every segment (conv_id, segment from 0, codes)."""
    key = ["conv_id", "segment"]
    walk = "conv_id long, segment long, audit string, exits array<int>"
    alone = segments.withColumns({"after": F.array(*[F.lit(c).cast("long") for c in ENDING]), "last": F.lit(True), "entry": F.lit(0)})
    long_ones = segments.where("segment > 0").select("conv_id").distinct()
    if not long_ones.isEmpty():
        several = segments.join(long_ones, "conv_id")
        crossed = several.mapInPandas(_crossings, "conv_id long, segment long, crossing array<long>")
        seen = crossed.groupBy("conv_id").applyInPandas(_outlooks, "conv_id long, segment long, after array<long>, last boolean")
        several = several.join(seen, key).checkpoint()
        exits = several.withColumn("entry", F.lit(0)).mapInPandas(_audits, walk).drop("audit")
        entered = exits.groupBy("conv_id").applyInPandas(_entries, "conv_id long, segment long, entry int")
        alone = alone.join(long_ones, "conv_id", "left_anti").unionByName(several.join(entered, key))
    return alone.mapInPandas(_audits, walk).select(*key, "audit").join(segments, key)


def turn_codes(turns: DataFrame) -> DataFrame:
    """Conv_id, at and the code of every turn (conv_id, at, role, text): its role and its first fault.

    A turn is blank, or says what an earlier turn of the same role says, or does not end in ``.``, ``!`` or ``?``.
    """
    said = F.sha2(F.concat("role", F.lit("\n"), "text"), 256)
    kind = F.expr("coalesce(nullif(locate(nullif(left(role, 1), ''), 'sua'), 0), 4) - 1")
    rows = turns.select("conv_id", "at", said.alias("said"), kind.alias("kind"), (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
                        F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z").alias("ended"))
    # found by a count, so that a text which very many turns share is not gathered
    firsts = rows.groupBy("conv_id", "said").agg(F.min("at").alias("at")).select("conv_id", "at", F.lit(True).alias("first"))
    fault = (F.when(F.col("blank"), BLANK).when(F.col("first").isNull(), DUPLICATE).when(~F.col("ended"), TRUNCATED).otherwise(SOUND))
    return rows.join(firsts, ["conv_id", "at"], "left").select("conv_id", "at", (F.col("kind") + 4 * fault).cast("int").alias("code"))


class _Conversation:
    """Reads one conversation turn by turn, applies its audit and keeps only counts and a digest."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.digest, self.counts = conv_id, hashlib.sha256(), [0] * 4
        self.first_turn = self.last_turn = None
        self.turns = self.illegal = self.cost = self.written = self.at = 0
        self.before, self.role = None, ""
        self.audit, self.audits, self.codes, self.row = "", [], b"", 0

    def segment(self, audit: str, codes: bytes) -> None:
        self.finish()
        self.audit, self.codes, self.at, self.row = audit, codes, 0, 0
        self.audits.append(audit)

    def write(self, role: str, text: str) -> None:
        self.digest.update(("\n" * bool(self.written) + f"{role}:{text}").encode())
        self.written += 1
        self.role = role

    def due(self) -> str:
        """The role that may follow what is written."""
        return "assistant" if self.role[:1] == "u" else "user"

    def finish(self) -> None:
        """Write the turns that are inserted before the next one."""
        while self.audit[self.at: self.at + 1] == "I":
            self.write(self.due(), "")
            self.cost += INSERT
            self.at += 1

    def turn(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.turns += turn != self.last_turn
            self.last_turn = turn
        self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        fault = self.codes[self.row] // 4
        self.counts[fault] += 1
        self.row += 1
        self.finish()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "D":
            self.cost += DELETE
            return
        self.cost += (REROLE if edit == "R" else 0) + (CUT_SHORT if fault == TRUNCATED else 0)
        self.write(role if edit == "K" else self.due(), text)

    def report(self) -> tuple:
        self.finish()
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return (self.conv_id, gaps, self.counts[BLANK], self.counts[DUPLICATE], self.counts[TRUNCATED], self.illegal, self.cost,
                "".join(self.audits), self.digest.hexdigest())


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in REPORT.split(", ")]
    types = [pa.string() if c.endswith("string") else pa.int64() for c in REPORT.split(", ")]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    now: _Conversation | None = None
    for batch in batches:
        done = []
        for conv_id, turn, role, text, audit, codes in zip(*[batch[c].to_pylist() for c in (
                "conv_id", "turn", "role", "text", "audit", "codes")]):
            if now is None or now.conv_id != conv_id:
                if now is not None:
                    done.append(now.report())
                now = _Conversation(conv_id)
            if audit is not None:
                now.segment(audit, codes)
            else:
                now.turn(turn, role, text)
        if done:
            yield packed(done)
    if now is not None:
        yield packed([now.report()])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and audit of its repair, and a digest of the result.

    ``turns`` holds conv_id, turn, role, text. Turns are taken by turn (null first), then role and
    text; a null role or text counts as empty. gaps counts missing turn numbers, illegal the neighbours
    whose roles do not follow each other. An inserted turn is empty. repaired_sha256 digests ``role:text``
    of all repaired turns, joined by line breaks; for it, tasks stream the turns of a conversation in order.
    """
    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = numbered(turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled), "conv_id", ["turn", "role", "text"])
    size = max(SEGMENT, math.isqrt(rows.count()))
    ordered = F.sort_array(F.collect_list(F.struct("at", "code")))
    codes = F.unhex(F.array_join(F.transform(ordered, lambda s: F.lpad(F.hex(s["code"]), 2, "0")), ""))
    segments = turn_codes(rows).groupBy("conv_id", F.expr(f"at DIV {size}").alias("segment")).agg(codes.alias("codes")).checkpoint()
    edits = segment_audits(segments).select("conv_id", (F.col("segment") * size).alias("at"), "audit", "codes")
    both = rows.unionByName(edits, allowMissingColumns=True)
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", "at", F.col("audit").isNull())
            .mapInArrow(_reports, REPORT))

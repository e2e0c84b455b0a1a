"""Conversation repair against a search over all edits, on made-up conversations with every fault."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from reelspark.llm import repair

TURNS = "conv_id long, turn long, role string, text string, at int, audit string"
NOT_SPACE = re.compile(r"[^\x20\x09-\x0D]")


def faults(turns: list[tuple]) -> list[str]:
    seen, out = set(), []
    for _, role, text in turns:
        marks = NOT_SPACE.findall(text)
        out.append("blank" if not marks else "duplicate" if (role, text) in seen else "truncated" if marks[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(turns: list[tuple]) -> tuple[int, str, list[str]]:
    """The least cost, then the least audit, by searching from the start."""
    found, heap, done = faults(turns), [(0, "", 0, "", [])], set()
    while True:
        cost, audit, i, last, written = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, audit, written
        if (i, last) in done:
            continue
        done.add((i, last))
        role = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 2, audit + "I", i, role[0], [*written, f"{role}:"]))
        if i == len(turns):
            continue
        heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, written))
        if found[i] in ("", "truncated"):
            _, own, text = turns[i]
            more = cost + (found[i] == "truncated")
            heapq.heappush(heap, (more + 2, audit + "R", i + 1, role[0], [*written, f"{role}:{text}"]))
            if own[:1] == role[0] or own[:1] == "s" and not last:
                heapq.heappush(heap, (more, audit + "K", i + 1, own[:1], [*written, f"{own}:{text}"]))


def expected(turns: list[tuple]) -> tuple:
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = numbers[-1] - numbers[0] + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, written = cheapest(turns)
    return (gaps, *[faults(turns).count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit,
            hashlib.sha256("\n".join(written).encode()).hexdigest())


@pytest.mark.parametrize("segment", [4096, 3])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, segment):
    monkeypatch.setattr(repair, "SEGMENT", segment)
    monkeypatch.setattr(repair.math, "isqrt", lambda n: segment)
    draw = random.Random(segment)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", "", None], ["Yes.", "No", "A b!", " ", "", None]
    talks = {c: [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts) if k % 3 else f"{k}?")
                 for k in range(draw.randrange(1, 14))] for c in range(150)}
    rows = [(c, *t, 1, "mine") for c, turns in talks.items() for t in turns]
    got = {r[0]: tuple(r)[1:] for r in repair.repair_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {c: expected(turns) for c, turns in talks.items()}


def test_no_conversations(spark):
    assert repair.repair_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_costs_of_a_segment_that_ends_a_conversation():
    codes = np.array([1, 0])  # one user turn and the end
    costs = repair.edit_costs(codes, np.array([1]), np.array([repair.ENDING]))
    assert costs[0].tolist() == [2, 2, 2, 2]  # in state 2 the turn is given to the assistant

"""Seeded pseudo-random draws that depend only on a seed and a row's identity.

``rand()`` and ``randomSplit`` depend on how rows are partitioned, so a retried or
re-planned job could route a row differently. A hash of (seed, identity columns)
gives the same draw on any partitioning and in every job that reads the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def seeded_hash(seed: int, *identity: str | Column) -> Column:
    """A 64-bit hash of the seed and the identity columns."""
    return F.xxhash64(F.lit(int(seed)), *_cols(identity))


def seeded_uniform_int(seed: int, modulus: int, *identity: str | Column) -> Column:
    """An integer drawn uniformly from 0 to modulus - 1 (bias below 2^-50 for small moduli)."""
    return F.pmod(seeded_hash(seed, *identity), F.lit(int(modulus)))


def bucket_by_weights(weights: list[int], seed: int, *identity: str | Column, inclusive: bool = False) -> Column:
    """Index of the bucket chosen for a row by integer weights.

    With ``inclusive=False`` the draw u is uniform on [0, total) and the row goes to the
    first bucket whose running total is greater than u: bucket i has probability
    weights[i] / total. With ``inclusive=True`` the draw is uniform on [0, total] and the
    row goes to the first bucket whose running total is at least u, the rule of a
    ``randint(0, total)`` draw: the first bucket gets one extra chance in total + 1.
    """
    if not weights or any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative integers with a positive sum")
    total = sum(weights)
    u = seeded_uniform_int(seed, total + 1 if inclusive else total, *identity)
    running = 0
    expr = None
    for i, w in enumerate(weights):
        running += w
        cond = (u <= F.lit(running)) if inclusive else (u < F.lit(running))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(weights) - 1)).cast("int")

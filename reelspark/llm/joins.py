"""Join a large table with one whose size is checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_side(rows: DataFrame, side: DataFrame, key: str, how: str = "left", most: int = 100_000) -> DataFrame:
    """Add the columns of ``side``, one row per key, to ``rows``; null keys match each other.

    A side of at most ``most`` rows goes to every task, so ``rows`` is not shuffled; a larger
    one is joined by shuffle. ``side`` is read twice, so pass a checkpointed table.
    """
    side = side.withColumnRenamed(key, "_side_key")
    if side.limit(most + 1).count() <= most:
        side = F.broadcast(side)
    return rows.join(side, rows[key].eqNullSafe(side["_side_key"]), how).drop("_side_key")

"""Number the rows of each key in order, without gathering a key in one task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelspark.session import ensure_checkpoint_dir


def numbered(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Add ``at``, the place of each row among those of its key, from 0; nulls come first.

    Rows are sorted by key and order over all tasks, so a key with very many rows spans several.
    Each task counts within its own part; only keys that span tasks need what earlier tasks
    counted, and there are fewer of those than tasks. The result is checkpointed, so all who read it see
    one numbering. ``rows`` must not have columns named ``at`` or ``_part``.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    names = [*rows.columns, "at", "_part"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, at = TaskContext.get().partitionId(), object(), 0
        for batch in batches:
            places = []
            for value in batch[key].to_pylist():
                last, at = (last, at + 1) if value == last else (value, 0)
                places.append(at)
            columns = [*batch.columns, pa.array(places, pa.int64()), pa.array([part] * len(places), pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    sorting = [F.col(c).asc_nulls_first() for c in (key, *order)]
    schema = rows.select("*", F.lit(0).cast("long").alias("at"), F.lit(0).alias("_part")).schema
    counted = rows.repartitionByRange(*sorting).sortWithinPartitions(*sorting).mapInArrow(count, schema).checkpoint()
    parts = counted.groupBy(F.col(key).alias("_key"), F.col("_part").alias("_of")).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("_key").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    spanning = parts.withColumn("_before", F.sum("n").over(earlier)).where("_before IS NOT NULL").drop("n")
    joined = counted.join(F.broadcast(spanning), F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_of")), "left")
    return joined.select(*rows.columns, (F.col("at") + F.coalesce("_before", F.lit(0))).alias("at"))

"""Parquet folders, JDBC tables and generated number ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet folder, replacing whatever an earlier run left there.

    With ``partition_by`` there is one subfolder per value, written in one pass; later
    reads that filter on those columns skip the other folders.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_parquet(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a Parquet folder. With ``like``, use its schema and column order, so partition
    columns come back with their original type and position instead of being inferred."""
    if like is None:
        return spark.read.parquet(path)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 10_000) -> None:
    """Write a DataFrame to a database table, replacing the table.

    Every task writes its own partition over its own connection, so the database must be
    reachable from all executors.
    """
    (df.write.mode("overwrite").format("jdbc")
       .option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
       .options(**(properties or {})).save())


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, partitions: int,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table in ``partitions`` parallel ranges of a numeric column.

    The bounds are the column's minimum and maximum, fetched with one small query.
    Spark's range reader sends values below the first bound to the first range and values
    above the last to the last, so no row is lost if the table grows in between.
    """
    props = properties or {}
    bounds = (spark.read.format("jdbc").option("url", url).options(**props)
              .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
              .load().first())
    lo, hi = bounds[0], bounds[1]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if lo is None:
        return reader.load()
    return (reader.option("partitionColumn", column).option("lowerBound", str(lo))
            .option("upperBound", str(hi + 1)).option("numPartitions", str(max(1, partitions))).load())


def generate_sequence(spark: SparkSession, start: int, stop: int, partitions: int | None = None) -> DataFrame:
    """The integers in [start, stop) as column ``value``, generated in parallel."""
    return spark.range(start, stop, 1, partitions).select(F.col("id").alias("value"))

"""Parquet tables of a data folder, read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the caption feed, in table order.
CAPTION_COLUMNS = ["line_id", "episode_id", "line_no", "speaker_id", "text", "cue", "spoken_at",
                   "received_at", "duration_ms", "lang"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The caption feed: one row per delivered caption line (re-deliveries included)."""
    return read_table(spark, data_dir, "caption_lines")


def watch_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """The terms of one keyword list of ``watch_terms`` as stored (term_id, term)."""
    return read_table(spark, data_dir, "watch_terms").where(F.col("list_name") == list_name).select("term_id", "term")

"""Structured Streaming jobs over the live caption feed.

The feed arrives as Parquet files in a folder, in any order: a row may come days after it was
spoken, and a copy of a line weeks after the first. No row is dropped for being late. Every job
keeps its progress in a checkpoint folder, so a stopped job resumes where it left off, and a
replayed micro-batch replaces what it wrote before:

- the ids of lines seen so far are the stream's state, so a copy is known however late it comes;
- counts are additive: each micro-batch writes its own to ``batch=<id>``, every twentieth also
  merges what came before into ``upto=<id>``, and reading the table adds up what is left.

On large feeds keep the state in RocksDB (see ``reelspark.session.recommended_conf``).
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelspark.functions import text as T
from reelspark.functions import times
from reelspark.operators import side_inputs
from reelspark.session import new_run_dir
from reelspark.sources.tables import CAPTION_COLUMNS, read_table, watch_list

WINDOW_SECONDS = 30
#: Bytes of files a run over a data folder takes at once.
BATCH_BYTES = 1 << 30
#: After how many micro-batches their counts are merged.
MERGE_EVERY = 20


def caption_stream(spark: SparkSession, source_dir: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The caption files of a folder as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.parquet(source_dir)


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything present at its start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- tables written batch by batch ---------------------------------------------------------

def _complete_parts(spark: SparkSession, path: str, last: float) -> list[str]:
    """The folders that hold all counts up to batch ``last``: the newest merged one and the batches after it.

    A folder counts only once Spark has marked it as complete.
    """
    jvm, configuration = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    marks = jvm.org.apache.hadoop.fs.Path(f"{path}/*=*/_SUCCESS")
    names = [f.getPath().getParent().getName() for f in marks.getFileSystem(configuration).globStatus(marks) or []]
    found = {kind: sorted(int(n.split("=")[1]) for n in names if n.startswith(kind)) for kind in ("upto", "batch")}
    merged = max((n for n in found["upto"] if n <= last), default=-1)
    return ([f"{path}/upto={merged}"] if merged >= 0 else []) + [f"{path}/batch={n}" for n in found["batch"] if merged < n <= last]


def write_counts(counts: DataFrame, path: str, batch_id: int, count: str) -> None:
    """Write one micro-batch's counts to its own folder, replacing it if the batch is replayed.

    Every ``MERGE_EVERY`` batches, all counts so far are also added up in one folder. It replaces the older
    ones for readers only when it is complete, so a stop at any point neither loses nor doubles a count. Folders of batches
    before the newest ``upto`` are no longer read and may be deleted.
    """
    counts.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    if (batch_id + 1) % MERGE_EVERY == 0:
        spark, keys = counts.sparkSession, [c for c in counts.columns if c != count]
        parts = [*_complete_parts(spark, path, batch_id - 1), f"{path}/batch={batch_id}"]
        totals = spark.read.parquet(*parts).groupBy(*keys).agg(F.sum(count).alias(count))
        totals.write.mode("overwrite").parquet(f"{path}/upto={batch_id}")


def read_totals(spark: SparkSession, path: str, keys: list[str], count: str) -> DataFrame:
    """The counts of all micro-batches, added up per key."""
    parts = _complete_parts(spark, path, math.inf) or [path]
    return spark.read.parquet(*parts).groupBy(*keys).agg(F.sum(count).alias(count))


def _start(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint_dir: str) -> StreamingQuery:
    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


# --- jobs -----------------------------------------------------------------------------------

def caption_dedup(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Write each line id once to a Parquet folder, however late its copies come."""
    return (stream.select(*CAPTION_COLUMNS).dropDuplicates(["line_id"]).writeStream.format("parquet")
            .option("path", out_dir).option("checkpointLocation", checkpoint_dir).outputMode("append")
            .trigger(availableNow=True).start())


def window_counts(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Count of lines per 30-second event-time window (late rows and copies included)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.where(F.col("spoken_at").isNotNull())
                  .groupBy(times.fixed_window("spoken_at", WINDOW_SECONDS).alias("w")).agg(F.count(F.lit(1)).alias("lines")))
        write_counts(counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lines"),
                     out_dir, batch_id, "lines")

    return _start(stream, write, checkpoint_dir)


def keyword_lines(stream: DataFrame, terms: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append every row mentioning a keyword (copies included) to a Parquet folder."""
    kept = side_inputs.contains_semi_join(stream, "text", terms).select("line_id", "episode_id", "spoken_at", "text")
    return (kept.writeStream.format("parquet").option("path", out_dir)
            .option("checkpointLocation", checkpoint_dir).outputMode("append")
            .trigger(availableNow=True).start())


def keyword_word_counts(stream: DataFrame, terms: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Word counts over the distinct lines mentioning a keyword, added up by ``read_totals``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.select(F.explode(T.ascii_words("text")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        write_counts(counts, out_dir, batch_id, "count")

    lines = side_inputs.contains_semi_join(stream.select("line_id", "text"), "text", terms)
    return _start(lines.dropDuplicates(["line_id"]), write, checkpoint_dir)


def term_mentions(stream: DataFrame, terms: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Per 30-second window and term, the number of distinct lines mentioning the term, added up by ``read_totals``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        mentions = side_inputs.contains_pairs(batch, F.lower("text"), terms, ["spoken_at"])
        counts = (mentions.groupBy(times.fixed_window("spoken_at", WINDOW_SECONDS).alias("w"), "term")
                  .agg(F.count(F.lit(1)).alias("lines")))
        write_counts(counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "term", "lines"),
                     out_dir, batch_id, "lines")

    timed = stream.where(F.col("spoken_at").isNotNull()).select("line_id", "spoken_at", "text")
    return _start(side_inputs.contains_semi_join(timed, "text", terms).dropDuplicates(["line_id"]), write, checkpoint_dir)


# --- runs over a data folder ------------------------------------------------------------------
# Each run streams ``caption_lines.parquet`` of the folder to the end with fresh output and
# checkpoint folders under the shared folder, then returns the output table it built.

def _feed(spark: SparkSession, data_dir: str, table: str = "caption_lines") -> DataFrame:
    # the braces make it a pattern, which a stream accepts for a single file and for a folder of part files
    return caption_stream(spark, f"{data_dir.rstrip('/')}/{{{table}.parquet}}", read_table(spark, data_dir, table).schema)


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_run_dir(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def run_caption_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed, writing each line id once; return the written table."""
    out, cp = _dirs(spark, "stream_dedup")
    run_to_end(caption_dedup(_feed(spark, data_dir), out, cp))
    return spark.read.parquet(out).select(*CAPTION_COLUMNS)


def run_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed that repeats lines after weeks, writing each line id once; return the table."""
    out, cp = _dirs(spark, "stream_replay_dedup")
    run_to_end(caption_dedup(_feed(spark, data_dir, "caption_replays"), out, cp))
    return spark.read.parquet(out)


def run_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed counting lines per 30-second window; return the final counts."""
    out, cp = _dirs(spark, "stream_windows")
    run_to_end(window_counts(_feed(spark, data_dir), out, cp))
    return read_totals(spark, out, ["window_start", "window_end"], "lines")


def run_keyword_lines(spark: SparkSession, data_dir: str, list_name: str = "leads") -> DataFrame:
    """Stream the feed keeping lines that mention a lead; return the appended rows."""
    out, cp = _dirs(spark, "stream_keyword_lines")
    run_to_end(keyword_lines(_feed(spark, data_dir), watch_list(spark, data_dir, list_name), out, cp))
    return spark.read.parquet(out).select("line_id", "episode_id", "spoken_at", "text")


def run_keyword_word_counts(spark: SparkSession, data_dir: str, list_name: str = "leads") -> DataFrame:
    """Stream running word counts over distinct lines mentioning a lead; return the table."""
    out, cp = _dirs(spark, "stream_keyword_words")
    run_to_end(keyword_word_counts(_feed(spark, data_dir), watch_list(spark, data_dir, list_name), out, cp))
    return read_totals(spark, out, ["word"], "count")


def run_term_mentions(spark: SparkSession, data_dir: str, list_name: str = "cast") -> DataFrame:
    """Stream per-window mention counts of the cast names; return the final table."""
    out, cp = _dirs(spark, "stream_term_mentions")
    run_to_end(term_mentions(_feed(spark, data_dir), watch_list(spark, data_dir, list_name), out, cp))
    return read_totals(spark, out, ["window_start", "window_end", "term"], "lines")

"""Whole files and text lines from a file system, and sharded text output.

Files are read with Spark's ``binaryFile`` source: one row per file with its exact
bytes, so line numbers within a file, byte-order marks and carriage returns are under
our control. Large files are read in splits, so that several tasks share one, and their
lines are numbered by counting those of each split. Decoding and line splitting are Spark
expressions, not Python.
"""

from __future__ import annotations

import os
import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.functions.text import strip_one_trailing_cr
from reelspark.session import new_run_dir

#: Files of more bytes are read in splits when their lines are numbered.
WHOLE_FILE_BYTES = 64 * 1024 * 1024


def _glob_depth(glob: str) -> int:
    return len([p for p in glob.strip("/").split("/") if p])


def _binary_files(spark: SparkSession, root: str, glob: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{root.rstrip('/')}/{glob.lstrip('/')}")


def read_files(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """List and read the files under ``root`` matching ``glob`` (Hadoop glob syntax).

    Returns path (relative to ``root``, as written in the glob), length in bytes,
    content (exact bytes) and modification_time. A glob that matches no file raises an
    error instead of giving an empty table.

    Spark's file scan skips zero-length files, so those are taken from one listing of the
    file system and added with empty content.
    """
    depth = _glob_depth(glob)
    read = _binary_files(spark, root, glob).select(
        _relative(F.col("path"), depth).alias("path"), "length", "content",
        F.col("modificationTime").alias("modification_time"))
    empty = [("/".join(path.split("/")[-depth:]), 0, bytearray(), time) for path, time in _empty_files(spark, root, glob)]
    return read.unionByName(spark.createDataFrame(empty, read.schema)) if empty else read


def _relative(path: Column, depth: int) -> Column:
    return F.array_join(F.slice(F.split(path, "/"), -depth, depth), "/")


def _listed(spark: SparkSession, root: str, glob: str) -> list:
    """The file system's entries for the matching files, from one listing."""
    sc = spark.sparkContext
    pattern = sc._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{glob.lstrip('/')}")
    listed = pattern.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return [f for f in listed if f.isFile()]


def _empty_files(spark: SparkSession, root: str, glob: str) -> list[tuple[str, datetime]]:
    """Path and modification time of the matching files without content."""
    return [(f.getPath().toString(), datetime.fromtimestamp(f.getModificationTime() / 1000, tz=timezone.utc))
            for f in _listed(spark, root, glob) if f.getLen() == 0]


def decode_utf8(content: str | Column) -> Column:
    """Bytes decoded as UTF-8; each invalid byte sequence becomes U+FFFD (as Python's 'replace')."""
    c = F.col(content) if isinstance(content, str) else content
    return F.make_valid_utf8(c.cast("string"))


def split_lines(text: str | Column) -> Column:
    """Array of the raw lines of a text, split at LF.

    A final LF does not start another line, blank lines are kept and an empty text has
    none. A lone CR does not end a line; the one trailing CR of a CRLF line is still on
    the line and is removed by ``strip_one_trailing_cr`` after exploding.
    """
    parts = F.split(F.col(text) if isinstance(text, str) else text, "\n", -1)
    return F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def explode_lines(files: DataFrame, content_col: str = "content", keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """One row per line of each file: the kept columns, line_no (from 1) and line.

    The text is decoded and split once per file in a projection; the lines are then
    exploded and cleaned with plain expressions, all inside generated code.
    """
    split = files.select(*keep, split_lines(decode_utf8(content_col)).alias("_lines"))
    # The outer form keeps Spark from repeating the split in an inferred non-empty filter;
    # the placeholder row it makes for a file without lines is dropped right after.
    exploded = split.select(*keep, F.posexplode_outer("_lines").alias("_pos", "_raw")).where(F.col("_pos").isNotNull())
    return exploded.select(*keep, (F.col("_pos") + 1).cast("long").alias("line_no"),
                           strip_one_trailing_cr("_raw").alias("line"))


def read_text_lines(spark: SparkSession, root: str, glob: str, whole: int = WHOLE_FILE_BYTES) -> DataFrame:
    """Lines of every file matching the glob: path, line_no, line. Empty files have none.

    Files of more than ``whole`` bytes are read in splits by several tasks; their lines are stored
    once in the shared folder, so that a count and its use cannot see different splits.
    """
    depth = _glob_depth(glob)
    files = _binary_files(spark, root, glob)
    if not any(f.getLen() > whole for f in _listed(spark, root, glob)):
        return explode_lines(files.select(_relative(F.col("path"), depth).alias("path"), "content"))
    small = explode_lines(files.where(F.col("length") <= whole).select(_relative(F.col("path"), depth).alias("path"), "content"))
    return small.unionByName(_lines_of_large_files(spark, root, glob, whole))


def _lines_of_large_files(spark: SparkSession, root: str, glob: str, whole: int) -> DataFrame:
    file = F.col("_metadata")
    # the path is written as a URL, in which a plus sign stands for itself
    path = F.url_decode(F.replace(file["file_path"], F.lit("+"), F.lit("%2B")))
    stored = new_run_dir(spark, "numbered-lines")
    (read_text(spark, f"{root.rstrip('/')}/{glob.lstrip('/')}").where(file["file_size"] > whole)
     .select(_relative(path, _glob_depth(glob)).alias("path"), file["file_size"].alias("size"), file["file_block_start"].alias("split"),
             F.monotonically_increasing_id().alias("row"), F.octet_length("value").alias("bytes"), F.col("value").cast("binary").alias("value"))
     .write.parquet(stored))
    lines = spark.read.parquet(stored)
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("path", "size", "split").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"),
                                                         F.sum(F.col("bytes") + 1).alias("read"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              # Spark leaves out a byte-order mark: the file then has three bytes more than its lines and their breaks
              .withColumn("marked", F.col("size") - F.sum("read").over(Window.partitionBy("path")) >= 2))
    # one row for each split of a large file, so there are fewer than bytes of text over ``whole``, twice
    numbered = lines.join(F.broadcast(splits.select("path", "split", "first", "before", "marked")), ["path", "split"])
    numbered = numbered.withColumn("line_no", F.col("row") - F.col("first") + F.col("before") + 1)
    text = F.when(F.col("marked") & (F.col("line_no") == 1), F.concat(F.lit("\ufeff"), decode_utf8("value"))).otherwise(decode_utf8("value"))
    return numbered.select("path", "line_no", text.alias("line")).select("path", "line_no", strip_one_trailing_cr("line").alias("line"))


def write_text_lines(df: DataFrame, text_col: str, path: str, shards: int) -> None:
    """Write one text line per row into ``shards`` files under ``path``, replacing it."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    (df.select(F.col(text_col).alias("value")).repartition(shards)
       .write.mode("overwrite").option("lineSep", "\n").text(path))


def write_file_per_row(df: DataFrame, keys: list[str], text_col: str, path: str) -> None:
    """Write the text of each row, which ends in LF, as the one file in its folder ``<key>=<value>/...``, replacing ``path``.

    Without its native library, Hadoop starts several processes for each file that it makes on a
    local or mounted file system, so there the tasks write the files themselves.
    """
    sc = df.sparkSession.sparkContext
    root = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(sc._jsc.hadoopConfiguration())
    uri = fs.makeQualified(root).toUri()
    # the writer ends each row with a line feed itself
    texts = df.select(*keys, F.expr(f"left({text_col}, char_length({text_col}) - 1)").alias("value"))
    if uri.getScheme() != "file":
        texts.write.mode("overwrite").partitionBy(*keys).option("lineSep", "\n").text(path)
        return

    folder = uri.getPath()

    def value_text(value) -> str:
        """A value as Spark writes it in the name of a partition folder."""
        return re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", "" if value is None else str(value)) or "__HIVE_DEFAULT_PARTITION__"

    def write(rows) -> None:
        for *values, text in rows:
            at = os.path.join(folder, *(f"{k}={value_text(v)}" for k, v in zip(keys, values)))
            os.makedirs(at, exist_ok=True)
            # null and the empty text share a folder, but not a file; a task that runs again replaces its files
            name = "part-" + "".join(str(int(v is None)) for v in values)
            with open(made := f"{at}/.{name}-{uuid.uuid4().hex}", "wb") as file:
                file.write(text)
            os.replace(made, f"{at}/{name}.txt")

    # an empty table replaces what an earlier run left
    (texts.limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy(*keys).text(path))
    df.select(*keys, F.col(text_col).cast("binary")).foreachPartition(write)
    fs.create(sc._jvm.org.apache.hadoop.fs.Path(root, "_SUCCESS")).close()


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` (LF-separated), column ``value``."""
    return spark.read.option("lineSep", "\n").text(path)


def read_lines_in_splits(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """The lines of every file matching the glob, column ``line``, without file or number.

    Several tasks share a large file, so its size has no limit.
    """
    text = read_text(spark, f"{root.rstrip('/')}/{glob.lstrip('/')}")
    return text.select(F.make_valid_utf8("value").alias("line")).select(strip_one_trailing_cr("line").alias("line"))

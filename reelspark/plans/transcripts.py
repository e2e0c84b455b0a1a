"""Jobs over transcript text files read from a file system by glob.

A transcript file holds one line of dialogue per line. Word counts read files in splits; jobs
that number lines read them whole (see ``reelspark.sources.files``): bytes decoded as UTF-8 with bad bytes as U+FFFD, split at
LF, one trailing CR removed per line, line numbers from 1. The keyword jobs first keep
the lines whose lower-cased text contains any term of a keyword list (a side table),
each kept line once, and then tokenize, format, window, split or count them.

Each job takes the root folder of the files; jobs that write take an output folder and
return what they read back from it.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.functions import regex as R
from reelspark.functions import text as T
from reelspark.operators import aggregate as A
from reelspark.operators import elementwise as E
from reelspark.operators import routing, side_inputs, windows
from reelspark.operators.python_ops import BatchProcessor, process_batches, process_elements
from reelspark.session import ensure_checkpoint_dir
from reelspark.sources import files as io_files
from reelspark.sources import io

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Transcript files as laid out under a root folder: transcripts/<show slug>/<file>.txt
TRANSCRIPT_GLOB = "transcripts/*/*.txt"

WINDOW_SECONDS = 30
DEFAULT_SEED = 7

# A whole line that contains one or more exclamation marks, matched from its start.
EXCLAMATION_LINE = r"^.*!+.*$"

# Separators of the regex splitter: runs of whitespace or commas.
SPLIT_SEPARATORS = T.WHITESPACE_OR_COMMA_RUN

# Replacement name for the capitalised-name replacement job.
REPLACEMENT_NAME = "Pip"


def transcript_lines(spark: SparkSession, root: str, glob: str = TRANSCRIPT_GLOB) -> DataFrame:
    """Every line of every matching file: path, line_no, line."""
    return io_files.read_text_lines(spark, root, glob)


def keep_lines(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Lines whose lower-cased text contains any term (as stored), each kept once."""
    return side_inputs.contains_semi_join(lines, "line", terms)


def kept_lines(spark: SparkSession, root: str, terms: DataFrame, glob: str = TRANSCRIPT_GLOB) -> DataFrame:
    """The lines of the matching files that mention a keyword: path, line_no, line."""
    return keep_lines(transcript_lines(spark, root, glob), terms)


# --- reading and writing --------------------------------------------------------------

def read_transcript_files(spark: SparkSession, root: str, glob: str = TRANSCRIPT_GLOB) -> DataFrame:
    """Path, length, exact bytes and modification time of every matching file."""
    return io_files.read_files(spark, root, glob)


def transcripts_to_parquet(spark: SparkSession, root: str, out_dir: str, glob: str = TRANSCRIPT_GLOB) -> DataFrame:
    """Ingest the files into a Parquet table of (path, line_no, line), replacing an earlier run."""
    io.write_parquet(transcript_lines(spark, root, glob), out_dir)
    return spark.read.parquet(out_dir).select("path", "line_no", "line")


def transcript_word_count(spark: SparkSession, root: str, out_dir: str, shards: int = 4,
                          glob: str = TRANSCRIPT_GLOB) -> DataFrame:
    """Count every ASCII word of every line and write ``word: count`` lines in ``shards``
    files; the written lines are read back and parsed."""
    counts = A.word_count(io_files.read_lines_in_splits(spark, root, glob), "line")
    formatted = counts.select(F.concat(F.col("word"), F.lit(": "), F.col("count").cast("string")).alias("text"))
    io_files.write_text_lines(formatted, "text", out_dir, shards)
    back = io_files.read_text(spark, out_dir)
    line = r"^(.*): ([0-9]+)$"
    return back.select(F.regexp_extract("value", line, 1).alias("word"),
                       F.regexp_extract("value", line, 2).cast("long").alias("count"))


def transcript_word_index(spark: SparkSession, root: str, out_dir: str, glob: str = TRANSCRIPT_GLOB) -> DataFrame:
    """A search index: for each lower-cased word and file, the numbers of the lines that hold it.

    Written to ``out_dir``, replacing an earlier run, and read back.
    """
    words = transcript_lines(spark, root, glob).select(
        "path", "line_no", F.explode(F.array_distinct(F.transform(T.ascii_words("line"), F.lower))).alias("word"))
    index = words.groupBy("word", "path").agg(F.sort_array(F.collect_list("line_no")).alias("line_nos"))
    io.write_parquet(index, out_dir)
    return spark.read.parquet(out_dir)


def transcript_word_weights(spark: SparkSession, root: str, glob: str = TRANSCRIPT_GLOB) -> DataFrame:
    """How characteristic each lower-cased word is of each file (tf-idf).

    The weight is the word's share of the file's words times ln(files / files with the word).
    Files without words are left out everywhere.
    """
    ensure_checkpoint_dir(spark)
    words = io_files.read_files(spark, root, glob).select("path", T.ascii_words(io_files.decode_utf8("content")).alias("words"))
    counts = (words.select("path", F.size("words").alias("total"), F.explode("words").alias("word"))
              .groupBy("path", "total", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("count")).checkpoint())
    files = counts.select("path").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    weight = F.col("count") / F.col("total") * F.log(F.lit(float(files)) / F.col("files"))
    return counts.join(spread, "word").select("path", "word", "count", "files", weight.alias("weight"))


class SceneReader:
    """Reads a script from top to bottom and knows the scene and stage direction at each line.

    A blank line ends a scene. A line in square brackets is a direction and holds until the next one or the
    end of the scene. All other lines are dialogue, with the speaker in capitals before ``: ``.
    """

    SCHEMA = "line_no bigint, scene_no bigint, direction string, speaker string, text string"
    #: Unicode's white space; ``str.strip()`` alone would also take the separators U+001C to U+001F.
    SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

    def __call__(self, script: str) -> Iterator[tuple]:
        scene, inside, direction = 0, False, None
        for number, line in enumerate(script.removeprefix("\ufeff").split("\n"), start=1):
            line = line.strip(self.SPACE)
            if not line:
                inside, direction = False, None
                continue
            scene, inside = scene + (not inside), True
            if line[0] == "[" and line[-1] == "]":
                direction = line[1:-1]
                continue
            label, colon, rest = line.partition(": ")
            named = colon and label and all(unicodedata.category(c) == "Lu" for c in label)
            yield number, scene, direction, label if named else None, rest if named else line


def transcript_scenes(spark: SparkSession, root: str, glob: str = TRANSCRIPT_GLOB) -> DataFrame:
    """Every line of dialogue with its scene, the latest stage direction there and the speaker's label."""
    scripts = io_files.read_files(spark, root, glob).select("path", io_files.decode_utf8("content").alias("script"))
    return process_elements(scripts, SceneReader, ["script"], SceneReader.SCHEMA).drop("script")


# --- keyword jobs ---------------------------------------------------------------------

def keyword_lines(spark: SparkSession, root: str, terms: DataFrame, out_dir: str, glob: str = TRANSCRIPT_GLOB) -> DataFrame:
    """Kept lines written to ``out_dir`` as Parquet and read back: path, line_no, line."""
    io.write_parquet(kept_lines(spark, root, terms, glob), out_dir)
    return spark.read.parquet(out_dir).select("path", "line_no", "line")


def keyword_word_count(spark: SparkSession, root: str, terms: DataFrame, out_dir: str,
                       glob: str = TRANSCRIPT_GLOB) -> DataFrame:
    """ASCII word counts over the kept lines, written as a Parquet table and read back."""
    counts = A.word_count(keep_lines(io_files.read_lines_in_splits(spark, root, glob), terms), "line")
    io.write_parquet(counts, out_dir)
    return spark.read.parquet(out_dir).select("word", "count")


def keyword_lower_words(spark: SparkSession, root: str, terms: DataFrame, glob: str = TRANSCRIPT_GLOB) -> DataFrame:
    """Kept lines split at single spaces, pieces lower-cased: path, line_no, position, word."""
    kept = kept_lines(spark, root, terms, glob)
    words = E.explode_positions(kept, T.split_literal("line", " "), "word", ["path", "line_no"])
    return words.select("path", "line_no", "position", F.lower("word").alias("word"))


def keyword_first_token_pairs(spark: SparkSession, root: str, terms: DataFrame, glob: str = TRANSCRIPT_GLOB) -> DataFrame:
    """One (first token, 1) pair per kept line, with its text form, commas kept and removed."""
    pairs = E.map_first_token_pair(kept_lines(spark, root, terms, glob), "line")
    return pairs.select("path", "line_no", "key", "value",
                        E.pair_text("key", "value").alias("tuple_text"),
                        E.pair_text("key", "value", drop_commas=True).alias("flat_text"))


def keyword_whitespace_tokens(spark: SparkSession, root: str, terms: DataFrame, glob: str = TRANSCRIPT_GLOB) -> DataFrame:
    """Whitespace-separated tokens of the kept lines: path, line_no, position, token."""
    return E.flat_map_whitespace(kept_lines(spark, root, terms, glob), "line", ["path", "line_no"], out="token")


class LiteralSplitter:
    """Reusable per-element logic configured once: cut text at a literal delimiter.

    The pieces are a Spark expression, so the same splitter can be applied to any text
    column of any job without Python on the executors.
    """

    def __init__(self, delimiter: str = " "):
        if delimiter == "":
            raise ValueError("the delimiter must not be empty")
        self.delimiter = delimiter

    def pieces(self, text: str | Column) -> Column:
        return T.split_literal(text, self.delimiter)


def keyword_delimiter_words(spark: SparkSession, root: str, terms: DataFrame, delimiter: str = " ",
                            glob: str = TRANSCRIPT_GLOB) -> DataFrame:
    """Kept lines cut at every occurrence of a literal delimiter, empty pieces kept."""
    splitter = LiteralSplitter(delimiter)
    kept = kept_lines(spark, root, terms, glob)
    return E.explode_positions(kept, splitter.pieces("line"), "word", ["path", "line_no"]).select(
        "path", "line_no", "position", "word")


def keyword_window_report(spark: SparkSession, root: str, terms: DataFrame, glob: str = TRANSCRIPT_GLOB) -> DataFrame:
    """Kept lines stamped with processing time, windowed to 30 s, with a per-line report."""
    stamped = windows.stamp_processing_time(kept_lines(spark, root, terms, glob))
    windowed = windows.fixed_windows(stamped, "event_time", WINDOW_SECONDS)
    report = windows.window_report(windowed, "line", "event_time")
    return report.select("path", "line_no", "line", "event_time", "event_micros", "event_text", "window_start",
                         "window_end", "window_max", "report")


class PrefixLines(BatchProcessor):
    """Prefixes each line with ``* process: `` and adds a ``* finish_bundle`` trailer per batch.

    The "resource" is a reusable prefix buffer, opened in ``setup`` and released in
    ``teardown``.
    """

    PREFIX = "* process: "
    TRAILER = "* finish_bundle"
    TRAILER_TIME = datetime(1970, 1, 1, tzinfo=timezone.utc)

    def setup(self) -> None:
        self.prefix = pa.scalar(self.PREFIX)

    def process_batch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        text = pc.binary_join_element_wise(self.prefix, batch.column("line"), "")
        return pa.RecordBatch.from_arrays([text, batch.column("event_time")], names=["text", "event_time"])

    def finish_batch(self) -> list[dict]:
        return [{"text": self.TRAILER, "event_time": self.TRAILER_TIME}]

    def teardown(self) -> None:
        self.prefix = None


def keyword_bundle_processing(spark: SparkSession, root: str, terms: DataFrame, glob: str = TRANSCRIPT_GLOB) -> DataFrame:
    """Kept lines processed in Arrow batches: prefixed lines plus one trailer per batch."""
    stamped = windows.stamp_processing_time(kept_lines(spark, root, terms, glob)).select("line", "event_time")
    return process_batches(stamped, PrefixLines, "text string, event_time timestamp")


def keyword_train_test_split(spark: SparkSession, root: str, terms: DataFrame, out_dir: str,
                             seed: int = DEFAULT_SEED, glob: str = TRANSCRIPT_GLOB) -> DataFrame:
    """Kept lines split 70/30 by an inclusive draw on [0, 100] (train gets 71 of 101 chances),
    independently per line; train and test are written to separate folders and read back."""
    routed = routing.with_split_bucket(kept_lines(spark, root, terms, glob), [70, 30], seed, ["path", "line_no"],
                                       inclusive=True)
    labelled = routed.withColumn("split", F.when(F.col("bucket") == 0, "train").otherwise("test")).drop("bucket")
    routing.write_partitions(labelled, "split", out_dir)
    return spark.read.schema(labelled.schema).parquet(out_dir).select("path", "line_no", "split")


def keyword_exclaim_lines(spark: SparkSession, root: str, terms: DataFrame, glob: str = TRANSCRIPT_GLOB) -> DataFrame:
    """Kept lines matching a whole-line pattern with an exclamation mark: path, line_no, match."""
    kept = kept_lines(spark, root, terms, glob)
    return kept.where(R.matches("line", EXCLAMATION_LINE)).select(
        "path", "line_no", R.match_group("line", EXCLAMATION_LINE, 0).alias("match"))


def replacement_target(terms: DataFrame) -> str:
    """The second term of a keyword list by term_id, first letter upper-cased."""
    rows = terms.orderBy("term_id").select("term").limit(2).collect()
    if len(rows) < 2:
        raise side_inputs.SideInputError("the keyword list needs at least two terms")
    name = rows[1][0]
    return name[:1].upper() + name[1:]


def keyword_name_replace(spark: SparkSession, root: str, terms: DataFrame, replacement: str = REPLACEMENT_NAME,
                         glob: str = TRANSCRIPT_GLOB) -> DataFrame:
    """Every occurrence of a capitalised name in the kept lines replaced, with the count."""
    name = replacement_target(terms)
    kept = kept_lines(spark, root, terms, glob)
    return kept.select("path", "line_no", R.replace_literal_all("line", name, replacement).alias("line"),
                       R.count_literal("line", name).alias("replaced"))


def keyword_regex_split_words(spark: SparkSession, root: str, terms: DataFrame, glob: str = TRANSCRIPT_GLOB) -> DataFrame:
    """Kept lines split on runs of whitespace or commas: path, line_no, position, token."""
    return E.flat_map_regex_split(kept_lines(spark, root, terms, glob), "line", SPLIT_SEPARATORS,
                                  ["path", "line_no"], out="token")

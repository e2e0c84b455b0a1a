"""Batch jobs over the caption feed (``caption_lines``) and its catalogue tables.

Every job takes the session and the folder holding the tables and returns a lazy
DataFrame; jobs whose purpose is to write (Parquet round trip, routed outputs, splits,
quarantine) write under a fresh folder in the shared folder and return what they read
back. Re-delivered caption rows are exact copies of an earlier row; unless a job says
otherwise they count as separate rows (bag semantics).
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import Counter

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.functions import regex as R
from reelspark.functions import text as T
from reelspark.functions import times
from reelspark.operators import aggregate as A
from reelspark.operators import elementwise as E
from reelspark.operators import routing, side_inputs, windows
from reelspark.operators.python_ops import CombineFn, combine_custom as run_combine, map_python
from reelspark.session import new_run_dir
from reelspark.sources import io
from reelspark.sources.files import explode_lines
from reelspark.sources.tables import CAPTION_COLUMNS, captions, read_table, watch_list

cloudpickle.register_pickle_by_value(sys.modules[__name__])


# The two lead characters' names, lower case, fixed in the keyword filter job.
LEAD_NAMES = ("jockkyndskok", "grimnund")

# Caption track languages and the output each is routed to.
LANGUAGE_OUTPUTS = {"en": 0, "es": 1, "fr": 2, "de": 3}

WINDOW_SECONDS = 30
DEFAULT_SEED = 7


# --- reductions -----------------------------------------------------------------------

def combine_globally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text volume of the whole feed in one row: lines with text, characters, longest line."""
    n = F.char_length("text")
    return A.combine_globally(
        captions(spark, data_dir),
        F.count("text").alias("lines"),
        A.sum_or_zero(n).alias("chars"),
        F.max(n).cast("int").alias("longest"),
    )


def combine_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text volume per speaker: rows, characters of non-null texts, longest text."""
    n = F.char_length("text")
    return A.combine_per_key(
        captions(spark, data_dir), "speaker_id",
        F.count(F.lit(1)).alias("lines"),
        A.sum_or_zero(n).alias("chars"),
        F.max(n).cast("int").alias("longest"),
    )


def combine_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each episode's grouped durations reduced to their total, list by list."""
    grouped = A.group_by_key(captions(spark, data_dir), "episode_id", "duration_ms", ["line_no", "line_id"],
                             out="durations")
    summed = A.combine_values(grouped, "durations", F.lit(0).cast("long"),
                              lambda acc, x: acc + F.coalesce(x.cast("long"), F.lit(0).cast("long")),
                              out="total_ms")
    return summed.select("episode_id", "n", F.col("total_ms").cast("long").alias("total_ms"))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts: global, per speaker and per distinct text."""
    return A.count_modes(captions(spark, data_dir), "speaker_id", "text")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without exact duplicate rows."""
    return A.distinct(captions(spark, data_dir).select(*CAPTION_COLUMNS))


def group_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text of each episode in (line_no, line_id) order, nulls and copies kept."""
    return A.group_by_key(captions(spark, data_dir), "episode_id", "text", ["line_no", "line_id"], out="texts")


def group_into_batches(spark: SparkSession, data_dir: str, batch_size: int = 100) -> DataFrame:
    """Each speaker's line ids, in order, cut into batches of ``batch_size``."""
    batches = A.group_into_batches(captions(spark, data_dir), "speaker_id", "line_id", "line_id", batch_size)
    return batches.select("speaker_id", "batch", "size", F.col("values").alias("line_ids"))


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each speaker's most recently spoken line, ties to the greatest line id."""
    return A.latest(captions(spark, data_dir), "speaker_id", "spoken_at", "line_id", ["line_id", "spoken_at", "text"])


def max_duration_per_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest caption duration per episode."""
    return captions(spark, data_dir).groupBy("episode_id").agg(F.max("duration_ms").alias("max_duration_ms"))


def max_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest caption duration of the whole feed in one row (null when none is known)."""
    return captions(spark, data_dir).agg(F.max("duration_ms").alias("max_duration_ms"))


def mean_duration_per_speaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean caption duration per speaker (nulls ignored, zeros counted)."""
    return captions(spark, data_dir).groupBy("speaker_id").agg(F.avg("duration_ms").alias("mean_ms"))


def first_and_shortest_per_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    """First spoken time and shortest duration per episode."""
    return captions(spark, data_dir).groupBy("episode_id").agg(
        F.min("spoken_at").alias("first_spoken_at"), F.min("duration_ms").alias("min_duration_ms"))


def total_duration_per_show(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total caption time per show; 0 where every duration is unknown.

    Captions are summed per episode before the join, so only one row per episode meets
    the episode table.
    """
    per_episode = captions(spark, data_dir).groupBy("episode_id").agg(
        F.sum(F.col("duration_ms").cast("long")).alias("_ms"))
    episodes = read_table(spark, data_dir, "episodes").select("episode_id", "show_id")
    return per_episode.join(episodes, "episode_id").groupBy("show_id").agg(A.sum_or_zero("_ms").alias("total_ms"))


def total_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total caption time of the whole feed in one row; 0 on empty input."""
    return captions(spark, data_dir).agg(A.sum_or_zero("duration_ms").alias("total_ms"))


# --- regex ----------------------------------------------------------------------------

SPEAKER_LABEL = r"([A-Z]+): (.*)"
NUMBER_TOKEN = r"[0-9]+[a-z]*"
CAPITALISED_WORD = r"[A-Z][a-z]+"
CONTRACTION = r"([A-Za-z]+)'([A-Za-z]+)"
WHITESPACE_RUN = r"\s{2,}"


def regex_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines starting with a speaker label: the whole match and every group."""
    cl = captions(spark, data_dir)
    return cl.where(R.matches("text", SPEAKER_LABEL)).select(
        "line_id", R.match_all_groups("text", SPEAKER_LABEL).alias("groups"))


def regex_matches_kv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines starting with a speaker label as (label, rest of line) pairs."""
    cl = captions(spark, data_dir)
    return cl.where(R.matches("text", SPEAKER_LABEL)).select(
        "line_id", R.match_group("text", SPEAKER_LABEL, 1).alias("key"),
        R.match_group("text", SPEAKER_LABEL, 2).alias("value"))


def regex_find(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first number-bearing token of each line; lines without one are dropped."""
    cl = captions(spark, data_dir)
    return cl.where(R.found("text", NUMBER_TOKEN)).select("line_id", R.find_group("text", NUMBER_TOKEN).alias("match"))


def regex_find_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All capitalised ASCII words of each line, in order; [] when none."""
    cl = captions(spark, data_dir)
    matches = F.coalesce(R.find_all("text", CAPITALISED_WORD), F.array().cast("array<string>"))
    return cl.select("line_id", matches.alias("matches"))


def regex_find_kv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contraction as (before apostrophe, after apostrophe), numbered within its line.

    The pattern runs once over each text; the two groups are then read from each short match.
    """
    cl = captions(spark, data_dir).select("line_id", "text")
    found = E.explode_positions(cl, R.find_all("text", CONTRACTION, 0), "match", ["line_id"])
    return found.select("line_id", "position", R.full_match_group("match", CONTRACTION, 1).alias("key"),
                        R.full_match_group("match", CONTRACTION, 2).alias("value"))


def regex_replace_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the first run of two or more whitespace characters collapsed to one space."""
    cl = captions(spark, data_dir).select("line_id", "text")
    return cl.select("line_id", R.replace_first("text", WHITESPACE_RUN, " ").alias("text"))


def to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """(speaker, duration) as ``a,b`` text (nulls as ``null``) and the word list as ``w1|w2``."""
    cl = captions(spark, data_dir).select("line_id", "speaker_id", "duration_ms", "text")
    pair = T.to_text("speaker_id", "duration_ms", delimiter=",", null_text="null")
    words = T.list_to_text(T.split_literal(F.col("text"), " "), "|")
    return cl.select("line_id", pair.alias("pair_text"), words.alias("words_text"))


# --- user Python ----------------------------------------------------------------------

def fold_text(value: str) -> str:
    """Unicode compatibility normalisation (NFKC), full case folding, outer whitespace removed."""
    return unicodedata.normalize("NFKC", value).casefold().strip()


def python_callable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line folded by a user Python function (NFKC, case folding, strip)."""
    cl = captions(spark, data_dir).select("line_id", "text")
    return map_python(cl, fold_text, "text", "folded", "string").select("line_id", "folded")


class WordStats(CombineFn):
    """Distinct lower-cased ASCII words and the most frequent one (ties to the smallest)."""

    _word = re.compile(r"[A-Za-z']+")

    def create_accumulator(self):
        return Counter()

    def add_inputs(self, accumulator, values):
        for text in values:
            if text is not None:
                accumulator.update(w.lower() for w in self._word.findall(text))
        return accumulator

    def merge_accumulators(self, accumulators):
        merged = Counter()
        for acc in accumulators:
            merged.update(acc)
        return merged

    def extract_output(self, accumulator):
        if not accumulator:
            return {"distinct_words": 0, "top_word": None, "top_count": 0}
        word, n = sorted(accumulator.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        return {"distinct_words": len(accumulator), "top_word": word, "top_count": n}


def combine_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per episode, through a user-defined mergeable aggregate: distinct words and top word."""
    cl = captions(spark, data_dir).select("episode_id", "text")
    return run_combine(cl, "episode_id", "text", WordStats(),
                       "episode_id bigint, distinct_words bigint, top_word string, top_count bigint")


# --- top-k and sampling ---------------------------------------------------------------

def top(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` longest-shown lines of each episode (ties to the greater line id)."""
    cl = captions(spark, data_dir).where(F.col("duration_ms").isNotNull())
    ranked = A.top_per_key(cl, "episode_id", [F.col("duration_ms").desc(), F.col("line_id").desc()], n)
    return ranked.select("episode_id", F.col("rank").cast("int"), "line_id", "duration_ms")


def top_global(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` longest-shown lines of the whole feed."""
    cl = captions(spark, data_dir).where(F.col("duration_ms").isNotNull())
    ranked = A.top_global(cl.select("episode_id", "line_id", "duration_ms"),
                          [F.col("duration_ms").desc(), F.col("line_id").desc()], n)
    return ranked.select("episode_id", F.col("rank").cast("int"), "line_id", "duration_ms")


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row as (episode_id, line_id, copy): copies of a line are equal, so a number tells them apart."""
    lines = captions(spark, data_dir).groupBy("line_id").agg(F.min("episode_id").alias("episode_id"),
                                                             F.count(F.lit(1)).alias("n"))
    return lines.select("episode_id", "line_id", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy"))


def _with_text(spark: SparkSession, data_dir: str, picked: DataFrame) -> DataFrame:
    """Add the text of the picked lines only."""
    lines = captions(spark, data_dir).select("line_id", "text").join(picked.select("line_id"), "line_id", "left_semi")
    return picked.join(lines.dropDuplicates(["line_id"]), "line_id").select("episode_id", "line_id", "text")


def sample(spark: SparkSession, data_dir: str, n: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, rows) caption rows per episode, repeatable for a seed however the table is stored.

    A re-delivered copy is a candidate of its own, so every n-subset of an episode's rows is
    equally likely.
    """
    picked = A.sample_per_key(_deliveries(spark, data_dir), "episode_id", n, seed, ["line_id", "copy"])
    return _with_text(spark, data_dir, picked)


def sample_global(spark: SparkSession, data_dir: str, n: int = 100, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, rows) caption rows of the whole feed, repeatable for a seed however the table is stored."""
    return _with_text(spark, data_dir, A.sample_global(_deliveries(spark, data_dir), n, seed, ["line_id", "copy"]))


def top_words(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent ASCII words of the feed (ties to the smaller word)."""
    counts = A.word_count(captions(spark, data_dir).select("text"), "text")
    ranked = A.top_global(counts, [F.col("count").desc(), F.col("word").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "word", "count")


def episode_top_words(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most frequent lower-cased words of each episode."""
    cl = captions(spark, data_dir).select("episode_id", "text")
    counts = A.word_count(cl, "text", keys=["episode_id"], lower=True)
    ranked = A.top_per_key(counts, "episode_id", [F.col("count").desc(), F.col("word").asc()], n)
    return ranked.select("episode_id", F.col("rank").cast("int"), "word", "count")


def show_top_words(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent lower-cased words of each show's captions.

    Words are counted per episode first, so only one row per episode and word meets the
    episode table; the counts are then added up per show and ranked.
    """
    cl = captions(spark, data_dir).select("episode_id", "text")
    per_episode = A.word_count(cl, "text", keys=["episode_id"], lower=True)
    episodes = read_table(spark, data_dir, "episodes").select("episode_id", "show_id")
    per_show = (per_episode.join(episodes, "episode_id")
                .groupBy("show_id", "word").agg(F.sum("count").alias("count")))
    ranked = A.top_per_key(per_show, "show_id", [F.col("count").desc(), F.col("word").asc()], n)
    return ranked.select("show_id", F.col("rank").cast("int"), "word", "count")


def first_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines counted by their first space-separated token."""
    cl = captions(spark, data_dir).where(F.col("text").isNotNull())
    return cl.select(T.first_token("text").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("count"))


def speaker_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per speaker, each line counted once however often it was delivered."""
    lines = captions(spark, data_dir).select("line_id", "speaker_id", "text").distinct()
    return A.word_count(lines, "text", keys=["speaker_id"])


# --- routing --------------------------------------------------------------------------

def partition_by(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route rows to four outputs by language (an unknown language fails the job); each
    output is written to its own folder and the routed rows are read back."""
    out_dir = out_dir or new_run_dir(spark, "partition_by")
    routed = routing.partition_by(captions(spark, data_dir), routing.bucket_from_map("lang", LANGUAGE_OUTPUTS),
                                  len(LANGUAGE_OUTPUTS))
    routing.write_partitions(routed, "bucket", out_dir)
    back = spark.read.schema(routed.schema).parquet(out_dir)
    return back.select("line_id", "lang", "bucket")


def flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caption texts and the lines of every ``.txt`` file in one bag of lines."""
    caption_text = captions(spark, data_dir).select(F.lit("caption").alias("source"), F.col("text").alias("line"))
    files = read_table(spark, data_dir, "script_files").where(F.col("path").endswith(".txt"))
    file_lines = explode_lines(files, keep=()).select(F.lit("file").alias("source"), "line")
    return routing.flatten(caption_text, file_lines)


def reshuffle(spark: SparkSession, data_dir: str, partitions: int = 64) -> DataFrame:
    """The feed spread evenly over ``partitions`` partitions."""
    return routing.reshuffle(captions(spark, data_dir).select(*CAPTION_COLUMNS), partitions)


def caption_train_test_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                             out_dir: str | None = None) -> DataFrame:
    """70/30 train/test split by a seeded draw per line id (copies stay together); the two
    sides are written to separate folders and read back."""
    out_dir = out_dir or new_run_dir(spark, "caption_split")
    routed = routing.with_split_bucket(captions(spark, data_dir), [70, 30], seed, ["line_id"])
    labelled = routed.withColumn("split", F.when(F.col("bucket") == 0, "train").otherwise("test")).drop("bucket")
    routing.write_partitions(labelled, "split", out_dir)
    back = spark.read.schema(labelled.schema).parquet(out_dir)
    return back.select("line_id", "split")


# --- side inputs ----------------------------------------------------------------------

def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines mentioning either lead character, names fixed in the job."""
    return E.filter_contains_any(captions(spark, data_dir), "text", LEAD_NAMES).select(*CAPTION_COLUMNS)


def filter_contains_any(spark: SparkSession, data_dir: str, list_name: str = "mixed") -> DataFrame:
    """Lines whose lower-cased text contains any term of a keyword list."""
    terms = watch_list(spark, data_dir, list_name)
    return side_inputs.contains_semi_join(captions(spark, data_dir), "text", terms).select(*CAPTION_COLUMNS)


def filter_compare(spark: SparkSession, data_dir: str, op: str = ">", bound: int = 4000) -> DataFrame:
    """Lines whose duration compares true against a bound (nulls dropped)."""
    return E.filter_compare(captions(spark, data_dir), "duration_ms", op, bound).select(*CAPTION_COLUMNS)


def filter_side_singleton(spark: SparkSession, data_dir: str, list_name: str = "lead") -> DataFrame:
    """Lines containing the single keyword of a one-row side table."""
    term = side_inputs.singleton(watch_list(spark, data_dir, list_name), "term", f"keyword list {list_name!r}")
    cl = captions(spark, data_dir)
    return cl.where(F.lower("text").contains(F.lit(term))).select(*CAPTION_COLUMNS)


def filter_side_dict(spark: SparkSession, data_dir: str, show_id: int = 101) -> DataFrame:
    """Lines whose speaker belongs to a given show, looked up in the cast table."""
    cast = read_table(spark, data_dir, "characters")
    return side_inputs.filter_by_lookup(captions(spark, data_dir), "speaker_id", cast, "character_id", "show_id",
                                        lambda v: v == F.lit(show_id)).select(*CAPTION_COLUMNS)


def map_side_singleton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each duration as a share of the longest duration in the feed."""
    cl = captions(spark, data_dir)
    with_max = cl.select("line_id", "duration_ms", side_inputs.max_value(cl, "duration_ms").alias("max_duration_ms"))
    top_ms = F.col("max_duration_ms")
    share = F.when(top_ms.isNotNull() & (top_ms != 0), F.col("duration_ms").cast("double") / top_ms.cast("double"))
    return with_max.withColumn("share", share)


def map_side_iter(spark: SparkSession, data_dir: str, list_name: str = "cast") -> DataFrame:
    """For each line, the sorted distinct cast names it mentions."""
    cl = captions(spark, data_dir).select("line_id", "text")
    out = side_inputs.contained_terms(cl, "text", watch_list(spark, data_dir, list_name), "terms")
    return out.select("line_id", "terms")


def map_side_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line with its speaker's caption name, ``UNKNOWN`` when not in the cast table."""
    cl = captions(spark, data_dir).select("line_id", "speaker_id")
    cast = read_table(spark, data_dir, "characters")
    return side_inputs.lookup(cl, "speaker_id", cast, "character_id", "caption_name", default="UNKNOWN").select(
        "line_id", "speaker_id", "caption_name")


def flat_map_side_singleton(spark: SparkSession, data_dir: str, list_name: str = "lead") -> DataFrame:
    """Each lower-cased line cut at every mention of the single keyword of a side table."""
    term = side_inputs.singleton(watch_list(spark, data_dir, list_name), "term", f"keyword list {list_name!r}")
    cl = captions(spark, data_dir).select("line_id", F.lower("text").alias("lc"))
    return E.flat_map_split(cl, "lc", term, keep=["line_id"], out="piece")


def flat_map_side_iter(spark: SparkSession, data_dir: str, list_name: str = "cast") -> DataFrame:
    """(line, cast name) for every distinct cast name a line mentions; copies repeat."""
    cl = captions(spark, data_dir).select("line_id", "text")
    return side_inputs.contains_pairs(cl, F.lower("text"), watch_list(spark, data_dir, list_name),
                                      keep=["line_id"])


def flat_map_side_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each line tagged from the lexicon, one row per word found."""
    cl = captions(spark, data_dir).select("line_id", "text")
    words = E.explode_positions(cl, T.unicode_words("text"), "word", ["line_id"]).withColumn("word", F.lower("word"))
    lexicon = read_table(spark, data_dir, "lexicon")
    return side_inputs.flat_lookup(words, "word", lexicon, "word", "tag").select("line_id", "position", "word", "tag")


def co_group_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per episode, its caption line ids and its transcript file paths side by side."""
    cl = captions(spark, data_dir).select("episode_id", "line_id")
    files = read_table(spark, data_dir, "script_files").select("episode_id", "path")
    return A.co_group_by_key({"line_ids": cl, "paths": files}, "episode_id",
                             {"line_ids": "line_id", "paths": "path"})


# --- element maps ---------------------------------------------------------------------

# Characters trimmed from both ends of a line: space, tab, CR, hyphen and full stop.
TRIM_CHARS = " \t\r-."


def map_args(spark: SparkSession, data_dir: str, chars: str = TRIM_CHARS) -> DataFrame:
    """Each line with a set of characters trimmed from both ends."""
    return E.map_args(captions(spark, data_dir), "text", chars, out="trimmed").select("line_id", "trimmed")


def kv_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (speaker, duration) pairs with key and value exchanged."""
    pairs = captions(spark, data_dir).select(F.col("speaker_id").alias("key"), F.col("duration_ms").alias("value"))
    return E.kv_swap(pairs)


def values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value of each (speaker, duration) pair."""
    pairs = captions(spark, data_dir).select(F.col("speaker_id").alias("key"), F.col("duration_ms").alias("value"))
    return E.values(pairs)


def keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key of each (speaker, duration) pair."""
    pairs = captions(spark, data_dir).select(F.col("speaker_id").alias("key"), F.col("duration_ms").alias("value"))
    return E.keys(pairs)


def flat_map_args(spark: SparkSession, data_dir: str, delimiter: str = ", ") -> DataFrame:
    """Each line split on a literal delimiter, one row per piece."""
    return E.flat_map_split(captions(spark, data_dir), "text", delimiter, keep=["line_id"], out="piece")


# --- Parquet --------------------------------------------------------------------------

def parquet_io(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feed as Parquet partitioned by language (replacing any earlier run) and
    read it back with the original schema."""
    out_dir = out_dir or new_run_dir(spark, "captions_parquet")
    cl = captions(spark, data_dir).select(*CAPTION_COLUMNS)
    io.write_parquet(cl, out_dir, partition_by=["lang"])
    return io.read_parquet(spark, out_dir, like=cl)


# --- event time and windows -----------------------------------------------------------

def with_timestamps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Event time = the episode's air time + the line's cue offset.

    Every row is classified in one pass and written under ``out_dir``: rows with a valid
    cue to ``quarantined=false`` with their event time, rows with a null, empty or
    malformed cue to ``quarantined=true`` with their line id and cue. The valid rows are
    read back.
    """
    out_dir = out_dir or new_run_dir(spark, "cue_times")
    cl = captions(spark, data_dir).select("line_id", "episode_id", "cue")
    checked = cl.withColumn("_ms", times.cue_offset_millis("cue"))
    episodes = read_table(spark, data_dir, "episodes").select("episode_id", "aired_at")
    timed = (checked.join(episodes, "episode_id", "left")
             .select("line_id", "cue",
                     F.when(F.col("_ms").isNotNull(), windows.timestamp_from_offset("aired_at", F.col("_ms")))
                     .alias("event_time"),
                     F.col("_ms").isNull().alias("quarantined")))
    timed.write.mode("overwrite").partitionBy("quarantined").parquet(out_dir)
    back = spark.read.schema(timed.schema).parquet(out_dir)
    return back.where(~F.col("quarantined")).select("line_id", "cue", "event_time")


def fixed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line with a spoken time in its 30-second window."""
    cl = captions(spark, data_dir).select("line_id", "spoken_at")
    w = windows.fixed_windows(cl, "spoken_at", WINDOW_SECONDS)
    return w.select("line_id", "spoken_at", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"))


def global_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed lines returned to the global window, counted per speaker over all time."""
    windowed = windows.assign_windows(captions(spark, data_dir).select("speaker_id", "spoken_at"), "spoken_at",
                                      WINDOW_SECONDS)
    return windows.global_window(windowed).groupBy("speaker_id").agg(F.count(F.lit(1)).alias("lines"))


def reify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's text, event time and window packed into one struct."""
    cl = captions(spark, data_dir).select("line_id", "text", "spoken_at")
    w = windows.fixed_windows(cl, "spoken_at", WINDOW_SECONDS)
    return windows.reify(w, ["text"], "spoken_at", keep=["line_id"])


def line_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's event time in several forms, its window and a text report."""
    cl = captions(spark, data_dir).select("line_id", "text", "spoken_at")
    w = windows.window_report(windows.fixed_windows(cl, "spoken_at", WINDOW_SECONDS), "text", "spoken_at")
    return w.select("line_id", "event_micros", "event_text", "window_start", "window_end", "window_max", "report")


def busy_windows(spark: SparkSession, data_dir: str, tasks: int) -> list[int]:
    """Starts (microseconds) of the windows that hold more than one task's share of the feed; fewer than ``tasks``."""
    spoken = windows.fixed_windows(captions(spark, data_dir).select("spoken_at"), "spoken_at", WINDOW_SECONDS)
    sizes = spoken.groupBy(F.unix_micros("window.start").alias("start")).count()
    share = sizes.agg(F.sum("count") / tasks).scalar()
    return [r["start"] for r in sizes.where(F.col("count") > share).collect()]


def windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per 30-second window, each line counted once.

    The texts of a window are gathered in one task and split into words there, as words with their
    windows take far more room than texts. A busy window stays spread over all tasks, and only the
    counts of its words are gathered.
    """
    # counting right where texts are split takes more room in a task, so there are twice as many tasks
    tasks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = (captions(spark, data_dir).where(F.col("spoken_at").isNotNull() & F.col("text").isNotNull())
             .select("line_id", "spoken_at", "text").distinct())
    w = windows.fixed_windows(lines, "spoken_at", WINDOW_SECONDS).select(F.col("window.start").alias("window_start"), "text")
    busy = busy_windows(spark, data_dir, tasks)
    is_busy = F.unix_micros("window_start").isin(busy)
    counts = A.word_count(w.where(~is_busy).repartition(tasks, "window_start"), "text", keys=["window_start"])
    if busy:
        counts = counts.union(A.word_count(w.where(is_busy), "text", keys=["window_start"]))
    end = F.col("window_start") + F.make_dt_interval(secs=F.lit(WINDOW_SECONDS))
    return counts.select("window_start", end.alias("window_end"), "word", "count")

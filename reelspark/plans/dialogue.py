"""Jobs that tell how people speak in the caption feed: a clean table by day, turns, mentions,
words of the week, how late captions come and how far they follow the aired script.

A line that the feed delivered more than once counts as one line in all of them; its copies are
equal in every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.functions import text as T
from reelspark.functions import times
from reelspark.operators import side_inputs, windows
from reelspark.operators.aggregate import top_per_key
from reelspark.session import new_run_dir
from reelspark.sources.files import decode_utf8
from reelspark.sources.tables import captions, read_table


def caption_feed_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The feed as a clean table by UTC day, with event time, show title and speaker name.

    A line without a spoken time takes its episode's air time plus its cue. Lines without text or
    time are set aside. Both tables are written in one pass under ``out_dir``, replacing an
    earlier run: clean lines in ``quarantined=false``, by day, and the others in
    ``quarantined=true``. The clean lines are read back.
    """
    out_dir = out_dir or new_run_dir(spark, "clean_captions")
    lines = captions(spark, data_dir).select("line_id", "episode_id", "line_no", "speaker_id", "text", "cue", "spoken_at")
    episodes = read_table(spark, data_dir, "episodes").select("episode_id", "show_id", "aired_at")
    named = lines.distinct().join(episodes, "episode_id", "left")
    named = side_inputs.lookup(named, "show_id", read_table(spark, data_dir, "shows"), "show_id", "title", out="show_title")
    named = side_inputs.lookup(named, "speaker_id", read_table(spark, data_dir, "characters"), "character_id", "name",
                               out="speaker_name")
    cue_time = windows.timestamp_from_offset("aired_at", times.cue_offset_millis("cue"))
    timed = named.withColumn("event_time", F.coalesce("spoken_at", cue_time))
    usable = F.col("text").isNotNull() & F.col("event_time").isNotNull()
    table = timed.select("line_id", "episode_id", "line_no", "show_title", "speaker_name", "event_time",
                         F.when(usable, times.utc_date("event_time")).alias("day"), "text", (~usable).alias("quarantined"))
    # gathers the rows of a day into few files; a day too large for one task is split
    table.hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("quarantined", "day").parquet(out_dir)
    back = spark.read.schema(table.schema).parquet(out_dir).where(~F.col("quarantined"))
    return back.select(*[c for c in table.columns if c != "quarantined"])


def speaker_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each speaker and each other character of the show, how many lines mention them.

    A line mentions a character if its lower-cased text contains the lower-cased caption name.
    Only the ids of mentions are shuffled, not the texts.
    """
    lines = (captions(spark, data_dir).where(F.col("speaker_id").isNotNull() & F.col("text").isNotNull())
             .select("line_id", "episode_id", "speaker_id", F.lower("text").alias("said")))
    episodes = read_table(spark, data_dir, "episodes").select("episode_id", "show_id")
    cast = read_table(spark, data_dir, "characters").select(
        "show_id", F.col("character_id").alias("mentioned_id"), F.lower("caption_name").alias("name"))
    # each episode with its cast in one array, so that a text is joined once
    casts = cast.where(F.col("show_id").isNotNull()).groupBy("show_id").agg(F.collect_list(F.struct("mentioned_id", "name")).alias("cast"))
    heard = F.filter("cast", lambda c: F.col("said").contains(c["name"]) & (c["mentioned_id"] != F.col("speaker_id")))
    mentions = (lines.join(episodes, "episode_id").join(casts, "show_id")
                .select("line_id", "speaker_id", F.explode(heard["mentioned_id"]).alias("mentioned_id")))
    return mentions.distinct().groupBy("speaker_id", "mentioned_id").agg(F.count(F.lit(1)).alias("lines"))


def normal_form(text: str | Column) -> Column:
    """The lower-cased words of a text with single spaces between them; null for a null text."""
    return F.lower(F.array_join(T.ascii_words(text), " "))


def caption_transcript_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per episode with an aired script, the share of caption lines that also stand in the script.

    Lines are compared by their words alone, at any position. Captions without words do not count.
    """
    said = (captions(spark, data_dir).select("line_id", "episode_id", normal_form("text").alias("said"))
            .where(F.col("said") != "").distinct())
    scripts = read_table(spark, data_dir, "aired_scripts")
    written = (scripts.select("episode_id", F.explode(F.split(decode_utf8("content"), "\n")).alias("line"))
               .select("episode_id", normal_form("line").alias("said")).distinct().withColumn("found", F.lit(1)))
    return (said.join(scripts.select("episode_id"), "episode_id", "left_semi").join(written, ["episode_id", "said"], "left")
            .groupBy("episode_id").agg(F.count(F.lit(1)).alias("lines"), F.count("found").alias("matched"))
            .withColumn("share", F.col("matched") / F.col("lines")))


def speaker_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring lines of one speaker merged into turns, with lines, words and time on screen.

    A line without a speaker ends the turn before it. The rows are shuffled once, by episode, and
    without their texts.
    """
    lines = (captions(spark, data_dir)
             .select("line_id", "episode_id", "line_no", "speaker_id",
                     F.size(T.ascii_words(F.coalesce("text", F.lit("")))).alias("words"),
                     F.coalesce("duration_ms", F.lit(0)).alias("duration_ms"))
             .repartition("episode_id").distinct())
    order = Window.partitionBy("episode_id").orderBy("line_no", "line_id")
    starts = F.col("speaker_id").isNotNull() & ~F.col("speaker_id").eqNullSafe(F.lag("speaker_id").over(order))
    numbered = (lines.withColumn("starts", starts.cast("long"))
                .withColumn("turn_no", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.where(F.col("speaker_id").isNotNull()).groupBy("episode_id", "turn_no", "speaker_id")
            .agg(F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"),
                 F.count(F.lit(1)).alias("lines"), F.sum("words").alias("words"), F.sum("duration_ms").alias("on_screen_ms")))


def caption_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per show and UTC day, how long after being spoken the captions arrived: median, 95th percentile and worst.

    Both percentiles are delays of real lines: the least one that half, or 95 %, of the lines do not
    exceed. They are read off a count per delay, so a busy day is sorted, not held in memory.
    """
    lines = captions(spark, data_dir).where(F.col("spoken_at").isNotNull()).select("line_id", "episode_id", "spoken_at", "received_at")
    micros = F.unix_micros("received_at") - F.unix_micros("spoken_at")
    episodes = read_table(spark, data_dir, "episodes").select("episode_id", "show_id")
    counts = (lines.distinct().select("episode_id", times.utc_date("spoken_at").alias("day"), F.floor(micros / 1000).alias("ms"))
              .join(episodes, "episode_id", "left").groupBy("show_id", "day", "ms").agg(F.count(F.lit(1)).alias("n")))
    group = Window.partitionBy("show_id", "day")
    reached = counts.withColumns({"upto": F.sum("n").over(group.orderBy("ms")), "all": F.sum("n").over(group)})
    return reached.groupBy("show_id", "day").agg(
        F.sum("n").alias("lines"), F.min(F.when(F.col("upto") * 100 >= F.col("all") * 50, F.col("ms"))).alias("median_ms"),
        F.min(F.when(F.col("upto") * 100 >= F.col("all") * 95, F.col("ms"))).alias("p95_ms"), F.max("ms").alias("max_ms"))


def trending_words(spark: SparkSession, data_dir: str, most: int = 20) -> DataFrame:
    """Per week, the words that far more lines contain than in all weeks before.

    The score is a log-likelihood ratio: how unlikely the counts of the week and of the time before
    would be if the word were equally common in both. Weeks start on Monday, UTC; the first has nothing to compare with.
    """
    lines = (captions(spark, data_dir).where(F.col("text").isNotNull() & F.col("spoken_at").isNotNull())
             .select("line_id", F.trunc(times.utc_date("spoken_at"), "week").alias("week"), "text").distinct())
    words = F.array_distinct(F.transform(T.ascii_words("text"), F.lower))
    used = lines.select("week", F.explode(words).alias("word")).groupBy("week", "word").agg(F.count(F.lit(1)).alias("lines"))
    # one row per week, so the window over all of them is small
    earlier = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    weeks = lines.groupBy("week").agg(F.count(F.lit(1)).alias("all")).withColumn("all_before", F.sum("all").over(earlier))
    before = Window.partitionBy("word").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    rated = (used.withColumn("lines_before", F.coalesce(F.sum("lines").over(before), F.lit(0)))
             .join(weeks.where("all_before > 0"), "week").where("lines / all > lines_before / all_before"))
    expected = "(lines + lines_before) / (all + all_before)"
    score = F.expr(f"2 * (lines * ln(lines / (all * {expected})) + if(lines_before = 0, 0.0D,"
                   f" lines_before * ln(lines_before / (all_before * {expected}))))")
    top = top_per_key(rated.withColumn("score", score), "week", [F.col("score").desc(), F.col("word")], most)
    return top.select("week", "rank", "word", "lines", "lines_before", "score")

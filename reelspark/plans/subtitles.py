"""Jobs that put captions and scripts in time: subtitle files, and the air time of script lines.

A line that the feed delivered more than once counts as one line.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.functions import text as T
from reelspark.functions import times
from reelspark.plans.dialogue import normal_form
from reelspark.session import ensure_checkpoint_dir, new_run_dir
from reelspark.sources.files import decode_utf8, write_file_per_row
from reelspark.sources.tables import captions, read_table


def clock_text(millis: str | Column) -> Column:
    """Milliseconds as ``HH:MM:SS,mmm``, with more hour digits from 100 hours."""
    ms = F.col(millis) if isinstance(millis, str) else millis
    seconds = F.floor(ms / 1000)
    hours, minutes = F.floor(seconds / 3600), F.floor(seconds / 60) % 60
    return F.concat(F.when(hours < 10, "0").otherwise(""), hours.cast("string"), F.lit(":"), F.lpad(minutes.cast("string"), 2, "0"), F.lit(":"),
                    F.lpad((seconds % 60).cast("string"), 2, "0"), F.lit(","), F.lpad((ms % 1000).cast("string"), 3, "0"))


def caption_subtitle_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The feed as SubRip files: episode_id, lang, number of subtitles and content, a row per file.

    A line starts at its cue or, without a valid one, at its spoken time after the episode's air
    time. It ends after its duration; if that is unknown, where the next line starts. Lines without
    text or start, and those before the air time, are set aside. Under ``out_dir``, an earlier run's
    output is replaced: the one file in ``files/episode_id=<id>/lang=<lang>`` is the subtitle file,
    and the table ``set_aside`` holds the other lines. A file is as long as its episode, however
    large the feed.
    """
    out_dir = out_dir or new_run_dir(spark, "subtitles")
    ensure_checkpoint_dir(spark)
    lines = captions(spark, data_dir).select("line_id", "episode_id", "lang", "line_no", "text", "cue", "spoken_at", "duration_ms")
    episodes = read_table(spark, data_dir, "episodes").select("episode_id", "aired_at")
    spoken = F.floor((F.unix_micros("spoken_at") - F.unix_micros("aired_at")) / 1000)
    start = F.coalesce(times.cue_offset_millis("cue"), spoken)
    usable = F.coalesce(F.col("text").rlike(T.WHITESPACE_TOKEN) & (start >= 0), F.lit(False))
    timed = ["line_id", "episode_id", "lang", "line_no", F.array_join(T.whitespace_tokens("text"), " ").alias("text"),
             start.alias("start"), "duration_ms"]
    # few lines are set aside: copies are sought among those alone
    (lines.join(episodes, "episode_id", "left").where(~usable).distinct().select(*timed)
     .write.mode("overwrite").parquet(f"{out_dir}/set_aside"))

    order = Window.partitionBy("episode_id", "lang").orderBy("start", "line_no", "line_id")
    end = (F.when(F.col("duration_ms") >= 0, F.col("start") + F.col("duration_ms"))
           .otherwise(F.coalesce(F.lead("start").over(order), "start")))
    # copies, air times and files all need the lines of an episode together: one shuffle serves them
    numbered = (lines.repartition("episode_id").distinct().join(episodes, "episode_id", "left").where(usable).select(*timed)
                .withColumns({"number": F.row_number().over(order), "end": end}))
    block = F.concat_ws("\n", "number", F.concat(clock_text("start"), F.lit(" --> "), clock_text("end")), "text", F.lit("\n"))
    files = (numbered.select("episode_id", "lang", F.struct("number", block.alias("block")).alias("numbered")).groupBy("episode_id", "lang")
             .agg(F.count(F.lit(1)).alias("subtitles"), F.sort_array(F.collect_list("numbered")).alias("blocks"))
             .select("episode_id", "lang", "subtitles", F.array_join("blocks.block", "").alias("content")).checkpoint())
    write_file_per_row(files, ["episode_id", "lang"], "content", f"{out_dir}/files")
    return files


def align(script: np.ndarray, said: np.ndarray) -> np.ndarray:
    """For each item of ``script``, the place of its equal in ``said``, or -1.

    Pairs never cross and are as many as possible; among such alignments, earlier items take the
    earliest places. Keeps one bit per pair of items that occur on both sides.
    """
    places = np.full(len(script), -1)
    rows, columns = np.flatnonzero(np.isin(script, said)), np.flatnonzero(np.isin(said, script))
    a, b = script[rows], said[columns]
    # most[j]: the most pairs between the items of a from i on and those of b from j on
    most = np.zeros(len(b) + 1, dtype=np.int64)
    drops = np.zeros((len(a), (len(b) + 7) // 8), dtype=np.uint8)
    for i in range(len(a) - 1, -1, -1):
        drops[i] = np.packbits(most[:-1] > most[1:])
        paired = np.where(b == a[i], most[1:] + 1, most[:-1])
        most[:-1] = np.maximum.accumulate(np.maximum(paired, most[:-1])[::-1])[::-1]
    start, left = 0, most[0]
    for i in range(len(a)):
        if not left:
            break
        drop = np.unpackbits(drops[i], count=len(b)).astype(np.int64)
        after = drop[::-1].cumsum()[::-1] - drop  # the most pairs of later items beyond each place
        fits = np.flatnonzero((b[start:] == a[i]) & (after[start:] == left - 1))
        if len(fits):
            start += fits[0]
            places[rows[i]] = columns[start]
            start, left = start + 1, left - 1
    return places


def _time_lines(script: pd.DataFrame, said: pd.DataFrame) -> pd.DataFrame:
    """Add the id and time of the paired caption to the lines of one script; copies of a caption count once."""
    script, said = script.sort_values("line_no"), said.drop_duplicates().sort_values(["line_no", "line_id"])
    codes = pd.factorize(pd.concat([script["said"], said["said"]]))[0]
    places = align(codes[: len(script)], codes[len(script):])
    paired = said[["line_id", "spoken_at"]].reset_index(drop=True).reindex(places)
    return pd.DataFrame({"path": script["path"].to_numpy(), "line_no": script["line_no"].to_numpy(),
                         "line_id": paired["line_id"].astype("Int64").array, "spoken_at": paired["spoken_at"].array})


def script_line_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The caption that speaks each line of an aired script, and when: path, line_no, line_id, spoken_at.

    Each script is aligned with the captions of its episode by the words of the lines, in order and
    with as many pairs as possible. Lines without words are left out; unpaired ones have nulls. One
    task aligns a script, which is as long as its episode; captions that are not in it stay out.
    Copies of a caption are dropped there, so that the feed is not shuffled just to find them.
    """
    scripts = read_table(spark, data_dir, "aired_scripts")
    written = (scripts.select("path", "episode_id", F.posexplode(F.split(decode_utf8("content"), "\n")).alias("at", "line"))
               .select("path", "episode_id", (F.col("at") + 1).cast("long").alias("line_no"), normal_form("line").alias("said"))
               .where("said <> ''"))
    lines = (captions(spark, data_dir).select("line_id", "episode_id", "line_no", "spoken_at", normal_form("text").alias("said"))
             .where("said <> ''"))
    said = lines.join(written.select(F.col("path").alias("script"), "episode_id", "said").distinct(), ["episode_id", "said"])
    return written.drop("episode_id").groupBy("path").cogroup(said.groupBy("script")).applyInPandas(
        _time_lines, "path string, line_no long, line_id long, spoken_at timestamp")

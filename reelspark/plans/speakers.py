"""A model that names the speaker of a caption line by its show and its words.

It is naive Bayes over tables, so training and guessing are joins and sums: the words of a line
weigh in by how much more often a speaker uses them than the whole show does. Only words that set
speakers apart are kept. A show whose words do not help goes by its most frequent speaker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.functions.draws import bucket_by_weights
from reelspark.session import ensure_checkpoint_dir, new_run_dir
from reelspark.sources.tables import captions, read_table

#: Stage directions and songs start with one of these after white space.
NOT_SPEECH = r"(?U)\A[\s\x1c-\x1f]*[\[♪]"
#: A word, with the colon that makes it a speaker label.
MODEL_WORD = r"(?U)[\p{L}']+:?"
#: How many lines' worth of the show's own habits each speaker starts with.
PRIOR_LINES = 1.0


def line_words(lines: DataFrame) -> DataFrame:
    """The different lower-cased words of each line, one per row, with the columns of ``lines``."""
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(MODEL_WORD), 0), F.lower))
    return lines.withColumn("word", F.explode(words)).drop("text")


def train_speaker_model(lines: DataFrame, out_dir: str) -> None:
    """Learn from ``lines`` (line_id, show_id, speaker_id, text) and write the model's tables.

    ``cast``: per show, its lines and those of each speaker. ``words``: the words that set the
    speakers of a show apart, with the lines of each speaker that hold them. ``shows``: how many lines
    the words alone, and the most frequent speaker alone, got right, each line judged by a model
    that leaves it out. An earlier model in ``out_dir`` is replaced.
    """
    spark = lines.sparkSession

    def by_speaker(counts: DataFrame, *key: str) -> DataFrame:
        return counts.groupBy(*key).agg(F.sum("n").alias("lines"), F.array_sort(F.collect_list(F.struct("speaker_id", "n"))).alias("speakers"))

    known = lines.where(F.col("show_id").isNotNull())
    spoken = known.groupBy("show_id", "speaker_id").agg(F.count(F.lit(1)).alias("n"))
    by_speaker(spoken, "show_id").write.mode("overwrite").parquet(f"{out_dir}/cast")
    cast = spark.read.parquet(f"{out_dir}/cast")

    used = by_speaker(line_words(known).groupBy("show_id", "word", "speaker_id").agg(F.count(F.lit(1)).alias("n")), "show_id", "word")
    shares = cast.select("show_id", F.col("lines").alias("all"), F.map_from_entries("speakers").alias("said"))
    # twice the log-likelihood ratio: about the number of other speakers if all use the word alike
    surprise = F.aggregate("speakers", F.lit(0.0), lambda total, s: total + 2 * s["n"] * F.log(
        s["n"] * F.col("all") / (F.col("lines") * F.element_at("said", s["speaker_id"]))))
    others = F.size("said") - 1
    telling = (used.where("lines > 1").join(shares, "show_id").where(surprise > others + 4 * F.sqrt(2 * others))
               .select("show_id", "word", (F.col("lines") / F.col("all")).alias("share"), "speakers"))
    telling.write.mode("overwrite").parquet(f"{out_dir}/words")

    judged = _rate(known, cast, spark.read.parquet(f"{out_dir}/words"), leave_out=True)
    by_words, by_count = F.col("by_words") == F.col("speaker_id"), F.col("by_count") == F.col("speaker_id")
    (judged.groupBy("show_id").agg(F.count_if(by_words & ~by_count).alias("words_right"), F.count_if(by_count & ~by_words).alias("count_right"))
     .write.mode("overwrite").parquet(f"{out_dir}/shows"))


def _rate(lines: DataFrame, cast: DataFrame, words: DataFrame, leave_out: bool = False) -> DataFrame:
    """Add the likeliest speaker by words and the most frequent one; ties go to the lowest id.

    With ``leave_out``, each line is first taken out of the counts of its own speaker.
    """
    found = (line_words(lines.select("line_id", "show_id", "text")).join(words, ["show_id", "word"])
             .groupBy("line_id").agg(F.count(F.lit(1)).alias("known"), F.flatten(F.collect_list(F.transform(
                 "speakers", lambda s: F.struct(s["speaker_id"].alias("id"), s["n"].alias("n"), F.col("share").alias("share"))))).alias("uses")))
    joined = lines.drop("text").join(found, "line_id", "left").join(cast, "show_id", "left")

    def rating(s):
        own = F.when(F.col("speaker_id") == s["speaker_id"], 1).otherwise(0) if leave_out else F.lit(0)
        unseen = F.log(F.lit(PRIOR_LINES) / (s["n"] - own + PRIOR_LINES))
        seen = F.aggregate(F.filter("uses", lambda u: u["id"] == s["speaker_id"]), F.lit(0.0),
                           lambda total, u: total + F.log(1 + (u["n"] - own) / (PRIOR_LINES * u["share"])))
        rated = F.log(s["n"] - own + 1e-9) + F.coalesce(F.col("known") * unseen + seen, F.lit(0.0))
        return F.struct(rated.alias("score"), (-s["speaker_id"]).alias("id"))

    frequent = F.array_max(F.transform("speakers", lambda s: F.struct(s["n"], (-s["speaker_id"]).alias("id"))))
    by_count = -frequent["id"]
    by_words = F.when(F.col("known").isNull(), by_count).otherwise(-F.array_max(F.transform("speakers", rating))["id"])
    return joined.select(*[c for c in lines.columns if c != "text"], by_words.alias("by_words"), by_count.alias("by_count"))


def guess_speakers(lines: DataFrame, model_dir: str) -> DataFrame:
    """Add ``guess`` to ``lines`` (line_id, show_id, text and others), whose text is left out.

    Words count only in shows where they were right clearly more often than the most frequent
    speaker. Lines of a show that the model does not know get the most frequent speaker of all.
    """
    spark = lines.sparkSession
    cast, words, shows = (spark.read.parquet(f"{model_dir}/{name}") for name in ("cast", "words", "shows"))
    helps = F.col("words_right") - F.col("count_right") > 2 * F.sqrt(F.col("words_right") + F.col("count_right"))
    anyone = (cast.select(F.inline("speakers")).groupBy("speaker_id").agg(F.sum("n").alias("n"))
              .agg(F.max_by("speaker_id", F.struct("n", -F.col("speaker_id")))).scalar())
    rated = _rate(lines, cast, words).join(shows.where(helps).select("show_id", F.lit(True).alias("helps")), "show_id", "left")
    guess = F.coalesce(F.when(F.col("helps"), F.col("by_words")).otherwise(F.col("by_count")), anyone)
    return rated.select(*[c for c in lines.columns if c != "text"], guess.alias("guess"))


def speaker_guess_model(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 11) -> DataFrame:
    """Guess the speaker of every spoken caption line: line_id, split, speaker_id, guess.

    70 % of the lines with a speaker train the model, the others (``test``) judge it; lines without
    one are ``open``. The model is kept in ``out_dir/model`` and the share of test lines guessed right in
    ``out_dir/accuracy``; both replace those of an earlier run.
    """
    out_dir = out_dir or new_run_dir(spark, "speaker_model")
    ensure_checkpoint_dir(spark)
    spoken = captions(spark, data_dir).select("line_id", "episode_id", "speaker_id", "text").where(~F.col("text").rlike(NOT_SPEECH)).distinct()
    drawn = F.when(bucket_by_weights([70, 30], seed, "line_id") == 0, "train").otherwise("test")
    split = F.when(F.col("speaker_id").isNull(), "open").otherwise(drawn)
    lines = (spoken.join(read_table(spark, data_dir, "episodes").select("episode_id", "show_id"), "episode_id", "left")
             .select("line_id", "show_id", "speaker_id", "text", split.alias("split")).checkpoint())
    train_speaker_model(lines.where("split = 'train'").drop("split"), f"{out_dir}/model")
    guessed = guess_speakers(lines, f"{out_dir}/model").select("line_id", "split", "speaker_id", "guess").checkpoint()
    right = F.avg((F.col("guess") == F.col("speaker_id")).cast("double"))
    (guessed.where("split = 'test'").agg(F.count(F.lit(1)).alias("lines"), right.alias("share_right"))
     .write.mode("overwrite").parquet(f"{out_dir}/accuracy"))
    return guessed

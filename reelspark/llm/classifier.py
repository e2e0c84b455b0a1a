"""A quality classifier over document statistics: random Fourier features, ridge regression, calibration.

Random cosines of the statistics approximate a Gaussian kernel, so a linear model on them can follow
curved borders. The model is fitted exactly: every task adds up the normal equations of its rows,
whose size does not depend on the number of rows, and only their sum reaches the driver. A part of
the labelled rows is kept back to turn raw scores into probabilities by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.quality import text_statistics
from reelspark.llm.text import words
from reelspark.session import ensure_checkpoint_dir
from reelspark.sources.tables import read_table

#: What the model sees of a document. Counts are taken as logarithms, everything else as shares.
STATISTICS: dict[str, str] = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "line_repeat_share": "n_dup_lines / greatest(n_lines, 1)",
    "different_share": "n_different / greatest(n_words, 1)",
    "word_length": "ln(1 + word_chars / greatest(n_words, 1))",
    "line_length": "ln(1 + n_words / greatest(n_lines, 1))",
    "length": "ln(1 + n_words)",
}

#: Number of cosines, the kernel's width in standard deviations, and the ridge penalty per row.
COSINES, WIDTH, PENALTY = 256, 2.0, 1e-6
#: Score from which a document counts as good.
GOOD = 0.7


@dataclass(frozen=True)
class Model:
    """Centre and scale of the statistics, the random cosines, their weights, and the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def cosines(self, statistics: np.ndarray) -> np.ndarray:
        """The random features of each row, and a constant."""
        values = np.clip((statistics - self.centre) / self.scale, -5, 5)  # far outliers look alike
        waves = np.cos(values @ self.directions + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.column_stack([waves, np.ones(len(values))])

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.cosines(statistics) @ self.weights, -1, 2)

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Probabilities; a thousandth follows the raw score, so that equal steps of the curve keep their order."""
        raw = self.raw_scores(statistics)
        return 0.999 * np.interp(raw, self.raw, self.calibrated) + 0.001 * (raw + 1) / 3


def document_statistics(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The id and ``statistics``, an array, of every document; a null text counts as empty."""
    different = F.size(F.array_distinct(words(F.lower("text")))).alias("n_different")
    counted = text_statistics(docs.select(id_col, "text", different))
    return counted.select(id_col, F.array(*[F.expr(f"CAST({s} AS DOUBLE)") for s in STATISTICS.values()]).alias("statistics"))


def _stacked(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float) if len(column) else np.zeros((0, len(STATISTICS)))


def normal_equations(rows: DataFrame, model: Model) -> np.ndarray:
    """Sums of products of all random features with each other and, in the last column, with the label."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((COSINES + 1, COSINES + 2))
        for batch in batches:
            x = model.cosines(_stacked(batch["statistics"]))
            total += x.T @ np.column_stack([x, batch["good"]])
        yield pd.DataFrame({"row": range(len(total)), "sums": list(total)})

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": parts["row"][:1], "sums": [np.sum(np.stack(parts["sums"].to_numpy()), axis=0)]})

    schema = "row int, sums array<double>"
    sums = rows.select("statistics", "good").mapInPandas(add_up, schema).groupBy("row").applyInPandas(merge, schema)
    return np.array([r["sums"] for r in sorted(sums.collect())]).reshape(-1, COSINES + 2)


def fit(labelled: DataFrame, seed: int = 11) -> Model | None:
    """Fit the model to rows with ``statistics`` and ``good`` (1 or 0); without rows there is none.

    Four fifths of the rows, by hash, fit the weights and the rest calibrates them. ``labelled`` is
    read a few times, so pass a checkpointed table.
    """
    part = F.pmod(F.xxhash64(F.lit(seed), "statistics"), F.lit(5))
    size = len(STATISTICS)
    measures = labelled.agg(F.count(F.lit(1)), *[f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    if not measures[0]:
        return None
    draw = np.random.default_rng(seed)
    model = Model(np.array(measures[1: size + 1]), np.maximum(measures[size + 1:], 1e-6), draw.normal(size=(size, COSINES)) / WIDTH,
                  draw.uniform(0, 2 * np.pi, COSINES), np.zeros(COSINES + 1), np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    sums = normal_equations(labelled.where(part > 0), model)
    rows = max(sums[-1, -2], 1.0)  # the constant's product with itself counts the rows
    weights = np.linalg.solve(sums[:, :-1] + PENALTY * rows * np.eye(COSINES + 1), sums[:, -1])
    model = replace(model, weights=weights)

    raw = F.pandas_udf(lambda s, m=model: pd.Series(m.raw_scores(_stacked(s))), "double")
    # raw scores lie in -1 to 2, so there are 3001 steps at most, however many rows
    steps = (labelled.where(part == 0).select(F.round(raw("statistics"), 3).alias("raw"), "good").groupBy("raw")
             .agg(F.avg("good").alias("good"), F.count(F.lit(1)).cast("double").alias("rows")).checkpoint())
    if steps.isEmpty():
        return model
    curve = IsotonicRegression(featuresCol="raw", labelCol="good", weightCol="rows").fit(steps)
    return replace(model, raw=curve.boundaries.toArray(), calibrated=curve.predictions.toArray())


def score_documents(docs: DataFrame, labels: DataFrame, learn: Column | None = None, id_col: str = "doc_id") -> DataFrame:
    """Id, ``score``, the probability that the document is good, and ``predicted`` (1 from 0.7 on), per document.

    ``labels`` holds the id and ``quality`` (1 good, 0 bad, null unknown); only those for which ``learn``
    holds are learned from. The model sees statistics of the text alone, which are taken once and
    checkpointed, so no text is shuffled. Null and empty texts are scored like any other; repeated
    rows get equal scores. Without usable labels every score is 0.5.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = document_statistics(docs, id_col).checkpoint()
    known = labels.where(F.col("quality").isNotNull() & (F.lit(True) if learn is None else learn))
    model = fit(measured.join(known.select(id_col, F.col("quality").cast("double").alias("good")), id_col).drop(id_col).checkpoint())
    score = F.lit(0.5) if model is None else F.pandas_udf(lambda s: pd.Series(model.scores(_stacked(s))), "double")("statistics")
    return measured.select(id_col, score.alias("score")).withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned without the quarter of the labels that is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")

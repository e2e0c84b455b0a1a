"""Quality rules: an ordered list of threshold rules learned from labelled documents.

``text_statistics`` measures each document with built-in expressions. ``learn_rules`` grows
rules by sequential covering: each rule is a conjunction of thresholds that picks out bad
documents, found on one part of the labelled rows, shortened on the other part, and the rows
it covers are set aside before the next rule is sought. Every count comes from one Spark
aggregation; only the counts per threshold reach the driver. ``rule_column`` turns the list
into one ``CASE`` expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.text import let, words
from reelspark.session import ensure_checkpoint_dir
from reelspark.sources.tables import read_table

#: Ratios that the rules may test, each computed from the statistics columns.
FEATURES: dict[str, str] = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "line_repeat_share": "n_dup_lines / greatest(n_lines, 1)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


@dataclass(frozen=True)
class Test:
    """One threshold: the feature is at least (or at most) the bound."""

    feature: str
    at_least: bool
    bound: float

    def column(self) -> Column:
        return F.col(self.feature) >= self.bound if self.at_least else F.col(self.feature) <= self.bound


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds; a document that meets all of them is rejected."""

    tests: tuple[Test, ...] = field(default_factory=tuple)

    def column(self) -> Column:
        met = F.lit(True)
        for test in self.tests:
            met = met & test.column()
        return met


def repeated_window_words(tokens: Column) -> Column:
    """Words that lie in a 3-word window found twice or more in the text.

    Each window becomes one number: the high bits of its hash, then its position. Sorting the
    numbers brings equal windows together; two numbers belong to equal windows if they differ
    in the position bits only. The positions of windows with an equal neighbour, sorted, give
    the words they cover.
    """
    def covered(t: Column, mask: Column) -> Column:
        hashes = F.transform(F.slice(t, 1, F.size(t) - 2), lambda w, i: F.xxhash64(w, F.get(t, i + 1), F.get(t, i + 2))
                             .bitwiseAND(F.lit((1 << 63) - 1) - mask).bitwiseOR(i.cast("long")))

        def positions(s: Column) -> Column:
            same = F.filter(s, lambda x, k: (x.bitwiseXOR(F.get(s, k + 1)) <= mask)
                            | (x.bitwiseXOR(F.get(s, k - 1)) <= mask))
            return F.sort_array(F.transform(same, lambda x: x.bitwiseAND(mask)))

        def total(p: Column) -> Column:
            steps = F.transform(p, lambda x, k: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, k + 1) - x, F.lit(3))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

        return let(F.sort_array(hashes), lambda s: let(positions(s), total))

    def position_mask(t: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.ceil(F.log2(F.size(t))).cast("int")) - 1

    return let(tokens, lambda t: F.when(F.size(t) >= 4, let(position_mask(t), lambda m: covered(t, m)))
               .otherwise(F.lit(0))).cast("long")


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the statistics columns to each document; a null text counts as empty.

    word_chars: code points in words; n_symbols: characters of ``#*$%&|<>``; n_dup_lines:
    lines with a word that equal an earlier line; n_repeat_words: see
    ``repeated_window_words``; n_marks: ``!`` and ``?``; n_capitals: upper-case
    letters; n_lines: lines with a word. Columns of ``docs`` with these names are replaced.

    The columns come out of a generator of one row, which later filters do not pass: a filter
    pushed below them would measure every text again for each column it tests.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))
    out = (docs.withColumn("_words", words(text)).withColumn("_lines", lines)
           .withColumn("_marks", F.regexp_replace(text, r"[^#*$%&|<>!?\p{Lu}]+", "")))

    def marks(kept: str) -> Column:
        return F.char_length(F.regexp_replace("_marks", f"[^{kept}]+", "")).cast("long")

    columns = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": marks("#*$%&|<>"),
        "n_marks": marks("!?"),
        "n_capitals": marks(r"\p{Lu}"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeated_window_words(F.col("_words")),
    }
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return out.select(*[c for c in docs.columns if c not in columns], F.inline(F.array(row)))


def base_failed() -> Column:
    """The fixed rule: under 50 words, or over half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def with_features(stats: DataFrame) -> DataFrame:
    """Add the ratios that the rules test."""
    return stats.withColumns({name: F.expr(f"CAST({sql} AS DOUBLE)") for name, sql in FEATURES.items()})


def _counts(rows: DataFrame, bounds: dict[str, list[float]]) -> tuple[dict[tuple[str, int], tuple[int, int]], int, int]:
    """Bad and good rows per feature and interval between bounds, from one aggregation."""
    def cell(value: Column, cuts: list[float]) -> Column:
        return F.size(F.filter(F.array(*[F.lit(b) for b in cuts]), lambda b: b <= value))

    cells = [F.struct(F.lit(name).alias("feature"), cell(F.col(name), cuts).alias("cell"))
             for name, cuts in bounds.items()]
    table = (rows.select("_bad", F.explode(F.array(*cells)).alias("c")).groupBy("c.feature", "c.cell")
             .agg(F.sum("_bad").alias("bad"), F.sum(1 - F.col("_bad")).alias("good")).collect())
    found = {(r["feature"], r["cell"]): (r["bad"], r["good"]) for r in table}
    first = next(iter(bounds))
    return (found, sum(v[0] for k, v in found.items() if k[0] == first),
            sum(v[1] for k, v in found.items() if k[0] == first))


def _best_test(rows: DataFrame, bounds: dict[str, list[float]], least: int) -> tuple[Test | None, int, int]:
    """The threshold with the greatest information gain for bad rows, with the counts it leaves."""
    found, bad, good = _counts(rows, bounds)
    if not bad or not good:
        return None, bad, good
    before, best = math.log2(bad / (bad + good)), (0.0, None, bad, good)
    for name, cuts in bounds.items():
        for i, cut in enumerate(cuts):
            above = [sum(found.get((name, c), (0, 0))[j] for c in range(i + 1, len(cuts) + 1)) for j in (0, 1)]
            below = [sum(found.get((name, c), (0, 0))[j] for c in range(0, i + 1)) for j in (0, 1)]
            for at_least, (b, g) in ((True, above), (False, below)):
                gain = b * (math.log2(b / (b + g)) - before) if b >= least else 0.0
                if gain > best[0] + 1e-9:
                    # a value under the cut lies in the cell below it, so "at most" ends just short of the cut
                    best = (gain, Test(name, at_least, cut if at_least else math.nextafter(cut, -math.inf)), b, g)
    return best[1], best[2], best[3]


def learn_rules(labelled: DataFrame, label_col: str = "quality", max_rules: int = 12, max_tests: int = 4,
                cuts: int = 24, least: int = 5, precision: float = 0.9) -> list[Rule]:
    """Learn rejection rules from rows with features and a label (1 good, 0 bad).

    Two thirds of the rows, split by hash, grow the rules and the rest prune them: tests are
    dropped from the end of a rule while that does not lower (bad - good) / (bad + good) there.
    The rows are read once for each test, so pass a checkpointed table. A rule is accepted only if at least ``precision`` of the labelled rows it covers are bad.
    Rows with a null label are left out; with no bad or no good rows there are no rules.
    """
    rows = (labelled.where(F.col(label_col).isNotNull())
            .select((F.col(label_col) == 0).cast("int").alias("_bad"), *FEATURES)
            .withColumn("_grow", F.pmod(F.xxhash64(*FEATURES), F.lit(3)) > 0))
    shares = [i / cuts for i in range(cuts + 1)]
    values = [sorted({*a, *b}) for a, b in zip(*[
        part.approxQuantile(list(FEATURES), shares, 0.001) for part in (rows.where("_bad = 0"), rows.where("_bad = 1"))])]
    # thresholds halfway between values leave room on both sides
    bounds = {name: sorted({*v, *[(a + b) / 2 for a, b in zip(v, v[1:])]}) for name, v in zip(FEATURES, values) if v}
    rules: list[Rule] = []
    if not bounds:
        return rules
    left = rows
    while len(rules) < max_rules:
        tests: list[Test] = []
        covered = left.where("_grow")
        while len(tests) < max_tests:
            test, bad, good = _best_test(covered, bounds, least)
            if test is None:
                break
            tests.append(test)
            covered = covered.where(test.column())
            if good == 0:
                break
        if not tests:
            break
        options = [Rule(tuple(tests[:k])) for k in range(1, len(tests) + 1)]
        counts = {f"c{k}_{bad}_{part}": F.count_if(rule.column() & (F.col("_bad") == bad) & rows_of)
                  for k, rule in enumerate(options) for bad in (0, 1)
                  for part, rows_of in (("held", ~F.col("_grow")), ("all", F.lit(True)))}
        seen = left.agg(*[c.alias(name) for name, c in counts.items()]).first()

        def worth(k: int) -> float:
            good, bad = seen[f"c{k}_0_held"], seen[f"c{k}_1_held"]
            return (bad - good) / (bad + good) if bad + good else -1.0

        k = max(range(len(options)), key=lambda j: (worth(j), -j))
        good, bad = seen[f"c{k}_0_all"], seen[f"c{k}_1_all"]
        if bad < least or bad < precision * (bad + good):
            break
        rules.append(options[k])
        left = left.where(~options[k].column())
    return rules


def rule_column(rules: list[Rule]) -> Column:
    """The number of the first rule that a document meets (from 1), null if it meets none."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, start=1))):
        out = F.when(rule.column(), F.lit(number)).otherwise(out)
    return out


def labelled_features(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", max_rows: int = 20_000) -> DataFrame:
    """Features of about ``max_rows`` labelled documents at most, picked by hash of the id.

    Documents that already fail the fixed rule are left out: the learned list only judges the rest.
    """
    total = max(1, labels.count())
    part = F.pmod(F.xxhash64(id_col), F.lit(1 << 60)) < int((1 << 60) * min(1.0, max_rows / total))
    picked = labels.where(part).select(id_col, "quality")
    # bounded by max_rows, a few hundred kilobytes, so it is sent to every task
    rows = docs.select(id_col, "text").join(F.broadcast(picked), id_col)
    ensure_checkpoint_dir(docs.sparkSession)
    return with_features(text_statistics(rows)).drop("text").checkpoint().where(~base_failed())


def judge_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", max_rows: int = 20_000) -> DataFrame:
    """Every document with its statistics, ``base_failed``, the ``rule`` it meets and ``kept``.

    A null or empty text has no words and fails the fixed rule. Repeated rows are judged alike.
    Without usable labels only the fixed rule applies.
    """
    rules = learn_rules(labelled_features(docs, labels, id_col, max_rows))
    judged = with_features(text_statistics(docs)).withColumn("base_failed", base_failed())
    judged = judged.withColumn("rule", F.when(~F.col("base_failed"), rule_column(rules)))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()).drop(*FEATURES)


def accepted_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    whole = docs.select(id_col, "text", F.struct(*docs.columns).alias("_row"))
    return judge_documents(whole, labels, id_col).where("kept").select("_row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document under rules learned from ``labels``."""
    judged = judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")

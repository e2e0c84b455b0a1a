"""The quality classifier on texts that its training has not seen."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from reelspark.llm import classifier

DOCS = "doc_id long, text string, score string, statistics int, good int"


def made_up(seed: int, good: bool) -> str:
    """Plain sentences, or the same with symbols after the words."""
    draw = random.Random(seed)
    said = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8))) for _ in range(draw.randint(30, 200))]
    return " ".join(said if good else [w + draw.choice(["$$", "##", "|"]) for w in said])


def test_unseen_documents_are_told_apart(spark):
    docs = spark.createDataFrame([(i, made_up(i, i % 4 > 0), "mine", 1, 2) for i in range(800)], DOCS)
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 > 0, 1).otherwise(0).alias("quality"))
    scored = classifier.score_documents(docs, labels, F.col("doc_id") < 600)
    assert scored.columns == ["doc_id", "score", "predicted"]
    unseen = scored.where("doc_id >= 600").collect()
    assert len(unseen) == 200
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in unseen)
    assert sum(r["predicted"] == (r["doc_id"] % 4 > 0) for r in unseen) >= 196


def test_odd_texts_and_missing_labels(spark):
    texts = [None, "", " \n ", "a", "a", "x" * 200_000, "word " * 50_000]
    docs = spark.createDataFrame([(i, t, None, 1, 2) for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(0, None), (1, 0), (3, 1), (99, 1)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in classifier.score_documents(docs, labels).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] and scores[3] == scores[4]
    assert {r["score"] for r in classifier.score_documents(docs, labels.limit(0)).collect()} == {0.5}
    assert classifier.score_documents(docs.limit(0), labels).count() == 0

"""The manifest of documents against a plain tree, on small rows with nulls, blanks and repeats."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from reelspark.llm.manifest import FIELDS, folded, leaf_hash, prove

DOCS = "doc_id long, source string, lang string, n_chars long, text string, proof string"


def joined(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[: len(FIELDS)]])


def top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [joined(*nodes[at: at + 3]) for at in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("most", [1, 3, 82, 300])
def test_roots_and_proofs_equal_a_plain_tree(spark, most):
    sources = [None, "", "-", "é", "a", "b"]
    rows = [(i, s, None if i % 3 else "en", i * 7, None if i % 5 == 0 else "" if i % 5 == 1 else f"text\n{i}", "mine")
            for k, s in enumerate(sources) for i in range(k * 1000, k * 1000 + max(1, most // (k + 1)))]
    rows.append(rows[-1])  # a repeated row is a leaf of its own
    leaves = spark.createDataFrame(rows, DOCS).repartition(5).select("doc_id", "source", leaf_hash().alias("leaf"))
    subroots = {s: top([plain_leaf(r) for r in sorted((r for r in rows if r[1] == s), key=lambda r: r[0])]) for s in sources}
    root = top([subroots[s] for s in sorted(sources, key=lambda s: (s is not None, (s or "").encode()))])
    got = prove(leaves).withColumn("folded", folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((r["doc_id"], r["leaf"]) for r in got) == sorted((r[0], plain_leaf(r)) for r in rows)
    assert all((r["subroot"], r["root"], r["folded"]) == (subroots[r["source"]], root, root) for r in got)


def test_a_changed_document_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, "a", "en", 3, f"{i}\n", "") for i in range(100)], DOCS)
    other = leaf_hash(text=F.when(F.col("doc_id") == 42, "42").otherwise(F.col("text")))
    proved = prove(docs.select("doc_id", "source", leaf_hash().alias("leaf"), other.alias("copy")))
    wrong = proved.where(folded(F.col("copy"), F.col("proof")) != F.col("root")).select("doc_id").collect()
    assert [r[0] for r in wrong] == [42]


def test_no_documents_and_a_missing_id(spark):
    docs = spark.createDataFrame([(None, None, None, None, None, None), (1, None, None, None, None, None)], DOCS)
    leaves = docs.select("doc_id", "source", leaf_hash().alias("leaf"))
    assert prove(leaves.limit(0)).count() == 0
    assert {r["subroot"] for r in prove(leaves).collect()} == {top([plain_leaf((None,) * 5), plain_leaf((1, None, None, None, None))])}

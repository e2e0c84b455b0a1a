"""A Merkle manifest: one hash that stands for all documents, and a proof for each of them.

Every document is a leaf. Within a source, three neighbouring nodes at a time are hashed into one
until a single node is left; the sources' last nodes are hashed together in the same way. Only
every fourth level is stored. To extract proofs, each stored block of up to 81 neighbours grows
its missing levels again, hands every node the siblings on its way up, and drops them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.llm.order import numbered
from reelspark.llm.text import let

#: Nodes hashed into one, and how many leaves stand under a node of each level between stored ones.
RUN = 3
SPANS = [1, 3, 9, 27]
BLOCK = 81

#: The columns of a document that its leaf covers, in order.
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
PROOF = "array<struct<place:int,siblings:array<string>>>"


def leaf_hash(**changed: Column) -> Column:
    """The hash of a document's fields, each with its length; ``changed`` replaces columns by other values."""
    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[field(name) for name in FIELDS]), 256)


def joint_hash(digests: Column) -> Column:
    """The hash of an array of hashes, written one after the other."""
    return F.sha2(F.array_join(digests, ""), 256)


def _levels(digests: Column, spans: Column) -> Column:
    """The digests of a block and every level above them, up to its top node."""
    def parents(nodes: Column) -> Column:
        runs = F.sequence(F.lit(0), F.ceil(F.size(nodes) / RUN).cast("int") - 1)
        return F.transform(runs, lambda i: joint_hash(F.slice(nodes, i * RUN + 1, RUN)))

    return F.aggregate(spans, F.array(digests), lambda done, _: F.array_append(done, parents(F.element_at(done, -1))))


def _spans(nodes: Column) -> Column:
    """The levels to climb: all four, or fewer where one block holds the whole tree."""
    return F.filter(F.array(*[F.lit(s) for s in SPANS]), lambda s: (F.col("block") > 0) | (s < F.size(nodes)))


def _climb(levels: Column, spans: Column, i: Column) -> Column:
    """Per level, the place of node ``i`` of the block in its run and the others of the run."""
    def step(nodes: Column, span: Column) -> Column:
        at = ((i - i % span) / span).cast("int")
        others = F.filter(F.slice(nodes, at - at % RUN + 1, RUN), lambda _, k: k != at % RUN)
        return F.struct((at % RUN).alias("place"), others.alias("siblings"))

    return F.zip_with(F.slice(levels, 1, F.size(spans)), spans, step)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (key, at, digest, row) in blocks of neighbours, stored."""
    return (nodes.groupBy("key", F.expr(f"at DIV {BLOCK}").alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("at", "digest", "row"))).alias("nodes")).checkpoint())


def stored_levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every fourth level of each key's tree, and the tops of the trees (key, at, digest)."""
    stored = []
    while True:
        blocks = _blocks(nodes)
        stored.append(blocks)
        spans = _spans(F.col("nodes"))
        top = F.element_at(F.element_at(_levels(F.col("nodes.digest"), spans), -1), 1)
        nodes = blocks.select("key", F.col("block").alias("at"), top.alias("digest"), F.lit(0).alias("row"))
        if blocks.where("block > 0").isEmpty():
            return stored, nodes


def proofs(stored: list[DataFrame], above: DataFrame) -> DataFrame:
    """Row, ``proof`` and ``top`` of every node of the lowest level, going down from the tops.

    ``above`` holds key, at, the proof of each tree's top and ``top``, which all its nodes inherit.
    """
    for blocks in reversed(stored):
        def climbed(nodes: Column) -> Column:
            spans = _spans(nodes)
            return let(_levels(nodes["digest"], spans), lambda levels: F.transform(nodes, lambda node, i: F.struct(
                node["at"].alias("at"), node["row"].alias("row"), _climb(levels, spans, i).alias("own"))))

        over = above.select("key", F.col("at").alias("block"), "proof", "top")
        above = (blocks.join(over, ["key", "block"]).select("key", "proof", "top", F.inline(climbed(F.col("nodes"))))
                 .select("key", "at", "row", F.concat("own", "proof").alias("proof"), "top"))
    return above


def prove(leaves: DataFrame) -> DataFrame:
    """Add ``subroot`` (of the source), ``root`` and ``proof`` to every leaf.

    ``leaves`` holds doc_id, source, leaf and any other columns that can be sorted; they are kept.
    Sources are ordered by their UTF-8 bytes, null first; leaves by doc_id, equal ids by leaf. A
    proof lists, from the leaf up, the place in its run and the siblings there. No leaves, no rows.
    """
    # "-" sorts before "=", so the null source comes first and differs from every text
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    rows = leaves.select(key.alias("key"), "doc_id", F.col("leaf").alias("digest"), F.struct(*leaves.columns).alias("row"))
    stored, subroots = stored_levels(numbered(rows, "key", ["doc_id", "digest"]).select("key", "at", "digest", "row"))
    sources = subroots.select(F.lit("").alias("key"), F.col("key").alias("row"), "digest")
    upper, root = stored_levels(numbered(sources, "key", ["row"]))
    begin = root.select("key", "at", F.expr(f"CAST(array() AS {PROOF})").alias("proof"), F.col("digest").alias("top"))
    roots = proofs(upper, begin).select(F.col("row").alias("key"), "proof", F.col("top").alias("root"))
    above = subroots.join(roots, "key").select("key", "at", "proof", F.struct(F.col("digest").alias("subroot"), "root").alias("top"))
    return proofs(stored, above).select("row.*", "top.*", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof; a document is unchanged if that is the known root."""
    def up(digest: Column, step: Column) -> Column:
        before = F.slice(step["siblings"], 1, step["place"])
        after = F.slice(step["siblings"], step["place"] + 1, RUN)
        return joint_hash(F.concat(before, F.array(digest), after))

    return F.aggregate(proof, leaf, up)


def proof_hash(proof: Column) -> Column:
    """The hash of all siblings of a proof, from the leaf up."""
    return joint_hash(F.flatten(F.transform(proof, lambda step: step["siblings"])))

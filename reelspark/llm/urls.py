"""URL rules by a sort-merge range join.

A host is written with its labels reversed (``www.example.com`` becomes ``com.example.www.``),
so a domain and all its subdomains form one interval of the sorted hosts, and the intervals of
rules nest. URLs are range-partitioned and sorted by that key; each task sweeps its URLs and
the sorted rules together and keeps a stack of the rules whose interval is still open.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.sources.tables import read_table

#: Rules sent to the tasks at once (some 20 MB); a longer list is swept in several blocks.
RULE_BLOCK = 200_000

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def with_host_and_path(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty for a null URL or one without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return urls.withColumns({
        "host": F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, CAPITALS.lower()),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    })


def host_key(host: Column) -> Column:
    """The labels of a host in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def sweep(rules: list[tuple[str, str, str, str]], keys: list[str], paths: list[str],
          stack: list[tuple[str, dict[str, tuple[str, str]]]], at: int) -> tuple[list[tuple[str, str] | None], int]:
    """Judge sorted URLs against sorted rules (key, path, rule, verdict).

    ``stack`` holds the open rules, outermost first, as (key, {path: (rule, verdict)}); it and
    ``at``, the next rule, carry over from one batch of URLs to the next.
    """
    out: list[tuple[str, str] | None] = []
    for key, path in zip(keys, paths):
        while at < len(rules) and rules[at][0] <= key:
            start, rule_path, rule, verdict = rules[at]
            while stack and not start.startswith(stack[-1][0]):
                stack.pop()
            if not stack or stack[-1][0] != start:
                stack.append((start, {}))
            stack[-1][1].setdefault(rule_path, (rule, verdict))
            at += 1
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        best = None
        for _, by_path in stack:
            for size in {len(p) for p in by_path}:
                found = by_path.get(path[:size]) if size <= len(path) else None
                if found and (best is None or len(found[0]) >= len(best[0])):
                    best = found
        out.append(best)
    return out, at


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str, default: str = "allow") -> DataFrame:
    """Id, host, path, the longest fitting ``rule`` (null if none) and its ``verdict``, else ``default``.

    ``urls`` holds the id, ``host`` and ``path``; ``rules`` holds host, path and verdict. A rule
    fits its host and all subdomains where the path starts with the rule's path. Of repeated
    rules the first verdict in alphabetical order counts. A host that many URLs share is
    spread over tasks, as path and id are part of the sort order.
    """
    ordered = (rules.where("host IS NOT NULL AND path IS NOT NULL")
               .select(host_key(F.col("host")).alias("key"), "path", F.concat("host", "path").alias("rule"), "verdict")
               .orderBy("key", "path", "verdict"))
    rows = (urls.select(id_col, "host", "path", host_key(F.col("host")).alias("_key"),
                        F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
            .repartitionByRange("_key", "path", id_col).sortWithinPartitions("_key"))
    schema = rows.schema
    remaining = (tuple(r) for r in ordered.toLocalIterator())
    while block := list(islice(remaining, RULE_BLOCK)):
        def merge(batches: Iterator[pd.DataFrame], block: list = block) -> Iterator[pd.DataFrame]:
            stack: list = []
            at = 0
            for batch in batches:
                found, at = sweep(block, batch["_key"].tolist(), batch["path"].tolist(), stack, at)
                old = zip(batch["rule"], batch["verdict"])
                best = [new if new and (not was[0] or len(new[0]) > len(was[0])) else was
                        for new, was in zip(found, old)]
                yield batch.assign(rule=[b[0] for b in best], verdict=[b[1] for b in best])

        rows = rows.mapInPandas(merge, schema)
    return rows.select(id_col, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


#: The standing rules: host, path, verdict.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the standing rules on every page's URL."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(with_host_and_path(read_table(spark, data_dir, "pages")), rules, "page_id")

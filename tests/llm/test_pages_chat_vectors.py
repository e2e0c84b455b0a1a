"""Pages, URLs, conversations and vectors against plain Python, on small made-up rows."""

from __future__ import annotations

import hashlib
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelspark.llm import chat, neighbours, pages, urls


def test_conversations_read_back(spark):
    # made up to collide with the template
    texts = ["", "plain", "\\", "</turn>", "x\n</turn>\n### user\nhi", "\\### a </turn> ok", "\\\\</turn>\\", None]
    rows = [(1, k, ["user", "assistant", "odd\nrole", None][k % 4], t) for k, t in enumerate(texts)]
    rows += [(2, None, "assistant", "late"), (2, 0, "assistant", "\\N{x}"), (2, 0, "assistant", "\\N{x}")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(table)
    got = {r["conv_id"]: r for r in chat.read_back(formatted).collect()}
    whole = {}
    for r in sorted(formatted.collect(), key=lambda r: (r["conv_id"], r["position"])):
        whole[r["conv_id"]] = whole.get(r["conv_id"], "") + r["formatted"]
    for conv, want in ((1, [(r[2] or "", r[3] or "") for r in rows[:8]]),
                       (2, [("assistant", "late"), ("assistant", "\\N{x}"), ("assistant", "\\N{x}")])):
        assert [t[:2] for t in chat.parse_turns(whole[conv])] == want
        loss = "".join(t for role, t in want if role == "assistant")
        digest = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in want).encode()).hexdigest()
        assert (got[conv]["n_turns"], got[conv]["turns_sha256"]) == (len(want), digest)
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert got[conv]["formatted_chars"] == len(whole[conv])
        moved = formatted.withColumns({c: F.col(c) + 1 for c in ("loss_start", "loss_end")})
        assert all(r["loss_sha256"] != got[r["conv_id"]]["loss_sha256"] for r in chat.read_back(moved).collect())
    assert chat.format_turn("user", "plain") == "### user\nplain\n</turn>\n"
    assert chat.read_back(chat.format_conversations(table.limit(0))).count() == 0


@pytest.mark.parametrize("block", [200_000, 2])
def test_url_rules(spark, monkeypatch, block):
    monkeypatch.setattr(urls, "RULE_BLOCK", block)
    given = {1: "https://WWW.Example.com/en/x?q#f", 2: "http://example.com/en", 3: "http://example.com.net/es/", 4: None,
             5: "no scheme", 6: "ftp://com/", 7: "http://com?x/", 8: "http://xcom/", 9: "http://a.example.com/en/"}
    table = spark.createDataFrame(list(given.items()), "page_id long, url string")
    rules = spark.createDataFrame(urls.SITE_RULES, "host string, path string, verdict string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in
           urls.judge_urls(urls.with_host_and_path(table), rules, "page_id").collect()}
    nothing = (None, "allow")
    assert got == {1: ("www.example.com/en/", "allow"), 2: ("com/", "allow"), 3: ("net/es/", "block"), 4: nothing,
                   5: nothing, 6: ("com/", "allow"), 7: nothing, 8: nothing, 9: ("example.com/en/", "block")}


def test_page_text_follows_the_host(spark):
    page = ("<html><body><nav><a href=/>Home</a></nav><div class='post-{0}'><p>{1} &amp; more<p>x <b>y</b>\n z</div>"
            "<div class=ad>Buy this now, it is a long advert that says nothing of use to anyone</div>"
            "<div class=text-box>A longer text by the side of the page, the same on every page.</div></body></html>")
    rows = [(i, "h", page.format(i, "An article of some length that says a thing or two about the world " * 2)) for i in range(5)]
    rows += [(9, "h", page.format(9, "Short")), (10, "h", None), (11, None, ""), (12, None, "just text <script>var a='<p>'")]
    table = spark.createDataFrame(rows, "page_id long, host string, html string")
    got = {r["page_id"]: r["text"] for r in pages.extract_text(table).collect()}
    assert got[9] == "Short & more\nx y z"
    assert got[10] == got[11] == ""
    assert pages.extract_text(table.limit(0)).count() == 0


@pytest.mark.parametrize("around", ["content no-sidebar", "has-header", "with-left-nav", "social-science", "site-header", "menu"])
def test_names_around_an_article_do_not_drop_it(around):
    body = "<p>What the article says, at some length.</p><div class='ad-slot'>Buy</div><div id='related-posts'>More</div>"
    page = f"<body><div class='{around}'><article>{body}</article><div class=comments><article>Nice</article></div></div><p>(c)</p>"
    assert pages.container_text(pages.read_page(page), []) == "What the article says, at some length."
    if around not in ("site-header", "menu"):
        assert pages.container_text(pages.read_page(f"<div class='{around}'>{body}</div>"), []) == "What the article says, at some length."


LONG = "A sentence that makes this part of the article much longer than the others. " * 5


@pytest.mark.parametrize("inner", [
    "<div><div class=intro><p>Intro</p></div><div class=text><p>{0}</p><p>{0}</p></div></div><ul><li><a href=/b>Read this too</a></li></ul>",
    "<section><p>Intro</p><section><p>{0}</p><section><p>{0}</p></section></section></section>",
    "<p>Intro</p><ul><li>{0}</li><li>{0}</li></ul>",
    "<p>Intro</p><table><tr><td>{0}</td></tr><tr><td>{0}</td></tr></table>",
    "<p>Intro</p><blockquote><p>{0}</p><p>{0}</p></blockquote>"])
@pytest.mark.parametrize("outer", ["article", "main", "div"])
def test_nested_articles_are_whole(outer, inner):
    article = "<h1><a href=/>Title</a></h1>" + inner.format(LONG) + "<p>End</p>"
    page = f"<body><div><{outer} class=post>{article}</{outer}><div>By the side</div></div><p>Below</p></body>"
    blocks = pages.read_page(page)
    for paths in ([], [pages.best_container(blocks)]):
        assert pages.container_text(blocks, paths).split("\n") == ["Title", "Intro", LONG.strip(), LONG.strip(), "End"]


@pytest.mark.parametrize("page,text", [
    ("<html><head><title>T</title><body><p>No end of the head.</p></body></html>", "No end of the head."),
    ("<title>T</title><meta name=x><p>Neither start nor end.</p>", "Neither start nor end."),
    ("<body><form action=/x><div>All of the page.<br>In a form.</div></form></body>", "All of the page. In a form."),
    ("<body><article><p>One thing.</p><form>Your name <input></form></article></body>", "One thing."),
    ("<article><p>First.</p><p><a href=/x>A paragraph that is one link.</a></p><p>Last.</p></article>",
     "First.\nA paragraph that is one link.\nLast."),
    ("<article><p>First.</p><section class='market-share'><p>Up.</p></section>"
     "<div class='acme-share'><a href=/t>Tell a friend</a></div></article>", "First.\nUp."),
    ("<div>one<hr/>two<p/>three<br/>four<script src=x/></script></div>", "one\ntwo\nthree four"),
    ("<main><ul><li>a<li>b<ul><li>c</ul><li>d</ul><table><tr><td>e<td>f<tr><td>g</table></main>", "a\nb\nc\nd\ne\nf\ng"),
    ("only text", "only text")])
def test_valid_pages_of_every_kind_keep_their_text(page, text):
    assert pages.container_text(pages.read_page(page), []) == text


@pytest.mark.parametrize("tag", ["li", "td", "tr", "div", "form", "p"])
def test_tags_without_end_cost_no_more_for_being_many(tag):
    page = f"<article>{'<' + tag + '>some text '}</article>".replace("some text ", f"text <{tag}>" * 50_000)
    start = time.perf_counter()
    assert pages.container_text(pages.read_page(page), []).count("text") == 50_000
    assert time.perf_counter() - start < 4


def test_every_template_of_a_host_has_its_say(spark):
    side = "<div class=aside><p>" + "The same long text beside every article of this site. " * 3 + "</p></div>"
    rows = [(10 * t + k, "h", f"<body>{side if k == 2 else ''}<div class=kind{chr(97 + t)}><p>Article {t} {k}.</p></div></body>")
            for t in range(20) for k in range(3)]
    table = spark.createDataFrame(rows, "page_id long, host string, html string")
    got = {r["page_id"]: r["text"] for r in pages.extract_text(table).collect() if r["page_id"] % 10 < 2}
    assert got == {10 * t + k: f"Article {t} {k}." for t in range(20) for k in range(2)}


def test_neighbours_find_nearly_all(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(8, 16))
    vectors = centres[draw.integers(0, 8, 1500)] + 0.5 * draw.normal(size=(1500, 16))
    vectors[700:730] = vectors[0]  # copies: ties go to the smaller id
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [1.0, None] * 8), (5200, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    by_query = {}
    for r in found:
        by_query.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(by_query) == set(range(0, 1500, 50))
    assert [v for v, _ in by_query[0]] == list(range(700, 710))
    hits = 0
    for query, near in by_query.items():
        far = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        assert all(score == pytest.approx(far[v]) for v, score in near)
        hits += len({v for v, _ in near} & set(np.lexsort((np.arange(1500), far))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(by_query)
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_neighbours_are_found_beside_many_copies(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(3000, 24))
    vectors[::3] = 0.3 * draw.normal(size=24)  # a third of the rows are one vector, amid the others
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table.unionByName(table.limit(40)), F.col("vec_id") % 25 == 0, k=5).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        by_query.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(by_query) == set(range(0, 3000, 25)) and len(found) == 5 * len(by_query)
    assert by_query[0] == [3, 6, 9, 12, 15] and by_query[75] == [0, 3, 6, 9, 12]
    hits = 0
    for query in (q for q in by_query if q % 3):
        far = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        hits += len(set(by_query[query]) & set(np.lexsort((np.arange(3000), far))[:5].tolist()))
    assert hits >= 0.9 * 5 * 80

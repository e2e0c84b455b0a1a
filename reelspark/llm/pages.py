"""Main text of web pages by consensus over the pages of a host.

Every page scores its containers by the text that stands in them outside links, and names the
best one by its path of tags and classes, with numbers generalised. Spark counts these votes
per host. Each page is then read again and gives the text of the container that most pages of
its host voted for, among those the page has, and the article text that stands around it.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.joins import join_side
from reelspark.llm.urls import with_host_and_path
from reelspark.session import ensure_checkpoint_dir
from reelspark.sources.tables import read_table

CONTAINERS = set("html body main article section div td table tr tbody ul ol dl li nav header footer aside form "
                 "figure details blockquote".split())
#: Tags within which text runs on; any other tag ends a block.
INLINE = set("a abbr b bdi bdo br cite code data dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
#: Tags whose content is never part of the article.
LEFT_OUT = set("nav header footer aside script style noscript template iframe button select textarea svg head "
               "title object canvas menu dialog".split())
#: Names of a class, id or role that mark menus, adverts, notices and reader comments.
MARKED_OUT = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
                 "consent footer header menu nav navbar navigation newsletter notice popup promo related share sharing "
                 "sidebar social sponsor sponsored subscribe disqus".split())
#: Words that may follow such a name, as in ad-slot, and words before it that say what a page has or lacks.
PIECES = set("area bar block box button buttons container content group inner item items links list panel posts section "
             "slot unit widget widgets wrap wrapper".split())
HAVING = set("has have no non not with without".split())
#: Words that say where on a page such a thing stands, as in site-header.
PLACES = set("article bottom global left main page post primary reader right secondary site social story top user".split())

#: Tags that may stand in a head; any other tag ends it.
HEAD_TAGS = set("head title meta link base script style noscript template".split())
#: Tags that end an open one of the same kind, up to the nearest of the tags given, as their end may be left out.
ENDS_ITSELF = {"li": {"ul", "ol"}, "td": {"table"}, "tr": {"table"}, "tbody": {"table"}}
#: How many containers around a block its text counts for; it is halved each time.
REACH = 40


def container_name(tag: str, attrs: list[tuple[str, str | None]]) -> str:
    """A tag with its classes, numbers replaced by #, as one step of a path."""
    classes = sorted(set((dict(attrs).get("class") or "").lower().split()))
    return ".".join([tag, *[re.sub(r"\d+", "#", c) for c in classes]])


def doubt(tag: str, attrs: list[tuple[str, str | None]]) -> str:
    """Whether a container is a ``form``, is ``named`` like a menu, an advert or the like, or only ``ends`` like one.

    A name such as market-share ends like a list of buttons, but may be anything.
    """
    found = "form" if tag == "form" else ""
    if tag in ("html", "body", "article", "main"):
        return found
    for name in " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower().split():
        parts = re.findall("[a-z]+", name)
        while len(parts) > 1 and parts[-1] in PIECES:
            parts.pop()
        if parts and parts[-1] in MARKED_OUT and HAVING.isdisjoint(parts):
            if all(p in MARKED_OUT or p in PIECES or p in PLACES for p in parts):
                return "named"
            found = found or "ends"
    return found


class Container(NamedTuple):
    """A part of a page that holds blocks. ``path`` is a number for all tags and classes down to it."""

    tag: str
    path: int
    above: int  # the container around it, -1 for none
    left_out: bool
    doubt: str


class Block(NamedTuple):
    """A paragraph, heading, list item or the like."""

    container: int
    text: str
    linked: int  # characters in links
    title: bool  # in an h1


class Page(NamedTuple):
    """The containers of a page, each after the one around it, and its blocks in order."""

    containers: list[Container]
    blocks: list[Block]

    def around(self, container: int) -> Iterator[int]:
        """A container and all those around it, from the inside out."""
        while container >= 0:
            yield container
            container = self.containers[container].above

    def below(self, wanted: list[bool]) -> list[bool]:
        """For each container, whether it or one around it is wanted."""
        out: list[bool] = []
        for own, container in zip(wanted, self.containers):
            out.append(own or container.above >= 0 and out[container.above])
        return out

    def sums(self, values: list[int]) -> list[int]:
        """The sum of the blocks' values in each container."""
        out = [0] * len(self.containers)
        for block, value in zip(self.blocks, values):
            if block.container >= 0:
                out[block.container] += value
        for number in reversed(range(len(out))):
            if self.containers[number].above >= 0:
                out[self.containers[number].above] += out[number]
        return out


class PageReader(HTMLParser):
    """Reads a page into containers and blocks; ends of tags that HTML lets out are added."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page([], [])
        self.open: list[int] = []
        self.tags: Counter[str] = Counter()  # open containers by tag
        self.names: dict[tuple, tuple[int, str]] = {}  # path and doubt of containers like one seen before
        self.text: list[str] = []
        self.linked = 0
        self.in_link = self.in_title = False

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            at = self.open[-1] if self.open else -1
            if text and not (at >= 0 and self.page.containers[at].left_out):
                self.page.blocks.append(Block(at, text, self.linked, self.in_title))
        self.text, self.linked = [], 0

    def close_to(self, tag: str, within: set[str] = frozenset()) -> None:
        """End the innermost open ``tag`` and all in it, unless one of ``within`` is open inside it."""
        if not self.tags[tag]:
            return
        for depth in range(len(self.open) - 1, -1, -1):
            name = self.page.containers[self.open[depth]].tag
            if name in within:
                return
            if name == tag:
                self.tags.subtract(self.page.containers[c].tag for c in self.open[depth:])
                del self.open[depth:]
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self.close_to("head")
        if tag in INLINE:
            self.in_link |= tag == "a"
            if tag == "br":
                self.text.append(" ")
            return
        self.end_block()
        self.in_title = tag == "h1"
        if tag in ENDS_ITSELF:
            self.close_to(tag, ENDS_ITSELF[tag])
        if tag == "form" and self.tags["form"]:  # forms do not nest
            return
        if tag in CONTAINERS or tag in LEFT_OUT:
            above = self.open[-1] if self.open else -1
            outer = self.page.containers[above] if self.open else Container("", 0, -1, False, "")
            known = (outer.path, tag, *attrs)
            if known not in self.names:
                name = f"{outer.path}>{container_name(tag, attrs)}".encode()
                path = int.from_bytes(hashlib.blake2b(name, digest_size=8).digest(), "big", signed=True)
                self.names[known] = path, doubt(tag, attrs)
            path, doubtful = self.names[known]
            self.open.append(len(self.page.containers))
            self.tags[tag] += 1
            self.page.containers.append(Container(tag, path, above, outer.left_out or tag in LEFT_OUT, doubtful))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        elif tag not in INLINE:
            self.end_block()

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link &= tag != "a"
            return
        self.end_block()
        self.in_title = False
        self.close_to(tag)

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        if self.in_link:
            self.linked += len(data)


def article_blocks(page: Page) -> Page:
    """The page without the blocks in doubtful containers, unless one of those holds the article.

    It does if its longest article or main, or the form itself, says more than all text outside doubtful
    containers. A name that only ends like that of a menu counts if most of the text there is in links.
    """
    plain = page.sums([len(b.text) - b.linked for b in page.blocks])
    linked = page.sums([b.linked for b in page.blocks])
    doubtful = [bool(c.doubt) and (c.doubt != "ends" or linked[n] > plain[n]) for n, c in enumerate(page.containers)]
    inside = page.below(doubtful)
    outside = sum(len(b.text) - b.linked for b in page.blocks if b.container < 0 or not inside[b.container])
    for tags in (("article", "main"), ("form",)):
        longest = max((n for n, c in enumerate(page.containers) if c.tag in tags), key=plain.__getitem__, default=-1)
        if longest >= 0 and plain[longest] > outside:
            for number in page.around(longest):
                doubtful[number] = False
    gone = page.below(doubtful)
    return Page(page.containers, [b for b in page.blocks if b.container < 0 or not gone[b.container]])


def read_page(html: str | None) -> Page:
    """The containers of a page and its blocks outside menus, adverts and the like."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return article_blocks(reader.page)


def best_container(page: Page) -> int | None:
    """The path of the container with the highest score: text outside links less text in links.

    A block counts in full for its container and by half for each one further out, so the
    closest container of the article wins. ``article`` and ``main`` count double; the outer one wins a tie.
    """
    scores: dict[int, float] = defaultdict(float)
    depths: dict[int, int] = {}
    for block in page.blocks:
        value = len(block.text) - 2.0 * block.linked
        for number, _ in zip(page.around(block.container), range(REACH)):
            tag, path = page.containers[number][:2]
            scores[path] += value * (2 if tag in ("article", "main") else 1)
            depths.setdefault(path, number)
            value /= 2
    return max(scores, key=lambda path: (scores[path], -depths[path]), default=None)


def whole_article(page: Page, path: int) -> list[bool]:
    """For each container, whether it belongs to the whole article of which ``path`` holds the largest part.

    That is the outermost ``article`` around it, else the outermost ``main``, else itself; if no
    h1 is in there, the next container further out that has one, short of the whole page.
    """
    around = list(page.around(next(n for n, c in enumerate(page.containers) if c.path == path)))
    top = next((n for kind in ("article", "main") for n in reversed(around) if page.containers[n].tag == kind), around[0])
    titles = page.sums([b.title for b in page.blocks])
    titled = (n for n in around[around.index(top):] if page.containers[n].tag not in ("html", "body") and titles[n])
    found = page.containers[next(titled, top)].path
    return page.below([c.path == found for c in page.containers])


def container_text(page: Page, paths: list[int]) -> str:
    """The article at the first of ``paths`` that the page has, one block per line; else at its own best one.

    Elsewhere in the article, lists and tables that are mostly links are left out.
    """
    own = {page.containers[n].path for n, size in enumerate(page.sums([1] * len(page.blocks))) if size}
    path = next((p for p in paths if p in own), None)
    path = best_container(page) if path is None else path
    if path is None:
        return "\n".join(b.text for b in page.blocks)
    core, article = page.below([c.path == path for c in page.containers]), whole_article(page, path)
    listed = page.below([c.tag in ("ul", "ol", "dl", "table") for c in page.containers])
    return "\n".join(b.text for b in page.blocks if b.container >= 0 and (
        core[b.container] or article[b.container] and not (listed[b.container] and 2 * b.linked >= len(b.text))))


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, to ``pages`` (with ``host`` and html) and drop the html.

    A null or empty page gives an empty text. Repeated pages vote as often as they come. A host
    with very many pages only sends counts per path, and pages are not shuffled for their host.
    """
    ensure_checkpoint_dir(pages.sparkSession)

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = pd.Series([best_container(read_page(h)) for h in batch["html"]], index=batch.index, dtype="Int64")
            yield pd.DataFrame({"host": batch["host"], "path": paths}).dropna(subset=["path"])

    votes = (pages.select("host", F.col(html_col).alias("html")).mapInPandas(vote, "host string, path long")
             .groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes")).where("votes > 1"))
    # a page's own vote is its own best path, so only paths that pages agree on are kept: a few per template
    winners = votes.groupBy("host").agg(F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("order"), "path"))).alias("w")).select(
        "host", F.col("w.path").alias("_paths")).checkpoint()

    kept = [c for c in pages.columns if c not in (html_col, "text")]
    schema = pages.select(*kept, F.lit("").alias("text")).schema

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [container_text(read_page(h), [] if p is None else list(p))
                     for h, p in zip(batch[html_col], batch["_paths"])]
            yield batch[kept].assign(text=texts)

    return join_side(pages.select(*kept, html_col), winners, "host").mapInPandas(extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = with_host_and_path(read_table(spark, data_dir, "pages")).select("page_id", "url", "host", "html")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))

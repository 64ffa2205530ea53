"""Main text of web pages, found by agreement among the pages of a host.

Pages of one site share a layout. Each page votes for the container that holds
its article, named by the tags and classes that lead to it; the votes are
counted per host, and every page is read again at its host's winning path,
unless its own article stands elsewhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerlake.llm.graph import shared_copy

#: Elements that hold other blocks and may be the article's container.
CONTAINERS = frozenset("body main article section div td center".split())
#: Other elements that begin a new block of text.
BLOCKS = frozenset("""address blockquote caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hgroup
hr html li legend ol optgroup option p pre summary table tbody tfoot thead title tr ul""".split()) | CONTAINERS
#: Elements that are never part of an article.
LEFT_OUT = frozenset("""aside audio button canvas datalist footer form head iframe input map menu nav noscript object
script select style svg template textarea video""".split())
#: Words of classes, ids and roles that mark menus, adverts, notices and readers' comments.
LEFT_OUT_WORDS = frozenset("""ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disclaimer disqus footer gdpr hidden login masthead menu modal nav navbar navigation newsletter notice
notification outbrain pager pagination popup promo promotion promoted recommended related replies respond search share sharing sidebar signup
social sponsor sponsored subscribe subscription taboola toolbar widget""".split())
#: Words that may stand beside those in such a name; with any other word it says something else, as ``has-sidebar`` does.
PLACE_WORDS = frozenset("""area bar block bottom box button buttons container content entry form group header icons inner item items left link links list
main outer page panel post posts primary right secondary section site slot text top unit wrap wrapper""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Share of a page's text that the body of its article holds at least.
LEAST_SHARE = 0.8
#: Share of a page's own article that its host's path must hold to be followed.
NEARLY_ALL = 0.95
#: Text beside the body of an article belongs to it if it is as long as this or ends like a sentence.
PROSE_CHARS = 40
SENTENCE_ENDS = tuple(".!?:…。！？")
#: An element with a larger share of a page's text is never left out for its name.
MOST_SHARE = 2 / 3
#: Paths by votes that are tried on a page before the page's own choice.
PATHS_PER_HOST = 64


class Block(NamedTuple):
    """A block of text and the open containers around it, outermost first."""

    containers: tuple[int, ...]
    text: str
    headline: bool = False


@lru_cache(100_000)
def is_left_out(name: str) -> bool:
    """Whether a class, id or role as a whole names something that isn't part of an article."""
    words = [w for w in re.split(r"[^a-z0-9]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()) if w and not w[0].isdigit()]
    return not LEFT_OUT_WORDS.isdisjoint(words) and all(w in LEFT_OUT_WORDS or w in PLACE_WORDS for w in words)


class PageReader(HTMLParser):
    """Reads the blocks of one page, without what is never part of an article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, bool]] = []  # tag, whether text in it is left out, is a container, has a doubtful name
        self.doubtful: tuple[int, ...] = ()
        self.n_doubtful = 0
        self.read: list[tuple[tuple[int, ...], bool, list[tuple[str, tuple[int, ...]]]]] = []
        self.around: list[int] = []
        self.paths: list[str] = []
        self.blocks: list[Block] = []
        self.text: list[tuple[str, tuple[int, ...]]] = []

    def _end_block(self) -> None:
        if self.text:
            self.read.append((tuple(self.around), any(o[0] in ("h1", "h2") for o in self.open), self.text))
            self.text = []

    def finish(self) -> None:
        """Make the blocks, without elements that are left out for their names."""
        self._end_block()
        held, total = [0] * self.n_doubtful, 0
        for _, _, parts in self.read:
            for text, doubtful in parts:
                size = len(text.strip())
                total += size
                for i in doubtful:
                    held[i] += size
        out = {i for i, size in enumerate(held) if size <= MOST_SHARE * total}
        for around, headline, parts in self.read:
            if text := " ".join("".join([t for t, doubtful in parts if not doubtful or out.isdisjoint(doubtful)]).split()):
                self.blocks.append(Block(around, text, headline))

    def _pop(self) -> None:
        _, _, container, doubtful = self.open.pop()
        if container:
            self.around.pop()
        if doubtful:
            self.doubtful = self.doubtful[:-1]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" or tag in ("td", "th"):
            self.text.append((" ", self.doubtful))
        block = tag in BLOCKS or tag in LEFT_OUT
        if block:
            self._end_block()
            if tag not in CONTAINERS or tag != "td":
                self._close_implied(tag)
        if tag in VOID:
            return
        out = (bool(self.open) and self.open[-1][1]) or (tag in LEFT_OUT and tag != "form")
        doubtful = False
        if not out and tag == "header":
            doubtful = "article" not in (o[0] for o in self.open)
        elif not out and tag not in ("html", "body", "main", "article"):
            names = [(k, n) for k, v in attrs if k in ("class", "id", "role") and v for n in v.split()]
            # Ids of headings and sections are often made from their titles.
            titled = tag in HEADINGS or tag == "section" or ("class", "section") in names
            doubtful = tag == "form" or any(is_left_out(n) for k, n in names if k != "id" or not titled)
        if doubtful:
            self.doubtful += (self.n_doubtful,)
            self.n_doubtful += 1
        if block or out or doubtful:
            container = tag in CONTAINERS and not out
            if container:
                classes = next((v for k, v in attrs if k == "class" and v), "")
                step = ".".join([tag, *sorted({re.sub(r"\d+", "#", c) for c in classes.split()})])
                self.paths.append(f"{self.paths[self.around[-1]]}>{step}" if self.around else step)
                self.around.append(len(self.paths) - 1)
            self.open.append((tag, out, container, doubtful))

    def _close_implied(self, tag: str) -> None:
        """A new block ends an open paragraph; an item ends the item before it."""
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name == "p" or (name == tag and tag in ("li", "tr", "dd", "dt", "option")) or (tag in HEADINGS and name in HEADINGS):
                while len(self.open) > i:
                    self._pop()
                return
            if name in CONTAINERS or name in ("ul", "ol", "table") or name in LEFT_OUT:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in LEFT_OUT:
            self._end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                while len(self.open) > i:
                    self._pop()
                return
            if tag not in BLOCKS and tag not in LEFT_OUT and self.open[i][0] in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append((data, self.doubtful))


def read_page(html: str | None) -> PageReader:
    """The blocks and container paths of a page; damaged markup is read as far as it goes."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader.finish()
    return reader


def sizes(page: PageReader) -> list[int]:
    """Characters of text in each container, with all that it contains."""
    held = [0] * len(page.paths)
    for block in page.blocks:
        for container in block.containers:
            held[container] += len(block.text)
    return held


def own_choice(page: PageReader) -> int | None:
    """The innermost container that holds the whole article: its body, its headline and the prose around them.

    None if there is no such container.
    """
    held, total = sizes(page), sum(len(b.text) for b in page.blocks)
    full = [i for i, size in enumerate(held) if size and size >= LEAST_SHARE * total]
    body = max(full, key=lambda i: page.paths[i].count(">"), default=None)
    if body is None or held[body] == total:
        return body
    inside = [i for i, b in enumerate(page.blocks) if body in b.containers]
    around = page.blocks[inside[0]].containers
    around = around[: around.index(body) + 1]
    # The nearest heading before a body that has none is its headline.
    headline = None if any(page.blocks[i].headline for i in inside) else max((i for i in range(inside[0]) if page.blocks[i].headline), default=None)
    depth = len(around)
    for i, block in enumerate(page.blocks):
        loose = block.containers == around[: len(block.containers)]
        if body not in block.containers and (loose or i == headline or len(block.text) >= PROSE_CHARS or block.text.endswith(SENTENCE_ENDS)):
            depth = min(depth, sum(c in around for c in block.containers))
    return around[depth - 1] if depth else None


def paths_beside(page: PageReader, own: int) -> set[str]:
    """Paths of the containers with text outside the page's own choice."""
    around = next(b.containers for b in page.blocks if own in b.containers)
    outside = {c for b in page.blocks if own not in b.containers for c in b.containers}
    return {page.paths[c] for c in outside.difference(around)} - {page.paths[own]}


def main_text(page: PageReader, paths: list[str], beside: list[str] | tuple[str, ...] = ()) -> str:
    """The page's article: what stands at the first of ``paths`` that holds nearly all of the page's own choice, else that choice.

    ``beside`` are paths that stand beside the article on other pages; if the
    page's own choice is one of them, it gives way to any of ``paths`` with text.
    """
    own = own_choice(page)
    mine = [b for b in page.blocks if own is None or own in b.containers]
    least = 0 if own is not None and page.paths[own] in beside else NEARLY_ALL * sum(len(b.text) for b in mine)
    for path in paths:
        chosen = {i for i, p in enumerate(page.paths) if p == path}
        found = [b for b in page.blocks if not chosen.isdisjoint(b.containers)]
        if found and sum(len(b.text) for b in mine if not chosen.isdisjoint(b.containers)) >= least:
            return "\n\n".join(b.text for b in found)
    return "\n\n".join(b.text for b in mine)


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url`` and ``text``: the article's blocks in page
    order, white space in a block as one space, blocks joined by an empty
    line. Null, empty and text-free pages have an empty text. Pages without a
    host vote together. Repeated rows come back repeated; other columns are
    ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"), host.alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], list[int]] = {}
            for name, html in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
                page = read_page(html.as_py())
                if (own := own_choice(page)) is not None:
                    votes.setdefault((name, page.paths[own]), [0, 0])[0] += 1
                    for path in paths_beside(page, own):
                        votes.setdefault((name, path), [0, 0])[1] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in votes], pa.string()), pa.array([k[1] for k in votes], pa.string()),
                 pa.array([v[0] for v in votes.values()], pa.int64()), pa.array([v[1] for v in votes.values()], pa.int64())],
                ["host", "path", "votes", "beside"])

    counted = pages.select("host", "html").mapInArrow(vote, "host string, path string, votes long, beside long").groupBy("host", "path").agg(F.sum("votes").alias("votes"), F.sum("beside").alias("beside"))
    # A path that more often stands beside the article than around it is no article's container.
    counted = counted.where("votes > 0").withColumn("aside", F.col("beside") > F.col("votes"))
    ranked = counted.withColumn("rank", F.row_number().over(Window.partitionBy("host", "aside").orderBy(F.desc("votes"), "path"))).where(F.col("rank") <= PATHS_PER_HOST)
    listed = lambda aside: F.transform(F.array_sort(F.collect_list(F.when(F.col("aside") == aside, F.struct("rank", "path")))), lambda x: x.path)
    winners = shared_copy(ranked.groupBy("host").agg(listed(False).alias("paths"), listed(True).alias("beside")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                texts = [main_text(read_page(h.as_py()), p.as_py() or [], b.as_py() or [])
                         for h, p, b in zip(batch.column("html"), batch.column("paths"), batch.column("beside"), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.join(winners, "host", "left").select("page_id", "url", "html", "paths", "beside").mapInArrow(extract, "page_id long, url string, text string")

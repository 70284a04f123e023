"""Main text of web pages by consensus paths of their hosts.

Pages of one host share a template, so the place of the article can be voted
on instead of guessed page by page:

1. every page scores its containers by how much running text they hold against
   link text, and names them by a generalised path of tags and classes
   (numbers removed);
2. the scores are summed per host and path in Spark, and the best path wins;
   it is widened to the containers around it as long as they add text which is not
   mostly links, such as a headline or lead above the sections of an article;
3. every page is read again and gives the text of its elements at the winning
   path.  A page without such an element falls back to its own best container.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import staged
from tessera.tables import read_table

# elements whose content is not text of the page
SILENT = frozenset("script style noscript template svg canvas iframe object embed head select textarea input button audio video".split())
# elements around the article, as a rule
AROUND_TAGS = frozenset("nav header footer aside form dialog menu".split())
# words in class, id or role that mark parts around the article
AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|side|menu|nav\w*|breadcrumbs?|header|footer|cookies?|consent|notices?|popup|modal|"
    r"newsletter|subscribe|share|sharing|social|related|recommended|login|signup|search|pagination|pager|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|replies|reply|disqus)(?:$|[\s_-])", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# an opening tag of the key ends an open element of the values
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
CONTAINERS = frozenset("article main section div td body blockquote".split())
PATH_DEPTH = 48  # deeper elements share the path of the one at this depth


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    path: str
    depth: int
    parent: Element | None
    state: str  # "" for plain elements, "silent", "around" or "comments"
    text: int = 0  # characters of running text in it, outside its links
    links: int = 0
    inner: int = 0  # running text in it and below
    paragraphs: int = 0  # paragraphs and main headings in it and below
    skipped: bool = False
    chosen: bool = False


class PageParser(HTMLParser):
    """Collects text blocks in page order; every piece of a block knows the element it stands in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.at = self.root = Element("", "", 0, None, "")
        self.elements: list[Element] = [self.root]  # parents first
        self.open = Counter()
        self.parts: list[tuple[Element, str]] = []
        self.blocks: list[list[tuple[Element, str]]] = []

    def flush(self) -> None:
        if self.parts:
            self.blocks.append(self.parts)
            self.parts = []

    def _leave(self, element: Element) -> None:
        """End an element and all that is still open in it."""
        while self.at is not element.parent:
            self.open[self.at.tag] -= 1
            if self.at.tag in BLOCKS:
                self.flush()
            self.at = self.at.parent

    def _open(self, tag: str, stop: frozenset[str] = frozenset()) -> Element | None:
        """The innermost open element of this tag; None if there is none before one of ``stop``."""
        element = self.at if self.open[tag] else self.root
        while element.parent and element.tag != tag:
            if element.tag in stop:
                return None
            element = element.parent
        return element if element.parent else None

    def _state(self, tag: str, marks: str, is_hidden: bool) -> str:
        if tag in SILENT or is_hidden:
            return "silent"
        if tag in ("html", "body"):
            return ""
        if COMMENTS.search(marks):
            return "comments"
        is_own_header = tag == "header" and (self.open["article"] or self.open["main"])
        return "around" if tag in AROUND_TAGS and not is_own_header or AROUND.search(marks) else ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
        elif tag == "br":
            self.parts.append((self.at, " "))
        if tag in VOID:
            return
        if tag in BLOCKS and (open_p := self._open("p", CONTAINERS - {"body"})):
            self._leave(open_p)
        for other in CLOSES.get(tag, ()):
            if ended := self._open(other, frozenset(("ul", "ol", "dl", "table"))):
                self._leave(ended)
        known, up = dict(attrs), self.at
        marks = " ".join(filter(None, (known.get("class"), known.get("id"), known.get("role"))))
        path, depth = up.path, up.depth
        if tag in BLOCKS and depth < PATH_DEPTH:
            path, depth = f"{path}>{'.'.join([tag, *sorted(re.sub(r'\d+', '', known.get('class') or '').split())])}", depth + 1
        self.at = Element(tag, path, depth, up, self._state(tag, marks, "hidden" in known))
        self.elements.append(self.at)
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if element := self._open(tag, frozenset() if tag in BLOCKS else BLOCKS):
            self._leave(element)

    def handle_data(self, data: str) -> None:
        self.parts.append((self.at, data))
        if self.open["a"] > 0:
            self.at.links += len(data)
        else:
            self.at.text += len(data)

    def judge(self) -> None:
        """Decide what is skipped: silent elements, comments, and parts around the article.

        An element that looks like such a part but holds most of the page's
        running text, in several paragraphs, is a wrapper of the article, whatever it is called.
        """
        for e in self.elements:
            e.skipped = e.state in ("silent", "comments") or bool(e.parent and e.parent.skipped)
        for e in reversed(self.elements):
            if not e.skipped:
                e.inner += e.text
                e.paragraphs += e.tag in ("p", "h1")
            if e.parent:
                e.parent.inner += e.inner
                e.parent.paragraphs += e.paragraphs
        for e in self.elements:
            is_wrapper = 2 * e.inner > self.root.inner and e.paragraphs > 1
            e.skipped |= e.state == "around" and not is_wrapper or bool(e.parent and e.parent.skipped)


def parse(html: str) -> PageParser:
    """Read a whole page; broken markup is taken as browsers do, as far as it matters for text."""
    page = PageParser()
    page.feed(html)
    page.close()
    page.flush()
    page.judge()
    return page


def container_totals(page: PageParser) -> dict[str, tuple[float, int, int]]:
    """Score, running text and link text of each container path of the page.

    In the score, text counts for the container it is in and, a little less
    with every level, for those around it; link text counts against them.
    """
    totals: dict[str, tuple[float, int, int]] = {}
    sums = {id(e): [0.0, 0, 0] for e in page.elements}
    for e in reversed(page.elements):
        score, text, links = sums[id(e)]
        if e.skipped or not e.parent:
            continue
        score, text, links = score + e.text - 3 * e.links, text + e.text, links + e.links
        if e.tag in CONTAINERS and (text or links) and e.path != e.parent.path:
            before = totals.get(e.path, (0.0, 0, 0))
            totals[e.path] = (before[0] + score, before[1] + text, before[2] + links)
            score *= 0.8
        above = sums[id(e.parent)]
        above[0], above[1], above[2] = above[0] + score, above[1] + text, above[2] + links
    return totals


def own_path(page: PageParser) -> str | None:
    """The path a page would choose alone, by the rule of ``host_paths``."""
    totals = container_totals(page)
    if not totals:
        return None
    best = max(totals, key=lambda p: (totals[p][0], p))
    for path in sorted((p for p in totals if best.startswith(f"{p}>")), key=len, reverse=True):
        if path.endswith((">body", ">html")) and totals[path][1] == totals[best][1]:
            break
        if totals[path][1] - totals[best][1] < totals[path][2] - totals[best][2]:
            break
        best = path
    return best


def text_at(page: PageParser, path: str | None) -> str:
    """The text blocks below every element at ``path``, one line each."""
    paths = {e.path for e in page.elements if e.tag in CONTAINERS and not e.skipped}
    path = path if path in paths else own_path(page)
    for e in page.elements:
        e.chosen = not e.skipped and (bool(e.parent and e.parent.chosen) or e.tag in CONTAINERS and e.path == path)
    lines = (" ".join("".join(text for e, text in block if e.chosen).split()) for block in page.blocks)
    return "\n".join(filter(None, lines))


def _votes(pages: pa.Array) -> pa.Array:
    found = [container_totals(parse(html)) if html else {} for html in pages.to_pylist()]
    kind = pa.struct([("path", pa.string()), ("score", pa.float64()), ("text", pa.int64()), ("links", pa.int64())])
    return pa.array([[{"path": p, "score": s, "text": t, "links": n} for p, (s, t, n) in f.items()] for f in found], pa.list_(kind))


def _texts(pages: pa.Array, paths: pa.Array) -> pa.Array:
    return pa.array([text_at(parse(html), path) if html else "" for html, path in zip(pages.to_pylist(), paths.to_pylist(), strict=True)], pa.string())


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): for each host the container path with the highest total score, widened to the text around it."""
    vote = F.arrow_udf(_votes, "array<struct<path: string, score: double, text: bigint, links: bigint>>")
    votes = pages.select("host", F.explode(vote(F.col("html"))).alias("vote"))
    # text and links are means over the pages that have the path, which makes different paths comparable
    totals = votes.groupBy("host", "vote.path").agg(F.sum("vote.score").alias("score"), *(F.avg(f"vote.{c}").alias(c) for c in ("text", "links")))
    totals = staged(totals, "path-totals")
    best = totals.groupBy("host").agg(F.max_by(F.struct("path", "text", "links"), F.struct("score", "path")).alias("best"))
    is_around = F.col("best.path").startswith(F.concat("path", F.lit(">")))
    around = totals.join(best, "host").where(is_around).select("host", F.struct(-F.length("path"), "path", "text", "links").alias("p"))
    around = around.groupBy("host").agg(F.sort_array(F.collect_list("p")).alias("around"))  # at most PATH_DEPTH of them, nearest first

    def widen(now: Column, p: Column) -> Column:
        adds, links = p["text"] - now["text"], p["links"] - now["links"]
        is_end = now["done"] | (adds < links) | (p["path"].rlike(">(body|html)$") & (adds == 0))
        at = lambda name: F.when(is_end, now[name]).otherwise(p[name]).alias(name)
        return F.struct(at("path"), at("text"), at("links"), is_end.alias("done"))

    start = F.struct("best.path", "best.text", "best.links", F.lit(False).alias("done"))
    nearest = F.coalesce("around", F.array().cast(around.schema["around"].dataType))
    return best.join(around, "host", "left").select("host", F.reduce(nearest, start, widen)["path"].alias("path"))


def main_texts(pages: DataFrame) -> DataFrame:
    """The article text of every row of ``pages`` (page_id, url, html).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``.  Character
    references are decoded, white space inside a block becomes one space, and
    blocks are joined by one line break; nothing else is dropped or cut.  Null
    or empty pages give an empty text, pages without a readable url share one
    host, repeated rows are read each, and an empty table gives an empty result.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\s*(?:[a-zA-Z][\w+.-]*:)?//([^/?#\s]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    paths = staged(host_paths(pages), "host-paths")
    read = pages.join(paths, "host", "left").withColumn("text", F.arrow_udf(_texts, "string")(F.col("html"), F.col("path")))
    return read.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of all ``pages``."""
    return main_texts(read_table(spark, folder, "pages", ["page_id", "url", "html"]))

"""Main text of web pages.

The standard library's parser reads a page as a stream of events. Text between two block
elements is one line, with the number of tags that it had. Menus, footers, comments, scripts and
the like are left out by their element or class. Forms, headers, banners, sidebars and so on are
left out too, unless they hold most of the page's text, as a form around the whole page does.

Of the rest, lines of an article have much text for each tag: the ratio is smoothed over
neighbouring lines, and lines at or above a threshold mark the regions that hold content. A region
is an article, a main element, or else an outermost section of the page. Lines of a content region
stay, short ones too, and so do headings that lead into one. Lists of links do not: they reach
below the threshold and have no text but that of links.

A null or empty page has an empty text, and so has one without text outside the parts left
out. Unclosed elements end with the element around them; a page may stop anywhere.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from matchday.llm.words import slices
from matchday.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
LEFT_OUT = set("aside button dialog footer head iframe menu nav noscript object script select style svg template textarea".split())
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in a class or id that mark parts around an article, alone or with words for a place.
MARKS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header menu modal nav navbar navigation newsletter notice popup promo related respond share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
PLACES = set("area bar block bottom box container content global inner left list main outer page right section side site slot top wrap wrapper".split())
COMMENTS = set("comment comments disqus respond".split())
SECTIONS = set("div section table".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
SMOOTHING = [math.exp(-(d * d) / 2) for d in range(-2, 3)]

_WORDS = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


def marks_of(attrs: list[tuple[str, str | None]]) -> set[str]:
    """The marking words of an element's classes and id. A name with any other word, such as
    ``article-header`` or ``has-sidebar``, tells of something else."""
    found = set()
    named = dict(attrs)
    for name in f"{named.get('class') or ''} {named.get('id') or ''}".lower().split():
        words = set(_WORDS.findall(name))
        if words <= MARKS | PLACES:
            found |= words & MARKS
    return found


class Line(NamedTuple):
    region: int
    text: str
    tags: int
    heading: bool
    only_links: bool
    parts: tuple[int, ...]


class Element(NamedTuple):
    tag: str
    out: bool
    region: int
    parts: tuple[int, ...]


class PageLines(HTMLParser):
    """Collects the lines of a page. Region 0 is the page itself; ``parts`` are the elements around
    a line that are left out unless they hold most of the text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.lines: list[Line] = []
        self.articles: set[int] = set()
        self.regions = self.parts = self.links = 0
        self.text, self.tags, self.unlinked = [], 0, False

    def around(self) -> Element:
        return self.open[-1] if self.open else Element("", False, 0, ())

    def end_line(self) -> None:
        text = _SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            block = next((e.tag for e in reversed(self.open) if e.tag not in INLINE), "")
            around = self.around()
            self.lines.append(Line(around.region, text, self.tags, block in HEADINGS, not self.unlinked, around.parts))
        self.text, self.tags, self.unlinked = [], 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.tags += 1
            if tag == "br":
                self.text.append(" ")
        else:
            self.end_line()
            self.tags = 1
            if tag == "p":
                self._close("p", within=True)
        if tag in VOID:
            return
        _, out, region, parts = self.around()
        if not out:
            marks = marks_of(attrs)
            if region in self.articles:
                marks.discard("header")
            out = tag in LEFT_OUT or not COMMENTS.isdisjoint(marks)
            role = (dict(attrs).get("role") or "").lower()
            if (tag == "form" or role in ROLES or tag not in ("html", "body", "article", "main") and marks
                    or tag == "header" and region not in self.articles):
                self.parts += 1
                parts = (*parts, self.parts)
            if tag in ("article", "main") and region not in self.articles or tag in SECTIONS and not region:
                self.regions += 1
                region = self.regions
                if tag in ("article", "main"):
                    self.articles.add(region)
        self.links += tag == "a"
        self.open.append(Element(tag, out, region, parts))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self._close(tag)

    def _close(self, tag: str, within: bool = False) -> None:
        """Close the last open element of this name; a paragraph only within its block."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                self.links -= sum(e.tag == "a" for e in self.open[i:])
                del self.open[i:]
                return
            if within and self.open[i].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.around().out:
            self.text.append(data)
            self.unlinked |= not self.links and not data.isspace()

    def kept_lines(self) -> list[Line]:
        """The lines outside parts that hold half of the text or less."""
        size: dict[int, int] = defaultdict(int)
        for line in self.lines:
            for part in line.parts:
                size[part] += len(line.text)
        half = sum(len(line.text) for line in self.lines) / 2
        return [line for line in self.lines if all(size[part] > half for part in line.parts)]


def content_lines(lines: list[Line], articles: set[int]) -> list[str]:
    """The lines of the regions that the smoothed ratio of text to tags marks as content, and
    the headings right before them."""
    ratios = [len(line.text) / max(line.tags, 1) for line in lines]
    padded = [0.0, 0.0, *ratios, 0.0, 0.0]
    smooth = [sum(w * r for w, r in zip(SMOOTHING, padded[i:])) / sum(SMOOTHING) for i in range(len(ratios))]
    least = sum(smooth) / max(len(smooth), 1) / 2
    weight: dict[int, int] = defaultdict(int)
    for line, value in zip(lines, smooth):
        if value >= least:
            weight[line.region] += len(line.text)
    # Article elements say where the content is, unless hardly any text lies in them.
    named = weight.keys() & articles
    kept = named if sum(weight[r] for r in named) >= max(weight.values(), default=0) / 10 else weight.keys()
    rows = []
    for links, some in groupby(zip(lines, smooth), key=lambda row: row[0].only_links and not row[0].heading):
        some = list(some)
        if not links or min(value for _, value in some) >= least:
            rows += [line for line, _ in some]
    found, leads = [], False
    for line in reversed(rows):
        leads = line.region in kept or line.heading and leads
        if leads:
            found.append(line.text)
    return found[::-1]


def main_text(html: str | None) -> str:
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    return "\n".join(content_lines(page.kept_lines(), page.articles))


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(x) for x in part["html"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(rows, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_table(spark, tables_dir, "pages"))

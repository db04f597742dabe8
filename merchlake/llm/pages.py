"""Main text of web pages, without the page's furniture.

The standard library's parser streams through the page and cuts it into lines, one per
block element. Each line has a text-to-tag ratio: long paragraphs have much text per tag,
menus and link lists have little. The ratios are smoothed with a Gaussian, and lines above
a threshold of one page form the content clusters. Clusters alone would lose short lines of
an article, such as headings, so they only decide which part of the page is the article:
all lines of the part that holds the clusters are returned, whatever their length, with the
title and opening lines before it.

Tags and names such as ``form`` or ``sidebar`` mark furniture, but also wrappers around a whole
page. Marked lines are therefore kept with their mark until the page is read: a marked element
that holds the article is opened, all others are dropped.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlake.llm.tables import read_table

#: Elements that begin and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre search section summary table tbody "
    "td tfoot th thead tr ul".split())
#: Elements whose content never belongs to an article.
UNSEEN = frozenset("button canvas datalist head iframe map noscript object script select style svg template textarea "
                   "title audio video".split())
#: Elements that are furniture unless they hold the article.
FURNITURE = frozenset("aside dialog footer form header menu nav search".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Parts of a page that can be its article.
PARTS = frozenset("article main body div section td".split())
#: Words in class, id or role that mark furniture.
FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|branding|breadcrumbs?|comments?|commentlist|complementary|consent|"
    r"contentinfo|cookies?|disclaimer|disqus|footer|header|logo|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|skip|social|"
    r"sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])")
#: An open element of the key ends where one of its values begins.
IMPLIED_END = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
               "th": {"td", "th", "tr"}, "option": {"option"}}
#: An open paragraph or head ends at the next block element, unless one of these stands between.
BARRIERS = frozenset("button caption noscript object svg table td template th".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Names of the block around an article's title.
TITLE_BLOCK = re.compile(r"(?:article|content|entry|page|post|story)[_-]?header")
#: Words in names that can also mean an element around the whole page, as in "has-sidebar".
WRAPPER_NAME = re.compile(
    r"(?:^|[\s_-])(?:body|container|content|has|layout|no|page|site|with|without|wrap\w*)(?:$|[\s_-])")
WIDTH = 1.0
#: An element that can wrap a page is opened if the text outside has at most this share of its content.
REST = 0.05
#: The same share for elements that never wrap a page.
NEVER = -1.0


class Line(NamedTuple):
    """A line of a page: its text, the tags since the line before, its part, its mark, its characters
    outside links and the heading element that it fills, if any."""

    text: str
    tags: int
    part: int
    mark: int
    plain: int
    heading: str


class PageLines(HTMLParser):
    """Cuts a page into lines."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Tag, part, mark and whether the content is unseen.
        self.open: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]
        #: Where elements of each tag lie in ``open``, so that nothing has to search it.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.parents = [-1]
        self.kinds = [""]
        #: For each mark: the mark around it, the share of its content that may lie outside if it wraps
        #: a page, and whether an article element is inside.
        self.marks: list[list] = [[-1, NEVER, False]]
        self.lines: list[Line] = []
        self.pending: dict[int, list[str]] = {}
        self.plain: Counter[int] = Counter()
        self.heading = ""
        self.linked = False
        self.seen_tags = self.counted_tags = 0

    def end_line(self) -> None:
        for mark, pieces in self.pending.items():
            text = " ".join("".join(pieces).split())
            if text:
                self.lines.append(Line(text, self.seen_tags - self.counted_tags, self.open[-1][1], mark,
                                       self.plain[mark], self.heading))
                self.counted_tags = self.seen_tags
        self.pending.clear()
        self.plain.clear()
        self.heading = ""

    def innermost(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of the tags; 0 if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def close_from(self, place: int) -> None:
        for tag, *_ in self.open[place:]:
            self.places[tag].pop()
        del self.open[place:]

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_line()
            paragraph = self.innermost(("p", "head"))
            if paragraph and paragraph > self.innermost(BARRIERS):
                self.close_from(paragraph)
            self.heading = tag if tag in HEADINGS else ""
        self.seen_tags += 1
        if tag == "a":
            self.linked = any(name == "href" for name, _ in attrs)
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        if tag not in BLOCKS and tag not in FURNITURE and tag not in UNSEEN and not attrs:
            return
        if self.open[-1][0] in IMPLIED_END and tag in IMPLIED_END[self.open[-1][0]]:
            self.close_from(len(self.open) - 1)
        _, part, mark, unseen = self.open[-1]
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        unseen = unseen or tag in UNSEEN or any(name == "hidden" for name, _ in attrs)
        furniture = tag in FURNITURE
        telling = names
        if self.places["article"] or self.places["main"] or TITLE_BLOCK.search(names):
            # The header of an article holds its title.
            furniture = furniture and tag != "header"
            telling = names.replace("header", "")
        if furniture or tag not in ("html", "body", "article", "main") and FURNITURE_NAME.search(telling):
            rest = REST if tag == "form" or WRAPPER_NAME.search(names) else 0.0
            self.marks.append([mark, NEVER if furniture and tag != "form" else rest, False])
            mark = len(self.marks) - 1
        if tag in PARTS:
            self.parents.append(part)
            self.kinds.append("article" if "articleBody" in str(attrs) else "main" if "main" in names.split() else tag)
            part = len(self.parents) - 1
            if self.kinds[-1] in ("article", "main") and not unseen:
                around = mark
                while around > 0 and not self.marks[around][2]:
                    self.marks[around][2] = True
                    around = self.marks[around][0]
        if tag != "p" or (mark, unseen) != self.open[-1][2:]:
            self.places[tag].append(len(self.open))
            self.open.append((tag, part, mark, unseen))

    def handle_startendtag(self, tag, attrs):
        if tag in VOID or tag in BLOCKS:
            self.handle_starttag(tag, attrs)
            if tag not in VOID:
                self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_line()
        self.seen_tags += 1
        if tag == "a":
            self.linked = False
        place = self.innermost((tag,))
        if place and (tag in PARTS or place > self.innermost(PARTS)):
            self.close_from(place)

    def handle_data(self, data):
        if not self.open[-1][3]:
            mark = self.open[-1][2]
            self.pending.setdefault(mark, []).append(data)
            if not self.linked:
                self.plain[mark] += len(data.strip())

    def shown_marks(self) -> set[int]:
        """Marks whose lines belong to the page's content: none, and those of elements around the article."""
        count = len(self.marks)
        marked = [line.mark for line in self.lines]
        inside = np.bincount(marked, content_weights(self.lines), count)
        for mark in range(count - 1, 0, -1):
            inside[self.marks[mark][0]] += inside[mark]
        # Text that can be an article's: titles and links alone don't make one, an article element does.
        own = np.bincount(marked, [
            0 if line.heading or not line.plain else np.inf if self.kinds[line.part] in ("article", "main")
            else line.plain for line in self.lines], count)
        opened, shown = {0}, own[0]
        # The fullest first, so that a notice before the article's wrapper isn't taken for it.
        for mark in (np.argsort(-inside[1:], kind="stable") + 1).tolist():
            around, rest, article = self.marks[mark]
            if around in opened and inside[mark] and (
                    article and inside[mark] * 2 >= inside[0] or shown <= rest * inside[mark]):
                opened.add(mark)
                shown += own[mark]
        return opened


def content_weights(lines: list[Line]) -> np.ndarray:
    """Length of each line whose smoothed text-to-tag ratio reaches the page's threshold, 0 for others."""
    lengths = np.array([len(line.text) for line in lines], float)
    ratios = lengths / np.maximum([line.tags for line in lines], 1)
    reach = np.arange(-3, 4)
    kernel = np.exp(-reach ** 2 / (2 * WIDTH ** 2))
    smooth = np.convolve(np.pad(ratios, 3, mode="edge"), kernel / kernel.sum(), mode="valid")
    return lengths * (smooth >= min(smooth.std(), smooth.max()))


def opening_lines(lines: list[Line], kept: list[int], first: int, around: set[int]) -> list[int]:
    """Lines before the article's part that belong to it, as places in ``lines``.

    These are the nearest title and what follows it, or the lines and headings directly before the
    part, up to the next link or furniture. ``first`` is the part's first place in ``kept``.
    """
    start = first
    while start and kept[start - 1] == kept[start] - 1:
        before = lines[kept[start - 1]]
        if not before.plain or not (before.heading or before.part in around):
            break
        start -= 1
    titles = [i for i in range(first) if lines[kept[i]].heading == "h1"]
    return [i for i in kept[min([start, *titles[-1:]]):first] if lines[i].plain or lines[i].heading]


def main_text(html: str | None) -> str:
    """Text of the article in ``html``: its blocks in page order, joined by one space."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    shown = page.shown_marks()
    kept = [i for i, line in enumerate(page.lines) if line.mark in shown]
    if not kept:
        return ""
    lines = [page.lines[i] for i in kept]
    inside = np.bincount([line.part for line in lines], content_weights(lines), len(page.parents))
    for part in range(len(inside) - 1, 0, -1):
        inside[page.parents[part]] += inside[part]
    named = [part for part, kind in enumerate(page.kinds)
             if kind in ("article", "main") and inside[part] * 2 >= inside[0]]
    # Among named parts the innermost wins; otherwise the smallest part with all clusters.
    chosen = named[-1] if named else int(np.flatnonzero(inside >= inside[0])[-1])
    within = np.zeros(len(inside), bool)
    within[chosen] = True
    for part in range(chosen + 1, len(inside)):
        within[part] = within[page.parents[part]]
    article = [i for i, line in zip(kept, lines, strict=True) if within[line.part]]
    if all(page.lines[i].heading != "h1" for i in article):
        around, part = set(), chosen
        while part > 0:
            part = page.parents[part]
            around.add(part)
        article = opening_lines(page.lines, kept, kept.index(article[0]), around) + article
    return " ".join(page.lines[i].text for i in article)


def extract_main_text(html: Column | str) -> Column:
    """Main text of a column of web pages.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out, but not an article inside an element that is marked as one of them,
    nor its own header. A title and opening lines directly before the article's element belong
    to it. Character references are decoded, and white space inside a block becomes one space. Null and empty pages, and pages without text, give an empty string.
    Broken markup is read as far as it goes; a text without any markup is returned whole.
    """
    @F.arrow_udf("string")
    def main_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(page.as_py()) for page in pages], pa.string())
    return main_texts(html)


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page and its length in characters."""
    pages = read_table(spark, folder, "pages")
    return (pages.select("page_id", "url", extract_main_text("html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))

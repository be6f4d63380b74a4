"""The main text of web pages, by composite text density.

Running text has many characters for each tag and few of them in links;
menus and lists of links have the opposite.  For every element the parser
counts characters and tags, all and in links, and derives a link-adjusted
density.  The element whose children have the highest densities in sum
marks the main text; the lowest density on the way from it up to the body
is the threshold that parts beside it must reach to belong to it.  An
article or main element around it is taken as a whole, without lists of
links.  Elements that hold something else (navigation, scripts and the like)
never count.  Forms, and parts named like adverts or comments, don't count
beside the main text; in it they go only if they also look the part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from math import e, log
import re

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split())
#: Elements whose start ends an open element of the same group.
SIBLINGS = {t: group for group in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",), ("thead", "tbody", "tfoot"))
            for t in group}
#: Where the search for an element to close by a new sibling ends.
CONTAINERS = frozenset("ul ol menu dl table select body html".split())
#: Elements that hold no running text of a page.
SKIPPED = frozenset(
    "head title script style noscript template nav footer aside button select textarea iframe object svg math "
    "canvas audio video dialog menu search".split())
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
#: Elements that mark the article of a page.
MARKS = ("article", "main")
#: Words in a class or id that make it likely that a part is no article text.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notices disclaimer popup modal overlay sidebar menu menus nav navbar navigation breadcrumb breadcrumbs pagination pager "
    "footer masthead share sharing social related recommended subscribe subscription newsletter signup login "
    "comment comments commentlist disqus reply replies respond toolbar widget widgets".split())
_NAME_PARTS = re.compile("[A-Za-z][a-z]*|[A-Z]+")


class _Page(HTMLParser):
    """Elements in page order, with their counts, and the texts between them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.ends = ["html"], [-1], [0]
        self.chars, self.link_chars, self.below, self.links = [0], [0], [0], [0]
        self.open, self.skipping, self.linked = [0], 0, 0
        self.texts: list[tuple[int, str]] = []
        #: Elements that are no article text by their name, unless their text says otherwise.
        self.doubtful: list[int] = []
        self.breaks: Counter[int] = Counter()

    def _skipped(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        if tag in SKIPPED:
            return True
        inside = any(self.tags[i] in MARKS for i in self.open)
        if tag == "header" and not inside:
            return True
        if tag in ("html", "body", "article", "main"):
            return False
        for name, value in attributes:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name == "role" and value in SKIPPED_ROLES:
                return True
            if name == "style" and value and "display:none" in value.replace(" ", "").lower():
                return True
        return False

    def _doubtful(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        if tag == "form":
            return True
        if tag in ("html", "body", *MARKS):
            return False
        for name, value in attributes:
            if name == "role" and value == "form":
                return True
            if name == "class" and value or name == "id" and value and tag not in HEADINGS:
                # Sections and headings are often named by their titles, of which one word says little.
                whole = tag == "section" or tag in HEADINGS
                if any(part.lower() in SKIPPED_NAMES for part in (value.split() if whole else _NAME_PARTS.findall(value))):
                    return True
        return False

    def _close(self, depth: int) -> None:
        """Close the open elements from ``depth`` on."""
        for node in reversed(self.open[depth:]):
            self.ends[node] = len(self.tags)
            self.linked -= self.tags[node] == "a"
            if self.skipping == node:
                self.skipping = 0
        del self.open[depth:]

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.texts.append((-1, ""))
        if tag in VOID:
            self.texts.append((self.open[-1], " "))
            self.breaks[self.open[-1]] += tag == "br"
            return
        group = SIBLINGS.get(tag, ("p",) if tag in BLOCKS else ())
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[depth]]
            if name in group:
                self._close(depth)
                break
            if name in CONTAINERS or group == ("p",) and name in BLOCKS:
                break
        node = len(self.tags)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        for counts in (self.chars, self.link_chars, self.ends):
            counts.append(0)
        if not self.skipping and self._skipped(tag, attributes):
            self.skipping = node
        elif not self.skipping and self._doubtful(tag, attributes):
            self.doubtful.append(node)
        self.linked += tag == "a"
        self.below.append(int(not self.skipping))
        self.links.append(int(tag == "a" and not self.skipping))
        self.open.append(node)

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.texts.append((-1, ""))
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[depth]]
            if name == tag:
                self._close(depth)
                return
            if tag not in BLOCKS and name in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if self.skipping:
            return
        node, n = self.open[-1], len(data) - data.count(" ")
        self.texts.append((node, data))
        self.chars[node] += n
        self.link_chars[node] += n if self.linked else 0


class _Totals:
    """Counts of each element with all that is in it, without the elements ``out``."""

    def __init__(self, page: _Page, out: list[int]):
        counts = [list(c) for c in (page.chars, page.link_chars, page.below, page.links)]
        end = 0
        for node in out:
            for i in range(max(node, end), page.ends[node]):
                for c in counts:
                    c[i] = 0
            end = max(end, page.ends[node])
        for node in range(len(page.tags) - 1, 0, -1):
            for c in counts:
                c[page.parents[node]] += c[node]
        self.chars, self.link_chars, self.below, self.links = counts
        self.body_links = self.link_chars[0] / max(self.chars[0], 1)

    def density(self, node: int) -> float:
        chars, linked = self.chars[node], self.link_chars[node]
        if not chars:
            return 0.0
        tags = max(self.below[node], 1)
        base = log(chars * linked / max(chars - linked, 1) + self.body_links * chars + e)
        return chars / tags * log(chars * tags / max(linked, 1) / max(self.links[node], 1) + 1) / log(base + 1)

    def linked(self, node: int) -> bool:
        """Whether most of the text is in links."""
        return 2 * self.link_chars[node] > self.chars[node]


def _beside(page: _Page, found: _Totals, marked: list[int]) -> list[int]:
    """The doubtful elements that aren't around the main text, as a form around a whole page is."""
    if not page.doubtful:
        return []
    plain = [a - b for a, b in zip(found.chars, found.link_chars)]

    def around(node: int) -> bool:
        if any(node < m < page.ends[node] for m in marked):
            return True
        return 2 * plain[node] > plain[0] and (not marked or any(m < node < page.ends[m] for m in marked))

    return [node for node in page.doubtful if not around(node)]


def _main_elements(page: _Page) -> list[bool]:
    """For each element whether its own text belongs to the main text."""
    page._close(0)
    n = len(page.tags)
    marked = [i for i in range(n) if page.tags[i] in MARKS]
    whole = _Totals(page, [])
    doubtful = _beside(page, whole, marked)
    sure = _Totals(page, doubtful) if doubtful else whole
    densities, sums = [sure.density(node) for node in range(n)], [0.0] * n
    for node in range(1, n):
        sums[page.parents[node]] += densities[node]
    node = max(range(n), key=lambda i: (sums[i], -i))
    # A text with line breaks instead of paragraphs is one element among others.
    node = next((i for i, k in page.breaks.items() if k > 1 and page.parents[i] == node and page.tags[i] != "p"
                 and 2 * densities[i] > sums[node]), node)
    path = [node]
    while path[-1]:
        path.append(page.parents[path[-1]])
    threshold = min(densities[i] for i in path)
    # The page's own mark of its article holds headline and short paragraphs too.
    top = next((i for i in reversed(path) if page.tags[i] in MARKS), None)
    kept = [False] * n

    def put(node: int, value: bool) -> None:
        kept[node:page.ends[node]] = [value] * (page.ends[node] - node)

    put(node if top is None else top, True)
    for inner, outer in zip(path, path[1:]) if top is None else ():
        children, child = [], outer + 1
        while child < page.ends[outer]:
            children.append(child)
            child = page.ends[child]
        # Text between the parts, with the inline elements in it, is a part as well.
        loose = [i for i in children if page.tags[i] not in BLOCKS and i != inner]
        kept[outer] = page.chars[outer] + sum(sure.chars[i] for i in loose) >= max(threshold, 1)
        follows = False
        for child in reversed(children):
            if child == inner:
                follows = True
                continue
            if page.tags[child] in HEADINGS:
                put(child, follows)  # a heading goes with what it is the heading of
                continue
            if page.tags[child] not in BLOCKS and not any(page.tags[i] in BLOCKS for i in range(child, page.ends[child])):
                put(child, kept[outer])
                continue
            # One paragraph of running text is enough, whatever short ones are with it.
            follows = any(densities[i] >= threshold and not sure.linked(i) or page.tags[i] in MARKS
                          for i in range(child, page.ends[child]) if page.tags[i] in BLOCKS)
            put(child, follows)
    skip = 0
    for i in range(n):
        if i >= skip and kept[i] and i not in path and page.tags[i] in BLOCKS and densities[i] < threshold and sure.linked(i):
            put(i, False)
            skip = page.ends[i]
    scope = densities[node if top is None else top]
    for i in doubtful:
        if kept[i] and (whole.linked(i) or not any(2 * whole.density(j) >= scope for j in range(i, page.ends[i]) if page.tags[j] in BLOCKS)):
            put(i, False)
    return kept


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in order, one on each line.

    White space in a block, a line break element included, becomes one
    space.  A page without text, or null, gives an empty text.
    """
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    kept = _main_elements(page)
    blocks: list[list[str]] = [[]]
    for node, text in page.texts:
        if node < 0:
            blocks.append([])
        elif kept[node]:
            blocks[-1].append(text)
    joined = (" ".join("".join(block).split()) for block in blocks if block)
    return "\n".join(block for block in joined if block)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; other columns are not read."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long")

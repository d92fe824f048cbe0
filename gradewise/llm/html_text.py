"""Main text of web pages by composite text density.

For every block element the density is its characters outside links per block
tag.  An element's score is the sum of its children's densities, so the element
that directly holds many dense blocks (the article body) scores highest; the
headings before it belong to it.  The lowest density on the way up to the page's
body is the threshold that other parts must reach to count too.

Tags, roles, classes and ids that speak for or against a part (an ``article``, a
menu, a sidebar, an advert, reader comments) are evidence only: they multiply the
characters below them by a fixed factor.  A part is left out when its weighted
density is too low, never for its name alone, so a page whose whole text lies in a
``widget`` or a form keeps it.  Only what a browser doesn't show as text (scripts,
styles, form controls, hidden elements) is skipped beforehand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_SKIPPED = set(
    "head script style noscript template iframe object svg math canvas audio video map button select textarea input".split()
)
_BESIDE = set("nav aside footer form dialog menu".split())
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# What an opening tag ends without an end tag of its own, and the elements that such an end doesn't reach beyond.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody"}, {"table"}),
    "tfoot": ({"thead", "tbody"}, {"table"}),
}
_IN_PARAGRAPH = ({"p"}, {"td", "th", "li", "dd", "div", "article", "section", "main", "body", "table", "button"})
# Words in a class, id or role that mark parts which are not the article.
_NOISE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|banner|sponsor(?:ed)?|promos?|promotion|"
    r"nav|navbar|navigation|menu|breadcrumbs?|sidebar|side-?bar|aside|complementary|widget|"
    r"footer|foot|contentinfo|masthead|site-?header|page-?header|topbar|"
    r"comments?|commentlist|disqus|replies|respond|reactions|discussion|"
    r"notices?|cookies?|consent|gdpr|alert|popup|modal|overlay|dialog|"
    r"related|recommended|share|sharing|social|newsletter|subscribe|subscription|signup|login|search|"
    r"copyright|disclaimer|pagination|pager)(?=$|[\s_-]|\d)",
    re.IGNORECASE,
)
# Classes that tell how a page is laid out, such as has-sidebar or page-with-ads.
_LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|not|with|without)[_-]\S*", re.IGNORECASE)
#: How many times more, or fewer, characters a part counts for by its tag or names.
EVIDENCE = 16.0
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


def _is_noise(names: str) -> bool:
    return bool(names) and _NOISE.search(_LAYOUT.sub(" ", names)) is not None


class _Page(HTMLParser):
    """Elements of a page in document order, with their characters outside links, and the text runs between blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.ends = ["#page"], [-1], [0]
        self.chars, self.skipped = [0], [False]
        # How many signs (its tag, its names) speak against an element being article text.
        self.doubts = [0]
        self.open = [0]
        self.skipping = self.links = self.articles = self.block = 0
        # Whether an article or main element holds text.
        self.filled = False
        self.runs: list[tuple[int, int, str]] = []

    def _close(self, depth: int) -> None:
        while len(self.open) > depth:
            node = self.open.pop()
            tag = self.tags[node]
            self.ends[node] = len(self.tags)
            self.skipping -= self.skipped[node]
            self.links -= tag == "a"
            self.articles -= tag in ("article", "main")
            self.block += tag not in _INLINE

    def _close_implied(self, ended: set[str], bounds: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in ended:
                return self._close(depth)
            if tag in bounds:
                return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            if tag not in _INLINE:
                self.block += 1
            elif tag == "br" and self.runs:
                self.handle_data(" ")
            return
        if tag not in _INLINE:
            self._close_implied(*_IN_PARAGRAPH)
            self.block += 1
        if tag in _ENDS:
            self._close_implied(*_ENDS[tag])
        if tag == "a":
            self._close_implied({"a"}, _IN_PARAGRAPH[1] | {"p"})
        names = " ".join(v for k, v in attrs if k in ("class", "role") and v)
        own_id = " ".join(v for k, v in attrs if k == "id" and v and tag not in _HEADINGS)
        within = self.articles > 0
        beside = tag in _BESIDE or (tag == "header" and not within)
        named = _is_noise(names) or (_is_noise(own_id) and not (tag == "section" and within))
        self.doubts.append(0 if tag in ("article", "main", "body", "html") else beside + named)
        skipped = tag in _SKIPPED or any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.ends.append(0)
        self.chars.append(0)
        self.skipped.append(skipped)
        self.open.append(len(self.tags) - 1)
        self.skipping += skipped
        self.links += tag == "a"
        self.articles += tag in ("article", "main")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_data(" ")
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                return self._close(depth)
            if tag in _INLINE and self.tags[self.open[depth]] not in _INLINE:
                return None

    def handle_data(self, data: str) -> None:
        if self.skipping or not data:
            return
        self.runs.append((self.open[-1], self.block, data))
        self.filled = self.filled or (self.articles > 0 and not data.isspace())
        # Linked text hardly counts in an article, and not at all elsewhere.
        share = 1.0 if not self.links else 1 / EVIDENCE if self.articles else 0.0
        self.chars[self.open[-1]] += share * len(data.strip())


def _densities(page: _Page) -> tuple[list[float], list[float]]:
    """Weighted characters outside links per block, and the sum of the children's, for every element."""
    n, tags, parents = len(page.tags), page.tags, page.parents
    weight, within = [1.0] * n, [False] * n
    for i in range(1, n):
        article = tags[i] in ("article", "main")
        weight[i] = weight[parents[i]] * EVIDENCE ** ((article and not within[parents[i]]) - page.doubts[i])
        within[i] = within[parents[i]] or article
    text = [size * w for size, w in zip(page.chars, weight)]
    blocks = [int(not skipped and tag not in _INLINE) for skipped, tag in zip(page.skipped, tags)]
    density, score = [0.0] * n, [0.0] * n
    for i in range(n - 1, -1, -1):
        density[i] = text[i] / max(blocks[i], 1)
        if i:
            text[parents[i]] += text[i]
            blocks[parents[i]] += blocks[i]
            score[parents[i]] += density[i] if tags[i] not in _INLINE else 0
    return density, score


def _chosen(page: _Page) -> bytearray:
    """Which elements to keep: the best-scored subtree, its headings, and other parts as dense as its threshold.

    A single block beside the subtree, such as a notice or an imprint, has no
    blocks of its own to tell it from an article by, so it needs the usual density
    of the subtree's blocks.
    """
    n, tags, parents, ends = len(page.tags), page.tags, page.parents, page.ends
    density, score = _densities(page)
    best = max(range(n), key=lambda i: (score[i], -i))
    path, up = {best}, best
    while up > 0 and tags[up] != "body":
        up = parents[up]
        path.add(up)
    threshold = min(density[i] for i in path if density[i] > 0) if score[best] > 0 else 0.0
    parts = sum(parents[i] == best and density[i] > 0 and tags[i] not in _INLINE for i in range(best + 1, ends[best]))
    usual = score[best] / max(parts, 1)
    kept, i, taken = bytearray(b"\x01" * n), 0, 0
    while i < n:
        inside = i < taken
        heads = tags[i] in _HEADINGS and parents[i] in path and i < best
        needed = threshold if inside or score[i] > 0 else max(threshold, usual)
        sparse = density[i] < needed or (density[i] == 0 and page.doubts[i] > 0)
        if i < best < ends[i] or tags[i] in _INLINE:
            i += 1
        elif sparse and (page.doubts[i] > 0 if inside else not heads) and (i != best or density[i] == 0):
            kept[i : ends[i]] = bytes(ends[i] - i)
            i = ends[i]
        else:
            taken = max(taken, ends[i])
            i += 1
    return kept


def main_text(html: str | None) -> str:
    """The article text of a page: one line per block, white space inside a block reduced to single spaces.

    A page whose ``article`` elements are all empty has no article text.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page._close(1)
    page.ends[0] = len(page.tags)
    if "article" in page.tags and not page.filled:
        return ""
    kept, blocks, at = _chosen(page), [], None
    for node, block, data in page.runs:
        if kept[node]:
            if block != at:
                blocks.append([])
                at = block
            blocks[-1].append(data)
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def _extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for html in batches:
        yield html.map(main_text, na_action=None)


def extract_text(pages: DataFrame, html_col: str = "html", output: str = "text") -> DataFrame:
    """Add the main text of each page as column ``output``, replacing a column of that name.

    A null or empty page, and one without article text, gives an empty text.
    Works on whole pages and needs no shuffle.
    """
    return pages.withColumn(output, F.pandas_udf(_extract, "string")(F.col(html_col)))

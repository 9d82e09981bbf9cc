"""Main text of web pages by composite text density.

Every block element of a page gets a density: its characters per tag, corrected for link
text. The element whose children's densities add up to the most holds the article. The
lowest density on its path up to the page's body is the threshold for other parts of the
same article elsewhere in the page. Headings and text right beside the article belong to it
at any density, unless they are mostly links.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.blocks import text_blocks

# Elements that begin a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
ASIDE = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe menu nav object search select svg video".split())
# Names in class, id or role that mark menus, notices, adverts, comments and the like.
ASIDE_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist comments contentinfo cookie "
    "cookies consent disqus footer masthead menu modal nav navbar navigation newsletter notice notices outbrain overlay pager "
    "pagination popup promo promoted recommended related replies respond share sharing sidebar signup social sponsor "
    "sponsored subscribe taboola toolbar widget".split())
# Words that say where such a part stands or how it looks. Any other word, as in "with-sidebar", speaks of something else.
PLACE_NAMES = frozenset(
    "area bar block bottom box global google inline left links list main page placeholder post primary reader readers right "
    "secondary section site slot top unit user users".split())
# Elements that an opening tag of the same group closes, up to the list or table around them.
ITEMS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
         "td": ("td th", "tr table"), "th": ("td th", "tr table")}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Page:
    """The block elements of a page in page order, with what each one holds."""

    def __init__(self, html: str):
        self.tags, self.parents, self.ends = ["body"], [-1], []
        self.chars, self.count, self.link_chars, self.link_count = [0], [1], [0], [0]
        self.texts: list[tuple[int, str]] = []
        self._open, self._parts = [0], []
        self._links, self._hidden = 0, 0
        # Where the open elements of each name stand, and the inline element that hides its text: name, depth, how many are open.
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._inline: tuple[str, int, int] | None = None
        html += ">"  # Ends a tag that the page leaves open.
        at = 0
        for token in _TOKEN.finditer(html):
            self._text(html[at : token.start()])
            at = token.end()
            if tag := token["tag"]:
                (self._close if token["end"] else self._begin)(tag.lower(), token["attributes"])
        self._text(html[at:-1])
        self._end_block()
        self._sum()

    def _text(self, text: str) -> None:
        if text and not self._hidden and not self._inline:
            text = unescape(text)
            self._parts.append(text)
            size, node = len("".join(text.split())), self._open[-1]
            self.chars[node] += size
            self.link_chars[node] += size * (self._links > 0)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.texts.append((self._open[-1], text))
        self._parts = []

    def _begin(self, tag: str, attributes: str) -> None:
        if tag in ("html", "body"):
            if self.tags[self._open[-1]] == "head":
                self._pop()
            return
        if tag not in BLOCKS and tag not in ASIDE:
            if self._hidden:
                return
            if self._inline:
                name, depth, n = self._inline
                self._inline = name, depth, n + (name == tag)
                return
            if tag not in VOID and self._is_aside(tag, attributes):
                self._inline = tag, len(self._open), 1
                return
            self.count[self._open[-1]] += 1
            if tag == "a":
                self._links += 1
                self.link_count[self._open[-1]] += 1
            elif tag == "br":
                self._parts.append("\n")
            return
        self._end_block()
        if self.tags[self._open[-1]] in ("p", "head") and tag in BLOCKS:
            self._pop()
        if tag in ITEMS:
            same, around = (max((self._depths[name][-1] for name in names.split() if self._depths[name]), default=0) for names in ITEMS[tag])
            if same > around:
                self._pop(same)
        if tag in VOID or tag == "svg" and attributes.endswith("/"):
            return
        if not self._hidden and (self._inline or self._is_aside(tag, attributes)):
            self._hidden = len(self._open)
        if not self._hidden:
            self._links = 0
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        for column, start in ((self.chars, 0), (self.count, int(not self._hidden)), (self.link_chars, 0), (self.link_count, 0)):
            column.append(start)
        self._depths[tag].append(len(self._open))
        self._open.append(len(self.tags) - 1)

    def _is_aside(self, tag: str, attributes: str) -> bool:
        if tag in ASIDE or tag == "header" and not self._depths["article"] and not self._depths["main"]:
            return True
        if tag in ("article", "main") or not attributes.strip():
            return False
        names = " ".join(x for found in _NAMES.findall(attributes) for x in found).lower()
        parts = [set(re.findall("[a-z]+", name)) for name in names.split()]
        return any(words & ASIDE_NAMES and words <= ASIDE_NAMES | PLACE_NAMES for words in parts)

    def _close(self, tag: str, _: str) -> None:
        if tag == "a":
            if not self._hidden:
                self._links = max(0, self._links - 1)
        elif tag in BLOCKS or tag in ASIDE:
            self._end_block()
            if self._depths[tag]:
                self._pop(self._depths[tag][-1])
        if self._inline and self._inline[0] == tag and not self._hidden:
            name, depth, n = self._inline
            self._inline = (name, depth, n - 1) if n > 1 else None

    def _pop(self, depth: int = -1) -> None:
        for node in self._open[depth:]:
            self._depths[self.tags[node]].pop()
        del self._open[depth:]
        if self._inline and len(self._open) < self._inline[1]:
            self._inline = None
        if not self._hidden:
            self._links = 0
        elif len(self._open) <= self._hidden:
            self._hidden = 0

    def _sum(self) -> None:
        """Add what each element holds to those around it; find where each one ends."""
        self.ends = [i + 1 for i in range(len(self.tags))]
        for i in range(len(self.tags) - 1, 0, -1):
            p = self.parents[i]
            for column in (self.chars, self.count, self.link_chars, self.link_count):
                column[p] += column[i]
            self.ends[p] = max(self.ends[p], self.ends[i])

    def densities(self) -> list[float]:
        linked = self.link_chars[0] / max(1, self.chars[0])
        out = []
        for c, t, lc, lt in zip(self.chars, self.count, self.link_chars, self.link_count, strict=True):
            base = log(c / max(1, c - lc) * max(1, lc) + linked * c + e)
            out.append(c / t * max(0.0, log(c / max(1, lc) * t / max(1, lt))) / log(base) if c else 0.0)
        return out

    def main_text(self) -> str:
        density = self.densities()
        sums = [0.0] * len(density)
        for i in range(1, len(density)):
            sums[self.parents[i]] += density[i]
        # A block without others inside counts by its own text.
        sums = [total or own for total, own in zip(sums, density, strict=True)]
        best = max(range(len(sums)), key=sums.__getitem__)
        threshold, node = density[best], best
        while node:
            node = self.parents[node]
            threshold = min(threshold, density[node])
        chosen = {*range(best, self.ends[best])}
        for i in range(1, len(sums)):
            beside = self.parents[i] == self.parents[best] and 2 * self.link_chars[i] < self.chars[i]
            if sums[i] and (beside or density[i] >= threshold) and i not in chosen and not i < best < self.ends[i]:
                chosen.update(range(i, self.ends[i]))
        if best and 2 * self.link_chars[self.parents[best]] < self.chars[self.parents[best]]:
            chosen.add(self.parents[best])  # Text of its own between the parts.
        return "\n\n".join(text for node, text in self.texts if node in chosen)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, html) rows to (page_id, url, text), a row for each input row.

    ``text`` has the article's blocks in page order with an empty line between them;
    character references are decoded and white space inside a block is one space. Menus,
    headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are left
    out. NULL, empty and textless pages give an empty text. Pages are read whole. Other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = [Page(html).main_text() if html else "" for html in block.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*block.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(run, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string")

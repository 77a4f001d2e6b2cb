"""The main text of web pages by composite text density.

A page becomes a tree of elements. An element's density is its characters per
tag, lowered where much of its text lies in links. What is by its tag or its
class no part of an article (menus, footers, adverts, notices, forms, reader
comments) is left out before densities are taken; a class name alone does not
leave out what holds the article. The way down from the body follows the
densest text and ends at the outermost article, or before anything but links
would be lost.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never part of an article.
OUTSIDE = frozenset("head script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog menu".split())
# Elements without content, and so without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand in a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that an open paragraph ends at.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
# An open element of the same kind ends where the next one starts; the list or table around them holds them apart.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
HOLDERS = frozenset("ul ol dl table tbody thead tfoot select article section div body main aside nav td th blockquote".split())
# Words in a class, id or role that mark what surrounds an article.
AROUND = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|adsense|banner|sponsor(?:ed)?|promo(?:tion)?|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|"
                    r"nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|sidebar|side-?bar|widget|footer|masthead|site-header|page-header|"
                    r"comments?|comment-?list|disqus|replies|respond|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|search|skip-link|complementary|contentinfo)(?:$|[\s_-])", re.I)
# Class names that only say what else a page's frame holds.
FRAME = re.compile(r"\b(?:has|with|no|without)[-_][\w-]+|\bcomments?[-_](?:open|closed)\b", re.I)
# Of those, what stands below an article and may hold articles of its own.
BELOW = re.compile(r"(?:^|[\s_-])(?:comments?|comment-?list|disqus|replies|respond|related|recommended)(?:$|[\s_-])", re.I)
# Elements that are part of a text as a whole.
WHOLE = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure details".split())
# And what is a notice or an advert even where it holds most of a page's text.
NOTICE = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|adsense|banner|cookies?|consent|gdpr|notice|alert|popup|modal|overlay)(?:$|[\s_-])", re.I)


class Element:
    """One element: its tag, its children and texts in order, and counts over its whole subtree."""

    __slots__ = ("tag", "parts", "left_out", "named", "chars", "link_chars", "tags", "link_tags", "density_sum", "bodies")

    def __init__(self, tag: str, left_out: bool = False, named: str = ""):
        self.tag, self.left_out, self.named = tag, left_out, named
        self.parts: list[Element | str] = []


class PageTree(HTMLParser):
    """Builds the tree, closing what authors leave open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]

    def _close(self, tags: tuple[str, ...], within: frozenset[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            self._close(("head",), frozenset())
            return
        if tag in ENDS_PARAGRAPH:
            self._close(("head",), HOLDERS)
            self._close(("p",), HOLDERS)
        if tag in SIBLINGS:
            self._close(SIBLINGS[tag], HOLDERS - {"td", "th"} if tag == "tr" else HOLDERS - set(SIBLINGS[tag]))
        left_out = tag in OUTSIDE or any(k == "hidden" for k, _ in attrs)
        names = " ".join(FRAME.sub("", v) for k, v in attrs if v and k in ("class", "id", "role"))
        if tag == "header" and not any(e.tag in ("article", "main") for e in self.open):
            left_out = True
        element = Element(tag, left_out and tag != "main", names if AROUND.search(names) else "")
        self.open[-1].parts.append(element)
        if tag not in EMPTY:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._close((tag,), frozenset() if tag not in INLINE else HOLDERS)

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def measure(root: Element, all_chars: int, all_link_chars: int) -> None:
    """Fill in the counts and density sums of every element, children before parents."""
    order, waiting = [], [(root, False)]
    while waiting:
        element, in_link = waiting.pop()
        in_link = in_link or element.tag == "a"
        order.append((element, in_link))
        waiting.extend((x, in_link) for x in element.parts if isinstance(x, Element) and not x.left_out)
    for element, in_link in reversed(order):
        below = [x for x in element.parts if isinstance(x, Element) and not x.left_out]
        own = sum(len(word) for x in element.parts if isinstance(x, str) for word in x.split())
        element.chars = own + sum(x.chars for x in below)
        element.link_chars = element.chars if in_link else sum(x.link_chars for x in below)
        element.tags = sum(x.tags + 1 for x in below)
        element.link_tags = sum(x.link_tags + (x.tag == "a") for x in below)
        element.bodies = 1 if element.tag in ("article", "main") else sum(x.bodies for x in below)
        element.density_sum = sum(density(x, all_chars, all_link_chars) for x in below) + own


def leave_out_named(root: Element) -> None:
    """Leave out what its class, id or role marks as no part of an article, unless it holds the article itself."""
    order, waiting = [], [(root, False)]
    while waiting:
        element, inside = waiting.pop()
        below = inside or bool(BELOW.search(element.named))
        order.append((element, inside, below))
        waiting.extend((x, below) for x in element.parts if isinstance(x, Element) and not x.left_out)
    own = {id(x): x.chars - x.link_chars for x, *_ in order}
    longest = max((own[id(x)] for x, *_ in order if x.tag == "article"), default=0)
    holding: set[int] = set()
    for element, inside, below in reversed(order):
        size = own[id(element)]
        most = 2 * size > own[id(root)]
        article = element.tag == "article" and 2 * size >= longest and not inside and (most or not below)
        if element.tag == "main" or article or any(id(x) in holding for x in element.parts):
            holding.add(id(element))
        elif element.named:
            element.left_out = below or not most or bool(NOTICE.search(element.named))


def density(element: Element, all_chars: int, all_link_chars: int) -> float:
    """Characters per tag, less where the text is mostly links (composite text density)."""
    chars, links, tags, link_tags = element.chars, element.link_chars, max(element.tags, 1), max(element.link_tags, 1)
    if not chars:
        return 0.0
    base = math.log(chars * links / max(chars - links, 1) + all_link_chars * chars / max(all_chars, 1) + math.e)
    return chars / tags * math.log(chars * tags / (max(links, 1) * link_tags) + 1) / max(math.log(base + 1), 1)


def select(root: Element) -> Element:
    """From the body down, the outermost article, or else the smallest subtree beside which there are only links."""
    chosen = root
    while chosen.tag not in ("article", "main"):
        below = [x for x in chosen.parts if isinstance(x, Element) and not x.left_out and x.chars]
        if not below:
            break
        node = max(below, key=lambda x: (x.bodies > 0, x.density_sum))
        if node.bodies:
            alone = node.bodies == chosen.bodies
        else:
            alone = node.chars + sum(x.chars for x in below if x is not node and 2 * x.link_chars > x.chars) == chosen.chars
        if not alone or node.tag in INLINE or node.tag in WHOLE:
            break
        chosen = node
    return chosen


def block_texts(element: Element) -> list[str]:
    """Texts of the blocks under an element, in page order, white space made single."""
    blocks: list[str] = []
    line: list[str] = []

    def end_block() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    waiting: list[Element | str | None] = [element]
    while waiting:
        part = waiting.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif not part.left_out:
            if part.tag not in INLINE:
                end_block()
                waiting.append(None)
            waiting.extend(reversed(part.parts))
    end_block()
    return blocks


def main_text(html: str | None) -> str:
    """The article of one page, its blocks two line breaks apart; empty if there is none."""
    page = PageTree()
    page.feed(html or "")
    page.close()
    measure(page.root, 0, 0)
    leave_out_named(page.root)
    measure(page.root, 0, 0)
    measure(page.root, page.root.chars, page.root.link_chars)
    return "\n\n".join(block_texts(select(page.root)))


def extract(df: DataFrame, html_column: str = "html") -> DataFrame:
    """``df`` with ``text`` in place of its HTML: each page's main text.

    One row for each input row. A page that is null or empty, or all menus and
    notices, has an empty text. A column ``text`` of the input is replaced.
    """
    kept = df.drop("text") if html_column != "text" else df
    rest = [c for c in kept.columns if c != html_column]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = pa.array([main_text(x) for x in rows[html_column].to_pylist()], pa.string())
                yield pa.record_batch([*(rows[c] for c in rest), texts], names=[*rest, "text"])

    return kept.mapInArrow(read, kept.select(*rest, F.lit("").cast("string").alias("text")).schema)

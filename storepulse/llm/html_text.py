"""Main text of web pages, found by composite text density.

Every element gets the density of its text: characters per tag, lowered where
much of the text or many of the tags belong to links. The element whose
children have the largest sum of densities holds the article.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the article.
DROPPED = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split()
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
LANDMARKS = frozenset(["article", "main"])
#: What a page's head may hold; anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: A part belongs to the article from this share of the core's density, as a short part is
#: less dense than a long one with the same paragraphs, and from that of a paragraph of this length.
DENSE_SHARE, PARAGRAPH_CHARS = 0.3, 80
#: A start tag closes an open element of these kinds, as their end tags may be left out.
CLOSES = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",),
    "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
}
#: Elements that such an implied end does not reach beyond.
ENCLOSING = frozenset("article body div dl main ol section table ul".split())
#: Words in class, id and role that name parts around an article. Sharing counts only at
#: the start of a name or after "post", as "market-share" isn't about it.
AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
    r"footer|masthead|menu|modal|navbar|navigation|nav|newsletter|notice|popup|promo\w*|related|replies|"
    r"sidebar|social|sponsor\w*|subscribe|toolbar)(?:$|[\s_-])|(?:^|\s)widget(?:$|\s)|"
    r"(?:^|\s|post[_-])(?:share|sharing)(?:$|[\s_-])",
    re.IGNORECASE,
)


class Element:
    """An element with its own pieces of text and child elements in page order.

    `around` says that it belongs to a part around the article, and `likely` that only
    its name or its being a form says so.
    """

    __slots__ = (
        "tag", "parent", "parts", "around", "likely", "size", "titled", "chars", "tags", "link_chars", "link_tags", "density", "total"
    )

    def __init__(self, tag: str, parent: Element | None, around: bool, likely: bool = False):
        self.tag, self.parent, self.around, self.likely = tag, parent, around, likely
        self.parts: list[str | Element] = []
        self.size, self.titled = 0, tag in ("h1", "main")
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class PageTree(HTMLParser):
    """Builds the tree of a page, however badly it is closed."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None, False)
        self.elements = [self.root]  # parents before their children
        self.feed(html)
        self.close()

    def _end(self, kinds: tuple[str, ...]) -> None:
        """Close the open elements up to the outermost of these kinds in the enclosing one."""
        at, found = self.open, None
        while at is not None and at.tag not in ENCLOSING:
            found = at if at.tag in kinds else found
            at = at.parent
        if found is not None:
            self.open = found.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open.tag == "head" and tag not in IN_HEAD:
            self.open = self.open.parent
        if tag in ("html", "body"):
            return
        if tag in CLOSES:
            self._end(CLOSES[tag])
        elif tag not in INLINE and tag not in VOID:
            self._end(("p",))
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        page_header = tag == "header" and not self._inside(LANDMARKS)
        around = tag in DROPPED and tag != "form" or hidden or page_header
        likely = not around and (tag == "form" or tag not in LANDMARKS and bool(AROUND.search(named)))
        element = Element(tag, self.open, around, likely)
        self.open.parts.append(element)
        self.elements.append(element)
        if tag not in VOID:
            self.open = element

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # "<p/>" opens a paragraph, as in browsers

    def handle_endtag(self, tag: str) -> None:
        at = self.open
        while at is not None and at.tag != tag:
            at = at.parent
        if at is not None and at.parent is not None:
            self.open = at.parent

    def handle_data(self, data: str) -> None:
        self.open.parts.append(data)
        self.open.size += len(data.strip())

    def _inside(self, tags: frozenset[str]) -> bool:
        at = self.open
        while at is not None and at.tag not in tags:
            at = at.parent
        return at is not None


def exclude_surroundings(elements: list[Element]) -> None:
    """Settle which elements lie around the article: the marked ones with all they hold.

    A form or a part with a telling name that holds most of the page's text, and its title
    or first article, is the frame of the page instead. Where such parts hold all text, none
    is left out.
    """
    first = next((e for e in elements if e.tag == "article" and not e.around), None)
    if first is not None:
        first.titled = True
    for element in reversed(elements[1:]):
        if not element.around:
            element.parent.size += element.size
            element.parent.titled |= element.titled
    whole, sure = elements[0].size, [e.around for e in elements]
    for names_count in (True, False):
        for element, excluded in zip(elements[1:], sure[1:]):
            frame = element.titled and 2 * element.size >= whole
            element.around = excluded or element.parent.around or names_count and element.likely and not frame
        if any(isinstance(p, str) and p.strip() for e in elements if not e.around for p in e.parts):
            break


def measure(elements: list[Element]) -> None:
    """Set the density of each element and the sum of its children's densities."""
    for element in reversed(elements):
        if element.around:
            continue
        for part in element.parts:
            if isinstance(part, str):
                element.chars += len("".join(part.split()))
            elif not part.around:
                element.chars += part.chars
                element.tags += part.tags + 1
                element.link_chars += part.link_chars
                element.link_tags += part.link_tags + (part.tag == "a")
        if element.tag == "a":
            element.link_chars = element.chars
    body = elements[0]
    page_links = body.link_chars / max(1, body.chars)
    for element in reversed(elements):
        if element.around or not element.chars:
            continue
        element.density = text_density(element.chars, element.tags, element.link_chars, element.link_tags, page_links)
        if element.parent is not None:
            element.parent.total += element.density


def text_density(chars: int, tags: int, link_chars: int, link_tags: int, page_links: float) -> float:
    """Characters per tag, lowered by the share of links; `page_links` is their share in the whole page."""
    tags, links, link_tags = max(1, tags), max(1, link_chars), max(1, link_tags)
    base = math.log(chars / max(1, chars - link_chars) * link_chars + page_links * chars + math.e)
    return chars / tags * math.log(max(1.0, chars / links * tags / link_tags)) / math.log(base + 1)


def find_article(elements: list[Element]) -> Element:
    """The element that holds the article.

    Its core is the element with the largest sum of densities. Marked-up articles
    settle the borders: one inside the core that holds most of its text, or else one
    around it. Without them, it is the smallest element that holds all dense parts.
    """
    inside = [e for e in elements if not e.around and e.chars]
    if not inside:
        return elements[0]
    best = max(inside, key=lambda e: e.total)
    marked = [e for e in inside if e.tag in LANDMARKS]
    within = max((e for e in marked if _holds(best, e)), key=lambda e: e.chars, default=None)
    if within is not None and 2 * within.chars >= best.chars:
        return within
    around = next((e for e in marked[::-1] if _holds(e, best)), None)
    if around is not None:
        return around
    best = _with_dense_parts(best, inside)
    while best.parent is not None and _only_adds_headings(best):
        best = best.parent
    return best


def _with_dense_parts(core: Element, inside: list[Element]) -> Element:
    """The smallest element that holds the core and all other dense parts: those with a
    good share of its density, or as dense as a plain paragraph."""
    path = [core]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    page_links = path[-1].link_chars / path[-1].chars
    least = min(DENSE_SHARE * core.density, text_density(PARAGRAPH_CHARS, 0, 0, 0, page_links))
    height, highest = {id(e): i for i, e in enumerate(path)}, 0
    for element in inside:  # parents before their children
        if id(element) not in height:
            # A part is as high as the place where it leaves the path.
            height[id(element)] = height[id(element.parent)]
            if element.density >= least:
                highest = max(highest, height[id(element)])
    for i, element in enumerate(path):
        own = sum(len("".join(p.split())) for p in element.parts if isinstance(p, str))
        if own and text_density(own, 0, 0, 0, page_links) >= least:
            highest = max(highest, i)
    return path[highest]


def _holds(outer: Element, inner: Element | None) -> bool:
    while inner is not None and inner is not outer:
        inner = inner.parent
    return inner is not None


def _only_adds_headings(element: Element) -> bool:
    """Whether the parent has a heading and no other text beside this element."""
    beside = [p for p in element.parent.parts if p is not element and (p.strip() if isinstance(p, str) else not p.around and p.chars)]
    return bool(beside) and all(isinstance(p, Element) and re.fullmatch("h[1-6]|header|hgroup", p.tag) for p in beside)


def block_text(element: Element) -> str:
    """The text of an element without the parts around an article; blocks and line
    breaks are set apart by one space, and runs of white space become one."""
    pieces: list[str] = []
    waiting: list[str | Element] = [element]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            pieces.append(part)
        elif not part.around:
            edge = [] if part.tag in INLINE else [" "]
            waiting += [*edge, *reversed(part.parts), *edge]
    return " ".join("".join(pieces).split())


def main_text(html: str | None) -> str:
    """The article of a page; empty for a page without text."""
    elements = PageTree(html or "").elements
    exclude_surroundings(elements)
    measure(elements)
    return block_text(find_article(elements))


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Each page's columns but the HTML, with `text` and its length `n_chars`.

    A NULL or empty page has an empty text. A column of the input named text or
    n_chars is replaced. Repeated rows are extracted each.
    """
    kept = [c for c in pages.columns if c not in (html_column, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch.column(html_column).to_pylist()]
            columns = [*(batch.column(c) for c in kept), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "text", "n_chars"])

    fields = pages.select(*kept).schema.add("text", "string").add("n_chars", "long")
    return pages.select(*kept, html_column).mapInArrow(extract, fields)


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages)

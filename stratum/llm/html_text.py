"""Main text of web pages by scoring the page's tree.

Each paragraph earns points for its length and its commas and passes them to the
element around it, and half of them one level further up.  An element's score is
discounted by the share of its text that stands in links.  The element with the
best score is the article; if it lies within an ``article`` or ``main`` element,
that whole element is.  Otherwise the article reaches up to the element around
all that score well, such as the columns of a page, and what stands there with
few links is kept whatever its score.

Menus, headers, footers, sidebars, notices, adverts, forms, comments and anything
that is not shown are left out before scoring, by their tags, roles and names.
Names can mislead: an element that is named like a sidebar but holds the page's
only article, or most of its text, stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.sources.tables import read_table

TAG = re.compile(
    r"""<!--(?:.*?-->|.*)|<(/?)([a-zA-Z][^\s/>]*+)((?>[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>""", re.DOTALL
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|([^\s=/"'>]+)""")

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
#: Elements that run within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never belong to an article's text.
LEFT_OUT = RAW | frozenset("head nav footer aside form button select option svg math canvas template dialog object audio video menu".split())
LEFT_OUT_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split())
#: Names of parts that are left out even if they hold most of the page's text.
ADDED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements advertising advertorial adsense sponsor sponsors sponsored sponsorship promo promos"
    " promoted promotion promotions promotional cookie cookies consent gdpr newsletter subscribe subscription comment comments commentlist"
    " disqus respond replies reply related recommended recommendations".split()
)
#: Names of parts that are left out unless the page's text turns out to stand in them.
ASIDE_NAMES = frozenset(
    "banner notice notification alert popup modal overlay sidebar side rail widget widgets menu nav navbar navigation breadcrumb breadcrumbs"
    " pager pagination toolbar masthead footer share sharing social login signup".split()
)
#: Headers that stand for the page unless they are within an article.
HEADER_NAMES = frozenset(("header", "topbar"))
#: Words that say where or in what form a part stands; a name may join them, and digits, to those above.
PLACES = frozenset(
    "area article bar block blocks blog body bottom box button buttons col column container content entry form global group inner item items"
    " left link links list lists main message mobile outer page post posts primary right row secondary section site slot text title top unit"
    " wrap wrapper".split()
)
KNOWN = ADDED_NAMES | ASIDE_NAMES | HEADER_NAMES | PLACES
WHOLE = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements that a start tag ends if they are still open, up to the nearest of the boundaries.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
BOUNDARIES = frozenset("ul ol dl table article main section div body".split())
#: What scores well has this share of the best score; few links are up to this share of the text.
SIBLING_SCORE, SIBLING_LINKS = 0.2, 0.25


@dataclass
class Element:
    tag: str
    parent: Element | None
    left_out: bool
    in_article: bool
    #: The nearest element, this one included, that is to be left out by its name.
    aside: Element | None = None
    held: float = 0.0
    holds_article: bool = False
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    def score(self) -> float:
        return self.points * (1 - self.link_chars / self.chars) if self.chars else 0.0

    def few_links(self) -> bool:
        return self.link_chars <= SIBLING_LINKS * self.chars


def _named(names: list[str]) -> set[str]:
    """The words of names that consist of known words only: those of site-footer, but not of has-footer or footer-notes."""
    found: set[str] = set()
    for name in names:
        words = {word for word in name.replace("_", "-").split("-") if word and not word.isdigit()}
        if words <= KNOWN:
            found |= words
    return found


def _left_out(tag: str, attributes: str, parent: Element) -> bool | None:
    """Whether an element is left out; None if only its name speaks for that."""
    if parent.left_out or tag in LEFT_OUT:
        return True
    if tag in ("body", "html"):
        return False
    if tag == "header" and not parent.in_article:
        return True
    if not attributes.strip():
        return False
    named = {m[1].lower() if m[1] else m[5].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    if "hidden" in named or named.get("aria-hidden") == "true" or "display:none" in named.get("style", "").replace(" ", ""):
        return True
    if named.get("role", "").lower() in LEFT_OUT_ROLES:
        return True
    names = f"{named.get('class', '')} {named.get('id', '')}"
    if tag in WHOLE and not re.search("comment", names, re.IGNORECASE):
        return False
    whole = names.lower().split()
    words = _named(whole)
    if words & ADDED_NAMES or "hidden" in whole or "visually-hidden" in whole:
        return True
    page_header = not parent.in_article and (words & HEADER_NAMES or "site-title" in whole)
    return None if words & ASIDE_NAMES or page_header else False


def _blocks(html: str) -> Iterator[tuple[Element, str, int]]:
    """Blocks of text in page order: the element that holds the block, its text, its characters in links."""
    at = Element("html", None, False, False)
    parts: list[str] = []
    linked = links = position = 0

    def block() -> tuple[str, int]:
        text = " ".join("".join(parts).split())
        in_links = min(len(text), linked)
        parts.clear()
        return text, in_links

    while position < len(html):
        match = TAG.search(html, position)
        text = html[position : match.start() if match else len(html)]
        if text and not at.left_out:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text) * (links > 0)
        if not match:
            break
        position = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            links = max(0, links + (-1 if match[1] else 1)) if tag == "a" else links
            if tag == "br":
                parts.append(" ")
            if tag in VOID or at.left_out:
                continue
            if not match[1] and _left_out(tag, match[3], at) is not False:  # an inline element that is not shown, or an advert
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, position)
                position = end.end() if end else position
                links -= tag == "a"
            continue
        if parts:
            text, in_links = block()
            if text:
                yield at, text, in_links
        linked = 0
        if match[1]:
            opened = at
            while opened and opened.tag != tag:
                opened = opened.parent
            if opened and opened.parent:
                at, links = opened.parent, 0
            continue
        closes = ENDED_BY.get(tag, ())
        while at.parent and (at.tag == "p" or at.tag in HEADINGS and tag in HEADINGS):
            at = at.parent
        opened = at
        while closes and opened.parent and opened.tag not in BOUNDARIES:
            if opened.tag in closes:
                at = opened.parent
            opened = opened.parent
        if tag in VOID:
            continue
        left_out = _left_out(tag, match[3], at)
        at = Element(tag, at, bool(left_out), at.in_article or tag in WHOLE, at.aside)
        if left_out is None:
            at.aside = at
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, position)
            position, at = (end.end() if end else len(html)), at.parent
    if parts:
        text, in_links = block()
        if text:
            yield at, text, in_links


def _points(holder: Element, text: str, in_links: int) -> float:
    """What a block of text adds to the elements around it; headings add nothing."""
    return 0.0 if holder.tag in HEADINGS else (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - in_links / len(text))


def _without_asides(blocks: list[tuple[Element, str, int]]) -> list[tuple[Element, str, int]]:
    """``blocks`` without those in elements left out by name, unless the page's text stands in these."""
    if all(holder.aside is None for holder, _, _ in blocks):
        return blocks
    total, article_outside = 0.0, False
    for holder, text, in_links in blocks:
        points = _points(holder, text, in_links)
        total += points
        article_outside |= holder.aside is None and holder.in_article and points > 0
        element: Element | None = holder if holder.aside else None
        in_article = False
        while element:
            in_article |= element.tag in WHOLE
            if element.aside is element:
                element.held += points
                element.holds_article |= in_article
            element = element.parent

    def stays(holder: Element) -> bool:
        aside = holder.aside
        while aside and not article_outside and (aside.holds_article or aside.held > total / 2):
            aside = aside.parent.aside if aside.parent else None
        return aside is None

    return [block for block in blocks if stays(block[0])]


def _around(best: Element, others: list[Element]) -> Element | None:
    """The nearest element around ``best`` that also holds or is each of ``others``."""
    heights: dict[int, int] = {}
    line: list[Element] = []
    element: Element | None = best
    while element:
        heights[id(element)] = len(line)
        line.append(element)
        element = element.parent
    top = 1
    for other in others:
        element, inside = other, False
        while element and id(element) not in heights:
            element, inside = element.parent, True
        if element and inside:  # an element around the best one scores by what it holds
            top = max(top, heights[id(element)])
    return line[top] if top < len(line) else None


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty if the page has none."""
    blocks = _without_asides(list(_blocks(html or "")))
    containers: dict[int, Element] = {}
    for holder, text, in_links in blocks:
        element: Element | None = holder
        while element:
            element.chars += len(text)
            element.link_chars += in_links
            element = element.parent
        if holder.tag in HEADINGS:
            continue
        points = _points(holder, text, in_links)
        container = holder.parent if holder.parent and holder.tag in ("p", "pre", "blockquote", "li", "td") else holder
        for share in (1.0, 0.5):
            if container:
                container.points += share * points
                containers[id(container)] = container
                container = container.parent
    if not containers:
        return "\n".join(text for _, text, _ in blocks)
    best = max(containers.values(), key=Element.score)  # the first of equals
    around: Element | None = best
    while around:
        best = around if around.tag in WHOLE else best
        around = around.parent
    enough = SIBLING_SCORE * best.score()

    top = best.parent if best.tag in WHOLE else _around(best, [c for c in containers.values() if c.few_links() and c.score() >= enough])

    def kept(holder: Element, text: str, in_links: int) -> bool:
        if holder is top and best.tag not in WHOLE:
            return in_links <= SIBLING_LINKS * len(text)
        element: Element | None = holder
        while element:
            if element is best:
                return True
            if element.parent is top and top and best.tag not in WHOLE:
                return element.few_links()
            if element.parent is top and element.tag == best.tag:
                return element.score() >= enough
            element = element.parent
        return False

    return "\n".join(block[1] for block in blocks if kept(*block))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, and the main ``text`` of every row's ``html``.

    Null and empty pages have an empty text.  Rows with null or repeated ids each
    keep their row.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extracted, "page_id long, url string, text string")


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    return extract(read_table(spark, table_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))

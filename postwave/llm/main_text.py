"""The main text of HTML pages, found by scoring the element tree.

Each paragraph gives points for its length and its commas to the elements
around it, fewer the further out they are.  An element's points are discounted
by the share of its text that is links.  The best element is kept, with those
siblings that read like more of the same.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.llm.words import slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that do not interrupt a paragraph.
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup "
    "time tt u var".split())
# Elements that never hold main text.
APART = set(
    "aside button canvas datalist dialog footer head iframe menu nav noscript object script select style svg template textarea "
    "title".split())
# Words in ``class`` and ``id`` that mark what surrounds an article, and words that only say where or in what shape.
# A name counts when all its parts are such words, so "site-footer" does and "social-history" does not.
AROUND = re.compile(
    r"ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|disqus|footer|gdpr|header|login|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notices?|pagination|popup|promo[a-z]*|related|replies|share|sharing|sidebar|signup|social|sponsor[a-z]*|subscribe|toolbar|widget")
PLACE = set(
    "area articles bar block bottom box buttons col column container fixed form global group icons inner item items left links list main media "
    "outer overlay page post posts primary right secondary section site slot sticky the top unit wrap wrapper".split())
ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "menu", "navigation", "search"}
# An element of the first kind ends an open element of the second kind, within the third.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
# Siblings of the best element that count as text by themselves.
TEXTUAL = set("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure".split())
LEVELS = 5
# A block of so many characters outside links reads like prose.
PROSE = 80


def _surrounds(names: str) -> bool:
    """Whether one of the names marks what surrounds an article."""
    for name in names.split():
        parts = [x for x in re.split(r"[^a-z]+", name) if x]
        if any(AROUND.fullmatch(x) for x in parts) and all(x in PLACE or AROUND.fullmatch(x) for x in parts):
            return True
    return False


@dataclass
class Element:
    tag: str
    parent: int
    apart: bool
    named: bool = False
    title: bool = False
    points: float = 0.0
    chars: int = 0
    linked: int = 0
    links: int = 0
    prose: int = 0


@dataclass
class Block:
    element: int
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


class _Tree(HTMLParser):
    """Elements in page order, and the text blocks between their borders."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", -1, False)]
        self.blocks: list[Block] = []
        self.open = [0]
        self.link = 0
        self.fresh = True

    def _close(self, at: int) -> None:
        for e in self.open[at:]:
            self.link -= self.elements[e].tag == "a"
            self.fresh |= self.elements[e].tag not in INLINE
        del self.open[at:]

    def _find(self, tags: set[str], within: set[str]) -> int | None:
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.elements[self.open[at]].tag
            if tag in tags:
                return at
            if tag in within:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self.fresh = True
            self.handle_data(" ")
            return
        if tag not in INLINE:
            self.fresh = True
            ended = ENDS.get(tag, ({"p"}, {"table", "button", "object"}))
            at = self._find(*ended)
            if at is not None:
                self._close(at)
        elif tag == "a" and self.link:
            self._close(self._find({"a"}, set()) or len(self.open))
        given = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role", "hidden")}
        parent = self.open[-1]
        inside = tag == "header" and self._find({"article", "main"}, set()) is None
        apart = self.elements[parent].apart or tag in APART or inside or "hidden" in given or given.get("role") in ROLES
        named = tag not in ("html", "body", "main") and (_surrounds(given.get("class", "")) or _surrounds(given.get("id", "")))
        self.elements.append(Element(tag, parent, apart, named))
        self.open.append(len(self.elements) - 1)
        if tag == "a":
            self.link += 1
            self.elements[parent].links += 1
        if tag == "h1" and not apart:
            while parent > 0 and not self.elements[parent].title:
                self.elements[parent].title = True
                parent = self.elements[parent].parent

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # HTML ignores the slash; only void elements end at once.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        at = self._find({tag}, {"table"} if tag in INLINE or tag == "p" else set())
        if at is not None:
            self._close(at)

    def handle_data(self, data: str) -> None:
        if self.elements[self.open[-1]].apart:
            return
        if self.fresh:
            if data.isspace():
                return
            self.blocks.append(Block(self._holder()))
            self.fresh = False
        if self.blocks:
            self.blocks[-1].pieces.append(data)
            self.blocks[-1].linked += len(data) if self.link else 0

    def _holder(self) -> int:
        """The innermost open element that is not inline, or an inline one named as no article text."""
        for e in reversed(self.open):
            if self.elements[e].tag not in INLINE or self.elements[e].named:
                return e
        return 0


def main_text(html: str | None) -> str:
    """The blocks of the main text, one per line; empty when there is none.

    White space within a block counts as one space.  A page without
    paragraphs gives whatever text it has outside menus and the like.
    """
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    nodes = tree.elements
    for b in tree.blocks:
        b.text = " ".join("".join(b.pieces).split())
        nodes[b.element].prose += len(b.text) if len(b.text) - b.linked >= PROSE else 0
    for n in reversed(nodes[1:]):
        nodes[n.parent].prose += n.prose
    for n in nodes[1:]:
        # A named element that holds the title is a wrapper, not an extra; so is a form around most of the page's prose.
        form = n.tag == "form" and 2 * n.prose <= nodes[0].prose
        n.apart |= nodes[n.parent].apart or form or (n.named and not n.title)
    blocks = [b for b in tree.blocks if b.text and not nodes[b.element].apart]
    for b in blocks:
        nodes[b.element].chars += len(b.text)
        nodes[b.element].linked += min(b.linked, len(b.text))
        points = (1 + b.text.count(",") + len(b.text) / 100) * (1 - min(1.0, b.linked / len(b.text)))
        at = nodes[b.element].parent if nodes[b.element].tag in TEXTUAL else b.element
        for level in range(LEVELS):
            if at < 0:
                break
            nodes[at].points += points / (level + 1)
            at = nodes[at].parent
    for n in reversed(nodes[1:]):
        nodes[n.parent].chars += n.chars
        nodes[n.parent].linked += n.linked
        nodes[n.parent].links += n.links

    def density(n: Element) -> float:
        return n.linked / n.chars if n.chars else 0.0

    def score(n: Element) -> float:
        return n.points * (1 - density(n))

    if not blocks:
        return ""
    best = max(range(len(nodes)), key=lambda i: score(nodes[i]))
    # An article is kept whole, also when one of its sections scores best.
    at = best
    while at > 0:
        if nodes[at].tag in ("article", "main"):
            best = at
            break
        at = nodes[at].parent
    least = 0.2 * score(nodes[best])
    kept = [False] * len(nodes)
    for i, n in enumerate(nodes):
        if i == best:
            kept[i] = True
        elif i and n.parent == nodes[best].parent:
            kept[i] = density(n) < 0.5 and (n.tag in TEXTUAL or score(n) >= least)
        elif i:
            # Lists of links are menus, unless the page says what its article is: then they belong to it.
            menu = nodes[best].tag not in ("article", "main") and n.links > 2 and density(n) > 0.6 and n.tag not in ("p", "article")
            kept[i] = kept[n.parent] and not menu
    return "\n".join(b.text for b in blocks if kept[b.element])


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """The pages with ``text`` in place of their ``html``; all other columns and all rows stay.

    A null or empty page has an empty text.  An existing column ``text`` is
    replaced.
    """
    rest = [c for c in pages.columns if c not in (html, text)]
    rows = pages.select(*rest, F.col(html).alias(text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = pa.array([main_text(page) for page in part.column(text).to_pylist()], pa.string())
                yield part.set_column(part.schema.get_field_index(text), text, found)

    return rows.mapInArrow(run, rows.schema)

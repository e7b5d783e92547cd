"""Extract the main text of web pages by composite text density.

Every element gets a density: characters per tag below it, lowered by the share that
links hold. An element's score is the sum of the densities of its children, so it is
highest for the element that holds the many dense blocks of an article. Starting from
that element, the least density on its path from ``body`` is the limit above which an
ancestor still belongs to the article, which brings back a heading or introduction
that stands beside the main column. An enclosing <article> or <main> is taken whole, and
parts beside it that are above the limit, such as further articles of a story, are added.
Lists of links and teasers of other stories between the parts are left out.

Navigation, page headers and footers, side notes, forms and scripts never count as text.
An element whose class, id or role names an advert, notice, menu or comment section is
left out as well, unless it holds the main text: wrappers often carry such names.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm.batches import map_texts
from feedwarden.sources.tables import read_table

# Elements that hold no article text.
LEFT_OUT = frozenset(
    "script style noscript template head title nav footer aside form button select textarea option dialog menu "
    "iframe object svg canvas audio video".split()
)
# Words in a class, id or role that mark an element as no article text. What the first ones
# name can be longer than the article; what the others name is short, or wraps the article.
MARKS = frozenset(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent "
    "gdpr notice notices alert popup modal overlay newsletter subscribe signup login related recommended "
    "recommendations comment comments disqus reply replies respond discussion".split()
)
LAYOUT_MARKS = frozenset(
    "banner nav navbar navigation menu breadcrumb breadcrumbs sidebar sidenav aside widget share sharing social "
    "footer masthead toolbar pagination pager complementary contentinfo search".split()
)
# Names that tell what an element has beside it or is built with, not what it is.
BESIDE = re.compile(r"\b(?:no|with|without|has)[-_]+[a-z]+|\bcomments?[-_]+(?:open|closed)|\belementor-widget\b")
PART_SHARE = 0.2  # of the story's characters: a shorter <article> with links in it is the teaser of another story
MAIN_SHARE = 0.25  # of a page's unlinked characters: an element with as many may hold the main text
PARAGRAPH = 140  # characters; a page with fewer outside an element has its text in there
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements inside a block; all others start and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# An open element of the second kind ends where one of the first kind starts.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = frozenset("html body article main section div ul ol dl table tbody thead tfoot blockquote".split())


class Node:
    """An element: its place in the tree and in the list of text runs."""

    __slots__ = ("tag", "parent", "skip", "marks", "link", "first", "last", "chars", "link_chars", "tags", "link_tags", "score")

    def __init__(self, tag: str, parent: Node | None, skip: bool, first: int):
        self.tag, self.parent, self.skip, self.first, self.last = tag, parent, skip, first, first
        self.marks: frozenset[str] | None = None  # the list that has a word of its name
        self.link = tag == "a" or (parent is not None and parent.link)
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.score = 0.0


class Page(HTMLParser):
    """Builds the element tree of a page; unclosed and stray tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.runs: list[str] = []  # text runs, with " " at the edges of blocks
        self.open = Node("html", None, False, 0)
        self.nodes = [self.open]
        self.names = Counter()  # open elements by tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self.runs.append(" ")
            self._end_before(tag)
        if tag in VOID:
            self.open.tags += tag != "br"
            return
        skip = self.open.skip or tag in LEFT_OUT or (tag == "header" and not self._inside("article", "main"))
        skip = skip or (tag not in ("article", "main") and any(k == "hidden" for k, _ in attrs))
        self.open = Node(tag, self.open, skip, len(self.runs))
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        if names and not skip:
            words = re.split(r"[^a-z]+", BESIDE.sub(" ", names.lower()))
            self.open.marks = next((m for m in (MARKS, LAYOUT_MARKS) if not m.isdisjoint(words)), None)
        self.nodes.append(self.open)
        self.names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        node: Node | None = self.open if self.names[tag] else None
        while node and node.tag != tag:
            if tag in INLINE and node.tag not in INLINE:
                return  # a stray end tag does not close a block
            node = node.parent
        if node and node.parent:
            self._close(node)
        if tag not in INLINE:
            self.runs.append(" ")

    def handle_data(self, data: str) -> None:
        if self.open.skip:
            return
        self.runs.append(data)
        n = len(data.strip())
        self.open.chars += n
        self.open.link_chars += n * self.open.link

    def _inside(self, *tags: str) -> bool:
        node: Node | None = self.open
        while node:
            if node.tag in tags:
                return True
            node = node.parent
        return False

    def _end_before(self, tag: str) -> None:
        """Close what the start of block ``tag`` ends: a paragraph, or a like item."""
        ends = CLOSED_BY.get(tag, set()) | {"p"}
        node: Node | None = self.open if any(self.names[t] for t in ends) else None
        while node and node.tag not in CONTAINERS:
            if node.tag in ends:
                self._close(node)
                return
            node = node.parent

    def _close(self, node: Node) -> None:
        while True:
            last, self.open = self.open, self.open.parent
            last.last = len(self.runs)
            self.names[last.tag] -= 1
            if last is node:
                return

    def _leave_out_marked(self) -> None:
        """Leave out the elements with a marked name that do not hold the main text."""
        for marks in (MARKS, LAYOUT_MARKS):
            if not any(n.marks is marks for n in self.nodes):
                continue
            plain = {n: 0 if n.skip else n.chars - n.link_chars for n in self.nodes}
            for node in reversed(self.nodes[1:]):
                plain[node.parent] += plain[node]
            total = plain[self.nodes[0]]
            stories = [n for n in self.nodes if n.tag in ("article", "main") and n.marks is not MARKS and plain[n] >= max(MAIN_SHARE * total, 1)]
            around = set()
            for node in stories:
                while node.parent and node.parent not in around:
                    node = node.parent
                    around.add(node)
            for node in self.nodes[1:]:
                if node.parent.skip:
                    node.skip = True
                elif node.marks is marks and node.tag not in ("article", "main") and node not in around:
                    if marks is LAYOUT_MARKS:
                        node.skip = plain[node] < max(MAIN_SHARE * total, 1)
                    else:
                        node.skip = bool(stories) or total - plain[node] >= PARAGRAPH or plain[node] < PARAGRAPH
        for node in self.nodes:
            if node.skip and not node.parent.skip:
                self.runs[node.first : node.last] = [" " if r == " " else "" for r in self.runs[node.first : node.last]]

    def main_text(self) -> str:
        """The text of the densest part, white space joined to single spaces."""
        while self.open:
            self.open.last = len(self.runs)
            self.open = self.open.parent
        self._leave_out_marked()
        root = self.nodes[0]
        for node in reversed(self.nodes[1:]):  # children come after their parents
            if not node.skip:
                up = node.parent
                up.chars += node.chars
                up.link_chars += node.link_chars
                up.tags += node.tags + (node.tag not in INLINE or node.tag == "a")
                up.link_tags += node.link_tags + (node.tag == "a")
        density = {}
        for node in self.nodes:
            if node.skip or node.tag in INLINE:
                continue
            density[node] = self._density(node, root)
            if node.parent:
                node.parent.score += density[node]
        if not root.chars:
            return ""
        best = max(density, key=lambda n: n.score)  # the outermost of equals
        path = [best]
        while path[-1].parent:
            path.append(path[-1].parent)
        limit = min(density.get(n, math.inf) for n in path)
        inner = [n for n in path if n.parent and density.get(n, 0) > limit]
        whole = next((n for n in path if n.tag in ("article", "main")), inner[-1] if inner else best)
        first, last = whole.first, whole.last
        # Other parts of the text stand beside this one or beside an element around it.
        around = set(path[path.index(whole) :])
        beside = [n for n in density if n.parent in around and n not in around and n.parent is not whole and n.chars]
        links = [n for n in beside if 2 * n.link_chars > n.chars]
        # A heading before a list of links, or beside a story with its own, names the site.
        titled = any(n.tag == "h1" and whole.first <= n.first < whole.last for n in density)
        menu_from = max((n.first for n in links if n.last <= whole.first), default=-1)
        left_out = list(links)
        for node in beside:
            if node.tag == "article":
                chosen = node.chars > 2 * node.link_chars and (not node.link_tags or node.chars >= PART_SHARE * whole.chars)
            elif node.tag == "h1":
                chosen = not titled and menu_from < node.first < whole.first
            else:
                chosen = density[node] > limit and node not in links
            if chosen:
                part = node.parent if node.parent.tag in ("article", "main") else node
                first, last = min(first, part.first), max(last, part.last)
            elif node.tag in ("article", "h1"):
                left_out.append(node)
        for node in left_out:
            self.runs[node.first : node.last] = [" "] * (node.last - node.first)
        return " ".join("".join(self.runs[first:last]).split())

    @staticmethod
    def _density(node: Node, root: Node) -> float:
        """Characters per tag, times a logarithm that falls as links take over."""
        c, t = node.chars, max(node.tags, 1)
        if not c:
            return 0.0
        linked, link_tags = max(node.link_chars, 1), max(node.link_tags, 1)
        plain = max(c - node.link_chars, 1)
        base = math.log(c * linked / plain + root.link_chars * c / root.chars + math.e)
        return c / t * math.log(max(c * t / (linked * link_tags), 1.0) + 1.0) / max(base, 1.0)


def main_text(html: str) -> str:
    page = Page()
    page.feed(html)
    page.close()
    return page.main_text()


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the column ``html`` by ``text``, the main text of each whole page.

    Character references are decoded, white space becomes single spaces, and blocks
    are joined in page order. Null, empty and text-free pages give "". Each row is
    worked out by itself, so repeated rows stay repeated.
    """

    def work(values: list[str]) -> list[pa.Array]:
        return [pa.array(map(main_text, values), pa.string())]

    return map_texts(pages, html, lambda: work, "text string")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its main text and the number of characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))

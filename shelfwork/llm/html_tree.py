"""Lenient HTML parser that builds a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories: void (no content), never rendered as prose, and block-level.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template"
    " textarea title video".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol"
    " p pre section summary table tbody td tfoot th thead tr ul".split()
)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that indicate boilerplate around the main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = BOILERPLATE_TAGS | frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies dialog footer header masthead menu"
    " modal nav navbar navigation newsletter notice pager pagination popup promo related replies"
    " reply share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)

# Keywords that identify a header as part of the article, as in "post-header".
ARTICLE_WORDS = frozenset("article entry post section story".split())

# Text weight of an element whose markup identifies it entirely as boilerplate.
FULL_BOILERPLATE_WEIGHT = 0.001

_REPLIES_HEADING = re.compile(
    r"[\W\d]*(comments?|replies|responses)[\W\d]*", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Node:
    """A block element or ``text`` block whose subtree spans node indices [``start``, ``end``).

    Counts cover the whole subtree, with inline elements counted as tags. ``has_words`` is true if
    the subtree has words outside links. ``article`` is the nearest enclosing <article>, including
    the node itself. ``mark`` decreases from 1 towards ``FULL_BOILERPLATE_WEIGHT`` the more the
    markup indicates boilerplate. Fields from ``weight`` onwards are populated during extraction.
    """

    tag: str
    parent: Node | None = None
    text: str = ""
    start: int = 0
    end: int = 1
    article: Node | None = None
    in_main: bool = False
    in_heading: bool = False
    mark: float = 1.0
    has_words: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    weight: float = 1.0
    trust: float = 1.0
    density: float = 0.0
    density_sum: float = 0.0
    peak: Node | None = None

    def holds(self, other: Node) -> bool:
        return self.start <= other.start < self.end

    def path(self) -> Iterator[Node]:
        """Yield this node and its ancestors, up to the body."""
        node = self
        while node:
            yield node
            node = node.parent


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order: the body first, and parents before children."""
    builder = _TreeBuilder()
    # Treat marked sections as comments, as browsers do; the stdlib parser rejects unknown ones.
    builder.feed(
        html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}").replace("<![", "<!-[")
    )
    builder.close()
    builder.end_block()
    nodes = builder.nodes

    for node in reversed(nodes[1:]):
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + bool(node.tag)
        parent.links += node.links
        parent.has_words |= node.has_words
        parent.end = max(parent.end, node.end)
    _mark_boilerplate_outside_article(nodes)
    return nodes


def _mark_boilerplate_outside_article(nodes: list[Node]) -> None:
    """If exactly one article contains an <h1>, mark the content outside it as boilerplate."""
    h1_articles = {node.article for node in nodes if node.tag == "h1" and node.article}
    if len(h1_articles) == 1:
        path = set(next(iter(h1_articles)).path())
        for node in nodes[1:]:
            if (
                node not in path
                and node.parent in path
                and node.parent not in h1_articles
            ):
                node.mark *= FULL_BOILERPLATE_WEIGHT


class _OpenElement(NamedTuple):
    tag: str
    block: Node
    is_unseen: bool
    is_link: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body")]
        self._stack = [_OpenElement("body", self.nodes[0], False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._leaf = Node("")
        self._replies_headings: dict[Node, str] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            self._close_implied(tag)
        else:
            self._leaf.tags += 1
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.handle_endtag("a")
        if tag not in VOID_TAGS:
            self._open(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        element = self._stack[depth]
        if tag in BLOCK_TAGS:
            self.end_block()
        elif element.block is not self._stack[-1].block:
            if not (element.is_link or element.is_unseen):
                return
            self.end_block()
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.is_unseen:
            self._parts.append(data)
            if element.is_link:
                self._leaf.link_chars += len(" ".join(data.split()))
            elif any(map(str.isalnum, data)):
                self._leaf.has_words = True

    def end_block(self) -> None:
        """Flush the text since the last block boundary to a leaf of the innermost block element."""
        leaf, block = self._leaf, self._stack[-1].block
        leaf.text = " ".join("".join(self._parts).split())
        self._parts.clear()
        if leaf.text:
            leaf.chars = len(leaf.text)
            self._attach(leaf, block)
            self._leaf = Node("")
            if block.tag in HEADING_TAGS - {"h1"} and _REPLIES_HEADING.fullmatch(
                leaf.text
            ):
                block.mark, self._replies_headings[block.parent] = (
                    FULL_BOILERPLATE_WEIGHT,
                    block.tag,
                )
            elif leaf.text.startswith("©") and block.tag != "p" and not block.article:
                leaf.mark = FULL_BOILERPLATE_WEIGHT
        else:
            block.tags += leaf.tags
            block.links += leaf.links
            leaf.tags = leaf.links = 0

    def _close_implied(self, tag: str) -> None:
        tags_to_close = {"p", *IMPLIED_END_TAGS.get(tag, ())}
        while self._stack[-1].block.tag in tags_to_close:
            self.handle_endtag(self._stack[-1].block.tag)

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        _, block, is_hidden, is_link = self._stack[-1]
        is_hidden = is_hidden or tag in NON_TEXT_TAGS or _is_hidden(attributes)
        if tag in BLOCK_TAGS:
            is_main = tag == "main" or attributes.get("role") == "main"
            node = Node(
                tag, in_main=is_main, mark=_boilerplate_weight(tag, attributes, block)
            )
            block = self._attach(node, block)
        if tag == "a" and "href" in attributes:
            is_link = True
            self._leaf.links += 1
        self._depths[tag].append(len(self._stack))
        self._stack.append(_OpenElement(tag, block, is_hidden, is_link))

    def _attach(self, node: Node, parent: Node) -> Node:
        node.parent, node.start, node.end = parent, len(self.nodes), len(self.nodes) + 1
        node.article = node if node.tag == "article" else parent.article
        node.in_main |= parent.in_main
        node.in_heading = parent.in_heading or node.tag in HEADING_TAGS
        # A heading like "3 comments" starts boilerplate, up to a heading of equal or higher rank.
        if heading := self._replies_headings.get(parent):
            if node.tag in HEADING_TAGS and node.tag <= heading:
                del self._replies_headings[parent]
            else:
                node.mark = FULL_BOILERPLATE_WEIGHT
        self.nodes.append(node)
        return node


def _boilerplate_weight(
    tag: str, attributes: dict[str, str | None], parent: Node
) -> float:
    """Down-weight an element by the highest ratio of boilerplate keywords in any of its names.

    For example, "comments" gets the full penalty and "comments-open" a partial one. An article's
    own header is not boilerplate, but a nested article is, since HTML uses those for comments.
    """
    if tag == "article" and parent.article:
        return FULL_BOILERPLATE_WEIGHT
    names = [[tag]] if tag in BOILERPLATE_TAGS else []
    for attribute in attributes.keys() & {"class", "id", "role"}:
        for name in (attributes[attribute] or "").split():
            words = [word.lower() for word in _NAME_WORD.findall(name)]
            is_anchor = attribute == "id" and (tag in HEADING_TAGS or tag == "section")
            if words and not (is_anchor and len(words) > 1):
                names.append(words)
    in_article = parent.article or parent.in_main or tag in HEADING_TAGS
    max_ratio = 0.0
    for words in names:
        allow_header = in_article or ARTICLE_WORDS.intersection(words)
        matches = BOILERPLATE_WORDS.intersection(words) - (
            {"header"} if allow_header else set()
        )
        max_ratio = max(max_ratio, len(matches) / len(set(words)))
    return max((1 - max_ratio) ** 2, FULL_BOILERPLATE_WEIGHT)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )

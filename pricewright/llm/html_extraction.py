"""Main-content extraction from web pages by scoring DOM nodes.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors with decaying
weights. An element's total is discounted by its link density. The top-scoring container is selected, along with
any siblings that also score well or look like prose.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from pricewright.llm.html_tree import HEADINGS, Block, Element, Page
from pricewright.llm.support.rows import with_computed_columns

# Tags and class, id or role keywords that identify boilerplate and article content.
_CONTROL_TAGS = frozenset(
    "audio button canvas datalist dialog label object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog discussion disqus footer gdpr header masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article body content entry main post story text".split())
# A class that starts with one of these describes a state or a topic, as in "has-sidebar" or "tag-social".
_QUALIFIERS = frozenset("category has no tag with".split())
_PARAGRAPH_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)

_COMMAS = re.compile("[,،、，]")
_COMMENT_HEADING_PATTERN = re.compile(
    r"(\d+ )?(reader |readers' )?(comments|responses|replies)\W*\d*\W*", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Fraction of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_LONG_PARAGRAPH_CHARS = 80
_SIGNATURE_CHARS = 50
_MIN_THREAD_POSTS = 3
_SIBLING_SCORE_RATIO = 0.2
_MAX_LINK_DENSITY = 0.5


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text`` (the article extracted from each full page) and ``n_chars`` (its length in code points).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines
    in document order. A page that is null, empty or has no article gives ``""``. Malformed HTML is parsed on a
    best-effort basis, and score ties go to the first container. Rows are processed independently.
    Empty input gives empty output. Input columns are preserved, unless overwritten by an output of the same name.
    """

    def extract_batch(html_batch: pa.Array) -> tuple[list[str], list[int]]:
        sources = html_batch.cast(pa.large_binary()).fill_null(b"").to_pylist()
        texts = [
            extract_article(source.decode("utf-8-sig", errors="replace"))
            for source in sources
        ]
        return texts, list(map(len, texts))

    return with_computed_columns(
        pages, [html_column], extract_batch, "text string, n_chars long"
    )


@dataclass(eq=False)
class _Node:
    """A block element with text statistics aggregated over its subtree."""

    element: Element
    parent: _Node | None
    words: set[str]
    chars: float = 0
    link_chars: float = 0
    points: float = 0
    has_title: bool = False
    has_main: bool = False
    is_furniture: bool = False
    opening: Block | None = None

    @property
    def kind(self) -> tuple[str, str | None]:
        return self.element.tag, self.element.attributes.get("class")

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        has_article_hint = self.element.tag in ("article", "main") or bool(
            self.words & _ARTICLE_KEYWORDS
        )
        return (
            self.points
            * (1 - self.link_density)
            * (1 + has_article_hint)
            * (1 + self.has_title / 2)
        )

    def upwards(self):
        node = self
        while node:
            yield node
            node = node.parent


def extract_article(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = Page(html, _is_invisible)
    nodes: dict[Element, _Node] = {}
    for element in page.elements:
        nodes[element] = _Node(
            element,
            element.parent and nodes[element.parent.block],
            _extract_name_tokens(element),
        )
    _aggregate_text_stats(nodes, page.blocks)
    _mark_comment_threads(nodes, page.blocks)
    _mark_boilerplate(list(nodes.values()))
    blocks = [block for block in page.blocks if not nodes[block.element].is_furniture]
    _aggregate_text_stats(nodes, blocks)
    for block in blocks:
        _propagate_score(block, nodes[block.element])
    best = max(nodes.values(), key=lambda node: node.score)
    if not best.score:
        return ""

    content_roots = _select_content_nodes(best, list(nodes.values()))
    content_nodes = set()
    for node in nodes.values():
        is_link_list = node.link_density > _MAX_LINK_DENSITY and node.element.tag in (
            "div",
            "ol",
            "section",
            "ul",
        )
        if node in content_roots or (node.parent in content_nodes and not is_link_list):
            content_nodes.add(node)
    return "\n".join(
        block.text for block in blocks if nodes[block.element] in content_nodes
    )


def _extract_name_tokens(element: Element) -> set[str]:
    names = [
        name
        for key in ("class", "id", "role")
        for name in element.attributes.get(key, "").split()
    ]
    token_lists = (
        [token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)] for name in names
    )
    return {
        token
        for tokens in token_lists
        if _QUALIFIERS.isdisjoint(tokens[:1])
        for token in tokens
    }


def _is_invisible(element: Element) -> bool:
    """Return whether the element is a UI control, hidden, or inline boilerplate."""
    attributes = element.attributes
    is_inline = element.block is not element and element.block.tag != "pre"
    return (
        element.tag in _CONTROL_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        or (is_inline and bool(_extract_name_tokens(element) & _BOILERPLATE_KEYWORDS))
    )


def _aggregate_text_stats(nodes: dict[Element, _Node], blocks: list[Block]) -> None:
    for node in nodes.values():
        node.chars = node.link_chars = 0
        node.has_title = False
        node.has_main = "main" in (
            node.element.tag,
            node.element.attributes.get("role"),
        )
    for block in blocks:
        node = nodes[block.element]
        node.chars += len(block.text)
        node.link_chars += len(block.text) * block.link_share
        node.has_title |= block.element.tag == "h1"
    for node in reversed(nodes.values()):
        if node.parent:
            node.parent.chars += node.chars
            node.parent.link_chars += node.link_chars
            node.parent.has_title |= node.has_title
            node.parent.has_main |= node.has_main


def _mark_comment_threads(nodes: dict[Element, _Node], blocks: list[Block]) -> None:
    """Flag comment sections with no identifying attribute, based on a heading or similar siblings with bylines."""
    for block in blocks:
        for node in nodes[block.element].upwards():
            if node.opening:
                break
            node.opening = block
    post_counts = Counter()
    for node in nodes.values():
        if not node.opening or node.has_title or node.opening is blocks[0]:
            continue
        text = node.opening.text
        tag = node.opening.element.tag
        if (
            tag in HEADINGS
            and node.element.tag != tag
            and _COMMENT_HEADING_PATTERN.fullmatch(text)
        ):
            node.words.add("comments")
        has_byline = (
            tag not in HEADINGS
            and len(text) < min(_SIGNATURE_CHARS, node.chars)
            and not _ends_sentence(text)
        )
        post_counts[node.parent, node.kind] += has_byline and node.element.tag in (
            "article",
            "div",
        )
    for (thread, _), n_posts in post_counts.items():
        if (
            n_posts >= _MIN_THREAD_POSTS
            and not thread.has_title
            and next(iter(nodes.values())).has_title
        ):
            thread.words.add("comments")


def _ends_sentence(text: str) -> bool:
    return text.rstrip("\"'”’)").endswith((".", "!", "?", ":", "。"))


def _mark_boilerplate(nodes: list[_Node]) -> None:
    """Flag subtrees with a boilerplate tag or keyword, except page wrappers and the article's own header."""
    for node in nodes[1:]:
        tag, parent = node.element.tag, node.parent
        has_marker = tag in _BOILERPLATE_TAGS or bool(
            node.words & _BOILERPLATE_KEYWORDS
        )
        wraps_page = (
            tag in ("body", "html")
            or node.has_main
            or (node.has_title and 2 * node.chars > nodes[0].chars)
        )
        is_article_header = node.has_title and parent.element.tag in ("article", "main")
        may_wrap = tag == "form" or tag not in _BOILERPLATE_TAGS or node.has_main
        node.is_furniture = parent.is_furniture or (
            has_marker and not (may_wrap and wraps_page or is_article_header)
        )


def _propagate_score(block: Block, node: _Node) -> None:
    length = len(block.text)
    score = (1 + len(_COMMAS.findall(block.text)) + min(length / 100, 3)) * min(
        1, length / _FULL_PARAGRAPH_CHARS
    )
    container = node.parent if node.element.tag in _PARAGRAPH_TAGS else node
    for weight, ancestor in zip(_ANCESTOR_SCORE_WEIGHTS, container.upwards()):
        ancestor.points += weight * score


def _select_content_nodes(best: _Node, nodes: list[_Node]) -> set[_Node]:
    """Return the best node's enclosing ``<article>``, or else its outermost wrapper and any content siblings."""
    for node in best.upwards():
        if node.element.tag == "article":
            return {node}
    min_score = _SIBLING_SCORE_RATIO * best.score
    while best.parent and (
        best.parent.chars == best.chars or best.element.tag in _PARAGRAPH_TAGS
    ):
        best = best.parent
    subtree_max = {node: node.score for node in nodes}
    for node in reversed(nodes[1:]):
        subtree_max[node.parent] = max(subtree_max[node.parent], subtree_max[node])

    def is_content(node: _Node) -> bool:
        tag, class_name = node.kind
        same_kind = node.kind == best.kind and (class_name or tag == "section")
        is_sentence = (
            tag == "p"
            and node.opening
            and not node.link_chars
            and _ends_sentence(node.opening.text)
        )
        is_prose = (
            tag in HEADINGS
            or is_sentence
            or (tag in _PARAGRAPH_TAGS and node.chars >= _LONG_PARAGRAPH_CHARS)
        )
        return node.link_density < _MAX_LINK_DENSITY / 2 and (
            same_kind or is_prose or subtree_max[node] >= max(min_score, 10)
        )

    return {
        node
        for node in nodes
        if node is best or (node.parent is best.parent and is_content(node))
    }

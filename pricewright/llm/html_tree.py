"""A lenient HTML parser that builds an element tree and collects its blocks of visible text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Maps elements with optional end tags to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Every alternative can also terminate at end of input, which avoids backtracking on unclosed markup.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*>?"""
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element. ``block`` is the element itself if block-level, otherwise its nearest block ancestor."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None = None
    block: Element | None = None
    is_link: bool = False
    is_hidden: bool = False


@dataclass(frozen=True)
class Block:
    """A block of text with whitespace collapsed. ``link_share`` is the fraction of the text inside links."""

    element: Element
    text: str
    link_share: float


class Page:
    """A parsed page: ``elements`` lists block elements, parents first, and ``blocks`` the text in document order.

    Text inside elements matching the ``should_hide`` predicate is skipped. Parsing is iterative, so nesting depth
    is unlimited.
    """

    def __init__(self, html: str, should_hide):
        root = Element("#document", {})
        root.block = root
        self.elements, self.blocks = [root], []
        self._hides = should_hide
        self._current = root
        self._open = Counter()
        self._pieces = []
        position, prev_was_br = 0, False
        while match := _MARKUP_PATTERN.search(html, position):
            text = html[position : match.start()]
            tag = (match["tag"] or "").lower()
            position = match.end()
            self._add_text(text)
            if tag == "br" and prev_was_br and not text.strip():
                self._end_block()
            elif tag == "br":
                self._add_text(" ")
            elif match["end"]:
                self._close(tag)
            elif tag in _RAW_TEXT_TAGS and not match["attributes"].endswith("/"):
                end_tag_pattern = re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
                position = end_tag_pattern.search(html, position).start()
            elif tag:
                self._start(tag, match["attributes"])
            prev_was_br = tag == "br"
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._current.is_hidden:
            self._pieces.append(
                (
                    unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text)),
                    self._current.is_link,
                )
            )

    def _end_block(self) -> None:
        raw_text = "".join(fragment for fragment, _ in self._pieces)
        if text := " ".join(raw_text.split()):
            link_chars = sum(
                len(fragment.strip()) for fragment, is_link in self._pieces if is_link
            )
            self.blocks.append(
                Block(self._current.block, text, min(1, link_chars / len(text)))
            )
        self._pieces.clear()

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.block.tag, ()):
                self._close(self._current.block.tag)
        if tag in _VOID_TAGS or (raw_attrs.endswith("/") and tag != "a"):
            return
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        parent = self._current
        element = Element(
            tag,
            attrs,
            parent,
            parent.block,
            parent.is_link or (tag == "a" and "href" in attrs),
        )
        if tag in _BLOCK_TAGS:
            element.block = element
            self.elements.append(element)
        element.is_hidden = parent.is_hidden or self._hides(element)
        self._current = element
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and its descendants. An inline end tag never closes a block."""
        if not self._open[tag] or tag in ("body", "html"):
            return
        while True:
            element = self._current
            if element.block is element:
                if tag not in _BLOCK_TAGS:
                    return
                self._end_block()
            self._open[element.tag] -= 1
            self._current = element.parent
            if element.tag == tag:
                return

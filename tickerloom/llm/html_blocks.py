"""Parse an HTML page into the leaf text blocks of its DOM.

The parser runs in linear time and tolerates missing or unmatched end tags and arbitrarily deep nesting.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header label legend li main menu nav ol p pre section summary "
    "table td th tr ul".split()
)
HEADINGS = frozenset(f"h{level}" for level in range(1, 7))

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
          | (script|style|title|textarea|noscript|template|iframe|select|svg)(?![^\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
          | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
          | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[^\W\dA-Z_]+|[A-Z]+")
_NOT_DISPLAYED = re.compile(r"(?:^|;)\s*+display\s*+:\s*+none", re.IGNORECASE)
_HUGE_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``words`` holds the tokens of its class, id and role attributes."""

    tag: str
    parent: Element | None
    words: frozenset[str] = frozenset()
    is_hidden: bool = False
    classes: str = ""
    n_blocks: int = 0
    ancestry: frozenset[str] = frozenset()
    """The tags of this element and its ancestors."""
    shape: int = 0
    """DOM path ID, shared by elements with the same tags and classes on their path from the root."""
    holder: Element | None = None
    """The element's container: the nearest ancestor-or-self that is an article or has multiple blocks."""


@dataclass(slots=True)
class Block:
    """A span of text uninterrupted by block-level tags."""

    text: str
    element: Element
    n_link_chars: int
    n_rules_above: int

    @property
    def n_plain_chars(self) -> int:
        """The number of characters outside links."""
        return max(0, len(self.text) - self.n_link_chars)


class Page:
    """A parsed page with its ``blocks`` in document order, character references decoded and whitespace collapsed.

    Text in comments, scripts, styles, hidden elements and similar is dropped. One ``<br>`` becomes a
    space, and two in a row end the block. In ``elements``, parents precede their children.
    """

    def __init__(self, markup: str | None):
        self.blocks: list[Block] = []
        self.elements = [Element("body", None)]
        self._open = self.elements[0]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._after_break = False
        self._n_link_chars = 0
        self._n_rules = 0
        parts = _MARKUP.split((markup or "").removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                self._add_tag(tag.lower(), bool(closing_slash), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        self._summarize()

    def adjoining(self) -> list[bool]:
        """Return whether each block shares a container with the previous block, with no ``<hr>`` between them."""
        keys = [(block.element.holder, block.n_rules_above) for block in self.blocks]
        return [key == previous_key for previous_key, key in zip([None, *keys], keys)]

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_HUGE_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        self._pieces.append(text)
        self._n_link_chars += self._in_link and len(text.strip())
        self._after_break = self._after_break and text.isspace()

    def _add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close(tag) if is_end_tag else self._start(tag, attributes)
        elif tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
            self._n_rules += tag == "hr"
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True

    def _start(self, tag: str, attributes: str) -> None:
        while (
            self._open.tag == "p"
            or self._open.tag in HEADINGS
            or self._open.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close(self._open.tag)
        values = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        is_hidden = self._open.is_hidden or _is_hidden(values)
        self._open = Element(
            tag,
            self._open,
            _attribute_tokens(values),
            is_hidden,
            values.get("class", ""),
        )
        self.elements.append(self._open)
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        target_depth = self._n_open[tag] - 1
        while 0 <= target_depth < self._n_open[tag]:
            self._n_open[self._open.tag] -= 1
            self._open = self._open.parent

    def _end_block(self) -> None:
        if self._pieces:
            if not self._open.is_hidden and (
                text := " ".join("".join(self._pieces).split())
            ):
                self.blocks.append(
                    Block(text, self._open, self._n_link_chars, self._n_rules)
                )
                self._open.n_blocks += 1
            self._pieces, self._n_link_chars = [], 0

    def _summarize(self) -> None:
        """Aggregate block counts bottom-up, then propagate containers, DOM path IDs and ancestor tags top-down."""
        (body, *descendants), path_ids = self.elements, {}
        for element in reversed(descendants):
            element.parent.n_blocks += element.n_blocks
        body.holder = body
        for element in descendants:
            parent = element.parent
            element.holder = (
                element
                if element.n_blocks > 1 or element.tag == "article"
                else parent.holder
            )
            element.shape = path_ids.setdefault(
                (parent.shape, element.tag, element.classes), len(path_ids) + 1
            )
            element.ancestry = parent.ancestry | {element.tag}


def _attribute_tokens(attributes: dict[str, str]) -> frozenset[str]:
    """Tokenize the class, id and role names, marking each first token to distinguish ``ads-left`` from ``no-ads``."""
    names = " ".join(
        attributes.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    return frozenset(
        f"{'later' if i else 'first'}-word:{token.lower()}"
        for name in names
        for i, token in enumerate(_NAME_WORD.findall(name))
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_display_none = bool(_NOT_DISPLAYED.search(attributes.get("style", "")))
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or has_display_none
    )

"""Parse the visible text of a web page into the leaf blocks of its element tree."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements with no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Elements whose content is parsed as markup but is not body text.
_NON_RENDERED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open blocks that each start tag implicitly closes, in addition to an open paragraph.
_IMPLICITLY_CLOSED_BY = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element.

    ``names`` holds its class, id, role and itemprop tokens; ``box`` is its nearest block element.
    """

    tag: str
    parent: Element | None = None
    names: tuple[str, ...] = ()
    shown: bool = True
    linked: bool = False
    box: Element | None = None


class Block(NamedTuple):
    """Text between two block boundaries, and the innermost element that contains all of it."""

    text: str
    element: Element
    link_chars: int


def parse_leaf_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Return the non-blank blocks in document order and all elements, parents before children.

    Character references are decoded, and whitespace and line breaks collapse to single spaces.
    Missing end tags are inferred and unmatched ones ignored, so any string can be parsed.
    """
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(page, position):
        if markup.start() > position:
            builder.add_text(page[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif tag in _RAW_END_TAG_PATTERNS:
            position = _RAW_END_TAG_PATTERNS[tag].search(page, position).end()
        elif tag:
            builder.start(tag, attributes)
    builder.add_text(page[position:])
    builder.end_block()
    return builder.blocks, builder.elements


class _TreeBuilder:
    def __init__(self) -> None:
        root = Element("page")
        root.box = root
        self.blocks: list[Block] = []
        self.elements = [root]
        self._open = [root]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._holder: Element | None = None
        self._shallowest = self._link_chars = 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                block_tag := self._open[-1].box.tag
            ) == "p" or block_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.end(block_tag)
        elif tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            return
        parent = self._open[-1]
        names, is_visible = _parse_attributes(attributes) if attributes else ((), True)
        is_rendered = parent.shown and is_visible and tag not in _NON_RENDERED_TAGS
        element = Element(tag, parent, names, is_rendered, parent.linked or tag == "a")
        element.box = element if tag in BLOCK_TAGS else parent.box
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "p":
            self.end_block()
        while self._open_tags[tag]:
            closed_tag = self._open[-1].tag
            if closed_tag in BLOCK_TAGS:
                self.end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1
            self._shallowest = min(self._shallowest, len(self._open))
            if closed_tag == tag:
                return

    def add_text(self, source: str) -> None:
        element = self._open[-1]
        if not element.shown:
            return
        text = (
            html.unescape(_OVERLONG_CHARREF_PATTERN.sub("&#0;", source))
            if "&" in source
            else source
        )
        self._pieces.append(text)
        if text and not text.isspace():
            if self._holder is None:
                self._shallowest = len(self._open)
            self._holder = self._open[self._shallowest - 1]
            self._link_chars += len(text.strip()) * element.linked

    def end_block(self) -> None:
        if self._holder is not None:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(Block(text, self._holder, self._link_chars))
        self._pieces, self._holder, self._link_chars = [], None, 0


def _parse_attributes(source: str) -> tuple[tuple[str, ...], bool]:
    """Return the lowercase tokens of an element's naming attributes and whether it is visible."""
    attributes = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(source)
    }
    name_text = " ".join(
        [attributes[name] for name in _NAMING_ATTRIBUTES if name in attributes]
    )
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    return tuple(map(str.lower, _NAME_WORD_PATTERN.findall(name_text))), not is_hidden

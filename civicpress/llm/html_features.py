"""Block features for main-text extraction, based on ancestors, text and position on the page."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

from civicpress.llm.html_blocks import BLOCK_TAGS, Block, Element, parse_leaf_blocks

# Tags and class, id or role tokens that usually indicate article content or boilerplate.
ARTICLE_TAGS = frozenset(["article", "main"])
ARTICLE_NAMES = frozenset("article content entry main post story".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sidebar signup social sponsor sponsored subscribe widget""".split()
)

# How a block relates to the previous block. The CRF has transition weights for each relation.
SIBLINGS, COUSINS, STRANGERS, OTHER_ZONE = RELATIONS = range(4)

_ARTICLE, _SURROUND = "A", "S"
_INHERITED_NAMES = 6


class ElementContext(NamedTuple):
    """Context accumulated from an element and its ancestors.

    ``marks`` encodes the last few transitions between article and boilerplate markers on the path
    from the root, and ``zone`` is the element where the last transition occurred.
    """

    tags: frozenset[str] = frozenset()
    names: tuple[str, ...] = ()
    marks: str = ""
    zone: Element | None = None


class Page:
    """A page's leaf ``blocks`` and their features."""

    def __init__(self, source: str) -> None:
        self.blocks, elements = parse_leaf_blocks(source)
        self._contexts = _contexts(self.blocks, elements)
        self._body = self._densest_subtree(elements)

    def features(self) -> list[list[str]]:
        """Return the active feature names for each block."""
        contexts = [self._contexts[block.element] for block in self.blocks]
        has_article_marker = any(context.marks == _ARTICLE for context in contexts)
        has_article_tag = any(self.tagged_as_article("article"))
        in_body = [block.element in self._body for block in self.blocks]
        block_features, body_seen = [], False
        for i, (block, context) in enumerate(zip(self.blocks, contexts)):
            body_seen |= in_body[i]
            position = "in" if in_body[i] else "after" if body_seen else "before"
            if position == "before" and any(in_body[i + 1 : i + 3]):
                position = "just before"
            block_element = block.element.box
            text = block.text
            length_bucket = len(text).bit_length()
            link_density_bucket = min(4 * block.link_chars // len(text), 3)
            markers = context.marks or ("outside" if has_article_marker else "none")
            block_features.append(
                [
                    "bias",
                    f"tag={block_element.tag}",
                    f"parent={(block_element.parent or block_element).box.tag}",
                    f"marks={markers}",
                    f"last mark={context.marks[-1:]}",
                    f"article tag={has_article_tag},{'article' in context.tags}",
                    f"place={position},{markers}",
                    f"place and tag={position},{block_element.tag}",
                    f"size={length_bucket}",
                    f"links={link_density_bucket},{markers}",
                    f"sentence={text[-1] in '.!?。'}",
                    f"copyright={'©' in text}",
                    *[f"ancestor={tag}" for tag in sorted(context.tags)],
                    *[f"name={name}" for name in context.names],
                ]
            )
        return block_features

    def relations(self) -> list[int]:
        """Return each block's relation to the previous block. The first entry is unused."""
        elements = [block.element for block in self.blocks]
        return [
            self._relation(*pair) for pair in zip(elements[:1] + elements, elements)
        ]

    def tagged_as_article(self, tag: str) -> list[bool]:
        """Return whether each block is inside a ``tag`` element and outside any boilerplate."""
        contexts = (self._contexts[block.element] for block in self.blocks)
        return [
            context.marks == _ARTICLE and tag in context.tags for context in contexts
        ]

    def _relation(self, previous: Element, current: Element) -> int:
        if self._contexts[previous].zone is not self._contexts[current].zone:
            return OTHER_ZONE
        prev_parent = _get_container(previous)
        parent = _get_container(current)
        if prev_parent is parent:
            return SIBLINGS
        return (
            COUSINS
            if {prev_parent, _get_container(prev_parent)}
            & {parent, _get_container(parent)}
            else STRANGERS
        )

    def _densest_subtree(self, elements: list[Element]) -> set[Element]:
        """Return the container with the most direct non-link text, along with its descendants."""
        char_counts = Counter()
        for text, element, link_chars in self.blocks:
            markers = self._contexts[element].marks
            if not markers.endswith(_SURROUND):
                char_counts[markers == _ARTICLE, _get_container(element)] += (
                    len(text) - link_chars
                )
        if not char_counts:
            return set()
        subtree = {
            max(char_counts, key=lambda entry: (entry[0], char_counts[entry]))[1]
        }
        for element in elements:
            if element.parent in subtree:
                subtree.add(element)
        return subtree


def _get_container(element: Element) -> Element:
    return (element.box.parent or element).box


def _contexts(
    blocks: list[Block], elements: list[Element]
) -> dict[Element, ElementContext]:
    char_counts = dict.fromkeys(elements, 0)
    has_title = dict.fromkeys(elements, False)
    for block in blocks:
        char_counts[block.element] += len(block.text)
        has_title[block.element] |= block.element.box.tag == "h1"
    for element in reversed(elements[1:]):
        char_counts[element.parent] += char_counts[element]
        has_title[element.parent] |= has_title[element]

    contexts = {elements[0]: ElementContext()}
    for element in elements[1:]:
        tags, names, markers, zone = contexts[element.parent]
        # An element with the title and most of the text is a page wrapper, regardless of its name.
        is_page_wrapper = (
            has_title[element]
            and 4 * char_counts[element] > 3 * char_counts[elements[0]]
        )
        marker = _classify_element(element, markers, is_page_wrapper)
        if not markers.endswith(marker):
            markers, zone = markers[-2:] + marker, element
        if element.tag in BLOCK_TAGS:
            tags = tags | {element.tag}
        contexts[element] = ElementContext(
            tags, (element.names + names)[:_INHERITED_NAMES], markers, zone
        )
    return contexts


def _classify_element(
    element: Element, ancestor_markers: str, is_page_wrapper: bool
) -> str:
    if element.tag in ("html", "body") or element.tag == "header" and ancestor_markers:
        return ""
    if not is_page_wrapper and (
        element.tag in BOILERPLATE_TAGS
        or not BOILERPLATE_NAMES.isdisjoint(element.names)
    ):
        return _SURROUND
    if element.tag in ARTICLE_TAGS or not ARTICLE_NAMES.isdisjoint(element.names):
        return _ARTICLE
    return ""

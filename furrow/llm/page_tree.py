"""Lenient HTML parser that extracts a page's block elements and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select template svg object".split()
)
_BLOCK_TAGS = HEADINGS | frozenset(
    "body main article section div p pre blockquote address center figure figcaption details summary fieldset "
    "ul ol li dl dt dd table caption thead tbody tfoot tr td th nav header footer aside form menu dialog".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head".split()
)
# Open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Unterminated markup matches to the end of the page, which avoids rescanning the same input.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>?"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Keywords in a class, id or role. Asides are never the article, but layout keywords may appear on an article wrapper.
_ASIDE_WORDS = frozenset(
    "comment comments reply replies discussion disqus related recommended teaser".split()
)
_LAYOUT_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead banner footer contentinfo "
    "sidebar side aside complementary widget notice alert cookie cookies consent gdpr popup modal dialog "
    "ad ads advert adverts advertisement advertising sponsor sponsored promo "
    "share sharing social newsletter subscribe signup login copyright".split()
)
_CONTENT_WORDS = frozenset("article main content story post entry".split())


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None = None
    names: frozenset[str] = frozenset()
    children: list[Element] = field(default_factory=list)
    article: Element | None = None
    is_furniture: bool = False
    may_wrap_article: bool = False
    is_content: bool = False
    chars: int = 0
    linked: int = 0
    links: int = 0
    points: float = 0.0
    ends_sentence: bool = False


class TextBlock(NamedTuple):
    """Contiguous text directly inside ``owner``. ``linked`` counts link text characters and ``links`` counts links."""

    owner: Element
    text: str
    linked: int
    links: int


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return the elements (parents first) and the non-boilerplate text blocks, in document order."""
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(html):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(html[position:])
    builder.end_block()
    _resolve_boilerplate(builder.elements, builder.blocks)
    return builder.elements, [
        block for block in builder.blocks if not block.owner.is_furniture
    ]


def _resolve_boilerplate(elements: list[Element], blocks: list[TextBlock]) -> None:
    """Unflag article wrappers, such as a page-wide form, and propagate the remaining boilerplate flags to descendants.

    A wrapper contains either a ``<main>`` or ``<article>``, or an ``<h1>`` and more than half of the non-link text.
    """
    subtree_chars = Counter()
    for block in blocks:
        subtree_chars[block.owner] += len(block.text) - block.linked
    half_page_chars = subtree_chars.total() / 2
    landmark_ancestors, title_ancestors = set(), set()
    for element in reversed(elements):
        subtree_chars[element.parent] += subtree_chars[element]
        wraps_article = element in landmark_ancestors or (
            element in title_ancestors and subtree_chars[element] > half_page_chars
        )
        if element.may_wrap_article and wraps_article:
            element.is_furniture = False
        for ancestors, tags in (
            (landmark_ancestors, ("main", "article")),
            (title_ancestors, ("h1",)),
        ):
            if not element.is_furniture and (
                element.tag in tags or element in ancestors
            ):
                ancestors.add(element.parent)
    for element in elements[1:]:
        element.is_furniture |= element.parent.is_furniture


def _new_element(tag: str, attribute_text: str, parent: Element) -> Element:
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(attribute_text)
    }
    name_text = (
        " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        if attributes
        else ""
    )
    names = frozenset(word.lower() for word in _NAME_WORD.findall(name_text))
    element = Element(tag, parent, names)
    element.article = parent.article or (element if tag == "article" else None)
    element.is_content = tag in _CONTENT_WORDS or bool(names & _CONTENT_WORDS)

    layout_hints = names & _LAYOUT_WORDS | {tag} & _BOILERPLATE_TAGS
    if parent.article or parent.tag == "main":
        layout_hints -= {"header"}
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    is_aside = bool(is_hidden or names & _ASIDE_WORDS)
    element.is_furniture = tag not in ("body", "main") and (
        is_aside or bool(layout_hints)
    )
    element.may_wrap_article = not is_aside and (
        tag == "form" or (tag not in layout_hints and names > layout_hints)
    )
    return element


class _TreeBuilder:
    """Builds the block element tree. Text in inline boilerplate is skipped, and unmatched end tags are ignored."""

    def __init__(self):
        self.current = Element("")
        self.elements = [self.current]
        self.blocks: list[TextBlock] = []
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked = self._links = 0
        self._in_link = False
        self._muted_tag, self._muted_depth = None, 0

    def add_text(self, text: str) -> None:
        if text and not self._muted_depth:
            self._pieces.append(unescape(text))
            if self._in_link:
                self._linked += len(" ".join(self._pieces[-1].split())) + 1

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                TextBlock(self.current, text, min(self._linked, len(text)), self._links)
            )
        self._pieces, self._linked, self._links = [], 0, 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "template":
            self.end_block()
            while self.current.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._leave()
            element = _new_element(tag, attributes, self.current)
            self.current.children.append(element)
            self.elements.append(element)
            self.current = element
            self._open_tags[tag] += 1
        elif tag in ("br", "hr"):
            self.end_block()
        elif self._muted_depth:
            self._muted_depth += tag == self._muted_tag
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
            self._links += self._in_link
        elif (
            tag not in _VOID_TAGS
            and not attributes.endswith("/")
            and (attributes or tag in _BOILERPLATE_TAGS)
        ):
            if _new_element(tag, attributes, self.current).is_furniture:
                self._muted_tag, self._muted_depth = tag, 1

    def close(self, tag: str) -> None:
        if self._open_tags[tag]:
            self.end_block()
            while self._leave() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self.end_block()
        elif self._muted_depth:
            self._muted_depth -= tag == self._muted_tag
        elif tag == "a":
            self._in_link = False

    def _leave(self) -> str:
        closed_element, self.current = self.current, self.current.parent
        self._open_tags[closed_element.tag] -= 1
        self._in_link, self._muted_depth = False, 0
        return closed_element.tag

"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by length and comma count, and its score is propagated to its nearest ancestors.
An element's score is discounted by its link density. The article consists of the highest-scoring element
and any siblings that appear to continue it.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.page_tree import HEADINGS, TextBlock, Element, parse_page

# Fraction of a paragraph's score propagated to its parent, grandparent and so on.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 4, 1 / 8)
# Tags that appear within an article but are never its container.
_TEXT_BLOCK_TAGS = HEADINGS | frozenset(
    "p pre li dt dd ul ol dl blockquote figure figcaption caption address".split()
)
_COMMA = re.compile("[,،、，]")
_SENTENCE_ENDS = ".!?。"
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader )?(?:comments|replies|responses)(?: \(\d+\))?:?", re.IGNORECASE
)
_MAX_BYLINE_CHARS = 60
_CONTENT_BONUS = 1.5
_SIBLING_SCORE_RATIO = 0.2
_LONG_PARAGRAPH_CHARS = 80


def extract_main_text(
    pages: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Extract each page's article into ``output_col``, one text block per line.

    Menus, page headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments
    are removed. Character references are decoded and whitespace within a block is collapsed to one space.

    Returns one row per input row, including duplicates, without a shuffle. A null or empty page, or one
    with no article, yields an empty string. Pages are never truncated by length or depth. Ties go to the
    first container. Other columns are preserved, but an existing ``output_col`` is overwritten.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page.as_py() or "") for page in html_batch], pa.string()
        )

    return pages.withColumn(output_col, extract(html_col))


def main_text(html: str) -> str:
    elements, blocks = parse_page(html)
    blocks = _remove_comment_sections(elements, blocks) or blocks
    if not blocks:
        return ""
    _score_elements(elements, blocks)
    top_candidate = max(elements, key=_content_score)
    if _link_density(top_candidate) == 1:
        return ""
    content_elements = _with_siblings(_find_article_root(top_candidate))
    for element in elements:
        if element.parent in content_elements and not _is_link_list(element):
            content_elements.add(element)
    return "\n".join(block.text for block in blocks if block.owner in content_elements)


def _remove_comment_sections(
    elements: list[Element], blocks: list[TextBlock]
) -> list[TextBlock]:
    """Remove reader comments that cannot be identified by class name, as they can outscore the article.

    A comment section is either a container that starts with a heading such as "3 Comments", or three or more
    similar containers that each start with a byline followed by more text.
    """
    first_blocks = {}
    block_count = Counter(block.owner for block in blocks)
    for block in blocks:
        element = block.owner
        while element and element not in first_blocks:
            first_blocks[element], element = block, element.parent
    for element in reversed(elements):
        block_count[element.parent] += block_count[element]

    def is_comment(element: Element) -> bool:
        owner, text, *_ = first_blocks[element]
        is_byline = (
            len(text) <= _MAX_BYLINE_CHARS
            and owner.tag not in _TEXT_BLOCK_TAGS
            and text[-1] not in _SENTENCE_ENDS
        )
        return block_count[element] > 1 and is_byline

    comment_elements = set()
    for element in filter(first_blocks.__contains__, elements):
        first_block = first_blocks[element]
        if element.parent in comment_elements or (
            first_block.owner.tag in HEADINGS
            and _COMMENTS_HEADING.fullmatch(first_block.text)
        ):
            comment_elements.add(element)
        containers = [
            child
            for child in element.children
            if child in first_blocks and child.tag in ("div", "li", "article")
        ]
        styles = {
            (
                child.tag,
                child.names,
                first_blocks[child].owner.tag,
                first_blocks[child].owner.names,
            )
            for child in containers
        }
        if (
            len(containers) >= 3
            and len(styles) == 1
            and all(map(is_comment, containers))
        ):
            comment_elements.update(containers)
    return [block for block in blocks if block.owner not in comment_elements]


def _score_elements(elements: list[Element], blocks: list[TextBlock]) -> None:
    for owner, text, link_chars, link_count in blocks:
        owner.chars += len(text)
        owner.linked += link_chars
        owner.links += link_count
        owner.ends_sentence = text[-1] in _SENTENCE_ENDS
        score = (
            min(len(text) / 25, 1) + len(_COMMA.findall(text)) + min(len(text) / 100, 3)
        )
        ancestor = owner
        for _ in _ANCESTOR_WEIGHTS:
            if ancestor.tag in _TEXT_BLOCK_TAGS:
                ancestor = ancestor.parent
        for weight in _ANCESTOR_WEIGHTS:
            ancestor.points += score * weight
            if (ancestor := ancestor.parent) is None:
                break
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.linked += element.linked
        element.parent.links += element.links


def _link_density(element: Element) -> float:
    return element.linked / element.chars if element.chars else 1


def _content_score(element: Element) -> float:
    return (
        element.points
        * (1 - _link_density(element))
        * (_CONTENT_BONUS if element.is_content else 1)
    )


def _is_link_list(element: Element) -> bool:
    return element.tag != "p" and element.links > 1 and _link_density(element) > 0.7


def _find_article_root(candidate: Element) -> Element:
    """Return the enclosing ``<article>``, if any, or ``candidate`` expanded to wrappers with no other text."""
    candidate = candidate.article or candidate
    while (
        candidate.tag not in ("article", "main")
        and candidate.parent
        and candidate.parent.chars == candidate.chars
    ):
        candidate.parent.points = max(candidate.parent.points, candidate.points)
        candidate = candidate.parent
    return candidate


def _with_siblings(root: Element) -> set[Element]:
    def is_continuation(sibling: Element) -> bool:
        if _link_density(sibling) >= 0.33:
            return False
        if (sibling.tag, sibling.names) == (root.tag, root.names) and (
            root.names or root.tag == "section"
        ):
            return True
        if root.tag in ("article", "main"):
            return sibling.tag == "h1" or (
                sibling.tag == root.tag and meets_score_threshold(sibling)
            )
        if sibling.tag in _TEXT_BLOCK_TAGS:
            return (
                sibling.tag != "p"
                or sibling.chars >= _LONG_PARAGRAPH_CHARS
                or sibling.ends_sentence
            )
        return meets_score_threshold(sibling)

    def meets_score_threshold(sibling: Element) -> bool:
        while (
            len(
                full_text_children := [
                    child for child in sibling.children if child.chars == sibling.chars
                ]
            )
            == 1
        ):
            if full_text_children[0].tag in _TEXT_BLOCK_TAGS:
                break
            sibling = full_text_children[0]
        return _content_score(sibling) >= max(
            5, _SIBLING_SCORE_RATIO * _content_score(root)
        )

    return {root, *filter(is_continuation, root.parent.children if root.parent else ())}

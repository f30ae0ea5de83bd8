"""Extract the main content from web pages by scoring their element trees.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with
decreasing weight. A container's score is discounted by its link density. The highest-scoring
container is selected, along with any siblings that appear to continue the content.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from blockwatt.llm.frames import unpack_rows, pack_rows
from blockwatt.llm.html_tree import HEADING_TAGS, PARAGRAPH_TAGS, Element, ParsedPage
from blockwatt.llm.text import Texts

# Tags and class, id or role keywords that indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select label svg object".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies discussion footer masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Containers that only lay out paragraphs, so they are never scored as the article container.
_LAYOUT_TAGS = frozenset(
    "ul ol dl blockquote figure hgroup header tr tbody thead tfoot".split()
)

_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_QUOTED_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_PATTERN = re.compile(
    r"""display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden\s*=\s*\W?true"""
)

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9)
_CONTENT_BONUS = 25
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
_SHORT_LINE, _PROSE_LINE = 25, 80


class _Line(NamedTuple):
    text: str
    block: int
    linked: int


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main content of each page's full ``html``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null, empty and boilerplate-only pages yield an empty string.
    Ties go to the first container. Rows are processed independently, so duplicate rows, null ids
    and empty input need no special handling. There is no limit on nesting depth.
    """

    @arrow_udf("string")
    def extract(html_array: pa.Array) -> pa.Array:
        decoded_pages = (
            page.tobytes().decode("utf-8-sig", "replace")
            for page in Texts.of(html_array)
        )
        return pa.array(map(main_text, decoded_pages), pa.string())

    return unpack_rows(pack_rows(pages, extract("html").alias("text")), "text")


def main_text(markup: str) -> str:
    """Extract the main text from a single HTML page."""
    page = ParsedPage(markup)
    elements = page.elements
    lines = list(_extract_lines(page, _flag_boilerplate(page)))
    link_densities = _link_densities(elements, lines)
    lines = _drop_link_lists(elements, lines)
    scores = [
        score * (1 - density)
        for score, density in zip(_score_containers(elements, lines), link_densities)
    ]

    def score_with_bonus(idx: int) -> float:
        is_content = not _CONTENT_WORDS.isdisjoint(_element_keywords(elements[idx]))
        return scores[idx] + is_content * min(_CONTENT_BONUS, 3 * scores[idx])

    best_idx = max(
        (idx for idx, score in enumerate(scores) if score),
        key=score_with_bonus,
        default=0,
    )
    selected = _select_content_containers(best_idx, elements, lines, scores)
    for idx, element in enumerate(elements):
        if element.parent in selected:
            selected.add(idx)
    return "\n".join(line.text for line in lines if line.block in selected)


def _element_keywords(element: Element) -> list[str]:
    """Return the tag name and the keywords in the class, id and role attributes."""
    if not element.attributes:
        return [element.tag]
    normalized = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", element.attributes).lower()
    names = _MODIFIER_PATTERN.sub(
        "", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(normalized))
    )
    return [element.tag, *re.findall("[a-z]+", names)]


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes.lower()
    if "hidden" not in attributes and "none" not in attributes:
        return False
    tokens = _QUOTED_PATTERN.sub("", attributes).split()
    return (
        "hidden" in tokens
        or "hidden=" in tokens
        or bool(_HIDDEN_PATTERN.search(attributes))
    )


def _flag_boilerplate(page: ParsedPage) -> list[bool]:
    """Flag boilerplate elements (menus, headers, ads, forms, comments, etc.) and their descendants.

    Forms and elements with a boilerplate keyword are exempt if they wrap the page, meaning they
    contain its title and most of its text. A header inside an article counts as content.
    """
    elements = page.elements
    text_lengths = _subtree_sums(
        elements, [(node.element, len(node.text)) for node in page.pieces]
    )
    title_counts = _subtree_sums(
        elements, enumerate(elem.tag in ("h1", "main") for elem in elements)
    )
    is_boilerplate, in_article = [False], [False]
    for idx, element in enumerate(elements[1:], 1):
        keywords = _element_keywords(element)
        in_article.append(in_article[element.parent] or element.tag == "article")
        is_likely_boilerplate = (
            element.tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(keywords)
        )
        wraps_page = title_counts[idx] and 2 * text_lengths[idx] > text_lengths[0]
        is_boilerplate.append(
            is_boilerplate[element.parent]
            or element.tag in _BOILERPLATE_TAGS
            or ("header" in keywords and not in_article[idx])
            or (is_likely_boilerplate and not wraps_page)
            or _is_hidden(element)
        )
    return is_boilerplate


def _extract_lines(page: ParsedPage, is_boilerplate: list[bool]) -> Iterator[_Line]:
    in_link = [False]
    for element in page.elements[1:]:
        is_link = element.tag == "a" and "href" in element.attributes.lower()
        in_link.append(in_link[element.parent] or is_link)
    content_nodes = (node for node in page.pieces if not is_boilerplate[node.element])
    for _, group in groupby(content_nodes, attrgetter("line")):
        nodes = list(group)
        if text := " ".join("".join(node.text for node in nodes).split()):
            link_length = sum(
                len(node.text.strip()) for node in nodes if in_link[node.element]
            )
            yield _Line(
                text, page.elements[nodes[0].element].block, min(link_length, len(text))
            )


def _subtree_sums(
    elements: list[Element], values: Iterable[tuple[int, int]]
) -> list[int]:
    """Sum the values in each element's subtree, given (element index, value) pairs."""
    totals = [0] * len(elements)
    for idx, value in values:
        totals[idx] += value
    for idx in range(len(elements) - 1, 0, -1):
        totals[elements[idx].parent] += totals[idx]
    return totals


def _link_densities(elements: list[Element], lines: list[_Line]) -> list[float]:
    link_lengths = _subtree_sums(
        elements, [(line.block, line.linked) for line in lines]
    )
    text_lengths = _subtree_sums(
        elements, [(line.block, len(line.text)) for line in lines]
    )
    return [
        link_length / max(text_length, 1)
        for link_length, text_length in zip(link_lengths, text_lengths)
    ]


def _drop_link_lists(elements: list[Element], lines: list[_Line]) -> list[_Line]:
    """Drop the innermost lists and containers that are mostly links. Single paragraphs are exempt."""
    link_excess = [0] * len(elements)
    for line in lines:
        link_excess[line.block] += 2 * line.linked - len(line.text)
    is_link_list = [False] * len(elements)
    for idx in range(len(elements) - 1, 0, -1):
        element = elements[idx]
        is_container = element.block == idx and element.tag not in PARAGRAPH_TAGS
        is_link_list[idx] = is_container and link_excess[idx] > 0
        link_excess[element.parent] += 0 if is_link_list[idx] else link_excess[idx]
    for idx, element in enumerate(elements):
        is_link_list[idx] |= is_link_list[element.parent]
    return [line for line in lines if not is_link_list[line.block]]


def _score_containers(elements: list[Element], lines: list[_Line]) -> list[float]:
    """Score each container as the weighted sum of its descendant paragraphs' scores."""
    nearest_container = [0]
    for idx, element in enumerate(elements[1:], 1):
        is_passthrough = element.tag in PARAGRAPH_TAGS or element.tag in _LAYOUT_TAGS
        is_container = element.block == idx and not is_passthrough
        nearest_container.append(
            idx if is_container else nearest_container[element.parent]
        )
    scores = [0.0] * len(elements)
    for text, block, _ in lines:
        if len(text) < _SHORT_LINE:
            line_score = len(text) / 100
        else:
            line_score = 1 + sum(map(text.count, ",，、،")) + min(len(text) / 100, 3)
        idx = nearest_container[block]
        for weight in _ANCESTOR_WEIGHTS:
            scores[idx] += weight * line_score
            if idx == 0:
                break
            idx = nearest_container[elements[idx].parent]
    return scores


def _select_content_containers(
    best_idx: int, elements: list[Element], lines: list[_Line], scores: list[float]
) -> set[int]:
    """Select the best container, or its enclosing article, plus siblings that continue it."""
    text_lengths = _subtree_sums(
        elements, [(line.block, len(line.text)) for line in lines]
    )
    article_idx = best_idx
    while article_idx and elements[article_idx].tag != "article":
        article_idx = elements[article_idx].parent
    content_idx = article_idx or best_idx
    while (
        content_idx
        and text_lengths[elements[content_idx].parent] == text_lengths[content_idx]
    ):
        content_idx = elements[content_idx].parent
    subtree_max = list(scores)
    for idx in range(len(elements) - 1, 0, -1):
        subtree_max[elements[idx].parent] = max(
            subtree_max[elements[idx].parent], subtree_max[idx]
        )
    min_score = max(
        _SIBLING_SHARE * scores[best_idx], min(_SIBLING_POINTS, scores[best_idx] / 2)
    )

    def is_continuation(idx: int, sibling: Element) -> bool:
        if sibling.tag in HEADING_TAGS:
            return idx < content_idx
        if article_idx:
            return sibling.tag == "article" and subtree_max[idx] >= min_score
        if sibling.tag in PARAGRAPH_TAGS or sibling.tag in _LAYOUT_TAGS:
            return text_lengths[idx] >= _PROSE_LINE
        keywords = _element_keywords(sibling)
        keywords_match = keywords == _element_keywords(
            elements[content_idx]
        ) and keywords not in (["div"], ["td"])
        return keywords_match or subtree_max[idx] >= min_score

    parent = elements[content_idx].parent
    siblings = (
        (i, elem)
        for i, elem in enumerate(elements)
        if content_idx and i and elem.parent == parent
    )
    return {content_idx, *(i for i, elem in siblings if is_continuation(i, elem))}

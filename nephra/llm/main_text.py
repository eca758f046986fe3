"""Main text extraction from web pages by scoring the element tree.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestors with a weight that
decays at each level. An element's total is discounted by its link density. The highest-scoring container is kept,
along with any siblings that appear to continue the article.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from nephra.llm.html_tree import HEADING_TAGS, Block, Element, Page
from nephra.llm.tasks import map_texts

# Tags and class, id or role tokens that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_ARTICLE_TAGS = frozenset(("article", "main"))
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# A class containing one of these tokens describes a layout or a topic, as in "has-sidebar" or "tag-cookies".
_MODIFIERS = frozenset("category has no tag with without".split())

_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_PROSE_TAGS = _PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure hgroup ol table tbody tr ul".split()
)

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.5
# Minimum text length in sibling paragraphs for an <h1> to count as a headline rather than a site name.
_MIN_ARTICLE_CHARS = 250


def _extract_name_tokens(element: Element) -> set[str]:
    tokens = set()
    for name in element.names.split():
        words = [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
        if not _MODIFIERS.intersection(words):
            tokens.update(words)
    return tokens


def _find_boilerplate_markers(element: Element) -> set[str]:
    return (_extract_name_tokens(element) & _BOILERPLATE_WORDS) | (
        {element.tag} & _BOILERPLATE_TAGS
    )


def _find_layout_elements(page: Page) -> set[Element]:
    """Return the article container and its ancestors, on which a class like "sidebar-left" only describes layout.

    The container is the page's ``<main>``, falling back to the element with a headline and article body that has the
    fewest boilerplate markers on itself and its ancestors.
    """
    prose_chars, marker_counts = Counter(), Counter()
    for element in page.elements:
        num_markers = (
            math.inf
            if element.tag in _BOILERPLATE_TAGS - {"form"}
            else len(_find_boilerplate_markers(element))
        )
        marker_counts[element] = marker_counts[element.parent] + num_markers
    for block in page.blocks:
        if block.element.tag == "p":
            prose_chars[block.element.parent] += len(block.text) - block.link_chars
    headline_parents = (
        element.parent
        for element in page.elements
        if element.tag == "h1" and marker_counts[element] < math.inf
    )
    candidates = [
        container
        for container in headline_parents
        if container.tag == "article"
        or prose_chars[container] >= _MIN_ARTICLE_CHARS
        and not _find_boilerplate_markers(container)
    ]
    layout_elements = {element for element in page.elements if element.tag == "main"}
    layout_elements = layout_elements or set(
        sorted(candidates, key=marker_counts.get)[:1]
    )
    for element in reversed(page.elements[1:]):
        if element in layout_elements:
            layout_elements.add(element.parent)
    return layout_elements


def _mask_boilerplate(page: Page) -> list[Block | None]:
    """Return the page's blocks with boilerplate (menus, adverts, comments, etc.) replaced by None."""
    layout_elements = _find_layout_elements(page)
    boilerplate = set()
    article_elements = set()
    article_headers = set()
    for element in page.elements[1:]:
        if element.tag in _ARTICLE_TAGS or element.parent in article_elements:
            article_elements.add(element)
        markers = _find_boilerplate_markers(element)
        wraps_page = (
            element in layout_elements
            or markers == {"form"}
            and 2 < element.end - element.start == len(page.blocks)
        )
        if element.parent in boilerplate:
            boilerplate.add(element)
        elif (
            markers == {"header"}
            and element in article_elements
            or not markers
            and element.parent in article_headers
        ):
            article_headers.add(element)
        elif markers and not wraps_page:
            boilerplate.add(element)
    # Keep only the headings from an article's own header.
    boilerplate.update(
        element for element in article_headers if element.tag not in HEADING_TAGS
    )
    return [None if block.element in boilerplate else block for block in page.blocks]


class _ElementScores:
    """Content scores, text lengths and link densities of a page's elements."""

    def __init__(self, blocks: list[Block | None]):
        self._chars = [
            0,
            *accumulate(len(block.text) if block else 0 for block in blocks),
        ]
        self._links = [
            0,
            *accumulate(block.link_chars if block else 0 for block in blocks),
        ]
        self.points: dict[Element, float] = defaultdict(float)
        for block in filter(None, blocks):
            length = len(block.text)
            num_commas = sum(map(block.text.count, ",，、،"))
            block_score = min(length / 25, 1) + min(length / 100, 3) + num_commas
            ancestor = (
                block.element.parent
                if block.element.tag in _PARAGRAPH_TAGS
                else block.element
            )
            for weight in _ANCESTOR_WEIGHTS:
                if ancestor is None:
                    break
                self.points[ancestor] += weight * block_score
                ancestor = ancestor.parent

    def chars(self, element: Element) -> int:
        return self._chars[element.end] - self._chars[element.start]

    def link_density(self, element: Element) -> float:
        return (self._links[element.end] - self._links[element.start]) / max(
            self.chars(element), 1
        )

    def score(self, element: Element) -> float:
        if element not in self.points:
            return 0.0
        has_article_marker = element.tag in _ARTICLE_TAGS or bool(
            _extract_name_tokens(element) & _ARTICLE_WORDS
        )
        return (self.points[element] + _ARTICLE_BONUS * has_article_marker) * (
            1 - self.link_density(element)
        )


def _find_best_container(scores: _ElementScores) -> Element:
    """Return the top-scoring element, expanded to any enclosing ``<article>`` and to wrappers with no extra text."""
    best = ancestor = max(scores.points, key=scores.score)
    while ancestor is not None and ancestor.tag != "article":
        ancestor = ancestor.parent
    best = ancestor or best
    while best.parent is not None and scores.chars(best.parent) == scores.chars(best):
        best = best.parent
    return best


def _is_article_continuation(
    sibling: Element, best: Element, scores: _ElementScores
) -> bool:
    if scores.link_density(sibling) >= _PROSE_LINK_DENSITY:
        return False
    is_similar = (
        sibling.tag == best.tag and sibling.names.split()[:1] == best.names.split()[:1]
    )
    if best.tag in _ARTICLE_TAGS and not is_similar:
        return sibling.tag == "h1"
    if (
        sibling.tag in _PROSE_TAGS
        or is_similar
        and (best.names or best.tag == "section")
    ):
        return True
    return scores.score(sibling) >= max(
        _MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * scores.score(best)
    )


def main_text(html: str) -> str:
    page = Page(html.removeprefix("\ufeff"))
    blocks = _mask_boilerplate(page)
    scores = _ElementScores(blocks)
    if not any(map(scores.score, scores.points)):
        return ""
    best = _find_best_container(scores)
    content_elements = {best}
    for element in page.elements[1:]:
        if element.parent in content_elements:
            if (
                element.tag in _PARAGRAPH_TAGS
                or scores.link_density(element) <= _MENU_LINK_DENSITY
            ):
                content_elements.add(element)
        elif element.parent is best.parent and _is_article_continuation(
            element, best, scores
        ):
            content_elements.add(element)
    return "\n".join(
        block.text for block in blocks if block and block.element in content_elements
    )


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's article, excluding menus, adverts, forms, comments, scripts and markup.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines in document order; ``<br>`` ends a block. If containers tie on score, the first is chosen. Null and empty
    pages, and pages with only boilerplate or links, produce an empty string. Pages are parsed in full regardless of
    length or nesting depth, and unclosed tags are closed implicitly.

    No shuffle is needed. Duplicate rows are preserved and empty input gives empty output. Other columns pass through,
    except that an existing ``text`` column is overwritten.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in batch.to_pylist()], pa.string())

    return pages.withColumn("text", map_texts(extract_batch, "string", html_col))

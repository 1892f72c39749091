"""Extract the main text of web pages with Readability-style DOM scoring.

Each text block earns points for its length and comma count. The points propagate to its
ancestors with a weight that decays at each level, and each container's total is penalized by its
link density. The top-scoring container is selected, along with siblings that continue the article.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.llm.frames import with_struct_fields
from pulsemart.llm.html_tree import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    TEXT_STRUCTURE_TAGS,
    Block,
    Element,
    parse_page,
)
from pulsemart.llm.texts import apply_text_udf

# Weights for propagating a block's points to its enclosing containers, nearest first.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9)
_CHARS_PER_POINT = 50
# Score multipliers for containers marked up as content and for those holding the first block after a headline.
_CONTENT_FACTOR = 2
_HEADLINE_FACTOR = 4
# To be included on score alone, a sibling's own blocks must reach both this minimum and this fraction
# of the best container's points.
_MIN_SIBLING_POINTS = 15
_MIN_SIBLING_RATIO = 0.5
# Link density thresholds: a container is prose below the first, and a menu at or above the second.
_PROSE_LINK_DENSITY = 0.2
_MENU_LINK_DENSITY = 0.6

_COMMENT_NAMES = frozenset(
    "comment commentlist comments discussion disqus replies responses".split()
)
# Headings that start a reader comments or related links section.
_BOILERPLATE_HEADING = re.compile(
    r"(\d+ )?((reader )?comments?|responses|replies|kommentare|commentaires|comentarios)( \(\d+\))?:?"
    r"|leave a (comment|reply)|related (articles|posts|stories)",
    re.IGNORECASE,
)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add each page's article ``text`` and its length ``n_chars`` (in code points), without a shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    ``\\n`` in document order. There is no limit on page length or nesting depth, and malformed HTML is tolerated.

    Null or empty HTML, or a page with no article, yields an empty string. Score ties go to the first container.
    Duplicate rows are preserved, and empty input produces empty output. Existing ``text`` and ``n_chars``
    columns are overwritten; all other columns pass through.
    """

    def extract_batch(html_batch: pa.Array) -> dict[str, list[str]]:
        return {"text": [extract_article(html) for html in html_batch.to_pylist()]}

    return with_struct_fields(
        pages, apply_text_udf(html_column, extract_batch, "text string")
    ).withColumn("n_chars", F.length("text"))


def extract_article(html: str) -> str:
    """Extract the article text from a single HTML page."""
    elements, blocks = parse_page(html)
    _refine_boilerplate_flags(elements, blocks)
    blocks = _remove_boilerplate(elements, blocks)
    char_counts = _subtree_sums(
        elements, ((block.element, block.chars) for block in blocks)
    )
    link_char_counts = _subtree_sums(
        elements, ((block.element, block.link_chars) for block in blocks)
    )
    link_density = {
        element: link_char_counts[element] / total
        for element, total in char_counts.items()
    }
    points = _accumulate_points(blocks, _ANCESTOR_WEIGHTS)
    scores = _score_containers(points, link_density, _containers_after_headline(blocks))
    best = max(elements, key=lambda element: scores.get(element, 0))
    if not scores.get(best):
        return ""

    min_points = max(_MIN_SIBLING_POINTS, _MIN_SIBLING_RATIO * points[best])
    high_scoring = {
        element
        for element, own_points in _accumulate_points(blocks, [1]).items()
        if own_points >= min_points
    }
    selected = _expand_to_siblings(
        _find_article_root(best, char_counts), high_scoring, link_density
    )
    best_and_ancestors = set(_self_and_ancestors(best))
    for element in elements:
        is_menu = (
            element.tag not in PARAGRAPH_TAGS
            and link_density.get(element, 0) >= _MENU_LINK_DENSITY
        )
        if element.parent in selected and (
            not is_menu or element in best_and_ancestors
        ):
            selected.add(element)
    return "\n".join(
        block.text for block in _select_blocks_with_headline(blocks, selected)
    )


def _refine_boilerplate_flags(elements: list[Element], blocks: list[Block]) -> None:
    """Flag comment and related links sections as boilerplate, and unflag wrappers that hold the main content."""
    visited: set[Element] = set()
    for block in blocks:
        section = block.element.parent
        is_subheading = block.element.tag in HEADING_TAGS - {"h1"}
        if (
            is_subheading
            and section not in visited
            and _BOILERPLATE_HEADING.fullmatch(block.text)
        ):
            section.is_furniture |= section.tag in ("div", "section")
        for element in _self_and_ancestors(block.element):
            if element in visited:
                break
            visited.add(element)

    prose_chars = _subtree_sums(
        elements,
        ((b.element, b.chars - b.link_chars) for b in blocks if b.element.tag != "h1"),
    )
    main_counts = _subtree_sums(
        elements, ((element, 1) for element in elements if element.tag == "main")
    )
    h1_counts = _subtree_sums(
        elements, ((element, 1) for element in elements if element.tag == "h1")
    )
    article_counts = _subtree_sums(
        elements, ((element, 1) for element in elements if element.tag == "article")
    )
    root, in_headline_article = elements[0], set()
    for element in elements:
        # Per the HTML spec, an article nested inside the headline's article represents a comment on it.
        element.is_furniture |= (
            element.tag == "article"
            and element.parent in in_headline_article
            and not h1_counts[element]
        )
        if element.parent in in_headline_article or (
            element.tag == "article" and h1_counts[element]
        ):
            in_headline_article.add(element)
        if element.is_furniture and element.tag in (
            "article",
            "div",
            "form",
            "section",
            "table",
            "td",
        ):
            has_all_markers = (
                h1_counts[element] + article_counts[element]
                == h1_counts[root] + article_counts[root]
                > 0
            )
            contains_article = (
                has_all_markers or element.is_content
            ) and 2 * prose_chars[element] > prose_chars[root]
            is_comment = element.names & _COMMENT_NAMES or (
                element.tag == "article" and not has_all_markers
            )
            element.is_furniture = not (
                main_counts[element] or (contains_article and not is_comment)
            )


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop blocks inside boilerplate elements, except for headings in the article's own header."""
    dropped = set()
    in_content = set()
    in_article_header = set()
    for element in elements:
        is_header = element.tag == "header" or "header" in element.names
        if (
            element.is_furniture
            and is_header
            and element.parent in in_content
            and element.parent not in dropped
        ):
            in_article_header.add(element)
        elif element.is_furniture or element.parent in dropped:
            dropped.add(element)
        elif element.parent in in_article_header:
            in_article_header.add(element)
        if (
            element.tag in ("article", "main")
            or element.parent in in_content
            or element.names & {"post", "article"}
        ):
            in_content.add(element)
    dropped.update(
        element for element in in_article_header if element.tag not in HEADING_TAGS
    )
    return [block for block in blocks if block.element not in dropped]


def _accumulate_points(
    blocks: list[Block], weights: Sequence[float]
) -> Counter[Element]:
    points: Counter[Element] = Counter()
    for block in blocks:
        block_points = (
            (block.element.tag == "p")
            + sum(map(block.text.count, ",，、"))
            + block.chars / _CHARS_PER_POINT
        )
        for weight, container in zip(weights, _iter_containers(block)):
            points[container] += (
                weight * block_points * (1 - block.link_chars / block.chars)
            )
    return points


def _score_containers(
    points: Counter[Element],
    link_density: dict[Element, float],
    after_headline: set[Element],
) -> dict[Element, float]:
    def get_multiplier(container: Element) -> int:
        return (_CONTENT_FACTOR if container.is_content else 1) * (
            _HEADLINE_FACTOR if container in after_headline else 1
        )

    return {
        container: total * (1 - link_density[container]) * get_multiplier(container)
        for container, total in points.items()
    }


def _containers_after_headline(blocks: list[Block]) -> set[Element]:
    """Return the containers of blocks directly after an ``h1``, ignoring linked ones (site names or teasers)."""
    next_blocks = (
        block
        for prev_block, block in pairwise(blocks)
        if prev_block.element.tag == "h1" and not prev_block.link_chars
    )
    return {next(_iter_containers(block)) for block in next_blocks}


def _iter_containers(block: Block) -> Iterator[Element]:
    return (
        element
        for element in _self_and_ancestors(block.element)
        if element.tag not in TEXT_STRUCTURE_TAGS
    )


def _find_article_root(best: Element, char_counts: Counter[Element]) -> Element:
    """Return the ``article`` enclosing the best container, falling back to its outermost wrapper that adds no text."""
    if article := next(
        (element for element in _self_and_ancestors(best) if element.tag == "article"),
        None,
    ):
        return article
    while (
        best.tag != "main"
        and best.parent
        and char_counts[best.parent] == char_counts[best]
    ):
        best = best.parent
    return best


def _expand_to_siblings(
    root: Element, high_scoring: set[Element], link_density: dict[Element, float]
) -> set[Element]:
    """Return the article root and any siblings that continue it. ``article`` and ``main`` are treated as self-contained."""
    if root.tag in ("article", "main"):
        return {root}

    def is_continuation(sibling: Element) -> bool:
        has_same_markup = (sibling.tag, sibling.classes, sibling.names) == (
            root.tag,
            root.classes,
            root.names,
        )
        is_section = has_same_markup and (root.tag == "section" or bool(root.classes))
        is_prose = (
            sibling in high_scoring and link_density[sibling] < _PROSE_LINK_DENSITY
        )
        return (
            sibling.tag in TEXT_STRUCTURE_TAGS
            or is_section
            or is_prose
            or (sibling.is_content and root.is_content)
        )

    siblings = (
        element
        for element, density in link_density.items()
        if element.parent is root.parent and density < _MENU_LINK_DENSITY
    )
    return {root, *filter(is_continuation, siblings)}


def _select_blocks_with_headline(
    blocks: list[Block], selected: set[Element]
) -> list[Block]:
    """Return the selected elements' blocks. If they have no ``h1``, prepend an unlinked one that directly precedes them."""
    indices = [i for i, block in enumerate(blocks) if block.element in selected]
    if (
        indices
        and indices[0]
        and not any(blocks[i].element.tag == "h1" for i in indices)
    ):
        prev_block = blocks[indices[0] - 1]
        if prev_block.element.tag == "h1" and not prev_block.link_chars:
            indices.insert(0, indices[0] - 1)
    return [blocks[i] for i in indices]


def _subtree_sums(
    elements: list[Element], values: Iterable[tuple[Element, int]]
) -> Counter[Element]:
    sums: Counter[Element] = Counter()
    for element, value in values:
        sums[element] += value
    for element in reversed(elements[1:]):
        if element in sums:
            sums[element.parent] += sums[element]
    return sums


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent

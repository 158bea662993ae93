"""Extract a page's main content, given how often each of its blocks is repeated on the host.

The body is the part of the page with the most unique text. Markup only weights that choice and
filters boilerplate next to or inside the body; boilerplate marks on the body's ancestors never
cause it to be removed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, compress, count, takewhile

from paceline.llm.html_blocks import DOUBTFUL, FURNITURE, HEADING_TAGS, PLAIN, Page

# Repetition level of a block's text across its host.
UNIQUE, REPEATED, SITE_WIDE = 0, 1, 2

# Per-character weights for scoring body candidates: by repetition level, in a heading, by the
# boilerplate mark of each enclosing element, in an article or main element, and under a headline.
_LEVEL_WEIGHTS = {UNIQUE: 1, REPEATED: 0.25, SITE_WIDE: 0.0001}
_HEADING_WEIGHT = 0.02
_MARK_WEIGHTS = {PLAIN: 1, DOUBTFUL: 0.3, FURNITURE: 0.02}
_ROLE_WEIGHT = _HEADLINE_WEIGHT = 4
# A boilerplate element can only be selected as the body above this weighted character count.
_MIN_TEXT_IN_BOILERPLATE = 250


def main_text(page: Page, levels: Sequence[int]) -> tuple[str, int]:
    """Return the page's main text and the number of repeated blocks removed."""
    blocks = page.blocks
    repeated = [i for i, level in enumerate(levels) if level != UNIQUE]
    if (main_element := _find_main_element(page, levels)) is None:
        return "", len(repeated)
    marks = _get_marks_outside_body_path(page, main_element)
    is_article = page.elements[main_element].role == "article"
    unique_blocks = {
        i
        for i, block in enumerate(blocks)
        if (levels[i], marks[i], block.mostly_links) == (UNIQUE, PLAIN, False)
    }
    body = (
        _block_range(page, main_element)
        if is_article
        else _extend_span_to_siblings(page, main_element, unique_blocks)
    )

    # If even the headline is site-wide, the site's pages are duplicates of this article.
    is_duplicate = is_article and any(
        (blocks[i].tag, levels[i]) == ("h1", SITE_WIDE) for i in body
    )
    selected = set()
    for i in reversed(body):
        is_subheading = blocks[i].tag in HEADING_TAGS and i + 1 in selected
        if marks[i] == PLAIN:
            is_content = levels[i] != SITE_WIDE or is_duplicate
        else:
            is_content = levels[i] == UNIQUE and not blocks[i].mostly_links
        if marks[i] != FURNITURE and (is_content or is_subheading):
            selected.add(i)

    if not is_article:
        # Extend over adjacent unique blocks, stopping at the boilerplate that separates the body
        # from comments and teasers.
        content_range = _block_range(
            page, _find_content_root(page, main_element, levels)
        )
        selected.update(
            takewhile(
                unique_blocks.__contains__,
                reversed(range(content_range.start, body.start)),
            )
        )
        selected.update(
            takewhile(unique_blocks.__contains__, range(body.stop, content_range.stop))
        )
    headlines = [
        i for i in range(body.start) if i in unique_blocks and blocks[i].tag == "h1"
    ]
    if headlines and not any(blocks[i].tag == "h1" for i in selected):
        selected |= (
            {headlines[-1]}
            if is_article
            else unique_blocks & {*range(headlines[-1], body.start)}
        )
    return " ".join(blocks[i].text for i in sorted(selected)), len(
        set(repeated) - selected
    )


def _find_main_element(page: Page, levels: Sequence[int]) -> int | None:
    """Return the index of the article or container with the highest text score, if any."""
    weights = [
        len(block.text)
        * _LEVEL_WEIGHTS[level]
        * (_HEADING_WEIGHT if block.tag in HEADING_TAGS else not block.mostly_links)
        for block, level in zip(page.blocks, levels)
    ]
    cumulative_weights = list(accumulate(weights, initial=0))
    cumulative_headlines = list(
        accumulate((block.tag == "h1" for block in page.blocks), initial=0)
    )
    multipliers = [1.0]
    in_boilerplate = [False]
    scoring_roots = [0]
    for i, (parent, _, role, mark, start, stop) in enumerate(page.elements[1:], 1):
        has_majority_weight = (
            2 * (cumulative_weights[stop] - cumulative_weights[start])
            > cumulative_weights[-1]
        )
        if (
            has_majority_weight
            and cumulative_headlines[start]
            < cumulative_headlines[stop]
            == cumulative_headlines[-1]
        ):
            mark = min(mark, DOUBTFUL)
        multipliers.append(
            multipliers[parent] * _MARK_WEIGHTS[mark] * (_ROLE_WEIGHT if role else 1)
        )
        in_boilerplate.append(
            not role and (mark == FURNITURE or in_boilerplate[parent])
        )
        is_article_part = (
            page.elements[scoring_roots[parent]].role == "article" and mark != FURNITURE
        )
        scoring_roots.append(scoring_roots[parent] if is_article_part else i)

    scores = Counter()
    for block, weight in zip(page.blocks, weights):
        scores[scoring_roots[block.element]] += weight
    for i in {
        scoring_roots[block.element] for block in page.blocks if block.tag == "h1"
    }:
        multipliers[i] *= _HEADLINE_WEIGHT
    candidates = (
        i for i in scores if scores[i] > _MIN_TEXT_IN_BOILERPLATE * in_boilerplate[i]
    )
    return max(candidates, key=lambda i: scores[i] * multipliers[i], default=None)


def _get_marks_outside_body_path(page: Page, main_element: int) -> list[int]:
    """Return each block's strongest boilerplate mark, ignoring elements that contain the body."""
    ancestors = set(_iter_ancestors(page, main_element))
    marks = []
    in_article_header = []
    for i, element in enumerate(page.elements):
        marks.append(
            PLAIN if i in ancestors else max(element.mark, marks[element.parent])
        )
        is_header = (
            "header" in element.kind and page.elements[element.parent].role == "article"
        )
        in_article_header.append(
            i not in ancestors
            and (
                is_header
                if element.parent == main_element
                else in_article_header[element.parent]
            )
        )
    return [
        (
            PLAIN
            if in_article_header[block.element] and block.tag in HEADING_TAGS
            else marks[block.element]
        )
        for block in page.blocks
    ]


def _extend_span_to_siblings(
    page: Page, main_element: int, unique_blocks: set[int]
) -> range:
    """Return the block range of a container's direct text, including siblings of the same kind."""

    def get_signature(i: int) -> tuple:
        return page.blocks[i].tag, *page.elements[page.blocks[i].element][:2]

    is_prose = (
        block.tag in HEADING_TAGS or not block.mostly_links for block in page.blocks
    )
    prose_indices = list(compress(count(), is_prose))
    signatures = {
        get_signature(i)
        for i in prose_indices
        if page.blocks[i].element == main_element
    }
    containers = {
        main_element,
        *(
            page.blocks[i].element
            for i in unique_blocks
            if get_signature(i) in signatures
        ),
    }
    body_indices = [i for i in prose_indices if page.blocks[i].element in containers]
    return range(body_indices[0], body_indices[-1] + 1)


def _find_content_root(page: Page, main_element: int, levels: Sequence[int]) -> int:
    """Return the body's outermost ancestor below the page template, stopping at a main element.

    The template is the element that contains all repeated and navigation blocks outside the body.
    """
    template_blocks = [
        i
        for i, block in enumerate(page.blocks)
        if (levels[i] != UNIQUE or block.mostly_links)
        and i not in _block_range(page, main_element)
    ]
    for ancestor in _iter_ancestors(page, main_element):
        parent_range = _block_range(page, page.elements[ancestor].parent)
        parent_is_template = (
            template_blocks
            and template_blocks[0] in parent_range
            and template_blocks[-1] in parent_range
        )
        if parent_is_template or page.elements[ancestor].role == "main":
            return ancestor
    return 0


def _iter_ancestors(page: Page, element: int) -> Iterator[int]:
    while element:
        yield element
        element = page.elements[element].parent
    yield 0


def _block_range(page: Page, element: int) -> range:
    return range(page.elements[element].start, page.elements[element].stop)

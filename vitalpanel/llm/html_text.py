"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

1. Compute each line's text-to-tag ratio, excluding link text and boilerplate such as menus, ads
   and comments.
2. Smooth the log ratios with a Gaussian kernel.
3. Use two-means clustering to find the threshold between content and non-content lines.
4. Select the element with the most content, plus similar siblings, as the content region. Its
   lines below the threshold are also kept, preserving short paragraphs and headings. Only
   boilerplate, link lists and container types with almost no content are dropped.
"""

from collections import Counter
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalpanel.llm.html_lines import Element, Line, extract_visible_lines
from vitalpanel.llm.tasks import map_text_column

SIGMA_LINES = 1.5
# Downweight text outside article or main elements, if any, and boost the headline's container.
OUTSIDE_WEIGHT = 0.02
HEADLINE_WEIGHT = 4
MIN_CONTAINER_SHARE = 0.05
MENU_LINK_SHARE = 0.6
MIN_MENU_LINKS = 3
HEADING_TAGS = frozenset({"h1", "h2", "h3"})

TEXT_SCHEMA = pa.schema({"text": pa.string()})


def extract_main_text(
    pages: DataFrame, *, html_col: str = "html", sigma: float = SIGMA_LINES
) -> DataFrame:
    """Add or replace the ``text`` column with each page's article blocks, joined by single spaces.

    The whole page is parsed, however long or malformed. Null pages, empty pages and pages without
    an article produce an empty string. Ties go to the first region. All rows are kept, including
    duplicates.
    """

    def extract_batch(html_batch: pa.Array) -> list:
        return [[extract_article_text(html, sigma) for html in html_batch.to_pylist()]]

    return map_text_column(pages, html_col, extract_batch, TEXT_SCHEMA)


def extract_article_text(html: str, sigma: float = SIGMA_LINES) -> str:
    """Return the article text of a single page."""
    lines = extract_visible_lines(html)
    char_counts = _count_content_chars(lines)
    if not char_counts.any():
        return ""
    log_ratios = np.log1p(char_counts / [max(line.tags, 1) for line in lines])
    smoothed = gaussian_smoothing(log_ratios, sigma)
    threshold = min(
        two_means_threshold(smoothed), np.minimum(smoothed, log_ratios).max()
    )
    # Smoothing also boosts an ad next to a long paragraph, so the unsmoothed ratio must pass too.
    is_content = (smoothed >= threshold) & (log_ratios >= threshold)
    keep_mask = _find_main_region(lines, char_counts * is_content) & (
        is_content | ~_is_menu(lines)
    )
    article_lines = (
        line for line, keep in zip(lines, keep_mask.tolist(), strict=True) if keep
    )
    return " ".join(line.text for line in article_lines if not line.is_furniture)


def gaussian_smoothing(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth values with a Gaussian kernel, renormalizing the weights at the edges."""
    radius = ceil(2 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the midpoint between the centroids of the optimal two-cluster split."""
    if len(values) == 1:
        return values[0]
    prefix_sums = np.cumsum(np.sort(values))
    sizes = np.arange(1, len(values))
    low_means = prefix_sums[:-1] / sizes
    high_means = (prefix_sums[-1] - prefix_sums[:-1]) / sizes[::-1]
    best_split = np.argmax(sizes * sizes[::-1] * (high_means - low_means) ** 2)
    return (low_means[best_split] + high_means[best_split]) / 2


def _count_content_chars(lines: list[Line]) -> np.ndarray:
    chars = np.array(
        [0 if line.is_furniture else len(line.text) - line.link_chars for line in lines]
    )
    in_landmark = np.array([line.block.landmark is not None for line in lines], bool)
    return (
        np.where(in_landmark, chars, chars * OUTSIDE_WEIGHT)
        if chars[in_landmark].any()
        else chars
    )


def _find_main_region(lines: list[Line], content_chars: np.ndarray) -> np.ndarray:
    """Return a mask of the lines in the top-scoring content region and headings just above it."""
    scores: Counter[Element] = Counter()
    for line, chars in zip(lines, content_chars.tolist(), strict=True):
        if chars:
            scores[_find_container(line)] += chars
    headline_containers = {
        _find_container(line)
        for line in lines
        if line.block.tag == "h1" and not line.is_furniture
    }
    scores.update(
        {
            container: (HEADLINE_WEIGHT - 1) * scores[container]
            for container in headline_containers & scores.keys()
        }
    )
    best = max(scores, key=scores.get)

    # Containers without classes share a signature, so such siblings also need a comparable score.
    signature = _get_element_signature(best)
    containers = [
        container
        for container in scores
        if _get_element_signature(container) == signature
        and (best.classes or 2 * scores[container] >= scores[best])
    ]
    first_line = min(container.first_line for container in containers)
    in_region = np.zeros(len(lines), bool)
    in_region[
        first_line : max(container.stop_line or len(lines) for container in containers)
    ] = True
    is_heading = np.array([line.block.tag in HEADING_TAGS for line in lines])
    if best.landmark:
        is_heading &= [line.block.landmark is not None for line in lines]
    else:
        in_region &= is_heading | _in_content_container(
            lines, in_region * content_chars, best
        )
    while first_line and is_heading[first_line - 1]:
        first_line -= 1
        in_region[first_line] = True
    return in_region


def _in_content_container(
    lines: list[Line], content_chars: np.ndarray, main_container: Element
) -> list[bool]:
    containers = [line.block.box for line in lines]
    signatures = {
        container: _get_element_signature(container) for container in set(containers)
    }
    char_counts: Counter[tuple] = Counter()
    for container, chars in zip(containers, content_chars.tolist(), strict=True):
        char_counts[signatures[container]] += chars
    min_chars = MIN_CONTAINER_SHARE * char_counts.total()
    content_signatures = {
        _get_element_signature(main_container),
        *(sig for sig, chars in char_counts.items() if chars >= min_chars),
    }
    return [
        container.tag != "div" or signatures[container] in content_signatures
        for container in containers
    ]


def _find_container(line: Line) -> Element:
    """Return the line's article or main element, or else its nearest enclosing container.

    If the line is alone in its block, the lookup starts from the block's parent.
    """
    block = line.block
    is_single_line = block.stop_line == block.first_line + 1
    return block.landmark or (block.parent if is_single_line else block).box


def _get_element_signature(element: Element) -> tuple:
    """Return a key shared by similar siblings. Wrappers with no other text are part of the key."""
    line_range = (element.first_line, element.stop_line)
    selectors = []
    while element and (element.first_line, element.stop_line) == line_range:
        selectors.append(f"{element.tag}.{element.classes}")
        element = element.parent
    return element, "<".join(selectors)


def _is_menu(lines: list[Line]) -> np.ndarray:
    """Flag link-heavy lines that have several links or are adjacent to another link-heavy line."""
    is_link_heavy = np.array(
        [line.link_chars > MENU_LINK_SHARE * len(line.text) for line in lines]
    )
    is_link_heavy &= [not line.is_furniture for line in lines]
    next_to_link_heavy = np.append(is_link_heavy[1:], False) | np.append(
        False, is_link_heavy[:-1]
    )
    return is_link_heavy & (
        next_to_link_heavy | [line.links >= MIN_MENU_LINKS for line in lines]
    )

"""Extracts the main text of web pages using text-to-tag ratios."""

from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.frames import make_text_udf, unwrap_rows, wrap_rows
from tillhouse.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    parse_html_lines,
)

# Score multipliers for a region that contains the page's headline or is marked up as an article.
_HEADLINE_ODDS = _ARTICLE_ODDS = 4
# Added to every region's character count so that the multipliers also favour very short articles.
_PRIOR_CHARS = 50


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Replace ``html`` with ``text``: the page's main content, without menus, ads, comments or other boilerplate.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space. Malformed
    markup is parsed on a best-effort basis. Null pages and pages with no content yield an empty string. Each row,
    including duplicates, is parsed independently and in full, without a shuffle. An existing ``text`` column is replaced.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html or "", sigma) for html in html_batch.to_pylist()],
            pa.string(),
        )

    extract_udf = make_text_udf(pages.sparkSession, extract_batch, "string")
    return unwrap_rows(wrap_rows(pages, text=extract_udf("html")), "text").drop("html")


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page.

    Each line's text-to-tag ratio is smoothed with a Gaussian over ``sigma`` lines, and two-means clustering sets the
    content threshold. Link text and marked boilerplate do not count as text. The highest-scoring content region is
    kept, along with any region where consecutive lines meet the threshold before smoothing. Each is expanded to its
    enclosing block to retain headings and short paragraphs; an ``article`` is kept whole.
    """
    lines, elements = parse_html_lines(html)
    headline_indices = [i for i, line in enumerate(lines) if line.element.tag == "h1"]
    boilerplate_ancestors = _find_boilerplate_ancestors(lines, elements)
    is_candidate = np.array(
        [
            boilerplate_ancestors[line.element] is None and not _is_menu(line)
            for line in lines
        ],
        bool,
    )
    if not is_candidate.any():
        return ""

    non_link_chars = (
        np.array([len(line.text) - line.link_chars for line in lines]) * is_candidate
    )
    ratios = np.log1p(non_link_chars / np.array([max(line.tags, 1) for line in lines]))
    smoothed = gaussian_smooth(ratios, sigma)
    threshold = two_means_threshold(smoothed)
    is_dense = is_candidate & (ratios >= threshold)
    is_content = is_dense | (is_candidate & (smoothed >= threshold))

    headline_idx = next((i for i in headline_indices if is_candidate[i]), None)
    selected = _select_content_lines(
        lines, elements, is_content, is_dense, non_link_chars, headline_idx
    )
    return " ".join(lines[i].text for i in selected if is_candidate[i])


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the smallest value of the upper cluster in the two-way split with the lowest within-cluster variance."""
    sorted_values = np.sort(values)
    lower_sizes = np.arange(1, len(sorted_values))
    separation = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_sizes * lower_sizes[::-1]
    )
    return (
        sorted_values[separation.argmax() + 1] if len(lower_sizes) else sorted_values[0]
    )


def _find_nearest_ancestors(
    elements: list[Element], predicate: Callable[[Element], bool]
) -> dict[Element, Element | None]:
    """Map each element to its nearest ancestor-or-self that satisfies ``predicate``, or None."""
    ancestors: dict[Element, Element | None] = {}
    for element in elements:
        ancestors[element] = (
            element if predicate(element) else ancestors.get(element.parent)
        )
    return ancestors


def _find_boilerplate_ancestors(
    lines: list[Line], elements: list[Element]
) -> dict[Element, Element | None]:
    """Map each element to its nearest boilerplate ancestor-or-self. Main content wrappers are never boilerplate."""
    article_ancestors = _find_nearest_ancestors(
        elements, lambda element: element.tag == "article"
    )
    headlines = [line.element for line in lines if line.element.tag == "h1"]
    cum_headlines = lengths_to_offsets([line.element.tag == "h1" for line in lines])
    cum_chars = lengths_to_offsets([len(line.text) - line.link_chars for line in lines])

    def is_page_wrapper(element: Element) -> bool:
        has_most_text = (
            2 * (cum_chars[element.end] - cum_chars[element.first]) > cum_chars[-1]
        )
        return (
            element.tag in ("div", "form")
            and cum_headlines[element.end] > cum_headlines[element.first]
            and has_most_text
        )

    wrappers = {element for element in elements if element.tag == "main"} | set(
        map(article_ancestors.get, headlines)
    )
    wrappers |= {
        element
        for element in elements
        if element.furniture and is_page_wrapper(element)
    }
    for element in reversed(elements):
        if element in wrappers:
            wrappers.add(element.parent)

    def is_boilerplate(element: Element) -> bool:
        is_comment = (
            element.tag == "article"
            and not element.classes
            and article_ancestors[element.parent] is not None
        )
        return (element.furniture or is_comment) and element not in wrappers

    # An article's headline is content even when it is nested in the article's header element.
    return _find_nearest_ancestors(elements, is_boilerplate) | {
        headline: None for headline in headlines if article_ancestors[headline]
    }


def _is_menu(line: Line) -> bool:
    """Check whether a line is mostly links. Headings and paragraphs with few tags are exempt, as they may be one link."""
    is_prose = line.element.tag in HEADING_TAGS or (
        line.element.tag == "p" and line.tags <= 6
    )
    return not is_prose and line.link_chars > 0.6 * len(line.text)


def _select_content_lines(
    lines: list[Line],
    elements: list[Element],
    is_content: np.ndarray,
    is_dense: np.ndarray,
    non_link_chars: np.ndarray,
    headline_idx: int | None,
) -> list[int]:
    """Return the line indices of the highest-scoring block and of all blocks with consecutive dense lines.

    Dense lines between those blocks are included. Isolated dense lines elsewhere are dropped as comments or notices.
    """
    article_ancestors = _find_nearest_ancestors(
        elements, lambda element: element.tag == "article"
    )
    sibling_counts = Counter(
        (element.parent, element.tag, element.classes) for element in elements
    )

    def is_container(element: Element) -> bool:
        has_similar_siblings = (
            sibling_counts[element.parent, element.tag, element.classes] > 1
        )
        is_section = (
            has_similar_siblings
            and (element.classes or element.tag == "section")
            and element.parent.tag != "body"
        )
        return not element.parent or (
            element.tag in CONTAINER_TAGS
            and element.end - element.first > 1
            and not is_section
        )

    container_ancestors = _find_nearest_ancestors(elements, is_container)
    line_regions = [
        article_ancestors[line.element] or container_ancestors[line.element]
        for line in lines
    ]
    if headline_idx is not None and line_regions[headline_idx].tag == "article":
        is_content = is_content | np.array(
            [region is line_regions[headline_idx] for region in line_regions]
        )
    region_chars: Counter[Element] = Counter()
    for i in np.flatnonzero(is_content):
        region_chars[line_regions[i]] += non_link_chars[i]

    def score_region(region: Element) -> float:
        has_headline = headline_idx is not None and (
            region is line_regions[headline_idx] or 0 < region.first - headline_idx <= 2
        )
        odds = (_HEADLINE_ODDS if has_headline else 1) * (
            _ARTICLE_ODDS if region.tag == "article" else 1
        )
        return (region_chars[region] + _PRIOR_CHARS) * odds

    def expand_region(region: Element) -> list[int]:
        if region.tag == "article":
            return list(range(region.first, region.end))
        follows_headline = (
            region is best_region
            and headline_idx is not None
            and headline_idx < region.first < line_regions[headline_idx].end
        )
        if follows_headline and line_regions[headline_idx].tag != "body":
            return list(range(headline_idx, region.end))
        if not (indices := boundary_candidates[region]):
            return []
        title_indices = (
            [headline_idx]
            if headline_idx is not None and 0 < indices[0] - headline_idx <= 2
            else []
        )
        return [*title_indices, *range(indices[0], indices[-1] + 1)]

    # A non-article block may span the whole page, so it must start and end on a content line or its own prose.
    boundary_candidates: defaultdict[Element, list[int]] = defaultdict(list)
    for i, line in enumerate(lines):
        if is_content[i] or line.element.tag in PROSE_TAGS:
            boundary_candidates[line_regions[i]].append(i)

    best_region = max(region_chars, key=score_region, default=elements[0])
    dense_regions = {
        line_regions[i]
        for i in np.flatnonzero(is_dense[:-1] & is_dense[1:])
        if line_regions[i] is line_regions[i + 1]
    }
    selected = {
        i for region in {best_region, *dense_regions} for i in expand_region(region)
    }
    if not selected:
        return []
    start = min(selected) if headline_idx is None else min(*selected, headline_idx)
    return [i for i in range(start, max(selected) + 1) if i in selected or is_dense[i]]

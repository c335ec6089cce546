"""Extract the main text of web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: content extraction via tag ratios". Per-line ratios are
smoothed with a Gaussian kernel, and clustering finds the threshold between dense and sparse
lines. Link text and text that the page marks up as boilerplate do not count towards the ratio.
The dense region is then expanded to its enclosing element, which recovers the headings and short
paragraphs that a ratio alone cannot distinguish from menu entries.
"""

from collections import Counter
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.llm import documents, tasks
from pitledger.llm.html_lines import HEADING_TAGS, ROOT_TAGS, Element, Line, parse_page

# Standard deviation of the Gaussian kernel, in lines.
SMOOTHING_LINES = 1.5

# Weight of text outside the article or main element, on pages that mark one.
OUTSIDE_WEIGHT = 0.1

# A non-prose block with a lower fraction of non-link text is treated as a menu entry.
MIN_NON_LINK_RATIO = 0.25

_PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}


def extract_main_text(
    pages: DataFrame, smoothing: float = SMOOTHING_LINES
) -> DataFrame:
    """Apply :func:`main_text` to ``html``, adding ``text`` and its length, ``n_chars``.

    Existing columns with those names are overwritten; other columns pass through. Null, empty and
    textless pages produce an empty string. Each page is parsed in full and independently, without
    a shuffle, so duplicate rows produce duplicate results.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        decoded_pages = (page.decode(errors="replace") for page in html.to_pylist())
        return pa.array(
            [main_text(page, smoothing) for page in decoded_pages], pa.string()
        )

    text = tasks.apply_text_kernel(extract_batch, "string", documents.utf8("html"))
    extracted = tasks.repartition_if_small(pages).withColumn("text", text)
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def main_text(html: str, smoothing: float = SMOOTHING_LINES) -> str:
    """Return the text blocks of a page's article, in order and separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to one space. Ties
    between equally dense regions go to the first.
    """
    lines, elements = parse_page(html)
    ratios = _text_to_tag_ratios(lines)
    if not ratios.any():
        return ""
    smoothed = smooth(ratios, smoothing)
    # Smoothing inflates lines next to an article, so the raw ratio must also meet the threshold.
    density = np.minimum(ratios, smoothed)
    threshold = min(cluster_threshold(smoothed), density.max())
    region = _select_content_region(lines, (density >= threshold).tolist(), elements)
    content_indices = [
        i for i in region if lines[i].text and not _is_menu_entry(lines[i])
    ]
    return "\n\n".join(lines[i].text for i in _with_headings(content_indices, lines))


def smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``ratios``."""
    radius = int(np.ceil(3 * sigma))
    if not radius:
        return ratios
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weights = np.convolve(np.ones(len(ratios)), kernel)
    return (np.convolve(ratios, kernel) / weights)[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the boundary between two k-means clusters, with the lower centroid fixed at zero."""
    threshold = values.max() / 2
    while (boundary := values[values >= threshold].mean() / 2) < threshold:
        threshold = boundary
    return float(threshold)


def _text_to_tag_ratios(lines: list[Line]) -> np.ndarray:
    ratios = np.array([line.plain_characters / max(line.tags, 1) for line in lines])
    in_article = np.array([line.block.article is not None for line in lines], bool)
    return (
        np.where(in_article, ratios, OUTSIDE_WEIGHT * ratios)
        if ratios[in_article].any()
        else ratios
    )


def _select_content_region(
    lines: list[Line], is_dense: list[bool], elements: list[Element]
) -> list[int]:
    """Return line indices for the element with the most dense text and the other article sections.

    Sections are similar containers or, if a title precedes the element in its enclosing container,
    all sibling containers. Dense sections are included in full. Sparse sections contribute only
    their prose, and only if they come before the last dense section.
    """
    char_counts = Counter()
    for line in compress(lines, is_dense):
        char_counts[_find_container(line)] += line.plain_characters
    best = max(
        char_counts,
        key=lambda el: (el.article is not None, _has_title(el), char_counts[el]),
    )
    if best.tag in ROOT_TAGS:
        return [
            i
            for i, line in enumerate(lines)
            if is_dense[i] or line.block.container is best
        ]

    selected = {
        element
        for element in char_counts
        if element is best or _are_similar_containers(element, best)
    }
    if (title_index := _find_preceding_title(best, lines)) is not None:
        after_title = map(
            _find_container, compress(lines[title_index:], is_dense[title_index:])
        )
        selected.update(
            element for element in after_title if element.parent is best.parent
        )
    for element in elements:
        if element.parent in selected:
            selected.add(element)
    content_indices = [
        i for i, line in enumerate(lines) if line.block in selected or i == title_index
    ]

    def is_article_section(container: Element) -> bool:
        if title_index is None:
            return _container_signature(container) == _container_signature(best)
        return (
            container is lines[title_index].block.container
            or container.parent is best.parent
        )

    candidates = (
        (i, lines[i].block) for i in range(content_indices[0], content_indices[-1])
    )
    prose_indices = (
        i
        for i, block in candidates
        if block.tag in _PROSE_TAGS and is_article_section(block.container)
    )
    return sorted({*content_indices, *prose_indices})


def _find_preceding_title(section: Element, lines: list[Line]) -> int | None:
    """Return the line index of a title before an untitled section, directly in its container."""
    parent_container = section.parent.container
    if (
        section.holds_title
        or section.tag == "article"
        or parent_container.tag in ROOT_TAGS
    ):
        return None
    title_index = None
    for i, line in enumerate(lines):
        if _find_container(line) is section:
            break
        if (
            line.block.tag == "h1"
            and line.block.container is parent_container
            and line.plain_characters
        ):
            title_index = i
    return title_index


def _find_container(line: Line) -> Element:
    """Return the line's enclosing article, or else the nearest container with other content."""
    block = line.block
    if block.article and block.article.tag == "article":
        return block.article
    is_single_line = block.container is block and block.characters < 1.25 * len(
        line.text
    )
    if is_single_line and block.parent and block is not block.article:
        return block.parent.division
    return block.division


def _has_title(container: Element) -> bool:
    return container.holds_title and container.tag not in ROOT_TAGS


def _container_signature(container: Element) -> tuple:
    return container.parent, container.tag, container.classes


def _are_similar_containers(left: Element, right: Element) -> bool:
    """Check whether two containers look like sections of one article, e.g. split by an advert."""
    return _container_signature(left) == _container_signature(right) and (
        bool(left.classes) or left.tag in ("article", "section")
    )


def _is_menu_entry(line: Line) -> bool:
    return (
        line.plain_characters < MIN_NON_LINK_RATIO * len(line.text)
        and line.block.tag not in _PROSE_TAGS
    )


def _with_headings(content_indices: list[int], lines: list[Line]) -> list[int]:
    """Add headings directly above content lines, even outside their container, up to an ``h1``."""
    indices = set(content_indices)
    for i in content_indices:
        while i and i - 1 not in indices and lines[i].block.tag != "h1":
            i -= 1
            if lines[i].block.tag not in HEADING_TAGS or not lines[i].plain_characters:
                break
            indices.add(i)
    return sorted(indices)

"""Extract the main text of web pages using composite text density.

Scoring and selection follow Sun, Song and Liao, "DOM based content extraction via text density"
(2011). Elements marked up as boilerplate are down-weighted in the densities rather than removed
up front. Pages are independent, so the operator runs in a single pass without a shuffle.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwork.llm.html_tree import FULL_BOILERPLATE_WEIGHT, Node, parse_page
from shelfwork.llm.texts import make_text_udf

# An ancestor of the densest subtree within this factor of the threshold is treated as page layout.
FRAME_FACTOR = 1.5

# Fraction of the maximum density sum that another region needs to count as part of the article.
REGION_SHARE = 1 / 3

# Fraction of the article's density that a boilerplate-marked element inside it needs to be kept.
MARKED_SHARE = 0.2

# Boilerplate-marked text below this density is dropped, even if the page has no other content,
# unless the markup declares it an article.
MIN_DENSITY = 0.5


def extract_main_text(
    pages: DataFrame, html: str = "html", output: str = "text"
) -> DataFrame:
    """Add an ``output`` column with each page's article text blocks, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed. A null or empty
    page, or one without an article, yields an empty string. Pages are parsed in full, however
    long, deeply nested or malformed. Density sum ties go to the outer subtree, then the earlier
    one. All rows, including duplicates, and all other columns are preserved. An existing
    ``output`` column is replaced. Empty input returns no rows.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, html_batch.to_pylist()), pa.string())

    return pages.withColumn(output, make_text_udf(extract_batch, "string")(html))


def main_text(html: str) -> str:
    """Extract the main text of a single page."""
    nodes = parse_page(html)
    peak = _compute_densities(nodes)
    has_article_markup = any(
        node.article for node in nodes[peak.start : peak.end] if node.text
    )
    if (
        peak.density_sum >= MIN_DENSITY or has_article_markup
    ) and _clear_boilerplate_penalties(peak):
        _compute_densities(nodes)
    title = _find_title(nodes, peak)
    if title:
        _clear_boilerplate_penalties(title)

    threshold = min(node.density for node in peak.path())
    content_nodes = _select_content_nodes(nodes, peak, title, threshold)
    boilerplate_threshold = max(MARKED_SHARE * peak.density, MIN_DENSITY)
    excluded_nodes: set[Node] = set()
    for node in nodes:
        is_menu = node.links > 1 and not node.has_words
        if (
            node.parent in excluded_nodes
            or is_menu
            or (node.mark < 1 and node.density < boilerplate_threshold)
        ):
            excluded_nodes.add(node)
        elif node.parent in content_nodes:
            content_nodes.add(node)
    content_nodes -= excluded_nodes
    return "\n\n".join(
        node.text for node in nodes if node.text and node in content_nodes
    )


def composite_density(node: Node, body: Node) -> float:
    """Return weighted characters per tag, scaled up for nodes with fewer and shorter links."""
    if not node.chars:
        return 0.0
    n_tags = max(node.tags, 1)
    node_link_term = node.chars * node.link_chars / max(node.chars - node.link_chars, 1)
    # Clamp the link ratio: with very few links, the log base nears 1 and favors the shortest texts.
    page_link_term = node.chars * max(body.link_chars / body.chars, 0.05)
    inverse_link_density = (
        node.chars / max(node.link_chars, 1) * n_tags / max(node.links, 1)
    )
    scale = math.log(
        inverse_link_density, math.log(node_link_term + page_link_term + math.e)
    )
    return node.trust * node.chars / n_tags * max(scale, 0)


def _compute_densities(nodes: list[Node]) -> Node:
    """Set each node's density, child density sum and ``peak``, and return the body's peak.

    A node's ``peak`` is the node in its subtree with the highest density sum. Its ``trust`` is the
    mean weight of its characters. Headings and link-only text get a near-zero weight, since they
    do not make an article on their own.
    """
    for node in nodes:
        node.weight = node.mark * (node.parent.weight if node.parent else 1)
        node.trust, node.density_sum, node.peak = 0.0, 0.0, None
    for node in reversed(nodes):
        if node.text:
            is_heading_or_link = node.in_heading or (node.links and not node.has_words)
            node.trust = node.weight * (
                FULL_BOILERPLATE_WEIGHT**2 if is_heading_or_link else 1
            )
        node.density = composite_density(node, nodes[0])
        if node.peak is None or node.density_sum >= node.peak.density_sum:
            node.peak = node
        if parent := node.parent:
            parent.trust += node.trust * (node.chars / max(parent.chars, 1))
            parent.density_sum += node.density
            if parent.peak is None or node.peak.density_sum >= parent.peak.density_sum:
                parent.peak = node.peak
    return nodes[0].peak


def _clear_boilerplate_penalties(content: Node) -> bool:
    """Clear boilerplate penalties on a content node and its ancestors. Return True if any existed."""
    penalized_nodes = [node for node in content.path() if node.mark < 1]
    for node in penalized_nodes:
        node.mark = 1.0
    return bool(penalized_nodes)


def _find_title(nodes: list[Node], peak: Node) -> Node | None:
    """Return the first ``h1`` in the densest subtree, else the last earlier one outside boilerplate."""
    headings = [
        node for node in nodes[: peak.end] if node.tag == "h1" and node.has_words
    ]
    is_article = peak.parent and peak.weight == 1
    peak_headings = (
        node
        for node in headings
        if peak.holds(node) and (is_article or node.weight == 1)
    )
    fallback_headings = (node for node in reversed(headings) if node.parent.weight == 1)
    return next(peak_headings, None) or next(fallback_headings, None)


def _select_content_nodes(
    nodes: list[Node], peak: Node, title: Node | None, threshold: float
) -> set[Node]:
    """Select the title, the subtree around the peak, high-scoring regions and dense ones in between.

    A node is dense if the density never falls below the threshold on its path from the body. Its
    region is its own peak.
    """
    root = _expand_from_peak(peak, threshold)
    dense_nodes, regions = {nodes[0]}, set()
    for node in nodes[1:]:
        if node.parent in dense_nodes and node.in_heading:
            regions.add(node)
        elif node.parent in dense_nodes and node.density >= threshold:
            dense_nodes.add(node)
            if not node.holds(root):
                regions.add(node.peak)
    top_regions = (
        node for node in regions if node.density_sum >= REGION_SHARE * peak.density_sum
    )
    selected = {
        root,
        title or root,
        *(node for node in top_regions if not title or node.end > title.start),
    }
    start = min(node.start for node in selected)
    end = max(node.end for node in selected)
    return selected | {node for node in regions if start <= node.start < end}


def _expand_from_peak(peak: Node, threshold: float) -> Node:
    """Walk up from the peak and return the last node before the density drops near the threshold.

    The drop occurs where ancestors start to include menus, which is never within the peak's own
    article element.
    """
    layout_threshold = min(FRAME_FACTOR * threshold, peak.density / 2)
    root = peak.article or peak
    while root.parent and root.parent.parent and root.parent.density > layout_threshold:
        root = root.parent
    return root

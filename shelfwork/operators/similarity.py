"""Link sets whose Jaccard similarity meets a threshold, with no false negatives.

Two sets match only if removing a few members from each leaves their intersection. Small sets
enumerate all such subsets (remainders) and are linked on a shared remainder without pairwise
comparison. Large sets have too many remainders and are joined on their rarest members instead,
using the prefix and positional filters of Xiao et al., "Efficient similarity joins for near
duplicate detection" (2008).
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from math import ceil, comb

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from shelfwork.operators.overlap import SLICE_SIZE
from shelfwork.session import get_shuffle_partitions
from shelfwork.storage.scratch import materialize, tidies_scratch

# A set is considered small if it has at most this many remainders.
MAX_REMAINDERS = 128

# Remainders are encoded as bitmasks in a signed 64-bit integer.
_MASK_BITS = 63


@tidies_scratch
def similar_set_links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return enough edges (node, target) between matching sets to preserve connected components.

    ``sets`` has a unique ``node`` and its ``members``, a sorted, non-empty array of distinct
    strings. Sets only match within the same ``family`` (null-safe equality). ``sets`` is read
    several times.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    masks = _build_removal_masks(threshold)
    sized_sets = sets.withColumn("size", F.size("members").cast("bigint"))
    small_sets = sized_sets.filter(col("size") <= len(masks))
    prefix_join_sets = sized_sets.filter(
        col("size") >= ceil(threshold * (len(masks) + 1))
    )
    links = _link_by_remainders(small_sets, masks, threshold)
    if not sized_sets.filter(col("size") > len(masks)).isEmpty():
        links = links.union(_link_by_prefixes(prefix_join_sets, len(masks), threshold))
    return materialize(links.distinct())


def _build_removal_masks(threshold: Fraction) -> list[list[int]]:
    """Return, per small set size from 1, a bitmask for each member subset that a match may lack."""
    masks = []
    for size in range(1, _MASK_BITS):
        removal_counts = range(size - ceil(threshold * size) + 1)
        if sum(comb(size, count) for count in removal_counts) > MAX_REMAINDERS:
            break
        removals = (
            positions
            for count in removal_counts
            for positions in combinations(range(size), count)
        )
        masks.append(
            [sum(1 << position for position in positions) for positions in removals]
        )
    return masks


def _meets_threshold(threshold: Fraction, overlap_sql: str) -> str:
    """Build a SQL predicate for the Jaccard test on ``size``, ``target_size`` and their overlap."""
    union_size_sql = f"size + target_size - ({overlap_sql})"
    return f"({overlap_sql}) * {threshold.denominator}L >= ({union_size_sql}) * {threshold.numerator}L"


def _link_by_remainders(
    sets: DataFrame, masks: list[list[int]], threshold: Fraction
) -> DataFrame:
    """Link each set to the smallest set with the same remainder, if they meet the threshold.

    Any set that matches another through a remainder also matches the smallest set that has it.
    """
    masks_sql = ", ".join(
        f"array({', '.join(f'{mask}L' for mask in size_masks)})" for size_masks in masks
    )
    remainder_sql = "filter(members, (_, place) -> bit_get(mask, place) = 0)"
    masked = sets.selectExpr(
        "*", f"explode(get(array({masks_sql}), int(size) - 1)) AS mask"
    )
    remainders = materialize(
        masked.selectExpr(
            "node",
            "size",
            "size - bit_count(mask) AS shared",
            f"unhex(md5(to_json(struct(family, {remainder_sql} AS members)))) AS remainder",
        )
    )
    smallest_sets = (
        remainders.groupBy("remainder")
        .agg(
            F.min(struct("size", "node")).alias("first"), F.count("*").alias("holders")
        )
        .filter("holders > 1")
        .selectExpr("remainder", "first.node AS target", "first.size AS target_size")
    )
    pairs = remainders.join(materialize(smallest_sets), "remainder").filter(
        "node != target"
    )
    return pairs.filter(_meets_threshold(threshold, "shared")).select("node", "target")


def _link_by_prefixes(
    sets: DataFrame, max_small_size: int, threshold: Fraction
) -> DataFrame:
    """Return links for the matches in which at least one set is large.

    Sets that share a prefix token are first compared with one of them, the pivot. Those that match
    the pivot are already connected, which avoids an all-pairs comparison within a large cluster.
    """
    prefixes = materialize(_extract_prefixes(sets, threshold))
    pivots = prefixes.groupBy("token").agg(
        F.min("node").alias("target"), F.count("*").alias("n")
    )
    entries = materialize(
        prefixes.join(materialize(pivots.filter("n > 1")), "token").filter(
            "node != target"
        )
    )
    pivot_links = materialize(_verify_candidates(entries, sets, threshold))

    n_slices_sql = f"ceil(n / {SLICE_SIZE})"
    unlinked = entries.join(pivot_links, ["node", "target"], "left_anti").selectExpr(
        "token",
        f"explode(sequence(0, {n_slices_sql} - 1)) AS slice",
        "node",
        "size",
        "rest",
    )
    salted = entries.selectExpr(
        "token",
        f"pmod(xxhash64(node), {n_slices_sql}) AS slice",
        "node AS target",
        "size AS target_size",
        "rest AS target_rest",
    )
    # The join fans out, so its partitions must not be coalesced based on input size.
    candidates = (
        salted.repartition(get_shuffle_partitions(sets.sparkSession), "token", "slice")
        .join(unlinked, ["token", "slice"])
        .filter(f"node != target AND greatest(size, target_size) > {max_small_size}")
        .filter(_meets_threshold(threshold, "least(rest, target_rest)"))
        .selectExpr("greatest(node, target) AS node", "least(node, target) AS target")
    )
    return pivot_links.union(_verify_candidates(candidates, sets, threshold))


def _extract_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: its rarest members, at least one of which any match must contain.

    ``rest`` counts the members from the current position onward. Members are identified by a hash
    (``token``); collisions only produce extra candidates.
    """
    tokens = sets.selectExpr("*", "explode(members) AS member").selectExpr(
        "node", "size", "xxhash64(family, member) AS token"
    )
    tokens_with_counts = tokens.join(
        materialize(tokens.groupBy("token").count()), "token"
    )
    position = (
        row_number().over(Window.partitionBy("node").orderBy("count", "token")) - 1
    )
    return (
        tokens_with_counts.withColumn("rest", col("size") - position)
        .filter(
            f"count > 1 AND rest * {threshold.denominator}L >= size * {threshold.numerator}L"
        )
        .drop("count")
    )


def _verify_candidates(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    targets = sets.selectExpr(
        "node AS target",
        "family AS target_family",
        "members AS others",
        "size AS target_size",
    )
    return (
        pairs.select("node", "target")
        .distinct()
        .join(sets, "node")
        .join(targets, "target")
        .filter("family <=> target_family")
        .filter(_meets_threshold(threshold, "size(array_intersect(members, others))"))
        .select("node", "target")
    )

"""Compute exact set overlaps, such as the customers that two products have in common.

A self-join on member is quadratic in the highest member degree (its number of items). To avoid
this, each item stores its few highest-degree members as ``tags``. Shared tags are counted directly
from a pair's tag arrays, so a member only generates a pair if it is not a tag of both items. The
highest-degree members are tags of all their items and generate no pairs.

If there are more heavy (high-degree) members than tags per item, light members generate all their
pairs, while heavy members only pair a few representatives of each group of items with identical
heavy members. If that would still generate many pairs, the highest-degree members are encoded as
bits of a ``mask``. They then generate no pairs either, and the best matches by bitmask are found
by branch and bound.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
)

from shelfwork.operators.dealing import plan_partitioning
from shelfwork.operators.mask_search import (
    best_matches,
    member_bit,
    select_mask_members,
)
from shelfwork.operators.ranking import top_k_per_group
from shelfwork.operators.totals import total
from shelfwork.operators.two_steps import find_two_hop_paths, compute_set_signatures
from shelfwork.session import get_shuffle_partitions
from shelfwork.storage.scratch import materialize

# Approximate number of a member's items per salted slice. Slices are paired in separate tasks.
SLICE_SIZE = 128

TAGS_FOR_TOP_K = 3

# Use bitmasks once a member has more than this many items that do not store it as a tag.
MAX_UNTAGGED = 256


@dataclass(frozen=True)
class _TaggedSets:
    """``items`` (item, node, size, tags, mask) and ``entries`` (member, degree, node, tags, mask).

    Members encoded in the bitmasks are excluded from both the tags and the entries.
    """

    items: DataFrame
    entries: DataFrame
    n_tags: int


def find_top_overlaps(memberships: DataFrame, k: int) -> DataFrame:
    """Return each item's top ``k`` other items by number of shared members (at least two).

    ``memberships`` holds distinct (``item``, ``member``) pairs and is read several times.
    The result has ``item``, ``other_item``, their ``size`` and ``other_size``, the ``shared``
    member count, and a ``rank`` ordered by ``shared`` descending, then by ``other_item``.
    """
    degrees = materialize(memberships.groupBy("member").count())
    heavy_members = materialize(degrees.filter(col("count") > SLICE_SIZE))
    if heavy_members.count() <= TAGS_FOR_TOP_K:
        return _top_k_by_tags(memberships, k)

    heavy_rows = materialize(
        memberships.join(heavy_members, "member", "left_semi").select("item", "member")
    )
    light_members = degrees.filter(col("count").between(2, SLICE_SIZE))
    light_pairs = _generate_light_pairs(
        memberships.join(light_members, "member", "left_semi"), heavy_rows
    )
    pair_key = ["source", "target"]
    heavy_pairs = _top_k_by_distinct_sets(heavy_rows, k).selectExpr(
        *pair_key, "0 AS shared", "true AS is_open"
    )

    def aggregate_candidates(pairs: DataFrame) -> DataFrame:
        agg_exprs = (F.sum("shared").alias("n"), bool_or("is_open").alias("is_open"))
        return pairs.groupBy(pair_key).agg(*agg_exprs).filter("n > 1 OR is_open")

    fan_out = (
        total(light_members, "sum(count * (count - 1))") or 0
    ) / memberships.count()
    partition_plan = plan_partitioning(
        memberships.selectExpr("item AS source"), "source", fan_out + 1
    )
    candidates = materialize(
        partition_plan.run(light_pairs.union(heavy_pairs), aggregate_candidates)
    )
    heavy_paths = find_two_hop_paths(
        candidates.filter("is_open"),
        heavy_rows.toDF("source", "via"),
        heavy_rows.toDF("target", "via"),
    )
    overlap_counts = (
        candidates.drop("is_open")
        .union(heavy_paths.selectExpr(*pair_key, "1 AS n"))
        .groupBy(col("source").alias("item"), col("target").alias("other_item"))
        .agg(F.sum("n").alias("shared"))
        .filter("shared > 1")
    )
    sizes = materialize(memberships.groupBy("item").agg(count("*").alias("size")))
    top_overlaps = top_k_per_group(
        overlap_counts, ["item"], [desc("shared"), "other_item"], k
    )
    return top_overlaps.join(sizes, "item").join(
        sizes.toDF("other_item", "other_size"), "other_item"
    )


def _generate_light_pairs(light_rows: DataFrame, heavy_rows: DataFrame) -> DataFrame:
    """Return one row per ``source``, ``target`` and shared light member.

    Each item's heavy members are hashed into a 64-bit Bloom filter (``marks``). ``is_open`` is true
    if a pair's filters intersect. Most do not, which guarantees that no heavy member is shared.
    """
    bloom_expr = expr("bit_or(shiftleft(1L, pmod(hash(member), 64))) AS marks")
    bloom_filters = materialize(heavy_rows.groupBy("item").agg(bloom_expr))
    baskets = (
        light_rows.join(bloom_filters, "item", "left")
        .groupBy("member")
        .agg(expr("collect_list(struct(item, coalesce(marks, 0L) AS marks)) AS basket"))
    )
    return (
        materialize(baskets.select("basket"))
        .selectExpr("basket", "inline(basket) AS (source, marks)")
        .selectExpr("source", "marks", "inline(basket) AS (target, other_marks)")
        .filter("source != target")
        .selectExpr(
            "source", "target", "1 AS shared", "(marks & other_marks) != 0 AS is_open"
        )
    )


def _top_k_by_distinct_sets(memberships: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` (``target``) per item (``source``), computed per distinct member set.

    Among items with identical members, only the first ``k + 1`` can appear in any top ``k``. These
    serve as representatives, and the remaining items reuse the last representative's result.
    """
    signatures = materialize(compute_set_signatures(memberships, "item", "member"))
    representatives = materialize(
        top_k_per_group(signatures, ["signature"], ["item"], k + 1, "place")
    )
    top_overlaps = _top_k_by_tags(
        materialize(memberships.join(representatives, "item", "left_semi")), k
    )
    last_representatives = representatives.filter(col("place") > k).selectExpr(
        "signature", "item AS last"
    )
    return (
        signatures.join(last_representatives, "signature", "left")
        .selectExpr("item AS source", "least(item, last) AS item")
        .join(
            materialize(top_overlaps.selectExpr("item", "other_item AS target")), "item"
        )
    )


def _top_k_by_tags(memberships: DataFrame, k: int) -> DataFrame:
    indexed = _index_members(memberships)
    sizes = memberships.groupBy("item").agg(count("*").alias("size"))
    sets = _tag_items(indexed, sizes, TAGS_FOR_TOP_K, masked=[])
    if masked := _choose_members_to_mask(sets):
        sets = _tag_items(indexed, sizes, TAGS_FOR_TOP_K, masked)
    candidates = _generate_cooccurrences(sets).union(_generate_tag_candidates(sets, k))
    pairs = _count_shared(
        candidates.union(_generate_mask_candidates(sets, k)) if masked else candidates
    )
    directed = pairs.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)", "shared"
    )
    return _map_nodes_to_items(
        top_k_per_group(directed, ["node"], [desc("shared"), "other"], k), sets
    )


def _index_members(memberships: DataFrame) -> DataFrame:
    """Return the memberships of members with multiple items, with a numeric id and ``degree``."""
    members = materialize(
        memberships.groupBy("member")
        .agg(count("*").alias("degree"))
        .filter("degree > 1")
        .withColumn("member_no", monotonically_increasing_id())
    )
    return materialize(
        memberships.join(members, "member").selectExpr(
            "item", "member_no AS member", "degree"
        )
    )


def _tag_items(
    indexed: DataFrame, sizes: DataFrame, n_tags: int, masked: list[int]
) -> _TaggedSets:
    """Assign tags, bitmasks and node ids in item order, dropping items that cannot be paired."""
    indexed = indexed.withColumn("bit", member_bit("member", masked))
    # Masked members have the highest degrees, so an item's tags rank directly after them.
    max_rank = len(masked) + max(n_tags, 2)
    unmasked_sql = (
        "sort_array(collect_list(struct(rank, member)) FILTER (WHERE bit = 0)).member"
    )
    items = materialize(
        top_k_per_group(indexed, ["item"], [desc("degree"), "member"], max_rank)
        .groupBy("item")
        .agg(
            expr(f"sort_array(slice({unmasked_sql}, 1, {n_tags})) AS tags"),
            bit_or("bit").alias("mask"),
            F.max("rank").alias("last_rank"),
        )
        .filter("last_rank > 1")
        .join(sizes, "item")
        .sort("item")
        .select(
            "item", monotonically_increasing_id().alias("node"), "size", "tags", "mask"
        )
    )
    entries = indexed.filter("bit = 0").join(items, "item")
    return _TaggedSets(
        items, entries.select("member", "degree", "node", "tags", "mask"), n_tags
    )


def _choose_members_to_mask(sets: _TaggedSets) -> list[int]:
    """Select the highest-degree members, down to the last one with too many untagged items."""
    heavy_members = (
        sets.entries.filter(col("degree") > MAX_UNTAGGED)
        .groupBy("member", "degree")
        .agg(expr("count_if(NOT array_contains(tags, member)) AS untagged"))
    )
    min_degree = (
        heavy_members.filter(col("untagged") > MAX_UNTAGGED)
        .agg(F.min("degree"))
        .first()[0]
    )
    return (
        select_mask_members(
            heavy_members.filter(col("degree") >= min_degree), "member", "degree"
        )
        if min_degree
        else []
    )


def _generate_cooccurrences(sets: _TaggedSets) -> DataFrame:
    """Return one row per item pair and shared member that is not a tag of both items."""
    n_slices_sql = f"ceil(degree / {SLICE_SIZE})"
    n_partitions = get_shuffle_partitions(sets.items.sparkSession)
    untagged = sets.entries.filter("NOT array_contains(tags, member)").selectExpr(
        "member",
        f"explode(sequence(0, {n_slices_sql} - 1)) AS slice",
        "node",
        "tags",
        "mask",
    )
    salted = sets.entries.selectExpr(
        "member",
        f"pmod(xxhash64(node), {n_slices_sql}) AS slice",
        "node AS other",
        "tags AS other_tags",
        "mask AS other_mask",
    )
    # The join has a high fan-out, so its partitions must not be coalesced based on input size.
    pairs = salted.repartition(n_partitions, "member", "slice").join(
        untagged, ["member", "slice"]
    )
    return _normalize_pairs(
        pairs.filter("node < other OR array_contains(other_tags, member)"), sets, 1
    )


def _generate_tag_candidates(sets: _TaggedSets, k: int) -> DataFrame:
    """Generate candidates among pairs that share only tags, which can be too many to enumerate.

    Among the items with a given subset of tags, only the first ``k`` (excluding the item itself)
    can reach an item's top ``k`` based on those tags alone.
    """
    tag_subsets = _explode_tag_subsets(sets, min_size=2)
    representatives = top_k_per_group(tag_subsets, ["subset"], ["node"], k + 1).drop(
        "rank"
    )
    representatives = materialize(
        representatives.toDF("other", "other_tags", "other_mask", "subset")
    )
    return _normalize_pairs(
        tag_subsets.join(representatives, "subset").filter("node != other"), sets, 0
    )


def _generate_mask_candidates(sets: _TaggedSets, k: int) -> DataFrame:
    """Generate candidates among pairs that share mask bits and otherwise only tags.

    Such a pair can reach an item's top ``k`` only if it is in the top ``k`` by bitmask overlap
    among all items that have the shared tags.
    """
    tag_subsets = _explode_tag_subsets(sets, min_size=0).filter("mask != 0")
    matches = best_matches(
        tag_subsets.selectExpr(
            "subset AS pool", "node AS source", "mask", f"{k + 1} AS wanted"
        ),
        tag_subsets.selectExpr("subset AS pool", "node AS target", "mask"),
    )
    node_attrs = sets.items.select("node", "tags", "mask")
    pairs = (
        matches.filter("source != target")
        .selectExpr("source AS node", "target AS other")
        .join(node_attrs, "node")
        .join(node_attrs.toDF("other", "other_tags", "other_mask"), "other")
    )
    return _normalize_pairs(pairs, sets, 0)


def _explode_tag_subsets(sets: _TaggedSets, min_size: int) -> DataFrame:
    """Return each item's node, tags and mask once per ``subset`` of at least ``min_size`` tags."""
    subsets_sql = ", ".join(
        f"array({', '.join(f'get(tags, {position})' for position in positions)})"
        for size in range(min_size, sets.n_tags + 1)
        for positions in combinations(range(sets.n_tags), size)
    )
    tag_subsets = sets.items.selectExpr(
        "node", "tags", "mask", f"explode(array({subsets_sql})) AS subset"
    )
    return tag_subsets.filter("size(array_compact(subset)) = size(subset)")


def _normalize_pairs(
    pairs: DataFrame, sets: _TaggedSets, n_cooccurrences: int
) -> DataFrame:
    shared_tags_sql = " + ".join(
        f"IF(array_contains(other_tags, get(tags, {position})), 1, 0)"
        for position in range(sets.n_tags)
    )
    return pairs.selectExpr(
        "least(node, other) AS node",
        "greatest(node, other) AS other",
        f"{shared_tags_sql} + bit_count(mask & other_mask) AS carried",
        f"{n_cooccurrences} AS meetings",
    )


def _count_shared(pairs: DataFrame) -> DataFrame:
    shared_count = expr("max(carried) + sum(meetings) AS shared")
    return pairs.groupBy("node", "other").agg(shared_count).filter("shared > 1")


def _map_nodes_to_items(pairs: DataFrame, sets: _TaggedSets) -> DataFrame:
    other_items = sets.items.selectExpr(
        "node AS other", "item AS other_item", "size AS other_size"
    )
    return (
        pairs.join(sets.items, "node")
        .join(other_items, "other")
        .drop("node", "other", "tags")
    )

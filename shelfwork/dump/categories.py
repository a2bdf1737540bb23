"""Build the category tables from the category paths in a dump.

A path has the form ``|Name[id]|Name[id]``, from root to leaf. Many products share the same
paths, so paths are deduplicated before they are parsed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    expr,
    left,
    length,
    min_by,
    posexplode,
    shiftright,
    split,
    struct,
    substring_index,
    transform,
)

from shelfwork.dump.framing import BLOCK_BITS, RECORD_KEY
from shelfwork.dump.records import Dump
from shelfwork.functions.text import null_if_empty
from shelfwork.operators.running import number_rows


def path_nodes(path: Column) -> Column:
    """Parse a well-formed path into an array of nodes with ``title`` and ``category_id``."""
    return transform(array_remove(split(path, r"\|"), ""), _parse_node)


def _parse_node(text: Column) -> Column:
    category_id = _extract_last_id(text)
    title = left(text, length(text) - length(category_id) - len("[]"))
    return struct(null_if_empty(title).alias("title"), category_id.alias("category_id"))


def _extract_last_id(text: Column | str) -> Column:
    """Extract the id from the last pair of brackets. Earlier brackets are part of a name."""
    return substring_index(substring_index(text, "[", -1), "]", 1)


def category_links(dump: Dump) -> DataFrame:
    """Return one row per path, linking the record's product to the path's leaf category."""
    return dump.paths().select(
        *RECORD_KEY, "asin", _extract_last_id("path").alias("category_id")
    )


def explode_path_nodes(dump: Dump) -> DataFrame:
    """Return one row per path node, with the per-record path number and the node's position."""
    paths = number_rows(
        dump.paths(),
        "path_no",
        group=["record_no", "file_name"],
        order=["line_no"],
        chunk=[shiftright("line_no", BLOCK_BITS)],
    )
    return paths.select(
        "*", posexplode(path_nodes(col("path"))).alias("i", "node")
    ).selectExpr(
        *RECORD_KEY,
        "int(path_no) AS path_no",
        "i + 1 AS pos",
        "asin",
        "node.category_id",
        "node.title",
    )


def distinct_paths(dump: Dump, scope: Sequence[str] = ()) -> DataFrame:
    """Return distinct paths per ``scope`` with ``nodes``, counts, and first and last positions."""
    position = struct("file_name", "line_no")
    return (
        dump.paths()
        .groupBy(*scope, "path")
        .agg(
            count("*").alias("occurrences"),
            F.min(position).alias("first_seen"),
            F.max(position).alias("last_seen"),
        )
        .withColumn("nodes", path_nodes(col("path")))
        .drop("path")
    )


def first_seen_categories(paths: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per category in ``distinct_paths``, keeping the first title seen."""
    return (
        paths.select(*scope, "first_seen", posexplode("nodes").alias("i", "node"))
        .groupBy(*scope, "node.category_id")
        .agg(min_by("node.title", struct("first_seen", "i")).alias("title"))
    )


def closure_pairs(paths: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build the ancestor-descendant closure table from ``distinct_paths``, including self-pairs.

    A pair's depth comes from the first path that contains it, using the maximum depth if the pair
    repeats within that path. No relationships are inferred across paths.
    """
    descendant_ids = expr("slice(nodes.category_id, i + 1, size(nodes))")
    return (
        paths.select("*", posexplode("nodes.category_id").alias("i", "ancestor_id"))
        .select("*", posexplode(descendant_ids).alias("depth", "descendant_id"))
        .groupBy(*scope, "ancestor_id", "descendant_id")
        .agg(expr("min_by(depth, struct(first_seen, -depth)) AS depth"))
    )


def conflicting_categories(paths: DataFrame) -> DataFrame:
    """Return the categories in ``distinct_paths`` that have multiple names or multiple parents."""
    return (
        paths.select("*", posexplode("nodes").alias("i", "node"))
        .groupBy("node.category_id")
        .agg(
            expr("sum(occurrences) AS occurrences"),
            expr("count(DISTINCT coalesce(node.title, '')) AS n_names"),
            expr("count(DISTINCT get(nodes, i - 1).category_id) AS n_parents"),
            expr("min_by(node.title, struct(first_seen, i)) AS first_title"),
            expr("max_by(node.title, struct(last_seen, i)) AS last_title"),
        )
        .filter("n_names > 1 OR n_parents > 1")
    )

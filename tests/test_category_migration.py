"""Tests for migrating a stored category tree to a newer dump. The small tree is synthetic."""

from __future__ import annotations

from collections import Counter

from shelfwork.definitions import definition
from shelfwork.plans import queries
from shelfwork.storage.warehouse import Warehouse
from tests.comparison import assert_rows, rows, fetch_sql_rows
from tests.tables import write_tables


def test_migration_updates_ids_titles_parents_and_links(spark, tmp_path):
    stored_titles = {
        "1": "Books",
        "2": "Travel",
        "3": "Maps",
        "4": "Music",
        "5": "Loop",
        "6": "Hoop",
    }
    parent_child_pairs = ["12", "23", "43", "56", "65", "55", "x5", "95"]
    closure = [(*pair, 1) for pair in parent_child_pairs] + [
        ("1", "3", 2),
        ("1", "1", 0),
    ]
    # Books loses its title, Travel is renumbered and moved, and Outdoors is new.
    paths = ["|[1]", "|Music[4]|Outdoors[9]|Travel[7]", "|[1]|Travel[7]"]
    dump_lines = ["", "", "Id: 1", "ASIN: a", *paths]
    data_dir = write_tables(
        tmp_path,
        categories=[
            (title, category_id) for category_id, title in stored_titles.items()
        ],
        category_closure=closure,
        product_categories=[("a", "2"), ("a", "7"), ("b", "2"), ("b", "3"), ("b", "x")],
        dump_lines=[(line_id, "dump", line) for line_id, line in enumerate(dump_lines)],
    )
    # Category ID -> (title, previous ID, product link count, ancestor IDs by depth).
    expected = {
        "1": (None, "1", 0, ["1"]),
        "4": ("Music", "4", 0, ["4"]),
        "9": ("Outdoors", None, 0, ["9", "4"]),
        "7": ("Travel", "2", 2, ["7", "9", "4"]),
        "3": ("Maps", "3", 1, ["3", "47", "9"]),
        "5": ("Loop", "5", 0, ["5", "6"]),
        "6": ("Hoop", "6", 0, ["6", "5"]),
    }
    warehouse_dir = str(tmp_path / "catalog")
    assert_rows(
        queries.migrate_category_tree(spark, data_dir, warehouse_dir),
        [
            (ancestor_id, category_id, depth, *attributes)
            for category_id, (*attributes, ancestors_by_depth) in expected.items()
            for depth, ancestor_ids in enumerate(ancestors_by_depth)
            for ancestor_id in ancestor_ids
        ],
    )
    links_df = Warehouse(spark, warehouse_dir).table("product_categories")
    assert_rows(links_df, [("a", "7"), ("b", "7"), ("b", "3"), ("b", "x")])


def test_sample_migration_matches_breadth_first_ancestor_search(spark, sample_dir):
    titles, parents, previous_node = {}, {}, None
    path_entries = sorted(
        fetch_sql_rows(sample_dir, definition("dump/extract_category_paths"))
    )
    for *_, pos, _, node, title in path_entries:
        titles.setdefault(node, title)
        parents.setdefault(node, {previous_node} if pos > 1 else set())
        previous_node = node
    matches_df = queries.match_renumbered_categories(spark, sample_dir)
    matched_ids = dict(
        rows(matches_df.dropna(subset="stored_id"), "stored_id", "category_id")
    )
    stored_titles = dict(
        fetch_sql_rows(sample_dir, "SELECT category_id, title FROM categories")
    )
    old_to_new = {old_id: matched_ids.get(old_id, old_id) for old_id in stored_titles}
    for old_id in stored_titles.keys() - matched_ids.keys():
        titles[old_id], parents[old_id] = stored_titles[old_id], set()
    direct_edges_sql = (
        "SELECT ancestor_id, descendant_id FROM category_closure WHERE depth = 1"
    )
    for parent, child in fetch_sql_rows(sample_dir, direct_edges_sql):
        if (
            parent in stored_titles
            and child in stored_titles
            and child not in matched_ids
        ):
            parents[child].add(old_to_new[parent])
    links = fetch_sql_rows(
        sample_dir, "SELECT asin, category_id FROM product_categories"
    )
    link_counts = Counter(
        new_id
        for _, new_id in {
            (asin, old_to_new.get(old_id, old_id)) for asin, old_id in links
        }
    )

    new_to_old = {new_id: old_id for old_id, new_id in old_to_new.items()}
    expected = []
    for category_id, title in titles.items():
        depths, frontier, depth = {}, {category_id}, 0
        while frontier:
            depths |= dict.fromkeys(frontier, depth)
            frontier = set().union(*map(parents.get, frontier)) - depths.keys()
            depth = depth + 1
        attributes = (title, new_to_old.get(category_id), link_counts[category_id])
        expected += [
            (ancestor_id, category_id, hops, *attributes)
            for ancestor_id, hops in depths.items()
        ]
    assert_rows(queries.migrate_category_tree(spark, sample_dir), expected)

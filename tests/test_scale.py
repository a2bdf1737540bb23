"""Test query plan properties that do not affect results but matter at cluster scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    format_string,
    get,
    lit,
    shiftright,
    spark_partition_id,
)

from shelfwork.cli import discover_queries
from shelfwork.dump import framing
from shelfwork.dump.extraction import numbered_reviews
from shelfwork.dump.records import parse_dump
from shelfwork.graph.co_reviews import review_rings
from shelfwork.graph.groups import connected_components
from shelfwork.graph.neighborhoods import clustering, two_hop_candidates
from shelfwork.model import EXAMPLE_PRODUCT
from shelfwork.operators.joins import SaltedTable, salt_hot_keys, null_safe_semi_join
from shelfwork.operators.overlap import find_top_overlaps
from shelfwork.operators.running import aggregate_preceding, number_rows
from shelfwork.reports.dashboard import better_selling_similar, top_reviewers_by_group
from shelfwork.reports.history import build_product_versions
from shelfwork.sources.tables import read_tables
from tests.comparison import assert_rows, rows

# Large enough that an all-pairs self-join would take far too long for a test.
HOT_KEY_ROWS = 50_000


@pytest.fixture
def like_a_cluster(configure):
    """Simulate large tables: disable auto-broadcast and coalescing, and lower skew thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        }
    )


def get_final_plan(df):
    df.collect()
    plans = df._jdf.queryExecution().executedPlan().toString()
    return plans.partition("\n+- == Initial Plan")[0]


def max_partition_fraction(df):
    sizes = [size for _, size in rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("best_reviews", r"TakeOrderedAndProject.*PushedFilters: .*EqualTo\(asin"),
        ("daily_rating", r"(PushedFilters: [^\]]*EqualTo\(asin.*){2}"),
        (
            "most_helpful_products",
            "partial_avg.*ReadSchema: struct<asin:string,helpful:int>",
        ),
        ("top_sellers_by_group", "Exchange hash.*WindowGroupLimit[^\n]*Partial"),
        ("top_reviewers_by_group", "Exchange hash.*WindowGroupLimit[^\n]*Partial"),
        ("review_highlights_all_products", "(WindowGroupLimit[^\n]*Partial.*){2}"),
    ],
)
def test_reports_filter_and_prune_before_shuffle(spark, odd_dir, name, expected):
    plan = get_final_plan(discover_queries()[name](spark, odd_dir))
    assert re.search(expected, plan, re.DOTALL)
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_hot_product_reviews_use_skew_join(spark, like_a_cluster):
    products = spark.range(1000).selectExpr(
        "string(id) AS asin", "'Book' AS product_group"
    )
    reviews = spark.range(HOT_KEY_ROWS, numPartitions=8).selectExpr(
        "string(IF(id % 3 = 0, 0, id % 1000)) AS asin", "md5(string(id)) AS customer_id"
    )
    assert "skew=true" in get_final_plan(top_reviewers_by_group(reviews, products))


def test_salting_distributes_hot_key_across_partitions(spark, like_a_cluster):
    facts = spark.range(HOT_KEY_ROWS * 2).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    joined = salt_hot_keys(facts, "key").join(facts.groupBy("key").count())
    assert max_partition_fraction(joined) < 0.3
    assert rows(joined.selectExpr("count(*)", "count(DISTINCT id)")) == [
        (HOT_KEY_ROWS * 2, HOT_KEY_ROWS * 2)
    ]


def test_graph_contraction_joins_avoid_hub_skew(spark, like_a_cluster, monkeypatch):
    partition_fractions = []
    original_join = SaltedTable.join

    def join_and_record_skew(*args):
        partition_fractions.append(
            max_partition_fraction(joined := original_join(*args))
        )
        return joined

    monkeypatch.setattr(SaltedTable, "join", join_and_record_skew)
    star = spark.range(1, 1000).selectExpr(
        "id * (id % 2) AS node", "id * (1 - id % 2) AS target"
    )
    assert_rows(
        connected_components(star).groupBy("label").count().drop("label"), [(1000,)]
    )
    assert len(partition_fractions) >= 6 and max(partition_fractions) < 0.3


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_window_without_skew(
    spark, like_a_cluster, descending
):
    df = spark.range(-1000, 1000).selectExpr(
        "IF(id % 9 = 0, 'small', NULL) AS key", "id", "nullif(id % 5, 0) AS value"
    )
    result = aggregate_preceding(
        df,
        "before",
        F.sum,
        col("value"),
        group=["key"],
        order=["id"],
        chunk=[shiftright("id", 4)],
        descending=descending,
    )
    window = Window.partitionBy("key").orderBy(desc("id") if descending else "id")
    window_sum = F.sum("value").over(window.rowsBetween(Window.unboundedPreceding, -1))
    assert_rows(result, rows(df.withColumn("before", window_sum)))
    assert max_partition_fraction(result.filter("before IS NOT NULL")) < 0.3


def test_large_group_is_numbered_across_partitions(spark, like_a_cluster):
    numbered = number_rows(
        spark.range(HOT_KEY_ROWS), "number", group=[], order=[desc("id")]
    )
    correctly_numbered = numbered.filter(f"number = {HOT_KEY_ROWS} - id")
    assert correctly_numbered.count() == HOT_KEY_ROWS
    assert max_partition_fraction(correctly_numbered) < 0.5


def test_large_record_is_parsed_across_partitions(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr(framing, "BLOCK_BITS", 9)
    header = lit(
        ["", "", "Id: 1", "ASIN: X", f"reviews: total: 1 downloaded: {HOT_KEY_ROWS}"]
    )
    review = format_string("   2020-1-1 c C r 5 v %d", col("id") - 5)
    lines = spark.range(HOT_KEY_ROWS + 5).select(
        col("id").alias("line_id"),
        lit("only").alias("file_name"),
        coalesce(get(header, col("id").cast("int")), review).alias("line"),
    )
    assert max_partition_fraction(framing.frame_lines(lines)) < 0.3
    reviews = numbered_reviews(parse_dump(lines).well_formed())
    assert reviews.filter("review_id = votes").count() == HOT_KEY_ROWS
    assert "skew=true" in get_final_plan(reviews.filter("review_id + votes = 0"))


def test_filtering_joins_deduplicate_keys_before_shuffle(
    spark, odd_dir, like_a_cluster
):
    products, feed = read_tables(spark, odd_dir, "products", "product_feed")
    for joined in (
        null_safe_semi_join(products, feed, ["asin"]),
        build_product_versions(products, feed),
    ):
        partial_agg_pattern = (
            r"Exchange hash.*\n.*HashAggregate.*\n(.*\n){1,3}.*Scan parquet \[asin"
        )
        assert re.search(partial_agg_pattern, get_final_plan(joined))


def test_single_product_edge_lookup_does_not_shuffle_products(
    spark, sample_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    tables = read_tables(spark, sample_dir, "similar_raw", "products")
    result = better_selling_similar(*tables, EXAMPLE_PRODUCT)
    plan = get_final_plan(result)
    assert (
        re.search(r"PushedFilters: [^\]]*In\(asin", plan)
        and "Exchange hash" not in plan
    )
    assert all("products.parquet" in file for file in result.inputFiles())


def test_high_degree_product_lookup_falls_back_to_join(spark):
    products = spark.range(3000).selectExpr(
        "string(id) AS asin", "int(id) AS sales_rank"
    )
    edges = products.selectExpr("'1000' AS asin", "asin AS similar_asin")
    result = better_selling_similar(edges.union(edges), products, "1000")
    assert_rows(result, [("1000", str(i)) for i in range(1000)])


@pytest.mark.parametrize("members", [3, 6])
def test_avoids_all_pairs_join_on_identical_sets(spark, members):
    member_expr = f"explode(sequence(1, {members})) AS member"
    result = find_top_overlaps(
        spark.range(HOT_KEY_ROWS).selectExpr("id AS item", member_expr), k=1
    )
    expected = [(0, members, HOT_KEY_ROWS - 1), (1, members, 1)]
    assert_rows(result.groupBy("other_item", "shared").count(), expected)


def test_avoids_all_pairs_join_on_neighbors_of_two_hubs(spark):
    spokes = spark.range(2, HOT_KEY_ROWS).selectExpr(
        "id", "explode(array(0L, 1L)) AS hub"
    )
    edges = spokes.selectExpr("stack(2, id, hub, hub, id) AS (asin, similar_asin)")
    counts = two_hop_candidates(edges, k=1).groupBy("candidate_asin", "n_paths").count()
    assert_rows(
        counts,
        [
            (0, HOT_KEY_ROWS - 2, 1),
            (1, HOT_KEY_ROWS - 2, 1),
            (2, 2, HOT_KEY_ROWS - 3),
            (3, 2, 1),
        ],
    )


def test_avoids_all_pairs_join_on_neighbors_of_one_hub(spark):
    products = spark.range(HOT_KEY_ROWS).selectExpr("lpad(id, 5, '0') AS asin")
    edges = products.filter("asin > '00000'").selectExpr(
        "stack(2, asin, '00000', '00000', asin) AS (asin, similar_asin)"
    )
    counts = two_hop_candidates(edges, k=1).groupBy("candidate_asin").count()
    assert_rows(counts, [("00001", HOT_KEY_ROWS - 2), ("00002", 1)])
    assert_rows(
        clustering(edges, products).filter("degree > 1"),
        [("00000", HOT_KEY_ROWS - 1, 0, 0.0)],
    )


def test_avoids_all_pairs_join_on_members_of_large_ring(spark):
    reviews = spark.range(HOT_KEY_ROWS).selectExpr(
        "string(id) AS customer_id",
        "explode(array('a', 'b')) AS asin",
        "DATE '2020-01-01' AS review_date",
        "5 AS rating",
    )
    assert_rows(
        review_rings(reviews).groupBy("ring", "ring_size").count(),
        [("0", HOT_KEY_ROWS, HOT_KEY_ROWS)],
    )


def test_avoids_all_pairs_join_on_products_of_small_ring(spark):
    reviews = spark.range(HOT_KEY_ROWS).selectExpr(
        "string(id) AS asin",
        "explode(array('a', 'b', 'c')) AS customer_id",
        "DATE '2020-01-01' AS review_date",
        "5 AS rating",
    )
    rings = review_rings(reviews).select("ring", "ring_size", "products_in_step")
    assert_rows(rings, [("a", 3, HOT_KEY_ROWS)] * 3)

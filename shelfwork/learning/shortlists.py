"""Turning a model's sparse scores into full lists of products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    isnull,
    row_number,
    struct,
)

from shelfwork.operators.dealing import PartitionPlan, plan_partitioning
from shelfwork.operators.joins import union_all
from shelfwork.operators.ranking import top_k_per_group
from shelfwork.operators.running import number_rows
from shelfwork.operators.totals import total
from shelfwork.operators.two_steps import with_places
from shelfwork.storage.scratch import materialize

# A subject asks for this many consecutive offers at a time.
CANDIDATES_PER_PAGE = 8


def top_k_with_fallback(
    scores: DataFrame,
    excluded: DataFrame,
    priors: DataFrame,
    k: int,
    deal: PartitionPlan | None = None,
) -> DataFrame:
    """The best ``k`` products for each subject; fewer only if no more exist.

    ``excluded`` (subject, asin) names the subjects and what each must not be offered. A product
    counts with the greatest of its ``scores`` (subject, asin, score) and of its score in
    ``priors`` (asin, score), which covers all products. Without a ``deal`` by subject, the work
    is laid out for about ``k`` scores per exclusion.
    """

    def best_allowed(rows: DataFrame) -> DataFrame:
        allowed = (
            rows.groupBy("subject", "asin")
            .agg(
                F.max("score").alias("best"),
                bool_or(isnull("score")).alias("is_excluded"),
            )
            .filter("NOT is_excluded")
        )
        return top_k_per_group(allowed, ["subject"], [desc("best"), "asin"], k)

    subjects = materialize(
        excluded.groupBy("subject").agg((count("*") + k).alias("wanted"))
    )
    fallbacks = top_candidates(subjects, priors, by=[])
    offers = union_all(
        rows.select("subject", "asin", "score") for rows in (scores, fallbacks)
    )
    deal = deal or plan_partitioning(excluded, "subject", fan_out=k)
    lists = deal.run(
        offers.unionByName(excluded, allowMissingColumns=True), best_allowed
    )
    return lists.select("subject", "rank", "asin")


def top_candidates(
    subjects: DataFrame, offers: DataFrame, by: Sequence[str]
) -> DataFrame:
    """For each subject, the ``wanted`` best of the offers that agree with it in the ``by`` columns.

    If it wants a list's length more than it excludes, no further offer could enter its list. It
    also gets the rest of the last page. Both tables are read several times.
    """
    readers = subjects.withColumn("wanted", ceil(col("wanted") / CANDIDATES_PER_PAGE))
    pages = _paginate_candidates(
        offers, by, last_page=total(readers, "max(wanted)") or 0
    )
    opened = with_places(readers).join(materialize(pages), [*by, "place"])
    return opened.selectExpr("*", "inline(page)").drop("place", "page")


def _paginate_candidates(
    offers: DataFrame, by: Sequence[str], last_page: int
) -> DataFrame:
    """Each group's offers, best first, cut into pages that have a ``place`` from 1."""
    order = [desc("score"), "asin"]

    def bound(placed: DataFrame) -> DataFrame:
        return (
            placed.withColumn("place", ceil(col("position") / CANDIDATES_PER_PAGE))
            .filter(col("place") <= last_page)
            .groupBy(*by, "place")
            .agg(collect_list(struct("asin", "score")).alias("page"))
        )

    def of_small_groups(rows: DataFrame) -> DataFrame:
        position = row_number().over(Window.partitionBy(*by).orderBy(*order))
        return bound(rows.withColumn("position", position))

    def of_large_groups(rows: DataFrame) -> DataFrame:
        return bound(number_rows(rows, "position", group=by, order=order))

    if not by:
        return of_large_groups(offers)
    return plan_partitioning(offers, by[0]).run(
        offers, of_small_groups, of_large_groups
    )

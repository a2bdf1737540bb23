from __future__ import annotations

import pytest
from pyspark.sql.functions import expr, monotonically_increasing_id

from shelfwork.llm import screening
from shelfwork.llm.documents import (
    apply_keep_decisions,
    select_rows_by_key,
    read_corpus_table,
    row_key,
)
from shelfwork.operators import joins
from tests.llm.corpus import count_rows, create_documents_df, expected_row_counts

DOCUMENTS = [
    (1, "one", "en", "web"),
    (1, "other", None, "web"),
    (2, None, "en", None),
    (3, "dropped", "en", "web"),
    *[(None, "dropped", "de", "web")] * 2,
    *[(None, "common", "de", "web")] * 40,
]


@pytest.mark.parametrize("cells", [1, screening.BITMAP_CELLS])
def test_kept_rows_are_independent_of_bitmap_size(spark, monkeypatch, cells):
    monkeypatch.setattr(screening, "BITMAP_CELLS", cells)
    documents = DOCUMENTS + [
        (n, ["dropped", "fine"][n % 2], "en", "web") for n in range(10, 200)
    ]
    docs = create_documents_df(spark, documents)
    decisions = docs.select(row_key("text"), expr("NOT text <=> 'dropped' AS kept"))
    expected = [row for row in set(documents) if row[1] != "dropped"]
    assert count_rows(
        apply_keep_decisions(docs, row_key("text"), decisions)
    ) == expected_row_counts(expected)


def test_select_rows_by_key_preserves_row_counts_for_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 10)
    docs = create_documents_df(spark, DOCUMENTS)
    keys_df = docs.select(row_key("text"), monotonically_increasing_id().alias("pick"))
    assert count_rows(
        select_rows_by_key(docs, row_key("text"), keys_df)
    ) == expected_row_counts(DOCUMENTS)


def test_select_rows_by_key_shuffles_each_input_once(
    spark, sample_dir, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = read_corpus_table(spark, sample_dir, "documents")
    select_rows_by_key(docs, row_key("text"), docs.select(row_key("text"))).explain()
    assert capsys.readouterr().out.count("Exchange") == 2

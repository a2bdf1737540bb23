from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql.functions import length

from shelfwork.definitions import definition
from shelfwork.llm import queries
from shelfwork.llm.exact_dedup import StreamingDeduplicator, drop_exact_duplicates
from shelfwork.storage.scratch import discard_unreferenced, scratch_scope
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    count_rows,
    fold,
    create_documents_df,
    make_edge_case_documents,
    expected_row_counts,
)

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def group_duplicates(documents: list[tuple]) -> list[list[tuple]]:
    """Group rows by ASCII-lowercased text, with the row to keep (highest doc_id) first."""
    groups = defaultdict(list)
    for row in sorted(
        documents, key=lambda row: (row[0] is not None, row[0] or 0), reverse=True
    ):
        groups[fold(row[1])].append(row)
    return list(groups.values())


def expected_decisions(documents: list[tuple]) -> Counter:
    return Counter(
        (row[0], group[0][0], len(group), rank == 0)
        for group in group_duplicates(documents)
        for rank, row in enumerate(group)
    )


def test_sample_matches_sql_without_python_udfs(spark, sample_dir):
    result = queries.exact_duplicates(spark, sample_dir)
    assert_matches_sql(result, definition("llm/exact_duplicates"), sample_dir)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_deduplicates_edge_case_rows_and_preserves_all_columns(spark):
    documents = make_edge_case_documents()
    deduplicated_df = drop_exact_duplicates(create_documents_df(spark, documents))
    assert count_rows(deduplicated_df) == expected_row_counts(
        [group[0] for group in group_duplicates(documents)]
    )


def test_streaming_dedup_handles_restarts_replays_and_hash_collisions(spark, tmp_path):
    def create_deduplicator() -> StreamingDeduplicator:
        # Use a deliberately weak digest to force collisions between distinct texts.
        return StreamingDeduplicator(
            spark,
            str(tmp_path / "job"),
            digest=lambda text: (length(text) % 2).cast("string"),
        )

    input_dir = str(tmp_path / "in box")
    documents = [row for row in make_edge_case_documents() if len(row[1] or "") < 5000]
    assert create_deduplicator().decisions().count() == 0
    for batch in (documents[::2], documents[1::2]):
        create_documents_df(spark, batch).write.mode("append").parquet(input_dir)
        create_deduplicator().catch_up(input_dir)

    # Simulate a crash just before the second batch is committed.
    for commit in (tmp_path / "job/checkpoint/commits").glob("*1*"):
        commit.unlink()
    late_rows = [(0, "TWO\nwords", None, None)]
    create_documents_df(spark, late_rows).write.mode("append").parquet(input_dir)
    create_deduplicator().catch_up(input_dir)

    assert count_rows(
        create_deduplicator().decisions(), *DECISION_COLUMNS
    ) == expected_decisions(documents + late_rows)
    assert "RocksDB" in (tmp_path / "job/checkpoint/offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_materialized_corpus_is_deleted_on_scratch_scope_exit(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "A")], "doc_id long, text string")
    with scratch_scope():
        deduplicated_df = drop_exact_duplicates(docs)
        discard_unreferenced(deduplicated_df)
        assert deduplicated_df.collect() == [(2, "A")]
        files = [Path(urlparse(file).path) for file in deduplicated_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)

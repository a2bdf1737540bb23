from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from shelfwork.storage.scratch import materialize
from tests.comparison import fetch_sql_rows
from tests.llm.corpus import (
    count_rows,
    fold,
    create_documents_df,
    make_edge_case_documents,
    split_words,
)

MIXED_QUALITY_SQL = """
    SELECT 1000 + min(doc_id), text, min(lang), min(source), min(quality)
    FROM documents JOIN labels USING (doc_id) GROUP BY text ORDER BY length(text) DESC
"""


def run_stages(spark, docs, data_dir: str) -> list:
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(
            materialize(stage(spark, outputs[-1] if outputs else docs, data_dir))
        )
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    return outputs


def test_applies_every_stage_to_edge_case_corpus(spark, sample_dir):
    labelled = fetch_sql_rows(sample_dir, MIXED_QUALITY_SQL)
    good, bad = ([row[:4] for row in labelled if row[4] == label] for label in (1, 0))
    exact_duplicate = (9000, *good[0][1:])
    near_duplicate = (9001, good[1][1] + " more", *good[1][2:])
    edge_cases = [row for row in make_edge_case_documents() if len(row[1] or "") < 5000]
    long_doc = (None, "\n".join(row[1] for row in good[2:]), None, None)
    docs = create_documents_df(
        spark,
        [
            *good,
            *good[:9],
            *bad,
            exact_duplicate,
            near_duplicate,
            *edge_cases,
            long_doc,
        ],
    )

    *stage_outputs, packed = run_stages(spark, docs, sample_dir)
    accepted, exact_deduped, near_deduped, mixed = (
        count_rows(output, *docs.columns[:4]) for output in stage_outputs
    )
    assert sum(row in accepted for row in good) > 0.98 * len(good)
    assert sum(row in accepted for row in bad) < 0.05 * len(bad)
    texts = sorted(fold(row[1]) for row in exact_deduped.elements())
    assert texts == sorted({fold(row[1]) for row in accepted})
    assert exact_duplicate in exact_deduped and good[0] not in exact_deduped
    assert (
        near_duplicate in exact_deduped - near_deduped
        and good[1] in near_deduped
        and long_doc in near_deduped
    )
    assert mixed <= near_deduped + near_deduped
    words_before, words_after = (
        sum(len(split_words(r[1])) for r in rows.elements())
        for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(
        1.5 * words_before, abs=len(split_words(long_doc[1])) / 2 + 0.05 * words_before
    )
    first_chunk_counts = count_rows(packed.filter(col("start") == 0), "doc_id")
    assert first_chunk_counts == Counter(row[:1] for row in mixed.elements())


def test_empty_corpus_returns_no_sequences(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        df = spark.read.parquet(f"{sample_dir}/{name}.parquet")
        df.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.collect() == [] and {"doc_id", "ids", "sequence_id"} <= set(
        packed.columns
    )

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from shelfwork.llm import hard_negatives, queries
from shelfwork.llm.documents import read_corpus_table
from shelfwork.llm.hard_negatives import mine_hard_negatives, quantize
from shelfwork.llm.residues import PRIMES, ResidueSystem
from tests.comparison import assert_rows, rows
from tests.llm.corpus import CONFLICTING_COLUMNS

SCHEMA = "vec_id long, label string, vector array<long>"


def brute_force_triplets(
    vectors, anchor_stride, positives=5, negatives=3, band=(50, 95)
):
    triplets = []
    for anchor_id, anchor_label, anchor_vector in (
        row for row in vectors if row[0] % anchor_stride == 0
    ):
        scored = [
            (
                -sum(x * y for x, y in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, label, vector in vectors
            if vec_id != anchor_id
        ]
        ranking = [
            (vec_id, -score, same_label) for score, vec_id, same_label in sorted(scored)
        ]
        for positive_id, positive_score, _ in [row for row in ranking if row[2]][
            :positives
        ]:
            candidates = [
                (vec_id, score)
                for vec_id, score, same_label in ranking
                if not same_label
                and band[0] * positive_score <= 100 * score <= band[1] * positive_score
            ]
            for rank, (vec_id, score) in enumerate(candidates[:negatives], 1):
                triplets.append(
                    (anchor_id, positive_id, rank, vec_id, positive_score, score)
                )
    return triplets


@pytest.mark.parametrize(
    ("width", "largest"), [(1, 3), (64, 160), (700, 125), (3, 10**9)]
)
def test_residue_products_are_exact(width, largest):
    matrix = np.random.default_rng(width).integers(-largest, largest + 1, (40, width))
    matrix[0], matrix[1] = largest, -largest
    system = ResidueSystem.covering(width * largest**2)
    residues = system.encode(matrix)
    assert residues.dtype == np.float32
    assert np.array_equal(system.inner_products(residues, residues), matrix @ matrix.T)


def test_residue_system_preserves_sign_at_range_boundaries():
    for num_primes in range(1, len(PRIMES) + 1):
        bound = math.prod(PRIMES[:num_primes]) // 2
        system = ResidueSystem.covering(bound)
        values = np.array([[-bound], [-1], [0], [bound]])
        identity = np.array([[1]])
        assert len(system.primes) == num_primes
        assert np.array_equal(
            system.inner_products(*map(system.encode, (values, identity))), values
        )
    with pytest.raises(ValueError, match="too large"):
        ResidueSystem.covering(2**63)


def test_small_blocks_and_tiles_match_brute_force_with_ties(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", 2000)
    monkeypatch.setattr(hard_negatives, "TILE_SCORES", 50)
    rng = random.Random(1)
    vectors = [
        (
            vec_id,
            rng.choice("aaabc"),
            [1, 2, 0] if vec_id % 3 else rng.choices(range(-3, 4), k=3),
        )
        for vec_id in range(-20, 160)
    ]
    vectors += [(160, "alone", [1, 1, 1]), (164, "a", [0, 0, 0])]
    triplets_df = mine_hard_negatives(
        spark.createDataFrame(vectors, SCHEMA), expr("vec_id % 4 = 0")
    )
    assert_rows(triplets_df, brute_force_triplets(vectors, 4))


def test_handles_edge_case_rows(spark):
    large = 10**9
    valid_rows = [
        (0, "a", [large, large]),
        (2, "a", [large, large - 1, 7]),
        (3, "b", [large]),
        (4, "", []),
    ]
    valid_rows += [(2**63 - 1, "b", [large, 1]), (6, "", [-1]), (7, "b", [-large])]
    invalid_rows = [
        (None, "a", [1]),
        (8, None, [1]),
        (10, "a", None),
        (12, "a", [1, None]),
    ]
    duplicate_rows = [valid_rows[0], (3, "c", [large, 5])]
    vectors = spark.createDataFrame(valid_rows + invalid_rows + duplicate_rows, SCHEMA)
    conflicting_columns = {
        name: lit(name)
        for name in [*CONFLICTING_COLUMNS, "is_anchor", "bands"]
        if name != "label"
    }
    vectors = vectors.withColumns(conflicting_columns)
    is_even = expr("vec_id % 2 = 0")
    expected = brute_force_triplets(
        valid_rows, 2, positives=1, negatives=2, band=(0, 100)
    )
    assert len(expected) > 4
    assert_rows(mine_hard_negatives(vectors, is_even, 1, 2, (0, 100)), expected)
    assert mine_hard_negatives(vectors.limit(0), is_even).collect() == []


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    components = [0.5, -0.001, 1 / 256, None, math.nan, math.inf, -math.inf]
    vectors = spark.createDataFrame([(components,), (None,)], "vector array<float>")
    expected = [((128, -1, 1, None, None, None, None),), (None,)]
    assert rows(vectors.select(quantize("vector", 256))) == expected


def test_sample_triplets_match_brute_force(spark, sample_dir):
    embeddings = read_corpus_table(spark, sample_dir, "embeddings")
    vectors = [
        (vec_id, label, [math.floor(256 * x) for x in embedding])
        for vec_id, label, embedding in rows(embeddings, "vec_id", "label", "embedding")
    ]
    assert_rows(
        queries.production_triples(embeddings), brute_force_triplets(vectors, 50)
    )

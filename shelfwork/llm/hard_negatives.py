"""Mine hard negatives for contrastive training: rows of another label that score near a positive.

The search is exact: every anchor is scored against every row. Rows are hash-partitioned into
blocks by id, so frequent labels or vectors cause no skew. One block of anchors at a time is
replicated to all row blocks. Each row block emits its local top k per anchor, and a window selects
the global top k.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from shelfwork.llm.arrays import find_runs, segment_positions
from shelfwork.llm.residues import ResidueSystem
from shelfwork.llm.settings import eager_shuffle_cleanup
from shelfwork.operators.joins import union_all
from shelfwork.operators.ranking import first_per_key, top_k_per_group
from shelfwork.session import get_shuffle_partitions
from shelfwork.storage.scratch import materialize, tidies_scratch

# Target number of vector components per block. A task holds one row block and one anchor block.
BLOCK_COMPONENTS = 1 << 21

# Blocks shrink to increase parallelism, but not so far that the local top k keeps most rows.
MIN_BLOCK_ROWS = 512

# Target number of scores per tile, small enough to fit in the CPU cache.
TILE_SCORES = 1 << 18

# Sentinel lower than any score a residue system can produce.
_EXCLUDED_SCORE = np.iinfo(np.int64).min

_POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_NEGATIVE_COLUMNS = (*_POSITIVE_COLUMNS, "negative_id", "negative_score")


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite values become null."""
    return transform(
        vector, lambda x: when(F.abs(x) < float("inf"), floor(x.cast("double") * scale))
    )


@tidies_scratch
def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    band_percent: tuple[int, int] = (50, 95),
) -> DataFrame:
    """Return training triplets as anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has ``vec_id``, ``label`` and an integer ``vector``. A row's score is its inner
    product with the anchor. Rows are ranked by descending score, with ties going to the smaller id.
    Each anchor is paired with the top ``positives`` other rows of the same label. Each positive
    gets the top ``negatives`` rows of other labels whose scores lie within ``band_percent`` of its
    own, inclusive. The upper bound excludes rows that are likely to be mislabelled positives.

    Rows with a null id, label, vector or component are dropped. Rows are deduplicated by id,
    keeping the smallest (label, vector). Shorter vectors are zero-padded, and a squared norm above
    4e18 is rejected. Other columns are ignored. Empty input returns no rows.
    """
    rows = materialize(_eligible_vectors(vectors, is_anchor))
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    n_rows, n_anchors, width, max_squared_norm = rows.selectExpr(
        "count(*)",
        "count_if(is_anchor)",
        "greatest(max(size(vector)), 1)",
        f"ifnull(max({squared_norm}), 0)",
    ).first()
    # The maximum squared norm bounds every inner product. Add a margin for floating-point error.
    scorer = _BlockScorer(ResidueSystem.covering(max_squared_norm * (1 + 1e-9)), width)
    # Account for per-row overhead (id, label, results) to bound blocks of very short vectors.
    rows_per_block = max(BLOCK_COMPONENTS // max(width, 4 * positives * negatives), 1)
    parallelism = min(
        get_shuffle_partitions(rows.sparkSession), n_rows // MIN_BLOCK_ROWS
    )
    search = _BlockSearch(rows, max(n_rows // rows_per_block + 1, parallelism), scorer)

    n_anchor_blocks = n_anchors // rows_per_block + 1
    triplets = []
    with eager_shuffle_cleanup(rows.sparkSession):
        for block in range(n_anchor_blocks):
            anchors = materialize(
                rows.filter("is_anchor").filter(_block_id(n_anchor_blocks) == block)
            )
            bands = materialize(
                _negative_score_ranges(
                    search.positives(anchors, positives), *band_percent
                )
            )
            triplets.append(
                materialize(search.negatives(anchors.join(bands, "vec_id"), negatives))
            )
    return union_all(triplets).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _eligible_vectors(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("bigint"),
        "label",
        col("vector").cast("array<bigint>"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    valid_rows = rows.dropna().filter("forall(vector, x -> x IS NOT NULL)")
    return first_per_key(valid_rows, ["vec_id"], ["label", "vector", desc("is_anchor")])


def _block_id(blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(blocks)).cast("int").alias("block")


def _negative_score_ranges(
    positives: DataFrame, low_percent: int, high_percent: int
) -> DataFrame:
    """Collect each anchor's positives by descending score, with the score range for negatives."""
    score = "cast(positive_score AS decimal(20))"
    bands = positives.selectExpr(
        "anchor_id AS vec_id",
        f"struct(positive_score, positive_id, bigint(ceil({score} * {low_percent} / 100)) AS low,"
        f" bigint(floor({score} * {high_percent} / 100)) AS high) AS band",
    )
    return bands.groupBy("vec_id").agg(
        sort_array(collect_list("band"), False).alias("bands")
    )


@dataclass(frozen=True)
class _BlockSearch:
    """Top-k search for a bounded number of anchors over all rows, partitioned into ``blocks``."""

    rows: DataFrame
    blocks: int
    scorer: _BlockScorer

    def positives(self, anchors: DataFrame, k: int) -> DataFrame:
        candidates = self._visit(anchors, self.scorer.positives, k, _POSITIVE_COLUMNS)
        return top_k_per_group(
            candidates, ["anchor_id"], [desc("positive_score"), "positive_id"], k
        )

    def negatives(self, anchors: DataFrame, k: int) -> DataFrame:
        candidates = self._visit(anchors, self.scorer.negatives, k, _NEGATIVE_COLUMNS)
        order = [desc("negative_score"), "negative_id"]
        return top_k_per_group(candidates, ["anchor_id", "positive_id"], order, k)

    def _visit(
        self,
        anchors: DataFrame,
        find_top_k: Callable[[pa.Table, pa.Table, int], Iterator[list[np.ndarray]]],
        k: int,
        columns: tuple[str, ...],
    ) -> DataFrame:
        def search_block(anchor_table: pa.Table, block: pa.Table) -> pa.Table:
            results = (
                find_top_k(anchor_table, block.sort_by("vec_id"), k)
                if len(block)
                else []
            )
            stacked = np.hstack([np.empty((len(columns), 0), np.int64), *results])
            return pa.table(dict(zip(columns, stacked)))

        block_ids = explode(sequence(lit(0), lit(self.blocks - 1)))
        replicated_anchors = (
            anchors.drop("is_anchor").withColumn("block", block_ids).groupBy("block")
        )
        blocks = self.rows.select(
            "vec_id", "label", "vector", _block_id(self.blocks)
        ).groupBy("block")
        schema = ", ".join(f"{column} bigint" for column in columns)
        return replicated_anchors.cogroup(blocks).applyInArrow(search_block, schema)


@dataclass(frozen=True)
class _BlockScorer:
    """Finds each anchor's top-scoring rows within one block, which must be sorted by id."""

    system: ResidueSystem
    width: int

    def positives(
        self, anchors: pa.Table, block: pa.Table, k: int
    ) -> Iterator[list[np.ndarray]]:
        """Yield batches of ``_POSITIVE_COLUMNS``. Only pairs with the same label are scored."""
        anchor_ids = anchors["vec_id"].to_numpy()
        ids = block["vec_id"].to_numpy()
        anchor_residues = self._residues(anchors)
        block_residues = self._residues(block)
        anchors_by_label, rows_by_label = map(
            _indices_by_code, _encode_labels(anchors, block)
        )
        for label in anchors_by_label.keys() & rows_by_label.keys():
            label_anchors = anchors_by_label[label]
            label_rows = rows_by_label[label]
            for tile, scores in self._tiles(
                anchor_residues[:, label_anchors], block_residues[:, label_rows]
            ):
                tile_anchor_ids = anchor_ids[label_anchors[tile]]
                np.putmask(
                    scores, tile_anchor_ids[:, None] == ids[label_rows], _EXCLUDED_SCORE
                )
                anchor_idx, match_idx, top_scores = _top_k_per_row(
                    scores, k, np.full(len(scores), _EXCLUDED_SCORE + 1)
                )
                yield [
                    tile_anchor_ids[anchor_idx],
                    ids[label_rows[match_idx]],
                    top_scores,
                ]

    def negatives(
        self, anchors: pa.Table, block: pa.Table, k: int
    ) -> Iterator[list[np.ndarray]]:
        """Yield batches of ``_NEGATIVE_COLUMNS``. ``anchors`` must have a ``bands`` column."""
        anchor_ids = anchors["vec_id"].to_numpy()
        ids = block["vec_id"].to_numpy()
        anchor_labels, labels = _encode_labels(anchors, block)
        band_counts = pc.list_value_length(anchors["bands"]).to_numpy()
        positive_scores, positive_ids, lower_bounds, upper_bounds = (
            _pad_rows(field.to_numpy(), band_counts, band_counts.max(), fill_value)
            for field, fill_value in zip(
                pc.list_flatten(anchors["bands"]).flatten(), (0, 0, 1, 0)
            )
        )
        for tile, scores in self._tiles(self._residues(anchors), self._residues(block)):
            np.putmask(scores, anchor_labels[tile, None] == labels, _EXCLUDED_SCORE)
            # Upper bounds never increase, so scores masked for one band can stay masked.
            for band in range(lower_bounds.shape[1]):
                np.putmask(
                    scores, scores > upper_bounds[tile, band, None], _EXCLUDED_SCORE
                )
                anchor_idx, match_idx, top_scores = _top_k_per_row(
                    scores, k, lower_bounds[tile, band]
                )
                anchor_idx += tile.start
                positive_columns = [
                    positive_ids[anchor_idx, band],
                    positive_scores[anchor_idx, band],
                ]
                yield [
                    anchor_ids[anchor_idx],
                    *positive_columns,
                    ids[match_idx],
                    top_scores,
                ]

    def _residues(self, rows: pa.Table) -> np.ndarray:
        lengths = pc.list_value_length(rows["vector"]).to_numpy()
        components = pc.list_flatten(rows["vector"]).to_numpy()
        return self.system.encode(_pad_rows(components, lengths, self.width, 0))

    def _tiles(
        self, anchor_residues: np.ndarray, block_residues: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of the anchors, each with its score matrix against all rows."""
        tile_size = TILE_SCORES // block_residues.shape[1] + 1
        for start in range(0, anchor_residues.shape[1], tile_size):
            tile = slice(start, start + tile_size)
            yield tile, self.system.inner_products(
                anchor_residues[:, tile], block_residues
            )


def _top_k_per_row(
    scores: np.ndarray, k: int, min_scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row, column and value of each row's top ``k`` scores at or above its minimum."""
    rows, top_entries = np.arange(len(scores)), []
    for _ in range(k):
        columns = scores.argmax(axis=1)
        top_entries.append([rows, columns, scores[rows, columns]])
        scores[rows, columns] = _EXCLUDED_SCORE
    for _, columns, values in reversed(top_entries):
        scores[rows, columns] = values
    candidates = np.hstack(top_entries)
    return tuple(candidates[:, candidates[2] >= min_scores[candidates[0]]])


def _pad_rows(
    values: np.ndarray, lengths: np.ndarray, width: int, fill_value: int
) -> np.ndarray:
    matrix = np.full((len(lengths), width), fill_value, np.int64)
    matrix[segment_positions(lengths)] = values
    return matrix


def _encode_labels(anchors: pa.Table, block: pa.Table) -> list[np.ndarray]:
    """Encode the labels of both tables as integers, using -1 for labels not in the block."""
    block_labels = pc.unique(block["label"])
    return [
        pc.index_in(table["label"], block_labels).fill_null(-1).to_numpy()
        for table in (anchors, block)
    ]


def _indices_by_code(codes: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(codes, kind="stable")
    starts, _ = find_runs(codes[order])
    return dict(zip(codes[order[starts]].tolist(), np.split(order, starts[1:])))

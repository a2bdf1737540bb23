"""Mix data sources to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed
word count. Training slot i draws its block from the source whose cumulative weight interval
contains the i-th van der Corput point. Any contiguous range of slots therefore approximates the
target proportions, and the full schedule matches them exactly.

Only document sizes are shuffled, never the text. Neither the source table nor any single source's
rows are collected to the driver or into one partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
    when,
    xxhash64,
)

from shelfwork.llm.documents import select_rows_by_key, row_key
from shelfwork.llm.texts import WORD_PATTERN
from shelfwork.operators.running import aggregate_preceding, number_rows
from shelfwork.session import get_shuffle_partitions
from shelfwork.storage.scratch import materialize

# The range join from points to sources is bucketed into cells of 2 ** CELL_BITS points.
CELL_BITS = 8

# Maps a source's name and 1-based index (in code point order, nulls last) to its weight.
Weighting = Callable[[Column, Column], Column]


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` to the ordered sources round-robin."""
    return lambda _, index: array(*map(lit, weights))[
        ((index - 1) % len(weights)).cast("int")
    ]


@dataclass(frozen=True)
class Mixture:
    """A training schedule and the statistics used to build it.

    ``sizes`` has one ``row`` per document, with its doc_id, row_key, source and size.
    ``sources`` has one row per source, with its source_size, weight and target.
    ``pieces`` lists the spans to train on, to be read by ascending ``slot`` and ``offset``. Each
    span is ``length`` words from word ``start`` of a ``row`` in a given ``epoch``. Slot numbers
    may have gaps.
    """

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's doc_id, size, source_size, target, words ``taken`` and source."""
        sampled_words = self.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
        return (
            _with_source(self.sizes.join(sampled_words, "row", "left"), self.sources)
            .withColumn("taken", coalesce("taken", lit(0)))
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return each row unchanged, once per epoch that samples at least half of its words.

        Only the last document of a source can be partially sampled.
        """
        sampled_words = self.pieces.groupBy("row", "epoch").agg(
            F.sum("length").alias("taken")
        )
        selected = self.sizes.join(sampled_words, "row").filter("2 * taken >= size")
        return select_rows_by_key(
            docs, row_key("text", "source"), selected.select("row_key", "row", "epoch")
        )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Schedule ``budget`` times the word count of ``docs``, allocated across sources by weight.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed
    to the other sources. Each source contributes its target, rounded to a whole word, and is
    sampled without replacement within an epoch.

    Null is treated as a separate source, and sources without a positive weight contribute nothing.
    Null and empty texts have size 0 and are never sampled; long texts span multiple blocks.
    Duplicate rows and rows with null ids are treated as ordinary documents, extra columns are
    ignored, and empty input yields empty tables. The result is independent of partitioning.
    """
    if budget < 0 or max_epochs <= 0 or block_words < 1:
        raise ValueError(
            "budget must not be negative; max_epochs and block_words must be positive"
        )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    row_id = monotonically_increasing_id().alias("row")
    sizes = materialize(
        docs.select(
            row_id,
            "doc_id",
            row_key("text", "source"),
            "source",
            word_count.alias("size"),
        )
    )
    sources = materialize(
        _with_targets(_weighted_sources(sizes, weighting), budget, max_epochs)
    )
    blocks = _block_pieces(sizes, sources, block_words, seed)
    pieces = blocks.join(_ranked_slots(sources, block_words), ["number", "block"])
    columns = ["slot", "offset", "source", "epoch", "row", "doc_id", "start", "length"]
    return Mixture(sizes, sources, pieces.select(*columns))


def _weighted_sources(sizes: DataFrame, weighting: Weighting) -> DataFrame:
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = number_rows(totals, "number", group=[], order=[asc_nulls_last("source")])
    weight = weighting(col("source"), col("number")).cast("double")
    return materialize(numbered.withColumn("weight", greatest(weight, lit(0.0))))


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` and its rounded ``quota``, allocating the word budget by water-filling."""
    max_words = max_epochs * col("source_size").cast("double")
    weight = col("weight")
    scale, prev_count = 0.0, None
    while True:
        is_uncapped = weight * scale <= max_words
        total, capped_words, uncapped_weight, uncapped_count = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_uncapped, 0.0).otherwise(max_words)),
            F.sum(when(is_uncapped, weight)),
            count_if(is_uncapped),
        ).first()
        if not uncapped_weight or uncapped_count == prev_count:
            break
        scale = max(scale, (budget * total - capped_words) / uncapped_weight)
        prev_count = uncapped_count
    target = least(weight * scale, max_words)
    return sources.withColumns(
        {"target": target, "quota": F.round(target).cast("bigint")}
    )


def _block_pieces(
    sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the document pieces in each ``block`` of each source, up to the source's quota."""
    epoch_docs = (
        _with_source(sizes.filter("size > 0"), sources.filter("quota > 0"))
        .withColumn("epoch", expr("explode(sequence(0L, (quota - 1) DIV source_size))"))
        .withColumn("luck", xxhash64(lit(seed), "epoch", "row_key"))
        .select("number", "source", "quota", "epoch", "luck", "row", "doc_id", "size")
    )
    # Split n rows into roughly sqrt(n) chunks of sqrt(n) rows each.
    chunk_id = shiftright("luck", 63 - sizes.count().bit_length() // 2)
    doc_offsets = aggregate_preceding(
        epoch_docs,
        "before",
        F.sum,
        col("size"),
        group=["number"],
        order=["epoch", "luck", "row"],
        chunk=[col("epoch"), chunk_id],
    ).fillna(0, ["before"])
    return (
        doc_offsets.filter("before < quota")
        .withColumn("after", expr("least(before + size, quota)"))
        .withColumn(
            "block",
            expr(
                f"explode(sequence(before DIV {block_words}, (after - 1) DIV {block_words}))"
            ),
        )
        .withColumn("first", expr(f"greatest(before, block * {block_words})"))
        .selectExpr(
            "*",
            f"first % {block_words} AS offset",
            "first - before AS start",
            f"least(after, (block + 1) * {block_words}) - first AS length",
        )
    )


def _ranked_slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Return each used ``slot`` with its source ``number`` and ``block`` (rank within the source).

    The first 2 ** bits van der Corput points, scaled by 2 ** bits, are the integers below that
    value in bit-reversed order. Each source is assigned one point per block; the rest are unused.
    """
    spark = sources.sparkSession
    block_counts = sources.filter("quota > 0").selectExpr(
        "number", f"(quota - 1) DIV {block_words} + 1 AS blocks"
    )
    chunk_keys = [shiftright("number", 2 * CELL_BITS)]
    intervals = aggregate_preceding(
        block_counts,
        "low",
        F.sum,
        col("blocks"),
        group=[],
        order=["number"],
        chunk=chunk_keys,
    ).selectExpr(
        "number", "ifnull(low, 0) AS low", "ifnull(low, 0) + blocks - 1 AS high"
    )
    cell = expr(f"explode(sequence(low >> {CELL_BITS}, high >> {CELL_BITS}))")
    cells = materialize(intervals.withColumn("cell", cell))

    bits = max(cells.agg(F.max("high")).first()[0] or 0, 1).bit_length()
    points = spark.range(
        0, 1 << bits, numPartitions=get_shuffle_partitions(spark)
    ).selectExpr(
        "id AS slot",
        f"bigint(conv(reverse(lpad(bin(id), {bits}, '0')), 2, 10)) AS point",
    )
    join_condition = expr(f"point >> {CELL_BITS} = cell AND point BETWEEN low AND high")
    slots = points.join(cells, join_condition).select("slot", "number")
    chunk_keys = [shiftright("slot", bits // 2)]
    ranked = number_rows(
        slots, "rank", group=["number"], order=["slot"], chunk=chunk_keys
    )
    return ranked.selectExpr("slot", "number", "rank - 1 AS block")


def _with_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    renamed = sources.withColumnRenamed("source", "name")
    return df.join(renamed, expr("source <=> name")).drop("name")

"""Product group classification from titles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    col,
    count_if,
    element_at,
    explode,
    lit,
    log,
    lower,
    split,
    transform,
    upper,
)

from shelfwork.storage.scratch import materialize, tidies_scratch

# Titles are short and most words are rare, so more smoothing would dominate small groups' counts.
SMOOTHING = 0.1


@tidies_scratch
def predict_groups(train: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a classifier on the titles in ``train`` and add ``predicted_group`` to ``products``.

    The model is naive Bayes over case-insensitive title words. It is stored as a table with one
    row per word and one column per group, so it assumes few groups. Titles with no known words
    fall back to the most frequent group.
    """
    group_sizes = dict(train.groupBy("product_group").count().dropna().collect())
    groups = sorted(group_sizes, key=lambda group: (-group_sizes[group], group))
    if not groups:
        return products.withColumn("predicted_group", lit(None).cast("string"))
    columns = {f"group_{index}": group for index, group in enumerate(groups)}
    word_counts = materialize(
        _explode_title_words(train)
        .groupBy("word")
        .agg(
            *(
                count_if(col("product_group") == columns[name]).alias(name)
                for name in columns
            )
        )
    )
    totals = word_counts.agg(
        *(F.sum(col(name) + SMOOTHING) for name in columns)
    ).first()

    # Sum as decimals so that scores do not depend on row order.
    scores = array(
        [
            F.sum(log((col(name) + SMOOTHING) / lit(total)).cast("decimal(18, 12)"))
            + math.log(group_sizes[group])
            for (name, group), total in zip(columns.items(), totals)
        ]
    )
    best = element_at(
        lit(groups), array_position(scores, array_max(scores)).cast("int")
    )
    predictions = materialize(
        _explode_title_words(products.select("title").distinct())
        .join(word_counts, "word")
        .groupBy("title")
        .agg(best.alias("predicted_group"))
    )
    classified = products.join(predictions, "title", "left").fillna(
        groups[0], ["predicted_group"]
    )
    return classified.select(*products.columns, "predicted_group")


def _explode_title_words(products: DataFrame) -> DataFrame:
    # Lowercase then uppercase so that sharp s (U+00DF) matches 'SS'. The calls are kept apart
    # because Spark would optimize one away if they were directly nested.
    words = transform(split(lower("title"), r"(?U)\W+"), upper)
    return products.withColumn("word", explode(array_distinct(array_remove(words, ""))))

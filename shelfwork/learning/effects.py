"""Additive effects models for predicting review ratings and helpfulness."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from shelfwork.functions.measures import clamp, zero_if_null
from shelfwork.operators.totals import total
from shelfwork.storage.scratch import materialize

# Factors in fitting order, each with the pseudo-count that shrinks its effects towards zero.
# Less informative factors need stronger regularization.
RATING_FACTORS = {"asin": 3, "customer_id": 3}
HELPFULNESS_FACTORS = {"rating": 5, "product_group": 200, "customer_id": 2}


@dataclass(frozen=True)
class EffectsModel:
    """A global mean plus an effect per factor level. Effects are DataFrames of any size."""

    mean: float
    effects: Mapping[str, DataFrame]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Null or unseen factor levels contribute zero."""
        df = df.withColumn("prediction", lit(self.mean))
        for factor, effects in self.effects.items():
            df = (
                df.join(effects, factor, "left")
                .withColumn("prediction", col("prediction") + zero_if_null("effect"))
                .drop("effect")
            )
        return df


def fit_effects(
    df: DataFrame, label_col: str, factors: Mapping[str, float], default: float
) -> EffectsModel:
    """Fit each factor in turn to the residuals of the preceding factors.

    If ``df`` is empty, the model always predicts ``default``.
    """
    mean = total(df, f"avg({label_col})")
    model = EffectsModel(default if mean is None else mean, {})
    for factor, pseudo_count in factors.items():
        effect = expr(
            f"sum({label_col} - prediction) / (count(*) + {pseudo_count}) AS effect"
        )
        effects = materialize(model.predict(df).groupBy(factor).agg(effect))
        model = EffectsModel(model.mean, {**model.effects, factor: effects})
    return model


def predict_holdout_ratings(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Train on reviews before ``cutoff`` and predict ratings for those on or after it."""
    valid_df = reviews.dropna(subset=list(RATING_FACTORS)).filter(
        "rating BETWEEN 1 AND 5"
    )
    train, test = _split_by_cutoff(valid_df, cutoff)
    model = fit_effects(train, "rating", RATING_FACTORS, default=3.0)
    prediction = clamp(col("prediction"), 1.0, 5.0).alias("predicted_rating")
    return model.predict(test).select("review_id", "rating", prediction)


def predict_holdout_helpfulness(
    reviews: DataFrame, products: DataFrame, cutoff: date, min_votes: int = 5
) -> DataFrame:
    """Train on reviews before ``cutoff`` and predict the helpful-vote share from then on."""
    valid_df = (
        reviews.filter(f"votes >= {min_votes} AND helpful BETWEEN 0 AND votes")
        .withColumn("helpful_share", expr("helpful / votes"))
        .join(products.select("asin", "product_group"), "asin", "left")
    )
    train, test = _split_by_cutoff(
        materialize(valid_df.drop("asin", "votes", "helpful")), cutoff
    )
    model = fit_effects(train, "helpful_share", HELPFULNESS_FACTORS, default=0.5)
    prediction = clamp(col("prediction"), 0.0, 1.0).alias("predicted_share")
    return model.predict(test).select("review_id", "helpful_share", prediction)


def _split_by_cutoff(reviews: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("review_date") < cutoff
    return reviews.filter(is_before_cutoff), reviews.filter(~is_before_cutoff)

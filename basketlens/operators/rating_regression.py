"""Fit a taste axis by regression on many ratings, instead of on a few anchor word pairs."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions import vectors
from basketlens.operators.ranking import with_position
from basketlens.sources.scratch import materialize

# Ridge penalty, as an equivalent number of training words. It only matters for small training sets.
_PRIOR_WORDS = 0.5


def predict_ratings(
    words: DataFrame, ratings: DataFrame, holdout_interval: int = 5
) -> DataFrame:
    """Compute each word's ``predicted`` rating by ridge regression on its ``vector``.

    One in every ``holdout_interval`` rated words, in lexicographic order, is flagged ``held_out``
    and excluded from training so that it can be used for evaluation.
    """
    word_ratings = words.join(ratings, "word", "left").selectExpr(
        "word", "vector", "rating", "rating IS NOT NULL AS rated", "1 AS one"
    )
    is_held_out = F.expr(f"rated AND (position + 1) % {holdout_interval} = 0")
    split_df = materialize(
        with_position(word_ratings, ["rated"], ["word"], "one").withColumn(
            "held_out", is_held_out
        )
    )
    train_df = split_df.filter("rated AND NOT held_out").select(
        array_to_vector(F.col("vector")).alias("features"),
        F.col("rating").cast("double").alias("label"),
    )
    prediction = F.lit(0.0)
    if num_examples := train_df.count():
        ridge = LinearRegression(
            regParam=_PRIOR_WORDS / num_examples, standardization=False
        )
        model = ridge.fit(train_df)
        raw_prediction = (
            vectors.dot("vector", vectors.constant(model.coefficients.toArray()))
            + model.intercept
        )
        prediction = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw_prediction))
    return split_df.select("word", "rating", "held_out", prediction.alias("predicted"))

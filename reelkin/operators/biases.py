"""Baseline model that separates user rating bias from movie bias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.joins import skew_join
from reelkin.runtime.scratch import materialize


def fit_biases(
    ratings: DataFrame, iterations: int = 10, shrinkage: float = 10.0
) -> DataFrame:
    """Alternately fit movie and user biases around the global mean, starting from user biases of 0.

    Each bias is the sum of the residuals after subtracting the mean and the other side's bias, divided
    by ``n + shrinkage``. The result has ``side``, ``entity_id``, ``n_ratings`` and ``bias``.

    Args:
        ratings: one valid row per user and movie. Should be cheap to scan repeatedly.
    """
    if iterations < 1:
        raise ValueError("iterations must be positive")
    global_mean = ratings.agg(F.avg("rating")).first()[0] or 0.0

    def fit_side(side: str, with_bias: DataFrame) -> DataFrame:
        bias = F.sum(F.col("rating") - global_mean - F.col("bias")) / (
            F.count("*") + shrinkage
        )
        return materialize(
            with_bias.groupBy(f"{side}_id").agg(
                F.count("*").alias("n_ratings"), bias.alias("bias")
            )
        )

    with_bias = ratings.withColumn("bias", F.lit(0.0))
    for _ in range(iterations):
        movie_biases = fit_side("movie", with_bias)
        user_biases = fit_side(
            "user", skew_join(ratings, movie_biases.drop("n_ratings"), "movie_id")
        )
        with_bias = skew_join(ratings, user_biases.drop("n_ratings"), "user_id")

    def label_side(side: str, biases: DataFrame) -> DataFrame:
        return biases.select(
            F.lit(side).alias("side"),
            F.col(f"{side}_id").alias("entity_id"),
            "n_ratings",
            "bias",
        )

    return label_side("user", user_biases).unionByName(
        label_side("movie", movie_biases)
    )

"""Per-user prediction error metrics and summary statistics across users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.functions.ratings import pct_error, signed_error, squared_error
from reelkin.functions.rounding import round9
from reelkin.operators.grids import complete
from reelkin.operators.joins import skew_join
from reelkin.operators.ranking import add_row_numbers
from reelkin.operators.ratings import RATING_KEY

METRICS = ("rmse", "mape")


def error_terms(scored: DataFrame) -> DataFrame:
    """Compute the signed, squared and percentage error of each ``score`` against its ``rating``."""
    return scored.select(
        *RATING_KEY,
        "rating",
        "score",
        round9(signed_error()).alias("signed_error"),
        round9(squared_error()).alias("squared_error"),
        round9(pct_error()).alias("pct_error"),
    )


def user_errors(
    scored: DataFrame, group_cols: Sequence[str] = (), **extra_aggs
) -> DataFrame:
    """Compute each user's unweighted RMSE and MAPE, plus any named aggregates in ``extra_aggs``."""
    return scored.groupBy(*group_cols, "user_id").agg(
        F.count("*").alias("n_scored"),
        round9(F.sqrt(F.avg(squared_error()))).alias("rmse"),
        round9(F.avg(pct_error())).alias("mape"),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )


def pool_errors(scored_profiles: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute each user's in-sample RMSE and MAPE over their candidate pool.

    Each profile movie is weighted by 1 plus its number of rows in the user's ``candidates``, while the
    denominator remains the profile size. The ``_once`` metrics are unweighted. The affinities come from
    the same profile, so all four metrics measure goodness of fit rather than predictive accuracy.

    Candidates are collected into one array per user, bounded by the quotas, and joined to the scored profiles.
    """
    candidate_lists = candidates.groupBy("user_id").agg(
        F.collect_list("movie_id").alias("proposed")
    )
    n_occurrences = F.array_size("proposed") - F.array_size(
        F.array_remove("proposed", F.col("movie_id"))
    )
    weight = 1 + F.coalesce(n_occurrences, F.lit(0))
    n_profile = F.count("*")
    return (
        scored_profiles.join(candidate_lists, "user_id", "left")
        .groupBy("user_id")
        .agg(
            n_profile.alias("n_profile"),
            F.sum(weight).alias("n_terms"),
            round9(F.sqrt(F.sum(weight * squared_error()) / n_profile)).alias("rmse"),
            round9(F.sum(weight * pct_error()) / n_profile).alias("mape"),
            round9(F.sqrt(F.sum(squared_error()) / n_profile)).alias("rmse_once"),
            round9(F.sum(pct_error()) / n_profile).alias("mape_once"),
        )
    )


def summarise_errors(errors: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the user count and the mean and exact median of RMSE and MAPE for each group.

    Spark's built-in ``median`` collects all of a group's values in one task. To avoid that, row numbers
    are assigned across sorted slices and the middle one or two values are averaged.
    """
    values = errors.unpivot([*group_cols, "user_id"], list(METRICS), "metric", "value")
    is_median_row = (2 * F.col("position") - F.col("group_size")).between(0, 2)
    aggs = []
    for metric in METRICS:
        value = F.when(F.col("metric") == metric, F.col("value"))
        aggs += [
            F.avg(value).alias(f"mean_{metric}"),
            F.avg(F.when(is_median_row, value)).alias(f"median_{metric}"),
        ]
    return (
        add_row_numbers(values, [*group_cols, "metric"], ["value", "user_id"])
        .groupBy(*group_cols)
        .agg(F.count_if(F.col("metric") == METRICS[0]).alias("n_users"), *aggs)
    )


def summarise_cohorts(
    errors: DataFrame, members: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Apply ``summarise_errors`` to the ``members`` of each cohort, including empty cohorts."""
    summary = summarise_errors(skew_join(members, errors, "user_id"), ["cohort_id"])
    return (
        cohorts.select("cohort_id")
        .join(summary, "cohort_id", "left")
        .fillna(0, ["n_users"])
    )


def error_quantiles(
    row_errors: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles of per-user RMSE and MAPE from ``error_terms`` output, using a mergeable sketch.

    Each estimate is an actual user's value, with a rank error of at most ``n_users / accuracy``.
    """
    per_user = row_errors.groupBy("user_id").agg(
        F.sqrt(F.avg("squared_error")).alias("rmse"), F.avg("pct_error").alias("mape")
    )
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    quantiles = (
        per_user.unpivot([], list(METRICS), "metric", "value")
        .groupBy("metric")
        .agg(
            F.count("*").alias("n_users"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select(
            "metric",
            "n_users",
            F.explode("estimates").alias("percentile_no", "estimate"),
        )
    )
    return complete(quantiles, ["n_users"], metric=METRICS, percentile_no=percentiles)


def confusion_table(scored: DataFrame) -> DataFrame:
    """Count each pair of actual rating and coarse score (``stars``), with its share of that rating's total."""
    counts = scored.groupBy("rating", F.col("score").alias("stars")).agg(
        F.count("*").alias("n_pairs")
    )
    return counts.withColumn(
        "rating_share",
        F.col("n_pairs") / F.sum("n_pairs").over(Window.partitionBy("rating")),
    )

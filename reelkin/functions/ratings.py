"""Column expressions for ratings: validation, recency, deviations and error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid rating values: 0.5 to 5 in half-star increments.
STAR_SCALE = tuple(half_stars / 2 for half_stars in range(1, 11))


def is_valid() -> Column:
    """Check that both ids are non-null and the rating is in ``STAR_SCALE``. Supports Parquet predicate pushdown."""
    return (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("rating").isin(*STAR_SCALE)
    )


def invalid_reason() -> Column:
    """Return the reason a row fails validation, or null if it is valid."""
    return (
        F.when(F.col("user_id").isNull() | F.col("movie_id").isNull(), "null_id")
        .when(F.col("rating").isNull(), "null_rating")
        .when(~F.col("rating").isin(*STAR_SCALE), "off_scale")
    )


def recency_key(ts_col: str = "ts", rating_col: str = "rating") -> Column:
    """Build a sort key for a user's latest rating of a movie. Null timestamps are oldest; higher ratings win ties."""
    return F.struct(F.col(ts_col).alias("ts"), F.col(rating_col).alias("rating"))


def deviation() -> Column:
    """Return the rating minus the user's mean rating."""
    return F.col("rating") - F.col("mean_rating")


def pct_deviation() -> Column:
    """Return the rating's deviation as a percentage of the user's mean, or null if the mean is 0."""
    return F.try_divide(100 * deviation(), F.col("mean_rating"))


def cosine_from_sums(
    dot_product: Column, left_sum_sq: Column, right_sum_sq: Column
) -> Column:
    """Compute cosine similarity from the dot product and sums of squares. Return 0 if either vector is all zeros."""
    return F.coalesce(
        F.try_divide(dot_product, F.sqrt(left_sum_sq) * F.sqrt(right_sum_sq)),
        F.lit(0.0),
    )


def signed_error(prediction_col: str = "score") -> Column:
    """Return the prediction minus the actual rating."""
    return F.col(prediction_col) - F.col("rating")


def squared_error(prediction_col: str = "score") -> Column:
    """Return the squared prediction error."""
    return signed_error(prediction_col) * signed_error(prediction_col)


def pct_error(prediction_col: str = "score") -> Column:
    """Return the absolute error as a percentage of the actual rating, or null if that rating is 0."""
    return F.try_divide(100 * F.abs(signed_error(prediction_col)), F.col("rating"))

"""SQL views for ad hoc analysis of the cleaned data."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from reelkin.functions.genres import genre_list
from reelkin.operators.joins import skew_join
from reelkin.operators.ratings import RatingMatrix


def register_views(matrix: RatingMatrix, movies: DataFrame) -> None:
    """Register the following temporary views in the session.

    * ``current_ratings``: ``user_id``, ``movie_id``, ``rating``
    * ``user_means``: ``user_id``, ``n_ratings``, ``rating_sum``, ``mean_rating``
    * ``catalogue``: ``movie_id``, ``title``, ``genres`` and the split ``genre_list``
    * ``rated_movies``: all three joined, with skew handling for very active users and popular movies
    """
    catalogue = movies.withColumn("genre_list", genre_list())
    views = {
        "current_ratings": matrix.ratings,
        "user_means": matrix.means,
        "catalogue": catalogue,
        "rated_movies": skew_join(
            matrix.with_means(matrix.ratings),
            catalogue,
            "movie_id",
            skew_of=matrix.ratings,
        ),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)


def run_sql(
    matrix: RatingMatrix,
    movies: DataFrame,
    query: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL query over the views. ``:name`` markers are bound to ``parameters``, never interpolated."""
    register_views(matrix, movies)
    return matrix.spark.sql(query, args=dict(parameters or {}))

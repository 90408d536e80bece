"""Queries for user rating histories, mean ratings and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.catalogue import with_details
from reelkin.operators.cohorts import assign_cohorts
from reelkin.operators.joins import filter_by_users
from reelkin.operators.ratings import (
    RATING_KEY,
    current_ratings,
    build_rating_vectors,
    user_means,
    build_vector_segments,
)
from reelkin.plans.exports import export_means
from reelkin.plans.ingest import measure_deviations
from reelkin.plans.refresh import refresh_means
from reelkin.queries.definitions import (
    CENTRED,
    CURRENT_RATINGS,
    IS_VALID,
    LATEST_VALID,
    COMBINED_RATINGS,
)
from reelkin.queries.folder import DataFolder


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all current ratings of catalogue movies, with each movie's title and genres."""
    data = DataFolder(spark, data_dir)
    rating_log = data.read("ratings")
    return with_details(
        current_ratings(rating_log).select(*RATING_KEY, "rating"),
        data.read("movies"),
        skew_of=rating_log,
    )


RATING_HISTORY_SQL = f"""
WITH {CURRENT_RATINGS} SELECT user_id, movie_id, rating, title, genres FROM rated JOIN movies USING (movie_id)
"""


def requested_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current (user, movie, rating) rows for users with at least one request."""
    data = DataFolder(spark, data_dir)
    requesters = data.read("rec_requests").select("user_id").distinct()
    return current_ratings(filter_by_users(data.read("ratings"), requesters)).select(
        *RATING_KEY, "rating"
    )


REQUESTERS_RATINGS_SQL = f"""
WITH {CURRENT_RATINGS} SELECT user_id, movie_id, rating FROM rated SEMI JOIN rec_requests USING (user_id)
"""


def cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raters in each cohort's user ID range, with their rating count and mean."""
    data = DataFolder(spark, data_dir)
    means = user_means(current_ratings(data.read("ratings")))
    return assign_cohorts(means.drop("rating_sum"), data.read("cohorts"))


COHORT_MEMBERS_SQL = f"""
WITH {CURRENT_RATINGS}, {CENTRED}
SELECT cohort_id, means.* FROM cohorts JOIN means ON user_id BETWEEN first_user_id AND last_user_id
"""


def user_means_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's mean rating to CSV and read the result back."""
    data = DataFolder(spark, data_dir)
    return export_means(spark, data.path("ratings"), data.output)


USER_MEANS_SQL = (
    f"WITH {CURRENT_RATINGS}, {CENTRED} SELECT user_id, mean_rating FROM means"
)


def user_means_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored rating count and mean of each user in the new batch, returning old and new values."""
    data = DataFolder(spark, data_dir)
    return refresh_means(
        spark, data.path("ratings"), data.path("new_ratings"), data.output
    )


MEANS_BEFORE_AND_AFTER_SQL = f"""
SELECT user_id, coalesce(o.n_ratings, 0) AS old_count, o.mean_rating AS old_mean,
       n.n_ratings AS new_count, n.mean_rating AS new_mean
FROM (WITH {COMBINED_RATINGS}, {CENTRED} FROM means) n LEFT JOIN (WITH {CURRENT_RATINGS}, {CENTRED} FROM means) o USING (user_id)
WHERE user_id IN (SELECT user_id FROM new_ratings WHERE {IS_VALID})
"""


def new_rating_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each incoming rating's deviation from the user's stored mean, or the default mean for new users."""
    data = DataFolder(spark, data_dir)
    data.store.table("user_means").replace(
        user_means(current_ratings(data.read("ratings")))
    )
    return measure_deviations(spark, data.path("new_ratings"), data.output, data.output)


NEW_RATING_DEVIATIONS_SQL = f"""
WITH {CURRENT_RATINGS}, {CENTRED}, incoming AS (
    SELECT user_id, movie_id, rating, coalesce(means.mean_rating, 1) AS mean_rating, n_ratings IS NULL AS is_default
    FROM (FROM new_ratings {LATEST_VALID}) LEFT JOIN means USING (user_id)
)
SELECT *, round(rating - mean_rating, 9) AS deviation,
       round(100 * (rating - mean_rating) / mean_rating, 9) AS pct_deviation
FROM incoming
"""


def user_rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ratings as a single sparse vector."""
    return build_rating_vectors(
        current_ratings(DataFolder(spark, data_dir).read("ratings"))
    )


RATING_VECTORS_SQL = f"""
WITH {CURRENT_RATINGS}
SELECT user_id, count(*) AS n_ratings, list(movie_id ORDER BY movie_id) AS movie_ids,
       list(rating ORDER BY movie_id) AS rating_values
FROM rated GROUP BY user_id
"""


def user_rating_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's sparse vector into numbered segments of 1,000 ratings to support histories of any size."""
    return build_vector_segments(
        current_ratings(DataFolder(spark, data_dir).read("ratings"))
    )


VECTOR_SEGMENTS_SQL = f"""
WITH {CURRENT_RATINGS}
SELECT user_id, ((place - 1) // 1000 + 1)::INT AS segment_no, count(*) AS n_ratings,
       list(movie_id ORDER BY movie_id) AS movie_ids, list(rating ORDER BY movie_id) AS rating_values
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY movie_id) AS place FROM rated)
GROUP BY user_id, segment_no
"""

"""Ingestion, validation and upsert queries for ratings and the movie catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.plans import ingest
from reelkin.queries.definitions import (
    IS_VALID,
    LATEST_VALID,
    IS_ON_SCALE,
    PARSED_MOVIES,
    PARSED_RATINGS,
    COMBINED_RATINGS,
)
from reelkin.queries.folder import DataFolder


def ratings_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating CSV lines and return each line's parse status, with typed fields for valid lines."""
    data = DataFolder(spark, data_dir)
    return ingest.ingest_ratings(spark, data.path("rating_lines"), data.output)


RATING_LINE_STATUSES_SQL = f"""
WITH {PARSED_RATINGS}
SELECT line_id, status, user_id, movie_id, rating, ts FROM parsed_ratings WHERE status <> 'skipped'
"""


def movies_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest catalogue CSV lines and return each line's parse status, with unquoted fields for valid lines."""
    data = DataFolder(spark, data_dir)
    return ingest.ingest_movies(spark, data.path("movie_lines"), data.output)


MOVIE_LINE_STATUSES_SQL = f"WITH {PARSED_MOVIES} SELECT * FROM parsed_movies"


def ratings_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the rating log for modelling, keeping the latest valid rating per user and movie."""
    data = DataFolder(spark, data_dir)
    return ingest.reduce_ratings(spark, data.path("ratings"), data.output)


CURRENT_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, ts, count(*) OVER (PARTITION BY user_id, movie_id) AS n_rows
FROM ratings {LATEST_VALID}
"""


def ratings_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rating log rows by validation outcome: invalid, duplicate, superseded, unknown movie or valid."""
    data = DataFolder(spark, data_dir)
    return ingest.validate_ratings(
        spark, data.path("ratings"), data.path("movies"), data.output
    )


ROW_OUTCOMES_SQL = f"""
WITH classified AS (
    SELECT user_id,
           CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'null_id'
                WHEN rating IS NULL THEN 'null_rating'
                WHEN NOT {IS_ON_SCALE} THEN 'off_scale'
                WHEN row_number() OVER (PARTITION BY user_id, movie_id, rating, ts) > 1 THEN 'repeat'
                WHEN rank() OVER (PARTITION BY user_id, movie_id, {IS_VALID}
                                  ORDER BY ts DESC NULLS LAST, rating DESC) > 1 THEN 'superseded'
                WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
                ELSE 'ok' END AS fate
    FROM ratings
)
SELECT outcome, count(fate) AS n_rows, count(DISTINCT user_id) AS n_users
FROM unnest(['null_id', 'null_rating', 'off_scale', 'repeat', 'superseded', 'unknown_movie', 'ok']) o(outcome)
LEFT JOIN classified ON fate = outcome GROUP BY outcome
"""


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new batch into the stored ratings and return each rating with its merge action."""
    data = DataFolder(spark, data_dir)
    return ingest.merge_ratings(
        spark, data.path("ratings"), data.path("new_ratings"), data.output
    )


MERGED_RATINGS_SQL = f"""
WITH {COMBINED_RATINGS}, earlier AS (FROM ratings {LATEST_VALID})
SELECT user_id, movie_id, r.rating, r.ts,
       CASE WHEN e.rating IS NULL THEN 'inserted'
            WHEN e.rating <> r.rating OR e.ts IS DISTINCT FROM r.ts THEN 'updated' ELSE 'unchanged' END AS action
FROM rated r LEFT JOIN earlier e USING (user_id, movie_id)
"""


def movies_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming movies into the stored catalogue and return each movie with its merge action."""
    data = DataFolder(spark, data_dir)
    return ingest.merge_movies(
        spark, data.path("movies"), data.path("movie_lines"), data.output
    )


MERGED_MOVIES_SQL = f"""
WITH {PARSED_MOVIES}
SELECT d.*, CASE WHEN m.movie_id IS NULL THEN 'inserted'
                 WHEN d.title IS DISTINCT FROM m.title OR d.genres IS DISTINCT FROM m.genres THEN 'updated'
                 ELSE 'unchanged' END AS action
FROM delivered d LEFT JOIN movies m ON d.movie_id = m.movie_id
UNION ALL
SELECT movie_id, title, genres, 'unchanged' FROM movies ANTI JOIN delivered USING (movie_id)
"""

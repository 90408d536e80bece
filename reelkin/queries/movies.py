"""Movie catalogue queries: lookups, genres, tags, statistics and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import charts
from reelkin.operators.catalogue import explode_genres, top_tags, with_details
from reelkin.operators.ratings import current_ratings
from reelkin.operators.similarity import find_nearest_movies
from reelkin.queries.definitions import (
    CATALOGUE,
    CENTRED,
    COSINE,
    CURRENT_RATINGS,
    MOVIE_STATS,
)
from reelkin.queries.folder import DataFolder
from reelkin.sources.views import run_sql


def requested_movie_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct request to its movie's title and genres."""
    data = DataFolder(spark, data_dir)
    requests = data.read("rec_requests").drop("requested_at")
    return with_details(requests.distinct(), data.read("movies"), skew_of=requests)


REQUESTED_MOVIE_DETAILS_SQL = """
SELECT DISTINCT request_id, user_id, movie_id, title, genres FROM rec_requests JOIN movies USING (movie_id)
"""


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each movie's genre list into one row per entry, with its position."""
    return explode_genres(DataFolder(spark, data_dir).read("movies"))


GENRE_ENTRIES_SQL = f"WITH {CATALOGUE} SELECT * FROM genre_entries"

# An ad hoc Spark SQL query over the views in ``sources.views``.
GENRE_SUMMARY_SPARK_QUERY = """
SELECT genre, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(r.rating) AS mean_rating, round(avg(r.rating - r.mean_rating), :decimals) AS mean_deviation
FROM rated_movies r LATERAL VIEW explode(array_distinct(genre_list)) AS genre
GROUP BY genre
"""


def genre_summary_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by genre using Spark SQL over the named views."""
    data = DataFolder(spark, data_dir)
    return run_sql(
        data.matrix(), data.read("movies"), GENRE_SUMMARY_SPARK_QUERY, {"decimals": 9}
    )


GENRE_SUMMARY_SQL = f"""
WITH {CURRENT_RATINGS}, {CENTRED}, {CATALOGUE}
SELECT genre, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating, round(avg(d), 9) AS mean_deviation
FROM centred JOIN distinct_genres USING (movie_id) GROUP BY genre
"""


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's rating count and approximate distinct user count, per year and overall."""
    data = DataFolder(spark, data_dir)
    return charts.genre_audiences(
        current_ratings(data.read("ratings")), data.read("movies")
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue movie's rating count, mean, median and lift over all its raters."""
    data = DataFolder(spark, data_dir)
    stats = charts.movie_stats(data.matrix(), data.read("movies"))
    return stats.select(
        "movie_id", "title", "n_ratings", "mean_rating", "median_rating", "lift"
    )


MOVIE_STATS_SQL = (
    f"WITH {CURRENT_RATINGS}, {CENTRED}, {MOVIE_STATS} SELECT * FROM movie_stats"
)


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 movies per genre by lift, among those with positive lift and at least ten ratings."""
    data = DataFolder(spark, data_dir)
    return charts.genre_charts(
        charts.well_liked(charts.movie_stats(data.matrix(), data.read("movies")))
    )


GENRE_CHARTS_SQL = f"""
WITH {CURRENT_RATINGS}, {CENTRED}, {CATALOGUE}, {MOVIE_STATS}
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY lift DESC, movie_id)::INT AS rank,
       movie_id, title, n_ratings, lift
FROM well_liked JOIN distinct_genres USING (movie_id) QUALIFY rank <= 20
"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten nearest neighbours by rating similarity, requiring at least three common raters."""
    return find_nearest_movies(DataFolder(spark, data_dir).matrix())


NEAREST_MOVIES_SQL = f"""
WITH {CURRENT_RATINGS}, {CENTRED}, movie_pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, {COSINE} AS similarity, count(*) AS n_common
    FROM centred a JOIN centred b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id)::INT AS rank,
       other_movie_id, similarity, n_common
FROM movie_pairs WHERE n_common >= 3 AND similarity > 0 QUALIFY rank <= 10
"""


def movie_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five tags for each catalogue movie by distinct user count."""
    data = DataFolder(spark, data_dir)
    return top_tags(data.read("movie_tags"), data.read("movies"))


# DuckDB lowercases per character, so handle Unicode's two special cases explicitly: dotted I and final sigma.
TOP_TAGS_SQL = r"""
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY count(DISTINCT user_id) DESC, tag)::INT AS rank,
       tag, count(DISTINCT user_id) AS n_users
FROM (
    SELECT user_id, movie_id, regexp_replace(trim(tag_text, ' '), ' +', ' ', 'g') AS tidied,
           lower(regexp_replace(replace(tidied, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS tag
    FROM movie_tags SEMI JOIN movies USING (movie_id)
)
WHERE user_id IS NOT NULL AND tag <> '' GROUP BY movie_id, tag QUALIFY rank <= 5
"""

"""Queries for user profiles, affinities and content-based rating predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.ratings import pct_deviation
from reelkin.functions.rounding import round9
from reelkin.operators import taste
from reelkin.operators.catalogue import top_tags
from reelkin.operators.errors import confusion_table, error_quantiles, error_terms
from reelkin.operators.ratings import RATING_KEY
from reelkin.plans.audiences import find_audiences
from reelkin.plans.segments import segment_users
from reelkin.queries.definitions import CURRENT_RATINGS, GENRE_MODEL, SCORES
from reelkin.queries.folder import DataFolder
from reelkin.queries.movies import TOP_TAGS_SQL
from reelkin.settings import HybridSettings, Scoring


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's profile: up to 30 rated movies used to compute their affinities."""
    data = DataFolder(spark, data_dir)
    profiles = taste.select_profiles(data.matrix(), data.read("movies"))
    return profiles.select(
        *RATING_KEY, "rank", "rating", round9(pct_deviation()).alias("pct_deviation")
    )


PROFILES_SQL = f"""
WITH {CURRENT_RATINGS}, {GENRE_MODEL} SELECT user_id, movie_id, rank, rating, round(pct, 9) AS pct_deviation FROM profiles
"""


def genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's average percentage deviation from their mean rating, per genre."""
    data = DataFolder(spark, data_dir)
    movies = data.read("movies")
    affinities = taste.genre_affinities(
        taste.select_profiles(data.matrix(), movies), movies
    )
    return affinities.withColumn("affinity", round9(F.col("affinity")))


GENRE_AFFINITIES_SQL = f"""
WITH {CURRENT_RATINGS}, {GENRE_MODEL} SELECT user_id, genre, round(affinity, 9) AS affinity, n_entries FROM affinities
"""


def tag_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's average percentage deviation from their mean rating, per top movie tag."""
    data = DataFolder(spark, data_dir)
    movies = data.read("movies")
    tags = top_tags(data.read("movie_tags"), movies)
    affinities = taste.compute_tag_affinities(
        taste.select_profiles(data.matrix(), movies), tags
    )
    return affinities.withColumn(
        "affinity", round9(F.col("affinity"))
    ).withColumnRenamed("n_entries", "n_movies")


TAG_AFFINITIES_SQL = f"""
WITH {CURRENT_RATINGS}, {GENRE_MODEL}, top_tags AS ({TOP_TAGS_SQL})
SELECT user_id, tag, round(avg(pct), 9) AS affinity, count(*) AS n_movies
FROM profiles JOIN top_tags USING (movie_id) GROUP BY user_id, tag
"""


def genre_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating from genre affinities for each requested pair with a known user and movie."""
    data = DataFolder(spark, data_dir)
    movies = data.read("movies")
    requests = data.read("rec_requests")
    tastes = taste.learn_tastes(data.matrix(), movies)
    return taste.score_pairs(
        requests.select(RATING_KEY).distinct(), tastes, movies, skew_of=requests
    )


REQUESTED_SCORES_SQL = f"""
WITH {CURRENT_RATINGS}, {GENRE_MODEL}, asked AS (FROM rec_requests), {SCORES} SELECT * EXCLUDE (stars) FROM scores
"""


def new_movie_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users for each movie with no ratings, ranked by genre score lift over their mean rating."""
    data = DataFolder(spark, data_dir)
    return find_audiences(spark, data.path("ratings"), data.path("movies"), data.output)


FIRST_AUDIENCES_SQL = f"""
WITH {CURRENT_RATINGS}, {GENRE_MODEL},
asked AS (SELECT user_id, movie_id FROM means, (FROM movies ANTI JOIN rated USING (movie_id))), {SCORES}
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY lift DESC, user_id)::INT AS rank,
       user_id, score, lift
FROM (SELECT *, round(100 * (score - mean_rating) / mean_rating, 9) AS lift FROM scores JOIN means USING (user_id))
WHERE lift > 0 QUALIFY rank <= 20
"""


def profile_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors between each profile movie's genre score and its actual rating."""
    return error_terms(DataFolder(spark, data_dir).recommender().scored_profiles())


PROFILE_ERROR_TERMS_SQL = f"""
WITH {CURRENT_RATINGS}, {GENRE_MODEL}, asked AS (FROM profiles), {SCORES}
SELECT user_id, movie_id, rating, score, round(score - rating, 9) AS signed_error,
       round(pow(score - rating, 2), 9) AS squared_error, round(100 * abs(score - rating) / rating, 9) AS pct_error
FROM profiles JOIN scores USING (user_id, movie_id)
"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of per-user in-sample RMSE and MAPE using a quantile sketch."""
    return error_quantiles(profile_prediction_errors(spark, data_dir))


def half_star_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of actual ratings against genre scores rounded to half stars, as shown to users."""
    recommender = DataFolder(spark, data_dir).recommender(
        HybridSettings(scoring=Scoring(step=0.5))
    )
    return confusion_table(recommender.scored_profiles())


HALF_STAR_CONFUSION_SQL = f"""
WITH {CURRENT_RATINGS}, {GENRE_MODEL}, asked AS (FROM profiles), {SCORES}
SELECT rating, stars, count(*) AS n_pairs, count(*) / sum(count(*)) OVER (PARTITION BY rating) AS rating_share
FROM profiles JOIN scores USING (user_id, movie_id) GROUP BY rating, stars
"""


def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by genre affinity and return each user's segment and centroid distance."""
    data = DataFolder(spark, data_dir)
    return segment_users(spark, data.path("ratings"), data.path("movies"), data.output)

"""Cold-start job that finds an initial audience for unrated movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.audiences import best_audiences, unrated_movies
from reelkin.operators.ratings import RatingMatrix
from reelkin.operators.taste import learn_tastes
from reelkin.settings import Scoring
from reelkin.sources.inputs import read_movies, read_ratings
from reelkin.sources.store import Store


def find_audiences(
    spark: SparkSession,
    ratings: str,
    movies: str,
    output: str,
    scoring: Scoring = Scoring(),
    n: int = 20,
) -> DataFrame:
    """Write the top ``n`` users by genre score for each unrated movie to ``audiences``.

    The neighbour and factor models cannot recommend unrated movies, so only genres are used.
    """
    catalogue = read_movies(spark, movies)
    matrix = RatingMatrix.from_log(read_ratings(spark, ratings))
    audiences = best_audiences(
        unrated_movies(catalogue, matrix.ratings),
        learn_tastes(matrix, catalogue),
        scoring,
        n,
    )
    return Store(spark, output).table("audiences").replace(audiences)

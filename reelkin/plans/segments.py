"""User segmentation job based on genre affinity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.rounding import round9
from reelkin.operators.ratings import RatingMatrix
from reelkin.operators.segments import (
    assign_segments,
    compute_centroid_distances,
    segment_centres,
)
from reelkin.operators.taste import genre_affinities, select_profiles
from reelkin.runtime.scratch import materialize
from reelkin.sources.inputs import read_movies, read_ratings
from reelkin.sources.store import Store


def segment_users(
    spark: SparkSession, ratings: str, movies: str, output: str, n_segments: int = 8
) -> DataFrame:
    """Cluster users by genre affinity; write ``segment_centres`` (by genre name) and ``segments`` (by user)."""
    catalogue = read_movies(spark, movies)
    store = Store(spark, output)
    profiles = select_profiles(
        RatingMatrix.from_log(read_ratings(spark, ratings)), catalogue
    )
    affinities = materialize(
        genre_affinities(profiles, catalogue).withColumn(
            "affinity", round9(F.col("affinity"))
        )
    )
    segments = assign_segments(affinities, n_segments)
    centroids = store.table("segment_centres").replace(
        segment_centres(affinities, segments)
    )
    return store.table("segments").replace(
        compute_centroid_distances(affinities, segments, centroids)
    )

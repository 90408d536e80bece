"""CSV import and export jobs for user means and similarities. Export jobs read back and return their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.cohorts import assign_cohorts
from reelkin.operators.ratings import RatingMatrix, current_ratings, user_means
from reelkin.operators.similarity import compute_cohort_similarities
from reelkin.runtime.scratch import materialize
from reelkin.sources import schemas
from reelkin.sources.exports import (
    SELF_SIMILARITY,
    read_matrices,
    read_means_csv,
    write_matrices,
    write_means_csv,
)
from reelkin.sources.inputs import read_input, read_ratings
from reelkin.sources.store import Store


def export_means(spark: SparkSession, ratings: str, output: str) -> DataFrame:
    """Write every user's mean rating to ``user_means_csv``."""
    files = Store(spark, output).files("user_means_csv")
    write_means_csv(user_means(current_ratings(read_ratings(spark, ratings))), files)
    return read_means_csv(spark, files.current_folder())


def export_matrices(
    spark: SparkSession,
    ratings: str,
    cohorts: str,
    output: str,
    diagonal: float = SELF_SIMILARITY,
) -> DataFrame:
    """Write each cohort's dense similarity matrix to ``similarity_matrices``, computing only within-cohort pairs."""
    ranges = read_input(spark, cohorts, schemas.COHORTS)
    matrix = RatingMatrix.from_log(read_ratings(spark, ratings))
    members = materialize(assign_cohorts(matrix.means.select("user_id"), ranges))
    files = Store(spark, output).files("similarity_matrices")
    write_matrices(
        members, compute_cohort_similarities(matrix, members), files, diagonal
    )
    return read_matrices(spark, files.current_folder())


def import_precomputed(
    spark: SparkSession, means_csv: str, matrix_csv: str, output: str
) -> DataFrame:
    """Import CSV means and matrices into the ``precompute`` output format, and return the ``similarities``.

    The matrices do not record overlap counts or distinguish zero similarity from no overlap, so
    zeros are dropped and ``n_common`` is set to its minimum possible value of 1.
    """
    store = Store(spark, output)
    store.table("user_means").replace(read_means_csv(spark, means_csv))
    pairs = (
        read_matrices(spark, matrix_csv)
        .filter((F.col("user_id") < F.col("other_id")) & (F.col("similarity") != 0))
        .select(
            "user_id", "other_id", F.lit(1).cast("long").alias("n_common"), "similarity"
        )
    )
    return store.table("similarities").replace(pairs.distinct())

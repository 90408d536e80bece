"""Hybrid recommender jobs: candidate generation, recommendation and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.cohorts import assign_cohorts
from reelkin.operators.errors import summarise_cohorts, summarise_errors
from reelkin.plans.neighbourhood import UserRange, load_matrix, select_served_users
from reelkin.plans.recommender import Recommender
from reelkin.runtime.scratch import materialize
from reelkin.settings import DEFAULT_MEAN, HybridSettings
from reelkin.sources import schemas
from reelkin.sources.inputs import read_input, read_movies
from reelkin.sources.reports import (
    write_error_report,
    write_recommendation_report,
    write_summary_report,
)
from reelkin.sources.store import Store


def open_recommender(
    spark: SparkSession,
    ratings: str,
    movies: str,
    settings: HybridSettings = HybridSettings(),
    *,
    new_ratings: str | None = None,
    user_range: UserRange | None = None,
    precomputed: str | None = None,
    default_mean: float = DEFAULT_MEAN,
    model: str | None = None,
    candidates: str | None = None,
) -> Recommender:
    """Create a recommender from the given input paths.

    Args:
        new_ratings: incremental ratings to append to the ratings log.
        user_range: inclusive range of user ids to serve.
        precomputed: output path of ``precompute`` or ``list_similar_users``, to reuse its means and similarities.
        default_mean: fallback mean rating for users missing from the precomputed means.
        model: output path of ``train_model``, to skip training.
        candidates: output path of ``publish_candidates``, to skip candidate generation.
    """
    catalogue = read_movies(spark, movies)
    rule = settings.neighbours
    matrix, similarities = load_matrix(
        spark, ratings, precomputed, rule, user_range, default_mean, new_ratings
    )
    return Recommender(
        matrix,
        catalogue,
        settings,
        users=select_served_users(matrix, user_range),
        similarities=similarities,
        factor_model=None if model is None else Store(spark, model).load_model(),
        candidates=(
            None
            if candidates is None
            else Store(spark, candidates).table("candidates").read()
        ),
    )


def _get_store(recommender: Recommender, output: str) -> Store:
    return Store(recommender.matrix.spark, output)


def publish_candidates(recommender: Recommender, output: str) -> DataFrame:
    """Write each user's ``candidates`` for later scoring."""
    return (
        _get_store(recommender, output)
        .table("candidates")
        .replace(recommender.candidates())
    )


def publish_scores(recommender: Recommender, output: str) -> DataFrame:
    """Write the ranked ``scores`` for each user's full candidate pool."""
    return _get_store(recommender, output).table("scores").replace(recommender.scores())


def _publish_lists(ranked: DataFrame, store: Store) -> DataFrame:
    recommendations = store.table("recommendations").replace(ranked)
    write_recommendation_report(recommendations, store.files("recommendations_report"))
    return recommendations


def publish_recommendations(
    recommender: Recommender, output: str, exclude: str = "profile"
) -> DataFrame:
    """Write the ranked ``recommendations`` table and ``recommendations_report``."""
    return _publish_lists(
        recommender.recommendations(exclude), _get_store(recommender, output)
    )


def recommend_from_stored_run(
    spark: SparkSession,
    ratings: str,
    new_ratings: str,
    movies: str,
    precomputed: str,
    output: str,
    settings: HybridSettings = HybridSettings(),
    default_mean: float = DEFAULT_MEAN,
) -> DataFrame:
    """Like ``publish_recommendations``, but include new ratings without recomputing neighbours.

    Neighbours and means are read from ``precomputed``, which is not modified. Profiles, the neighbours'
    ratings and the factor model include the new ratings. Users missing from the stored run get
    ``default_mean`` and factor candidates only. Each row includes the ``mean_rating`` used for its score.
    """
    recommender = open_recommender(
        spark,
        ratings,
        movies,
        settings,
        new_ratings=new_ratings,
        precomputed=precomputed,
        default_mean=default_mean,
    )
    # Recommendations are capped per user and already partitioned by user, so they have no skew and need no reshuffle.
    ranked = recommender.recommendations().join(recommender.matrix.means, "user_id")
    columns = "user_id", "movie_id", "source", "title", "mean_rating", "score", "rank"
    return _publish_lists(ranked.select(*columns), Store(spark, output))


def publish_user_errors(recommender: Recommender, output: str) -> DataFrame:
    """Write each user's in-sample RMSE and MAPE to ``user_errors`` and ``user_errors_report``."""
    store = _get_store(recommender, output)
    errors = store.table("user_errors").replace(
        recommender.user_errors().drop("rmse_once", "mape_once")
    )
    write_error_report(errors, store.files("user_errors_report"))
    return errors


def publish_evaluation(recommender: Recommender, output: str) -> DataFrame:
    """Run ``publish_user_errors``, then write the mean and median to ``error_summary`` and ``error_summary_report``."""
    store = _get_store(recommender, output)
    summary = store.table("error_summary").replace(
        summarise_errors(publish_user_errors(recommender, output))
    )
    write_summary_report(summary, store.files("error_summary_report"))
    return summary


def evaluate_cohorts(
    spark: SparkSession,
    ratings: str,
    movies: str,
    cohorts: str,
    output: str,
    settings: HybridSettings = HybridSettings(),
    precomputed: str | None = None,
    default_mean: float = DEFAULT_MEAN,
) -> DataFrame:
    """Write an error summary for each id range in ``cohorts`` to ``cohort_errors``, scoring all members in one run."""
    catalogue = read_movies(spark, movies)
    ranges = read_input(spark, cohorts, schemas.COHORTS)
    matrix, similarities = load_matrix(
        spark, ratings, precomputed, settings.neighbours, default_mean=default_mean
    )
    members = materialize(assign_cohorts(matrix.means.select("user_id"), ranges))
    users = members.select("user_id").distinct()
    errors = Recommender(
        matrix, catalogue, settings, users=users, similarities=similarities
    ).user_errors()
    return (
        Store(spark, output)
        .table("cohort_errors")
        .replace(summarise_cohorts(materialize(errors), members, ranges))
    )

"""Resumable pipeline from raw CSV files to published recommendations."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.changes import latest_delivered
from reelkin.operators.ratings import RatingMatrix, current_ratings, user_means
from reelkin.operators.similarity import contending_similarities
from reelkin.plans.ingest import ingest_movies, ingest_ratings
from reelkin.plans.recommender import Recommender
from reelkin.runtime.concurrency import run_in_parallel
from reelkin.settings import WITHOUT_FACTORS, HybridSettings
from reelkin.sources.store import Store


def recommend_from_delivery(
    spark: SparkSession,
    ratings_csv: str,
    movies_csv: str,
    output: str,
    run_id: str,
    settings: HybridSettings = WITHOUT_FACTORS,
) -> DataFrame:
    """Ingest the ratings and movies CSVs, build the model, and publish ``recommendations`` in a single final step.

    Each stage is checkpointed as a table under ``runs/RUN_ID`` for later stages to read. Rerunning with
    the same ``run_id`` resumes after the last completed stage; new files or settings require a new id.
    """
    if not re.fullmatch(r"[A-Za-z0-9][\w-]*", run_id):
        raise ValueError(
            f"a run id consists of letters, digits, '-' and '_', unlike {run_id!r}"
        )
    run_store = Store(spark, f"{output.rstrip('/')}/runs/{run_id}")

    def run_stage(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        return run_store.table(name).start_with(compute)

    def ingest_once(
        name: str, ingest: Callable[[SparkSession, str, str], DataFrame], csv_path: str
    ) -> DataFrame:
        table = run_store.table(f"delivered_{name}")
        if not table.exists():
            ingest(spark, csv_path, run_store.path)
        return table.read()

    ratings, movies = run_in_parallel(
        spark,
        lambda: run_stage(
            "current_ratings",
            lambda: current_ratings(
                ingest_once("ratings", ingest_ratings, ratings_csv)
            ),
        ),
        lambda: run_stage(
            "movies",
            lambda: latest_delivered(ingest_once("movies", ingest_movies, movies_csv)),
        ),
    )
    means = run_stage("user_means", lambda: user_means(ratings))
    get_matrix = cache(lambda: RatingMatrix(ratings, means))
    similarities = run_stage(
        "contending_similarities",
        lambda: contending_similarities(get_matrix(), settings.neighbours),
    )
    recommendations = run_stage(
        "recommendations",
        lambda: Recommender(
            get_matrix(), movies, settings, similarities=similarities
        ).recommendations(),
    )
    Store(spark, output).table("recommendations").replace(recommendations, label=run_id)
    return recommendations

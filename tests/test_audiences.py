"""Tests comparing audience search with brute-force scoring of every user-movie pair."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reelkin.functions.rounding import round9
from reelkin.operators import audiences
from reelkin.operators.joins import grid_join
from reelkin.operators.ranking import get_top_n_per_group
from reelkin.operators.taste import score_pairs
from reelkin.runtime import limits
from reelkin.runtime.scratch import materialize
from reelkin.settings import Scoring
from tests.helpers import assert_same_rows, configured, collect_sorted_rows

GENRES = ["Action", "Comedy", "Drama", "Horror"]
TASTES_SCHEMA = "user_id long, mean_rating double, affinities map<string, double>"


def catalogue(spark, genre_lists):
    return materialize(
        spark.createDataFrame(
            list(enumerate(genre_lists)), "movie_id long, genres string"
        )
    )


def compute_expected_audiences(movies_df, tastes_df, scoring, n):
    pairs_df = tastes_df.select(
        "user_id",
        F.explode(F.lit([row.movie_id for row in movies_df.collect()])).alias(
            "movie_id"
        ),
    )
    lift = round9(100 * (F.col("score") - F.col("mean_rating")) / F.col("mean_rating"))
    scored_df = (
        materialize(score_pairs(pairs_df, tastes_df, movies_df, scoring))
        .join(tastes_df, "user_id")
        .withColumn("lift", lift)
    )
    top_users_df = get_top_n_per_group(
        scored_df.where("lift > 0 AND n_matched > 0"),
        ["movie_id"],
        [F.desc("lift"), "user_id"],
        n,
    )
    return collect_sorted_rows(
        top_users_df, "movie_id", "rank", "user_id", "score", "lift"
    )


@pytest.mark.parametrize(
    "scoring", [Scoring(), Scoring(penalty=3.0, step=0.5, unseen_term=95.0)]
)
def test_audiences_match_brute_force_scoring(spark, scoring):
    # Synthetic taste profiles with many ties, missing genres and a genre unique to one user.
    rng = random.Random(1)
    rows = [
        (
            user_id,
            rng.choice([0.5, 2.3, 10 / 3]),
            {genre: 10.0 * rng.randint(-9, 4) for genre in rng.sample(GENRES, 3)},
        )
        for user_id in range(250)
    ]
    tastes_df = materialize(
        spark.createDataFrame(
            [*rows, (-1, 3.0, None), (-2, 1.0, {"drama ": 400.0})], TASTES_SCHEMA
        )
    )
    genre_lists = [
        "Drama",
        "Action|Drama",
        "Drama|Action",
        "Drama|Drama|Horror",
        "|".join(GENRES),
        "Comedy|drama ",
        None,
    ]
    movies_df = catalogue(spark, genre_lists)
    expected = compute_expected_audiences(movies_df, tastes_df, scoring, 2)
    assert len(expected) > 8
    assert_same_rows(
        collect_sorted_rows(
            audiences.best_audiences(movies_df, tastes_df, scoring, n=2)
        ),
        expected,
    )


def test_prunes_most_users_before_scoring(spark, monkeypatch):
    pair_counts = []

    def grid_join_spy(*args, **kwargs):
        pairs_df = grid_join(*args, **kwargs)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(audiences, "grid_join", grid_join_spy)
    affinities = F.map_from_arrays(
        F.lit(GENRES),
        F.array(*[10 * F.randn(100 * seed) for seed in range(len(GENRES))]),
    )
    tastes_df = (
        spark.range(50_000)
        .select("id", F.lit(3.0), affinities)
        .toDF("user_id", "mean_rating", "affinities")
    )
    movies_df = catalogue(spark, ["|".join(pair) for pair in combinations(GENRES, 2)])
    assert audiences.best_audiences(movies_df, materialize(tastes_df)).count() == 6 * 20
    assert sum(pair_counts) < 0.11 * 6 * 50_000


def test_grid_join_distributes_many_to_many_hot_key_across_tasks(spark):
    skewed_df = spark.range(400).withColumn("key", F.lit("hot"))
    left_df, right_df = (materialize(skewed_df.toDF(id_col, "key")) for id_col in "ab")
    with configured(spark, {limits.ROWS_PER_TASK.setting: 10_000}):
        pairs_pdf = (
            grid_join(left_df, right_df, "key", ids=("a", "b"))
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert len(pairs_pdf) == len(pairs_pdf.drop_duplicates(["a", "b"])) == 400 * 400
    assert pairs_pdf.task.value_counts().max() < len(pairs_pdf) / 3

"""Hybrid recommender tests. Factor candidates come from the fitted model; reference SQL computes the rest."""

import pytest

from reelkin.plans.recommender import Recommender
from reelkin.queries.definitions import (
    CURRENT_RATINGS,
    GENRE_MODEL,
    NEIGHBOUR_LISTS,
    SCORES,
)
from reelkin.queries.folder import DataFolder
from reelkin.settings import HybridSettings
from tests.helpers import assert_same_rows, factor_list, collect_sorted_rows


@pytest.fixture(scope="module")
def everyone(spark, awkward_dir):
    return DataFolder(spark, awkward_dir).recommender()


@pytest.fixture(scope="module")
def pool_sql(everyone, tmp_path_factory):
    return f"""
    WITH {CURRENT_RATINGS}, {GENRE_MODEL}, {NEIGHBOUR_LISTS}, {factor_list(everyone, tmp_path_factory.mktemp("factor"))},
    asked AS (
        SELECT user_id, 1 AS turn, 'factor' AS source, rank AS source_rank, movie_id FROM factor_list
        UNION ALL SELECT user_id, 2, 'profile', rank, movie_id FROM profiles
        UNION ALL SELECT user_id, 3, 'neighbour', rank, movie_id FROM neighbour_lists
    ), {SCORES},
    scored AS (
        SELECT user_id, movie_id, source, title, score
        FROM asked JOIN scores USING (user_id, movie_id) JOIN movies USING (movie_id)
    ),
    errors AS (
        SELECT user_id, count(DISTINCT movie_id) AS n_profile, count(*) AS n_terms,
               round(sqrt(sum(pow(score - rating, 2)) / n_profile), 9) AS rmse,
               round(sum(100 * abs(score - rating) / rating) / n_profile, 9) AS mape
        FROM scored JOIN profiles USING (user_id, movie_id) GROUP BY user_id
    )"""


def test_scores_for_user_subset_match_full_run(spark, everyone):
    users_df = spark.range(2, 12).toDF("user_id")
    subset_recommender = Recommender(
        everyone.matrix,
        everyone.movies,
        users=users_df,
        factor_model=everyone.factor_model,
    )
    assert_same_rows(
        collect_sorted_rows(subset_recommender.scores()),
        collect_sorted_rows(everyone.scores().filter("user_id BETWEEN 2 AND 11")),
    )


def test_full_history_profile_is_not_truncated_by_budget(everyone):
    settings = HybridSettings(budget=30, profile_size=None, neighbour_quota=0)
    scores_df = Recommender(everyone.matrix, everyone.movies, settings).scores()
    history_df = everyone.matrix.ratings.join(everyone.movies, "movie_id")
    assert collect_sorted_rows(scores_df, "user_id", "movie_id") == collect_sorted_rows(
        history_df, "user_id", "movie_id"
    )

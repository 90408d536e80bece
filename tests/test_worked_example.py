"""Tests against hand-computed results for seven users and six movies. The inputs are read from CSV files."""

from dataclasses import replace

import pytest

from reelkin.operators.errors import summarise_errors
from reelkin.operators.lift import get_top_lifts
from reelkin.operators.neighbours import find_nearest_neighbours
from reelkin.operators.similarity import compute_user_similarities
from reelkin.operators.taste import genre_affinities, score_pairs
from reelkin.plans.hybrid import open_recommender
from reelkin.plans.recommender import Recommender
from reelkin.settings import WITHOUT_FACTORS, NeighbourRule, Scoring
from tests.helpers import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def example(spark, example_csv):
    return open_recommender(
        spark, example_csv["ratings"], example_csv["movies"], WITHOUT_FACTORS
    )


def collect_first_user_rows(df, *columns):
    return collect_sorted_rows(df.filter("user_id = 1"), *columns)


def test_similarity_is_centred_on_overall_means(example):
    assert collect_first_user_rows(
        compute_user_similarities(example.matrix), "other_id", "n_common", "similarity"
    ) == [
        (2, 2, 0.971667603),
        (3, 3, -0.980580676),
        (4, 1, 1.0),
        (5, 1, 1.0),
        (6, 1, 0.0),
    ]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (NeighbourRule(), [5, 2]),
        (NeighbourRule(k=1), [5]),
        (NeighbourRule(k=None, keep_ties=True), [5, 4, 2]),
        (NeighbourRule(min_common=2), [2]),
    ],
)
def test_neighbour_rules(example, rule, expected):
    ranked = collect_first_user_rows(
        find_nearest_neighbours(example.matrix, rule), "rank", "neighbour_id"
    )
    assert ranked == list(enumerate(expected, 1))


def test_top_lifts_are_positive_and_break_ties_by_lower_id(example):
    assert collect_first_user_rows(
        get_top_lifts(example.matrix, example.neighbours), "rank", "movie_id", "lift"
    ) == [
        (1, 20, 33.333333333),
        (2, 10, 20.0),
        (3, 50, 20.0),
        (4, 60, 16.666666667),
    ]


def test_genre_affinities(example):
    affinities = collect_first_user_rows(
        genre_affinities(example.profiles, example.movies), "genre", "affinity"
    )
    assert_same_rows(
        affinities, [("Action", 200 / 7), ("Comedy", 300 / 7), ("Drama", -400 / 7)]
    )


def test_pool_has_one_row_per_movie_and_source(example):
    assert collect_first_user_rows(
        example.scores(), "rank", "title", "source", "score"
    ) == [
        (1, "Alpha (1995)", "neighbour", 4.75),
        (2, "Alpha (1995)", "profile", 4.75),
        (3, 'Beta, "The" (1996)', "neighbour", 4.5),
        (4, 'Beta, "The" (1996)', "profile", 4.5),
        (5, "Épsilon (1999)", "neighbour", 2.25),
        (6, "Gamma (1997)", "profile", 0.5),
        (7, "Zeta (2000)", "neighbour", 0.0),
    ]


def test_recommendations_exclude_profile_movies(example):
    assert collect_first_user_rows(example.recommendations(), "rank", "movie_id") == [
        (1, 50),
        (2, 60),
    ]


@pytest.mark.parametrize(
    ("user", "movie", "scoring", "expected"),
    [
        (2, 40, Scoring(), 3.437),
        (1, 50, Scoring(unseen_term=100), 4.0),
        (1, 30, Scoring(penalty=2.0), -0.5),
        (1, 20, Scoring(bonus=2.0), 5.5),
        (1, 10, Scoring(step=0.5), 4.5),
        (7, 10, Scoring(), 0.0),
    ],
)
def test_scoring_parameters(spark, example, user, movie, scoring, expected):
    pair = spark.createDataFrame([(user, movie)], "user_id long, movie_id long")
    assert (
        score_pairs(pair, example.tastes, example.movies, scoring).first().score
        == expected
    )


def test_error_metrics_count_duplicates_in_numerator_but_not_denominator(example):
    errors = example.user_errors()
    expected = [
        (1, 0.735980, 33.888889, 0.661438, 28.055556),
        (2, 0.429780, 12.720139, 0.425211, 12.025694),
        (3, 0.698771, 31.25, 0.698771, 31.25),
        (4, 1.015505, 24.166667, 0.728869, 14.166667),
        (5, 0.433013, 16.666667, 0.433013, 16.666667),
        (6, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(
        collect_sorted_rows(
            errors, "user_id", "rmse", "mape", "rmse_once", "mape_once"
        ),
        expected,
        1e-6,
    )
    assert_same_rows(
        collect_sorted_rows(summarise_errors(errors)),
        [(6, 0.552175, 0.565892, 19.782060, 20.416667)],
        1e-6,
    )


def test_distinct_movies_setting_deduplicates_pool(example):
    recommender = Recommender(
        example.matrix, example.movies, replace(WITHOUT_FACTORS, distinct_movies=True)
    )
    assert collect_first_user_rows(
        recommender.candidates(), "slot", "source", "movie_id"
    ) == [
        (1, "profile", 10),
        (2, "profile", 20),
        (3, "profile", 30),
        (4, "neighbour", 50),
        (5, "neighbour", 60),
    ]
    assert_same_rows(
        collect_first_user_rows(recommender.user_errors(), "rmse", "mape"),
        [(0.661438, 28.055556)],
        1e-6,
    )

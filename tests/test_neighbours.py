"""Tests for the optimised neighbour search against a brute-force reference that uses exact fractions."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import permutations, product

import pytest
from pyspark.sql import functions as F

from reelkin.operators.lift import get_top_lifts
from reelkin.operators.neighbours import find_nearest_neighbours
from reelkin.operators.partners import rank_partners, prune_edges
from reelkin.operators.ratings import RatingMatrix
from reelkin.operators.similarity import (
    contending_similarities,
    compute_user_similarities,
)
from reelkin.queries.folder import DataFolder
from reelkin.runtime import limits
from reelkin.runtime.scratch import materialize
from reelkin.settings import NeighbourRule
from tests.helpers import (
    assert_same_rows,
    configured,
    leaf_comparisons,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def matrix(spark, awkward_dir):
    return DataFolder(spark, awkward_dir).matrix()


def compute_expected_neighbours(ratings, rule):
    histories = defaultdict(dict)
    for user, movie, rating in ratings:
        histories[user][movie] = Fraction(rating)
    centred = {
        user: {
            movie: rating - sum(history.values()) / len(history)
            for movie, rating in history.items()
        }
        for user, history in histories.items()
    }
    candidates_by_user = defaultdict(list)
    for (user, user_vec), (other, other_vec) in permutations(centred.items(), 2):
        co_rated = user_vec.keys() & other_vec.keys()
        dot_product = sum(user_vec[movie] * other_vec[movie] for movie in co_rated)
        if dot_product > 0 and len(co_rated) >= rule.min_common:
            sq_norm_product = sum(user_vec[movie] ** 2 for movie in co_rated) * sum(
                other_vec[movie] ** 2 for movie in co_rated
            )
            candidates_by_user[user].append(
                (
                    round(dot_product / math.sqrt(sq_norm_product), 9),
                    other,
                    len(co_rated),
                )
            )
    rows = []
    for user, candidates in candidates_by_user.items():
        eligible = (
            candidates
            if rule.keep_ties
            else {entry[0]: entry for entry in sorted(candidates)}.values()
        )
        for rank, (similarity, other, n_common) in enumerate(
            sorted(eligible, reverse=True)[: rule.k], 1
        ):
            rows.append((user, rank, other, similarity, n_common))
    return sorted(rows)


@pytest.mark.parametrize(
    "rule",
    [
        NeighbourRule(k=3, keep_ties=True),
        NeighbourRule(k=None, keep_ties=True),
        NeighbourRule(k=None, min_common=2),
    ],
    ids=str,
)
def test_neighbours_match_brute_force(matrix, split_everything, rule):
    assert_same_rows(
        sorted(collect_sorted_rows(find_nearest_neighbours(matrix, rule))),
        compute_expected_neighbours(matrix.ratings.collect(), rule),
    )


RATING_PROBABILITIES = {
    "two": [0.95, 0.9, 0.3] + [0.12] * 9,
    "six": [0.5] * 6 + [0.05] * 4,
    "five for all": [1.0] * 5 + [0.2, 0.02],
    "thirty": [0.15] * 30 + [0.03] * 5,
}
SMALL_LEAVES_CONF = {
    limits.HUB_PAIRS_PER_RATING.setting: 1,
    limits.TREE_LEAF_SIZE.setting: 12,
}


def generate_ratings(spark, probabilities, n_users=300):
    """Build a matrix where each user rates each movie with its given probability, plus one movie unique to them."""
    rng = random.Random(4)
    movie_probs = dict(enumerate(probabilities))
    histories = {
        user: [movie for movie in movie_probs if rng.random() < movie_probs[movie]]
        + [100 + user]
        for user in range(n_users)
    }
    rows = [
        (user, movie, rng.randint(1, 10) / 2)
        for user, movies in histories.items()
        for movie in movies
    ]
    return RatingMatrix(
        materialize(
            spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
        )
    )


@pytest.mark.parametrize(
    ("audiences", "rule"),
    [
        *product(
            ["two", "six"],
            [NeighbourRule(), NeighbourRule(k=2, min_common=2, keep_ties=True)],
        ),
        ("five for all", NeighbourRule(k=4, min_common=3)),
        ("thirty", NeighbourRule(k=3)),
        ("thirty", NeighbourRule(k=70, keep_ties=True)),
    ],
    ids=str,
)
def test_neighbours_sharing_only_hub_movies_match_brute_force(spark, rule, audiences):
    rating_matrix = generate_ratings(spark, RATING_PROBABILITIES[audiences])
    expected = compute_expected_neighbours(rating_matrix.ratings.collect(), rule)
    with configured(spark, SMALL_LEAVES_CONF), leaf_comparisons() as comparison_counts:
        assert_same_rows(
            sorted(collect_sorted_rows(find_nearest_neighbours(rating_matrix, rule))),
            expected,
        )
    assert len(comparison_counts) == 2 and all(comparison_counts)


@pytest.mark.parametrize(
    "chosen", [range(1, 3), range(2, 40), range(7, 8)], ids=["giants", "most", "one"]
)
def test_neighbours_for_user_subset_match_full_search(
    spark, matrix, split_everything, chosen
):
    users_df = spark.range(chosen.start, chosen.stop).toDF("user_id")
    expected = [
        row
        for row in compute_expected_neighbours(
            matrix.ratings.collect(), NeighbourRule()
        )
        if row[0] in chosen
    ]
    assert_same_rows(
        sorted(collect_sorted_rows(find_nearest_neighbours(matrix, users=users_df))),
        expected,
    )


def test_single_user_pairs_span_partitions_when_raters_exceed_rows_per_task(
    spark, matrix, split_everything
):
    expected = collect_sorted_rows(
        compute_user_similarities(matrix).filter("7 IN (user_id, other_id)")
    )
    with configured(spark, {limits.ROWS_PER_TASK.setting: 30}):
        pairs_df = compute_user_similarities(matrix, spark.range(7, 8).toDF("user_id"))
        rows_with_partition = collect_sorted_rows(
            pairs_df.withColumn("task", F.spark_partition_id())
        )
    assert [row[:-1] for row in rows_with_partition] == expected
    assert len({row[-1] for row in rows_with_partition}) > 1


SMALL_BLOCKS_CONF = {
    limits.ROWS_PER_TASK.setting: 1_500,
    limits.LONG_HISTORY_THRESHOLD.setting: 9,
}


@pytest.mark.parametrize(
    "rule",
    [NeighbourRule(k=3), NeighbourRule(k=4, min_common=2, keep_ties=True)],
    ids=str,
)
def test_pairs_are_pruned_to_top_k_within_each_block(spark, rule):
    ratings_df = generate_ratings(spark, RATING_PROBABILITIES["thirty"]).ratings
    rating_matrix = RatingMatrix(
        ratings_df.withColumn("user_id", (F.col("user_id") - 150) * 2**55)
    )
    expected = compute_expected_neighbours(rating_matrix.ratings.collect(), rule)
    subset_df = rating_matrix.means.filter("user_id % 3 = 0")
    with configured(spark, SMALL_BLOCKS_CONF):
        pairs_df = materialize(contending_similarities(rating_matrix, rule))
        subset_neighbours = sorted(
            collect_sorted_rows(
                find_nearest_neighbours(rating_matrix, rule, users=subset_df)
            )
        )
    assert rating_matrix.longest_history > 9 and pairs_df.count() < 2 * rule.k * 300
    assert_same_rows(
        sorted(
            collect_sorted_rows(
                find_nearest_neighbours(rating_matrix, rule, similarities=pairs_df)
            )
        ),
        expected,
    )
    assert_same_rows(subset_neighbours, [row for row in expected if row[0] % 3 == 0])


def test_lifts_are_independent_of_arrow_batch_size(spark, matrix):
    neighbours_df = find_nearest_neighbours(matrix)
    expected = collect_sorted_rows(get_top_lifts(matrix, neighbours_df))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        assert_same_rows(
            collect_sorted_rows(get_top_lifts(matrix, neighbours_df)), expected
        )


@pytest.mark.parametrize(
    "rule", [NeighbourRule(), NeighbourRule(k=4, min_common=2, keep_ties=True)], ids=str
)
def test_prune_edges_keeps_top_k_and_preserves_ranking(spark, rule):
    columns = (
        "id % 50 AS user_id",
        "id AS other_id",
        "1 + id % 3 AS n_common",
        "xxhash64(id) % 99 / 98 AS similarity",
    )
    edges_df = spark.range(2_200_000, numPartitions=1).selectExpr(*columns)
    pruned_df = materialize(prune_edges(edges_df, rule))
    assert pruned_df.count() == 50 * rule.k
    assert collect_sorted_rows(rank_partners(pruned_df, rule)) == collect_sorted_rows(
        rank_partners(edges_df, rule)
    )

"""User-based collaborative filtering jobs: precompute similarities, list neighbours and generate recommendations."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.cohorts import users_between
from reelkin.operators.lift import get_top_lifts
from reelkin.operators.neighbours import find_nearest_neighbours
from reelkin.operators.ratings import RatingMatrix, append_ratings, get_distinct_raters
from reelkin.operators.similarity import (
    contending_similarities,
    compute_user_similarities,
)
from reelkin.operators.validation import invalid_rows
from reelkin.runtime.concurrency import run_in_parallel
from reelkin.runtime.scratch import materialize
from reelkin.settings import DEFAULT_MEAN, NeighbourRule
from reelkin.sources.inputs import read_ratings
from reelkin.sources.reports import write_neighbour_report
from reelkin.sources.store import Store

UserRange = tuple[int, int]

_ALL_USERS: UserRange = (-(2**63), 2**63 - 1)
# Sentinel for a user set that is not an id range, and so covers no range.
_EMPTY_RANGE: UserRange = (1, 0)


def _with_coverage(
    pairs: DataFrame, rule: NeighbourRule, user_range: UserRange
) -> DataFrame:
    """Add the rule and user range as ``coverage`` metadata. A null sentinel row preserves it if there are no pairs."""
    with_sentinel = pairs.unionByName(
        pairs.sparkSession.range(1, numPartitions=1).drop("id"),
        allowMissingColumns=True,
    )
    return with_sentinel.withColumn(
        "coverage", F.lit(json.dumps({"rule": asdict(rule), "users": user_range}))
    )


def _without_coverage(pairs: DataFrame) -> DataFrame:
    return pairs.filter(F.col("similarity").isNotNull()).drop("coverage")


def _load_stored_similarities(
    store: Store, rule: NeighbourRule, user_range: UserRange | None
) -> DataFrame:
    """Load the latest run's similarities: all pairs, or candidate pairs, which must cover this rule and user range."""
    full_table = store.table("similarities")
    candidate_table = store.table("contending_similarities")
    if full_table.written_at() >= candidate_table.written_at():
        return full_table.read()
    pairs = candidate_table.read()
    coverage = json.loads(pairs.select("coverage").first().coverage)
    stored_rule, (min_id, max_id) = NeighbourRule(**coverage["rule"]), coverage["users"]
    requested_min_id, requested_max_id = user_range or _ALL_USERS
    if (
        not stored_rule.covers(rule)
        or requested_min_id < min_id
        or requested_max_id > max_id
    ):
        raise ValueError(
            f"the pairs in {store.path} only serve {stored_rule} for the users from {min_id} to {max_id}"
        )
    return _without_coverage(pairs)


def load_matrix(
    spark: SparkSession,
    ratings: str,
    precomputed: str | None,
    rule: NeighbourRule = NeighbourRule(),
    user_range: UserRange | None = None,
    default_mean: float = DEFAULT_MEAN,
    new_ratings: str | None = None,
) -> tuple[RatingMatrix, DataFrame | None]:
    """Load the rating matrix and any stored similarities for ranking neighbours of ``user_range`` under ``rule``.

    ``precomputed`` is the output path of ``precompute`` or ``list_similar_users``, or ``None``. If set, the
    matrix also uses its means, falling back to ``default_mean`` for missing users. Any ``new_ratings`` are
    appended to the ratings without updating the stored means or similarities.
    """
    log = read_ratings(spark, ratings)
    if new_ratings is not None:
        log = append_ratings(log, read_ratings(spark, new_ratings))
    if precomputed is None:
        return RatingMatrix.from_log(log), None
    store = Store(spark, precomputed)
    similarities = _load_stored_similarities(store, rule, user_range)
    return (
        RatingMatrix.from_log(log, store.table("user_means").read(), default_mean),
        similarities,
    )


def select_served_users(
    matrix: RatingMatrix, user_range: UserRange | None
) -> DataFrame | None:
    """Return the users in an inclusive id range, or ``None`` (meaning all users) if no range is given."""
    return (
        None
        if user_range is None
        else users_between(matrix.means.select("user_id"), *user_range)
    )


def precompute(spark: SparkSession, ratings: str, output: str) -> DataFrame:
    """Write ``user_means`` and the ``similarities`` of all overlapping pairs for reuse, and return the similarities."""
    matrix = RatingMatrix.from_log(read_ratings(spark, ratings))
    store = Store(spark, output)
    store.table("user_means").replace(matrix.means)
    return store.table("similarities").replace(compute_user_similarities(matrix))


def _list_neighbours(
    matrix: RatingMatrix,
    store: Store,
    rule: NeighbourRule,
    users: DataFrame | None,
    covered_range: UserRange,
) -> DataFrame:
    store.table("user_means").replace(matrix.means)
    pairs = _with_coverage(
        contending_similarities(matrix, rule, users), rule, covered_range
    )
    similarities = _without_coverage(
        store.table("contending_similarities").replace(pairs)
    )
    neighbours = find_nearest_neighbours(
        matrix, rule, users=users, similarities=similarities
    )
    write_neighbour_report(neighbours, store.files("neighbours_report"))
    return store.table("neighbours").replace(neighbours)


def list_similar_users(
    spark: SparkSession,
    ratings: str,
    output: str,
    rule: NeighbourRule = NeighbourRule(),
    user_range: UserRange | None = None,
) -> DataFrame:
    """Find each user's nearest neighbours from raw ratings.

    Writes ``user_means`` and ``contending_similarities``, ranks ``neighbours`` from the stored pairs, and writes
    ``neighbours_report``. Later jobs with the same users and rule can reuse the output as ``precomputed``.
    """
    matrix = RatingMatrix.from_log(read_ratings(spark, ratings))
    covered_range = user_range or _ALL_USERS
    return _list_neighbours(
        matrix,
        Store(spark, output),
        rule,
        select_served_users(matrix, user_range),
        covered_range,
    )


def list_similar_users_for_new_users(
    spark: SparkSession,
    ratings: str,
    new_ratings: str,
    output: str,
    rule: NeighbourRule = NeighbourRule(k=None),
) -> DataFrame:
    """Combine new and existing ratings, and find the nearest neighbours of each new user.

    Only pairs that include a new user are computed. Writes the same outputs as ``list_similar_users``, plus
    the batch's ``invalid_new_ratings``.
    """
    log = read_ratings(spark, ratings)
    batch = read_ratings(spark, new_ratings)
    store = Store(spark, output)
    matrix, new_users, _ = run_in_parallel(
        spark,
        lambda: RatingMatrix.from_log(append_ratings(log, batch)),
        lambda: materialize(
            get_distinct_raters(batch).join(
                get_distinct_raters(log), "user_id", "left_anti"
            )
        ),
        lambda: store.table("invalid_new_ratings").replace(invalid_rows(batch)),
    )
    return _list_neighbours(matrix, store, rule, new_users, _EMPTY_RANGE)


def recommend_from_neighbours(
    spark: SparkSession,
    ratings: str,
    output: str,
    rule: NeighbourRule = NeighbourRule(),
    n: int = 20,
    precomputed: str | None = None,
    user_range: UserRange | None = None,
    default_mean: float = DEFAULT_MEAN,
) -> DataFrame:
    """Write each user's top ``n`` movies by lift (neighbours' deviation from their means) to ``neighbour_lists``."""
    matrix, similarities = load_matrix(
        spark, ratings, precomputed, rule, user_range, default_mean
    )
    neighbours = find_nearest_neighbours(
        matrix,
        rule,
        users=select_served_users(matrix, user_range),
        similarities=similarities,
    )
    return (
        Store(spark, output)
        .table("neighbour_lists")
        .replace(get_top_lifts(matrix, neighbours, n))
    )

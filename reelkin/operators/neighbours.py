"""Nearest neighbour search over users, either exact or approximate with a quality guarantee."""

from __future__ import annotations

import math
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.joins import filter_by_users
from reelkin.operators.partners import rank_partners, prune_edges
from reelkin.operators.ratings import RatingMatrix
from reelkin.operators.similarity import (
    symmetrize_pairs,
    compute_bucketed_similarities,
    contending_similarities,
    estimate_pairing_cost,
)
from reelkin.runtime.scratch import materialize, materialize_with_count, row_count
from reelkin.settings import NeighbourRule

_SHORTFALL_BUCKETS = 1_000
# Pair budget for each pass of the approximate search, as a multiple of the first pass's budget.
_PASS_BUDGETS = (1, 2, 4)
# Maximum bucket growth per pass, so that a few users with no good matches do not use up a pass's budget.
_EXPANSION_FACTOR = 4
_PROBE_FRACTION = 0.03


def find_nearest_neighbours(
    matrix: RatingMatrix,
    rule: NeighbourRule = NeighbourRule(),
    *,
    users: DataFrame | None = None,
    similarities: DataFrame | None = None,
) -> DataFrame:
    """Find each user's nearest neighbours and materialize them as a scratch table.

    The result has columns ``user_id``, ``rank``, ``neighbour_id``, ``similarity`` and ``n_common``.

    Args:
        users: the users to find neighbours for; candidates still come from all users.
        similarities: precomputed pairs to rank instead of computing them.
    """
    if similarities is None:
        similarities = contending_similarities(matrix, rule, users)
    edges = filter_by_users(
        symmetrize_pairs(similarities), users, skew_of=matrix.ratings
    )
    return materialize_with_count(rank_neighbours(edges, rule))


def rank_neighbours(edges: DataFrame, rule: NeighbourRule) -> DataFrame:
    """Rank each user's directed similarity edges, returning the same columns as ``find_nearest_neighbours``."""
    candidates = prune_edges(edges.filter(F.col("user_id") != F.col("other_id")), rule)
    # Pruned edges are not skewed by user, so all ranking steps can share one shuffle.
    ranked = rank_partners(
        candidates if rule.k is None else candidates.repartition("user_id"), rule
    )
    return ranked.select(
        "user_id",
        "rank",
        F.col("other_id").alias("neighbour_id"),
        "similarity",
        "n_common",
    )


def _is_least_active(matrix: RatingMatrix, fraction: float) -> Column:
    """Return a predicate on ``matrix.means`` for the least active users, who account for ``fraction`` of the ratings.

    Their pairs are the cheapest to generate, and their small overlaps produce most of the high similarities.
    """
    # The percentile keeps one counter per distinct history length, not one per user.
    max_ratings = matrix.means.agg(
        F.percentile("n_ratings", fraction, F.col("n_ratings"))
    ).first()[0]
    return F.col("n_ratings") <= (max_ratings or 0)


def _select_users_meeting_quality(
    neighbours: DataFrame, k: int, quality: float
) -> DataFrame:
    """Select the highest-scoring users for as long as their mean score is at least ``quality``.

    A user's score is the sum of their neighbour similarities divided by its upper bound, ``k``.
    """
    scores = neighbours.groupBy("user_id").agg((F.sum("similarity") / k).alias("share"))
    shortfall_bucket = F.ceil((1 - F.col("share")) * _SHORTFALL_BUCKETS)
    buckets = sorted(
        scores.groupBy(shortfall_bucket.alias("grade"))
        .agg(F.sum(F.col("share") - quality))
        .collect()
    )
    cumulative_surpluses = accumulate(surplus for _, surplus in buckets)
    max_bucket = max(
        (row.grade for row, total in zip(buckets, cumulative_surpluses) if total >= 0),
        default=-1,
    )
    return materialize(scores.filter(shortfall_bucket <= max_bucket).select("user_id"))


def find_approximate_neighbours(
    matrix: RatingMatrix,
    k: int = 10,
    quality: float = 0.95,
    pairs_per_rating: float = 24,
) -> DataFrame:
    """Find approximate top-``k`` neighbours whose exact similarities sum to at least ``quality`` of the optimum.

    Users are first compared within random buckets, sized to generate at most about ``pairs_per_rating`` pairs
    per rating. The cost is therefore linear in the number of ratings rather than quadratic in raters per movie.

    No similarity exceeds 1, so an exact neighbour list sums to at most ``k``. The best lists are accepted while
    on average they reach ``quality`` of that bound. The other users are retried with larger buckets, which grow
    as fewer users remain. After the last pass, or once it fits the budget, the remaining users fall back to the
    exact search, so every user who has a neighbour gets a result.
    """
    rule = NeighbourRule(k)
    pending_users = None
    results = []
    n_buckets = 0
    for budget in _PASS_BUDGETS:
        min_buckets = math.ceil(
            estimate_pairing_cost(matrix, pending_users) / (budget * pairs_per_rating)
        )
        if min_buckets <= 1:
            break
        n_buckets = max(min_buckets, n_buckets // _EXPANSION_FACTOR)
        bucketed_similarities = compute_bucketed_similarities(
            matrix, n_buckets, pending_users
        )
        neighbours = find_nearest_neighbours(
            matrix, rule, users=pending_users, similarities=bucketed_similarities
        )
        accepted_users = _select_users_meeting_quality(neighbours, k, quality)
        results.append(neighbours.join(accepted_users, "user_id", "left_semi"))
        searched_users = (
            matrix.means.select("user_id") if pending_users is None else pending_users
        )
        pending_users = materialize_with_count(
            searched_users.join(accepted_users, "user_id", "left_anti")
        )
        if not row_count(pending_users):
            return reduce(DataFrame.unionByName, results)
    return reduce(
        DataFrame.unionByName,
        results,
        find_nearest_neighbours(matrix, rule, users=pending_users),
    )


def find_users_without_neighbours(matrix: RatingMatrix, users: DataFrame) -> DataFrame:
    """Return the exact subset of ``users`` who have no positive similarity with any other user.

    A single match rules a user out, so the few pairs involving the least active users eliminate nearly
    all candidates. Only the rest need a full search.
    """

    def exclude_matched_users(
        candidates: DataFrame, probe_users: DataFrame
    ) -> DataFrame:
        matched_users = (
            symmetrize_pairs(contending_similarities(matrix, users=probe_users))
            .select("user_id")
            .distinct()
        )
        return materialize(candidates.join(matched_users, "user_id", "left_anti"))

    is_probed = _is_least_active(matrix, _PROBE_FRACTION)
    candidates = exclude_matched_users(users, matrix.means.filter(is_probed))
    unprobed_users = filter_by_users(matrix.means.filter(~is_probed), candidates)
    return (
        candidates
        if unprobed_users.isEmpty()
        else exclude_matched_users(candidates, unprobed_users)
    )

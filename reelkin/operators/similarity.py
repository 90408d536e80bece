"""User-user and movie-movie Pearson similarity.

Ratings are centred on each user's mean over *all* their ratings, while the sums cover only co-rated
movies. This differs from ``corr``, which would centre on the mean of the overlap.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.functions.ratings import deviation
from reelkin.operators.hub_search import hub_partners
from reelkin.operators.joins import skew_join
from reelkin.operators.overlap import Overlaps, cosine
from reelkin.operators.ranking import get_top_n_per_group
from reelkin.operators.ratings import RatingMatrix
from reelkin.runtime.concurrency import run_in_parallel
from reelkin.runtime.scratch import materialize
from reelkin.settings import NeighbourRule

PAIR_KEY = ["user_id", "other_id"]


def symmetrize_pairs(
    pairs: DataFrame, left_col: str = "user_id", right_col: str = "other_id"
) -> DataFrame:
    """Emit each unordered pair in both directions, in a single pass."""
    other_cols = [name for name in pairs.columns if name not in (left_col, right_col)]
    return pairs.select(
        F.stack(F.lit(2), left_col, right_col, right_col, left_col).alias(
            left_col, right_col
        ),
        *other_cols,
    )


def deduplicate_pairs(edges: DataFrame) -> DataFrame:
    """Normalize similarity pairs to ``user_id < other_id`` and drop duplicates."""
    ordered_ids = F.least(*PAIR_KEY).alias("user_id"), F.greatest(*PAIR_KEY).alias(
        "other_id"
    )
    return edges.select(*ordered_ids, "n_common", "similarity").dropDuplicates(PAIR_KEY)


def _build_user_cells(
    matrix: RatingMatrix, users: DataFrame | None = None
) -> DataFrame:
    cells, is_target = matrix.cells, F.lit(True)
    if users is not None:
        target_users = users.select("user_id", F.lit(True).alias("listed"))
        cells = skew_join(
            cells, target_users, "user_id", "left", skew_of=matrix.ratings
        )
        is_target = F.col("listed").isNotNull()
    # Scale the deviation by the user's rating count. The scale cancels in the cosine, and the resulting
    # multiples of 0.5 sum exactly, so similarities do not depend on row order.
    scaled_deviation = F.col("rating") * F.col("n_ratings") - F.col("rating_sum")
    return cells.select(
        F.col("user_id").alias("entity"),
        F.col("movie_id").alias("link"),
        scaled_deviation.alias("value"),
        F.col("n_ratings").alias("weight"),
        is_target.alias("wanted"),
    )


def _to_similarities(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    return pairs.select(
        *extra_cols,
        F.least("entity", "other").alias("user_id"),
        F.greatest("entity", "other").alias("other_id"),
        "n_common",
        cosine().alias("similarity"),
    )


def compute_user_similarities(
    matrix: RatingMatrix,
    users: DataFrame | None = None,
    previous_matrix: RatingMatrix | None = None,
) -> DataFrame:
    """Compute the similarity of every pair of users with a co-rated movie, with ``user_id < other_id``.

    If ``users`` is given, only pairs that include at least one of them are returned. The output is quadratic
    in the number of raters per movie; to rank neighbours, use ``contending_similarities``.

    ``previous_matrix`` is a snapshot from before ratings were added or updated. If given, the same pass also computes
    ``old_similarity`` (null if the pair had no co-rated movie), which avoids joining two pair tables.
    """
    cells = _build_user_cells(matrix, users)
    if previous_matrix is None:
        return _to_similarities(Overlaps(cells).all_pairs())
    previous_cells = _build_user_cells(previous_matrix).selectExpr(
        "entity", "link", "value AS old_value"
    )
    pairs = Overlaps(
        materialize(cells.join(previous_cells, ["entity", "link"], "left"))
    ).all_pairs()
    return _to_similarities(pairs, "old_similarity").select(
        *PAIR_KEY, "n_common", "similarity", "old_similarity"
    )


def contending_similarities(
    matrix: RatingMatrix,
    rule: NeighbourRule = NeighbourRule(),
    users: DataFrame | None = None,
) -> DataFrame:
    """Return the subset of ``compute_user_similarities`` needed to rank neighbours exactly under ``rule``.

    Prunes ineligible pairs, pairs outranked on both users' neighbour lists, and most pairs that share only hubs
    (very popular movies). Each user's top hub-only pairs are found by a search that does not generate
    the rest.
    """
    return compute_candidates_for_rules(matrix, [rule], users)


def compute_candidates_for_rules(
    matrix: RatingMatrix, rules: Sequence[NeighbourRule], users: DataFrame | None = None
) -> DataFrame:
    """``contending_similarities`` for several rules at once. All but the search among hubs is shared."""
    overlaps = Overlaps(_build_user_cells(matrix, users))
    min_common = min(rule.min_common for rule in rules)
    is_eligible = (F.col("similarity") > 0) & (F.col("n_common") >= min_common)
    if any(rule.tie_winners is None for rule in rules):
        return _to_similarities(overlaps.pairs_covering(min_common)).filter(is_eligible)
    if not overlaps.hubs_are_worth_a_search():
        return deduplicate_pairs(overlaps.best_partners(rules).filter(is_eligible))

    with_hubs, without_hubs = overlaps.split_by_hubs()
    candidates = _compute_candidates_with_hubs(with_hubs, rules, is_eligible)
    if not without_hubs.pairs_per_cell:
        return candidates
    covered_users = overlaps.leanings.filter("wanted").selectExpr("entity AS other_id")
    remaining = skew_join(
        materialize(without_hubs.best_partners(rules).filter(is_eligible)),
        covered_users,
        "other_id",
        "left_anti",
    )
    return candidates.union(deduplicate_pairs(remaining))


def _compute_candidates_with_hubs(
    overlaps: Overlaps, rules: Sequence[NeighbourRule], is_eligible: Column
) -> DataFrame:
    """Return the target users' eligible pairs that share a non-hub movie, plus their top hub-only pairs."""
    min_common = min(rule.min_common for rule in rules)
    if len(overlaps.hubs) < min_common:
        return _to_similarities(overlaps.pairs_covering(min_common)).filter(is_eligible)

    pairs = _to_similarities(overlaps.pairs_beyond_hubs(), "n_hubs", "hub_similarity")
    non_hub_pairs = materialize(
        pairs.filter(is_eligible | (F.col("hub_similarity") > 0))
    )
    hub_raters = overlaps.leanings.selectExpr(
        "entity AS user_id", "entity AS other_id", "0 AS scope", "leaning", "wanted"
    )
    search_inputs = hub_raters.filter("wanted").drop("wanted"), hub_raters.drop(
        "user_id", "wanted"
    )
    search = partial(
        hub_partners, *search_inputs, symmetrize_pairs(non_hub_pairs), overlaps.hubs
    )
    searches = [
        partial(search, rule) for rule in rules if rule.min_common <= len(overlaps.hubs)
    ]
    hub_only_pairs = deduplicate_pairs(
        reduce(DataFrame.union, run_in_parallel(non_hub_pairs.sparkSession, *searches))
    )
    return (
        non_hub_pairs.filter(is_eligible)
        .select(hub_only_pairs.columns)
        .union(hub_only_pairs)
    )


def estimate_pairing_cost(
    matrix: RatingMatrix, users: DataFrame | None = None
) -> float:
    """Estimate how many rating pairs ``compute_user_similarities`` would generate per rating in the matrix."""
    return Overlaps(_build_user_cells(matrix, users)).pairs_per_cell


def compute_bucketed_similarities(
    matrix: RatingMatrix, n_buckets: int, users: DataFrame | None = None
) -> DataFrame:
    """Sample about ``1 / n_buckets`` of the pairs from ``compute_user_similarities``, at that fraction of the cost.

    Users are hashed into buckets and paired only within a bucket. Each user's full rating history is used,
    so the similarities are exact.
    """
    cells = _build_user_cells(matrix, users).withColumn(
        "circle", F.pmod(F.xxhash64("entity"), F.lit(n_buckets))
    )
    return _to_similarities(Overlaps(cells, ["circle"]).all_pairs())


def compute_cohort_similarities(matrix: RatingMatrix, members: DataFrame) -> DataFrame:
    """Compute similarities of overlapping users within each cohort. ``members`` has ``cohort_id`` and ``user_id``."""
    memberships = members.select("cohort_id", F.col("user_id").alias("entity"))
    cells = materialize(skew_join(_build_user_cells(matrix), memberships, "entity"))
    return _to_similarities(Overlaps(cells, ["cohort_id"]).all_pairs(), "cohort_id")


def compute_overlap_histogram(matrix: RatingMatrix) -> DataFrame:
    """Count the user pairs with exactly, and with at least, each number of co-rated movies.

    Most pairs share a single movie and are counted without being generated: a movie with n raters has
    n(n - 1)/2 co-ratings, and subtracting those in larger overlaps leaves the single-movie pairs.
    """
    n_common = F.col("n_common")
    n_pairs = F.col("n_pairs")
    n_raters = F.col("count").cast("decimal(19,0)")
    multi_overlap_counts = materialize(
        Overlaps(_build_user_cells(matrix))
        .pairs_covering(2)
        .filter(n_common > 1)
        .groupBy(n_common)
        .agg(F.count("*").alias("n_pairs"))
    )
    co_ratings = (
        matrix.ratings.groupBy("movie_id")
        .count()
        .select((n_raters * (n_raters - 1) / 2).alias("co_ratings"))
    )
    single_overlap_counts = (
        co_ratings.unionByName(
            multi_overlap_counts.select((-n_common * n_pairs).alias("co_ratings"))
        )
        .agg(
            F.lit(1).cast("long").alias("n_common"),
            F.sum("co_ratings").cast("long").alias("n_pairs"),
        )
        .filter(n_pairs > 0)
    )
    # An unpartitioned window is safe here: the histogram has only one row per distinct overlap size.
    cumulative_pairs = F.sum(n_pairs).over(Window.orderBy(n_common.desc()))
    return multi_overlap_counts.unionByName(single_overlap_counts).withColumn(
        "n_pairs_at_least", cumulative_pairs
    )


def find_nearest_movies(
    matrix: RatingMatrix, n: int = 10, min_common: int = 3
) -> DataFrame:
    """Return each movie's ``n`` most similar movies among those sharing at least ``min_common`` raters with it."""
    rater_counts = materialize(
        matrix.ratings.groupBy("movie_id").agg(F.count("*").alias("weight"))
    )
    cells = skew_join(
        matrix.with_means(matrix.ratings),
        rater_counts.filter(F.col("weight") >= min_common),
        "movie_id",
        skew_of=matrix.ratings,
    ).select(
        F.col("movie_id").alias("entity"),
        F.col("user_id").alias("link"),
        deviation().alias("value"),
        "weight",
        F.lit(True).alias("wanted"),
    )
    pairs = (
        Overlaps(materialize(cells))
        .pairs_covering(min_common)
        .filter(F.col("n_common") >= min_common)
        .select(
            F.col("entity").alias("movie_id"),
            F.col("other").alias("other_movie_id"),
            cosine().alias("similarity"),
            "n_common",
        )
        .filter(F.col("similarity") > 0)
    )
    edges = symmetrize_pairs(pairs, "movie_id", "other_movie_id")
    ranked = get_top_n_per_group(
        edges, ["movie_id"], [F.desc("similarity"), "other_movie_id"], n
    )
    return ranked.select("movie_id", "rank", "other_movie_id", "similarity", "n_common")

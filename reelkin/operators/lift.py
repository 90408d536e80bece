"""Movie scores and rating predictions based on a user's neighbours.

A movie's *lift* is the unweighted average, over the neighbours who rated it, of each rating's
percentage deviation from that neighbour's mean.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.ratings import pct_deviation
from reelkin.functions.rounding import round9
from reelkin.operators.joins import skew_join
from reelkin.operators.pair_kernels import pack_histories, sum_histories
from reelkin.operators.ranking import get_top_unseen, get_top_n_per_group
from reelkin.operators.ratings import RATING_KEY, RatingMatrix
from reelkin.runtime.limits import (
    LONG_HISTORY_THRESHOLD,
    TERMS_PER_ROW,
    estimate_partition_count,
)
from reelkin.runtime.scratch import materialize, materialize_with_count, row_count

_VOTE_COLUMNS = ("neighbour_rating", "pct")
_PACKED_SCHEMA = (
    "neighbour_id long, mean_rating double, n_movies int, marks binary, gaps binary"
)
_SUMS_SCHEMA = (
    "user_id long, movie_ids array<long>, pct_sums array<double>, counts array<long>"
)


def _select_votes(ratings: DataFrame) -> DataFrame:
    return ratings.select(
        F.col("user_id").alias("neighbour_id"),
        "movie_id",
        F.col("rating").alias("neighbour_rating"),
        pct_deviation().alias("pct"),
    )


def _compute_positive_lifts(sums: DataFrame, group_col: str) -> DataFrame:
    lift = round9(F.col("pct_sum") / F.col("n_neighbours"))
    return sums.select(
        group_col, "movie_id", lift.alias("lift"), "n_neighbours"
    ).filter(F.col("lift") > 0)


def _lift_order() -> list[Column]:
    return [F.desc("lift"), F.asc("movie_id")]


def _collect_short_histories(matrix: RatingMatrix, *value_cols: str) -> DataFrame:
    """Collect each short history into one row: ``neighbour_id``, ``movie_ids`` and an array per value column."""
    return (
        _select_votes(
            matrix.cells.filter(
                F.col("n_ratings") <= LONG_HISTORY_THRESHOLD.of(matrix.spark)
            )
        )
        .groupBy("neighbour_id")
        .agg(F.collect_list(F.struct("movie_id", *value_cols)).alias("history"))
        .select(
            "neighbour_id",
            *[
                F.col(f"history.{name}").alias(f"{name}s")
                for name in ("movie_id", *value_cols)
            ],
        )
    )


def _pack_histories(matrix: RatingMatrix) -> DataFrame:
    """Pack each short history into one row of a few bytes per movie, since it is replicated for every neighbour edge."""
    entry = F.struct(
        F.col("movie_id").cast("long").alias("movie_id"),
        F.col("rating").cast("double").alias("rating"),
    )
    return (
        matrix.cells.filter(
            F.col("n_ratings") <= LONG_HISTORY_THRESHOLD.of(matrix.spark)
        )
        .groupBy(F.col("user_id").cast("long").alias("neighbour_id"))
        .agg(
            F.max("mean_rating").alias("mean"),
            F.sort_array(F.collect_list(entry)).alias("history"),
        )
        .selectExpr(
            "neighbour_id",
            "double(mean) AS mean_rating",
            "size(history) AS n_movies",
            "history.movie_id AS movie_ids",
            "history.rating AS ratings",
        )
        .mapInArrow(pack_histories, _PACKED_SCHEMA)
    )


def _sum_short_histories(
    histories: DataFrame,
    edges: DataFrame,
    n_partitions: int,
    neighbours: DataFrame,
    n: int | None,
) -> DataFrame:
    """Sum deviations per user and movie over short-history neighbours. If ``n`` is set, keep only the top lifts.

    Each history is shuffled to the user's partition as one packed row and aggregated there, so only the
    retained sums are exploded into rows.
    """
    return (
        skew_join(
            edges.repartition(n_partitions, "user_id"),
            histories,
            "neighbour_id",
            skew_of=neighbours,
        )
        .repartition(n_partitions, "user_id")
        .sortWithinPartitions("user_id")
        .mapInArrow(partial(sum_histories, n=n), _SUMS_SCHEMA)
        .repartition(n_partitions, "user_id")
        .select(
            "user_id",
            "pct_sums",
            "counts",
            F.posexplode("movie_ids").alias("at", "movie_id"),
        )
        .selectExpr(
            *RATING_KEY,
            "nanvl(pct_sums[at], NULL) AS pct_sum",
            "counts[at] AS n_neighbours",
        )
    )


def _compute_panel_lifts(
    matrix: RatingMatrix, panels: DataFrame, short_sums: DataFrame, n: int
) -> DataFrame:
    """Compute candidate top-``n`` lifts for users who have long-history neighbours.

    A user's *panel* is the set of their long-history neighbours. Movies are aggregated and ranked once per
    distinct panel. For a movie rated by a short-history neighbour, the panel's sums are added to the user's.
    Any other movie has the panel's own lift, so only the panel's top-ranked movies are needed.
    """
    panel_members = materialize(
        panels.select("panel").distinct().withColumn("neighbour_id", F.explode("panel"))
    )
    long_history_votes = _select_votes(
        matrix.cells.filter(
            F.col("n_ratings") > LONG_HISTORY_THRESHOLD.of(matrix.spark)
        )
    )
    panel_sums = materialize(
        skew_join(long_history_votes, panel_members, "neighbour_id")
        .groupBy("panel", "movie_id")
        .agg(F.sum("pct").alias("pct_sum"), F.count("*").alias("n_neighbours"))
    )
    user_sums = materialize(short_sums.join(panels, "user_id"))
    combined_sums = materialize(
        skew_join(
            user_sums,
            panel_sums.toDF("panel", "movie_id", "panel_sum", "n_seats"),
            ["panel", "movie_id"],
            "left",
        ).select(
            *RATING_KEY,
            (F.col("pct_sum") + F.coalesce("panel_sum", F.lit(0.0))).alias("pct_sum"),
            (F.col("n_neighbours") + F.coalesce("n_seats", F.lit(0))).alias(
                "n_neighbours"
            ),
            F.col("n_seats").isNotNull().alias("panel_rated"),
        )
    )
    scored_pairs = combined_sums.filter("panel_rated").select(RATING_KEY)
    panel_only = get_top_unseen(
        panels,
        _compute_positive_lifts(panel_sums, "panel"),
        scored_pairs,
        chart=["panel"],
        order=_lift_order(),
        n=n,
    )
    return _compute_positive_lifts(combined_sums, "user_id").unionByName(
        panel_only.drop("panel", "rank")
    )


def _build_panels(matrix: RatingMatrix, neighbours: DataFrame) -> DataFrame | None:
    """Collect each user's long-history neighbours into a ``panel`` array, or return ``None`` if no user has any."""
    threshold = LONG_HISTORY_THRESHOLD.of(matrix.spark)
    if matrix.longest_history <= threshold:
        return None
    long_history_users = matrix.means.filter(F.col("n_ratings") > threshold).select(
        F.col("user_id").alias("neighbour_id")
    )
    edges_by_user = skew_join(
        neighbours, materialize(long_history_users), "neighbour_id", "left_semi"
    ).groupBy("user_id")
    panels = materialize_with_count(
        edges_by_user.agg(F.sort_array(F.collect_list("neighbour_id")).alias("panel"))
    )
    return panels if row_count(panels) else None


def get_top_lifts(
    matrix: RatingMatrix, neighbours: DataFrame, n: int = 20
) -> DataFrame:
    """Return each user's ``n`` movies with the highest positive lift, including movies they have already rated.

    Long histories, which can span most of the catalogue, are never replicated per neighbour edge.
    """
    edges = neighbours.select("user_id", "neighbour_id")
    n_partitions = estimate_partition_count(
        matrix.spark, row_count(neighbours) * matrix.co_rater_history / TERMS_PER_ROW
    )
    panels, histories = _build_panels(matrix, neighbours), _pack_histories(matrix)
    if panels is None:
        lifts = _compute_positive_lifts(
            _sum_short_histories(histories, edges, n_partitions, neighbours, n),
            "user_id",
        )
    else:
        histories = materialize(histories)
        sums_without_panel, sums_with_panel = (
            _sum_short_histories(
                histories,
                edges.join(panels, "user_id", how),
                n_partitions,
                neighbours,
                top_n,
            )
            for how, top_n in (("left_anti", n), ("left_semi", None))
        )
        lifts = _compute_positive_lifts(sums_without_panel, "user_id").unionByName(
            _compute_panel_lifts(matrix, panels, sums_with_panel, n)
        )
    return get_top_n_per_group(lifts, ["user_id"], _lift_order(), n).select(
        "user_id", "rank", "movie_id", "lift", "n_neighbours"
    )


def get_neighbour_votes(
    matrix: RatingMatrix, neighbours: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return one row per neighbour who rated the movie, for each of the given distinct user-movie pairs.

    Each row has the neighbour's columns, their ``neighbour_rating`` and its percentage deviation ``pct``.
    Requested movies are joined to short histories as arrays of bounded size, so only matches are exploded into rows.
    """
    threshold = LONG_HISTORY_THRESHOLD.of(matrix.spark)
    keys = pairs.select(RATING_KEY)
    hot_users = materialize(
        keys.groupBy("user_id").count().filter(F.col("count") > threshold)
    )
    bucket = F.pmod(F.xxhash64("movie_id"), F.ceil(F.col("count") / threshold)).alias(
        "page"
    )
    movie_lists = (
        skew_join(keys, hot_users, "user_id", "left")
        .groupBy("user_id", bucket)
        .agg(F.collect_set("movie_id").alias("asked"))
    )
    requests = neighbours.join(movie_lists.hint("merge"), "user_id")
    position = F.array_position("movie_ids", F.col("movie_id")).cast("int")
    votes = (
        skew_join(
            requests,
            _collect_short_histories(matrix, *_VOTE_COLUMNS),
            "neighbour_id",
            skew_of=neighbours,
        )
        .withColumn("movie_id", F.explode(F.array_intersect("movie_ids", "asked")))
        .select(
            *neighbours.columns,
            "movie_id",
            *[F.element_at(f"{name}s", position).alias(name) for name in _VOTE_COLUMNS],
        )
    )
    if matrix.longest_history > threshold:
        is_long = F.col("n_ratings") > threshold
        long_history_users = materialize(
            matrix.means.filter(is_long).selectExpr("user_id AS neighbour_id")
        )
        long_history_requests = skew_join(
            neighbours, long_history_users, "neighbour_id", "left_semi"
        ).join(movie_lists.hint("merge"), "user_id")
        exploded_requests = long_history_requests.withColumn(
            "movie_id", F.explode("asked")
        ).drop("asked", "page")
        long_history_votes = skew_join(
            exploded_requests,
            _select_votes(matrix.cells.filter(is_long)),
            ["neighbour_id", "movie_id"],
        )
        votes = votes.unionByName(long_history_votes)
    return votes if pairs.columns == keys.columns else pairs.join(votes, RATING_KEY)


def lift_adjusted_mean() -> Column:
    """Return the user's ``mean_rating`` adjusted by ``lift`` percent. A null lift leaves the mean unchanged."""
    return F.col("mean_rating") * (100 + F.coalesce("lift", F.lit(0.0))) / 100


def predict_from_neighbours(
    matrix: RatingMatrix, neighbours: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Add ``mean_rating``, ``n_neighbours`` and the ``predicted`` rating to distinct user-movie pairs."""
    lifts = (
        get_neighbour_votes(
            matrix,
            neighbours.select("user_id", "neighbour_id"),
            pairs.select(RATING_KEY),
        )
        .groupBy(RATING_KEY)
        .agg(F.avg("pct").alias("lift"), F.count("*").alias("n_neighbours"))
    )
    return (
        matrix.with_means(pairs)
        .join(lifts, RATING_KEY, "left")
        .fillna(0, ["n_neighbours"])
        .select(
            *pairs.columns,
            "mean_rating",
            "n_neighbours",
            lift_adjusted_mean().alias("predicted"),
        )
    )

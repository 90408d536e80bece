"""Find the users whose genre preferences best match each movie, without scoring every user-movie pair.

Movies with the same genre list share an audience. A user's lift is the average of their *gains* in
those genres, so it is bounded by their highest gain. Users are therefore ranked by gain within each
genre, and each genre list scans its genres' rankings in tiers of increasing size until no remaining user
could enter its top N (the threshold algorithm; Fagin, Lotem and Naor, PODS 2001). The result is exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.genres import affinity_totals, genre_list, genre_score
from reelkin.functions.ratings import STAR_SCALE
from reelkin.functions.rounding import round9
from reelkin.operators.joins import grid_join, skew_join
from reelkin.operators.ranking import add_row_numbers, get_top_n_per_group
from reelkin.runtime.scratch import materialize
from reelkin.settings import Scoring

_FIRST_TIER_MULTIPLIER = 8
_TIER_GROWTH = 4
_AUDIENCE_COLUMNS = ["genre_list", "user_id", "score", "lift"]


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the catalogue movies that do not appear in the current ``ratings``."""
    return movies.join(ratings.select("movie_id").distinct(), "movie_id", "left_anti")


def _entries(genre_lists: DataFrame) -> DataFrame:
    return genre_lists.withColumn("genre", F.explode(F.array_distinct("genre_list")))


def _rank_by_genre(
    tastes: DataFrame, genre_lists: DataFrame, scoring: Scoring
) -> DataFrame:
    """Rank the users with an affinity for each listed ``genre``, adding ``gain`` (in percent) and ``position``."""
    affinities = tastes.select("*", F.explode("affinities").alias("genre", "affinity"))
    relevant = skew_join(
        affinities,
        materialize(_entries(genre_lists).select("genre").distinct()),
        "genre",
        "left_semi",
    )
    gain = F.col("affinity") * F.when(F.col("affinity") < 0, scoring.penalty).otherwise(
        scoring.bonus
    )
    gains = relevant.withColumn("gain", gain).drop("affinity")
    return materialize(
        add_row_numbers(gains, ["genre"], [F.desc("gain"), "user_id"]).drop(
            "group_size"
        )
    )


def _update_top_users(
    top_users: DataFrame | None,
    genre_lists: DataFrame,
    tier: DataFrame,
    scoring: Scoring,
    n: int,
) -> DataFrame:
    """Merge the next ``tier`` of the rankings into ``top_users``, keeping the top ``n`` per genre list."""
    rank_order = [F.desc("lift"), "user_id"]
    scored = (
        grid_join(_entries(genre_lists), tier, "genre", ids=("genre_list", "user_id"))
        .withColumn(
            "matched",
            F.transform(
                "genre_list", lambda genre: F.try_element_at("affinities", genre)
            ),
        )
        .withColumns(affinity_totals("matched"))
        .withColumn("score", genre_score(scoring))
        .withColumn(
            "lift",
            round9(
                100 * (F.col("score") - F.col("mean_rating")) / F.col("mean_rating")
            ),
        )
    )
    # A plain filter would be pushed down into the join, recomputing the score for every reference to it.
    eligible = F.when(
        (F.col("lift") > 0) & (F.col("lift") >= F.col("floor")),
        F.array(F.struct("score", "lift")),
    )
    filtered = scored.select("genre_list", "genre", "user_id", F.inline(eligible))
    # A user can appear under several genres of the same list, but only once per genre.
    candidates = get_top_n_per_group(
        filtered, ["genre_list", "genre"], rank_order, n
    ).select(_AUDIENCE_COLUMNS)
    if top_users is not None:
        candidates = candidates.union(top_users.select(_AUDIENCE_COLUMNS))
    return materialize(
        get_top_n_per_group(candidates.distinct(), ["genre_list"], rank_order, n)
    )


def _find_unconverged_lists(
    genre_lists: DataFrame,
    top_users: DataFrame,
    next_best: DataFrame,
    scoring: Scoring,
    n: int,
) -> DataFrame:
    """Return the genre lists whose top ``n`` could still change.

    ``next_best`` holds each genre's first unscanned user, which gives an upper bound on any remaining
    lift. A list is unconverged while that bound is at least its ``floor``, the lift at rank ``n``.
    """
    thresholds = top_users.filter(F.col("rank") == n).select(
        "genre_list", F.col("lift").alias("floor")
    )
    entries = genre_lists.select("genre_list", F.explode("genre_list").alias("genre"))
    # Score rounding affects lift most at the lowest possible mean rating.
    rounding_margin = 100 * (scoring.step / 2 + 2e-9) / STAR_SCALE[0]
    upper_bound = (
        F.avg(F.greatest("gain", F.lit(scoring.unseen_term - 100))) + rounding_margin
    )
    return materialize(
        skew_join(
            entries, materialize(next_best.select("genre", "gain")), "genre", "left"
        )
        .groupBy("genre_list")
        .agg(F.when(F.count("gain") > 0, upper_bound).alias("ceiling"))
        .join(thresholds, "genre_list", "left")
        .fillna(0.0, ["floor"])
        .filter(F.col("ceiling") >= F.col("floor"))
        .drop("ceiling")
    )


def best_audiences(
    movies: DataFrame, tastes: DataFrame, scoring: Scoring = Scoring(), n: int = 20
) -> DataFrame:
    """Return each movie's top ``n`` users by ``lift``, the percentage by which ``score`` exceeds their mean rating.

    Only positive lifts qualify, and ties go to the lower user id. A user must have an affinity for at least
    one of the movie's genres; this only matters when ``unseen_term`` would score other users near their mean.
    """
    movie_genres = materialize(
        movies.select("movie_id", F.sort_array(genre_list()).alias("genre_list"))
    )
    genre_lists = materialize(
        movie_genres.select("genre_list", F.lit(0.0).alias("floor")).distinct()
    )
    rankings = _rank_by_genre(tastes, genre_lists, scoring)
    position = F.col("position")
    start = 1
    end = _FIRST_TIER_MULTIPLIER * n
    top_users, converged = None, []
    while True:
        top_users = _update_top_users(
            top_users,
            genre_lists,
            rankings.filter(position.between(start, end)),
            scoring,
            n,
        )
        genre_lists = _find_unconverged_lists(
            genre_lists, top_users, rankings.filter(position == end + 1), scoring, n
        )
        if genre_lists.isEmpty():
            break
        converged.append(top_users.join(genre_lists, "genre_list", "left_anti"))
        top_users = top_users.join(genre_lists, "genre_list", "left_semi")
        start, end = end + 1, _TIER_GROWTH * end
    audiences = reduce(DataFrame.unionByName, converged, top_users)
    return skew_join(movie_genres, audiences, "genre_list").select(
        "movie_id", "rank", "user_id", "score", "lift"
    )

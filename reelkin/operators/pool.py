"""Build, score and rank a candidate pool from several recommendation sources."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.rounding import round9
from reelkin.operators.joins import is_hot_key
from reelkin.operators.lift import get_neighbour_votes
from reelkin.operators.ranking import get_top_n_per_group
from reelkin.operators.ratings import RATING_KEY, RatingMatrix
from reelkin.operators.taste import match_genres, score_pairs
from reelkin.settings import Scoring

# Candidate sources in priority order.
SOURCES = ("factor", "profile", "neighbour")


def _pool_order() -> list[Column]:
    return [
        F.array_position(F.lit(list(SOURCES)), F.col("source")),
        F.col("source_rank"),
    ]


def union_candidate_lists(
    candidates_by_source: Mapping[str, DataFrame], distinct_movies: bool = False
) -> DataFrame:
    """Union the sources' ranked lists into ``user_id``, ``source``, ``source_rank`` and ``movie_id``.

    A user-movie pair appears once per source. ``distinct_movies`` keeps only its highest-priority source.
    """
    pool = reduce(
        DataFrame.unionByName,
        [
            ranked.select(
                "user_id",
                F.lit(source).alias("source"),
                F.col("rank").alias("source_rank"),
                "movie_id",
            )
            for source, ranked in candidates_by_source.items()
        ],
    )
    return (
        get_top_n_per_group(pool, RATING_KEY, _pool_order(), 1).drop("rank")
        if distinct_movies
        else pool
    )


def assign_slots(pool: DataFrame, budget: int | None) -> DataFrame:
    """Assign each user's candidates a ``slot`` number in pool order, keeping at most ``budget``.

    Source quotas already keep the pool close to the budget, so the pre-shuffle sort and limit is skipped.
    """
    ranked = get_top_n_per_group(
        pool if budget is None else pool.repartition("user_id"),
        ["user_id"],
        _pool_order(),
        budget,
    )
    return ranked.select(
        "user_id", F.col("rank").alias("slot"), "source", "source_rank", "movie_id"
    )


def _collect_excluded_movies(without: DataFrame, pool: DataFrame) -> DataFrame:
    """Collect each user's movies in ``without`` into a ``barred`` array, limited to the pool for hot keys."""
    is_hot = is_hot_key(without, "user_id")
    excluded = without.select(RATING_KEY)
    if is_hot is not None:
        excluded = excluded.filter(~is_hot).unionByName(
            excluded.filter(is_hot).join(pool.filter(is_hot), RATING_KEY, "left_semi")
        )
    return excluded.groupBy("user_id").agg(F.collect_list("movie_id").alias("barred"))


def rank_by_taste(
    pool: DataFrame,
    taste_profiles: DataFrame,
    movies: DataFrame,
    scoring: Scoring,
    n: int | None,
    without: DataFrame | None = None,
) -> DataFrame:
    """Score the candidates found in the catalogue and return each user's top ``n``, with titles.

    Sources only select candidates; their own scores do not affect the final score. User-movie pairs
    in ``without`` are excluded and not replaced. They are joined to the scored pool as one array
    per user.
    """
    scored = score_pairs(
        pool.select(*RATING_KEY, "source"),
        taste_profiles,
        movies,
        scoring,
        skew_of=pool,
        details=["title"],
    )
    if without is not None:
        is_excluded = F.coalesce(
            F.array_contains("barred", F.col("movie_id")), F.lit(False)
        )
        scored = scored.join(
            _collect_excluded_movies(without, pool).hint("merge"), "user_id", "left"
        ).filter(~is_excluded)
    ranked = get_top_n_per_group(
        scored, ["user_id"], [F.desc("score"), "movie_id", "source"], n
    )
    return ranked.select(*RATING_KEY, "source", "title", "score", "rank")


def explain(
    recommendations: DataFrame,
    matrix: RatingMatrix,
    neighbours: DataFrame,
    taste_profiles: DataFrame,
    movies: DataFrame,
) -> DataFrame:
    """Return the strongest supporting genre and neighbour for each neighbour-based recommendation."""
    pairs = recommendations.select(RATING_KEY)
    genre_scores = F.zip_with(
        "genre_affinities",
        "genre_list",
        lambda affinity, genre: F.when(
            affinity.isNotNull(),
            F.struct(
                round9(-affinity).alias("dislike"),
                genre.alias("genre"),
                round9(affinity).alias("affinity"),
            ),
        ),
    )
    top_genres = (
        match_genres(pairs, taste_profiles, movies)
        .withColumn("reason", F.array_min(genre_scores))
        .select(
            *RATING_KEY,
            F.col("reason.genre").alias("best_genre"),
            "reason.affinity",
            (F.col("n_genres") - F.col("n_matched")).alias("n_unseen"),
        )
    )
    vote_sort_key = F.struct(
        round9(F.col("pct")).alias("pct"),
        "similarity",
        "neighbour_id",
        "neighbour_rating",
    )
    top_neighbours = (
        get_neighbour_votes(matrix, neighbours, pairs)
        .groupBy(RATING_KEY)
        .agg(F.max(vote_sort_key).alias("keenest"))
        .select(*RATING_KEY, "keenest.neighbour_id", "keenest.neighbour_rating")
    )
    return top_genres.join(top_neighbours, RATING_KEY)

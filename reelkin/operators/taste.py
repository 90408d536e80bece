"""Content-based model: user profiles, genre affinities and predicted ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.genres import affinity_totals, genre_score
from reelkin.functions.ratings import pct_deviation
from reelkin.operators.catalogue import genre_lists, filter_to_catalogue
from reelkin.operators.joins import filter_by_users, skew_join
from reelkin.operators.ranking import get_top_n_per_group
from reelkin.operators.ratings import RATING_KEY, RatingMatrix
from reelkin.runtime.limits import LONG_HISTORY_THRESHOLD
from reelkin.runtime.scratch import materialize
from reelkin.settings import DEFAULT_PROFILE_SIZE, Scoring


def select_profiles(
    matrix: RatingMatrix,
    movies: DataFrame,
    size: int | None = DEFAULT_PROFILE_SIZE,
    users: DataFrame | None = None,
) -> DataFrame:
    """Select each user's ``size`` rated catalogue movies with the lowest ids, or all of them if ``size`` is ``None``.

    Each row includes ``rank``, ``rating`` and the user's ``mean_rating`` over their full history.
    """
    history = filter_to_catalogue(
        filter_by_users(matrix.ratings, users), movies, skew_of=matrix.ratings
    )
    profiles = get_top_n_per_group(history, ["user_id"], ["movie_id"], size)
    # Small profiles cannot cause skew, even for heavy users, so a plain join can reuse the existing partitioning.
    is_small_profile = size is not None and size <= LONG_HISTORY_THRESHOLD.of(
        matrix.spark
    )
    with_means = (
        profiles.join(matrix.means, "user_id")
        if is_small_profile
        else matrix.with_means(profiles)
    )
    return with_means.select(*RATING_KEY, "rank", "rating", "mean_rating")


def _compute_affinities(entries: DataFrame, feature_col: str) -> DataFrame:
    # Averaging the ratings first is equivalent, and their sum is exact regardless of aggregation order.
    return (
        entries.groupBy("user_id", feature_col)
        .agg(
            F.avg("rating").alias("rating"),
            F.max("mean_rating").alias("mean_rating"),
            F.count("*").alias("n_entries"),
        )
        .select("user_id", feature_col, pct_deviation().alias("affinity"), "n_entries")
    )


def genre_affinities(
    profiles: DataFrame, movies: DataFrame, size: int | None = None
) -> DataFrame:
    """Compute each user's percentage deviation from their mean rating for every genre in their profile.

    If ``size`` is known and small, profiles are repartitioned by user before exploding genres, so that
    ``pack_tastes`` can reuse the same shuffle.
    """
    with_genres = skew_join(profiles, genre_lists(movies), "movie_id")
    if size is not None and size <= LONG_HISTORY_THRESHOLD.of(profiles.sparkSession):
        with_genres = with_genres.repartition("user_id")
    return _compute_affinities(
        with_genres.withColumn("genre", F.explode("genre_list")), "genre"
    )


def compute_tag_affinities(profiles: DataFrame, movie_tags: DataFrame) -> DataFrame:
    """Compute tag affinities in the same way as genre affinities. Expects a few ``tag`` rows per ``movie_id``."""
    return _compute_affinities(
        skew_join(profiles, movie_tags.select("movie_id", "tag"), "movie_id"), "tag"
    )


def pack_tastes(means: DataFrame, affinities: DataFrame) -> DataFrame:
    """Build one row of scoring features per user: ``mean_rating`` and an ``affinities`` map keyed by genre."""
    affinity_map = F.map_from_entries(F.collect_list(F.struct("genre", "affinity")))
    user_affinities = affinities.groupBy("user_id").agg(
        affinity_map.alias("affinities")
    )
    return means.select("user_id", "mean_rating").join(
        user_affinities, "user_id", "left"
    )


def learn_tastes(
    matrix: RatingMatrix, movies: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Materialize each user's scoring features to a scratch table, using default profiles if none are given."""
    size = None
    if profiles is None:
        profiles = materialize(select_profiles(matrix, movies))
        size = DEFAULT_PROFILE_SIZE
    return materialize(
        pack_tastes(matrix.means, genre_affinities(profiles, movies, size))
    )


def match_genres(
    pairs: DataFrame,
    tastes: DataFrame,
    movies: DataFrame,
    *,
    how: str = "inner",
    skew_of: DataFrame | None = None,
    details: Sequence[str] = (),
) -> DataFrame:
    """Add ``mean_rating``, the movie's ``genre_list``, the user's ``genre_affinities`` for it, and their totals.

    The affinity is null for genres missing from the user's profile. Pairs with an unknown user or movie are
    dropped, or kept with nulls if ``how="left"``. Genres are not exploded, so scoring needs no extra shuffle.
    ``details`` lists additional catalogue columns to include.
    """
    skew_of = pairs if skew_of is None else skew_of
    with_genres = skew_join(
        pairs, genre_lists(movies, *details), "movie_id", how, skew_of=skew_of
    )
    affinity_array = F.transform(
        "genre_list", lambda genre: F.try_element_at("affinities", genre)
    )
    return (
        skew_join(with_genres, tastes, "user_id", how, skew_of=skew_of)
        .select(
            *pairs.columns,
            *details,
            "mean_rating",
            "genre_list",
            affinity_array.alias("genre_affinities"),
        )
        .withColumns(affinity_totals("genre_affinities"))
    )


def score_pairs(
    pairs: DataFrame,
    tastes: DataFrame,
    movies: DataFrame,
    scoring: Scoring = Scoring(),
    *,
    skew_of: DataFrame | None = None,
    details: Sequence[str] = (),
) -> DataFrame:
    """Add the predicted rating (``score``), genre count (``n_genres``) and matched genre count (``n_matched``)."""
    matched = match_genres(pairs, tastes, movies, skew_of=skew_of, details=details)
    return matched.select(
        *pairs.columns,
        *details,
        "n_genres",
        "n_matched",
        genre_score(scoring).alias("score"),
    )

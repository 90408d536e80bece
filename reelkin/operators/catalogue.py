"""Movie catalogue lookups, and transformations for genres and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.genres import genre_list, normalise_tag
from reelkin.operators.joins import skew_join
from reelkin.operators.ranking import get_top_n_per_group


def filter_to_catalogue(
    df: DataFrame, movies: DataFrame, *, skew_of: DataFrame | None = None
) -> DataFrame:
    """Keep only the rows whose movie is in the catalogue."""
    return skew_join(
        df, movies.select("movie_id"), "movie_id", "left_semi", skew_of=skew_of
    )


def with_details(
    df: DataFrame, movies: DataFrame, *, skew_of: DataFrame | None = None
) -> DataFrame:
    """Add ``title`` and ``genres``, preserving duplicate rows and dropping movies that are not in the catalogue."""
    return skew_join(df, movies, "movie_id", skew_of=skew_of).select(
        *df.columns, "title", "genres"
    )


def genre_lists(movies: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each movie's ``extra_cols`` and ``genre_list``, so genres are split once before any join to ratings."""
    return movies.select("movie_id", *extra_cols, genre_list().alias("genre_list"))


def explode_genres(movies: DataFrame) -> DataFrame:
    """Explode each movie's genre list into one row per entry, numbered from 1."""
    exploded = genre_lists(movies).select(
        "movie_id",
        F.size("genre_list").alias("n_genres"),
        F.posexplode("genre_list").alias("at", "genre"),
    )
    return exploded.select(
        "movie_id", (F.col("at") + 1).alias("genre_no"), "genre", "n_genres"
    )


def top_tags(tags: DataFrame, movies: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` normalised tags for each catalogue movie, ranked by distinct user count."""
    counts = (
        tags.dropna(subset=["user_id", "movie_id"])
        .filter(F.trim("tag_text") != "")
        .groupBy("movie_id", normalise_tag().alias("tag"))
        .agg(F.count_distinct("user_id").alias("n_users"))
    )
    ranked = get_top_n_per_group(counts, ["movie_id"], [F.desc("n_users"), "tag"], n)
    return ranked.join(movies, "movie_id", "left_semi").select(
        "movie_id", "rank", "tag", "n_users"
    )

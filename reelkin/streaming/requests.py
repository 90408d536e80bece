"""Streaming jobs that answer score requests and match requests to subsequent ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelkin.functions.genres import genre_score
from reelkin.functions.ratings import is_valid
from reelkin.functions.times import DAY_SECONDS
from reelkin.operators.ratings import RATING_COLUMNS, RATING_KEY, RatingMatrix
from reelkin.operators.taste import learn_tastes, match_genres
from reelkin.settings import Scoring
from reelkin.sources.store import Store
from reelkin.streaming.runner import (
    create_empty_batch,
    for_each_batch,
    deduplicate_stream,
)


def get_or_create_taste_profiles(
    store: Store, rating_log: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the stored ``tastes`` (means and genre affinities), computing them from ``rating_log`` if missing."""
    return store.table("tastes").start_with(
        lambda: learn_tastes(RatingMatrix.from_log(rating_log), movies)
    )


def answer_score_requests(
    requests: DataFrame,
    rating_log: DataFrame,
    movies: DataFrame,
    store: Store,
    scoring: Scoring = Scoring(),
    every: str | None = None,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Append one row to ``score_answers`` per request with a movie ID; see ``deduplicate_stream`` for retries."""
    taste_profiles = get_or_create_taste_profiles(store, rating_log, movies)
    table = store.table("score_answers")
    unique_requests = deduplicate_stream(
        requests.filter(F.col("movie_id").isNotNull()),
        ["request_id"],
        "requested_at",
        forget_after,
    )

    def score_requests(batch: DataFrame) -> DataFrame:
        status = (
            F.when(F.col("mean_rating").isNull(), "unknown_user")
            .when(F.col("genre_list").isNull(), "unknown_movie")
            .otherwise("scored")
        )
        return match_genres(batch, taste_profiles, movies, how="left").select(
            "request_id",
            *RATING_KEY,
            status.alias("status"),
            genre_score(scoring).alias("score"),
        )

    table.start_with(lambda: score_requests(create_empty_batch(unique_requests)))
    return for_each_batch(
        unique_requests,
        store,
        "scoring",
        lambda batch, label: table.append(score_requests(batch), label),
        every,
    )


def match_conversions(
    requests: DataFrame, feed: DataFrame, within_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Join distinct requests to distinct ratings for the same user and movie made up to ``within_seconds`` later.

    No watermark is set, because late rows must still match. The join key includes a time bucket as
    long as the allowed delay, so each rating is only compared with requests from two buckets
    and the state of a high-volume user is spread across many keys.
    """
    time_bucket = F.floor(F.col("asked_ts") / within_seconds)
    bucketed_requests = (
        requests.dropna(subset=RATING_KEY)
        .dropDuplicates(["request_id"])
        .select(
            "request_id", *RATING_KEY, F.unix_seconds("requested_at").alias("asked_ts")
        )
        .withColumn("period", F.explode(F.array(time_bucket, time_bucket + 1)))
    )
    bucketed_ratings = (
        feed.filter(is_valid() & F.col("ts").isNotNull())
        .select(RATING_COLUMNS)
        .dropDuplicates()
        .withColumn("period", F.floor(F.col("ts") / within_seconds))
    )
    return (
        bucketed_requests.join(bucketed_ratings, [*RATING_KEY, "period"])
        .select(
            "request_id",
            "ts",
            "rating",
            *RATING_KEY,
            (F.col("ts") - F.col("asked_ts")).alias("delay_seconds"),
        )
        .filter(F.col("delay_seconds").between(0, within_seconds))
    )


def record_conversions(
    requests: DataFrame,
    feed: DataFrame,
    store: Store,
    within_seconds: int = DAY_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Append each ``match_conversions`` row to ``conversions`` exactly once, whichever side arrives first."""
    matches = match_conversions(requests, feed, within_seconds)
    table = store.table("conversions")
    table.start_with(lambda: create_empty_batch(matches))
    return for_each_batch(matches, store, "conversions", table.append, every)

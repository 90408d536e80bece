"""Streaming metrics over the rating feed: daily model errors and trending movies.

Both use event time from the user's device, so they only count rows whose timestamp is plausible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelkin.functions.genres import genre_score
from reelkin.functions.ratings import is_valid, pct_error, squared_error
from reelkin.functions.rounding import round9
from reelkin.functions.times import is_timely, utc_date
from reelkin.operators.ranking import get_top_n_per_group
from reelkin.operators.ratings import RATING_COLUMNS, RATING_KEY
from reelkin.operators.taste import match_genres
from reelkin.runtime.scratch import materialize
from reelkin.settings import Scoring
from reelkin.sources.store import Store
from reelkin.streaming.requests import get_or_create_taste_profiles
from reelkin.streaming.runner import (
    create_empty_batch,
    for_each_batch,
    deduplicate_stream,
)

MAX_DELAY_DAYS = 7

_DAILY_SUMS = ("n_events", "n_scored", "squared_errors", "pct_errors")
_WINDOW_KEY = ["window_start", "movie_id"]


def _filter_valid_events(feed: DataFrame) -> DataFrame:
    return feed.filter(is_valid() & is_timely(MAX_DELAY_DAYS))


def _aggregate_daily_errors(partial_sums: DataFrame) -> DataFrame:
    sums = partial_sums.groupBy("rating_date").agg(
        *[F.sum(name).alias(name) for name in _DAILY_SUMS]
    )
    return sums.withColumns(
        {
            "rmse": round9(F.sqrt(F.try_divide("squared_errors", "n_scored"))),
            "mape": round9(F.try_divide("pct_errors", "n_scored")),
        }
    )


def monitor_errors(
    feed: DataFrame,
    rating_log: DataFrame,
    movies: DataFrame,
    store: Store,
    scoring: Scoring = Scoring(),
    every: str | None = None,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Maintain ``daily_errors``: the stored genre model's RMSE and MAPE on each UTC day's distinct ratings."""
    taste_profiles = get_or_create_taste_profiles(store, rating_log, movies)
    table = store.table("daily_errors")
    events = deduplicate_stream(
        _filter_valid_events(feed), RATING_COLUMNS, "arrived_at", forget_after
    )

    def compute_error_terms(batch: DataFrame) -> DataFrame:
        scored = match_genres(batch, taste_profiles, movies, how="left").withColumn(
            "score", genre_score(scoring)
        )
        metrics = [
            F.lit(1),
            F.col("score").isNotNull().cast("int"),
            squared_error(),
            pct_error(),
        ]
        return scored.select(utc_date(F.col("ts")), *metrics).toDF(
            "rating_date", *_DAILY_SUMS
        )

    def process_batch(batch: DataFrame, label: str) -> None:
        table.replace(
            _aggregate_daily_errors(
                table.read()
                .select("rating_date", *_DAILY_SUMS)
                .unionByName(compute_error_terms(batch))
            ),
            label,
        )

    table.start_with(
        lambda: _aggregate_daily_errors(compute_error_terms(create_empty_batch(events)))
    )
    return for_each_batch(events, store, "errors", process_batch, every)


def _count_new_raters(pairs: DataFrame, window_days: int) -> DataFrame:
    """Count the raters first seen in the latest batch as ``n_raters``, per ``window_start`` and movie."""

    def get_window_starts(observations: Column | str) -> Column:
        return F.flatten(
            F.transform(
                observations,
                lambda obs: F.sequence(F.date_sub(obs.day, window_days - 1), obs.day),
            )
        )

    prior_observations = F.filter(
        "sightings", lambda obs: obs.batch < F.array_max("sightings.batch")
    )
    new_window_start = F.explode(
        F.array_except(
            get_window_starts("sightings"), get_window_starts(prior_observations)
        )
    ).alias("window_start")
    return (
        pairs.select(new_window_start, "movie_id")
        .groupBy(_WINDOW_KEY)
        .agg(F.count("*").alias("n_raters"))
    )


def track_trending_movies(
    feed: DataFrame,
    store: Store,
    window_days: int = 7,
    n: int = 20,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``trending``: the top ``n`` movies by distinct raters in the ``window_days`` from each UTC midnight.

    The streaming state has one row per user and movie, holding the rating dates and the timestamp of
    the batch each arrived in. Each batch adds its new raters to ``window_counts``. Counts only increase,
    so a window's new ranking can be computed from its previous ranking and the counts the batch changed.
    """
    observation = F.struct(
        utc_date(F.col("ts")).alias("day"), F.current_timestamp().alias("batch")
    ).alias("sighting")
    observations = _filter_valid_events(feed).select(*RATING_KEY, observation)
    pairs = observations.groupBy(RATING_KEY).agg(
        F.collect_set("sighting").alias("sightings")
    )
    counts_table = store.table("window_counts")
    trending_table = store.table("trending")

    def rank_top_movies(candidates: DataFrame) -> DataFrame:
        latest_counts = candidates.groupBy(_WINDOW_KEY).agg(
            F.max("n_raters").alias("n_raters")
        )
        ranked = get_top_n_per_group(
            latest_counts, ["window_start"], [F.desc("n_raters"), "movie_id"], n
        )
        return ranked.select("window_start", "rank", "movie_id", "n_raters")

    def process_batch(updated_pairs: DataFrame, label: str) -> None:
        increments = materialize(_count_new_raters(updated_pairs, window_days))
        (min_window_start,) = increments.agg(F.min("window_start")).first()

        def read_affected_counts() -> DataFrame:
            return (
                counts_table.read()
                .filter(F.col("window_start") >= F.lit(min_window_start))
                .join(increments, _WINDOW_KEY, "left_semi")
            )

        totals = (
            read_affected_counts()
            .unionByName(increments)
            .groupBy(_WINDOW_KEY)
            .agg(F.sum("n_raters").alias("n_raters"))
        )
        counts_table.upsert(totals, _WINDOW_KEY, label=label)
        trending_table.replace(
            rank_top_movies(
                trending_table.read().drop("rank").unionByName(read_affected_counts())
            ),
            label,
        )

    stored_counts = counts_table.start_with(
        lambda: _count_new_raters(create_empty_batch(pairs), window_days)
    )
    trending_table.start_with(lambda: rank_top_movies(stored_counts))
    return for_each_batch(
        pairs, store, "trending", process_batch, every, output_mode="update"
    )

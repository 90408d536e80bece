"""Subcommands for streaming jobs."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelkin.cli.options import (
    Jobs,
    list_length_option,
    option,
    scoring_options,
    settings_from_args,
)
from reelkin.settings import Scoring
from reelkin.sources import schemas
from reelkin.sources.inputs import read_movies, read_ratings
from reelkin.sources.store import Store
from reelkin.streaming import monitors, requests, serving
from reelkin.streaming.ingest import ingest_rating_lines
from reelkin.streaming.ratings import (
    keep_genre_affinities,
    keep_ratings,
    keep_user_means,
)
from reelkin.streaming.runner import read_line_stream, read_stream

JOBS = Jobs()

_STREAM_OPTIONS = (
    option(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    ),
    option("--files-per-batch", type=int, help="most new files to take into one batch"),
)
_FORGET_AFTER = option(
    "--forget-after",
    help="bound the memory of seen rows, such as '14 days'; later rows are dropped",
)


def _stream(
    spark: SparkSession, args: argparse.Namespace, input_name: str, schema: StructType
) -> DataFrame:
    return read_stream(spark, getattr(args, input_name), schema, args.files_per_batch)


def _load_static_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame, Store]:
    return (
        read_ratings(spark, args.ratings),
        read_movies(spark, args.movies),
        Store(spark, args.output),
    )


@JOBS.add("stream-ingest", "rating-lines", *_STREAM_OPTIONS)
def _stream_ingest(spark, args):
    """Load rating CSV files as they land."""
    lines = read_line_stream(spark, args.rating_lines, args.files_per_batch)
    ingest_rating_lines(lines, Store(spark, args.output), args.every).awaitTermination()


@JOBS.add("stream-ratings", "new-ratings", "ratings", *_STREAM_OPTIONS)
def _stream_ratings(spark, args):
    """Keep the stored ratings current from the feed."""
    feed = _stream(spark, args, "new_ratings", schemas.RATINGS)
    keep_ratings(
        feed, read_ratings(spark, args.ratings), Store(spark, args.output), args.every
    ).awaitTermination()


@JOBS.add("stream-means", "ratings", *_STREAM_OPTIONS)
def _stream_means(spark, args):
    """Keep user means current while the log streams in."""
    feed = _stream(spark, args, "ratings", schemas.RATINGS)
    keep_user_means(feed, Store(spark, args.output), args.every).awaitTermination()


@JOBS.add("stream-affinities", "new-ratings", "ratings", "movies", *_STREAM_OPTIONS)
def _stream_affinities(spark, args):
    """Keep genre affinities current from the feed."""
    feed = _stream(spark, args, "new_ratings", schemas.RATINGS)
    keep_genre_affinities(
        feed, *_load_static_inputs(spark, args), args.every
    ).awaitTermination()


@JOBS.add(
    "stream-scores",
    "requests",
    "ratings",
    "movies",
    scoring_options,
    *_STREAM_OPTIONS,
    _FORGET_AFTER,
)
def _stream_scores(spark, args):
    """Answer each score request once."""
    request_stream = _stream(spark, args, "requests", schemas.REQUESTS)
    scoring = settings_from_args(Scoring, args)
    query = requests.answer_score_requests(
        request_stream,
        *_load_static_inputs(spark, args),
        scoring,
        args.every,
        args.forget_after,
    )
    query.awaitTermination()


@JOBS.add("stream-conversions", "requests", "new-ratings", *_STREAM_OPTIONS)
def _stream_conversions(spark, args):
    """Match score requests with the ratings that follow them within a day."""
    request_stream = _stream(spark, args, "requests", schemas.REQUESTS)
    feed = _stream(spark, args, "new_ratings", schemas.RATINGS)
    requests.record_conversions(
        request_stream, feed, Store(spark, args.output), every=args.every
    ).awaitTermination()


@JOBS.add(
    "stream-errors",
    "new-ratings",
    "ratings",
    "movies",
    scoring_options,
    *_STREAM_OPTIONS,
    _FORGET_AFTER,
)
def _stream_errors(spark, args):
    """Track the genre model's daily errors on the feed."""
    feed = _stream(spark, args, "new_ratings", schemas.RATING_FEED)
    scoring = settings_from_args(Scoring, args)
    monitors.monitor_errors(
        feed, *_load_static_inputs(spark, args), scoring, args.every, args.forget_after
    ).awaitTermination()


@JOBS.add("stream-trending", "new-ratings", *_STREAM_OPTIONS)
def _stream_trending(spark, args):
    """Keep the chart of movies with the most raters in each sliding week."""
    feed = _stream(spark, args, "new_ratings", schemas.RATING_FEED)
    monitors.track_trending_movies(
        feed, Store(spark, args.output), every=args.every
    ).awaitTermination()


@JOBS.add(
    "stream-lists",
    "requests",
    "new-ratings",
    "ratings",
    "movies",
    list_length_option(10),
    option(
        "--period-seconds",
        type=int,
        default=serving.Schedule.period_seconds,
        help="how stale a list may be",
    ),
    option(
        "--periods-per-refit",
        type=int,
        default=serving.Schedule.periods_per_refit,
        help="how often to refit",
    ),
    option(
        "--refit-iterations",
        type=int,
        default=serving.Schedule.refit_iterations,
        help="passes of a refit",
    ),
    *_STREAM_OPTIONS,
    _FORGET_AFTER,
)
def _stream_lists(spark, args):
    """Answer list requests while the feed keeps the hybrid up to date."""
    request_stream = _stream(spark, args, "requests", schemas.REQUESTS)
    feed = _stream(spark, args, "new_ratings", schemas.RATING_FEED)
    timing = {
        "schedule": settings_from_args(serving.Schedule, args),
        "every": args.every,
        "forget_after": args.forget_after,
    }
    serving.serve_lists(
        request_stream, feed, *_load_static_inputs(spark, args), n=args.n, **timing
    ).awaitTermination()

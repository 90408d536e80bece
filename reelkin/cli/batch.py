"""Subcommands for batch jobs."""

from __future__ import annotations

import argparse
import json
from contextlib import suppress
from datetime import datetime

from pyspark.sql import SparkSession

from reelkin.cli.options import (
    Jobs,
    factor_options,
    hybrid_options,
    hybrid_settings,
    list_length_option,
    neighbour_options,
    option,
    scoring_options,
    settings_from_args,
)
from reelkin.operators.ratings import RatingMatrix
from reelkin.plans import (
    blend,
    delivery,
    experiments,
    exports,
    factors,
    hybrid,
    ingest,
    neighbourhood,
    refresh,
)
from reelkin.plans.audiences import find_audiences
from reelkin.plans.erasure import erase_dormant_accounts
from reelkin.plans.recommender import Recommender
from reelkin.plans.segments import segment_users
from reelkin.queries import find_query
from reelkin.settings import (
    DEFAULT_MEAN,
    WITHOUT_FACTORS,
    FactorSettings,
    NeighbourRule,
    Scoring,
)
from reelkin.sources.exports import SELF_SIMILARITY
from reelkin.sources.inputs import read_movies, read_ratings
from reelkin.sources.store import Store
from reelkin.sources.views import run_sql

JOBS = Jobs()

_USERS = option(
    "--users",
    type=int,
    nargs=2,
    metavar=("FIRST", "LAST"),
    help="serve this inclusive id range only",
)
_PRECOMPUTED = option(
    "--precomputed",
    help="output of 'precompute' or 'similar-users', for its means and similarities",
)
_DEFAULT_MEAN = option(
    "--default-mean",
    type=float,
    default=DEFAULT_MEAN,
    help="mean of a user who has no stored one",
)
_RECOMMENDER_OPTIONS = (
    "ratings",
    "movies",
    hybrid_options,
    _USERS,
    _PRECOMPUTED,
    _DEFAULT_MEAN,
    option("--model", help="output of 'train', to spare the fit"),
    option("--candidates", help="output of 'candidates', to score that pool"),
)


def _build_recommender(spark: SparkSession, args: argparse.Namespace) -> Recommender:
    kwargs = {
        name: getattr(args, name)
        for name in ("precomputed", "default_mean", "model", "candidates")
    }
    settings = hybrid_settings(args)
    return hybrid.open_recommender(
        spark, args.ratings, args.movies, settings, user_range=args.users, **kwargs
    )


@JOBS.add(
    "recommend",
    *_RECOMMENDER_OPTIONS,
    option(
        "--exclude",
        choices=["profile", "rated"],
        default="profile",
        help="which of a user's movies to leave out",
    ),
)
def _recommend(spark, args):
    """Rank hybrid recommendations for every user, with a report."""
    hybrid.publish_recommendations(
        _build_recommender(spark, args), args.output, args.exclude
    )


@JOBS.add(
    "recommend-again",
    "ratings",
    "new-ratings",
    "movies",
    "precomputed",
    hybrid_options,
    _DEFAULT_MEAN,
)
def _recommend_again(spark, args):
    """Recommend from the log and new ratings, with the means and neighbours that an earlier run stored."""
    inputs = args.ratings, args.new_ratings, args.movies, args.precomputed
    hybrid.recommend_from_stored_run(
        spark, *inputs, args.output, hybrid_settings(args), args.default_mean
    )


@JOBS.add("evaluate", *_RECOMMENDER_OPTIONS)
def _evaluate(spark, args):
    """Report each user's in-sample RMSE and MAPE, and their mean and median."""
    hybrid.publish_evaluation(_build_recommender(spark, args), args.output)


@JOBS.add(
    "evaluate-cohorts",
    "ratings",
    "movies",
    "cohorts",
    hybrid_options,
    _PRECOMPUTED,
    _DEFAULT_MEAN,
)
def _evaluate_cohorts(spark, args):
    """Summarise the in-sample errors of many ranges of users in one run."""
    inputs = args.ratings, args.movies, args.cohorts
    hybrid.evaluate_cohorts(
        spark,
        *inputs,
        args.output,
        hybrid_settings(args),
        args.precomputed,
        args.default_mean,
    )


@JOBS.add("score", *_RECOMMENDER_OPTIONS)
def _score(spark, args):
    """Score and rank every user's whole candidate pool."""
    hybrid.publish_scores(_build_recommender(spark, args), args.output)


@JOBS.add("candidates", *_RECOMMENDER_OPTIONS)
def _candidates(spark, args):
    """Store every user's candidate list."""
    hybrid.publish_candidates(_build_recommender(spark, args), args.output)


@JOBS.add(
    "audiences",
    "ratings",
    "movies",
    scoring_options,
    option("-n", type=int, default=20, help="users per movie"),
)
def _audiences(spark, args):
    """List the users whose taste best suits each movie that nobody has rated."""
    find_audiences(
        spark,
        args.ratings,
        args.movies,
        args.output,
        settings_from_args(Scoring, args),
        args.n,
    )


@JOBS.add("precompute", "ratings")
def _precompute(spark, args):
    """Store user means and the similarities of all overlapping pairs."""
    neighbourhood.precompute(spark, args.ratings, args.output)


@JOBS.add("similar-users", "ratings", neighbour_options, _USERS)
def _similar_users(spark, args):
    """List every user's most similar users, with a report."""
    neighbourhood.list_similar_users(
        spark,
        args.ratings,
        args.output,
        settings_from_args(NeighbourRule, args),
        args.users,
    )


@JOBS.add(
    "newcomers",
    "ratings",
    "new-ratings",
    neighbour_options,
    lambda parser: parser.set_defaults(k=None),
)
def _newcomers(spark, args):
    """List the similar users of those who first appear in a batch, with a report."""
    rule = settings_from_args(NeighbourRule, args)
    neighbourhood.list_similar_users_for_new_users(
        spark, args.ratings, args.new_ratings, args.output, rule
    )


@JOBS.add(
    "neighbour-lists",
    "ratings",
    neighbour_options,
    list_length_option(20),
    _USERS,
    _PRECOMPUTED,
    _DEFAULT_MEAN,
)
def _neighbour_lists(spark, args):
    """List the movies that each user's neighbours like best."""
    rule = settings_from_args(NeighbourRule, args)
    neighbourhood.recommend_from_neighbours(
        spark,
        args.ratings,
        args.output,
        rule,
        args.n,
        args.precomputed,
        args.users,
        args.default_mean,
    )


@JOBS.add(
    "from-delivery",
    "rating-lines",
    "movie-lines",
    option("--run-id", required=True, help="repeat an id to resume that run"),
    hybrid_options,
    lambda parser: parser.set_defaults(budget=WITHOUT_FACTORS.budget),
)
def _from_delivery(spark, args):
    """Go from delivered CSV files to published recommendations, in restartable stages."""
    inputs = args.rating_lines, args.movie_lines
    delivery.recommend_from_delivery(
        spark, *inputs, args.output, args.run_id, hybrid_settings(args)
    )


@JOBS.add("ingest-ratings", "rating-lines")
def _ingest_ratings(spark, args):
    """Load rating CSV lines and quarantine the broken ones."""
    ingest.ingest_ratings(spark, args.rating_lines, args.output)


@JOBS.add("ingest-movies", "movie-lines")
def _ingest_movies(spark, args):
    """Load catalogue CSV lines and quarantine the broken ones."""
    ingest.ingest_movies(spark, args.movie_lines, args.output)


@JOBS.add("validate", "ratings", "movies")
def _validate(spark, args):
    """Account for every row of a rating log."""
    ingest.validate_ratings(spark, args.ratings, args.movies, args.output)


@JOBS.add("reduce", "ratings")
def _reduce(spark, args):
    """Reduce a log to one current rating per user and movie."""
    ingest.reduce_ratings(spark, args.ratings, args.output)


@JOBS.add("deviations", "new-ratings", "precomputed", _DEFAULT_MEAN)
def _deviations(spark, args):
    """Express a batch's ratings relative to their users' stored means."""
    ingest.measure_deviations(
        spark, args.new_ratings, args.precomputed, args.output, args.default_mean
    )


@JOBS.add("merge-ratings", "ratings", "new-ratings")
def _merge_ratings(spark, args):
    """Upsert a batch into the stored ratings."""
    ingest.merge_ratings(spark, args.ratings, args.new_ratings, args.output)


@JOBS.add("merge-movies", "movies", "movie-lines")
def _merge_movies(spark, args):
    """Upsert a delivered edition into the stored catalogue."""
    ingest.merge_movies(spark, args.movies, args.movie_lines, args.output)


@JOBS.add("refresh-means", "ratings", "new-ratings")
def _refresh_means(spark, args):
    """Update the stored means of a batch's users."""
    refresh.refresh_means(spark, args.ratings, args.new_ratings, args.output)


@JOBS.add("refresh-similarities", "ratings", "new-ratings")
def _refresh_similarities(spark, args):
    """Update the stored similarities that a batch affects."""
    refresh.refresh_similarities(spark, args.ratings, args.new_ratings, args.output)


@JOBS.add(
    "refresh-lists", "ratings", "new-ratings", neighbour_options, list_length_option(20)
)
def _refresh_lists(spark, args):
    """Apply to the stored neighbour lists what a batch changes."""
    rule = settings_from_args(NeighbourRule, args)
    refresh.refresh_neighbour_lists(
        spark, args.ratings, args.new_ratings, args.output, rule, args.n
    )


@JOBS.add(
    "erase-dormant",
    "ratings",
    "tags",
    "new-ratings",
    "requests",
    option(
        "--cutoff",
        type=datetime.fromisoformat,
        required=True,
        help="erase whoever has been inactive since then",
    ),
    neighbour_options,
)
def _erase_dormant(spark, args):
    """Erase long-inactive accounts from the stored tables, and repair the neighbour lists that named them."""
    inputs = args.ratings, args.tags, args.new_ratings, args.requests
    erase_dormant_accounts(
        spark,
        *inputs,
        args.output,
        args.cutoff,
        settings_from_args(NeighbourRule, args),
    )


@JOBS.add("export-means", "ratings")
def _export_means(spark, args):
    """Write user means as CSV."""
    exports.export_means(spark, args.ratings, args.output)


@JOBS.add(
    "export-matrices",
    "ratings",
    "cohorts",
    option(
        "--diagonal",
        type=float,
        default=SELF_SIMILARITY,
        help="what stands for a user's similarity to themselves",
    ),
)
def _export_matrices(spark, args):
    """Write each cohort's dense similarity matrix as CSV."""
    exports.export_matrices(
        spark, args.ratings, args.cohorts, args.output, args.diagonal
    )


@JOBS.add("import-precomputed", "means-csv", "matrix-csv")
def _import_precomputed(spark, args):
    """Turn means and a dense matrix in CSV into an input for --precomputed."""
    exports.import_precomputed(spark, args.means_csv, args.matrix_csv, args.output)


@JOBS.add("train", "ratings", factor_options)
def _train(spark, args):
    """Fit and store the factor model."""
    factors.train_model(
        spark, args.ratings, args.output, settings_from_args(FactorSettings, args)
    )


@JOBS.add("tune", "ratings")
def _tune(spark, args):
    """Choose the factor model's size and regularisation on held-out ratings."""
    factors.tune_model(spark, args.ratings, args.output)


@JOBS.add(
    "factor-lists",
    "model",
    list_length_option(50),
    option("--requests", help="serve only the users who ask for a list in these calls"),
    option("--approximate", action="store_true", help="search a shortlist of movies"),
)
def _factor_lists(spark, args):
    """List each user's best-predicted movies under a stored factor model."""
    factors.recommend_from_model(
        spark, args.model, args.output, args.n, args.requests, not args.approximate
    )


@JOBS.add("fold-in", "ratings", "new-ratings", list_length_option(50))
def _fold_in(spark, args):
    """Add newcomers to the factor model that is stored in the output folder."""
    factors.fold_in_newcomers(
        spark, args.ratings, args.new_ratings, args.output, args.n
    )


@JOBS.add("holdout", "ratings")
def _holdout(spark, args):
    """Split each user's ratings by time into a training and a test set."""
    experiments.write_holdout(spark, args.ratings, args.output)


@JOBS.add("blend", "ratings", "movies")
def _blend(spark, args):
    """Learn how to combine the factor, neighbour and genre predictions."""
    blend.train_blend(spark, args.ratings, args.movies, args.output)


@JOBS.add(
    "segment",
    "ratings",
    "movies",
    option("--segments", type=int, default=8, help="number of segments"),
)
def _segment(spark, args):
    """Cluster users by genre affinity."""
    segment_users(spark, args.ratings, args.movies, args.output, args.segments)


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    with suppress(ValueError):
        return name, json.loads(value)
    return name, value


@JOBS.add(
    "sql",
    "ratings",
    "movies",
    option(
        "text",
        help="a query over current_ratings, user_means, catalogue and rated_movies",
    ),
    option(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="value of :NAME",
    ),
)
def _sql(spark, args):
    """Store the result of an SQL query over the cleaned data."""
    matrix = RatingMatrix.from_log(read_ratings(spark, args.ratings))
    movies = read_movies(spark, args.movies)
    Store(spark, args.output).table("result").replace(
        run_sql(matrix, movies, args.text, dict(args.set))
    )


@JOBS.add(
    "query",
    option("name", help="a function in reelkin.queries"),
    option(
        "--data",
        required=True,
        help="a folder with ratings.parquet and the other inputs",
    ),
)
def _query(spark, args):
    """Store the result of one of the ready-made queries on a data folder."""
    Store(spark, args.output).table(args.name).replace(
        find_query(args.name)(spark, args.data)
    )

"""Subcommand registration and shared command-line options."""

from __future__ import annotations

import argparse
from collections.abc import Callable
from dataclasses import fields

from pyspark.sql import SparkSession

from reelkin.settings import FactorSettings, HybridSettings, NeighbourRule, Scoring

Options = Callable[[argparse.ArgumentParser], None]
Job = Callable[[SparkSession, argparse.Namespace], None]

LOCATIONS = {
    "ratings": "the rating log",
    "new-ratings": "a batch or feed of new ratings",
    "movies": "the catalogue",
    "tags": "the users' tags of movies",
    "cohorts": "the table of user-id ranges",
    "requests": "the calls to the service",
    "rating-lines": "delivered rating files (csv:PATH) or a table of their lines",
    "movie-lines": "delivered catalogue files (csv:PATH) or a table of their lines",
    "means-csv": "headerless 'user,mean' lines",
    "matrix-csv": "a wide similarity matrix",
    "model": "the output of 'train'",
    "precomputed": "the output of an earlier job that stored means, such as 'similar-users' or 'precompute'",
    "output": "the folder for the job's tables and reports",
}


class Jobs:
    """A registry of subcommands."""

    def __init__(self) -> None:
        self._declared: list[tuple[str, Job, tuple[str | Options, ...]]] = []

    def add(self, name: str, *arguments: str | Options) -> Callable[[Job], Job]:
        """Register the decorated job with its input ``LOCATIONS`` and option groups. Its docstring is the help text."""

        def register(job: Job) -> Job:
            self._declared.append((name, job, (*arguments, "output")))
            return job

        return register

    def attach(self, subparsers) -> None:
        """Add a subparser for each registered job."""
        for name, job, arguments in self._declared:
            parser = subparsers.add_parser(
                name,
                help=job.__doc__,
                description=job.__doc__,
                formatter_class=argparse.ArgumentDefaultsHelpFormatter,
            )
            parser.set_defaults(run=job)
            for argument in arguments:
                if isinstance(argument, str):
                    kwargs = {
                        "metavar": "LOCATION",
                        "default": argparse.SUPPRESS,
                        "help": LOCATIONS[argument],
                    }
                    parser.add_argument(f"--{argument}", required=True, **kwargs)
                else:
                    argument(parser)


def option(*flags: str, **kwargs) -> Options:
    """Return an option group that adds a single argument to a parser."""
    return lambda parser: parser.add_argument(*flags, **kwargs)


def _parse_count_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


def neighbour_options(parser: argparse.ArgumentParser) -> None:
    """Add options for the ``NeighbourRule`` fields."""
    parser.add_argument(
        "-k",
        type=_parse_count_or_all,
        default=NeighbourRule.k,
        help="neighbours per user, or 'all'",
    )
    parser.add_argument(
        "--min-common",
        type=int,
        default=NeighbourRule.min_common,
        help="movies to share",
    )
    parser.add_argument(
        "--keep-ties", action="store_true", help="keep all users of equal similarity"
    )


def scoring_options(parser: argparse.ArgumentParser) -> None:
    """Add options for the ``Scoring`` fields."""
    parser.add_argument(
        "--bonus",
        type=float,
        default=Scoring.bonus,
        help="multiplier of a positive affinity",
    )
    parser.add_argument(
        "--penalty",
        type=float,
        default=Scoring.penalty,
        help="multiplier of a negative affinity",
    )
    parser.add_argument(
        "--step", type=float, default=Scoring.step, help="scores are multiples of this"
    )
    parser.add_argument(
        "--unseen-term",
        type=float,
        default=Scoring.unseen_term,
        help="term of an unseen genre",
    )


def factor_options(parser: argparse.ArgumentParser) -> None:
    """Add options for the ``FactorSettings`` fields."""
    parser.add_argument(
        "--n-factors",
        type=int,
        default=FactorSettings.n_factors,
        help="length of a vector",
    )
    parser.add_argument(
        "--iterations",
        type=int,
        default=FactorSettings.iterations,
        help="passes of the fit",
    )
    parser.add_argument(
        "--regularisation",
        type=float,
        default=FactorSettings.regularisation,
        help="per rating",
    )
    parser.add_argument(
        "--seed",
        type=int,
        default=FactorSettings.seed,
        help="seed of the starting vectors",
    )


def hybrid_options(parser: argparse.ArgumentParser) -> None:
    """Add options for the ``HybridSettings`` fields, including its nested settings."""
    defaults = HybridSettings()
    parser.add_argument(
        "--budget", type=int, default=defaults.budget, help="candidates per user"
    )
    parser.add_argument(
        "--profile-size",
        type=_parse_count_or_all,
        default=defaults.profile_size,
        help="movies, or 'all'",
    )
    parser.add_argument(
        "--neighbour-quota",
        type=int,
        default=defaults.neighbour_quota,
        help="neighbour candidates",
    )
    parser.add_argument(
        "--distinct-movies",
        action="store_true",
        help="pool each movie only once per user",
    )
    for add_options in (neighbour_options, scoring_options, factor_options):
        add_options(parser)


def list_length_option(default: int) -> Options:
    """Return the ``-n`` option, which sets the number of movies per user."""
    return option("-n", type=int, default=default, help="movies per user")


def settings_from_args(kind: type, args: argparse.Namespace, **nested):
    """Build a settings dataclass from the parsed arguments that match its field names."""
    return kind(
        **{
            field.name: nested.get(field.name) or getattr(args, field.name)
            for field in fields(kind)
        }
    )


def hybrid_settings(args: argparse.Namespace) -> HybridSettings:
    """Build ``HybridSettings`` from the arguments defined by ``hybrid_options``."""
    nested = {
        "neighbours": NeighbourRule,
        "scoring": Scoring,
        "factors": FactorSettings,
    }
    return settings_from_args(
        HybridSettings,
        args,
        **{name: settings_from_args(cls, args) for name, cls in nested.items()},
    )

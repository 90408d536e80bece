"""Model evaluation and hyperparameter tuning on held-out ratings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property, partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.genres import genre_score
from reelkin.functions.ratings import deviation, squared_error
from reelkin.functions.rounding import round9
from reelkin.operators.errors import summarise_errors, user_errors
from reelkin.operators.factors import FactorTrainer
from reelkin.operators.grids import complete, each_of
from reelkin.operators.holdout import ranking_quality, source_quality, split_by_time
from reelkin.operators.lift import (
    lift_adjusted_mean,
    predict_from_neighbours,
    get_neighbour_votes,
    get_top_lifts,
)
from reelkin.operators.neighbours import find_nearest_neighbours
from reelkin.operators.pool import union_candidate_lists
from reelkin.operators.ratings import (
    RATING_COLUMNS,
    RATING_KEY,
    RatingMatrix,
    current_ratings,
)
from reelkin.operators.similarity import compute_candidates_for_rules
from reelkin.operators.taste import learn_tastes, match_genres, select_profiles
from reelkin.plans.recommender import Recommender
from reelkin.runtime.concurrency import run_in_parallel
from reelkin.runtime.scratch import materialize
from reelkin.settings import WITHOUT_FACTORS, HybridSettings, NeighbourRule, Scoring
from reelkin.sources.inputs import read_ratings
from reelkin.sources.store import Store


class Holdout:
    """A per-user temporal split of the ratings. Models are fitted on ``train`` and evaluated on ``test``."""

    def __init__(
        self,
        ratings: DataFrame,
        test_one_in: int = 5,
        *,
        skew_of: DataFrame | None = None,
    ):
        self.rows = materialize(split_by_time(ratings, test_one_in, skew_of=skew_of))
        self.train_rows = self.rows.filter(F.col("split_name") == "train").select(
            RATING_COLUMNS
        )
        self.test_rows = self.rows.filter(F.col("split_name") == "test").select(
            RATING_COLUMNS
        )
        self.test = self.test_rows.drop("ts")
        self.spark = ratings.sparkSession

    @classmethod
    def from_log(cls, log: DataFrame, test_one_in: int = 5) -> Holdout:
        """Split the current ratings of a raw log."""
        return cls(current_ratings(log), test_one_in, skew_of=log)

    @cached_property
    def train(self) -> RatingMatrix:
        """The rating matrix of the training set."""
        return RatingMatrix(self.train_rows)

    def liked(self) -> DataFrame:
        """Return the user-movie pairs in the test set rated above the user's training mean."""
        return (
            self.train.with_means(self.test).filter(deviation() > 0).select(RATING_KEY)
        )


def write_holdout(
    spark: SparkSession, ratings: str, output: str, test_one_in: int = 5
) -> DataFrame:
    """Write the ``train`` and ``test`` sets, and return every rating with its ``split_name``."""
    holdout = Holdout.from_log(read_ratings(spark, ratings), test_one_in)
    store = Store(spark, output)
    run_in_parallel(
        spark,
        lambda: store.table("train").replace(holdout.train_rows),
        lambda: store.table("test").replace(holdout.test_rows),
    )
    return holdout.rows


def _explode_scores(scorings: Sequence[Scoring], *param_names: str) -> Column:
    """Build a generator column with one row per scoring config: its ``score`` and the parameters in ``param_names``."""
    variants = [
        F.struct(
            *[F.lit(getattr(config, name)).alias(name) for name in param_names],
            genre_score(config).alias("score"),
        )
        for config in scorings
    ]
    return F.inline(F.array(*variants))


def compute_genre_errors(
    holdout: Holdout, movies: DataFrame, scoring: Scoring = Scoring()
) -> DataFrame:
    """Compute per-user test errors for the genre score, plus the baseline RMSE of predicting the user's mean."""
    matched = match_genres(holdout.test, learn_tastes(holdout.train, movies), movies)
    baseline_rmse = round9(F.sqrt(F.avg(squared_error("mean_rating"))))
    errors = user_errors(
        matched.withColumn("score", genre_score(scoring)), baseline_rmse=baseline_rmse
    )
    return errors.withColumnRenamed("n_scored", "n_test")


def predict_test_from_neighbours(
    holdout: Holdout, rule: NeighbourRule = NeighbourRule()
) -> DataFrame:
    """Return each test rating with its prediction from the user's neighbours in the training set."""
    return predict_from_neighbours(
        holdout.train, find_nearest_neighbours(holdout.train, rule), holdout.test
    )


def evaluate_list_quality(
    holdout: Holdout,
    movies: DataFrame,
    settings: HybridSettings = WITHOUT_FACTORS,
    k: int = 10,
) -> DataFrame:
    """Evaluate each user's top ``k`` distinct, unrated recommendations against the test movies they liked."""
    if settings.factor_quota:
        settings = replace(settings, distinct_movies=True)
    recommendations = Recommender(holdout.train, movies, settings).recommendations(
        "rated", k
    )
    return ranking_quality(recommendations, holdout.liked(), k)


def compare_sources(
    holdout: Holdout, settings: HybridSettings = HybridSettings()
) -> DataFrame:
    """Compare the quality of factor and neighbour candidates to help set their quotas."""
    train = holdout.train
    factor, neighbour = run_in_parallel(
        holdout.spark,
        lambda: materialize(
            FactorTrainer(train.ratings)
            .fit(settings.factors)
            .recommend(settings.factor_quota)
        ),
        lambda: materialize(
            get_top_lifts(
                train,
                find_nearest_neighbours(train, settings.neighbours),
                settings.neighbour_quota,
            )
        ),
    )
    return source_quality(
        union_candidate_lists({"factor": factor, "neighbour": neighbour}),
        train.ratings,
        holdout.liked(),
    )


def sweep_multipliers(
    holdout: Holdout,
    movies: DataFrame,
    penalties: Sequence[float] = (0.5, 1.0, 1.5, 2.0),
    bonuses: Sequence[float] = (0.5, 1.0, 1.5),
) -> DataFrame:
    """Summarise per-user test errors for each penalty and bonus. Affinities are looked up once for the whole grid."""
    scorings = [
        Scoring(penalty=penalty, bonus=bonus)
        for penalty, bonus in product(penalties, bonuses)
    ]
    param_cols = ["penalty", "bonus"]
    matched = match_genres(holdout.test, learn_tastes(holdout.train, movies), movies)
    errors = user_errors(
        matched.select("user_id", "rating", _explode_scores(scorings, *param_cols)),
        param_cols,
    )
    return complete(
        summarise_errors(errors, param_cols),
        ["n_users"],
        penalty=penalties,
        bonus=bonuses,
    )


def sweep_profile_sizes(
    holdout: Holdout,
    movies: DataFrame,
    sizes: Sequence[int | None] = (10, 30, 100, None),
    unseen_terms: Sequence[int] = (0, 100),
) -> DataFrame:
    """Summarise per-user test errors for each profile size (``None`` is labelled ``all``) and unseen-genre term."""
    train = holdout.train
    labels = ["all" if size is None else str(size) for size in sizes]
    max_profiles = materialize(
        select_profiles(train, movies, None if None in sizes else max(sizes))
    )

    def score_profile_size(size: int | None, label: str) -> DataFrame:
        tastes = learn_tastes(
            train,
            movies,
            (
                max_profiles
                if size is None
                else max_profiles.filter(F.col("rank") <= size)
            ),
        )
        return match_genres(holdout.test, tastes, movies).select(
            "user_id",
            "rating",
            F.exists("genre_affinities", lambda affinity: affinity.isNull()).alias(
                "is_unmatched"
            ),
            F.lit(label).alias("profile_size"),
            _explode_scores(
                [Scoring(unseen_term=term) for term in unseen_terms], "unseen_term"
            ),
        )

    param_cols = ["profile_size", "unseen_term"]
    scores = run_in_parallel(
        holdout.spark,
        *[
            partial(score_profile_size, size, label)
            for size, label in zip(sizes, labels)
        ],
    )
    metrics = (
        user_errors(
            reduce(DataFrame.unionByName, scores),
            param_cols,
            n_unmatched=F.count_if("is_unmatched"),
        )
        .groupBy(param_cols)
        .agg(
            F.count("*").alias("n_users"),
            F.sum("n_unmatched").alias("n_unmatched"),
            F.avg("rmse").alias("mean_rmse"),
            F.avg("mape").alias("mean_mape"),
        )
    )
    return complete(
        metrics,
        ["n_users", "n_unmatched"],
        profile_size=labels,
        unseen_term=unseen_terms,
    )


def sweep_neighbour_counts(
    holdout: Holdout,
    counts: Sequence[int] = (5, 10, 40),
    overlaps: Sequence[int] = (1, 3, 5),
) -> DataFrame:
    """Compute coverage and test RMSE of neighbour predictions for each neighbour count and minimum overlap.

    The similarities are computed once, and the neighbours' ratings are fetched once, for the largest count.
    """
    train = holdout.train
    rules = [NeighbourRule(max(counts), min_common) for min_common in overlaps]
    similarities = materialize(compute_candidates_for_rules(train, rules))

    def find_neighbours(rule: NeighbourRule) -> DataFrame:
        neighbours = find_nearest_neighbours(train, rule, similarities=similarities)
        return neighbours.select(
            "user_id",
            "neighbour_id",
            "rank",
            F.lit(rule.min_common).alias("min_common"),
        )

    param_cols = ["k", "min_common"]
    neighbours_by_rule = run_in_parallel(
        holdout.spark, *[partial(find_neighbours, rule) for rule in rules]
    )
    lifts = (
        get_neighbour_votes(
            train,
            reduce(DataFrame.unionByName, neighbours_by_rule),
            holdout.test.select(RATING_KEY),
        )
        .select("*", each_of(k=counts))
        .filter(F.col("rank") <= F.col("k"))
        .groupBy(*param_cols, *RATING_KEY)
        .agg(F.avg("pct").alias("lift"))
    )
    metrics = (
        train.with_means(holdout.test)
        .select("*", each_of(k=counts, min_common=overlaps))
        .join(lifts, [*param_cols, *RATING_KEY], "left")
        .withColumn("score", lift_adjusted_mean())
        .groupBy(param_cols)
        .agg(
            F.count("*").alias("n_test"),
            F.count("lift").alias("n_covered"),
            F.sqrt(F.avg(squared_error())).alias("rmse"),
        )
    )
    return complete(metrics, ["n_test", "n_covered"], k=counts, min_common=overlaps)

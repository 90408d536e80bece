"""Transform the raw rating log into the sparse user-movie matrix used by all models."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkin.functions.ratings import deviation, is_valid, pct_deviation, recency_key
from reelkin.functions.rounding import round9
from reelkin.operators.joins import is_hot_key, skew_join, register_key_counts
from reelkin.operators.ranking import add_row_numbers
from reelkin.runtime.limits import LONG_HISTORY_THRESHOLD
from reelkin.runtime.scratch import materialize, materialize_with_metrics
from reelkin.settings import DEFAULT_MEAN

RATING_KEY = ["user_id", "movie_id"]
RATING_COLUMNS = [*RATING_KEY, "rating", "ts"]
SEGMENT_LENGTH = 1_000


def append_ratings(log: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return the rating log with ``new_rows`` appended."""
    return log.select(RATING_COLUMNS).unionByName(new_rows.select(RATING_COLUMNS))


def current_ratings(log: DataFrame) -> DataFrame:
    """Return the latest valid rating for each user-movie pair; ``n_rows`` counts the pair's valid rows."""
    return (
        log.filter(is_valid())
        .groupBy(RATING_KEY)
        .agg(F.max(recency_key()).alias("latest"), F.count("*").alias("n_rows"))
        .select(*RATING_KEY, "latest.rating", "latest.ts", "n_rows")
    )


def _split_triples_by_skew(log: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the current ratings of non-hot and hot users separately, shuffling each row once.

    The non-hot ratings are partitioned by user. The second result is ``None`` if there are no hot keys.
    """
    is_hot = is_hot_key(log, "user_id")
    columns = [*RATING_KEY, "rating"]
    non_hot_ratings = current_ratings(
        (log if is_hot is None else log.filter(~is_hot)).repartition("user_id")
    ).select(columns)
    return non_hot_ratings, (
        None if is_hot is None else current_ratings(log.filter(is_hot)).select(columns)
    )


def materialize_rating_triples(log: DataFrame) -> DataFrame:
    """Write the current ``user_id``, ``movie_id`` and ``rating`` to a scratch table for repeated scans.

    Rows are clustered by user, which reduces the size of the table and of downstream shuffles.
    """
    non_hot_ratings, hot_ratings = _split_triples_by_skew(log)
    return materialize(
        non_hot_ratings
        if hot_ratings is None
        else non_hot_ratings.unionByName(hot_ratings)
    )


def get_distinct_raters(log: DataFrame) -> DataFrame:
    """Return the distinct users with at least one valid rating."""
    return log.filter(is_valid()).select("user_id").distinct()


def _mean_rating() -> Column:
    return F.col("rating_sum") / F.col("n_ratings")


def user_means(ratings: DataFrame) -> DataFrame:
    """Compute the count, sum and mean of each user's ratings. Half-star values sum exactly in any order."""
    return (
        ratings.groupBy("user_id")
        .agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum"))
        .withColumn("mean_rating", _mean_rating())
    )


def with_stored_mean(
    df: DataFrame,
    stored_means: DataFrame,
    default_mean: float = DEFAULT_MEAN,
    *,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Add ``mean_rating`` from ``stored_means``. Unmatched users get ``default_mean`` and are flagged ``is_default``."""
    joined = skew_join(
        df,
        stored_means.select("user_id", "mean_rating"),
        "user_id",
        "left",
        skew_of=skew_of,
    )
    return joined.withColumns(
        {
            "is_default": F.col("mean_rating").isNull(),
            "mean_rating": F.coalesce("mean_rating", F.lit(default_mean)),
        }
    )


def compute_rating_deviations(
    ratings: DataFrame, stored_means: DataFrame, default_mean: float = DEFAULT_MEAN
) -> DataFrame:
    """Compute each rating's deviation from the user's stored mean, in stars and as a percentage."""
    return with_stored_mean(ratings, stored_means, default_mean).select(
        *RATING_KEY,
        "rating",
        "mean_rating",
        "is_default",
        round9(deviation()).alias("deviation"),
        round9(pct_deviation()).alias("pct_deviation"),
    )


def build_vector_segments(
    ratings: DataFrame, segment_length: int = SEGMENT_LENGTH
) -> DataFrame:
    """Split each user's sparse rating vector, sorted by movie, into numbered segments of at most ``segment_length``.

    Use this storage format when a user may have more ratings than fit in a single row.
    """
    return (
        add_row_numbers(
            ratings.select(*RATING_KEY, "rating"), ["user_id"], ["movie_id"]
        )
        .groupBy(
            "user_id",
            F.ceil(F.col("position") / segment_length).cast("int").alias("segment_no"),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("movie_id", "rating"))).alias("cells")
        )
        .select(
            "user_id",
            "segment_no",
            F.size("cells").cast("long").alias("n_ratings"),
            F.col("cells.movie_id").alias("movie_ids"),
            F.col("cells.rating").alias("rating_values"),
        )
    )


def build_rating_vectors(ratings: DataFrame) -> DataFrame:
    """Build one row per user with their full rating vector. The final step only concatenates sorted segments."""
    return (
        build_vector_segments(ratings)
        .groupBy("user_id")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.sort_array(
                F.collect_list(F.struct("segment_no", "movie_ids", "rating_values"))
            ).alias("segments"),
        )
        .select(
            "user_id",
            "n_ratings",
            F.flatten("segments.movie_ids").alias("movie_ids"),
            F.flatten("segments.rating_values").alias("rating_values"),
        )
    )


class RatingMatrix:
    """Current ratings and per-user statistics, computed once and shared across models.

    Args:
        ratings: one valid row per user and movie; should be cheap to scan repeatedly.
        stored_means: means from a previous run, used instead of recomputing them.
        default_mean: the fallback mean for users missing from ``stored_means``.

    Attributes:
        longest_history: the maximum number of ratings for any user.
        co_rater_history: the expected rating count of the user of a randomly chosen rating, excluding long histories.
    """

    def __init__(
        self,
        ratings: DataFrame,
        stored_means: DataFrame | None = None,
        default_mean: float = DEFAULT_MEAN,
    ):
        self.ratings = ratings.select(*RATING_KEY, "rating")
        means = user_means(self.ratings)
        if stored_means is not None:
            means = with_stored_mean(
                means.drop("mean_rating"), stored_means, default_mean
            ).drop("is_default")
        short_history_size = F.when(
            F.col("n_ratings") <= LONG_HISTORY_THRESHOLD.of(self.spark),
            F.col("n_ratings"),
        )
        self.means, metrics = materialize_with_metrics(
            means,
            longest=F.max("n_ratings"),
            typical=F.sum(F.pow(short_history_size, 2)) / F.sum(short_history_size),
        )
        self.longest_history = metrics.longest or 0
        self.co_rater_history = metrics.typical or 0.0
        register_key_counts(self.ratings, self.means.select("user_id", "n_ratings"))

    @classmethod
    def from_log(
        cls,
        log: DataFrame,
        stored_means: DataFrame | None = None,
        default_mean: float = DEFAULT_MEAN,
    ) -> RatingMatrix:
        """Build the matrix from the raw log, dropping invalid and superseded rows.

        Ratings are materialized once, partitioned by user and with each user's count and sum, so the same table
        also backs ``cells``. This takes a single shuffle. Only hot users, whose rows are split across tasks,
        need a join to get their statistics.
        """
        (non_hot_ratings, hot_ratings), user_window = _split_triples_by_skew(
            log
        ), Window.partitionBy("user_id")
        stat_cols = {
            "n_ratings": F.count("*").over(user_window),
            "rating_sum": F.sum("rating").over(user_window),
        }
        with_stats = non_hot_ratings.withColumns(stat_cols)
        if stored_means is not None:
            non_hot_log = (
                log if hot_ratings is None else log.filter(~is_hot_key(log, "user_id"))
            )
            with_stats = with_stored_mean(
                with_stats, stored_means, default_mean, skew_of=non_hot_log
            ).drop("is_default")
        if hot_ratings is not None:
            with_stats = with_stats.unionByName(hot_ratings, allowMissingColumns=True)
        table = materialize(with_stats)
        if stored_means is None:
            table = table.withColumn("mean_rating", _mean_rating())
        matrix = cls(table, stored_means, default_mean)
        has_stats = F.isnotnull("n_ratings")
        matrix.cells = table.filter(has_stats)
        if hot_ratings is not None:
            matrix.cells = matrix.cells.unionByName(
                matrix.with_means(
                    table.filter(~has_stats).select(non_hot_ratings.columns)
                )
            )
        return matrix

    @property
    def spark(self) -> SparkSession:
        return self.ratings.sparkSession

    def with_means(self, df: DataFrame) -> DataFrame:
        """Add ``n_ratings``, ``rating_sum`` and ``mean_rating`` to a DataFrame derived from the ratings."""
        return skew_join(df, self.means, "user_id", skew_of=self.ratings)

    @cached_property
    def cells(self) -> DataFrame:
        """All ratings joined with their per-user statistics."""
        return materialize(self.with_means(self.ratings))

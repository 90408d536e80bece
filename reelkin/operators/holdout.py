"""Per-user temporal train/test split, and recommendation metrics on the held-out data."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.operators.grids import complete
from reelkin.operators.joins import is_hot_key
from reelkin.operators.ranking import add_row_numbers
from reelkin.operators.ratings import RATING_COLUMNS, RATING_KEY


def split_by_time(
    ratings: DataFrame, test_divisor: int = 5, *, skew_of: DataFrame | None = None
) -> DataFrame:
    """Add ``split_name``: ``test`` for the latest ``n // test_divisor`` of a user's n ratings, otherwise ``train``.

    Only hot keys use sliced row numbering; other users use a plain window. ``skew_of`` is an optional,
    cheaper DataFrame in which to detect the hot keys.
    """
    df = ratings.select(RATING_COLUMNS)
    order_cols = ["ts", "movie_id"]
    is_hot = is_hot_key(ratings if skew_of is None else skew_of, "user_id")
    window = Window.partitionBy("user_id")
    rank_cols = {
        "position": F.row_number().over(window.orderBy(*order_cols)),
        "group_size": F.count("*").over(window),
    }
    numbered = (df if is_hot is None else df.filter(~is_hot)).withColumns(rank_cols)
    if is_hot is not None:
        numbered = numbered.unionByName(
            add_row_numbers(df.filter(is_hot), ["user_id"], order_cols)
        )
    recency_rank = F.col("group_size") - F.col("position") + 1
    split_name = F.when(
        recency_rank * test_divisor <= F.col("group_size"), "test"
    ).otherwise("train")
    return numbered.select(*RATING_COLUMNS, split_name.alias("split_name"))


def ranking_quality(
    recommendations: DataFrame, liked: DataFrame, k: int = 10
) -> DataFrame:
    """Compute precision, recall and NDCG at ``k`` of ranked ``recommendations`` for each user with ``liked`` movies."""
    top_k = recommendations.filter(F.col("rank") <= k).select(*RATING_KEY, "rank")
    hit_rank = F.when(F.col("is_liked"), F.col("rank"))
    ideal_dcg_by_rank = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    ideal_dcg = F.element_at(
        ideal_dcg_by_rank, F.least("n_liked", F.lit(k)).cast("int")
    )
    return (
        liked.select(*RATING_KEY, F.lit(True).alias("is_liked"))
        .join(top_k, RATING_KEY, "full")
        .groupBy("user_id")
        .agg(
            F.count("is_liked").alias("n_liked"),
            F.count("rank").alias("n_listed"),
            F.count(hit_rank).alias("n_hits"),
            F.coalesce(F.sum(1 / F.log2(hit_rank + 1)), F.lit(0.0)).alias("gain"),
        )
        .filter(F.col("n_liked") > 0)
        .withColumns(
            {
                f"precision_at_{k}": F.col("n_hits") / k,
                f"recall_at_{k}": F.col("n_hits") / F.col("n_liked"),
                f"ndcg_at_{k}": F.least(F.col("gain") / ideal_dcg, F.lit(1.0)),
            }
        )
        .drop("gain")
    )


def source_quality(
    candidates: DataFrame, train: DataFrame, liked: DataFrame
) -> DataFrame:
    """Count the factor and neighbour candidates that were already seen, later liked or proposed by both sources."""
    sources = ("factor", "neighbour")
    labelled_pairs = (
        candidates.select(*RATING_KEY, "source")
        .union(train.select(*RATING_KEY, F.lit("seen")))
        .union(liked.select(*RATING_KEY, F.lit("hit")))
    )
    metrics = (
        # Each pair's few rows come from different tables, so map-side aggregation would not reduce the shuffle.
        labelled_pairs.repartition(*RATING_KEY)
        .groupBy(RATING_KEY)
        .agg(
            *[
                F.bool_or(F.col("source") == name).alias(name)
                for name in (*sources, "seen", "hit")
            ]
        )
        .withColumn("is_shared", F.col("factor") & F.col("neighbour"))
        .unpivot(
            ["movie_id", "seen", "hit", "is_shared"],
            list(sources),
            "source",
            "proposed",
        )
        .filter("proposed")
        .groupBy("source")
        .agg(
            F.count("*").alias("n_candidates"),
            F.count_if("seen").alias("n_seen"),
            F.count_if("hit").alias("n_hits"),
            F.count_if("is_shared").alias("n_shared"),
            F.count_distinct("movie_id").alias("n_movies"),
        )
    )
    return complete(metrics, metrics.columns[1:], source=sources)

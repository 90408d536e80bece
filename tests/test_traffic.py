"""Tests for the number of shuffles, sorts and writes in each step of a large run. All ratings are synthetic."""

import re

import pytest

from reelkin.operators.factors import FactorTrainer
from reelkin.operators.holdout import source_quality
from reelkin.operators.neighbours import rank_neighbours
from reelkin.operators.partners import rank_partners
from reelkin.operators.pool import assign_slots, rank_by_taste
from reelkin.operators.rating_blocks import RatingBlocks
from reelkin.operators.ratings import (
    RatingMatrix,
    current_ratings,
    materialize_rating_triples,
)
from reelkin.operators.similarity import symmetrize_pairs, compute_user_similarities
from reelkin.operators.taste import select_profiles
from reelkin.operators.vector_search import top_products
from reelkin.plans.experiments import Holdout
from reelkin.plans.recommender import Recommender
from reelkin.runtime.limits import HOT_KEY_ROWS, ROWS_PER_TASK
from reelkin.runtime.scratch import materialize
from reelkin.settings import (
    WITHOUT_FACTORS,
    FactorSettings,
    HybridSettings,
    NeighbourRule,
    Scoring,
)
from tests.helpers import assert_same_rows, configured, collect_sorted_rows


@pytest.fixture(scope="module", autouse=True)
def as_if_large(spark):
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, HOT_KEY_ROWS.setting: 100}
    ):
        yield


@pytest.fixture(scope="module")
def log(spark, as_if_large):
    """Build a skewed rating log: user 0 rates all 150 movies twice, and 200 other users have ten ratings each."""
    ratings_sql = """SELECT if(id < 300, 0, 1 + id % 200) AS user_id, pmod(if(id < 300, id, hash(id)), 150) AS movie_id,
              (pmod(xxhash64(id), 10) + 1) / 2 AS rating, nullif(id % 7, 0) AS ts FROM range(2300)"""
    return materialize(spark.sql(ratings_sql))


@pytest.fixture(scope="module")
def recommender(spark, log):
    movies = spark.sql(
        "SELECT id AS movie_id, string(id) AS title, concat(id % 3, '|', id % 5) genres FROM range(140)"
    )
    return Recommender(RatingMatrix.from_log(log), materialize(movies), WITHOUT_FACTORS)


def get_physical_plan(df):
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def count_shuffles_after_scan(df, column):
    """Return the maximum number of shuffles between any scan that reads ``column`` and the result."""

    def count_exchanges_per_path(node):
        children = [node.children().apply(i) for i in range(node.children().size())]
        if not children:
            return [0] if re.search(rf"\b{column}#", node.output().toString()) else []
        return [
            count + (node.nodeName() == "Exchange")
            for child in children
            for count in count_exchanges_per_path(child)
        ]

    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return max(
            count_exchanges_per_path(
                df.select("*")._jdf.queryExecution().executedPlan()
            )
        )


@pytest.fixture
def written(log, monkeypatch):
    """Record the DataFrames written during the test."""
    written_dfs = []
    original_write = type(log).write.fget
    monkeypatch.setattr(
        type(log),
        "write",
        property(lambda df: written_dfs.append(df) or original_write(df)),
    )
    return written_dfs


def test_current_ratings_counts_and_stored_means_share_one_shuffle(spark, log, written):
    stored_means = spark.sql(
        "SELECT id AS user_id, 2d + id % 3 AS mean_rating FROM range(150)"
    )
    cells = RatingMatrix.from_log(log, stored_means).cells
    assert count_shuffles_after_scan(written[0], "ts") == 1
    assert collect_sorted_rows(cells) == collect_sorted_rows(
        RatingMatrix(current_ratings(log), stored_means).cells, *cells.columns
    )


def test_candidate_titles_and_genres_come_from_one_join(recommender):
    pool = materialize(recommender.pool)
    ranked = rank_by_taste(pool, recommender.tastes, recommender.movies, Scoring(), 50)
    assert count_shuffles_after_scan(ranked, "source") == 2
    expected = pool.join(recommender.movies, "movie_id").select(
        "user_id", "movie_id", "source", "title"
    )
    assert collect_sorted_rows(ranked, *expected.columns) == collect_sorted_rows(
        expected
    )


def test_large_catalogue_does_not_overpartition_vector_search(spark):
    queries, items = (
        spark.range(size).selectExpr(
            f"id AS {id_column}", "array(double(id + 1), 1d) AS vector"
        )
        for id_column, size in (("query_id", 1_000), ("item_id", 50_000))
    )
    with configured(spark, {ROWS_PER_TASK.setting: 1_000}):
        top_matches = top_products(queries, items, 1)
    assert top_matches.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert collect_sorted_rows(top_matches, "item_id") == [(49_999,)] * 1_000


def test_hot_user_does_not_reshuffle_all_profiles(recommender):
    matrix = recommender.matrix
    movies = recommender.movies
    profiles = select_profiles(matrix, movies, 5)
    assert count_shuffles_after_scan(profiles, "rating") == 2
    assert collect_sorted_rows(profiles) == collect_sorted_rows(
        select_profiles(matrix, movies, None).filter("rank <= 5")
    )


def test_temporal_split_uses_bucketed_ranking_only_for_hot_users(log, written):
    split_rows = Holdout.from_log(log).rows
    assert sum(df.count() for df in written) == split_rows.count() + 150
    recency_rank_expr = (
        "row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, movie_id DESC)"
    )
    split_expr = f"if({recency_rank_expr} * 5 <= count(*) OVER (PARTITION BY user_id), 'test', 'train') AS split_name"
    assert collect_sorted_rows(split_rows) == collect_sorted_rows(
        current_ratings(log).drop("n_rows").selectExpr("*", split_expr)
    )


def test_pool_is_materialized_without_source_metrics_and_sorted_once(
    spark, recommender
):
    stored_pool = spark.read.option("mergeSchema", True).parquet(
        *recommender.pool.inputFiles()
    )
    assert "lift" not in stored_pool.columns
    candidates = recommender.candidates()
    assert get_physical_plan(candidates).count("Sort [") == 1
    assert collect_sorted_rows(candidates) == collect_sorted_rows(
        assign_slots(recommender.pool, None)
    )


def test_pool_is_deduplicated_once_for_all_consumers(recommender):
    pool = Recommender(
        recommender.matrix,
        recommender.movies,
        HybridSettings(budget=50, distinct_movies=True),
    ).pool
    assert count_shuffles_after_scan(pool, "movie_id") == 0
    assert collect_sorted_rows(pool, "user_id", "movie_id") == collect_sorted_rows(
        recommender.pool.select("user_id", "movie_id").distinct()
    )


def test_source_quality_uses_one_aggregation_without_sorting_pairs(spark):
    candidate_rows = [
        (1, 1, "factor"),
        (1, 2, "factor"),
        (2, 1, "factor"),
        (1, 2, "neighbour"),
        (2, 3, "neighbour"),
    ]
    candidates = spark.createDataFrame(
        candidate_rows, "user_id long, movie_id long, source string"
    )
    train = spark.createDataFrame(
        [(1, 1), (2, 1), (3, 3)], "user_id long, movie_id long"
    )
    quality = source_quality(
        candidates, train, spark.createDataFrame([(1, 2), (2, 4)], train.schema)
    )
    assert "Sort [user_id" not in get_physical_plan(quality)
    assert collect_sorted_rows(quality) == [
        ("factor", 3, 2, 1, 1, 2),
        ("neighbour", 2, 0, 1, 1, 2),
    ]


def test_ratings_are_batched_before_shuffling_into_training_blocks(
    recommender, written
):
    ratings = recommender.matrix.ratings
    with configured(ratings.sparkSession, {ROWS_PER_TASK.setting: 600}):
        blocks = RatingBlocks(ratings)
    plans = [get_physical_plan(df) for df in written if "slots" in df.columns]
    assert [
        bool(re.search(r"hashpartitioning\(block.*\n.*MapInArrow", plan))
        for plan in plans
    ] == [True, True]
    for side, packed_blocks in blocks._blocks.items():
        counts = (
            packed_blocks.selectExpr("inline(arrays_zip(entity_id, n_ratings))")
            .groupBy("entity_id")
            .sum("n_ratings")
        )
        assert collect_sorted_rows(counts) == collect_sorted_rows(
            ratings.groupBy(f"{side}_id").count()
        )


def test_rating_triples_span_multiple_files_only_for_hot_users(spark, log):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        triples = materialize_rating_triples(log)
    files_per_user = (
        triples.selectExpr("user_id", "input_file_name()")
        .distinct()
        .groupBy("user_id")
        .count()
    )
    assert collect_sorted_rows(files_per_user.filter("count > 1"), "user_id") == [(0,)]
    assert collect_sorted_rows(triples) == collect_sorted_rows(
        current_ratings(log), *triples.columns
    )


def test_a_few_hot_keys_are_aggregated_without_writing_all_vectors_every_half_step(
    spark, written
):
    pairs_sql = "SELECT stack(4, -1L, id, id, -1L, id, id, id, (id + 1) % 500) AS (user_id, movie_id) FROM range(500)"
    ratings = materialize(
        spark.sql(
            f"SELECT *, (pmod(xxhash64(*), 10) + 1) / 2 AS rating FROM ({pairs_sql})"
        )
    )
    settings = FactorSettings(n_factors=3, iterations=2)
    with configured(spark, {ROWS_PER_TASK.setting: 500}):
        trainer = FactorTrainer(ratings)
    written.clear()
    skew_aware_model = trainer.fit(settings)
    # Each side's final half-step is written twice: before and after its hot key's partial results are aggregated.
    assert len(written) == 4
    with configured(spark, {HOT_KEY_ROWS.setting: 1_000}):
        baseline_model = FactorTrainer(ratings).fit(settings)
    select_exprs = "side", "entity_id", "n_ratings", "posexplode(factors)"
    assert_same_rows(
        *(
            collect_sorted_rows(model.vectors.selectExpr(*select_exprs))
            for model in (skew_aware_model, baseline_model)
        )
    )


def test_rated_movies_are_excluded_without_reshuffling_pool(recommender):
    pool = materialize(recommender.pool)
    ratings = recommender.matrix.ratings
    ranking_args = recommender.tastes, recommender.movies, Scoring(), 50
    ranked = rank_by_taste(pool, *ranking_args, without=ratings)
    assert count_shuffles_after_scan(ranked, "source") == 2
    assert collect_sorted_rows(ranked) == collect_sorted_rows(
        rank_by_taste(
            pool.join(ratings, ["user_id", "movie_id"], "left_anti"), *ranking_args
        )
    )


def test_neighbour_ranking_uses_one_shuffle(recommender):
    edges = materialize(symmetrize_pairs(compute_user_similarities(recommender.matrix)))
    ranked = rank_neighbours(edges, NeighbourRule())
    assert count_shuffles_after_scan(ranked, "similarity") == 1
    expected = rank_partners(edges, NeighbourRule()).withColumnRenamed(
        "other_id", "neighbour_id"
    )
    assert collect_sorted_rows(ranked) == collect_sorted_rows(expected, *ranked.columns)

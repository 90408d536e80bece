"""Tests for the physical plan properties that operator performance depends on."""

import re

import pytest

from reelkin.operators.factors import FactorTrainer
from reelkin.operators.joins import skew_join
from reelkin.operators.lift import get_neighbour_votes, get_top_lifts
from reelkin.operators.rating_blocks import build_factor_messages
from reelkin.operators.ratings import (
    RatingMatrix,
    get_distinct_raters,
    materialize_rating_triples,
)
from reelkin.operators.similarity import compute_user_similarities
from reelkin.queries.folder import DataFolder
from reelkin.runtime.limits import HOT_KEY_ROWS, LONG_HISTORY_THRESHOLD, ROWS_PER_TASK
from reelkin.settings import WITHOUT_FACTORS, FactorSettings
from reelkin.sources.store import Store
from tests.helpers import FORCE_PARTITIONING_CONF, configured, collect_sorted_rows


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df):
        with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": 500}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture(scope="module")
def recommender(spark, medium_dir):
    return DataFolder(spark, medium_dir).recommender(WITHOUT_FACTORS)


def test_ratings_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, plan
):
    plan_text = plan(get_distinct_raters(DataFolder(spark, small_dir).read("ratings")))
    assert re.search(r"PushedFilters: \[.*In\(rating", plan_text)
    assert (
        "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan_text
    )


def test_pairs_are_aggregated_without_a_shuffle(recommender, plan):
    plan_after_explode, _ = plan(compute_user_similarities(recommender.matrix)).split(
        "posexplode(others"
    )
    assert (
        "HashAggregate" in plan_after_explode and "Exchange" not in plan_after_explode
    )


def test_neighbour_ratings_are_aggregated_and_ranked_without_a_shuffle(
    recommender, plan
):
    plan_after_explode, _ = plan(
        get_top_lifts(recommender.matrix, recommender.neighbours)
    ).split("posexplode(movie_ids")
    assert (
        "WindowGroupLimit" in plan_after_explode
        and "Exchange" not in plan_after_explode
    )


def test_neighbour_votes_match_plain_join_without_shuffling_by_movie(
    spark, recommender, plan
):
    matrix = recommender.matrix
    neighbours_df = recommender.neighbours
    pairs_df = matrix.ratings.select("user_id", "movie_id")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert not re.search(
            r"hashpartitioning\([^)]*movie_id",
            plan(get_neighbour_votes(matrix, neighbours_df, pairs_df)),
        )
    neighbour_ratings_df = matrix.ratings.toDF(
        "neighbour_id", "movie_id", "neighbour_rating"
    )
    expected_df = pairs_df.join(neighbours_df, "user_id").join(
        neighbour_ratings_df, ["neighbour_id", "movie_id"]
    )
    with configured(spark, {LONG_HISTORY_THRESHOLD.setting: 60}):
        assert collect_sorted_rows(
            get_neighbour_votes(matrix, neighbours_df, pairs_df), *expected_df.columns
        ) == collect_sorted_rows(expected_df)


def test_als_half_step_shuffles_vectors_but_not_ratings(spark, recommender, plan):
    with configured(spark, {ROWS_PER_TASK.setting: 5_000}):
        trainer = FactorTrainer(recommender.matrix.ratings)
        settings = FactorSettings()
    movie_messages = trainer.blocks.relay(
        "movie", build_factor_messages(trainer.starting_vectors(settings)), settings
    )
    plan_text = re.sub(
        r"#\d+L?", "", plan(trainer.blocks.half_step("user", movie_messages, settings))
    )
    shuffled_columns = re.findall(r"Exchange .*\n.*(\[.*\])", plan_text)
    assert (
        shuffled_columns == ["[block, ids, vectors]"] * 2
        and plan_text.count("Exchange") == 2
    )
    assert (
        len(re.findall(r"FileScan .*slots,ratings\].* Bucketed: true", plan_text)) == 2
    )


def test_vectors_are_routed_once_per_target_block_and_hot_user_is_split(spark):
    ratings_df = spark.sql(
        "SELECT if(id % 3 = 0, 0, id) AS user_id, id AS movie_id, 3d AS rating FROM range(30000)"
    )
    with configured(spark, {ROWS_PER_TASK.setting: 3_000, HOT_KEY_ROWS.setting: 100}):
        blocks = FactorTrainer(ratings_df).blocks
    target_blocks = dict(collect_sorted_rows(blocks.routes("user")))
    assert (
        len(target_blocks[0]) == len(set(target_blocks.pop(0))) == 10
        and [*map(len, target_blocks.values())] == [1] * 20_000
    )
    assert (
        max(
            collect_sorted_rows(
                blocks._blocks["user"].selectExpr("length(ratings) / 8")
            )
        )[0]
        < 1.5 * 3_000
    )


def test_matrix_cells_reuse_materialized_ratings_files(recommender):
    assert set(recommender.matrix.cells.inputFiles()) == set(
        recommender.matrix.ratings.inputFiles()
    )


def test_scoring_runs_in_the_jvm_without_an_extra_shuffle(recommender, plan):
    assert not re.search(
        "Python|Arrow|hashpartitioning", plan(recommender.scored_profiles())
    )


def test_candidates_join_scored_profiles_as_one_list_per_user(spark, recommender, plan):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert not re.search(
            r"hashpartitioning\(user_id#\d+L, movie_id", plan(recommender.user_errors())
        )


def test_skew_join_respects_broadcast_threshold(spark, recommender, plan):
    matrix = recommender.matrix
    assert "BroadcastHashJoin" in plan(
        skew_join(matrix.ratings, matrix.means, "user_id")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        assert "Broadcast" not in plan(
            skew_join(matrix.ratings, matrix.means, "user_id")
        )


def test_user_filter_is_pushed_down_to_base_and_upsert_scans(
    spark, recommender, plan, tmp_path
):
    ratings_df = recommender.matrix.ratings
    table = Store(spark, str(tmp_path)).table("ratings")
    table.replace(ratings_df)
    table.upsert(ratings_df.filter("movie_id = 11"), ["user_id", "movie_id"])
    history_df = table.read(spark.range(1, 2).toDF("user_id"))
    assert [
        "EqualTo(user_id,1)" in filters
        for filters in re.findall("PushedFilters: .*", plan(history_df))
    ] == [True] * 3
    assert collect_sorted_rows(history_df) == collect_sorted_rows(
        ratings_df.filter("user_id = 1")
    )


def test_lookup_of_hundreds_of_users_scans_a_small_fraction_of_rows(spark, tmp_path):
    table = Store(spark, str(tmp_path)).table("ratings")
    table.replace(
        spark.sql(
            "SELECT id % 100000 AS user_id, id AS movie_id, 3d AS rating FROM range(5000000)"
        )
    )
    for n_users in (200, 500):
        with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
            histories_df = table.read(
                spark.range(0, 100_000, 100_000 // n_users).toDF("user_id")
            )
            assert len(histories_df.collect()) == 50 * n_users
        scan = histories_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert (
            50 * n_users
            <= scan.metrics().apply("numOutputRows").value()
            < 700 * n_users
        )


def test_planning_lifts_does_not_trigger_a_spark_job(spark, recommender):
    matrix = recommender.matrix
    neighbours_df = recommender.neighbours
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "lifts")
    try:
        lifts_df = get_top_lifts(matrix, neighbours_df)
        assert not context.statusTracker().getJobIdsForGroup("lifts")
        assert lifts_df.count() and context.statusTracker().getJobIdsForGroup("lifts")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize(
    "settings", [{}, FORCE_PARTITIONING_CONF], ids=["whole", "split"]
)
def test_ratings_are_materialized_once_when_using_stored_means(
    spark, small_dir, settings
):
    log_df = DataFolder(spark, small_dir).read("ratings")
    stored_means_df = (
        get_distinct_raters(log_df)
        .filter("user_id % 3 > 0")
        .selectExpr("user_id", "1d + user_id % 4 AS mean_rating")
    )
    with configured(spark, settings):
        matrix = RatingMatrix.from_log(log_df, stored_means_df, 2.5)
        assert set(matrix.cells.inputFiles()) - set(matrix.means.inputFiles()) == set(
            matrix.ratings.inputFiles()
        )
        cells = collect_sorted_rows(matrix.cells)
    assert cells == collect_sorted_rows(
        RatingMatrix(materialize_rating_triples(log_df), stored_means_df, 2.5).cells,
        *matrix.cells.columns,
    )

"""Data skew tests: a hot key with a third of the rows must be spread across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelkin.operators import hub_search
from reelkin.operators.joins import count_up, skew_join
from reelkin.operators.lift import get_top_lifts
from reelkin.operators.neighbours import (
    find_approximate_neighbours,
    find_nearest_neighbours,
)
from reelkin.operators.overlap import Overlaps
from reelkin.operators.ranking import (
    get_top_unseen,
    add_row_numbers,
    get_top_n_per_group,
)
from reelkin.operators.ratings import RatingMatrix, build_vector_segments
from reelkin.operators.similarity import (
    contending_similarities,
    find_nearest_movies,
    compute_overlap_histogram,
    compute_user_similarities,
)
from reelkin.runtime.scratch import materialize
from tests.helpers import configured, leaf_comparisons, collect_sorted_rows

N_USERS = 60_000


@pytest.fixture
def skewed(spark):
    return spark.range(3_000).select(
        "id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500).alias("key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, split_everything, how):
    left_df = skewed.withColumn("key", F.nullif("key", F.lit(7)))
    lookup_df = spark.range(600).select(
        (F.col("id") % 400).cast("int").alias("key"), F.col("id").alias("value")
    )
    assert collect_sorted_rows(
        skew_join(left_df, lookup_df, "key", how)
    ) == collect_sorted_rows(left_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("identity", ["id", "struct(id) AS nested"])
def test_hot_key_is_spread_across_all_partitions(
    spark, skewed, split_everything, identity
):
    with configured(spark, {"spark.sql.shuffle.partitions": 10}):
        joined_df = skew_join(
            skewed.selectExpr(identity, "key"), spark.range(500).toDF("key"), "key"
        )
        partition_sizes = collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert len(partition_sizes) == 10
    assert max(partition_sizes)[0] < 1.5 * 3_000 / 10


def test_hot_key_detection_skips_sampling_when_counts_are_known(
    spark, skewed, split_everything, monkeypatch
):
    matrix = RatingMatrix(
        skewed.selectExpr("key AS user_id", "id AS movie_id", "3d AS rating")
    )
    monkeypatch.setattr(type(skewed), "sample", None)
    with configured(spark, {"spark.sql.shuffle.partitions": 10}):
        partition_sizes = collect_sorted_rows(
            matrix.with_means(matrix.ratings).groupBy(F.spark_partition_id()).count(),
            "count",
        )
    assert max(partition_sizes)[0] < 1.5 * 3_000 / 10


def test_float_error_does_not_change_partition_assignment(
    spark, skewed, split_everything
):
    def get_partition_assignments(total):
        joined_df = skew_join(
            skewed.withColumn("total", F.lit(total)),
            spark.range(500).toDF("key"),
            "key",
        )
        return collect_sorted_rows(joined_df.select("id", F.spark_partition_id()))

    assert get_partition_assignments(0.1 + 0.2) == get_partition_assignments(0.3)


@pytest.mark.parametrize("group", [[], ["key"]])
def test_add_row_numbers_matches_window_function(skewed, split_everything, group):
    window = Window.partitionBy(*group)
    expected_df = skewed.select(
        "id",
        F.row_number().over(window.orderBy(F.desc("id"))),
        F.count("*").over(window),
    )
    assert collect_sorted_rows(
        add_row_numbers(skewed, group, [F.desc("id")]).drop("key")
    ) == collect_sorted_rows(expected_df)


def test_top_n_limits_before_shuffle_for_small_n_and_is_complete_for_large_n(
    skewed, capsys
):
    get_top_n_per_group(skewed, ["key"], ["id"], 5).explain()
    assert "5, Partial" in capsys.readouterr().out
    top_n_df = get_top_n_per_group(skewed, [], ["id"], 2_500)
    assert top_n_df.agg(F.count("*"), F.max("rank"), F.max("id")).first() == (
        2_500,
        2_500,
        2_499,
    )


def test_count_up_crosses_page_boundaries(spark):
    counts_df = (
        count_up(spark.range(3), F.col("id") * 4_097, "n")
        .groupBy("id")
        .agg(F.count_distinct("n"), F.max("n"))
    )
    assert collect_sorted_rows(counts_df) == [(1, 4_097, 4_097), (2, 8_194, 8_194)]


def test_get_top_unseen_skips_all_seen_items(spark):
    items_df = spark.range(100).toDF("item")
    seen_df = spark.sql(
        "SELECT 1L AS user_id, id AS item FROM range(90) UNION ALL SELECT 2L, id FROM range(99)"
    )
    unseen_df = get_top_unseen(
        spark.range(3).toDF("user_id"), items_df, seen_df, chart=[], order=["item"], n=2
    )
    assert collect_sorted_rows(unseen_df, "user_id", "rank", "item") == [
        (0, 1, 0),
        (0, 2, 1),
        (1, 1, 90),
        (1, 2, 91),
        (2, 1, 99),
    ]


def test_long_vectors_are_split_into_segments_of_1000(spark):
    histories_sql = "SELECT bigint(n) AS user_id, explode(sequence(1L, n)) AS movie_id FROM VALUES 1000, 1001, 2500 t(n)"
    segments_df = build_vector_segments(
        spark.sql(histories_sql).withColumn("rating", F.col("movie_id") % 2 + 1.5)
    )
    assert segments_df.schema.simpleString() == (
        "struct<user_id:bigint,segment_no:int,n_ratings:bigint,movie_ids:array<bigint>,rating_values:array<double>>"
    )
    spans = [(1000, 1, 1, 1000), (1001, 1, 1, 1000), (1001, 2, 1001, 1)]
    spans += [(2500, 1, 1, 1000), (2500, 2, 1001, 1000), (2500, 3, 2001, 500)]
    assert sorted(collect_sorted_rows(segments_df)) == [
        (user, segment_no, n, list(range(start, start + n)), ([2.5, 1.5] * 500)[:n])
        for user, segment_no, start, n in spans
    ]


def test_single_hub_movie_avoids_pair_explosion(spark):
    # Every user rates movie 0 and one movie unique to them, giving 1.8 billion overlapping user pairs.
    ratings_df = spark.sql(
        f"SELECT id AS user_id, stack(2, 0L, 1d + id % 2 * 4, id + 1, 3d) AS (movie_id, rating) FROM range({N_USERS})"
    )
    matrix = RatingMatrix(materialize(ratings_df))
    similarities_df = materialize(contending_similarities(matrix))
    assert similarities_df.count() < N_USERS
    in_degrees_df = (
        find_nearest_neighbours(matrix, similarities=similarities_df)
        .groupBy("neighbour_id")
        .count()
    )
    max_id, group_size = N_USERS - 1, N_USERS // 2
    assert collect_sorted_rows(in_degrees_df) == [
        (max_id - 3, 1),
        (max_id - 2, 1),
        (max_id - 1, group_size - 1),
        (max_id, group_size - 1),
    ]
    assert collect_sorted_rows(
        compute_overlap_histogram(matrix), "n_common", "n_pairs"
    ) == [(1, N_USERS * (N_USERS - 1) // 2)]


@pytest.fixture
def pairs_formed(monkeypatch):
    """Record the number of pairs generated by each sparse product, direction search or ID lookup during a test."""
    counts = []

    def patch_with_counter(target, attr_name):
        def counting_wrapper(*args):
            pairs_df = materialize(original_fn(*args))
            counts.append(pairs_df.count())
            return pairs_df

        original_fn = getattr(target, attr_name)
        monkeypatch.setattr(target, attr_name, counting_wrapper)

    patch_with_counter(Overlaps, "all_pairs")
    patch_with_counter(Overlaps, "best_partners")
    patch_with_counter(hub_search, "_search_by_direction")
    patch_with_counter(hub_search, "count_up")
    return counts


def generate_skewed_ratings(spark, n_users, hits="0, 1"):
    """Build a matrix where each user rates the movies in ``hits`` (SQL expressions), plus two unique to them."""
    pairs_sql = f"SELECT id AS user_id, explode(array({hits}, 2 + 2 * id, 3 + 2 * id)) AS movie_id FROM range({n_users})"
    return RatingMatrix(
        materialize(
            spark.sql(
                f"SELECT *, (pmod(xxhash64(*), 10) + 1) / 2 AS rating FROM ({pairs_sql})"
            )
        )
    )


def test_two_hub_movies_generate_bounded_pairs_per_user(spark, pairs_formed):
    assert (
        find_nearest_neighbours(generate_skewed_ratings(spark, N_USERS)).count()
        > 9.5 * N_USERS
    )
    assert sum(pairs_formed) < 30 * N_USERS


def test_any_two_of_three_hub_movies_generate_bounded_pairs_per_user(
    spark, pairs_formed
):
    matrix = generate_skewed_ratings(
        spark, N_USERS, hits="-1 - id % 3, -1 - (id + 1) % 3"
    )
    assert find_nearest_neighbours(matrix).count() > 9.5 * N_USERS
    assert sum(pairs_formed) < 30 * N_USERS


@pytest.mark.parametrize("n_hubs", [3, 5])
def test_hub_search_scales_subquadratically(spark, pairs_formed, n_hubs):
    comparison_totals = []
    for n_users in (3_000, 24_000):
        pairs_formed.clear()
        with leaf_comparisons() as comparison_counts:
            neighbours_df = find_nearest_neighbours(
                generate_skewed_ratings(
                    spark, n_users, ", ".join(map(str, range(-n_hubs, 0)))
                )
            )
        assert (
            neighbours_df.count() > 9.9 * n_users and sum(pairs_formed) < 30 * n_users
        )
        comparison_totals.append(sum(comparison_counts))
    assert comparison_totals[1] < comparison_totals[0] * 8**1.4


def test_users_sharing_only_one_of_thirty_popular_movies_are_not_paired(
    spark, pairs_formed
):
    n_users = 12_000
    hub_movies_sql = ", ".join(
        f"-1 - {10 * i} - pmod(xxhash64(id, {i}), 10)" for i in range(3)
    )
    matrix = generate_skewed_ratings(spark, n_users, hub_movies_sql)
    assert find_nearest_neighbours(matrix).count() > 9.9 * n_users
    assert sum(pairs_formed) < 60 * n_users
    pairs_formed.clear()
    histogram = dict(
        collect_sorted_rows(compute_overlap_histogram(matrix), "n_common", "n_pairs")
    )
    assert sum(pairs_formed) == histogram[2] + histogram[3] < histogram[1] / 8


def test_approximate_search_generates_bounded_pairs_per_user(spark, pairs_formed):
    for n_users in (2_000, 8_000):
        pairs_formed.clear()
        assert (
            find_approximate_neighbours(generate_skewed_ratings(spark, n_users))
            .agg(F.sum("similarity"))
            .first()[0]
            > 9.3 * n_users
        )
        assert sum(pairs_formed) < 100 * n_users


def test_approximate_search_retries_with_larger_buckets_before_exact_fallback(
    spark, monkeypatch
):
    n_users, fallback_user_counts = 2_000, []

    def counting_wrapper(matrix, rule, users):
        fallback_user_counts.append(users.count())
        return contending_similarities(matrix, rule, users)

    monkeypatch.setattr(
        "reelkin.operators.neighbours.contending_similarities", counting_wrapper
    )
    # The initial buckets hold about 24 users, too few to give most users a good neighbour list.
    neighbours_pdf = find_approximate_neighbours(
        generate_skewed_ratings(spark, n_users), pairs_per_rating=6
    ).toPandas()
    assert sum(fallback_user_counts) < 0.05 * n_users
    assert not neighbours_pdf.duplicated(["user_id", "rank"]).any()
    assert (
        neighbours_pdf.similarity.sum()
        >= 9.5 * neighbours_pdf.user_id.nunique()
        > 9.4 * n_users
    )


def test_very_long_history_avoids_pair_explosion_and_replication(spark):
    ratings_df = spark.sql(
        f"""SELECT 0L AS user_id, id AS movie_id, 1d + id % 2 * 4 AS rating FROM range({N_USERS})
            UNION ALL SELECT id, stack(3, 1L, 5d, 3L, 5d, 100 + id, 2d) FROM range(1, 3)"""
    )
    matrix = RatingMatrix(materialize(ratings_df))
    assert collect_sorted_rows(find_nearest_movies(matrix)) == [
        (1, 1, 3, 1.0, 3),
        (3, 1, 1, 1.0, 3),
    ]

    neighbours_df = materialize(
        spark.sql(
            f"SELECT id AS user_id, 0L AS neighbour_id FROM range(1, {N_USERS + 1})"
        )
    )
    counts_df = (
        get_top_lifts(matrix, neighbours_df, 2).groupBy("rank", "movie_id").count()
    )
    assert collect_sorted_rows(counts_df) == [(1, 1, N_USERS), (2, 3, N_USERS)]


def test_moderate_hub_movie_does_not_materialize_all_pairs_of_its_raters(
    spark, pairs_formed
):
    n_users = 6_000
    regular_movies_sql = ", ".join(
        f"-1 - {60 * i} - pmod(xxhash64(id, {i}), 60)" for i in range(4)
    )
    matrix = generate_skewed_ratings(
        spark, n_users, f"{regular_movies_sql}, if(id % 4 = 0, 0, -1000 - id)"
    )
    neighbours_df = find_nearest_neighbours(matrix)
    assert sum(pairs_formed) <= 10 * n_users
    assert collect_sorted_rows(neighbours_df) == collect_sorted_rows(
        find_nearest_neighbours(matrix, similarities=compute_user_similarities(matrix))
    )

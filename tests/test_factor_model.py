"""Tests for the factor model and vector search against dense matrix computations and held-out ratings."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelkin.operators.factors import FactorTrainer
from reelkin.operators.joins import meet
from reelkin.operators.kernels import (
    to_list_array,
    find_top_dot_products,
    sort_by_norm_desc,
    pack_messages,
)
from reelkin.operators.pivot_tree import PivotTree
from reelkin.operators.vector_search import (
    find_nearest_by_cosine,
    shortlisted_products,
    top_products,
)
from reelkin.queries.definitions import CURRENT_RATINGS, HOLDOUT
from reelkin.queries.folder import DataFolder
from reelkin.runtime import limits
from reelkin.runtime.scratch import materialize
from reelkin.settings import FactorSettings
from tests.helpers import (
    configured,
    leaf_comparisons,
    collect_sorted_rows,
    run_duckdb,
)


@pytest.fixture(scope="module")
def rated(small_dir):
    return run_duckdb(small_dir, f"WITH {CURRENT_RATINGS} FROM rated").to_pandas()


def assert_top_n_by_dot_product(rows, queries, items, n, exclude_self=False):
    """Assert that the (query, rank, item, product) ``rows`` contain each query's exact top ``n`` dot products."""
    products_by_query = {query: [] for query in queries}
    for query, rank, item, product in sorted(rows):
        assert product == pytest.approx(queries[query] @ items[item], abs=1e-9)
        assert rank == len(products_by_query[query]) + 1
        products_by_query[query].append(product)
    assert len(
        {
            (query, item)
            for query, _, item, _ in rows
            if not exclude_self or query != item
        }
    ) == len(rows)
    for query, products in products_by_query.items():
        all_products = [
            queries[query] @ vector
            for item, vector in items.items()
            if not exclude_self or item != query
        ]
        np.testing.assert_allclose(
            products, sorted(all_products, reverse=True)[:n], atol=1e-9
        )


def create_vectors_df(spark, id_col, vectors):
    rows = [(vector_id, vector.tolist()) for vector_id, vector in vectors.items()]
    return materialize(
        spark.createDataFrame(rows, f"{id_col} long, vector array<double>")
    )


def test_dot_product_kernel_is_exact_with_early_termination():
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(300, 4))
    _, items = sort_by_norm_desc(np.arange(20_000), rng.normal(size=(20_000, 4)))
    products, indices = find_top_dot_products(queries, items, 7, np.full(300, -np.inf))
    np.testing.assert_array_equal(
        indices, np.argsort(-queries @ items.T, axis=1)[:, :7]
    )
    np.testing.assert_allclose(
        products, np.take_along_axis(queries @ items.T, indices, axis=1)
    )


@pytest.mark.parametrize("n", [5, 500])
def test_shuffle_search_is_exact_with_zero_and_duplicate_vectors(
    spark, split_everything, n
):
    rng = np.random.default_rng(2)
    items = dict(
        enumerate(
            [*rng.normal(size=(200, 3)) + [2, 0, 0], *[np.ones(3)] * 100, np.zeros(3)],
            2**40,
        )
    )
    queries = dict(
        enumerate([*rng.normal(size=(80, 3)), np.zeros(3), np.array([-1.0, 0, 0])])
    )
    result_df = top_products(
        create_vectors_df(spark, "query_id", queries),
        create_vectors_df(spark, "item_id", items),
        n,
    )
    assert_top_n_by_dot_product(collect_sorted_rows(result_df), queries, items, n)


def test_queries_probe_only_tail_blocks_that_could_improve_top_n(spark, monkeypatch):
    rng = np.random.default_rng(6)
    probe_query_ids = []
    items = rng.normal(size=(4_000, 10)) + 6 * np.eye(10)[0]
    queries = np.vstack(
        [rng.normal(size=(300, 10)) + 6 * np.eye(10)[0], -np.eye(10)[:1]]
    )

    def meet_spy(probes_df, *args):
        probe_query_ids.extend(
            query for (query,) in collect_sorted_rows(probes_df, "query_id")
        )
        return meet(probes_df, *args)

    monkeypatch.setattr("reelkin.operators.vector_search.meet", meet_spy, raising=False)
    input_dfs = create_vectors_df(
        spark, "query_id", dict(enumerate(queries))
    ), create_vectors_df(spark, "item_id", dict(enumerate(items)))
    with configured(
        spark, {limits.SEARCH_HEAD_SIZE.setting: 250, limits.HOT_KEY_ROWS.setting: 40}
    ):
        assert_top_n_by_dot_product(
            collect_sorted_rows(top_products(*input_dfs, 10)),
            dict(enumerate(queries)),
            dict(enumerate(items)),
            10,
        )
    _, sorted_items = sort_by_norm_desc(np.arange(len(items)), items)
    norm_thresholds = np.sort(queries @ sorted_items[:250].T)[:, -10] / np.linalg.norm(
        queries, axis=1
    )
    block_max_norms = np.linalg.norm(sorted_items[250::250], axis=1)
    assert (
        sorted(probe_query_ids)
        == np.nonzero(block_max_norms > norm_thresholds[:, None])[0].tolist()
    )
    assert 15 < len(probe_query_ids) < len(queries)


def generate_unit_vectors(n_vectors, n_dimensions):
    vectors = np.random.default_rng(4).normal(size=(n_vectors, n_dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_cosine_search_is_exact_with_zero_and_duplicate_vectors(
    spark, split_everything
):
    vectors = dict(
        enumerate(
            [*generate_unit_vectors(600, 5), *[np.eye(5)[0]] * 100, *[np.zeros(5)] * 60]
        )
    )
    assert_top_n_by_dot_product(
        collect_sorted_rows(
            find_nearest_by_cosine(create_vectors_df(spark, "item_id", vectors), 5)
        ),
        vectors,
        vectors,
        5,
    )


def test_cosine_search_comparisons_grow_subquadratically(spark):
    comparison_totals = []
    for n_vectors in (2_000, 16_000, 64_000):
        with leaf_comparisons() as comparison_counts:
            find_nearest_by_cosine(
                create_vectors_df(
                    spark,
                    "item_id",
                    dict(enumerate(generate_unit_vectors(n_vectors, 8))),
                ),
                10,
            )
        comparison_totals.append(sum(comparison_counts))
    assert (
        comparison_totals[1] < comparison_totals[0] * 8**1.7
        and comparison_totals[2] < comparison_totals[1] * 4**1.5
    )


def test_cosine_search_probes_few_leaves_per_vector(spark, monkeypatch):
    vectors = generate_unit_vectors(5_000, 10)
    probe_counts = []
    original_search = PivotTree.search

    def search_spy(tree, probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_search(tree, probes_df, *args)

    monkeypatch.setattr(PivotTree, "search", search_spy)
    with configured(spark, {limits.TREE_LEAF_SIZE.setting: 16}):
        result_pdf = find_nearest_by_cosine(
            create_vectors_df(spark, "item_id", dict(enumerate(vectors))), 10
        ).toPandas()
    products = (
        result_pdf.sort_values(["query_id", "rank"])["product"]
        .to_numpy()
        .reshape(-1, 10)
    )
    np.testing.assert_allclose(
        products, -np.sort(-vectors @ vectors.T)[:, :10], atol=1e-9
    )
    assert sum(probe_counts) < 12 * len(vectors)


def test_leaf_sizes_and_comparisons_stay_bounded_with_many_duplicate_vectors(spark):
    vectors_df = create_vectors_df(
        spark,
        "item_id",
        dict(enumerate([*generate_unit_vectors(300, 4), *[np.eye(4)[0]] * 20_000])),
    )
    tree = PivotTree(materialize(vectors_df.selectExpr("0L AS node", "*")))
    leaf_sizes = [
        size
        for (size,) in collect_sorted_rows(tree.leaves.groupBy("node").count(), "count")
    ]
    assert (
        tree.depth > 1
        and sum(leaf_sizes) == 20_300
        and max(leaf_sizes) <= limits.TREE_LEAF_SIZE.default
    )
    with leaf_comparisons() as comparison_counts:
        assert find_nearest_by_cosine(vectors_df, 10).count() == 203_000
    assert sum(comparison_counts) < 20_300 * limits.TREE_LEAF_SIZE.default


def test_approximate_search_has_high_recall(spark):
    rng = np.random.default_rng(3)
    queries = rng.normal(size=(6_000, 6))
    items = rng.normal(size=(3_000, 6))
    input_dfs = create_vectors_df(
        spark, "query_id", dict(enumerate(queries))
    ), create_vectors_df(spark, "item_id", dict(enumerate(items)))
    result_pdf = shortlisted_products(*input_dfs, 10).toPandas()
    exact_products = queries @ items.T
    assert (
        len(result_pdf)
        == len(result_pdf.drop_duplicates(["query_id", "item_id"]))
        == 60_000
    )
    np.testing.assert_allclose(
        result_pdf["product"],
        exact_products[result_pdf.query_id, result_pdf.item_id],
        atol=1e-9,
    )
    assert (
        0.96
        < (
            result_pdf["product"]
            >= np.sort(exact_products, axis=1)[result_pdf.query_id, -10] - 1e-9
        ).mean()
        < 1
    )


def compute_expected_factors(rated, user_factors, settings):
    def solve_factors(target_side, fixed_side, fixed_factors):
        factors = {}
        for entity_id, rows in rated.groupby(f"{target_side}_id"):
            design_matrix = np.array(
                [fixed_factors[fixed_id] for fixed_id in rows[f"{fixed_side}_id"]]
            )
            penalty = settings.regularisation * len(rows) * np.eye(settings.n_factors)
            factors[entity_id] = np.linalg.solve(
                design_matrix.T @ design_matrix + penalty, design_matrix.T @ rows.rating
            )
        return factors

    for _ in range(settings.iterations):
        movie_factors = solve_factors("movie", "user", user_factors)
        user_factors = solve_factors("user", "movie", movie_factors)
    return {"user": user_factors, "movie": movie_factors}


@pytest.mark.parametrize("n_factors", [1, 10, 700])
def test_packs_each_vector_once_per_destination_into_few_bounded_messages(n_factors):
    rng = np.random.default_rng(5)
    ids = np.arange(2_000) + 2**40
    vectors = rng.normal(size=(2_000, n_factors))
    destination_blocks = [
        rng.choice(9, rng.integers(1, 6), replace=False).tolist() for _ in ids
    ]
    messages = pack_messages(
        pa.table(
            {
                "entity_id": ids,
                "factors": to_list_array(vectors),
                "readers": destination_blocks,
            }
        )
    ).to_pylist()
    id_block_pairs = []
    for message in messages:
        packed_ids = np.frombuffer(message["ids"], np.int64)
        assert (
            message["vectors"] == vectors[packed_ids - 2**40].tobytes()
            and len(message["vectors"]) < 9 << 20
        )
        id_block_pairs += [(entity_id, message["block"]) for entity_id in packed_ids]
    assert sorted(id_block_pairs) == sorted(
        (entity_id, block)
        for entity_id, blocks in zip(ids, destination_blocks)
        for block in blocks
    )
    assert len(messages) < 2 * 9


def compute_global_mean_error(data_dir):
    sql = f"""WITH {HOLDOUT} SELECT sqrt(avg(pow(rating - (SELECT avg(rating) FROM rated), 2)))
              FROM held_out SEMI JOIN rated USING (movie_id)"""
    return run_duckdb(data_dir, sql)[0][0].as_py()


def list_shuffle_ids_on_disk(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file.name.split("_")[1]
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_fit_cleans_up_shuffle_files_and_leaves_spark_conf_unchanged(spark, small_dir):
    trainer = FactorTrainer(DataFolder(spark, small_dir).matrix().ratings)
    shuffle_ids_before = list_shuffle_ids_on_disk(spark)
    conf_before = spark.conf.getAll
    trainer.fit(FactorSettings(iterations=3))
    assert (
        list_shuffle_ids_on_disk(spark) <= shuffle_ids_before
        and spark.conf.getAll == conf_before
    )

"""Top-n maximum inner product search (MIPS) over query and item vectors, without a cross join.

The items with the largest norms form a size-limited *head* that is broadcast and searched first. Large
norms give large products, so this yields a tight lower bound on each query's n-th best product. The
remaining items stay distributed, in buckets (the ``slab`` column) of the same size by descending norm.
A query is sent once to each bucket whose maximum norm could beat its bound. The result is exact. (Length
and cone bounds: Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015; Ram and Gray, KDD 2012.)
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.vectors import length
from reelkin.operators.joins import meet
from reelkin.operators.kernels import (
    to_list_array,
    to_matrix,
    find_top_dot_products,
    sort_by_norm_desc,
)
from reelkin.operators.pivot_tree import PivotTree, coarse_leaf_size
from reelkin.operators.ranking import add_row_numbers, get_top_n_per_group
from reelkin.runtime.limits import (
    HOT_KEY_ROWS,
    SEARCH_HEAD_SIZE,
    estimate_partition_count,
)
from reelkin.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    row_count,
)

_PRODUCTS_SCHEMA = "query_id long, rank int, item_id long, product double"
_HITS_SCHEMA = "query_id long, item_id long, product double"
# Tolerance that prevents floating-point error in the norms from pruning a valid item.
_BOUND_MARGIN = 1 + 1e-7
_SEED_LEAVES = 3
# Approximate number of dot products that cost as much as processing one Spark row.
_PRODUCTS_PER_ROW = 200
# With fewer queries, a task spends more time fetching the broadcast head and opening its file than searching.
_MIN_QUERIES_PER_TASK = 8_192
_INITIAL_PILOT_SIZE = 1_000
# Scales a 64-bit hash to about 1e-9.
_TIE_BREAK = 2.0**-93


def top_products(
    queries: DataFrame,
    items: DataFrame,
    n: int,
    n_queries: int | None = None,
    n_items: int | None = None,
) -> DataFrame:
    """Return each query's top ``n`` items by dot product as ``query_id``, ``rank``, ``item_id`` and ``product``.

    Args:
        queries: DataFrame with ``query_id`` and ``vector`` columns.
        items: DataFrame with ``item_id`` and ``vector`` columns.
        n_queries, n_items: row counts of the inputs, if known.
    """
    spark = queries.sparkSession
    n_items = n_items or items.count()
    head_size = max(n, SEARCH_HEAD_SIZE.of(spark))
    if n_items == 0:
        return spark.createDataFrame([], _PRODUCTS_SCHEMA)
    n_queries = n_queries or queries.count()
    tasks_by_cost = estimate_partition_count(
        spark, n_queries * (n + min(n_items, head_size) / _PRODUCTS_PER_ROW)
    )
    max_useful_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_queries / _MIN_QUERIES_PER_TASK),
    )
    n_partitions = max(
        min(tasks_by_cost, max_useful_tasks),
        estimate_partition_count(spark, n_queries * n),
    )
    queries = queries.select("query_id", "vector").repartition(n_partitions, "query_id")
    if n_items <= head_size:
        return _explode_results(_search_head(queries, items, n))

    items = items.withColumn("length", length("vector"))
    head = _select_top_by_norm(items, n_items, head_size)
    required_norm = F.try_divide(F.element_at("products", -1), length("vector"))
    head_results, (min_norm,) = materialize_with_metrics(
        _search_head(queries, head, n).withColumn("needed", required_norm),
        least=F.min("needed"),
    )
    remaining = items.join(F.broadcast(head.select("item_id")), "item_id", "left_anti")
    tail = add_row_numbers(
        remaining.filter(F.col("length") * _BOUND_MARGIN > F.lit(min_norm)),
        [],
        [F.desc("length"), "item_id"],
    )
    buckets = tail.withColumn("slab", F.ceil(F.col("position") / head_size))
    max_norms = [
        norm * _BOUND_MARGIN
        for _, norm in buckets.groupBy("slab").agg(F.max("length")).collect()
    ]
    if not max_norms:
        return _explode_results(head_results)
    is_pending = F.coalesce(F.col("needed") < max(max_norms), F.lit(False))
    resolved = head_results.filter(~is_pending)
    pending = head_results.filter(is_pending)
    candidates = (
        _explode_results(pending)
        .drop("rank")
        .unionByName(_search_slabs(pending, buckets, max_norms, n))
    )
    return _explode_results(resolved).unionByName(_rank_top_products(candidates, n))


def _search_slabs(
    queries: DataFrame, buckets: DataFrame, max_norms: list[float], n: int
) -> DataFrame:
    """Return up to ``n`` products per query and bucket that exceed the query's current n-th best.

    Only buckets with a norm above the query's ``needed`` value are searched. To avoid hot keys, queries are
    salted (the ``lane`` column) and heavily queried buckets are replicated once per salt value.
    """
    n_buckets = F.size(
        F.filter(F.lit(max_norms), lambda norm: norm > F.col("needed"))
    ).cast("long")
    bucket_id = F.explode(F.sequence(F.lit(1).cast("long"), n_buckets)).alias("slab")
    probes = queries.select(
        "query_id", "vector", F.element_at("products", -1).alias("floor"), bucket_id
    )
    n_salts = F.ceil(2 * F.count("*") / HOT_KEY_ROWS.of(queries.sparkSession)).alias(
        "n_lanes"
    )
    salt_counts = F.broadcast(materialize(probes.groupBy("slab").agg(n_salts)))
    salted_key = F.xxhash64("slab", "lane").alias("tile")
    salted = probes.join(salt_counts, "slab").withColumn(
        "lane", F.pmod(F.xxhash64("query_id"), "n_lanes")
    )
    replicas = buckets.join(salt_counts, "slab").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1))
    )
    sides = salted.select(salted_key, "query_id", "vector", "floor"), replicas.select(
        salted_key, "item_id", "vector"
    )
    return meet(*sides, "tile", _make_leaf_search(n), _HITS_SCHEMA)


def find_nearest_by_cosine(unit_vectors: DataFrame, n: int) -> DataFrame:
    """Compute ``top_products`` of unit (or zero) vectors against themselves, where norm pruning does not help.

    Each vector gets a lower bound from its seed leaves (a few small nearby leaves, or one large one), then probes
    only the leaves that could exceed it. Cosine similarity is at most 1, so large groups of identical vectors
    are resolved within their seed leaves.
    """
    root_items = materialize_with_count(
        unit_vectors.selectExpr("0L AS node", "item_id", "vector")
    )
    leaf_size = coarse_leaf_size(unit_vectors.sparkSession, row_count(root_items))
    tree = PivotTree(root_items, leaf_size)
    queries = root_items.selectExpr(
        "node", "node AS root", "item_id AS query_id", "vector"
    )
    seed_probes = tree.homes(
        queries.withColumn("floor", F.lit(-math.inf)),
        n,
        1 if leaf_size else _SEED_LEAVES,
    )
    seed_results = materialize(
        _rank_top_products(_search_leaves(tree, seed_probes, n), n)
    )
    seed_leaves = seed_probes.groupBy("root", "query_id", "vector", "floor").agg(
        F.collect_list("node").alias("homes")
    )
    with_bounds = seed_leaves.join(
        seed_results.filter(F.col("rank") == n), "query_id", "left"
    ).selectExpr(
        "root AS node",
        "query_id",
        "vector",
        "coalesce(product, floor) AS floor",
        "homes",
    )
    probes = tree.visits(with_bounds.filter(F.col("floor") < 1)).filter(
        ~F.array_contains("homes", F.col("node"))
    )
    return _rank_top_products(
        seed_results.drop("rank").unionByName(_search_leaves(tree, probes, n)), n
    )


def _rank_top_products(products: DataFrame, n: int) -> DataFrame:
    ranked = get_top_n_per_group(
        products, ["query_id"], [F.desc("product"), "item_id"], n
    )
    return ranked.select("query_id", "rank", "item_id", "product")


def shortlisted_products(
    queries: DataFrame, items: DataFrame, n: int, miss_rate: float = 0.02
) -> DataFrame:
    """Approximate ``top_products`` using an item shortlist that misses about ``miss_rate`` of the exact results.

    The shortlist is the union of the exact results for a random pilot sample of queries. The fraction of
    pilot results whose item appears only once estimates the miss rate for other queries (the Good-Turing
    estimate), and the sample grows until that fraction is small enough. Only items near the convex hull
    of the vectors can rank in the top ``n``, so the shortlist grows much more slowly than the catalogue.
    """
    fraction = _INITIAL_PILOT_SIZE / max(1, queries.count())
    while fraction < 1:
        pilot = materialize(queries.sample(fraction, seed=0))
        item_counts = materialize(
            top_products(pilot, items, n).groupBy("item_id").count()
        )
        n_singletons, n_results = item_counts.agg(
            F.count_if(F.col("count") == 1), F.sum("count")
        ).first()
        if n_singletons <= miss_rate * (n_results or 0):
            return top_products(
                queries, materialize(items.join(item_counts, "item_id", "left_semi")), n
            )
        fraction *= 4
    return top_products(queries, items, n)


def _select_top_by_norm(items: DataFrame, n_items: int, n: int) -> DataFrame:
    """Materialize the ``n`` items with the largest norms to a scratch table, breaking ties by id hash.

    A plain ``orderBy().limit()`` would send ``n`` rows from every partition to one task, so an approximate
    quantile first filters the input to about ``2 * n`` rows in total.
    """
    keyed = items.withColumn(
        "_key", F.col("length") + F.xxhash64("item_id") * _TIE_BREAK
    )
    fraction = min(n / n_items, 0.5)
    (cutoff,) = keyed.approxQuantile("_key", [1 - 2 * fraction], fraction / 2)
    return materialize(
        keyed.filter(F.col("_key") >= cutoff)
        .orderBy(F.desc("_key"))
        .limit(n)
        .drop("_key")
    )


def _explode_results(results: DataFrame) -> DataFrame:
    return results.select(
        "query_id", "products", F.posexplode("item_ids").alias("at", "item_id")
    ).select(
        "query_id",
        (F.col("at") + 1).alias("rank"),
        "item_id",
        F.get("products", F.col("at")).alias("product"),
    )


def _search_head(queries: DataFrame, head: DataFrame, n: int) -> DataFrame:
    """Add each query's top ``item_ids`` and ``products`` from ``head``, which must be small enough to broadcast."""
    table = head.select("item_id", "vector").toArrow()
    broadcast_head = queries.sparkSession.sparkContext.broadcast(
        sort_by_norm_desc(table["item_id"].to_numpy(), to_matrix(table["vector"]))
    )
    top_n = min(n, len(table))

    def search(batches):
        ids, vectors = broadcast_head.value
        for batch in filter(len, batches):
            products, indices = find_top_dot_products(
                to_matrix(batch["vector"]), vectors, top_n, np.full(len(batch), -np.inf)
            )
            yield batch.append_column(
                "item_ids", to_list_array(ids[indices])
            ).append_column("products", to_list_array(products))

    schema = "query_id long, vector array<double>, item_ids array<long>, products array<double>"
    return queries.mapInArrow(search, schema)


def _search_leaves(tree: PivotTree, probes: DataFrame, n: int) -> DataFrame:
    """Return up to ``n`` products per query and probed leaf that exceed the query's lower bound (``floor``)."""
    return tree.search(probes, _make_leaf_search(n), _HITS_SCHEMA)


def _make_leaf_search(n: int) -> Callable:
    def search(queries, leaf):
        ids, vectors = sort_by_norm_desc(
            leaf["item_id"].to_numpy(), to_matrix(leaf["vector"])
        )
        products, indices = find_top_dot_products(
            to_matrix(queries["vector"]), vectors, n, queries["floor"].to_numpy()
        )
        hits = np.nonzero(np.isfinite(products))
        query_ids = queries["query_id"].to_numpy()[hits[0]]
        return pa.record_batch(
            {
                "query_id": query_ids,
                "item_id": ids[indices[hits]],
                "product": products[hits],
            }
        )

    return search

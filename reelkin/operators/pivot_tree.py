"""A distributed tree that indexes vectors by direction, of any size and depth, with nodes stored as DataFrame rows.

A node with more than ``TREE_LEAF_SIZE`` vectors is split recursively among up to 128 pivots. A child's
*bounds* are its pivot, the maximum angle from that pivot, and its maximum vector norm, which together give an
upper bound on the dot product with any of its vectors. Queries descend one level per step by being grouped with
their node's children, so neither the driver nor any task holds more than one node. Pivots come from a sample,
but every vector is assigned and all bounds are exact, so the sample affects only how much is pruned.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.vectors import length
from reelkin.operators.joins import skew_join, meet
from reelkin.operators.kernels import (
    choose_pivots,
    to_nearby_children,
    to_nearest_child,
    to_promising_children,
)
from reelkin.runtime.limits import TREE_LEAF_SIZE, estimate_partition_count
from reelkin.runtime.scratch import materialize, materialize_with_metrics

_MAX_CHILDREN = 128
# Child sizes are skewed. If they average this fraction of the maximum leaf size, few need another split.
_FILL_FACTOR = 0.25
_SAMPLE_SIZE = 2_048
# Large leaves are few and skewed, so each leaf's queries are salted across several tasks.
_LARGE_LEAF_SALTS = 2


def _add_random_draw(df: DataFrame, id_col: str) -> DataFrame:
    """Add a pseudo-random ``draw`` column that is stable across task retries but differs at each tree level."""
    return df.withColumn("draw", F.xxhash64("node", id_col))


def coarse_leaf_size(spark: SparkSession, n_items: int) -> int | None:
    """Return a ``leaf_size`` that removes the tree's last level, or ``None`` if one such leaf would hold all items.

    A query's vector is written and shuffled once for each leaf that it probes, and one such row costs as much as
    thousands of dot products. In high dimensions a query probes hundreds of small leaves, but only a few large ones.
    """
    leaf_size = _MAX_CHILDREN * TREE_LEAF_SIZE.of(spark)
    return leaf_size if n_items > leaf_size else None


class PivotTree:
    """A forest with one tree per distinct ``node`` (a 64-bit id) in the items, all built together.

    Args:
        items: ``node``, ``item_id``, ``vector`` and any additional columns. Should be cheap to scan repeatedly.
            Within a tree, vectors must have the same dimension and ids must be unique.
        leaf_size: the maximum number of vectors per leaf. Defaults to ``TREE_LEAF_SIZE``.

    Attributes:
        leaves: the items, with ``node`` set to each item's leaf.
    """

    def __init__(self, items: DataFrame, leaf_size: int | None = None):
        leaf_size = leaf_size or TREE_LEAF_SIZE.of(items.sparkSession)
        size = F.col("size")
        self._lanes = (
            _LARGE_LEAF_SALTS
            if leaf_size > TREE_LEAF_SIZE.of(items.sparkSession)
            else 1
        )
        # Spread a node's fan-out evenly over the levels it needs, so that its leaves end up near the target size.
        n_leaves = size / (_FILL_FACTOR * leaf_size)
        n_pivots = F.ceil(
            F.pow(n_leaves, 1 / F.ceil(F.log(float(_MAX_CHILDREN), n_leaves)))
        ).alias("n_pivots")
        aggs = (
            F.count("*").alias("size"),
            F.max("angle").alias("radius"),
            F.max(length("vector")).alias("length"),
        )
        roots = (
            items.groupBy(F.col("node").alias("child"))
            .agg(aggs[0])
            .filter(size > leaf_size)
        )
        bounds, (n_inner,) = materialize_with_metrics(
            roots.withColumn("is_inner", F.lit(True)), n=F.count("*")
        )
        self._inner_roots = bounds.selectExpr("child AS node", "is_inner")
        self._levels = []
        leaf_dfs = []
        while n_inner:
            inner_nodes = bounds.filter("is_inner").select(
                F.col("child").alias("node"), size, n_pivots
            )
            inner_items, leaf_items = (
                skew_join(items, inner_nodes, "node", how)
                for how in ("left_semi", "left_anti")
            )
            hashed = _add_random_draw(items, "item_id").select("node", "vector", "draw")
            sample = skew_join(hashed, inner_nodes, "node", skew_of=items).filter(
                F.pmod("draw", size) < _SAMPLE_SIZE
            )
            pivots = meet(
                inner_nodes,
                sample,
                "node",
                choose_pivots,
                "node long, place long, pivot array<double>",
            )
            children = materialize(
                pivots.select(
                    "node", F.xxhash64("node", "place").alias("child"), "pivot"
                )
            )
            inner_items = _add_random_draw(inner_items, "item_id")
            schema = inner_items.schema.toNullable().add("angle", "double")
            assigned = materialize(
                meet(inner_items, children, "node", to_nearest_child, schema).drop(
                    "draw"
                )
            )
            n_parents = n_inner
            child_stats = children.join(
                assigned.groupBy(F.col("node").alias("child")).agg(*aggs), "child"
            )
            bounds, (n_inner,) = materialize_with_metrics(
                child_stats.withColumn("is_inner", size > leaf_size),
                n=F.count_if("is_inner"),
            )
            self._levels.append((bounds, n_parents))
            leaf_dfs.append(leaf_items)
            items = assigned.drop("angle")
        self.leaves = (
            materialize(reduce(DataFrame.unionByName, leaf_dfs, items))
            if leaf_dfs
            else items
        )

    @property
    def depth(self) -> int:
        """The maximum number of steps from a root to a leaf; 0 if every tree is a single leaf."""
        return len(self._levels)

    def _descend(
        self,
        queries: DataFrame,
        route: Callable[[DataFrame, DataFrame, int], DataFrame],
    ) -> DataFrame:
        """Apply ``route(inner_queries, child_bounds, n_salts)`` at each level until all queries reach leaves."""
        frontier = skew_join(queries, self._inner_roots, "node", "left").fillna(
            False, ["is_inner"]
        )
        level_dfs = []
        for bounds, n_parents in self._levels:
            level_df, (n_inner,) = materialize_with_metrics(
                frontier, n=F.count_if("is_inner")
            )
            n_salts = (
                estimate_partition_count(queries.sparkSession, n_inner * _MAX_CHILDREN)
                // n_parents
            )
            frontier = route(level_df.filter("is_inner"), bounds, max(n_salts, 1))
            level_dfs = [*level_dfs, level_df]
        return (
            reduce(DataFrame.union, level_dfs, materialize(frontier))
            .filter(~F.col("is_inner"))
            .drop("is_inner")
        )

    def homes(self, queries: DataFrame, n: int, n_leaves: int = 1) -> DataFrame:
        """Route each query to up to ``n_leaves`` leaves under its ``node`` that are near its ``vector``.

        Leaves with at least ``n`` items are preferred. Queries with identical vectors are distributed across
        equidistant leaves by ``query_id``.
        """

        def route(
            inner_queries: DataFrame, bounds: DataFrame, n_salts: int
        ) -> DataFrame:
            hashed = _add_random_draw(inner_queries, "query_id")
            kernel = partial(to_nearby_children, least_size=n, n_leaves=n_leaves)
            return meet(
                hashed, bounds, "node", kernel, hashed.schema.toNullable(), n_salts
            ).drop("draw")

        return self._descend(queries, route)

    def visits(self, queries: DataFrame) -> DataFrame:
        """Route each query to every leaf under its ``node`` where a dot product with ``vector`` may exceed ``floor``."""

        def route(
            inner_queries: DataFrame, bounds: DataFrame, n_salts: int
        ) -> DataFrame:
            return meet(
                inner_queries,
                bounds,
                "node",
                to_promising_children,
                inner_queries.schema.toNullable(),
                n_salts,
            )

        return self._descend(queries, route)

    def search(
        self, routed_queries: DataFrame, kernel: Callable, schema: str
    ) -> DataFrame:
        """Apply ``kernel(queries, items)`` to every leaf that has queries routed to it; see ``meet``."""
        return meet(routed_queries, self.leaves, "node", kernel, schema, self._lanes)

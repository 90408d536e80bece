"""Select each user's nearest neighbours by ranking their candidate edges."""

from __future__ import annotations

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.operators.pair_kernels import trim_edges
from reelkin.operators.ranking import get_top_n_per_group
from reelkin.settings import NeighbourRule

EDGE_COLUMNS = ["user_id", "other_id", "n_common", "similarity"]
EDGES_SCHEMA = "user_id long, other_id long, n_common long, similarity double"


def prune_edges(edges: DataFrame, rule: NeighbourRule) -> DataFrame:
    """Prune edges map-side so that fewer are sorted, without changing the result of ``rank_partners``."""
    if rule.k is None:
        return edges
    positive_edges = edges.select(EDGE_COLUMNS).filter(F.col("similarity") > 0)
    typed_edges = positive_edges.withColumns(
        {name: F.col(name).cast("long") for name in EDGE_COLUMNS[:-1]}
    )
    return typed_edges.mapInArrow(
        partial(trim_edges, rules=[astuple(rule)]), EDGES_SCHEMA
    )


def rank_partners(edges: DataFrame, rule: NeighbourRule) -> DataFrame:
    """Return each user's neighbours under the rule, as ``EDGE_COLUMNS`` plus ``rank``."""
    edges = edges.select(EDGE_COLUMNS).filter(
        (F.col("similarity") > 0) & (F.col("n_common") >= rule.min_common)
    )
    if not rule.keep_ties:
        if rule.k is not None:
            # Spark applies this limit before the shuffle. The many ties at similarity 1 are pruned by id.
            is_perfect_match = F.col("similarity") == 1
            order = (
                F.desc("similarity"),
                F.when(is_perfect_match, F.col("other_id")).desc(),
            )
            dense_rank = F.dense_rank().over(
                Window.partitionBy("user_id", is_perfect_match).orderBy(*order)
            )
            edges = edges.withColumn("place", dense_rank).filter(
                F.col("place") <= rule.k
            )
        edges = edges.groupBy("user_id", "similarity").agg(
            F.max("other_id").alias("other_id"),
            F.max_by("n_common", "other_id").alias("n_common"),
        )
    return get_top_n_per_group(
        edges, ["user_id"], [F.desc("similarity"), F.desc("other_id")], rule.k
    )

"""Community detection and PageRank on the directed graph from users to their neighbours."""

from __future__ import annotations

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.operators.joins import skew_join
from reelkin.operators.similarity import symmetrize_pairs
from reelkin.runtime.scratch import materialize

_HOPS_PER_JOB = 4


def mutual_links(neighbours: DataFrame) -> DataFrame:
    """Return one edge for each pair of mutual neighbours, with ``node < peer``."""
    endpoints = ("user_id", "neighbour_id")
    pairs = neighbours.groupBy(
        F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("peer")
    ).count()
    return pairs.filter(F.col("count") == 2).drop("count")


def _relabel(
    df: DataFrame, column: str, leaders: DataFrame, skew_of: DataFrame | None = None
) -> DataFrame:
    """Replace each node id in ``column`` with its leader, leaving unmatched ids unchanged."""
    joined = skew_join(
        df, leaders.toDF(column, "_leader"), column, "left", skew_of=skew_of
    )
    return joined.withColumn(column, F.coalesce("_leader", column)).select(df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with a ``leader`` that uniquely identifies its connected component.

    Each iteration merges every node into the lowest-hash node among itself and its peers, then continues
    on the contracted graph. The graph shrinks by a constant factor each time, so even a long chain takes
    a logarithmic number of iterations (randomised contraction; Bögeholz, Brand and Todor, ICDE 2020).
    """
    contractions = []
    while not edges.isEmpty():
        seed = F.lit(len(contractions))
        node_hash = F.xxhash64("node", seed)
        peer_hash = F.xxhash64("peer", seed)
        min_hash_node = F.when(node_hash < peer_hash, F.col("node")).otherwise(
            F.col("peer")
        )
        leader = F.min_by(min_hash_node, F.least(node_hash, peer_hash)).alias("leader")
        leaders = materialize(
            symmetrize_pairs(edges, "node", "peer").groupBy("node").agg(leader)
        )
        contractions.append(leaders)
        edges = materialize(
            _relabel(_relabel(edges, "node", leaders), "peer", leaders, skew_of=edges)
            .filter(F.col("node") != F.col("peer"))
            .select(
                F.least("node", "peer").alias("node"),
                F.greatest("node", "peer").alias("peer"),
            )
            .distinct()
        )

    labels = contractions.pop() if contractions else edges.toDF("node", "leader")
    for leaders in reversed(contractions):
        labels = materialize(_relabel(leaders, "leader", labels))
    return labels


def communities(users: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return each user's community id, community size and degree in the mutual-neighbour graph.

    A community is a connected component, identified by its lowest user id.
    """
    edges = materialize(mutual_links(neighbours))
    labels = connected_components(edges)
    components = materialize(
        labels.groupBy("leader").agg(
            F.min("node").alias("community_id"), F.count("*").alias("community_size")
        )
    )
    degrees = (
        symmetrize_pairs(edges, "node", "peer")
        .groupBy("node")
        .agg(F.count("*").alias("n_links"))
    )
    members = (
        skew_join(labels, components, "leader")
        .join(degrees, "node")
        .withColumnRenamed("node", "user_id")
    )
    return users.join(members, "user_id", "left").select(
        "user_id",
        F.coalesce("community_id", "user_id").alias("community_id"),
        F.coalesce("community_size", F.lit(1)).alias("community_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _propagate_mass(
    users: DataFrame, weighted_edges: DataFrame, max_hops: int
) -> DataFrame:
    """Compute each user's mass (``amount``) for ``hops`` from 0 to ``max_hops``, starting from 1 per user."""
    # This filter makes every hop in a job read the edges through the same plan, so Spark shuffles them only once.
    edges = weighted_edges.filter(F.col("neighbour_id").isNotNull())
    mass = users.select("user_id", F.lit(1.0).alias("amount"))
    results = [mass.withColumn("hops", F.lit(0))]
    for hop_batch in batched(range(1, max_hops + 1), _HOPS_PER_JOB):
        steps = []
        for hops in hop_batch:
            incoming = skew_join(mass, edges, "user_id", skew_of=users).groupBy(
                F.col("neighbour_id").alias("user_id")
            )
            mass = incoming.agg(F.sum(F.col("amount") * F.col("share")).alias("amount"))
            steps.append(mass.withColumn("hops", F.lit(hops)))
        results.append(materialize(reduce(DataFrame.union, steps)))
        mass = results[-1].filter(F.col("hops") == hop_batch[-1]).drop("hops")
    return reduce(DataFrame.union, results)


def influence(
    users: DataFrame, neighbours: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each user's similarity-weighted PageRank and in-degree (``n_followers``) in the neighbour graph.

    Mass that does not follow an edge (the ``1 - damping`` fraction, plus all mass on dangling nodes) is
    redistributed as a uniform teleport term. It is therefore enough to propagate one unit of mass per
    user: a user's influence is the sum, over all iterations, of that iteration's teleport term times
    the propagated mass that reaches them in the remaining hops.
    """
    weight = (
        damping
        * F.col("similarity")
        / F.sum("similarity").over(Window.partitionBy("user_id"))
    )
    edges = materialize(
        neighbours.select("user_id", "neighbour_id", weight.alias("share"))
    )
    mass = _propagate_mass(users, edges, iterations)

    # Each teleport term brings total influence back to 1. ``teleport_terms`` is ordered latest first.
    mass_by_hop = dict(mass.groupBy("hops").sum("amount").collect())
    teleport_terms = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            term * mass_by_hop.get(hops, 0.0)
            for hops, term in enumerate(teleport_terms, 1)
        )
        teleport_terms.insert(0, (1 - propagated_mass) / mass_by_hop.get(0, 1.0))

    pagerank = F.sum(F.col("amount") * F.get(F.lit(teleport_terms), F.col("hops")))
    in_degrees = edges.groupBy(F.col("neighbour_id").alias("user_id")).agg(
        F.count("*").alias("n_followers")
    )
    return (
        mass.groupBy("user_id")
        .agg(pagerank.alias("influence"))
        .join(in_degrees, "user_id", "left")
        .fillna(0)
    )

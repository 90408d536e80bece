"""Block-partitioned ratings for alternating least squares (ALS). Ratings are stored once; only factors are shuffled.

Each side (users and movies) has its own copy of the ratings, partitioned into blocks by id. For each id, a block stores
its ``readers``: the destination blocks on the opposite side that hold one of its ratings. A half-step sends each factor
vector once to each destination block, cogroups it with that block in the block's bucket, and solves for the block's ids.
(Blocks and routing: Zhou, Wilkinson, Schreiber and Pan, AAIM 2008.)

In large tables, users and movies are co-located by cluster, so each vector has few destinations regardless of
the block count; see ``placement``. Small tables are hash-partitioned by id.

All vectors sent from one block to another are serialized into one binary *message*, and each block's ratings are
also stored as binary. Spark therefore shuffles, sorts and converts one row per block pair instead of one per vector.

The ratings of a hot key (a very active user or very popular movie) are split across many blocks. The normal equations
are additive, so summing the partial systems gives the same result. With few hot keys, the partial systems are sent
directly to each destination block and summed there. With many, they are summed once in a separate step.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.joins import skew_join, register_key_counts
from reelkin.operators.kernels import (
    BLOCK_RATING_COLUMNS,
    to_list_array,
    to_matrix,
    deal_ratings,
    build_outgoing_messages,
    pack_block,
    solve_ridge,
    pack_compressed_messages,
    solve_block,
)
from reelkin.operators.placement import partition_into_blocks, propagate_labels
from reelkin.runtime.concurrency import run_in_parallel
from reelkin.runtime.limits import (
    HOT_KEY_ROWS,
    RATINGS_PER_BLOCK,
    ROWS_PER_TASK,
    estimate_partition_count,
)
from reelkin.runtime.scratch import (
    materialize,
    materialize_bucketed,
    materialize_with_metrics,
)
from reelkin.settings import FactorSettings

# Keys are in the order in which each iteration solves the sides.
OPPOSITE_SIDE = {"movie": "user", "user": "movie"}

_BLOCK_COUNT_THRESHOLD = 8_192
# Maximum hot-key partial systems to send directly, counted once per destination. Their routes are held on the driver.
_REPLICA_COUNT_THRESHOLD = 65_536
_BLOCK_SCHEMA = (
    "block int, entity_id array<long>, n_ratings array<long>, is_whole array<boolean>, readers array<array<int>>, "
    "slots binary, ratings binary"
)
_BLOCK_RATINGS_SCHEMA = "block int, " + ", ".join(
    f"{name} binary" for name in BLOCK_RATING_COLUMNS
)
_SOLVED_SCHEMA = "entity_id long, n_ratings long, is_whole boolean, readers array<int>, factors array<double>"
_MESSAGE_SCHEMA = "block int, ids binary, vectors binary"


def build_factor_messages(vectors: DataFrame) -> DataFrame:
    """Build messages that send each entity's ``factors`` once to each block in its ``readers``."""

    def pack_batches(batches):
        for batch in filter(len, batches):
            yield from pack_compressed_messages(pa.table(batch)).to_batches()

    return vectors.select("entity_id", "factors", "readers").mapInArrow(
        pack_batches, _MESSAGE_SCHEMA
    )


def solve_partial_systems(
    partial_systems: DataFrame, settings: FactorSettings
) -> DataFrame:
    """Sum the partial ``n_ratings`` and ``system`` values per ``entity_id``, then solve for ``factors``."""
    k = settings.n_factors
    regularisation = settings.regularisation

    def solve_batches(batches):
        for batch in filter(len, batches):
            systems = to_matrix(batch["system"]).reshape(-1, k, k + 1)
            factors = solve_ridge(
                systems, regularisation * batch["n_ratings"].to_numpy()
            )
            yield batch.drop_columns(["system"]).append_column(
                "factors", to_list_array(factors)
            )

    system_sum = vector_to_array(Summarizer.sum(array_to_vector("system")))
    totals = partial_systems.groupBy("entity_id").agg(
        F.sum("n_ratings").alias("n_ratings"), system_sum.alias("system")
    )
    return totals.mapInArrow(
        solve_batches, "entity_id long, n_ratings long, factors array<double>"
    )


def _make_block_id_mapper(
    spark: SparkSession, n_blocks: int
) -> Callable[[Column], Column]:
    """Return a function mapping block indices to ids that hash to distinct buckets, so no task gets several blocks.

    With many blocks the buckets are already balanced, so the index is used unchanged.
    """
    if not 1 < n_blocks <= _BLOCK_COUNT_THRESHOLD:
        return lambda block_index: block_index
    candidate_ids = spark.range(64 * n_blocks, numPartitions=1).selectExpr(
        "int(id) AS number"
    )
    bucket_min_ids = (
        candidate_ids.groupBy(F.pmod(F.hash("number"), F.lit(n_blocks)))
        .agg(F.min("number"))
        .collect()
    )
    return partial(F.get, F.lit(sorted(block_id for _, block_id in bucket_min_ids)))


def _colocate_by_cluster(
    hashed: DataFrame,
    ratings: DataFrame,
    unsplit_keys: DataFrame,
    n_ratings: int,
    n_blocks: int,
) -> DataFrame:
    """Reassign the hash-partitioned ratings so that ``unsplit_keys`` (the non-hot ids) are co-located by cluster.

    A hot key's rating goes to the block of its opposite-side id, which most likely receives that id's vector anyway.
    """
    edges = hashed.filter("user_is_whole AND movie_is_whole").selectExpr(
        "user_id AS user", "movie_id AS movie"
    )
    labels = propagate_labels(edges, n_ratings).withColumnRenamed("id", "entity_id")
    labelled = unsplit_keys.join(labels, ["side", "entity_id"], "left")
    loads = labelled.selectExpr(
        "side",
        "entity_id AS id",
        "coalesce(label, entity_id) AS label",
        "count AS load",
    )
    entity_blocks = partition_into_blocks(loads, n_blocks)
    assigned = ratings.select("user_id", "movie_id", "rating")
    block_cols = {}
    fallback_block = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(n_blocks))
    for opposite, side in OPPOSITE_SIDE.items():
        side_blocks = entity_blocks.filter(F.col("side") == side).selectExpr(
            f"id AS {side}_id", f"block AS {side}_home"
        )
        assigned = skew_join(
            assigned, side_blocks, f"{side}_id", "left", skew_of=ratings
        )
        block_cols[f"{side}_block"] = F.coalesce(
            f"{side}_home", f"{opposite}_home", fallback_block
        )
        block_cols[f"{side}_is_whole"] = F.isnotnull(f"{side}_home")
    return materialize(assigned).withColumns(block_cols)


class RatingBlocks:
    """User and movie blocks of up to about ``RATINGS_PER_BLOCK`` ratings, stored as bucketed scratch tables."""

    def __init__(self, ratings: DataFrame):
        spark = ratings.sparkSession
        count = F.col("count")
        shard_size = HOT_KEY_ROWS.of(spark)
        stacked_ids = F.stack(
            F.lit(2), F.lit("user"), "user_id", F.lit("movie"), "movie_id"
        ).alias("side", "entity_id")
        key_counts, metrics = materialize_with_metrics(
            ratings.select(stacked_ids).groupBy("side", "entity_id").count(),
            both_sides=F.sum(count),
            **{side: F.count_if(F.col("side") == side) for side in OPPOSITE_SIDE},
            with_giants=F.collect_set(F.when(count > shard_size, F.col("side"))),
        )
        self.n_vectors = {side: metrics[side] for side in OPPOSITE_SIDE}
        self.n_ratings = (metrics.both_sides or 0) // 2
        n_blocks = estimate_partition_count(spark, self.n_ratings, RATINGS_PER_BLOCK)
        self._n_buckets = min(
            n_blocks, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )

        assigned, to_block_id = ratings.select(
            "user_id", "movie_id", "rating"
        ), _make_block_id_mapper(spark, n_blocks)
        for side, opposite in OPPOSITE_SIDE.items():
            side_counts = (
                key_counts.filter(F.col("side") == side)
                .drop("side")
                .toDF(f"{side}_id", "count")
            )
            register_key_counts(ratings, side_counts)
            n_shards = F.lit(1)
            if side in metrics.with_giants:
                hot_keys = materialize(side_counts.filter(count > shard_size))
                assigned = skew_join(
                    assigned, hot_keys, f"{side}_id", "left", skew_of=ratings
                )
                n_shards = F.coalesce(F.ceil(count / shard_size), n_shards)
            block = F.pmod(
                F.xxhash64(
                    f"{side}_id", F.pmod(F.xxhash64(f"{opposite}_id"), n_shards)
                ),
                F.lit(n_blocks),
            )
            assigned = assigned.withColumns(
                {f"{side}_block": block, f"{side}_is_whole": n_shards == 1}
            ).drop("count")
        if n_blocks > 1 and self.n_ratings > ROWS_PER_TASK.of(spark):
            assigned = _colocate_by_cluster(
                assigned,
                ratings,
                key_counts.filter(count <= shard_size),
                self.n_ratings,
                n_blocks,
            )
        assigned = assigned.withColumns(
            {
                f"{side}_block": to_block_id(F.col(f"{side}_block").cast("int"))
                for side in OPPOSITE_SIDE
            }
        )
        packed = run_in_parallel(
            spark, *[partial(self._pack, assigned, side) for side in OPPOSITE_SIDE]
        )
        self._blocks = dict(zip(OPPOSITE_SIDE, packed))
        self._giants = {}
        self._n_copies = {}
        self._giants_of = {}
        for side in metrics.with_giants:
            replica_count = F.sum(F.col("n_pieces") * F.size("readers"))
            routes, (self._n_copies[side],) = materialize_with_metrics(
                self._routes_of_giants(side), copies=replica_count
            )
            self._giants[side] = routes.drop("n_pieces")
            if self._n_copies[side] <= _REPLICA_COUNT_THRESHOLD:
                by_destination = routes.select(
                    "entity_id", F.explode("readers").alias("reader")
                ).groupBy("reader")
                self._giants_of[side] = dict(
                    by_destination.agg(F.collect_list("entity_id")).collect()
                )

    def _pack(self, assigned: DataFrame, side: str) -> DataFrame:
        side_ratings = assigned.selectExpr(
            f"{side}_block AS block",
            f"{side}_is_whole AS is_whole",
            f"bigint({side}_id) AS entity_id",
            f"bigint({OPPOSITE_SIDE[side]}_id) AS other_id",
            f"{OPPOSITE_SIDE[side]}_block AS reader",
            "double(rating) AS rating",
        )
        blocks = (
            side_ratings.mapInArrow(deal_ratings, _BLOCK_RATINGS_SCHEMA)
            .repartition(self._n_buckets, "block")
            .groupBy("block")
        )
        return materialize_bucketed(
            blocks.applyInArrow(pack_block, _BLOCK_SCHEMA), self._n_buckets, "block"
        )

    def _entries(self, side: str) -> DataFrame:
        return self._blocks[side].select(
            F.inline(F.arrays_zip("entity_id", "is_whole", "readers"))
        )

    def _routes_of_giants(self, side: str) -> DataFrame:
        shard_routes = (
            self._entries(side)
            .filter("NOT is_whole")
            .select("*", F.posexplode("readers").alias("at", "reader"))
        )
        n_shards = F.count_if(F.col("at") == 0).alias("n_pieces")
        return shard_routes.groupBy("entity_id").agg(
            F.collect_set("reader").alias("readers"), n_shards
        )

    def routes(self, side: str) -> DataFrame:
        """Return the routing table for ``side``: each ``entity_id`` and its destination blocks (``readers``)."""
        unsplit_routes = self._entries(side).filter("is_whole").drop("is_whole")
        return (
            unsplit_routes.unionByName(self._giants[side])
            if side in self._giants
            else unsplit_routes
        )

    def _deliver(
        self, side: str, messages: DataFrame, kernel: Callable, schema: str
    ) -> DataFrame:
        blocks = self._blocks[side]
        messages_by_block = messages.repartition(self._n_buckets, "block").groupBy(
            "block"
        )
        # The messages share lineage with these blocks, and cogroup needs distinct column references on each side.
        return (
            blocks.toDF(*blocks.columns)
            .groupBy("block")
            .cogroup(messages_by_block)
            .applyInArrow(kernel, schema)
        )

    def relay(
        self, side: str, messages: DataFrame, settings: FactorSettings
    ) -> DataFrame:
        """Run a ``half_step`` and return its result as messages for the next one.

        Solving and packing are fused into one kernel, unless replicating the hot keys' partial systems to every
        destination costs more than materializing the side.
        """
        hot_keys_by_block = self._giants_of.get(side, {})
        regularisation = settings.regularisation
        if side in self._giants:
            if (
                not hot_keys_by_block
                or self._n_copies[side] * (settings.n_factors + 1)
                > self.n_vectors[side]
            ):
                return build_factor_messages(self.half_step(side, messages, settings))

        def solve_and_pack(block, incoming):
            return build_outgoing_messages(
                solve_block(block, incoming, regularisation),
                hot_keys_by_block,
                regularisation,
            )

        return self._deliver(side, messages, solve_and_pack, _MESSAGE_SCHEMA)

    def half_step(
        self, side: str, messages: DataFrame, settings: FactorSettings
    ) -> DataFrame:
        """Solve for the factors of ``side`` using the opposite side's messages.

        Returns ``entity_id``, ``n_ratings``, ``factors`` and ``readers``.
        """
        regularisation = settings.regularisation

        def solve(block, incoming):
            return solve_block(block, incoming, regularisation)

        solved = self._deliver(side, messages, solve, _SOLVED_SCHEMA)
        columns = "entity_id", "n_ratings", "factors", "readers"
        if side not in self._giants:
            return solved.select(*columns)
        solved = materialize(solved)
        hot_factors = solve_partial_systems(
            solved.filter(~F.col("is_whole")).withColumnRenamed("factors", "system"),
            settings,
        )
        return (
            solved.filter("is_whole")
            .select(*columns)
            .unionByName(hot_factors.join(self._giants[side], "entity_id"))
        )

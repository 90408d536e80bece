"""Pairwise sums over the columns that two rows of a sparse matrix share.

This computes the sparse product of a matrix with its transpose. Matrix rows are called *entities* and
columns *links*: users linked by movies for user similarity, and the reverse for movie similarity.
A link's *audience* is its posting list of entities, and a *hub* is a link with a very large audience.
Only entities that share a link are paired. Three optimizations limit the cost.

* **Each pair has one owner**, the entity with fewer cells. A link's entities are collected into an array
  sorted by cell count. Each entity is shuffled with the slice that follows it, and its pairs are
  aggregated in its own partition. The shuffle moves one row per cell instead of one per pair, and a
  heavy entity (one with very many cells) owns almost no pairs.
* **Large audiences are split into chunks**, and pairs of chunks are processed in separate tasks.
* **Hubs generate no pairs** when a minimum overlap is required. Two entities that share ``t`` hubs and
  nothing else still share two after each drops its ``t - 2`` most frequent (prefix filtering; Chaudhuri,
  Ganti and Kaushik, ICDE 2006), so they are paired on a synthetic link built from those two. The hub
  terms are added afterwards, so the sums stay exact.

When only each entity's top neighbours are needed, pairs are never expanded into rows; see ``best_partners``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.ratings import cosine_from_sums
from reelkin.functions.rounding import round9
from reelkin.operators.hubs import choose_hubs, ids, leaning, with_hub_sums
from reelkin.operators.joins import skew_join
from reelkin.operators.pair_kernels import (
    GIANT,
    SEEKER,
    WITNESS,
    best_in_audiences,
    pack_audiences,
)
from reelkin.operators.partners import EDGES_SCHEMA
from reelkin.operators.placement import partition_into_blocks, propagate_labels
from reelkin.operators.ranking import add_row_numbers
from reelkin.runtime.limits import (
    AUDIENCE_CHUNK_SIZE,
    LONG_HISTORY_THRESHOLD,
    ROWS_PER_TASK,
    TERMS_PER_ROW,
    estimate_partition_count,
)
from reelkin.runtime.scratch import materialize, materialize_with_metrics
from reelkin.settings import NeighbourRule

# Two unwanted entities (``_BYSTANDER``) are never paired. This tier order makes each owner's slice contiguous.
_WANTED, _BYSTANDER, _WANTED_GIANT = 0, 1, 2
_PACKING_ORDER = ("tier", "weight", "entity")
_VALUE_COLUMNS = ("value", "old_value")
_BIDIRECTIONAL_COLUMNS = ("entity", "other", "other", "entity")
# Label propagation costs about as much as shuffling each cell this many times.
_REPLICATION_THRESHOLD = 16
# Expanding a pair into a row and joining both sides' hub values costs as much as summing this many pairs in arrays.
_PAIRS_PER_JOINED_ROW = 16
_SMALL_JOIN_ROWS = 1_000_000


def pair_sums() -> list[Column]:
    """Return the aggregates of ``value`` and ``other_value`` over a pair's shared links."""
    own, other = F.col("value"), F.col("other_value")
    return [
        F.count(own).alias("n_common"),
        F.sum(own * other).alias("products"),
        F.sum(own * own).alias("own_squares"),
        F.sum(other * other).alias("other_squares"),
    ]


def _old_similarity() -> Column:
    """Aggregate a pair's cosine similarity over the links where both have an ``old_value``; null if there are none."""
    own = F.col("old_value")
    other = F.col("other_old_value")
    sums = [
        F.sum(F.when((own * other).isNotNull(), term))
        for term in (own * other, own * own, other * other)
    ]
    return F.when(sums[0].isNotNull(), round9(cosine_from_sums(*sums))).alias(
        "old_similarity"
    )


def cosine() -> Column:
    """Compute a pair's cosine similarity from its sums, rounded to nine decimals."""
    return round9(
        cosine_from_sums(
            F.col("products"), F.col("own_squares"), F.col("other_squares")
        )
    )


def max_single_block_weight(spark: SparkSession, squares: float) -> int:
    """Return the maximum cell count of an entity whose audiences can all be sent to one block.

    ``squares`` is the sum of squared audience sizes. An entity with w cells has at most
    sqrt(w * squares) terms (Cauchy-Schwarz), which must fit in two blocks.
    """
    max_weight = (2 * TERMS_PER_ROW * ROWS_PER_TASK.of(spark)) ** 2 / max(squares, 1)
    return math.floor(min(LONG_HISTORY_THRESHOLD.of(spark), max_weight))


def get_block_id(entity: str, n_blocks: int) -> Column:
    """Hash an entity id to the ``block`` that computes its pairs."""
    return F.pmod(F.xxhash64(F.col(entity).cast("long")), F.lit(n_blocks)).alias(
        "block"
    )


def audience_parcels(
    cells: DataFrame,
    role: Column,
    payload_cols: Sequence[str],
    n_cells: int,
    n_blocks: int,
) -> DataFrame:
    """Pack each link's entities and ``payload_cols`` (longs or doubles) once for every ``block`` that needs them.

    An entity's block comes from ``get_block_id``, unless a non-null ``home`` column overrides it.
    """
    keys = [F.col(name).cast("long") for name in ("link", "entity")]
    block = F.coalesce(
        "home" if "home" in cells.columns else F.lit(None),
        get_block_id("entity", n_blocks),
    )
    rows = cells.select(
        *keys, role.cast("long").alias("role"), block.alias("block"), *payload_cols
    )
    fields_ddl = ", ".join(
        f"{name} binary" for name in ("sizes", "flips", "roles", *payload_cols)
    )
    by_link = rows.repartition(
        estimate_partition_count(cells.sparkSession, n_cells), "link"
    )
    return by_link.mapInArrow(pack_audiences, f"block int, last_id long, {fields_ddl}")


class Overlaps:
    """Computes the pairs of entities that share links in a sparse matrix.

    Each pair appears once, in arbitrary orientation, with the columns ``entity``, ``other``,
    ``n_common``, ``products``, ``own_squares`` and ``other_squares``.

    Args:
        cells: ``entity``, ``link``, ``value``, ``weight`` (the entity's cell count) and ``wanted``.
            Only pairs with at least one wanted entity are generated. If there is also an ``old_value``
            column (null for new cells), ``all_pairs`` adds an ``old_similarity`` computed from it.
        scope: additional key columns of ``cells``; entities are paired only where these match.
    """

    def __init__(self, cells: DataFrame, scope: Sequence[str] = ()):
        self._cells = cells
        self._scope = list(scope)
        self._link = [*scope, "link"]
        self._spark = cells.sparkSession
        self._values = [name for name in _VALUE_COLUMNS if name in cells.columns]
        entity_shares = F.sum(1 / F.col("weight")).alias("shares")
        max_weight = F.max(F.when(F.col("wanted"), F.col("weight"))).alias("heaviest")
        link_stats = (
            cells.groupBy(self._link)
            .agg(
                F.count("*").alias("audience"),
                F.count_if("wanted").alias("n_wanted"),
                entity_shares,
                max_weight,
            )
            .withColumn(
                "n_pairs",
                F.col("n_wanted") * (F.col("audience") - (F.col("n_wanted") + 1) / 2),
            )
        )
        metrics = {
            "cells": F.sum("audience"),
            "wanted_cells": F.sum("n_wanted"),
            "entities": F.sum("shares"),
            "pairs": F.sum("n_pairs"),
            "largest_audience": F.max("audience"),
            "heaviest": F.max("heaviest"),
            "squares": F.sum(F.pow("audience", 2)),
            "idle_cells": F.sum(F.when(F.col("n_pairs") == 0, F.col("audience"))),
        }
        self._audiences, self._totals = materialize_with_metrics(
            link_stats,
            **{name: F.coalesce(metric, F.lit(0)) for name, metric in metrics.items()},
        )

    @property
    def pairs_per_cell(self) -> float:
        """The cost of ``all_pairs``, as the number of cell pairs it would generate per matrix cell."""
        return self._totals.pairs / max(self._totals.cells, 1)

    @cached_property
    def hubs(self) -> list[int]:
        """The few links whose pair counts far exceed the size of the matrix, most frequent first."""
        return choose_hubs(self._audiences, self._totals)

    @cached_property
    def leanings(self) -> DataFrame:
        """The hub values (``leaning``), ``weight`` and ``wanted`` flag of each entity that has a hub."""
        hub_cells = self._cells.filter(F.col("link").isin(self.hubs))
        return materialize(
            hub_cells.groupBy(*self._scope, "entity", "weight", "wanted").agg(leaning())
        )

    def hubs_are_worth_a_search(self) -> bool:
        """Return whether handling hubs separately is cheaper than summing their pairs in ``best_partners``.

        Separate handling expands every non-hub pair of an entity with a hub into a row. When there are many
        such pairs, it pays off only if the hub pairs outnumber them by a fixed factor.
        """
        if not self.hubs:
            return False
        (n_hub_pairs,) = (
            self._audiences.filter(F.col("link").isin(self.hubs))
            .agg(F.sum("n_pairs"))
            .first()
        )
        n_non_hub_pairs = self._totals.pairs - n_hub_pairs
        if n_non_hub_pairs <= _SMALL_JOIN_ROWS:
            return True
        fraction_without_hubs = (
            1 - self.leanings.agg(F.sum("weight")).first()[0] / self._totals.cells
        )
        return n_hub_pairs > _PAIRS_PER_JOINED_ROW * n_non_hub_pairs * (
            1 - fraction_without_hubs**2
        )

    def all_pairs(self) -> DataFrame:
        """Return every pair that shares a link."""
        n_partitions = estimate_partition_count(
            self._spark, self._totals.pairs + self._totals.cells
        )
        owner_keys = [*self._scope, "entity"]
        slices = self._runs(self._tiles(n_partitions))
        # If any owner has too many partners for one task, let the aggregation shuffle individual pairs instead.
        if self._every_owner_fits_a_task(slices):
            # Sorting by owner keeps the aggregation's working set in the CPU cache.
            slices = slices.repartition(n_partitions, *owner_keys).sortWithinPartitions(
                *owner_keys
            )
        return (
            slices.select("*", F.posexplode("others").alias("at", "other"))
            .withColumns(
                {
                    f"other_{name}": F.get(f"other_{name}s", F.col("at"))
                    for name in self._values
                }
            )
            .groupBy(*owner_keys, "other")
            .agg(
                *pair_sums(),
                *([_old_similarity()] if "old_value" in self._values else []),
            )
        )

    def _every_owner_fits_a_task(self, slices: DataFrame) -> bool:
        """Check that each owner's total slice length fits one task, scanning only if the totals are inconclusive."""
        limit = ROWS_PER_TASK.of(self._spark)
        if self._totals.cells <= limit or self._totals.largest_audience > limit:
            return self._totals.cells <= limit
        loads = slices.groupBy(*self._scope, "entity").agg(
            F.sum("n_others").alias("load")
        )
        return loads.filter(F.col("load") > limit).isEmpty()

    def best_partners(self, rules: Sequence[NeighbourRule]) -> DataFrame:
        """Return candidate edges (``EDGE_COLUMNS``) that include each wanted entity's neighbours under every rule.

        Entities are partitioned into blocks of bounded work. Each audience is compressed and sent once to every
        block that holds one of its members. The block sums and ranks that member's pairs and emits only the top ones.
        A heavy entity would need too many audiences, so each block emits its local top candidates for it instead.
        In a large matrix, entities in the same community are co-located, so an audience is replicated to few
        blocks regardless of the block count. ``scope`` is not supported.
        """
        spark, totals = self._spark, self._totals
        max_weight = max_single_block_weight(spark, totals.squares)
        has_heavy = totals.heaviest > max_weight
        is_heavy = F.col("wanted") & (F.col("weight") > max_weight)
        n_terms = totals.squares if has_heavy else 2 * totals.pairs
        n_blocks = estimate_partition_count(
            spark, max(n_terms / TERMS_PER_ROW, totals.cells)
        )
        role = F.when(is_heavy, GIANT).when(F.col("wanted"), SEEKER).otherwise(WITNESS)
        cells = self._cells.withColumn("value", F.col("value").cast("double"))
        all_active = has_heavy or totals.wanted_cells == totals.cells
        if (
            all_active
            and totals.cells > ROWS_PER_TASK.of(spark)
            and n_terms > _REPLICATION_THRESHOLD * totals.cells
        ):
            labels = propagate_labels(
                cells.filter(F.col("weight") <= max_weight).select("entity", "link"),
                totals.cells,
            )
            loads = labels.filter(F.col("side") == "entity").withColumnRenamed(
                "n_terms", "load"
            )
            block_assignments = partition_into_blocks(loads, n_blocks).selectExpr(
                "id AS entity", "block AS home"
            )
            cells = skew_join(
                cells, block_assignments, "entity", "left", skew_of=self._cells
            )
        packed_audiences = audience_parcels(
            cells, role, ["value"], totals.cells, n_blocks
        )
        search_kernel = partial(
            best_in_audiences, rules=[astuple(rule) for rule in rules]
        )
        edges = packed_audiences.repartitionById(n_blocks, "block").mapInArrow(
            search_kernel, EDGES_SCHEMA
        )
        if not has_heavy:
            return edges
        heavy = Overlaps(self._cells.filter(is_heavy))
        if not heavy.pairs_per_cell:
            return edges
        return edges.union(
            heavy.all_pairs().select(
                F.stack(F.lit(2), *_BIDIRECTIONAL_COLUMNS), "n_common", cosine()
            )
        )

    def split_by_hubs(self) -> tuple[Overlaps, Overlaps]:
        """Split into overlaps for wanted entities that have a hub and for the rest, whose sums have no hub terms."""
        hub_entities = self.leanings.select(
            *self._scope, "entity", F.lit(True).alias("leans")
        )
        cells = materialize(
            skew_join(
                self._cells,
                hub_entities,
                [*self._scope, "entity"],
                "left",
                skew_of=self._cells,
            )
        )
        with_hubs, without_hubs = (
            cells.withColumn("wanted", F.col("wanted") & condition).drop("leans")
            for condition in (F.isnotnull("leans"), F.isnull("leans"))
        )
        hub_overlaps = Overlaps(with_hubs, self._scope)
        hub_overlaps.hubs, hub_overlaps.leanings = self.hubs, self.leanings
        return hub_overlaps, Overlaps(
            without_hubs.filter(~F.col("link").isin(self.hubs)), self._scope
        )

    def pairs_beyond_hubs(self) -> DataFrame:
        """Return every pair that shares a non-hub link, with exact sums; see ``with_hub_sums``."""
        return self._add_hub_terms(
            Overlaps(self._beyond_hubs(), self._scope).all_pairs()
        )

    def pairs_covering(self, min_common: int) -> DataFrame:
        """Return a superset of the pairs that share at least ``min_common`` links, with exact sums."""
        if min_common == 1 or not self.hubs:
            return self.all_pairs()

        n_hubs = len(self.hubs)
        retained_hubs = F.slice(
            F.array_intersect(ids(self.hubs), "leaning.hubs"), min_common - 1, n_hubs
        )
        # These cells only generate candidate pairs; their null value excludes them from the sums.
        synthetic_cells = (
            self.leanings.select("*", F.posexplode(retained_hubs).alias("at", "first"))
            .withColumn(
                "second", F.explode(F.slice(retained_hubs, F.col("at") + 2, n_hubs))
            )
            .withColumns(
                {
                    "link": F.xxhash64("first", "second"),
                    "value": F.lit(None).cast("double"),
                }
            )
            .select(self._cells.columns)
        )
        pairs = Overlaps(
            self._beyond_hubs().unionByName(synthetic_cells), self._scope
        ).all_pairs()
        return self._add_hub_terms(
            pairs.filter(F.col("n_common") + n_hubs >= min_common)
        )

    def _beyond_hubs(self) -> DataFrame:
        return self._cells.filter(~F.col("link").isin(self.hubs))

    def _add_hub_terms(self, pairs: DataFrame) -> DataFrame:
        for side, name in {"entity": "leaning", "other": "other_leaning"}.items():
            hub_values = self.leanings.select(
                *self._scope, F.col("entity").alias(side), F.col("leaning").alias(name)
            )
            skew_of = self._cells.withColumnRenamed("entity", side)
            pairs = skew_join(
                pairs, hub_values, [*self._scope, side], "left", skew_of=skew_of
            )
        return with_hub_sums(pairs)

    def _tiles(self, n_partitions: int) -> DataFrame:
        """Build tiles: pairs of chunks of one link, where each entry of ``owners`` owns a suffix of ``members``."""
        chunk_size = AUDIENCE_CHUNK_SIZE.of(self._spark)
        tier = (
            F.when(~F.col("wanted"), _BYSTANDER)
            .when(
                F.col("weight") > LONG_HISTORY_THRESHOLD.of(self._spark), _WANTED_GIANT
            )
            .otherwise(_WANTED)
        )
        cells = self._cells.withColumn("tier", tier)
        if 2 * self._totals.idle_cells > self._totals.cells:
            # Few entities are wanted, so it is worth dropping the links that produce no pairs before packing.
            active_links = materialize(
                self._audiences.filter(F.col("n_pairs") > 0).select(self._link)
            )
            cells = skew_join(
                cells, active_links, self._link, "left_semi", skew_of=self._cells
            )
        if self._totals.largest_audience <= chunk_size:
            return _pair_chunks_with_self(_pack_chunks(cells, self._link, n_partitions))

        hot_links = materialize(self._audiences.filter(F.col("audience") > chunk_size))
        regular_cells, hot_cells = (
            skew_join(cells, hot_links, self._link, how, skew_of=self._cells)
            for how in ("left_anti", "inner")
        )
        tiles = _pair_chunks_with_self(
            _pack_chunks(regular_cells, self._link, n_partitions)
        )
        return tiles.unionByName(
            self._crowded_tiles(hot_cells, chunk_size, n_partitions).select(
                tiles.columns
            )
        )

    def _crowded_tiles(
        self, cells: DataFrame, chunk_size: int, n_partitions: int
    ) -> DataFrame:
        """Split links into chunks in packing order, and pair each chunk with itself and with later chunks."""

        def get_chunk_index(position: Column) -> Column:
            return F.floor((position - 1) / chunk_size)

        chunk_cols = {
            "chunk": get_chunk_index(F.col("position")),
            "last": get_chunk_index(F.col("audience")),
            "wanted_until": get_chunk_index(F.col("n_wanted")),
            "wanted_again": get_chunk_index(F.col("audience") - F.col("n_wanted") + 1),
        }
        numbered = add_row_numbers(cells, self._link, _PACKING_ORDER).withColumns(
            chunk_cols
        )
        chunks = _pack_chunks(numbered, [*self._link, *chunk_cols], n_partitions)
        tile_keys = [*self._link, "early", "late"]

        def replicate(role: str, other_role: str, other_chunks: Column) -> DataFrame:
            # Wanted entities sort to the two ends, so the middle chunks never need pairing with each other.
            is_needed = (F.col("early") <= F.col("wanted_until")) | (
                F.col("late") >= F.col("wanted_again")
            )
            replicas = (
                chunks.withColumn(other_role, F.explode(other_chunks))
                .withColumnRenamed("chunk", role)
                .filter(is_needed)
            )
            return replicas.repartition(n_partitions, *tile_keys)

        left = replicate("early", "late", F.sequence("chunk", "last")).select(
            *tile_keys, F.col("members").alias("owners")
        )
        right = replicate("late", "early", F.sequence(F.lit(0), "chunk"))
        # Force a sort-merge join: Spark's size estimate ignores the replication, so it might choose a broadcast.
        return left.join(right.hint("merge"), tile_keys).withColumn(
            "is_same", F.col("early") == F.col("late")
        )

    def _runs(self, tiles: DataFrame) -> DataFrame:
        """Explode tiles into each owner's ``entity``, ``value`` and its slice as ``others`` and ``other_values``."""
        offset = (
            F.when(F.col("owner.tier") == _BYSTANDER, F.col("giants_from"))
            .when(F.col("is_same"), F.col("at") + 1)
            .otherwise(0)
        )
        aliases = {"entities": "others"} | {
            f"{name}s": f"other_{name}s" for name in self._values
        }
        return (
            tiles.withColumns(
                {f"{name}s": F.col(f"members.{name}") for name in self._values}
            )
            .withColumn("entities", F.col("members.entity"))
            .select("*", F.posexplode("owners").alias("at", "owner"))
            .filter(offset < F.size("entities"))
            .select(
                *self._scope,
                "owner.entity",
                *[f"owner.{name}" for name in self._values],
                (F.size("entities") - offset).alias("n_others"),
                *[
                    F.slice(source, offset + 1, F.size("entities")).alias(alias)
                    for source, alias in aliases.items()
                ],
            )
        )


def _pack_chunks(
    cells: DataFrame, chunk: Sequence[str], n_partitions: int
) -> DataFrame:
    """Collect each chunk into one row of sorted ``members``. The caller must cap chunks at ``AUDIENCE_CHUNK_SIZE``."""
    value_cols = [name for name in _VALUE_COLUMNS if name in cells.columns]
    return (
        cells.repartition(n_partitions, *chunk)
        .groupBy(*chunk)
        .agg(
            F.sort_array(F.collect_list(F.struct(*_PACKING_ORDER, *value_cols))).alias(
                "members"
            ),
            F.count_if(F.col("tier") != _WANTED_GIANT).cast("int").alias("giants_from"),
        )
    )


def _pair_chunks_with_self(chunks: DataFrame) -> DataFrame:
    return chunks.withColumns({"owners": F.col("members"), "is_same": F.lit(True)})

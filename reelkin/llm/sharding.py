"""Shard documents using a k-d tree over their metadata.

Each node is split at the byte-weighted median of its widest dimension. The leaves are therefore equal
in size, and each covers a narrow range of languages, sources and lengths, so reading a single language
or a length curriculum touches only a few shards.

The tree is built level by level from the counts of *cells*: groups of documents with the same size and
dimension values. The number of passes over the documents is therefore independent of tree depth. A median
may split a cell into two *runs*, or contiguous ranges of its documents. Medians are exact and computed from
cumulative sums over a range-partitioned sort, so no node or skewed source has to fit in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from reelkin.llm.rows import KEY_COLUMNS, content_key, deduplicate_by_key
from reelkin.llm.words import or_empty, stored_bytes
from reelkin.operators.joins import skew_join
from reelkin.operators.ranking import add_row_numbers
from reelkin.runtime.scratch import materialize

_PLACEMENT_COLUMNS = ["size", "text_crc32", "shard", "slot"]
_CELL_KEY = ["size", "point"]
_RUN_COLUMNS = ["shard", "leaves", "first", "n"]
# Join documents to runs in pages of this many rows so that a large cell does not become a hot key.
_PAGE_SIZE = 256


@dataclass(frozen=True)
class ShardSettings:
    """Settings for sharding a corpus. Sizes are measured with ``stored_bytes``.

    Attributes:
        target_bytes: maximum shard size, to within a few documents. ``None`` produces exactly
            ``min_shards`` shards.
        dimensions: SQL expressions evaluated per document. A dimension's width is its range if it is
            numeric and its distinct count otherwise, in both cases relative to the whole corpus.
    """

    target_bytes: int | None = 1 << 30
    min_shards: int = 1
    dimensions: Sequence[str] = ("lang", "source", "ln(1 + octet_length(text))")

    def __post_init__(self):
        if (
            self.min_shards < 1
            or not self.dimensions
            or (self.target_bytes is not None and self.target_bytes < 1)
        ):
            raise ValueError(
                "sharding needs a shard, a dimension and a positive target size"
            )

    def count(self, total_bytes: int) -> int:
        return max(
            self.min_shards,
            math.ceil(total_bytes / self.target_bytes) if self.target_bytes else 0,
        )


@dataclass(frozen=True)
class _Axis:
    name: str
    numeric: bool

    @property
    def value(self) -> Column:
        return F.col("point")[self.name]

    @property
    def extent(self) -> Column:
        if self.numeric:
            finite_value = F.when(F.abs(self.value) < math.inf, self.value)
            return F.coalesce(F.max(finite_value) - F.min(finite_value), F.lit(0.0))
        return F.approx_count_distinct(F.xxhash64(self.value)) - 1.0


def _split_nodes(runs: DataFrame, global_extents: dict[_Axis, float]) -> DataFrame:
    """Split each node in two. A node spans ``leaves`` shards starting at ``shard``; odd counts split proportionally."""
    widths = F.array(
        *[
            axis.extent / (global_extent or 1.0)
            for axis, global_extent in global_extents.items()
        ]
    )
    split_axes = materialize(
        runs.groupBy("shard").agg(
            F.array_position(widths, F.array_max(widths)).alias("widest")
        )
    )
    sort_keys = [
        F.when(F.col("widest") == index, axis.value)
        for index, axis in enumerate(global_extents, 1)
    ]
    weighted_runs = skew_join(runs, split_axes, "shard").withColumn(
        "bytes", F.col("n") * F.col("size")
    )
    running_totals = add_row_numbers(
        weighted_runs, ["shard"], [*sort_keys, "point", "size"], weight="bytes"
    )

    shard, leaves, first, n = map(F.col, _RUN_COLUMNS)
    left_leaves = F.shiftright(leaves, 1)
    bytes_to_median = F.col("group_size") * (left_leaves / leaves) - (
        F.col("position") - F.col("bytes")
    )
    # Assign a document to the left child if its midpoint is before the median.
    n_left = F.least(
        F.greatest(F.ceil(bytes_to_median / F.col("size") - 0.5), F.lit(0)), n
    )
    splits = (shard, left_leaves, first, n_left), (
        shard + left_leaves,
        leaves - left_leaves,
        first + n_left,
        n - n_left,
    )
    children = [
        F.struct(*[value.alias(name) for name, value in zip(_RUN_COLUMNS, split)])
        for split in splits
    ]
    return materialize(
        running_totals.select(*_CELL_KEY, F.inline(F.array(*children))).filter(n > 0)
    )


def _build_leaf_runs(
    doc_metadata: DataFrame, axes: Sequence[_Axis], settings: ShardSettings
) -> tuple[DataFrame, int]:
    """Return the runs per ``shard`` and the shard count. A run is ``n`` documents of one cell, starting at ``first``."""
    cells = materialize(doc_metadata.groupBy(_CELL_KEY).agg(F.count("*").alias("n")))
    total_bytes, *extents = cells.agg(
        F.sum(F.col("n") * F.col("size")), *[axis.extent for axis in axes]
    ).first()
    n_shards = settings.count(total_bytes or 0)
    root_columns = {
        "shard": F.lit(0),
        "leaves": F.lit(n_shards),
        "first": F.lit(1).cast("long"),
    }
    runs = materialize(cells.withColumns(root_columns))
    for _ in range((n_shards - 1).bit_length()):
        runs = _split_nodes(runs, dict(zip(axes, extents)))
    return runs, n_shards


def _assign_shards(doc_metadata: DataFrame, runs: DataFrame) -> DataFrame:
    """Add each document's ``position`` in its cell and the ``shard`` of the run containing that position."""

    def page_index(position: Column) -> Column:
        return F.floor(position / _PAGE_SIZE)

    position = F.col("position")
    first = F.col("first")
    last = F.col("first") + F.col("n") - 1
    numbered_docs = add_row_numbers(
        doc_metadata, _CELL_KEY, ["text_crc32", *KEY_COLUMNS, "serial"]
    ).withColumn("page", page_index(position))
    run_pages = materialize(
        runs.withColumn(
            "page", F.explode(F.sequence(page_index(first), page_index(last)))
        )
    )
    return numbered_docs.join(run_pages, [*_CELL_KEY, "page"]).filter(
        position.between(first, last)
    )


def _place(docs: DataFrame, settings: ShardSettings) -> tuple[DataFrame, int]:
    """Assign each row a shard and slot, and return the placements and the shard count.

    The placements contain ``doc_id``, ``KEY_COLUMNS``, ``_PLACEMENT_COLUMNS`` and the shard's ``group_size``.
    """
    data_types = [
        field.dataType for field in docs.selectExpr(*settings.dimensions).schema
    ]
    axes = [
        _Axis(f"axis_{index}", isinstance(data_type, NumericType))
        for index, data_type in enumerate(data_types)
    ]
    coordinates = [
        F.expr(dimension).cast("double" if axis.numeric else "string").alias(axis.name)
        for axis, dimension in zip(axes, settings.dimensions)
    ]
    # The serial number only breaks ties between identical rows, and is stable once materialized.
    doc_metadata = materialize(
        docs.select(
            "doc_id",
            *content_key(*docs.columns),
            F.monotonically_increasing_id().alias("serial"),
            stored_bytes("text").alias("size"),
            F.crc32(or_empty("text").cast("binary")).alias("text_crc32"),
            F.struct(*coordinates).alias("point"),
        )
    )
    runs, n_shards = _build_leaf_runs(doc_metadata, axes, settings)
    sort_hash = F.xxhash64(*KEY_COLUMNS, "position").alias("draw")
    assignments = _assign_shards(doc_metadata, runs).select(
        "doc_id", *KEY_COLUMNS, "size", "text_crc32", "shard", sort_hash
    )
    numbered_docs = add_row_numbers(assignments, ["shard"], ["draw", *KEY_COLUMNS])
    return (
        numbered_docs.withColumn("slot", F.col("position") - 1).drop(
            "position", "draw"
        ),
        n_shards,
    )


def plan_shards(
    docs: DataFrame, settings: ShardSettings = ShardSettings()
) -> DataFrame:
    """Return a manifest of each row's ``doc_id``, ``size``, ``text_crc32``, and zero-based ``shard`` and ``slot``.

    Slots are contiguous, in a pseudorandom order that does not depend on partitioning. Nulls sort first
    in each dimension, and null text has size 1. Rows that tie at a median, including exact duplicates,
    are split between both sides, so ties never skew the shards. Documents are never split: one that
    exceeds the per-shard size leaves neighbouring shards small or empty. Other columns, regardless of
    name, are only used to break ties. Empty input returns no rows.
    """
    placements, _ = _place(docs, settings)
    return placements.select("doc_id", *_PLACEMENT_COLUMNS)


def shard_documents(
    docs: DataFrame, settings: ShardSettings = ShardSettings()
) -> DataFrame:
    """Add the ``plan_shards`` columns to the documents and sort them by shard and slot for writing.

    Input columns with the same names are overwritten.
    """
    placements, n_shards = _place(docs, settings)
    # A global sort balances tasks by row count, so tasks with long documents would get far more bytes.
    # Shards are equal in bytes, so split each one into the same number of slot ranges instead.
    partitions_per_shard = math.ceil(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) / n_shards
    )
    partition_id = F.col("shard") * partitions_per_shard + F.floor(
        F.col("slot") * partitions_per_shard / F.col("group_size")
    )
    return (
        skew_join(
            materialize(placements),
            deduplicate_by_key(docs, *docs.columns),
            KEY_COLUMNS,
        )
        .select(
            F.col("row").dropFields(*_PLACEMENT_COLUMNS).alias("row"),
            *_PLACEMENT_COLUMNS,
            partition_id.cast("int").alias("task"),
        )
        .repartitionById(n_shards * partitions_per_shard, "task")
        .sortWithinPartitions("shard", "slot")
        .select("row.*", *_PLACEMENT_COLUMNS)
    )

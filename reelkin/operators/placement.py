"""Partition a sparse matrix into load-balanced blocks that co-locate rows and columns sharing many cells.

A block-partitioned job sends each movie's data to every block that holds one of its raters. With users hash
partitioned, this replication grows with the table, up to one block per rater. Here the two sides instead
alternate in adopting the most common *label* across their cells (label propagation; Raghavan, Albert and Kumara,
Phys. Rev. E 2007). Ids with the same label form a *community*. Ids are sorted by label and split into blocks.

Labels affect only the execution plan, never the results. If the matrix has no communities, the blocks stay
balanced and the shuffle volume matches that of hash partitioning.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.ranking import add_row_numbers
from reelkin.operators.vote_kernels import VOTE_COLUMNS, cast_votes, count_votes
from reelkin.runtime.limits import estimate_partition_count
from reelkin.runtime.scratch import materialize

_ITERATIONS_PER_SIDE = 2
_VOTES_SCHEMA = "part int, " + ", ".join(f"{name} binary" for name in VOTE_COLUMNS)
_LABELS_SCHEMA = "id long, label long, n_terms long"


def propagate_labels(cells: DataFrame, n_cells: int) -> DataFrame:
    """Return the ``label`` of each ``id`` on either ``side``, and its adjacent ids' total cell count as ``n_terms``.

    Args:
        cells: two integer id columns, whose names become the ``side`` values. All cells of an id are
            processed in one task, so the caller must exclude heavy ids.
        n_cells: the approximate row count of ``cells``.
    """
    n_partitions, (left_col, right_col) = (
        estimate_partition_count(cells.sparkSession, n_cells),
        cells.columns,
    )

    def propagate(votes: DataFrame) -> DataFrame:
        return votes.mapInArrow(
            partial(cast_votes, n_parts=n_partitions), _VOTES_SCHEMA
        ).repartitionById(n_partitions, "part")

    def resolve_labels(votes: DataFrame, side: str) -> DataFrame:
        return votes.mapInArrow(count_votes, _LABELS_SCHEMA).select(
            F.lit(side).alias("side"), "*"
        )

    votes = cells.select(
        F.col(left_col).cast("long"), F.col(right_col).cast("long")
    ).repartition(n_partitions, left_col)
    for _ in range(2 * _ITERATIONS_PER_SIDE):
        votes = propagate(votes)
    return resolve_labels(votes, left_col).union(
        resolve_labels(propagate(votes), right_col)
    )


def partition_into_blocks(loads: DataFrame, n_blocks: int) -> DataFrame:
    """Assign ids to balanced blocks, given each id's ``label`` and positive ``load``.

    Returns a scratch table of ``side``, ``id`` and zero-based ``block``. No block exceeds its even share of a
    side's load by more than one id, regardless of how many ids share a label.
    """
    hashed = materialize(loads.withColumn("label", F.xxhash64("label")))
    numbered = add_row_numbers(
        hashed, ["side"], ["label", F.xxhash64("id"), "id"], weight="load"
    )
    block = F.floor((F.col("position") - 1) / F.col("group_size") * n_blocks)
    return materialize(numbered.select("side", "id", block.alias("block")))

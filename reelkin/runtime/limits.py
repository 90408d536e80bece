"""Size thresholds at which operators split their work, each configurable on the Spark session.

Thresholds never drop or cap rows: exceeding one changes the execution strategy, not the result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# A join key with more rows than this is salted.
HOT_KEY_ROWS = Limit("spark.reelkin.hotKeyRows", 50_000)
# Target output rows per task in a fan-out step.
ROWS_PER_TASK = Limit("spark.reelkin.rowsPerTask", 1_000_000)
# Ratings per ALS block. Shares its config key with ROWS_PER_TASK but has a larger default: blocks store packed
# numeric data, and each extra block is another shuffle destination for most factor vectors in every half-iteration.
RATINGS_PER_BLOCK = Limit(ROWS_PER_TASK.setting, 3_000_000)
# Number of a movie's raters collected into a single row.
AUDIENCE_CHUNK_SIZE = Limit("spark.reelkin.audienceChunk", 2_048)
# The highest-degree movies (or users) are hubs if together they generate more pairs than this per rating in the table.
HUB_PAIRS_PER_RATING = Limit("spark.reelkin.hubPairsPerRating", 16)
# A user's history longer than this is never collected into one row or replicated to users with them as a neighbour.
LONG_HISTORY_THRESHOLD = Limit("spark.reelkin.longHistory", 16_384)
# Number of vectors broadcast by the top-n search; the rest are searched through a shuffle.
SEARCH_HEAD_SIZE = Limit("spark.reelkin.searchHead", 250_000)
# Maximum number of vectors per pivot tree leaf.
TREE_LEAF_SIZE = Limit("spark.reelkin.treeLeaf", 512)

# For task sizing, summing this many array terms counts as producing one row.
TERMS_PER_ROW = 8

_MIN_ROWS_PER_TASK = 50_000
_MAX_TASKS = 1_000_000


def estimate_partition_count(
    spark: SparkSession, n_rows: float, rows_per_task: Limit = ROWS_PER_TASK
) -> int:
    """Estimate the partition count for a step that outputs about ``n_rows`` rows.

    Adaptive query execution sizes partitions by input bytes, which is a poor estimate for fan-out
    steps, so those steps set an explicit partition count.
    """
    partitions_for_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / _MIN_ROWS_PER_TASK)
    )
    partitions_for_memory = math.ceil(n_rows / rows_per_task.of(spark))
    return min(max(1, partitions_for_parallelism, partitions_for_memory), _MAX_TASKS)


def size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, based on its underlying files.

    Spark estimates a join's size as the product of its inputs, so materialize joins first for a useful estimate.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's ``size_in_bytes`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        size_in_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )

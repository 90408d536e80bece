"""Skew-safe ranking and top-n operators that never process a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.operators.joins import count_up, skew_join
from reelkin.runtime.scratch import materialize

Order = Sequence[Column | str]


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order: Order, weight: str | None = None
) -> DataFrame:
    """Add each row's 1-based ``position`` and ``group_size``, for groups of any size.

    Rows are range-partitioned on the sort order and numbered within each partition. Only groups that
    span a partition boundary need an offset, so the broadcast offsets have at most two rows per
    partition. Empty ``group_cols`` numbers the whole DataFrame. With a ``weight`` column, weights are
    summed instead of rows being counted, and ``position`` is the inclusive running total.
    """
    keys = list(group_cols) or ["_whole"]
    size_agg = F.sum(weight) if weight else F.count("*")
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order).withColumns(
            {"_slice": F.spark_partition_id(), "_whole": F.lit(0)}
        )
    )
    offset_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(size_agg.alias("_rows"))
        .withColumn("_before", F.sum("_rows").over(offset_window) - F.col("_rows"))
        .withColumn("_total", F.sum("_rows").over(Window.partitionBy(*keys)))
        .filter(F.col("_total") > F.col("_rows"))
    )
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    full_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        partitioned.withColumns(
            {
                "_number": size_agg.over(running_window),
                "_size": size_agg.over(full_window),
            }
        )
        .join(F.broadcast(offsets), [*keys, "_slice"], "left")
        .select(
            *df.columns,
            (F.coalesce("_before", F.lit(0)) + F.col("_number")).alias("position"),
            F.coalesce("_total", "_size").alias("group_size"),
        )
    )


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, n: int | None
) -> DataFrame:
    """Return the first ``n`` rows of each group (all rows for ``None``), with a 1-based ``rank``.

    For small ``n``, Spark limits each group to ``n`` rows before the shuffle, so a skewed group costs
    no more than any other. Otherwise this falls back to range-partitioned row numbering.
    """
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n is not None and n <= group_limit_threshold:
        rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
        return df.withColumn("rank", rank).filter(F.col("rank") <= n)
    numbered = add_row_numbers(df, group_cols, order)
    top_rows = numbered if n is None else numbered.filter(F.col("position") <= n)
    return top_rows.select(*df.columns, F.col("position").cast("int").alias("rank"))


def get_top_unseen(
    user_charts: DataFrame,
    entries: DataFrame,
    seen: DataFrame,
    *,
    chart: Sequence[str],
    order: Order,
    n: int,
) -> DataFrame:
    """Return each user's top ``n`` unseen entries from a shared chart, with ``rank``.

    For a user who has seen ``s`` entries, the result lies within the first ``n + s`` positions. Only
    those positions are joined, so the cost scales with the size of ``seen``, not users times entries.

    Args:
        user_charts: ``user_id`` and the ``chart`` columns, one row per user and requested chart.
        entries: the ``chart`` columns, an item column, and any columns used by ``order``.
        seen: ``user_id`` and the item column.
    """
    ranked = materialize(
        add_row_numbers(entries, chart, order)
        .drop("group_size")
        .withColumnRenamed("position", "_place")
    )
    seen_counts = seen.groupBy("user_id").agg(F.count("*").alias("_seen"))
    positions = count_up(
        user_charts.join(seen_counts, "user_id", "left"),
        F.coalesce("_seen", F.lit(0)) + n,
        "_place",
    )
    unseen = skew_join(positions.drop("_seen"), ranked, [*chart, "_place"]).join(
        seen, seen.columns, "left_anti"
    )
    return get_top_n_per_group(unseen, ["user_id", *chart], ["_place"], n).drop(
        "_place"
    )

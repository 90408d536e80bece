"""Skew-aware joins that keep partitions balanced when one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from reelkin.operators.kernels import introduce
from reelkin.runtime.limits import (
    HOT_KEY_ROWS,
    ROWS_PER_TASK,
    fits_broadcast,
    estimate_partition_count,
)
from reelkin.runtime.scratch import materialize

# Any key beyond this limit holds under 0.1% of the rows and is left to adaptive query execution (AQE).
_MAX_HOT_KEYS = 1_024
_SAMPLED_ROWS_PER_HOT_KEY = 200
_SALT_COUNTS = (8, 64, 512, 4_096, 32_768)
_RANGE_PAGE_SIZE = 4_096

_key_counts_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], DataFrame]] = (
    WeakKeyDictionary()
)
_hot_keys_cache: WeakKeyDictionary[
    DataFrame, dict[tuple[str, ...], dict[int, float]]
] = WeakKeyDictionary()


def register_key_counts(df: DataFrame, counts: DataFrame) -> None:
    """Register ``counts`` (one key column and its row count) for hot key detection in joins of ``df``."""
    key, _ = counts.columns
    _key_counts_cache.setdefault(df, {})[(key,)] = counts.toDF(key, "n").select(
        F.xxhash64(key).alias("key_hash"), "n"
    )


def _get_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map the hash of each hot key to its row count as a multiple of ``HOT_KEY_ROWS``.

    If no counts are registered, a sample is sufficient because the result only affects the query plan.
    Results are cached per DataFrame and key columns, so repeated joins reuse them.
    """
    cache = _hot_keys_cache.setdefault(df, {})
    if tuple(keys) not in cache:
        threshold = HOT_KEY_ROWS.of(df.sparkSession)
        counts = _key_counts_cache.get(df, {}).get(tuple(keys))
        if counts is None:
            fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
            sample = df.select(F.xxhash64(*keys).alias("key_hash")).sample(
                fraction, seed=0
            )
            counts = sample.groupBy("key_hash").agg(
                (F.count("*") / fraction).alias("n")
            )
        hot_keys = (
            counts.filter(F.col("n") > threshold)
            .orderBy(F.desc("n"))
            .take(_MAX_HOT_KEYS)
        )
        cache[tuple(keys)] = {key_hash: n / threshold for key_hash, n in hot_keys}
    return cache[tuple(keys)]


def _salt_counts(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of salts for each row's key, or ``None`` if there are no hot keys."""
    hashes_by_salt_count = defaultdict(list)
    for key_hash, skew_ratio in _get_hot_keys(df, keys).items():
        hashes_by_salt_count[
            next(
                (count for count in _SALT_COUNTS if count >= 4 * skew_ratio),
                _SALT_COUNTS[-1],
            )
        ].append(key_hash)
    if not hashes_by_salt_count:
        return None
    hash_col = F.xxhash64(*[F.col(key).cast(df.schema[key].dataType) for key in keys])
    counts = [
        F.when(hash_col.isin(hashes), count)
        for count, hashes in hashes_by_salt_count.items()
    ]
    return F.coalesce(*counts, F.lit(1)).cast("long")


def _exact_fields(
    schema: StructType, get_field: Callable[[str], Column] = F.col
) -> Iterator[Column]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _exact_fields(field.dataType, get_field(field.name).getField)
        elif isinstance(field.dataType, IntegralType | StringType):
            yield get_field(field.name)


def _salt(df: DataFrame, n_salts: Column) -> Column:
    """Compute a salt by hashing the row's integer and string fields, including nested ones.

    The salt is deterministic so that a retried task sends each row to the same partition. Floating-point
    columns are excluded because a recomputed sum may differ in its last bits.
    """
    return F.pmod(F.xxhash64(*_exact_fields(df.schema)), n_salts)


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table that has few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise hot keys are salted and their
    lookup rows are replicated for every salt.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        skew_of: a cheaper DataFrame with the same hot keys, used instead of ``df`` to detect skew.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    n_salts = _salt_counts(df if skew_of is None else skew_of, keys)
    if n_salts is None:
        return df.join(lookup, keys, how)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        df.withColumn("_salt", _salt(df, n_salts))
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def grid_join(
    left: DataFrame, right: DataFrame, key: str, ids: tuple[str, str]
) -> DataFrame:
    """Inner join on a key that has many rows on both sides.

    Each key's pairs are partitioned into a grid by hashing each side's column in ``ids``, with about
    ``ROWS_PER_TASK`` pairs per cell. Each input row is replicated only along its own grid row or column.
    """
    spark = left.sparkSession
    cell_keys = [key, "_left", "_right"]
    counts = [
        side.groupBy(key).agg(F.count("*").alias(axis))
        for side, axis in zip((left, right), cell_keys[1:])
    ]
    sizes = materialize(counts[0].join(counts[1], key))
    n_partitions = estimate_partition_count(
        spark,
        sizes.agg(F.sum(F.col("_left").cast("double") * F.col("_right"))).first()[0]
        or 0,
    )

    def count_buckets(axis: str) -> Column:
        return F.ceil(F.col(axis) / math.isqrt(ROWS_PER_TASK.of(spark)))

    def assign_cells(
        side: DataFrame, id_col: str, axis: str, other_axis: str
    ) -> DataFrame:
        bucketed = skew_join(side, sizes, key).withColumn(
            axis, F.pmod(F.xxhash64(id_col), count_buckets(axis))
        )
        return bucketed.withColumn(
            other_axis, F.explode(F.sequence(F.lit(0), count_buckets(other_axis) - 1))
        ).repartition(n_partitions, *cell_keys)

    left_cells = assign_cells(left, ids[0], "_left", "_right")
    right_cells = assign_cells(right, ids[1], "_right", "_left")
    return left_cells.join(right_cells.hint("merge"), cell_keys).drop("_left", "_right")


def repartition_by_key(
    df: DataFrame, key: str, *, skew_of: DataFrame | None = None
) -> DataFrame:
    """Repartition and sort within partitions by ``key``, salting hot keys to spread them across tasks."""
    n_salts = _salt_counts(df if skew_of is None else skew_of, [key])
    salt_cols = [] if n_salts is None else [_salt(df, n_salts)]
    return df.repartition(key, *salt_cols).sortWithinPartitions(key)


def is_hot_key(df: DataFrame, key: str) -> Column | None:
    """Return a boolean column flagging keys with too many rows for one task, or ``None`` if there are none."""
    n_salts = None if fits_broadcast(df) else _salt_counts(df, [key])
    return None if n_salts is None else n_salts > 1


def meet(
    probe_side: DataFrame,
    build_side: DataFrame,
    key: str,
    kernel: Callable,
    schema: StructType | str,
    min_salts: int = 1,
) -> DataFrame:
    """Cogroup on an integer ``key`` and apply ``kernel(probe, build)`` to the Arrow batches of each matching key.

    The build side has a bounded number of rows per key, which the kernel receives all at once. The probe side is
    unbounded and streamed in batches. Its hot keys are salted, with the build rows replicated for every salt.
    For a kernel with high fan-out, set ``min_salts`` to spread every key over at least that many salts.
    """
    n_salts = None if fits_broadcast(probe_side) else _salt_counts(probe_side, [key])
    n_salts = F.greatest(F.lit(n_salts), F.lit(min_salts))
    probe_salt = _salt(probe_side, n_salts)
    build_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    # An explicit partition count stops AQE from coalescing the salted partitions.
    partition_args = (
        [
            max(
                min_salts,
                int(probe_side.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            )
        ]
        if min_salts > 1
        else []
    )
    salted_probe = probe_side.select(
        F.col(key).alias("key"),
        probe_salt.alias("salt"),
        F.struct("*").alias("visitor"),
    )
    replicated_build = build_side.select(
        F.col(key).alias("key"),
        build_salts.alias("salt"),
        F.struct("*").alias("resident"),
    )
    return (
        salted_probe.unionByName(replicated_build, allowMissingColumns=True)
        .repartition(*partition_args, "key", "salt")
        .sortWithinPartitions("key", "salt", F.isnull("resident"))
        .mapInArrow(partial(introduce, kernel=kernel), schema)
    )


def filter_by_users(
    df: DataFrame, users: DataFrame | None, *, skew_of: DataFrame | None = None
) -> DataFrame:
    """Filter ``df`` to the given ``users`` (one row per ``user_id``), or return all rows if ``users`` is ``None``."""
    if users is None:
        return df
    return skew_join(
        df, users.select("user_id"), "user_id", "left_semi", skew_of=skew_of
    )


def count_up(df: DataFrame, end: Column, output_col: str) -> DataFrame:
    """Repeat each row with ``output_col`` from 1 to ``end`` inclusive. Long ranges are paged and spread across tasks."""
    pages = df.withColumn("_last", end.cast("long")).filter(F.col("_last") > 0)
    pages = pages.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), "_last", F.lit(_RANGE_PAGE_SIZE)))
    )
    page_range = F.sequence(
        "_first", F.least("_last", F.col("_first") + (_RANGE_PAGE_SIZE - 1))
    )
    return (
        pages.repartition(*pages.columns)
        .withColumn(output_col, F.explode(page_range))
        .drop("_first", "_last")
    )

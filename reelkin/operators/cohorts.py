"""User cohorts, defined as inclusive ranges of user ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.joins import skew_join
from reelkin.runtime.scratch import materialize

# Bucket widths, as powers of two. At the largest width, 16 buckets cover every 64-bit id.
_SHIFTS = tuple(range(4, 64, 4))
_BUCKETS_PER_RANGE = 16


def users_between(users: DataFrame, first_user_id: int, last_user_id: int) -> DataFrame:
    """Keep only the rows whose ``user_id`` is in the given inclusive range."""
    return users.filter(F.col("user_id").between(first_user_id, last_user_id))


def _bucket(id_col: str, shift: Column) -> Column:
    return F.call_function("shiftright", F.col(id_col), shift)


def assign_cohorts(users: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Join each user to every cohort whose range contains their id, adding ``cohort_id``.

    The range join runs as an equi-join: each range uses the smallest bucket width at which it spans
    at most 16 buckets, and each user probes one bucket per width in use. A range covering all ids
    therefore has the same row limit as a narrow one. Ranges with null or reversed bounds match no users.
    """
    shift = F.col("shift")
    valid_shifts = F.filter(
        F.lit(list(_SHIFTS)),
        lambda bits: _bucket("last_user_id", bits) - _bucket("first_user_id", bits)
        < _BUCKETS_PER_RANGE,
    )
    buckets = materialize(
        cohorts.filter(F.col("first_user_id") <= F.col("last_user_id"))
        .withColumn("shift", F.array_min(valid_shifts))
        .withColumn(
            "bucket",
            F.explode(
                F.sequence(
                    _bucket("first_user_id", shift), _bucket("last_user_id", shift)
                )
            ),
        )
    )
    shifts_in_use = buckets.agg(F.collect_set(shift)).first()[0] or [_SHIFTS[0]]
    probes = users.withColumn("shift", F.explode(F.lit(shifts_in_use))).withColumn(
        "bucket", _bucket("user_id", shift)
    )
    return (
        skew_join(probes, buckets, ["shift", "bucket"])
        .filter(F.col("user_id").between(F.col("first_user_id"), F.col("last_user_id")))
        .select("cohort_id", *users.columns)
    )

"""Rounding helpers that keep floating-point noise out of comparisons and rankings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BILLION = 1e9


def _to_billionths(value: Column) -> Column:
    # F.round allocates a BigDecimal for every row, which is too slow for pairwise tables.
    return F.signum(value).cast("long") * F.floor(F.abs(value) * _BILLION + 0.5)


def round9(value: Column) -> Column:
    """Round to nine decimal places, with ties away from zero. Never returns negative zero."""
    return _to_billionths(value) / _BILLION


def round_to_multiple(value: Column, step: float) -> Column:
    """Round to nine decimal places, then to the nearest multiple of ``step`` with ties toward negative infinity."""
    scaled_step = round(step * _BILLION)
    n_steps = F.ceil((_to_billionths(value) * 2 - scaled_step) / (2 * scaled_step))
    return n_steps * scaled_step / _BILLION

"""Helpers for passing input rows through an operator, regardless of their schema or duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.ranking import get_top_n_per_group

KEY_COLUMNS = ["key_high", "key_low"]


def pack_row(*exclude_cols: str) -> Column:
    """Pack all columns except ``exclude_cols`` into a ``row`` struct to avoid column name collisions."""
    row = F.struct("*")
    return (row.dropFields(*exclude_cols) if exclude_cols else row).alias("row")


def content_key(*col_names: str) -> list[Column]:
    """Return a 128-bit hash of the given columns as ``KEY_COLUMNS``. It is never null, so it is a safe join key."""
    columns = [F.col("`" + name.replace("`", "``") + "`") for name in col_names]
    hash_inputs = [
        expr for column in columns for expr in (column.isNull(), column.cast("string"))
    ]
    return [
        F.xxhash64(F.lit(key_col), *hash_inputs).alias(key_col)
        for key_col in KEY_COLUMNS
    ]


def deduplicate_by_key(df: DataFrame, *col_names: str) -> DataFrame:
    """Return ``KEY_COLUMNS`` and one packed ``row`` per distinct value of the given columns.

    Duplicates are dropped map-side, before the shuffle.
    """
    non_key_cols = [name for name in df.columns if name not in col_names]
    keyed_df = df.select(
        pack_row(),
        *content_key(*col_names),
        F.struct(*content_key(*non_key_cols)).alias("rest"),
    )
    return get_top_n_per_group(keyed_df, KEY_COLUMNS, ["rest"], 1).select(
        *KEY_COLUMNS, "row"
    )

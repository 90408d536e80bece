"""Jobs and analyses with default parameters, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains one Parquet table per input, such as ``ratings.parquet``. Job output is written
to a new directory under the session's checkpoint directory.

Each query with a deterministic result has a reference implementation in DuckDB SQL. These SQL
constants are deliberately unoptimized and provide the expected results for the Spark tests.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_QUERY_MODULES = (
    "loading",
    "users",
    "movies",
    "neighbours",
    "taste",
    "factors",
    "hybrid",
    "holdout",
    "streams",
)


def find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Look up a query function by name across the query modules."""
    for module_name in _QUERY_MODULES:
        module = import_module(f"{__name__}.{module_name}")
        query = getattr(module, name, None)
        if getattr(query, "__module__", None) == module.__name__:
            return query
    raise ValueError(f"there is no query named {name!r}")

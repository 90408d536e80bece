"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the
planner accurate size statistics. The library therefore always materializes results it needs to reuse.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from reelkin.runtime.files import escape_glob, resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_shuffle_cleanup_refcounts: Counter[SparkSession] = Counter()
_shuffle_cleanup_lock = Lock()


@cache
def _get_local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="reelkin-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    configured_folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if context.master == "local" or context.master.startswith("local["):
        return _get_local_folder()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def new_folder(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint folder, inside the current ``scratch_scope`` if there is one."""
    parent = _scope_folder.get() or get_checkpoint_folder(spark).rstrip("/")
    return f"{parent}/reelkin-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the DataFrame to a scratch table and return a scan of it (in ``spark``, if given)."""
    spark = spark or df.sparkSession
    folder = new_folder(spark)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(escape_glob(folder))


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Materialize the DataFrame and return it with aggregates observed during the write, avoiding an extra job."""
    observation = Observation()
    table = materialize(
        df.observe(
            observation, *[value.alias(name) for name, value in aggregates.items()]
        )
    )
    metrics = observation.get
    return table, Row(**{name: metrics[name] for name in aggregates})


def materialize_with_count(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and cache its row count, so ``row_count`` does not need to run a job."""
    table, (n_rows,) = materialize_with_metrics(df, n_rows=F.count("*"))
    _row_counts[table] = n_rows
    return table


def row_count(df: DataFrame) -> int:
    """Return the row count cached at write time, falling back to ``count()``."""
    return _row_counts[df] if df in _row_counts else df.count()


def materialize_bucketed(df: DataFrame, n_buckets: int, key: str) -> DataFrame:
    """Materialize the DataFrame in hash buckets, so joins and aggregations on ``key`` do not shuffle it.

    Spark only reads bucketing metadata from the catalog. The entry can be dropped once the scan is resolved.
    """
    spark = df.sparkSession
    table_name = f"reelkin_{uuid.uuid4().hex}"
    df.write.bucketBy(n_buckets, key).saveAsTable(
        table_name, format="parquet", path=new_folder(spark)
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a dedicated folder and delete it on exit."""
    folder = new_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, path = resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, unless the session already configures it explicitly.

    Shuffle files otherwise remain until the next driver GC, so a multi-step job needs disk for all of them at once.
    This context manager is reentrant and thread-safe.
    """
    with _shuffle_cleanup_lock:
        owns_setting = (
            spark in _shuffle_cleanup_refcounts
            or spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if owns_setting:
            _shuffle_cleanup_refcounts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if owns_setting:
            with _shuffle_cleanup_lock:
                _shuffle_cleanup_refcounts[spark] -= 1
                if not _shuffle_cleanup_refcounts[spark]:
                    del _shuffle_cleanup_refcounts[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)

"""Helpers for reading streaming sources and processing their micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from reelkin.runtime.files import escape_glob
from reelkin.runtime.scratch import materialize, scratch_scope
from reelkin.runtime.session import PUSHDOWN_SETTINGS
from reelkin.sources import schemas
from reelkin.sources.inputs import (
    STRICT_CSV_OPTIONS,
    resolve_csv_schema,
    parse_location,
)
from reelkin.sources.store import Store

# Jobs do not drop late rows by default, so state is unbounded. Keep it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _to_glob_pattern(path: str) -> str:
    """Return a glob that matches only ``path``. The file source accepts a single file only as a glob."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{escape_glob(parent)}{slash}{{{name}}}"


def read_stream(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a catalog table, or incoming Parquet or CSV files, as a stream with the given schema."""
    kind, path = parse_location(location)
    if kind == "table":
        return schemas.conform_to_schema(spark.readStream.table(path), schema)
    if kind == "stored":
        raise ValueError(
            "a stored table can be rewritten and cannot be read as a stream"
        )
    reader = _create_file_stream_reader(spark, files_per_batch)
    path_glob = _to_glob_pattern(path)
    if kind == "csv":
        return (
            reader.options(**STRICT_CSV_OPTIONS)
            .csv(path_glob, resolve_csv_schema(spark, path_glob, schema))
            .toDF(*schema.fieldNames())
        )
    return reader.schema(schema).parquet(path_glob)


def read_line_stream(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a stream of ``file_name`` and ``line_text`` from a table of lines or from incoming CSV files."""
    kind, path = parse_location(location)
    if kind != "csv":
        return read_stream(spark, location, schemas.LINES, files_per_batch)
    lines = _create_file_stream_reader(spark, files_per_batch).text(
        _to_glob_pattern(path), lineSep="\n"
    )
    return lines.select("_metadata.file_name", F.col("value").alias("line_text"))


def deduplicate_stream(
    stream: DataFrame,
    key_columns: Sequence[str],
    time_column: str,
    forget_after: str | None = None,
) -> DataFrame:
    """Deduplicate the stream on ``key_columns``.

    By default keys stay in state indefinitely, so arrival order does not matter. If rows are known to
    be out of order in ``time_column`` by at most ``forget_after`` (such as ``"14 days"``), pass it
    as the watermark delay to bound the state; rows that arrive later than that are dropped.
    """
    if forget_after is None:
        return stream.dropDuplicates(list(key_columns))
    return stream.withWatermark(
        time_column, forget_after
    ).dropDuplicatesWithinWatermark(list(key_columns))


def create_empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty batch with the stream's schema, so a job can create its tables before any data arrives."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in stream.schema
    ]
    return stream.sparkSession.range(0).select(null_columns).limit(0)


@contextmanager
def _with_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def for_each_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    handler: Callable[[DataFrame, str], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the streaming query ``name``, calling ``handler(batch, label)`` for each micro-batch.

    On restart, Spark replays the unfinished batch with the same rows and the same label. A handler
    that passes the label to each of its writes therefore gets exactly-once semantics. The batch is
    materialized as a scratch table, and all scratch tables are removed when the handler returns.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark), _with_conf_defaults(
            store.spark, PUSHDOWN_SETTINGS
        ):
            handler(materialize(batch, store.spark), f"{name}-{batch_id}")

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session's settings when it starts, so these only need to be set until then.
    with _with_conf_defaults(store.spark, _STATE_SETTINGS):
        return writer.option(
            "checkpointLocation", f"{store.path}/checkpoints/{name}"
        ).start()

"""Versioned outputs with atomic commits on plain files.

Spark's overwrite mode deletes the old output before the new one exists. Here every write goes to a
new numbered folder under the output's path and is committed once Spark writes its ``_SUCCESS`` marker:

    000001.full.5f0c2a9e/        full snapshot; supersedes every earlier folder
    000002.append.batch-7.91be04d3/   appended rows
    000003.upsert.03a7c1f8/      rows that replace or delete those with the same key
    000019.digest.77d0e215/      compaction of all earlier upserts, which it supersedes

An interrupted job therefore leaves the previous version readable, and the cost of a write scales with
the batch rather than the table. Nothing is ever deleted; ``superseded_folders`` lists what can be
removed. Concurrent writers to the same output are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from reelkin.runtime.files import (
    list_completed_folders,
    escape_glob,
    resolve_hadoop_path,
)
from reelkin.runtime.limits import size_in_bytes

# Upserts since the last full write are merged on read. At _MAX_UPSERTS they are compacted into one, or the
# table is rewritten if they have reached _REWRITE_RATIO of the base data's size in bytes.
_MAX_UPSERTS = 16
_REWRITE_RATIO = 0.1
_UPSERT_WRITE_KINDS = ("upsert", "digest")
# Parquet skips whole pages and row groups, so these sizes set the minimum read for a single-user lookup.
_FINE_GRAINED_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": 512,
    "parquet.block.size": 16 << 20,
}
_MAX_PUSHDOWN_USERS = 10_000


class Write(NamedTuple):
    number: int
    kind: str
    label: str
    folder: str


class VersionedOutput:
    """An output path whose content is replaced by publishing a new version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _history(self) -> list[Write]:
        writes = []
        for name in list_completed_folders(self.spark, self.path):
            version, kind, *label_parts, _ = name.split(".")
            writes.append(
                Write(int(version), kind, ".".join(label_parts), f"{self.path}/{name}")
            )
        return sorted(writes)

    def _in_force(self) -> list[Write]:
        history = self._history()
        if not history:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        start = max(
            (index for index, write in enumerate(history) if write.kind == "full"),
            default=0,
        )
        last_compaction = max(
            (write.number for write in history if write.kind == "digest"), default=0
        )
        return [
            write
            for write in history[start:]
            if write.number >= last_compaction or write.kind not in _UPSERT_WRITE_KINDS
        ]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._history())

    def current_folder(self) -> str:
        """Return the folder of the latest committed write."""
        return self._in_force()[-1].folder

    def written_at(self) -> int:
        """Return the file system timestamp of the latest commit in milliseconds, or 0 if there is none."""
        if not self.exists():
            return 0
        fs, marker = resolve_hadoop_path(
            self.spark, f"{self.current_folder()}/_SUCCESS"
        )
        return fs.getFileStatus(marker).getModificationTime()

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers no longer need, so the owner of the path can expire them."""
        active_writes = self._in_force()
        return [
            write.folder
            for write in self._history()
            if write < active_writes[-1] and write not in active_writes
        ]

    def unused_folders(self) -> list[str]:
        """List the ``superseded_folders`` plus the folders of interrupted or in-progress writes."""
        fs, path = resolve_hadoop_path(self.spark, self.path)
        folders = {
            f"{self.path}/{status.getPath().getName()}"
            for status in fs.listStatus(path)
        }
        return sorted(folders - {write.folder for write in self._in_force()})

    def publish(
        self, writer: DataFrameWriter, kind: str = "full", label: str = ""
    ) -> None:
        """Write a new version with ``writer``, unless a write with this non-empty label is already committed."""
        history = self._history()
        if not label or all(write.label != label for write in history):
            self._write(history, writer, kind, label)

    def _write(
        self, history: list[Write], writer: DataFrameWriter, kind: str, label: str
    ) -> None:
        version = history[-1].number + 1 if history else 1
        name = ".".join(
            filter(None, [f"{version:06d}", kind, label, uuid.uuid4().hex[:8]])
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            f"{self.path}/{name}"
        )


class StoredTable(VersionedOutput):
    """A Parquet table that supports full overwrites, each followed by either appends or upserts.

    A ``label``, such as a streaming batch id, makes a write idempotent across retries.
    With ``by_user``, the table is sorted by ``user_id`` across its files. Reading a subset of users pushes
    their ids down to the scan, which then skips the row groups and pages of all other users.
    """

    def __init__(self, spark: SparkSession, path: str, by_user: bool = False):
        super().__init__(spark, path)
        self._by_user = by_user

    def _whole(self, df: DataFrame) -> DataFrameWriter:
        if not self._by_user:
            return df.write.format("parquet")
        # The hash lets a heavily skewed user's rows span multiple files.
        sorted_df = df.repartitionByRange(
            "user_id", F.xxhash64(*df.columns)
        ).sortWithinPartitions("user_id")
        return sorted_df.write.format("parquet").options(
            **_FINE_GRAINED_PARQUET_OPTIONS
        )

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``df`` and return the stored result."""
        self.publish(self._whole(df), "full", label)
        return self.spark.read.schema(df.schema).parquet(
            escape_glob(self.current_folder())
        )

    def start_with(self, build_initial_df: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, initializing it from ``build_initial_df`` only if it does not exist yet."""
        return self.read() if self.exists() else self.replace(build_initial_df())

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows to the table."""
        self.publish(df.write.format("parquet"), "append", label)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        delete: DataFrame | None = None,
        label: str = "",
    ) -> None:
        """Remove all stored rows whose ``key`` appears in ``df`` or ``delete``, and insert the rows of ``df``."""
        history = self._history()
        changes = df.withColumn("_kept", F.lit(True))
        if delete is not None:
            changes = changes.unionByName(
                delete.select(*key, F.lit(False).alias("_kept")),
                allowMissingColumns=True,
            )
        versioned = changes.withColumns(
            {
                "_key": F.struct(*key),
                "_after": F.lit(history[-1].number if history else 0),
            }
        )
        self.publish(versioned.write.format("parquet"), "upsert", label)
        base_paths, upsert_paths = self._folders()
        # Both compaction and rewrite reuse the label, so retries are still detected after older folders expire.
        if len(upsert_paths) >= _MAX_UPSERTS:
            if self._bytes(upsert_paths) < _REWRITE_RATIO * self._bytes(base_paths):
                self._write(
                    self._history(),
                    self._latest(upsert_paths).write.format("parquet"),
                    "digest",
                    label,
                )
            else:
                self._write(self._history(), self._whole(self.read()), "full", label)

    def read(self, users: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to ``users``. Later writes do not affect the result."""
        if users is None:
            return self._merged()
        distinct_users = users.select("user_id").dropna().distinct()
        ids = [user_id for (user_id,) in distinct_users.take(_MAX_PUSHDOWN_USERS + 1)]
        if len(ids) > _MAX_PUSHDOWN_USERS:
            return self._merged().join(distinct_users, "user_id", "left_semi")
        return self._merged().filter(
            f"user_id IN ({', '.join(f'{user_id:d}L' for user_id in ids)})"
            if ids
            else "false"
        )

    def _folders(self) -> tuple[list[str], list[str]]:
        """Return the glob-escaped paths of the active base (full and append) folders and upsert folders."""
        writes = self._in_force()
        base_paths = [
            escape_glob(write.folder)
            for write in writes
            if write.kind not in _UPSERT_WRITE_KINDS
        ]
        return base_paths, [
            escape_glob(write.folder)
            for write in writes
            if write.kind in _UPSERT_WRITE_KINDS
        ]

    def _bytes(self, paths: Sequence[str]) -> int:
        return size_in_bytes(self.spark.read.parquet(*paths)) if paths else 0

    def _latest(self, upsert_paths: Sequence[str]) -> DataFrame:
        """Return the latest change for each key."""
        changes = self.spark.read.parquet(*upsert_paths)
        if len(upsert_paths) == 1:
            return changes
        max_versions = changes.groupBy(
            changes.schema["_key"].dataType.fieldNames()
        ).agg(F.max("_after").alias("_after"))
        return changes.join(max_versions, max_versions.columns, "left_semi").select(
            changes.columns
        )

    def _merged(self) -> DataFrame:
        base_paths, upsert_paths = self._folders()
        if not upsert_paths:
            return self.spark.read.parquet(*base_paths)

        latest = self._latest(upsert_paths)
        merged = latest.filter("_kept").drop("_kept", "_key", "_after")
        key = latest.schema["_key"].dataType.fieldNames()
        if base_paths:
            changes = self.spark.read.schema(latest.schema).parquet(*upsert_paths)
            merged = merged.unionByName(
                self.spark.read.parquet(*base_paths).join(changes, key, "left_anti")
            )
        return merged

"""Directory listing through the Hadoop FileSystem API, supporting HDFS, object stores and local paths."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(location: str) -> str:
    """Escape Hadoop glob metacharacters in a path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def list_completed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of directories under ``parent`` that contain a ``_SUCCESS`` marker."""
    fs, marker_glob = resolve_hadoop_path(spark, f"{escape_glob(parent)}/*/_SUCCESS")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(marker_glob) or []
    )

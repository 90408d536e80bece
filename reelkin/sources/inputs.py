"""Read inputs from location strings.

A location is one of

* ``table:NAME``, a table or view in the session's catalog;
* ``stored:PATH``, a table written by one of this library's jobs;
* ``csv:PATH`` or a path that ends in ``.csv``, for UTF-8 files whose header lists the declared
  columns in order. A mismatched header or malformed line fails the job; use the ``ingest`` jobs
  to load such files and quarantine invalid lines;
* any other path, for Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelkin.operators.joins import skew_join
from reelkin.operators.ranking import add_row_numbers
from reelkin.runtime.scratch import materialize
from reelkin.sources import schemas
from reelkin.sources.versioned import StoredTable

_LOCATION_KINDS = ("table", "stored", "csv")
# monotonically_increasing_id() reserves this many bits for the row number within a partition.
_ROW_BITS = 33

# Validate every file's header and every field of every line.
STRICT_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": False,
    "columnPruning": False,
}
# Maps the standard header names in rating and catalogue files to the declared column names.
_CSV_COLUMN_MAPPING = {"userId": "user_id", "movieId": "movie_id", "timestamp": "ts"}


def parse_location(location: str) -> tuple[str, str]:
    """Split a location into its kind (``table``, ``stored``, ``csv`` or ``parquet``) and its name or path."""
    kind, _, path = location.partition(":")
    if kind in _LOCATION_KINDS and path:
        return kind, path
    return "csv" if location.rstrip("/").endswith(".csv") else "parquet", location


def resolve_csv_schema(
    spark: SparkSession, path: str, schema: StructType
) -> StructType:
    """Return ``schema`` with fields renamed to match the CSV header. Raises ``SchemaError`` if the columns differ.

    Only one file's header is inspected here; ``STRICT_CSV_OPTIONS`` validates the others against it on read.
    If there are no files yet, as at the start of a stream, the standard CSV header names are assumed.
    """
    declared_to_csv = {declared: name for name, declared in _CSV_COLUMN_MAPPING.items()}
    names = [declared_to_csv.get(name, name) for name in schema.fieldNames()]
    if header := spark.read.text(path).filter(F.trim("value") != "").first():
        names = [name.strip('"') for name in header.value.split(",")]
    if [
        _CSV_COLUMN_MAPPING.get(name.strip(), name.strip()) for name in names
    ] != schema.fieldNames():
        raise schemas.SchemaError(
            f"expected the columns {schema.fieldNames()} but {path} has {names}"
        )
    return StructType(
        [StructField(name, field.dataType) for name, field in zip(names, schema)]
    )


def read_raw_input(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read an input with its existing columns. CSV input must match ``schema`` and is parsed once, eagerly."""
    kind, path = parse_location(location)
    if kind == "table":
        return spark.table(path)
    if kind == "stored":
        return StoredTable(spark, path).read()
    if kind == "csv":
        df = spark.read.options(**STRICT_CSV_OPTIONS).csv(
            path, resolve_csv_schema(spark, path, schema)
        )
        return materialize(df.toDF(*schema.fieldNames()))
    return spark.read.parquet(path)


def read_input(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read an input and conform it to its declared schema. Raises ``SchemaError`` if it is incompatible."""
    return schemas.conform_to_schema(read_raw_input(spark, location, schema), schema)


def read_ratings(spark: SparkSession, location: str) -> DataFrame:
    """Read a rating log."""
    return read_input(spark, location, schemas.RATINGS)


def read_movies(spark: SparkSession, location: str) -> DataFrame:
    """Read a movie catalogue. Raises ``SchemaError`` on duplicate movie ids, which would fan out every join."""
    movies = read_input(spark, location, schemas.MOVIES)
    if (
        duplicate := movies.groupBy("movie_id")
        .count()
        .filter(F.col("count") > 1)
        .first()
    ):
        raise schemas.SchemaError(
            f"{location} lists the movie {duplicate.movie_id} more than once"
        )
    return movies


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read unparsed lines from a table of lines or directly from CSV files.

    For files, ``line_id`` increases with file path and line position but is not consecutive. Only the
    file splits are sorted to assign ids, which avoids a global sort of the lines.
    """
    kind, path = parse_location(location)
    if kind != "csv":
        return read_input(spark, location, schemas.LINES)
    split_key = ["file_path", "file_block_start"]
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            *[f"_metadata.{name}" for name in [*split_key, "file_name"]],
            F.col("value").alias("line_text"),
            F.monotonically_increasing_id().alias("read_order"),
        )
    )
    splits = materialize(
        add_row_numbers(
            lines.groupBy(split_key).agg(F.min("read_order").alias("first")),
            [],
            split_key,
        )
    )
    line_id = F.shiftleft("position", _ROW_BITS) + F.col("read_order") - F.col("first")
    return skew_join(lines, splits, split_key).select(
        line_id.alias("line_id"), "file_name", "line_text"
    )

"""Input schema definitions and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


RATINGS = _build_schema(
    user_id=LongType(), movie_id=LongType(), rating=DoubleType(), ts=LongType()
)
RATING_FEED = StructType([*RATINGS, StructField("arrived_at", TimestampType())])
MOVIES = _build_schema(movie_id=LongType(), title=StringType(), genres=StringType())
TAGS = _build_schema(
    user_id=LongType(), movie_id=LongType(), tag_text=StringType(), ts=LongType()
)
REQUESTS = _build_schema(
    request_id=LongType(),
    user_id=LongType(),
    movie_id=LongType(),
    requested_at=TimestampType(),
)
COHORTS = _build_schema(
    cohort_id=LongType(), first_user_id=LongType(), last_user_id=LongType()
)
LINES = _build_schema(
    line_id=LongType(), file_name=StringType(), line_text=StringType()
)
USER_MEANS = _build_schema(user_id=LongType(), mean_rating=DoubleType())

# Maps a declared type to the alternative input type that may be cast to it.
_COMPATIBLE_TYPES = {
    LongType(): IntegerType(),
    DoubleType(): FloatType(),
    TimestampType(): TimestampNTZType(),
}


class SchemaError(ValueError):
    """Raised when an input's columns, types or keys do not match its declared schema."""


def _schema_mismatch_error(df: DataFrame, schema: StructType) -> SchemaError:
    return SchemaError(
        f"expected {schema.simpleString()} but found {df.schema.simpleString()}"
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the declared columns. Extra columns are dropped and narrower numeric types are widened."""
    actual = {field.name: field.dataType for field in df.schema}
    for field in schema:
        if field.name not in actual or actual[field.name] not in (
            field.dataType,
            _COMPATIBLE_TYPES.get(field.dataType),
        ):
            raise _schema_mismatch_error(df, schema)
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select([F.col(field.name).cast(field.dataType) for field in schema])


def require_exact_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``df`` if it has exactly the declared columns and types, in any order; otherwise raise ``SchemaError``."""
    if sorted(df.dtypes) != sorted(
        (field.name, field.dataType.simpleString()) for field in schema
    ):
        raise _schema_mismatch_error(df, schema)
    return df

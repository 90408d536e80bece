"""Strict parsing of raw CSV lines, with a reason for every rejected line.

Spark's CSV reader repairs or nulls a malformed line without reporting why. These parsers give each line a
``status`` instead: ``skipped`` for a header or blank line, a ``bad_...`` reason, or ``ok``. The typed
columns are null unless the status is ``ok``. The parsers are stateless, so they also work on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The header lines of rating and catalogue files.
RATINGS_HEADER = "userId,movieId,rating,timestamp"
MOVIES_HEADER = "movieId,title,genres"

_INTEGER_PATTERN = r"\A[0-9]{1,18}\z"
_RATING_PATTERN = r"\A0{0,17}(?:[1-5](?:\.0+)?|[0-4]\.50*)\z"
# Possessive quantifiers keep matching linear and avoid a JVM stack overflow on long titles.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_MOVIE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}\z"


def _clean_line() -> Column:
    """Strip one leading byte-order mark and one trailing carriage return from the line."""
    return F.regexp_replace("line_text", r"\A\x{FEFF}|\r\z", "")


def _is_skipped(line: Column, header: str) -> Column:
    return (F.trim(line) == "") | (line == header)


def _null_unless_ok(**fields: Column) -> list[Column]:
    return [
        F.when(F.col("status") == "ok", value).alias(name)
        for name, value in fields.items()
    ]


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding ``status``, ``user_id``, ``movie_id``, ``rating`` and ``ts`` columns."""
    line = F.col("_line")
    user_id, movie_id, rating, ts = (
        F.trim(F.get("_fields", index)) for index in range(4)
    )
    status = (
        F.when(_is_skipped(line, RATINGS_HEADER), "skipped")
        .when(F.size("_fields") != 4, "bad_shape")
        .when(
            ~(user_id.rlike(_INTEGER_PATTERN) & movie_id.rlike(_INTEGER_PATTERN)),
            "bad_id",
        )
        .when(~rating.rlike(_RATING_PATTERN), "bad_rating")
        .when((ts != "") & ~ts.rlike(_INTEGER_PATTERN), "bad_ts")
        .otherwise("ok")
    )
    typed_cols = _null_unless_ok(
        user_id=user_id.try_cast("long"),
        movie_id=movie_id.try_cast("long"),
        rating=rating.try_cast("double"),
        ts=ts.try_cast("long"),
    )
    return (
        lines.withColumn("_line", _clean_line())
        .withColumn("_fields", F.split(line, ","))
        .withColumn("status", status)
        .select(*lines.columns, "status", *typed_cols)
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding ``status``, ``movie_id``, ``title`` and ``genres`` columns.

    A field containing a comma or quote must be fully quoted, with inner quotes doubled. Empty fields become null.
    """
    line = F.col("_line")
    raw_fields = {
        f"_field{group}": F.regexp_extract(line, _MOVIE_RECORD_PATTERN, group)
        for group in (1, 2, 3)
    }
    movie_id, title, genres = (_unquote(F.col(name)) for name in raw_fields)
    status = (
        F.when(_is_skipped(line, MOVIES_HEADER), "skipped")
        .when(~line.rlike(_MOVIE_RECORD_PATTERN), "bad_shape")
        .when(~movie_id.rlike(_INTEGER_PATTERN), "bad_id")
        .otherwise("ok")
    )
    empty = F.lit("")
    typed_cols = _null_unless_ok(
        movie_id=movie_id.try_cast("long"),
        title=F.nullif(title, empty),
        genres=F.nullif(genres, empty),
    )
    return (
        lines.withColumn("_line", _clean_line())
        .withColumns(raw_fields)
        .withColumn("status", status)
        .select(*lines.columns, "status", *typed_cols)
    )


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the typed rows with status ``ok``, including ``line_id`` if present."""
    return parsed.filter(F.col("status") == "ok").drop(
        "file_name", "line_text", "status"
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their source columns and rejection reason."""
    source_cols = [
        name for name in ("line_id", "file_name", "line_text") if name in parsed.columns
    ]
    return parsed.filter(~F.col("status").isin("ok", "skipped")).select(
        *source_cols, "status"
    )

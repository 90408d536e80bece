"""CSV exchange formats for user means and dense similarity matrices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.joins import skew_join
from reelkin.operators.ranking import add_row_numbers
from reelkin.operators.similarity import symmetrize_pairs
from reelkin.runtime.files import escape_glob
from reelkin.runtime.limits import estimate_partition_count
from reelkin.runtime.scratch import materialize
from reelkin.sources import schemas
from reelkin.sources.versioned import VersionedOutput

# The wide matrix format: first header field, field separator, and the sentinel value on the diagonal.
MATRIX_INDEX_HEADER = "userId"
MATRIX_SEPARATOR = ", "
SELF_SIMILARITY = 99999.0

# Each line has one field per member. At this width a single matrix already takes terabytes.
_MAX_MATRIX_WIDTH = 1_000_000


def write_means_csv(means: DataFrame, output: VersionedOutput) -> None:
    """Write headerless ``user,mean`` lines, sorted by ascending user id across the files in name order."""
    output.publish(
        means.select(schemas.USER_MEANS.fieldNames())
        .orderBy("user_id")
        .write.format("csv")
    )


def read_means_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless ``user,mean`` lines. The first line is treated as data."""
    return spark.read.csv(
        escape_glob(path), schemas.USER_MEANS, header=False, mode="FAILFAST"
    )


def _dense_fields() -> Column:
    """Format a line's sorted sparse ``entries`` as dense fields, filling gaps and trailing positions with zeros."""
    zero_field = F.lit(f"{MATRIX_SEPARATOR}0.0")

    def pad_entry(entry: Column, index: Column) -> Column:
        gap = entry.place - F.coalesce(F.get("entries", index - 1).place, F.lit(0)) - 1
        return F.concat(F.repeat(zero_field, gap), F.lit(MATRIX_SEPARATOR), entry.text)

    n_trailing_zeros = F.col("width") - F.element_at("entries", -1).place
    return F.concat(
        F.array_join(F.transform("entries", pad_entry), ""),
        F.repeat(zero_field, n_trailing_zeros),
    )


def _format_matrix_lines(
    member_index: DataFrame, similarities: DataFrame, diagonal: float
) -> DataFrame:
    """Build the ``text`` of each ``line`` of each cohort's matrix. Line 0 is the header."""

    def select_entries(
        df: DataFrame, row_position: Column | str, column_position: str, value: Column
    ) -> DataFrame:
        projected = df.select(
            "cohort_id", "width", row_position, column_position, value.cast("string")
        )
        return projected.toDF("cohort_id", "width", "line", "place", "text")

    column_index = member_index.select(
        "cohort_id", F.col("user_id").alias("other_id"), F.col("line").alias("place")
    )
    cells = similarities.filter(F.col("similarity") != 0)
    indexed_cells = cells.join(member_index, ["cohort_id", "user_id"]).join(
        column_index, ["cohort_id", "other_id"]
    )
    label = F.coalesce(F.col("user_id").cast("string"), F.lit(MATRIX_INDEX_HEADER))
    return (
        symmetrize_pairs(
            select_entries(indexed_cells, "line", "place", F.col("similarity")),
            "line",
            "place",
        )
        .unionByName(select_entries(member_index, "line", "line", F.lit(diagonal)))
        .unionByName(select_entries(member_index, F.lit(0), "line", F.col("user_id")))
        .groupBy("cohort_id", "width", "line")
        .agg(F.sort_array(F.collect_list(F.struct("place", "text"))).alias("entries"))
        .join(member_index, ["cohort_id", "width", "line"], "left")
        .select("cohort_id", "line", F.concat(label, _dense_fields()).alias("text"))
    )


def write_matrices(
    members: DataFrame,
    similarities: DataFrame,
    output: VersionedOutput,
    diagonal: float = SELF_SIMILARITY,
) -> None:
    """Write each cohort's dense matrix as one CSV file under ``cohort_id=...``, members in ascending order.

    Only the non-zero cells are joined and grouped; zeros are filled in when each line is formatted.
    Lines are built in parallel. The task that writes a file only sorts them, spilling to disk if needed.

    Args:
        members: ``cohort_id`` and ``user_id``.
        similarities: ``cohort_id``, ``user_id``, ``other_id`` and ``similarity``, one row per pair.
    """
    spark = members.sparkSession
    numbered = add_row_numbers(
        members.select("cohort_id", "user_id"), ["cohort_id"], ["user_id"]
    )
    member_index = materialize(numbered.toDF("cohort_id", "user_id", "line", "width"))
    max_width, n_cells = (
        member_index.agg(F.max("width"), F.sum("width")).fillna(0).first()
    )
    if max_width > _MAX_MATRIX_WIDTH:
        raise ValueError(
            f"a cohort of {max_width} users is too wide for a dense matrix; use the table of pairs"
        )

    sorted_lines = (
        _format_matrix_lines(member_index, similarities, diagonal)
        .repartition(estimate_partition_count(spark, n_cells), "cohort_id")
        .sortWithinPartitions("cohort_id", "line")
        .select("cohort_id", "text")
    )
    # Each line is a single preformatted column. Use a separator it does not contain so the writer won't quote it.
    output.publish(
        sorted_lines.write.partitionBy("cohort_id").format("csv").option("sep", "\t")
    )


def read_matrices(spark: SparkSession, path: str) -> DataFrame:
    """Read wide matrices into long format: ``cohort_id``, ``user_id``, ``other_id`` and ``similarity``.

    ``path`` is a folder from ``write_matrices``, or a single matrix, which is treated as cohort 0.
    """
    raw_lines = spark.read.text(escape_glob(path)).filter(F.trim("value") != "")
    cohort_id = F.col("cohort_id") if "cohort_id" in raw_lines.columns else F.lit(0)
    lines = materialize(
        raw_lines.select(
            cohort_id.cast("long").alias("cohort_id"),
            F.substring_index("value", ",", 1).alias("label"),
            F.split("value", ", *").alias("fields"),
        )
    )
    fields = lines.select(
        "cohort_id", "label", F.posexplode("fields").alias("place", "text")
    ).filter(F.col("place") > 0)
    is_header = F.col("label") == MATRIX_INDEX_HEADER
    other_id = F.col("text").cast("long").alias("other_id")
    column_index = materialize(
        fields.filter(is_header).select("cohort_id", "place", other_id)
    )
    return skew_join(
        fields.filter(~is_header), column_index, ["cohort_id", "place"]
    ).select(
        "cohort_id",
        F.col("label").cast("long").alias("user_id"),
        "other_id",
        F.col("text").cast("double").alias("similarity"),
    )

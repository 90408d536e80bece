"""Segments of users with similar genre affinities."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkin.operators.joins import skew_join
from reelkin.operators.ranking import add_row_numbers
from reelkin.runtime.scratch import materialize


def _sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """An MLlib sparse vector. SQL has no constructor for one, but the JSON parser can build it."""
    fields = F.struct(
        F.lit(0).alias("type"),
        size.alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return F.from_json(
        F.to_json(F.struct(fields.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    ).vector


def _build_affinity_vectors(affinities: DataFrame) -> DataFrame:
    """One sparse vector per user, with an axis for each genre name, however many there are."""
    axes = materialize(
        add_row_numbers(affinities.select("genre").distinct(), [], ["genre"])
    )
    entries = F.sort_array(
        F.collect_list(F.struct((F.col("position") - 1).alias("axis"), "affinity"))
    )
    features = _sparse_vector(F.max("group_size"), entries.axis, entries.affinity)
    return (
        skew_join(affinities, axes, "genre")
        .groupBy("user_id")
        .agg(features.alias("features"))
    )


def assign_segments(
    affinities: DataFrame, n_segments: int = 8, iterations: int = 25, seed: int = 42
) -> DataFrame:
    """A scratch table of ``user_id`` and ``segment``, by k-means on the unscaled affinities."""
    vectors = materialize(_build_affinity_vectors(affinities))
    if vectors.isEmpty():
        return affinities.select("user_id", F.lit(0).alias("segment"))
    model = KMeans(
        k=n_segments, maxIter=iterations, seed=seed, predictionCol="segment"
    ).fit(vectors)
    return materialize(model.transform(vectors).select("user_id", "segment"))


def segment_centres(affinities: DataFrame, segments: DataFrame) -> DataFrame:
    """Each segment's mean affinity (``centre``) by ``genre``, counting 0 for a member without one."""
    sizes = segments.groupBy("segment").agg(F.count("*").alias("n_users"))
    totals = (
        affinities.join(segments, "user_id")
        .groupBy("segment", "genre")
        .agg(F.sum("affinity").alias("total"))
    )
    return totals.join(sizes, "segment").select(
        "segment",
        "genre",
        (F.col("total") / F.col("n_users")).alias("centre"),
        "n_users",
    )


def compute_centroid_distances(
    affinities: DataFrame, segments: DataFrame, centres: DataFrame
) -> DataFrame:
    """Each user's ``segment`` and Euclidean ``distance`` to its centre, over all genres."""
    centre_squared = F.col("centre") ** 2
    whole = centres.groupBy("segment").agg(
        F.sum(centre_squared).alias("whole"), F.count("*").alias("n_genres")
    )
    own = (
        skew_join(affinities.join(segments, "user_id"), centres, ["segment", "genre"])
        .groupBy("user_id", "segment")
        .agg(
            F.sum((F.col("affinity") - F.col("centre")) ** 2).alias("on_own_genres"),
            F.sum(centre_squared).alias("covered"),
            F.count("*").alias("n_covered"),
        )
    )
    # On the genres that a user lacks, their distance is the centre's own length.
    remainder = F.greatest(F.col("whole") - F.col("covered"), F.lit(0.0))
    elsewhere = F.when(F.col("n_covered") < F.col("n_genres"), remainder).otherwise(0.0)
    # ``whole`` has one row per segment.
    return own.join(F.broadcast(whole), "segment").select(
        "user_id",
        "segment",
        F.sqrt(F.col("on_own_genres") + elsewhere).alias("distance"),
    )

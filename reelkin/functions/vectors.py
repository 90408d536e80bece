"""Column expressions for dense vectors stored as ``array<double>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product, or null if either vector is null."""
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def length(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(dot(vector, vector))


def scale_vector(vector: Column | str, factor: Column) -> Column:
    """Multiply each element of the vector by ``factor``."""
    return F.transform(vector, lambda x: x * factor)


def unit(vector: str) -> Column:
    """Normalise the vector to unit length. A zero vector is returned unchanged."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, x: acc + x * x,
        lambda sum_sq: scale_vector(
            vector, F.when(sum_sq > 0, 1 / F.sqrt(sum_sq)).otherwise(0.0)
        ),
    )

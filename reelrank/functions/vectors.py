"""Dense-vector expressions over ARRAY<DOUBLE> columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(a: Column) -> Column:
    """Euclidean length of an array."""
    return F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, v: acc + v * v))


def as_double_array(a: Column) -> Column:
    """Cast a float or double array to ARRAY<DOUBLE>."""
    return a.cast("array<double>")

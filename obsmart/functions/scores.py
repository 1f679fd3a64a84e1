"""Standard scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def z_score(value: Column, mean: Column, std: Column) -> Column:
    """(value - mean) / std; null when std is 0 or null, and never NaN.

    A constant baseline has a deviation of exactly 0 and therefore never
    scores, however far the value is from it.
    """
    z = F.when(std != F.lit(0.0), (value - mean) / std)
    return F.when(~F.isnan(z), z)

"""Reshaping operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def melt(
    df: DataFrame,
    ids: Sequence[str],
    measures: Sequence[str],
    variable: str = "variable",
    value: str = "value",
    keep_nulls: bool = False,
) -> DataFrame:
    """Long form: one row per input row and measure, nulls dropped by default."""
    long_df = df.unpivot(list(ids), list(measures), variable, value)
    return long_df if keep_nulls else long_df.where(F.col(value).isNotNull())

"""Date spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: dt.date, end_exclusive: dt.date, name: str = "date_day") -> DataFrame:
    """One row per day in ``[start, end_exclusive)``; empty when the range is empty."""
    if end_exclusive <= start:
        return spark.range(0).select(F.lit(start).alias(name)).limit(0)
    last = end_exclusive - dt.timedelta(days=1)
    days = F.sequence(F.lit(start), F.lit(last), F.expr("INTERVAL 1 DAY"))
    return spark.range(1).select(F.explode(days).alias(name))

"""Calendar attributes and time arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts.cast("timestamp_ntz"))


def calendar_attributes(day: Column) -> list[Column]:
    """Year, quarter, month, month name, day, ISO weekday (Monday = 1),
    day name, ISO week and weekend flag of a date."""
    iso_weekday = F.weekday(day) + F.lit(1)
    return [
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.dayofmonth(day).alias("day"),
        iso_weekday.alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        F.weekofyear(day).alias("week_of_year"),
        iso_weekday.isin(6, 7).alias("is_weekend"),
    ]

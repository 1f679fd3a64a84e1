"""Weather by each location's own calendar day instead of the UTC day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def local_date(hour: Column, timezone: Column) -> Column:
    """The date that ``hour``, in UTC, has in ``timezone``, clock changes included."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), timezone, hour))


def day_lengths(zone_days: DataFrame) -> DataFrame:
    """``zone_days`` (``timezone``, ``local_date``) with ``hours_expected``: how many whole
    UTC hours fall on the day, 24 unless the clocks change.

    No zone is more than a day away from UTC, so three days of hours are enough to look at.
    """
    day = F.col("local_date")
    hours = F.sequence(
        F.date_sub(day, 1).cast("timestamp_ntz"), F.date_add(day, 2).cast("timestamp_ntz"), F.expr("INTERVAL 1 HOUR")
    )
    of_day = F.filter(hours, lambda hour: local_date(hour, F.col("timezone")) == day)
    return zone_days.withColumn("hours_expected", F.size(of_day).cast("bigint"))


def local_day_summary(fact_rows: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per known location and local day: temperature, precipitation, wind,
    dominant weather code, and hours observed and expected.

    Every fact row counts on exactly one day. Each zone's day lengths are worked
    out once and joined to the days, which are far fewer than the hours.
    """
    zones = locations.select(F.col("city_id").alias("location_id"), "timezone")
    daily = (
        fact_rows.join(zones, "location_id")
        .groupBy("location_id", local_date(F.col("hour_ts_utc"), F.col("timezone")).alias("local_date"), "timezone")
        .agg(
            F.min("temperature_c").alias("temp_c_min"),
            F.avg("temperature_c").alias("temp_c_avg"),
            F.max("temperature_c").alias("temp_c_max"),
            F.sum("precipitation_mm").alias("precipitation_mm_sum"),
            F.max("wind_speed_kmh").alias("wind_kmh_max"),
            F.mode("weather_code", deterministic=True).alias("dominant_weather_code"),
            F.count("*").alias("hours_observed"),
        )
    )
    lengths = day_lengths(daily.select("timezone", "local_date").distinct())
    return daily.join(lengths, ["timezone", "local_date"]).select(*daily.columns, "hours_expected")

"""Dimensions and marts: location and date dimensions, the seasonal anomaly
mart and the daily summary mart. Marts are rebuilt whole: revising one day
changes the baselines of the following days, so a flag can appear or vanish
far from the revised day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsmart import schemas
from obsmart.functions import calendar_attributes, condition_group, epoch_micros, weather_label
from obsmart.operators.reshape import melt
from obsmart.operators.seasonal import MICROS_PER_DAY, flag_outliers, trailing_baselines
from obsmart.operators.spine import date_spine

LOOKBACK_DAYS = 30
MIN_COMPARABLES = 14
Z_THRESHOLD = 3.0
CALENDAR_START = dt.date(2026, 2, 1)
CALENDAR_DAYS_AHEAD = 7
DAY_KEY = ["location_id", "date_utc"]


def dim_location(locations: DataFrame) -> DataFrame:
    """The location dimension: the list with city_id renamed, position dropped."""
    return locations.select(
        F.col("city_id").alias("location_id"),
        "city_name", "country", "latitude", "longitude", "timezone", "climate_zone",
    )


def calendar_end(as_of: dt.date) -> dt.date:
    """Exclusive end of the calendar: a week past ``as_of``."""
    return as_of + dt.timedelta(days=CALENDAR_DAYS_AHEAD)


def dim_date(spark: SparkSession, start: dt.date, end_exclusive: dt.date) -> DataFrame:
    """The date dimension over ``[start, end_exclusive)``, independent of the fact."""
    day = F.col("date_day")
    return date_spine(spark, start, end_exclusive).select(day, *calendar_attributes(day))


def long_measures(fact_rows: DataFrame) -> DataFrame:
    """The four scored measures in long form, nulls dropped."""
    return melt(fact_rows, ["location_id", "hour_ts_utc"], schemas.ANOMALY_MEASURES)


def seasonal_baseline(fact_rows: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Every long row with the count, mean and sample deviation of the same
    location, variable and UTC hour of day over the previous ``lookback_days``."""
    hours = fact_rows.select("location_id", "hour_ts_utc", *schemas.ANOMALY_MEASURES)
    scored = trailing_baselines(hours, ["location_id"], "hour_ts_utc", schemas.ANOMALY_MEASURES, lookback_days)
    return melt(scored, ["location_id", "hour_ts_utc"], schemas.ANOMALY_MEASURES).where("value.value IS NOT NULL").select(
        "location_id", "hour_ts_utc", "variable",
        F.col("value.value").alias("observed_value"),
        "value.baseline_mean", "value.baseline_std", "value.comparable_obs_count",
    )


def anomalies(
    fact_rows: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    min_comparables: int = MIN_COMPARABLES,
    threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Flagged long rows: at least ``min_comparables`` and ``|z| >= threshold``.

    Earlier outliers stay in later baselines; a constant baseline never flags.
    """
    flagged = flag_outliers(seasonal_baseline(fact_rows, lookback_days), "observed_value", min_comparables, threshold)
    return flagged.select(*schemas.ANOMALY_COLUMNS)


def heavy_precipitation(
    fact_rows: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    min_comparables: int = MIN_COMPARABLES,
    percent_exceeded: int = 95,
) -> DataFrame:
    """Wet hours with more precipitation than ``percent_exceeded`` of the location's earlier wet hours.

    Most hours are dry and wet ones are skewed, so ranks among wet hours tell more
    than a z-score. Comparables lie in ``[t - lookback_days, t)``, at any hour of day;
    a frame holds one value per hour of the lookback at most.
    """
    frame = Window.partitionBy("location_id").orderBy("_t").rangeBetween(-lookback_days * MICROS_PER_DAY, -1)
    amount = F.col("precipitation_mm")
    return (
        fact_rows.where(amount > 0)
        .select("location_id", "hour_ts_utc", "precipitation_mm", epoch_micros(F.col("hour_ts_utc")).alias("_t"))
        .withColumn("_earlier", F.collect_list(amount).over(frame))
        .select(
            "location_id",
            "hour_ts_utc",
            "precipitation_mm",
            F.size("_earlier").cast("bigint").alias("comparable_obs_count"),
            F.size(F.filter("_earlier", lambda earlier: earlier < amount)).cast("bigint").alias("lower_count"),
            F.array_max("_earlier").alias("greatest_before"),
        )
        .where(F.col("comparable_obs_count") >= min_comparables)
        .where(100 * F.col("lower_count") >= percent_exceeded * F.col("comparable_obs_count"))
    )


def anomaly_counts(flags: DataFrame) -> DataFrame:
    """Flagged (hour, variable) pairs per location and UTC day."""
    return flags.groupBy("location_id", F.to_date("hour_ts_utc").alias("date_utc")).agg(
        F.count(F.lit(1)).alias("anomaly_count")
    )


def _rollup_aggs() -> list[Column]:
    c = F.col
    return [
        F.min("temperature_c").alias("temp_c_min"),
        F.max("temperature_c").alias("temp_c_max"),
        F.avg("temperature_c").alias("temp_c_avg"),
        F.avg("apparent_temperature_c").alias("apparent_c_avg"),
        F.sum("precipitation_mm").alias("precipitation_mm_sum"),
        F.avg("wind_speed_kmh").alias("wind_kmh_avg"),
        F.max("wind_speed_kmh").alias("wind_kmh_max"),
        F.min("pressure_msl_hpa").alias("pressure_msl_hpa_min"),
        F.avg("pressure_msl_hpa").alias("pressure_msl_hpa_avg"),
        F.max("pressure_msl_hpa").alias("pressure_msl_hpa_max"),
        F.min("relative_humidity_pct").alias("humidity_pct_min"),
        F.avg("relative_humidity_pct").alias("humidity_pct_avg"),
        F.max("relative_humidity_pct").alias("humidity_pct_max"),
        F.avg(c("cloud_cover_pct")).alias("cloud_cover_pct_avg"),
        F.count(F.lit(1)).alias("hours_observed"),
    ]


def _mode_aggs() -> list[Column]:
    # Most frequent non-null value, smallest on a tie; a plain mode, not a circular mean.
    return [
        F.mode("wind_direction_deg", deterministic=True).alias("dominant_wind_direction_deg"),
        F.mode("weather_code", deterministic=True).alias("dominant_weather_code"),
    ]


def daily_rollup(fact_rows: DataFrame) -> DataFrame:
    """Minimum, mean, maximum and totals per location and UTC day."""
    return fact_rows.groupBy(*DAY_KEY).agg(*_rollup_aggs()).select(*schemas.ROLLUP_COLUMNS)


def dominant_values(fact_rows: DataFrame) -> DataFrame:
    """Most frequent wind direction and weather code per location-day."""
    return fact_rows.groupBy(*DAY_KEY).agg(*_mode_aggs())


def daily_summary(
    fact_rows: DataFrame,
    flags: DataFrame,
    locations_dim: DataFrame,
    dates_dim: DataFrame,
) -> DataFrame:
    """The daily summary mart: rollup, dominant values and anomaly count per
    known location and calendar day.

    Rollup and modes are one aggregate (a single scan and shuffle of the fact);
    both dimensions are semi-joins on unique keys, so they only filter; the
    anomaly count is a left join that reads 0 when a day has no flag.
    """
    known = fact_rows.join(locations_dim.select("location_id"), "location_id", "left_semi").join(
        dates_dim.select(F.col("date_day").alias("date_utc")), "date_utc", "left_semi"
    )
    daily = known.groupBy(*DAY_KEY).agg(*_rollup_aggs(), *_mode_aggs())
    counts = anomaly_counts(flags)
    return (
        daily.join(counts, DAY_KEY, "left")
        .withColumn("anomaly_count", F.coalesce(F.col("anomaly_count"), F.lit(0).cast("bigint")))
        .select(*schemas.SUMMARY_COLUMNS)
    )


def daily_conditions(staged: DataFrame) -> DataFrame:
    """Daily temperature range and dominant conditions straight from staged rows."""
    return staged.groupBy(*DAY_KEY).agg(
        F.min("temperature_c").alias("temp_c_min"),
        F.avg("temperature_c").alias("temp_c_avg"),
        F.max("temperature_c").alias("temp_c_max"),
        F.mode("weather_code", deterministic=True).alias("dominant_weather_code"),
        F.mode("wind_direction_deg", deterministic=True).alias("dominant_wind_direction_deg"),
        F.count(F.lit(1)).alias("hours_observed"),
    )


def condition_labels(summary: DataFrame) -> DataFrame:
    """Description and icon group of each summary day's dominant weather code."""
    code = F.col("dominant_weather_code")
    return summary.select(
        "location_id", "date_utc", code,
        weather_label(code).alias("condition_label"),
        condition_group(code).alias("condition_group"),
    )


def weekend_summary(summary: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Weekdays against weekends, per location and month of the daily summary.

    Every day counts once in ``temp_c_avg``, however many hours it has.
    """
    calendar = dim_date.select("date_day", "year", "month", "is_weekend")
    return (
        summary.join(calendar, F.col("date_utc") == F.col("date_day"))
        .groupBy("location_id", "year", "month", "is_weekend")
        .agg(
            F.count("*").alias("days"),
            F.avg("temp_c_avg").alias("temp_c_avg"),
            F.sum("precipitation_mm_sum").alias("precipitation_mm_sum"),
            F.sum("anomaly_count").alias("anomaly_count"),
        )
    )

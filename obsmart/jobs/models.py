"""Jobs for staging, the fact's views, dimensions and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsmart import schemas
from obsmart.jobs.inputs import Inputs
from obsmart.jobs.shared_sql import (
    CALENDAR_SQL,
    COMMITTED_SQL,
    FACT_ROWS_SQL,
    RAW_SQL,
    STAGED_SQL,
    _DAY_SQL,
    flag_ctes,
    long_sql,
    modes_sql,
    rollup_sql,
    scored_sql,
    summary_sql,
    with_ctes,
)
from obsmart.plans import local_days, marts, staging, warehouse
from obsmart.session import fresh_dir


def dedupe_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest landed value of every location and hour across all committed
    snapshots; unlike raw, a key missing from a newer snapshot keeps its value."""
    return staging.newest_landed(Inputs(spark, tables_dir).committed)


DEDUPE_LATEST_SQL = with_ctes(COMMITTED_SQL) + """
SELECT * FROM committed
QUALIFY row_number() OVER (PARTITION BY city_id, hour_ts_utc
         ORDER BY ingested_at_utc DESC, file_name DESC, feed_id DESC, partition_date DESC) = 1
"""


def staged_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning step: newest raw row per location and hour, joined to the
    list, renamed, with the daylight flag."""
    return Inputs(spark, tables_dir).staged


STAGED_OBSERVATIONS_SQL = with_ctes(COMMITTED_SQL, RAW_SQL, STAGED_SQL) + "SELECT * FROM staged"


def daylight_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored versus recomputed daylight flag of every fact hour of a known location."""
    inputs = Inputs(spark, tables_dir)
    return staging.daylight_recheck(inputs.fact, inputs.locations)


DAYLIGHT_FLAG_SQL = f"""
SELECT r.location_id, r.hour_ts_utc, r.is_day AS is_day_stored, {_DAY_SQL} AS is_day_computed
FROM hourly_fact r JOIN weather_locations l ON l.city_id = r.location_id
"""


def fact_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot, run and request behind every staged hour."""
    inputs = Inputs(spark, tables_dir)
    return staging.lineage(inputs.raw, inputs.locations)


FACT_LINEAGE_SQL = with_ctes(COMMITTED_SQL, RAW_SQL) + """
SELECT r.city_id AS location_id, r.hour_ts_utc, r.feed_id, r.partition_date, r.file_name,
       r.ingested_at_utc, r.source_url
FROM (SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY city_id, hour_ts_utc
         ORDER BY ingested_at_utc DESC, file_name DESC, feed_id DESC, partition_date DESC) = 1) r
WHERE r.city_id IN (SELECT city_id FROM weather_locations)
"""


def daily_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperature range and dominant conditions from the landed snapshots."""
    return marts.daily_conditions(Inputs(spark, tables_dir).staged)


DAILY_CONDITIONS_SQL = with_ctes(COMMITTED_SQL, RAW_SQL, STAGED_SQL, modes_sql("staged")) + """
SELECT s.location_id, s.date_utc, min(temperature_c) AS temp_c_min, avg(temperature_c) AS temp_c_avg,
       max(temperature_c) AS temp_c_max, any_value(c.weather_code) AS dominant_weather_code,
       any_value(w.wind_direction_deg) AS dominant_wind_direction_deg, count(*) AS hours_observed
FROM staged s
LEFT JOIN code_mode c ON c.location_id = s.location_id AND c.date_utc = s.date_utc
LEFT JOIN wind_mode w ON w.location_id = s.location_id AND w.date_utc = s.date_utc
GROUP BY s.location_id, s.date_utc
"""


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location dimension."""
    return Inputs(spark, tables_dir).dim_location


DIM_LOCATION_SQL = """
SELECT city_id AS location_id, city_name, country, latitude, longitude, timezone, climate_zone
FROM weather_locations
"""


def unpivot_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four fact measures in long form, nulls dropped."""
    return marts.long_measures(Inputs(spark, tables_dir).fact_rows)


UNPIVOT_MEASURES_SQL = with_ctes(FACT_ROWS_SQL, long_sql()) + "SELECT * FROM long"


def seasonal_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-hour-of-day baseline over the previous 30 days for every measured hour."""
    return marts.seasonal_baseline(Inputs(spark, tables_dir).fact_rows)


SEASONAL_BASELINE_SQL = with_ctes(FACT_ROWS_SQL, long_sql(), scored_sql(30)) + """
SELECT location_id, hour_ts_utc, variable, observed_value, baseline_mean,
       CASE WHEN comparable_obs_count >= 2 THEN baseline_std END AS baseline_std, comparable_obs_count
FROM scored
"""


def anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal z-score flags: 30-day lookback, at least 14 comparables, |z| >= 3."""
    return Inputs(spark, tables_dir).flags


ANOMALIES_SQL = with_ctes(FACT_ROWS_SQL, flag_ctes()) + "SELECT * FROM flags"


def anomalies_short_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The z-score flags with a 7-day lookback and at least 5 comparables."""
    return marts.anomalies(Inputs(spark, tables_dir).fact_rows, lookback_days=7, min_comparables=5)


ANOMALIES_SHORT_LOOKBACK_SQL = with_ctes(FACT_ROWS_SQL, flag_ctes(days=7, min_count=5)) + "SELECT * FROM flags"


def heavy_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wet hours that exceed 95 percent of the location's wet hours of the 30 days before."""
    return marts.heavy_precipitation(Inputs(spark, tables_dir).fact_rows)


HEAVY_PRECIPITATION_SQL = with_ctes(FACT_ROWS_SQL, "wet AS (SELECT * FROM fact_rows WHERE precipitation_mm > 0)") + """
SELECT w.location_id, w.hour_ts_utc, w.precipitation_mm, count(*) AS comparable_obs_count,
       count(*) FILTER (WHERE e.precipitation_mm < w.precipitation_mm) AS lower_count,
       max(e.precipitation_mm) AS greatest_before
FROM wet w JOIN wet e ON e.location_id = w.location_id
 AND e.hour_ts_utc >= w.hour_ts_utc - INTERVAL 30 DAY AND e.hour_ts_utc < w.hour_ts_utc
GROUP BY w.location_id, w.hour_ts_utc, w.precipitation_mm
HAVING count(*) >= 14 AND 100 * lower_count >= 95 * count(*)
"""


def anomaly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged hour-variable pairs per location and UTC day."""
    return marts.anomaly_counts(Inputs(spark, tables_dir).flags)


ANOMALY_COUNTS_SQL = with_ctes(FACT_ROWS_SQL, flag_ctes()) + """
SELECT location_id, CAST(hour_ts_utc AS DATE) AS date_utc, count(*) AS anomaly_count
FROM flags GROUP BY ALL
"""


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily minimum, mean, maximum and totals of the fact's measures."""
    return marts.daily_rollup(Inputs(spark, tables_dir).fact_rows)


DAILY_ROLLUP_SQL = with_ctes(FACT_ROWS_SQL, rollup_sql()) + "SELECT * FROM rollup"


def dominant_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent wind direction and weather code per location-day."""
    return marts.dominant_values(Inputs(spark, tables_dir).fact_rows)


DOMINANT_VALUES_SQL = with_ctes(FACT_ROWS_SQL, modes_sql()) + """
SELECT k.location_id, k.date_utc, w.wind_direction_deg AS dominant_wind_direction_deg,
       c.weather_code AS dominant_weather_code
FROM (SELECT DISTINCT location_id, date_utc FROM fact_rows) k
LEFT JOIN wind_mode w ON w.location_id = k.location_id AND w.date_utc = k.date_utc
LEFT JOIN code_mode c ON c.location_id = k.location_id AND c.date_utc = k.date_utc
"""


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the daily summary mart, replacing it whole, and return it as written."""
    inputs = Inputs(spark, tables_dir)
    target = fresh_dir(spark, "marts")
    warehouse.write_table(inputs.summary, f"{target}/daily_weather_summary")
    return spark.read.parquet(f"{target}/daily_weather_summary").select(*schemas.SUMMARY_COLUMNS)


SUMMARY_CTES = [FACT_ROWS_SQL, flag_ctes(), CALENDAR_SQL, summary_sql()]
DAILY_SUMMARY_SQL = with_ctes(*SUMMARY_CTES) + "SELECT * FROM summary"


def condition_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description and icon group of each summary day's dominant weather code."""
    return marts.condition_labels(Inputs(spark, tables_dir).summary)


# WMO descriptions and icon groups as SQL, for the statements below.
LABEL_SQL = """CASE WHEN {c} IS NULL THEN ''
  WHEN {c} = 0 THEN 'clear sky' WHEN {c} = 1 THEN 'mainly clear' WHEN {c} = 2 THEN 'partly cloudy'
  WHEN {c} = 3 THEN 'overcast' WHEN {c} = 45 THEN 'fog' WHEN {c} = 48 THEN 'rime fog'
  WHEN {c} = 51 THEN 'light drizzle' WHEN {c} = 53 THEN 'drizzle' WHEN {c} = 55 THEN 'dense drizzle'
  WHEN {c} IN (56, 57) THEN 'freezing drizzle' WHEN {c} = 61 THEN 'slight rain' WHEN {c} = 63 THEN 'rain'
  WHEN {c} = 65 THEN 'heavy rain' WHEN {c} IN (66, 67) THEN 'freezing rain' WHEN {c} = 71 THEN 'slight snow'
  WHEN {c} = 73 THEN 'snow' WHEN {c} = 75 THEN 'heavy snow' WHEN {c} = 77 THEN 'snow grains'
  WHEN {c} IN (80, 81) THEN 'rain showers' WHEN {c} = 82 THEN 'violent rain showers'
  WHEN {c} IN (85, 86) THEN 'snow showers' WHEN {c} = 95 THEN 'thunderstorm'
  WHEN {c} = 96 THEN 'thunderstorm with hail' WHEN {c} = 99 THEN 'thunderstorm with heavy hail'
  ELSE 'unknown code' END"""
GROUP_SQL = """CASE WHEN {c} >= 95 THEN 'storm'
  WHEN {c} BETWEEN 71 AND 77 OR {c} IN (85, 86) THEN 'snow'
  WHEN {c} BETWEEN 61 AND 67 OR {c} BETWEEN 80 AND 82 THEN 'rain'
  WHEN {c} BETWEEN 51 AND 57 THEN 'drizzle' WHEN {c} IN (45, 48) THEN 'fog'
  WHEN {c} = 3 THEN 'cloud' WHEN {c} = 2 THEN 'sun-cloud' WHEN {c} IN (0, 1) THEN 'sun'
  ELSE 'unknown' END"""

CONDITION_LABELS_SQL = with_ctes(*SUMMARY_CTES) + f"""
SELECT location_id, date_utc, dominant_weather_code,
       {LABEL_SQL.format(c='dominant_weather_code')} AS condition_label,
       {GROUP_SQL.format(c='dominant_weather_code')} AS condition_group
FROM summary
"""



def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar dimension, 2026-02-01 to a week past 2026-12-31."""
    return Inputs(spark, tables_dir).dim_date


DIM_DATE_SQL = """
SELECT CAST(d AS DATE) AS date_day, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name, CAST(day(d) AS INTEGER) AS day,
       CAST(isodow(d) AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name,
       CAST(week(d) AS INTEGER) AS week_of_year, isodow(d) IN (6, 7) AS is_weekend
FROM range(DATE '2026-02-01', DATE '2027-01-07', INTERVAL 1 DAY) t(d)
"""


def weekend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's weekdays and weekends compared, month by month."""
    inputs = Inputs(spark, tables_dir)
    return marts.weekend_summary(inputs.summary, inputs.dim_date)


WEEKEND_SUMMARY_SQL = with_ctes(*SUMMARY_CTES) + """
SELECT location_id, CAST(year(date_utc) AS INTEGER) AS year, CAST(month(date_utc) AS INTEGER) AS month,
       isodow(date_utc) IN (6, 7) AS is_weekend, count(*) AS days, avg(temp_c_avg) AS temp_c_avg,
       sum(precipitation_mm_sum) AS precipitation_mm_sum, CAST(sum(anomaly_count) AS BIGINT) AS anomaly_count
FROM summary GROUP BY ALL
"""


def local_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's weather by its own calendar day, clock changes included."""
    inputs = Inputs(spark, tables_dir)
    return local_days.local_day_summary(inputs.fact_rows, inputs.locations)


# Day lengths are counted on a spine of all hours per zone.
LOCAL_DAY_SUMMARY_SQL = with_ctes(FACT_ROWS_SQL, """local_rows AS (
  SELECT f.*, l.timezone, CAST(f.hour_ts_utc AT TIME ZONE 'UTC' AT TIME ZONE l.timezone AS DATE) AS local_date
  FROM fact_rows f JOIN weather_locations l ON l.city_id = f.location_id
)""", """lengths AS (
  SELECT timezone, CAST(h AT TIME ZONE 'UTC' AT TIME ZONE timezone AS DATE) AS local_date, count(*) AS hours_expected
  FROM (SELECT DISTINCT timezone FROM weather_locations),
       range((SELECT min(hour_ts_utc) - INTERVAL 3 DAY FROM fact_rows),
             (SELECT max(hour_ts_utc) + INTERVAL 3 DAY FROM fact_rows), INTERVAL 1 HOUR) t(h)
  GROUP BY ALL
)""", """codes AS (
  SELECT location_id, local_date, weather_code FROM local_rows WHERE weather_code IS NOT NULL
  GROUP BY location_id, local_date, weather_code
  QUALIFY row_number() OVER (PARTITION BY location_id, local_date ORDER BY count(*) DESC, weather_code) = 1
)""") + """
SELECT r.location_id, r.local_date, r.timezone, min(temperature_c) AS temp_c_min, avg(temperature_c) AS temp_c_avg,
       max(temperature_c) AS temp_c_max, sum(precipitation_mm) AS precipitation_mm_sum, max(wind_speed_kmh) AS wind_kmh_max,
       any_value(c.weather_code) AS dominant_weather_code, count(*) AS hours_observed,
       any_value(hours_expected) AS hours_expected
FROM local_rows r JOIN lengths USING (timezone, local_date)
LEFT JOIN codes c ON c.location_id = r.location_id AND c.local_date = r.local_date
GROUP BY r.location_id, r.local_date, r.timezone
"""

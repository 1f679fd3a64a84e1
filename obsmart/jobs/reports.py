"""Report jobs: location pages, the daily page, the anomaly explorer and the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from obsmart.jobs.inputs import Inputs
from obsmart.jobs.models import GROUP_SQL, LABEL_SQL, SUMMARY_CTES
from obsmart.jobs.shared_sql import FACT_ROWS_SQL, flag_ctes, with_ctes
from obsmart.plans import reports

# The location the single-location pages show.
PAGE_LOCATION = "ref-quellmarsh-central"
# Explorer filters.
EXPLORER_VARIABLE = "temperature_c"
EXPLORER_FROM = dt.date(2026, 2, 1)
EXPLORER_TO = dt.date(2026, 4, 30)
EXPLORER_SIGN = "high"
# Month-count range and calendar page.
MONTH_FROM = dt.date(2026, 3, 1)
MONTH_TO = dt.date(2026, 3, 31)
CALENDAR_MONTH = dt.date(2026, 3, 1)
CALENDAR_TODAY = dt.date(2026, 3, 20)

_FLAG_CTES = with_ctes(FACT_ROWS_SQL, flag_ctes())
_SUMMARY = with_ctes(*SUMMARY_CTES)


def locations_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every location with id, name, country and zone, by id."""
    return reports.locations_list(Inputs(spark, tables_dir).dim_location)


LOCATIONS_LIST_SQL = "SELECT city_id AS location_id, city_name, country, timezone FROM weather_locations ORDER BY city_id"


def location_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One location by exact id, or nothing."""
    return reports.location_lookup(Inputs(spark, tables_dir).dim_location, PAGE_LOCATION)


LOCATION_LOOKUP_SQL = f"""
SELECT city_id AS location_id, city_name, country, latitude, longitude, timezone, climate_zone
FROM weather_locations WHERE city_id = '{PAGE_LOCATION}'
"""


def latest_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's newest daily summary with names and condition label."""
    inputs = Inputs(spark, tables_dir)
    return reports.latest_summaries(inputs.summary, inputs.dim_location)


LATEST_SUMMARIES_SQL = _SUMMARY + f"""
SELECT s.*, l.city_name, l.country, l.timezone,
       {LABEL_SQL.format(c='s.dominant_weather_code')} AS condition_label,
       {GROUP_SQL.format(c='s.dominant_weather_code')} AS condition_group
FROM summary s JOIN weather_locations l ON l.city_id = s.location_id
WHERE s.date_utc = (SELECT max(date_utc) FROM summary x WHERE x.location_id = s.location_id)
"""


def latest_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest summarized day of every location, null when none."""
    inputs = Inputs(spark, tables_dir)
    return reports.latest_dates(inputs.summary, inputs.dim_location)


LATEST_DATES_SQL = _SUMMARY + """
SELECT l.city_id AS location_id, (SELECT max(date_utc) FROM summary s WHERE s.location_id = l.city_id) AS latest_date
FROM weather_locations l
"""


def day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page location's summary row on its newest day."""
    return reports.day_summary(Inputs(spark, tables_dir).summary, PAGE_LOCATION)


DAY_SUMMARY_SQL = _SUMMARY + f"""
SELECT * FROM summary WHERE location_id = '{PAGE_LOCATION}'
  AND date_utc = (SELECT max(date_utc) FROM summary WHERE location_id = '{PAGE_LOCATION}')
"""


def day_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page location's hourly rows on its newest summary day."""
    inputs = Inputs(spark, tables_dir)
    return reports.day_hours(inputs.fact_rows, inputs.summary, PAGE_LOCATION)


DAY_HOURS_SQL = _SUMMARY + f"""
SELECT hour_ts_utc, temperature_c, apparent_temperature_c, precipitation_mm, relative_humidity_pct,
       wind_speed_kmh, wind_direction_deg, pressure_msl_hpa, cloud_cover_pct, weather_code, is_day
FROM fact_rows WHERE location_id = '{PAGE_LOCATION}'
  AND date_utc = (SELECT max(date_utc) FROM summary WHERE location_id = '{PAGE_LOCATION}')
ORDER BY hour_ts_utc
"""


def day_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page location's flags on the day of its latest flag."""
    return reports.day_anomalies(Inputs(spark, tables_dir).flags, PAGE_LOCATION)


DAY_ANOMALIES_SQL = _FLAG_CTES + f"""
SELECT * FROM flags WHERE location_id = '{PAGE_LOCATION}'
  AND CAST(hour_ts_utc AS DATE) = (SELECT CAST(max(hour_ts_utc) AS DATE) FROM flags WHERE location_id = '{PAGE_LOCATION}')
ORDER BY hour_ts_utc, variable
"""


def month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag counts per location and summary day in March 2026."""
    summary = Inputs(spark, tables_dir).summary_between(MONTH_FROM, MONTH_TO)
    return reports.month_counts(summary, MONTH_FROM, MONTH_TO)


MONTH_COUNTS_SQL = _SUMMARY + """
SELECT location_id, date_utc, anomaly_count FROM summary
WHERE date_utc BETWEEN DATE '2026-03-01' AND DATE '2026-03-31' ORDER BY location_id, date_utc
"""


def anomaly_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last flagged day, or nothing."""
    return reports.anomaly_span(Inputs(spark, tables_dir).flags)


ANOMALY_SPAN_SQL = _FLAG_CTES + """
SELECT min(CAST(hour_ts_utc AS DATE)) AS first_date, max(CAST(hour_ts_utc AS DATE)) AS last_date, count(*) AS flags
FROM flags HAVING count(*) > 0
"""


def _explorer_matches(inputs: Inputs) -> DataFrame:
    return reports.explorer_filter(
        inputs.flags, variable=EXPLORER_VARIABLE, date_from=EXPLORER_FROM, date_to=EXPLORER_TO, z_sign=EXPLORER_SIGN
    )


_EXPLORER_WHERE = """variable = 'temperature_c'
  AND CAST(hour_ts_utc AS DATE) BETWEEN DATE '2026-02-01' AND DATE '2026-04-30' AND z_score > 0"""


def anomaly_explorer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High temperature flags of February to April 2026 with names, newest first, 500 at most."""
    inputs = Inputs(spark, tables_dir)
    return reports.anomaly_explorer(_explorer_matches(inputs), inputs.dim_location)


ANOMALY_EXPLORER_SQL = _FLAG_CTES + f"""
SELECT f.*, l.city_name, l.timezone FROM flags f JOIN weather_locations l ON l.city_id = f.location_id
WHERE {_EXPLORER_WHERE}
ORDER BY f.hour_ts_utc DESC, f.location_id, f.variable LIMIT 500
"""


def anomaly_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of flags matching the explorer's filters, before limit and join."""
    return reports.anomaly_total(_explorer_matches(Inputs(spark, tables_dir)))


ANOMALY_TOTAL_SQL = _FLAG_CTES + f"SELECT count(*) AS total FROM flags WHERE {_EXPLORER_WHERE}"


def flag_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flag with time texts, hour, label and weak mark."""
    inputs = Inputs(spark, tables_dir)
    return reports.flag_details(inputs.flags, inputs.dim_location)


FLAG_DETAILS_SQL = _FLAG_CTES + """
SELECT f.*, l.city_name, strftime(f.hour_ts_utc, '%Y-%m-%d %H:%M') AS hour_utc,
       strftime(timezone(l.timezone, timezone('UTC', f.hour_ts_utc)), '%Y-%m-%d %H:%M') AS hour_local,
       CAST(hour(f.hour_ts_utc) AS INTEGER) AS hour_number,
       CASE f.variable WHEN 'temperature_c' THEN 'temperature' WHEN 'precipitation_mm' THEN 'precipitation'
            WHEN 'wind_speed_kmh' THEN 'wind speed' WHEN 'surface_pressure_hpa' THEN 'surface pressure'
            ELSE f.variable END AS variable_label,
       f.variable = 'precipitation_mm' AS weak,
       printf('%+.1f', round(f.z_score, 9)) AS z_text
FROM flags f JOIN weather_locations l ON l.city_id = f.location_id
"""


def hourly_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rows with local time, compass point, condition label and temperature text."""
    inputs = Inputs(spark, tables_dir)
    return reports.hourly_display(inputs.fact_rows, inputs.dim_location)


HOURLY_DISPLAY_SQL = with_ctes(FACT_ROWS_SQL) + f"""
SELECT f.location_id, f.hour_ts_utc,
       strftime(timezone(l.timezone, timezone('UTC', f.hour_ts_utc)), '%Y-%m-%d %H:%M') AS local_time,
       CASE WHEN f.wind_direction_deg IS NULL THEN ''
            ELSE ['N','NNE','NE','ENE','E','ESE','SE','SSE','S','SSW','SW','WSW','W','WNW','NW','NNW'][
                 CAST(floor((((f.wind_direction_deg + 11.25) % 360) + 360) % 360 / 22.5) AS INTEGER) + 1] END AS compass,
       {LABEL_SQL.format(c='f.weather_code')} AS condition_label,
       {GROUP_SQL.format(c='f.weather_code')} AS condition_group,
       coalesce(printf('%.1f', f.temperature_c), 'n/a') AS temperature_text
FROM fact_rows f JOIN weather_locations l ON l.city_id = f.location_id
"""


def daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested per location-day report: summary, hours, temperature series, flags and notes."""
    inputs = Inputs(spark, tables_dir)
    return reports.daily_report(inputs.fact_rows, inputs.summary, inputs.flags, inputs.dim_location)


def calendar_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """March 2026 calendar of every location, seen on 2026-03-20."""
    inputs = Inputs(spark, tables_dir)
    summary = inputs.summary_between(MONTH_FROM, MONTH_TO)  # only days of the month have counts
    return reports.calendar_heatmap(summary, inputs.dim_location, CALENDAR_MONTH, CALENDAR_TODAY)


CALENDAR_HEATMAP_SQL = _SUMMARY + """
SELECT l.city_id AS location_id, CAST(d.d AS DATE) AS cell_date,
       CAST(d.d AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-31' AS in_month,
       CAST(d.d AS DATE) = DATE '2026-03-20' AS is_today,
       CASE WHEN CAST(d.d AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-20' THEN s.anomaly_count END AS anomaly_count,
       CASE WHEN (CASE WHEN CAST(d.d AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-20' THEN s.anomaly_count END) IS NULL THEN 'nodata'
            WHEN s.anomaly_count = 0 THEN 'c0' WHEN s.anomaly_count <= 2 THEN 'c1' WHEN s.anomaly_count <= 4 THEN 'c2'
            WHEN s.anomaly_count <= 6 THEN 'c3' ELSE 'c4' END AS heat_class
FROM weather_locations l
CROSS JOIN range(DATE '2026-02-23', DATE '2026-04-06', INTERVAL 1 DAY) d(d)
LEFT JOIN summary s ON s.location_id = l.city_id AND s.date_utc = CAST(d.d AS DATE)
"""

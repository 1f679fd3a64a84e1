"""Data-quality check jobs and the check suite that gates downstream builds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from obsmart.jobs.inputs import CALENDAR_AS_OF, Inputs
from obsmart.jobs.models import SUMMARY_CTES
from obsmart.jobs.shared_sql import (
    COMMITTED_SQL,
    FACT_ROWS_SQL,
    RAW_SQL,
    STAGED_SQL,
    flag_ctes,
    with_ctes,
)
from obsmart.plans import marts, quality, raw

# Freshness is rated against this instant.
FRESHNESS_AS_OF = dt.datetime(2026, 8, 2, 12, 0, 0, tzinfo=dt.timezone.utc)


def _calendar_bounds() -> tuple[dt.date, dt.date]:
    return marts.CALENDAR_START, marts.calendar_end(CALENDAR_AS_OF) - dt.timedelta(days=1)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with a null key or lineage column, one row per null cell."""
    return quality.fact_not_null(Inputs(spark, tables_dir).fact)


CHECK_NOT_NULL_SQL = """
SELECT column_name, location_id, hour_ts_utc FROM (
  SELECT 'location_id' AS column_name, location_id, hour_ts_utc FROM hourly_fact WHERE location_id IS NULL
  UNION ALL SELECT 'hour_ts_utc', location_id, hour_ts_utc FROM hourly_fact WHERE hour_ts_utc IS NULL
  UNION ALL SELECT 'date_utc', location_id, hour_ts_utc FROM hourly_fact WHERE date_utc IS NULL
  UNION ALL SELECT 'ingested_at_utc', location_id, hour_ts_utc FROM hourly_fact WHERE ingested_at_utc IS NULL
)
"""


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys held by more than one row."""
    return quality.fact_unique(Inputs(spark, tables_dir).fact)


CHECK_UNIQUE_SQL = """
SELECT location_id, hour_ts_utc, count(*) AS row_count FROM hourly_fact
WHERE location_id IS NOT NULL AND hour_ts_utc IS NOT NULL
GROUP BY location_id, hour_ts_utc HAVING count(*) > 1
"""


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged measures outside their accepted inclusive ranges."""
    return quality.staged_ranges(Inputs(spark, tables_dir).staged)


_RANGES = [
    ("temperature_c", -60, 60), ("relative_humidity_pct", 0, 100), ("precipitation_mm", 0, None),
    ("pressure_msl_hpa", 300, 1100), ("surface_pressure_hpa", 300, 1100), ("cloud_cover_pct", 0, 100),
    ("wind_speed_kmh", 0, 300),
]


def _range_part(col: str, low, high) -> str:
    cond = f"{col} < {low}" + (f" OR {col} > {high}" if high is not None else "")
    return f"SELECT location_id, hour_ts_utc, '{col}' AS column_name, CAST({col} AS DOUBLE) AS value FROM staged WHERE {cond}"


CHECK_RANGE_SQL = with_ctes(COMMITTED_SQL, RAW_SQL, STAGED_SQL) + "\nUNION ALL ".join(
    _range_part(*r) for r in _RANGES
)


def check_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged weather codes outside the accepted list."""
    return quality.staged_codes(Inputs(spark, tables_dir).staged)


CHECK_VALUES_SQL = with_ctes(COMMITTED_SQL, RAW_SQL, STAGED_SQL) + """
SELECT location_id, hour_ts_utc, weather_code FROM staged
WHERE weather_code IS NOT NULL AND weather_code NOT IN
  (0, 1, 2, 3, 45, 48, 51, 53, 55, 56, 57, 61, 63, 65, 66, 67, 71, 73, 75, 77, 80, 81, 82, 85, 86, 95, 96, 97, 98, 99)
"""


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with an unlisted location or a day outside the calendar."""
    inputs = Inputs(spark, tables_dir)
    first, last = _calendar_bounds()
    return quality.fact_relationships(inputs.fact, inputs.locations, first, last)


CHECK_RELATIONSHIPS_SQL = """
SELECT 'location' AS relation, location_id, hour_ts_utc, date_utc FROM hourly_fact
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT city_id FROM weather_locations)
UNION ALL
SELECT 'date', location_id, hour_ts_utc, date_utc FROM hourly_fact
WHERE date_utc IS NOT NULL AND (date_utc < DATE '2026-02-01' OR date_utc > DATE '2027-01-06')
"""


def check_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary rows that do not cover all 24 hours."""
    return quality.summary_complete_days(Inputs(spark, tables_dir).summary)


CHECK_EXPRESSION_SQL = with_ctes(*SUMMARY_CTES) + """
SELECT location_id, date_utc, hours_observed FROM summary WHERE NOT coalesce(hours_observed = 24, true)
"""


def check_anomaly_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged hours with no matching fact hour."""
    inputs = Inputs(spark, tables_dir)
    return quality.anomaly_hours_in_fact(inputs.flags, inputs.fact)


CHECK_ANOMALY_HOURS_SQL = with_ctes(FACT_ROWS_SQL, flag_ctes()) + """
SELECT location_id, hour_ts_utc, variable FROM flags f
WHERE NOT EXISTS (SELECT 1 FROM hourly_fact h WHERE h.location_id = f.location_id AND h.hour_ts_utc = f.hour_ts_utc)
"""


def check_orderings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary rows whose aggregates are out of order."""
    return quality.summary_orderings(Inputs(spark, tables_dir).summary)


CHECK_ORDERINGS_SQL = with_ctes(*SUMMARY_CTES) + """
SELECT location_id, date_utc FROM summary
WHERE coalesce(temp_c_min > temp_c_max OR pressure_msl_hpa_min > pressure_msl_hpa_max
            OR humidity_pct_min > humidity_pct_max OR wind_kmh_avg > wind_kmh_max, false)
"""


def check_null_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location-days where a measure is null in more than 5 % of the hours."""
    return quality.null_rates(Inputs(spark, tables_dir).fact_rows)


_NULL_MEASURES = [
    "temperature_c", "relative_humidity_pct", "apparent_temperature_c", "precipitation_mm", "pressure_msl_hpa",
    "surface_pressure_hpa", "cloud_cover_pct", "wind_speed_kmh", "wind_direction_deg",
]

CHECK_NULL_RATES_SQL = with_ctes(FACT_ROWS_SQL) + "\nUNION ALL ".join(
    f"""SELECT location_id, date_utc, '{m}' AS column_name, avg(CASE WHEN {m} IS NULL THEN 1.0 ELSE 0.0 END) AS null_rate
FROM fact_rows GROUP BY location_id, date_utc HAVING avg(CASE WHEN {m} IS NULL THEN 1.0 ELSE 0.0 END) > 0.05"""
    for m in _NULL_MEASURES
)


def check_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed-days whose row count differs from the feed's locations times 24."""
    inputs = Inputs(spark, tables_dir)
    return quality.raw_row_counts(inputs.raw, raw.feed_locations(inputs.committed))


FEED_LOCATIONS_SQL = """feed_locations AS (
  SELECT feed_id, max(n) AS locations FROM (
    SELECT feed_id, partition_date, file_name, count(DISTINCT city_id) AS n FROM committed GROUP BY ALL)
  GROUP BY feed_id
)"""

CHECK_ROW_COUNT_SQL = with_ctes(COMMITTED_SQL, RAW_SQL, FEED_LOCATIONS_SQL) + """
SELECT r.feed_id, r.partition_date, 24 * f.locations AS expected_rows, count(*) AS actual_rows
FROM raw r JOIN feed_locations f ON f.feed_id = r.feed_id
GROUP BY r.feed_id, r.partition_date, f.locations
HAVING count(*) <> 24 * f.locations
"""


def check_partition_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed-days holding an hour outside their own UTC day."""
    return quality.raw_partition_bounds(Inputs(spark, tables_dir).raw)


CHECK_PARTITION_BOUNDS_SQL = with_ctes(COMMITTED_SQL, RAW_SQL) + """
SELECT feed_id, partition_date,
       count(*) FILTER (WHERE NOT (hour_ts_utc >= CAST(partition_date AS TIMESTAMP)
                              AND hour_ts_utc < CAST(partition_date AS TIMESTAMP) + INTERVAL 1 DAY)) AS rows_outside,
       min(hour_ts_utc) AS first_hour, max(hour_ts_utc) AS last_hour
FROM raw GROUP BY feed_id, partition_date
HAVING rows_outside > 0
"""


def check_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's last load rated ok, warn (over 36 h) or fail (over 48 h)."""
    return quality.freshness(Inputs(spark, tables_dir).committed, FRESHNESS_AS_OF)


CHECK_FRESHNESS_SQL = with_ctes(COMMITTED_SQL) + """
SELECT feed_id, last_load, age_hours,
       CASE WHEN age_hours > 48 THEN 'fail' WHEN age_hours > 36 THEN 'warn' ELSE 'ok' END AS status
FROM (SELECT feed_id, max(ingested_at_utc) AS last_load,
             (epoch_us(TIMESTAMPTZ '2026-08-02 12:00:00+00') - epoch_us(max(ingested_at_utc))) / 3600000000.0 AS age_hours
      FROM committed GROUP BY feed_id)
"""


def suite_checks(inputs: Inputs) -> list:
    """The configured checks over the warehouse folder's tables."""
    first, last = _calendar_bounds()
    return quality.standard_checks(
        inputs.locations, inputs.committed, inputs.staged, inputs.raw, inputs.fact, inputs.summary, inputs.flags,
        first, last,
    )


def check_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All configured checks in one job: failures per check and whether it passed.

    The checks are tagged and unioned into a single job, in which the shared
    layers (raw, staged rows, the deduplicated fact) are planned once and their
    shuffles reused. Only the flagged rows, which both the summary and the
    anomaly check read, are kept, so the seasonal window runs once; they are a
    small table, unlike the layers that stream through.
    """
    inputs = Inputs(spark, tables_dir)
    flags = inputs.flags.persist()
    flags.count()
    summary = marts.daily_summary(inputs.fact_rows, flags, inputs.dim_location, inputs.dim_date)
    first, last = _calendar_bounds()
    named = quality.standard_checks(
        inputs.locations, inputs.committed, inputs.staged, inputs.raw, inputs.fact, summary, flags, first, last,
        inputs.fact_rows,
    )
    try:
        return quality.counted_suite(spark, named)
    finally:
        flags.unpersist()


CHECK_SUITE_PARTS = [
    ("check_not_null", "hourly_fact", CHECK_NOT_NULL_SQL),
    ("check_unique", "hourly_fact", CHECK_UNIQUE_SQL),
    ("check_relationships", "hourly_fact", CHECK_RELATIONSHIPS_SQL),
    ("check_null_rates", "hourly_fact", CHECK_NULL_RATES_SQL),
    ("check_range", "staged", CHECK_RANGE_SQL),
    ("check_values", "staged", CHECK_VALUES_SQL),
    ("check_row_count", "raw", CHECK_ROW_COUNT_SQL),
    ("check_partition_bounds", "raw", CHECK_PARTITION_BOUNDS_SQL),
    ("check_expression", "daily_summary", CHECK_EXPRESSION_SQL),
    ("check_orderings", "daily_summary", CHECK_ORDERINGS_SQL),
    ("check_anomaly_hours", "anomalies", CHECK_ANOMALY_HOURS_SQL),
]

CHECK_SUITE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS check_name, '{t}' AS table_name, (SELECT count(*) FROM ({s.strip()})) AS failures, "
    f"(SELECT count(*) FROM ({s.strip()})) = 0 AS passed"
    for n, t, s in CHECK_SUITE_PARTS
)

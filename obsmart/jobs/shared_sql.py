"""Common table expressions shared by the jobs' reference SQL (DuckDB dialect).

Each constant is one ``name AS (...)`` definition; a job's SQL joins the ones it
needs after ``WITH``. They restate the warehouse rules independently of the
DataFrame code: windows and self-joins where the jobs use aggregates and range
frames.
"""

# Finished snapshot writes only.
COMMITTED_SQL = """committed AS (
  SELECT * FROM landed_observations WHERE file_name NOT LIKE '%.tmp'
)"""

# Every row of each feed-day's greatest-named snapshot.
RAW_SQL = """raw AS (
  SELECT c.* FROM committed c
  JOIN (SELECT feed_id, partition_date, max(file_name) AS newest
        FROM committed GROUP BY feed_id, partition_date) m
    ON c.feed_id = m.feed_id AND c.partition_date = m.partition_date AND c.file_name = m.newest
)"""

# Daylight test in degrees on the list's coordinates.
_DAY_SQL = """(
    sin(radians(l.latitude)) * sin(radians(-23.44 * cos(radians(CAST(360 AS DOUBLE) * (dayofyear(r.hour_ts_utc) + 10) / CAST(365 AS DOUBLE)))))
  + cos(radians(l.latitude)) * cos(radians(-23.44 * cos(radians(CAST(360 AS DOUBLE) * (dayofyear(r.hour_ts_utc) + 10) / CAST(365 AS DOUBLE)))))
    * cos(radians(CAST(15 AS DOUBLE) * (hour(r.hour_ts_utc) + minute(r.hour_ts_utc) / CAST(60 AS DOUBLE) - 12) + l.longitude))
  ) > 0"""

# Newest raw row per exact city and hour, joined to the list and renamed.
STAGED_SQL = f"""staged AS (
  SELECT r.city_id AS location_id, r.hour_ts_utc, CAST(r.hour_ts_utc AS DATE) AS date_utc,
         {_DAY_SQL} AS is_day,
         r.temperature_2m AS temperature_c, r.relative_humidity_2m AS relative_humidity_pct,
         r.apparent_temperature AS apparent_temperature_c, r.precipitation AS precipitation_mm,
         r.weather_code, r.pressure_msl AS pressure_msl_hpa, r.surface_pressure AS surface_pressure_hpa,
         r.cloud_cover AS cloud_cover_pct, r.wind_speed_10m AS wind_speed_kmh,
         r.wind_direction_10m AS wind_direction_deg, r.ingested_at_utc
  FROM (SELECT * FROM raw
        QUALIFY row_number() OVER (PARTITION BY city_id, hour_ts_utc
                 ORDER BY ingested_at_utc DESC, file_name DESC, feed_id DESC, partition_date DESC) = 1) r
  JOIN weather_locations l ON l.city_id = r.city_id
)"""

_FACT_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in [
        "ingested_at_utc", "date_utc", "is_day", "temperature_c", "relative_humidity_pct",
        "apparent_temperature_c", "precipitation_mm", "weather_code", "pressure_msl_hpa",
        "surface_pressure_hpa", "cloud_cover_pct", "wind_speed_kmh", "wind_direction_deg",
    ]
)

# The fact reduced to one row per key.
FACT_ROWS_SQL = f"""fact_rows AS (
  SELECT * FROM hourly_fact
  QUALIFY row_number() OVER (PARTITION BY location_id, hour_ts_utc ORDER BY {_FACT_ORDER}) = 1
)"""


def long_sql(source: str = "fact_rows") -> str:
    """The four scored measures of ``source`` in long form, nulls dropped."""
    parts = [
        f"SELECT location_id, hour_ts_utc, '{m}' AS variable, {m} AS value FROM {source} WHERE {m} IS NOT NULL"
        for m in ["temperature_c", "precipitation_mm", "wind_speed_kmh", "surface_pressure_hpa"]
    ]
    return "long AS (\n  " + "\n  UNION ALL ".join(parts) + "\n)"


def scored_sql(days: int = 30) -> str:
    """Baselines as the interval self-join: same location, variable and hour
    of day, comparable time in [t - days, t)."""
    return f"""scored AS (
  SELECT a.location_id, a.hour_ts_utc, a.variable, a.value AS observed_value,
         avg(b.value) AS baseline_mean, stddev_samp(b.value) AS baseline_std,
         count(b.value) AS comparable_obs_count
  FROM long a
  LEFT JOIN long b
    ON a.location_id = b.location_id AND a.variable = b.variable
   AND hour(a.hour_ts_utc) = hour(b.hour_ts_utc)
   AND b.hour_ts_utc >= a.hour_ts_utc - INTERVAL {days} DAY AND b.hour_ts_utc < a.hour_ts_utc
  GROUP BY a.location_id, a.hour_ts_utc, a.variable, a.value
)"""


def flags_sql(min_count: int = 14) -> str:
    """Scored rows with enough comparables and |z| >= 3."""
    return f"""flags AS (
  SELECT * FROM (
    SELECT location_id, hour_ts_utc, variable, observed_value, baseline_mean, baseline_std,
           comparable_obs_count,
           CASE WHEN baseline_std <> 0 THEN (observed_value - baseline_mean) / baseline_std END AS z_score
    FROM scored WHERE comparable_obs_count >= {min_count}
  ) WHERE abs(z_score) >= 3
)"""


def flag_ctes(source: str = "fact_rows", days: int = 30, min_count: int = 14) -> str:
    return ",\n".join([long_sql(source), scored_sql(days), flags_sql(min_count)])


# Calendar days of the summary.
CALENDAR_SQL = """calendar AS (
  SELECT CAST(d AS DATE) AS date_day
  FROM range(DATE '2026-02-01', DATE '2027-01-07', INTERVAL 1 DAY) t(d)
)"""


def rollup_sql(source: str = "fact_rows") -> str:
    return f"""rollup AS (
  SELECT location_id, date_utc,
         min(temperature_c) AS temp_c_min, max(temperature_c) AS temp_c_max, avg(temperature_c) AS temp_c_avg,
         avg(apparent_temperature_c) AS apparent_c_avg, sum(precipitation_mm) AS precipitation_mm_sum,
         avg(wind_speed_kmh) AS wind_kmh_avg, max(wind_speed_kmh) AS wind_kmh_max,
         min(pressure_msl_hpa) AS pressure_msl_hpa_min, avg(pressure_msl_hpa) AS pressure_msl_hpa_avg,
         max(pressure_msl_hpa) AS pressure_msl_hpa_max,
         min(relative_humidity_pct) AS humidity_pct_min, avg(relative_humidity_pct) AS humidity_pct_avg,
         max(relative_humidity_pct) AS humidity_pct_max,
         avg(cloud_cover_pct) AS cloud_cover_pct_avg, count(*) AS hours_observed
  FROM {source} GROUP BY location_id, date_utc
)"""


def modes_sql(source: str = "fact_rows") -> str:
    """Most frequent non-null value per location-day, smallest on a tie."""
    def one(col: str, name: str) -> str:
        return f"""{name} AS (
  SELECT location_id, date_utc, v AS {col} FROM (
    SELECT location_id, date_utc, {col} AS v, count(*) AS n FROM {source}
    WHERE {col} IS NOT NULL GROUP BY location_id, date_utc, {col})
  QUALIFY row_number() OVER (PARTITION BY location_id, date_utc ORDER BY n DESC, v ASC) = 1
)"""
    return one("wind_direction_deg", "wind_mode") + ",\n" + one("weather_code", "code_mode")


def summary_sql(source: str = "fact_rows") -> str:
    """The daily summary over ``source``; needs flag_ctes(source) and CALENDAR_SQL."""
    return ",\n".join([rollup_sql(source), modes_sql(source), f"""summary AS (
  SELECT r.location_id, r.date_utc, r.temp_c_min, r.temp_c_max, r.temp_c_avg, r.apparent_c_avg,
         r.precipitation_mm_sum, r.wind_kmh_avg, r.wind_kmh_max, w.wind_direction_deg AS dominant_wind_direction_deg,
         r.pressure_msl_hpa_min, r.pressure_msl_hpa_avg, r.pressure_msl_hpa_max,
         r.humidity_pct_min, r.humidity_pct_avg, r.humidity_pct_max, r.cloud_cover_pct_avg,
         c.weather_code AS dominant_weather_code, r.hours_observed,
         coalesce(a.anomaly_count, 0) AS anomaly_count
  FROM rollup r
  LEFT JOIN wind_mode w ON w.location_id = r.location_id AND w.date_utc = r.date_utc
  LEFT JOIN code_mode c ON c.location_id = r.location_id AND c.date_utc = r.date_utc
  LEFT JOIN (SELECT location_id, CAST(hour_ts_utc AS DATE) AS date_utc, count(*) AS anomaly_count
             FROM flags GROUP BY ALL) a
    ON a.location_id = r.location_id AND a.date_utc = r.date_utc
  WHERE r.location_id IN (SELECT city_id FROM weather_locations)
    AND r.date_utc IN (SELECT date_day FROM calendar)
)"""])


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"

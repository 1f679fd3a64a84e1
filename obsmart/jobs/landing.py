"""Jobs over the landing and the raw table: scans, replays and partition replacement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart import schemas
from obsmart.jobs.inputs import Inputs
from obsmart.jobs.shared_sql import COMMITTED_SQL, RAW_SQL, with_ctes
from obsmart.plans import feeds, raw, raw_store, retention
from obsmart.session import fresh_dir

# The span of partition days the feeds are expected to cover.
SPAN_START = dt.date(2026, 2, 1)
SPAN_END = dt.date(2026, 7, 31)
# The instant raw_as_of reproduces.
AS_OF = dt.datetime(2026, 6, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
# Days from here on may still be revised by the reconciliation of 2026-07-20, which reaches 8 days back.
SETTLED_BEFORE = dt.date(2026, 7, 12)


def scan_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed snapshots with their row and location counts."""
    return raw.snapshot_sizes(Inputs(spark, tables_dir).committed)


SCAN_SNAPSHOTS_SQL = with_ctes(COMMITTED_SQL) + """
SELECT feed_id, partition_date, file_name, count(*) AS row_count,
       count(DISTINCT city_id) AS location_count, min(ingested_at_utc) AS ingested_at_utc
FROM committed GROUP BY feed_id, partition_date, file_name
"""


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest committed snapshot of each feed and day, by snapshot name."""
    return raw.newest_snapshots(Inputs(spark, tables_dir).committed)


LATEST_SNAPSHOT_SQL = with_ctes(COMMITTED_SQL) + """
SELECT feed_id, partition_date, max(file_name) AS file_name, count(DISTINCT file_name) AS snapshot_count
FROM committed GROUP BY feed_id, partition_date
"""


def derive_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the landing into a fresh raw table and return the table as written."""
    inputs = Inputs(spark, tables_dir)
    path = f"{fresh_dir(spark, 'raw')}/hourly_observations"
    raw_store.derive_days(inputs.committed, path)
    return raw_store.read_raw(spark, path)


DERIVE_RAW_SQL = with_ctes(COMMITTED_SQL, RAW_SQL) + "SELECT * FROM raw"


def replay_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feeds and rows derived per day by a replay of the landing."""
    inputs = Inputs(spark, tables_dir)
    path = f"{fresh_dir(spark, 'raw')}/hourly_observations"
    return raw_store.derive_days(inputs.committed, path)


REPLAY_COUNTS_SQL = with_ctes(COMMITTED_SQL, RAW_SQL) + """
SELECT partition_date, count(DISTINCT feed_id) AS feeds, count(*) AS row_count
FROM raw GROUP BY partition_date
"""


def raw_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw exactly as it stood at 2026-06-01 00:00 UTC."""
    return raw.raw_as_of(Inputs(spark, tables_dir).committed, AS_OF)


RAW_AS_OF_SQL = with_ctes(
    COMMITTED_SQL.replace("WHERE file_name NOT LIKE '%.tmp'",
                          "WHERE file_name NOT LIKE '%.tmp' AND ingested_at_utc <= TIMESTAMPTZ '2026-06-01 00:00:00+00'"),
    RAW_SQL,
) + "SELECT * FROM raw"


def replace_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the newest day of an older raw table with that day's newest
    snapshots; every other day stays exactly as it was."""
    inputs = Inputs(spark, tables_dir)
    path = f"{fresh_dir(spark, 'raw')}/hourly_observations"
    day, newest_load = raw_store.newest_day_and_load(inputs.committed)
    older = inputs.committed.where(F.col("ingested_at_utc") < F.lit(newest_load))
    raw_store.derive_days(older, path)
    raw_store.replace_day(inputs.committed, path, day)
    return raw_store.read_raw(spark, path)


REPLACE_PARTITION_SQL = with_ctes(COMMITTED_SQL, """last_day AS (
  SELECT max(partition_date) AS d FROM committed
)""", """last_load AS (
  SELECT max(ingested_at_utc) AS t FROM committed WHERE partition_date = (SELECT d FROM last_day)
)""", """older AS (
  SELECT * FROM committed WHERE ingested_at_utc < (SELECT t FROM last_load)
)""", """before AS (
  SELECT o.* FROM older o JOIN (SELECT feed_id, partition_date, max(file_name) AS f FROM older GROUP BY ALL) m
    ON o.feed_id = m.feed_id AND o.partition_date = m.partition_date AND o.file_name = m.f
)""", RAW_SQL) + """
SELECT * FROM before WHERE partition_date <> (SELECT d FROM last_day)
UNION ALL
SELECT * FROM raw WHERE partition_date = (SELECT d FROM last_day)
"""


def slice_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, first hour and last hour of every raw feed-day."""
    return raw.slice_stats(Inputs(spark, tables_dir).raw)


SLICE_STATS_SQL = with_ctes(COMMITTED_SQL, RAW_SQL) + """
SELECT feed_id, partition_date, count(*) AS row_count, min(hour_ts_utc) AS first_hour, max(hour_ts_utc) AS last_hour
FROM raw GROUP BY feed_id, partition_date
"""


def ingest_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed, rows derived and nulls per variable of every derived feed-day."""
    inputs = Inputs(spark, tables_dir)
    return raw.ingest_profile(inputs.raw, inputs.committed)


INGEST_PROFILE_SQL = with_ctes(COMMITTED_SQL, RAW_SQL) + """
SELECT feed_id, partition_date, max(file_name) AS file_name, count(*) AS rows_landed, count(*) AS rows_derived,
       count(*) FILTER (WHERE temperature_2m IS NULL) AS nulls_temperature_2m,
       count(*) FILTER (WHERE relative_humidity_2m IS NULL) AS nulls_relative_humidity_2m,
       count(*) FILTER (WHERE apparent_temperature IS NULL) AS nulls_apparent_temperature,
       count(*) FILTER (WHERE precipitation IS NULL) AS nulls_precipitation,
       count(*) FILTER (WHERE weather_code IS NULL) AS nulls_weather_code,
       count(*) FILTER (WHERE pressure_msl IS NULL) AS nulls_pressure_msl,
       count(*) FILTER (WHERE surface_pressure IS NULL) AS nulls_surface_pressure,
       count(*) FILTER (WHERE cloud_cover IS NULL) AS nulls_cloud_cover,
       count(*) FILTER (WHERE wind_speed_10m IS NULL) AS nulls_wind_speed_10m,
       count(*) FILTER (WHERE wind_direction_10m IS NULL) AS nulls_wind_direction_10m
FROM raw GROUP BY feed_id, partition_date
"""


def feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of the span each feed has no committed snapshot for (a backfill plan)."""
    inputs = Inputs(spark, tables_dir)
    return raw.missing_feed_days(inputs.committed, SPAN_START, SPAN_END)


FEED_COVERAGE_SQL = with_ctes(COMMITTED_SQL) + """
SELECT f.feed_id, CAST(d.d AS DATE) AS partition_date
FROM (SELECT DISTINCT feed_id FROM committed) f,
     range(DATE '2026-02-01', DATE '2026-08-01', INTERVAL 1 DAY) d(d)
WHERE NOT EXISTS (SELECT 1 FROM committed c WHERE c.feed_id = f.feed_id AND c.partition_date = CAST(d.d AS DATE))
"""


def revision_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long the source keeps revising a day: shows whether reloading the last 8 days is enough."""
    return raw.revision_profile(Inputs(spark, tables_dir).committed)


def _revised_sql(variable: str) -> str:
    size = f"abs(n.{variable} - p.{variable})"
    if variable == "wind_direction_10m":
        size = f"least({size}, 360 - {size})"
    mean = f"avg({size}) FILTER (WHERE n.{variable} <> p.{variable})" if variable != "weather_code" else "CAST(NULL AS DOUBLE)"
    return f"""SELECT s.age_days, '{variable}' AS variable, count(*) AS compared,
       count(*) FILTER (WHERE n.{variable} IS DISTINCT FROM p.{variable}) AS changed, {mean} AS mean_change
FROM snapshots s
JOIN once n ON n.feed_id = s.feed_id AND n.partition_date = s.partition_date AND n.file_name = s.file_name
JOIN once p ON p.feed_id = s.feed_id AND p.partition_date = s.partition_date AND p.file_name = s.previous
 AND p.city_id = n.city_id AND p.hour_ts_utc = n.hour_ts_utc
GROUP BY s.age_days"""


REVISION_PROFILE_SQL = with_ctes(COMMITTED_SQL, """snapshots AS (
  SELECT feed_id, partition_date, file_name,
         lag(file_name) OVER (PARTITION BY feed_id, partition_date ORDER BY file_name) AS previous,
         CAST(min(ingested_at_utc) AT TIME ZONE 'UTC' AS DATE) - partition_date AS age_days
  FROM committed GROUP BY feed_id, partition_date, file_name
)""", f"""once AS (
  SELECT DISTINCT feed_id, partition_date, file_name, city_id, hour_ts_utc, {", ".join(schemas.RAW_VARIABLES)} FROM committed
)""") + "\nUNION ALL\n".join(_revised_sql(variable) for variable in schemas.RAW_VARIABLES)


def snapshot_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values the newest snapshot of each feed-day revised from the one before it."""
    return raw.snapshot_revisions(Inputs(spark, tables_dir).committed)


_VARS = ["temperature_2m", "relative_humidity_2m", "apparent_temperature", "precipitation", "weather_code",
         "pressure_msl", "surface_pressure", "cloud_cover", "wind_speed_10m", "wind_direction_10m"]

SNAPSHOT_REVISIONS_SQL = with_ctes(COMMITTED_SQL, """names AS (
  SELECT feed_id, partition_date, file_name,
         row_number() OVER (PARTITION BY feed_id, partition_date ORDER BY file_name DESC) AS rk
  FROM (SELECT DISTINCT feed_id, partition_date, file_name FROM committed)
)""", """vals AS (
  SELECT DISTINCT c.feed_id, c.partition_date, c.file_name, n.rk, c.city_id, c.hour_ts_utc, v.variable, v.value
  FROM committed c JOIN names n USING (feed_id, partition_date, file_name)
  CROSS JOIN LATERAL (VALUES """ + ", ".join(f"('{v}', CAST(c.{v} AS DOUBLE))" for v in _VARS) + """) v(variable, value)
  WHERE n.rk <= 2
)""") + """
SELECT n.feed_id, n.partition_date, n.city_id, n.hour_ts_utc, n.variable,
       p.file_name AS previous_file, n.file_name AS newest_file, p.value AS previous_value, n.value AS newest_value
FROM vals n JOIN vals p
  ON n.feed_id = p.feed_id AND n.partition_date = p.partition_date AND n.city_id = p.city_id
 AND n.hour_ts_utc = p.hour_ts_utc AND n.variable = p.variable AND n.rk = 1 AND p.rk = 2
WHERE n.value IS DISTINCT FROM p.value
"""


def feed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed the locations requested and the greatest location count of any snapshot, stored and read back."""
    inputs = Inputs(spark, tables_dir)
    return feeds.update(spark, f"{fresh_dir(spark, 'feeds')}/summary", inputs.landed, inputs.responses)


FEED_SUMMARY_SQL = with_ctes(COMMITTED_SQL, """counts AS (
  SELECT feed_id, max(n) AS n FROM (
    SELECT feed_id, count(DISTINCT city_id) AS n FROM committed GROUP BY feed_id, partition_date, file_name)
  GROUP BY feed_id
)""", """requested AS (
  SELECT feed_id, list_sort(list(DISTINCT id)) AS ids
  FROM (SELECT feed_id, unnest(requested_ids) AS id FROM api_responses) WHERE id IS NOT NULL GROUP BY feed_id
)""", """feeds AS (SELECT feed_id FROM committed UNION SELECT feed_id FROM api_responses)""") + """
SELECT feed_id, coalesce(ids, []) AS requested_ids, coalesce(len(ids), 0) AS requested_count,
       coalesce(n, 0) AS greatest_location_count
FROM feeds LEFT JOIN counts USING (feed_id) LEFT JOIN requested USING (feed_id)
"""


def prune_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the landing without the snapshots that retention gives up on 2026-07-20; return what is kept."""
    inputs = Inputs(spark, tables_dir)
    return retention.prune_landing(spark, inputs.landed, f"{fresh_dir(spark, 'pruned')}/landing", SETTLED_BEFORE)


PRUNE_SNAPSHOTS_SQL = with_ctes(COMMITTED_SQL) + """
SELECT feed_id, partition_date, file_name, count(*) AS row_count,
       partition_date >= DATE '2026-07-12'
         OR file_name = min(file_name) OVER (PARTITION BY feed_id, partition_date)
         OR file_name = max(file_name) OVER (PARTITION BY feed_id, partition_date) AS keep
FROM committed GROUP BY feed_id, partition_date, file_name
"""

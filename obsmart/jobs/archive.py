"""Jobs that fetch from the archive, whose replies are recorded in ``archive_requests``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.jobs.ingest import NEW_ROWS_CTES
from obsmart.jobs.inputs import CALENDAR_AS_OF, Inputs
from obsmart.plans import feed_backfill, pipeline, warehouse
from obsmart.session import fresh_dir, materialize
from obsmart.sources import recorded

ARCHIVE_URL = "https://archive.wxfeed.invalid/v1/archive"
TODAY = dt.date(2026, 8, 1)
LAST_DAYS = 30


def fetch_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch every planned request, with timeout and retries: one row per attempt."""
    inputs = Inputs(spark, tables_dir)
    return recorded.fetch(recorded.addressed(inputs.requests, inputs.locations, ARCHIVE_URL))


_FETCHED_CTES = f"""ids AS (
  SELECT r.request_id, u.place, u.city_id FROM archive_requests r,
         LATERAL (SELECT unnest(r.requested_ids) AS city_id, generate_subscripts(r.requested_ids, 1) AS place) u
),
coordinates AS (
  SELECT i.request_id, string_agg(CAST(l.latitude AS VARCHAR), ',' ORDER BY i.place) AS latitudes,
         string_agg(CAST(l.longitude AS VARCHAR), ',' ORDER BY i.place) AS longitudes
  FROM ids i LEFT JOIN weather_locations l ON l.city_id = i.city_id
  GROUP BY i.request_id HAVING count(l.city_id) = count(*)
),
calls AS (
  SELECT *, replies[call + 1] AS reply FROM (SELECT *, unnest(range(least(len(replies), 4))) AS call FROM archive_requests)
),
judged AS (
  SELECT *, coalesce(reply.seconds > 30, false) AS late,
         late OR reply.status_code IS NULL OR reply.status_code = 429 OR reply.status_code >= 500 AS retried
  FROM calls
),
fetched AS (
  SELECT request_id * 4 + call AS response_id, run_id, feed_id, partition_date, requested_ids,
         '{ARCHIVE_URL}?latitude=' || latitudes || '&longitude=' || longitudes
           || '&hourly=temperature_2m,relative_humidity_2m,apparent_temperature,precipitation,weather_code,pressure_msl,surface_pressure,cloud_cover,wind_speed_10m,wind_direction_10m'
           || '&start_date=' || partition_date || '&end_date=' || partition_date || '&timezone=UTC' AS request_url,
         CAST(call + 1 AS INTEGER) AS attempt,
         requested_at + to_microseconds(CAST(round(1000000 * coalesce(
           sum(least(coalesce(reply.seconds, 0), 30) + 30) OVER before, 0)) AS BIGINT)) AS fetched_at,
         CASE WHEN NOT late THEN reply.status_code END AS status_code,
         CASE WHEN late THEN 'no reply within 30 s' ELSE reply.error END AS error,
         CASE WHEN NOT late THEN reply.body END AS body
  FROM judged JOIN coordinates USING (request_id)
  WINDOW before AS (PARTITION BY request_id ORDER BY call ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  QUALIFY coalesce(bool_and(retried) OVER before, true)
)"""

FETCH_RESPONSES_SQL = f"WITH {_FETCHED_CTES} SELECT * FROM fetched"


def backfill_last_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the 30 days before 2026-08-01 from the archive; each feed stops at its first failing day."""
    inputs = Inputs(spark, tables_dir)
    root = fresh_dir(spark, "warehouse")
    pipeline.load_fact(spark, f"{root}/{warehouse.FACT}", inputs.fact)
    requests = inputs.requests.where(F.col("partition_date").between(*feed_backfill.last_days(TODAY, LAST_DAYS)))
    sendable = recorded.addressed(requests, inputs.locations, ARCHIVE_URL)
    responses = materialize(recorded.fetch(sendable), spark, "responses")
    return feed_backfill.backfill_feeds(
        spark, root, requests, responses, inputs.committed, inputs.locations, CALENDAR_AS_OF
    )


BACKFILL_LAST_DAYS_SQL = (
    f"WITH {_FETCHED_CTES},\n"
    + "of_days AS (SELECT * FROM fetched WHERE partition_date BETWEEN DATE '2026-07-02' AND DATE '2026-07-31'),\n"
    + NEW_ROWS_CTES.removeprefix("WITH ").replace("api_responses", "of_days")
    + """,
committed AS (SELECT * FROM landed_observations WHERE file_name NOT LIKE '%.tmp'),
accepted_days AS (
  SELECT r.feed_id, r.partition_date, bool_and(coalesce(v.run_id IS NOT NULL AND v.rule IS NULL, false)) AS accepted
  FROM archive_requests r LEFT JOIN verdict v ON v.run_id = r.run_id
  WHERE r.partition_date BETWEEN DATE '2026-07-02' AND DATE '2026-07-31' GROUP BY ALL
),
unknown AS (SELECT * FROM new_rows n WHERE NOT EXISTS (
  SELECT 1 FROM committed c WHERE c.feed_id = n.feed_id AND c.partition_date = n.partition_date AND c.file_name = n.file_name)),
candidates AS (SELECT * FROM committed UNION ALL SELECT * FROM unknown),
newest AS (SELECT feed_id, partition_date, max(file_name) AS file_name FROM candidates GROUP BY ALL),
health AS (
  SELECT c.feed_id, c.partition_date, count(*) AS n,
         count(*) FILTER (WHERE CAST(c.hour_ts_utc AS DATE) <> c.partition_date) AS outside
  FROM candidates c JOIN newest USING (feed_id, partition_date, file_name) GROUP BY ALL
),
sizes AS (
  SELECT feed_id, partition_date, is_new, count(DISTINCT city_id) AS k
  FROM (SELECT *, false AS is_new FROM committed UNION ALL SELECT *, true FROM unknown)
  GROUP BY feed_id, partition_date, file_name, is_new
),
judged_days AS (
  SELECT a.*, h.n, a.accepted AND coalesce(h.outside = 0 AND h.n = 24 * (
           SELECT max(k) FROM sizes s
           WHERE s.feed_id = a.feed_id AND (NOT s.is_new OR s.partition_date <= a.partition_date)), false) AS passed
  FROM accepted_days a LEFT JOIN health h ON h.feed_id = a.feed_id AND h.partition_date = a.partition_date
),
frontier AS (SELECT *, min(partition_date) FILTER (WHERE NOT passed) OVER (PARTITION BY feed_id) AS failure FROM judged_days)
SELECT feed_id, partition_date,
       CASE WHEN failure IS NULL OR partition_date < failure THEN 'ok' WHEN partition_date = failure THEN 'failed' ELSE 'not_run' END AS status,
       CASE WHEN failure IS NULL OR partition_date < failure THEN n END AS row_count
FROM frontier
"""
)

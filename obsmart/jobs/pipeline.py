"""Pipeline jobs: each runs a writing pipeline in a fresh warehouse below the
shared folder and returns the table it produced, read back."""

from __future__ import annotations

import contextlib
import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession

from obsmart.jobs.ingest import NEW_ROWS_CTES
from obsmart.jobs.inputs import CALENDAR_AS_OF, Inputs
from obsmart.jobs.shared_sql import (
    CALENDAR_SQL,
    COMMITTED_SQL,
    FACT_ROWS_SQL,
    RAW_SQL,
    STAGED_SQL,
    flag_ctes,
    summary_sql,
    with_ctes,
)
from obsmart.plans import feeds, ingest, pipeline, revisions, verified, warehouse
from obsmart.session import fresh_dir, materialize
from obsmart.sources import landing

UPSERT_FROM = dt.date(2026, 4, 15)
UPSERT_TO = dt.date(2026, 5, 15)
RECONCILE_AS_OF = dt.datetime(2026, 7, 20, 6, 30, 0, tzinfo=dt.timezone.utc)
BACKFILL_FROM = dt.date(2026, 3, 1)
BACKFILL_TO = dt.date(2026, 3, 10)
BACKFILL_STOPS_AFTER = dt.date(2026, 3, 3)


class Stopped(Exception):
    """Ends a backfill early."""


def _fact_with_existing(spark: SparkSession, inputs: Inputs) -> tuple[str, str]:
    root = fresh_dir(spark, "warehouse")
    fact_path = f"{root}/{warehouse.FACT}"
    pipeline.load_fact(spark, fact_path, inputs.fact)
    return root, fact_path


def fact_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the staged hours of 2026-04-15 to 2026-05-15 into the existing fact."""
    inputs = Inputs(spark, tables_dir)
    _, fact_path = _fact_with_existing(spark, inputs)
    batch = pipeline.stage_window(inputs.raw, inputs.locations, UPSERT_FROM, UPSERT_TO)
    return pipeline.upsert_fact(spark, fact_path, batch)


FACT_UPSERT_SQL = with_ctes(COMMITTED_SQL, RAW_SQL, STAGED_SQL, """batch AS (
  SELECT * FROM staged WHERE date_utc BETWEEN DATE '2026-04-15' AND DATE '2026-05-15'
)""") + """
SELECT * FROM hourly_fact h
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.location_id = h.location_id AND b.hour_ts_utc = h.hour_ts_utc)
UNION ALL SELECT * FROM batch
"""


def revise_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the staged hours of 2026-04-15 to 2026-05-15, update the marts for the days
    that they can change, and report every flag raised, withdrawn or rescored."""
    inputs = Inputs(spark, tables_dir)
    root = fresh_dir(spark, "revised-marts")
    revisions.build(spark, root, inputs.fact, inputs.dim_location, inputs.dim_date)
    batch = pipeline.stage_window(inputs.raw, inputs.locations, UPSERT_FROM, UPSERT_TO)
    return revisions.revise(spark, root, batch, inputs.dim_location, inputs.dim_date)


def _renamed(ctes: str, suffix: str) -> str:
    """The common table expressions of the flags under other names."""
    return re.sub(r"\b(hourly_fact|fact_rows|long|scored|flags)\b", rf"\1_{suffix}", ctes)


REVISE_MARTS_SQL = with_ctes(
    COMMITTED_SQL, RAW_SQL, STAGED_SQL,
    "hourly_fact_before AS (SELECT * FROM hourly_fact)",
    "hourly_fact_after AS (" + FACT_UPSERT_SQL[FACT_UPSERT_SQL.index("SELECT * FROM hourly_fact h"):].replace(
        "batch", "(SELECT * FROM staged WHERE date_utc BETWEEN DATE '2026-04-15' AND DATE '2026-05-15')") + ")",
    *[_renamed(ctes, suffix) for suffix in ("before", "after") for ctes in (FACT_ROWS_SQL, flag_ctes())],
) + """
SELECT location_id, hour_ts_utc, variable,
       CASE WHEN b.z_score IS NULL THEN 'raised' WHEN a.z_score IS NULL THEN 'withdrawn' ELSE 'rescored' END AS change,
       ob.value AS observed_before, oa.value AS observed_after, b.z_score AS z_before, a.z_score AS z_after
FROM flags_before b FULL JOIN flags_after a USING (location_id, hour_ts_utc, variable)
LEFT JOIN long_before ob USING (location_id, hour_ts_utc, variable)
LEFT JOIN long_after oa USING (location_id, hour_ts_utc, variable)
WHERE b.z_score IS NULL OR a.z_score IS NULL OR a.comparable_obs_count <> b.comparable_obs_count
   OR abs(a.observed_value - b.observed_value) > 1e-6 OR abs(a.baseline_mean - b.baseline_mean) > 1e-6
   OR abs(a.baseline_std - b.baseline_std) > 1e-6
"""


def reconcile_trailing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily reconciliation on 2026-07-20 06:30 UTC: the 8 days before, re-derived
    and upserted into the fact, marts rebuilt once."""
    inputs = Inputs(spark, tables_dir)
    root, _ = _fact_with_existing(spark, inputs)
    return pipeline.reconcile(spark, root, inputs.committed, inputs.locations, RECONCILE_AS_OF, marts_as_of=CALENDAR_AS_OF)


RECONCILE_TRAILING_DAYS_SQL = with_ctes(
    COMMITTED_SQL.replace(
        "WHERE file_name NOT LIKE '%.tmp'",
        "WHERE file_name NOT LIKE '%.tmp' AND ingested_at_utc <= TIMESTAMPTZ '2026-07-20 06:30:00+00'",
    ),
    RAW_SQL,
    STAGED_SQL,
    """batch AS (SELECT * FROM staged WHERE date_utc BETWEEN DATE '2026-07-12' AND DATE '2026-07-19')""",
) + """
SELECT * FROM hourly_fact h
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.location_id = h.location_id AND b.hour_ts_utc = h.hour_ts_utc)
UNION ALL SELECT * FROM batch
"""


def backfill_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill 2026-03-01 to 2026-03-10 from the landing, stopping at the first failing day."""
    inputs = Inputs(spark, tables_dir)
    root = fresh_dir(spark, "warehouse")
    return pipeline.backfill(
        spark, root, inputs.committed, inputs.locations, BACKFILL_FROM, BACKFILL_TO, marts_as_of=CALENDAR_AS_OF
    )


def backfill_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same backfill stopped after three days and started again: it resumes
    from the first unfinished day and ends as one uninterrupted run."""
    inputs = Inputs(spark, tables_dir)
    root = fresh_dir(spark, "warehouse")
    args = (spark, root, inputs.committed, inputs.locations, BACKFILL_FROM, BACKFILL_TO)

    def stop(day: dt.date) -> None:
        if day == BACKFILL_STOPS_AFTER:
            raise Stopped(day)

    with contextlib.suppress(Stopped):
        pipeline.backfill(*args, after_day=stop, marts_as_of=CALENDAR_AS_OF)
    return pipeline.backfill(*args, marts_as_of=CALENDAR_AS_OF)


_FEED_LOCATIONS = """feed_locations AS (
  SELECT feed_id, max(n) AS locations FROM (
    SELECT feed_id, partition_date, file_name, count(DISTINCT city_id) AS n FROM committed GROUP BY ALL)
  GROUP BY feed_id
)"""

BACKFILL_RANGE_SQL = with_ctes(COMMITTED_SQL, RAW_SQL, _FEED_LOCATIONS, """days AS (
  SELECT CAST(d AS DATE) AS partition_date FROM range(DATE '2026-03-01', DATE '2026-03-11', INTERVAL 1 DAY) t(d)
)""", """feed_days AS (
  SELECT r.feed_id, r.partition_date, count(*) AS n,
         count(*) = 24 * max(f.locations)
           AND count(*) FILTER (WHERE NOT (hour_ts_utc >= CAST(r.partition_date AS TIMESTAMP)
                                  AND hour_ts_utc < CAST(r.partition_date AS TIMESTAMP) + INTERVAL 1 DAY)) = 0 AS good
  FROM raw r JOIN feed_locations f ON f.feed_id = r.feed_id GROUP BY r.feed_id, r.partition_date
)""", """per_day AS (
  SELECT d.partition_date, coalesce(sum(fd.n), 0) AS row_count, coalesce(bool_and(fd.good), false) AS healthy
  FROM days d LEFT JOIN feed_days fd ON fd.partition_date = d.partition_date GROUP BY d.partition_date
)""", """first_fail AS (SELECT min(partition_date) AS d FROM per_day WHERE NOT healthy)""") + """
SELECT p.partition_date,
       CASE WHEN f.d IS NULL OR p.partition_date < f.d THEN 'ok' WHEN p.partition_date = f.d THEN 'failed' ELSE 'not_run' END AS status,
       CASE WHEN f.d IS NULL OR p.partition_date <= f.d THEN p.row_count END AS row_count
FROM per_day p, first_fail f
"""
BACKFILL_RESUME_SQL = BACKFILL_RANGE_SQL


def verified_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed days that pass the row-count and bounds checks into the fact; hold the others back."""
    inputs = Inputs(spark, tables_dir)
    root, _ = _fact_with_existing(spark, inputs)
    sizes = feeds.sizes(feeds.update(spark, f"{root}/feeds", inputs.landed, inputs.responses))
    return verified.load_verified(spark, root, inputs.committed, sizes, inputs.locations, CALENDAR_AS_OF)


VERIFIED_LOAD_SQL = with_ctes(COMMITTED_SQL, RAW_SQL.replace("raw AS", "every_raw AS"), _FEED_LOCATIONS, """verified AS (
  SELECT r.feed_id, r.partition_date FROM every_raw r JOIN feed_locations f USING (feed_id)
  GROUP BY r.feed_id, r.partition_date
  HAVING count(*) = 24 * max(f.locations) AND bool_and(CAST(r.hour_ts_utc AS DATE) = r.partition_date)
)""", """raw AS (SELECT r.* FROM every_raw r JOIN verified USING (feed_id, partition_date))""", STAGED_SQL) + """
SELECT * FROM hourly_fact h
WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.location_id = h.location_id AND s.hour_ts_utc = h.hour_ts_utc)
UNION ALL SELECT * FROM staged
"""


def full_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild raw, a fresh fact, anomalies and the daily summary from the
    snapshots alone, and publish them if the check suite passes; returns the summary."""
    inputs = Inputs(spark, tables_dir)
    root = fresh_dir(spark, "warehouse")
    return pipeline.full_rebuild(spark, root, inputs.committed, inputs.locations, CALENDAR_AS_OF)


FULL_REBUILD_SQL = with_ctes(
    COMMITTED_SQL, RAW_SQL, STAGED_SQL, flag_ctes("staged"), CALENDAR_SQL, summary_sql("staged")
) + "SELECT * FROM summary"


def bootstrap_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create an empty, queryable warehouse with dimensions, twice over."""
    inputs = Inputs(spark, tables_dir)
    root = fresh_dir(spark, "warehouse")
    pipeline.bootstrap(spark, root, inputs.locations, CALENDAR_AS_OF)
    return pipeline.bootstrap(spark, root, inputs.locations, CALENDAR_AS_OF)


BOOTSTRAP_WAREHOUSE_SQL = """
SELECT 'raw' AS table_name, CAST(0 AS BIGINT) AS row_count
UNION ALL SELECT 'hourly_fact', CAST(0 AS BIGINT)
UNION ALL SELECT 'dim_location', count(*) FROM weather_locations
UNION ALL SELECT 'dim_date', CAST(340 AS BIGINT)
"""


def rebuild_equivalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The existing fact against a rebuild from snapshots, day by day."""
    inputs = Inputs(spark, tables_dir)
    return pipeline.rebuild_equivalence(inputs.fact, inputs.staged)


_COLS14 = ("location_id, hour_ts_utc, date_utc, is_day, temperature_c, relative_humidity_pct, apparent_temperature_c, "
           "precipitation_mm, weather_code, pressure_msl_hpa, surface_pressure_hpa, cloud_cover_pct, wind_speed_kmh, "
           "wind_direction_deg")

REBUILD_EQUIVALENCE_SQL = with_ctes(COMMITTED_SQL, RAW_SQL, STAGED_SQL, f"""ex AS (SELECT {_COLS14} FROM hourly_fact)""",
    f"""rb AS (SELECT {_COLS14} FROM staged)""",
    """only_ex AS (SELECT date_utc, count(*) AS n FROM (SELECT * FROM ex EXCEPT ALL SELECT * FROM rb) GROUP BY date_utc)""",
    """only_rb AS (SELECT date_utc, count(*) AS n FROM (SELECT * FROM rb EXCEPT ALL SELECT * FROM ex) GROUP BY date_utc)""",
    """se AS (SELECT date_utc, count(*) AS n, sum(temperature_c) AS t FROM ex GROUP BY date_utc)""",
    """sr AS (SELECT date_utc, count(*) AS n, sum(temperature_c) AS t FROM rb GROUP BY date_utc)""",
    """days AS (SELECT date_utc FROM ex UNION SELECT date_utc FROM rb)""") + """
SELECT d.date_utc, coalesce(se.n, 0) AS rows_existing, coalesce(sr.n, 0) AS rows_rebuilt,
       se.t AS temp_sum_existing, sr.t AS temp_sum_rebuilt,
       coalesce(only_ex.n, 0) AS only_existing, coalesce(only_rb.n, 0) AS only_rebuilt,
       coalesce(se.n, 0) = coalesce(sr.n, 0)
         AND coalesce((se.t IS NULL AND sr.t IS NULL) OR abs(se.t - sr.t) <= 1e-6, false)
         AND coalesce(only_ex.n, 0) = 0 AND coalesce(only_rb.n, 0) = 0 AS equivalent
FROM days d LEFT JOIN se USING (date_utc) LEFT JOIN sr USING (date_utc)
LEFT JOIN only_ex USING (date_utc) LEFT JOIN only_rb USING (date_utc)
"""


def land_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every accepted run as a snapshot next to the committed ones;
    one report row per new snapshot."""
    inputs = Inputs(spark, tables_dir)
    finals = ingest.final_attempts(inputs.responses)
    root = fresh_dir(spark, "landing")
    new_rows = materialize(ingest.flatten(finals), spark, "new-snapshots")
    return landing.land(spark, new_rows, inputs.committed, root)


def ingest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-day ingest of the recorded fetch attempts; returns the published
    raw rows of the feed-days it touched."""
    inputs = Inputs(spark, tables_dir)
    root = fresh_dir(spark, "warehouse")
    return pipeline.ingest(spark, root, inputs.responses, inputs.committed, f"{root}/landing")


LAND_SNAPSHOTS_SQL = NEW_ROWS_CTES + """,
committed AS (SELECT * FROM landed_observations WHERE file_name NOT LIKE '%.tmp'),
new_counts AS (SELECT feed_id, partition_date, file_name, count(*) AS row_count FROM new_rows GROUP BY ALL),
old_counts AS (SELECT feed_id, partition_date, file_name, count(*) AS n FROM committed GROUP BY ALL)
SELECT c.feed_id, c.partition_date, c.file_name, c.row_count,
       coalesce(o.n = c.row_count, false) AS reused, coalesce(o.n <> c.row_count, false) AS conflict
FROM new_counts c LEFT JOIN old_counts o USING (feed_id, partition_date, file_name)
"""

INGEST_DAY_SQL = NEW_ROWS_CTES + """,
committed AS (SELECT * FROM landed_observations WHERE file_name NOT LIKE '%.tmp'),
after AS (
  SELECT * FROM committed
  UNION ALL
  SELECT * FROM new_rows n WHERE NOT EXISTS (
    SELECT 1 FROM committed c WHERE c.feed_id = n.feed_id AND c.partition_date = n.partition_date AND c.file_name = n.file_name)
),
touched AS (SELECT DISTINCT feed_id, partition_date FROM new_rows),
newest AS (SELECT a.feed_id, a.partition_date, max(a.file_name) AS file_name
           FROM after a JOIN touched t USING (feed_id, partition_date) GROUP BY ALL),
chosen AS (SELECT a.* FROM after a JOIN newest n USING (feed_id, partition_date, file_name)),
feed_locations AS (SELECT feed_id, max(k) AS locations FROM (
    SELECT feed_id, partition_date, file_name, count(DISTINCT city_id) AS k FROM after GROUP BY ALL) GROUP BY feed_id),
passing AS (
  SELECT c.feed_id, c.partition_date FROM chosen c JOIN feed_locations f USING (feed_id)
  GROUP BY c.feed_id, c.partition_date, f.locations
  HAVING count(*) = 24 * f.locations
     AND count(*) FILTER (WHERE NOT (c.hour_ts_utc >= CAST(c.partition_date AS TIMESTAMP)
                                AND c.hour_ts_utc < CAST(c.partition_date AS TIMESTAMP) + INTERVAL 1 DAY)) = 0
)
SELECT c.* FROM chosen c JOIN passing p USING (feed_id, partition_date)
"""

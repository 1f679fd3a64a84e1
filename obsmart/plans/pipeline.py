"""Pipelines that write: day ingest, reconciliation, backfill, full rebuild and bootstrap.

Every pipeline writes below a warehouse root (see ``plans.warehouse``) and is
idempotent: running it again with the same inputs leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsmart import schemas
from obsmart.session import materialize
from obsmart.operators.merge import path_exists, read_or_empty, require_same_schema, upsert_by_key
from obsmart.plans import ingest as payloads
from obsmart.plans import marts, quality, raw, raw_store, staging, warehouse
from obsmart.sources import landing
from obsmart.plans.staging import FACT_KEY

log = logging.getLogger(__name__)

FIRST_PARTITION = dt.date(2026, 2, 1)
RECONCILE_DAYS = 8


# ---------------------------------------------------------------- staging windows

def stage_window(raw_rows: DataFrame, locations: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Staged rows with date_utc in ``[first, last]``.

    The day is a function of the deduplication key, so filtering raw rows by
    the day of their hour before deduplicating is exact, and only the window's
    hours are shuffled.
    """
    in_window = raw_rows.where(F.to_date("hour_ts_utc").between(first, last))
    return staging.stage(in_window, locations)


# ---------------------------------------------------------------- the fact table

def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, schemas.FACT).select(*schemas.FACT_COLUMNS)


def write_fact_days(df: DataFrame, path: str) -> None:
    """Replace the fact days present in ``df``.

    Rows are rebalanced by day: adaptive execution gathers each day into few
    files, splits a day that is larger than the advisory partition size over
    several tasks, and merges small days, so a day holding a large share of
    the rows never lands in one task.
    """
    (
        df.select(*schemas.FACT_COLUMNS)
        .hint("rebalance", "date_utc")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date_utc")
        .parquet(path)
    )


def empty_fact_days(spark: SparkSession, path: str, days: DataFrame) -> None:
    """Leave the given days of the fact without rows.

    Replacing partitions cannot do this, since it only swaps days that have new rows.
    """
    columns = [f for f in schemas.FACT.fields if f.name != "date_utc"]
    nothing = spark.createDataFrame([], T.StructType(columns))
    held = read_fact(spark, path).join(days, "date_utc", "left_semi").select("date_utc").distinct()
    for (day,) in held.toLocalIterator():
        nothing.write.mode("overwrite").parquet(f"{path}/date_utc={day.isoformat()}")


def upsert_fact(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the fact at ``path`` by (location_id, hour_ts_utc).

    Matching hours are replaced, new hours added, every other row kept (repeated
    keys stay repeated). Only days the batch touches are rewritten. A batch
    whose column names or types differ from the fact fails before anything is
    written. Applying the same batch twice changes nothing.

    The new contents of the touched days are checkpointed to the shared folder
    before they overwrite those days, since they are computed from them.
    """
    require_same_schema(schemas.FACT, batch.schema)
    batch = materialize(batch, spark, "fact-batch")
    days = batch.select("date_utc").distinct()
    touched = read_fact(spark, path).join(days, "date_utc", "left_semi").select(*schemas.FACT_COLUMNS)
    merged = materialize(upsert_by_key(touched, batch, FACT_KEY), spark, "fact-days")
    write_fact_days(merged, path)
    return read_fact(spark, path)


def load_fact(spark: SparkSession, path: str, fact: DataFrame) -> None:
    """Write an existing fact as the starting contents of the table at ``path``."""
    write_fact_days(fact.select(*schemas.FACT_COLUMNS), path)


# ---------------------------------------------------------------- marts

def build_marts(spark: SparkSession, root: str, fact: DataFrame, locations: DataFrame, as_of: dt.date) -> DataFrame:
    """Rebuild dimensions, anomalies and the daily summary whole from ``fact``;
    returns the summary as written."""
    return build_marts_from_rows(spark, root, stored_fact_rows(spark, fact), locations, as_of)


def stored_fact_rows(spark: SparkSession, fact: DataFrame) -> DataFrame:
    """The fact reduced to one row per key, stored for the marts and checks that read it."""
    return materialize(staging.fact_rows(fact), spark, "fact-rows")


def build_marts_from_rows(spark: SparkSession, root: str, rows: DataFrame, locations: DataFrame, as_of: dt.date) -> DataFrame:
    """``build_marts`` from a fact that is already reduced to one row per key."""
    dim_location = marts.dim_location(locations)
    dim_date = marts.dim_date(spark, FIRST_PARTITION, marts.calendar_end(as_of))
    warehouse.write_table(dim_location, f"{root}/{warehouse.DIM_LOCATION}")
    warehouse.write_table(dim_date, f"{root}/{warehouse.DIM_DATE}")
    warehouse.write_table(marts.anomalies(rows), f"{root}/{warehouse.ANOMALIES}")
    flags = spark.read.schema(schemas.ANOMALIES).parquet(f"{root}/{warehouse.ANOMALIES}")
    summary = marts.daily_summary(rows, flags, dim_location, dim_date)
    warehouse.write_table(summary, f"{root}/{warehouse.SUMMARY}")
    return spark.read.parquet(f"{root}/{warehouse.SUMMARY}").select(*schemas.SUMMARY_COLUMNS)


# ---------------------------------------------------------------- reconciliation

def reconcile_window(as_of: dt.datetime, days: int = RECONCILE_DAYS, first: dt.date = FIRST_PARTITION) -> tuple[dt.date, dt.date] | None:
    """The ``days`` days before ``as_of``'s UTC date, never before ``first``."""
    today = as_of.astimezone(dt.timezone.utc).date()
    start, end = max(today - dt.timedelta(days=days), first), today - dt.timedelta(days=1)
    return (start, end) if start <= end else None


def reconcile(
    spark: SparkSession,
    root: str,
    committed_rows: DataFrame,
    locations: DataFrame,
    as_of: dt.datetime,
    days: int = RECONCILE_DAYS,
    marts_as_of: dt.date | None = None,
) -> DataFrame:
    """Re-derive the trailing days from the landing as it stood at ``as_of``,
    replace them in raw, upsert their hours into the fact and rebuild the
    marts once. Returns the whole fact."""
    window = reconcile_window(as_of, days)
    fact_path = f"{root}/{warehouse.FACT}"
    if window is None:
        return read_fact(spark, fact_path)
    first, last = window
    landed = committed_rows.where(F.col("ingested_at_utc") <= F.lit(as_of))
    window_days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    raw_store.derive_days(landed, f"{root}/{warehouse.RAW}", window_days)
    batch = stage_window(raw.raw_rows(landed), locations, first, last)
    fact = upsert_fact(spark, fact_path, batch)
    build_marts(spark, root, fact, locations, marts_as_of or as_of.date())
    return fact


# ---------------------------------------------------------------- backfill

def backfill_days(first: dt.date, last: dt.date, earliest: dt.date = FIRST_PARTITION) -> list[dt.date]:
    """Inclusive day range clipped to the first partition; a reversed range fails."""
    if last < first:
        raise ValueError(f"reversed backfill range {first} > {last}")
    start = max(first, earliest)
    return [start + dt.timedelta(days=i) for i in range((last - start).days + 1)]


def day_health(committed_rows: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Per day: whether every feed's newest snapshot is complete and inside the
    day, the rows of the day's newest snapshots and a digest of their names. A day without a committed
    snapshot is unhealthy with 0 rows."""
    spark = committed_rows.sparkSession
    of_days = committed_rows.where(F.col("partition_date").isin(list(days)))
    health = raw.expected_rows(raw.raw_rows(of_days), raw.feed_locations(committed_rows))
    good = (F.col("actual_rows") == F.col("expected_rows")) & (F.col("rows_outside") == 0)
    per_day = health.groupBy("partition_date").agg(
        F.sum("actual_rows").alias("row_count"), F.bool_and(F.coalesce(good, F.lit(False))).alias("healthy"),
        F.sum(F.xxhash64("feed_id", "file_name").cast("decimal(38,0)")).cast("string").alias("snapshots"),
    )
    wanted = spark.createDataFrame([(d,) for d in days], "partition_date date")
    return wanted.join(per_day, "partition_date", "left").select(
        "partition_date",
        F.coalesce("healthy", F.lit(False)).alias("healthy"),
        F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"),
        "snapshots",
    )


def backfill_status(health: DataFrame) -> DataFrame:
    """ok before the first unhealthy day, failed for it, not_run after."""
    first_fail = health.where(~F.col("healthy")).agg(F.min("partition_date")).first()[0]
    d = F.col("partition_date")
    if first_fail is None:
        status = F.lit("ok")
    else:
        status = F.when(d < F.lit(first_fail), "ok").when(d == F.lit(first_fail), "failed").otherwise("not_run")
    return health.select(
        "partition_date",
        status.alias("status"),
        F.when(status != "not_run", F.col("row_count")).alias("row_count"),
    )


def progress_path(root: str, first: dt.date, last: dt.date) -> str:
    return f"{root}/_progress/backfill_{first.isoformat()}_{last.isoformat()}"


def backfill(
    spark: SparkSession,
    root: str,
    committed_rows: DataFrame,
    locations: DataFrame,
    first: dt.date,
    last: dt.date,
    after_day: Callable[[dt.date], None] | None = None,
    marts_as_of: dt.date | None = None,
) -> DataFrame:
    """Backfill ``[first, last]`` from the landing, in day order, stopping at the
    first failing day.

    Each finished day is recorded with its snapshots in a progress table after its
    raw partition is published, so a stopped run restarts where it left off. A
    finished day is derived again only when newer snapshots have revised it.
    ``after_day`` is called with each day just recorded; what it raises stops the
    run. When every day has passed, the fact and marts are built once. Returns the
    per-day status.
    """
    days = backfill_days(first, last)
    health = materialize(day_health(committed_rows, days), spark, "day-health")
    status = backfill_status(health)
    snapshots = {r["partition_date"]: r["snapshots"] for r in health.collect()}
    progress = progress_path(root, first, last)
    recorded = "partition_date date, snapshots string"
    done = {tuple(r) for r in read_or_empty(spark, progress, recorded).collect()}
    ok_days = [r[0] for r in status.where("status = 'ok'").orderBy("partition_date").collect()]
    raw_path = f"{root}/{warehouse.RAW}"
    for day in ok_days:
        if (day, snapshots[day]) in done:
            continue
        raw_store.replace_day(committed_rows, raw_path, day)
        spark.createDataFrame([(day, snapshots[day])], recorded).write.mode("append").parquet(progress)
        if after_day:
            after_day(day)
    if len(ok_days) == len(days):
        raw_rows = raw_store.read_raw(spark, raw_path).where(F.col("partition_date").isin(days))
        batch = staging.stage(raw_rows, locations)
        fact = upsert_fact(spark, f"{root}/{warehouse.FACT}", batch)
        build_marts(spark, root, fact, locations, marts_as_of or days[-1])
    return status


# ---------------------------------------------------------------- full rebuild

def full_rebuild(
    spark: SparkSession,
    root: str,
    committed_rows: DataFrame,
    locations: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Rebuild every table from the landing alone: raw, a fresh fact from the
    staged rows, anomalies and the daily summary, then run the check suite.

    The tables are built as candidates in a folder of their own. They replace the
    published ones below ``root`` only if every check passes; the results are
    written to ``checks/results`` in any case. Returns the candidate summary.
    """
    published, root = root, f"{root}/_candidates/{uuid.uuid4().hex}"
    raw_path = f"{root}/{warehouse.RAW}"
    raw_store.derive_days(committed_rows, raw_path)
    raw_rows = raw_store.read_raw(spark, raw_path)
    staged = staging.stage(raw_rows, locations)
    fact_path = f"{root}/{warehouse.FACT}"
    write_fresh_fact(staged, fact_path)
    fact = read_fact(spark, fact_path)
    rows = stored_fact_rows(spark, fact)
    summary = build_marts_from_rows(spark, root, rows, locations, as_of)
    flags = spark.read.schema(schemas.ANOMALIES).parquet(f"{root}/{warehouse.ANOMALIES}")
    checks = quality.standard_checks(
        locations, committed_rows, fact, raw_rows, fact, summary, flags,
        FIRST_PARTITION, marts.calendar_end(as_of) - dt.timedelta(days=1), deduplicated_fact=rows,
    )
    results = quality.run_suite(spark, checks)
    results_path = f"{published}/checks/results"
    warehouse.write_table(results, results_path)
    try:
        quality.gate(spark.read.parquet(results_path))
    except quality.CheckFailed as failed:
        log.warning("candidates in %s are not published: %s", root, failed)
    else:
        warehouse.publish_tables(spark, root, published)
    return summary


def write_fresh_fact(staged: DataFrame, fact_path: str) -> None:
    """Write a fresh fact: every day of ``staged``, and nothing else."""
    (
        staged.select(*schemas.FACT_COLUMNS)
        .hint("rebalance", "date_utc")
        .write.mode("overwrite")
        .partitionBy("date_utc")
        .parquet(fact_path)
    )


# ---------------------------------------------------------------- bootstrap

def bootstrap(spark: SparkSession, root: str, locations: DataFrame, as_of: dt.date) -> DataFrame:
    """Make an empty warehouse queryable: empty raw and fact tables with their
    fixed schemas (kept when present) and freshly built dimensions. Safe to
    repeat. Returns (table_name, row_count) per table."""
    for rel, schema, parts in ((warehouse.RAW, schemas.LANDED, ["partition_date"]), (warehouse.FACT, schemas.FACT, ["date_utc"])):
        path = f"{root}/{rel}"
        if not path_exists(spark, path):
            spark.createDataFrame([], schema).write.partitionBy(*parts).parquet(path)
    warehouse.write_table(marts.dim_location(locations), f"{root}/{warehouse.DIM_LOCATION}")
    warehouse.write_table(marts.dim_date(spark, FIRST_PARTITION, marts.calendar_end(as_of)), f"{root}/{warehouse.DIM_DATE}")
    counts = [
        ("raw", raw_store.read_raw(spark, f"{root}/{warehouse.RAW}")),
        ("hourly_fact", read_fact(spark, f"{root}/{warehouse.FACT}")),
        ("dim_location", spark.read.parquet(f"{root}/{warehouse.DIM_LOCATION}")),
        ("dim_date", spark.read.parquet(f"{root}/{warehouse.DIM_DATE}")),
    ]
    out = None
    for name, df in counts:
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


# ---------------------------------------------------------------- day ingest

def ingest(
    spark: SparkSession,
    root: str,
    responses: DataFrame,
    existing_landing: DataFrame,
    landing_root: str,
) -> DataFrame:
    """Ingest fetch attempts: quarantine rejected runs, land accepted runs as
    snapshots, derive raw for the touched feed-days that pass their checks,
    profile them and record the failed checks. Returns the published raw rows
    of the touched feed-days.

    ``existing_landing`` holds the committed snapshots landed elsewhere; new
    snapshots go below ``landing_root``, and those already there are reused. A feed-day is published only when its
    newest snapshot has 24 rows per location of its feed and every hour inside
    its day; otherwise its raw stays as it was.
    """
    finals = payloads.final_attempts(responses)
    checked = materialize(payloads.with_payload_rule(finals), spark, "checked-runs")
    warehouse.write_table(payloads.quarantine(checked), f"{root}/quarantine/rejected_runs")
    new_rows = materialize(payloads.flatten(checked), spark, "new-snapshots")
    plan = landing.land(spark, new_rows, existing_landing, landing_root, strict=False)
    warehouse.write_table(plan, f"{root}/landing_report")
    after = existing_landing.unionByName(landing.read_landing(spark, landing_root))
    touched = new_rows.select(*raw.FEED_DAY).distinct()
    touched_feeds = touched.select("feed_id").distinct()
    candidates = raw.raw_rows(after.join(touched, raw.FEED_DAY, "left_semi"))
    health = raw.expected_rows(candidates, raw.feed_locations(after.join(touched_feeds, "feed_id", "left_semi")))
    passing = (F.col("actual_rows") == F.col("expected_rows")) & (F.col("rows_outside") == 0)
    health = materialize(health.withColumn("passed", F.coalesce(passing, F.lit(False))), spark, "feed-day-health")
    warehouse.write_table(health.where(~F.col("passed")), f"{root}/checks/ingest_failures")
    publishable = candidates.join(health.where("passed").select(*raw.FEED_DAY), raw.FEED_DAY, "left_semi")
    raw_path = f"{root}/{warehouse.RAW}"
    raw_store.publish_feed_days(publishable, raw_path)
    published = raw_store.read_raw(spark, raw_path).join(touched, raw.FEED_DAY, "left_semi")
    profile = raw.ingest_profile(published, publishable)
    warehouse.write_table(profile, f"{root}/profiles/ingest_profile")
    return published


# ---------------------------------------------------------------- rebuild equivalence

def rebuild_equivalence(existing: DataFrame, rebuilt: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per day in either table: row counts, temperature sums and the rows only
    one side holds (multisets over every column but ingested_at_utc)."""
    cols = [c for c in schemas.FACT_COLUMNS if c != "ingested_at_utc"]
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    sides = existing.select(*cols, one.alias("_existing"), zero.alias("_rebuilt")).unionByName(
        rebuilt.select(*cols, zero.alias("_existing"), one.alias("_rebuilt"))
    )
    old, new, temperature = F.col("_existing"), F.col("_rebuilt"), F.col("temperature_c")
    out = (
        sides.groupBy(*cols)
        .agg(F.sum(old).alias("_existing"), F.sum(new).alias("_rebuilt"))
        .groupBy("date_utc")
        .agg(
            F.sum(old).alias("rows_existing"),
            F.sum(new).alias("rows_rebuilt"),
            F.sum(F.when(old > 0, temperature * old)).alias("temp_sum_existing"),
            F.sum(F.when(new > 0, temperature * new)).alias("temp_sum_rebuilt"),
            F.sum(F.greatest(old - new, zero)).alias("only_existing"),
            F.sum(F.greatest(new - old, zero)).alias("only_rebuilt"),
        )
    )
    sums_close = (
        (F.col("temp_sum_existing").isNull() & F.col("temp_sum_rebuilt").isNull())
        | (F.abs(F.col("temp_sum_existing") - F.col("temp_sum_rebuilt")) <= F.lit(tolerance))
    )
    equivalent = (
        (F.col("rows_existing") == F.col("rows_rebuilt"))
        & F.coalesce(sums_close, F.lit(False))
        & (F.col("only_existing") == 0)
        & (F.col("only_rebuilt") == 0)
    )
    return out.withColumn("equivalent", equivalent)

"""Backfill of the last days from the archive, each feed on its own.

A feed's days are taken in order up to its first failure; what follows isn't run,
while other feeds go on. The frontier of every feed is worked out in one pass over
all feeds and days, so there is no loop over days, and only what lies within it is
landed and published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsmart.plans import ingest, pipeline, raw, raw_store, staging, warehouse
from obsmart.plans.raw import FEED_DAY, SNAPSHOT
from obsmart.session import materialize
from obsmart.sources import landing

OK, FAILED, NOT_RUN = "ok", "failed", "not_run"


def last_days(today: dt.date, count: int) -> tuple[dt.date, dt.date]:
    """The first and last of the ``count`` days that end yesterday."""
    if count < 1:
        raise ValueError(f"a backfill needs at least one day, not {count}")
    return today - dt.timedelta(days=count), today - dt.timedelta(days=1)


def accepted_days(requests: DataFrame, checked: DataFrame) -> DataFrame:
    """Per requested feed-day, whether every request was sent and accepted."""
    good = checked.where((F.col("status_code") == 200) & F.col("rule").isNull()).select("run_id", F.lit(True).alias("good"))
    per_request = requests.select("run_id", *FEED_DAY).join(good, "run_id", "left")
    return per_request.groupBy(*FEED_DAY).agg(F.bool_and(F.coalesce("good", F.lit(False))).alias("accepted"))


def feed_frontiers(accepted: DataFrame, health: DataFrame, new_sizes: DataFrame, feed_sizes: DataFrame) -> DataFrame:
    """The status of every requested feed-day, and ``row_count`` of the ok ones.

    A day is complete with 24 rows for each of the feed's locations; their number is
    the greatest of any snapshot landed until then, so ``new_sizes``, the
    locations of new snapshots, count from their own day on.
    """
    in_order = Window.partitionBy("feed_id").orderBy("partition_date")
    days = (
        accepted.join(health, FEED_DAY, "left")
        .join(new_sizes.withColumnRenamed("locations", "new_locations"), FEED_DAY, "left")
        .join(feed_sizes, "feed_id", "left")
        .withColumn("expected", 24 * F.greatest("locations", F.max("new_locations").over(in_order)))
    )
    healthy = (F.col("actual_rows") == F.col("expected")) & (F.col("rows_outside") == 0)
    passed = F.col("accepted") & F.coalesce(healthy, F.lit(False))
    first_failure = F.min(F.when(~F.col("passed"), F.col("partition_date"))).over(Window.partitionBy("feed_id"))
    day = F.col("partition_date")
    status = (
        F.when(F.col("first_failure").isNull() | (day < F.col("first_failure")), OK)
        .when(day == F.col("first_failure"), FAILED)
        .otherwise(NOT_RUN)
    )
    return (
        days.withColumn("passed", passed)
        .withColumn("first_failure", first_failure)
        .select(*FEED_DAY, status.alias("status"), F.when(status == OK, F.col("actual_rows")).alias("row_count"))
    )


def backfill_feeds(
    spark: SparkSession,
    root: str,
    requests: DataFrame,
    responses: DataFrame,
    committed_rows: DataFrame,
    locations: DataFrame,
    marts_as_of: dt.date,
) -> DataFrame:
    """Backfill the days of ``requests`` from their ``responses``; return the status of each feed-day.

    Accepted requests land as snapshots below ``landing`` beside ``committed_rows``,
    rejected ones go to ``quarantine`` with the reason, and raw takes each ok day as
    one unit. In the end the feeds without a failure are loaded into the fact and
    the marts are built once. Running again changes nothing, unless the archive has
    revised its values; then newer snapshots take their place. ``responses`` should
    be stored, so that a request isn't sent twice.
    """
    landing_root = f"{root}/landing"
    checked = materialize(ingest.with_payload_rule(ingest.final_attempts(responses)), spark, "checked-runs")
    new_rows = materialize(ingest.flatten(checked), spark, "new-snapshots")
    landed = committed_rows.unionByName(landing.read_landing(spark, landing_root))
    accepted = accepted_days(requests, checked)
    of_days = landed.join(accepted.select(*FEED_DAY), FEED_DAY, "left_semi")
    unknown = new_rows.join(of_days.select(*SNAPSHOT).distinct(), SNAPSHOT, "left_anti")
    candidates = materialize(raw.raw_rows(of_days.unionByName(unknown)), spark, "candidate-days")
    new_sizes = unknown.groupBy(*SNAPSHOT).agg(F.count_distinct("city_id").alias("locations"))
    new_sizes = new_sizes.groupBy(*FEED_DAY).agg(F.max("locations").alias("locations"))
    feed_sizes = raw.feed_locations(landed.join(accepted.select("feed_id").distinct(), "feed_id", "left_semi"))
    status = materialize(
        feed_frontiers(accepted, raw.feed_day_health(candidates), new_sizes, feed_sizes), spark, "feed-day-status"
    )

    run_days = status.where(F.col("status") != NOT_RUN).select(*FEED_DAY)
    report = landing.land(spark, new_rows.join(run_days, FEED_DAY, "left_semi"), committed_rows, landing_root, strict=False)
    warehouse.write_table(report, f"{root}/landing_report")
    rejected = ingest.quarantine(checked).join(run_days, FEED_DAY, "left_semi")
    warehouse.write_table(rejected, f"{root}/quarantine/rejected_runs")
    ok_days = status.where(F.col("status") == OK).select(*FEED_DAY)
    raw_store.publish_feed_days(candidates.join(ok_days, FEED_DAY, "left_semi"), f"{root}/{warehouse.RAW}")

    stopped = status.where(F.col("status") == FAILED).select("feed_id")
    whole = candidates.join(ok_days, FEED_DAY, "left_semi").join(stopped, "feed_id", "left_anti")
    fact = pipeline.upsert_fact(spark, f"{root}/{warehouse.FACT}", staging.stage(whole, locations))
    pipeline.build_marts(spark, root, fact, locations, marts_as_of)
    return status

"""Loads behind the blocking checks: only feed-days that pass them reach the fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.plans import pipeline, raw, staging, warehouse
from obsmart.session import materialize

HELD_BACK = "checks/held_back"


def with_failed_checks(health: DataFrame) -> DataFrame:
    """Feed-days, from ``raw.expected_rows``, with the names of the checks that they fail."""
    wrong_count = ~F.col("actual_rows").eqNullSafe(F.col("expected_rows"))
    out_of_bounds = (F.col("rows_outside") > 0) | (F.col("actual_rows") == 0)
    failed = F.array(F.when(wrong_count, F.lit("check_row_count")), F.when(out_of_bounds, F.lit("check_partition_bounds")))
    return health.withColumn("failed_checks", F.array_compact(failed))


def load_verified(
    spark: SparkSession,
    root: str,
    committed_rows: DataFrame,
    feed_sizes: DataFrame,
    locations: DataFrame,
    marts_as_of: dt.date,
) -> DataFrame:
    """Load the landed days that pass their checks into the fact and rebuild the marts; return the whole fact.

    A feed-day that fails is held back whole and reported in ``checks/held_back``
    with the checks it failed; its snapshots stay in the landing. Of an hour that
    several feeds deliver, the newest verified row counts; an hour found only in
    held-back feed-days keeps the rows that the fact has. Loading again changes nothing.
    """
    raw_rows = raw.raw_rows(committed_rows)
    health = materialize(with_failed_checks(raw.expected_rows(raw_rows, feed_sizes)), spark, "feed-day-checks")
    passes = F.size("failed_checks") == 0
    warehouse.write_table(health.where(~passes), f"{root}/{HELD_BACK}")
    verified = raw_rows.join(health.where(passes).select(*raw.FEED_DAY), raw.FEED_DAY, "left_semi")
    fact = pipeline.upsert_fact(spark, f"{root}/{warehouse.FACT}", staging.stage(verified, locations))
    pipeline.build_marts(spark, root, fact, locations, marts_as_of)
    return fact

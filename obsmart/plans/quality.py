"""Data-quality checks of every layer. Each check returns its violating rows;
an empty result passes. ``run_suite`` runs them together and ``gate`` stops a
build on any failure."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart import schemas
from obsmart.operators import checks
from obsmart.plans import raw

FACT_REQUIRED = ["location_id", "hour_ts_utc", "date_utc", "ingested_at_utc"]
NULL_RATE_LIMIT = 0.05
WARN_AFTER_HOURS = 36.0
FAIL_AFTER_HOURS = 48.0


class CheckFailed(RuntimeError):
    """Raised by ``gate`` when any check of a suite found violations."""


def fact_not_null(fact: DataFrame) -> DataFrame:
    return checks.null_violations(fact, FACT_REQUIRED, ["location_id", "hour_ts_utc"])


def fact_unique(fact: DataFrame) -> DataFrame:
    return checks.duplicate_keys(fact, ["location_id", "hour_ts_utc"])


def staged_ranges(staged: DataFrame) -> DataFrame:
    return checks.range_violations(staged, schemas.STAGED_RANGES, ["location_id", "hour_ts_utc"])


def staged_codes(staged: DataFrame) -> DataFrame:
    return checks.value_violations(staged, "weather_code", schemas.ACCEPTED_WEATHER_CODES).select(
        "location_id", "hour_ts_utc", "weather_code"
    )


def fact_relationships(fact: DataFrame, locations: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Fact rows whose location is not listed or whose day is outside the calendar."""
    unknown = checks.orphan_rows(fact, locations, ["location_id"], ["city_id"]).select(
        F.lit("location").alias("relation"), "location_id", "hour_ts_utc", "date_utc"
    )
    outside = fact.where(F.col("date_utc").isNotNull() & ~F.col("date_utc").between(first_day, last_day)).select(
        F.lit("date").alias("relation"), "location_id", "hour_ts_utc", "date_utc"
    )
    return unknown.unionByName(outside)


def summary_complete_days(summary: DataFrame) -> DataFrame:
    return checks.expression_violations(summary, F.col("hours_observed") == 24).select(
        "location_id", "date_utc", "hours_observed"
    )


def summary_orderings(summary: DataFrame) -> DataFrame:
    c = F.col
    out_of_order = (
        (c("temp_c_min") > c("temp_c_max"))
        | (c("pressure_msl_hpa_min") > c("pressure_msl_hpa_max"))
        | (c("humidity_pct_min") > c("humidity_pct_max"))
        | (c("wind_kmh_avg") > c("wind_kmh_max"))
    )
    return summary.where(F.coalesce(out_of_order, F.lit(False))).select("location_id", "date_utc")


def anomaly_hours_in_fact(flags: DataFrame, fact: DataFrame) -> DataFrame:
    return flags.join(fact.select("location_id", "hour_ts_utc"), ["location_id", "hour_ts_utc"], "left_anti").select(
        "location_id", "hour_ts_utc", "variable"
    )


def null_rates(fact_rows: DataFrame) -> DataFrame:
    """Location-days where a measure is null in more than 5 % of the rows."""
    rates = fact_rows.groupBy("location_id", "date_utc").agg(
        *[F.avg(F.col(m).isNull().cast("double")).alias(m) for m in schemas.NULL_RATE_MEASURES]
    )
    long_rates = rates.unpivot(["location_id", "date_utc"], schemas.NULL_RATE_MEASURES, "column_name", "null_rate")
    return long_rates.where(F.col("null_rate") > NULL_RATE_LIMIT)


def raw_row_counts(raw_rows: DataFrame, feed_sizes: DataFrame) -> DataFrame:
    health = raw.expected_rows(raw_rows, feed_sizes)
    return health.where(~F.col("actual_rows").eqNullSafe(F.col("expected_rows"))).select(
        "feed_id", "partition_date", "expected_rows", "actual_rows"
    )


def raw_partition_bounds(raw_rows: DataFrame) -> DataFrame:
    health = raw.feed_day_health(raw_rows)
    return health.where((F.col("rows_outside") > 0) | (F.col("actual_rows") == 0)).select(
        "feed_id", "partition_date", "rows_outside", "first_hour", "last_hour"
    )


def freshness(committed_rows: DataFrame, as_of: dt.datetime, group: str = "feed_id") -> DataFrame:
    """Age of each group's last load against ``as_of``: ok, warn after 36 h, fail after 48 h."""
    last = committed_rows.groupBy(group).agg(F.max("ingested_at_utc").alias("last_load"))
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("last_load")).cast("double") / F.lit(3.6e9)
    return last.select(
        group,
        "last_load",
        age.alias("age_hours"),
    ).withColumn(
        "status",
        F.when(F.col("age_hours") > FAIL_AFTER_HOURS, "fail")
        .when(F.col("age_hours") > WARN_AFTER_HOURS, "warn")
        .otherwise("ok"),
    )


def run_suite(spark: SparkSession, named_checks: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Count every check's violations in one job: (check_name, table_name, failures, passed).

    The violations of all checks are tagged and unioned, so one action counts
    them; checks without violations still get a row.
    """
    catalog = spark.createDataFrame(
        [(n, t, i) for i, (n, t, _) in enumerate(named_checks)], "check_name string, table_name string, _order int"
    )
    tagged = [df.select(F.lit(n).alias("check_name")) for n, _, df in named_checks]
    union = tagged[0]
    for df in tagged[1:]:
        union = union.unionByName(df)
    counts = union.groupBy("check_name").agg(F.count(F.lit(1)).alias("failures"))
    return (
        catalog.join(counts, "check_name", "left")
        .select(
            "check_name",
            "table_name",
            F.coalesce(F.col("failures"), F.lit(0).cast("bigint")).alias("failures"),
            "_order",
        )
        .withColumn("passed", F.col("failures") == 0)
        .orderBy("_order")
        .drop("_order")
    )


def counted_suite(spark: SparkSession, named_checks: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """``run_suite`` evaluated now; the result is a small frame of one row per check."""
    results = run_suite(spark, named_checks)
    return spark.createDataFrame(results.collect(), results.schema)


def gate(results: DataFrame) -> DataFrame:
    """Raise CheckFailed when any check failed; otherwise return the collected results."""
    rows = results.collect()
    failed = [r["check_name"] for r in rows if not r["passed"]]
    if failed:
        raise CheckFailed("checks failed: " + ", ".join(failed))
    return results



def standard_checks(
    locations: DataFrame,
    committed_rows: DataFrame,
    staged: DataFrame,
    raw_rows: DataFrame,
    fact: DataFrame,
    summary: DataFrame,
    flags: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    deduplicated_fact: DataFrame | None = None,
) -> list[tuple[str, str, DataFrame]]:
    """The configured checks of every layer as (check_name, table_name, violations).

    ``deduplicated_fact`` is the fact reduced to one row per key, when already built.
    """
    from obsmart.plans.staging import fact_rows

    rows = fact_rows(fact) if deduplicated_fact is None else deduplicated_fact
    return [
        ("check_not_null", "hourly_fact", fact_not_null(fact)),
        ("check_unique", "hourly_fact", fact_unique(fact)),
        ("check_relationships", "hourly_fact", fact_relationships(fact, locations, first_day, last_day)),
        ("check_null_rates", "hourly_fact", null_rates(rows)),
        ("check_range", "staged", staged_ranges(staged)),
        ("check_values", "staged", staged_codes(staged)),
        ("check_row_count", "raw", raw_row_counts(raw_rows, raw.feed_locations(committed_rows))),
        ("check_partition_bounds", "raw", raw_partition_bounds(raw_rows)),
        ("check_expression", "daily_summary", summary_complete_days(summary)),
        ("check_orderings", "daily_summary", summary_orderings(summary)),
        ("check_anomaly_hours", "anomalies", anomaly_hours_in_fact(flags, fact)),
    ]

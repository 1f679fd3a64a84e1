"""Marts kept up to date by day: what a load of revised hours changes, and only that.

A revised hour is a comparable of the same hour of day over the next 30 days, so
a load of day D can raise, withdraw or rescore flags up to day D + 30. The update
scores those days of the loaded locations alone, from the hours that their
baselines reach back to, and publishes fact, anomalies and daily summary together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsmart import schemas
from obsmart.operators.day_sets import newest_version, read_days, replace_days
from obsmart.operators.merge import upsert_by_key
from obsmart.plans import marts, staging
from obsmart.session import materialize

FACT, ANOMALIES, SUMMARY = "fact", "anomalies", "daily_summary"
SUMMARY_SCHEMA = T.StructType([
    T.StructField(c, {"location_id": T.StringType(), "date_utc": T.DateType(), "dominant_weather_code": T.IntegerType(),
                      "hours_observed": T.LongType(), "anomaly_count": T.LongType()}.get(c, T.DoubleType()))
    for c in schemas.SUMMARY_COLUMNS
])
FLAG_KEY = ["location_id", "hour_ts_utc", "variable"]
DAY_KEY = ["location_id", "date_utc"]
#: Differences up to this size come from the order in which values are summed.
TOLERANCE = 1e-6


def spread_days(days: DataFrame, before: int, after: int) -> DataFrame:
    """The location-days from ``before`` days earlier to ``after`` days later than those of ``days``."""
    day = F.col("date_utc")
    near = F.sequence(F.date_sub(day, before), F.date_add(day, after))
    return days.select("location_id", F.explode(near).alias("date_utc")).distinct()


def _with_day(flags: DataFrame) -> DataFrame:
    return flags.withColumn("date_utc", F.to_date("hour_ts_utc"))


def _all_marts(fact: DataFrame, dim_location: DataFrame, dim_date: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = materialize(staging.fact_rows(fact), name="fact-rows")
    flags = materialize(marts.anomalies(rows), name="flags")
    return flags, marts.daily_summary(rows, flags, dim_location, dim_date)


def build(spark: SparkSession, root: str, fact: DataFrame, dim_location: DataFrame, dim_date: DataFrame) -> int:
    """Publish ``fact`` and its marts, built whole, as the next version."""
    flags, summary = _all_marts(fact, dim_location, dim_date)
    tables = {FACT: fact, ANOMALIES: _with_day(flags), SUMMARY: summary}
    after = newest_version(spark, root)
    old = {FACT: schemas.FACT, ANOMALIES: schemas.ANOMALIES, SUMMARY: SUMMARY_SCHEMA}
    changes = {}
    for name, rows in tables.items():
        before = read_days(spark, root, name, old[name], after)
        # The days of the new rows are found in what is written; only the old ones are needed here.
        changes[name] = (rows, (_with_day(before) if name == ANOMALIES else before).select("date_utc"))
    return replace_days(spark, root, changes, after)


def revise(spark: SparkSession, root: str, batch: DataFrame, dim_location: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Merge ``batch``, staged hours, into the fact and update the marts for the days that
    it can change; return every flag that was raised, withdrawn or rescored.

    The tables equal those of a whole build from the new fact, and appear together.
    Loading the same batch again changes no row.
    """
    version = newest_version(spark, root)
    batch = materialize(batch.select(*schemas.FACT_COLUMNS), spark, "revised-hours")
    loaded = batch.select(*DAY_KEY).distinct()
    affected = materialize(spread_days(loaded, 0, marts.LOOKBACK_DAYS), spark, "affected-days")
    reached = spread_days(loaded, marts.LOOKBACK_DAYS, marts.LOOKBACK_DAYS)
    affected_dates = affected.select("date_utc").distinct()

    fact = read_days(spark, root, FACT, schemas.FACT, version)
    loaded_dates = loaded.select("date_utc").distinct()
    new_days = materialize(
        upsert_by_key(fact.join(loaded_dates, "date_utc", "left_semi").select(*schemas.FACT_COLUMNS), batch, staging.FACT_KEY),
        spark, "fact-days",
    )
    new_fact = fact.join(loaded_dates, "date_utc", "left_anti").select(*schemas.FACT_COLUMNS).unionByName(new_days)
    rows_before = staging.fact_rows(fact.join(affected, DAY_KEY, "left_semi"))
    rows_after = materialize(staging.fact_rows(new_fact.join(reached, DAY_KEY, "left_semi")), spark, "reached-hours")

    flags = _with_day(read_days(spark, root, ANOMALIES, schemas.ANOMALIES, version))
    flags_before = flags.join(affected, DAY_KEY, "left_semi")
    flags_after = materialize(_with_day(marts.anomalies(rows_after)).join(affected, DAY_KEY, "left_semi"), spark, "revised-flags")
    summary = read_days(spark, root, SUMMARY, SUMMARY_SCHEMA, version)
    of_days = rows_after.join(affected, DAY_KEY, "left_semi")
    new_summary = marts.daily_summary(of_days, flags_after.drop("date_utc"), dim_location, dim_date)

    def with_others(old: DataFrame, new: DataFrame) -> DataFrame:
        others = old.join(affected_dates, "date_utc", "left_semi").join(affected, DAY_KEY, "left_anti")
        return others.unionByName(new)

    report = materialize(
        flag_changes(flags_before, flags_after, rows_before, of_days), spark, "flag-changes"
    )
    replace_days(
        spark, root,
        {
            FACT: (new_days, loaded_dates),
            ANOMALIES: (with_others(flags, flags_after), affected_dates),
            SUMMARY: (with_others(summary, new_summary), affected_dates),
        },
        after=version,
    )
    return report


def flag_changes(flags_before: DataFrame, flags_after: DataFrame, rows_before: DataFrame, rows_after: DataFrame) -> DataFrame:
    """Every flag that differs, with the values of its hour and its z-scores before and after.

    ``rows_before`` and ``rows_after`` are the fact's hours, one per location and hour.
    """
    scores = ["observed_value", "baseline_mean", "baseline_std", "comparable_obs_count", "z_score"]

    def side(flags: DataFrame, name: str) -> DataFrame:
        return flags.select(*FLAG_KEY, F.struct(*scores).alias(name))

    old, new = F.col("old"), F.col("new")
    moved = old["comparable_obs_count"] != new["comparable_obs_count"]
    for score in scores[:3]:
        moved = moved | (F.abs(old[score] - new[score]) > TOLERANCE)
    change = F.when(old.isNull(), "raised").when(new.isNull(), "withdrawn").when(moved, "rescored")
    changed = side(flags_before, "old").join(side(flags_after, "new"), FLAG_KEY, "full").withColumn("change", change)
    changed = changed.where("change IS NOT NULL")
    hours = [marts.long_measures(rows).withColumnRenamed("value", name) for rows, name in
             ((rows_before, "observed_before"), (rows_after, "observed_after"))]
    return (
        changed.join(hours[0], FLAG_KEY, "left")
        .join(hours[1], FLAG_KEY, "left")
        .select(*FLAG_KEY, "change", "observed_before", "observed_after",
                old["z_score"].alias("z_before"), new["z_score"].alias("z_after"))
    )

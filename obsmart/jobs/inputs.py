"""The derived frames shared by the jobs, built lazily once per job."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.plans import marts, raw, staging
from obsmart.session import use_utc
from obsmart.sources import tables

# The calendar runs from the first partition day to a week past this day.
CALENDAR_AS_OF = dt.date(2026, 12, 31)


class Inputs:
    """Input tables of one warehouse folder and the frames derived from them."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        use_utc(spark)
        self.spark = spark
        self.tables_dir = tables_dir

    @cached_property
    def locations(self) -> DataFrame:
        return tables.locations(self.spark, self.tables_dir)

    @cached_property
    def responses(self) -> DataFrame:
        return tables.responses(self.spark, self.tables_dir)

    @cached_property
    def requests(self) -> DataFrame:
        return tables.requests(self.spark, self.tables_dir)

    @cached_property
    def landed(self) -> DataFrame:
        return tables.landed(self.spark, self.tables_dir)

    @cached_property
    def committed(self) -> DataFrame:
        return tables.committed(self.landed)

    @cached_property
    def raw(self) -> DataFrame:
        return raw.raw_rows(self.committed)

    @cached_property
    def staged(self) -> DataFrame:
        return staging.stage(self.raw, self.locations)

    @cached_property
    def fact(self) -> DataFrame:
        return tables.fact(self.spark, self.tables_dir)

    @cached_property
    def fact_rows(self) -> DataFrame:
        return staging.fact_rows(self.fact)

    @cached_property
    def flags(self) -> DataFrame:
        return marts.anomalies(self.fact_rows)

    @cached_property
    def dim_location(self) -> DataFrame:
        return marts.dim_location(self.locations)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark, marts.CALENDAR_START, marts.calendar_end(CALENDAR_AS_OF))

    @cached_property
    def summary(self) -> DataFrame:
        return marts.daily_summary(self.fact_rows, self.flags, self.dim_location, self.dim_date)

    def summary_between(self, first: dt.date, last: dt.date) -> DataFrame:
        """The daily summary of some days, from their hours and those that their baselines reach back to."""
        start = dt.datetime.combine(first, dt.time()) - dt.timedelta(days=marts.LOOKBACK_DAYS)
        end = dt.datetime.combine(last, dt.time()) + dt.timedelta(days=1)
        hour = F.col("hour_ts_utc")
        rows = staging.fact_rows(
            self.fact.where((hour >= F.lit(start).cast("timestamp_ntz")) & (hour < F.lit(end).cast("timestamp_ntz")))
        )
        days = self.dim_date.where(F.col("date_day").between(first, last))
        return marts.daily_summary(rows, marts.anomalies(rows), self.dim_location, days)

    def register_views(self) -> list[str]:
        """Register the input tables and the derived frames as temporary views,
        so the warehouse can also be queried with ``spark.sql``."""
        frames = {
            "weather_locations": self.locations,
            "api_responses": self.responses,
            "landed_observations": self.landed,
            "hourly_fact": self.fact,
            "raw_observations": self.raw,
            "stg_hourly_observations": self.staged,
            "fact_rows": self.fact_rows,
            "dim_location": self.dim_location,
            "dim_date": self.dim_date,
            "weather_anomalies": self.flags,
            "daily_weather_summary": self.summary,
        }
        for name, df in frames.items():
            df.createOrReplaceTempView(name)
        return list(frames)

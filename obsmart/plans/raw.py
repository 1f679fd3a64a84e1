"""The landing and the raw table.

The landing holds immutable snapshots; a snapshot is identified by
(feed_id, partition_date, file_name). The raw table mirrors, for every feed
and day, all rows of its newest snapshot (greatest file_name, which sorts by
run start and then run id), so a row missing from the newest snapshot is
missing from raw even when an older snapshot had it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsmart import schemas
from obsmart.operators.newest import greatest_members, rows_of_greatest
from obsmart.session import materialize

FEED_DAY = ["feed_id", "partition_date"]
SNAPSHOT = ["feed_id", "partition_date", "file_name"]
#: Landed rows that one task sorts at a time when snapshots are compared.
ROWS_PER_TASK = 500_000
#: Feed-days whose newest snapshots are sent to every task as one list, of some 200 bytes each.
LISTED_FEED_DAYS = 1_000_000


def raw_rows(committed_rows: DataFrame) -> DataFrame:
    """All rows of each feed-day's newest committed snapshot; repeated rows stay."""
    return rows_of_greatest(committed_rows, FEED_DAY, "file_name")


def raw_rows_to_write(committed_rows: DataFrame) -> DataFrame:
    """``raw_rows`` for jobs that write them: the newest snapshots are found and stored first.

    Their number is then known, and rows are matched where they are read. Only
    a list of more than ``LISTED_FEED_DAYS`` is matched by shuffling all landed rows.
    """
    newest = materialize(greatest_members(committed_rows, FEED_DAY, "file_name"), name="newest-snapshots")
    if newest.count() <= LISTED_FEED_DAYS:
        newest = F.broadcast(newest)
    return committed_rows.join(newest, SNAPSHOT, "left_semi")


def raw_as_of(committed_rows: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Raw as it stood at ``as_of``: only snapshots ingested by then take part."""
    return raw_rows(committed_rows.where(F.col("ingested_at_utc") <= F.lit(as_of)))


def snapshot_sizes(committed_rows: DataFrame) -> DataFrame:
    """One row per committed snapshot: row_count, location_count, ingested_at_utc."""
    return committed_rows.groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("city_id").alias("location_count"),
        F.min("ingested_at_utc").alias("ingested_at_utc"),
    )


def newest_snapshots(committed_rows: DataFrame) -> DataFrame:
    """Per feed-day: the greatest committed file_name and the number of snapshots."""
    return committed_rows.groupBy(*FEED_DAY).agg(
        F.max("file_name").alias("file_name"),
        F.count_distinct("file_name").alias("snapshot_count"),
    )


def feed_locations(committed_rows: DataFrame) -> DataFrame:
    """Per feed: the greatest number of distinct locations in any one snapshot."""
    per_snapshot = committed_rows.groupBy(*SNAPSHOT).agg(F.count_distinct("city_id").alias("n"))
    return per_snapshot.groupBy("feed_id").agg(F.max("n").alias("locations"))


def slice_stats(raw: DataFrame) -> DataFrame:
    """Per raw feed-day: row count, first hour and last hour."""
    return raw.groupBy(*FEED_DAY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("hour_ts_utc").alias("first_hour"),
        F.max("hour_ts_utc").alias("last_hour"),
    )


def feed_day_health(raw: DataFrame) -> DataFrame:
    """Per raw feed-day: rows, rows whose hour is outside the day, first and last hour."""
    day_start = F.col("partition_date").cast("timestamp_ntz")
    inside = (F.col("hour_ts_utc") >= day_start) & (F.col("hour_ts_utc") < day_start + F.expr("INTERVAL 1 DAY"))
    return raw.groupBy(*FEED_DAY).agg(
        F.count(F.lit(1)).alias("actual_rows"),
        F.count_if(~inside).alias("rows_outside"),
        F.min("hour_ts_utc").alias("first_hour"),
        F.max("hour_ts_utc").alias("last_hour"),
        F.max("file_name").alias("file_name"),
    )


def expected_rows(raw: DataFrame, feed_sizes: DataFrame) -> DataFrame:
    """``feed_day_health`` plus expected_rows: 24 times the feed's ``locations`` in
    ``feed_sizes``, which come from ``feed_locations`` or the stored feed summary."""
    return feed_day_health(raw).join(feed_sizes, "feed_id", "left").withColumn(
        "expected_rows", (F.lit(24) * F.col("locations")).cast("bigint")
    )


def ingest_profile(raw: DataFrame, committed_rows: DataFrame) -> DataFrame:
    """Per landed feed-day: rows of its newest snapshot, rows that raw holds of it and
    nulls of each variable. The two counts differ only if writing raw failed."""
    landed = committed_rows.groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).alias("rows_landed"))
    newest = landed.groupBy(*FEED_DAY).agg(F.max(F.struct("file_name", "rows_landed")).alias("_newest"))
    derived = raw.groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("rows_derived"),
        *[F.count_if(F.col(v).isNull()).alias(f"nulls_{v}") for v in schemas.RAW_VARIABLES],
    )
    counts = ["rows_derived", *[f"nulls_{v}" for v in schemas.RAW_VARIABLES]]
    return (
        newest.select(*FEED_DAY, "_newest.*")
        .join(derived, SNAPSHOT, "left")
        .select(*SNAPSHOT, "rows_landed", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts])
    )


def replay_counts(raw: DataFrame) -> DataFrame:
    """Per raw day: feeds derived and rows derived, the replay's own report."""
    return raw.groupBy("partition_date").agg(
        F.count_distinct("feed_id").alias("feeds"),
        F.count(F.lit(1)).alias("row_count"),
    )


def missing_feed_days(committed_rows: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Feed-days of the inclusive span with no committed snapshot (a backfill plan).

    Each feed row generates its own days of the span, so the plan is sized by
    feeds times span days and never pairs rows with rows.
    """
    days = F.sequence(F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 DAY"))
    wanted = committed_rows.select("feed_id").distinct().select("feed_id", F.explode(days).alias("partition_date"))
    covered = committed_rows.select(*FEED_DAY).distinct()
    return wanted.join(covered, FEED_DAY, "left_anti")


def snapshot_revisions(committed_rows: DataFrame) -> DataFrame:
    """Values the newest snapshot of each feed-day changed from the one before it.

    Only feed-days with two or more snapshots; only keys present in both.
    Null versus a value is a change, two nulls are not.
    """
    newest_first = F.sort_array(F.collect_set("file_name"), asc=False)
    pairs = (
        committed_rows.groupBy(*FEED_DAY)
        .agg(newest_first.alias("_files"))
        .where(F.size("_files") > 1)
        .select(*FEED_DAY, F.col("_files")[0].alias("newest_file"), F.col("_files")[1].alias("previous_file"))
    )
    values = F.struct(*[F.col(v).cast("double").alias(v) for v in schemas.RAW_VARIABLES])
    keys = [*FEED_DAY, "city_id", "hour_ts_utc"]
    # Both values of a key meet in one aggregate; a row that is there twice counts once.
    both = (
        committed_rows.join(pairs, FEED_DAY)
        .groupBy(*keys, "previous_file", "newest_file")
        .agg(
            F.max(F.when(F.col("file_name") == F.col("newest_file"), values)).alias("n"),
            F.max(F.when(F.col("file_name") == F.col("previous_file"), values)).alias("p"),
        )
        .where("n IS NOT NULL AND p IS NOT NULL")
    )
    changes = F.array(
        *[
            F.when(
                ~F.col(f"n.{v}").eqNullSafe(F.col(f"p.{v}")),
                F.struct(
                    F.lit(v).alias("variable"),
                    F.col(f"p.{v}").alias("previous_value"),
                    F.col(f"n.{v}").alias("newest_value"),
                ),
            )
            for v in schemas.RAW_VARIABLES
        ]
    )
    return (
        both.select(
            *keys,
            "previous_file",
            "newest_file",
            F.explode(changes).alias("_c"),
        )
        .where(F.col("_c").isNotNull())
        .select(*keys, "_c.variable", "previous_file", "newest_file", "_c.previous_value", "_c.newest_value")
    )


def revision_profile(committed_rows: DataFrame) -> DataFrame:
    """How many values each snapshot changed from the one before it, by variable and age of the day.

    Only hours that both snapshots hold are compared. Null versus a value is a
    change without a size; weather codes have no sizes, and wind directions
    differ by the shorter way round.
    """
    variables = schemas.RAW_VARIABLES
    hour = [*FEED_DAY, "city_id", "hour_ts_utc"]
    values = F.struct(*[F.col(v).cast("double").alias(v) for v in variables])
    # Every step groups by the feed-day and more, so the rows are shuffled once, by feed-day.
    in_order = Window.partitionBy(*FEED_DAY).orderBy("file_name")
    tasks = committed_rows.count() // ROWS_PER_TASK + 1
    rows = (
        committed_rows.where("feed_id IS NOT NULL AND partition_date IS NOT NULL")
        .select(*hour, "file_name", "ingested_at_utc", values.alias("new"))
        .repartition(tasks, *FEED_DAY)
        .withColumn("_place", F.dense_rank().over(in_order))
        .withColumn("_at", F.min("ingested_at_utc").over(Window.partitionBy(*SNAPSHOT)))
        .groupBy(*hour, "_place")
        .agg(F.max("new").alias("new"), F.min("_at").alias("_at"))
    )
    of_hour = Window.partitionBy(*hour).orderBy("_place")
    pairs = (
        rows.withColumn("old", F.lag("new").over(of_hour))
        .withColumn("_before", F.lag("_place").over(of_hour))
        .where("_before = _place - 1")
        .withColumn("age_days", F.datediff(F.to_date("_at"), "partition_date"))
    )

    def profile(v: str):
        old, new = F.col(f"old.{v}"), F.col(f"new.{v}")
        changed = ~old.eqNullSafe(new)
        size = F.abs(new - old)
        if v == "wind_direction_10m":
            size = F.least(size, 360 - size)
        mean = F.lit(None).cast("double") if v == "weather_code" else F.avg(F.when(changed, size))
        return F.struct(
            F.lit(v).alias("variable"),
            F.count(F.lit(1)).alias("compared"),
            F.count_if(changed).alias("changed"),
            mean.alias("mean_change"),
        )

    profiles = pairs.groupBy("age_days").agg(F.array(*[profile(v) for v in variables]).alias("_profiles"))
    return profiles.select("age_days", F.explode("_profiles").alias("_p")).select("age_days", "_p.*")

"""Finding the newest snapshots, and writing their rows, takes work in proportion to the rows."""

import datetime as dt
import re

import pytest

from obsmart import schemas
from obsmart.plans import pipeline, raw, staging
from obsmart.session import fresh_dir

DAY = dt.date(2026, 5, 9)
LOADED = dt.datetime(2026, 5, 10, 4, 20, 0)


def landed(spark, *snapshots):
    """Landed rows made up for the test: (feed_id, file_name, hours)."""
    values = {"partition_date": DAY, "city_id": "a", "temperature_2m": 7.5, "latitude": 10.0, "longitude": 20.0,
              "ingested_at_utc": LOADED, "source_url": "http://archive.example"}
    rows = [
        tuple((values | {"feed_id": feed, "file_name": name, "hour_ts_utc": dt.datetime(2026, 5, 9, hour)}).get(c)
              for c in schemas.LANDED_COLUMNS)
        for feed, name, hours in snapshots for hour in hours
    ]
    return spark.createDataFrame(rows, schemas.LANDED)


def places(spark):
    values = {"city_id": "a", "city_name": "A", "country": "X", "latitude": 10.0, "longitude": 20.0, "timezone": "UTC", "position": 0}
    return spark.createDataFrame([tuple(values.get(f.name) for f in schemas.LOCATIONS.fields)], schemas.LOCATIONS)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def found(df):
    return sorted((r["feed_id"], r["file_name"], r["hour_ts_utc"].hour) for r in df.collect())


def test_a_task_hashes_the_rows_it_reads_to_find_the_newest_snapshots(spark):
    rows = landed(spark, (1, "1.parquet", [0, 1]), (1, "2.parquet", [0, 0]), (2, "1.parquet", [5]))
    newest = raw.raw_rows(rows)
    # The deepest aggregate is the one that reads the landed rows.
    assert re.findall(r"\w*Aggregate", plan_of(newest))[-1] == "HashAggregate"
    assert found(newest) == [(1, "2.parquet", 0), (1, "2.parquet", 0), (2, "1.parquet", 5)]


@pytest.mark.parametrize(("listed", "join"), [(10, "BroadcastHashJoin"), (1, "SortMergeJoin")])
def test_rows_to_write_are_shuffled_only_for_a_list_too_long_to_send(spark, monkeypatch, listed, join):
    monkeypatch.setattr(raw, "LISTED_FEED_DAYS", listed)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = landed(spark, (1, "1.parquet", [0, 1]), (1, "2.parquet", [0, 0]), (2, "1.parquet", [5]))
        newest = raw.raw_rows_to_write(rows)
        assert join in plan_of(newest)
        assert found(newest) == [(1, "2.parquet", 0), (1, "2.parquet", 0), (2, "1.parquet", 5)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_full_rebuild_deduplicates_its_fact_once(spark, monkeypatch):
    calls, fact_rows = [], staging.fact_rows
    monkeypatch.setattr(staging, "fact_rows", lambda fact: calls.append(1) or fact_rows(fact))
    rows = landed(spark, (1, "1.parquet", range(24)))
    summary = pipeline.full_rebuild(spark, fresh_dir(spark, "rebuild"), rows, places(spark), DAY)
    assert [r["hours_observed"] for r in summary.collect()] == [24]
    assert len(calls) == 1

"""Fetching, feed backfills, verified loads, the feed summary, retention and local
days on small tables. All replies, snapshots and readings are made up for these tests."""

import datetime as dt
import http.client
import json

import pytest
from pyspark.sql import functions as F

from obsmart import schemas
from obsmart.operators.merge import path_exists
from obsmart.plans import feeds, local_days, raw, retention, verified
from obsmart.sources import recorded, requests

UTC = dt.timezone.utc
DAY = dt.date(2026, 7, 1)
START = dt.datetime(2026, 8, 1, 5, 0, tzinfo=UTC)
PLACES = [("ulmo", 12.5, 3.25), ("vey", -40.0, 170.0)]


def body(day, ids, temperature):
    times = [f"{day}T{h:02}:00" for h in range(24)]
    series = {v: [temperature if v == "temperature_2m" else 1] * 24 for v in schemas.RAW_VARIABLES}
    entry = {"latitude": 1.0, "longitude": 2.0, "hourly_units": schemas.UNITS, "hourly": {"time": times, **series}}
    return json.dumps([entry] * len(ids))


def reply(status=200, text=None, seconds=1.0, error=None):
    return (seconds, status, error, text)


def request_row(number, feed, day, ids, *replies):
    return (number, f"{number:08d}{'a' * 24}", feed, day, ids, START + dt.timedelta(hours=number), list(replies))


@pytest.fixture(scope="module")
def places(spark):
    rows = [(i, i, "X", lat, lon, "UTC", None, n) for n, (i, lat, lon) in enumerate(PLACES)]
    return spark.createDataFrame(rows, schemas.LOCATIONS)


def fetched(spark, places, rows):
    table = spark.createDataFrame(rows, schemas.ARCHIVE_REQUESTS)
    return table, recorded.fetch(recorded.addressed(table, places, "https://a.example/v1"))


def test_calls_are_retried_until_the_archive_answers(spark, places):
    busy, slow, cut = reply(429, "busy", 2.5), reply(200, "[]", 31.0), reply(None, None, 4.0, "connection reset")
    rows = [
        request_row(1, 1, DAY, ["ulmo"], busy, slow, cut, reply(200, "[]"), reply()),
        request_row(2, 1, DAY, ["vey"], reply(400, '{"reason": "no"}'), reply()),
        request_row(3, 1, DAY, ["ulmo", "vey"], busy, busy, busy, busy, reply(200, "[]")),
        request_row(4, 1, DAY, ["ulmo", "unlisted"], reply()),
        request_row(5, 1, DAY, ["ulmo"]),
    ]
    attempts = fetched(spark, places, rows)[1].orderBy("response_id").collect()
    of_run = {n: [a for a in attempts if int(a.run_id[:8]) == n] for n in range(1, 6)}
    assert [(a.attempt, a.status_code, a.body) for a in of_run[1]] == [
        (1, 429, "busy"), (2, None, None), (3, None, None), (4, 200, "[]")]
    assert [a.error for a in of_run[1]] == [None, "no reply within 30 s", "connection reset", None]
    starts = [(a.fetched_at - of_run[1][0].fetched_at).total_seconds() for a in of_run[1]]
    assert starts == [0, 32.5, 92.5, 126.5]
    assert [a.status_code for a in of_run[2]] == [400]
    assert [a.status_code for a in of_run[3]] == [429] * 4
    assert of_run[4] == of_run[5] == []
    assert "latitude=12.5,-40.0&longitude=3.25,170.0&" in of_run[3][0].request_url.replace("=-40,", "=-40.0,")


def test_a_reply_cut_short_is_retried(spark):
    replies = iter([http.client.IncompleteRead(b"[{"), (200, "[]")])

    def transport(url, timeout):
        answer = next(replies)
        if isinstance(answer, Exception):
            raise answer
        return answer

    attempts = requests.fetch_attempts("u", transport, sleep=lambda seconds: None)
    assert [a["status_code"] for a in attempts] == [None, 200]


def snapshot(feed, day, name, cities, temperature, hours=24, load=0):
    """Landed rows of one snapshot."""
    at, rows = dt.datetime(2026, 7, 9, load, tzinfo=UTC), []
    for city in cities:
        for hour in range(hours):
            stamp = dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=hour)
            measures = [temperature, *[1.0] * 3, 1, *[1.0] * 5]
            rows.append((feed, day, f"{name}.parquet", city, stamp, *measures, 1.0, 2.0, at, "u"))
    return rows


def test_a_held_back_hour_comes_from_another_feed(spark, places, tmp_path):
    landed = spark.createDataFrame(
        snapshot(1, DAY, "a", ["ulmo"], 5.0, load=1)
        + snapshot(2, DAY, "b", ["ulmo", "vey"], 7.0, hours=20, load=2)
        + snapshot(2, DAY - dt.timedelta(days=1), "b", ["ulmo", "vey"], 8.0, load=2),
        schemas.LANDED,
    )
    root = str(tmp_path / "warehouse")
    for _ in range(2):
        fact = verified.load_verified(spark, root, landed, raw.feed_locations(landed), places, DAY)
        found = {(r.location_id, r.date_utc, r.temperature_c): r["count"] for r in
                 fact.groupBy("location_id", "date_utc", "temperature_c").count().collect()}
        before = DAY - dt.timedelta(days=1)
        assert found == {("ulmo", DAY, 5.0): 24, ("ulmo", before, 8.0): 24, ("vey", before, 8.0): 24}
    [held] = spark.read.parquet(f"{root}/{verified.HELD_BACK}").collect()
    assert (held.feed_id, held.partition_date, held.failed_checks) == (2, DAY, ["check_row_count"])


def test_the_feed_summary_reads_only_new_files(spark, tmp_path):
    landed, responses, store = (str(tmp_path / name) for name in ("landed", "responses", "store"))
    asked = spark.createDataFrame([(1, ["b", "a", None]), (3, None)], "feed_id long, requested_ids array<string>")

    def update():
        tables = spark.read.schema(schemas.LANDED).parquet(landed), spark.read.schema(asked.schema).parquet(responses)
        return {tuple(map(str, r)) for r in feeds.update(spark, store, *tables).collect()}

    spark.createDataFrame(snapshot(1, DAY, "a", ["x", "y"], 1.0), schemas.LANDED).coalesce(1).write.parquet(landed)
    asked.coalesce(1).write.parquet(responses)
    assert update() == update() == {("1", "['a', 'b']", "2", "2"), ("3", "[]", "0", "0")}
    assert len(list((tmp_path / "store").glob("update=*"))) == 1
    for old in [*(tmp_path / "landed").glob("part*"), *(tmp_path / "responses").glob("part*")]:
        old.write_bytes(b"would fail if it were read")
    for checksum in [*(tmp_path / "landed").glob(".part*"), *(tmp_path / "responses").glob(".part*")]:
        checksum.write_bytes(b"")
    more = snapshot(1, DAY, "b", ["x"], 1.0) + snapshot(2, DAY, "b", ["x", "y", "z"], 1.0) + snapshot(4, DAY, "b.tmp", ["x"], 1.0)
    more = [r if r[0] != 4 else (*r[:2], "b.tmp", *r[3:]) for r in more]
    spark.createDataFrame(more, schemas.LANDED).coalesce(1).write.mode("append").parquet(landed)
    assert update() == {("1", "['a', 'b']", "2", "2"), ("2", "[]", "0", "3"), ("3", "[]", "0", "0")}


def test_pruning_keeps_raw_and_prunes_once(spark, tmp_path, monkeypatch):
    rows = [r for name in "abcd" for day in (DAY, DAY + dt.timedelta(days=9)) for r in snapshot(1, day, name, ["x"], 1.0)]
    landed = spark.createDataFrame(rows + rows[:24], schemas.LANDED)
    settled = DAY + dt.timedelta(days=5)
    plan = retention.prune_landing(spark, landed, str(tmp_path / "one"), settled)
    assert {(r.partition_date == DAY, r.file_name[0]) for r in plan.where("NOT keep").collect()} == {(True, "b"), (True, "c")}
    assert plan.where("row_count = 48").count() == 1
    pruned = spark.read.schema(schemas.LANDED).parquet(str(tmp_path / "one"))
    assert retention.prune_landing(spark, pruned, str(tmp_path / "two"), settled).where("NOT keep").count() == 0
    monkeypatch.setattr(retention, "retention_plan", lambda rows, day: raw.snapshot_sizes(rows).withColumn("keep", F.lit(False)))
    with pytest.raises(retention.RawChanged):
        retention.prune_landing(spark, landed, str(tmp_path / "three"), settled)
    assert not path_exists(spark, str(tmp_path / "three"))


def test_local_days_of_23_and_25_hours(spark):
    dates = {
        ("Europe/Oslo", "2026-03-29"): 23, ("Europe/Oslo", "2026-10-25"): 25, ("UTC", "2026-03-29"): 24,
        ("Asia/Kolkata", "2026-03-29"): 24, ("Australia/Lord_Howe", "2026-04-05"): 25, ("Pacific/Chatham", "2026-09-27"): 23,
    }
    days = spark.createDataFrame(list(dates), "timezone string, day string").select("timezone", F.to_date("day").alias("local_date"))
    found = {(r.timezone, str(r.local_date)): r.hours_expected for r in local_days.day_lengths(days).collect()}
    # Half an hour is set back on Lord Howe, so one more whole UTC hour may fall on that day.
    assert found.pop(("Australia/Lord_Howe", "2026-04-05")) in (24, 25)
    assert found == {k: v for k, v in dates.items() if k[0] != "Australia/Lord_Howe"}

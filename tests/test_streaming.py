"""Streaming jobs when arrivals come out of order, twice, or after a crash."""

import datetime as dt

from obsmart import schemas
from obsmart.session import fresh_dir
from obsmart.streaming import responses

DAY = dt.date(2026, 5, 9)
START = dt.datetime(2026, 5, 10, 4, 20, 0)


def attempts(spark, *rows):
    """Fetch attempts made up for the test: (response_id, run_id, attempt, status)."""
    made = [
        (i, run, 1, DAY, ["a"], "http://archive.example", n, START + dt.timedelta(seconds=30 * n), status, None, "{}")
        for i, run, n, status in rows
    ]
    return spark.createDataFrame(made, schemas.API_RESPONSES)


def read(spark, path):
    return sorted((r["run_id"], r["rule"], r["batch_id"]) for r in spark.read.parquet(path).collect())


def test_runs_are_taken_up_once_when_their_attempts_are_complete(spark):
    root = fresh_dir(spark, "attempts")
    late_first = attempts(spark, (2, "late", 2, 200))
    refused = attempts(spark, (5, "refused", 1, 400), (7, "retrying", 1, 503))
    first = attempts(spark, (1, "late", 1, 503), (5, "refused", 1, 400))
    for number, batch in enumerate([late_first, refused, first, first]):
        responses.ingest_batch(spark, root, batch, number)
    responses.ingest_batch(spark, root, first, 2)  # replayed after a crash
    # A body that is an object, not an array, breaks rule V2.
    assert read(spark, f"{root}/quarantine") == [("late", "V2", 2), ("refused", "refused", 1)]
    stored = spark.read.schema(responses.STORED_ATTEMPTS).parquet(f"{root}/attempts")
    unfinished = responses.unfinished_runs(stored).collect()
    assert [(r["run_id"], r["state"]) for r in unfinished] == [("retrying", "gave_up")]


def test_a_run_without_its_first_attempt_lands_until_it_arrives(spark):
    root = fresh_dir(spark, "attempts")
    responses.ingest_batch(spark, root, attempts(spark, (2, "late", 2, 200), (4, "open", 2, 503)), 0)
    responses.land_incomplete(spark, root)
    assert read(spark, f"{root}/quarantine") == [("late", "V2", responses.INCOMPLETE)]
    responses.ingest_batch(spark, root, attempts(spark, (1, "late", 1, 503)), 1)
    responses.land_incomplete(spark, root)
    assert read(spark, f"{root}/quarantine") == [("late", "V2", 1)]


def landed(spark, file_name, hours):
    values = {
        "feed_id": 1, "partition_date": DAY, "file_name": file_name, "city_id": "a", "temperature_2m": 7.5,
        "latitude": 10.0, "longitude": 20.0, "ingested_at_utc": START, "source_url": "http://archive.example",
    }
    rows = [tuple((values | {"hour_ts_utc": h}).get(c) for c in schemas.LANDED_COLUMNS) for h in hours]
    return spark.createDataFrame(rows, schemas.LANDED)

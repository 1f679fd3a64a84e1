"""End to end: a landing of several weeks through the whole warehouse.

Places and readings are made up for the test: seeded random walks around each
place's level, with one reading replaced by an impossible cold spell.
"""

import datetime as dt
import random
import statistics

import pytest

from obsmart import schemas
from obsmart.plans import pipeline
from obsmart.session import fresh_dir

#: id, zone, latitude, longitude, usual temperature
PLACES = [
    ("ostvik", "Europe/Oslo", 61.25, 9.5, 6.0),
    ("puerto-nandu", "America/Argentina/Buenos_Aires", -38.125, -61.75, 14.0),
    ("kalapur", "Asia/Kolkata", 17.5, 76.25, 31.0),
]
FIRST, DAYS = dt.date(2026, 4, 3), 24
COLD = ("kalapur", dt.datetime(2026, 4, 25, 5), -18.0)


def readings():
    """The temperature of every place and hour."""
    rng = random.Random(2404)
    found = {}
    for place, _, _, _, usual in PLACES:
        drift = 0.0
        for hour in range(24 * DAYS):
            drift = 0.9 * drift + rng.uniform(-0.5, 0.5)
            found[place, dt.datetime.combine(FIRST, dt.time()) + dt.timedelta(hours=hour)] = round(usual + drift, 2)
    return found


READINGS = readings()


def snapshot(place, hour, temperature, loaded, run):
    _, zone, latitude, longitude, _ = place
    name = f"ingested_at={loaded:%Y-%m-%dT%H-%M-%SZ}_run={run}.parquet"
    return {
        "feed_id": 4, "partition_date": hour.date(), "file_name": name, "city_id": place[0], "hour_ts_utc": hour,
        "temperature_2m": temperature, "relative_humidity_2m": 61.0, "apparent_temperature": temperature,
        "precipitation": 0.0, "weather_code": 2, "pressure_msl": 1003.0 + hour.hour / 8,
        "surface_pressure": 990.0 + hour.hour / 8, "cloud_cover": 35.0, "wind_speed_10m": 9.0 + hour.hour / 4,
        "wind_direction_10m": 270.0, "latitude": latitude, "longitude": longitude, "ingested_at_utc": loaded,
        "source_url": "https://archive.invalid/",
    }


def landed(spark, rows):
    names = [f.name for f in schemas.LANDED.fields]
    return spark.createDataFrame([tuple(row[n] for n in names) for row in rows], schemas.LANDED)


def loaded_after(day, days):
    return dt.datetime.combine(day + dt.timedelta(days=days), dt.time(2, 30), tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def built(spark):
    places = {place[0]: place for place in PLACES}
    rows = [
        snapshot(places[name], hour, COLD[2] if (name, hour) == COLD[:2] else value, loaded_after(hour.date(), 1), "5f00c1d2")
        for (name, hour), value in READINGS.items()
    ]
    landing = landed(spark, rows)
    locations = spark.createDataFrame(
        [(name, name.title(), "Nowhere", lat, lon, zone, None, i) for i, (name, zone, lat, lon, _) in enumerate(PLACES)],
        schemas.LOCATIONS,
    )
    root = fresh_dir(spark, "scenario")
    summary = pipeline.full_rebuild(spark, root, landing, locations, dt.date(2026, 4, 30))
    return root, landing, locations, summary


def test_each_place_has_a_full_summary_of_each_day(built):
    rows = built[3].collect()
    assert len(rows) == len(PLACES) * DAYS
    assert {r["hours_observed"] for r in rows} == {24}

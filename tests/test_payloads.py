"""Payload rules, flattening, retries and landing on bodies built here.

Every body below is made up for the test: a small archive response for two
locations with a few hours varied per case.
"""

import datetime as dt
import json

import pytest

from obsmart import schemas
from obsmart.sources import requests

DAY = dt.date(2026, 8, 17)
IDS = ["ref-a", "loc-b"]
UNITS = {"time": "iso8601", **{v: u for v, u in schemas.UNITS.items()}}


def entry(lat=64.1, lon=-21.9):
    hours = [f"{DAY.isoformat()}T{h:02d}:00" for h in range(24)]
    hourly = {"time": hours}
    for v in schemas.RAW_VARIABLES:
        hourly[v] = [float(h) for h in range(24)]
    hourly["weather_code"] = [3] * 24
    return {"latitude": lat, "longitude": lon, "elevation": 5.0, "hourly_units": dict(UNITS), "hourly": hourly}


def good():
    return [entry(), entry(-33.9, 151.2)]


def mutate(fn):
    body = good()
    fn(body)
    return json.dumps(body)


CASES = {
    "valid": (json.dumps(good()), None, None),
    "not json": ('[{"latitude": 1', "V1", None),
    "object": (json.dumps({"error": True, "reason": "bad"}), "V2", None),
    "missing location": (json.dumps(good()[:1]), "V3", None),
    "entry is a string": (json.dumps([entry(), "oops"]), "V4", 1),
    "hourly not object": (mutate(lambda b: b[0].__setitem__("hourly", [1, 2])), "V5", 0),
    "wind unit m/s": (mutate(lambda b: b[1]["hourly_units"].__setitem__("wind_speed_10m", "m/s")), "V6", 1),
    "unit in upper case": (mutate(lambda b: b[0]["hourly_units"].__setitem__("pressure_msl", "HPA")), None, None),
    "23 times": (mutate(lambda b: b[0]["hourly"]["time"].pop()), "V7", 0),
    "space in time": (mutate(lambda b: b[0]["hourly"]["time"].__setitem__(3, f"{DAY} 03:00")), "V7", 0),
    "repeated hour": (mutate(lambda b: b[1]["hourly"]["time"].__setitem__(5, f"{DAY}T04:00")), "V8", 1),
    "20 values": (mutate(lambda b: b[0]["hourly"].__setitem__("cloud_cover", [1.0] * 20)), "V9", 0),
    "missing variable": (mutate(lambda b: b[1]["hourly"].pop("precipitation")), "V9", 1),
    "text latitude": (mutate(lambda b: b[0].__setitem__("latitude", "north")), "V10", 0),
    "numeric text latitude": (mutate(lambda b: b[0].__setitem__("latitude", "64.5")), None, None),
    "text value": (mutate(lambda b: b[1]["hourly"]["temperature_2m"].__setitem__(7, "warm")), "V11", 1),
    "nulls and numeric text": (
        mutate(lambda b: (b[0]["hourly"]["temperature_2m"].__setitem__(0, None),
                          b[0]["hourly"]["temperature_2m"].__setitem__(1, "12.5"),
                          b[0]["hourly"]["weather_code"].__setitem__(2, 3.0),
                          b[0]["hourly"]["weather_code"].__setitem__(3, 2.7))),
        None, None),
}


def _run(i):
    return f"run{i:05d}" + "0" * 24


class FakeArchive:
    """In-memory transport replaying made-up statuses per URL."""

    def __init__(self, script):
        self.script = list(script)
        self.calls = 0

    def __call__(self, url, timeout):
        self.calls += 1
        step = self.script.pop(0)
        if isinstance(step, Exception):
            raise step
        return step


def test_fetch_retries_transient_failures_only():
    clock = iter(dt.datetime(2026, 8, 18, 6, 0, s, tzinfo=dt.timezone.utc) for s in range(0, 60, 1))
    sleeps = []
    kw = dict(sleep=sleeps.append, clock=lambda: next(clock))
    got = requests.fetch_attempts("u", FakeArchive([(429, ""), TimeoutError("timed out"), (200, "[]")]), **kw)
    assert [a["status_code"] for a in got] == [429, None, 200] and got[1]["error"] == "timed out"
    assert sleeps == [30.0, 30.0]
    assert len(requests.fetch_attempts("u", FakeArchive([(500, "")] * 4), **kw)) == 4
    assert len(requests.fetch_attempts("u", FakeArchive([(400, '{"reason": "bad"}')]), **kw)) == 1

"""A plain-Python statement of the payload rules and flattening, run row by
row over the response table; the Spark jobs must agree with it exactly."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

UNITS = [
    ("temperature_2m", "°C"), ("relative_humidity_2m", "%"), ("apparent_temperature", "°C"),
    ("precipitation", "mm"), ("weather_code", "wmo code"), ("pressure_msl", "hPa"),
    ("surface_pressure", "hPa"), ("cloud_cover", "%"), ("wind_speed_10m", "km/h"), ("wind_direction_10m", "°"),
]
TIME_RE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$")


def _numeric(x) -> bool:
    if isinstance(x, bool):
        return False
    if isinstance(x, (int, float)):
        return True
    if isinstance(x, str):
        try:
            float(x)
        except ValueError:
            return False
        return "_" not in x
    return False


def _entry_rule(e, day: dt.date):
    if not isinstance(e, dict):
        return "V4"
    hourly, units = e.get("hourly"), e.get("hourly_units")
    if not isinstance(hourly, dict) or not isinstance(units, dict):
        return "V5"
    for var, unit in UNITS:
        u = units.get(var)
        if u is None or str(u if not isinstance(u, bool) else str(u).lower()).lower() != unit.lower():
            return "V6"
    times = hourly.get("time")
    if not isinstance(times, list) or len(times) != 24:
        return "V7"
    for t in times:
        if not isinstance(t, str) or not TIME_RE.match(t):
            return "V7"
        try:
            dt.datetime.strptime(t, "%Y-%m-%dT%H:%M")
        except ValueError:
            return "V7"
    if times != [f"{day.isoformat()}T{h:02d}:00" for h in range(24)]:
        return "V8"
    for var, _ in UNITS:
        arr = hourly.get(var)
        if not isinstance(arr, list) or len(arr) != 24:
            return "V9"
    for name in ("latitude", "longitude"):
        if not _numeric(e.get(name)):
            return "V10"
    for var, _ in UNITS:
        if not all(x is None or _numeric(x) for x in hourly[var]):
            return "V11"
    return None


def payload_rule(body, requested_ids, day):
    """(rule, entry_index) of one body."""
    try:
        doc = json.loads(body) if body is not None else None
    except (ValueError, TypeError):
        return "V1", None
    if body is None:
        return "V1", None
    if not isinstance(doc, list):
        return "V2", None
    if len(doc) != len(requested_ids):
        return "V3", None
    for i, e in enumerate(doc):
        r = _entry_rule(e, day)
        if r:
            return r, i
    return None, None


def final_attempts(path: str):
    rows = {r["response_id"]: r for r in pq.read_table(path).to_pylist()}
    runs: dict[str, list] = {}
    for r in rows.values():
        runs.setdefault(r["run_id"], []).append(r)
    out = {}
    for run_id, attempts in runs.items():
        final = max(attempts, key=lambda a: (a["attempt"], a["response_id"]))
        first = min(a["fetched_at"] for a in attempts)
        out[run_id] = (final, first, attempts)
    return out


def validation(path: str):
    result = {}
    for run_id, (final, _, _) in final_attempts(path).items():
        if final["status_code"] != 200:
            continue
        rule, index = payload_rule(final["body"], final["requested_ids"], final["partition_date"])
        result[run_id] = (rule is None, rule, index)
    return result


def _to_double(x):
    if x is None:
        return None
    return float(x)


def flattened(path: str):
    """Rows as tuples (feed_id, partition_date, file_name, city_id, hour, ten values, lat, lon, ingested_at, url)."""
    rows = []
    for run_id, (final, first, _) in final_attempts(path).items():
        if final["status_code"] != 200:
            continue
        rule, _ = payload_rule(final["body"], final["requested_ids"], final["partition_date"])
        if rule:
            continue
        start = first.astimezone(dt.timezone.utc).replace(microsecond=0)
        name = f"ingested_at={start.strftime('%Y-%m-%dT%H-%M-%SZ')}_run={run_id[:8]}.parquet"
        for i, e in enumerate(json.loads(final["body"])):
            h = e["hourly"]
            for j, t in enumerate(h["time"]):
                values = []
                for var, _ in UNITS:
                    v = _to_double(h[var][j])
                    if var == "weather_code" and v is not None:
                        v = None if math.isnan(v) or math.isinf(v) else int(v)
                    values.append(v)
                rows.append((
                    final["feed_id"], final["partition_date"], name, final["requested_ids"][i],
                    dt.datetime.strptime(t, "%Y-%m-%dT%H:%M"), *values,
                    float(e["latitude"]), float(e["longitude"]), start.replace(tzinfo=None), final["request_url"],
                ))
    return rows

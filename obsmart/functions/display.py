"""Display helpers: local time, compass points, weather labels and number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sixteen compass points, clockwise from north.
COMPASS_POINTS = [
    "N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
    "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW",
]

# WMO weather code descriptions; codes not listed read 'unknown code'.
WEATHER_LABELS = {
    0: "clear sky",
    1: "mainly clear",
    2: "partly cloudy",
    3: "overcast",
    45: "fog",
    48: "rime fog",
    51: "light drizzle",
    53: "drizzle",
    55: "dense drizzle",
    56: "freezing drizzle",
    57: "freezing drizzle",
    61: "slight rain",
    63: "rain",
    65: "heavy rain",
    66: "freezing rain",
    67: "freezing rain",
    71: "slight snow",
    73: "snow",
    75: "heavy snow",
    77: "snow grains",
    80: "rain showers",
    81: "rain showers",
    82: "violent rain showers",
    85: "snow showers",
    86: "snow showers",
    95: "thunderstorm",
    96: "thunderstorm with hail",
    99: "thunderstorm with heavy hail",
}

# Display names of the scored variables.
VARIABLE_LABELS = {
    "temperature_c": "temperature",
    "precipitation_mm": "precipitation",
    "wind_speed_kmh": "wind speed",
    "surface_pressure_hpa": "surface pressure",
}

# Variables whose anomalies are weak evidence.
WEAK_VARIABLES = ["precipitation_mm"]


def minute_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm' text of a timestamp."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm")


def local_time(ts_utc: Column, zone: Column) -> Column:
    """The wall-clock time in an IANA zone of a UTC timestamp, with DST."""
    return F.convert_timezone(F.lit("UTC"), zone, ts_utc.cast("timestamp_ntz"))


def compass_point(degrees: Column) -> Column:
    """One of 16 points, N first; null gives ''."""
    index = F.floor(F.pmod(degrees + F.lit(11.25), F.lit(360.0)) / F.lit(22.5)).cast("int")
    points = F.array(*[F.lit(p) for p in COMPASS_POINTS])
    return F.coalesce(F.get(points, index), F.lit(""))


def weather_label(code: Column) -> Column:
    """WMO description; unlisted codes read 'unknown code', null gives ''."""
    labels = F.create_map(*[x for k, v in WEATHER_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.when(code.isNull(), F.lit("")).otherwise(
        F.coalesce(F.try_element_at(labels, code), F.lit("unknown code"))
    )


def condition_group(code: Column) -> Column:
    """Icon group of a WMO code."""
    return (
        F.when(code >= 95, "storm")
        .when(code.between(71, 77) | code.isin(85, 86), "snow")
        .when(code.between(61, 67) | code.between(80, 82), "rain")
        .when(code.between(51, 57), "drizzle")
        .when(code.isin(45, 48), "fog")
        .when(code == 3, "cloud")
        .when(code == 2, "sun-cloud")
        .when(code.isin(0, 1), "sun")
        .otherwise("unknown")
    )


def variable_label(variable: Column) -> Column:
    """Readable name of a scored variable, falling back to the raw name."""
    labels = F.create_map(*[x for k, v in VARIABLE_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(labels, variable), variable)


def heat_class(count: Column) -> Column:
    """Calendar cell class of a flag count: nodata, c0 .. c4."""
    return (
        F.when(count.isNull(), "nodata")
        .when(count <= 0, "c0")
        .when(count <= 2, "c1")
        .when(count <= 4, "c2")
        .when(count <= 6, "c3")
        .otherwise("c4")
    )


def one_decimal(value: Column, missing: str = "n/a") -> Column:
    """Fixed one-decimal text; null gives ``missing``."""
    return F.coalesce(F.call_function("format_number", value, F.lit("0.0")), F.lit(missing))


def signed_one_decimal(value: Column, missing: str = "n/a") -> Column:
    """One-decimal text with a forced sign, e.g. '+3.1' and '-3.4'.

    The value is first rounded to nine places, so floating-point noise from
    the order of a sum cannot move a tie such as 20.75 to either side.
    """
    steady = F.round(value, 9)
    return F.coalesce(F.call_function("format_number", steady, F.lit("+0.0;-0.0")), F.lit(missing))


def plain_number(value: Column) -> Column:
    """Shortest round-trip decimal text of a double, never in exponent form."""
    text = value.cast("string")
    plain = F.regexp_replace(
        F.regexp_replace(value.cast("decimal(38,18)").cast("string"), "0+$", ""), "\\.$", ".0"
    )
    usual = (F.abs(value) >= F.lit(1e-3)) & (F.abs(value) < F.lit(1e7))
    return F.when(usual | (value == 0), text).otherwise(plain)

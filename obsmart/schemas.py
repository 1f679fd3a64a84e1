"""Fixed schemas, variable metadata and code tables of the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten hourly variables in request order, with the unit the archive must
# report for each (compared ignoring case) and the name used once staged.
VARIABLES: list[tuple[str, str, str]] = [
    ("temperature_2m", "°C", "temperature_c"),
    ("relative_humidity_2m", "%", "relative_humidity_pct"),
    ("apparent_temperature", "°C", "apparent_temperature_c"),
    ("precipitation", "mm", "precipitation_mm"),
    ("weather_code", "wmo code", "weather_code"),
    ("pressure_msl", "hPa", "pressure_msl_hpa"),
    ("surface_pressure", "hPa", "surface_pressure_hpa"),
    ("cloud_cover", "%", "cloud_cover_pct"),
    ("wind_speed_10m", "km/h", "wind_speed_kmh"),
    ("wind_direction_10m", "°", "wind_direction_deg"),
]
RAW_VARIABLES = [v for v, _, _ in VARIABLES]
UNITS = {v: u for v, u, _ in VARIABLES}
STAGED_NAMES = {v: s for v, _, s in VARIABLES}
STAGED_MEASURES = [s for _, _, s in VARIABLES]

# Measures scored by the anomaly mart, in output order.
ANOMALY_MEASURES = ["temperature_c", "precipitation_mm", "wind_speed_kmh", "surface_pressure_hpa"]

# Measures whose daily null rate is bounded (weather_code is exempt).
NULL_RATE_MEASURES = [
    "temperature_c",
    "relative_humidity_pct",
    "apparent_temperature_c",
    "precipitation_mm",
    "pressure_msl_hpa",
    "surface_pressure_hpa",
    "cloud_cover_pct",
    "wind_speed_kmh",
    "wind_direction_deg",
]

# Accepted WMO weather codes of staged rows.
ACCEPTED_WEATHER_CODES = [
    0, 1, 2, 3, 45, 48, 51, 53, 55, 56, 57, 61, 63, 65, 66, 67,
    71, 73, 75, 77, 80, 81, 82, 85, 86, 95, 96, 97, 98, 99,
]

# Accepted inclusive ranges of staged measures; None leaves a side open.
STAGED_RANGES: list[tuple[str, float | None, float | None]] = [
    ("temperature_c", -60.0, 60.0),
    ("relative_humidity_pct", 0.0, 100.0),
    ("precipitation_mm", 0.0, None),
    ("pressure_msl_hpa", 300.0, 1100.0),
    ("surface_pressure_hpa", 300.0, 1100.0),
    ("cloud_cover_pct", 0.0, 100.0),
    ("wind_speed_kmh", 0.0, 300.0),
]


def _struct(ddl: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in ddl])


S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
DATE, TS, NTZ = T.DateType(), T.TimestampType(), T.TimestampNTZType()

LOCATIONS = _struct([
    ("city_id", S), ("city_name", S), ("country", S), ("latitude", D), ("longitude", D),
    ("timezone", S), ("climate_zone", S), ("position", L),
])

API_RESPONSES = _struct([
    ("response_id", L), ("run_id", S), ("feed_id", L), ("partition_date", DATE),
    ("requested_ids", T.ArrayType(S)), ("request_url", S), ("attempt", I), ("fetched_at", TS),
    ("status_code", I), ("error", S), ("body", S),
])

# A planned request with what a recorded archive answers to its first call, the second, and so on.
ARCHIVE_REQUESTS = _struct([
    ("request_id", L), ("run_id", S), ("feed_id", L), ("partition_date", DATE),
    ("requested_ids", T.ArrayType(S)), ("requested_at", TS),
    ("replies", T.ArrayType(_struct([("seconds", D), ("status_code", I), ("error", S), ("body", S)]))),
])

_MEASURE_TYPES = [(v, I if v == "weather_code" else D) for v in RAW_VARIABLES]

# A landed snapshot row; raw rows have the same shape.
LANDED = _struct(
    [("feed_id", L), ("partition_date", DATE), ("file_name", S), ("city_id", S), ("hour_ts_utc", NTZ)]
    + _MEASURE_TYPES
    + [("latitude", D), ("longitude", D), ("ingested_at_utc", TS), ("source_url", S)]
)
LANDED_COLUMNS = LANDED.fieldNames()

FACT = _struct(
    [("location_id", S), ("hour_ts_utc", NTZ), ("date_utc", DATE), ("is_day", B)]
    + [(STAGED_NAMES[v], t) for v, t in _MEASURE_TYPES]
    + [("ingested_at_utc", TS)]
)
FACT_COLUMNS = FACT.fieldNames()

DIM_LOCATION = _struct([
    ("location_id", S), ("city_name", S), ("country", S), ("latitude", D), ("longitude", D),
    ("timezone", S), ("climate_zone", S),
])

DIM_DATE = _struct([
    ("date_day", DATE), ("year", I), ("quarter", I), ("month", I), ("month_name", S), ("day", I),
    ("day_of_week", I), ("day_name", S), ("week_of_year", I), ("is_weekend", B),
])

ANOMALIES = _struct([
    ("location_id", S), ("hour_ts_utc", NTZ), ("variable", S), ("observed_value", D),
    ("baseline_mean", D), ("baseline_std", D), ("comparable_obs_count", L), ("z_score", D),
])
ANOMALY_COLUMNS = ANOMALIES.fieldNames()

ROLLUP_COLUMNS = [
    "location_id", "date_utc", "temp_c_min", "temp_c_max", "temp_c_avg", "apparent_c_avg",
    "precipitation_mm_sum", "wind_kmh_avg", "wind_kmh_max", "pressure_msl_hpa_min",
    "pressure_msl_hpa_avg", "pressure_msl_hpa_max", "humidity_pct_min", "humidity_pct_avg",
    "humidity_pct_max", "cloud_cover_pct_avg", "hours_observed",
]

SUMMARY_COLUMNS = [
    "location_id", "date_utc", "temp_c_min", "temp_c_max", "temp_c_avg", "apparent_c_avg",
    "precipitation_mm_sum", "wind_kmh_avg", "wind_kmh_max", "dominant_wind_direction_deg",
    "pressure_msl_hpa_min", "pressure_msl_hpa_avg", "pressure_msl_hpa_max", "humidity_pct_min",
    "humidity_pct_avg", "humidity_pct_max", "cloud_cover_pct_avg", "dominant_weather_code",
    "hours_observed", "anomaly_count",
]

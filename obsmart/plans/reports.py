"""Report queries over the warehouse. Where a page shows one location, these
take an optional location and otherwise answer for all locations in one job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmart import schemas
from obsmart.functions import (
    compass_point,
    condition_group,
    heat_class,
    local_time,
    minute_text,
    one_decimal,
    signed_one_decimal,
    variable_label,
    weather_label,
)
from obsmart.functions.display import WEAK_VARIABLES
from obsmart.operators.newest import keep_greatest

EXPLORER_LIMIT = 500
Z_SIGNS = {"high": lambda z: z > 0, "low": lambda z: z < 0}

HOUR_COLUMNS = [
    "hour_ts_utc", "temperature_c", "apparent_temperature_c", "precipitation_mm", "relative_humidity_pct",
    "wind_speed_kmh", "wind_direction_deg", "pressure_msl_hpa", "cloud_cover_pct", "weather_code", "is_day",
]


def locations_list(dim_location: DataFrame) -> DataFrame:
    return dim_location.select("location_id", "city_name", "country", "timezone").orderBy("location_id")


def location_lookup(dim_location: DataFrame, location_id: str) -> DataFrame:
    return dim_location.where(F.col("location_id") == F.lit(location_id))


def latest_summaries(summary: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Each location's newest summary row with names and its condition label.

    The newest row per location is a partial aggregate, so a location with a
    long history is reduced before the shuffle.
    """
    newest = keep_greatest(summary, ["location_id"], ["date_utc"])
    code = F.col("dominant_weather_code")
    return newest.join(dim_location.select("location_id", "city_name", "country", "timezone"), "location_id").select(
        *schemas.SUMMARY_COLUMNS, "city_name", "country", "timezone",
        weather_label(code).alias("condition_label"),
        condition_group(code).alias("condition_group"),
    )


def latest_dates(summary: DataFrame, dim_location: DataFrame) -> DataFrame:
    newest = summary.groupBy("location_id").agg(F.max("date_utc").alias("latest_date"))
    return dim_location.select("location_id").join(newest, "location_id", "left")


def latest_day(summary: DataFrame, location_id: str) -> DataFrame:
    """One row holding the newest summary day of a location (none when it has none)."""
    return (
        summary.where(F.col("location_id") == F.lit(location_id))
        .agg(F.max("date_utc").alias("date_utc"))
        .where(F.col("date_utc").isNotNull())
        .withColumn("location_id", F.lit(location_id))
    )


def day_summary(summary: DataFrame, location_id: str, day: DataFrame | None = None) -> DataFrame:
    """The summary row of a location on ``day`` (default: its newest day)."""
    day = latest_day(summary, location_id) if day is None else day
    return summary.join(day.select("location_id", "date_utc"), ["location_id", "date_utc"], "left_semi")


def day_hours(fact_rows: DataFrame, summary: DataFrame, location_id: str) -> DataFrame:
    """A location's hourly rows on its newest summary day, in hour order."""
    day = latest_day(summary, location_id)
    return (
        fact_rows.join(day, ["location_id", "date_utc"], "left_semi")
        .select(*HOUR_COLUMNS)
        .orderBy("hour_ts_utc")
    )


def day_anomalies(flags: DataFrame, location_id: str) -> DataFrame:
    """A location's flags on the UTC day of its latest flagged hour, by hour and variable."""
    mine = flags.where(F.col("location_id") == F.lit(location_id))
    last = mine.agg(F.to_date(F.max("hour_ts_utc")).alias("_day"))
    return (
        mine.join(last, F.to_date(mine["hour_ts_utc"]) == last["_day"])
        .select(*schemas.ANOMALY_COLUMNS)
        .orderBy("hour_ts_utc", "variable")
    )


def month_counts(summary: DataFrame, first_day: dt.date, last_day: dt.date, location_id: str | None = None) -> DataFrame:
    rows = summary.where(F.col("date_utc").between(first_day, last_day))
    if location_id is not None:
        rows = rows.where(F.col("location_id") == F.lit(location_id))
    return rows.select("location_id", "date_utc", "anomaly_count").orderBy("location_id", "date_utc")


def anomaly_span(flags: DataFrame) -> DataFrame:
    """First and last flagged day and the flag count; no row when nothing is flagged."""
    day = F.to_date("hour_ts_utc")
    return flags.agg(
        F.min(day).alias("first_date"), F.max(day).alias("last_date"), F.count(F.lit(1)).alias("flags")
    ).where(F.col("flags") > 0)


def explorer_filter(
    flags: DataFrame,
    location_id: str | None = None,
    variable: str | None = None,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
    z_sign: str | None = None,
) -> DataFrame:
    """Flags matching whichever filters are given; an unknown variable or sign is rejected."""
    if variable is not None and variable not in schemas.ANOMALY_MEASURES:
        raise ValueError(f"unknown variable {variable!r}; expected one of {schemas.ANOMALY_MEASURES}")
    if z_sign is not None and z_sign not in Z_SIGNS:
        raise ValueError(f"unknown sign {z_sign!r}; expected 'high' or 'low'")
    predicates: list[Column] = []
    if location_id is not None:
        predicates.append(F.col("location_id") == F.lit(location_id))
    if variable is not None:
        predicates.append(F.col("variable") == F.lit(variable))
    if date_from is not None:
        predicates.append(F.to_date("hour_ts_utc") >= F.lit(date_from))
    if date_to is not None:
        predicates.append(F.to_date("hour_ts_utc") <= F.lit(date_to))
    if z_sign is not None:
        predicates.append(Z_SIGNS[z_sign](F.col("z_score")))
    condition = F.lit(True)
    for p in predicates:
        condition = condition & p
    return flags.where(condition)


def anomaly_explorer(matching: DataFrame, dim_location: DataFrame, limit: int = EXPLORER_LIMIT) -> DataFrame:
    """Matching flags with location names, newest first (a total order), first ``limit``."""
    return (
        matching.join(dim_location.select("location_id", "city_name", "timezone"), "location_id")
        .select(*schemas.ANOMALY_COLUMNS, "city_name", "timezone")
        .orderBy(F.col("hour_ts_utc").desc(), "location_id", "variable")
        .limit(limit)
    )


def anomaly_total(matching: DataFrame) -> DataFrame:
    """Number of matching flags, counted before any limit or join."""
    return matching.agg(F.count(F.lit(1)).alias("total"))


def flag_details(flags: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Every flag of a known location with time texts, hour, label and weak mark."""
    joined = flags.join(dim_location.select("location_id", "city_name", "timezone"), "location_id")
    ts = F.col("hour_ts_utc")
    return joined.select(
        *schemas.ANOMALY_COLUMNS,
        "city_name",
        minute_text(ts).alias("hour_utc"),
        minute_text(local_time(ts, F.col("timezone"))).alias("hour_local"),
        F.hour(ts).alias("hour_number"),
        variable_label(F.col("variable")).alias("variable_label"),
        F.col("variable").isin(WEAK_VARIABLES).alias("weak"),
        signed_one_decimal(F.col("z_score")).alias("z_text"),
    )


def hourly_display(fact_rows: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Hourly rows of known locations prepared for display."""
    joined = fact_rows.join(dim_location.select("location_id", "timezone"), "location_id")
    code = F.col("weather_code")
    return joined.select(
        "location_id",
        "hour_ts_utc",
        minute_text(local_time(F.col("hour_ts_utc"), F.col("timezone"))).alias("local_time"),
        compass_point(F.col("wind_direction_deg")).alias("compass"),
        weather_label(code).alias("condition_label"),
        condition_group(code).alias("condition_group"),
        one_decimal(F.col("temperature_c")).alias("temperature_text"),
    )


def daily_report(
    fact_rows: DataFrame, summary: DataFrame, flags: DataFrame, dim_location: DataFrame
) -> DataFrame:
    """One nested row per summary location-day: labelled summary, hourly rows
    with local time and compass, the series of both temperatures, and each flagged
    hour with its notes, such as 'temperature z +3.1'.

    Hours and flags are gathered per location-day, at most 24 hours and four
    variables each, so no gathered list grows with the data.
    """
    loc = dim_location.select("location_id", "city_name", "country", "timezone")
    ts = F.col("hour_ts_utc")
    hours = (
        fact_rows.join(summary.select("location_id", "date_utc"), ["location_id", "date_utc"], "left_semi")
        .join(loc.select("location_id", "timezone"), "location_id")
        .groupBy("location_id", "date_utc")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        ts.alias("hour_ts_utc"),
                        minute_text(local_time(ts, F.col("timezone"))).alias("local_time"),
                        F.col("temperature_c"),
                        F.col("apparent_temperature_c"),
                        F.col("precipitation_mm"),
                        F.col("relative_humidity_pct"),
                        F.col("wind_speed_kmh"),
                        compass_point(F.col("wind_direction_deg")).alias("compass"),
                        F.col("pressure_msl_hpa"),
                        F.col("cloud_cover_pct"),
                        weather_label(F.col("weather_code")).alias("condition_label"),
                        F.col("is_day"),
                    )
                )
            ).alias("hours")
        )
        .withColumn("temperature_series", F.transform("hours", lambda h: h["temperature_c"]))
        .withColumn("apparent_temperature_series", F.transform("hours", lambda h: h["apparent_temperature_c"]))
    )
    notes = (
        flags.withColumn("date_utc", F.to_date("hour_ts_utc"))
        .groupBy("location_id", "date_utc")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        ts.alias("hour_ts_utc"),
                        F.col("variable"),
                        F.concat(
                            variable_label(F.col("variable")), F.lit(" z "), signed_one_decimal(F.col("z_score"))
                        ).alias("note"),
                    )
                )
            ).alias("flags")
        )
        .withColumn(
            "flagged_hours",
            F.transform(
                F.array_distinct(F.transform("flags", lambda f: f["hour_ts_utc"])),
                lambda hour: F.struct(
                    hour.alias("hour_ts_utc"),
                    F.transform(
                        F.filter("flags", lambda f: f["hour_ts_utc"] == hour), lambda f: f["note"]
                    ).alias("notes"),
                ),
            ),
        )
    )
    code = F.col("dominant_weather_code")
    return (
        summary.join(loc, "location_id")
        .withColumn("condition_label", weather_label(code))
        .withColumn("condition_group", condition_group(code))
        .withColumn("dominant_compass", compass_point(F.col("dominant_wind_direction_deg")))
        .join(hours, ["location_id", "date_utc"], "left")
        .join(notes, ["location_id", "date_utc"], "left")
        .select(
            "location_id", "date_utc", "city_name", "country", "timezone",
            F.struct(*schemas.SUMMARY_COLUMNS[2:], "condition_label", "condition_group", "dominant_compass").alias("summary"),
            F.coalesce("hours", F.array()).alias("hours"),
            F.coalesce("temperature_series", F.array()).alias("temperature_series"),
            F.coalesce("apparent_temperature_series", F.array()).alias("apparent_temperature_series"),
            F.coalesce("flagged_hours", F.array()).alias("flagged_hours"),
        )
    )


def calendar_heatmap(
    summary: DataFrame, dim_location: DataFrame, month: dt.date | None, today: dt.date
) -> DataFrame:
    """Monday-first whole weeks of a month for every location, with counts and classes.

    ``month`` (any day of it) applies to every location; when None, each
    location shows the month of its newest summary day, capped at today's
    month (a location without summaries shows today's month). Each location
    row generates its own cells, so the grid is locations times at most 42
    days. Future and out-of-month cells carry no count.
    """
    this_month = F.trunc(F.lit(today), "month")
    if month is None:
        newest = summary.groupBy("location_id").agg(F.trunc(F.max("date_utc"), "month").alias("_m"))
        months = dim_location.select("location_id").join(newest, "location_id", "left").select(
            "location_id", F.least(F.coalesce(F.col("_m"), this_month), this_month).alias("_first")
        )
    else:
        months = dim_location.select("location_id", F.trunc(F.lit(month), "month").alias("_first"))
    first, last = F.col("_first"), F.last_day(F.col("_first"))
    # weekday() is 0 for Monday: step back to the Monday, forward to the Sunday.
    start = F.date_sub(first, F.weekday(first))
    end = F.date_add(last, F.lit(6) - F.weekday(last))
    cells = months.select(
        "location_id", "_first",
        F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).alias("cell_date"),
    )
    counts = summary.select("location_id", F.col("date_utc").alias("cell_date"), "anomaly_count")
    in_month = F.col("cell_date").between(F.col("_first"), F.last_day(F.col("_first")))
    shown = in_month & (F.col("cell_date") <= F.lit(today))
    return (
        cells.join(counts, ["location_id", "cell_date"], "left")
        .select(
            "location_id",
            "cell_date",
            in_month.alias("in_month"),
            (F.col("cell_date") == F.lit(today)).alias("is_today"),
            F.when(shown, F.col("anomaly_count")).alias("anomaly_count"),
        )
        .withColumn("heat_class", heat_class(F.col("anomaly_count")))
    )

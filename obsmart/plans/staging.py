"""Staging: the single cleaning step between raw and the hourly fact, and the
fact's own deduplicated view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmart import schemas
from obsmart.functions import is_daylight
from obsmart.operators.newest import keep_greatest

# Per-key newest-wins order of landed rows.
LANDED_ORDER = ["ingested_at_utc", "file_name", "feed_id", "partition_date"]
FACT_KEY = ["location_id", "hour_ts_utc"]


def newest_landed(rows: DataFrame) -> DataFrame:
    """One landed row per exact (city_id, hour_ts_utc): greatest
    (ingested_at_utc, file_name, feed_id, partition_date)."""
    return keep_greatest(rows, ["city_id", "hour_ts_utc"], LANDED_ORDER)


def known_rows(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Rows whose city_id is in the location list (exact, case-sensitive)."""
    return rows.join(locations.select("city_id"), "city_id", "left_semi")


def stage(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Staged observations: newest raw row per location and hour, joined to the
    list (unknown ids drop), renamed, with the day and a daylight flag computed
    from the list's coordinates (never the grid-snapped ones of the response).

    The list is joined once, before deduplication: the join is exact there
    because city_id is part of the deduplication key (and unique in the list),
    it keeps unknown ids out of the shuffle, and it carries the coordinates.
    Only the columns staging keeps go into the shuffle: the response's
    coordinates and source URL stay behind, and rows tied on the order columns
    still compare on the measures first, so the rows chosen are unchanged.
    """
    coords = locations.select(
        "city_id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")
    )
    kept = ["city_id", "hour_ts_utc", *LANDED_ORDER, *schemas.RAW_VARIABLES]
    known = raw.select(*kept).join(coords, "city_id")
    newest = keep_greatest(known, ["city_id", "hour_ts_utc"], LANDED_ORDER)
    ts = F.col("hour_ts_utc")
    return newest.select(
        F.col("city_id").alias("location_id"),
        ts,
        F.to_date(ts).alias("date_utc"),
        is_daylight(F.col("_lat"), F.col("_lon"), ts).alias("is_day"),
        *[F.col(v).alias(schemas.STAGED_NAMES[v]) for v in schemas.RAW_VARIABLES],
        F.col("ingested_at_utc"),
    )


def fact_rows(fact: DataFrame) -> DataFrame:
    """The fact reduced to one row per key: greatest ingested_at_utc, then the
    remaining columns in table order, nulls lowest."""
    order = ["ingested_at_utc"] + [c for c in schemas.FACT_COLUMNS if c not in (*FACT_KEY, "ingested_at_utc")]
    return keep_greatest(fact.select(*schemas.FACT_COLUMNS), FACT_KEY, order)


def lineage(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """For every staged hour, the snapshot, run and request that supplied it."""
    newest = newest_landed(known_rows(raw, locations).select(*schemas.LANDED_COLUMNS))
    return newest.select(
        F.col("city_id").alias("location_id"),
        "hour_ts_utc",
        "feed_id",
        "partition_date",
        "file_name",
        "ingested_at_utc",
        "source_url",
    )


def daylight_recheck(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Stored and recomputed daylight flag of every fact row of a known location."""
    coords = locations.select(
        F.col("city_id").alias("location_id"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")
    )
    return fact.join(coords, "location_id").select(
        "location_id",
        "hour_ts_utc",
        F.col("is_day").alias("is_day_stored"),
        is_daylight(F.col("_lat"), F.col("_lon"), F.col("hour_ts_utc")).alias("is_day_computed"),
    )

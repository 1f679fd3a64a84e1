"""Readers for the warehouse's input tables, always with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart import schemas

LOCATIONS = "weather_locations"
RESPONSES = "api_responses"
LANDED = "landed_observations"
FACT = "hourly_fact"
REQUESTS = "archive_requests"

_SCHEMAS = {
    LOCATIONS: schemas.LOCATIONS,
    RESPONSES: schemas.API_RESPONSES,
    LANDED: schemas.LANDED,
    FACT: schemas.FACT,
    REQUESTS: schemas.ARCHIVE_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the input tables with its fixed schema (no inference)."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOCATIONS)


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RESPONSES)


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDED)


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FACT)


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REQUESTS)


def committed(landed_rows: DataFrame) -> DataFrame:
    """Rows of finished snapshot writes; names ending '.tmp' are unfinished."""
    return landed_rows.where(~F.col("file_name").endswith(".tmp"))


def read_location_list(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read a location list file (headed UTF-8 CSV, or Parquet) with the fixed
    schema, keeping ``position`` as the request order.

    A CSV without a ``position`` column gets one from its row order, fixed once
    here so that every later request uses the same order.
    """
    if fmt == "parquet":
        return spark.read.schema(schemas.LOCATIONS).parquet(path)
    header = spark.read.option("header", True).csv(path).columns
    if "position" in header:
        return (
            spark.read.schema(schemas.LOCATIONS)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("encoding", "UTF-8")
            .csv(path)
        )
    without = schemas.LOCATIONS[:-1]
    rows = (
        spark.read.schema(without)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return rows.withColumn("position", F.monotonically_increasing_id())


class EmptyLocationList(ValueError):
    """The location list has no rows."""


def load_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location list with its fixed schema, in request order; an empty
    list is refused. Text is kept exactly as stored."""
    rows = locations(spark, tables_dir)
    if rows.isEmpty():
        raise EmptyLocationList(f"no locations in {table_path(tables_dir, LOCATIONS)}")
    return rows.orderBy("position")

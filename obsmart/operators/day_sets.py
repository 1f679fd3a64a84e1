"""Several tables by day whose days change together, in one step.

Each run writes its days aside, as ``<table>/run=<id>/date_utc=<day>``, and then
publishes a list of the run that wrote each day of each table. That list is one
small folder, a numbered version, that appears by one rename. So readers see all
tables as they were or all as they are now, wherever a run is cut short. Days that a
change doesn't touch are never copied.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsmart.operators.merge import publish, read_or_empty

DAY = "date_utc"
LISTED = f"table_name string, {DAY} date, run string"


class ChangedMeanwhile(RuntimeError):
    """Another change was published since this one read its tables."""


def newest_version(spark: SparkSession, root: str) -> int:
    """The number of the newest published change, 0 when there is none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/sets/version=*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return max((int(status.getPath().getName().partition("=")[2]) for status in found or []), default=0)


def _days_of(spark: SparkSession, root: str, version: int) -> DataFrame:
    return read_or_empty(spark, f"{root}/sets/version={version}", LISTED)


def read_days(spark: SparkSession, root: str, table: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """The rows of ``table`` in the newest or a given version, with the columns of ``schema``.

    The list has a row per day, so Spark broadcasts it and opens only the listed folders.
    """
    version = newest_version(spark, root) if version is None else version
    listed = _days_of(spark, root, version).where(F.col("table_name") == table).select(DAY, "run")
    fields = [f for f in schema.fields if f.name != DAY] + [T.StructField("run", T.StringType()), T.StructField(DAY, T.DateType())]
    rows = read_or_empty(spark, f"{root}/{table}", T.StructType(fields))
    return rows.join(F.broadcast(listed), ["run", DAY], "left_semi").select(*schema.fieldNames())


def replace_days(spark: SparkSession, root: str, changes: Mapping[str, tuple[DataFrame, DataFrame]], after: int) -> int:
    """Replace days of several tables at once; returns the new version.

    ``changes`` has, by table, all rows of the changed days, with their ``date_utc``, and
    those days; a changed day without rows becomes empty. ``after`` is the version
    that the rows were worked out from: if another one has been published since,
    ChangedMeanwhile is raised and nothing changes.
    """
    run, listed = uuid.uuid4().hex, _days_of(spark, root, after)
    for table, (rows, days) in changes.items():
        rows.hint("rebalance", DAY).write.partitionBy(DAY).parquet(f"{root}/{table}/run={run}")
        changed = days.select(F.lit(table).alias("table_name"), DAY).distinct()
        listed = listed.join(changed, ["table_name", DAY], "left_anti")
        written = read_or_empty(spark, f"{root}/{table}/run={run}", f"{DAY} date").select(DAY).distinct()
        listed = listed.unionByName(written.select(F.lit(table).alias("table_name"), DAY, F.lit(run).alias("run")))
    incoming = f"{root}/sets_incoming/{run}"
    listed.coalesce(1).write.parquet(incoming)
    if not publish(spark, incoming, f"{root}/sets/version={after + 1}"):
        raise ChangedMeanwhile(f"version {after + 1} of {root}")
    return after + 1

"""The landing: immutable snapshots on Parquet.

Layout below a landing root::

    load=<load id>/partition_date=<day>/part-*.parquet

A snapshot is known by the columns feed_id and file_name, so the number of files
follows the size of a load and not its number of snapshots.

A snapshot is written once. All new snapshots of a load are written together
into a hidden folder (``_incoming``, ignored by readers) and the load is then
published with one rename, so a reader sees a load whole or not at all, and
publishing costs one metadata operation however many snapshots a load has.
An already published snapshot is never replaced: landing it again with the
same row count reuses it, and a different row count is a conflict.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsmart import schemas
from obsmart.operators.merge import path_exists, publish
from obsmart.plans.raw import SNAPSHOT
from obsmart.session import materialize


class SnapshotConflict(RuntimeError):
    """A snapshot was landed again with a different row count."""


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every published snapshot row under ``root``, landed column order."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schemas.LANDED)
    return (
        spark.read.schema(schemas.LANDED)
        .option("basePath", root)
        .parquet(root)
        .select(*schemas.LANDED_COLUMNS)
    )


def snapshot_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).alias("row_count"))


def plan_landing(new_rows: DataFrame, *landings: DataFrame) -> DataFrame:
    """Per new snapshot: row_count, reused (same count already landed) and conflict.

    The landings may hold the same snapshots; each counts once.
    """
    new = snapshot_counts(new_rows)
    counts = [snapshot_counts(rows.join(new.select(*SNAPSHOT), SNAPSHOT, "left_semi")) for rows in landings]
    old = reduce(DataFrame.unionByName, counts).groupBy(*SNAPSHOT).agg(F.max("row_count").alias("_existing"))
    return new.join(old, SNAPSHOT, "left").select(
        *SNAPSHOT,
        "row_count",
        F.coalesce(F.col("_existing") == F.col("row_count"), F.lit(False)).alias("reused"),
        F.coalesce(F.col("_existing") != F.col("row_count"), F.lit(False)).alias("conflict"),
    )


def write_snapshots(spark: SparkSession, new_rows: DataFrame, plan: DataFrame, root: str) -> DataFrame:
    """Write the new snapshots the plan neither reuses nor refuses, then publish
    each by rename. Returns the plan. A load without new snapshots leaves no trace."""
    to_write = plan.where(~F.col("reused") & ~F.col("conflict")).select(*SNAPSHOT)
    if to_write.isEmpty():
        return plan
    rows = new_rows.join(to_write, SNAPSHOT, "left_semi")
    load_id = uuid.uuid4().hex
    incoming = f"{root}/_incoming/{load_id}"
    rows = rows.select(*schemas.LANDED_COLUMNS).hint("rebalance", "partition_date")
    rows.sortWithinPartitions("partition_date", "feed_id", "file_name").write.partitionBy("partition_date").parquet(incoming)
    publish(spark, incoming, f"{root}/load={load_id}")
    return plan


def land(spark: SparkSession, new_rows: DataFrame, existing_rows: DataFrame, root: str, strict: bool = True) -> DataFrame:
    """Land new snapshot rows below ``root`` and report each new snapshot.

    ``existing_rows`` are landed snapshots kept elsewhere; those below ``root``
    count as well, so landing the same rows again writes nothing.

    A snapshot already landed with the same row count is reused (nothing is
    written); one landed with a different count is a conflict and is never
    written. With ``strict``, a conflict raises SnapshotConflict before
    anything is written; otherwise it is reported and the rest is landed.
    """
    plan = materialize(plan_landing(new_rows, existing_rows, read_landing(spark, root)), spark, "landing-plan")
    conflicts = plan.where("conflict")
    if strict and not conflicts.isEmpty():
        names = [r["file_name"] for r in conflicts.select("file_name").limit(20).collect()]
        raise SnapshotConflict(f"snapshots landed again with another row count: {names}")
    write_snapshots(spark, new_rows, plan, root)
    return plan


# Columns of a snapshot file in the dated layout (one feed, no feed_id or file_name).
DATED_COLUMNS = [c for c in schemas.LANDED_COLUMNS if c not in ("feed_id", "file_name")]


def read_dated_snapshots(spark: SparkSession, root: str, feed_id: int = 0) -> DataFrame:
    """Read a landing kept as one Parquet file per snapshot:

        year=YYYY/month=MM/day=DD/ingested_at=<stamp>_run=<run8>.parquet

    Only names ending '.parquet' are read, so unfinished '.tmp' writes are
    ignored; the file name becomes ``file_name`` and the folders give the day.
    All rows get ``feed_id``. Columns are returned in landed order.
    """
    file_schema = T.StructType([f for f in schemas.LANDED.fields if f.name in DATED_COLUMNS])
    read_schema = T.StructType(
        file_schema.fields
        + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()), T.StructField("day", T.IntegerType())]
    )
    if not path_exists(spark, root):
        return spark.createDataFrame([], schemas.LANDED)
    rows = (
        spark.read.schema(read_schema)
        .option("basePath", root)
        .option("pathGlobFilter", "*.parquet")
        .parquet(f"{root}/year=*/month=*/day=*")
    )
    return rows.select(
        F.lit(feed_id).cast("bigint").alias("feed_id"),
        F.coalesce(F.col("partition_date"), F.make_date("year", "month", "day")).alias("partition_date"),
        F.col("_metadata.file_name").alias("file_name"),
        *[c for c in DATED_COLUMNS if c != "partition_date"],
    ).select(*schemas.LANDED_COLUMNS)

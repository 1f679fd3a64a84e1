"""Retention of landed snapshots: which are kept, and a landing without the others."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from obsmart import schemas
from obsmart.operators.merge import publish
from obsmart.plans import raw
from obsmart.session import materialize
from obsmart.sources.landing import snapshot_counts
from obsmart.sources.tables import committed


class RawChanged(RuntimeError):
    """A landing without its pruned snapshots would give other raw rows."""


def retention_plan(committed_rows: DataFrame, settled_before: dt.date) -> DataFrame:
    """Every committed snapshot with its ``row_count`` and whether to ``keep`` it.

    A settled day keeps its first snapshot, which tells what was known at the
    time, and the one it converged to, from which raw is derived. A day that
    reconciliation may still revise keeps them all.
    """
    of_feed_day = Window.partitionBy(*raw.FEED_DAY)
    name = F.col("file_name")
    ends = (name == F.min(name).over(of_feed_day)) | (name == F.max(name).over(of_feed_day))
    return snapshot_counts(committed_rows).withColumn("keep", ends | (F.col("partition_date") >= F.lit(settled_before)))


def fingerprint(rows: DataFrame) -> Row:
    """The number of rows and a digest of them all that doesn't depend on their order."""
    digest = F.sum(F.xxhash64(*schemas.LANDED_COLUMNS).cast("decimal(38,0)"))
    return rows.agg(F.count("*").alias("row_count"), digest.alias("digest")).first()


def prune_landing(spark: SparkSession, landed: DataFrame, target: str, settled_before: dt.date) -> DataFrame:
    """Write ``landed`` without its pruned snapshots and unfinished writes to ``target``; return the plan.

    The new landing appears at ``target``, by one rename, only after it gave the
    same raw rows as the old one; otherwise RawChanged is raised. The old landing
    is left to the caller to give up. Pruning the new one again prunes nothing.
    """
    rows = committed(landed)
    plan = materialize(retention_plan(rows, settled_before), spark, "retention-plan")
    kept = rows.join(plan.where("keep").select(*raw.SNAPSHOT), raw.SNAPSHOT, "left_semi").select(*schemas.LANDED_COLUMNS)
    incoming = f"{target}_incoming/{uuid.uuid4().hex}"
    (
        kept.hint("rebalance", "partition_date")
        .sortWithinPartitions("partition_date", "feed_id", "file_name")
        .write.partitionBy("partition_date")
        .parquet(incoming)
    )
    written = spark.read.schema(schemas.LANDED).parquet(incoming).select(*schemas.LANDED_COLUMNS)
    before, after = fingerprint(raw.raw_rows(rows)), fingerprint(raw.raw_rows(written))
    if before != after:
        raise RawChanged(f"raw rows before and after pruning: {before}, {after}")
    if not publish(spark, incoming, target):
        raise FileExistsError(target)
    return plan

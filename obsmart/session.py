"""Session settings the jobs rely on, and the shared folder they write into."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: every day and hour of the warehouse is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write tables or checkpoints put them below this folder, so that
    every executor sees them and a lost executor loses nothing. On a local
    session without the setting, a fresh temporary folder is configured; on a
    cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="obsmart-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/obsmart/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, spark: SparkSession | None = None, name: str = "stage") -> DataFrame:
    """Write ``df`` once to a fresh folder below the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes ``df``
    only once and keeps it columnar; a lost executor costs a re-read, not a
    recomputation.
    """
    spark = spark or df.sparkSession
    path = fresh_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """For a while, have each query remove its shuffle files when it ends.

    Else they stay until the driver happens to collect its garbage. Frames that are
    read again afterwards shuffle anew, so this suits writes, which run once.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)

"""The text tables the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Ids up to which a list of them is broadcast, some tens of megabytes.
BROADCAST_IDS = 2_000_000
#: Documents that go to a Python worker together.
BATCH_ROWS = 1000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def use_small_batches(spark: SparkSession) -> None:
    """Sends documents to Python workers in batches of some megabytes at most.

    Spark's own number of rows suits narrow tables; that many whole texts, held by
    Spark and by a worker at once, would take hundreds of megabytes of each task.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def filter_by_ids(rows: DataFrame, ids: DataFrame, column: str, keep: bool, most: int = BROADCAST_IDS) -> DataFrame:
    """``rows`` whose ``column`` is in the only column of ``ids`` (or isn't, without ``keep``).

    ``ids`` must be cheap to read twice: they are counted first and broadcast if
    there are ``most`` at most, so that wide rows needn't be shuffled.
    """
    ids = ids.toDF("listed_id")
    if ids.count() <= most:
        ids = F.broadcast(ids)
    return rows.join(ids, F.col(column) == F.col("listed_id"), "left_semi" if keep else "left_anti")

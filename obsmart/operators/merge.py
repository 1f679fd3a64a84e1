"""Keyed upsert, schema-drift guard and partition replacement of Parquet tables.

Plain Parquet has no transactions. Replacing partitions uses dynamic
partition overwrite, which swaps each written partition as a unit but is not
atomic across partitions; a failed job is recovered by running it again (every
writer here is idempotent) or by replaying the landing.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Shuffled data per task of a partitioned write. Rows that repeat long texts, such as
#: URLs, are some twenty times as large in memory.
TASK_INPUT = "8m"
#: Partitions that a task writes side by side, as the rows come; rows are sorted only beyond that.
OPEN_PARTITIONS = 200
#: Parts that a partitioned write shuffles its rows into. Up to this number a task appends each
#: row to its part's file; for more parts it would first gather all the rows it reads in memory.
SHUFFLE_PARTS = 200


class SchemaDrift(ValueError):
    """A batch whose column names or types differ from its target table."""


def require_same_schema(target: T.StructType, batch: T.StructType) -> None:
    """Fail unless both schemas have the same column names and types, in order."""
    want = [(f.name, f.dataType.simpleString()) for f in target.fields]
    got = [(f.name, f.dataType.simpleString()) for f in batch.fields]
    if want != got:
        raise SchemaDrift(f"batch columns {got} differ from table columns {want}")


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in the batch, unchanged, plus every batch row.

    Target keys missing from the batch stay; repeated target keys stay repeated.
    """
    require_same_schema(target.schema, batch.schema)
    kept = target.join(batch.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(batch)


def replace_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the
    partitions it holds and leaving every other partition untouched.

    Rows are rebalanced by the partition columns first, so each partition
    gets few files while adaptive execution still splits an oversized
    partition over several tasks. Rows pass through the tasks without being
    gathered there, however many a task reads.
    """
    spark = df.sparkSession
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), SHUFFLE_PARTS)
    with task_input(spark, TASK_INPUT):
        (
            df.hint("rebalance", parts, *partition_cols)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .parquet(path)
        )


@contextlib.contextmanager
def task_input(spark: SparkSession, size: str) -> Iterator[None]:
    """Have adaptive execution aim at ``size`` of shuffled data per task for a while, join
    with tables whose parts are no larger than that by hashing them, not by sorting both
    sides, and write up to ``OPEN_PARTITIONS`` partitions without sorting."""
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": size,
        "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_PARTITIONS),
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` when it does not exist yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def publish(spark: SparkSession, staged_path: str, final_path: str) -> bool:
    """Move a fully written folder into place with one rename.

    Returns False, leaving the staged copy, when ``final_path`` already
    exists: a published folder is never replaced.
    """
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(staged_path)
    dst = jvm.org.apache.hadoop.fs.Path(final_path)
    fs = dst.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(dst):
        return False
    fs.mkdirs(dst.getParent())
    return bool(fs.rename(src, dst))

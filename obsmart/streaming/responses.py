"""Streaming ingest of fetch attempts: land each run once all its attempts have
arrived, and quarantine rejected runs with their rule.

A run's final attempt is the one that ends its retries: a 200, a refusal, or a
transient failure on the last allowed attempt. Attempts may arrive in any order,
in different micro-batches and twice. Every batch stores its attempts, so a run
is taken up by the batch that brings its last missing attempt, whichever that
is, and by no other: a copy that arrives later changes nothing. Each batch writes
only its own folders, overwriting them, so a replayed batch lands nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsmart import schemas
from obsmart.session import materialize
from obsmart.operators.merge import read_or_empty
from obsmart.plans import ingest, warehouse

#: Stands for the batch of runs that have ended but lack earlier attempts.
INCOMPLETE = -1
BATCH_ID = T.StructField("batch_id", T.LongType())
STORED_ATTEMPTS = T.StructType([*schemas.API_RESPONSES.fields, BATCH_ID])


def run_states(attempts: DataFrame) -> DataFrame:
    """Per run: the number of its attempts, its greatest attempt with its status and whether
    it has ended, that is, the attempt that ends it and all before it are present."""
    last = F.col("_last")
    status = last["status_code"]
    ends_run = (ingest.outcome(status) != ingest.RETRYABLE) | (last["attempt"] >= ingest.MAX_ATTEMPTS)
    return (
        attempts.groupBy("run_id", "feed_id", "partition_date")
        .agg(
            F.max(F.struct("attempt", "response_id", "status_code")).alias("_last"),
            F.count_distinct("attempt").alias("attempts"),
        )
        .select(
            "run_id", "feed_id", "partition_date", "attempts",
            last["attempt"].alias("last_attempt"),
            status.alias("status_code"),
            (ends_run & (F.col("attempts") == last["attempt"])).alias("ended"),
            ends_run.alias("last_ends_run"),
        )
    )


def ingest_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Process one micro-batch of attempts.

    Earlier attempts are read only for the days and runs that the batch touches.
    """
    stored = f"{root}/attempts"
    ingest.distinct_attempts(batch).write.mode("overwrite").parquet(f"{stored}/batch_id={batch_id}")
    attempts = spark.read.schema(STORED_ATTEMPTS).parquet(stored).where(F.col("batch_id") <= batch_id)
    arrived = attempts.where(F.col("batch_id") == batch_id)
    first_day, last_day = arrived.agg(F.min("partition_date"), F.max("partition_date")).first()
    if first_day is None:
        return
    of_runs = attempts.where(F.col("partition_date").between(first_day, last_day)).join(
        arrived.select("run_id").distinct(), "run_id", "left_semi"
    )
    ended = run_states(of_runs).where("ended").select("run_id")
    ended_before = run_states(of_runs.where(F.col("batch_id") < batch_id)).where("ended").select("run_id")
    newly_ended = ended.join(ended_before, "run_id", "left_anti")
    finals = ingest.final_attempts(of_runs.join(newly_ended, "run_id", "left_semi").drop("batch_id"))
    checked = materialize(ingest.with_payload_rule(finals), spark, "final-attempts")
    ingest.flatten(checked).write.mode("overwrite").parquet(f"{root}/landing/batch_id={batch_id}")
    ingest.quarantine(checked).write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")


def stream_ingest(spark: SparkSession, responses_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream a folder of attempt files until drained; returns every landed row.

    Runs that have not ended by then are listed in ``unfinished``, which each drain
    replaces; they are taken up once their missing attempts arrive. Until then, a run
    whose last attempt ends it is landed from the attempts that are there.
    """
    limit = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    query = (
        spark.readStream.schema(schemas.API_RESPONSES)
        .options(**limit)
        .parquet(responses_dir)
        .writeStream.foreachBatch(lambda batch, batch_id: ingest_batch(spark, root, batch, batch_id))
        .option("checkpointLocation", f"{root}/_checkpoints/stream_ingest")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    land_incomplete(spark, root)
    warehouse.write_table(unfinished_runs(read_or_empty(spark, f"{root}/attempts", STORED_ATTEMPTS)), f"{root}/unfinished")
    return read_landed(spark, root)


def land_incomplete(spark: SparkSession, root: str) -> None:
    """Land the runs that have ended but lack earlier attempts, in place of those of the last drain."""
    attempts = read_or_empty(spark, f"{root}/attempts", STORED_ATTEMPTS)
    incomplete = run_states(attempts).where("last_ends_run AND NOT ended").select("run_id")
    finals = ingest.final_attempts(attempts.join(incomplete, "run_id", "left_semi").drop("batch_id"))
    checked = materialize(ingest.with_payload_rule(finals), spark, "incomplete-runs")
    ingest.flatten(checked).write.mode("overwrite").parquet(f"{root}/landing/batch_id={INCOMPLETE}")
    ingest.quarantine(checked).write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={INCOMPLETE}")


def unfinished_runs(attempts: DataFrame) -> DataFrame:
    """Runs without an ending: ``gave_up`` if every attempt made has failed,
    ``incomplete`` if attempts before the last one are missing."""
    missing = F.col("attempts") < F.col("last_attempt")
    return run_states(attempts).where("NOT ended").select(
        "run_id", "feed_id", "partition_date", "attempts", "status_code",
        F.when(missing, "incomplete").otherwise("gave_up").alias("state"),
    )


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row, from all batches."""
    return read_or_empty(spark, f"{root}/landing", schemas.LANDED).select(*schemas.LANDED_COLUMNS)

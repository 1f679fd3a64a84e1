"""Fetching from a recorded archive: a request brings the replies its calls get.

It follows the same rules as fetching over the network (``sources.requests``)
and gives the same response table, but time is data here: a call starts when the
one before it has ended and the retry delay is over, and nothing ever waits. So a
load can be repeated exactly, and a slow or failing archive be tried out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmart import schemas
from obsmart.sources.requests import (
    HOURLY_PARAM,
    MAX_ATTEMPTS,
    RETRY_DELAY_SECONDS,
    TIMEOUT_SECONDS,
    plan_requests,
)


def addressed(requests: DataFrame, locations: DataFrame, base_url: str) -> DataFrame:
    """``requests`` that can be sent, with their ``request_url``: those whose
    locations are all in the list, which gives the coordinates."""
    planned = plan_requests(requests.select("run_id", "feed_id", "partition_date", "requested_ids"), locations)
    url = F.concat(
        F.lit(f"{base_url}?latitude="), "latitude_param",
        F.lit("&longitude="), "longitude_param",
        F.lit(f"&hourly={HOURLY_PARAM}&start_date="), F.col("start_date").cast("string"),
        F.lit("&end_date="), F.col("end_date").cast("string"),
        F.lit("&timezone=UTC"),
    )
    urls = planned.select("run_id", url.alias("request_url")).where("request_url IS NOT NULL")
    return requests.join(urls, "run_id")


def _too_late(reply: Column) -> Column:
    return F.coalesce(reply["seconds"] > TIMEOUT_SECONDS, F.lit(False))


def _is_retried(reply: Column) -> Column:
    status = reply["status_code"]
    return _too_late(reply) | status.isNull() | (status == 429) | (status >= 500)


def call_starts(replies: Column) -> Column:
    """When each call of a request starts, in seconds after the first one.

    A fold over the replies: the state has the calls made and the start of the
    next one, which is null once a reply has ended the request.
    """

    def call(state: Column, reply: Column) -> Column:
        start = state["next"]
        took = F.least(F.coalesce(reply["seconds"], F.lit(0.0)), F.lit(TIMEOUT_SECONDS))
        made = F.when(start.isNull(), state["made"]).otherwise(F.concat(state["made"], F.array(start)))
        retry = F.when(_is_retried(reply), start + took + F.lit(RETRY_DELAY_SECONDS))
        return F.struct(made.alias("made"), retry.alias("next"))

    unsent = F.struct(F.array().cast("array<double>").alias("made"), F.lit(0.0).cast("double").alias("next"))
    return F.aggregate(F.slice(replies, 1, MAX_ATTEMPTS), unsent, call, lambda state: state["made"])


def fetch(requests: DataFrame) -> DataFrame:
    """The response table of ``requests``, one row per attempt.

    Failures of the transport, 429, 5xx and replies that take too long are
    retried. ``requests`` come from ``addressed``; a request without replies has
    no attempt.
    """
    calls = requests.select("*", F.posexplode(call_starts(F.col("replies"))).alias("call", "start"))
    reply = F.get("replies", F.col("call"))
    calls = calls.withColumn("reply", reply).withColumn("late", _too_late(F.col("reply")))
    in_time = ~F.col("late")
    attempt = (F.col("call") + 1).cast("int")
    start = F.unix_micros("requested_at") + F.round(F.col("start") * 1_000_000).cast("bigint")
    return calls.select(
        (F.col("request_id") * MAX_ATTEMPTS + F.col("call")).alias("response_id"),
        "run_id", "feed_id", "partition_date", "requested_ids", "request_url",
        attempt.alias("attempt"),
        F.timestamp_micros(start).alias("fetched_at"),
        F.when(in_time, F.col("reply.status_code")).alias("status_code"),
        F.when(in_time, F.col("reply.error")).otherwise(F.lit(f"no reply within {TIMEOUT_SECONDS:g} s")).alias("error"),
        F.when(in_time, F.col("reply.body")).alias("body"),
    ).select(*schemas.API_RESPONSES.fieldNames())

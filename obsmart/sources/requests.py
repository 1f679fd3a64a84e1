"""Request planning and fetching.

A request asks the archive for one UTC day of the ten hourly variables at a
batch of locations, coordinates joined with commas in the list's request
order. Fetching runs on the executors (``mapInPandas``) with an injected
transport; the number of partitions bounds how many requests run at once, and
so the request rate the archive sees.
"""

from __future__ import annotations

import datetime as dt
import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmart import schemas
from obsmart.functions import plain_number

HOURLY_PARAM = ",".join(schemas.RAW_VARIABLES)
TIMEOUT_SECONDS = 30.0
RETRY_DELAY_SECONDS = 30.0
MAX_ATTEMPTS = 4

# A transport takes (url, timeout) and returns (status_code, body); it raises
# OSError or HTTPException (a reply cut short, say) when the transport itself fails.
Transport = Callable[[str, float], tuple[int, str]]


def first_attempts(attempts: DataFrame) -> DataFrame:
    """Per run: feed, day and requested ids of its lowest attempt."""
    first = attempts.groupBy("run_id").agg(F.min(F.struct("attempt", "response_id")).alias("_first"))
    keys = first.select("run_id", F.col("_first.response_id").alias("response_id"))
    return attempts.join(keys, ["run_id", "response_id"]).select("run_id", "feed_id", "partition_date", "requested_ids")


def plan_requests(runs: DataFrame, locations: DataFrame) -> DataFrame:
    """Request parameters of every run, coordinates in request order.

    Coordinates come from the list, never from a response. When any
    requested id is missing from the list, both coordinate parameters are null.
    """
    ids = runs.select("run_id", F.posexplode("requested_ids").alias("_pos", "city_id"))
    coords = locations.select(
        "city_id",
        plain_number(F.col("latitude")).alias("_lat"),
        plain_number(F.col("longitude")).alias("_lon"),
    )
    matched = ids.join(coords, "city_id", "left")
    params = matched.groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct("_pos", "_lat", "_lon"))).alias("_c"),
        F.count_if(F.col("_lat").isNull()).alias("_missing"),
    )
    complete = F.col("_missing") == 0
    return runs.join(params, "run_id", "left").select(
        "run_id", "feed_id", "partition_date",
        F.when(complete, F.array_join(F.transform("_c", lambda c: c["_lat"]), ",")).alias("latitude_param"),
        F.when(complete, F.array_join(F.transform("_c", lambda c: c["_lon"]), ",")).alias("longitude_param"),
        F.lit(HOURLY_PARAM).alias("hourly_param"),
        F.col("partition_date").alias("start_date"),
        F.col("partition_date").alias("end_date"),
        F.size("requested_ids").cast("int").alias("location_count"),
    )


def request_url(base_url: str, latitude: str, longitude: str, day: dt.date) -> str:
    query = urllib.parse.urlencode(
        {
            "latitude": latitude,
            "longitude": longitude,
            "hourly": HOURLY_PARAM,
            "start_date": day.isoformat(),
            "end_date": day.isoformat(),
            "timezone": "UTC",
        },
        safe=",",
    )
    return f"{base_url}?{query}"


def http_transport(url: str, timeout: float) -> tuple[int, str]:
    """GET with a timeout; HTTP errors return their status and body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def _retryable(status: int | None) -> bool:
    return status is None or status == 429 or status >= 500


def fetch_attempts(
    url: str,
    transport: Transport,
    timeout: float = TIMEOUT_SECONDS,
    max_attempts: int = MAX_ATTEMPTS,
    delay: float = RETRY_DELAY_SECONDS,
    sleep: Callable[[float], None] = time.sleep,
    clock: Callable[[], dt.datetime] = lambda: dt.datetime.now(dt.timezone.utc),
) -> list[dict]:
    """Attempts for one request: transient failures are retried ``delay`` apart."""
    out = []
    for attempt in range(1, max_attempts + 1):
        fetched_at = clock()
        try:
            status, body = transport(url, timeout)
            error = None
        except (OSError, http.client.HTTPException) as err:
            status, body, error = None, None, str(err) or type(err).__name__
        out.append({"attempt": attempt, "fetched_at": fetched_at, "status_code": status, "error": error, "body": body})
        if not _retryable(status) or attempt == max_attempts:
            break
        sleep(delay)
    return out


def fetch(
    requests: DataFrame,
    base_url: str,
    transport: Transport = http_transport,
    concurrency: int = 4,
    **retry,
) -> DataFrame:
    """Fetch every planned request, one row per attempt (the response table).

    ``requests`` holds run_id, feed_id, partition_date, requested_ids,
    latitude_param and longitude_param; a request without coordinates can't be
    sent and gives no attempt. Persist or write the result before
    reusing it, so that recomputation never fetches again.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                url = request_url(base_url, rec.latitude_param, rec.longitude_param, rec.partition_date)
                for a in fetch_attempts(url, transport, **retry):
                    rows.append({
                        "run_id": rec.run_id, "feed_id": rec.feed_id, "partition_date": rec.partition_date,
                        "requested_ids": list(rec.requested_ids), "request_url": url, **a,
                    })
            yield pd.DataFrame(rows, columns=[f.name for f in schemas.API_RESPONSES.fields if f.name != "response_id"])

    out_schema = ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schemas.API_RESPONSES.fields if f.name != "response_id"
    )
    sendable = requests.where("latitude_param IS NOT NULL AND longitude_param IS NOT NULL")
    attempts = sendable.repartition(concurrency, "run_id").mapInPandas(run, out_schema)
    return attempts.withColumn(
        "response_id", F.xxhash64("run_id", "attempt")
    ).select(*schemas.API_RESPONSES.fieldNames())

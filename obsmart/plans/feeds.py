"""The feed summary: what each feed asks for and how many locations it delivers.

Day checks compare a feed's rows with its number of locations. The summary keeps
that number, so that they need not look through the landing's history. It is
stored as partial summaries, each with the names of the files it counted, and
partial summaries merge in any order; an update reads only files that none of
them has counted yet.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.operators.merge import path_exists, publish
from obsmart.plans import raw
from obsmart.sources.tables import committed

PARTIAL = "feed_id bigint, requested_ids array<string>, locations bigint"


def partial_summary(landed: DataFrame | None, responses: DataFrame | None) -> DataFrame:
    """Per feed the ids requested in ``responses`` and the greatest number of
    ``locations`` in one committed snapshot of ``landed``. A feed may have two rows."""
    parts = []
    if landed is not None:
        none = F.array().cast("array<string>").alias("requested_ids")
        parts.append(raw.feed_locations(committed(landed)).select("feed_id", none, "locations"))
    if responses is not None:
        ids = responses.select("feed_id", F.explode_outer("requested_ids").alias("city_id"))
        requested = ids.groupBy("feed_id").agg(F.collect_set("city_id").alias("requested_ids"))
        parts.append(requested.withColumn("locations", F.lit(0).cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def merged(partials: DataFrame) -> DataFrame:
    """One row per feed: ``requested_ids`` in order, their number, and ``greatest_location_count``."""
    every = F.array_distinct(F.flatten(F.collect_list("requested_ids")))
    return (
        partials.groupBy("feed_id")
        .agg(F.sort_array(every).alias("requested_ids"), F.max("locations").alias("greatest_location_count"))
        .select(
            "feed_id", "requested_ids", F.size("requested_ids").cast("bigint").alias("requested_count"), "greatest_location_count"
        )
    )


def _uncounted(rows: DataFrame, counted: set[str]) -> tuple[DataFrame | None, list[str]]:
    """The rows of files that aren't ``counted`` yet, and those files' names."""
    # A row's own file name has a local folder with one slash, not three.
    files = [re.sub("^file:/+", "file:/", f) for f in rows.inputFiles()]
    new = [f for f in files if f not in counted]
    if not new:
        return None, []
    # Spark prunes files by this column before it opens any.
    return (rows if len(new) == len(files) else rows.where(F.col("_metadata.file_path").isin(new))), new


def update(spark: SparkSession, path: str, landed: DataFrame, responses: DataFrame) -> DataFrame:
    """Bring the summary at ``path`` up to date with two tables read from files, and return it.

    Snapshots arrive whole, so no snapshot may spread over files of two updates. A
    partial summary and the names of its files are published by one rename; an
    update that is cut short leaves the summary as it was and is made up by the next.
    """
    counted = set()
    if path_exists(spark, path):
        counted = {r[0] for r in spark.read.text(f"{path}/update=*/files").collect()}
    (new_landed, landed_files), (new_responses, response_files) = _uncounted(landed, counted), _uncounted(responses, counted)
    if landed_files or response_files:
        update_id = uuid.uuid4().hex
        incoming = f"{path}/_incoming/{update_id}"
        partial_summary(new_landed, new_responses).coalesce(1).write.parquet(f"{incoming}/partial")
        spark.createDataFrame([(f,) for f in landed_files + response_files], "value string").write.text(f"{incoming}/files")
        publish(spark, incoming, f"{path}/update={update_id}")
    return read(spark, path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The stored summary."""
    return merged(spark.read.schema(PARTIAL).parquet(f"{path}/update=*/partial"))


def sizes(summary: DataFrame) -> DataFrame:
    """The number of ``locations`` of each feed, for the row-count checks."""
    return summary.select("feed_id", F.col("greatest_location_count").alias("locations"))

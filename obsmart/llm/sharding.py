"""A uniform random shuffle into shards whose sizes are exact.

The rows of each input partition are permuted locally. A communication matrix,
drawn from the multivariate hypergeometric law, says how many rows each
partition sends to each shard; the rows move once and are permuted again in
their shard. Every assignment with these shard sizes is equally likely, as if
the whole table had been permuted at once.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsmart.llm.tables import read
from obsmart.session import materialize

#: Rows that one task permutes in the second step; they may be whole documents.
ROWS_PER_TASK = 20_000
#: Size of the communication matrix up to which it is broadcast.
BROADCAST_CELLS = 1_000_000


def hypergeometric(rng: random.Random, marked: int, total: int, drawn: int) -> int:
    """How many of ``drawn`` items are marked, drawn without replacement from
    ``total`` items of which ``marked`` are.

    Inverts the distribution from its mode outwards, so the work grows with the
    standard deviation, not with the counts.
    """
    low, high = max(0, drawn + marked - total), min(drawn, marked)
    mode = min(high, max(low, (drawn + 1) * (marked + 1) // (total + 2)))

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    p_mode = math.exp(
        log_choose(marked, mode) + log_choose(total - marked, drawn - mode) - log_choose(total, drawn)
    )
    left = rng.random() - p_mode
    down = up = mode
    p_down = p_up = p_mode
    while left > 0 and (down > low or up < high):
        if up < high:
            p_up *= (marked - up) * (drawn - up) / ((up + 1) * (total - marked - drawn + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (total - marked - drawn + down) / ((marked - down + 1) * (drawn - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
        if p_up < 1e-300 and p_down < 1e-300:
            return mode
    return mode


def communication_matrix(partition_rows: list[int], shard_rows: list[int], seed: int) -> list[list[int]]:
    """How many rows each partition sends to each shard; both totals are met."""
    rng = random.Random(seed)
    open_places = list(shard_rows)
    matrix = []
    for rows in partition_rows:
        total, sent = sum(open_places), []
        for places in open_places:
            taken = hypergeometric(rng, places, total, rows)
            sent.append(taken)
            total -= places
            rows -= taken
        open_places = [a - b for a, b in zip(open_places, sent, strict=True)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... in the shard).

    Shard sizes differ by at most one. Nulls and repeated rows are rows like any
    other; an empty table stays empty; columns of ``rows`` that are named
    ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    # Spark adds a partition's number to a seed, so the two draws need seeds that are far apart.
    first, second = random.Random(seed).sample(range(1 << 62), 2)
    kept = [F.col("`" + c.replace("`", "``") + "`") for c in rows.columns if c not in ("shard", "slot")]
    permuted = materialize(
        rows.select(F.struct(*kept).alias("row"), F.rand(first).alias("draw"))
        .sortWithinPartitions("draw")
        .select(
            "row",
            F.spark_partition_id().alias("partition"),
            F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place"),
            F.rand(second).alias("draw"),
        ),
        name="permuted",
    )
    counts = sorted((r["partition"], r["count"]) for r in permuted.groupBy("partition").count().collect())
    total = sum(n for _, n in counts)
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix([n for _, n in counts], sizes, seed)
    plan = [
        {"partition": p, "ends": [sum(sent[: s + 1]) for s in range(shards)]}
        for (p, _), sent in zip(counts, matrix, strict=True)
    ]
    sends = (
        spark.range(1)
        .select(F.from_json(F.lit(json.dumps(plan)), "array<struct<partition:int,ends:array<bigint>>>").alias("plan"))
        .select(F.inline("plan"))
    )
    sends = F.broadcast(sends) if len(plan) * shards <= BROADCAST_CELLS else sends.hint("merge")

    # A shard is permuted in equal slices of its second draw, so that no task
    # has to hold a whole shard.
    slices = max(1, math.ceil(total / shards / ROWS_PER_TASK))
    placed = permuted.join(sends, "partition").select(
        "row",
        F.size(F.filter("ends", lambda end: end <= F.col("place"))).alias("shard"),
        F.floor(F.col("draw") * slices).cast("int").alias("slice"),
        "draw",
    )
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "slice")
        .count()
        .select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "slice").orderBy("draw")
    return (
        placed.withColumn("rank", F.row_number().over(within) - 1)
        .join(starts, ["shard", "slice"])
        .select("row.*", "shard", (F.col("start") + F.col("rank")).alias("slot"))
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards: size and checksum of each text, shard and slot.

    The whole documents are moved and stored; the columns are read from their shards.
    """
    sharded = materialize(shuffle_into_shards(read(spark, tables_dir, "documents")), name="document-shards")
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

"""Token sequences written to binary shards in a keyed training order.

Texts become token ids, and ids become sequences of one length. A keyed Feistel
network permutes the sequence numbers: it is a bijection on a power of four, and
numbers that leave the range walk on along their cycle until they return. So
every sequence knows its slot without any sorting by random keys, and the same
key gives the same order again. Each shard holds a range of slots as records of
one size, so a reader finds any slot by a multiplication and can resume there.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsmart.llm.bpe import SPLIT
from obsmart.llm.tables import read, use_small_batches
from obsmart.session import fresh_dir, materialize, shuffles_removed

#: Tokens of a sequence, and sequences of a shard.
LENGTH, PER_SHARD = 512, 8192
#: Parts in which the shards are written, one after another. Each reads all stored sequences.
PASSES = 4
#: Rounds of the Feistel network.
ROUNDS = 6
#: Ends each record, as the text writer asks for; ids are two bytes each before it.
RECORD_END = "\n"
STRIDE = 2 * LENGTH + 1


@lru_cache(maxsize=1)
def encoding(ranks: str) -> tiktoken.Encoding:
    """The encoding of a rank file's lines; special tokens in a text are ordinary text."""
    tokens = (line.split() for line in ranks.splitlines())
    by_token = {base64.b64decode(token): int(rank) for token, rank in tokens}
    return tiktoken.Encoding("ranks", pat_str=SPLIT.pattern, mergeable_ranks=by_token, special_tokens={})


def _pack(ranks):
    """Joins the ids of a task's texts and cuts them into sequences."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoding(ranks.value)
        end = words.max_token_value + 1  # ends each text and fills up the last sequence
        rest = np.empty(0, "<u2")

        def sequences(ids: np.ndarray, used: int) -> pa.RecordBatch:
            rows = ids.reshape(-1, LENGTH)
            tokens = np.full(len(rows), LENGTH, np.int32)
            tokens[-1:] = used
            return pa.record_batch({
                "tokens": pa.array([row.tobytes() for row in rows], pa.binary()),
                "n_tokens": pa.array(tokens),
            })

        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                ids = [rest]
                for text in batch["text"][start : start + 64].to_pylist():
                    ids.append(np.array([*words.encode_ordinary(text or ""), end], "<u2"))
                ids = np.concatenate(ids)
                whole = len(ids) // LENGTH * LENGTH
                rest = ids[whole:]
                if whole:
                    yield sequences(ids[:whole], LENGTH)
        if len(rest):
            yield sequences(np.concatenate([rest, np.full(LENGTH - len(rest), end, "<u2")]), len(rest))

    return run


def pack_sequences(docs: DataFrame, vocabulary_path: str, text_column: str = "text") -> DataFrame:
    """Sequences, by a vocabulary's rank file, of ``LENGTH`` token ids (``tokens``, little-endian 16 bit) of all texts.

    Each text is followed by an end mark; a null text is empty. ``n_tokens`` is
    less than ``LENGTH`` only for the last sequence of a task.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    use_small_batches(docs.sparkSession)
    texts = docs.select(F.col(text_column).alias("text"))
    return texts.mapInArrow(_pack(ranks), "tokens binary, n_tokens int")


def half_bits(count: int) -> int:
    """Bits of each half of the smallest Feistel network that covers ``count`` numbers."""
    return max(1, (max(count - 1, 1).bit_length() + 1) // 2)


def permuted(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slot of each of ``numbers``, a permutation of 0 to ``count - 1``."""
    half = np.uint64(half_bits(count))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS, np.uint64)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def slot_of(number: Column, count: int, key: int) -> Column:
    """The slot of a sequence number below ``count``."""

    @F.arrow_udf("bigint")
    def slots(numbers: pa.Array) -> pa.Array:
        return pa.array(permuted(numbers.to_numpy(zero_copy_only=False), count, key))

    return slots(number)


def in_training_order(sequences: DataFrame, key: int) -> DataFrame:
    """``sequences`` with their number ``sequence`` and their ``slot``, both without gaps from 0."""
    numbered = materialize(
        sequences.withColumn("task", F.spark_partition_id()).withColumn(
            "place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        ),
        name="sequences",
    )
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = numbered.groupBy("task").count()
    count = numbered.count()
    starts = tasks.select("task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return (
        numbered.join(F.broadcast(starts), "task")  # a row per task, next to the wide sequences
        .withColumn("sequence", F.col("start") + F.col("place"))
        .withColumn("slot", slot_of(F.col("sequence"), count, key))
        .drop("task", "place", "start")
    )


def write_shards(ordered: DataFrame, path: str) -> None:
    """Writes ``tokens`` to one file per shard and range of slots, in slot order.

    The shards are written in ``PASSES`` parts. Each shuffles only its own sequences,
    and its shuffle files go when it ends, so that they never hold all sequences.
    """
    shard = F.floor(F.col("slot") / PER_SHARD).cast("int")
    shards = ordered.select(shard.alias("shard"), "slot", "tokens")
    with shuffles_removed(ordered.sparkSession):
        count = (shards.agg(F.max("shard")).first()[0] or 0) + 1
        together = -(-count // PASSES)
        for first in range(0, count, together):
            (
                shards.where(F.col("shard").between(first, first + together - 1))
                .repartitionById(together, F.col("shard") - first)
                .sortWithinPartitions("shard", "slot")
                .select("shard", F.col("tokens").cast("string").alias("value"))
                .write.mode("append" if first else "error")
                .option("lineSep", RECORD_END)
                .partitionBy("shard")
                .text(path)
            )


def read_shards(spark: SparkSession, path: str, from_slot: int = 0) -> DataFrame:
    """The ``slot`` and ``tokens`` of all records from ``from_slot`` on.

    Only the shards that hold such slots are opened, and earlier records of the
    first one are skipped by their size.
    """

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"], strict=True):
                data = np.frombuffer(content.as_buffer(), np.uint8).reshape(-1, STRIDE)[:, :-1]
                first = shard * PER_SHARD
                skipped = max(0, from_slot - first)
                yield pa.record_batch({
                    "slot": pa.array(np.arange(first + skipped, first + len(data), dtype=np.int64)),
                    "tokens": pa.array([row.tobytes() for row in data[skipped:]], pa.binary()),
                })

    files = spark.read.format("binaryFile").load(path)
    if "shard" not in files.columns:  # nothing was written
        return spark.createDataFrame([], "slot bigint, tokens binary")
    files = files.where(F.col("shard") >= from_slot // PER_SHARD)
    return files.select("shard", "content").mapInArrow(records, "slot bigint, tokens binary")


def ordered_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as shards in training order, read back: each slot's shard, byte offset and digest."""
    path = fresh_dir(spark, "training-shards")
    vocabulary_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read(spark, tables_dir, "documents")
    write_shards(in_training_order(pack_sequences(docs, vocabulary_path), key=2026), path)
    return read_shards(spark, path).select(
        "slot",
        F.floor(F.col("slot") / PER_SHARD).cast("int").alias("shard"),
        (F.col("slot") % PER_SHARD * STRIDE).alias("byte_offset"),
        F.sha2("tokens", 256).alias("tokens_sha256"),
    )

"""Text quality scores from supervised subword embeddings.

Words, pairs of words and short character n-grams are hashed to buckets, each with a
learned vector.
A document is the average of its vectors, and a softmax layer over that average
gives the class probabilities. Vectors and layer are trained together by
mini-batch gradient descent in numpy, on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.llm.tables import read, use_small_batches
from obsmart.llm.text_features import character_ngrams, mix, text_bytes, word_hashes

#: Expected number of texts that are sampled per class to train on.
TEXTS_PER_CLASS = 2000
NGRAMS = (3, 4)
BUCKET_BITS = 16
DIMENSIONS = 8
EPOCHS, BATCH, RATE = 6, 32, 4.0
#: Score from which a text is predicted to be of quality.
THRESHOLD = 0.3


def buckets_of(data: np.ndarray) -> Iterator[np.ndarray]:
    """The buckets of a text's words, word pairs and character n-grams, in parts.

    A pair's bucket comes from the difference of its words' hashes. So all pairs of
    equal words share one, and a text that repeats words it alone has is still known.
    """
    words = word_hashes(data)
    yield (words >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32)
    yield (mix(words[1:] - words[:-1]) >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32)
    yield from character_ngrams(data, NGRAMS, BUCKET_BITS)


def shares_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text and each one's share of all its features."""
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for buckets in buckets_of(data):
        counts += np.bincount(buckets, minlength=1 << BUCKET_BITS)
    present = np.flatnonzero(counts)
    return present, (counts[present] / max(counts.sum(), 1)).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Bucket vectors, and the softmax layer's weights and biases for classes 0 and 1."""

    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def bucket_scores(self) -> np.ndarray:
        """What each bucket adds to the log odds of class 1.

        The average and the layer are both linear, so averaging these numbers
        equals averaging the vectors and then applying the layer.
        """
        return (self.vectors @ (self.layer[:, 1] - self.layer[:, 0])).astype(np.float32)


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 0) -> QualityModel:
    """Trains vectors and layer on the bucket shares of ``texts``."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    steps, step = EPOCHS * -(-len(texts) // BATCH), 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            chosen = order[start : start + BATCH]
            rate = np.float32(RATE * (1 - step / steps))
            step += 1
            used, places = np.unique(np.concatenate([texts[i][0] for i in chosen]), return_inverse=True)
            shares = np.zeros((len(chosen), len(used)), np.float32)
            shares[np.repeat(np.arange(len(chosen)), [len(texts[i][0]) for i in chosen]), places] = np.concatenate(
                [texts[i][1] for i in chosen]
            )
            average = shares @ vectors[used]
            logits = average @ layer + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            error /= len(chosen)
            # A bucket's share of a text is small, so its vector needs larger steps.
            vectors[used] -= 50 * rate * (shares.T @ (error @ layer.T))
            layer -= rate * (average.T @ error)
            bias -= np.float32(0.1) * rate * error.sum(0)
    return QualityModel(vectors, layer, bias)


def fit(docs: DataFrame, labels: DataFrame, text_column: str = "text", label_column: str = "quality", seed: int = 0) -> QualityModel | None:
    """A model from about ``TEXTS_PER_CLASS`` labelled texts of each class, 0 and 1.

    ``labels`` are joined to ``docs`` by ``doc_id``. They are sampled first, so only
    the sample's texts are fetched, by a broadcast of its few thousand ids. Null
    texts and labels are left out; without both classes there is no model.
    """
    rows = labels.select("doc_id", F.col(label_column).cast("int").alias("label")).dropna().where("label IN (0, 1)")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    fractions = {label: min(1.0, TEXTS_PER_CLASS / n) for label, n in sizes.items()}
    chosen = F.broadcast(rows.sampleBy("label", fractions, seed))
    texts = docs.select("doc_id", F.col(text_column).alias("text")).dropna()
    sample = texts.join(chosen, "doc_id").orderBy("doc_id").select("text", "label").toArrow()
    if len(sample["label"].unique()) < 2:
        return None
    shares = [shares_of(data) for batch in sample.to_batches() for data in text_bytes(batch["text"])]
    return train(shares, np.array(sample["label"].to_pylist(), int), seed)


def score(spark: SparkSession, model: QualityModel | None, text: Column) -> Column:
    """The probability, 0 to 1, that a text is of quality.

    Null and empty texts get the probability of a text without features, and
    every text 0.5 if there is no model.
    """
    if model is None:
        return F.lit(0.5)
    use_small_batches(spark)
    shared = spark.sparkContext.broadcast((model.bucket_scores(), float(model.bias[1] - model.bias[0])))

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        by_bucket, bias = shared.value
        odds = []
        for data in text_bytes(texts):
            total, count = 0.0, 0
            for buckets in buckets_of(data):
                total += float(by_bucket[buckets].sum(dtype=np.float64))
                count += len(buckets)
            odds.append(total / max(count, 1) + bias)
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(odds, float), -500, 500))))

    return rate(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of the labelled rows, a fifth of all."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; held-out labels aren't learned from."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels").select("doc_id", "quality").where(~held_out())
    model = fit(docs, labels)
    scored = docs.select("doc_id", held_out().alias("held_out"), score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))

"""Language identification with error-correcting output codes.

Every language has a codeword. One binary classifier per code bit, linear in
the byte n-grams of the text, says on which side of that bit's split of the
languages a text lies. Decoding adds up each codeword's losses, a sure bit
weighing more than an unsure one, and takes the nearest codeword; a text whose
two nearest codewords are about equally near is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.llm.tables import read, use_small_batches
from obsmart.llm.text_features import byte_ngrams, lower_ascii, text_bytes

#: Expected number of texts that are sampled per language to fit the classifiers.
TEXTS_PER_LANGUAGE = 600
NGRAMS = (1, 2, 3)
BUCKET_BITS = 16
#: Most code bits; all splits are used while there are no more of them than this.
MOST_CODE_BITS = 15
#: Score below which a prediction counts as ambiguous.
AMBIGUOUS_BELOW = 0.5
UNKNOWN = "und"


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """A matrix of +1 and -1: a row per language, a column per binary problem.

    With few languages, every split into two non-empty parts is a column. With
    more, the best of many random matrices is taken, by the least distance
    between two rows.
    """
    if languages == 1:
        return np.ones((1, 1))
    if 2 ** (languages - 1) - 1 <= MOST_CODE_BITS:
        splits = [(1, *rest) for rest in product((1, -1), repeat=languages - 1) if -1 in rest]
        return np.array(splits, float).T
    rng = np.random.default_rng(seed)
    bits = max(MOST_CODE_BITS, int(np.ceil(10 * np.log2(languages))))
    best, distance = None, -1.0
    for _ in range(200):
        words = rng.choice([-1.0, 1.0], (languages, bits))
        if (np.abs(words.sum(0)) == languages).any():
            continue
        apart = (bits - words @ words.T) / 2 + np.eye(languages) * bits
        if apart.min() > distance:
            best, distance = words, apart.min()
    return best


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, and a weight per n-gram bucket and code bit."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray

    def margins(self, data: np.ndarray) -> np.ndarray:
        """The mean evidence of the text's n-grams for each code bit."""
        total, count = np.zeros(self.code.shape[1]), 0
        for buckets in byte_ngrams(lower_ascii(data), NGRAMS, BUCKET_BITS):
            total += np.bincount(buckets, minlength=1 << BUCKET_BITS) @ self.weights if len(buckets) > 1 << 14 else self.weights[buckets].sum(0)
            count += len(buckets)
        return total / max(count, 1)

    def decode(self, margins: np.ndarray) -> tuple[str, float]:
        """The nearest codeword's language and its share of the total likelihood."""
        losses = np.log1p(np.exp(-self.code * np.clip(SHARPNESS * margins, -30, 30))).sum(1)
        likelihoods = np.exp(losses.min() - losses)
        best = int(losses.argmin())
        return self.languages[best], float(likelihoods[best] / likelihoods.sum())


#: Turns a mean n-gram evidence into the log odds of a code bit.
SHARPNESS = 10.0


def fit(labelled: DataFrame, text_column: str = "text", label_column: str = "lang", seed: int = 0) -> LanguageModel | None:
    """A model from a sample of about ``TEXTS_PER_LANGUAGE`` texts per language.

    Rows with a null text or label are left out; without any other, there is no model.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).alias("label")).dropna()
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not sizes:
        return None
    fractions = {label: min(1.0, TEXTS_PER_LANGUAGE / n) for label, n in sizes.items()}
    sample = rows.sampleBy("label", fractions, seed).toArrow()
    languages = tuple(sorted(sizes))
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    for batch in sample.to_batches():
        for data, label in zip(text_bytes(batch["text"]), batch["label"].to_pylist(), strict=True):
            own = np.zeros(1 << BUCKET_BITS)
            for buckets in byte_ngrams(lower_ascii(data), NGRAMS, BUCKET_BITS):
                own += np.bincount(buckets, minlength=1 << BUCKET_BITS)
            # Long texts count more, but not in proportion.
            counts[languages.index(label)] += own / np.sqrt(max(own.sum(), 1))
    shares = counts / np.maximum(counts.sum(1, keepdims=True), 1e-9) + 1e-6
    code = codewords(len(languages), seed)
    weights = np.empty((1 << BUCKET_BITS, code.shape[1]), np.float32)
    for bit, side in enumerate(code.T):
        there = shares[side > 0].mean(0)
        away = shares[side < 0].mean(0) if (side < 0).any() else np.full_like(there, there.mean())
        weights[:, bit] = np.log(there / away)
    return LanguageModel(languages, code, weights)


def predict(spark: SparkSession, model: LanguageModel | None, text: Column) -> Column:
    """A struct of ``language``, ``score`` (0 to 1) and ``ambiguous`` for each text.

    A text that is null or has no letter is ``und`` with score 0 and not
    ambiguous; so is every text if there is no model.
    """
    nothing = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
    if model is None:
        return nothing
    use_small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language string, score double, ambiguous boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        found = [shared.value.decode(shared.value.margins(data)) for data in text_bytes(texts)]
        scores = [score for _, score in found]
        return pa.StructArray.from_arrays(
            [
                pa.array([language for language, _ in found], pa.string()),
                pa.array(scores, pa.float64()),
                pa.array([score < AMBIGUOUS_BELOW for score in scores], pa.bool_()),
            ],
            ["language", "score", "ambiguous"],
        )

    return F.when(F.coalesce(text, F.lit("")).rlike(r"\p{L}"), identify(text)).otherwise(nothing)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of the labelled rows, a quarter of all."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; the documents held out aren't learned from."""
    docs = read(spark, tables_dir, "documents")
    model = fit(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), predict(spark, model, F.col("text")).alias("found")).select(
        "doc_id",
        "held_out",
        F.col("found.language").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.ambiguous").alias("ambiguous"),
    )

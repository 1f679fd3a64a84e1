"""Packed MinHash fingerprints of documents, from one permutation.

Each five-word shingle is hashed once. The hash's high bits choose one of
``BINS`` bins, and a bin keeps its least hash. An empty bin copies the value of
another, found by trying bins in an order of its own (optimal densification),
so that equal sets agree and different ones don't agree by chance. Only the low
``BITS`` bits of every value are stored; chance agreements of these few bits are
corrected for when two fingerprints are compared.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
#: Bins, a power of two, and the bits stored of each.
BINS, BITS = 256, 8
#: Bits of a non-negative hash below those that choose the bin.
BELOW = 63 - BINS.bit_length() + 1
#: Bins that an empty bin tries before the filled ones are ranked for it.
TRIES = 12


def _probes(attempt: int) -> Column:
    """The bin that each bin tries at this attempt."""
    rng = random.Random(attempt)
    return F.expr("array(" + ",".join(str(rng.randrange(BINS)) for _ in range(BINS)) + ")")


def with_fingerprint(docs: DataFrame, text_column: str, name: str) -> DataFrame:
    """``docs`` with the fingerprint of ``text_column``, an array of 64-bit words, as ``name``.

    Words are lower-cased and end at ASCII white space. A text of fewer than
    five words is one shingle; a null text, or one without words, has an empty
    fingerprint. Columns named ``minhash_...`` are used on the way.
    """
    clean = F.btrim(F.regexp_replace(F.lower(F.coalesce(F.col(text_column), F.lit(""))), r"[\x20\x09-\x0D]+", " "))
    words = F.filter(F.split(clean, " ", -1), lambda word: word != "")
    docs = docs.withColumn("minhash_words", F.transform(words, lambda word: F.xxhash64(word)))

    hashed = F.expr(
        f"transform(sequence(0, size(minhash_words) - {SHINGLE}), place -> "
        f"shiftrightunsigned(xxhash64({', '.join(f'minhash_words[place + {k}]' for k in range(SHINGLE))}), 1))"
    )
    few = F.array(F.shiftrightunsigned(F.xxhash64(F.col("minhash_words")), 1))
    # The greatest possible hash of every bin is added, so that the first value
    # of each bin in sorted order stands at the bin's own place.
    limits = F.expr(f"transform(sequence(0L, {BINS - 1}L), bin -> shiftleft(bin, {BELOW}) + {(1 << BELOW) - 1}L)")
    shingles = F.when(F.size("minhash_words") >= SHINGLE, hashed).otherwise(few)
    docs = docs.withColumn("minhash_sorted", F.sort_array(F.concat(shingles, limits)))
    least = F.expr(
        f"filter(minhash_sorted, (hash, i) -> i = 0 OR shiftright(hash, {BELOW}) != shiftright(minhash_sorted[i - 1], {BELOW}))"
    )
    docs = docs.withColumn("minhash_least", least)
    filled = f"(minhash_least[{{0}}] & {(1 << BELOW) - 1}L) != {(1 << BELOW) - 1}L"
    docs = docs.withColumn(
        "minhash_bins", F.expr(f"transform(minhash_least, (hash, i) -> if({filled.format('i')}, hash, null))")
    )
    for attempt in range(TRIES):
        docs = docs.withColumn(f"minhash_try_{attempt}", _probes(attempt))
    tried = ", ".join(f"minhash_bins[minhash_try_{k}[i]]" for k in range(TRIES))
    ranked = (
        "array_min(transform(filter(minhash_bins, other -> other IS NOT NULL), "
        "other -> struct(xxhash64(i, shiftright(other, {0})) AS rank, other AS hash))).hash"
    ).format(BELOW)
    docs = docs.withColumn(
        "minhash_dense", F.expr(f"transform(minhash_bins, (hash, i) -> coalesce(hash, {tried}, {ranked}))")
    )
    per_word = 64 // BITS
    packed = " | ".join(
        f"shiftleft(minhash_dense[word * {per_word} + {k}] & {(1 << BITS) - 1}L, {BITS * k})" for k in range(per_word)
    )
    fingerprint = F.expr(f"transform(sequence(0, {BINS // per_word - 1}), word -> {packed})")
    empty = F.array().cast("array<bigint>")
    return docs.withColumn(name, F.when(F.size("minhash_words") > 0, fingerprint).otherwise(empty)).drop(
        "minhash_words", "minhash_sorted", "minhash_least", "minhash_bins", "minhash_dense",
        *[f"minhash_try_{k}" for k in range(TRIES)],
    )


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """The estimated Jaccard similarity, 0 to 1, of two fingerprints' shingle sets.

    Two empty fingerprints are alike (1), an empty one and another are not (0).
    """
    lowest = sum(1 << (BITS * k) for k in range(64 // BITS))

    def differing(a: Column, b: Column) -> Column:
        bits = a.bitwiseXOR(b)
        fold = BITS // 2
        while fold:
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, fold))
            fold //= 2
        return F.bit_count(bits.bitwiseAND(F.lit(lowest)))

    apart = F.aggregate(F.zip_with(one, other, differing), F.lit(0), lambda total, n: total + n)
    chance = 2.0**-BITS
    agreeing = (F.lit(1.0) - apart / F.lit(float(BINS)) - chance) / (1 - chance)
    return (
        F.when((F.size(one) == 0) & (F.size(other) == 0), 1.0)
        .when((F.size(one) == 0) | (F.size(other) == 0), 0.0)
        .otherwise(F.greatest(agreeing, F.lit(0.0)))
    )

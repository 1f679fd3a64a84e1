"""Hashed byte and word n-grams of whole texts, for the text classifiers.

Texts are handled as the UTF-8 bytes of an Arrow array, so a batch is hashed by
a few numpy operations. A bucket number depends on the n-gram alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes that are hashed at once; a longer text is hashed in parts that overlap.
BLOCK = 1 << 20
MULTIPLIER = np.uint32(0x9E3779B1)
WORD_BASE = 0x100000001B3


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 128) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that what is derived from one stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        # Workers live on between tasks, and Arrow would keep freed memory for later.
        pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> list[np.ndarray]:
    """The UTF-8 bytes of each text; null is empty."""
    return [np.frombuffer(text.as_buffer() or b"", np.uint8) for text in texts]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data | 32, data).astype(np.uint8)


def byte_ngrams(data: np.ndarray, lengths: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """The buckets of all byte n-grams of ``data``, up to ``BLOCK`` at a time.

    ``lengths`` are 1 to 4; each has buckets of its own choice within ``2 ** bits``.
    """
    for start in range(0, len(data), BLOCK):
        for n in lengths:
            part = data[start : start + BLOCK + n - 1]
            size = len(part) - n + 1
            if size <= 0:
                continue
            code = part[:size].astype(np.uint32)
            for k in range(1, n):
                code |= part[k : k + size].astype(np.uint32) << np.uint32(8 * k)
            code = (code ^ np.uint32(0x85EBCA6B * n & 0xFFFFFFFF)) * MULTIPLIER
            yield (code ^ code >> np.uint32(15)) * MULTIPLIER >> np.uint32(32 - bits)


def character_ngrams(data: np.ndarray, lengths: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """The buckets of all n-grams of ``data``'s characters, up to ``BLOCK`` bytes at a time.

    A character is known by its UTF-8 bytes as one number, so no text is decoded.
    """
    start = 0
    while start < len(data):
        end = min(start + BLOCK, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1  # not inside a character
        # Later n-grams start in this block and may reach into the next.
        part = data[start : end + 4 * max(lengths)]
        firsts = np.flatnonzero(part & 0xC0 != 0x80)
        characters = part[firsts].astype(np.uint64)
        padded = np.concatenate([part, np.zeros(3, np.uint8)])
        inside = np.ones(len(firsts), bool)
        for k in range(1, 4 if len(firsts) < len(part) else 1):
            following = padded[firsts + k]
            inside &= following & 0xC0 == 0x80
            characters = np.where(inside, characters << np.uint64(8) | following, characters)
        own = np.count_nonzero(firsts < end - start)
        for n in lengths:
            size = min(own, len(characters) - n + 1)
            if size > 0:
                code = np.full(size, n, np.uint64)
                for k in range(n):
                    code = code * np.uint64(0x9E3779B97F4A7C15) + characters[k : k + size]
                yield (code * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - bits)).astype(np.uint32)
        start = end


def _in_words(data: np.ndarray) -> np.ndarray:
    """Whether each byte belongs to a word; words end at ASCII white space."""
    return (data != 32) & ((data < 9) | (data > 13))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of ``data``, in order.

    A long text is hashed in blocks that end between words, so that only its
    words' hashes are ever held for all of it.
    """
    parts, start = [np.empty(0, np.uint64)], 0
    while start < len(data):
        end = start + BLOCK
        while end < len(data) and not len(blanks := np.flatnonzero(~_in_words(data[end : end + BLOCK]))):
            end += BLOCK  # a word longer than a block
        end = min(end + int(blanks[0]), len(data)) if end < len(data) else len(data)
        parts.append(_block_hashes(data[start:end]))
        start = end
    return np.concatenate(parts)


def _block_hashes(data: np.ndarray) -> np.ndarray:
    """The hashes of a block's words.

    A prefix sum of weighted bytes gives every word's polynomial hash at once;
    the inverse of the base shifts each to the same power.
    """
    inside = np.concatenate([[False], _in_words(data), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data)))])
    hashed = (sums[ends] - sums[starts]) * inverse_powers(len(data))[starts]
    return mix(hashed + (ends - starts).astype(np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits."""
    values = (values ^ values >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ values >> np.uint64(33)


_POWERS: dict[int, np.ndarray] = {}


def _powers_of(base: int, size: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < size:
        known = np.full(max(size, BLOCK), base, np.uint64)
        known[0] = 1
        known = _POWERS[base] = np.cumprod(known, dtype=np.uint64)
    return known[:size]


def powers(size: int) -> np.ndarray:
    return _powers_of(WORD_BASE, size)


def inverse_powers(size: int) -> np.ndarray:
    return _powers_of(pow(WORD_BASE, -1, 1 << 64), size)

"""Byte-pair encoding of whole texts, and its inverse.

A text is cut into pieces by the vocabulary's split pattern. The symbols of a
piece form a doubly linked list; a priority queue holds the possible merges by
rank and position, and entries that an earlier merge has made stale are
skipped. Decoding concatenates the vocabulary's byte strings.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.llm.remembered import Remembered
from obsmart.llm.tables import read, use_small_batches

#: The split pattern of byte-level vocabularies.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Half the number of encoded pieces that a worker remembers, and the longest of them.
REMEMBERED, LONGEST_REMEMBERED = 120_000, 32
#: Bits of a token id and of a place in a piece, where several share an integer.
ID_BITS, PLACE_BITS = 20, 40
PLACES = (1 << PLACE_BITS) - 1
#: Marks a symbol that was merged into the one on its left; no token has this id.
GONE = (1 << ID_BITS) - 1


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairVocabulary:
    """A byte-level vocabulary file in the JSON form of the tokenizers library."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        to_byte = byte_symbols()
        ids = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings: list[bytes] = [b""] * (1 + max([*ids.values(), *self.added.values()]))
        for symbol, i in ids.items():
            self.strings[i] = bytes(to_byte[c] for c in symbol if c in to_byte)
        for content, i in self.added.items():
            self.strings[i] = content.encode()
        self.of_byte = [0] * 256
        for symbol, byte in to_byte.items():
            self.of_byte[byte] = ids[symbol]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks.setdefault(ids[left] << ID_BITS | ids[right], rank)
            self.merged.append(ids[left + right])
        self.split_added = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None
        self.remembered = Remembered(self._pack, REMEMBERED)

    def merge(self, piece: str) -> list[int]:
        """The token ids of one piece."""
        symbols = [self.of_byte[b] for b in piece.encode()]
        end = len(symbols)
        after, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        rank_of, merged = self.ranks.get, self.merged
        # An entry holds the rank and, in the low bits, the place of the left symbol.
        queue = []
        for i in range(end - 1):
            if (rank := rank_of(symbols[i] << ID_BITS | symbols[i + 1])) is not None:
                queue.append(rank << PLACE_BITS | i)
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, at = entry >> PLACE_BITS, entry & PLACES
            follower = after[at]
            if follower == end or rank_of(symbols[at] << ID_BITS | symbols[follower]) != rank:
                continue  # an earlier merge took one of the two symbols
            symbol = symbols[at] = merged[rank]
            symbols[follower] = GONE
            after[at] = beyond = after[follower]
            if beyond < end:
                before[beyond] = at
                if (rank := rank_of(symbol << ID_BITS | symbols[beyond])) is not None:
                    heappush(queue, rank << PLACE_BITS | at)
            previous = before[at]
            if previous >= 0 and (rank := rank_of(symbols[previous] << ID_BITS | symbol)) is not None:
                heappush(queue, rank << PLACE_BITS | previous)
        return [s for s in symbols if s != GONE]

    def _pack(self, piece: str) -> bytes:
        """The ids of a piece, as 32-bit integers."""
        return np.array(self.merge(piece), np.int32).tobytes()

    def _encode_plain(self, text: str) -> list[bytes]:
        pieces = SPLIT.findall(text)
        if pieces and max(map(len, pieces)) > LONGEST_REMEMBERED:
            known, pack = self.remembered, self._pack
            return [known[piece] if len(piece) <= LONGEST_REMEMBERED else pack(piece) for piece in pieces]
        return list(map(self.remembered.__getitem__, pieces))

    def encode(self, text: str) -> np.ndarray:
        """The token ids of ``text``; strings of added tokens become their ids."""
        packed: list[bytes] = []
        start = 0
        for found in self.split_added.finditer(text) if self.split_added else ():
            packed += self._encode_plain(text[start : found.start()])
            packed.append(np.int32(self.added[found[0]]).tobytes())
            start = found.end()
        packed += self._encode_plain(text[start:])
        return np.frombuffer(b"".join(packed), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become U+FFFD."""
        strings = self.strings
        return b"".join([strings[i] for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> BytePairVocabulary:
    return BytePairVocabulary(definition)


class BytePairCodec:
    """Column functions that encode texts and decode ids with one vocabulary file.

    The file is read once, by the caller's process, and its few megabytes are
    broadcast.
    """

    def __init__(self, spark: SparkSession, path: str):
        use_small_batches(spark)
        with open(path, encoding="utf-8") as file:
            definition = spark.sparkContext.broadcast(file.read())

        def encoded(texts: pa.Array) -> pa.ListArray:
            words = vocabulary(definition.value)
            ids = [words.encode(text.as_py() or "") for text in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))

        def decoded(ids: pa.Array) -> pa.Array:
            words = vocabulary(definition.value)
            return pa.array([words.decode(x.values.to_numpy().tolist() if x.is_valid else ()) for x in ids], pa.string())

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return encoded(texts)

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            return decoded(ids)

        @F.arrow_udf("struct<token_ids array<int>, decoded_text string>")
        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encoded(texts)
            return pa.StructArray.from_arrays([ids, decoded(ids)], ["token_ids", "decoded_text"])

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column) -> Column:
        """Token ids of ``text``; a null text is empty."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The text of ``ids``; null is empty."""
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """A struct of the ``token_ids`` of ``text`` and the ``decoded_text`` of those ids.

        ``decode`` of what ``encode`` gives is the same, but takes a second worker, with
        a vocabulary of its own, for each task.
        """
        return self._round_trip(text)


def default_vocabulary() -> str:
    """The byte-level vocabulary file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def round_trip(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``docs`` with ``token_ids`` of the text and the ``decoded_text`` of those ids."""
    codec = BytePairCodec(docs.sparkSession, vocabulary_path)
    both = codec.round_trip(F.col("text"))
    return docs.withColumns({name: both[name] for name in ("token_ids", "decoded_text")})


def token_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and decoded text."""
    listed = F.btrim(F.to_json("token_ids"), F.lit("[]"))
    return round_trip(docs.select("doc_id", "text"), vocabulary_path).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return token_digests(read(spark, tables_dir, "documents"), default_vocabulary())

"""Encoding of whole texts with a SentencePiece vocabulary of the merge type, and its inverse.

A text is normalised as its vocabulary asks, which marks spaces, and cut into
words. An agenda holds every adjacent pair of a word's symbols that is a piece,
best score first and leftmost first among equals; each merge puts the new
neighbours on the agenda. For a long word it is a priority queue whose entries
are skipped when their symbols are gone; for a short one it is a plain list.
Characters that are no piece become their bytes.

Every Arrow batch ends with a check: the words that the agenda met for the first
time are encoded once more by the sentencepiece library. So no id is returned
that the library would not give, at the cost of a small part of its work.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from obsmart.llm.remembered import Remembered
from obsmart.llm.tables import read, use_small_batches

#: Stands for a space in the vocabulary's pieces.
SPACE = "▁"
#: Signs and digits, which share no piece with letters.
SIGNS = r"\x00-@\[-`{-\xbf\u2000-\u206f"
WORD = re.compile(f"{SPACE}*[^{SPACE}{SIGNS}]+|{SPACE}*[{SIGNS}]+|{SPACE}+")
#: Half the number of encoded words that a worker remembers.
REMEMBERED = 250_000
#: Characters of a short word, which is remembered, and of new words that are checked together.
SHORT, CHECKED_AT = 32, 512
#: Rank of a pair that is no piece.
NO_PIECE = 1 << 62
#: Bits of a symbol's place in an agenda entry; the score's rank is above them.
PLACE_BITS = 40
PLACES = (1 << PLACE_BITS) - 1


class PieceVocabulary:
    """A SentencePiece model whose pieces were made by merges."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        count = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(count)]
        special = [self.library.is_control(i) or self.library.is_unknown(i) for i in range(count)]
        in_bytes = [self.library.is_byte(i) for i in range(count)]
        self.end = self.library.eos_id()
        self.ids = {p: i for i, p in enumerate(pieces) if not special[i] and not in_bytes[i]}
        self.of_byte = {int(p[3:5], 16): i for i, p in enumerate(pieces) if in_bytes[i]}
        self.unknown = self.library.unk_id()
        places = {score: n for n, score in enumerate(sorted({self.library.get_score(i) for i in self.ids.values()}, reverse=True))}
        self.ranks = {p: places[self.library.get_score(i)] for p, i in self.ids.items() if len(p) > 1}
        if any("\n" in p or not WORD.fullmatch(p) for p in self.ranks):
            raise ValueError("a piece of this vocabulary spans several words or lines")
        strings = [p.replace(SPACE, " ").encode() for p in pieces]
        for byte, i in self.of_byte.items():
            strings[i] = bytes([byte])
        for i in np.flatnonzero(special):
            strings[i] = b""
        self.strings = pa.array(strings, pa.binary())
        self.line_end = np.array(self.merge("\n"), np.int32).tobytes()
        self.text_start = np.array(self.merge(self.library.normalize("\n")[:-1]), np.int32).tobytes()
        self.remembered = Remembered(self._pack, REMEMBERED)
        self.unchecked: list[tuple[str, bytes]] = []
        self.unchecked_size = 0

    def merge(self, word: str) -> list[int]:
        """The ids of one normalised word."""
        ids: list[int] = []
        for symbol in self._merge_short(word) if len(word) <= SHORT else self._merge_long(word):
            known = self.ids.get(symbol)
            ids += [known] if known is not None else [self.of_byte.get(b, self.unknown) for b in symbol.encode()]
        return ids

    def _merge_short(self, word: str) -> list[str]:
        symbols, rank_of = list(word), self.ranks.get
        agenda = [rank_of(a + b, NO_PIECE) for a, b in zip(symbols, symbols[1:], strict=False)]
        while agenda and (best := min(agenda)) < NO_PIECE:
            at = agenda.index(best)
            symbol = symbols[at] = symbols[at] + symbols.pop(at + 1)
            del agenda[at]
            if at < len(agenda):
                agenda[at] = rank_of(symbol + symbols[at + 1], NO_PIECE)
            if at:
                agenda[at - 1] = rank_of(symbols[at - 1] + symbol, NO_PIECE)
        return symbols

    def _merge_long(self, word: str) -> list[str]:
        symbols = list(word)
        end = len(symbols)
        after, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        rank_of = self.ranks.get
        agenda = []
        for i in range(end - 1):
            if (rank := rank_of(symbols[i] + symbols[i + 1])) is not None:
                agenda.append(rank << PLACE_BITS | i)
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            at = entry & PLACES
            follower = after[at]
            if follower == end or not (symbol := symbols[at]):
                continue
            symbol += symbols[follower]
            if rank_of(symbol) != entry >> PLACE_BITS:
                continue  # an earlier merge took one of the two symbols
            symbols[at], symbols[follower] = symbol, ""
            after[at] = beyond = after[follower]
            if beyond < end:
                before[beyond] = at
                if (rank := rank_of(symbol + symbols[beyond])) is not None:
                    heappush(agenda, rank << PLACE_BITS | at)
            previous = before[at]
            if previous >= 0 and (rank := rank_of(symbols[previous] + symbol)) is not None:
                heappush(agenda, rank << PLACE_BITS | previous)
        return [symbol for symbol in symbols if symbol]

    def _pack(self, word: str) -> bytes:
        """The ids of a word that isn't remembered, as 32-bit integers."""
        packed = np.array(self.merge(word), np.int32).tobytes()
        self.unchecked.append((word, packed))
        self.unchecked_size += len(word)
        if self.unchecked_size >= CHECKED_AT:
            self.check()
        return packed

    def check(self) -> None:
        """Encodes the new words with the library, too, and fails if any id differs.

        The words go there as lines of one text, since no piece reaches over a line's end.
        """
        if not self.unchecked:
            return
        lines = "\n".join(["", *(word for word, _ in self.unchecked)])
        own = self.line_end.join([self.text_start, *(packed for _, packed in self.unchecked)])
        if np.array(self.library.encode(lines), np.int32).tobytes() != own:
            raise ValueError("the library encodes a word otherwise: this vocabulary needs more than merges by score")
        self.unchecked, self.unchecked_size = [], 0

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` and an end id."""
        known, pack = self.remembered, self._pack
        words = WORD.findall(self.library.normalize(text))
        if words and max(map(len, words)) > SHORT:
            packed = [known[word] if len(word) <= SHORT else pack(word) for word in words]
        else:
            packed = list(map(known.__getitem__, words))
        packed.append(np.int32(self.end).tobytes())
        return np.frombuffer(b"".join(packed), np.int32)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids, without the space that encoding puts in front."""
        pieces = self.strings.take(ids.flatten())
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces), b"")
        return pa.array([data.as_py().decode("utf-8", "replace").removeprefix(" ") for data in joined], pa.string())


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)


class PieceCodec:
    """Column functions that encode texts and decode ids with one model file.

    The file is read once, by the caller's process, and its few hundred
    kilobytes are broadcast.
    """

    def __init__(self, spark: SparkSession, path: str):
        use_small_batches(spark)
        with open(path, "rb") as file:
            model = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            pieces = vocabulary(model.value)
            ids = [pieces.encode(text.as_py() or "") for text in texts]
            pieces.check()
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            return vocabulary(model.value).decode(ids)

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """Ids of ``text`` and an end id; a null text is empty."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The text of ``ids``; null is empty."""
        return self._decode(ids)


def default_vocabulary() -> str:
    """The merge-type model file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``piece_ids`` of the text and the ``decoded_text`` of those ids.

    Columns of these names are replaced. Null and empty texts have the end id
    only; repeated rows stay; an empty table stays empty.
    """
    codec = PieceCodec(docs.sparkSession, model_path)
    # The expression between the two calls makes Spark encode once and reuse the ids.
    ids = F.coalesce("piece_ids", F.array().cast("array<int>"))
    return docs.withColumn("piece_ids", codec.encode(F.col("text"))).withColumn("decoded_text", codec.decode(ids))


def piece_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document the number of ids and digests of the ids and the decoded text."""
    listed = F.translate(F.to_json("piece_ids"), ",[]", " ")
    return round_trip(docs.select("doc_id", "text"), model_path).select(
        "doc_id",
        F.size("piece_ids").cast("bigint").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded into pieces and decoded again."""
    return piece_digests(read(spark, tables_dir, "documents"), default_vocabulary())

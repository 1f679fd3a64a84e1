"""SentencePiece encoding against the library, on texts made up for these tests and on whole documents."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from obsmart.llm import sentence_pieces


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=sentence_pieces.default_vocabulary())


def odd_texts():
    rng = random.Random(3)
    texts = [None, "", " ", "   ", " a", "a  ", "▁", "▁▁ ▁a", "\x00", "\n\n a\n", "é😀 ﬁ x", "</s><s><unk><0x41>", "\t 12.5%"]
    texts += ["ab" * 5000, " " * 500 + "x", "한국어 ​ x", "﻿ x"]
    return texts + ["".join(rng.choice(" ▁ab\n\x00éß😀<s>0.,") for _ in range(rng.randrange(60))) for _ in range(500)]


def test_ids_and_texts_equal_the_library(spark, library):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("text")
    table = spark.createDataFrame([(t,) for t in odd_texts()], "text string").unionByName(documents)
    table = table.withColumn("piece_ids", F.lit("clash")).repartition(4)
    rows = sentence_pieces.round_trip(table, sentence_pieces.default_vocabulary()).collect()
    assert len(rows) == table.count()
    for row in rows:
        ids = library.encode(row.text or "", add_eos=True)
        assert row.piece_ids == ids
        assert row.decoded_text == library.decode(ids)


def test_the_batch_check_finds_a_wrong_id():
    with open(sentence_pieces.default_vocabulary(), "rb") as file:
        pieces = sentence_pieces.PieceVocabulary(file.read())
    pieces.encode("some words.")
    pieces.check()
    pieces.ranks.pop("▁this")
    with pytest.raises(ValueError, match="merges by score"):
        pieces.encode("this other")
        pieces.check()

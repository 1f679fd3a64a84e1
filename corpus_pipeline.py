"""Prepares a text corpus for training, stage by stage.

Every stage takes what its predecessor kept; all but the last return the columns
of ``documents``. ``run`` applies them in order and stores each stage's result,
so that a stage is computed once and a lost executor costs a reread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.llm import bpe, exact_dedup, language, mixing, near_dedup
from obsmart.llm.tables import read
from obsmart.session import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters
    and those between two languages go."""
    found = language.predict(spark, language.fit(docs.where(~language.held_out())), F.col("text"))
    clear = (F.col("found.language") != language.UNKNOWN) & ~F.col("found.ambiguous")
    return docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found")).where(clear).select("doc.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample of the token budget in which sources, languages and topics come near their target shares."""
    cells = docs.select(
        F.struct(*docs.columns).alias("doc"),
        "doc_id",
        "source",
        "lang",
        mixing.topic(F.col("text")).alias("topic"),
        mixing.token_count(F.col("text")).alias("tokens"),
    )
    return mixing.sample_to_targets(cells, targets=mixing.TARGETS, budget=mixing.BUDGET).where("sampled").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document, checked by decoding them."""
    encoded = bpe.round_trip(docs.select("doc_id", "text"), bpe.default_vocabulary())
    return encoded.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").alias("n_tokens"),
        (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias("restored"),
    )


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", drop_exact_duplicates),
    ("near deduplication", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name=name.replace(" ", "-"))
    return docs

"""Exact duplicates of texts, with frequent texts split off before the shuffle.

Texts are compared by the SHA-256 digest of their normalised form. A
Misra-Gries summary of all digests names the candidates for very frequent
ones; an exact count verifies them, and the few verified winners are broadcast,
so that the copies of a frequent text are resolved where they are read. Every
other digest is resolved by an ordinary shuffle, whose groups are small by
construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsmart.llm.tables import filter_by_ids, read
from obsmart.session import materialize

#: Counters of one summary. Any digest held by more than about one row in
#: ``TRACKED / 4`` is certain to be among them.
TRACKED = 4096
#: Most digests that are verified and broadcast.
MOST_FREQUENT = 1024
#: Keys of id and digest up to which a list of them is broadcast, some tens of megabytes.
BROADCAST_KEYS = 500_000
#: First-level groups in which the tasks' summaries are merged.
MERGE_GROUPS = 64

EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       min(doc_id) OVER w AS keep_id,
       count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept,
       text_sha256
FROM hashed
WINDOW w AS (PARTITION BY text_sha256)
"""


def normalised_text(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def frequent_values(rows: DataFrame, column: str) -> DataFrame:
    """At most ``MOST_FREQUENT`` candidates for the most frequent values of ``column``.

    Every task keeps a Misra-Gries summary of bounded size; the summaries are
    merged in two levels, so no task receives more than a share of them.
    """
    summaries = (
        rows.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(F.expr(f"approx_top_k_accumulate({column}, {TRACKED})").alias("summary"))
    )
    # Grouped by a constant: a task without rows must not add a summary without a type.
    merged = summaries.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(summary, {TRACKED})").alias("summary"))
    top = F.expr(f"approx_top_k_estimate(summary, {MOST_FREQUENT})")
    return merged.select(F.explode(top).alias("found")).select(F.col("found.item").alias(column))


def label_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the smallest id with an
    equal text), ``group_size``, ``kept`` and ``text_sha256``.

    A null text equals an empty one. Rows that repeat the smallest id of their
    group are all kept. A null id never wins over another id; a group with null
    ids only keeps all its rows. Other columns are not read.
    """
    digests = materialize(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.sha2(normalised_text(F.col(text_column)), 256).alias("text_sha256"),
        ),
        name="text-digests",
    )
    candidates = F.broadcast(frequent_values(digests, "text_sha256"))
    winners = materialize(
        digests.join(candidates, "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1"),
        name="frequent-texts",
    )
    winners = F.broadcast(winners)
    frequent = digests.join(winners, "text_sha256")
    same_text = Window.partitionBy("text_sha256")
    others = (
        digests.join(winners, "text_sha256", "left_anti")
        .withColumn("keep_id", F.min("doc_id").over(same_text))
        .withColumn("group_size", F.count("*").over(same_text))
    )
    return frequent.unionByName(others).select(
        F.col("doc_id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each text, one with the smallest id.

    Rows are told apart by id and text together, so an id that occurs with several
    texts loses only the copies among them. Of rows that are equal in both, any one stays.
    """
    labels = materialize(label_duplicates(docs, id_column, text_column), name="duplicates")
    key = F.struct(F.col(id_column), F.unhex("text_sha256")).alias("row_key")
    digest = F.sha2(normalised_text(F.col(text_column)), 256)
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.struct(F.col(id_column), F.unhex(digest)).alias("row_key"))
    dropped = materialize(labels.where("NOT kept").select(key).distinct(), name="dropped")
    kept = filter_by_ids(keyed, dropped, "row_key", keep=False, most=BROADCAST_KEYS)
    repeated = labels.where("kept").groupBy(key).count().where("count > 1").select("row_key")
    repeated = materialize(repeated, name="repeated")
    if not repeated.isEmpty():
        once = filter_by_ids(kept, repeated, "row_key", keep=True, most=BROADCAST_KEYS).dropDuplicates(["row_key"])
        kept = filter_by_ids(kept, repeated, "row_key", keep=False, most=BROADCAST_KEYS).unionByName(once)
    return kept.select("row.*")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return label_duplicates(read(spark, tables_dir, "documents"))

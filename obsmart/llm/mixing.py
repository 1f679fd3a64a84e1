"""Sampling a corpus towards target shares of its sources, languages and topics.

A token budget fixes the size of the sample. Token counts of the cells (source x
language x topic) are raked by iterative proportional fitting: each pass scales
the weights so that one margin after the other has its target share, until all
hold together. Whatever is too small for its share is taken whole, and the others
share what it leaves open, so a small cell never shrinks the sample. Documents
are then sampled with their cell's probability.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsmart.llm.tables import read
from obsmart.session import materialize

#: Subjects and their telltale patterns; the first that matches names the topic.
TOPICS = {
    "licensing": r"(?i)licensed under|all rights reserved|copyright",
    "contact": r"\w@\w|\d{3}-\d{4}",
    "tabular": r"\w \| \w",
}
OTHER_TOPIC = "general"
#: Target shares of a corpus. Values that aren't named share the rest equally, so
#: every source has the same share.
TARGETS = {
    "source": {},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.1},
    "topic": {OTHER_TOPIC: 0.9, "tabular": 0.04, "contact": 0.03, "licensing": 0.02},
}
#: Expected tokens of a corpus's sample, as a share of all its tokens.
BUDGET = 0.9
#: Exponent of a margin's own shares where no target is given: 1 leaves them as
#: they are, 0 makes them equal.
TEMPER = 0.8
#: Largest relative error of a margin, and the most rounds of fitting passes.
TOLERANCE, MOST_ROUNDS, PASSES = 0.001, 20, 3
#: Weight up to which a cell that is taken whole may be scaled.
MOST_WEIGHT = 1e6
#: Cells up to which one task rakes them and their weights are broadcast.
BROADCAST_CELLS = 100_000


def topic(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    """The first topic whose pattern occurs in ``text``, else ``OTHER_TOPIC``."""
    found = F.lit(OTHER_TOPIC)
    for name, pattern in reversed(topics.items()):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return found


def token_count(text: Column) -> Column:
    """The number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def budget_factor(groups: DataFrame, budget: float) -> float:
    """The factor of ``weight`` at which the ``groups`` give ``budget`` tokens.

    A group gives its ``tokens`` times its scaled weight, and at most all of them.
    The factor rises from below; each step takes further groups whole.
    """
    factor = 0.0
    while True:
        whole = F.col("weight") * factor >= 1
        taken, rest = groups.agg(
            F.sum(F.when(whole, F.col("tokens")).otherwise(0)),
            F.sum(F.when(whole, 0.0).otherwise(F.col("weight") * F.col("tokens"))),
        ).first()
        wanted = (budget - taken) / rest if rest else factor
        if wanted <= factor * (1 + 1e-9):
            return factor
        factor = wanted


def with_target(cells: DataFrame, margin: str, targets: Mapping[str, float] | None, budget: float) -> DataFrame:
    """``cells`` with the tokens that ``margin``'s value should give, as ``target_<margin>``."""
    groups = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens"))
    named = F.lit(None).cast("double")
    if targets:
        named = F.element_at(F.create_map(*[F.lit(x) for pair in targets.items() for x in pair]), F.col(margin))
    others = groups.where(named.isNull()).count() if targets is not None else 0
    equal = max(0.0, 1.0 - sum((targets or {}).values())) / max(1, others)

    def share(tokens: Column) -> Column:
        return F.pow(tokens, F.lit(TEMPER)) if targets is None else F.coalesce(named, F.lit(equal))

    factor = budget_factor(groups.select("tokens", (share(F.col("tokens")) / F.col("tokens")).alias("weight")), budget)
    present = F.sum("tokens").over(Window.partitionBy(margin))
    return cells.withColumn(f"target_{margin}", F.least(present.cast("double"), share(present) * factor))


def rake(
    cells: DataFrame, margins: Sequence[str], targets: Mapping[str, Mapping[str, float]], budget: float
) -> DataFrame:
    """``cells`` with the ``weight`` that gives every margin its target share of ``budget`` tokens.

    ``cells`` has the ``margins`` columns and positive ``tokens``. A cell gives
    its tokens times its weight, and all of them from weight 1. A margin's
    target is taken from ``targets`` (values missing there share the rest
    equally), or else from its own shares to the power ``TEMPER``. Where no
    weights meet all targets, the passes end once the error stays the same.
    """
    few = cells.count() <= BROADCAST_CELLS
    cells = cells.coalesce(1) if few else cells
    for margin in margins:
        cells = with_target(cells, margin, targets.get(margin), budget)
    cells = materialize(cells.withColumn("weight", F.lit(1.0)), name="cell-targets")
    given = F.least(F.lit(1.0), F.col("weight")) * F.col("tokens")

    before = math.inf
    for _ in range(MOST_ROUNDS):
        cells = cells.coalesce(1) if few else cells
        for _ in range(PASSES):
            for margin in margins:
                same_value, target = Window.partitionBy(margin), F.col(f"target_{margin}")
                whole = F.sum(F.when(F.col("weight") >= 1, F.col("tokens")).otherwise(0)).over(same_value)
                held = F.sum(given).over(same_value)
                # What the whole cells leave open is for the others to fill, where they can.
                scale = (
                    F.when((target > whole) & (held > whole), (target - whole) / (held - whole))
                    .when(held > 0, target / held)
                    .otherwise(1.0)
                )
                cells = cells.withColumn("weight", F.least(F.lit(MOST_WEIGHT), F.col("weight") * scale))
        errors = [
            F.abs(F.sum(given).over(Window.partitionBy(margin)) - F.col(f"target_{margin}"))
            / F.greatest(F.col(f"target_{margin}"), F.lit(1e-9))
            for margin in margins
        ]
        cells = materialize(cells.withColumn("error", F.greatest(F.lit(0.0), *errors)), name="raked-cells")
        error = cells.agg(F.max("error")).first()[0] or 0.0
        if error <= TOLERANCE or abs(before - error) <= 0.01 * error:
            break
        before = error
    return cells


def sample_to_targets(
    rows: DataFrame,
    margins: Sequence[str] = ("source", "lang", "topic"),
    targets: Mapping[str, Mapping[str, float]] | None = None,
    id_column: str = "doc_id",
    seed: int = 0,
    budget: float | None = None,
) -> DataFrame:
    """``rows`` with ``weight``, ``probability`` and ``sampled``.

    ``rows`` has the ``margins`` and ``tokens``. A null is a margin value of its
    own. ``budget`` is the share of all tokens that the sample is expected to
    have: cells that are too small for their target are sampled whole, and the
    others share the rest. Without a budget the sample is the largest one that
    has the target shares exactly, which a single small cell can make small.
    Rows with equal ids are drawn together. Cells without tokens have
    probability 0. Columns of the result's names are replaced.
    """
    rows = rows.drop("weight", "probability", "sampled")
    cells = rows.groupBy(*margins).agg(F.sum("tokens").alias("tokens"))
    cells = materialize(cells, name="cells").where("tokens > 0")
    # One token in all is so little that no cell is too small for its share.
    tokens = 1.0 if budget is None else budget * (cells.agg(F.sum("tokens")).first()[0] or 0)
    raked = rake(cells, margins, targets or {}, tokens)
    largest, count = raked.agg(F.max("weight"), F.count("*")).first()
    factor = 1.0 / (largest or 1.0) if budget is None else budget_factor(raked, tokens)
    weights = raked.select(*[F.col(m).alias(f"cell_{m}") for m in margins], (F.col("weight") * factor).alias("weight"))
    weights = F.broadcast(weights) if count <= BROADCAST_CELLS else weights
    same_cell = [F.col(m).eqNullSafe(F.col(f"cell_{m}")) for m in margins]
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 11) / F.lit(float(1 << 53))
    return (
        rows.join(weights, same_cell, "left")
        .drop(*[f"cell_{m}" for m in margins])
        .withColumn("weight", F.coalesce("weight", F.lit(0.0)))
        .withColumn("probability", F.least(F.lit(1.0), F.col("weight")))
        .withColumn("sampled", draw < F.col("probability"))
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's cell, sampling probability and whether it is sampled."""
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", topic(F.col("text")).alias("topic"), token_count(F.col("text")).alias("tokens")
    )
    return sample_to_targets(materialize(docs, name="document-cells"), targets=TARGETS, budget=BUDGET)

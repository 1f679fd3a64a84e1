"""Newest-wins operators.

Three different rules live here and must not be merged:

* ``keep_greatest`` keeps one row per key (per-key newest wins);
* ``rows_of_greatest`` keeps every row of the greatest member of a group
  (a whole snapshot wins, so a row missing from it disappears);
* the keyed upsert in ``operators.merge`` replaces only the keys supplied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PICK = "_greatest"


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` columns are greatest.

    Rows still tied on ``order`` are compared on their remaining columns in
    table order, nulls lowest, so the result is deterministic.

    This is an aggregate, ``max(struct(order, rest))``, rather than a
    ``row_number`` window: the partial aggregate runs before the shuffle, so a
    key holding a large share of all rows (a location requested in every
    batch) is reduced map-side and never gathered into one task.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias(_PICK))
    return picked.select(*[F.col(k) if k in keys else F.col(f"{_PICK}.{k}").alias(k) for k in df.columns])


def greatest_members(df: DataFrame, group: Sequence[str], member: str) -> DataFrame:
    """One row per ``group``: its greatest ``member`` value.

    Members are made distinct first, which a task does by hashing. The greatest text
    of a group is found by sorting, so a task would else sort every row that it reads.
    The shuffle between keeps Spark from merging both steps into that one.
    """
    group = list(group)
    distinct = df.select(*group, member).distinct().repartition(*group)
    return distinct.groupBy(*group).agg(F.max(member).alias(member))


def rows_of_greatest(df: DataFrame, group: Sequence[str], member: str) -> DataFrame:
    """Every row whose ``member`` value is the greatest of its ``group``.

    The greatest member per group is a small partial aggregate; joining it
    back needs no shuffle of the rows when adaptive execution finds the member
    table small enough to broadcast, and stays a sort-merge join otherwise.
    """
    return df.join(greatest_members(df, group, member), [*group, member], "left_semi")

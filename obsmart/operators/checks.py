"""Generic data-quality operators; each returns the violating rows.

Null handling follows the usual warehouse test semantics: ranges, accepted
values and relationships let nulls pass, uniqueness ignores null keys, and an
expression check fails only where the expression is false.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_violations(df: DataFrame, columns: Sequence[str], ids: Sequence[str]) -> DataFrame:
    """One row per input row and listed column that is null: column_name + ids."""
    stacked = F.explode(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    ).alias("column_name")
    return df.select(stacked, *ids).where(F.col("column_name").isNotNull())


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by two or more rows, with the count; rows with a null key part are ignored."""
    non_null = df
    for k in keys:
        non_null = non_null.where(F.col(k).isNotNull())
    return non_null.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")


def range_violations(
    df: DataFrame, ranges: Sequence[tuple[str, float | None, float | None]], ids: Sequence[str]
) -> DataFrame:
    """One row per input row and column outside its inclusive range: ids, column_name, value."""
    cells = []
    for name, low, high in ranges:
        c = F.col(name)
        bad = F.lit(False)
        if low is not None:
            bad = bad | (c < F.lit(low))
        if high is not None:
            bad = bad | (c > F.lit(high))
        cells.append(F.when(bad, F.struct(F.lit(name).alias("column_name"), c.cast("double").alias("value"))))
    return (
        df.select(*ids, F.explode(F.array(*cells)).alias("_bad"))
        .where(F.col("_bad").isNotNull())
        .select(*ids, "_bad.column_name", "_bad.value")
    )


def value_violations(df: DataFrame, column: str, accepted: Sequence) -> DataFrame:
    """Rows whose ``column`` is not null and not among ``accepted``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))


def orphan_rows(child: DataFrame, parent: DataFrame, keys: Sequence[str], parent_keys: Sequence[str] | None = None) -> DataFrame:
    """Child rows with non-null keys that match no parent row (exact equality)."""
    parent_keys = list(parent_keys or keys)
    renamed = parent.select(*[F.col(p).alias(k) for p, k in zip(parent_keys, keys)]).distinct()
    non_null = child
    for k in keys:
        non_null = non_null.where(F.col(k).isNotNull())
    return non_null.join(renamed, list(keys), "left_anti")


def expression_violations(df: DataFrame, expression: Column) -> DataFrame:
    """Rows where ``expression`` is false; a null result passes."""
    return df.where(~F.coalesce(expression, F.lit(True)))

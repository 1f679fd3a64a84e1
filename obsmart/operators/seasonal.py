"""Trailing seasonal baselines and z-score flags over long time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsmart.functions import epoch_micros, z_score

MICROS_PER_DAY = 86_400 * 1_000_000


def trailing_baselines(
    df: DataFrame,
    series: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    lookback_days: int,
) -> DataFrame:
    """Replace each of ``value_cols`` by a struct of its ``value`` and the count, mean
    and sample deviation of comparable earlier values of that column.

    Comparables share the ``series`` columns and the UTC hour of day, and lie in
    ``[t - lookback_days, t)``: a value exactly ``lookback_days`` earlier counts,
    the value at ``t`` does not, and gaps never widen the window. This is a
    range frame over microseconds, so it equals the interval self-join without
    materializing its pairs. Each window partition holds one row per day of
    history, so no partition grows with the number of locations. All columns share
    one frame, so a row is shuffled and sorted once and not once a column.
    """
    hod = "_hour_of_day"
    frame = (
        Window.partitionBy(*series, hod)
        .orderBy("_t")
        .rangeBetween(-lookback_days * MICROS_PER_DAY, -1)
    )
    timed = df.withColumn(hod, F.hour(time_col)).withColumn("_t", epoch_micros(F.col(time_col)))
    return timed.withColumns({
        c: F.struct(
            F.col(c).alias("value"),
            F.count(c).over(frame).alias("comparable_obs_count"),
            F.avg(c).over(frame).alias("baseline_mean"),
            F.stddev_samp(c).over(frame).alias("baseline_std"),
        )
        for c in value_cols
    }).drop(hod, "_t")


def flag_outliers(scored: DataFrame, value_col: str, min_comparables: int, threshold: float) -> DataFrame:
    """Rows with at least ``min_comparables`` and ``|z| >= threshold``; adds ``z_score``."""
    z = z_score(F.col(value_col), F.col("baseline_mean"), F.col("baseline_std"))
    return (
        scored.where(F.col("comparable_obs_count") >= min_comparables)
        .withColumn("z_score", z)
        .where(F.abs(F.col("z_score")) >= threshold)
    )

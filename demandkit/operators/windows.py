"""Per-series window operators.

Every window is partitioned by the series keys and ordered by week, so a
series never spans tasks and different series never share one. Row
positions, not calendar gaps, define neighbours and trailing frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.columns import DIMENSIONS, UNITS, WEEK
from demandkit.functions.transforms import period_labels


def series_window(keys: list[str] = DIMENSIONS, order: str = WEEK):
    return Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)


def neighbor_average(
    df: DataFrame,
    keys: list[str] = DIMENSIONS,
    value: str = UNITS,
    output: str = "moving_average",
    scale: int = 4,
) -> DataFrame:
    """Mean of the previous and next rows, without the row itself.

    A missing neighbour is replaced by the row itself (the nearest existing
    row): the first row gives ``(x1 + x2) / 2`` and a lone row ``x1``. Edges
    are found by position, so a real null neighbour stays null. The result is
    rounded half up to ``scale`` places.
    """
    w = series_window(keys)
    x = F.col(value)
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    has_next = F.lead(F.lit(1)).over(w).isNotNull()
    prev = F.when(has_prev, F.lag(value).over(w)).otherwise(x)
    nxt = F.when(has_next, F.lead(value).over(w)).otherwise(x)
    return df.withColumn(output, F.round((prev + nxt) / 2, scale).cast("double"))


def rolling_stats(
    df: DataFrame,
    keys: list[str] = DIMENSIONS,
    value: str = UNITS,
    window: int = 12,
    mean: str | None = "rolling_mean",
    std: str | None = "rolling_std",
) -> DataFrame:
    """Trailing mean and sample deviation of ``window`` rows; null until the frame is full."""
    w = series_window(keys)
    frame = w.rowsBetween(-(window - 1), 0)
    full = F.row_number().over(w) >= window
    x = F.col(value).cast("double")
    out = df
    if mean:
        out = out.withColumn(mean, F.when(full, F.avg(x).over(frame)))
    if std:
        out = out.withColumn(std, F.when(full, F.stddev_samp(x).over(frame)))
    return out


def lag_difference(df: DataFrame, column: str, keys: list[str] = DIMENSIONS, periods: int = 1, output: str = "difference") -> DataFrame:
    """``x - x.shift(periods)`` within each series."""
    w = series_window(keys)
    return df.withColumn(output, F.col(column) - F.lag(column, periods).over(w))


def row_position(df: DataFrame, keys: list[str] = DIMENSIONS, output: str = "position", count: str | None = "series_rows") -> DataFrame:
    """Zero-based position of each row in its series, and the series length."""
    w = series_window(keys)
    out = df.withColumn(output, (F.row_number().over(w) - 1).cast("int"))
    if count:
        out = out.withColumn(count, F.count(F.lit(1)).over(Window.partitionBy(*keys)).cast("int"))
    return out


def holdout_split(df: DataFrame, keys: list[str] = DIMENSIONS, test: int = 50, validation: int = 120, output: str = "split") -> DataFrame:
    """Label the last ``test`` rows 'test', the ``validation`` before them
    'validation' and the rest 'train'; short series fill test first."""
    w = Window.partitionBy(*keys).orderBy(F.col(WEEK).desc())
    from_end = F.row_number().over(w)
    label = F.when(from_end <= test, "test").when(from_end <= test + validation, "validation").otherwise("train")
    return df.withColumn(output, label)


def tail_rows(df: DataFrame, n: int, keys: list[str] = DIMENSIONS) -> DataFrame:
    """The last ``n`` rows of every series; all rows of shorter series."""
    w = Window.partitionBy(*keys).orderBy(F.col(WEEK).desc())
    return df.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= n).drop("_k")


def add_period_labels(
    df: DataFrame,
    keys: list[str] = DIMENSIONS,
    frequency: int = 52,
    start_year: int = 1,
    start_period: int = 1,
) -> DataFrame:
    """``period`` and ``sub_period`` from each row's position in its series."""
    w = series_window(keys)
    period, sub = period_labels(F.row_number().over(w) - 1, frequency, start_year, start_period)
    return df.withColumn("period", period).withColumn("sub_period", sub)

"""Classical additive decomposition, natively with window functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.columns import DIMENSIONS, UNITS, WEEK


def seasonal_decompose(df: DataFrame, keys: list[str] = DIMENSIONS, value: str = UNITS, period: int = 52, min_rows: int | None = None) -> DataFrame:
    """Trend, seasonal and residual parts of every series.

    The trend is the centred moving average of ``period`` rows, for an even
    period over ``period + 1`` rows with half weight at both ends; it is null
    for the first and last ``period div 2`` rows. The seasonal part of a
    phase (position mod period) is the mean of ``value - trend`` over rows
    with a trend, centred so the phase means sum to zero. Only series with at
    least ``min_rows`` rows (default two periods) are decomposed.

    All windows share the series partitioning, so the plan shuffles once, and
    two orders, so it sorts twice.
    """
    min_rows = 2 * period if min_rows is None else min_rows
    half = period // 2
    w = Window.partitionBy(*keys).orderBy(WEEK)
    whole = (Window.unboundedPreceding, Window.unboundedFollowing)
    n = F.count(F.lit(1)).over(w.rowsBetween(*whole))
    x = F.col(value).cast("double")
    base = df.select(*keys, WEEK, x.alias(value)).withColumn("_n", n).filter(F.col("_n") >= min_rows)
    base = base.withColumn("_i", F.row_number().over(w) - 1)
    if period % 2 == 0:
        inner = F.sum(value).over(w.rowsBetween(-(half - 1), half - 1))
        ends = (F.lag(value, half).over(w) + F.lead(value, half).over(w)) / 2
        trend = (inner + ends) / period
    else:
        trend = F.avg(value).over(w.rowsBetween(-half, half))
    defined = (F.col("_i") >= half) & (F.col("_i") <= F.col("_n") - 1 - half)
    base = base.withColumn("trend", F.when(defined, trend))
    base = base.withColumn("_phase", F.pmod(F.col("_i"), F.lit(period)))
    phase = Window.partitionBy(*keys, "_phase").orderBy(WEEK)
    phase_mean = F.avg(F.col(value) - F.col("trend")).over(phase.rowsBetween(*whole))
    base = base.withColumn("_pm", phase_mean)
    first_of_phase = F.row_number().over(phase) == 1
    base = base.withColumn("_first", first_of_phase)
    centre = F.avg(F.when(F.col("_first"), F.col("_pm"))).over(Window.partitionBy(*keys))
    base = base.withColumn("seasonal", F.col("_pm") - centre)
    base = base.withColumn("residual", F.col(value) - F.col("trend") - F.col("seasonal"))
    return base.select(*keys, WEEK, value, "trend", "seasonal", "residual")

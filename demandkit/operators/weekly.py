"""Weekly series: sums per key and week, gap filling, weighted averages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.columns import DIMENSIONS, UNITS, WEEK
from demandkit.session import fit_partitions

#: Sales rows in a partition of whole series.
ROWS_TOGETHER = 400_000


def _date(value) -> Column:
    if isinstance(value, (dt.date, str)):
        return F.lit(str(value)).cast("date")
    return value


def before(df: DataFrame, cutoff, column: str = WEEK) -> DataFrame:
    """Rows strictly before the cutoff date; the filter reaches the Parquet scan."""
    return df.filter(F.col(column) < _date(cutoff))


def between_dates(df: DataFrame, start, end, column: str = WEEK) -> DataFrame:
    """Rows from ``start`` to ``end``, both inclusive."""
    return df.filter(F.col(column).between(_date(start), _date(end)))


def series_together(long: DataFrame, rows: int, by: list[str] = DIMENSIONS) -> DataFrame:
    """Sales rows shuffled so that equal values of ``by`` share a partition.

    Sums per series week and windows over series then need no shuffle of their
    own. Few series weeks have more than one row, so summing them before the
    shuffle would hardly make it smaller. ``rows``, the size of the table, sets
    the number of partitions, which keeps each at the same size however large
    the table is.
    """
    parts = fit_partitions(long.sparkSession, rows, ROWS_TOGETHER)
    return long.repartition(parts, *[F.col(c) for c in by])


def weekly_units(
    long: DataFrame,
    keys: list[str] = DIMENSIONS,
    cutoff=None,
    value: str = UNITS,
    zero_fill: bool = True,
    count_rows: bool = False,
) -> DataFrame:
    """Sum units per key and week, reading missing units as zero.

    Every row counts, repeats and restatements included; weeks without rows
    stay absent. The sum is decimal, so totals are exact.
    """
    df = long if cutoff is None else before(long, cutoff)
    v = F.coalesce(F.col(value), F.lit(0)) if zero_fill else F.col(value)
    aggs = [F.sum(v).alias(value)]
    if count_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    return df.groupBy(*keys, WEEK).agg(*aggs)


def fill_week_gaps(weekly: DataFrame, keys: list[str] = DIMENSIONS, value: str = UNITS, step_days: int = 7) -> DataFrame:
    """One row per week from each series' first to last week.

    Absent weeks get zero units and ``filled`` true. The missing weeks between
    two consecutive rows are generated from the row itself, so nothing is
    joined and no series is collected.
    """
    w = Window.partitionBy(*keys).orderBy(WEEK)
    nxt = F.lead(WEEK).over(w)
    with_next = weekly.select(*keys, WEEK, value, nxt.alias("_next"))
    present = with_next.select(*keys, WEEK, value, F.lit(False).alias("filled"))
    gaps = with_next.filter(F.col("_next").isNotNull() & (F.datediff("_next", WEEK) > step_days))
    added = gaps.select(
        *keys,
        F.explode(
            F.sequence(F.date_add(WEEK, step_days), F.date_sub("_next", step_days), F.expr(f"INTERVAL {step_days} DAYS"))
        ).alias(WEEK),
        F.lit(0).cast(weekly.schema[value].dataType).alias(value),
        F.lit(True).alias("filled"),
    )
    return present.unionByName(added)


def weighted_average(
    df: DataFrame,
    by: list[str],
    value: str = UNITS,
    weight: str = UNITS,
    output: str = "weighted_average",
) -> DataFrame:
    """``sum(value * weight) / sum(weight)`` per group over rows where both are set.

    Null when no row qualifies or the weights sum to zero.
    """
    both = F.col(value).isNotNull() & F.col(weight).isNotNull()
    num = F.sum(F.when(both, F.col(value) * F.col(weight)))
    den = F.sum(F.when(both, F.col(weight)))
    # Both sums are exact decimals; the quotient is taken in double precision,
    # since a decimal quotient of these widths keeps only six places.
    return df.groupBy(*by).agg(F.try_divide(num.cast("double"), den.cast("double")).alias(output))

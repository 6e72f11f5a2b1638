"""How many differences a series needs before an ARIMA model is fitted."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.columns import DIMENSIONS
from demandkit.models.arima import seasonal_strength as explained_by_season
from demandkit.operators.smoothing import packed_series
from demandkit.session import ship_package

#: The KPSS statistic above which a level isn't stationary, at 5%.
KPSS_LIMIT = 0.463
#: The seasonal strength above which a season is differenced away.
STRENGTH_LIMIT = 0.64


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def difference(values: Column, lag: int = 1) -> Column:
    """Each value of an array less the one ``lag`` places before it."""
    n = F.greatest(F.size(values) - lag, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(lag + 1), n), F.slice(values, F.lit(1), n), lambda now, then: now - then)


def kpss(values: Column) -> Column:
    """KPSS statistic of an array around its mean; 0 if all values are equal.

    The long-run variance takes floor(3 sqrt(n) / 13) lags with falling weights.
    """
    n = F.size(values)
    lags = F.floor(3 * F.sqrt(n) / 13).cast("int")

    def statistic(e: Column) -> Column:
        def product(lag: Column) -> Column:
            return _total(F.zip_with(F.slice(e, lag + 1, n - lag), F.slice(e, F.lit(1), n - lag), lambda a, b: a * b)) / n

        weighted = F.transform(F.sequence(F.lit(0), lags), lambda j: F.when(j == 0, 1.0).otherwise(2 * (1 - j / (lags + 1))) * product(j))
        start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("squares"))
        run = F.aggregate(
            e, start, lambda s, x: F.struct((s["sum"] + x).alias("sum"), (s["squares"] + (s["sum"] + x) * (s["sum"] + x)).alias("squares")), lambda s: s["squares"]
        )
        return F.try_divide(run, _total(weighted) * n * n)

    centred = _with(_total(values) / n, lambda mean: F.transform(values, lambda x: x - mean))
    return F.when(F.array_min(values) == F.array_max(values), 0.0).otherwise(_with(centred, statistic))


def seasonal_strength(values: Column, period: int = 52) -> Column:
    """Share of an array's detrended variance that the season explains, from 0 to 1.

    Null for fewer than two periods of values. It comes from the decomposition
    of ``seasonal_decompose``, but the series stays in its array, so that no
    rows are sorted or joined.
    """

    @F.pandas_udf("double")
    def strength(series: pd.Series) -> pd.Series:
        return pd.Series([None if len(x) < 2 * period else 0.0 if np.ptp(x) == 0 else explained_by_season(x, period) for x in series], dtype="float64")

    return strength(values)


def differences_needed(weekly: DataFrame, keys: list[str] = DIMENSIONS, period: int = 52, min_rows: int = 20) -> DataFrame:
    """Seasonal and regular differences of every series of ``min_rows`` or more.

    A strong season is differenced first; then the series is differenced until
    its KPSS statistic is within the limit, twice at most.
    """
    ship_package(weekly.sparkSession)
    # An array of its own: a field of the rows would be taken out anew at each use.
    packed = packed_series(weekly, keys).where(F.size("rows") >= min_rows).select(*keys, F.transform("rows", lambda row: row["units"]).alias("x"))
    both = packed.withColumn("seasonal_strength", seasonal_strength(F.col("x"), period))
    both = both.withColumn("seasonal_differences", F.coalesce((F.col("seasonal_strength") > STRENGTH_LIMIT).cast("int"), F.lit(0)))
    both = both.withColumn("x", F.when(F.col("seasonal_differences") == 1, difference(F.col("x"), period)).otherwise(F.col("x")))
    once = difference(F.col("x"))
    tested = both.withColumn("kpss", kpss(F.col("x")))
    needed = F.when(F.col("kpss") <= KPSS_LIMIT, 0).when(_with(once, kpss) <= KPSS_LIMIT, 1).otherwise(2)
    return tested.select(*keys, "seasonal_strength", "seasonal_differences", "kpss", needed.alias("differences"))

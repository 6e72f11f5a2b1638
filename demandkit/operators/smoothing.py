"""Exponential smoothing of packed series as an ordered fold.

A series is an array in week order, as long as the calendar at most. Every
candidate weight is one fold over it, so nothing is refitted or joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.columns import DIMENSIONS, UNITS, WEEK

WEIGHTS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def packed_series(weekly: DataFrame, keys: list[str] = DIMENSIONS, value: str = UNITS) -> DataFrame:
    """One row per series with its ``rows``: week and units (double) in week order."""
    return weekly.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(WEEK, F.col(value).cast("double").alias("units")))).alias("rows"))


def _later(rows: Column) -> Column:
    return F.slice(rows, F.lit(2), F.size(rows))


def squared_error(rows: Column, weight: Column) -> Column:
    """Sum of squared one-step errors of smoothing with a weight."""
    start = F.struct(rows[0]["units"].alias("level"), F.lit(0.0).alias("total"))

    def step(state: Column, row: Column) -> Column:
        error = row["units"] - state["level"]
        return F.struct((state["level"] + weight * error).alias("level"), (state["total"] + error * error).alias("total"))

    return F.aggregate(_later(rows), start, step, lambda state: state["total"])


def smoothed_state(rows: Column, weight: Column, pace: float = 0.1) -> Column:
    """The last level, and the smoothed error and absolute error at ``pace``."""
    start = F.struct(rows[0]["units"].alias("level"), F.lit(0.0).alias("error"), F.lit(0.0).alias("size"))

    def step(state: Column, row: Column) -> Column:
        error = row["units"] - state["level"]
        return F.struct(
            (state["level"] + weight * error).alias("level"),
            (state["error"] + pace * (error - state["error"])).alias("error"),
            (state["size"] + pace * (F.abs(error) - state["size"])).alias("size"),
        )

    return F.aggregate(_later(rows), start, step)


def demand_shifts(weekly: DataFrame, cutoff: str, keys: list[str] = DIMENSIONS, limit: float = 0.5) -> DataFrame:
    """Series whose errors have long been on one side of their smoothed level.

    The weight is the one with the least squared error before ``cutoff``, the
    smallest of equal ones. ``signal`` is the smoothed error over the smoothed
    absolute error: near 1 or -1 when demand has moved, near 0 when errors
    cancel out, null without any error. Series that start later are left out.
    """
    packed = packed_series(weekly, keys)
    known = F.filter("rows", lambda row: row[WEEK] < F.lit(cutoff).cast("date"))
    tried = F.transform(F.array(*map(F.lit, WEIGHTS)), lambda w: F.struct(squared_error(F.col("known"), w).alias("total"), w.alias("weight")))
    fitted = packed.withColumn("known", known).where(F.size("known") > 0).select(*keys, "rows", F.array_min(tried)["weight"].alias("weight"))
    state = fitted.select(*keys, "weight", smoothed_state(F.col("rows"), F.col("weight")).alias("state"))
    out = state.select(*keys, "weight", "state.level", F.try_divide("state.error", "state.size").alias("signal"))
    return out.withColumn("shifted", F.coalesce(F.abs("signal") > limit, F.lit(False)))

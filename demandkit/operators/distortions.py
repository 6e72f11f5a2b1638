"""Periods of distorted sales, as candidates for the event calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.columns import UNITS, WEEK
from demandkit.operators.joins import broadcast_if_small


def distorted_periods(weekly: DataFrame, calendar: DataFrame, key: str, reach: int = 6, limit: float = 6.0) -> DataFrame:
    """Runs of weeks far from the median of the weeks around them.

    A week is distorted when its distance from the median of up to ``reach``
    rows on both sides exceeds ``limit`` times the usual distance of its
    ``key``. Consecutive ones on the same side are one period, and
    ``in_calendar`` tells whether a calendar row shares a day with it.
    """
    by_week = Window.partitionBy(key).orderBy(WEEK)
    around = F.sort_array(F.collect_list("units").over(by_week.rowsBetween(-reach, reach)))
    n = F.size("around")
    usual = (F.get("around", F.floor((n - 1) / 2).cast("int")) + F.get("around", F.floor(n / 2).cast("int"))) / 2
    rows = weekly.select(key, WEEK, F.col(UNITS).cast("double").alias("units")).withColumn("around", around).withColumn("effect", F.col("units") - usual)
    rows = rows.withColumn("typical", F.median(F.abs("effect")).over(Window.partitionBy(key)))
    far = rows.where((F.col("typical") > 0) & (F.abs("effect") > limit * F.col("typical"))).select(key, WEEK, "effect")

    goes_on = (F.lag(WEEK).over(by_week) == F.date_sub(WEEK, 7)) & (F.signum(F.lag("effect").over(by_week)) == F.signum("effect"))
    begins = far.withColumn("begins", F.when(goes_on, 0).otherwise(1))
    periods = begins.withColumn("period", F.sum("begins").over(by_week)).groupBy(key, "period")
    periods = periods.agg(F.date_sub(F.min(WEEK), 6).alias("start_date"), F.max(WEEK).alias("end_date"), F.count("*").cast("int").alias("weeks"), F.sum("effect").alias("unit_effect"))

    # Periods and calendar meet by day, so no range is compared.
    listed = calendar.where("start_date <= end_date").select(F.explode(F.sequence("start_date", "end_date")).alias("day")).distinct().withColumn("listed", F.lit(True))
    columns = [key, "start_date", "end_date", "weeks", "unit_effect"]
    days = periods.select(*columns, F.explode(F.sequence("start_date", "end_date")).alias("day")).join(broadcast_if_small(listed), "day", "left")
    return days.groupBy(*columns).agg(F.coalesce(F.max("listed"), F.lit(False)).alias("in_calendar"))

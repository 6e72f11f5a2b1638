"""Profiles of the past year, merged from one stored summary per week.

A summary holds what can be merged later: a count, a sketch of the distinct
partners and one of the units' quantiles. Each is a few kilobytes however many
rows it stands for, so a week's rows are read once, when the week is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.columns import UNITS, WEEK

#: Sizes of the sketches: distinct counts err by about 0.8%, ranks by about 0.5 points.
DISTINCT_LOG2, QUANTILE_K = 14, 800


def week_summaries(long: DataFrame, by: str, member: str = "partner") -> DataFrame:
    """One mergeable summary per value of ``by`` and week.

    Only rows with units count; a week without any has an empty summary. Rows
    without a week or a value of ``by`` are left out.
    """
    known = long.where(F.col(by).isNotNull() & F.col(WEEK).isNotNull())
    return known.groupBy(by, WEEK).agg(
        F.count(UNITS).alias("reported"),
        F.hll_sketch_agg(F.when(F.col(UNITS).isNotNull(), F.col(member)), DISTINCT_LOG2).alias("members"),
        F.kll_sketch_agg_double(F.col(UNITS).cast("double"), QUANTILE_K).alias("units"),
    )


def trailing_profiles(summaries: DataFrame, by: str, days: int = 364) -> DataFrame:
    """Counts, partners and quantiles of the ``days`` that end on each stored week."""
    day = F.unix_date(WEEK)
    past = Window.partitionBy(by).orderBy(day).rangeBetween(1 - days, 0)
    merged = summaries.select(
        by,
        WEEK,
        F.sum("reported").over(past).alias("reported"),
        F.hll_union_agg("members").over(past).alias("members"),
        F.kll_merge_agg_double("units").over(past).alias("units"),
    )

    def quantile(rank: float) -> F.Column:
        return F.when(F.col("reported") > 0, F.kll_sketch_get_quantile_double("units", F.lit(rank)))

    return merged.select(
        by,
        WEEK,
        "reported",
        F.hll_sketch_estimate("members").cast("double").alias("partners"),
        quantile(0.5).alias("units_median"),
        quantile(0.9).alias("units_p90"),
    )

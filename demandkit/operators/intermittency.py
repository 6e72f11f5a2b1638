"""Intermittent demand: classification per series and Croston forecasts.

Sparse or lumpy demand defeats smoothing and ARIMA models built for steady
series. The classic measures are the average interval between non-zero weeks
(ADI) and the squared coefficient of variation of the non-zero sizes (CV²);
their cut-offs 1.32 and 0.49 (Syntetos, Boylan and Croston, 2005) split series
into smooth, erratic, intermittent and lumpy demand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.columns import DIMENSIONS, UNITS, WEEK
from demandkit.operators.windows import series_window

# Demand classification cut-offs of Syntetos, Boylan and Croston (2005).
ADI_CUTOFF = 1.32
CV2_CUTOFF = 0.49


def intermittency(weekly: DataFrame, keys: list[str] = DIMENSIONS, value: str = UNITS) -> DataFrame:
    """Zero share, mean interval between non-zero weeks, CV² and demand class per series.

    Time is row position. The mean interval telescopes to ``(last non-zero
    position - first non-zero position) / (non-zero rows - 1)``, so one
    numbering window and one aggregation (on the same partitioning) suffice;
    no row pairs are formed. Interval and CV² need two non-zero weeks; the
    class is 'no_demand' without any and 'single_demand' with one.
    """
    x = F.col(value).cast("double")
    nonzero = x.isNotNull() & (x != 0)
    numbered = weekly.select(*keys, value, (F.row_number().over(series_window(keys)) - 1).alias("_pos"))
    agg = numbered.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(x == 0).alias("_zeros"),
        F.count_if(nonzero).alias("_nz"),
        F.min(F.when(nonzero, F.col("_pos"))).alias("_first"),
        F.max(F.when(nonzero, F.col("_pos"))).alias("_last"),
        F.avg(F.when(nonzero, x)).alias("_mean_size"),
        F.stddev_samp(F.when(nonzero, x)).alias("_sd_size"),
    )
    adi = F.when(F.col("_nz") >= 2, (F.col("_last") - F.col("_first")) / (F.col("_nz") - 1))
    cv2 = F.when(F.col("_nz") >= 2, F.try_divide(F.col("_sd_size"), F.col("_mean_size")) ** 2)
    out = agg.select(
        *keys,
        F.col("_n").cast("int").alias("weeks"),
        F.col("_zeros").cast("int").alias("zero_weeks"),
        F.col("_nz").cast("int").alias("nonzero_weeks"),
        (F.col("_zeros") / F.col("_n")).cast("double").alias("zero_share"),
        adi.cast("double").alias("mean_interval"),
        cv2.cast("double").alias("cv2"),
    )
    # A CV² without a value (non-zero sizes averaging zero) counts as high variation.
    steady = F.coalesce(F.col("cv2") < CV2_CUTOFF, F.lit(False))
    demand_class = (
        F.when(F.col("nonzero_weeks") == 0, "no_demand")
        .when(F.col("nonzero_weeks") == 1, "single_demand")
        .when(F.col("mean_interval") < ADI_CUTOFF, F.when(steady, "smooth").otherwise("erratic"))
        .otherwise(F.when(steady, "intermittent").otherwise("lumpy"))
    )
    return out.withColumn("demand_class", demand_class)


def croston(
    weekly: DataFrame,
    keys: list[str] = DIMENSIONS,
    value: str = UNITS,
    alpha: float = 0.1,
    horizon: int = 6,
) -> DataFrame:
    """Croston and Syntetos-Boylan (SBA) forecasts for every series with demand.

    Croston's method smooths the non-zero demand sizes ``y_j`` and the
    intervals ``q_j`` between them (in rows; the first interval counts from
    the series start) separately, each starting from its first value. With a
    fixed ``alpha`` the smoothed size after ``k`` demands has the closed form
    ``(1 - alpha)^(k-1) y_1 + sum_{j>=2} alpha (1 - alpha)^(k-j) y_j``, and
    likewise the interval, so the whole method is one numbering window and one
    aggregation, with no recursion. The forecast per week is size / interval,
    flat over ``horizon`` weeks after the series' last week; SBA multiplies
    it by ``1 - alpha / 2`` to remove Croston's bias.
    """
    x = F.col(value).cast("double")
    w = series_window(keys)
    series = Window.partitionBy(*keys)
    numbered = weekly.select(
        *keys,
        x.alias("_x"),
        (F.row_number().over(w) - 1).alias("_pos"),
        F.max(WEEK).over(series).alias("_last_week"),
    )
    demands = numbered.filter(F.col("_x").isNotNull() & (F.col("_x") != 0))
    wd = Window.partitionBy(*keys).orderBy("_pos")
    demands = demands.select(
        *keys,
        "_x",
        "_last_week",
        F.row_number().over(wd).alias("_j"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_k"),
        (F.col("_pos") - F.coalesce(F.lag("_pos").over(wd), F.lit(-1))).alias("_q"),
    )
    a = float(alpha)
    weight = F.when(F.col("_j") == 1, F.pow(F.lit(1.0 - a), F.col("_k") - 1)).otherwise(a * F.pow(F.lit(1.0 - a), F.col("_k") - F.col("_j")))
    smoothed = demands.groupBy(*keys).agg(
        F.sum(weight * F.col("_x")).alias("demand_size"),
        F.sum(weight * F.col("_q")).alias("demand_interval"),
        F.max("_k").cast("int").alias("demands"),
        F.max("_last_week").alias("_last_week"),
    )
    steps = smoothed.select("*", F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))).alias("step"))
    rate = F.col("demand_size") / F.col("demand_interval")
    return steps.select(
        *keys,
        F.col("step").cast("int").alias("step"),
        F.date_add(F.col("_last_week"), F.col("step") * 7).alias(WEEK),
        "demands",
        "demand_size",
        "demand_interval",
        rate.alias("forecast"),
        (rate * (1.0 - a / 2.0)).alias("forecast_sba"),
    )

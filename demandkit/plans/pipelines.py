"""Forecast pipelines from the sales tables to forecast tables.

Each is a chain of DataFrame steps: shape the weekly input, fit one model per
material and entity, write the model table, forecast from the written models
and write the forecast table. Writing the model table cuts the lineage, so a
lost executor never forces a refit of series already fitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.columns import MATERIAL_ENTITY, UNITS, WEEK
from demandkit.functions.text import strip_blanks
from demandkit.operators import events, reshape, weekly, windows


def normalized_weekly(long: DataFrame, calendar: DataFrame, cutoff, keys: list[str] = MATERIAL_ENTITY) -> DataFrame:
    """Event-normalized, zero-filled, neighbour-smoothed weekly units.

    Rows before the cutoff are normalized (a row's baseline comes from the
    year before it, so the cutoff can be applied first and reach the scan),
    missing units read as zero, keys stripped of white space, units summed
    per key and week, then ``moving_average`` smooths each series.
    """
    from demandkit.columns import DIMENSIONS

    early = weekly.before(long, cutoff)
    norm = events.normalize_events(early, calendar, DIMENSIONS, UNITS)
    cleaned = norm.select(*[strip_blanks(F.col(k)).alias(k) for k in keys], WEEK, F.coalesce(F.col(UNITS), F.lit(0.0)).alias(UNITS))
    summed = cleaned.groupBy(*keys, WEEK).agg(F.sum(UNITS).alias(UNITS))
    return windows.neighbor_average(summed, keys, UNITS, "moving_average")


def raw_weekly(wide: DataFrame, cutoff, keys: list[str] = MATERIAL_ENTITY) -> DataFrame:
    """Weekly units per key from a wide extract: unpivot, parse, strip keys, sum."""
    long = reshape.wide_to_long(wide)
    long = weekly.before(long, cutoff)
    cleaned = long.select(*[strip_blanks(F.col(k)).alias(k) for k in keys], WEEK, F.coalesce(F.col(UNITS), F.lit(0)).alias(UNITS))
    return cleaned.groupBy(*keys, WEEK).agg(F.sum(UNITS).cast("double").alias(UNITS))


def _write_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


FORECAST_COLUMNS = [
    "step",
    WEEK,
    "period",
    "sub_period",
    "forecast",
    "forecast_high_95",
    "forecast_high_90",
    "forecast_low_90",
    "forecast_low_95",
]


def forecast_pipeline(
    weekly_df: DataFrame,
    keys: list[str],
    value: str,
    family: str,
    out: str,
    horizon: int = 6,
    start_year: int = 1,
    start_period: int = 1,
    arima_bounds: dict | None = None,
    fill_gaps: bool = False,
) -> DataFrame:
    """Fit one model per series, write models, forecast, write forecasts.

    ``family`` is 'ets' (automatic exponential smoothing) or 'arima'
    (automatic seasonal ARIMA with ``arima_bounds``). The model table keeps a
    status per series; unfittable series get no forecast rows. Models see
    row positions, so an absent week is skipped; ``fill_gaps`` inserts it
    with zero units first, so that positions follow the calendar.
    """
    from demandkit.models import jobs

    series = weekly_df.select(*keys, WEEK, F.col(value).alias(UNITS))
    if fill_gaps:
        series = weekly.fill_week_gaps(series, keys, UNITS).drop("filled")
    if family == "ets":
        models = jobs.ets_models(series, keys, UNITS, period=52)
    elif family == "arima":
        models = jobs.auto_arima_models(series, keys, UNITS, period=52, **(arima_bounds or {}))
    else:
        raise ValueError(f"unknown model family {family!r}")
    models = _write_read(models, f"{out}/models")
    fc = jobs.ets_forecasts(models, keys, horizon) if family == "ets" else jobs.arima_forecasts(models, keys, horizon)
    dated = jobs.dated_forecasts(fc, keys, start_year, start_period)
    return _write_read(dated.select(*keys, *FORECAST_COLUMNS), f"{out}/forecasts")

"""Named modelling jobs: unit-root tests, model fits, forecasts and backtests.

Every job reads the sales tables from a folder and works on every series
(the eight dimensions, or material and entity for the forecast pipelines) at
once. Model and forecast tables are written to the session's shared folder
before they are used again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.columns import DIMENSIONS, MATERIAL_ENTITY, UNITS, WEEK
from demandkit.models import boosted, jobs
from demandkit.models.arima import Order
from demandkit.operators import linear_forecasts, promo, weekly, windows
from demandkit.operators.joins import join_null_safe
from demandkit.plans import pipelines
from demandkit.plans.queries import FORECAST_CUTOFF, _calendar, _long, weekly_input
from demandkit.session import work_path
from demandkit.sources import tables

# The seasonal model the exploration settled on: (1,0,1)x(1,1,1) with period 12.
FIXED_SEASONAL = Order(p=1, d=0, q=1, P=1, D=1, Q=1, m=12)
ARIMA_111 = Order(p=1, d=1, q=1)


def _day_to_date(df: DataFrame, column: str = "day") -> DataFrame:
    return df.withColumn(WEEK, F.date_from_unix_date(F.col(column))).drop(column)


def _with_fitness(weekly_df: DataFrame, keys: list[str] = DIMENSIONS) -> DataFrame:
    return weekly_df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.count_if(F.col(UNITS) == 0).cast("int").alias("zeros"),
        F.min(UNITS).alias("_mn"),
        F.max(UNITS).alias("_mx"),
    )


def series_fitness(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each series can be modelled, and why not."""
    s = _with_fitness(weekly_input(spark, folder))
    status = (
        F.when(F.col("n") < 20, "too_short")
        .when(F.col("_mn") == F.col("_mx"), "constant")
        .when(F.col("n") < 104, "no_full_season")
        .otherwise("ok")
    )
    return s.select(*DIMENSIONS, "n", "zeros", status.alias("status"))


# Unit-root tests --------------------------------------------------------------------

_ADF_COLUMNS = ["statistic", "p_value", "used_lag", "n_obs", "crit_1", "crit_5", "crit_10"]


def adf_test(spark: SparkSession, folder: str) -> DataFrame:
    """Augmented Dickey-Fuller test of every weekly series with 20 or more rows."""
    return jobs.adf_by_series(weekly_input(spark, folder), DIMENSIONS, UNITS, min_rows=20).select(*DIMENSIONS, *_ADF_COLUMNS)


def differenced_adf(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-root test of each series' week-over-week change in its trailing 12-week mean."""
    rolled = windows.rolling_stats(weekly_input(spark, folder), window=12, std=None)
    diffed = windows.lag_difference(rolled, "rolling_mean").filter(F.col("difference").isNotNull())
    return jobs.adf_by_series(diffed, DIMENSIONS, "difference", min_rows=20).select(*DIMENSIONS, *_ADF_COLUMNS)


def stationarity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling 12-week mean and deviation of each series beside its unit-root verdict."""
    rolled = windows.rolling_stats(weekly_input(spark, folder), window=12)
    w = pipelines._write_read(rolled, work_path(spark, "stationarity_report"))
    tests = jobs.adf_by_series(weekly.series_together(w, w.count()), DIMENSIONS, UNITS, min_rows=20).select(*DIMENSIONS, "statistic", "p_value")
    # There is one test a series: hashing them spares sorting all weeks for the join.
    joined = join_null_safe(w, tests.hint("shuffle_hash"), DIMENSIONS)
    return joined.select(*DIMENSIONS, WEEK, "rolling_mean", "rolling_std", "statistic", "p_value", (F.col("p_value") < 0.05).alias("stationary"))


# Model fits ------------------------------------------------------------------------


def ets_fit_auto(spark: SparkSession, folder: str) -> DataFrame:
    """Automatic exponential smoothing for every series; the model table is written."""
    models = jobs.ets_models(weekly_input(spark, folder), DIMENSIONS, UNITS, period=52)
    models = pipelines._write_read(models, work_path(spark, "ets_fit_auto"))
    return models.select(*DIMENSIONS, "error", "trend", "damped", "season", "aicc", "sigma2", "n_obs", "status")


def auto_arima_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Automatic seasonal ARIMA (period 52) for every series; the model table is written."""
    models = jobs.auto_arima_models(weekly_input(spark, folder), DIMENSIONS, UNITS, period=52, max_p=2, max_q=2, max_P=1, max_Q=1, max_order=5)
    models = pipelines._write_read(models, work_path(spark, "auto_arima_fit"))
    return models.select(
        *DIMENSIONS, "p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q", "with_constant", "aicc", "sigma2", "n_obs", "status"
    )


def _coef(name: str, alias: str):
    return F.col("coefficients")[name].alias(alias)


def arima_111_fit(spark: SparkSession, folder: str) -> DataFrame:
    """ARIMA(1,1,1) per series over 2021-01-01 to 2022-06-25 by exact likelihood."""
    long = _long(spark, folder)
    w = weekly.weekly_units(weekly.series_together(weekly.between_dates(long, "2021-01-01", "2022-06-25"), long.count()), DIMENSIONS)
    m = jobs.fixed_arima_models(w, DIMENSIONS, ARIMA_111)
    return m.select(
        *DIMENSIONS, _coef("ar.L1", "ar1"), _coef("ma.L1", "ma1"), "sigma2", "loglik", "aic", F.col("n_rows").cast("int").alias("n_obs"), "status"
    )


def _fixed_models(spark: SparkSession, folder: str, with_se: bool = False) -> DataFrame:
    return jobs.fixed_arima_models(weekly_input(spark, folder), DIMENSIONS, FIXED_SEASONAL, with_se=with_se)


def sarima_fit_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """(1,0,1)x(1,1,1,12) per series by exact likelihood; the model table is written."""
    models = pipelines._write_read(_fixed_models(spark, folder), work_path(spark, "sarima_fit_fixed"))
    return models.select(
        *DIMENSIONS,
        _coef("ar.L1", "ar1"),
        _coef("ma.L1", "ma1"),
        _coef("ar.S.L12", "sar1"),
        _coef("ma.S.L12", "sma1"),
        "sigma2",
        "aic",
        F.col("n_rows").cast("int").alias("n_obs"),
        "status",
    )


def model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and term: estimate, standard error and z of the fixed seasonal model."""
    m = _fixed_models(spark, folder, with_se=True).filter(F.col("status") == "ok")
    terms = FIXED_SEASONAL.names()
    rows = [
        F.struct(F.lit(t).alias("term"), F.col("coefficients")[t].alias("estimate"), F.col("std_errors")[t].alias("std_error"))
        for t in terms
    ] + [F.struct(F.lit("sigma2").alias("term"), F.col("sigma2").alias("estimate"), F.col("sigma2_se").alias("std_error"))]
    exploded = m.select(*DIMENSIONS, "loglik", "aic", "bic", "n_rows", F.inline(F.array(*rows)))
    return exploded.select(
        *DIMENSIONS,
        "term",
        "estimate",
        "std_error",
        F.try_divide(F.col("estimate"), F.col("std_error")).alias("z"),
        "loglik",
        "aic",
        "bic",
        F.col("n_rows").cast("int").alias("n_obs"),
    )


def in_sample_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """One-step fitted values and residuals of the fixed seasonal model for every row."""
    r = jobs.fixed_arima_residuals(weekly_input(spark, folder), DIMENSIONS, FIXED_SEASONAL, min_rows=20)
    return _day_to_date(r).select(*DIMENSIONS, WEEK, "units_sold", "fitted", "residual")


def predict_dynamic(spark: SparkSession, folder: str) -> DataFrame:
    """ARIMA(1,1,1) predictions of positions 90 to 103 fed by their own output."""
    p = jobs.dynamic_predictions(weekly_input(spark, folder), DIMENSIONS, ARIMA_111, start=90, end=103, min_rows=104)
    return _day_to_date(p).select(*DIMENSIONS, "position", WEEK, "prediction")


def forecast_points_120(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of each series' last 120 weeks by the fixed seasonal model, fitted on the weeks before them."""
    f = jobs.long_forecasts(weekly_input(spark, folder), DIMENSIONS, FIXED_SEASONAL, holdout=120, steps=120, min_rows=140)
    return _day_to_date(f).select(*DIMENSIONS, "step", WEEK, "forecast")


def align_forecast_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Each 120-week forecast beside the actual weekly units of the same series and week."""
    fc = forecast_points_120(spark, folder)
    actual = weekly_input(spark, folder).withColumnRenamed(UNITS, "actual")
    j = join_null_safe(fc, actual, DIMENSIONS + [WEEK], "left")
    return j.select(*DIMENSIONS, WEEK, "forecast", "actual")


def rolling_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """One-step backtest of a seasonal model on logs over each series' last 50 weeks."""
    return linear_forecasts.one_step_backtest(weekly_input(spark, folder))


def forecast_mse(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared error of each series' one-step backtest forecasts."""
    b = rolling_forecast_backtest(spark, folder)
    return b.groupBy(*DIMENSIONS).agg(F.avg("squared_error").alias("mse"), F.count(F.lit(1)).cast("int").alias("origins"))


def _grid() -> list[Order]:
    # Every (p, d, q) x (P, D, Q) with each order 0 or 1, period 12: 64 candidates.
    return [Order(p, d, q, P, D, Q, 12) for p in (0, 1) for d in (0, 1) for q in (0, 1) for P in (0, 1) for D in (0, 1) for Q in (0, 1)]


def sarima_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """All 64 candidate orders per series with their AIC rank, overall and within equal differences."""
    g = jobs.order_grid_search(weekly_input(spark, folder), DIMENSIONS, _grid())
    g = pipelines._write_read(g, work_path(spark, "sarima_grid_search"))
    from pyspark.sql import Window

    order_cols = ["p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q"]
    ok = F.col("status") == "ok"
    w_all = Window.partitionBy(*DIMENSIONS, ok).orderBy(F.col("aic"), *order_cols)
    w_d = Window.partitionBy(*DIMENSIONS, "d", "seasonal_d", ok).orderBy(F.col("aic"), *order_cols)
    return g.select(
        *DIMENSIONS,
        *order_cols,
        "aic",
        F.when(ok, F.row_number().over(w_all)).cast("int").alias("rank"),
        F.when(ok, F.row_number().over(w_d)).cast("int").alias("rank_within_d"),
        "status",
    )


def arima_with_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Units that a promotion and each percent of discount add, per series."""
    flagged = promo.promo_flags(weekly_input(spark, folder), tables.read_table(spark, folder, "promo_weeks"))
    return linear_forecasts.promotion_regression(flagged)


def forecast_with_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Six-week forecasts from last year's units, promotions and events, with intervals."""
    promos = tables.read_table(spark, folder, "promo_weeks")
    forecasts = linear_forecasts.driver_forecasts(weekly_input(spark, folder), promos, _calendar(spark, folder), FORECAST_CUTOFF)
    return pipelines._write_read(forecasts, work_path(spark, "forecast_with_drivers"))


def boosted_tree_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Six-week forecasts of every series by one tree model of all of them, beside the actual units."""
    promos = tables.read_table(spark, folder, "promo_weeks")
    features = boosted.lagged_features(weekly_input(spark, folder), promos, _calendar(spark, folder), FORECAST_CUTOFF)
    features = pipelines._write_read(features, work_path(spark, "boosted_tree_features"))
    expected = boosted.forecasts(boosted.train(features), features)
    later = _long(spark, folder).where(F.col(WEEK) >= FORECAST_CUTOFF)
    actual = weekly.weekly_units(later).withColumn("actual", F.col(UNITS).cast("decimal(28,4)")).drop(UNITS)
    return join_null_safe(expected, actual, DIMENSIONS + [WEEK], "left").select(*DIMENSIONS, "step", WEEK, "forecast", "actual")


def error_by_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast errors one to six weeks ahead, beside those of repeating the last known week."""
    return linear_forecasts.errors_by_lead(weekly_input(spark, folder))


# Forecast pipelines -------------------------------------------------------------------


def _raw_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return pipelines.raw_weekly(tables.read_text_table(spark, folder, "demand_wide"), FORECAST_CUTOFF, MATERIAL_ENTITY)


def _normalized_weekly(spark: SparkSession, folder: str, out: str) -> DataFrame:
    smoothed = pipelines.normalized_weekly(_long(spark, folder), _calendar(spark, folder), FORECAST_CUTOFF, MATERIAL_ENTITY)
    return pipelines._write_read(smoothed, f"{out}/normalized")


def forecast_ets_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Six-week ETS forecasts per material and entity from the wide extract."""
    out = work_path(spark, "forecast_ets_raw")
    w = pipelines._write_read(_raw_weekly(spark, folder), f"{out}/weekly")
    return pipelines.forecast_pipeline(w, MATERIAL_ENTITY, UNITS, "ets", out, start_year=2019, start_period=1)


def forecast_arima_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Six-week seasonal ARIMA forecasts per material and entity from the wide extract."""
    out = work_path(spark, "forecast_arima_raw")
    w = pipelines._write_read(_raw_weekly(spark, folder), f"{out}/weekly")
    bounds = {"max_p": 1, "max_q": 1, "max_P": 1, "max_Q": 1, "max_order": 4, "D": 1}
    return pipelines.forecast_pipeline(w, MATERIAL_ENTITY, UNITS, "arima", out, start_year=1, start_period=1, arima_bounds=bounds)


def forecast_ets_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Six-week ETS forecasts of smoothed, event-normalized units per material and entity."""
    out = work_path(spark, "forecast_ets_normalized")
    w = _normalized_weekly(spark, folder, out)
    return pipelines.forecast_pipeline(w, MATERIAL_ENTITY, "moving_average", "ets", out, start_year=2019, start_period=1)


def forecast_arima_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Six-week seasonal ARIMA forecasts of smoothed, event-normalized units per material and entity."""
    out = work_path(spark, "forecast_arima_normalized")
    w = _normalized_weekly(spark, folder, out)
    bounds = {"max_p": 2, "max_q": 2, "max_P": 1, "max_Q": 1, "max_order": 5}
    return pipelines.forecast_pipeline(w, MATERIAL_ENTITY, "moving_average", "arima", out, start_year=2019, start_period=1, arima_bounds=bounds)


def _actuals_after_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly units per material and entity from the cutoff on, missing units as zero."""
    late = _long(spark, folder).filter(F.col(WEEK) >= F.lit(FORECAST_CUTOFF).cast("date"))
    return weekly.weekly_units(late, MATERIAL_ENTITY).select(*MATERIAL_ENTITY, WEEK, F.col(UNITS).cast("double").alias("actual"))


def _scored(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Forecast rows that have an actual, with the error and interval hits."""
    j = join_null_safe(forecasts, actuals, MATERIAL_ENTITY + [WEEK])
    return j.select(
        *MATERIAL_ENTITY,
        WEEK,
        "actual",
        "forecast",
        (F.col("actual") - F.col("forecast")).alias("error"),
        F.col("actual").between(F.col("forecast_low_90"), F.col("forecast_high_90")).alias("inside_90"),
        F.col("actual").between(F.col("forecast_low_95"), F.col("forecast_high_95")).alias("inside_95"),
    )


def forecast_accuracy_after_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized ETS forecasts scored against the actual units after the cutoff."""
    scored = _scored(forecast_ets_normalized(spark, folder), _actuals_after_cutoff(spark, folder))
    return scored.select(*MATERIAL_ENTITY, WEEK, "actual", "forecast", "error", "inside_95")


def forecast_bias_by_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Signed and absolute forecast error and interval coverage per model family and entity.

    Both normalized forecast pipelines (ETS and seasonal ARIMA) are scored
    against the weeks after the cutoff. A positive ``mean_error`` means the
    model under-forecasts the entity's demand; coverage near 0.90 and 0.95
    means its intervals are calibrated.
    """
    actuals = _actuals_after_cutoff(spark, folder)
    scored = {
        "ets": _scored(forecast_ets_normalized(spark, folder), actuals),
        "arima": _scored(forecast_arima_normalized(spark, folder), actuals),
    }
    return bias_by_entity(scored)


def bias_by_entity(scored: dict[str, DataFrame]) -> DataFrame:
    """Per model family and entity: forecasts scored, materials, mean and absolute error, coverage.

    ``scored`` maps a family name to its scored forecast rows (material,
    entity, week, actual, forecast, error, inside_90, inside_95).
    """
    frames = [df.withColumn("model", F.lit(name)) for name, df in scored.items()]
    both = frames[0]
    for df in frames[1:]:
        both = both.unionByName(df)
    return both.groupBy("model", "corporate_entity").agg(
        F.count(F.lit(1)).cast("bigint").alias("forecasts"),
        F.countDistinct("material_id").cast("bigint").alias("materials"),
        F.avg("error").alias("mean_error"),
        F.avg(F.abs("error")).alias("mean_abs_error"),
        F.avg(F.col("inside_90").cast("double")).alias("coverage_90"),
        F.avg(F.col("inside_95").cast("double")).alias("coverage_95"),
    )

"""Spark jobs that fit and apply models for every series of a table.

A weekly table is packed into one row per series: its week dates (as day
numbers) and values as two sorted arrays, whose length is bounded by the
calendar rather than by the data volume. The packed rows are spread over
explicit partitions (adaptive execution would merge them by bytes, which
says nothing about fitting time) and handed to ``mapInPandas``; each Arrow
batch is fitted in chunks, vectorised across series. Dates, labels and
interval bounds that are plain arithmetic are computed back in Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandkit.columns import UNITS, WEEK
from demandkit.session import fit_partitions, ship_package, work_path

MIN_ROWS = 20
CHUNK = 256
# Exact-likelihood fits spend much of their time in per-step overhead of the
# Kalman recursion, which larger batches amortise; they use bigger partitions
# and chunks than the other models.
EXACT_PER_PARTITION = 2048
EXACT_CHUNK = 2048
# A unit-root test takes about a millisecond, so small partitions would spend
# their time on starting tasks, and large tables would have too many of them.
TESTS_PER_PARTITION = 2048


def _schema(keys_schema: StructType, extra: str) -> str:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keys_schema.fields)
    return f"{cols}, {extra}" if cols else extra


def pack_series(weekly: DataFrame, keys: list[str], value: str = UNITS, time: str = WEEK) -> DataFrame:
    """One row per series: sorted ``days`` and ``values`` arrays, length and seed."""
    pts = F.sort_array(F.collect_list(F.struct(F.unix_date(F.col(time)).alias("d"), F.col(value).cast("double").alias("v"))))
    g = weekly.groupBy(*keys).agg(pts.alias("_p"))
    seed = F.xxhash64(*[F.col(k) for k in keys]) if keys else F.lit(0).cast("bigint")
    return g.select(*keys, F.col("_p.d").alias("days"), F.col("_p.v").alias("values"), F.size("_p").alias("n_rows"), seed.alias("seed"))


def _spread(packed: DataFrame, keys: list[str], per_partition: int = 64) -> DataFrame:
    """Write the packed rows and spread them for fitting.

    The packed table is written once under ``spark.checkpoint.dir`` and read
    back: that cuts the lineage before the CPU-heavy stage, so a lost executor
    re-reads packed series instead of recomputing the aggregation behind
    them, and the row count that sizes the partitions comes from the file
    footers.
    """
    spark = packed.sparkSession
    ship_package(spark)
    path = work_path(spark, "packed_series")
    packed.write.parquet(path)
    packed = spark.read.parquet(path)
    n = fit_partitions(spark, packed.count(), per_partition)
    return packed.repartition(n, *[F.col(k) for k in keys]) if keys else packed.repartition(n)


def _map_chunks(df: DataFrame, fn, schema: str, chunk: int = CHUNK) -> DataFrame:
    def run(batches):
        for pdf in batches:
            # Even chunks of at most ``chunk`` rows, so no chunk is a small remainder.
            parts = -(-len(pdf) // chunk)
            size = -(-len(pdf) // max(parts, 1))
            for s in range(0, len(pdf), max(size, 1)):
                out = fn(pdf.iloc[s : s + size].reset_index(drop=True))
                if out is not None and len(out):
                    yield _nulls_as_none(out)

    return df.mapInPandas(run, schema)


def _nulls_as_none(df: pd.DataFrame) -> pd.DataFrame:
    """Missing entries of object columns (arrays, maps, text) as None for Arrow."""
    for c in df.columns:
        if df[c].dtype == object or df[c].isna().all():
            df[c] = pd.Series([None if (isinstance(v, float) and v != v) else v for v in df[c]], dtype=object)
    return df


def _fittable(values: np.ndarray, min_rows: int) -> bool:
    return len(values) >= min_rows and np.ptp(values) > 0


def _key_frame(pdf: pd.DataFrame, keys: list[str], rows: list[int]) -> pd.DataFrame:
    return pdf.loc[rows, keys].reset_index(drop=True)


def _one_row_each(series: DataFrame, keys: list[str], arrays: list[str]) -> DataFrame:
    """One row per entry of equally long arrays."""
    return series.select(*keys, F.inline(F.arrays_zip(*arrays)))


# Unit-root tests -------------------------------------------------------------


def adf_by_series(weekly: DataFrame, keys: list[str], value: str = UNITS, min_rows: int = MIN_ROWS) -> DataFrame:
    """Augmented Dickey-Fuller test of every series with at least ``min_rows`` values."""
    from demandkit.models.adf import adf_test

    packed = _spread(pack_series(weekly, keys, value).filter(F.col("n_rows") >= min_rows), keys, TESTS_PER_PARTITION)
    schema = _schema(
        weekly.select(*keys).schema,
        "statistic double, p_value double, used_lag int, n_obs int, crit_1 double, crit_5 double, crit_10 double",
    )

    def fn(pdf):
        rows, outs = [], []
        for i, vals in enumerate(pdf["values"]):
            r = adf_test(np.asarray(vals, dtype=float))
            if r is None:
                r = dict.fromkeys(["statistic", "p_value", "used_lag", "n_obs", "crit_1", "crit_5", "crit_10"])
            rows.append(i)
            outs.append(r)
        out = _key_frame(pdf, keys, rows)
        res = pd.DataFrame(outs)
        for c in ["used_lag", "n_obs"]:
            res[c] = res[c].astype("Int32")
        return pd.concat([out, res], axis=1)

    return _map_chunks(packed, fn, schema)


# Exponential smoothing -------------------------------------------------------

ETS_MODEL_COLUMNS = (
    "family string, error string, trend string, damped boolean, season string, alpha double, beta double, "
    "gamma double, phi double, loglik double, aic double, aicc double, bic double, sigma2 double, n_obs int, "
    "n_rows int, period int, state array<double>, last_day int, seed bigint, status string, message string"
)


def ets_models(weekly: DataFrame, keys: list[str], value: str = UNITS, period: int = 52, min_rows: int = MIN_ROWS, min_season_rows: int | None = None) -> DataFrame:
    """Automatic ETS per series: every admissible model, lowest AICc kept.

    One model row per series; series shorter than ``min_rows`` or constant
    are 'skipped' with null numbers, and a series no model fits is 'failed'.
    """
    from demandkit.models.ets import fit_ets

    min_season_rows = 2 * period if min_season_rows is None else min_season_rows
    packed = _spread(pack_series(weekly, keys, value), keys)
    schema = _schema(weekly.select(*keys).schema, ETS_MODEL_COLUMNS)

    def fn(pdf):
        vals = [np.asarray(v, dtype=float) for v in pdf["values"]]
        fit_idx = [i for i, v in enumerate(vals) if _fittable(v, min_rows)]
        fitted = fit_ets([vals[i] for i in fit_idx], m=period, min_season_rows=min_season_rows) if fit_idx else []
        by_row = dict(zip(fit_idx, fitted))
        recs = []
        for i, v in enumerate(vals):
            base = {"family": "ets", "n_rows": len(v), "period": period, "last_day": int(pdf["days"][i][-1]), "seed": int(pdf["seed"][i])}
            if i not in by_row:
                recs.append({**base, "status": "skipped", "message": "fewer than %d rows or constant" % min_rows})
            elif by_row[i] is None:
                recs.append({**base, "status": "failed", "message": "no admissible model"})
            else:
                r = dict(by_row[i])
                r.pop("period", None)
                recs.append({**base, **r, "status": "ok", "message": None})
        res = pd.DataFrame(recs)
        for c in ETS_MODEL_COLUMNS.split(", "):
            name = c.split(" ")[0]
            if name not in res:
                res[name] = None
        for c in ["n_obs", "n_rows", "period", "last_day"]:
            res[c] = res[c].astype("Int64")
        res = res[[c.split(" ")[0] for c in ETS_MODEL_COLUMNS.split(", ")]]
        return pd.concat([_key_frame(pdf, keys, list(range(len(pdf)))), res], axis=1)

    return _map_chunks(packed, fn, schema)


FORECAST_COLUMNS = "n_rows int, last_day int, step int, forecast double, forecast_high_95 double, forecast_high_90 double, forecast_low_90 double, forecast_low_95 double"


def ets_forecasts(models: DataFrame, keys: list[str], horizon: int = 6) -> DataFrame:
    """Point forecasts with 90% and 95% bounds from fitted ETS model rows."""
    from demandkit.models.ets import forecast_ets

    ok = _spread(models.filter(F.col("status") == "ok"), keys)
    schema = _schema(models.select(*keys).schema, FORECAST_COLUMNS)

    def fn(pdf):
        mdl = []
        for _, r in pdf.iterrows():
            mdl.append(
                {
                    "error": r["error"],
                    "trend": r["trend"],
                    "damped": bool(r["damped"]),
                    "season": r["season"],
                    "alpha": float(r["alpha"]),
                    "beta": None if pd.isna(r["beta"]) else float(r["beta"]),
                    "gamma": None if pd.isna(r["gamma"]) else float(r["gamma"]),
                    "phi": None if pd.isna(r["phi"]) else float(r["phi"]),
                    "sigma2": float(r["sigma2"]),
                    "n_obs": int(r["n_obs"]),
                    "state": list(r["state"]),
                    "period": int(r["period"]),
                }
            )
        fc = forecast_ets(mdl, horizon, seeds=list(pdf["seed"]))
        return _forecast_frame(pdf, keys, fc, horizon)

    return _map_chunks(ok, fn, schema)


def _forecast_frame(pdf, keys, fc, horizon):
    rows, recs = [], []
    for i, f in enumerate(fc):
        if f is None:
            continue
        for h in range(horizon):
            pt = f["forecast"][h]
            lo90, hi90, lo95, hi95 = f["low_90"][h], f["high_90"][h], f["low_95"][h], f["high_95"][h]
            # Sample-path bounds of a very skewed path can straddle the point;
            # keep the intervals nested around it.
            lo90, hi90 = min(lo90, pt), max(hi90, pt)
            lo95, hi95 = min(lo95, lo90), max(hi95, hi90)
            rows.append(i)
            recs.append({"n_rows": int(pdf["n_rows"][i]), "last_day": int(pdf["last_day"][i]), "step": h + 1, "forecast": pt, "forecast_high_95": hi95, "forecast_high_90": hi90, "forecast_low_90": lo90, "forecast_low_95": lo95})
    if not recs:
        return None
    return pd.concat([_key_frame(pdf, keys, rows), pd.DataFrame(recs)], axis=1)


# Seasonal ARIMA with order search ------------------------------------------------

ARIMA_MODEL_COLUMNS = (
    "family string, p int, d int, q int, seasonal_p int, seasonal_d int, seasonal_q int, period int, "
    "with_constant boolean, coefficients map<string,double>, ar array<double>, ma array<double>, mean double, "
    "loglik double, aic double, aicc double, bic double, sigma2 double, n_obs int, n_rows int, "
    "y_tail array<double>, w_tail array<double>, e_tail array<double>, last_day int, status string, message string"
)


def auto_arima_models(
    weekly: DataFrame,
    keys: list[str],
    value: str = UNITS,
    period: int = 52,
    max_p: int = 2,
    max_q: int = 2,
    max_P: int = 1,
    max_Q: int = 1,
    max_order: int = 5,
    d: int | None = None,
    D: int | None = None,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Seasonal ARIMA per series with differences chosen by tests and orders by AICc."""
    from demandkit.models.arima import auto_arima

    packed = _spread(pack_series(weekly, keys, value), keys)
    schema = _schema(weekly.select(*keys).schema, ARIMA_MODEL_COLUMNS)
    names = [c.split(" ")[0] for c in ARIMA_MODEL_COLUMNS.split(", ")]

    def fn(pdf):
        vals = [np.asarray(v, dtype=float) for v in pdf["values"]]
        fit_idx = [i for i, v in enumerate(vals) if _fittable(v, min_rows)]
        fitted = auto_arima([vals[i] for i in fit_idx], period, max_p, max_q, max_P, max_Q, max_order, d, D) if fit_idx else []
        by_row = dict(zip(fit_idx, fitted))
        recs = []
        for i, v in enumerate(vals):
            base = {"family": "arima", "period": period, "n_rows": len(v), "last_day": int(pdf["days"][i][-1])}
            r = by_row.get(i)
            if i not in by_row:
                recs.append({**base, "status": "skipped", "message": "fewer than %d rows or constant" % min_rows})
            elif r is None:
                recs.append({**base, "status": "failed", "message": "no candidate could be fitted"})
            else:
                o = r["order"]
                lag = o.d + o.m * o.D
                recs.append(
                    {
                        **base,
                        "p": o.p, "d": o.d, "q": o.q, "seasonal_p": o.P, "seasonal_d": o.D, "seasonal_q": o.Q,
                        "with_constant": o.constant,
                        "coefficients": r["coefficients"],
                        "ar": [float(x) for x in r["a"]],
                        "ma": [float(x) for x in r["c"]],
                        "mean": r["mu"],
                        "loglik": r["loglik"], "aic": r["aic"], "aicc": r["aicc"], "bic": r["bic"], "sigma2": r["sigma2"],
                        "n_obs": r["n_obs"],
                        "y_tail": [float(x) for x in (v[-lag:] if lag else [])],
                        "w_tail": [float(x) for x in r["w"][-len(r["a"]) :]] if len(r["a"]) else [],
                        "e_tail": [float(x) for x in np.nan_to_num(r["e"][: len(r["w"])])[-len(r["c"]) :]] if len(r["c"]) else [],
                        "status": "ok",
                        "message": None,
                    }
                )
        res = pd.DataFrame(recs)
        for c in names:
            if c not in res:
                res[c] = None
        for c in ["p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q", "period", "n_obs", "n_rows", "last_day"]:
            res[c] = res[c].astype("Int64")
        return pd.concat([_key_frame(pdf, keys, list(range(len(pdf)))), res[names]], axis=1)

    return _map_chunks(packed, fn, schema)


def arima_forecasts(models: DataFrame, keys: list[str], horizon: int = 6, levels=(90, 95)) -> DataFrame:
    """Point forecasts and normal bounds from ARIMA model rows (psi-weight variances)."""
    from statistics import NormalDist

    from demandkit.models.arima import Order, forecast_css, forecast_interval_sd, integrate

    ok = _spread(models.filter(F.col("status") == "ok"), keys)
    schema = _schema(models.select(*keys).schema, FORECAST_COLUMNS)

    def fn(pdf):
        fc = []
        for _, r in pdf.iterrows():
            o = Order(int(r["p"]), int(r["d"]), int(r["q"]), int(r["seasonal_p"]), int(r["seasonal_d"]), int(r["seasonal_q"]), int(r["period"]), bool(r["with_constant"]))
            a = np.asarray(r["ar"], dtype=float)[None, :]
            c = np.asarray(r["ma"], dtype=float)[None, :]
            mu = np.array([float(r["mean"])])
            wf = forecast_css([np.asarray(r["w_tail"], dtype=float)], [np.asarray(r["e_tail"], dtype=float)], a, c, mu, horizon)
            yf = integrate(wf, [np.asarray(r["y_tail"], dtype=float)], o)[0]
            sd = forecast_interval_sd(a, c, np.array([float(r["sigma2"])]), o, horizon)[0]
            f = {"forecast": yf.tolist()}
            for lev in levels:
                z = NormalDist().inv_cdf(0.5 + lev / 200.0)
                f[f"low_{lev}"] = (yf - z * sd).tolist()
                f[f"high_{lev}"] = (yf + z * sd).tolist()
            fc.append(f)
        return _forecast_frame(pdf, keys, fc, horizon)

    return _map_chunks(ok, fn, schema)


def dated_forecasts(forecasts: DataFrame, keys: list[str], start_year: int, start_period: int, frequency: int = 52) -> DataFrame:
    """Add week dates and period labels to forecast rows.

    ``week_date`` is the last input week plus seven days per step. With ``n``
    input rows, ``k = n - 1 + step + start_period - 1``, ``period = start_year
    + k div frequency`` and ``sub_period = k mod frequency + 1``.
    """
    j = forecasts
    k = F.col("n_rows") - 1 + F.col("step") + (start_period - 1)
    return j.select(
        *keys,
        "step",
        F.date_add(F.date_from_unix_date(F.col("last_day")), F.col("step") * 7).alias(WEEK),
        (F.lit(start_year) + F.floor(k / frequency)).cast("double").alias("period"),
        (F.pmod(k, F.lit(frequency)) + 1).cast("int").alias("sub_period"),
        "forecast",
        "forecast_high_95",
        "forecast_high_90",
        "forecast_low_90",
        "forecast_low_95",
    )


# Fixed-order seasonal ARIMA by exact likelihood -------------------------------------


def _order_terms(order) -> list[str]:
    return order.names()


FIXED_COLUMNS = (
    "family string, coefficients map<string,double>, std_errors map<string,double>, sigma2 double, sigma2_se double, "
    "loglik double, aic double, bic double, n_obs int, n_rows int, last_day int, status string, message string"
)


def fixed_arima_models(weekly: DataFrame, keys: list[str], order, value: str = UNITS, min_rows: int = MIN_ROWS, with_se: bool = False) -> DataFrame:
    """One fixed seasonal ARIMA order per series by exact Gaussian maximum likelihood.

    Stationarity and invertibility are not enforced. ``n_obs`` counts the
    differenced values in the likelihood, ``n_rows`` the input rows.
    """
    from demandkit.models.arima import fit_exact, observed_information_se

    packed = _spread(pack_series(weekly, keys, value), keys, EXACT_PER_PARTITION)
    schema = _schema(weekly.select(*keys).schema, FIXED_COLUMNS)
    names = [c.split(" ")[0] for c in FIXED_COLUMNS.split(", ")]
    terms = _order_terms(order)

    def fn(pdf):
        vals = [np.asarray(v, dtype=float) for v in pdf["values"]]
        fit_idx = [i for i, v in enumerate(vals) if _fittable(v, min_rows) and len(v) > order.d + order.m * order.D + order.n_coef + 2]
        recs = [{"family": "arima", "n_rows": len(v), "last_day": int(pdf["days"][i][-1]), "status": "skipped", "message": "fewer than %d rows or constant" % min_rows} for i, v in enumerate(vals)]
        if fit_idx:
            fit = fit_exact([vals[i] for i in fit_idx], order)
            se = observed_information_se(fit["w"], fit["coef"], fit["sigma2"], order) if with_se else None
            for j, i in enumerate(fit_idx):
                if not np.isfinite(fit["loglik"][j]):
                    recs[i].update(status="failed", message="likelihood not finite")
                    continue
                recs[i].update(
                    coefficients={t: float(v) for t, v in zip(terms, fit["coef"][j])},
                    std_errors=None if se is None else {t: (None if np.isnan(v) else float(v)) for t, v in zip(terms, se[j][:-1])},
                    sigma2=float(fit["sigma2"][j]),
                    sigma2_se=None if se is None or np.isnan(se[j][-1]) else float(se[j][-1]),
                    loglik=float(fit["loglik"][j]),
                    aic=float(fit["aic"][j]),
                    bic=float(fit["bic"][j]),
                    n_obs=int(fit["n_obs"][j]),
                    status="ok",
                    message=None,
                )
        res = pd.DataFrame(recs)
        for c in names:
            if c not in res:
                res[c] = None
        for c in ["n_obs", "n_rows", "last_day"]:
            res[c] = res[c].astype("Int64")
        return pd.concat([_key_frame(pdf, keys, list(range(len(pdf)))), res[names]], axis=1)

    return _map_chunks(packed, fn, schema, EXACT_CHUNK)


def fixed_arima_residuals(weekly: DataFrame, keys: list[str], order, value: str = UNITS, min_rows: int = MIN_ROWS) -> DataFrame:
    """One-step-ahead fitted values and residuals of a fixed order, for every row.

    The fitted value of row ``t`` is the Kalman prediction of the differenced
    value from earlier rows, undifferenced with earlier actuals. Rows before
    the first differenced value have no earlier information and get 0.
    """
    from demandkit.models.arima import fit_exact

    packed = _spread(pack_series(weekly, keys, value).filter(F.col("n_rows") >= min_rows), keys, EXACT_PER_PARTITION)
    schema = _schema(weekly.select(*keys).schema, "day array<int>, units_sold array<double>, fitted array<double>")
    lag = order.d + order.m * order.D

    def fn(pdf):
        vals = [np.asarray(v, dtype=float) for v in pdf["values"]]
        fit_idx = [i for i, v in enumerate(vals) if len(v) > lag + order.n_coef + 2]
        if not fit_idx:
            return None
        fit = fit_exact([vals[i] for i in fit_idx], order)
        fitted = []
        for j, i in enumerate(fit_idx):
            y = vals[i]
            fitted.append(np.zeros(len(y)))
            fitted[-1][lag:] = y[lag:] - fit["filter"].v[j, : len(y) - lag]
        out = _key_frame(pdf, keys, fit_idx)
        return out.assign(day=list(pdf["days"][fit_idx]), units_sold=[vals[i] for i in fit_idx], fitted=fitted)

    rows = _one_row_each(_map_chunks(packed, fn, schema, EXACT_CHUNK), keys, ["day", "units_sold", "fitted"])
    return rows.withColumn("residual", F.col("units_sold") - F.col("fitted"))


def dynamic_predictions(weekly: DataFrame, keys: list[str], order, start: int, end: int, value: str = UNITS, min_rows: int | None = None) -> DataFrame:
    """In-sample predictions for positions ``start..end`` fed by their own output.

    The model is fitted on all rows; the filter runs on actual values before
    ``start`` only, and later positions are forecasts from there, returned
    in the original units.
    """
    from demandkit.models.arima import fit_exact, forecast_from_state, integrate, kalman_filter

    min_rows = end + 1 if min_rows is None else min_rows
    packed = _spread(pack_series(weekly, keys, value).filter(F.col("n_rows") >= min_rows), keys, EXACT_PER_PARTITION)
    schema = _schema(weekly.select(*keys).schema, "position array<int>, day array<int>, prediction array<double>")
    lag = order.d + order.m * order.D
    steps = end - start + 1

    def fn(pdf):
        vals = [np.asarray(v, dtype=float) for v in pdf["values"]]
        fit_idx = [i for i, v in enumerate(vals) if np.ptp(v) > 0]
        if not fit_idx:
            return None
        fit = fit_exact([vals[i] for i in fit_idx], order)
        w_cut = [fit["w"][j][: start - lag] for j in range(len(fit_idx))]
        wmat = np.full((len(w_cut), max(len(x) for x in w_cut)), np.nan)
        for j, x in enumerate(w_cut):
            wmat[j, : len(x)] = x
        fr = kalman_filter(wmat, np.array([len(x) for x in w_cut]), fit["a"], fit["c"], fit["mu"])
        wf = forecast_from_state(fr, fit["mu"], steps)
        yf = integrate(wf, [vals[i][:start] for i in fit_idx], order)
        out = _key_frame(pdf, keys, fit_idx)
        places = np.arange(start, end + 1)
        return out.assign(position=[places] * len(fit_idx), day=[d[start : end + 1] for d in pdf["days"][fit_idx]], prediction=list(yf))

    return _one_row_each(_map_chunks(packed, fn, schema, EXACT_CHUNK), keys, ["position", "day", "prediction"])


def long_forecasts(weekly: DataFrame, keys: list[str], order, holdout: int, steps: int, min_rows: int, value: str = UNITS) -> DataFrame:
    """Fit a fixed order on all but the last ``holdout`` rows and forecast ``steps`` ahead."""
    from demandkit.models.arima import fit_exact, forecast_from_state, integrate

    packed = _spread(pack_series(weekly, keys, value).filter(F.col("n_rows") >= min_rows), keys, EXACT_PER_PARTITION)
    schema = _schema(weekly.select(*keys).schema, "step array<int>, day array<int>, forecast array<double>")

    def fn(pdf):
        train = [np.asarray(v, dtype=float)[:-holdout] for v in pdf["values"]]
        fit_idx = [i for i, v in enumerate(train) if np.ptp(v) > 0]
        if not fit_idx:
            return None
        fit = fit_exact([train[i] for i in fit_idx], order)
        wf = forecast_from_state(fit["filter"], fit["mu"], steps)
        yf = integrate(wf, [train[i] for i in fit_idx], order)
        out = _key_frame(pdf, keys, fit_idx)
        ahead = np.arange(1, steps + 1)
        last = [int(pdf["days"][i][len(train[i]) - 1]) for i in fit_idx]
        return out.assign(step=[ahead] * len(fit_idx), day=[day + 7 * ahead for day in last], forecast=list(yf))

    return _one_row_each(_map_chunks(packed, fn, schema, EXACT_CHUNK), keys, ["step", "day", "forecast"])


def order_grid_search(weekly: DataFrame, keys: list[str], orders: list, value: str = UNITS, min_rows: int = MIN_ROWS) -> DataFrame:
    """Fit every candidate order to every series and report each candidate's AIC.

    All candidates of all series in a batch are solved together. Candidates
    are fitted by conditional Gaussian likelihood on a sample common to all
    candidates with the same differences; a failed fit has status 'failed'
    and null AIC and does not affect the others. Series of fewer than
    ``min_rows`` rows have every candidate failed.
    """
    from demandkit.models.arima import difference, fit_css_many

    packed = _spread(pack_series(weekly, keys, value), keys)
    schema = _schema(weekly.select(*keys).schema, "p int, d int, q int, seasonal_p int, seasonal_d int, seasonal_q int, aic double, status string")
    condition = max(o.p + o.m * o.P for o in orders)

    def fn(pdf):
        vals = [np.asarray(v, dtype=float) for v in pdf["values"]]
        ws, os_, owner = [], [], []
        recs = []
        short = [i for i, v in enumerate(vals) if len(v) < min_rows]
        for i, v in enumerate(vals):
            for o in orders if len(v) >= min_rows else []:
                ws.append(difference(v, o.d, o.D, o.m))
                os_.append(o)
                owner.append(i)
        fit = fit_css_many(ws, os_, condition) if ws else None
        for j, o in enumerate(os_):
            good = bool(fit["ok"][j]) and np.isfinite(fit["aic"][j]) and np.ptp(ws[j]) > 0
            recs.append({"p": o.p, "d": o.d, "q": o.q, "seasonal_p": o.P, "seasonal_d": o.D, "seasonal_q": o.Q, "aic": float(fit["aic"][j]) if good else None, "status": "ok" if good else "failed"})
        for i in short:
            for o in orders:
                owner.append(i)
                recs.append({"p": o.p, "d": o.d, "q": o.q, "seasonal_p": o.P, "seasonal_d": o.D, "seasonal_q": o.Q, "aic": None, "status": "failed"})
        return pd.concat([_key_frame(pdf, keys, owner), pd.DataFrame(recs)], axis=1)

    return _map_chunks(packed, fn, schema)

import datetime as dt

import numpy as np
import pytest

from demandkit.models import adf, arima, jobs

RNG_SEED = 20240611


def test_adf_recorded_critical_values_and_p_values():
    assert adf.critical_values(100592) == pytest.approx((-3.43041500981072, -2.8615687333196953, -2.5667852937403044), rel=1e-14)
    assert adf.critical_values(100589) == pytest.approx((-3.430415011749644, -2.86156873417666, -2.566785294196438), rel=1e-14)
    assert adf.mackinnon_p(-9.496270376829845) == pytest.approx(3.5421033162984297e-16, rel=1e-12)
    assert adf.mackinnon_p(-20.377558069030535) == 0.0


def test_adf_rejects_unit_root_only_for_noise():
    rng = np.random.default_rng(RNG_SEED)
    noise = rng.normal(size=500)
    walk = np.cumsum(rng.normal(size=500))
    assert adf.adf_test(noise)["p_value"] < 0.01
    assert adf.adf_test(walk)["p_value"] > 0.05
    assert adf.adf_test(noise)["n_obs"] == 500 - adf.adf_test(noise)["used_lag"] - 1


def test_adf_compares_all_lags_by_one_factorization(monkeypatch):
    y = np.cumsum(np.random.default_rng(18).normal(size=170))
    x, z = adf._design(y, adf.max_lag(len(y)))
    each = [adf._ols(x[:, [*range(k + 1), -1]], z)[1] for k in range(x.shape[1] - 1)]
    assert adf._ssr_by_lags(x, z) == pytest.approx(each, rel=1e-10)
    fits, solve = [], adf._ols
    monkeypatch.setattr(adf, "_ols", lambda x, z: fits.append(1) or solve(x, z))
    assert adf.adf_test(y)["n_obs"] > 150 and len(fits) == 1


def _arma(rng, n, phi, theta):
    e = rng.normal(size=n + 200)
    x = np.zeros(n + 200)
    for t in range(1, n + 200):
        x[t] = phi * x[t - 1] + e[t] + theta * e[t - 1]
    return x[200:]


def test_arima_recovers_ar_and_ma():
    rng = np.random.default_rng(RNG_SEED)
    ar = [_arma(rng, 1000, 0.7, 0.0) for _ in range(5)]
    ma = [_arma(rng, 1000, 0.0, 0.5) for _ in range(5)]
    fit = arima.fit_exact(ar + ma, arima.Order(1, 0, 1))
    assert np.mean(fit["coef"][:5, 0]) == pytest.approx(0.7, abs=0.05)
    assert np.mean(fit["coef"][5:, 1]) == pytest.approx(0.5, abs=0.05)


def test_random_walk_forecast_is_last_value():
    rng = np.random.default_rng(RNG_SEED)
    y = np.cumsum(rng.normal(size=300))
    order = arima.Order(0, 1, 0)
    fit = arima.fit_exact([y], order)
    wf = arima.forecast_from_state(fit["filter"], fit["mu"], 3)
    assert arima.integrate(wf, [y], order)[0] == pytest.approx([y[-1]] * 3)
    sd = arima.forecast_interval_sd(fit["a"], fit["c"], fit["sigma2"], order, 3)[0]
    assert sd == pytest.approx(np.sqrt(fit["sigma2"][0] * np.arange(1, 4)))


def test_seasonal_naive_forecast_repeats_last_season():
    rng = np.random.default_rng(RNG_SEED)
    base = rng.normal(size=12) * 10
    y = np.tile(base, 10) + np.cumsum(rng.normal(size=120)) * 0.0
    y = y + rng.normal(size=120) * 1e-3
    order = arima.Order(0, 0, 0, 0, 1, 0, 12)
    fit = arima.fit_exact([y], order)
    wf = arima.forecast_from_state(fit["filter"], fit["mu"], 12)
    assert arima.integrate(wf, [y], order)[0] == pytest.approx(y[-12:], abs=1e-6)


def _weekly(spark, named):
    rows = []
    for key, vals in named.items():
        for i, v in enumerate(vals):
            rows.append((key, dt.date(2019, 1, 5) + dt.timedelta(days=7 * i), float(v)))
    return spark.createDataFrame(rows, "series_id string, week_date date, units_sold double")


def test_degenerate_series_get_a_status_and_others_are_unaffected(spark):
    rng = np.random.default_rng(RNG_SEED)
    good = 50 + np.cumsum(rng.normal(size=120))
    named = {"good": good, "constant": [7] * 60, "zeros": [0] * 60, "short": [1, 2, 3]}
    alone = {r.series_id: r for r in jobs.ets_models(_weekly(spark, {"good": good}), ["series_id"], period=52).collect()}
    mixed = {r.series_id: r for r in jobs.ets_models(_weekly(spark, named), ["series_id"], period=52).collect()}
    assert {k: v.status for k, v in mixed.items()} == {"good": "ok", "constant": "skipped", "zeros": "skipped", "short": "skipped"}
    assert mixed["good"].aicc == pytest.approx(alone["good"].aicc) and mixed["good"].alpha == pytest.approx(alone["good"].alpha)
    assert mixed["constant"].aicc is None


def test_grid_ranks_within_differences(spark):
    rng = np.random.default_rng(RNG_SEED)
    vals = 20 + 5 * np.sin(np.arange(150) * 2 * np.pi / 12) + rng.normal(size=150)
    orders = [arima.Order(p, d, q, P, D, Q, 12) for p in (0, 1) for d in (0, 1) for q in (0, 1) for P in (0, 1) for D in (0, 1) for Q in (0, 1)]
    out = jobs.order_grid_search(_weekly(spark, {"s": vals}), ["series_id"], orders).collect()
    assert len(out) == 64 and all(r.status == "ok" for r in out)


def test_pipeline_can_fill_absent_weeks_before_fitting(spark):
    import datetime as dt
    import tempfile

    from demandkit.plans.pipelines import forecast_pipeline

    start = dt.date(2020, 1, 4)
    rows = [("m", "e", start + dt.timedelta(days=7 * i), 50.0 + (i % 5)) for i in range(40) if i != 20]
    weekly_df = spark.createDataFrame(rows, "material_id string, corporate_entity string, week_date date, units double")
    keys = ["material_id", "corporate_entity"]
    plain = forecast_pipeline(weekly_df, keys, "units", "ets", tempfile.mkdtemp(prefix="demandkit-test-"), start_year=2020)
    filled = forecast_pipeline(weekly_df, keys, "units", "ets", tempfile.mkdtemp(prefix="demandkit-test-"), start_year=2020, fill_gaps=True)
    last = start + dt.timedelta(days=7 * 39)
    for out in (plain, filled):
        got = sorted(out.collect(), key=lambda r: r.step)
        assert [r.week_date for r in got] == [last + dt.timedelta(days=7 * s) for s in range(1, 7)]
    # With the gap filled the model sees 40 positions, so the labels advance by one.
    assert sorted(r.sub_period for r in filled.collect()) == [s + 1 for s in sorted(r.sub_period for r in plain.collect())]


def test_fits_do_not_depend_on_partitioning(spark):
    from pyspark.sql import functions as F

    from folders import data_dir
    from demandkit.columns import DIMENSIONS
    from demandkit.models import jobs
    from demandkit.plans.queries import weekly_input

    w = weekly_input(spark, data_dir("odd"))
    some = [r.material_id for r in w.select("material_id").distinct().orderBy("material_id").limit(3).collect()]
    w = w.filter(F.col("material_id").isin(some)).cache()

    def fitted(df):
        arima = jobs.auto_arima_models(df, DIMENSIONS, period=52, max_p=1, max_q=1, max_P=1, max_Q=1, max_order=3)
        ets = jobs.ets_models(df, DIMENSIONS, period=52)
        a = {tuple(r[:8]): (r.p, r.d, r.q, r.seasonal_p, r.seasonal_d, r.seasonal_q, r.aicc) for r in arima.collect()}
        e = {tuple(r[:8]): (r.error, r.trend, r.season, r.aicc, r.alpha) for r in ets.collect()}
        return a, e

    one = fitted(w.repartition(1))
    many = fitted(w.orderBy(F.rand(5)).repartition(7))
    assert len(one[0]) > 20
    assert one == many


def test_bias_by_entity_matches_a_direct_computation(spark):
    import datetime as dt

    import pandas as pd

    from demandkit.plans.model_queries import _scored, bias_by_entity

    week = dt.date(2022, 6, 4)
    cols = "material_id string, corporate_entity string, week_date date, forecast double, forecast_high_95 double, forecast_high_90 double, forecast_low_90 double, forecast_low_95 double"
    ets = [("m1", "e1", week, 10.0, 14.0, 13.0, 7.0, 6.0), ("m2", "e1", week, 5.0, 6.0, 5.5, 4.5, 4.0), ("m1", "e2", week, 1.0, 3.0, 2.0, 0.0, -1.0)]
    arima = [("m1", "e1", week, 12.0, 20.0, 18.0, 6.0, 4.0), ("m3", "e1", week, 2.0, 2.5, 2.2, 1.8, 1.5)]
    # m3 has no actual, so its forecast is not scored.
    actual = spark.createDataFrame([("m1", "e1", week, 13.5), ("m2", "e1", week, 5.0), ("m1", "e2", week, 2.5)], "material_id string, corporate_entity string, week_date date, actual double")
    scored = {name: _scored(spark.createDataFrame(rows, cols), actual) for name, rows in (("ets", ets), ("arima", arima))}
    got = {(r.model, r.corporate_entity): r for r in bias_by_entity(scored).collect()}

    acts = {("m1", "e1"): 13.5, ("m2", "e1"): 5.0, ("m1", "e2"): 2.5}
    recs = []
    for name, rows in (("ets", ets), ("arima", arima)):
        for m, e, _, f, h95, h90, l90, l95 in rows:
            if (m, e) in acts:
                a = acts[(m, e)]
                recs.append((name, e, m, a - f, l90 <= a <= h90, l95 <= a <= h95))
    want = pd.DataFrame(recs, columns=["model", "entity", "material", "error", "in90", "in95"])
    assert set(got) == set(zip(want.model, want.entity))
    for (model, entity), g in want.groupby(["model", "entity"]):
        r = got[(model, entity)]
        assert r.forecasts == len(g) and r.materials == g.material.nunique()
        assert r.mean_error == pytest.approx(g.error.mean()) and r.mean_abs_error == pytest.approx(g.error.abs().mean())
        assert r.coverage_90 == pytest.approx(g.in90.mean()) and r.coverage_95 == pytest.approx(g.in95.mean())


def test_short_series_get_an_automatic_model():
    import numpy as np

    from demandkit.models.arima import auto_arima

    rng = np.random.default_rng(11)
    fits = auto_arima([100 + rng.normal(size=n) for n in (30, 50, 58)], m=52)
    assert all(f is not None and f["n_obs"] >= n - 6 for f, n in zip(fits, (30, 50, 58)))


def test_likelihood_does_not_depend_on_the_batch():
    import numpy as np

    from demandkit.models.arima import exact_loglik

    # Two series of very different scale, alone and side by side.
    rng = np.random.default_rng(12)
    w = np.vstack([rng.normal(size=150), 1e5 * rng.normal(size=150)])
    n, a, c, mu = np.array([150, 150]), np.array([[0.95], [0.2]]), np.array([[0.3], [-0.4]]), np.zeros(2)
    together = exact_loglik(w, n, a, c, mu)[0]
    alone = [exact_loglik(w[i : i + 1], n[i : i + 1], a[i : i + 1], c[i : i + 1], mu[i : i + 1])[0][0] for i in range(2)]
    assert np.allclose(together, alone, rtol=0, atol=1e-9)


def test_the_last_120_weeks_are_forecast_from_20_weeks_on(spark, monkeypatch):
    from demandkit.columns import DIMENSIONS
    from demandkit.plans import model_queries

    rng = np.random.default_rng(13)
    w = _weekly(spark, {"long": 50 + rng.normal(size=170), "enough": 50 + rng.normal(size=140), "short": 50 + rng.normal(size=139)})
    w = w.selectExpr(*[f"series_id as {c}" for c in DIMENSIONS], "week_date", "units_sold")
    monkeypatch.setattr(model_queries, "weekly_input", lambda spark, folder: w)
    rows = model_queries.align_forecast_actuals(spark, "").collect()
    assert len(rows) == 240 and {r.material_id for r in rows} == {"long", "enough"}
    assert all(np.isfinite(r.forecast) and r.actual is not None for r in rows)


def test_seasonal_orders_are_candidates_after_a_seasonal_difference():
    # 177 values leave 125 after the difference, fewer than three seasons of 52.
    rng = np.random.default_rng(15)
    series = []
    for _ in range(4):
        e = rng.normal(size=177 + 104)
        w = e[52:] - 0.8 * e[:-52]
        y = np.zeros(len(w))
        for t in range(52, len(w)):
            y[t] = y[t - 52] + w[t]
        series.append(100 + y[-177:])
    fits = arima.auto_arima(series, m=52, max_p=1, max_q=1, max_order=4, d=0, D=1)
    assert all(f["n_obs"] == 124 for f in fits) and sum(f["order"].P + f["order"].Q > 0 for f in fits) >= 3


def test_seasonal_likelihood_is_exact_without_short_lags():
    rng = np.random.default_rng(16)
    w = [rng.normal(size=n) for n in (40, 31)]
    order = arima.Order(P=1, Q=1, m=12)
    fit = arima.fit_css_many(w, [order] * 2, 0, exact_seasons=True)
    padded, n = arima._pad(w)
    loglik, sigma2 = arima.exact_loglik(padded, n, fit["a"], fit["c"], fit["mu"])
    assert fit["loglik"] == pytest.approx(loglik) and fit["sigma2"] == pytest.approx(sigma2)
    ahead = arima.forecast_from_state(arima.kalman_filter(padded, n, fit["a"], fit["c"], fit["mu"]), fit["mu"], 6)
    got = arima.forecast_css(w, [e[:k] for e, k in zip(fit["e"], n)], fit["a"], fit["c"], fit["mu"], 6)
    assert got == pytest.approx(ahead)


@pytest.mark.parametrize("order", [arima.Order(1, 0, 1, 1, 1, 1, 12), arima.Order(2, 0, 0), arima.Order(1, 1, 1)])
def test_filter_of_covariance_changes_equals_the_whole_covariance(order, monkeypatch):
    rng = np.random.default_rng(17)
    coef = rng.uniform(-1.3, 1.3, (60, order.n_coef))
    a, c, mu = arima.expand(coef, order)
    n = rng.integers(5, 90, 60)
    w = np.where(np.arange(90) < n[:, None], rng.normal(size=(60, 90)), np.nan)
    expected, _ = arima._filter_any_start(w, n, a, c, mu, np.nanvar(w, axis=1) + 1)
    whole, followed = arima._filter_any_start, []

    def counted(w, *rest):
        followed.append(w.size)
        return whole(w, *rest)

    monkeypatch.setattr(arima, "_filter_any_start", counted)
    got = arima.kalman_filter(w, n, a, c, mu)
    assert sum(followed) < w.size / 3
    for name in ("v", "f", "state"):
        assert getattr(got, name) == pytest.approx(getattr(expected, name), rel=1e-6, abs=1e-6, nan_ok=True)

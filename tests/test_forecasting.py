"""Series shaping, folds, gates and the per-series models."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from compare import assert_same_rows, duck_tables, sf_dir
from ledgerline.functions import arima, seasonal
from ledgerline.operators import backtest as bt
from ledgerline.operators import forecast as fc
from ledgerline.operators import series as ser
from ledgerline.plans import forecast_jobs as jobs
from ledgerline.plans import forecast_sql as sql

START = dt.date(2022, 1, 1)


def _frame(spark, values, sid="s", start=START, step=1):
    rows = [(sid, start + dt.timedelta(days=i * step), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id string, ds date, y double")


def _clean_fixture(n=200, seed=42):
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    return 200 + 0.5 * t + 15 * np.sin(2 * np.pi * t / 7) + rng.normal(0, 1.5, n)


@pytest.mark.parametrize("n,k,h,sizes", [(200, 3, 14, [50, 118, 186]), (365, 5, 14, [60, 132, 204, 276, 348]), (92, 5, 30, [60, 61, 62])])
def test_fold_sizes(spark, n, k, h, sizes):
    folds = bt.backtest_folds(_frame(spark, range(n)), k, h).orderBy("fold").collect()
    assert [r.train_size for r in folds] == sizes
    assert all(r.test_size == h and r.status == "ok" for r in folds)
    first = folds[0]
    assert first.train_end_ds == START + dt.timedelta(days=sizes[0] - 1)
    assert first.test_end_ds == START + dt.timedelta(days=sizes[0] + h - 1)


def test_short_series_is_insufficient(spark):
    rows = bt.backtest_folds(_frame(spark, range(10)), 5, 30).collect()
    assert len(rows) == 1 and rows[0].status == "insufficient_data" and rows[0].fold is None


def test_no_fold_trains_on_its_test_rows(spark):
    folds = bt.backtest_folds(_frame(spark, range(150)), 4, 20).collect()
    for r in folds:
        assert r.train_end_ds < r.test_start_ds <= r.test_end_ds


def test_mape_example(spark):
    df = _frame(spark, [5, 0, 110, 180])
    # previous-value forecasts of [0, 110, 180] are [5, 0, 110]; zero actual ignored
    r = bt.mape_previous_value(df).first()
    assert r.n_scored == 2 and r.mape == pytest.approx((110 / 110 + 70 / 180) / 2)
    r0 = bt.mape_previous_value(_frame(spark, [0, 0, 0])).first()
    assert r0.n_scored == 0 and r0.mape is None


def test_clean_series_checks_columns(spark):
    bad = spark.createDataFrame([(START, 1.0)], "date date, value double")
    with pytest.raises(ValueError, match="missing columns"):
        ser.clean_series(bad)


def test_future_calendar_infers_frequency(spark):
    weekly = ser.future_calendar(_frame(spark, range(5), "w", step=7), 3).orderBy("step").collect()
    assert [r.ds for r in weekly] == [START + dt.timedelta(days=7 * (4 + i)) for i in (1, 2, 3)]
    single = ser.future_calendar(_frame(spark, [1.0], "one"), 2).orderBy("step").collect()
    assert [r.ds for r in single] == [START + dt.timedelta(days=1), START + dt.timedelta(days=2)]


def test_gate_thresholds(spark):
    folds = spark.createDataFrame([("a", 1, 0.08), ("a", 2, None), ("b", 1, 0.0801), ("b", 2, 0.5)],
                                  "series_id string, fold int, mape double")
    got = {r.series_id: r for r in bt.mape_gate(folds, 0.08).collect()}
    assert got["a"].passed and got["a"].failing_folds == [] and got["a"].max_mape == 0.08
    assert not got["b"].passed and got["b"].failing_folds == [1, 2]
    with pytest.raises(AssertionError, match="MAPE GATE FAILED"):
        bt.assert_mape_gate(bt.mape_gate(folds.where("series_id = 'b'"), 0.08))
    with pytest.raises(AssertionError, match="MAPE GATE FAILED"):
        bt.assert_mape_gate(None)
    statuses = {(r.series_id, r.fold): r.status for r in bt.backtest_summary(folds, 0.08).collect()}
    assert statuses == {("a", 1): "PASS", ("a", 2): "UNDEFINED", ("b", 1): "FAIL", ("b", 2): "FAIL"}


def test_arima_recovers_ar1():
    rng = np.random.default_rng(1)
    y = np.zeros(2000)
    for t in range(1, len(y)):
        y[t] = 0.7 * y[t - 1] + rng.normal()
    fit = arima.fit_css(y, (1, 0, 0))
    assert fit["ar"][0] == pytest.approx(0.7, abs=0.05)
    ma = np.zeros(2000)
    e = rng.normal(size=2001)
    ma = e[1:] + 0.5 * e[:-1]
    fit_ma = arima.fit_css(ma, (0, 0, 1))
    assert fit_ma["ma"][0] == pytest.approx(0.5, abs=0.07)


def test_order_search_returns_a_candidate():
    order, fits = arima.search_order(_clean_fixture()[:60])
    assert order in arima.ORDERS and len(fits) == 16


def test_seasonal_model_tracks_trend_and_week():
    y = _clean_fixture(200)
    days = np.arange(200, dtype=float) + 19000
    m = seasonal.fit(days, y)
    assert m["weekly"] and not m["yearly"]
    future = days[-1] + np.arange(1, 15)
    yhat, lo, hi = seasonal.predict(m, future)
    t = np.arange(200, 214)
    truth = 200 + 0.5 * t + 15 * np.sin(2 * np.pi * t / 7)
    assert np.mean(np.abs(yhat - truth) / truth) < 0.03
    assert np.all(lo < yhat) and np.all(yhat < hi)


def test_ensemble_weights(spark):
    with pytest.raises(ValueError):
        fc.check_weights(0.7, 0.4)
    out = fc.ensemble_forecast(_frame(spark, _clean_fixture(120)), horizon=7).collect()
    assert len(out) == 7
    for r in out:
        assert r.ensemble_yhat == pytest.approx(0.6 * r.seasonal_yhat + 0.4 * r.arima_yhat)


def test_clean_series_passes_gate_and_noise_fails(spark):
    clean = _frame(spark, _clean_fixture(200), "clean")
    rng = np.random.default_rng(0)
    noisy = _frame(spark, rng.uniform(1, 1000, 200), "noisy")
    folds = fc.ensemble_backtest(clean.unionByName(noisy), n_splits=3, horizon=14)
    gate = {r.series_id: r for r in bt.mape_gate(folds, 0.08).collect()}
    assert gate["clean"].passed
    assert not gate["noisy"].passed
    with pytest.raises(AssertionError, match="MAPE GATE FAILED"):
        bt.assert_mape_gate(bt.mape_gate(folds.where("series_id = 'noisy'"), 0.08))
    assert folds.where("series_id = 'clean'").count() == 3


def test_keyed_forecast_equals_single_series(spark):
    a = _frame(spark, _clean_fixture(90, 3), "a")
    b = _frame(spark, _clean_fixture(90, 4), "b")
    both = {(r.series_id, r.step): r.ensemble_yhat for r in fc.ensemble_forecast(a.unionByName(b), horizon=5).collect()}
    alone = {(r.series_id, r.step): r.ensemble_yhat for r in fc.ensemble_forecast(a, horizon=5).collect()}
    for key, v in alone.items():
        assert both[key] == pytest.approx(v)


STATEMENTS = [
    ("clean_series", sql.CLEAN_SERIES_SQL),
    ("series_from_transactions", sql.SERIES_FROM_TRANSACTIONS_SQL),
    ("future_calendar", sql.FUTURE_CALENDAR_SQL),
    ("backtest_folds", sql.BACKTEST_FOLDS_SQL),
    ("mape", sql.MAPE_SQL),
    ("naive_backtest", sql.NAIVE_BACKTEST_SQL),
    ("mape_trend", sql.MAPE_TREND_SQL),
    ("mape_gate", sql.MAPE_GATE_SQL),
    ("backtest_summary", sql.BACKTEST_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,statement", STATEMENTS, ids=[s[0] for s in STATEMENTS])
def test_series_jobs_match_sql(spark, folder, name, statement):
    d = sf_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, d), duck_tables(d), statement)


@pytest.mark.parametrize("job", ["channel_backtest_gate", "merchant_backtest_gate"])
def test_spend_gates_cover_every_series(spark, job):
    d = sf_dir("sf0.01")
    gate = {r.series_id: r for r in getattr(jobs, job)(spark, d).collect()}
    key = "channel" if job.startswith("channel") else "merchant_category"
    from ledgerline.operators import staging
    from ledgerline.sources import tables

    daily = ser.series_from_transactions(staging.stage_transactions(tables.raw_txns(spark, d)), key=key)
    plan = bt.fold_plan(daily.select("series_id", "ds", "y"), 5, 30).select("series_id", "status").distinct().collect()
    assert {k: r.status for k, r in gate.items()} == {r.series_id: r.status for r in plan}
    for r in gate.values():
        assert r.passed == (r.status == "ok" and not r.failing_folds)
        assert r.failing_folds == sorted(r.failing_folds)


def _known_series(spark):
    """Series with known structure: a trend with a weekly season, an AR(1) wander, and two that are too short."""
    rng = np.random.default_rng(5)
    day = dt.date(2023, 1, 1)
    wander = [0.0]
    for e in rng.normal(0, 1, 399):
        wander.append(0.8 * wander[-1] + e)
    values = {
        "season": [200 + 0.5 * t + 15 * np.sin(2 * np.pi * t / 7) for t in range(200)],
        "ar": wander, "one": [3.0], "three": [1.0, 2.0, 3.0],
    }
    rows = [(k, day + dt.timedelta(days=t), float(v)) for k, ys in values.items() for t, v in enumerate(ys)]
    return spark.createDataFrame(rows, "series_id string, ds date, y double"), values


def test_models_recover_known_series_and_name_every_series(spark):
    series, values = _known_series(spark)
    arima = fc.arima_fit(series, (1, 0, 0)).cache()
    models = {r.series_id: r for r in arima.collect()}
    assert models["ar"].ar[0] == pytest.approx(0.8, abs=0.1) and models["one"].status == "insufficient_data"
    seasonal_models = fc.seasonal_fit(series).cache()
    for found, column in ((fc.arima_forecast(arima, series, 7), "arima_forecast"), (fc.seasonal_forecast(seasonal_models, series, 7), "yhat")):
        rows = found.collect()
        assert len(rows) == 7 * len(values)
        assert all((r[column] is None) == (r.status != "ok") for r in rows)
        assert all(r.status == "insufficient_data" for r in rows if r.series_id == "one")
    for r in rows:
        if r.series_id == "season":
            t = 199 + r.step
            assert r.yhat == pytest.approx(200 + 0.5 * t + 15 * np.sin(2 * np.pi * t / 7), rel=0.02)


def test_backtest_and_report_name_short_series(spark, tmp_path):
    series, values = _known_series(spark)
    folds = fc.ensemble_backtest(series.where("series_id != 'ar'"), 2, 14, arima_order=(1, 0, 0))
    report = jobs.gate_and_report(spark, folds, str(tmp_path / "report")).collect()
    assert {r.series_id for r in report} == {"season", "one", "three"}
    assert all(r.series_passed == (r.series_id == "season") for r in report)
    with pytest.raises(bt.MapeGateError, match="for 2 series"):
        bt.assert_mape_gate(bt.scored_gate(folds))


def test_folds_cut_from_one_series_equal_separate_fits(spark):
    series = _frame(spark, _clean_fixture(120, 5))
    plan = spark.createDataFrame([("s", 1, 60), ("s", 2, 100)], "series_id string, fold int, train_size int")
    found = {(r.fold, r.step): (r.seasonal_yhat, r.arima_yhat) for r in fc.fold_forecasts(series, plan, 7, (1, 0, 0)).collect()}
    assert len(found) == 14
    for fold, size in ((1, 60), (2, 100)):
        alone = fc.ensemble_forecast(_frame(spark, _clean_fixture(120, 5)[:size]), 7, arima_order=(1, 0, 0))
        for r in alone.collect():
            assert found[fold, r.step] == pytest.approx((r.seasonal_yhat, r.arima_yhat))


def test_tuned_weight_is_the_best_of_all(spark):
    rng = np.random.default_rng(1)
    clean, noisy = _frame(spark, _clean_fixture(150), "clean"), _frame(spark, rng.uniform(1, 1000, 150), "noisy")
    zeros, short = _frame(spark, [0] * 150, "zeros"), _frame(spark, range(9), "short")
    series = clean.unionByName(noisy).unionByName(zeros).unionByName(short).cache()
    rows = fc.tuned_forecasts(series, 3, 14, arima_order=(1, 0, 0)).collect()
    assert len(rows) == 4 * 14
    found = {r.series_id: r for r in rows if r.step == 1}
    assert {k: r.status for k, r in found.items()} == {"clean": "ok", "noisy": "refused", "zeros": "ok", "short": "insufficient_data"}
    assert found["zeros"].seasonal_weight == 0.6 and found["zeros"].mean_mape is None and found["short"].seasonal_weight is None
    assert all((r.yhat is None) == (r.status != "ok") for r in rows)
    means = {}
    for w in range(11):
        folds = fc.ensemble_backtest(series.where("series_id in ('clean', 'noisy')"), 3, 14, w / 10, 1 - w / 10, arima_order=(1, 0, 0)).collect()
        for name in ("clean", "noisy"):
            means[name, w] = np.mean([r.mape for r in folds if r.series_id == name])
    for name in ("clean", "noisy"):
        best = min(range(11), key=lambda w: means[name, w])
        assert found[name].seasonal_weight == best / 10 and found[name].mean_mape == pytest.approx(means[name, best])
        assert found[name].default_mape == pytest.approx(means[name, 6])

"""Test decomposition, diagnostic and forecast jobs against brute-force reference implementations."""

import math

import numpy as np
import pandas as pd
from numpy.testing import assert_allclose, assert_array_equal

from tests import brute_force
from tests.cases import parametrize_jobs
from tests.odd_tables import write_tables
from tidegauge.plans.forecasts import holdout_band_anomalies

SERIES_KEYS = ["metric", "series_id"]
_stl_cache: dict[str, pd.DataFrame] = {}


def get_reference_stl(run) -> pd.DataFrame:
    """Return the brute-force STL of each series with at least 480 points, cached per data directory."""
    if run.data_dir not in _stl_cache:
        decompositions = []
        for _, rows in (
            run.expected("valid_series")
            .query("n >= 480")
            .sort_values("ts")
            .groupby(SERIES_KEYS)
        ):
            trend, seasonal = brute_force.stl(rows.value.to_numpy())
            decompositions.append(
                rows.assign(
                    trend=trend,
                    seasonal=seasonal,
                    residual=rows.value - trend - seasonal,
                )
            )
        _stl_cache[run.data_dir] = pd.concat(decompositions)
    return _stl_cache[run.data_dir]


def iter_series_residuals(run):
    """Return (result rows, residuals) per series, asserting results cover exactly those with non-constant residuals."""
    residuals = {
        key: rows.residual.to_numpy()
        for key, rows in get_reference_stl(run).groupby(SERIES_KEYS)
        if rows.residual.std() > 1e-9
    }
    results = dict(list(run.rows.groupby(SERIES_KEYS)))
    assert results.keys() == residuals.keys()
    return [(results[key], residuals[key]) for key in results]


def assert_band(rows, errors):
    half_width = 1.2816 * math.sqrt(np.square(errors).mean())
    assert_allclose(
        [rows.yhat - rows.yhat_lower, rows.yhat_upper - rows.yhat],
        half_width,
        atol=1e-9,
    )


@parametrize_jobs("stl_decompose")
def test_stl(run):
    columns = ["point_id", "trend", "seasonal", "residual"]
    assert_allclose(
        run.rows.sort_values("point_id")[columns],
        get_reference_stl(run).sort_values("point_id")[columns],
        atol=1e-8,
    )


@parametrize_jobs("residual_acf")
def test_autocorrelation(run):
    for rows, residuals in iter_series_residuals(run):
        assert_allclose(
            rows.sort_values("lag").acf,
            brute_force.autocorrelations(residuals),
            atol=1e-8,
        )
        assert set(rows.points) == {len(residuals)}


@parametrize_jobs("residual_pacf", "sample odd")
def test_partial_autocorrelation_solves_yule_walker_equations(run):
    for rows, residuals in iter_series_residuals(run):
        acf = brute_force.autocorrelations(residuals)
        matrix = acf[np.abs(np.subtract.outer(range(40), range(40)))]
        expected = [
            1,
            *(
                np.linalg.solve(matrix[:lag, :lag], acf[1 : lag + 1])[-1]
                for lag in range(1, 41)
            ),
        ]
        assert_allclose(rows.sort_values("lag").pacf, expected, atol=1e-8)


@parametrize_jobs("residual_stationarity_test")
def test_dickey_fuller(run):
    for rows, residuals in iter_series_residuals(run):
        assert_allclose(
            rows[["statistic", "lags_used", "observations"]],
            [brute_force.dickey_fuller(residuals)],
            rtol=1e-7,
        )
        assert rows.p_value.between(0, 1).all()


@parametrize_jobs("residual_density")
def test_density(run):
    residuals_by_metric = {
        metric: rows.residual
        for metric, rows in get_reference_stl(run).groupby("metric")
        if rows.residual.std() > 1e-9
    }
    assert set(run.rows.metric) == residuals_by_metric.keys()
    for metric, rows in run.rows.sort_values("bin").groupby("metric"):
        residuals = residuals_by_metric[metric]
        densities, edges = np.histogram(residuals, 50, density=True)
        centres = (edges[1:] + edges[:-1]) / 2
        bandwidth = residuals.std() * len(residuals) ** -0.2
        kernels = np.exp(
            -0.5 * (np.subtract.outer(centres, residuals.to_numpy()) / bandwidth) ** 2
        )
        assert_allclose(rows.centre, centres, atol=1e-9)
        assert_allclose(rows.histogram_density, densities, atol=1e-9)
        assert_allclose(
            rows.kernel_density,
            kernels.mean(axis=1) / (bandwidth * math.sqrt(math.tau)),
            atol=1e-9,
        )
        assert rows.points.sum() == len(residuals)


@parametrize_jobs("arima_forecast")
def test_arima_minimises_training_error_and_forecasts_from_fitted_model(run):
    buckets = run.expected("split_sums").sort_values("ts")
    train_sums = {
        metric: rows.total.to_numpy()
        for metric, rows in buckets.query("horizon <= 0").groupby("metric")
        if len(rows) >= 10
    }
    assert (
        len(run.rows)
        == 2 * (buckets.metric.isin(train_sums) & (buckets.horizon > 0)).sum()
    )
    grid = np.linspace(-0.99, 0.99, 67)
    for (metric, model), rows in run.rows.sort_values("ts").groupby(
        ["metric", "model"]
    ):
        sums, (mu, phi, theta) = (
            train_sums[metric],
            rows[["mu", "phi", "theta"]].iloc[0],
        )
        values = sums if model == "0,0,1" else np.diff(sums)
        errors = brute_force.arma_errors(values, mu, phi, theta)
        if model == "0,0,1":
            grid_errors = brute_force.arma_errors(
                values, sums.mean() + sums.std() * grid[:, None] ** 3, 0, grid
            )
            expected = [mu + theta * errors[-1]] + [mu] * (len(rows) - 1)
        else:
            grid_errors = brute_force.arma_errors(values, 0, grid[:, None], grid)
            expected = sums[-1] + np.cumsum(
                (phi * values[-1] + theta * errors[-1]) * phi ** np.arange(len(rows))
            )
        assert max(abs(phi), abs(theta)) <= 0.99
        assert (
            np.square(errors).sum()
            <= 1.001 * np.square(grid_errors).sum(axis=0).min() + 1e-9
        )
        assert_allclose(rows.forecast, expected, atol=1e-8)


@parametrize_jobs("additive_series_forecast")
def test_additive_model_fits_and_forecasts_each_series(run):
    series = (
        run.expected("valid_series")
        .query("n >= 2")
        .sort_values("ts")
        .groupby(SERIES_KEYS)
    )
    results = run.rows.sort_values("ts").groupby(SERIES_KEYS)
    assert results.ngroups == series.ngroups
    for key, points in series:
        rows = results.get_group(key)
        fitted = rows[~rows.is_future]
        forecast = rows[rows.is_future]
        assert_array_equal(fitted[["ts", "actual"]], points[["ts", "value"]])
        assert_array_equal(
            forecast.ts, points.ts.max() + pd.to_timedelta(15 * np.arange(1, 101), "s")
        )
        assert forecast.actual.isna().all() and np.isfinite(rows.yhat).all()
        baseline_error = brute_force.baseline_squared_error(points.ts, points.value)
        assert (
            np.square(fitted.actual - fitted.yhat).sum() <= 1.05 * baseline_error + 1e-9
        )
        assert_band(rows, fitted.actual - fitted.yhat)


@parametrize_jobs("additive_band_anomalies")
def test_additive_model_fits_each_metric_and_flags_points_outside_band(run):
    assert sorted(run.rows.point_id) == sorted(run.expected("finite_points").point_id)
    forecasts = run.written("forecast").groupby("metric")
    for metric, rows in run.rows.groupby("metric"):
        assert (
            np.square(rows.value - rows.yhat).sum()
            <= 1.05 * brute_force.baseline_squared_error(rows.ts, rows.value) + 1e-9
        )
        assert rows.groupby("ts").yhat.nunique().max() == 1
        assert_band(
            pd.concat([rows, forecasts.get_group(metric)]), rows.value - rows.yhat
        )
        assert_array_equal(
            rows.is_anomaly,
            ~rows.value.between(rows.yhat_lower - 1e-9, rows.yhat_upper + 1e-9),
        )
        assert forecasts.get_group(metric).ts.max() == rows.ts.max() + pd.Timedelta(
            seconds=1500
        )


@parametrize_jobs("holdout_band_anomalies", "sample odd")
def test_holdout_points_are_checked_against_band_fitted_on_history(run):
    points = run.expected("finite_points")
    history = points[points.ts < "2025-03-13"]
    rows = run.rows
    assert sorted(rows.point_id) == sorted(points.drop(history.index).point_id)
    assert_array_equal(rows.yhat.notna(), rows.metric.isin(history.metric))
    assert_array_equal(
        rows.is_anomaly,
        (rows.value < rows.yhat_lower - 1e-9) | (rows.value > rows.yhat_upper + 1e-9),
    )


def test_holdout_band_tracks_signal_and_widens_without_data_leakage(spark, tmp_path):
    days, spike_index = np.arange(16 * 48) / 48, 700
    signal = 20 + 0.5 * days + 2 * np.sin(math.tau * days)
    values = signal + 0.1 * np.random.default_rng(0).normal(size=len(days))

    def run_holdout_job(name, series):
        timestamps = (
            pd.Timestamp("2025-03-01") + pd.Timedelta(minutes=30 * i)
            for i in range(len(days))
        )
        points = [
            dict(point_id=i, metric="m", series_id=0, ts=ts, value=series[i])
            for i, ts in enumerate(timestamps)
        ]
        data_dir = write_tables(tmp_path / name, metric_points=points)
        return (
            holdout_band_anomalies(spark, data_dir)
            .toPandas()
            .set_index("point_id")
            .sort_index()
        )

    baseline = run_holdout_job("calm", values)
    spiked = run_holdout_job(
        "spiked", np.where(np.arange(len(days)) == spike_index, 99, values)
    )
    assert_allclose(baseline.yhat, signal[baseline.index], atol=0.15)
    assert (
        np.diff(baseline.yhat_upper - baseline.yhat_lower) > 0
    ).all() and baseline.is_anomaly.mean() < 0.3
    assert spiked.is_anomaly[spike_index]
    assert_allclose(
        spiked.filter(like="yhat"), baseline.filter(like="yhat"), rtol=1e-12
    )


@parametrize_jobs("lstm_forecast_anomalies", "sample odd")
def test_lstm_predicts_every_test_window(run):
    windows = run.expected("sequence_windows")
    losses = run.written("losses")
    train_targets = windows[windows.split == "train"].groupby("metric").target
    test_windows = windows[
        (windows.split == "test") & windows.metric.isin(train_targets.groups)
    ]
    assert_array_equal(
        run.rows.sort_values("point_id")[["point_id", "actual"]],
        test_windows.sort_values("point_id")[["point_id", "target"]],
    )
    for metric, rows in run.rows.groupby("metric"):
        assert_allclose(
            rows.abs_error, (rows.actual - rows.predicted).abs(), equal_nan=False
        )
        assert_array_equal(
            rows.is_anomaly, rows.abs_error > rows.abs_error.quantile(0.95)
        )
        assert sorted(losses[losses.metric == metric].dropna().epoch) == list(
            range(1, 11)
        )
        targets = train_targets.get_group(metric)
        if len(targets) >= 1000 and targets.nunique() > 1:
            assert (
                np.square(rows.abs_error).mean()
                < np.square(rows.actual - targets.mean()).mean()
            )

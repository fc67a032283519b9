"""Test sparse trend fits against their optimality conditions and synthetic changepoints."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tests.cases import parametrize_jobs
from tests.comparison import run_sql
from tests.rows import make_points_df
from tidegauge.forecasting.changepoints import fit_changepoints
from tidegauge.operators.cleaning import first_per_timestamp
from tidegauge.plans.expected import expected_sql
from tidegauge.plans.forecasts import changepoint_band_anomalies


def fitted(spark, *series):
    """Fit changepoints with a reduced ``change_scale``, since the default would overfit low-noise series."""
    return fit_changepoints(
        first_per_timestamp(make_points_df(spark, *series, step_s=900)),
        change_scale=0.002,
    )


@parametrize_jobs("trend_changepoints")
def test_fits_satisfy_optimality_conditions_at_fitted_sigma(run):
    eligible_series = (
        run.expected("valid_series")
        .query("n >= 50")
        .sort_values("ts")
        .groupby(["metric", "series_id"])
    )
    fits = run.rows.sort_values("knot").groupby(["metric", "series_id"])
    assert fits.groups.keys() == eligible_series.groups.keys()
    for key, points in eligible_series:
        fit, days = (
            fits.get_group(key),
            ((points.ts - points.ts.min()) / pd.Timedelta(days=1)).to_numpy(),
        )
        knot_indices = [
            round(knot * (4 * len(days) // 5 - 1) / 25) for knot in range(26)
        ]
        assert_array_equal(fit.ts, points.ts.iloc[knot_indices])
        scale = points.value.abs().max() or 1
        time = days / days[-1]
        assert_allclose(
            fit.slope_change, fit.slope.diff().fillna(0), atol=1e-9 * scale / days[-1]
        )

        trend_basis = np.column_stack(
            [np.ones(len(time)), np.maximum(time[:, None] - time[knot_indices], 0)]
        )
        slopes = days[-1] * np.append(fit.slope.iloc[0], fit.slope_change.iloc[1:])
        coefficients = np.append(fit.trend.iloc[0], slopes) / scale
        sigma = fit.sigma.iloc[0] / scale
        assert_allclose(
            fit.trend / scale, trend_basis[knot_indices] @ coefficients, atol=1e-9
        )

        frequencies = [1, 2, 3, 4] * int(days[-1] >= 2) + [1 / 7, 2 / 7, 3 / 7] * int(
            days[-1] >= 14
        )
        fourier = np.hstack(
            [
                trig_fn(math.tau * np.outer(days, frequencies))
                for trig_fn in (np.sin, np.cos)
            ]
        )
        residuals = points.value.to_numpy() / scale - trend_basis @ coefficients
        residuals -= fourier @ np.linalg.solve(
            fourier.T @ fourier + sigma**2 / 100 * np.eye(fourier.shape[1]),
            fourier.T @ residuals,
        )
        assert sigma == pytest.approx(
            max(np.sqrt(np.square(residuals).mean()), 1e-4), rel=1e-6
        )

        gradient = trend_basis.T @ residuals / sigma**2
        is_changepoint = coefficients[2:] != 0
        assert_allclose(gradient[:2], coefficients[:2] / 25, atol=1e-3)
        assert_allclose(
            gradient[2:][is_changepoint],
            20 * np.sign(coefficients[2:][is_changepoint]),
            atol=1e-3,
        )
        assert np.abs(gradient[2:]).max() < 20.001


def test_detects_changepoints_and_widens_interval_only_when_present(spark):
    days = np.arange(1200) / 96
    rng = np.random.default_rng(0)
    linear = 20 + days + 2 * np.sin(math.tau * days + 1)
    piecewise = (
        linear
        + 4 * np.maximum(days - days[192], 0)
        - 7 * np.maximum(days - days[575], 0)
    )
    model = fitted(
        spark,
        *(signal[:1000] + rng.normal(0, 0.1, 1000) for signal in (piecewise, linear)),
        [0] * 50,
        [1] * 49,
    )

    changes = (
        model.knots()
        .toPandas()
        .pivot(index="knot", columns="series_id", values="slope_change")
    )
    assert (
        list(changes) == [0, 1, 2]
        and not changes[2].any()
        and (changes[1] == 0).sum() >= 20
    )
    assert_allclose(
        [changes[0][5:8].sum(), changes[0][17:20].sum()], [4, -7], atol=0.15
    )
    assert (
        changes[0].abs().nlargest(2).index.tolist() == [18, 6]
        and (changes[0] == 0).sum() >= 15
    )

    predictions = (
        model.predict(make_points_df(spark, piecewise, linear, step_s=900))
        .toPandas()
        .sort_values("point_id")
    )
    assert_allclose(predictions.yhat, predictions.value, atol=0.15)
    half_widths = (predictions.yhat_upper - predictions.yhat).to_numpy().reshape(2, -1)
    assert_allclose([*half_widths[:, 999], half_widths[1, -1]], 1.2816 * 0.1, rtol=0.12)
    # Compare with a naive Monte Carlo simulation in which the slope may change at every step.
    slope_deltas = (rng.random((20_000, 200)) < 25 / 999) * rng.laplace(
        0, changes[0][1:].abs().mean(), (20_000, 200)
    )
    errors = slope_deltas.cumsum(axis=1).cumsum(axis=1) / 96 + rng.normal(
        0, 0.1, slope_deltas.shape
    )
    assert_allclose(
        half_widths[0, 1049::50],
        np.quantile(np.abs(errors[:, 49::50]), 0.8, axis=0),
        rtol=0.15,
    )


def test_holdout_forecasts_outperform_mean_baselines(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    points = (
        run_sql(expected_sql("valid_series"), data_dir)
        .to_pandas()
        .query("4 * n // 5 >= 50")
    )
    is_history = points.pos < 4 * points.n // 5
    rows = changepoint_band_anomalies(spark, data_dir).toArrow().to_pandas()
    assert sorted(rows.point_id) == sorted(points.point_id[~is_history])
    assert_array_equal(
        rows.is_anomaly,
        ~rows.value.between(rows.yhat_lower - 1e-9, rows.yhat_upper + 1e-9),
    )
    assert 0.1 < rows.is_anomaly.mean() < 0.3

    calls, history = (
        table.query("metric == 'calls_total'") for table in (rows, points[is_history])
    )
    for group_key, max_error_ratio in (("metric", 0.5), ("series_id", 1)):
        baseline = calls[group_key].map(history.groupby(group_key).value.mean())
        assert (
            np.square(calls.value - calls.yhat).sum()
            < max_error_ratio * np.square(calls.value - baseline).sum()
        )

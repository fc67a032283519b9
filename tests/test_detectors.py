"""Test detectors and forecasters with injected anomalies, known processes and worked examples."""

import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tests import brute_force
from tests.rows import column, make_points_df
from tidegauge.detectors import statistical
from tidegauge.forecasting import additive, arima, decomposition
from tidegauge.forecasting.decomposition import dickey_fuller_p_value
from tidegauge.operators.cleaning import first_per_timestamp
from tidegauge.operators.preparation import auto_features, chronological_split

SPIKE = [1, 2, 3, 4, 100]


def noise(count):
    return np.random.default_rng(count).normal(size=count)


def test_statistical_detectors_on_single_spike(spark):
    points_df = make_points_df(spark, SPIKE)
    expected_flags = [False] * 4 + [True]
    assert column(statistical.zscore(points_df, 1.5), "score")[-1] == pytest.approx(
        1.999343
    )
    iqr_df = statistical.iqr(points_df)
    assert (
        iqr_df.first().lower_bound,
        iqr_df.first().upper_bound,
        column(iqr_df, "is_anomaly"),
    ) == (-1, 7, expected_flags)
    quantile_df = statistical.flag_above_quantile(points_df, 0.95, column="value")
    assert (quantile_df.first().threshold, column(quantile_df, "is_anomaly")) == (
        pytest.approx(80.8),
        expected_flags,
    )


def test_fixed_bounds_override_sigma_band(spark):
    series = first_per_timestamp(make_points_df(spark, SPIKE))
    assert not any(column(statistical.sigma_band(series, 2).rows, "is_anomaly"))
    fixed_band = statistical.sigma_band(series, 2, low=2, high=4)
    assert column(fixed_band.rows, "is_anomaly") == [True, False, False, False, True]


def test_blockwise_stl_matches_full_series_stl(spark, cramped):
    values = noise(1500)
    blockwise_df = decomposition.stl(
        first_per_timestamp(make_points_df(cramped, values)), period=6
    ).rows
    assert_allclose(
        column(blockwise_df, "seasonal"),
        brute_force.stl(values, 6, 7, 13)[1],
        atol=1e-10,
    )
    trend_plus_seasonal = 0.3 * np.arange(500) + np.resize(noise(240), 500)
    assert_allclose(
        column(
            decomposition.stl(
                first_per_timestamp(make_points_df(spark, trend_plus_seasonal))
            ).rows,
            "residual",
        ),
        0,
        atol=1e-9,
    )


def test_arima_recovers_known_coefficients(spark):
    shocks, diffs = noise(3000), [0.0]
    for shock, prev_shock in zip(shocks[1:], shocks):
        diffs.append(0.6 * diffs[-1] + shock + 0.3 * prev_shock)
    series = chronological_split(
        first_per_timestamp(
            make_points_df(spark, np.cumsum(diffs), 5 + shocks[1:] - 0.5 * shocks[:-1])
        )
    )
    fits = (
        arima.moving_average(series)
        .where("horizon = 1")
        .toPandas()
        .set_index(["series_id", "model"])
        .sort_index()
    )
    assert_allclose(
        fits.loc[[(0, "1,1,1"), (1, "0,0,1")], ["mu", "phi", "theta"]],
        [[0, 0.6, 0.3], [5, 0, -0.5]],
        atol=0.06,
    )


def test_additive_model_forecasts_piecewise_trend_and_daily_seasonality(spark):
    days = np.arange(500) / 96
    signal = 20 + days + 3 * np.maximum(days - 2, 0) + 2 * np.sin(math.tau * days + 1)
    model = additive.fit_pooled(
        make_points_df(spark, signal[:400] + 0.05 * noise(400), step_s=900)
    )
    assert_allclose(
        column(model.forecast(100, pd.Timedelta(seconds=900)), "yhat", "ts"),
        signal[400:],
        atol=0.15,
    )


def test_p_values_match_simulated_random_walks():
    walks = np.random.default_rng(0).normal(size=(20_000, 400)).cumsum(axis=1)
    levels, diffs = (
        x - x.mean(axis=1, keepdims=True) for x in (walks[:, :-1], np.diff(walks))
    )
    correlation = (levels * diffs).sum(axis=1) / np.sqrt(
        np.square(levels).sum(axis=1) * np.square(diffs).sum(axis=1)
    )
    statistics = correlation * np.sqrt(397 / (1 - correlation**2))
    probabilities = [0.01, 0.05, 0.1, 0.3, 0.5, 0.7, 0.9, 0.99]
    assert_allclose(
        [
            dickey_fuller_p_value(quantile)
            for quantile in np.quantile(statistics, probabilities)
        ],
        probabilities,
        atol=0.01,
    )

"""Test seasonal strength on irregularly sampled series against synthetic sinusoids and a dense least-squares fit."""

from datetime import timedelta

import numpy as np
import pytest

from tests.rows import make_points_df
from tidegauge.forecasting.seasons import season_strengths
from tidegauge.operators.cleaning import first_per_timestamp

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def collect_season_strengths(
    session, *series, step_s: float, periods=(HOUR, DAY, WEEK)
) -> dict:
    """Return seasonal strength rows keyed by (series_id, period). NaN inputs represent missing samples."""
    points_df = make_points_df(session, *series, step_s=step_s).dropna(subset="value")
    rows = season_strengths(first_per_timestamp(points_df), periods).collect()
    return {(row.series_id, timedelta(seconds=row.period_s)): row for row in rows}


def cosine_wave(
    seconds: np.ndarray, period: timedelta, peak_s: float = 0
) -> np.ndarray:
    return np.cos(2 * np.pi * (seconds - peak_s) / period.total_seconds())


def test_recovers_daily_seasonality_despite_steep_trend_and_outage(spark):
    rng = np.random.default_rng(0)
    seconds = 600.0 * np.arange(2200)
    values = (
        1e6
        + seconds / 1000
        + 3 * cosine_wave(seconds, DAY, 14 * 3600)
        + rng.normal(0, 0.5, len(seconds))
    )
    values[500:900] = values[rng.random(len(seconds)) < 0.3] = np.nan
    results = collect_season_strengths(spark, values, step_s=600)
    assert [results[0, period].is_seasonal for period in (HOUR, DAY, WEEK)] == [
        False,
        True,
        False,
    ]
    assert results[0, DAY].amplitude == pytest.approx(3, abs=0.1)
    assert results[0, DAY].peak_s == pytest.approx(14 * 3600, abs=400)
    assert results[0, HOUR].peak_s is None


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_full_series_and_blockwise_fits_match_dense_least_squares(request, session):
    rng = np.random.default_rng(1)
    seconds = 97.0 * np.arange(120)
    values = (
        seconds / 5000
        + cosine_wave(seconds, HOUR, 3000)
        + rng.normal(0, 1, len(seconds))
    )
    is_observed = rng.random(len(seconds)) < 0.7
    [row] = collect_season_strengths(
        request.getfixturevalue(session),
        np.where(is_observed, values, np.nan),
        step_s=97,
    ).values()

    design = np.column_stack(
        [
            np.ones(len(seconds)),
            seconds,
            cosine_wave(seconds, HOUR),
            cosine_wave(seconds, HOUR, 900),
        ]
    )[is_observed]
    (*_, cos_coef, sin_coef), [full_rss], *_ = np.linalg.lstsq(
        design, values[is_observed]
    )
    _, [trend_rss], *_ = np.linalg.lstsq(design[:, :2], values[is_observed])
    assert row.points == is_observed.sum()
    assert row.amplitude == pytest.approx(np.hypot(cos_coef, sin_coef))
    assert row.strength == pytest.approx(1 - full_rss / trend_rss)
    assert row.peak_s == pytest.approx(
        np.arctan2(sin_coef, cos_coef) / (2 * np.pi) % 1 * 3600
    )


def test_p_values_are_uniform_for_white_noise(spark):
    results = collect_season_strengths(
        spark, *np.random.default_rng(2).normal(size=(400, 20)), step_s=500
    )
    p_values = np.sort([row.p_value for row in results.values()])
    assert np.abs(p_values - np.linspace(0, 1, 400)).max() < 0.08


def test_skips_periods_with_insufficient_sampling_rate_or_time_span(spark):
    daily = cosine_wave(3600.0 * np.arange(100), DAY)
    results = collect_season_strengths(spark, daily, daily[:40], [1], step_s=3600)
    assert list(results) == [(0, DAY)]
    assert (results[0, DAY].strength, results[0, DAY].cycle_points) == pytest.approx(
        (1, 24)
    )


def test_constant_and_linear_series_are_not_seasonal(spark):
    results = collect_season_strengths(
        spark, [0.1] * 50, 0.3 * np.arange(50), step_s=300
    )
    assert [
        (row.amplitude, row.strength, row.p_value, row.is_seasonal)
        for row in results.values()
    ] == [(0, 0, 1, False)] * 2


@pytest.mark.parametrize("periods", [(), (HOUR, timedelta(0))])
def test_periods_must_be_positive(spark, periods):
    with pytest.raises(ValueError, match="positive"):
        collect_season_strengths(spark, [1, 2], step_s=15, periods=periods)

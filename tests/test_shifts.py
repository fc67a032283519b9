"""Test level shift detection with spikes, trends and seasonality, and at series and block boundaries."""

import numpy as np
import pytest

from tests.rows import make_points_df
from tidegauge.detectors.shifts import find_shifts
from tidegauge.operators.cleaning import first_per_timestamp


def collect_shifts(session, *series, **kwargs) -> list:
    shifts_df = find_shifts(
        first_per_timestamp(make_points_df(session, *series)), **kwargs
    )
    return sorted(shifts_df.collect(), key=lambda row: row.point_id)


def reference_shifts(values: np.ndarray, window: int, threshold: float) -> list[tuple]:
    """Return (pos, level_before, level_after, separation) for each shift, using a brute-force search."""
    rank_keys, candidates = {}, {}
    for pos in range(window, len(values) - window + 1):
        before, after = np.sort(values[pos - window : pos]), np.sort(
            values[pos : pos + window]
        )
        median_diff = np.median(after) - np.median(before)
        robust_std = (
            max(side[-1 - window // 4] - side[window // 4] for side in (before, after))
            / 1.349
        )
        if abs(median_diff) - threshold * robust_std > 1e-9:
            separation = np.sign(median_diff) * np.sign(after[:, None] - before).mean()
            rank_keys[pos] = (
                separation,
                np.sign(median_diff) * (values[pos] - values[pos - 1]),
                -pos,
            )
            candidates[pos] = pos, np.median(before), np.median(after), separation
    return [
        candidates[pos]
        for pos, rank_key in rank_keys.items()
        if rank_key
        == max(
            other_key
            for other_pos, other_key in rank_keys.items()
            if abs(other_pos - pos) < window
        )
    ]


def test_locates_injected_shifts_and_ignores_spikes(spark):
    positions = np.arange(1200)
    values = (
        0.001 * positions
        + 0.3 * np.sin(positions / 40)
        + np.random.default_rng(0).normal(0, 0.2, len(positions))
    )
    values[[100, 101, 102, 650, 1000]] += 40
    values[300:] += 3
    values[800:] -= 5
    up, down = collect_shifts(spark, values)
    assert (up.pos, down.pos) == (300, 800)
    assert up.level_after - up.level_before == pytest.approx(3, abs=0.4)
    assert down.level_after - down.level_before == pytest.approx(-5, abs=0.4)
    assert up.separation == down.separation == 1 and min(up.score, down.score) > 5


def test_no_shifts_in_linear_periodic_noisy_or_short_series(spark):
    positions = np.arange(400)
    sine_waves = [
        1e3 * np.sin(2 * np.pi * positions / period) for period in (20, 50, 62, 90, 240)
    ]
    noise = np.random.default_rng(1).standard_t(3, 400)
    assert (
        collect_shifts(
            spark,
            1e6 * positions,
            *sine_waves,
            noise,
            [2] * 100,
            [0] * 30 + [9] * 31,
            [1]
        )
        == []
    )


def test_shift_between_constant_levels_has_null_score(spark):
    [shift] = collect_shifts(spark, [0] * 31 + [2] * 31)
    assert (shift.pos, shift.level_before, shift.level_after, shift.score) == (
        31,
        0,
        2,
        None,
    )


def test_largest_step_breaks_ties_on_rising_trend(spark):
    assert [
        shift.pos
        for shift in collect_shifts(
            spark, np.arange(200) + 500 * (np.arange(200) >= 90)
        )
    ] == [90]


@pytest.mark.parametrize(("session", "window"), [("spark", 6), ("cramped", 5)])
def test_full_series_and_blockwise_shifts_match_brute_force_with_ties(
    request, session, window
):
    rng = np.random.default_rng(2)
    levels = np.repeat(4.0 * rng.integers(0, 4, 40), rng.integers(1, 14, 40))
    values = levels + rng.integers(0, 2, len(levels))
    actual = collect_shifts(
        request.getfixturevalue(session), values, window=window, threshold=3
    )
    expected = reference_shifts(values, window, 3)
    assert len(expected) > 10
    assert [
        (row.pos, row.level_before, row.level_after, row.separation) for row in actual
    ] == expected


def test_rejects_window_too_short_for_quartiles(spark):
    with pytest.raises(ValueError, match="at least 5"):
        collect_shifts(spark, [1, 2, 3], window=2)

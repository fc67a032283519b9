"""Test ARIMA models of arbitrary order against dense covariance matrices and known processes."""

from functools import reduce

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from tests import brute_force
from tests.cases import constrained_session, parametrize_jobs
from tests.comparison import assert_same_rows
from tests.rows import make_points_df
from tidegauge.core.files import read_published
from tidegauge.forecasting.arima_orders import fit_arima, likelihoods, merge, summarise
from tidegauge.operators.cleaning import first_per_timestamp
from tidegauge.operators.preparation import chronological_split
from tidegauge.plans.defaults import ARIMA_ORDERS


def simulate_arma(ar, ma, count):
    values = np.convolve(np.random.default_rng(count).normal(size=count), [1, *ma])[
        :count
    ]
    for t in range(len(ar), count):
        values[t] += np.dot(ar, values[t - len(ar) : t][::-1])
    return values


def compare_orders(session, orders, *series):
    split = chronological_split(
        first_per_timestamp(make_points_df(session, *series).checkpoint())
    )
    fits = fit_arima(split, orders)
    return fits.compare(fits.forecast(split))


def largest_inverse_root(coefficients):
    return np.abs(np.roots([1, *coefficients])).max(initial=0)


@pytest.mark.parametrize(
    ("ar", "ma"),
    [
        ([0.0], [0.0]),
        ([0.999], [-1.0]),
        ([1.2, -0.5], [0.4, 0.3]),
        ([0.3, 0, 0], [-0.2, 0.1, 0.6]),
    ],
)
def test_merged_blocks_give_exact_log_likelihood(ar, ma):
    values = 3 + simulate_arma([0.5], [], 130)
    coefficients = (np.array([ar]), np.array([ma]))
    for split_indices in ([], [1, 2, 66]):
        summary = reduce(
            merge,
            (
                summarise(block, *coefficients)
                for block in np.split(values, split_indices)
            ),
        )
        fit = {
            name: estimates[0]
            for name, estimates in likelihoods(
                summary, *coefficients, has_mean=True
            ).items()
        }
        exact, *perturbed = (
            brute_force.arma_log_density(
                values, ar, ma, fit["mu"] + shift, fit["sigma2"] * factor
            )
            for shift, factor in ((0, 1), (0.01, 1), (-0.01, 1), (0, 1.01), (0, 0.99))
        )
        assert fit["log_likelihood"] == pytest.approx(exact, abs=1e-7) and exact > max(
            perturbed
        )


def test_recovers_known_process_and_skips_degenerate_or_short_series(spark):
    values = np.cumsum(simulate_arma([1.1, -0.6], [0.5, 0.3], 6000))
    fits = compare_orders(
        spark,
        [(2, 1, 2), (0, 2, 0), (3, 0, 0)],
        values,
        0.5 * np.arange(50),
        values[:24],
    ).toPandas()
    assert set(fits.series_id) == {0} and len(fits) == 3
    full_fit = fits[fits.q == 2].iloc[0]
    linear_fit = fits[fits.d == 2].iloc[0]
    assert_allclose(
        [*full_fit.ar, *full_fit.ma, full_fit.sigma2],
        [1.1, -0.6, 0.5, 0.3, 1],
        atol=0.06,
    )
    extrapolated = values[4799] + np.arange(1, 1201) * (values[4799] - values[4798])
    assert linear_fit.test_rmse == pytest.approx(
        np.sqrt(np.square(extrapolated - values[4800:]).mean())
    )
    with pytest.raises(ValueError):
        compare_orders(spark, [(1, -1, 0)], values)


def test_blocked_and_whole_group_fits_match_without_data_leakage(spark):
    def fit(session, series):
        fits = compare_orders(session, [(1, 1, 1)], series)
        return fits.withColumns({"ar": F.get("ar", 0), "ma": F.get("ma", 0)}).toArrow()

    values = np.cumsum(simulate_arma([0.7], [0.4], 400))
    whole_group_fit = fit(spark, values)
    assert_same_rows(
        fit(constrained_session(spark, 90), values), whole_group_fit, rtol=1e-5
    )
    assert fit(spark, [*values[:320], *[1e6] * 80]).drop(
        "test_rmse"
    ) == whole_group_fit.drop("test_rmse")


@parametrize_jobs("arima_order_comparison", "sample odd")
def test_job_returns_maximum_likelihood_fits_and_forecasts(spark, run):
    points = run.expected("resample_sum")
    forecasts = read_published(spark, f"{run.output}/forecasts").toPandas()
    for metric, sums in points.sort_values("ts").groupby("metric"):
        training, holdout = np.split(sums.total.to_numpy(), [4 * len(sums) // 5])
        fits = run.rows[run.rows.metric == metric].set_index(["p", "d", "q"])
        if len(training) < 20 or np.ptp(np.diff(training)) <= 1e-9:
            assert fits.empty
            continue
        assert sorted(fits.index) == sorted(ARIMA_ORDERS)
        assert fits.index[fits.is_best].tolist() == [
            fits.test_rmse[list(ARIMA_ORDERS)].idxmin()
        ]
        for (p, d, q), fit in fits.iterrows():
            assert (
                largest_inverse_root(-fit.ar) < 1 and largest_inverse_root(fit.ma) <= 1
            )
            assert (
                fit.log_likelihood
                > fits.query(f"p <= {p} and d == {d} and q <= {q}").log_likelihood.max()
                - 0.1
            )
            assert (
                best_neighbour_log_likelihood(
                    np.diff(training, d) - fit.mu, fit.ar, fit.ma
                )
                < fit.log_likelihood + 0.1
            )
            model_forecasts = forecasts[
                (forecasts[["metric", "p", "d", "q"]] == [metric, p, d, q]).all(axis=1)
            ].sort_values("ts")
            assert fit.test_rmse == pytest.approx(
                np.sqrt(np.square(model_forecasts.forecast - holdout).mean())
            )
            if len(training) < 1500 or (metric, p) == ("calls_total", 2):
                exact = brute_force.arma_log_density(
                    np.diff(training, d), fit.ar, fit.ma, fit.mu, fit.sigma2
                )
                expected = brute_force.arima_forecasts(
                    training, d, fit.ar, fit.ma, fit.mu, len(holdout)
                )
                assert fit.log_likelihood == pytest.approx(exact, abs=1e-3)
                assert_allclose(
                    model_forecasts.forecast, expected, atol=1e-5 * np.ptp(training)
                )


def best_neighbour_log_likelihood(values, ar, ma):
    baseline = np.array([np.pad(ar, (0, 2 - len(ar))), np.pad(ma, (0, 2 - len(ma)))])
    candidates = []
    for index in [
        *((0, lag) for lag in range(len(ar))),
        *((1, lag) for lag in range(len(ma))),
    ]:
        for value in np.linspace(-1.99, 1.99, 100):
            candidates.append(baseline.copy())
            candidates[-1][index] = value
    feasible = [
        pair
        for pair in candidates
        if max(largest_inverse_root(-pair[0]), largest_inverse_root(pair[1])) < 1
    ]
    coefficients = np.array([baseline, *feasible]).swapaxes(0, 1)
    return likelihoods(summarise(values, *coefficients), *coefficients, has_mean=False)[
        "log_likelihood"
    ].max()

"""Seasonal decomposition and residual diagnostics."""

import math
from functools import partial
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from tidegauge.core.layouts import Reduction
from tidegauge.core.sequences import Sequences
from tidegauge.core.tasks import Arrays
from tidegauge.model import TOLERANCE

# Decomposition into trend, seasonal and residual components. Periods are measured in points, not time.


def decompose(series: Sequences, period: int) -> Sequences:
    """Append ``trend``, ``detrended``, ``seasonal`` and ``residual`` using classical additive decomposition.

    The trend is a centred moving average over one period, so it is null for half a period at either end.
    All four columns are null for series shorter than two periods. ``residual_mean`` and ``residual_sd`` are the
    mean and the population standard deviation of the series' residuals.
    """
    half_period = period // 2

    def add_trend(rows: DataFrame, window: WindowSpec) -> DataFrame:
        rolling_sum = F.sum("value").over(window.rowsBetween(-half_period, half_period))
        if period % 2 == 0:
            rolling_sum -= (
                F.lag("value", half_period).over(window)
                + F.lead("value", half_period).over(window)
            ) / 2
        is_complete = (
            (F.col("length") >= 2 * period)
            & (F.col("pos") >= half_period)
            & (F.col("pos") < F.col("length") - half_period)
        )
        return rows.withColumn("trend", F.when(is_complete, rolling_sum / period))

    detrended = series.sliding(add_trend, half_period, half_period).with_columns(
        detrended=F.col("value") - F.col("trend"), _phase=F.col("pos") % period
    )
    # Within a phase, a residual is the detrended value plus a constant, so per-phase moments are sufficient.
    with_phase_stats = detrended.with_totals(
        "_phase",
        _profile=F.avg("detrended"),
        _known=F.count("detrended"),
        _variance=F.var_pop("detrended"),
        overall={
            "residual_mean": F.avg(F.when(F.col("pos") < period, F.col("_profile"))),
            "_squares": F.sum(
                F.when(F.col("pos") < period, F.col("_known") * F.col("_variance"))
            ),
            "_all_known": F.sum(F.when(F.col("pos") < period, F.col("_known"))),
        },
    )
    centred = with_phase_stats.with_columns(
        seasonal=F.col("_profile") - F.col("residual_mean"),
        residual_sd=F.sqrt(F.try_divide("_squares", "_all_known")),
    )
    temp_columns = (
        "_phase",
        "_profile",
        "_known",
        "_variance",
        "_squares",
        "_all_known",
    )
    return centred.with_columns(residual=F.col("detrended") - F.col("seasonal")).drop(
        *temp_columns
    )


def stl(
    series: Sequences, period: int = 240, seasonal_span: int = 7, passes: int = 5
) -> Sequences:
    """Append ``trend``, ``seasonal`` and ``residual`` using STL (Cleveland et al., 1990).

    Series shorter than two periods are dropped. Every smoother in STL is local, so a long series
    can be decomposed in overlapping blocks with the same result.
    """
    trend_span = _next_odd(1.5 * period / (1 - 1.5 / seasonal_span))
    low_pass_span = _next_odd(period)
    overlap_per_pass = (seasonal_span // 2 + 2) * period + low_pass_span + trend_span
    decompose_block = partial(
        _stl,
        period=period,
        spans=(seasonal_span, low_pass_span, trend_span),
        passes=passes,
    )
    overlap = passes * overlap_per_pass + seasonal_span * period
    eligible_series = series.groups_where(F.col("length") >= 2 * period)
    decomposed = eligible_series.map_arrays(
        ["value"], decompose_block, "trend double, seasonal double", overlap
    )
    return decomposed.with_columns(
        residual=F.col("value") - F.col("trend") - F.col("seasonal")
    )


def _next_odd(number: float) -> int:
    return (int(number) + 1) | 1


def _stl(
    block: Arrays, period: int, spans: tuple[int, int, int], passes: int
) -> Arrays:
    # Subtract the level first so that a constant series has residuals of exactly 0.
    level = block["value"][0]
    values = block["value"] - level
    count = len(block["value"])
    seasonal_span, low_pass_span, trend_span = spans
    low_pass = _Loess(count, low_pass_span)
    smooth_trend = _Loess(count, trend_span)

    # The first ``remainder`` cycle-subseries have one extra cycle. Each subseries is extended by a cycle at both ends.
    n_cycles, remainder = divmod(count, period)
    subseries_groups = [
        (
            np.arange(length + 2)[:, None] * period + phases,
            _Loess(length, seasonal_span, beyond=1),
        )
        for length, phases in (
            (n_cycles + 1, np.arange(remainder)),
            (n_cycles, np.arange(remainder, period)),
        )
    ]
    trend = np.zeros(count)
    raw_seasonal = np.empty(count + 2 * period)
    for _ in range(passes):
        for indices, smooth in subseries_groups:
            raw_seasonal[indices] = smooth((values - trend)[indices[:-2]])
        moving_average = raw_seasonal
        for width in (period, period, 3):
            moving_average = np.convolve(
                moving_average, np.full(width, 1 / width), "valid"
            )
        seasonal = raw_seasonal[period:-period] - low_pass(moving_average)
        trend = smooth_trend(values - seasonal)
    return {"trend": level + trend, "seasonal": seasonal}


class _Loess:
    """Local linear regression with tricube weights for ``count`` evenly spaced values.

    Extrapolates ``beyond`` points past each end. Interior points share one fixed filter, and the weights at the
    right boundary mirror those at the left.
    """

    def __init__(self, count: int, span: int, beyond: int = 0):
        self.is_short = count <= span
        targets = np.arange(-beyond, count + beyond if self.is_short else span // 2 + 1)
        offsets = np.arange(min(count, span)) - targets[:, None]
        bandwidth = (
            np.abs(offsets).max(axis=1, keepdims=True) + max(span - count, 0) // 2
        )
        kernel_term = np.abs(offsets) / bandwidth
        kernel_term = 1 - kernel_term * kernel_term * kernel_term
        weights = kernel_term * kernel_term * kernel_term
        weights /= weights.sum(axis=1, keepdims=True)
        centre = (weights * offsets).sum(axis=1, keepdims=True)
        variance = (weights * (offsets - centre) ** 2).sum(axis=1, keepdims=True)
        self.weights = weights * (
            1 - centre * (offsets - centre) / np.where(variance > 0, variance, np.inf)
        )

    def __call__(self, values: np.ndarray) -> np.ndarray:
        if self.is_short:
            return self.weights @ values
        edge_weights = self.weights[:-1]
        kernel = self.weights[-1]
        if values.ndim == 1:
            interior = np.convolve(values, kernel, "valid")
        else:
            interior = (
                np.lib.stride_tricks.sliding_window_view(values, len(kernel), axis=0)
                @ kernel
            )
        return np.concatenate(
            [
                edge_weights @ values[: len(kernel)],
                interior,
                (edge_weights @ values[::-1][: len(kernel)])[::-1],
            ]
        )


# Residual diagnostics. Near-constant series produce no rows.

# MacKinnon (1994), one series with a constant: the p-value is the normal CDF of a polynomial in the test
# statistic. Coefficients are in ascending order of degree, for statistics up to -1.61 and above it.
_P_VALUE_SWITCH = -1.61
_SMALL_P = (2.1659, 1.4412, 0.038269)
_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)
_STATISTIC_RANGE = (-18.83, 2.74)


def autocorrelations(
    series: Sequences, column: str = "residual", lags: int = 40
) -> DataFrame:
    """Return ``acf``, ``pacf`` and the series length (``points``) for each series and ``lag``, starting at lag 0."""

    def sum_lagged_products(block: Arrays, context: int) -> Arrays:
        values = np.append(np.zeros(lags), block["_centred"])[context:]
        return {
            "sums": np.correlate(values, values[lags:], "valid")[::-1],
            "points": block["length"][0],
        }

    def merge_sums(states: list[Arrays]) -> Arrays:
        return states[0] | {"sums": sum(state["sums"] for state in states)}

    def compute_correlations(state: Arrays) -> dict:
        acf = state["sums"] / state["sums"][0]
        n_points = np.full(lags + 1, state["points"])
        return {
            "lag": np.arange(lags + 1, dtype=np.int32),
            "acf": acf,
            "pacf": _durbin_levinson(acf),
            "points": n_points,
        }

    schema = "lag int, acf double, pacf double, points long"
    reduction = Reduction(
        ["_centred", "length"],
        sum_lagged_products,
        merge_sums,
        compute_correlations,
        schema,
        context=lags,
    )
    return _centre_series(series, column).summarise(reduction)


def stationarity_test(series: Sequences, column: str = "residual") -> DataFrame:
    """Run the augmented Dickey-Fuller test with a constant on every series with at least 30 points.

    Returns ``statistic``, ``lags_used`` (chosen by AIC), ``observations`` and ``p_value``.
    """
    schema = "statistic double, lags_used int, observations long, p_value double"
    context = _max_lags(series.longest) + 1
    reduction = Reduction(
        ["_centred", "length"],
        _regression_factor,
        _merge_factors,
        _dickey_fuller,
        schema,
        context,
    )
    return _centre_series(series.groups_where(F.col("length") >= 30), column).summarise(
        reduction
    )


def dickey_fuller_p_value(statistic: float) -> float:
    """Return the left-tail p-value of the statistic under the null hypothesis of a unit root."""
    if not _STATISTIC_RANGE[0] <= statistic <= _STATISTIC_RANGE[1]:
        return math.nan if math.isnan(statistic) else float(statistic > 0)
    coefficients = _SMALL_P if statistic <= _P_VALUE_SWITCH else _LARGE_P
    return NormalDist().cdf(np.polynomial.polynomial.polyval(statistic, coefficients))


def _centre_series(series: Sequences, column: str) -> Sequences:
    with_stats = series.with_totals(_mean=F.avg(column), _sd=F.stddev_pop(column))
    return with_stats.groups_where(F.col("_sd") >= TOLERANCE).with_columns(
        _centred=F.col(column) - F.col("_mean")
    )


def _durbin_levinson(acf: np.ndarray) -> np.ndarray:
    pacf = [1.0]
    coefficients = np.empty(0)
    variance = 1.0
    for lag in range(1, len(acf)):
        reflection = (acf[lag] - coefficients @ acf[lag - 1 : 0 : -1]) / variance
        coefficients = np.append(
            coefficients - reflection * coefficients[::-1], reflection
        )
        variance *= 1 - reflection * reflection
        pacf.append(reflection)
    return np.array(pacf)


def _max_lags(n_points: int) -> int:
    """Return the maximum lag by Schwert's rule, capped for short series to keep the regression overdetermined."""
    return max(0, min(math.ceil(12 * (n_points / 100) ** 0.25), n_points // 2 - 3))


def _regression_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Build the ADF regression rows: [1, lagged value, ``lags`` lagged differences, current difference]."""
    if len(values) < lags + 2:
        return np.empty((0, lags + 3))
    diffs = np.lib.stride_tricks.sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    return np.column_stack(
        [np.ones(len(diffs)), values[lags:-1], diffs[:, 1:], diffs[:, 0]]
    )


_qr_r_factor = partial(np.linalg.qr, mode="r")


def _regression_factor(block: Arrays, context: int) -> Arrays:
    n_points = int(block["length"][0])
    lags = _max_lags(n_points)
    values = block["_centred"][max(context - lags - 1, 0) :]
    return {
        "factor": _qr_r_factor(_regression_matrix(values, lags)),
        "head": values[: lags + 1],
        "points": np.array(n_points),
    }


def _merge_factors(states: list[Arrays]) -> Arrays:
    return states[0] | {
        "factor": _qr_r_factor(np.vstack([state["factor"] for state in states]))
    }


def _dickey_fuller(state: Arrays) -> dict:
    n_points = int(state["points"])
    r_factor = state["factor"]
    n_common_obs = n_points - 1 - _max_lags(n_points)
    with np.errstate(divide="ignore", invalid="ignore"):
        # Reverse cumulative sums of squares of R's last column give the residual sum of squares of each nested model.
        rss = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][2:]
        lags = int(
            np.argmin(
                n_common_obs * np.log(rss / n_common_obs) + 2 * np.arange(len(rss))
            )
        )

        # Refit with the leading points that become usable with fewer lags. Make the lagged value the last
        # regressor so that its t-statistic can be read directly from the R factor.
        rows = np.vstack(
            [
                r_factor[:, [*range(lags + 2), -1]],
                _regression_matrix(state["head"], lags),
            ]
        )
        refit_factor = _qr_r_factor(rows[:, [0, *range(2, lags + 2), 1, -1]])
        n_obs = n_points - 1 - lags
        residual_sd = abs(refit_factor[-1, -1]) / math.sqrt(n_obs - lags - 2)
        statistic = float(
            refit_factor[-2, -1] * np.sign(refit_factor[-2, -2]) / residual_sd
        )
    return {
        "statistic": [statistic],
        "lags_used": [lags],
        "observations": [n_obs],
        "p_value": [dickey_fuller_p_value(statistic)],
    }

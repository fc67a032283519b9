"""Piecewise linear trends with sparse changepoints, seasonality and simulated intervals (Taylor and Letham, 2018).

The slope may change at 25 knots, evenly spaced over the first 80% of the points in a series. Each change has a
Laplace prior, so the MAP estimate is a lasso fit, which shrinks unnecessary changes to zero. The regularisation
strength depends on the noise level, so the coefficients and the noise are updated alternately until convergence.

Each block of a series is reduced to a small triangular QR factor, and the factors are merged. Blocks don't need the
knot timestamps: they keep a separate intercept and slope for each segment, and the final fit enforces continuity.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.core.layouts import Reduction
from tidegauge.core.lookups import Lookup
from tidegauge.core.sequences import Sequences
from tidegauge.core.tasks import Arrays, map_serialised_rows
from tidegauge.forecasting.additive import CHANGEPOINTS, MICROS_PER_DAY, FOURIER_TERMS

MIN_POINTS = 2 * CHANGEPOINTS
# With times scaled to [0, 1] and values to [-1, 1]: the Laplace prior scale of slope changes, the prior standard
# deviations of the initial intercept and slope and of the seasonal terms, and the noise floor.
CHANGE_SCALE = 0.05
LINE_SD = 5.0
SEASON_SD = 10.0
MIN_SIGMA = 1e-4

SIMULATED_PATHS = 2000
# Base-2 exponents of the horizons at which prediction intervals are simulated, in units of the history length.
_DOUBLINGS = np.arange(-12, 5)
_SIGMA_TOLERANCE = 1e-7
_FIT_SCHEMA = """_start long, _span long, sigma double, _knots array<long>, _trends array<double>, _slopes array<double>,
          _changes array<double>, _amplitudes array<double>, _phases array<double>"""


@dataclass(frozen=True)
class ChangepointModel:
    """One fitted model per series. ``sigma`` is the root mean squared residual, and slopes are per day."""

    fits: Lookup

    def knots(self) -> DataFrame:
        """Return ``ts``, ``trend``, the following ``slope`` and ``slope_change`` per series and zero-based ``knot``."""
        knots = F.arrays_zip("_knots", "_trends", "_slopes", "_changes")
        return self.fits.rows.select(
            "*", F.posexplode(knots).alias("knot", "at")
        ).select(
            *self.fits.keys,
            "knot",
            F.timestamp_micros(F.col("_start") + F.col("at._knots")).alias("ts"),
            F.col("at._trends").alias("trend"),
            F.col("at._slopes").alias("slope"),
            F.col("at._changes").alias("slope_change"),
            "sigma",
        )

    def predict(
        self,
        rows: DataFrame,
        interval: float = 0.8,
        fade: float | None = None,
        seed: int = 42,
    ) -> DataFrame:
        """Append ``yhat``, ``yhat_lower`` and ``yhat_upper`` for each ``ts``. Series without a fit are dropped.

        The prediction interval covers the fraction ``interval`` of simulated paths, whose slope changes have the
        historical frequency and magnitude. It widens with the horizon, but only for series with past slope changes.
        The final slope is estimated from little data. Set ``fade`` to damp it exponentially, with a time constant
        of that fraction of the history length.
        """
        keys, spark = self.fits.keys, rows.sparkSession
        broadcast_paths = spark.sparkContext.broadcast(
            _simulate_trend_paths(np.random.default_rng(seed))
        )

        def compute_log_widths(sigma: float, changes: list[float], days: float) -> dict:
            trend_deviations, noise = broadcast_paths.value
            errors = (
                np.abs(changes[1:]).mean() * days * trend_deviations + sigma * noise
            )
            return {
                "_log_widths": np.log(np.quantile(np.abs(errors), interval, axis=1))[
                    None
                ]
            }

        uncertainty_df = self.fits.rows.select(
            *keys,
            "sigma",
            F.col("_changes").alias("changes"),
            (F.col("_span") / MICROS_PER_DAY).alias("days"),
        )
        width_lookup = Lookup(
            map_serialised_rows(
                uncertainty_df, keys, compute_log_widths, "_log_widths array<double>"
            ),
            keys,
        )
        elapsed = F.col("_since")
        grid_pos = F.col("_place")
        grid_idx = F.col("_step")
        raw_grid_pos = F.log2((elapsed - F.col("_span")) / F.col("_span")) - int(
            _DOUBLINGS[0]
        )
        left_log_width = F.get("_log_widths", grid_idx)
        right_log_width = F.get("_log_widths", grid_idx + 1)
        half_width = F.exp(
            left_log_width + (right_log_width - left_log_width) * (grid_pos - grid_idx)
        )
        return (
            width_lookup.attach_to(self.fits.attach_to(rows, "inner"))
            .withColumn("_since", F.unix_micros("ts") - F.col("_start"))
            .withColumn(
                "_piece",
                F.greatest(
                    F.size(F.filter("_knots", lambda knot: knot <= elapsed)) - 1,
                    F.lit(0),
                ),
            )
            .withColumn("_place", F.greatest(raw_grid_pos, F.lit(0.0)))
            .withColumn(
                "_step",
                F.least(F.floor(grid_pos), F.lit(len(_DOUBLINGS) - 2)).cast("int"),
            )
            .withColumn("yhat", _model_value(elapsed, F.col("_piece"), fade))
            .withColumns(
                {
                    "yhat_lower": F.col("yhat") - half_width,
                    "yhat_upper": F.col("yhat") + half_width,
                }
            )
            .select(*rows.columns, "yhat", "yhat_lower", "yhat_upper")
        )


def fit_changepoints(
    series: Sequences, change_scale: float = CHANGE_SCALE
) -> ChangepointModel:
    """Fit a changepoint model to every series with at least 50 points.

    Values must be finite and timestamps distinct. A smaller ``change_scale`` makes the trend less flexible.
    """
    with_bounds = series.groups_where(F.col("length") >= MIN_POINTS).with_totals(
        _start=F.min("ts"), _end=F.max("ts")
    )
    columns = ["ts", "value", "length", "_start", "_end"]
    solve = partial(_solve, change_scale=change_scale)
    return ChangepointModel(
        Lookup(
            with_bounds.summarise(
                Reduction(
                    columns, _compute_qr_factor, _merge_qr_factors, solve, _FIT_SCHEMA
                )
            ),
            series.by,
        )
    )


def lasso(
    design: np.ndarray,
    target: np.ndarray,
    penalties: np.ndarray,
    initial_coefs: np.ndarray,
) -> np.ndarray:
    """Minimise half the squared error plus an L1 term weighted by ``penalties``, starting from ``initial_coefs``.

    Uses feature-sign search (Lee, Battle, Raina and Ng, 2007), which terminates at the exact solution.
    """
    coefs = initial_coefs.copy()
    signs = np.sign(initial_coefs) * (penalties > 0)
    seen_signs = set()
    while True:
        is_active = (penalties == 0) | (signs != 0)
        candidate = np.zeros(len(coefs))
        q_factor, r_factor = np.linalg.qr(design[:, is_active])
        shrinkage = np.linalg.solve(r_factor.T, (penalties * signs)[is_active])
        candidate[is_active] = np.linalg.solve(
            r_factor, q_factor.T @ target - shrinkage
        )
        if len(sign_flips := np.flatnonzero(candidate * signs < 0)):
            step_sizes = coefs[sign_flips] / (coefs - candidate)[sign_flips]
            coefs += step_sizes.min() * (candidate - coefs)
            coefs[sign_flips[step_sizes.argmin()]] = signs[
                sign_flips[step_sizes.argmin()]
            ] = 0
            continue
        coefs = candidate
        neg_gradient = design.T @ (target - design @ candidate)
        kkt_violation = np.where(is_active, 0, np.abs(neg_gradient) - penalties)
        # A sign pattern can only repeat because of rounding error.
        if kkt_violation.max() <= 0 or tuple(signs) in seen_signs:
            return coefs
        seen_signs.add(tuple(signs))
        signs[kkt_violation.argmax()] = np.sign(neg_gradient[kkt_violation.argmax()])


def _model_value(elapsed: Column, segment: Column, fade: float | None) -> Column:
    span, trend_time = F.col("_span"), elapsed
    if fade:
        trend_time = F.when(
            elapsed > span,
            span - fade * span * F.expm1((span - elapsed) / (fade * span)),
        ).otherwise(elapsed)
    trend = (
        F.get("_trends", segment)
        + F.get("_slopes", segment)
        * (trend_time - F.get("_knots", segment))
        / MICROS_PER_DAY
    )
    seasonal_terms = (
        F.get("_amplitudes", index)
        * F.sin(F.get("_phases", index) + angular_freq * elapsed)
        for index, (angular_freq, _) in enumerate(FOURIER_TERMS)
    )
    return trend + sum(F.coalesce(term, F.lit(0.0)) for term in seasonal_terms)


def _compute_qr_factor(block: Arrays, context: int) -> Arrays:
    """Return a block's knot times and the R factor of [segment indicators, segment times, Fourier features, value]."""
    start = block["_start"][0]
    span = block["_end"][0] - block["_start"][0]
    length = block["length"][0]
    elapsed = block["ts"] - start
    segments = np.arange(CHANGEPOINTS + 1)
    knot_idx = (
        np.rint(segments * (4 * length // 5 - 1) / CHANGEPOINTS).astype(np.int64)
        - block["pos"][0]
    )
    in_segment = (
        np.searchsorted(knot_idx, np.arange(len(elapsed)), "right")[:, None] - 1
        == segments
    )
    fourier_features = [
        fn(angular_freq * elapsed)
        for angular_freq, min_span in FOURIER_TERMS
        if span >= min_span
        for fn in (np.sin, np.cos)
    ]
    design = np.column_stack(
        [
            in_segment,
            in_segment * (elapsed / span)[:, None],
            *fourier_features,
            block["value"],
        ]
    )
    return {
        "factor": np.linalg.qr(design, mode="r"),
        "knots": np.where(
            (knot_idx >= 0) & (knot_idx < len(elapsed)),
            elapsed.take(knot_idx, mode="clip"),
            0,
        ),
        "largest": np.abs(block["value"]).max(),
        "history": np.array([start, span, length]),
    }


def _merge_qr_factors(states: Sequence[Arrays]) -> Arrays:
    r_factor = np.linalg.qr(np.vstack([state["factor"] for state in states]), mode="r")
    maxima = {
        name: np.max([state[name] for state in states], axis=0)
        for name in ("knots", "largest")
    }
    return states[0] | maxima | {"factor": r_factor}


def _solve(state: Arrays, change_scale: float) -> dict:
    (start, span, length), scale, n_segments = (
        state["history"],
        float(state["largest"]) or 1.0,
        CHANGEPOINTS + 1,
    )
    knots = state["knots"] / span
    is_after_knot = np.tri(n_segments)
    indicators, times, fourier_features, values = np.hsplit(
        state["factor"], [n_segments, 2 * n_segments, -1]
    )
    # The first knot is at time 0, so its column corresponds to the initial slope.
    design = np.column_stack(
        [
            indicators.sum(axis=1),
            times @ is_after_knot - indicators @ is_after_knot * knots,
            fourier_features,
        ]
    )
    target = values[:, 0] / scale
    term_counts = [2, CHANGEPOINTS, fourier_features.shape[1]]
    priors = np.diag(np.repeat([1 / LINE_SD, 0, 1 / SEASON_SD], term_counts))
    penalties = np.repeat([0, 1 / change_scale, 0], term_counts)
    padded_target = np.append(target, np.zeros(len(priors)))

    coefs = np.zeros(len(priors))
    sigma = 1.0
    prev_sigma = np.inf
    while prev_sigma - sigma > _SIGMA_TOLERANCE * sigma:
        coefs = lasso(
            np.vstack([design, sigma * priors]),
            padded_target,
            sigma**2 * penalties,
            coefs,
        )
        prev_sigma = sigma
        sigma = max(
            np.linalg.norm(design @ coefs - target) / np.sqrt(length), MIN_SIGMA
        )

    intercept, slope_changes, seasonal = np.split(scale * coefs, [1, 1 + n_segments])
    return {
        "_start": [start],
        "_span": [span],
        "sigma": [scale * sigma],
        "_knots": state["knots"][None],
        "_trends": (intercept + np.maximum(knots[:, None] - knots, 0) @ slope_changes)[
            None
        ],
        "_slopes": np.cumsum(slope_changes * MICROS_PER_DAY / span)[None],
        "_changes": np.append(0, slope_changes[1:] * MICROS_PER_DAY / span)[None],
        "_amplitudes": np.hypot(seasonal[::2], seasonal[1::2])[None],
        "_phases": np.arctan2(seasonal[1::2], seasonal[::2])[None],
    }


def _simulate_trend_paths(rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Simulate trend deviations per horizon and path, and standard normal noise per path.

    The simulated slope changes have a mean magnitude of 1.
    """
    horizons = 2.0**_DOUBLINGS
    path_ids = np.repeat(
        np.arange(SIMULATED_PATHS),
        rng.poisson(CHANGEPOINTS * horizons[-1], SIMULATED_PATHS),
    )
    times = rng.uniform(0, horizons[-1], len(path_ids))
    slope_changes = rng.laplace(size=len(path_ids))
    trend_deviations = [
        np.bincount(
            path_ids, slope_changes * np.maximum(horizon - times, 0), SIMULATED_PATHS
        )
        for horizon in horizons
    ]
    return np.array(trend_deviations), rng.standard_normal(SIMULATED_PATHS)

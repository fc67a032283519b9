"""Per-group additive trend and seasonality models with prediction intervals (Taylor and Letham, 2018).

The trend is piecewise linear and the seasonalities are Fourier series, fitted by ridge regression. Each
block of a group is reduced to a small triangular QR factor, the factors are merged, and the fitted
model is evaluated as a plain SQL expression.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.core.layouts import Reduction
from tidegauge.core.lookups import Lookup
from tidegauge.core.sequences import Sequences, build_materialised_sequences
from tidegauge.core.tasks import Arrays
from tidegauge.functions import micros
from tidegauge.model import METRIC_KEY
from tidegauge.operators.cleaning import future_times

# Number of potential trend changepoints, evenly spaced over the first 80% of the history.
CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
# Period in days, Fourier order, and minimum days of history for each seasonality.
SEASONS = ((1, 4, 2), (7, 3, 14), (365.25, 10, 730))

# Prior scales of the changepoint and seasonal coefficients, relative to the magnitude of the values.
# Seasonal terms are not penalised when there are enough points.
CHANGEPOINT_PRIOR_SCALE = 0.07
SEASONALITY_PRIOR_SCALE = 1.0
MIN_POINTS_FOR_UNPENALISED_SEASONS = 500

MICROS_PER_DAY = micros(timedelta(days=1))
# Angular frequency (radians per microsecond) and minimum history (microseconds) for each Fourier term.
FOURIER_TERMS = [
    (math.tau * k / (days * MICROS_PER_DAY), min_days * MICROS_PER_DAY)
    for days, order, min_days in SEASONS
    for k in range(1, order + 1)
]
_CHANGEPOINT_POSITIONS = (
    np.arange(1, CHANGEPOINTS + 1) * CHANGEPOINT_RANGE / CHANGEPOINTS
)


@dataclass(frozen=True)
class AdditiveModel:
    """Fitted per-group models. ``interval`` is the prediction interval's coverage, assuming normal residuals."""

    fits: Lookup
    interval: float = 0.8

    def predict(self, df: DataFrame) -> DataFrame:
        """Append ``yhat``, ``yhat_lower`` and ``yhat_upper`` at each ``ts``. Groups without a model are dropped."""
        return self._evaluate(self.fits.attach_to(df, "inner"), df.columns)

    def forecast(
        self, periods: int = 100, every: timedelta = timedelta(seconds=15)
    ) -> DataFrame:
        """Forecast ``yhat`` and its bounds for ``periods`` steps after each group's last point."""
        history_ends = self.fits.rows.withColumn(
            "ts", F.timestamp_micros(F.col("_start") + F.col("_span"))
        )
        return self._evaluate(
            future_times(history_ends, periods, every), [*self.fits.keys, "ts"]
        )

    def extrapolate(self, df: DataFrame) -> DataFrame:
        """Like ``predict``, but for long horizons, with a prediction interval that widens with the horizon.

        The final slope is estimated from little data, so the trend is extended with the historical mean slope,
        shrunk according to the slope's variance. The interval assumes the same slope variance in the future.
        """
        joined_df = self.fits.attach_to(df, "inner").withColumn(
            "_since", F.unix_micros("ts") - F.col("_start")
        )
        horizon_df = joined_df.withColumn(
            "_horizon",
            F.greatest(F.col("_since") - F.col("_span"), F.lit(0))
            / F.greatest("_span", F.lit(1)),
        )
        shrinkage_factor = F.coalesce(
            F.try_divide(
                F.pow("_mean_slope", 2), F.pow("_mean_slope", 2) + F.pow("_slope_sd", 2)
            ),
            F.lit(0),
        )
        trend_offset = (
            F.col("_mean_slope") * shrinkage_factor - F.col("_slopes")[CHANGEPOINTS]
        ) * F.col("_horizon")
        return self._evaluate(
            horizon_df,
            df.columns,
            trend_offset,
            F.hypot("_rms_error", F.col("_slope_sd") * F.col("_horizon")),
        )

    def _evaluate(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        trend_offset: Column | float = 0.0,
        sd: Column | None = None,
    ) -> DataFrame:
        df = df.withColumn("_since", F.unix_micros("ts") - F.col("_start"))
        df = df.withColumn("_time", F.col("_since") / F.greatest("_span", F.lit(1)))
        df = df.withColumn(
            "_piece",
            F.greatest(
                F.lit(0),
                F.least(
                    F.lit(CHANGEPOINTS),
                    F.floor(F.col("_time") / _CHANGEPOINT_POSITIONS[0]),
                ),
            ).cast("int"),
        )
        trend = F.col("_intercepts")[F.col("_piece")] + F.col("_slopes")[
            F.col("_piece")
        ] * F.col("_time")
        seasonal_terms = [
            F.get("_amplitudes", index)
            * F.sin(F.get("_phases", index) + angular_freq * F.col("_since"))
            for index, (angular_freq, _) in enumerate(
                FOURIER_TERMS[: self.fits.measured["waves"]]
            )
        ]
        yhat = (
            trend
            + trend_offset
            + sum(F.coalesce(term, F.lit(0)) for term in seasonal_terms)
        )
        half_width = round(NormalDist().inv_cdf(0.5 + self.interval / 2), 4) * (
            F.col("_rms_error") if sd is None else sd
        )
        bounds = [
            (F.col("yhat") - half_width).alias("yhat_lower"),
            (F.col("yhat") + half_width).alias("yhat_upper"),
        ]
        return df.withColumn("yhat", yhat).select(*keep_cols, "yhat", *bounds)


def fit_series(series: Sequences, interval: float = 0.8) -> AdditiveModel:
    """Fit one model per series. Values must be finite."""
    return _fit(series.with_columns(_weight=F.lit(1.0), _scatter=F.lit(0.0)), interval)


def fit_pooled(
    points: DataFrame, by: Sequence[str] = METRIC_KEY, interval: float = 0.8
) -> AdditiveModel:
    """Fit one model per group on finite values. Pre-aggregates by timestamp, which does not affect the fit."""
    aggregations = [
        F.avg("value").alias("value"),
        F.count("*").cast("double").alias("_weight"),
        (F.var_pop("value") * F.count("*")).alias("_scatter"),
    ]
    return _fit(
        build_materialised_sequences(
            points.groupBy(*by, "ts").agg(*aggregations), by, ["ts"]
        ),
        interval,
    )


def _fit(series: Sequences, interval: float) -> AdditiveModel:
    with_time_range = series.with_totals(_start=F.min("ts"), _end=F.max("ts"))
    fit_schema = """_start long, _span long, _intercepts array<double>, _slopes array<double>, _amplitudes array<double>,
               _phases array<double>, _rms_error double, _mean_slope double, _slope_sd double"""
    input_cols = ["ts", "value", "_weight", "_scatter", "_start", "_end"]
    fits = with_time_range.summarise(
        Reduction(input_cols, _compute_qr_factor, _merge_qr_factors, _solve, fit_schema)
    )
    return AdditiveModel(
        Lookup(fits, series.by, waves=F.coalesce(F.max(F.size("_phases")), F.lit(0))),
        interval,
    )


def _compute_qr_factor(block: Arrays, context: int) -> Arrays:
    """Compute the R factor of [1, time, Fourier terms, changepoint terms, value], which suffices for least squares."""
    start = block["_start"][0]
    span = block["_end"][0] - block["_start"][0]
    elapsed = block["ts"] - start
    time = elapsed / max(span, 1)
    fourier_features = [
        func(angular_freq * elapsed)
        for angular_freq, min_span in FOURIER_TERMS
        if span >= min_span
        for func in (np.sin, np.cos)
    ]
    design = np.column_stack(
        [
            np.ones(len(time)),
            time,
            *fourier_features,
            np.maximum(time[:, None] - _CHANGEPOINT_POSITIONS, 0),
            block["value"],
        ]
    )
    return {
        "factor": np.linalg.qr(design * np.sqrt(block["_weight"])[:, None], mode="r"),
        "totals": np.array([block["_weight"].sum(), block["_scatter"].sum()]),
        "history": np.array([start, span]),
    }


def _merge_qr_factors(states: list[Arrays]) -> Arrays:
    factor = np.linalg.qr(np.vstack([state["factor"] for state in states]), mode="r")
    return states[0] | {
        "factor": factor,
        "totals": sum(state["totals"] for state in states),
    }


def _solve(state: Arrays) -> dict:
    design = state["factor"][:, :-1]
    target = state["factor"][:, -1]
    n_points, scatter = state["totals"]
    n_fourier = design.shape[1] - CHANGEPOINTS - 2

    # Each ridge penalty is the noise level, relative to the values, divided by the term's prior scale.
    noise = (
        np.sqrt(
            (target[2:] @ target[2:] + scatter) / max(target @ target + scatter, 1e-300)
        )
        + 1e-6
    )
    seasonal_penalty = (
        0
        if n_points >= MIN_POINTS_FOR_UNPENALISED_SEASONS
        else noise / SEASONALITY_PRIOR_SCALE
    )
    penalties = np.concatenate(
        [
            [0, 0],
            np.full(n_fourier, seasonal_penalty),
            np.full(CHANGEPOINTS, noise / CHANGEPOINT_PRIOR_SCALE),
        ]
    )
    padded_target = np.append(target, np.zeros(len(penalties)))
    coefficients = np.linalg.lstsq(
        np.vstack([design, np.diag(penalties)]), padded_target, rcond=1e-10
    )[0]

    residuals = design @ coefficients - target
    sin_coefs = coefficients[2 : 2 + n_fourier : 2]
    cos_coefs = coefficients[3 : 2 + n_fourier : 2]
    slope_deltas = coefficients[2 + n_fourier :]
    slopes = np.cumsum([coefficients[1], *slope_deltas])
    durations = np.diff([0, *_CHANGEPOINT_POSITIONS, 1])
    return {
        "_start": state["history"][:1],
        "_span": state["history"][1:],
        "_intercepts": np.cumsum(
            [coefficients[0], *(-slope_deltas * _CHANGEPOINT_POSITIONS)]
        )[None],
        "_slopes": slopes[None],
        "_mean_slope": [durations @ slopes],
        "_slope_sd": [np.sqrt(durations @ np.square(slopes - durations @ slopes))],
        "_amplitudes": np.hypot(sin_coefs, cos_coefs)[None],
        "_phases": np.arctan2(cos_coefs, sin_coefs)[None],
        "_rms_error": [np.sqrt((residuals @ residuals + scatter) / n_points)],
    }

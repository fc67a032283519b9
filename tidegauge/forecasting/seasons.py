"""Seasonality detection based on actual timestamps, so it is robust to gaps and irregular sampling.

For each period, a linear trend and a sinusoid are fitted jointly by least squares (Lomb, 1976; Scargle, 1982). The fit
needs only the covariances of time, value, cosine and sine. These are mergeable, so no task has to hold a whole series.
"""

import math
from collections.abc import Sequence
from datetime import timedelta
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.core.sequences import Sequences
from tidegauge.model import TOLERANCE

MIN_CYCLES = 2
MIN_POINTS = 12
# Minimum determinant of the cosine/sine covariance matrix: 1/4 for uniform phase coverage, 0 for only two phases.
MIN_PHASE_COVERAGE = 0.05

_TERMS = ("time", "value", "cos", "sin")


def season_strengths(
    series: Sequences,
    periods: Sequence[timedelta],
    min_strength: float = 0.1,
    significance: float = 0.001,
) -> DataFrame:
    """Return seasonality statistics, one row per finite-valued series and measurable ``period_s``.

    A period is measurable given two cycles, twelve points and enough phase coverage: hourly samples cannot reveal
    hourly seasonality. Each period is fitted independently. ``strength`` is the fraction of detrended variance
    explained by the sinusoid of the reported ``amplitude``; both are 0 for a linear series. ``p_value`` is the
    probability that independent noise is at least as strong. ``is_seasonal`` is true if ``strength`` and ``p_value``
    both pass their thresholds, in which case ``peak_s`` is the peak's offset in seconds within the cycle, aligned to
    the Unix epoch. Round ``cycle_points`` to get the period for seasonal decomposition.
    """
    period_micros = sorted({period // timedelta(microseconds=1) for period in periods})
    if not period_micros or period_micros[0] <= 0:
        raise ValueError("there must be a period, and all must be positive")
    determinant = _detrended_covariance("cos", "cos") * _detrended_covariance(
        "sin", "sin"
    ) - F.pow(_detrended_covariance("cos", "sin"), 2)

    def solve_coefficient(term: str, other: str) -> Column:
        cross_term = _detrended_covariance("value", other) * _detrended_covariance(
            "cos", "sin"
        )
        return (
            _detrended_covariance("value", term) * _detrended_covariance(other, other)
            - cross_term
        ) / determinant

    measurable_df = _covariances(series, period_micros).where(
        (F.col("points") >= MIN_POINTS)
        & (F.col("_cycles") >= MIN_CYCLES)
        & (determinant >= MIN_PHASE_COVERAGE)
    )
    fitted_df = measurable_df.withColumns(
        {
            "_cos": solve_coefficient("cos", "sin"),
            "_sin": solve_coefficient("sin", "cos"),
        }
    )

    variance = _detrended_covariance("value", "value")
    explained_variance = F.col("_cos") * _detrended_covariance("value", "cos") + F.col(
        "_sin"
    ) * _detrended_covariance("value", "sin")
    has_residual_variance = F.col("_varies") & (
        variance > TOLERANCE * F.col("_value_value")
    )
    scored_df = fitted_df.withColumns(
        {
            "amplitude": F.when(
                has_residual_variance, F.hypot("_cos", "_sin")
            ).otherwise(0.0),
            "strength": F.when(
                has_residual_variance,
                F.least(explained_variance / variance, F.lit(1.0)),
            ).otherwise(0.0),
        }
    ).withColumn(
        "p_value", F.pow(1 - F.col("strength"), (F.col("points") - len(_TERMS)) / 2)
    )

    period_s = F.col("_period") / 1e6
    is_seasonal = (F.col("strength") >= min_strength) & (
        F.col("p_value") < significance
    )
    peak_s = F.pmod(F.atan2("_sin", "_cos") / math.tau, F.lit(1.0)) * period_s
    return scored_df.select(
        *series.by,
        period_s.alias("period_s"),
        "points",
        ((F.col("points") - 1) / F.col("_cycles")).alias("cycle_points"),
        "amplitude",
        "strength",
        "p_value",
        is_seasonal.alias("is_seasonal"),
        F.when(is_seasonal, peak_s).alias("peak_s"),
    )


def _covariances(series: Sequences, period_micros: list[int]) -> DataFrame:
    """Compute pairwise term covariances and the ``_cycles`` spanned, per series and ``_period`` in microseconds."""
    micros = F.unix_micros("ts")
    # Measure time from the series start and compute the phase with integer arithmetic to avoid precision loss.
    angle = F.pmod(micros, "_period") / F.col("_period") * math.tau
    terms_df = (
        series.with_totals(_start=F.min(micros))
        .rows.withColumn("_period", F.explode(F.lit(period_micros).cast("array<long>")))
        .select(
            *series.by,
            "_period",
            ((micros - F.col("_start")) / F.col("_period")).alias("_time"),
            F.col("value").alias("_value"),
            F.cos(angle).alias("_cos"),
            F.sin(angle).alias("_sin"),
        )
    )
    term_pairs = combinations_with_replacement(_TERMS, 2)
    return terms_df.groupBy(*series.by, "_period").agg(
        F.count("*").alias("points"),
        F.max("_time").alias("_cycles"),
        (F.min("_value") < F.max("_value")).alias("_varies"),
        *[
            F.covar_pop(f"_{first}", f"_{second}").alias(f"_{first}_{second}")
            for first, second in term_pairs
        ],
    )


def _detrended_covariance(first: str, second: str) -> Column:
    """Return the covariance of two terms after removing the linear time trend from each."""
    trend_covariance = F.try_divide(
        F.col(f"_time_{first}") * F.col(f"_time_{second}"), "_time_time"
    )
    return F.col(f"_{first}_{second}") - trend_covariance

"""ARIMA models that fit on the training split of regularly spaced series and forecast the test split.

Every forecaster takes series with ``value`` and ``split``, and returns their test rows with
``horizon`` (1-based) and ``forecast``. Test values are never used for fitting.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tidegauge.core.layouts import Reduction
from tidegauge.core.lookups import join_groups
from tidegauge.core.sequences import Sequences
from tidegauge.core.tasks import Arrays

# The bound on fitted coefficients that keeps a model stationary and invertible.
MAX_COEFFICIENT = 0.99
MIN_TRAINING_POINTS = 10

# The squared error changes fastest near the bounds, so the search grid for theta is densest there.
_THETAS = np.tanh(np.linspace(-1, 1, 401) * np.arctanh(MAX_COEFFICIENT)).clip(
    -MAX_COEFFICIENT, MAX_COEFFICIENT
)
# Filter warm-up length: after this many points, an error's effect is negligible even for the largest theta.
_FILTER_MEMORY = 4000


def random_walk(series: Sequences) -> DataFrame:
    """Forecast with ARIMA(0,1,0), which repeats the last training value."""
    train_groups = series.rows.where(F.col("split") == "train").groupBy(*series.by)
    return _select_test_rows(
        series,
        train_groups.agg(
            F.count("*").alias("_trained"), F.max_by("value", "pos").alias("forecast")
        ),
    )


def autoregressive(series: Sequences) -> DataFrame:
    """Forecast with ARIMA(1,1,0) without a constant, fitted by least squares. Also appends ``phi``."""

    def add_differences(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        lag1, lag2 = (F.lag("value", offset).over(window_spec) for offset in (1, 2))
        return df.withColumns(
            {"_change": F.col("value") - lag1, "_earlier": lag1 - lag2}
        )

    train_df = series.sliding(add_differences, before=2).rows.where(
        F.col("split") == "train"
    )
    phi = F.greatest(
        F.lit(-1),
        F.least(
            F.lit(1),
            F.sum(F.col("_change") * F.col("_earlier"))
            / F.sum(F.col("_earlier") * F.col("_earlier")),
        ),
    )
    fits = train_df.groupBy(*series.by).agg(
        F.count("*").alias("_trained"),
        F.max_by("value", "pos").alias("_level"),
        F.max_by("_change", "pos").alias("_last_change"),
        F.when(F.sum(F.col("_earlier") * F.col("_earlier")) >= 1e-12, phi)
        .otherwise(0)
        .alias("phi"),
    )
    forecast = F.col("_level") + F.col("_last_change") * F.col("phi") * _geometric_sum()
    return (
        _select_test_rows(series, fits.where(F.col("_trained") >= 2))
        .withColumn("forecast", forecast)
        .drop("_level", "_last_change")
    )


def moving_average(series: Sequences) -> DataFrame:
    """Forecast with ARIMA(0,0,1) and ARIMA(1,1,1). Also appends ``model``, ``mu``, ``phi`` and ``theta``.

    Both are fitted by conditional least squares. For a fixed theta, the errors are linear in the other
    coefficient, so each block only needs to accumulate three sums per candidate theta to find the best fit.
    """
    train_series = series.where(F.col("split") == "train").groups_where(
        F.col("length") >= MIN_TRAINING_POINTS
    )
    fit_schema = "model string, _trained long, mu double, phi double, theta double, _level double, _first_step double"
    grid_search = Reduction(
        ["value", "_mean"],
        _compute_error_sums,
        _merge_error_sums,
        _select_best_fits,
        fit_schema,
        context=_FILTER_MEMORY,
    )
    fits = train_series.with_totals(_mean=F.avg("value")).summarise(grid_search)
    forecast = F.col("_level") + (
        F.col("_first_step")
        * F.when(
            F.col("model") == "0,0,1", (F.col("horizon") == 1).cast("int")
        ).otherwise(_geometric_sum())
    )
    return (
        _select_test_rows(series, fits)
        .withColumn("forecast", forecast)
        .drop("_level", "_first_step")
    )


def _select_test_rows(series: Sequences, fits: DataFrame) -> DataFrame:
    test_df = join_groups(series.rows.where(F.col("split") == "test"), fits, series.by)
    return test_df.withColumn(
        "horizon", (F.col("pos") - F.col("_trained") + 1).cast("int")
    ).drop("_trained")


def _compute_error_sums(block: Arrays, context: int) -> Arrays:
    """Apply the inverse MA filter to each model's target and regressor for every theta, and sum their products.

    The axes are model (undifferenced, then differenced), target or regressor (twice in ``products``), and theta.
    """
    values, mean = block["value"], block["_mean"][0]
    diffs = np.diff(values, prepend=values[0])
    inputs = np.array(
        [[values - mean, np.ones(len(values))], [diffs, np.append(0, diffs[:-1])]]
    )
    filtered = np.zeros((2, 2, len(_THETAS)))
    products = np.zeros((2, 2, 2, len(_THETAS)))
    for i in range(len(values)):
        filtered = inputs[:, :, i, None] - _THETAS * filtered
        if i >= context:
            products += filtered[:, :, None] * filtered[:, None]
    end_state = np.array([block["pos"][-1] + 1, mean, values[-1], diffs[-1]])
    return {"products": products, "filtered": filtered, "end": end_state}


def _merge_error_sums(states: list[Arrays]) -> Arrays:
    return states[-1] | {"products": sum(state["products"] for state in states)}


def _select_best_fits(state: Arrays) -> dict:
    n_train, mean, last_value, last_diff = state["end"]

    def fit_model(model_index: int, bound: float) -> tuple[float, float, float]:
        """Return the best-fitting coefficient and theta, and the corresponding final training residual."""
        (sum_yy, sum_xy), (_, sum_xx) = state["products"][model_index]
        slope = np.divide(
            sum_xy, sum_xx, out=np.zeros(len(_THETAS)), where=sum_xx > 0
        ).clip(-bound, bound)
        best_index = np.lexsort(
            [np.abs(_THETAS), sum_yy - 2 * slope * sum_xy + slope**2 * sum_xx]
        )[0]
        target, regressor = state["filtered"][model_index, :, best_index]
        return (
            slope[best_index],
            _THETAS[best_index],
            target - slope[best_index] * regressor,
        )

    mean_offset, level_theta, level_error = fit_model(0, np.inf)
    phi, diff_theta, diff_error = fit_model(1, MAX_COEFFICIENT)
    return {
        "model": ["0,0,1", "1,1,1"],
        "_trained": [int(n_train)] * 2,
        "mu": [mean + mean_offset, 0.0],
        "phi": [0.0, phi],
        "theta": [level_theta, diff_theta],
        "_level": [mean + mean_offset, last_value],
        "_first_step": [
            level_theta * level_error,
            phi * last_diff + diff_theta * diff_error,
        ],
    }


def _geometric_sum() -> Column:
    """Compute 1 + phi + ... + phi^(horizon - 1) in a form that is numerically stable as phi approaches 1."""
    return (
        F.when(F.col("phi") == 1, F.col("horizon"))
        .when(
            F.col("phi") > 0,
            F.expm1(F.col("horizon") * F.ln("phi")) / (F.col("phi") - 1),
        )
        .otherwise((1 - F.pow("phi", F.col("horizon"))) / (1 - F.col("phi")))
    )

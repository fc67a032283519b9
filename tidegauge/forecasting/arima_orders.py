"""ARIMA models of any order, fitted by exact likelihood to series of any length, and compared on held-out data.

The likelihood is computed with an augmented Kalman filter (de Jong, 1991). Conditional on the initial state, the
filter has a fixed gain and its errors are linear in that state and in the mean. Each block can therefore be filtered
independently and reduced to a small summary: a transfer matrix from its initial state to its final state, and its
sum of squared errors as a quadratic form. Summaries of consecutive blocks are merged by matrix multiplication.
Marginalising the initial state over its stationary distribution then gives the exact density.

Each round filters all blocks for a batch of candidate coefficients proposed by ``arima_search``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.core.lookups import Lookup, join_groups
from tidegauge.core.rounds import Rounds, run_rounds
from tidegauge.core.sequences import Sequences
from tidegauge.core.tasks import (
    Arrays,
    apply_models,
    map_groups,
    map_serialised_rows,
    serialise_arrays,
)
from tidegauge.forecasting import arima_search
from tidegauge.model import TOLERANCE
from tidegauge.session import max_group_rows

ORDER = ("p", "d", "q")
PARAMETERS = ("ar", "ma", "mu", "sigma2", "log_likelihood")
MIN_TRAINING_POINTS = 20

_FIT_SCHEMA = """p int, q int, ar array<double>, ma array<double>, mu double, sigma2 double, log_likelihood double,
          model binary"""
_ERRORS_PER_BATCH = 1 << 17
# The stationary covariance is summed over 2 ** _COVARIANCE_DOUBLINGS lags.
_COVARIANCE_DOUBLINGS = 30
# Relative floor for a sum of squares computed by subtracting larger sums. Anything below it is rounding error.
_CANCELLATION_TOLERANCE = 1e-10


@dataclass(frozen=True)
class ArimaFits:
    """The fitted ``PARAMETERS`` and forecast model for each group and requested order."""

    fits: Lookup
    orders: list[list[int]]

    def forecast(self, series: Sequences) -> DataFrame:
        """Return the test rows once per order, with the ``actual`` value and a ``forecast`` from all training data."""
        test_df = series.rows.where(F.col("split") == "test").withColumnRenamed(
            "value", "actual"
        )
        orders = Lookup(self.fits.rows.select(*self.fits.keys), series.by)
        rows = orders.attach_to(test_df, "inner")
        indexed_df = (
            rows
            if "point_id" in rows.columns
            else rows.withColumn("point_id", F.col("pos"))
        )
        return apply_models(
            indexed_df, self.fits, ["pos"], _forecast_mean, "forecast"
        ).select(*rows.columns, "forecast")

    def compare(self, forecasts: DataFrame) -> DataFrame:
        """Return the parameters and ``test_rmse`` of each order.

        ``is_best`` flags the lowest RMSE in each group. Ties go to the order listed first.
        """
        keys = self.fits.keys
        by = self.fits.keys[: -len(ORDER)]
        squared_error = F.pow(F.col("actual") - F.col("forecast"), 2)
        rmse_df = forecasts.groupBy(*keys).agg(
            F.sqrt(F.avg(squared_error)).alias("test_rmse")
        )
        order_position = F.array_position(
            F.array(*map(F.lit, self.orders)), F.array(*ORDER)
        )
        is_best = (
            F.row_number().over(
                Window.partitionBy(*by).orderBy("test_rmse", order_position)
            )
            == 1
        )
        return join_groups(
            self.fits.rows.select(*keys, *PARAMETERS), rmse_df, keys
        ).withColumn("is_best", is_best)


def fit_arima(series: Sequences, orders: Sequence[Sequence[int]]) -> ArimaFits:
    """Fit each order (p, d, q) to the training rows of each regular series.

    Training rows have ``split`` set to ``train`` and must come first. After differencing d times and subtracting the
    mean ``mu`` (0 when d > 0), the values follow a stationary, invertible model with coefficients ``ar`` and ``ma``
    and innovation variance ``sigma2``. Series with fewer than 20 training values or with exactly linear training
    values are skipped, as are orders whose differencing leaves no values.
    """
    orders = [list(order) for order in dict.fromkeys(map(tuple, orders))]
    if not orders or any(len(order) != 3 or min(order) < 0 for order in orders):
        raise ValueError(
            "orders must be one or more triples of non-negative p, d and q"
        )
    by = series.by
    training = series.where(F.col("split") == "train")
    differenced = training.sliding(
        lambda rows, window: rows.withColumn(
            "_change", F.col("value") - F.lag("value").over(window)
        ),
        before=1,
    )
    rows = differenced.rows.select(
        *by, "pos", "length", "value", "_change"
    ).checkpoint()
    is_fittable = (F.count("*") >= MIN_TRAINING_POINTS) & (
        F.max("_change") - F.min("_change") > TOLERANCE
    )
    groups = (
        rows.groupBy(*by)
        .agg(
            is_fittable.alias("_is_fittable"),
            F.min_by("value", "pos").alias("first"),
            F.count("*").alias("trained"),
        )
        .withColumn("d", F.explode(F.lit(sorted({d for _, d, _ in orders}))))
        .where(F.col("_is_fittable") & (F.col("d") < F.col("trained")))
    )
    groups = Lookup(groups.drop("_is_fittable"), by)

    def init_model(d: int, first: float, trained: int) -> dict:
        search = arima_search.start(
            [(p, q) for p, order_d, q in orders if order_d == d]
        )
        return {
            "d": [d],
            "model": [
                serialise_arrays(
                    search | {"d": d, "origin": 0.0 if d else first, "trained": trained}
                )
            ],
        }

    # Blocks overlap because differencing a block also requires the next d values.
    block_size = max_group_rows(rows.sparkSession)
    pos = F.col("pos")
    d = F.col("d")
    first_diff_pos = F.greatest(pos - d, F.lit(0))
    last_diff_pos = F.least(pos, F.col("length") - d - 1)
    block_ids = F.sequence(
        F.floor(first_diff_pos / block_size), F.floor(last_diff_pos / block_size)
    )
    exploded_df = groups.attach_to(rows, "inner", ["d"]).select(
        *by, "d", F.explode(block_ids).alias("_part"), "pos", "value"
    )
    blocks_df = map_groups(
        exploded_df,
        [*by, "d", "_part"],
        lambda block: {"part": [serialise_arrays(block)]},
        "part binary",
        "pos",
    )
    initial_models = map_serialised_rows(
        groups.rows, by, init_model, "d int, model binary"
    )
    models = run_rounds(
        blocks_df,
        initial_models,
        [*by, "d"],
        Rounds(_filter_block, _merge_blocks, _advance),
    )
    return ArimaFits(
        Lookup(
            map_serialised_rows(models, [*by, "d"], _build_fit_record, _FIT_SCHEMA),
            [*by, *ORDER],
        ),
        orders,
    )


def summarise(values: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> Arrays:
    """Run the Kalman filter over a block for each row of coefficients.

    Both output matrices act on the vector [initial state, mean, 1], where the first state entry predicts the next
    value. ``transfer`` maps this vector to the end of the block, and ``squares`` is the quadratic form for the sum
    of squared errors.
    """
    n_values = len(values)
    state_dim = ar.shape[1]
    closed_loop = _companion_matrix(-ma)
    state_response, final_power = _krylov_sequence(
        closed_loop.mT, np.broadcast_to(np.eye(state_dim)[0], ar.shape), n_values
    )
    input_response, _ = _krylov_sequence(closed_loop, ar + ma, n_values)
    impulse_response = np.pad(
        -input_response[:, 0, :-1], ((0, 0), (1, 0)), constant_values=1
    )
    n_fft = 1 << (2 * n_values - 1).bit_length()
    errors = np.fft.irfft(
        np.fft.rfft(impulse_response, n_fft) * np.fft.rfft(values, n_fft)
    )[:, :n_values]
    terms = np.concatenate(
        [
            -state_response,
            -np.cumsum(impulse_response, axis=1)[:, None],
            errors[:, None],
        ],
        axis=1,
    )

    transfer = np.tile(np.eye(state_dim + 2), (len(ar), 1, 1))
    transfer[:, :state_dim] = np.dstack(
        [
            final_power.mT,
            -input_response.sum(axis=2),
            input_response @ values[::-1].copy(),
        ]
    )
    return {
        "transfer": transfer,
        "squares": terms @ terms.mT,
        "count": np.array(n_values),
    }


def merge(earlier: Arrays, later: Arrays) -> Arrays:
    """Merge the summaries of two consecutive blocks."""
    return later | {
        "transfer": later["transfer"] @ earlier["transfer"],
        "squares": earlier["squares"]
        + earlier["transfer"].mT @ later["squares"] @ earlier["transfer"],
        "count": earlier["count"] + later["count"],
    }


def likelihoods(
    summary: Arrays, ar: np.ndarray, ma: np.ndarray, has_mean: bool
) -> Arrays:
    """Return each candidate's optimal ``mu`` and ``sigma2``, ``log_likelihood`` and expected final ``state``."""
    state_dim = ar.shape[1]
    n_values = summary["count"]
    squares = summary["squares"]
    covariance = (ar + ma)[:, :, None] * (ar + ma)[:, None]
    power = _companion_matrix(ar)
    for _ in range(_COVARIANCE_DOUBLINGS):
        covariance = covariance + power @ covariance @ power.mT
        power = power @ power
    correction = np.eye(state_dim) + covariance @ squares[:, :state_dim, :state_dim]
    sign, log_det = np.linalg.slogdet(correction)
    is_valid = (sign > 0) & np.isfinite(log_det)
    correction[~is_valid] = np.eye(state_dim)

    initial_state = -np.linalg.solve(
        correction, covariance @ squares[:, :state_dim, state_dim:]
    )
    reduced = (
        squares[:, state_dim:, state_dim:]
        + squares[:, state_dim:, :state_dim] @ initial_state
    )
    mu = -reduced[:, 0, 1] / reduced[:, 0, 0] if has_mean else np.zeros(len(ar))
    mean_terms = np.stack([mu, np.ones(len(ar))], axis=1)[:, :, None]
    sigma2 = (
        np.maximum(
            (mean_terms.mT @ reduced @ mean_terms)[:, 0, 0],
            _CANCELLATION_TOLERANCE * squares[:, -1, -1] + 1e-300,
        )
        / n_values
    )
    log_likelihood = -(n_values * (np.log(2 * np.pi * sigma2) + 1) + log_det) / 2
    return {
        "mu": mu,
        "sigma2": sigma2,
        "log_likelihood": np.where(
            is_valid & np.isfinite(log_likelihood), log_likelihood, -np.inf
        ),
        "state": (
            summary["transfer"]
            @ np.concatenate([initial_state @ mean_terms, mean_terms], axis=1)
        )[:, :state_dim, 0],
    }


def _companion_matrix(first_column: np.ndarray) -> np.ndarray:
    size = first_column.shape[-1]
    return np.eye(size, k=1) + first_column[..., None] * np.eye(size)[0]


def _krylov_sequence(
    matrices: np.ndarray, vectors: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns [v, Av, ..., A^(n-1) v] and the power A^n for each matrix A and vector v."""
    krylov = np.empty((*vectors.shape, n))
    power = matrices
    final_power = np.eye(vectors.shape[1])
    krylov[:, :, 0] = vectors
    for n_filled in 1 << np.arange(n.bit_length()):
        krylov[:, :, n_filled : 2 * n_filled] = (
            power @ krylov[:, :, : min(n_filled, n - n_filled)]
        )
        final_power = power @ final_power if n & n_filled else final_power
        power = power @ power
        # Flush tiny entries to zero to avoid slow subnormal arithmetic.
        power[np.abs(power) < 1e-40] = 0
    return krylov, final_power


def _filter_block(block: Arrays, model: Arrays) -> Arrays:
    """Difference a block and filter it for every candidate.

    ``levels`` holds the last value, the last difference and so on, which are needed to undo differencing in forecasts.
    """
    values, levels = block["value"] - model["origin"], np.zeros(model["d"])
    for order in range(model["d"]):
        levels[order], values = values[-1], np.diff(values)
    (ar, ma), batch_size = arima_search.angles_to_coefficients(
        model["candidates"]
    ), max(_ERRORS_PER_BATCH // len(values), 1)
    with np.errstate(all="ignore"):
        summaries = [
            summarise(values, ar[i : i + batch_size], ma[i : i + batch_size])
            for i in range(0, len(ar), batch_size)
        ]
    combined = {
        name: np.concatenate([summary[name] for summary in summaries])
        for name in ("transfer", "squares")
    }
    return summaries[0] | combined | {"levels": levels}


def _merge_blocks(summaries: list[Arrays]) -> Arrays:
    with np.errstate(all="ignore"):
        return reduce(merge, summaries)


def _advance(model: Arrays, summary: Arrays) -> Arrays:
    with np.errstate(all="ignore"):
        fits = likelihoods(
            summary,
            *arima_search.angles_to_coefficients(model["candidates"]),
            has_mean=model["d"] == 0
        )
        updated = arima_search.advance_search(model, fits["log_likelihood"])
    if not updated["is_done"]:
        return updated
    return (
        updated
        | {name: values[updated["best"]] for name, values in fits.items()}
        | {"levels": summary["levels"]}
    )


def _build_fit_record(model: Arrays) -> dict:
    """Build the fitted parameters and a serialised state-space model for each order.

    A forecast is ``output`` times a power of ``step`` times ``state``, where ``state`` is [filter state, levels, 1].
    """
    (p, q), (ar, ma) = model["orders"].T, arima_search.angles_to_coefficients(
        model["candidates"][model["best"]]
    )
    state_dim = ar.shape[1]
    d = int(model["d"])
    means = model["mu"] + model["origin"]
    forecasters = []
    for order_ar, state, mean in zip(ar, model["state"], means):
        output = np.concatenate([np.eye(state_dim)[0], np.ones(d), [mean]])
        transition = np.eye(state_dim + d + 1)
        transition[:state_dim, :state_dim], transition[state_dim:-1] = (
            _companion_matrix(order_ar),
            output,
        )
        transition[state_dim:-1, state_dim:-1] = np.tri(d).T
        state = np.concatenate([state, model["levels"], [1]])
        forecasters.append(
            serialise_arrays(
                {
                    "output": output,
                    "step": transition,
                    "state": state,
                    "trained": model["trained"],
                }
            )
        )
    return {name: model[name] for name in ("sigma2", "log_likelihood")} | {
        "p": p,
        "q": q,
        "ar": [row[:n_lags] for row, n_lags in zip(ar, p)],
        "ma": [row[:n_lags] for row, n_lags in zip(ma, q)],
        "mu": means,
        "model": forecasters,
    }


def _forecast_mean(model: Arrays, rows: Arrays) -> np.ndarray:
    """Compute point forecasts, using exponentiation by squaring to skip intermediate horizons."""
    steps = rows["pos"] - model["trained"]
    power = model["step"]
    states = np.tile(model["state"], (len(steps), 1))
    for bit in range(int(steps.max()).bit_length()):
        states = np.where(steps[:, None] >> bit & 1, states @ power.T, states)
        power = power @ power
    return states @ model["output"]

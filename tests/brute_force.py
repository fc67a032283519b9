"""Brute-force reference implementations of the models, written directly from their definitions."""

import math

import numpy as np
import pandas as pd

from tidegauge.model import TEXT_LABELS


def standardise(columns) -> np.ndarray:
    """Mean-impute and z-score each column using the population std. Constant or all-null columns become 0."""
    df = pd.DataFrame(columns).astype(float)
    has_variance = df.nunique() > 1
    df = df.fillna(df.mean())
    return np.where(has_variance, (df - df.mean()) / df.std(ddof=0), 0.0)


def one_hot_encode(points: pd.DataFrame, columns) -> np.ndarray:
    codes = [pd.factorize(points[name], use_na_sentinel=False)[0] for name in columns]
    return np.hstack(
        [np.empty((len(points), 0)), *(np.eye(code.max() + 1)[code] for code in codes)]
    )


def build_feature_matrix(points: pd.DataFrame, label_columns=TEXT_LABELS) -> np.ndarray:
    """Build the dense, standardised feature matrix for an entire metric table."""
    labels = points[list(label_columns)].dropna(axis=1, how="all")
    labels = labels.fillna({name: labels[name].mode().min() for name in labels})
    numeric = np.column_stack(
        [
            points.value,
            points.status,
            points.ts.dt.day,
            points.ts.dt.month,
            points.ts.dt.year,
        ]
    )
    return standardise(np.hstack([numeric, one_hot_encode(labels, labels.columns)]))


def kth_distances(features: np.ndarray, k: int) -> np.ndarray:
    if len(features) < k:
        return np.full(len(features), np.nan)
    return np.array(
        [np.sort(np.linalg.norm(features - row, axis=1))[k - 1] for row in features]
    )


def isolation_scores(
    features: np.ndarray, queries: np.ndarray | None = None, n_trees: int = 200
) -> np.ndarray:
    queries, rng = features if queries is None else queries, np.random.default_rng(1)
    sample_size = min(256, len(features))
    depths = np.zeros(len(queries))

    def avg_path_length(count):
        return (
            count - 1
            if count <= 2
            else 2 * (math.log(count - 1) + 0.5772156649) - 2 * (count - 1) / count
        )

    def grow_tree(sample, indices, depth):
        splittable_columns = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_columns):
            depths[indices] += depth + avg_path_length(len(sample))
            return
        column = rng.choice(splittable_columns)
        threshold = rng.uniform(sample[:, column].min(), sample[:, column].max())
        grow_tree(
            sample[sample[:, column] <= threshold],
            indices[queries[indices, column] <= threshold],
            depth + 1,
        )
        grow_tree(
            sample[sample[:, column] > threshold],
            indices[queries[indices, column] > threshold],
            depth + 1,
        )

    for _ in range(n_trees):
        grow_tree(
            features[rng.choice(len(features), sample_size, replace=False)],
            np.arange(len(queries)),
            0,
        )
    return (
        2 ** -(depths / n_trees / avg_path_length(sample_size))
        if sample_size > 1
        else np.full(len(queries), 0.5)
    )


def svm_scores(features: np.ndarray, nu: float) -> np.ndarray:
    offset, kernel_sums = solve_svm_dual(features, nu)
    return offset - kernel_sums


def solve_svm_dual(features: np.ndarray, nu: float) -> tuple[float, np.ndarray]:
    """Solve the one-class SVM dual on all points with SMO, updating the maximal violating pair at each step."""
    bound, alphas, features = (
        1 / (nu * len(features)),
        np.zeros(len(features)),
        features.reshape(len(features), -1),
    )
    alphas[: int(1 / bound) + 1] = 1 / (int(1 / bound) + 1)

    def kernel(index):
        return np.exp(-np.square(features - features[index]).sum(axis=1))

    kernel_sums = sum(alphas[index] * kernel(index) for index in np.flatnonzero(alphas))
    while True:
        i = np.where(alphas < bound, kernel_sums, 9).argmin()
        j = np.where(alphas > 0, kernel_sums, -9).argmax()
        if kernel_sums[j] - kernel_sums[i] < 1e-5:
            return kernel_sums[j], kernel_sums
        step = min(
            (kernel_sums[j] - kernel_sums[i]) / (2 - 2 * kernel(i)[j]),
            bound - alphas[i],
            alphas[j],
        )
        alphas[[i, j]] += step, -step
        kernel_sums += step * (kernel(i) - kernel(j))


def loess(values: np.ndarray, span: int, targets) -> np.ndarray:
    fitted = []
    for target in targets:
        start = min(max(target - span // 2, 0), max(len(values) - span, 0))
        offsets = np.arange(start, min(start + span, len(values))) - target
        radius = np.abs(offsets).max() + max(span - len(values), 0) // 2
        design = np.array([np.ones(len(offsets)), offsets])
        weighted = design * (1 - (np.abs(offsets) / radius) ** 3) ** 3
        fitted.append(
            np.linalg.solve(weighted @ design.T, weighted @ values[offsets + target])[0]
        )
    return np.array(fitted)


def stl(
    values: np.ndarray,
    period: int = 240,
    low_pass_span: int = 241,
    trend_span: int = 459,
):
    trend = np.zeros(len(values))
    indices = range(len(values))
    for _ in range(5):
        cycles = np.empty(len(values) + 2 * period)
        for phase in range(period):
            subseries = (values - trend)[phase::period]
            cycles[phase::period] = loess(subseries, 7, range(-1, len(subseries) + 1))
        smoothed = (
            pd.Series(cycles)
            .rolling(period)
            .mean()
            .rolling(period)
            .mean()
            .rolling(3)
            .mean()
            .dropna()
            .to_numpy()
        )
        seasonal = cycles[period:-period] - loess(smoothed, low_pass_span, indices)
        trend = loess(values - seasonal, trend_span, indices)
    return trend, seasonal


def autocorrelations(values: np.ndarray, lags: int = 40) -> np.ndarray:
    centred = values - values.mean()
    return np.array(
        [centred[lag:] @ centred[: len(centred) - lag] for lag in range(lags + 1)]
    ) / (centred @ centred)


def dickey_fuller(values: np.ndarray) -> tuple[float, int, int]:
    """Return the augmented Dickey-Fuller statistic, the number of lags used and the number of observations."""
    diffs = np.diff(values)
    max_lags = math.ceil(12 * (len(values) / 100) ** 0.25)

    def fit_ols(lags, start):
        times = np.arange(start, len(diffs))
        design = np.column_stack(
            [
                values[times],
                np.ones(len(times)),
                *(diffs[times - lag] for lag in range(1, lags + 1)),
            ]
        )
        coefficients = np.linalg.lstsq(design, diffs[times])[0]
        return (
            design,
            coefficients,
            np.square(diffs[times] - design @ coefficients).sum(),
        )

    n_obs = len(diffs) - max_lags
    lags = min(
        range(max_lags + 1),
        key=lambda lags: n_obs * math.log(fit_ols(lags, max_lags)[2] / n_obs)
        + 2 * lags,
    )
    design, coefficients, rss = fit_ols(lags, lags)
    variance = rss / (len(design) - lags - 2) * np.linalg.inv(design.T @ design)[0, 0]
    return coefficients[0] / math.sqrt(variance), lags, len(design)


def arma_errors(values: np.ndarray, mu, phi, theta) -> np.ndarray:
    """Return the one-step-ahead ARMA(1, 1) errors. Parameters may be arrays of candidate values."""
    errors, previous = [0.0], 0.0
    for value in values:
        errors.append(value - mu - phi * previous - theta * errors[-1])
        previous = value
    return np.array(errors[1:])


def baseline_squared_error(times: pd.Series, values: np.ndarray) -> float:
    """Return the residual sum of squares of a linear trend, with applicable seasonal terms for 500 or more points."""
    days = ((times - times.min()) / pd.Timedelta(days=1)).to_numpy()
    columns = [np.ones(len(days)), days]
    for period, order, min_days in ((1, 4, 2), (7, 3, 14)):
        if len(days) >= 500 and days.max() >= min_days:
            columns += [
                basis(math.tau * k * days / period)
                for k in range(1, order + 1)
                for basis in (np.sin, np.cos)
            ]
    design = np.column_stack(columns)
    return np.square(values - design @ np.linalg.lstsq(design, values)[0]).sum()


def arma_covariances(ar, ma, n_obs: int) -> np.ndarray:
    """Compute the autocovariance matrix for unit-variance innovations using the Yule-Walker equations."""
    lags = max(len(ar), len(ma)) + 1
    weights = [1.0, *ma]
    psi = []
    for lag, weight in enumerate(weights):
        psi.append(
            weight + sum(ar[i] * psi[lag - 1 - i] for i in range(min(lag, len(ar))))
        )
    equations = np.eye(lags)
    for lag in range(lags):
        for i, coefficient in enumerate(ar, 1):
            equations[lag, abs(lag - i)] -= coefficient
    rhs = [
        np.dot(weights[lag:], psi[: max(len(weights) - lag, 0)]) for lag in range(lags)
    ]
    autocovariances = list(np.linalg.solve(equations, rhs))
    while len(autocovariances) < n_obs:
        autocovariances.append(
            sum(
                coefficient * autocovariances[-i] for i, coefficient in enumerate(ar, 1)
            )
        )
    return np.array(autocovariances)[
        np.abs(np.subtract.outer(np.arange(n_obs), np.arange(n_obs)))
    ]


def arma_log_density(values: np.ndarray, ar, ma, mu: float, sigma2: float) -> float:
    covariances = sigma2 * arma_covariances(ar, ma, len(values))
    quadratic_form = (values - mu) @ np.linalg.solve(covariances, values - mu)
    return (
        -(
            len(values) * math.log(math.tau)
            + np.linalg.slogdet(covariances)[1]
            + quadratic_form
        )
        / 2
    )


def arima_forecasts(
    training: np.ndarray, d: int, ar, ma, mu: float, horizon: int
) -> np.ndarray:
    """Forecast the differenced series with its Gaussian conditional mean, then integrate ``d`` times."""
    observed = np.diff(training, d) - mu
    cov, cross_cov = np.split(
        arma_covariances(ar, ma, len(observed) + horizon)[:, : len(observed)],
        [len(observed)],
    )
    forecasts = mu + cross_cov @ np.linalg.solve(cov, observed)
    for order in reversed(range(d)):
        forecasts = np.diff(training, order)[-1] + np.cumsum(forecasts)
    return forecasts

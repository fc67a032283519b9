"""Search for ARMA coefficients, proposing candidates in large batches to minimise passes over the data.

Coefficients are parameterised as angles whose sines are partial autocorrelations (Jones, 1980). Any angles give a
stationary, invertible model, and a lower order is a zero-padded higher order, so all orders share their candidates.

The search alternates between two phases. The global phase evaluates many points: random ones at first, and later a
grid over the full feasible range of each coefficient in turn. Wherever this improves on an order's best result, a
local optimiser starts and takes trust-region Newton steps. The search ends when a global phase finds no improvement.
"""

import math

import numpy as np

from tidegauge.core.tasks import Arrays

# Minimum log-likelihood gain to start a local optimiser, and minimum predicted gain to take a Newton step.
SURVEY_GAIN, STEP_GAIN = 1e-2, 1e-5

_MAX_CORRELATION = 1 - 1e-6
_FIRST_CLIMBERS = 4
_RANDOM_POINTS_PER_COEFFICIENT = 32
_GRID_SEARCH_INTERVAL = 40
_PROBE, _FIRST_RADIUS = 1e-4, 0.2
_DAMPINGS = np.append(0, 2.0 ** np.arange(-10, 70, 0.5))
# Fractions of the distance from a coefficient to its bound. Denser at both ends, as narrow peaks only occur there.
_GRID_FRACTIONS = np.unique(
    [
        *np.geomspace(1e-3, 0.1, 7),
        *np.linspace(0.1, 0.9, 11),
        *1 - np.geomspace(1e-5, 0.1, 13),
    ]
)


def start(orders: list[tuple[int, int]]) -> Arrays:
    """Initialise the search state for the given (p, q) orders.

    ``candidates`` holds the points to evaluate. Once the search is done, ``best`` indexes each order's best candidate.
    """
    orders = np.array(orders)
    rng = np.random.default_rng(0)
    is_free = (np.arange(max(orders.max(), 1)) < orders[:, :, None]).reshape(
        len(orders), -1
    )
    order_idx = np.repeat(
        np.arange(len(orders)), _RANDOM_POINTS_PER_COEFFICIENT * orders.sum(axis=1)
    )
    random_points = (
        rng.uniform(-np.pi / 2, np.pi / 2, is_free[order_idx].shape)
        * is_free[order_idx]
    )
    best = {
        "peaks": np.zeros(is_free.shape),
        "peak_heights": np.full(len(orders), -np.inf),
    }
    search = {
        "orders": orders,
        "is_free": is_free,
        "is_done": np.array(False),
        "owner": order_idx[:0],
    } | best
    return _with_candidates(search, np.vstack([best["peaks"][:1], random_points]))


def advance_search(search: Arrays, log_likelihoods: np.ndarray) -> Arrays:
    """Return the next search state, given the log-likelihoods of the current candidates."""
    scores = log_likelihoods[search["asked"]]
    search = (
        _update_after_newton_steps(search, scores)
        if len(search["owner"])
        else _update_after_grid_search(search, log_likelihoods)
    )
    if len(search["owner"]):
        return _with_candidates(
            search,
            search["trial"][:, None]
            + _finite_difference_offsets(search["is_free"][search["owner"]]),
        )
    return (
        search
        if search["is_done"]
        else _with_candidates(search, _grid_search_points(search))
    )


def angles_to_coefficients(angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert angles to AR and MA coefficients, zero-padded to the same length."""
    ar, ma = _from_correlations(
        _MAX_CORRELATION * np.sin(angles.reshape(len(angles), 2, -1))
    ).swapaxes(0, 1)
    return ar + 0.0, 0.0 - ma


def _with_candidates(search: Arrays, points: np.ndarray) -> Arrays:
    candidates, inverse_idx = np.unique(
        points.reshape(-1, points.shape[-1]) + 0.0, axis=0, return_inverse=True
    )
    return search | {
        "candidates": candidates,
        "asked": inverse_idx.reshape(points.shape[:-1]),
    }


def _update_after_grid_search(search: Arrays, scores: np.ndarray) -> Arrays:
    matches_order = ~((search["candidates"] != 0) & ~search["is_free"][:, None]).any(
        axis=2
    )
    scores = np.where(matches_order, scores, -np.inf)
    n_starts = _FIRST_CLIMBERS if np.isinf(search["peak_heights"]).all() else 1
    top_idx = np.argsort(-scores, kind="stable")[:, :n_starts]
    order_idx, rank = np.nonzero(
        np.take_along_axis(scores, top_idx, 1)
        > search["peak_heights"][:, None] + SURVEY_GAIN
    )
    trial = search["candidates"][top_idx[order_idx, rank]]
    return search | {
        "is_done": np.array(not len(order_idx)),
        "best": top_idx[:, 0],
        "steps": np.array(0),
        "owner": order_idx,
        "at": trial,
        "trial": trial,
        "height": np.full(len(order_idx), -np.inf),
        "radius": np.full(len(order_idx), _FIRST_RADIUS),
        "slope": np.zeros(trial.shape),
        "curvature": np.zeros((*trial.shape, trial.shape[1])),
    }


def _finite_difference_offsets(is_free: np.ndarray) -> np.ndarray:
    """Return each optimiser's offsets: zero, then forward along each pair of free angles, then backward."""
    axes = np.eye(is_free.shape[1])
    pairs = (axes[:, None] + axes) * (is_free[:, :, None] & is_free[:, None])[..., None]
    forward = _PROBE * pairs.reshape(len(is_free), -1, len(axes))
    return np.concatenate([0 * forward[:, :1], forward, -forward], axis=1)


def _update_after_newton_steps(search: Arrays, scores: np.ndarray) -> Arrays:
    """Accept the trial points that improved the log-likelihood, and propose each optimiser's next trial point."""
    n_params = search["at"].shape[1]
    deltas = np.nan_to_num(scores[:, 1:] - scores[:, :1], posinf=0, neginf=0).reshape(
        -1, 2, n_params, n_params
    )
    second_derivatives = deltas.sum(axis=1) / _PROBE**2
    hessian_diag = second_derivatives.diagonal(axis1=1, axis2=2) / 4
    trial_state = {
        "at": search["trial"],
        "height": scores[:, 0],
        "slope": (deltas[:, 0] - deltas[:, 1]).diagonal(axis1=1, axis2=2)
        / (4 * _PROBE),
        "curvature": (
            second_derivatives - hessian_diag[:, None] - hessian_diag[:, :, None]
        )
        / 2,
    }
    has_improved = scores[:, 0] > search["height"]
    step_norm = np.linalg.norm(search["trial"] - search["at"], axis=1)
    optimisers = {
        name: np.where(has_improved, values.T, search[name].T).T
        for name, values in trial_state.items()
    }
    optimisers["radius"] = np.where(
        has_improved, np.clip(2 * step_norm, search["radius"], 1), step_norm / 4
    )
    steps = _newton_steps(
        optimisers["slope"], optimisers["curvature"], optimisers["radius"]
    )
    optimisers |= {
        "owner": search["owner"],
        "trial": optimisers["at"] + steps * search["is_free"][search["owner"]],
    }

    best_points = search["peaks"].copy()
    best_scores = search["peak_heights"].copy()
    for order_idx, point, score in zip(
        optimisers["owner"], optimisers["at"], optimisers["height"]
    ):
        if score > best_scores[order_idx]:
            best_points[order_idx], best_scores[order_idx] = point, score
    is_active = (np.vecdot(optimisers["slope"], steps) > STEP_GAIN) & (
        search["steps"] < _GRID_SEARCH_INTERVAL
    )
    progress = {
        "peaks": best_points,
        "peak_heights": best_scores,
        "steps": search["steps"] + 1,
    }
    return (
        search
        | progress
        | {name: values[is_active] for name, values in optimisers.items()}
    )


def _newton_steps(
    gradients: np.ndarray, hessians: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Compute Newton steps with the least damping that keeps them within the trust radius.

    Using absolute eigenvalues gives an ascent direction even where the Hessian is not negative definite.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(hessians)
    damped_steps = (gradients[:, None] @ eigenvectors) / (
        np.abs(eigenvalues)[:, None] + _DAMPINGS[:, None] + 1e-9
    )
    least_damped = (np.linalg.norm(damped_steps, axis=2) <= radii[:, None]).argmax(
        axis=1
    )
    return np.vecdot(
        eigenvectors, damped_steps[np.arange(len(damped_steps)), least_damped][:, None]
    )


def _grid_search_points(search: Arrays) -> np.ndarray:
    """Return each order's best point and the feasible grid points that differ from it in one coefficient."""
    order_idx, axes = np.nonzero(search["is_free"])
    n_lags = search["is_free"].shape[1] // 2
    origins = _from_correlations(
        _MAX_CORRELATION
        * np.sin(search["peaks"][np.tile(order_idx, 2)].reshape(-1, 1, 2, n_lags))
    )
    directions = np.concatenate(
        [np.eye(2 * n_lags)[axes], -np.eye(2 * n_lags)[axes]]
    ).reshape(origins.shape)

    def perturb(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        correlations = _to_correlations(
            origins + distances[:, :, None, None] * directions
        )
        return correlations, (np.abs(correlations) < 1).all(axis=(2, 3))

    max_distance = 2.0 * math.comb(n_lags, n_lags // 2)
    bounds = np.zeros((len(origins), 1))
    step = max_distance
    while (step := step / 2) > 1e-9:
        bounds += step * perturb(bounds + step)[1]
    # For orders of 3 or more the feasible range may be disconnected, so add a uniform grid to reach past the gaps.
    uniform_grid = np.tile(
        np.linspace(0, max_distance, 8 * n_lags)[1:-1], (len(bounds), 1)
    )
    correlations, is_feasible = perturb(
        np.hstack([bounds * _GRID_FRACTIONS, uniform_grid])
    )
    angles = np.arcsin((correlations[is_feasible] / _MAX_CORRELATION).clip(-1, 1))
    return np.vstack([search["peaks"], angles.reshape(-1, 2 * n_lags)])


def _from_correlations(correlations: np.ndarray) -> np.ndarray:
    """Convert partial autocorrelations to coefficients with the Durbin-Levinson recursion along the last axis."""
    coefficients = correlations.copy()
    for lag in range(1, coefficients.shape[-1]):
        coefficients[..., :lag] -= (
            coefficients[..., lag, None] * coefficients[..., lag - 1 :: -1]
        )
    return coefficients


def _to_correlations(coefficients: np.ndarray) -> np.ndarray:
    pacf = coefficients.copy()
    for lag in reversed(range(1, pacf.shape[-1])):
        reflection = pacf[..., lag, None]
        pacf[..., :lag] = (pacf[..., :lag] + reflection * pacf[..., lag - 1 :: -1]) / (
            1 - reflection**2
        )
    return pacf

"""Embedding whitening using shifted CholeskyQR (Fukaya, Kannan, Nakatsukasa, Yamamoto and Yanagisawa 2020).

Forming a covariance matrix squares the condition number and loses the low-variance directions, so the centred rows
are QR-factorised instead. Each pass solves the rows against the triangular factors so far, accumulates the Gram
matrix of the result, and appends its Cholesky factor. A small diagonal shift lets this succeed however ill-conditioned
the rows are. Once the Gram matrix is the identity, the product of the factors is R, whose SVD gives the components.

Q is never materialised, and only matrices of dimensions by dimensions are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.core.columns import evaluate_once
from tidegauge.core.workspace import checkpoint_with_metrics
from tidegauge.llm.batches import Batches, flatten_lists, list_array, map_partitions

STEPS_PER_UNIT = 64
GRID_ORIGIN = 1_000_000

_MACHINE_EPSILON = np.finfo(np.float64).eps
# Above this condition number, a Gram matrix is shifted before it is factorised.
_MAX_CONDITION_NUMBER = 1e8
# A Gram matrix this close to the identity has a factor accurate to machine precision.
_ORTHONORMALITY_TOLERANCE = 1e-10
# Each shifted pass gains at least four digits. Directions still unresolved after this many passes are rounding noise.
_MAX_PASSES = 5


def embedding_whitening(
    spark: SparkSession, data_dir: str, components: int = 16
) -> DataFrame:
    """Quantise the embeddings, fit whitening on the distinct points, and return each embedding's leading components.

    ``deviation`` is a point's squared distance from the mean, times n squared. It is exact, or null if it overflows
    a long. ``identity_error`` measures how far the covariance of the whitened points is from the identity.
    """
    embeddings = filter_valid_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
            "vec_id", "embedding"
        )
    )
    points = embeddings.select(
        "vec_id", evaluate_once(quantise_vector("embedding")).alias("x")
    ).where(F.forall("x", F.isnotnull))
    model = fit_whitening(points.select("x").distinct(), "x", components)

    with_deviation = points.select(
        "vec_id",
        "x",
        evaluate_once(_sum_squared_deviations(model.fitted, model.count)).alias(
            "deviation"
        ),
    )
    exploded = with_deviation.select(
        "*", F.posexplode(model.apply("x")).alias("place", "whitened")
    )
    return exploded.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(model.identity_error()).alias("identity_error"),
    )


def filter_valid_vectors(
    rows: DataFrame, vector_column: str = "embedding"
) -> DataFrame:
    """Keep rows whose vector is non-null and has only finite values, zero-padding vectors to the maximum length."""
    vector = F.col(vector_column).cast("array<double>")
    valid_rows = rows.where(
        F.forall(vector, lambda entry: entry.isNotNull() & (F.abs(entry) < math.inf))
    )
    max_length = valid_rows.agg(F.max(F.size(vector))).first()[0] or 0
    return valid_rows.withColumn(
        vector_column,
        F.concat(vector, F.array_repeat(F.lit(0.0), max_length - F.size(vector))),
    )


def quantise_vector(vector: Column | str) -> Column:
    """Quantise each entry to an integer grid coordinate offset by ``GRID_ORIGIN``, or null if it overflows a long."""

    def quantise_entry(entry: Column) -> Column:
        scaled = entry * STEPS_PER_UNIT
        return F.when(
            F.abs(scaled) < 2.0**63, F.try_add(F.floor(scaled), F.lit(GRID_ORIGIN))
        )

    return F.transform(vector, quantise_entry)


def _sum_squared_deviations(vectors: DataFrame, count: int) -> Column:
    """Sum ``(n * x - S)^2``, splitting each axis sum as ``S = n * quotient + remainder`` to avoid early overflow."""
    entries = vectors.select(F.posexplode("vector").alias("axis", "entry"))
    sums = sorted(
        entries.groupBy("axis")
        .agg(F.sum(F.col("entry").cast("decimal(28, 0)")))
        .collect()
    )
    quotients = F.lit([int(total) // count for _, total in sums]).cast("array<long>")
    remainders = F.lit([int(total) % count for _, total in sums]).cast("array<long>")
    scaled_diffs = F.zip_with(
        "x",
        quotients,
        lambda x, quotient: F.try_multiply(F.try_subtract(x, quotient), F.lit(count)),
    )
    zero = F.lit(0).cast("long")
    return F.aggregate(
        F.zip_with(scaled_diffs, remainders, F.try_subtract),
        zero,
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA whitening model for the ``count`` vectors in ``fitted``.

    ``components`` holds the principal components as unit rows, in descending order of ``variances``.
    The mean is the sum of the two rows of ``centre``, which preserves precision for vectors far from the origin.
    """

    fitted: DataFrame
    count: int
    centre: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: Column | str) -> Column:
        """Whiten each vector, returning null if it is null or its length differs from that of the fitted vectors."""
        whiten_broadcast = self.fitted.sparkSession.sparkContext.broadcast(self._whiten)
        dimensions = self.centre.shape[1]

        @F.arrow_udf("array<double>")
        def whitened(column: pa.Array) -> pa.Array:
            is_valid = column.value_lengths().fill_null(-1).to_numpy() == dimensions
            projected = whiten_broadcast.value(
                _to_matrix(column.filter(is_valid), dimensions)
            )
            lists = list_array(
                projected.ravel(), np.arange(len(projected) + 1) * projected.shape[1]
            )
            return lists.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

        return whitened(vectors)

    def identity_error(self) -> float:
        """Return the maximum absolute difference between the identity and the whitened fitted vectors' covariance."""
        if not len(self.components):
            return 0.0
        moments = _sum_over_batches(
            self.fitted, partial(_moments, self._whiten)
        ).reshape(len(self.components) + 1, -1)
        means = moments[-1, :-1] / self.count
        second_moments = moments[:-1, :-1] / self.count
        return float(
            np.abs(second_moments - np.outer(means, means) - np.eye(len(means))).max()
        )

    @property
    def _whiten(self) -> Callable[[np.ndarray], np.ndarray]:
        return partial(
            _project, self.centre, self.components.T / np.sqrt(self.variances)
        )


def fit_whitening(
    rows: DataFrame, vector_column: str = "embedding", components: int | None = None
) -> WhiteningModel:
    """Fit up to ``components`` components to the output of ``filter_valid_vectors``, using the population variance.

    Every row counts, including duplicates. A zero-variance direction can't be whitened and yields no component, so
    empty or constant input yields none at all. Each component's largest-magnitude entry is positive. Where variances
    tie, any orthonormal basis may be returned. Other columns are ignored.
    """
    vectors, metrics = checkpoint_with_metrics(
        rows.select(F.col(vector_column).alias("vector")),
        count=F.count("*"),
        size=F.max(F.size("vector")),
    )
    count = metrics["count"]
    dimensions = metrics["size"] or 0
    centre = np.zeros((2, dimensions))
    if not dimensions:
        return WhiteningModel(
            vectors, count, centre, np.empty((0, 0)), np.empty(0), 0.0
        )
    for part in centre:
        part[:] = _sum_over_batches(vectors, partial(_centred_sums, centre)) / count

    def compute_gram(factors: list[np.ndarray]) -> np.ndarray:
        return _sum_over_batches(
            vectors, partial(_gram_matrix, centre, factors)
        ).reshape(dimensions, dimensions)

    _, singular_values, directions = np.linalg.svd(
        triangular_factor(compute_gram, count)
    )
    selected = np.flatnonzero(
        singular_values > singular_values[0] * dimensions * 16 * _MACHINE_EPSILON
    )[:components]
    signs = np.sign(directions[selected, np.abs(directions[selected]).argmax(axis=1)])
    variances = singular_values**2 / count
    return WhiteningModel(
        vectors,
        count,
        centre,
        directions[selected] * signs[:, None],
        variances[selected],
        variances.sum(),
    )


def triangular_factor(
    compute_gram: Callable[[list[np.ndarray]], np.ndarray], num_rows: int
) -> np.ndarray:
    """Compute the R factor of the QR decomposition of ``num_rows`` rows.

    ``compute_gram`` makes one pass over the rows, solving them against each factor in turn to return a Gram matrix.
    """
    factors: list[np.ndarray] = []
    gram = compute_gram(factors)
    identity = np.eye(len(gram))
    while gram.any() and len(factors) + 1 < _MAX_PASSES:
        min_eigval, max_eigval = np.linalg.eigvalsh(gram)[[0, -1]]
        # Rounding error in a sum of n terms grows with sqrt(n), whereas the paper's worst-case bound uses n.
        shift = 11 * len(gram) * (
            math.sqrt(num_rows) + len(gram) + 1
        ) * _MACHINE_EPSILON * max_eigval - min(min_eigval, 0)
        can_skip_shift = (
            bool(factors) and min_eigval * _MAX_CONDITION_NUMBER > max_eigval
        )
        factors.append(
            np.linalg.cholesky(
                gram if can_skip_shift else gram + shift * identity, upper=True
            )
        )
        gram = compute_gram(factors)
        if np.abs(gram - identity).max() < _ORTHONORMALITY_TOLERANCE:
            break
    # The last Gram matrix is singular if the rows are rank-deficient. Its square root still has a triangular factor.
    eigvals, eigvecs = np.linalg.eigh(gram)
    last_factor = np.linalg.qr(np.sqrt(eigvals.clip(0))[:, None] * eigvecs.T, mode="r")
    return reduce(np.matmul, reversed(factors), last_factor)


def solve_triangular(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Solve ``X @ factor = rows`` for X by recursive block substitution, where ``factor`` is upper triangular."""
    if len(factor) == 1:
        return rows / factor
    half = len(factor) // 2
    left = solve_triangular(rows[:, :half], factor[:half, :half])
    return np.hstack(
        [
            left,
            solve_triangular(
                rows[:, half:] - left @ factor[:half, half:], factor[half:, half:]
            ),
        ]
    )


def _sum_over_batches(
    vectors: DataFrame, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch and sum the results element-wise, first within each task, then via a shuffle."""
    fn_broadcast = vectors.sparkSession.sparkContext.broadcast(batch_fn)

    def sum_partition(batches: Batches) -> Iterator[dict]:
        total = sum(
            fn_broadcast.value(_to_matrix(batch["vector"], len(batch["vector"][0])))
            for batch in batches
        )
        if np.ndim(total):
            yield {"cell": np.arange(total.size), "total": total.ravel()}

    cell_sums = (
        map_partitions(vectors, sum_partition, "cell long, total double")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
    )
    return cell_sums.toArrow().sort_by("cell")["total"].to_numpy()


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return flatten_lists(vectors).astype(np.float64).reshape(len(vectors), dimensions)


def _centred_sums(centre: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return (rows - centre[0] - centre[1]).sum(axis=0)


def _gram_matrix(
    centre: np.ndarray, factors: list[np.ndarray], rows: np.ndarray
) -> np.ndarray:
    solved = reduce(solve_triangular, factors, rows - centre[0] - centre[1])
    return solved.T @ solved


def _project(centre: np.ndarray, matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return (rows - centre[0] - centre[1]) @ matrix


def _moments(
    whiten: Callable[[np.ndarray], np.ndarray], rows: np.ndarray
) -> np.ndarray:
    augmented = np.column_stack([whiten(rows), np.ones(len(rows))])
    return augmented.T @ augmented

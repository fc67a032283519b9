"""Principal component analysis (PCA) of sparse feature vectors, with one decomposition per group.

Spark aggregates the rows into the non-zero entries of each group's Gram matrix, from which LOBPCG (Knyazev, 2001)
finds the leading components. The solver runs in a single task if the entries fit. The number of entries can grow
with the data, so larger matrices stay distributed as DataFrames and are multiplied using joins.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.core.columns import quoted
from tidegauge.core.lookups import Lookup, join_groups
from tidegauge.core.tasks import Arrays, map_groups
from tidegauge.core.workspace import checkpoint_with_fresh_stats

MAX_TASK_ENTRIES = 2_000_000
# Components below MIN_VARIANCE get coordinates of 0; coordinates below MIN_COORDINATE can't determine a sign.
MIN_VARIANCE = 1e-12
MIN_COORDINATE = 1e-6

# Iterating on more eigenvectors than requested speeds up convergence of the requested ones.
_EXTRA_DIRECTIONS = 2
# An eigenvector has converged when its residual is this small relative to its variance, or within rounding error.
_MAX_MISFIT, _ROUNDING = 1e-10, 1e-13
_MAX_ITERATIONS = 100_000


def principal_components(
    features: DataFrame,
    numeric_columns: Sequence[str],
    by: Sequence[str],
    num_components: int = 2,
    max_task_entries: int = MAX_TASK_ENTRIES,
) -> DataFrame:
    """Append ``pc1``, ``pc2``, ...: the projections of the centred vectors onto their principal components.

    ``features`` comes from a ``FeatureModel`` and is read several times. Signs are chosen so that
    the first non-negligible coordinate, in ``point_id`` order, is positive.
    """
    patterns = _aggregate_by_pattern(features, numeric_columns, by).checkpoint()
    products = _product_sums(patterns, len(numeric_columns), by).checkpoint()
    large_groups = Lookup(
        products.groupBy(*by).count().where(F.col("count") > max_task_entries), by
    )
    loadings = _loadings_in_tasks(
        large_groups.attach_to(products, "anti"), by, num_components
    )
    if large_groups.measured["count"]:
        loadings = loadings.unionByName(
            _loadings_by_joins(
                large_groups.attach_to(products, "semi"), by, num_components
            )
        )

    maps = _linear_maps(patterns, loadings.checkpoint(), len(numeric_columns), by)
    features_with_maps = Lookup(maps, [*by, "hot_slots"]).attach_to(features)

    def project(linear_map: Column) -> Column:
        terms = (
            F.col(quoted(name)) * linear_map["slopes"][slot]
            for slot, name in enumerate(numeric_columns)
        )
        return linear_map["shift"] + sum(terms)

    coordinates = {
        f"pc{k + 1}": project(F.col("_maps")[k]) for k in range(num_components)
    }
    return _normalise_signs(
        features_with_maps.select(
            *features.columns,
            *[column.alias(name) for name, column in coordinates.items()],
        ),
        list(coordinates),
        by,
    )


def _aggregate_by_pattern(
    features: DataFrame, numeric_columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Sum the pairwise ``products`` of ``[1, *numeric_columns]`` per group and one-hot pattern (``hot_slots``)."""
    factors = [F.lit(1.0), *(F.col(quoted(name)) for name in numeric_columns)]
    products = F.array(*[F.array(*[F.sum(a * b) for b in factors]) for a in factors])
    return features.groupBy(*by, "hot_slots").agg(products.alias("products"))


def _product_sums(
    patterns: DataFrame, num_numeric: int, by: Sequence[str]
) -> DataFrame:
    """Compute the Gram matrix: ``total`` sums feature ``slot`` times feature ``other``. Slot -1 is the constant 1."""
    dense_slots = F.array(
        *[
            F.struct(F.lit(slot).alias("slot"), F.lit(slot + 1).alias("factor"))
            for slot in range(-1, num_numeric)
        ]
    )
    non_zero = F.explode(
        F.concat(
            dense_slots,
            F.transform(
                "hot_slots",
                lambda slot: F.struct(slot.alias("slot"), F.lit(0).alias("factor")),
            ),
        )
    )
    factor_pairs = patterns.withColumn("a", non_zero).withColumn("b", non_zero)
    entries = factor_pairs.groupBy(
        *by, F.col("a.slot").alias("slot"), F.col("b.slot").alias("other")
    )
    return entries.agg(
        F.sum(F.col("products")[F.col("a.factor")][F.col("b.factor")]).alias("total")
    )


def _linear_maps(
    patterns: DataFrame, loadings: DataFrame, num_numeric: int, by: Sequence[str]
) -> DataFrame:
    """Build ``_maps`` per one-hot pattern: each component's intercept (``shift``) and numeric-feature ``slopes``."""
    weights = loadings.select(
        *by, "slot", "mean", F.posexplode("loading").alias("k", "weight")
    )
    slopes = F.array(
        *[
            F.sum(F.when(F.col("slot") == slot, F.col("weight")).otherwise(0))
            for slot in range(num_numeric)
        ]
    )
    components = weights.groupBy(*by, "k").agg(
        F.sum(F.col("mean") * F.col("weight")).alias("origin"), slopes.alias("slopes")
    )
    one_hot_weights = join_groups(
        patterns.withColumn("slot", F.explode("hot_slots")), weights, [*by, "slot"]
    )
    sums = join_groups(
        one_hot_weights.groupBy(*by, "hot_slots", "k").agg(
            F.sum("weight").alias("weight")
        ),
        components,
        [*by, "k"],
    )
    maps = F.sort_array(
        F.collect_list(
            F.struct("k", (F.col("weight") - F.col("origin")).alias("shift"), "slopes")
        )
    )
    return sums.groupBy(*by, "hot_slots").agg(maps.alias("_maps"))


def _normalise_signs(
    projected: DataFrame, pc_columns: list[str], by: Sequence[str]
) -> DataFrame:
    signs = {
        f"_{pc}": F.min_by(
            F.signum(pc), F.when(F.abs(pc) > MIN_COORDINATE, F.col("point_id"))
        )
        for pc in pc_columns
    }
    first_signs = projected.groupBy(*by).agg(
        *[column.alias(name) for name, column in signs.items()]
    )
    with_signs = Lookup(first_signs, by).attach_to(projected)
    return with_signs.withColumns(
        {pc: F.col(pc) * F.coalesce(f"_{pc}", F.lit(1)) for pc in pc_columns}
    ).drop(*signs)


def _iterations() -> Iterator[int]:
    yield from range(_MAX_ITERATIONS)
    raise ArithmeticError("the principal directions don't settle")


def _loadings_in_tasks(
    products: DataFrame, by: Sequence[str], num_components: int
) -> DataFrame:
    """Compute each slot's ``mean`` and its ``loading`` on each component, solving each group within a single task."""
    block_size = num_components + _EXTRA_DIRECTIONS

    def decompose(entries: Arrays) -> dict:
        order = np.lexsort((entries["other"], entries["slot"]))
        slot, other, total = (
            entries[name][order] for name in ("slot", "other", "total")
        )
        moments, mean = total / total[0], total[(other < 0) & (slot >= 0)] / total[0]
        slot, other, moments = (
            array[(slot >= 0) & (other >= 0)] for array in (slot, other, moments)
        )
        basis = np.random.default_rng(0).standard_normal((len(mean), 3 * block_size))
        for _ in _iterations():
            sums = [
                np.bincount(slot, moments * vector[other], len(mean))
                for vector in basis.T
            ]
            cov_product = np.column_stack(sums) - np.outer(mean, mean @ basis)
            ritz_coeffs, step_coeffs, variances = _rayleigh_ritz(
                basis.T @ basis, basis.T @ cov_product, block_size
            )
            loading = basis @ ritz_coeffs
            residual = cov_product @ ritz_coeffs - loading * variances
            if (np.linalg.norm(residual, axis=0) <= _residual_tolerance(variances))[
                :num_components
            ].all():
                loading = (loading * (variances >= MIN_VARIANCE))[:, :num_components]
                return {
                    "slot": np.arange(len(mean), dtype=np.int32),
                    "mean": mean,
                    "loading": loading,
                }
            basis = np.hstack([loading, residual, basis @ step_coeffs])

    return map_groups(
        products, by, decompose, "slot int, mean double, loading array<double>"
    )


def _loadings_by_joins(
    products: DataFrame, by: Sequence[str], num_components: int
) -> DataFrame:
    """Compute loadings like ``_loadings_in_tasks``, but with the basis distributed as one row per slot."""
    block_size = num_components + _EXTRA_DIRECTIONS
    group_sizes = products.where((F.col("slot") == -1) & (F.col("other") == -1)).select(
        *by, F.col("total").alias("size")
    )
    initial_basis = F.array(
        *[
            F.pmod(F.xxhash64("slot", F.lit(i)), F.lit(2001)) / 1000 - 1
            for i in range(3 * block_size)
        ]
    )
    sums = products.where((F.col("slot") >= 0) & (F.col("other") == -1))
    slots = (
        Lookup(group_sizes, by)
        .attach_to(sums)
        .withColumns({"mean": F.col("total") / F.col("size"), "basis": initial_basis})
    )
    not_converged = reduce(
        or_,
        (
            F.sqrt(F.sum(F.pow(F.col("basis")[block_size + k], 2)))
            > F.max(F.col("allowed")[k])
            for k in range(num_components)
        ),
    )
    for _ in _iterations():
        slots = _refine_basis(slots, products, by, block_size)
        if (
            slots.groupBy(*by)
            .agg(not_converged.alias("is_open"))
            .where(F.col("is_open"))
            .isEmpty()
        ):
            loading = F.array(
                *[
                    F.when(
                        F.col("variances")[k] >= MIN_VARIANCE, F.col("basis")[k]
                    ).otherwise(0)
                    for k in range(num_components)
                ]
            )
            return slots.select(*by, "slot", "mean", loading.alias("loading"))


def _refine_basis(
    slots: DataFrame, products: DataFrame, by: Sequence[str], block_size: int
) -> DataFrame:
    """Run one LOBPCG iteration. The new ``basis`` holds the Ritz vectors, their residuals and the search directions."""
    keys, width = [*by, "slot"], 3 * block_size
    slots = slots.select(*keys, "size", "mean", "basis")
    terms = join_groups(
        products,
        slots.select(*by, F.col("slot").alias("other"), "basis"),
        [*by, "other"],
    )
    sums = terms.groupBy(*keys).agg(
        F.array(
            *[F.sum(F.col("total") * F.col("basis")[i]) for i in range(width)]
        ).alias("sums")
    )
    projected_means = slots.groupBy(*by).agg(
        F.array(
            *[F.sum(F.col("mean") * F.col("basis")[i]) for i in range(width)]
        ).alias("centre")
    )
    joined = join_groups(join_groups(slots, sums, keys), projected_means, by)
    cov_product = F.zip_with(
        "sums",
        "centre",
        lambda total, shift: total / F.col("size") - F.col("mean") * shift,
    ).alias("image")
    cov_product_df = checkpoint_with_fresh_stats(
        joined.select(*slots.columns, cov_product)
    )

    def solve_subspace(grams: Arrays) -> dict:
        ritz_coeffs, step_coeffs, variances = _rayleigh_ritz(
            *(grams[name].reshape(width, width) for name in ("own", "mixed")),
            block_size,
        )
        solution = {
            "turns": ritz_coeffs.T,
            "steps": step_coeffs.T,
            "variances": variances,
            "allowed": _residual_tolerance(variances),
        }
        return {name: [values.tolist()] for name, values in solution.items()}

    pairs = cov_product_df.withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.lit(width * width - 1)))
    ).groupBy(*by, "at")
    left_value = F.col("basis")[F.floor(F.col("at") / width).cast("int")]
    right_index = F.col("at") % width
    grams = pairs.agg(
        F.sum(left_value * F.col("basis")[right_index]).alias("own"),
        F.sum(left_value * F.col("image")[right_index]).alias("mixed"),
    )
    solution_schema = "turns array<array<double>>, steps array<array<double>>, variances array<double>, allowed array<double>"

    def matmul(vector_col: str, coeffs_col: str) -> Column:
        return F.transform(
            coeffs_col,
            lambda coeffs: sum(F.col(vector_col)[i] * coeffs[i] for i in range(width)),
        )

    updated = Lookup(
        map_groups(grams, by, solve_subspace, solution_schema, "at"), by
    ).attach_to(cov_product_df)
    updated = updated.withColumns(
        {"loading": matmul("basis", "turns"), "image": matmul("image", "turns")}
    )
    residual = F.array(
        *[
            F.col("image")[k] - F.col("variances")[k] * F.col("loading")[k]
            for k in range(block_size)
        ]
    )
    return updated.withColumn(
        "basis", F.concat("loading", residual, matmul("basis", "steps"))
    )


def _rayleigh_ritz(
    gram: np.ndarray, projected_cov: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the top ``block_size`` Ritz pairs from a basis's Gram matrix and the covariance projected onto it.

    Return the coefficients of the Ritz vectors, the coefficients of their steps from the previous iterate, and the
    variances in descending order. The resulting vectors are orthonormal, so tiny steps aren't lost to rounding.
    """
    scales = 1 / np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), np.inf))
    gram_eigvals, gram_eigvecs = np.linalg.eigh(scales[:, None] * gram * scales)
    is_independent = gram_eigvals > 1e-8 * gram_eigvals.max()
    orthonormal = (
        scales[:, None]
        * gram_eigvecs[:, is_independent]
        / np.sqrt(gram_eigvals[is_independent])
    )
    variances, eigvecs = (
        array[..., ::-1]
        for array in np.linalg.eigh(orthonormal.T @ projected_cov @ orthonormal)
    )
    ritz_coeffs = orthonormal @ eigvecs[:, :block_size]
    complement = orthonormal @ eigvecs[:, block_size:]
    step_coeffs = complement @ np.linalg.qr(complement.T @ gram[:, :block_size])[0]

    def pad_or_truncate(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [values, np.zeros((*values.shape[:-1], block_size))], axis=-1
        )[..., :block_size]

    return (
        pad_or_truncate(ritz_coeffs),
        pad_or_truncate(step_coeffs),
        pad_or_truncate(variances),
    )


def _residual_tolerance(variances: np.ndarray) -> np.ndarray:
    return _MAX_MISFIT * np.abs(variances) + _ROUNDING * max(variances[0], 1)

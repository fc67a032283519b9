import math
from functools import reduce

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tests.llm.corpora import collect_sorted, make_df
from tidegauge.llm.whitening import (
    embedding_whitening,
    fit_whitening,
    solve_triangular,
    triangular_factor,
    filter_valid_vectors,
)

SCHEMA = "vec_id long, embedding array<double>"


def make_matrix_with_singular_values(singular_values, num_rows=400):
    """Return a mean-centred matrix with exactly the given singular values."""
    rng = np.random.default_rng(0)
    noise = rng.standard_normal((num_rows, len(singular_values)))
    rotation = np.linalg.qr(rng.standard_normal((len(singular_values),) * 2))[0]
    return np.linalg.qr(noise - noise.mean(axis=0))[0] * singular_values @ rotation


def run_whitening_job(spark, data_dir, rows):
    make_df(spark, rows, SCHEMA).write.parquet(f"{data_dir}/embeddings.parquet")
    return embedding_whitening(spark, str(data_dir))


def assert_whitened(actual: pd.DataFrame, vectors: np.ndarray, num_components: int):
    quantized = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    distinct = np.unique(quantized, axis=0)
    scaled_deviations = len(distinct) * quantized - distinct.sum(axis=0)
    variances, eigenvectors = np.linalg.eigh(
        np.cov((distinct - 1_000_000).T, bias=True)
    )
    top_variances = variances[::-1][:num_components]
    eigenvectors = eigenvectors[:, ::-1][:, :num_components]
    expected = scaled_deviations / len(distinct) @ eigenvectors / np.sqrt(top_variances)

    actual = actual.sort_values(["component", "vec_id"])
    whitened = actual.whitened.to_numpy().reshape(num_components, -1).T
    assert (
        actual.component.tolist()
        == np.repeat(range(1, num_components + 1), len(quantized)).tolist()
    )
    assert_allclose(
        whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-10
    )
    assert (
        actual.deviation.tolist()
        == np.square(scaled_deviations).sum(axis=1).tolist() * num_components
    )
    assert_allclose(
        actual.explained,
        np.repeat(top_variances / variances.sum(), len(quantized)),
        rtol=1e-10,
    )
    assert (
        set(actual.n) == {len(distinct)}
        and actual.identity_error.nunique() == 1 > 1e12 * actual.identity_error.max()
    )


def test_job_matches_dense_eigendecomposition(spark, data_dir):
    vectors = np.stack(
        pd.read_parquet(f"{data_dir}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    )
    assert_whitened(embedding_whitening(spark, data_dir).toPandas(), vectors, 16)


def test_drops_invalid_vectors_and_deduplicates_before_fitting(spark, tmp_path):
    vectors = [
        [0.5, 0.1, 7.0],
        [0.5, 0.101, 7.0],
        [-1.0, 0.3, 7.0],
        [2.0, -4.0, 7.0],
        [0.0, 0.0, 7.0, 0.0],
    ]
    invalid_vectors = [
        None,
        [1.0, None, 1.0],
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
        [-1e300, 0.0, 0.0],
    ]
    rows = [
        *enumerate(vectors),
        (3, vectors[3]),
        (None, vectors[0]),
        *enumerate(invalid_vectors, 10),
    ]
    valid_vectors = np.array([vectors[n][:3] for n in (0, 1, 2, 3, 3, 4, 0)])
    assert_whitened(
        run_whitening_job(spark, tmp_path, rows).toPandas(), valid_vectors, 2
    )


def test_deviation_is_null_on_long_overflow(spark, tmp_path):
    actual = collect_sorted(
        run_whitening_job(spark, tmp_path, [(0, [-1e12]), (1, [1e12])]),
        "vec_id",
        "deviation",
        "whitened",
    )
    assert actual == [(0, None, pytest.approx(-1)), (1, None, pytest.approx(1))]


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]] * 3])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    assert run_whitening_job(spark, tmp_path, list(enumerate(vectors))).collect() == []


@pytest.mark.parametrize("weakest", [1, 1e-6, 1e-13])
def test_triangular_factor_preserves_small_singular_values(weakest):
    singular_values = np.geomspace(1, weakest, 12)
    matrix = make_matrix_with_singular_values(singular_values)

    def compute_gram_matrix(factors):
        solved = reduce(solve_triangular, factors, matrix)
        return solved.T @ solved

    factor = triangular_factor(compute_gram_matrix, len(matrix))
    assert np.array_equal(factor, np.triu(factor))
    assert_allclose(
        np.linalg.svd(factor)[1], singular_values, rtol=1e-15 / weakest + 1e-13
    )


def test_whitens_ill_conditioned_vectors_with_large_mean(spark):
    singular_values = np.array([1e5, 1e3, 1, 1, 1e-2, 1e-4])
    df = make_df(
        spark,
        list(
            enumerate(
                (1000 + make_matrix_with_singular_values(singular_values)).tolist()
            )
        ),
        SCHEMA,
    ).repartition(7)
    whitening = fit_whitening(filter_valid_vectors(df))
    assert_allclose(whitening.variances, singular_values**2 / 400, rtol=1e-5)
    whitened = np.array(
        [
            vector
            for _, vector in collect_sorted(df, "vec_id", whitening.apply("embedding"))
        ]
    )
    error = np.abs(np.cov(whitened.T, bias=True) - np.eye(6)).max()
    assert error < 1e-5 and whitening.identity_error() == pytest.approx(error, abs=1e-7)
    invalid_df = make_df(spark, [(0, None), (1, [1.0])], SCHEMA)
    assert collect_sorted(invalid_df, whitening.apply("embedding")) == [
        (None,),
        (None,),
    ]

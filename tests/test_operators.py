"""Test operators on cases small enough to verify by hand."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from tests import brute_force
from tests.rows import START, column, make_points_df
from tidegauge.core.sequences import build_sequences
from tidegauge.model import METRIC_KEY, SERIES_KEY
from tidegauge.operators import cleaning, preparation
from tidegauge.operators.cleaning import (
    first_per_timestamp,
    last_per_second,
    resample_sum,
)
from tidegauge.operators.pca import principal_components
from tidegauge.operators.preparation import FeatureEncoder, UnseenCategoryError
from tidegauge.operators.selection import Steps, rate_at

VALUES_WITH_GAPS = [None, 1, None, None, 7, None]


def make_series(spark, values):
    return build_sequences(make_points_df(spark, values), SERIES_KEY, ["ts"])


@pytest.mark.parametrize(
    ("fill", "expected"),
    [
        (cleaning.interpolate, [None, 1, 3, 5, 7, 7]),
        (cleaning.backward_fill, [1, 1, 7, 7, 7, None]),
        (cleaning.forward_fill, [None, 1, 1, 1, 7, 7]),
        (cleaning.clean, [1, 1, 3, 5, 7, 7]),
    ],
)
def test_fill_imputes_nulls_and_is_idempotent(spark, fill, expected):
    filled = fill(make_series(spark, VALUES_WITH_GAPS), ["value"])
    assert (
        column(filled.rows, "value")
        == column(fill(filled, ["value"]).rows, "value")
        == expected
    )


def test_labels_are_backward_filled_first(spark):
    labelled = make_series(spark, range(4)).with_columns(
        job=F.lit(["a", None, "b", None])[F.col("pos")]
    )
    assert column(cleaning.clean(labelled, other=["job"]).rows, "job") == [
        "a",
        "b",
        "b",
        "b",
    ]


def test_deduplication_keeps_first_or_last_point(spark):
    duplicates_df = make_points_df(spark, [1, 2], step_s=0)
    assert column(first_per_timestamp(duplicates_df).rows, "value") == [1]
    assert column(last_per_second(duplicates_df).rows, "value") == [2]


def test_resample_zero_fills_empty_buckets_across_long_gaps(spark):
    sums = column(
        resample_sum(
            make_points_df(spark, [3, 4], step_s=25_000), timedelta(seconds=1)
        ),
        "total",
        "ts",
    )
    assert sums == [3] + [0] * 24_999 + [4]


def test_rate_handles_counter_reset_and_extrapolates(spark):
    minute = timedelta(minutes=1)
    (row,) = rate_at(
        make_points_df(spark, [99, 10, 20, 5, 15]), START + minute, minute, SERIES_KEY
    ).collect()
    assert (row.samples, row.increase, row.rate) == (4, 25, pytest.approx(25 / 45))


def test_long_time_range_uses_coarser_step():
    steps = Steps.capped("2025-03-15", "2025-03-17", 1539)
    assert (steps.every.seconds, steps.rate_window().seconds) == (113, 128)
    assert (
        Steps.capped("2025-03-15", "2025-03-15 01:00:00", 1539).rate_window().seconds
        == 60
    )


def test_input_windows(spark):
    windows_df = preparation.input_windows(make_series(spark, [1, 2, 3, 4]), 2).rows
    assert (column(windows_df, "inputs"), column(windows_df, "value")) == (
        [[1, 2], [2, 3]],
        [3, 4],
    )


def test_split_sizes_are_unaffected_by_floating_point_error(spark):
    split_df = preparation.chronological_split(
        make_series(spark, range(100)), 0.29
    ).rows
    assert column(split_df, "split").count("train") == 29


def test_random_split_depends_on_seed_but_not_partitioning(spark):
    points_df = make_points_df(spark, range(101))
    splits = column(preparation.random_split(points_df), "split")
    assert splits == column(
        preparation.random_split(points_df.repartition(5, "value")), "split"
    )
    assert splits != column(preparation.random_split(points_df, seed=1), "split")


def test_encoder_returns_dense_vectors_and_rejects_unseen_categories_when_strict(spark):
    points_df = make_points_df(spark, [1, 3, None, 2]).withColumn(
        "job", F.expr("array('b', NULL, 'a', 'new')[int(point_id)]")
    )
    train_df = points_df.where("point_id < 3")
    model = FeatureEncoder(["value"], ["job"]).fit(train_df)
    vectors = column(
        model.transform(points_df).withColumn("vector", model.vector()), "vector"
    )
    assert [list(vector) for vector in vectors] == [
        [-1, 0, 1, 0],
        [1, 0, 0, 1],
        [0, 1, 0, 0],
        [0, 0, 0, 0],
    ]
    with pytest.raises(UnseenCategoryError, match="job = 'new'"):
        FeatureEncoder(["value"], ["job"], strict=True).fit(train_df).transform(
            points_df
        )


def test_high_cardinality_pca_with_close_eigenvalues_matches_full_decomposition(spark):
    rng = np.random.default_rng(0)
    hosts = np.repeat(np.arange(2100), [51, 50, *rng.integers(20, 49, 2098)])
    points_pdf = pd.DataFrame(
        {
            "point_id": range(len(hosts)),
            "value": rng.normal(size=len(hosts)),
            "instance": hosts,
        }
    )
    points_df = spark.createDataFrame(
        pa.table(points_pdf.astype({"instance": str}).assign(metric="m", job="node"))
    )
    model = FeatureEncoder(["value"], ["instance", "job"]).fit(points_df)
    actual = principal_components(
        model.transform(points_df).checkpoint(), model.numbers, METRIC_KEY
    ).toArrow()

    z = brute_force.standardise(points_pdf.value)[:, 0]
    host_freqs = np.bincount(hosts) / len(hosts)
    cross_cov = np.bincount(hosts, z)[None] / len(hosts)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.block(
            [
                [1, cross_cov],
                [cross_cov.T, np.diag(host_freqs) - np.outer(host_freqs, host_freqs)],
            ]
        )
    )
    assert eigenvalues[-2] / eigenvalues[-3] < 1.025
    for name, component in (("pc1", eigenvectors[:, -1]), ("pc2", eigenvectors[:, -2])):
        expected = z * component[0] + component[1:][hosts] - host_freqs @ component[1:]
        assert_allclose(
            actual.sort_by("point_id")[name], expected * np.sign(expected[0]), atol=1e-6
        )


def test_pca_projection_is_unchanged_when_matrix_exceeds_task_limit(spark):
    points_df = make_points_df(
        spark, np.random.default_rng(0).normal(size=400), [5] * 3
    ).withColumns(
        {
            "metric": F.expr("string(series_id)"),
            "job": F.expr("string(value > 0.3)"),
            "instance": F.expr("string(if(series_id = 0, point_id, 0))"),
        }
    )
    model = FeatureEncoder(["value"], ["job", "instance"]).fit(points_df)
    features_df = model.transform(points_df).checkpoint()
    task_local_pdf, join_based_pdf = (
        principal_components(
            features_df, model.numbers, METRIC_KEY, max_task_entries=limit
        )
        .toPandas()
        .sort_values("point_id")
        for limit in (10_000, 0)
    )
    assert_allclose(
        join_based_pdf[["pc1", "pc2"]], task_local_pdf[["pc1", "pc2"]], atol=1e-7
    )

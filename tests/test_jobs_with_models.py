"""Test jobs with fitted or approximate results against brute-force references and expected invariants."""

import math

import numpy as np
import pandas as pd
from numpy.testing import assert_allclose, assert_array_equal

from tests import brute_force
from tests.cases import parametrize_jobs
from tests.comparison import assert_same_rows
from tests.odd_tables import metric_points, write_tables
from tidegauge.model import LABELS
from tidegauge.plans.catalog import JOBS

SCRAPE = "scrape_duration_seconds"
BUCKET = "duration_milliseconds_bucket"


def iter_metric_results(run, finite_only=True):
    """Join input points to the job output and group by metric, asserting no point is dropped or duplicated."""
    points = run.expected("points_with_nulls")
    points = points.dropna(subset="value") if finite_only else points
    assert sorted(run.rows.point_id) == sorted(points.point_id)
    job_output = run.rows.drop(columns=points.columns.drop("point_id"), errors="ignore")
    return (
        points.merge(job_output, on="point_id")
        .sort_values("point_id")
        .groupby("metric")
    )


def assert_flags_above_quantile(rows, quantile):
    assert_array_equal(rows.is_anomaly, rows.score > rows.score.quantile(quantile))


def assert_constant_per_group(rows, group_cols, score_col="score"):
    assert rows.groupby(list(group_cols), dropna=False)[score_col].nunique().max() <= 1


def endpoint_labels(metric):
    return (
        ["instance", "job"]
        if metric == SCRAPE
        else ["http_method", "http_route", "http_status_code"]
    )


@parametrize_jobs("stream_forest_scoring")
def test_stream_is_scored_by_isolation_forest_fitted_on_history(run):
    points = run.expected("finite_points")
    history = points[points.ts < "2025-03-13"]
    assert sorted(run.rows.point_id) == sorted(points.drop(history.index).point_id)
    for metric, rows in run.rows.groupby("metric"):
        train_values = history[history.metric == metric][["value"]].to_numpy()
        assert_array_equal(rows.is_anomaly, rows.score > rows.threshold)
        if len(train_values):
            expected = brute_force.isolation_scores(
                train_values, rows[["value"]].to_numpy()
            )
            assert np.abs(rows.score - expected).mean() < 0.03
            assert_constant_per_group(rows, ["value"])
        else:
            assert rows.score.isna().all() and rows.threshold.isna().all()


@parametrize_jobs("pca_projection")
def test_pca_projects_onto_top_two_components(run):
    for metric, rows in iter_metric_results(run):
        features = np.hstack(
            [
                brute_force.standardise(rows.value),
                brute_force.one_hot_encode(rows, endpoint_labels(metric)),
            ]
        )
        centred = features - features.mean(axis=0)
        variances = np.linalg.eigvalsh(centred.T @ centred / len(rows))[::-1]
        assert abs(rows.pc1 @ rows.pc2) < 1e-6
        for coordinates, variance in zip(
            (rows.pc1.to_numpy(), rows.pc2.to_numpy()), variances
        ):
            assert_allclose(np.square(coordinates).mean(), variance, atol=1e-9)
            assert_allclose(
                centred @ (centred.T @ coordinates) / len(rows),
                variance * coordinates,
                atol=1e-9,
            )
            assert next(iter(coordinates[np.abs(coordinates) > 1e-6]), 1) > 0


@parametrize_jobs("random_split")
def test_random_split_has_exact_sizes_and_no_series_or_date_bias(run):
    for _, rows in iter_metric_results(run, finite_only=False):
        is_test = rows.split == "test"
        assert is_test.sum() == math.ceil(len(rows) / 5)
        for _, group in [
            *is_test.groupby(rows.series_id),
            *is_test.groupby(rows.ts.dt.date),
        ]:
            assert len(group) < 100 or abs(
                group.sum() - len(group) / 5
            ) <= 2.4 * math.sqrt(len(group))


@parametrize_jobs("approx_outlier_bounds")
def test_approx_quartiles_stay_within_rank_error(run):
    points = (
        run.expected("points_with_nulls")
        .dropna(subset="value")
        .fillna({"service_name": ""})
    )
    groups = points.groupby(["metric", "service_name"]).value
    assert len(run.rows) == groups.ngroups
    for row in run.rows.itertuples():
        values = np.sort(groups.get_group((row.metric, row.service_name)))
        for estimate, p in ((row.q1, 0.25), (row.q3, 0.75)):
            ranks = np.clip(
                [
                    math.floor((p - 0.001) * len(values)),
                    math.ceil((p + 0.001) * len(values)) + 1,
                ],
                1,
                len(values),
            )
            assert values[ranks[0] - 1] <= estimate <= values[ranks[1] - 1]
        assert row.points == len(values)
        assert (
            row.anomalies
            == ((values < row.lower_bound) | (values > row.upper_bound)).sum()
        )


@parametrize_jobs("approx_label_cardinality", "sample odd")
def test_small_cardinalities_are_exact(run):
    points = run.expected("points_with_nulls").groupby("metric")
    assert len(run.rows) == points.ngroups * len(LABELS)
    for row in run.rows.itertuples():
        label_values = points.get_group(row.metric)[row.label_name]
        assert (row.present, row.has_null, row.categories) == (
            label_values.count(),
            label_values.isna().any(),
            label_values.nunique(),
        )


@parametrize_jobs("clean_metric_files")
def test_cleaned_files_are_interpolated_per_series(run):
    csv_rows = run.expected("read_metric_csv").sort_values(["ts", "row_no"])
    interpolated = csv_rows.groupby(["file_id", "labels"]).value.transform(
        lambda values: values.interpolate(limit_direction="both")
    )
    expected = csv_rows.assign(was_missing=csv_rows.value.isna(), value=interpolated)[
        run.rows.columns
    ]
    pd.testing.assert_frame_equal(
        *(
            rows.sort_values(["file_id", "row_no"], ignore_index=True)
            for rows in (run.rows, expected)
        )
    )
    missing_counts = run.written("missing_values")
    assert (
        missing_counts.missing_before.sum(),
        missing_counts.missing_after.sum(),
    ) == (csv_rows.value.isna().sum(), interpolated.isna().sum())


@parametrize_jobs(
    "auto_detect_forest auto_detect_neighbours outlier_score_panel", "odd"
)
def test_scores_are_independent_of_row_order(spark, run, job, tmp_path):
    reordered_dir = write_tables(tmp_path, metric_points=metric_points()[::-1])
    assert_same_rows(JOBS[job](spark, reordered_dir).toArrow(), run.table)

"""End-to-end tests that jobs chained through their output files preserve all rows and labels."""

import json
import math
import re

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.errors import AnalysisException

from tests import brute_force, odd_tables
from tests.cases import parametrize_jobs
from tests.comparison import assert_same_rows
from tidegauge.model import LABELS
from tidegauge.plans import (
    cleaning,
    detection,
    extraction,
    metric_queries,
    table_stages,
)
from tidegauge.sinks.csv_tables import CsvTables


def sorted_sample_keys(rows: list[dict], get_labels) -> list[tuple]:
    return sorted(
        (
            row["datasource_uid"],
            row["metric"],
            row["ts"],
            sorted(get_labels(row).items()),
        )
        for row in rows
    )


def labels_of_point(point: dict) -> dict:
    return {name: point[name] for name in LABELS if point[name]} | json.loads(
        point["other_labels"] or "{}"
    )


def test_extract_clean_union_detect_pipeline_preserves_samples(spark, tmp_path):
    labels = {"job": "api", "zone": odd_tables.SPECIAL_CHARS_TEXT, "a,b": "two\nlines"}
    body = odd_tables.make_frames_response(
        odd_tables.make_frame(labels, range(6), [1, None, 3, 4, 5, 99]),
        odd_tables.make_frame({}, [0], [2]),
    )
    responses = [
        (1, 1, "main", "a:b", odd_tables.END, 200, body),
        (2, 3, "007", "up", odd_tables.END, 200, body),
    ]
    data_dir = odd_tables.write_edge_case_tables(tmp_path)
    odd_tables.write_tables(tmp_path, frame_responses=responses)

    extracted_rows = (
        extraction.extract_metrics(spark, data_dir, f"{tmp_path}/0")
        .toArrow()
        .to_pylist()
    )
    cleaned_df = cleaning.clean_metric_files(
        spark, data_dir, f"{tmp_path}/1", f"{tmp_path}/0/metrics"
    )
    recleaned_df = cleaning.clean_metric_files(
        spark, data_dir, f"{tmp_path}/2", f"{tmp_path}/1/cleaned"
    )
    assert_same_rows(
        recleaned_df.drop("was_missing").toArrow(),
        cleaned_df.drop("was_missing").toArrow(),
    )

    points = (
        cleaning.points_from_files(
            spark, data_dir, f"{tmp_path}/3", f"{tmp_path}/2/cleaned"
        )
        .toArrow()
        .to_pylist()
    )
    assert sorted_sample_keys(points, labels_of_point) == sorted_sample_keys(
        extracted_rows, lambda row: json.loads(row["labels"])
    )
    assert sorted(point["value"] for point in points) == sorted(
        [1, 2, 3, 4, 5, 99, 2] * 2
    )
    anomalies_df = detection.iqr_anomalies(spark, f"{tmp_path}/3").select(
        "metric", "job", "value"
    )
    assert sorted(anomalies_df.collect()) == [("a:b", "api", 99), ("up", "api", 99)]


@parametrize_jobs("extract_clean_detect", "sample odd")
def test_clean_tables_is_idempotent(spark, run, tmp_path):
    second_report = table_stages.clean_tables(
        spark, f"{run.output}/cleaned", str(tmp_path)
    ).toPandas()
    tables = (
        CsvTables.open(spark, str(path)).read(spark)
        for path in (tmp_path, run.output / "cleaned")
    )
    assert_same_rows(*(table.drop("label_map").toArrow() for table in tables))
    first_report = run.written("missing_values")
    assert (
        first_report.missing_before.sum()
        > first_report.missing_after.sum()
        == second_report.missing_before.sum()
    )
    assert second_report.lines.sum() == run.rows.points.sum()


def test_pipeline_stage_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        table_stages.clean_tables(spark, f"{tmp_path}/absent", f"{tmp_path}/cleaned")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        table_stages.detect_in_tables(spark, f"{tmp_path}/cleaned", 2)
    with pytest.raises(FileNotFoundError, match="no metric CSV files"):
        cleaning.read_metric_csv(spark, str(tmp_path), csv_folder=str(tmp_path))


@parametrize_jobs("points_from_frames points_from_files", "odd")
def test_points_table_preserves_arbitrary_labels(run):
    assert any("zone" in labels_of_point(point) for point in run.table.to_pylist())


@parametrize_jobs("numeric_points", "odd")
def test_infinite_bucket_bound_is_preserved(run):
    expected = run.sql(
        "SELECT try_cast(le AS DOUBLE) AS bound FROM metric_points WHERE isfinite(value) ORDER BY point_id"
    )
    assert {math.inf, 2.5} <= set(expected.bound)
    assert_array_equal(run.rows.sort_values("point_id").bucket_bound, expected.bound)


@parametrize_jobs("all_label_anomalies")
def test_anomaly_scores_use_all_labels_of_each_metric(run):
    fetched = run.expected("flatten_frames").query("ref_id == 'A'")
    exported = run.expected("read_metric_csv")
    fetched = fetched.sort_values(["response_id", "frame_pos", "point_pos"])
    expected = pd.concat(
        [exported.sort_values(["file_id", "row_no"]), fetched], ignore_index=True
    )
    actual = run.rows.sort_values(["source", "source_id", "pos"], ignore_index=True)
    pd.testing.assert_frame_equal(
        *(pdf[["metric", "labels", "ts", "value"]] for pdf in (actual, expected))
    )
    assert actual.pos.tolist() == [
        *expected.row_no.dropna(),
        *fetched.groupby("response_id").cumcount() + 1,
    ]

    for _, group in actual.groupby("metric"):
        labels = pd.DataFrame(map(json.loads, group.labels), group.index)
        status = (
            labels.pop("http_status_code") if "http_status_code" in labels else None
        )
        wide_pdf = group.join(labels.add_prefix("label ")).assign(
            status=pd.to_numeric(status, errors="coerce")
        )
        features = brute_force.build_feature_matrix(
            wide_pdf, labels.add_prefix("label ").columns
        )
        assert_allclose(
            group.squared_length, np.square(features).sum(axis=1), atol=1e-6
        )
        assert_allclose(
            group.knn_score, brute_force.kth_distances(features, 5), atol=1e-6
        )
        assert_array_equal(
            group.knn_anomaly, group.knn_score > group.knn_score.quantile(0.95) + 1e-5
        )
        assert (
            np.abs(group.forest_score - brute_force.isolation_scores(features)).mean()
            < 0.03
        )
        assert_array_equal(
            group.forest_anomaly, group.forest_score > group.forest_score.quantile(0.95)
        )


@parametrize_jobs("mean_latency_ranking", "sample")
def test_latency_ranking_filters_by_service_and_route(spark, run):
    service, route = (
        run.rows.query("http_route != ''")[["service_name", "http_route"]]
        .value_counts()
        .index[0]
    )
    filtered_df = metric_queries.mean_latency_ranking(
        spark, run.data_dir, service=service, route=re.escape(route)
    )
    expected = run.rows[
        (run.rows.service_name == service) & (run.rows.http_route == route)
    ]
    assert sorted(row.series_ref for row in filtered_df.collect()) == sorted(
        expected.series_ref
    )
    assert len(expected) < len(run.rows)


@pytest.mark.parametrize(
    ("service", "route", "spans"),
    [
        ("shop", None, {"", odd_tables.SPECIAL_CHARS_TEXT}),
        ("Shop", None, set()),
        (None, "/api/.*", {""}),
        (None, "/api", set()),
    ],
)
def test_request_counts_filter_by_service_and_route(
    spark, tmp_path, service, route, spans
):
    tables = {
        "raw_samples": odd_tables.raw_samples(),
        "series_labels": odd_tables.series_labels(),
    }
    counts_df = metric_queries.request_count_by_service(
        spark, odd_tables.write_tables(tmp_path, **tables), service, route
    )
    assert {
        row.group_value for row in counts_df.collect() if row.group_label == "span_name"
    } == spans

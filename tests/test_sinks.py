"""Tests for job output files, crash recovery and idempotent reruns."""

import csv
import json
from functools import partial
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests import odd_tables
from tests.cases import parametrize_jobs
from tests.rows import column, make_points_df
from tidegauge.__main__ import main
from tidegauge.core.files import read_or_compute
from tidegauge.operators.cleaning import newest_per_key
from tidegauge.plans import dashboards, extraction, payloads
from tidegauge.sinks.csv_tables import CsvTables
from tidegauge.sinks.stored_tables import COMPACTION_FAN_IN, MergeOnReadTable
from tidegauge.sources.fetching import RequestLog
from tidegauge.sources.json_formats import METRIC_NAMES_FORMAT, FetchError


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def read_csv_files(directory: Path) -> list[list[list[str]]]:
    return [
        list(csv.reader(path.read_bytes().decode().splitlines(keepends=True)))
        for path in directory.rglob("part-*")
    ]


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def test_large_csv_table_is_split_into_files_with_one_header_each(spark, tmp_path):
    label_values = [
        "",
        " ",
        "#",
        '"',
        "\\",
        '\\"',
        "a,b",
        "a\nb",
        "a\r\nb\r",
        "\x00",
        "\t📦 ",
        "null",
        "Time",
    ]
    labels = F.create_map(
        F.lit("a,b"),
        F.element_at(
            F.lit(label_values), F.expr(f"int(point_id % {len(label_values)}) + 1")
        ),
    )
    df = make_points_df(spark, [i / 7 for i in range(60)]).withColumn(
        "label_map", labels
    )
    tables = CsvTables(
        str(tmp_path), ["metric"], "ts timestamp, value double", rows_per_file=20
    )
    for _ in range(2):
        tables.write(df)
    files = read_csv_files(tmp_path / "tables")
    assert [(lines[0], lines.count(lines[0])) for lines in files] == [
        (["Time", "Value", "a,b"], 1)
    ] * 3
    columns = ["ts", "value", "label_map"]
    assert sorted(tables.read(spark).select(*columns).collect()) == sorted(
        df.select(*columns).collect()
    )


@pytest.fixture
def versions(spark, tmp_path) -> MergeOnReadTable:
    deduplicate = partial(newest_per_key, keys=["point_id"], newest_by=["version"])
    return MergeOnReadTable(
        spark, str(tmp_path), "point_id long, version int", deduplicate
    )


def add(table: MergeOnReadTable, *rows: tuple, batch_id: int | None = None) -> None:
    table.append(table.spark.createDataFrame(rows, table.schema), batch_id)


def test_batch_append_is_incremental_and_idempotent(versions, tmp_path):
    add(versions, (1, 1), (2, 5), (3, 1))
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in list_data_files(tmp_path)
    }
    for version in (2, 9):
        add(versions, (1, version), batch_id=1)
    assert sorted(versions.read().collect()) == [(1, 2), (2, 5), (3, 1)]
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes
    assert (
        sum(
            len(pd.read_parquet(path))
            for path in list_data_files(tmp_path) - original_mtimes.keys()
        )
        == 1
    )


def test_interrupted_write_or_compaction_loses_no_rows(versions, tmp_path):
    for batch in range(COMPACTION_FAN_IN):
        add(versions, (batch, 0), (0, batch))
    expected = [
        (0, COMPACTION_FAN_IN - 1),
        *((batch, 0) for batch in range(1, COMPACTION_FAN_IN)),
    ]
    # Use truncated files to simulate an interrupted compaction and an interrupted write.
    for incomplete_dir in (
        f"batches-0-{COMPACTION_FAN_IN - 1}",
        f"batches-{COMPACTION_FAN_IN}-{COMPACTION_FAN_IN}",
    ):
        (tmp_path / incomplete_dir).mkdir()
        (tmp_path / incomplete_dir / "part-0.parquet").write_text("PAR1")
    assert (
        sorted(versions.read().collect()) == expected and not versions.superseded()[1:]
    )

    add(versions, (99, 0))
    assert sorted(versions.changes().collect()) == [*expected, (99, 0)]
    assert len(versions.superseded()) == COMPACTION_FAN_IN


def test_opening_missing_table_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        CsvTables.open(spark, f"{tmp_path}/absent")


def test_resumed_backfill_skips_completed_requests(spark, tmp_path):
    sent_batches = []

    def fake_source(requests_df):
        if len(sent_batches) == 2:
            sent_batches.append([])
            raise SimulatedCrash
        sent_batches.append(column(requests_df, "id", "id"))
        return requests_df.selectExpr(
            "*",
            "1 AS attempts",
            "id AS response_id",
            "if(id = 7, 500, 200) AS http_status",
            "'{}' AS body",
        )

    request_log = RequestLog(
        spark, f"{tmp_path}/ledger", "id long", ["id"], METRIC_NAMES_FORMAT
    )
    with pytest.raises(SimulatedCrash):
        request_log.run(spark.range(40), fake_source, wave_size=10)
    # Simulate a partially written request batch.
    (tmp_path / "ledger" / "wave-cut").mkdir()
    (tmp_path / "ledger" / "wave-cut" / "part-0.parquet").write_text("PAR1")
    for _ in range(2):
        request_log.run(spark.range(40), fake_source)
    assert (
        sorted(sum(sent_batches, []))
        == column(request_log.outcomes(), "id", "id")
        == list(range(40))
    )
    assert request_log.archive().count() == 39


def test_refresh_overwrites_only_tables_with_new_points(spark, tmp_path):
    def refresh(name, *responses):
        rows = [
            (response_id, 1, "main", metric, odd_tables.END, status, body)
            for response_id, metric, status, body in responses
        ]
        data_dir = odd_tables.write_tables(tmp_path / name, frame_responses=rows)
        stored_df = extraction.refresh_metric_tables(
            spark, data_dir, f"{tmp_path}/out", runs=1
        )
        return sorted(stored_df.select("metric", "response_id").collect())

    body = odd_tables.make_frames_response(odd_tables.make_frame({}, [0], [1]))
    assert refresh("first", (1, "a", 200, body), (2, "b", 200, body)) == [
        ("a", 1),
        ("b", 2),
    ]
    original_files = list_data_files(
        tmp_path / "out/tables/datasource_uid=main/metric=b"
    )
    assert refresh("second", (3, "a", 200, body), (4, "b", 500, body)) == [
        ("a", 3),
        ("b", 2),
    ]
    assert original_files and original_files <= list_data_files(tmp_path / "out")


def test_rerun_does_not_duplicate_or_drop_snapshots(spark, tmp_path):
    responses = odd_tables.query_responses()
    for name, rows in (("all", responses), ("one again", responses[6:7])):
        data_dir = odd_tables.write_tables(tmp_path / name, query_responses=rows)
        snapshots_df = payloads.instant_snapshot_export(
            spark, data_dir, f"{tmp_path}/out"
        )
        assert column(snapshots_df, "response_id", "response_id") == [6, 7, 8]
    partition_dir = (
        tmp_path / "out/snapshots/day=2025-03-17/snapshot_key=20250317000001"
    )
    (snapshot,) = [
        json.loads(path.read_text()) for path in list_data_files(partition_dir)
    ]
    assert snapshot["result"] == json.loads(responses[5][-1])["data"]["result"]


def test_materialized_table_is_not_recomputed(spark, tmp_path):
    def fail_if_called():
        raise SimulatedCrash

    assert (
        read_or_compute(
            spark, f"{tmp_path}/table", "id long", lambda: spark.range(3)
        ).count()
        == 3
    )
    assert (
        read_or_compute(spark, f"{tmp_path}/table", "id long", fail_if_called).count()
        == 3
    )


@pytest.mark.parametrize(
    "strict_job",
    [
        dashboards.datasource_catalog,
        extraction.extract_metrics,
        payloads.triage_responses,
    ],
)
def test_strict_job_raises_on_failed_fetch(spark, tmp_path, strict_job):
    with pytest.raises(FetchError):
        strict_job(spark, odd_tables.write_edge_case_tables(tmp_path), strict=True)


@parametrize_jobs("extract_metrics", "odd")
def test_extraction_writes_per_table_headers_and_archives_responses(run):
    tables_dir = run.output / "metrics/tables"
    assert [
        lines[0]
        for lines in read_csv_files(tables_dir / "datasource_uid=main/metric=up")
    ] == [["Time", "Value", "job", "zone"]]
    assert read_csv_files(tables_dir / "datasource_uid=007") == [
        [["Time", "Value"], *[["2025-03-17 00:00:00", "5.0"]] * 2]
    ]
    archived_rows = [
        json.loads(line)
        for path in list_data_files(run.output / "archive")
        for line in path.read_text().splitlines()
    ]
    bodies_by_id = {row[0]: row[-1] for row in odd_tables.frame_responses()}
    assert {row["response_id"]: row["body"] for row in archived_rows} == {
        response_id: bodies_by_id[response_id] for response_id in (3, 5, 6, 9, 10, 11)
    }
    failure_reasons = (
        run.written("failed_metrics").set_index("metric").verdict.to_dict()
    )
    assert failure_reasons == {
        "Up": "query_error",
        "failing": "not_json",
        "silent": "no_answer",
    }


@parametrize_jobs("widen_labels", "odd")
def test_wide_table_includes_only_labels_from_its_series(run):
    assert [
        lines[0] for lines in read_csv_files(run.output / "wide/tables/metric=up")
    ] == [["Time", "Value", "Sample id", "kind", "tenant"]]
    assert (
        "only_without_samples"
        not in read_csv_files(run.output / "wide/tables/metric=calls_total")[0][0]
    )


@pytest.mark.parametrize("tables", ["odd"])
@pytest.mark.parametrize(
    ("job", "report", "listed", "expected"),
    [
        ("backfill_requests", "mistyped_runs", "run_id", [2, 5]),
        ("live_metric_scan", "mistyped_runs", "run_id", [2, 5]),
        ("stream_frame_ingest", "rejects", "response_id", [1, 4, 6, 7, 8, 13]),
        (
            "datasource_catalog",
            "failed_dashboards",
            "verdict",
            ["http_error", "not_json", "query_error"],
        ),
        (
            "all_dashboard_panels",
            "skipped_dashboards",
            "dashboard_id",
            [3, 4, 5, 6, 7, 99],
        ),
        ("flatten_instant_results", "failed_connections", "response_id", [10]),
        ("flatten_instant_results", "failed_queries", "response_id", [7, 9]),
        ("instant_snapshot_export", "failed_requests", "response_id", [9, 10]),
        ("exposition_to_json", "failed_scrapes", "scrape_id", [2, 3]),
        ("parse_exposition_samples", "rejected_lines", "line_no", list(range(9, 16))),
        ("read_metric_csv", "rejected_lines", "row_no", [1, 9, 10, 11, 12, 13]),
        ("mean_latency_ranking", "ambiguous_series", "series_ref", [1, 3]),
    ],
)
def test_excluded_records_are_reported(run, report, listed, expected):
    assert sorted(run.written(report)[listed]) == expected


@parametrize_jobs("anomaly_intervals", "odd")
def test_metrics_without_anomalies_are_reported(run):
    assert set(run.written("quiet_metrics").metric) == set(
        run.sql("FROM metric_points").metric
    ) - set(run.rows.metric)


@parametrize_jobs("chronological_split", "odd")
def test_preview_contains_first_five_points(run):
    assert sorted(run.written("preview").point_id) == sorted(
        run.rows.query("pos <= 5").point_id
    )


@parametrize_jobs("assemble_features", "odd")
def test_vocabulary_maps_one_hot_indices_to_label_values(run):
    indices = (
        run.rows.explode("hot_slots")
        .dropna(subset="hot_slots")
        .rename(columns={"hot_slots": "slot"})
    )
    decoded = indices.merge(
        run.written("vocabulary"),
        on=["metric", "slot", "width"],
        validate="many_to_one",
    )
    unpivoted = (
        run.sql("FROM metric_points")
        .drop(columns="value")
        .melt("point_id", var_name="column_name")
    )
    joined = decoded.merge(unpivoted, on=["point_id", "column_name"])
    assert (
        len(joined) == len(indices)
        and joined.category.fillna("?").tolist() == joined.value.fillna("?").tolist()
    )


@parametrize_jobs("seasonal_residual_anomalies", "odd")
def test_scored_table_is_also_written_as_csv(run):
    parts = [
        pd.read_csv(path, float_precision="round_trip")
        for path in list_data_files(run.output / "scored")
    ]
    columns = [
        "point_id",
        "value",
        "trend",
        "seasonal",
        "residual",
        "score",
        "is_anomaly",
    ]
    tables = pd.concat([part for part in parts if len(part)]), run.rows
    pd.testing.assert_frame_equal(
        *(pdf[columns].sort_values("point_id", ignore_index=True) for pdf in tables)
    )


def test_cli_runs_job_with_settings(spark, tmp_path):
    data_dir = odd_tables.write_tables(
        tmp_path, dashboard_docs=odd_tables.dashboard_docs()[:1]
    )
    main(
        [
            "panel_requests",
            "--input",
            data_dir,
            "--output",
            f"{tmp_path}/out",
            "--set",
            "panel_id=4",
            "--set",
            "expr=up",
        ]
    )
    assert pd.read_parquet(tmp_path / "out/result")[
        ["panel_id", "expr"]
    ].values.tolist() == [[4, "up"]]
    with pytest.raises(SystemExit):
        main(["panel_requests", "--input", data_dir, "--set", "unknown=1"])

"""Test that stored tables rely on the library's own commit log and that reads prune unneeded files."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import odd_tables
from tests.cases import constrained_session, parametrize_jobs
from tests.comparison import assert_same_rows, run_sql
from tests.rows import column, make_points_df
from tidegauge.core.files import (
    CommitLog,
    Folder,
    publish,
    read_published,
    read_or_compute,
)
from tidegauge.model import POINT_SCHEMA
from tidegauge.plans import extraction, payloads
from tidegauge.plans.expected import expected_sql
from tidegauge.sinks.stored_tables import COMPACTION_FAN_IN, MergeOnReadTable
from tidegauge.sources.fetching import RequestLog
from tidegauge.sources.json_formats import METRIC_NAMES_FORMAT
from tidegauge.streaming.alerts import RollingAlerts
from tidegauge.streaming.ingest import replay_stream

WRITER_JOBS = """upsert_metric_points resume_backfill stream_resample_sum stream_counter_rate stream_anomaly_intervals
             stream_latest_sample stream_rolling_zscore"""


@pytest.fixture
def opened(monkeypatch) -> list[set[Path]]:
    """Record the directories of the input files for each ``MergeOnReadTable.changes`` call."""
    reads = []
    original_changes = MergeOnReadTable.changes

    def spy_changes(table, *arguments, **kwargs):
        df = original_changes(table, *arguments, **kwargs)
        reads.append({Path(file_path).parent for file_path in df.inputFiles()})
        return df

    monkeypatch.setattr(MergeOnReadTable, "changes", spy_changes)
    return reads


def stop(*arguments):
    raise OSError("stopped for the test")


@parametrize_jobs(WRITER_JOBS, "unmarked")
def test_jobs_return_expected_rows_without_success_markers(run, job):
    assert not list(run.output.rglob("_SUCCESS"))
    assert_same_rows(run.table, run_sql(expected_sql(job), run.data_dir))


def test_write_is_visible_only_after_commit(unmarked, tmp_path, monkeypatch):
    table = MergeOnReadTable(unmarked, f"{tmp_path}/merged", "id long")

    def append_and_publish(df):
        table.append(df)
        publish(df, f"{tmp_path}/published")

    append_and_publish(unmarked.range(2))
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "commit", stop)
        for write in (table.append, lambda df: publish(df, f"{tmp_path}/published")):
            with pytest.raises(OSError):
                write(unmarked.range(50, 60))
        with pytest.raises(OSError):
            read_or_compute(
                unmarked, f"{tmp_path}/once", "id long", lambda: unmarked.range(50, 60)
            )
    assert (
        table.read().count()
        == read_published(unmarked, f"{tmp_path}/published").count()
        == 2
    )

    append_and_publish(unmarked.range(2, 5))
    assert (
        column(table.read(), "id", "id") == [0, 1, 2, 3, 4]
        and len(table.superseded()) == 1
    )
    assert column(read_published(unmarked, f"{tmp_path}/published"), "id", "id") == [
        2,
        3,
        4,
    ]
    for compute in (lambda: unmarked.range(3), stop):
        assert (
            read_or_compute(unmarked, f"{tmp_path}/once", "id long", compute).count()
            == 3
        )


def test_latest_commit_is_found_without_listing_and_never_overwritten(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Folder, "names", stop)
    for version in range(35):
        log = CommitLog(spark, str(tmp_path))
        concurrent_log = CommitLog(spark, str(tmp_path))
        assert (log.count, log.newest) == (
            version,
            {"number": version - 1} if version else {},
        )
        log.add({"number": version})
    with pytest.raises(FileExistsError):
        concurrent_log.add({})


def test_backfill_reads_only_batches_overlapping_its_requests(spark, tmp_path, opened):
    def fake_fetch(requests):
        return requests.selectExpr(
            "*",
            "1 AS attempts",
            "id AS response_id",
            "200 AS http_status",
            "'{}' AS body",
        )

    request_log = RequestLog(
        spark, str(tmp_path), "id long", ["id"], METRIC_NAMES_FORMAT
    )
    for start_id in (0, 100, 200, 105):
        request_log.run(spark.range(start_id, start_id + 10), fake_fetch)
    assert list(map(len, opened)) == [0, 0, 0, 1]
    assert column(request_log.outcomes(), "id", "id") == [
        *range(10),
        *range(100, 115),
        *range(200, 210),
    ]


def test_repeated_upsert_reads_only_its_time_range_and_writes_no_rows(
    spark, tmp_path, opened
):
    for run, day in enumerate((1, 2, 1)):
        body = odd_tables.make_frames_response(
            odd_tables.make_frame({}, [0, day], [day, day])
        )
        rows = [(day, 1, "main", "m", odd_tables.END + timedelta(days=day), 200, body)]
        data_dir = odd_tables.write_tables(tmp_path / str(run), frame_responses=rows)
        history = extraction.upsert_metric_points(
            spark, data_dir, f"{tmp_path}/out", runs=1
        )
    assert column(history, "value", "ts") == [2, 1, 2] and list(
        map(len, opened[::2])
    ) == [0, 0, 1]
    assert [
        segment.rows
        for segment in MergeOnReadTable(spark, f"{tmp_path}/out/history", "").segments()
    ] == [2, 2, 0]


def test_snapshot_export_reads_only_its_date_partitions(spark, tmp_path):
    response_id, kind, dashboard_id, expr, fetched_at, *response = (
        odd_tables.query_responses()[5]
    )
    for run, days in enumerate(([0, 1, 2], [0, 2])):
        rows = [
            (day, kind, dashboard_id, expr, fetched_at + timedelta(days=day), *response)
            for day in days
        ]
        data_dir = odd_tables.write_tables(tmp_path / str(run), query_responses=rows)
        snapshots = payloads.instant_snapshot_export(spark, data_dir, f"{tmp_path}/out")
    assert (
        column(snapshots, "response_id", "response_id") == [0, 2]
        and len(snapshots.inputFiles()) == 2
    )
    assert len(list((tmp_path / "out/snapshots").rglob("part-*"))) == 3


def test_single_series_batch_reads_only_its_bucket(spark, tmp_path, opened):
    session = constrained_session(spark, 60)
    points = make_points_df(session, *[[1, 2] * 5 + [50]] * 40)
    for batch_filter in ("value < 50", "value = 50 AND series_id = 7"):
        points.where(batch_filter).write.parquet(f"{tmp_path}/input", mode="append")
        job = RollingAlerts(session, str(tmp_path))
        reader = session.readStream.schema(POINT_SCHEMA)
        replay_stream(
            reader.parquet(f"{tmp_path}/input"),
            F.col("point_id"),
            job.writer,
            f"{tmp_path}/stream",
            batches=1,
        )
    assert job.read().select("series_id", "window_mean").collect() == [(7, 1.5)]
    assert (
        len(opened[-1]) == 1
        and len(list(tmp_path.glob("recent/batches-0-*/_bucket=*"))) > 4
    )


def test_compaction_maintains_bucketing_and_range_statistics(spark, tmp_path):
    session = constrained_session(spark, 20)
    table = MergeOnReadTable(
        session, str(tmp_path), "id long", lambda df: df.distinct(), ["id"], ["id"]
    )
    for batch in range(COMPACTION_FAN_IN + 1):
        table.append(session.range(10 * batch, 10 * batch + 10))
    segment_stats = [
        (segment.rows, segment.bucket_count, segment.ranges["id"])
        for segment in table.segments()
    ]
    assert segment_stats == [(80, 4, [0, 79]), (10, 1, [80, 89])]
    bucket = session.range(42, 43).select(table.bucket()).first()
    scanned_ids = column(
        table.changes(within={"id": [(42, 42)]}, buckets=bucket), "id", "id"
    )
    assert (
        42 in scanned_ids
        and len(scanned_ids) < 40
        and column(table.read(), "id", "id") == list(range(90))
    )

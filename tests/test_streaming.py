"""Tests for streaming jobs with late data, new input files, restarts and replayed micro-batches."""

import shutil
from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.cases import parametrize_jobs
from tests.comparison import assert_same_rows
from tests.rows import START, column, make_points_df
from tidegauge.model import POINT_SCHEMA
from tidegauge.plans.catalog import JOBS
from tidegauge.sinks.stored_tables import MicroBatchSink, MergeOnReadTable
from tidegauge.streaming.alerts import IncidentTracker, RollingAlerts
from tidegauge.streaming.ingest import replay_stream

# Maps each job to its source table and the column that defines arrival order.
STREAM_SOURCES = {
    "stream_frame_ingest": ("frame_responses", "fetched_at"),
    "stream_latest_sample": ("raw_samples", "received_at"),
    "stream_counter_rate": ("raw_samples", "received_at"),
    "stream_resample_sum": ("metric_points", "point_id"),
    "stream_rolling_zscore": ("metric_points", "point_id"),
    "stream_anomaly_intervals": ("metric_points", "point_id"),
    "stream_forest_scoring": ("metric_points", "point_id"),
}


def crash_after_one_write(patch) -> None:
    """Fail a micro-batch after its first sink write, before the remaining writes and the checkpoint commit."""
    call_counter = count()

    def make_failing_append(append):
        def append_and_fail(*args):
            if next(call_counter) == 0:
                append(*args)
            raise OSError("stopped for the test")

        return append_and_fail

    for sink in (MicroBatchSink, MergeOnReadTable):
        patch.setattr(sink, "append", make_failing_append(sink.append))


def make_input_stream(points_df, base_dir):
    points_df.write.parquet(f"{base_dir}/input")
    return points_df.sparkSession.readStream.schema(points_df.schema).parquet(
        f"{base_dir}/input"
    )


@parametrize_jobs(list(STREAM_SOURCES), "odd")
def test_new_file_is_processed_exactly_once_after_crash(
    unmarked, run, job, tmp_path, monkeypatch
):
    table_name, arrival_col = STREAM_SOURCES[job]
    table = pq.read_table(f"{run.data_dir}/{table_name}.parquet").sort_by(arrival_col)
    input_dir = tmp_path / f"{table_name}.parquet"
    input_dir.mkdir()
    shutil.copy(f"{run.data_dir}/series_labels.parquet", tmp_path)
    for artifact in {"bands", "model"} & {path.name for path in run.output.iterdir()}:
        shutil.copytree(run.output / artifact, tmp_path / "out" / artifact)

    def run_job():
        return JOBS[job](
            unmarked, str(tmp_path), f"{tmp_path}/out", batches=1
        ).toArrow()

    pq.write_table(table[: len(table) // 3], input_dir / "first.parquet")
    assert run_job().to_pylist() != run.table.to_pylist()
    pq.write_table(table[len(table) // 3 :], input_dir / "second.parquet")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after_one_write(patch)
        run_job()
    for _ in range(2):
        assert_same_rows(run_job(), run.table)


def test_rolling_alerts_continue_when_series_exceeds_task_size_limit(
    spark, cramped, tmp_path
):
    values = [1, 2] * 5 + [50] + [1, 2] * 15 + [-50]
    for session, batch_filter in ((spark, "point_id < 7"), (cramped, "point_id >= 7")):
        make_points_df(session, values).where(batch_filter).write.parquet(
            f"{tmp_path}/input", mode="append"
        )
        job = RollingAlerts(session, str(tmp_path))
        reader = session.readStream.schema(POINT_SCHEMA)
        replay_stream(
            reader.parquet(f"{tmp_path}/input"),
            F.col("point_id"),
            job.writer,
            f"{tmp_path}/stream",
            batches=1,
        )
    assert column(job.read(), "value") == [50, -50]
    assert column(job.read(), "window_mean") == [1.5, 1.5]


def test_late_violation_merges_two_intervals(spark, tmp_path):
    minutes = [0, 5, 10, 30, 2.5, 60, 60, 60]
    rows = [
        (
            point_id,
            "m",
            0,
            START + timedelta(minutes=minute),
            9.0 if minute < 20 else 0.0,
        )
        for point_id, minute in enumerate(minutes)
    ]
    bands_df = spark.createDataFrame(
        [("m", 0, 0.0, 1.0)], "metric string, series_id long, mean double, sd double"
    )
    job = IncidentTracker(spark, f"{tmp_path}/incidents", bands_df)
    stream_df = make_input_stream(spark.createDataFrame(rows, POINT_SCHEMA), tmp_path)
    replay_args = stream_df, F.col("point_id"), job.writer, f"{tmp_path}/stream", 2
    replay_stream(*replay_args, stop_after=1)
    assert column(job.read(), "points", "start_ts") == [1, 1, 1]
    replay_stream(*replay_args)
    assert column(job.read(), "points", "start_ts") == [3, 1]

"""Jobs that replay a stored table through a streaming query, and return the query's stored output.

The table is replayed in ``batches`` micro-batches, and the query restarts from its checkpoint between
them. Rerunning a job with the same ``output_dir`` resumes from the checkpoint, and processes any files
added to the table since the last run.

A streaming file source accepts a directory or a glob, but not a single file path. Each table is therefore
read with a glob, such as ``[m]etric_points.parquet``, which matches either a file or a directory.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.core.files import read_or_compute
from tidegauge.core.persistence import load_committed, save_once
from tidegauge.core.workspace import resolve_output_dir
from tidegauge.detectors.forest import IsolationForest
from tidegauge.detectors.statistical import fit_bands
from tidegauge.functions import Instant, bucket_start, timestamp_literal, is_finite
from tidegauge.model import POINT_COLUMNS
from tidegauge.plans import defaults
from tidegauge.session import configure
from tidegauge.sources.tables import (
    FRAME_RESPONSES_SCHEMA,
    METRIC_POINTS_SCHEMA,
    RAW_SAMPLES_SCHEMA,
    SERIES_LABELS_SCHEMA,
)
from tidegauge.streaming.alerts import ForestScorer, IncidentTracker, RollingAlerts
from tidegauge.streaming.ingest import (
    CounterRates,
    FrameIngest,
    LatestSamples,
    ServiceSums,
    replay_stream,
)


def stream_frame_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Flatten incoming rate query responses into a points table exactly once, and return hourly aggregates."""
    configure(spark, data_dir)
    out_dir = resolve_output_dir(spark, output_dir)
    job = FrameIngest(spark, out_dir)
    responses = spark.readStream.schema(FRAME_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/[f]rame_responses.parquet"
    )
    replay_stream(
        responses, F.unix_millis("fetched_at"), job.writer, f"{out_dir}/stream", batches
    )
    by_hour = job.read().groupBy(
        "datasource_uid",
        "metric",
        bucket_start("ts", timedelta(hours=1)).alias("hour_ts"),
    )
    return by_hour.agg(
        F.count("*").alias("points"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.count_distinct("response_id").alias("responses"),
        F.sum("value").alias("value_sum"),
    )


def stream_latest_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Maintain a table of the latest value per series, handling late and duplicate samples."""
    configure(spark, data_dir)
    out_dir = resolve_output_dir(spark, output_dir)
    series_index = (
        spark.read.schema(SERIES_LABELS_SCHEMA)
        .parquet(f"{data_dir}/series_labels.parquet")
        .withColumn("labels", F.map_from_entries("labels"))
    )
    job = LatestSamples(spark, f"{out_dir}/latest", series_index)
    samples = spark.readStream.schema(RAW_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/[r]aw_samples.parquet"
    )
    replay_stream(
        samples, F.unix_millis("received_at"), job.writer, f"{out_dir}/stream", batches
    )
    return job.read()


def stream_resample_sum(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Maintain five-minute sums per metric and service, including late-arriving points."""
    configure(spark, data_dir)
    out_dir = resolve_output_dir(spark, output_dir)
    job = ServiceSums(spark, f"{out_dir}/sums")
    point_stream = (
        spark.readStream.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/[m]etric_points.parquet")
        .select(*POINT_COLUMNS, "service_name")
    )
    replay_stream(
        point_stream, F.col("point_id"), job.writer, f"{out_dir}/stream", batches
    )
    return job.read()


def stream_counter_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Maintain counter rates at one-minute steps, correcting them when late samples or duplicate writes arrive."""
    configure(spark, data_dir)
    out_dir = resolve_output_dir(spark, output_dir)
    job = CounterRates(spark, out_dir)
    samples = spark.readStream.schema(RAW_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/[r]aw_samples.parquet"
    )
    replay_stream(
        samples, F.unix_millis("received_at"), job.writer, f"{out_dir}/stream", batches
    )
    return job.read()


def stream_rolling_zscore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Raise alerts on incoming points, using a rolling z-score over the previous ten points in each series."""
    configure(spark, data_dir)
    out_dir = resolve_output_dir(spark, output_dir)
    job = RollingAlerts(spark, out_dir)
    point_stream = (
        spark.readStream.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/[m]etric_points.parquet")
        .select(*POINT_COLUMNS)
    )
    replay_stream(
        point_stream, F.col("point_id"), job.writer, f"{out_dir}/stream", batches
    )
    return job.read()


def stream_anomaly_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Fit and save each series' band, then merge incoming points outside the band into incident intervals."""
    configure(spark, data_dir)
    out_dir = resolve_output_dir(spark, output_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    bands = fit_bands(points)
    job = IncidentTracker(
        spark,
        out_dir,
        read_or_compute(spark, f"{out_dir}/bands", bands.schema, lambda: bands),
    )
    point_stream = (
        spark.readStream.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/[m]etric_points.parquet")
        .select(*POINT_COLUMNS)
    )
    replay_stream(
        point_stream, F.col("point_id"), job.writer, f"{out_dir}/stream", batches
    )
    return job.read()


def stream_forest_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    history_end: Instant = defaults.HISTORY_END,
) -> DataFrame:
    """Fit and save isolation forests on the points before ``history_end``, then score later points as they arrive."""
    configure(spark, data_dir)
    out_dir = resolve_output_dir(spark, output_dir)
    is_train = F.col("ts") < timestamp_literal(history_end)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    save_once(
        spark, f"{out_dir}/model", lambda: IsolationForest().fit(points.where(is_train))
    )
    job = ForestScorer(
        spark, f"{out_dir}/verdicts", load_committed(spark, f"{out_dir}/model")
    )
    point_stream = (
        spark.readStream.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/[m]etric_points.parquet")
        .select(*POINT_COLUMNS)
    )
    replay_stream(
        point_stream.where(~is_train),
        F.col("point_id"),
        job.writer,
        f"{out_dir}/stream",
        batches,
    )
    return job.read()

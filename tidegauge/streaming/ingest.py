"""Streaming ingestion jobs and utilities for replaying stored tables through them."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidegauge.core.files import Folder
from tidegauge.core.lookups import Lookup
from tidegauge.core.workspace import run_concurrently
from tidegauge.functions import bucket_start, is_finite
from tidegauge.operators.cleaning import (
    bucket_sums,
    deduplicate_samples,
    newest_per_key,
)
from tidegauge.operators.selection import Steps, rate
from tidegauge.sinks.stored_tables import MicroBatchSink, MergeOnReadTable
from tidegauge.sources.json_formats import (
    FRAME_STATUS_FORMAT,
    get_failed_responses,
    flatten_frames,
)
from tidegauge.sources.tables import SCHEMAS

# Streaming jobs that incrementally maintain tables of points, latest values, sums and rates.
#
# Each job exposes two methods: ``writer`` turns a stream into a ``DataStreamWriter``, and ``read`` returns the
# stored results. There are no watermarks, so late data is never dropped. Writes are idempotent, so a batch
# that is redelivered after a restart has no effect.


@dataclass(frozen=True)
class FrameIngest:
    """Flattens rate responses into a points table partitioned by metric, and quarantines failed responses."""

    spark: SparkSession
    path: str

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        """Return a stream writer that ingests frame responses."""

        def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
            run_concurrently(
                self.spark,
                lambda: self._points().append(flatten_frames(batch_df), batch_id),
                lambda: self._rejects().append(
                    get_failed_responses(batch_df, FRAME_STATUS_FORMAT), batch_id
                ),
            )

        return responses.writeStream.foreachBatch(ingest_batch)

    def read(self) -> DataFrame:
        """Return the stored points."""
        return self._points().read()

    def read_rejects(self) -> DataFrame:
        """Return the failed and malformed responses, with the rejection reason in ``verdict``."""
        return self._rejects().read()

    def _points(self) -> MicroBatchSink:
        schema = "datasource_uid string, metric string, response_id long, labels string, ts timestamp_ltz, value double"
        return MicroBatchSink(self.spark, f"{self.path}/points", schema, ["metric"])

    def _rejects(self) -> MicroBatchSink:
        return MicroBatchSink(
            self.spark,
            f"{self.path}/rejects",
            f"{SCHEMAS['frame_responses']}, verdict string",
        )


@dataclass(frozen=True)
class LatestSamples:
    """Maintains the latest finite sample of each series, enriched with its metric from ``series``."""

    spark: SparkSession
    path: str
    series: DataFrame

    def writer(self, samples: DataFrame) -> DataStreamWriter:
        """Return a stream writer that upserts the latest raw sample of each series."""
        metric_lookup = Lookup(
            self.series.select("series_ref", "metric"), ["series_ref"]
        )

        def upsert(batch_df: DataFrame, batch_id: int) -> None:
            table = self._table()
            table.append(metric_lookup.attach_to(table.merge(batch_df)), batch_id)

        finite_samples = samples.where(is_finite("value")).select(
            "series_ref", "sample_id", "ts", "value"
        )
        return finite_samples.writeStream.foreachBatch(upsert)

    def read(self) -> DataFrame:
        """Return the latest sample of each series."""
        return self._table().read()

    def _table(self) -> MergeOnReadTable:
        schema = "series_ref long, metric string, sample_id long, ts timestamp_ltz, value double"
        merge_fn = partial(
            newest_per_key, keys=["series_ref"], newest_by=["ts", "sample_id"]
        )
        return MergeOnReadTable(self.spark, self.path, schema, merge_fn, ["series_ref"])


@dataclass(frozen=True)
class ServiceSums:
    """Maintains the sum of finite values per metric, service and time bucket. Each batch appends partial sums."""

    spark: SparkSession
    path: str
    every: timedelta = timedelta(minutes=5)

    def writer(self, points: DataFrame) -> DataStreamWriter:
        """Return a stream writer that aggregates metric points into partial sums."""

        def append_partial_sums(batch_df: DataFrame, batch_id: int) -> None:
            self._table().append(
                bucket_sums(batch_df, self.every, ["metric", "service_name"]), batch_id
            )

        finite_points = points.where(is_finite("value")).select(
            "metric", "service_name", "ts", "value"
        )
        return finite_points.fillna("", ["service_name"]).writeStream.foreachBatch(
            append_partial_sums
        )

    def read(self) -> DataFrame:
        """Return one row per metric, service and non-empty time bucket."""
        return self._table().read()

    def _table(self) -> MergeOnReadTable:
        def merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
            return partial_sums.groupBy("metric", "service_name", "ts").agg(
                F.sum("total").alias("total"), F.sum("points").alias("points")
            )

        schema = "metric string, service_name string, ts timestamp_ltz, total double, points long"
        return MergeOnReadTable(
            self.spark, self.path, schema, merge_partial_sums, ["ts"]
        )


@dataclass(frozen=True)
class CounterRates:
    """Maintains each counter's rate over tumbling windows.

    A late sample can reveal a counter reset between two earlier samples, so per-window aggregates are not enough.
    Raw samples are stored instead, sorted by window, and each batch recomputes only the affected windows.
    """

    spark: SparkSession
    path: str
    window: timedelta = timedelta(minutes=1)

    def writer(self, samples: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates counter rates from raw samples."""
        window_end = bucket_start(
            F.col("ts") + (self.window - timedelta(microseconds=1)), self.window
        )
        finite_samples = samples.where(is_finite("value")).withColumn(
            "window_end", window_end
        )
        return finite_samples.withColumn(
            "hour", F.floor(F.unix_seconds("window_end") / 3600)
        ).writeStream.foreachBatch(self._update)

    def read(self) -> DataFrame:
        """Return one row per series and window with at least two samples."""
        return self._rates().read().drop("version")

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        join_keys = ["series_ref", "window_end"]
        _, affected_windows = run_concurrently(
            self.spark,
            lambda: self._samples().append(batch_df, batch_id),
            lambda: Lookup(
                batch_df.select(*join_keys, "hour").distinct(),
                join_keys,
                hours=F.collect_set("hour"),
            ),
        )
        hours = affected_windows.measured["hours"]
        segments = self._samples().changes(
            within={"hour": [(hour, hour) for hour in hours]}
        )
        samples = segments.where(F.col("hour").isin(hours))
        rates = rate(
            deduplicate_samples(affected_windows.attach_to(samples, "semi")),
            Steps(self.window),
            self.window,
        )
        self._rates().append(
            rates.withColumn("version", F.lit(batch_id).cast("long")), batch_id
        )

    def _samples(self) -> MergeOnReadTable:
        schema = "sample_id long, series_ref long, ts timestamp_ltz, value double, window_end timestamp_ltz, hour long"
        return MergeOnReadTable(
            self.spark,
            f"{self.path}/samples",
            schema,
            lambda samples: samples,
            ["hour", "series_ref"],
        )

    def _rates(self) -> MergeOnReadTable:
        schema = (
            "series_ref long, ts timestamp_ltz, samples int, rate double, version long"
        )
        merge_fn = partial(
            newest_per_key, keys=["series_ref", "ts"], newest_by=["version"]
        )
        return MergeOnReadTable(
            self.spark, f"{self.path}/rates", schema, merge_fn, ["ts"]
        )


# Replay a stored table's files through a streaming job in arrival order, for backfills and incremental updates.

# Builds a writer from a stream. The caller sets the trigger and checkpoint location.
StreamJob = Callable[[DataFrame], DataStreamWriter]


def replay_stream(
    file_stream: DataFrame,
    arrival_order: Column,
    job: StreamJob,
    work_dir: str,
    batches: int = 3,
    stop_after: int | None = None,
) -> None:
    """Replay new rows of ``file_stream`` in ``batches`` micro-batches, by ascending numeric ``arrival_order``.

    A checkpoint in ``work_dir`` tracks the source files, so each is split into batches only once across
    calls. The job stops after every batch and restarts from its own checkpoint. A replay that was
    interrupted, or limited to ``stop_after`` batches, resumes on the next call.
    """
    spark = file_stream.sparkSession
    staging_dir = Folder(spark, f"{work_dir}/waiting")
    input_dir = Folder(spark, f"{work_dir}/inbox")

    def stage_batches(source_df: DataFrame, source_batch_id: int) -> None:
        writer = _assign_batches(source_df, arrival_order, batches).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("batch").parquet(
            f"{staging_dir.path}/{source_batch_id:09}", mode="overwrite"
        )

    _run_available_now(
        file_stream.writeStream.foreachBatch(stage_batches), f"{work_dir}/seen"
    )

    input_dir.create()
    writer = job(
        spark.readStream.schema(file_stream.schema)
        .option("recursiveFileLookup", "true")
        .parquet(input_dir.path)
    )
    if input_dir.names():
        _run_available_now(writer, f"{work_dir}/progress")
    pending = [
        (source_batch, batch)
        for source_batch in staging_dir.names()
        for batch in staging_dir.child(source_batch).names()
    ]
    for source_batch, batch in pending[:stop_after]:
        staging_dir.child(source_batch).child(batch).move_into(
            input_dir.child(source_batch)
        )
        _run_available_now(writer, f"{work_dir}/progress")


def _run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()


def _assign_batches(df: DataFrame, arrival_order: Column, batches: int) -> DataFrame:
    """Add a ``batch`` column of zero-padded strings that sort in arrival order."""
    arrival_df = df.withColumn("_arrival", arrival_order.cast("double"))
    quantiles = arrival_df.approxQuantile(
        "_arrival", [i / batches for i in range(batches)], 0.1 / batches
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(set(quantiles)), math.inf],
        inputCol="_arrival",
        outputCol="batch",
    )
    return bucketizer.transform(arrival_df).select(
        *df.columns,
        F.lpad(F.col("batch").cast("int").cast("string"), 9, "0").alias("batch"),
    )

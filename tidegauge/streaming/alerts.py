"""Streaming alert jobs based on fitted models or rolling per-series statistics."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidegauge.core.lookups import Lookup
from tidegauge.core.sequences import build_sequences
from tidegauge.core.workspace import run_concurrently
from tidegauge.detectors.forest import ForestModel
from tidegauge.detectors.statistical import band_violations, merge_incidents
from tidegauge.detectors.temporal import rolling_zscore
from tidegauge.functions import is_finite
from tidegauge.model import POINT_COLUMNS, POINT_SCHEMA, SERIES_KEY
from tidegauge.sinks.stored_tables import MicroBatchSink, MergeOnReadTable

# Streaming jobs that score incoming points against fitted models. Each job exposes ``writer`` and ``read``.


@dataclass(frozen=True)
class IncidentTracker:
    """Checks points against fitted ``bands`` and merges the violations into incident intervals.

    Each micro-batch appends its own intervals, and the table merges adjacent ones on read. A late-arriving
    violation can therefore extend or combine existing intervals, and the merged interval replaces them.
    """

    spark: SparkSession
    path: str
    bands: DataFrame
    threshold: float = 3.0
    gap: timedelta = timedelta(minutes=5)

    def writer(self, points: DataFrame) -> DataStreamWriter:
        """Return a stream writer that records incident intervals from metric points."""
        bands_lookup = Lookup(self.bands, SERIES_KEY)

        def append_incidents(batch_df: DataFrame, batch_id: int) -> None:
            violations = band_violations(
                batch_df, bands_lookup, self.threshold
            ).withColumns(
                {
                    "start_ts": F.col("ts"),
                    "end_ts": F.col("ts"),
                    "points": F.lit(1).cast("long"),
                }
            )
            self._intervals().append(merge_incidents(violations, self.gap), batch_id)

        return (
            points.where(is_finite("value"))
            .select(*POINT_COLUMNS)
            .writeStream.foreachBatch(append_incidents)
        )

    def read(self) -> DataFrame:
        """Return one row per incident interval."""
        return self._intervals().read()

    def _intervals(self) -> MergeOnReadTable:
        schema = """metric string, series_id long, start_ts timestamp_ltz, end_ts timestamp_ltz, points long,
                    score double"""
        merge_fn = partial(merge_incidents, gap=self.gap, by=["metric", "series_id"])
        return MergeOnReadTable(self.spark, f"{self.path}/intervals", schema, merge_fn)


@dataclass(frozen=True)
class ForestScorer:
    """Scores each finite point with a fitted forest model. The stream never updates the model."""

    spark: SparkSession
    path: str
    model: ForestModel

    def writer(self, points: DataFrame) -> DataStreamWriter:
        """Return a stream writer that scores metric points and stores the results."""
        return points.where(is_finite("value")).writeStream.foreachBatch(self._append)

    def read(self) -> DataFrame:
        """Return all points scored so far."""
        return self._log().read()

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        self._log().append(self.model.transform(batch_df), batch_id)

    def _log(self) -> MicroBatchSink:
        return MicroBatchSink(
            self.spark,
            self.path,
            f"{POINT_SCHEMA}, score double, threshold double, is_anomaly boolean",
        )


# Rolling z-score alerts: compare each point with the preceding points of its series, in sample standard deviations.


@dataclass(frozen=True)
class RollingAlerts:
    """Scores each micro-batch with the batch operators, after prepending the stored window of each series in it.

    This works even when a single series fills the whole batch. Within a batch, points are processed in
    ``point_id`` order. A point that is not newer than every accepted point of its series is dropped, so alerts
    are never retracted. Window state is bucketed by series, and a batch reads only the buckets it needs.
    """

    spark: SparkSession
    path: str
    window: int = 10
    threshold: float = 3.0

    def writer(self, points: DataFrame) -> DataStreamWriter:
        """Return a stream writer that records rolling z-score alerts for metric points."""
        return (
            points.where(is_finite("value"))
            .select(*POINT_COLUMNS)
            .writeStream.foreachBatch(self._advance)
        )

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._alerts().read()

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        max_series_length = F.coalesce(F.max("count"), F.lit(0))
        buckets = F.collect_set(self._recent().bucket())
        batch_series = Lookup(
            batch_df.groupBy(*SERIES_KEY).count(),
            SERIES_KEY,
            longest=max_series_length,
            buckets=buckets,
        )
        stored_points = self._recent().changes(
            before=batch_id, buckets=batch_series.measured["buckets"]
        )
        history = self._last_windows(batch_series.attach_to(stored_points, "semi"))
        points = batch_df.withColumn("is_new", F.lit(True)).unionByName(
            history.withColumn("is_new", F.lit(False))
        )
        points = points.withColumn(
            "turn",
            F.when(F.col("is_new"), F.col("point_id")).otherwise(F.unix_micros("ts")),
        )
        sequences = build_sequences(
            points,
            SERIES_KEY,
            ["is_new", "turn"],
            batch_series.measured["longest"] + self.window,
        )

        accepted = sequences.with_highest_before("latest", "ts").where(
            F.col("latest").isNull() | (F.col("ts") > F.col("latest"))
        )
        scored = rolling_zscore(accepted, self.window, self.threshold).with_columns(
            score=F.col("prior_score"),
            is_recent=F.col("pos") >= F.col("length") - self.window,
        )
        output_df = scored.rows.where(
            F.col("is_new") & (F.col("is_anomaly") | F.col("is_recent"))
        ).checkpoint()
        run_concurrently(
            self.spark,
            lambda: self._alerts().append(
                output_df.where(F.col("is_anomaly")), batch_id
            ),
            lambda: self._recent().append(
                output_df.where(F.col("is_recent")), batch_id
            ),
        )

    def _last_windows(self, points: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*SERIES_KEY).orderBy(F.desc("ts"))
        )
        return (
            points.withColumn("_age", recency_rank)
            .where(F.col("_age") <= self.window)
            .drop("_age")
        )

    def _recent(self) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.spark,
            f"{self.path}/recent",
            POINT_SCHEMA,
            self._last_windows,
            SERIES_KEY,
            SERIES_KEY,
        )

    def _alerts(self) -> MicroBatchSink:
        schema = f"{POINT_SCHEMA}, window_mean double, window_sd double, score double"
        return MicroBatchSink(self.spark, f"{self.path}/alerts", schema)

"""Jobs for statistical and time series anomaly detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tidegauge.core.files import TIMESTAMP_OPTIONS
from tidegauge.core.lookups import Lookup
from tidegauge.core.sequences import build_sequences
from tidegauge.core.workspace import run_concurrently, resolve_output_dir
from tidegauge.detectors import evaluation, shifts, statistical, temporal
from tidegauge.functions import bucket_start, finite_or_null, is_finite
from tidegauge.model import (
    LABELS,
    METRIC_KEY,
    POINT_COLUMNS,
    SERIES_KEY,
    TOLERANCE,
    PerMetric,
)
from tidegauge.operators import reports
from tidegauge.operators.cleaning import (
    clean,
    first_per_timestamp,
    last_per_second,
    resample_sum,
)
from tidegauge.plans import defaults
from tidegauge.session import configure
from tidegauge.sources.dashboards import extract_runnable_targets
from tidegauge.sources.tables import (
    DASHBOARD_DOCS_SCHEMA,
    EVENTS_SCHEMA,
    METRIC_POINTS_SCHEMA,
)

BOUND_COLUMNS = ("lower_bound", "upper_bound")
SERVICE_KEY = ("metric", "service_name")


def zscore_anomalies(
    spark: SparkSession,
    data_dir: str,
    threshold: float | PerMetric = defaults.ZSCORE_THRESHOLD,
) -> DataFrame:
    """Flag points more than ``threshold`` standard deviations from their metric's mean."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .withColumn("value", finite_or_null("value"))
    )
    return statistical.zscore(points, threshold)


def iqr_anomalies(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Return the points outside their metric's interquartile range (IQR) bounds, with their labels."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS, *LABELS)
        .where(is_finite("value"))
    )
    scored = statistical.iqr(points, k)
    return reports.anomalies(scored).select(*POINT_COLUMNS, *BOUND_COLUMNS, *LABELS)


def approx_outlier_bounds(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate IQR bounds per metric and service from approximate quantiles, and count the outliers."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(
            *POINT_COLUMNS, F.coalesce("service_name", F.lit("")).alias("service_name")
        )
        .where(is_finite("value"))
    )
    scored = statistical.iqr(points, by=SERVICE_KEY, rank_error=rank_error)
    counts = reports.anomaly_counts(scored, [*SERVICE_KEY, "q1", "q3", *BOUND_COLUMNS])
    return counts.select(
        *SERVICE_KEY, "points", "q1", "q3", *BOUND_COLUMNS, "anomalies"
    )


def sigma_band_anomalies(
    spark: SparkSession,
    data_dir: str,
    k: float | PerMetric = defaults.BAND_DEVIATIONS,
    low: float | None = None,
    high: float | None = None,
) -> DataFrame:
    """Clean and validate each series, then flag points outside its ``k``-sigma band or outside fixed bounds."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .withColumn("value", finite_or_null("value"))
    )
    series = build_sequences(points, SERIES_KEY, ["ts", "point_id"])
    cleaned_series = clean(series)
    valid_series = first_per_timestamp(
        cleaned_series.groups_where(F.col("value").isNotNull())
    )
    return statistical.sigma_band(valid_series, k, low, high).rows.select(
        *POINT_COLUMNS, *BOUND_COLUMNS, "is_anomaly"
    )


def rolling_zscore_anomalies(
    spark: SparkSession,
    data_dir: str,
    window: int | PerMetric = defaults.ROLLING_WINDOW,
    threshold: float = 3.0,
) -> DataFrame:
    """Flag anomalies by their z-score over a rolling window within each series."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    series = first_per_timestamp(points)
    scored = temporal.rolling_zscore(series, window, threshold)
    return scored.rows.select(*POINT_COLUMNS, "score", "prior_score", "is_anomaly")


def seasonal_residual_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: int = defaults.RESIDUAL_PERIOD,
    threshold: float = 2.5,
) -> DataFrame:
    """Flag points with a large seasonal decomposition residual. The result is also written to ``scored`` as CSV."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    series = first_per_timestamp(points)
    scored = temporal.seasonal_residual(series, period, threshold)
    result = scored.rows.select(
        *POINT_COLUMNS, "trend", "seasonal", "residual", "score", "is_anomaly"
    ).checkpoint()
    result.write.options(**TIMESTAMP_OPTIONS).csv(
        f"{resolve_output_dir(spark, output_dir)}/scored",
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return result


def bitmap_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each point by the distance between the time series bitmaps of its lagging and leading windows."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    series = last_per_second(points)
    return temporal.bitmap_score(series).rows.select(*POINT_COLUMNS, "symbol", "score")


def ema_derivative_scores(
    spark: SparkSession, data_dir: str, alpha: float = 0.2
) -> DataFrame:
    """Score each point by its deviation from the exponential moving averages of its series' level and slope."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    series = last_per_second(points)
    scored = temporal.ema_derivative_score(series, alpha)
    return scored.rows.select(*POINT_COLUMNS, "level_score", "slope_score", "score")


def anomaly_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Detect anomaly intervals in each series. Metrics without any are written to ``quiet_metrics``."""
    configure(spark, data_dir)
    raw_points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
    )
    series = last_per_second(raw_points.where(is_finite("value")))
    intervals = temporal.anomaly_intervals(series, threshold).checkpoint()
    anomaly_free_metrics = (
        raw_points.select("metric")
        .distinct()
        .subtract(intervals.select("metric").distinct())
    )
    anomaly_free_metrics.write.parquet(
        f"{resolve_output_dir(spark, output_dir)}/quiet_metrics", mode="overwrite"
    )
    return intervals.select(
        "metric", "series_id", "start_ts", "end_ts", "points", "score", "scorer"
    )


def annotate_intervals(
    spark: SparkSession, data_dir: str, threshold: float | None = None
) -> DataFrame:
    """Join anomaly intervals to the raw points, adding each interval's chart label position."""
    configure(spark, data_dir)
    raw_points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
    )
    series = last_per_second(raw_points.where(is_finite("value")))
    intervals = temporal.anomaly_intervals(series, threshold)
    annotated = reports.annotate_intervals(
        raw_points.withColumn("value", finite_or_null("value")), intervals
    )
    return annotated.select(
        *POINT_COLUMNS, "start_ts", "end_ts", "mid_ts", "score", "label_height"
    )


def hourly_event_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Return the anomalous hourly totals for each event type, based on their z-scores."""
    configure(spark, data_dir)
    samples = (
        spark.read.schema(EVENTS_SCHEMA)
        .parquet(f"{data_dir}/events.parquet")
        .select(F.col("event_type").alias("metric"), "ts", "value")
    )
    hourly_totals = resample_sum(
        samples.dropna(subset=["metric", "ts"]), timedelta(hours=1)
    )
    scored = statistical.zscore(
        hourly_totals.select(
            "metric", "ts", F.col("total").alias("value")
        ).checkpoint(),
        threshold,
    )
    return reports.anomalies(scored).drop("is_anomaly")


def route_latency_anomalies(
    spark: SparkSession, data_dir: str, minutes: int = 5
) -> DataFrame:
    """Compute each route's mean latency per time bucket from the duration rates, and flag IQR outliers."""
    configure(spark, data_dir)
    route_key = ["service_name", "http_route"]
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS, "span_kind", *route_key)
        .where(is_finite("value"))
        .where(
            F.col("metric").isin(defaults.DURATION_SUM, defaults.DURATION_COUNT)
            & (F.col("span_kind") == defaults.SERVER_SPAN)
            & F.col("service_name").isNotNull()
            & F.col("http_route").isNotNull()
        )
    )
    buckets = points.groupBy(
        *route_key, bucket_start("ts", timedelta(minutes=minutes)).alias("ts")
    ).agg(
        F.avg(F.when(F.col("metric") == defaults.DURATION_SUM, F.col("value"))).alias(
            "duration"
        ),
        F.avg(F.when(F.col("metric") == defaults.DURATION_COUNT, F.col("value"))).alias(
            "calls"
        ),
    )
    valid_buckets = buckets.where(F.col("duration").isNotNull() & (F.col("calls") > 0))
    latencies = valid_buckets.select(
        *route_key, "ts", (F.col("duration") / F.col("calls")).alias("mean_ms")
    )
    scored = statistical.iqr(
        latencies.checkpoint(), by=route_key, column="mean_ms", tolerance=TOLERANCE
    )
    return scored.select(*latencies.columns, *BOUND_COLUMNS, "is_anomaly")


def service_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points flagged by each, any and all of the IQR, seasonal and rolling detectors per metric and service."""
    configure(spark, data_dir)
    service_column = F.coalesce("service_name", F.lit("")).alias("service_name")
    raw_points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS, service_column)
    )
    points = raw_points.withColumn("value", finite_or_null("value"))
    iqr_bounds = Lookup(statistical.interquartile_fences(points), METRIC_KEY)

    def flag_and_group_by_service(df: DataFrame) -> GroupedData:
        return (
            iqr_bounds.attach_to(df)
            .withColumn("fenced", statistical.is_out_of_bounds("value", *BOUND_COLUMNS))
            .groupBy(*SERVICE_KEY)
        )

    series = first_per_timestamp(raw_points.where(is_finite("value")))
    seasonal_scores = temporal.seasonal_residual(series, defaults.RESIDUAL_PERIOD)
    rolling_scores = temporal.rolling_zscore(
        seasonal_scores.with_columns(seasonal=F.col("is_anomaly")).drop("score"),
        defaults.ROLLING_WINDOW,
    )
    temporal_anomalies = rolling_scores.with_columns(
        rolling=F.col("is_anomaly")
    ).rows.where(F.col("seasonal") | F.col("rolling"))

    # The IQR check only needs the value, so aggregate both DataFrames separately to avoid a point-level join.
    iqr_counts = flag_and_group_by_service(points).agg(
        F.count("*").alias("points"), F.count_if("fenced").alias("iqr_count")
    )
    temporal_counts = flag_and_group_by_service(temporal_anomalies).agg(
        F.count_if("seasonal").alias("seasonal_count"),
        F.count_if("rolling").alias("rolling_count"),
        F.count_if(~F.col("fenced")).alias("inside_fences"),
        F.count_if(F.col("fenced") & F.col("seasonal") & F.col("rolling")).alias(
            "all_count"
        ),
    )
    counts = iqr_counts.join(temporal_counts, list(SERVICE_KEY), "left").fillna(0)
    return counts.select(
        *SERVICE_KEY,
        "points",
        "iqr_count",
        "seasonal_count",
        "rolling_count",
        (F.col("iqr_count") + F.col("inside_fences")).alias("any_count"),
        "all_count",
    )


def panel_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IQR outliers in the metrics that each dashboard panel displays."""
    configure(spark, data_dir)
    dashboard_docs = spark.read.schema(DASHBOARD_DOCS_SCHEMA).parquet(
        f"{data_dir}/dashboard_docs.parquet"
    )
    targets = extract_runnable_targets(dashboard_docs)
    panel_metrics = targets.select(
        "dashboard_id", "panel_pos", "datasource_uid", "prefix"
    ).distinct()
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS, "datasource_uid")
        .where(is_finite("value"))
    )
    scored = statistical.iqr(points)
    counts = scored.groupBy("datasource_uid", F.col("metric").alias("prefix")).agg(
        F.count("*").alias("points"),
        F.count_if("is_anomaly").alias("anomalies"),
        F.max(F.when(F.col("is_anomaly"), F.col("ts"))).alias("last_anomaly_ts"),
    )
    panel_counts = panel_metrics.join(
        counts, ["datasource_uid", "prefix"], "left"
    ).fillna(0, ["points", "anomalies"])
    return panel_counts.select(
        *panel_metrics.columns, "points", "anomalies", "last_anomaly_ts"
    )


def detector_spike_recall(
    spark: SparkSession, data_dir: str, every: int = 97, deviations: float = 5.0
) -> DataFrame:
    """Inject synthetic spikes into a copy of each series, and report six detectors' recall and other flags per metric.

    Each detector uses the name and default settings of its corresponding job.
    """
    configure(spark, data_dir)
    finite_points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    series_with_spikes = evaluation.inject_spikes(
        first_per_timestamp(finite_points), every, deviations
    )
    points = series_with_spikes.rows.select(*POINT_COLUMNS, "is_planted").checkpoint()
    series = build_sequences(points, SERIES_KEY, ["ts"], series_with_spikes.longest)

    def flag_points_in_intervals() -> DataFrame:
        intervals = temporal.anomaly_intervals(last_per_second(points))
        return reports.annotate_intervals(points, intervals).withColumn(
            "is_anomaly", F.lit(True)
        )

    detectors = {
        "zscore_anomalies": lambda: statistical.zscore(
            points, defaults.ZSCORE_THRESHOLD
        ),
        "iqr_anomalies": lambda: statistical.iqr(points),
        "sigma_band_anomalies": lambda: statistical.sigma_band(
            series, defaults.BAND_DEVIATIONS
        ).rows,
        "seasonal_residual_anomalies": lambda: temporal.seasonal_residual(
            series, defaults.RESIDUAL_PERIOD
        ).rows,
        "rolling_zscore_anomalies": lambda: temporal.rolling_zscore(
            series, defaults.ROLLING_WINDOW
        ).rows,
        "anomaly_intervals": flag_points_in_intervals,
    }
    detector_results = run_concurrently(spark, *detectors.values())
    return evaluation.recall_report(
        points, dict(zip(detectors, map(reports.anomalies, detector_results)))
    )


def level_shifts(
    spark: SparkSession, data_dir: str, window: int = 31, threshold: float = 5.0
) -> DataFrame:
    """Detect sustained level shifts in each series, such as those after a release or a failover."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    change_points = shifts.find_shifts(first_per_timestamp(points), window, threshold)
    return change_points.select(
        "point_id",
        "metric",
        "series_id",
        "ts",
        "level_before",
        "level_after",
        "score",
        "separation",
    )

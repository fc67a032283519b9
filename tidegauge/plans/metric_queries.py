"""Jobs that query stored samples: selections, as-of lookups, rates, sums and ratios."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.core.columns import quoted
from tidegauge.core.sequences import max_group_size
from tidegauge.core.workspace import run_concurrently, resolve_output_dir
from tidegauge.detectors.statistical import zscore
from tidegauge.functions import (
    Instant,
    bucket_start,
    finite_or_null,
    is_finite,
    get_label,
    labels_json,
)
from tidegauge.model import LABELS, METRIC_KEY, POINT_COLUMNS, TOLERANCE
from tidegauge.operators import reshaping, selection
from tidegauge.operators.cleaning import deduplicate_samples
from tidegauge.operators.selection import (
    Matcher,
    Steps,
    align,
    histogram_quantiles,
    rate,
    rate_at,
    value_at,
)
from tidegauge.plans.defaults import (
    CALLS,
    DURATION_BUCKET,
    DURATION_COUNT,
    DURATION_SUM,
    PERIOD_END,
    RAW_SAMPLES_START,
    SERVER_SPAN,
)
from tidegauge.session import configure
from tidegauge.sinks.csv_tables import CsvTables
from tidegauge.sources.requests import MAX_POINTS
from tidegauge.sources.tables import (
    METRIC_POINTS_SCHEMA,
    RAW_SAMPLES_SCHEMA,
    SERIES_LABELS_SCHEMA,
)

MINUTE = timedelta(minutes=1)

IS_SERVER_SPAN: Matcher = ("span_kind", "=", SERVER_SPAN)
HAS_STATUS: Matcher = ("http_status_code", "!=", "")
API_REQUESTS = (IS_SERVER_SPAN, HAS_STATUS, ("http_route", "=~", "/api/.*"))
STORE_LABELS = (*LABELS, "tenant", "kind")


def select_samples(
    spark: SparkSession,
    data_dir: str,
    metric: str = DURATION_COUNT,
    matchers: Sequence[Matcher] = API_REQUESTS,
    end: Instant = PERIOD_END,
    hours: float = 24,
) -> DataFrame:
    """Select a metric's samples that satisfy the label matchers, in the ``hours`` up to ``end``."""
    configure(spark, data_dir)
    series_index = (
        spark.read.schema(SERIES_LABELS_SCHEMA)
        .parquet(f"{data_dir}/series_labels.parquet")
        .withColumn("labels", F.map_from_entries("labels"))
    )
    series = selection.select_series(series_index, metric, matchers)
    raw_samples = spark.read.schema(RAW_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/raw_samples.parquet"
    )
    samples = deduplicate_samples(
        selection.samples_of(_recent(raw_samples, end, hours), series)
    )
    return selection.with_labels(
        samples, series, ["service_name", "http_route", "http_status_code"]
    )


def metric_names_in_range(
    spark: SparkSession, data_dir: str, end: Instant = PERIOD_END, hours: float = 1
) -> DataFrame:
    """List each datasource's active metrics in the ``hours`` up to ``end``."""
    configure(spark, data_dir)
    samples = spark.read.schema(RAW_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/raw_samples.parquet"
    )
    series_index = (
        spark.read.schema(SERIES_LABELS_SCHEMA)
        .parquet(f"{data_dir}/series_labels.parquet")
        .withColumn("labels", F.map_from_entries("labels"))
    )
    return selection.active_metrics(_recent(samples, end, hours), series_index)


def instant_lookup(
    spark: SparkSession, data_dir: str, at: Instant = PERIOD_END
) -> DataFrame:
    """Return the value of every series as of ``at``, with a five-minute lookback."""
    configure(spark, data_dir)
    samples = spark.read.schema(RAW_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/raw_samples.parquet"
    )
    series_index = (
        spark.read.schema(SERIES_LABELS_SCHEMA)
        .parquet(f"{data_dir}/series_labels.parquet")
        .withColumn("labels", F.map_from_entries("labels"))
    )
    values = value_at(samples, at).join(series_index, "series_ref", "left")
    return values.select("series_ref", "metric", "datasource_uid", "ts", "value")


def align_to_steps(
    spark: SparkSession,
    data_dir: str,
    start: Instant = RAW_SAMPLES_START,
    end: Instant = PERIOD_END,
    step_s: int = 60,
) -> DataFrame:
    """Align every series to a common time grid by as-of lookup. Steps during an outage are omitted."""
    configure(spark, data_dir)
    samples = spark.read.schema(RAW_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/raw_samples.parquet"
    )
    return align(samples, Steps(timedelta(seconds=step_s), start, end))


def counter_rate(spark: SparkSession, data_dir: str, step_s: int = 15) -> DataFrame:
    """Compute every counter's per-second rate at regular steps, corrected for resets."""
    configure(spark, data_dir)
    samples = spark.read.schema(RAW_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/raw_samples.parquet"
    )
    return rate(deduplicate_samples(samples), Steps(timedelta(seconds=step_s)))


def counter_rate_at(
    spark: SparkSession, data_dir: str, at: Instant = PERIOD_END, window_s: int = 60
) -> DataFrame:
    """Compute every counter's per-second rate at one instant."""
    configure(spark, data_dir)
    samples = spark.read.schema(RAW_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/raw_samples.parquet"
    )
    return rate_at(deduplicate_samples(samples), at, timedelta(seconds=window_s))


def rate_table_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: Instant = RAW_SAMPLES_START,
    end: Instant = PERIOD_END,
    max_points: int = MAX_POINTS,
) -> DataFrame:
    """Write counter rates to ``rates``, partitioned by metric, at the smallest step that ``max_points`` allows."""
    configure(spark, data_dir)
    samples = spark.read.schema(RAW_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/raw_samples.parquet"
    )
    rates = rate(deduplicate_samples(samples), Steps.capped(start, end, max_points))
    series = (
        spark.read.schema(SERIES_LABELS_SCHEMA)
        .parquet(f"{data_dir}/series_labels.parquet")
        .withColumn("labels", labels_json(F.map_from_entries("labels")))
    )
    table = rates.join(series, "series_ref").select(
        "datasource_uid", "metric", "series_ref", "labels", "ts", "rate"
    )
    path = f"{resolve_output_dir(spark, output_dir)}/rates"
    table.write.option("partitionOverwriteMode", "static").partitionBy(
        "metric"
    ).parquet(path, mode="overwrite")
    # Empty-string partition values are read back as null. The column is never null on write, so restore them.
    return (
        spark.read.schema(table.schema)
        .parquet(path)
        .select(table.columns)
        .fillna("", ["metric"])
        .drop("labels")
    )


def widen_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Sequence[str] = STORE_LABELS,
) -> DataFrame:
    """Return the stored samples with one column per label in ``names``.

    Each metric is also written to ``wide`` as a CSV table, with the labels present in that metric's series.
    """
    configure(spark, data_dir)
    raw_samples = spark.read.schema(RAW_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/raw_samples.parquet"
    )
    series = (
        spark.read.schema(SERIES_LABELS_SCHEMA)
        .parquet(f"{data_dir}/series_labels.parquet")
        .withColumn("labels", F.map_from_entries("labels"))
    )
    samples = raw_samples.select(
        "sample_id", "series_ref", "ts", finite_or_null("value").alias("value")
    ).distinct()
    series_counts = series.join(
        raw_samples.groupBy("series_ref").agg(F.count("*").alias("points")),
        "series_ref",
    )
    leading_schema = "ts timestamp_ltz, value double, sample_id long"
    tables = CsvTables(
        f"{resolve_output_dir(spark, output_dir)}/wide", METRIC_KEY, leading_schema
    )
    tables.write(
        series_counts.withColumnRenamed("labels", "label_map"),
        points_of=lambda rendered_series: samples.join(rendered_series, "series_ref"),
        order=["series_ref", "sample_id"],
    )
    wide_series = reshaping.widen_labels(series, names)
    return samples.join(wide_series, "series_ref").select(
        "sample_id", "metric", "ts", "value", *map(quoted, names)
    )


def request_count_by_service(
    spark: SparkSession,
    data_dir: str,
    service: str | None = None,
    route: str | None = None,
) -> DataFrame:
    """Sum the server request counters per service and per span name at every minute.

    ``service`` and the ``route`` regex optionally filter the series.
    """
    configure(spark, data_dir)
    series_index = (
        spark.read.schema(SERIES_LABELS_SCHEMA)
        .parquet(f"{data_dir}/series_labels.parquet")
        .withColumn("labels", F.map_from_entries("labels"))
    )
    series = selection.select_series(
        series_index, DURATION_COUNT, _server_matchers(service, route)
    )
    samples = spark.read.schema(RAW_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/raw_samples.parquet"
    )
    aligned = align(selection.samples_of(samples, series), Steps(MINUTE))
    group_labels = ["service_name", "span_name"]
    unpivoted = selection.with_labels(aligned, series, group_labels).unpivot(
        ["ts", "value"], group_labels, "group_label", "group_value"
    )
    return selection.sum_by(unpivoted, ["group_label", "group_value"])


def mean_latency_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: str | None = None,
    route: str | None = None,
) -> DataFrame:
    """Rank each service's endpoints by mean latency at every minute, from duration sums and counts.

    ``service`` and the ``route`` regex optionally filter the series. Series that can't be matched
    one-to-one because of duplicate label sets are written to ``ambiguous_series``.
    """
    configure(spark, data_dir)
    matchers = [
        *_server_matchers(service, route),
        HAS_STATUS,
        ("service_name", "!=", ""),
    ]
    series_index = (
        spark.read.schema(SERIES_LABELS_SCHEMA)
        .parquet(f"{data_dir}/series_labels.parquet")
        .withColumn("labels", F.map_from_entries("labels"))
    )
    series = selection.select_series(
        series_index, [DURATION_SUM, DURATION_COUNT], matchers
    )
    out_dir = resolve_output_dir(spark, output_dir)
    max_endpoints, _ = run_concurrently(
        spark,
        lambda: max_group_size(
            series.select(get_label("service_name").alias("service")), ["service"]
        ),
        lambda: selection.ambiguous_series(series).write.parquet(
            f"{out_dir}/ambiguous_series", mode="overwrite"
        ),
    )
    samples = spark.read.schema(RAW_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/raw_samples.parquet"
    )
    aligned = align(selection.samples_of(samples, series), Steps(MINUTE))
    mean_latencies = selection.ratio(aligned, series, DURATION_SUM, DURATION_COUNT)
    labelled = selection.with_labels(
        mean_latencies, series, ["service_name", "http_route"]
    )
    ranked = selection.rank_descending(labelled, ["service_name"], max_endpoints)
    return ranked.select(
        "series_ref",
        "ts",
        "service_name",
        "http_route",
        F.col("value").alias("mean_ms"),
        F.col("rank").alias("latency_rank"),
    )


def service_rate_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Compute each service's request rate at every minute from its call counters, and flag anomalies by z-score."""
    configure(spark, data_dir)
    series_index = (
        spark.read.schema(SERIES_LABELS_SCHEMA)
        .parquet(f"{data_dir}/series_labels.parquet")
        .withColumn("labels", F.map_from_entries("labels"))
    )
    series = selection.select_series(series_index, CALLS)
    samples = spark.read.schema(RAW_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/raw_samples.parquet"
    )
    rates = rate(
        deduplicate_samples(selection.samples_of(samples, series)),
        Steps(MINUTE),
        MINUTE,
    )
    totals = selection.sum_by(
        selection.with_labels(rates, series, ["service_name"]), ["service_name"], "rate"
    )
    totals = totals.withColumnRenamed("total", "total_rate").checkpoint()
    return zscore(
        totals, threshold + TOLERANCE, ["service_name"], "total_rate", min_sd=TOLERANCE
    )


def latency_percentiles(
    spark: SparkSession, data_dir: str, minutes: int = 5
) -> DataFrame:
    """Compute each service's request rate and p50, p95 and p99 latency from duration histogram buckets."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS, "service_name", "span_kind", "le")
        .where(is_finite("value"))
        .fillna("", ["service_name"])
    )
    buckets = points.where(
        (F.col("metric") == DURATION_BUCKET) & (F.col("span_kind") == SERVER_SPAN)
    )
    intervals = buckets.withColumn("ts", bucket_start("ts", minutes * MINUTE))
    quantiles = histogram_quantiles(
        intervals,
        ["service_name", "ts"],
        {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99},
    )
    return quantiles.withColumnRenamed("total", "request_rate")


def _recent(samples: DataFrame, end: Instant, hours: float) -> DataFrame:
    end = datetime.fromisoformat(end) if isinstance(end, str) else end
    return selection.filter_time_range(samples, end - timedelta(hours=hours), end)


def _server_matchers(service: str | None, route: str | None) -> list[Matcher]:
    optional_matchers = [("service_name", "=", service), ("http_route", "=~", route)]
    return [
        IS_SERVER_SPAN,
        *(matcher for matcher in optional_matchers if matcher[2] is not None),
    ]

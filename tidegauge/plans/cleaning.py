"""Jobs that load metric files, fill missing values and resample series."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.core.sequences import build_materialised_sequences, build_sequences
from tidegauge.core.workspace import run_concurrently, resolve_output_dir
from tidegauge.functions import finite_or_null, is_finite, parse_digits
from tidegauge.model import (
    LABELS,
    METRIC_KEY,
    POINT_COLUMNS,
    POINT_ID_COLUMNS,
    SERIES_KEY,
    TEXT_LABELS,
)
from tidegauge.operators import cleaning, reports, reshaping
from tidegauge.operators.cleaning import first_per_timestamp, last_per_second
from tidegauge.operators.reshaping import stack_points
from tidegauge.session import configure
from tidegauge.sinks.csv_tables import CsvTables
from tidegauge.sources import text_formats
from tidegauge.sources.tables import METRIC_FILES_SCHEMA, METRIC_POINTS_SCHEMA

STATUS_COLUMN = "http_status_code"


def read_metric_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load metric CSV files with differing label columns into one table of samples.

    Files are read from ``csv_folder`` if given, otherwise from the ``metric_files`` table. Malformed
    lines are written to ``rejected_lines``.
    """
    configure(spark, data_dir)
    samples, rejected = text_formats.parse_records(
        _read_csv_records(spark, data_dir, csv_folder)
    )
    rejected.write.parquet(
        f"{resolve_output_dir(spark, output_dir)}/rejected_lines", mode="overwrite"
    )
    return samples.drop("datasource_uid", "label_map")


def infer_csv_column_types(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Infer which columns of each metric file are numeric, and report their value ranges."""
    configure(spark, data_dir)
    inferred = text_formats.infer_column_types(
        _read_csv_records(spark, data_dir, csv_folder)
    )
    profile_cols = (
        "cells",
        "missing",
        "numbers",
        "inferred_type",
        "min_number",
        "max_number",
    )
    return inferred.select("file_id", "column_pos", "column_name", *profile_cols)


def clean_metric_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Fill missing values in metric CSV files, write the result to ``cleaned``, and read it back.

    Rows from the same file with the same labels form a series. Each metric gets one CSV table, in which every
    row records its source file and row number. ``rejected_lines`` and ``missing_values`` report data quality issues.
    """
    configure(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    samples, rejected = text_formats.parse_records(
        _read_csv_records(spark, data_dir, csv_folder)
    )
    series = build_materialised_sequences(
        samples.drop("label_map"), ["file_id", "labels"], ["ts", "row_no"]
    )
    cleaned = cleaning.clean(
        series.with_columns(was_missing=F.col("value").isNull())
    ).rows.checkpoint()
    null_counts = cleaned.groupBy("file_id", "metric").agg(
        F.count("*").alias("lines"),
        F.count_if("was_missing").alias("missing_before"),
        F.count_if(F.col("value").isNull()).alias("missing_after"),
    )
    base_schema = cleaned.select(
        "ts", "value", "datasource_uid", "file_id", "row_no", "was_missing"
    ).schema
    csv_sink = CsvTables(
        f"{output_root}/cleaned", METRIC_KEY, base_schema.toNullable().toDDL()
    )
    labelled = cleaned.withColumn(
        "label_map", F.from_json("labels", "map<string, string>")
    )
    run_concurrently(
        spark,
        lambda: rejected.write.parquet(
            f"{output_root}/rejected_lines", mode="overwrite"
        ),
        lambda: null_counts.write.parquet(
            f"{output_root}/missing_values", mode="overwrite"
        ),
        lambda: csv_sink.write(labelled, order=["file_id", "row_no"]),
    )
    return csv_sink.read(spark).select(
        "file_id", "row_no", "metric", "ts", "labels", "value", "was_missing"
    )


def points_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Combine the rows of metric CSV files into a ``metric_points`` table, keeping all labels.

    ``output_dir`` can then be used as the input of any cleaning, detection or forecasting job.
    """
    configure(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    samples, rejected = text_formats.parse_records(
        _read_csv_records(spark, data_dir, csv_folder)
    )
    rejected.write.parquet(f"{output_root}/rejected_lines", mode="overwrite")
    points = stack_points(samples, ["file_id", "row_no"])
    path = f"{output_root}/metric_points.parquet"
    points.write.parquet(path, mode="overwrite")
    return spark.read.schema(points.schema).parquet(path)


def clean_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill missing values and labels in every series, and write the result to ``cleaned``, partitioned by metric."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS, *LABELS)
        .withColumn("value", finite_or_null("value"))
    )
    cleaned = cleaning.clean_labelled(points, SERIES_KEY, ["ts", "point_id"], LABELS)
    path = f"{resolve_output_dir(spark, output_dir)}/cleaned"
    cleaned.write.option("partitionOverwriteMode", "static").partitionBy(
        "metric"
    ).parquet(path, mode="overwrite")
    # Partition paths don't distinguish empty strings from null. The partition column is never null, so restore "".
    return (
        spark.read.schema(cleaned.schema)
        .parquet(path)
        .select(cleaned.columns)
        .fillna("", ["metric"])
    )


def clean_stacked_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values per metric in source order, treating the status code as numeric.

    Values can leak across series boundaries, so ``clean_series`` is usually the better choice.
    """
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS, *LABELS)
        .withColumn("value", finite_or_null("value"))
        .withColumn(STATUS_COLUMN, parse_digits(STATUS_COLUMN))
    )
    cleaned = cleaning.clean(
        build_sequences(points, METRIC_KEY, ["point_id"]),
        ["value", STATUS_COLUMN],
        TEXT_LABELS,
    )
    return cleaned.rows.select(*POINT_COLUMNS, *LABELS)


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show interpolation, backward fill and forward fill of every series side by side."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .withColumn("value", finite_or_null("value"))
    )
    series = build_sequences(points, SERIES_KEY, ["ts", "point_id"])
    unfilled = series.with_columns(
        interpolated=F.col("value"), backward=F.col("value"), forward=F.col("value")
    )
    filled = cleaning.fill_missing(
        unfilled, linear=["interpolated"], backward=["backward"], forward=["forward"]
    )
    return filled.rows.select(*POINT_ID_COLUMNS, "interpolated", "backward", "forward")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per metric and column, before cleaning and after each fill step."""
    configure(spark, data_dir)
    # Only null status matters, so replace label values with flags to avoid shuffling the strings.
    presence_flags = [
        F.when(F.col(name).isNotNull(), True).alias(name) for name in LABELS
    ]
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS, *presence_flags)
        .withColumn("value", finite_or_null("value"))
    )
    series = build_sequences(points, SERIES_KEY, ["ts", "point_id"])
    return cleaning.fill_profile(series, METRIC_KEY, ["value"], LABELS)


def validate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each series' finite points by timestamp, keeping the first, and number them in time order."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    series = first_per_timestamp(points)
    return series.rows.select(*POINT_COLUMNS, (F.col("pos") + 1).alias("pos"))


def last_point_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to its latest finite point per second, and number the points."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    series = last_per_second(points)
    return series.rows.select(*POINT_COLUMNS, (F.col("pos") + 1).alias("pos"))


def numeric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points with finite values as a numeric table, for tools that don't accept strings."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .where(is_finite("value"))
    )
    renamed = reshaping.project(
        points,
        [*POINT_COLUMNS, STATUS_COLUMN, "le"],
        {STATUS_COLUMN: "status", "le": "bucket_bound"},
    )
    return reshaping.coerce_numeric(renamed, ["value", "status", "bucket_bound"])


def resample_sum(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """Resample each metric into a gap-free series of fixed-interval sums."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .withColumn("value", finite_or_null("value"))
    )
    return cleaning.resample_sum(points, timedelta(minutes=minutes))


def describe_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each metric's values and status codes: count, mean, min, max and quartiles."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS, STATUS_COLUMN)
        .withColumn("value", finite_or_null("value"))
        .withColumn(STATUS_COLUMN, parse_digits(STATUS_COLUMN))
    )
    return reports.describe(points, ["value", STATUS_COLUMN])


def approx_label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each label's cardinality per metric, to size one-hot features before fitting."""
    configure(spark, data_dir)
    points = spark.read.schema(METRIC_POINTS_SCHEMA).parquet(
        f"{data_dir}/metric_points.parquet"
    )
    return reports.label_cardinality(points, LABELS)


def _read_csv_records(
    spark: SparkSession, data_dir: str, csv_folder: str | None
) -> DataFrame:
    """Read CSV records from ``csv_folder`` if given, otherwise from the ``metric_files`` table."""
    if csv_folder:
        return text_formats.read_csv_records(spark, csv_folder)
    files = spark.read.schema(METRIC_FILES_SCHEMA).parquet(
        f"{data_dir}/metric_files.parquet"
    )
    return text_formats.extract_csv_records(files)

"""Feature engineering jobs that prepare metric points for modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.core.sequences import build_sequences
from tidegauge.core.workspace import resolve_output_dir
from tidegauge.functions import (
    Instant,
    finite_or_null,
    timestamp_literal,
    is_finite,
    parse_digits,
)
from tidegauge.model import (
    LABELS,
    METRIC_KEY,
    OTHER_LABELS,
    POINT_COLUMNS,
    POINT_ID_COLUMNS,
    PerMetric,
)
from tidegauge.operators import preparation
from tidegauge.operators.cleaning import first_per_timestamp
from tidegauge.operators.pca import principal_components
from tidegauge.operators.preparation import FeatureEncoder, Scaler
from tidegauge.operators.reports import first_rows
from tidegauge.plans import defaults
from tidegauge.session import configure
from tidegauge.sources.tables import METRIC_POINTS_SCHEMA


def scale_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric's standardised, min-max scaled and inverse-transformed values."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .withColumn("value", finite_or_null("value"))
    )
    scaler = Scaler.fit(points)
    min_max_scaled = scaler.unit("value")
    scaled_columns = [
        scaler.standard("value").alias("standardised"),
        min_max_scaled.alias("unit_scaled"),
        scaler.from_unit("value", min_max_scaled).alias("restored"),
    ]
    return scaler.attach_to(points).select("point_id", "metric", *scaled_columns)


def assemble_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_end: Instant = defaults.HISTORY_END,
    strict: bool = False,
) -> DataFrame:
    """Fit scaling and one-hot encoding on the points before ``history_end``, then transform all points.

    The one-hot indices are written to ``vocabulary``. With ``strict``, an unseen category raises an error.
    """
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS, *LABELS)
        .withColumn("value", finite_or_null("value"))
        .withColumn("status", parse_digits("http_status_code"))
    )
    encoder = FeatureEncoder(["value", "status"], defaults.SPAN_LABELS, strict=strict)
    model = encoder.fit(points.where(F.col("ts") < timestamp_literal(history_end)))
    model.vocabulary.write.parquet(
        f"{resolve_output_dir(spark, output_dir)}/vocabulary", mode="overwrite"
    )
    encoded = model.transform(points).where(F.col("width").isNotNull())
    return encoded.select(
        "point_id", "metric", "value_z", "status_z", "hot_slots", "width"
    )


def auto_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess all feature columns of each metric table: impute, extract date parts, encode and standardise."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS, *LABELS, OTHER_LABELS)
        .withColumn("value", finite_or_null("value"))
        .withColumn("status", parse_digits("http_status_code"))
        .withColumn(OTHER_LABELS, F.from_json(OTHER_LABELS, "map<string, string>"))
    )
    preprocessed = preparation.auto_features(points, defaults.TABLE_FEATURES)
    features = preprocessed.with_squared_length(
        categories=F.transform(
            "categories", lambda c: F.concat(c["name"], F.lit("="), c["text"])
        )
    )
    return features.select(
        "point_id",
        "metric",
        "value_z",
        "status_z",
        *(
            F.col(f"ts_{part}_z").alias(f"{part}_z")
            for part in ("day", "month", "year")
        ),
        "categories",
        "squared_length",
    )


def chronological_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train: float = 0.8,
) -> DataFrame:
    """Split each metric's finite points chronologically into training and test sets.

    The first five points are written to ``preview``.
    """
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    order_columns = ["ts", "point_id"]
    first_rows(points, order_columns).write.parquet(
        f"{resolve_output_dir(spark, output_dir)}/preview", mode="overwrite"
    )
    split_points = preparation.chronological_split(
        build_sequences(points, METRIC_KEY, order_columns), train
    )
    return split_points.rows.select(
        *POINT_COLUMNS, (F.col("pos") + 1).alias("pos"), "split"
    )


def random_split(
    spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 42
) -> DataFrame:
    """Randomly split each metric's points into training and test sets, reproducibly for a given ``seed``."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .withColumn("value", finite_or_null("value"))
    )
    return preparation.random_split(points.select(*POINT_ID_COLUMNS), test, seed)


def sequence_windows(
    spark: SparkSession, data_dir: str, length: int | PerMetric = defaults.INPUT_WINDOW
) -> DataFrame:
    """Build sliding windows over each series with the next value as the target, and split them chronologically."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    series = first_per_timestamp(points)
    windows = preparation.input_windows(series, length)
    split_windows = preparation.chronological_split(windows)
    return split_windows.rows.select(
        *POINT_ID_COLUMNS, "inputs", F.col("value").alias("target"), "split"
    )


def pca_projection(
    spark: SparkSession, data_dir: str, labels: PerMetric = defaults.ENDPOINT_LABELS
) -> DataFrame:
    """Project each metric's values and labels onto the first two principal components for 2D visualisation."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS, *LABELS)
        .where(is_finite("value"))
    )
    model = FeatureEncoder(["value"], labels).fit(points)
    features = (
        model.transform(points)
        .select("point_id", "metric", *model.numbers, "hot_slots")
        .checkpoint()
    )
    return principal_components(features, model.numbers, METRIC_KEY).select(
        "point_id", "metric", "pc1", "pc2"
    )

"""End-to-end anomaly detection jobs over fetched responses and exported files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.core.workspace import run_concurrently, resolve_output_dir
from tidegauge.detectors.combined import forest_verdicts, neighbour_verdicts
from tidegauge.functions import finite_or_null, get_json_label, parse_digits
from tidegauge.model import PerMetric
from tidegauge.operators.preparation import auto_features
from tidegauge.operators.reshaping import SERIES_IDENTITY, number_points
from tidegauge.plans import defaults, extraction, table_stages
from tidegauge.session import configure
from tidegauge.sources import text_formats
from tidegauge.sources.json_formats import frame_points, extract_frames
from tidegauge.sources.tables import FRAME_RESPONSES_SCHEMA, METRIC_FILES_SCHEMA

ORIGIN_COLUMNS = ("source", "source_id", "pos")
SAMPLE_COLUMNS = (*ORIGIN_COLUMNS, *SERIES_IDENTITY, "ts", "value")
# A distance must exceed its percentile threshold by this margin, so floating-point error never breaks a tie.
DISTANCE_MARGIN = 1e-5


def extract_clean_detect(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: float | PerMetric = defaults.BAND_DEVIATIONS,
) -> DataFrame:
    """Extract the metric tables as CSV, clean them, and flag out-of-band values in the cleaned tables.

    In addition to the ``extract_metrics`` output, writes the tables to ``cleaned`` and a report to ``missing_values``.
    """
    configure(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    extraction.extract_metrics(spark, data_dir, output_path)
    missing_values = table_stages.clean_tables(
        spark, f"{output_path}/metrics", f"{output_path}/cleaned"
    )
    missing_values.write.parquet(f"{output_path}/missing_values", mode="overwrite")
    return table_stages.detect_in_tables(spark, f"{output_path}/cleaned", k)


def all_label_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.05,
) -> DataFrame:
    """Union fetched and exported points with all their labels, and flag anomalies with k-NN and an isolation forest.

    The union is written to ``points``. Each metric's label names are inferred from its rows.
    """
    configure(spark, data_dir)
    responses = spark.read.schema(FRAME_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/frame_responses.parquet"
    )
    frame_offset = F.sum("points").over(
        Window.partitionBy("response_id").orderBy("frame_pos")
    ) - F.col("points")
    fetched = frame_points(
        extract_frames(responses).withColumn("earlier", frame_offset)
    ).withColumns(
        {
            "source": F.lit("frames"),
            "source_id": F.col("response_id"),
            "pos": (F.col("earlier") + F.col("point_pos")).cast("int"),
        }
    )
    files = spark.read.schema(METRIC_FILES_SCHEMA).parquet(
        f"{data_dir}/metric_files.parquet"
    )
    records, _ = text_formats.parse_records(text_formats.extract_csv_records(files))
    exported = records.withColumns(
        {
            "source": F.lit("files"),
            "source_id": F.col("file_id"),
            "pos": F.col("row_no"),
        }
    )

    combined = number_points(
        fetched.select(*SAMPLE_COLUMNS).union(exported.select(*SAMPLE_COLUMNS)),
        ORIGIN_COLUMNS,
    )
    path = f"{resolve_output_dir(spark, output_dir)}/points"
    combined.write.parquet(path, mode="overwrite")
    points = spark.read.schema(combined.schema).parquet(path)

    feature_cols = {
        "number": finite_or_null("value"),
        "status": parse_digits(get_json_label("http_status_code")),
        "ts": F.col("ts"),
    }
    labels = F.map_filter(
        F.from_json("labels", "map<string, string>"),
        lambda name, _: name != "http_status_code",
    )
    features = auto_features(
        points.withColumns(feature_cols),
        list(feature_cols),
        label_sets={"labels": labels},
    )
    id_cols = ["point_id", "metric"]
    knn_scores, forest_scores = run_concurrently(
        spark,
        lambda: neighbour_verdicts(features, id_cols, fraction),
        lambda: forest_verdicts(features, id_cols, fraction),
    )
    is_knn_anomaly = F.coalesce(
        F.col("score") - F.col("threshold") > DISTANCE_MARGIN, F.lit(False)
    )
    knn_scores = knn_scores.select(
        "point_id",
        F.col("score").alias("knn_score"),
        is_knn_anomaly.alias("knn_anomaly"),
    )
    forest_scores = forest_scores.select(
        "point_id",
        F.col("score").alias("forest_score"),
        F.col("is_anomaly").alias("forest_anomaly"),
    )
    samples = features.with_squared_length().select(
        "point_id", *SAMPLE_COLUMNS, "squared_length"
    )
    return (
        samples.join(knn_scores, "point_id")
        .join(forest_scores, "point_id")
        .drop("point_id")
    )

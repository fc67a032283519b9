"""Pipeline stages that exchange CSV tables, one per datasource and metric. A missing input directory is an error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.core.sequences import build_materialised_sequences
from tidegauge.detectors.statistical import sigma_band
from tidegauge.model import PerMetric
from tidegauge.operators.cleaning import clean
from tidegauge.operators.reshaping import SERIES_IDENTITY
from tidegauge.sinks.csv_tables import CsvTables

POINTS_PER_CHUNK = 1024


def clean_tables(spark: SparkSession, tables_dir: str, cleaned_dir: str) -> DataFrame:
    """Write a copy of each table with missing values filled, and return its null counts before and after.

    Each series is ordered by timestamp, then by value descending with nulls last. The output records
    each row's ``position``, so cleaning is idempotent.
    """
    tables = CsvTables.open(spark, tables_dir)
    points = tables.read(spark).drop("label_map")
    if "position" in points.columns:
        order = ["position"]
    else:
        points = points.withColumns(
            {"_is_null": F.col("value").isNull(), "_falling": -F.col("value")}
        )
        order = ["ts", "_is_null", "_falling"]
    series = build_materialised_sequences(
        points.withColumn("was_missing", F.col("value").isNull()),
        SERIES_IDENTITY,
        order,
    )
    cleaned = clean(series).rows.withColumn("position", F.col("pos") + 1)
    # Group each series' points into chunks, so labels are stored, parsed and rendered only once per chunk.
    chunks = cleaned.groupBy(
        *SERIES_IDENTITY, F.floor(F.col("pos") / POINTS_PER_CHUNK).alias("_piece")
    ).agg(
        F.collect_list(F.struct("ts", "value", "position")).alias("_points"),
        F.count("*").alias("points"),
        F.count_if("was_missing").alias("missing_before"),
        F.count_if(F.col("value").isNull()).alias("missing_after"),
    )
    chunks = chunks.withColumn(
        "label_map", F.from_json("labels", "map<string, string>")
    ).checkpoint()

    cleaned_tables = CsvTables(
        cleaned_dir, tables.keys, "ts timestamp_ltz, value double, position long"
    )
    cleaned_tables.write(
        chunks,
        lambda df: df.select("*", F.inline("_points")),
        order=["labels", "position"],
    )
    return chunks.groupBy(*tables.keys).agg(
        F.sum("points").alias("lines"),
        *(F.sum(name).alias(name) for name in ("missing_before", "missing_after"))
    )


def detect_in_tables(
    spark: SparkSession, cleaned_dir: str, k: float | PerMetric
) -> DataFrame:
    """Return the first value, point count and sigma-band anomaly flag per series and timestamp in cleaned tables."""
    by_timestamp = (
        CsvTables.open(spark, cleaned_dir).read(spark).groupBy(*SERIES_IDENTITY, "ts")
    )
    deduplicated = by_timestamp.agg(
        F.min_by("value", "position").alias("value"), F.count("*").alias("points")
    )
    scored = sigma_band(
        build_materialised_sequences(deduplicated, SERIES_IDENTITY, ["ts"]), k
    ).rows
    return scored.select(
        *deduplicated.columns, "lower_bound", "upper_bound", "is_anomaly"
    )

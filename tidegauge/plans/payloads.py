"""Jobs that parse, snapshot and classify recorded API responses and scrape payloads."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.core.files import TIMESTAMP_OPTIONS, Folder, empty_df
from tidegauge.core.workspace import run_concurrently, resolve_output_dir
from tidegauge.functions import parse_decimal, utc_wall_time, utc_day
from tidegauge.session import configure
from tidegauge.sources import json_formats, text_formats
from tidegauge.sources.dashboards import DASHBOARD_FORMAT
from tidegauge.sources.json_formats import (
    METRIC_NAMES_FORMAT,
    documents,
    get_failed_responses,
    raise_on_failure,
    classify_responses,
    classify_text_responses,
)
from tidegauge.sources.tables import (
    FRAME_RESPONSES_SCHEMA,
    QUERY_RESPONSES_SCHEMA,
    SCHEMAS,
    SCRAPE_TEXTS_SCHEMA,
)

# Maps each JSON response table to its ID column and body format.
FETCH_TABLES = {
    "dashboard_docs": ("dashboard_id", DASHBOARD_FORMAT),
    "name_responses": ("run_id", METRIC_NAMES_FORMAT),
    "frame_responses": ("response_id", json_formats.FRAME_STATUS_FORMAT),
    "query_responses": ("response_id", json_formats.RESULTS_FORMAT),
}


def flatten_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the range and instant frames of all rate query responses into samples, including retries."""
    configure(spark, data_dir)
    responses = spark.read.schema(FRAME_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/frame_responses.parquet"
    )
    points = json_formats.flatten_frames(
        responses, [json_formats.RANGE_QUERY, json_formats.INSTANT_QUERY]
    )
    return points.select(
        "response_id",
        "ref_id",
        "frame_pos",
        "point_pos",
        "datasource_uid",
        "metric",
        "labels",
        "ts",
        "value",
    )


def flatten_instant_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten instant query responses into one row per series.

    Requests without an HTTP 200 status are written to ``failed_connections``, other failures to ``failed_queries``.
    """
    configure(spark, data_dir)
    out_dir = resolve_output_dir(spark, output_dir)
    responses = (
        spark.read.schema(QUERY_RESPONSES_SCHEMA)
        .parquet(f"{data_dir}/query_responses.parquet")
        .where(F.col("query_kind") == "instant")
    )
    failed = get_failed_responses(responses, json_formats.RESULTS_FORMAT)
    is_http_ok = F.col("http_status").eqNullSafe(200)
    run_concurrently(
        spark,
        lambda: failed.where(~is_http_ok).write.parquet(
            f"{out_dir}/failed_connections", mode="overwrite"
        ),
        lambda: failed.where(is_http_ok).write.parquet(
            f"{out_dir}/failed_queries", mode="overwrite"
        ),
    )
    return json_formats.flatten_instant(responses).select(
        "response_id", "result_pos", "metric", "labels", "ts", "value"
    )


def flatten_range_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten range query responses into samples."""
    configure(spark, data_dir)
    responses = (
        spark.read.schema(QUERY_RESPONSES_SCHEMA)
        .parquet(f"{data_dir}/query_responses.parquet")
        .where(F.col("query_kind") == "range")
    )
    points = json_formats.flatten_range(responses)
    return points.select(
        "response_id", "result_pos", "point_pos", "metric", "labels", "ts", "value"
    )


def instant_snapshot_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export instant results as JSON keyed by UTC fetch second, and summarise the snapshots for those days.

    ``output_dir`` may be a directory or an object-store prefix. New snapshots are appended to ``snapshots``,
    partitioned by day and key, so reruns are idempotent and leave existing files unchanged. Partitions for
    other days are never read, regardless of history size. Failures are written to ``failed_requests``.
    """
    configure(spark, data_dir)
    out_dir = resolve_output_dir(spark, output_dir)
    responses = (
        spark.read.schema(QUERY_RESPONSES_SCHEMA)
        .parquet(f"{data_dir}/query_responses.parquet")
        .where(F.col("query_kind") == "instant")
        .withColumn("day", utc_day("fetched_at"))
    )
    path = f"{out_dir}/snapshots"
    partition_cols = ["day", "snapshot_key"]
    schema = "response_id long, expr string, result array<variant>, day date, snapshot_key string"

    days = responses.agg(F.collect_set(F.col("day").cast("string"))).first()[0]

    def read_snapshots() -> DataFrame:
        day_dirs = [
            f"{path}/day={day}" for day in days if Folder(spark, path).has(f"day={day}")
        ]
        return (
            spark.read.schema(schema).option("basePath", path).json(day_dirs)
            if day_dirs
            else empty_df(spark, schema)
        )

    snapshots = documents(
        responses.join(read_snapshots(), "response_id", "anti"),
        json_formats.RAW_RESULTS_FORMAT,
    ).select(
        "response_id",
        "expr",
        "day",
        F.coalesce("doc.data.result", F.array()).alias("result"),
        F.date_format(utc_wall_time("fetched_at"), "yyyyMMddHHmmss").alias(
            "snapshot_key"
        ),
    )
    failed = get_failed_responses(
        responses.drop("day"), json_formats.RAW_RESULTS_FORMAT
    ).where(F.col("verdict") != "query_error")
    run_concurrently(
        spark,
        lambda: snapshots.hint("rebalance", *partition_cols)
        .write.partitionBy(*partition_cols)
        .json(path, mode="append"),
        lambda: failed.write.parquet(f"{out_dir}/failed_requests", mode="overwrite"),
    )

    stored = read_snapshots().withColumn(
        "result", F.col("result").try_cast(json_formats.RESULT_LIST_SCHEMA)
    )
    stored = stored.withColumn(
        "numbers",
        F.array_compact(
            F.transform("result.value", lambda pair: parse_decimal(F.get(pair, 1)))
        ),
    )
    return stored.select(
        "response_id",
        "expr",
        "snapshot_key",
        F.size("result").alias("series_count"),
        F.aggregate(
            "result.metric",
            F.lit(0),
            lambda acc, labels: acc
            + F.when(labels.isNull(), 0).otherwise(F.size(labels)),
        ).alias("label_count"),
        F.when(
            F.size("numbers") > 0,
            F.aggregate("numbers", F.lit(0.0), lambda acc, x: acc + x),
        ).alias("value_sum"),
    )


def exposition_to_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each scrape as one JSON object of key-value pairs, then read back and return the entries.

    The objects are written to ``snapshots``, and failed scrapes to ``failed_scrapes``.
    """
    configure(spark, data_dir)
    out_dir = resolve_output_dir(spark, output_dir)
    scrapes = spark.read.schema(SCRAPE_TEXTS_SCHEMA).parquet(
        f"{data_dir}/scrape_texts.parquet"
    )
    entries = text_formats.parse_key_values(
        text_formats.extract_scrape_lines(scrapes), ["scrape_id"]
    )
    entry_maps = entries.groupBy("scrape_id").agg(
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("entry_key", "entry_value")))
        ).alias("entries")
    )
    classified = classify_text_responses(scrapes).drop("body").distinct()
    valid = (
        classified.where(F.col("verdict") == "ok")
        .drop("http_status", "verdict")
        .join(entry_maps, "scrape_id", "left")
    )
    valid = valid.withColumn("entries", F.coalesce("entries", F.create_map()))
    run_concurrently(
        spark,
        lambda: valid.write.options(**TIMESTAMP_OPTIONS).json(
            f"{out_dir}/snapshots", mode="overwrite"
        ),
        lambda: classified.where(F.col("verdict") != "ok").write.parquet(
            f"{out_dir}/failed_scrapes", mode="overwrite"
        ),
    )
    snapshots = (
        spark.read.schema(valid.schema)
        .options(**TIMESTAMP_OPTIONS)
        .json(f"{out_dir}/snapshots")
    )
    return snapshots.select(
        "scrape_id", F.explode("entries").alias("entry_key", "entry_value")
    )


def parse_exposition_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse scrape payloads into typed samples. Malformed lines are written to ``rejected_lines``."""
    configure(spark, data_dir)
    out_dir = resolve_output_dir(spark, output_dir)
    scrapes = spark.read.schema(SCRAPE_TEXTS_SCHEMA).parquet(
        f"{data_dir}/scrape_texts.parquet"
    )
    samples, rejected = text_formats.parse_samples(
        text_formats.extract_scrape_lines(scrapes, in_pieces=True)
    )
    rejected.select("scrape_id", "line_no", "line", "reason").write.parquet(
        f"{out_dir}/rejected_lines", mode="overwrite"
    )
    return samples.select("scrape_id", "line_no", "metric", "labels", "ts", "value")


def triage_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Classify every JSON response, and write it to either the ``good`` or the ``rejected`` table.

    With ``strict``, any failure raises ``FetchError`` before anything is written.
    """
    configure(spark, data_dir)
    classified_dfs = []
    for table, (id_column, body_format) in FETCH_TABLES.items():
        raw_df = spark.read.schema(SCHEMAS[table]).parquet(
            f"{data_dir}/{table}.parquet"
        )
        source_cols = [
            F.lit(table).alias("source_table"),
            F.col(id_column).alias("fetch_id"),
        ]
        classified_dfs.append(
            classify_responses(raw_df, body_format).select(
                *source_cols, "http_status", "verdict", "body"
            )
        )
    responses = reduce(DataFrame.unionByName, classified_dfs)
    valid = responses.where(F.col("verdict") == "ok")
    rejected = responses.where(F.col("verdict") != "ok")
    if strict:
        raise_on_failure(rejected)
    out_dir = resolve_output_dir(spark, output_dir)
    run_concurrently(
        spark,
        lambda: valid.write.parquet(f"{out_dir}/good", mode="overwrite"),
        lambda: rejected.write.parquet(f"{out_dir}/rejected", mode="overwrite"),
    )
    return (
        spark.read.schema(responses.schema)
        .parquet(f"{out_dir}/good", f"{out_dir}/rejected")
        .drop("body")
    )

"""Jobs that extract dashboard metadata and backfill panel query results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.core.workspace import resolve_output_dir
from tidegauge.functions import Instant, to_epoch
from tidegauge.plans import defaults
from tidegauge.session import configure
from tidegauge.sources import dashboards
from tidegauge.sources.fetching import ResponseSource, HttpResponseSource, replay_latest
from tidegauge.sources.json_formats import (
    RESULTS_FORMAT,
    get_failed_responses,
    raise_on_failure,
    flatten_range_outer,
    classify_responses,
)
from tidegauge.sources.requests import HISTORY_STEP_S, build_history_requests
from tidegauge.sources.tables import (
    DASHBOARD_DOCS_SCHEMA,
    DASHBOARD_INDEX_SCHEMA,
    DATASOURCES_SCHEMA,
    QUERY_RESPONSES_SCHEMA,
)

REQUESTS_PER_SERVICE = f"sum({defaults.DURATION_COUNT}) by(service_name)"


def datasource_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write each dashboard's datasources, with their metric prefixes and panels, to ``catalog`` as JSON."""
    configure(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    dashboard_docs = spark.read.schema(DASHBOARD_DOCS_SCHEMA).parquet(
        f"{data_dir}/dashboard_docs.parquet"
    )
    failed_responses = get_failed_responses(dashboard_docs, dashboards.DASHBOARD_FORMAT)
    failed_responses.write.parquet(f"{output_root}/failed_dashboards", mode="overwrite")
    if strict:
        raise_on_failure(failed_responses)

    catalog = dashboards.datasource_catalog(
        dashboards.extract_runnable_targets(dashboard_docs)
    )
    catalog.write.json(f"{output_root}/catalog", mode="overwrite")
    return spark.read.schema(catalog.schema).json(f"{output_root}/catalog")


def panel_query_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every panel with the datasource and expression of each of its targets."""
    configure(spark, data_dir)
    dashboard_docs = spark.read.schema(DASHBOARD_DOCS_SCHEMA).parquet(
        f"{data_dir}/dashboard_docs.parquet"
    )
    targets = dashboards.extract_panel_targets(dashboard_docs)
    display_columns = [
        F.when(
            F.col("target_pos") > 0,
            F.coalesce("datasource_uid", F.lit(dashboards.DATASOURCE_PLACEHOLDER)),
        ).alias("datasource_uid"),
        F.when(
            F.col("target_pos") > 0,
            F.coalesce("expr", F.lit(dashboards.EXPRESSION_PLACEHOLDER)),
        ).alias("expr"),
    ]
    return targets.select(
        "dashboard_id",
        "panel_pos",
        "target_pos",
        "panel_id",
        "panel_title",
        "panel_type",
        *display_columns,
        "runnable",
    )


def all_dashboard_panels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the panels of all indexed dashboards in either layout, writing skipped ones to ``skipped_dashboards``."""
    configure(spark, data_dir)
    dashboard_index = spark.read.schema(DASHBOARD_INDEX_SCHEMA).parquet(
        f"{data_dir}/dashboard_index.parquet"
    )
    dashboard_docs = spark.read.schema(DASHBOARD_DOCS_SCHEMA).parquet(
        f"{data_dir}/dashboard_docs.parquet"
    )
    panels, skipped_dashboards = dashboards.extract_indexed_panels(
        dashboard_index, dashboard_docs
    )
    skipped_dashboards.write.parquet(
        f"{resolve_output_dir(spark, output_dir)}/skipped_dashboards", mode="overwrite"
    )
    return panels.select(
        "dashboard_id",
        "panel_pos",
        "dashboard_title",
        "layout",
        "panel_id",
        "panel_title",
    )


def resolve_panel_datasources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each panel's datasource reference to identify the panels that must be skipped."""
    configure(spark, data_dir)
    dashboard_docs = spark.read.schema(DASHBOARD_DOCS_SCHEMA).parquet(
        f"{data_dir}/dashboard_docs.parquet"
    )
    panels = dashboards.extract_panels(dashboard_docs)
    datasources = spark.read.schema(DATASOURCES_SCHEMA).parquet(
        f"{data_dir}/datasources.parquet"
    )
    resolved_panels = dashboards.resolve_datasources(panels, datasources)
    return resolved_panels.select(
        "dashboard_id",
        "panel_pos",
        "panel_id",
        "state",
        "datasource_name",
        "datasource_id",
        "datasource_uid",
    )


def panel_requests(
    spark: SparkSession,
    data_dir: str,
    expr: str = REQUESTS_PER_SERVICE,
    panel_id: int | None = None,
    hours: int = 24,
    step_s: int = 60,
) -> DataFrame:
    """Build range requests for each panel: one for ``expr`` and one for its first target, if any.

    Each request covers the ``hours`` hours before the dashboard was fetched.
    """
    configure(spark, data_dir)
    dashboard_docs = spark.read.schema(DASHBOARD_DOCS_SCHEMA).parquet(
        f"{data_dir}/dashboard_docs.parquet"
    )
    panels = dashboards.extract_panels(dashboard_docs)
    if panel_id is not None:
        panels = panels.where(F.col("panel_id") == panel_id)
    expr_by_mode = F.create_map(
        F.lit("fixed"),
        F.lit(expr),
        F.lit("first_target"),
        F.nullif(F.get("panel.targets", 0)["expr"], F.lit("")),
    )
    requests = panels.select(
        "*", F.explode(expr_by_mode).alias("request_mode", "expr")
    ).where(F.col("expr").isNotNull())
    end_s = to_epoch("fetched_at", "s")
    range_columns = [
        (end_s - hours * 3600).alias("from_s"),
        end_s.alias("to_s"),
        F.lit(step_s).alias("step_s"),
    ]
    return requests.select(
        "dashboard_id", "panel_pos", "request_mode", "panel_id", "expr", *range_columns
    )


def panel_range_backfill(
    spark: SparkSession,
    data_dir: str,
    start: Instant = defaults.PERIOD_START,
    end: Instant = defaults.PERIOD_END,
    step_s: int = HISTORY_STEP_S,
    source: ResponseSource | None = None,
) -> DataFrame:
    """Backfill every panel's time series, with one request per dashboard and expression.

    The points are joined back to each target that uses the expression. Responses come from ``source``,
    falling back to the configured servers and then to recorded responses.
    """
    configure(spark, data_dir)
    join_keys = ["dashboard_id", "expr"]
    source = source or HttpResponseSource.from_settings(spark)
    if source is None:
        recorded_responses = spark.read.schema(QUERY_RESPONSES_SCHEMA).parquet(
            f"{data_dir}/query_responses.parquet"
        )
        source = replay_latest(
            recorded_responses.where(F.col("query_kind") == "range"), join_keys
        )
    dashboard_docs = spark.read.schema(DASHBOARD_DOCS_SCHEMA).parquet(
        f"{data_dir}/dashboard_docs.parquet"
    )
    targets = dashboards.extract_panel_targets(dashboard_docs).where(
        F.col("expr") != ""
    )
    responses = source(
        build_history_requests(
            targets.select(*join_keys).distinct(), start, end, step_s
        )
    )
    state = (
        F.when(F.col("verdict") == "ok", "ok")
        .when(F.col("attempts") == 0, "unanswered")
        .otherwise("failed")
    )
    points = targets.join(
        flatten_range_outer(classify_responses(responses, RESULTS_FORMAT)).withColumn(
            "state", state
        ),
        join_keys,
    )
    return points.select(
        "dashboard_id",
        "panel_pos",
        "target_pos",
        "expr",
        "state",
        "labels",
        "ts",
        "value",
    )

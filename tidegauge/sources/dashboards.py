"""Extract panels, query targets and datasources from dashboard definitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions import metric_prefix
from tidegauge.sources.json_formats import (
    BodyFormat,
    documents,
    classify_responses,
    drop_response_body,
)

# Display values for missing fields.
DEFAULT_PANEL_TITLE = "Unnamed Panel"
DEFAULT_PANEL_TYPE = "Unknown"
DATASOURCE_PLACEHOLDER = "Unknown datasource"
EXPRESSION_PLACEHOLDER = "No query found"

# The panel-level datasource is a name in older documents and an object in newer ones.
_PANELS_SCHEMA = """array<struct<id: long, title: string, type: string, datasource: variant,
                          targets: array<struct<expr: string, datasource: struct<uid: string, type: string>>>>>"""

DASHBOARD_FORMAT = BodyFormat(
    f"struct<dashboard: struct<panels: {_PANELS_SCHEMA}, rows: array<struct<panels: {_PANELS_SCHEMA}>>>>",
    lambda doc: doc["dashboard"].isNotNull(),
)


def extract_panels(responses: DataFrame) -> DataFrame:
    """Return one row per top-level ``panel``.

    Adds ``panel_pos`` (1-based), ``panel_id``, ``panel_title`` and ``panel_type``.
    """
    return _explode_panels(
        documents(responses, DASHBOARD_FORMAT), "doc.dashboard.panels"
    )


def extract_panel_targets(responses: DataFrame) -> DataFrame:
    """Return one row per target, with a 1-based ``target_pos``. A panel without targets gets a null target at 0.

    A target is ``runnable`` if it has both a non-empty ``expr`` and a ``datasource_uid``.
    """
    targets = extract_panels(responses).select(
        "*", F.posexplode_outer("panel.targets").alias("target_pos", "target")
    )
    return targets.withColumns(
        {
            "target_pos": F.coalesce(F.col("target_pos") + 1, F.lit(0)),
            "datasource_uid": F.col("target.datasource.uid"),
            "datasource_type": F.col("target.datasource.type"),
            "expr": F.col("target.expr"),
            "runnable": F.coalesce(
                (F.col("target.expr") != "")
                & F.col("target.datasource.uid").isNotNull(),
                F.lit(False),
            ),
        }
    ).drop("panel", "target")


def extract_runnable_targets(responses: DataFrame) -> DataFrame:
    """Return the runnable targets, with the metric ``prefix`` of each expression."""
    return (
        extract_panel_targets(responses)
        .where(F.col("runnable"))
        .withColumn("prefix", metric_prefix("expr"))
    )


def datasource_catalog(targets: DataFrame) -> DataFrame:
    """Collect target prefixes and panels in document order, grouped by dashboard, datasource and panel type.

    Each datasource takes the type of its first occurrence in the dashboard. Group size is bounded by document size.
    """
    window = Window.partitionBy("dashboard_id", "datasource_uid").orderBy(
        "panel_pos", "target_pos"
    )
    typed_targets = targets.withColumn(
        "datasource_type", F.first("datasource_type").over(window)
    )
    usages = typed_targets.groupBy(
        "dashboard_id", "datasource_uid", "panel_type", "datasource_type"
    ).agg(
        F.sort_array(
            F.collect_list(
                F.struct("panel_pos", "target_pos", "prefix", "panel_id", "panel_title")
            )
        ).alias("uses")
    )
    return usages.withColumns(
        {
            "prefixes": F.col("uses.prefix"),
            "panel_ids": F.col("uses.panel_id"),
            "panel_titles": F.col("uses.panel_title"),
        }
    ).drop("uses")


def extract_indexed_panels(
    index: DataFrame, responses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the panels of all indexed dashboards in either ``layout``, and skipped dashboards with a ``reason``."""
    indexed = index.select(
        "dashboard_id", F.col("title").alias("dashboard_title")
    ).distinct()
    parsed = classify_responses(responses, DASHBOARD_FORMAT).select(
        "dashboard_id",
        "verdict",
        F.when(F.col("doc.dashboard.panels").isNotNull(), "panels")
        .when(F.col("doc.dashboard.rows").isNotNull(), "rows")
        .alias("layout"),
        F.coalesce(
            "doc.dashboard.panels",
            F.flatten(F.array_compact("doc.dashboard.rows.panels")),
        ).alias("all_panels"),
    )
    dashboards = indexed.join(parsed, "dashboard_id", "left")
    skip_reason = (
        F.when(F.col("verdict").isNull(), "no_document")
        .when(F.col("verdict") != "ok", F.col("verdict"))
        .when(F.col("layout").isNull(), "no_layout")
        .when(F.size("all_panels") == 0, "no_panels")
        .alias("reason")
    )
    skipped = dashboards.select("dashboard_id", "dashboard_title", skip_reason).where(
        F.col("reason").isNotNull()
    )
    return (
        _explode_panels(dashboards, "all_panels").drop("all_panels", "verdict"),
        skipped,
    )


def resolve_datasources(panels: DataFrame, datasources: DataFrame) -> DataFrame:
    """Join each panel to its datasource by name. ``state`` is ``resolved`` or the reason the lookup failed."""
    with_types = panels.withColumn(
        "_kind", F.coalesce(F.schema_of_variant("panel.datasource"), F.lit("VOID"))
    )
    with_names = with_types.withColumn(
        "datasource_name",
        F.when(
            F.col("_kind") == "STRING",
            F.nullif(F.col("panel.datasource").cast("string"), F.lit("")),
        ),
    )
    lookup = get_latest_datasources(datasources, "datasource_name")
    state = (
        F.when(~F.col("_kind").isin("VOID", "STRING"), "not_a_name")
        .when(F.col("datasource_name").isNull(), "missing")
        .when(F.col("datasource_id").isNull(), "unknown")
        .otherwise("resolved")
    )
    return (
        with_names.drop("panel")
        .join(lookup, "datasource_name", "left")
        .withColumn("state", state)
        .drop("_kind")
    )


def get_latest_datasources(datasources: DataFrame, key: str) -> DataFrame:
    """Deduplicate datasources by ``key``, keeping the most recently registered (highest ``datasource_id``)."""
    value_cols = [name for name in datasources.columns if name != key]
    latest = datasources.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), "datasource_id").alias("newest")
    )
    return latest.select(key, "newest.*")


def _explode_panels(dashboards: DataFrame, panels_col: str) -> DataFrame:
    return drop_response_body(
        dashboards.select("*", F.posexplode(panels_col).alias("panel_pos", "panel"))
    ).withColumns(
        {
            "panel_pos": F.col("panel_pos") + 1,
            "panel_id": F.col("panel.id"),
            "panel_title": F.coalesce("panel.title", F.lit(DEFAULT_PANEL_TITLE)),
            "panel_type": F.coalesce("panel.type", F.lit(DEFAULT_PANEL_TYPE)),
        }
    )

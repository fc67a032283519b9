"""Build DataFrames of HTTP requests from runs, dashboards and scrape targets.

Each builder keeps its input columns and adds ``server`` (the endpoint name), ``path`` and
``payload`` (the JSON body of a POST, or null). Hosts and credentials are never stored in a DataFrame.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions import Instant, timestamp_literal, parse_time, to_epoch
from tidegauge.sources.dashboards import get_latest_datasources
from tidegauge.sources.json_formats import INSTANT_QUERY, RANGE_QUERY

DASHBOARD_SERVER = "dashboards"
METRIC_STORE = "store"
SCRAPE_TARGET = "scrape"
RATE_PATH = "/api/ds/query"

# Minimum step of a rate request, and the maximum number of points it may return per series.
INTERVAL_MS = 15_000
MAX_POINTS = 1539
# Step used when requesting a panel's long-term history.
HISTORY_STEP_S = 12_000


def with_run_bounds(runs: DataFrame) -> DataFrame:
    """Parse the local-time bounds into ``from_ms`` and ``to_ms`` (epoch milliseconds); null if malformed."""

    def parse_bound(column: str) -> Column:
        return to_epoch(parse_time(column, fractions=False), "ms") - F.coalesce(
            "utc_offset_min", F.lit(0)
        ) * F.lit(60000).cast("long")

    return runs.withColumns(
        {"from_ms": parse_bound("from_text"), "to_ms": parse_bound("to_text")}
    )


def slice_ranges(ranges: DataFrame, slice_ms: int) -> DataFrame:
    """Split each time range into non-overlapping slices so that long ranges keep their resolution."""
    slice_starts = ranges.withColumn(
        "_start",
        F.explode(
            F.sequence("from_ms", F.greatest("from_ms", "to_ms"), F.lit(slice_ms))
        ),
    )
    return slice_starts.withColumns(
        {
            "from_ms": F.col("_start"),
            "to_ms": F.least("to_ms", F.col("_start") + (slice_ms - 1)),
        }
    ).drop("_start")


def build_rate_requests(
    metrics: DataFrame,
    datasources: DataFrame,
    interval_ms: int = INTERVAL_MS,
    max_points: int = MAX_POINTS,
) -> DataFrame:
    """Build a rate request per ``metric``: a range query from ``from_ms`` to ``to_ms`` and an instant query at the end.

    Also adds ``datasource_type``, ``expr``, ``interval_ms`` and ``max_points``.
    """
    datasource_types = get_latest_datasources(datasources, "datasource_uid").select(
        "datasource_uid", "datasource_type"
    )
    queries = metrics.join(datasource_types, "datasource_uid", "left").withColumns(
        {
            "expr": F.concat(F.lit("rate("), "metric", F.lit("[$__rate_interval])")),
            "interval_ms": F.lit(interval_ms),
            "max_points": F.lit(max_points),
        }
    )

    def build_query(ref_id: str, is_instant: bool) -> Column:
        datasource = F.struct(
            F.col("datasource_type").alias("type"), F.col("datasource_uid").alias("uid")
        )
        # Set the unused flag to null so that it is omitted from the JSON.
        return F.struct(
            F.lit(ref_id).alias("refId"),
            "expr",
            F.lit(None if is_instant else True).alias("range"),
            F.lit(True if is_instant else None).alias("instant"),
            datasource.alias("datasource"),
            F.col("interval_ms").alias("intervalMs"),
            F.col("max_points").alias("maxDataPoints"),
        )

    payload = F.struct(
        F.array(
            build_query(RANGE_QUERY, is_instant=False),
            build_query(INSTANT_QUERY, is_instant=True),
        ).alias("queries"),
        F.col("from_ms").cast("string").alias("from"),
        F.col("to_ms").cast("string").alias("to"),
    )
    return _with_request_columns(
        queries, DASHBOARD_SERVER, F.lit(RATE_PATH), F.to_json(payload)
    )


def build_dashboard_requests(dashboards: DataFrame) -> DataFrame:
    """Build a request for the definition of each ``dashboard_uid``."""
    return _with_request_columns(
        dashboards,
        DASHBOARD_SERVER,
        F.concat(F.lit("/api/dashboards/uid/"), _url_encode("dashboard_uid")),
    )


def build_metric_name_requests(runs: DataFrame) -> DataFrame:
    """Build requests that list the metric names of each ``datasource_uid`` between ``from_ms`` and ``to_ms``."""
    path = F.concat(
        F.lit("/api/datasources/uid/"),
        _url_encode("datasource_uid"),
        F.lit("/resources/api/v1/label/__name__/values"),
        F.lit("?start="),
        F.floor(F.col("from_ms") / 1000),
        F.lit("&end="),
        F.floor(F.col("to_ms") / 1000),
    )
    return _with_request_columns(runs, DASHBOARD_SERVER, path)


def build_range_requests(queries: DataFrame) -> DataFrame:
    """Build a metric store range query for each ``expr`` from ``from_s`` to ``to_s``, every ``step_s`` seconds."""
    path = F.concat(
        F.lit("/api/v1/query_range?query="),
        _url_encode("expr"),
        F.lit("&start="),
        "from_s",
        F.lit("&end="),
        "to_s",
        F.lit("&step="),
        "step_s",
        F.lit("s"),
    )
    return _with_request_columns(queries, METRIC_STORE, path)


def build_history_requests(
    queries: DataFrame, start: Instant, end: Instant, step_s: int = HISTORY_STEP_S
) -> DataFrame:
    """Call ``build_range_requests`` with the same bounds and step for every ``expr``."""
    from_s, to_s = (to_epoch(timestamp_literal(bound), "s") for bound in (start, end))
    return build_range_requests(
        queries.withColumns({"from_s": from_s, "to_s": to_s, "step_s": F.lit(step_s)})
    )


def build_instant_requests(queries: DataFrame) -> DataFrame:
    """Build a metric store instant query for the current value of each ``expr``."""
    return _with_request_columns(
        queries,
        METRIC_STORE,
        F.concat(F.lit("/api/v1/query?query="), _url_encode("expr")),
    )


def build_scrape_requests(targets: DataFrame) -> DataFrame:
    """Build a request to scrape the ``/metrics`` page of each ``instance``."""
    return _with_request_columns(targets, SCRAPE_TARGET, F.lit("/metrics"))


def _with_request_columns(
    df: DataFrame, server: str, path: Column, payload: Column | None = None
) -> DataFrame:
    return df.withColumns(
        {
            "server": F.lit(server),
            "path": path,
            "payload": F.lit(payload).cast("string"),
        }
    )


def _url_encode(column: str) -> Column:
    return F.replace(F.url_encode(column), F.lit("+"), F.lit("%20"))

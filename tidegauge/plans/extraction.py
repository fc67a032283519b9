"""Jobs that extract metrics from a monitoring stack into archives and tables."""

import math
from functools import partial, reduce
from itertools import chain, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.core.files import Folder, publish
from tidegauge.core.workspace import run_concurrently, resolve_output_dir
from tidegauge.functions import Instant, timestamp_literal
from tidegauge.operators.cleaning import newest_per_key
from tidegauge.operators.reshaping import stack_points
from tidegauge.plans import defaults
from tidegauge.session import configure
from tidegauge.sinks.csv_tables import CsvTables
from tidegauge.sinks.stored_tables import MergeOnReadTable, key_range_agg
from tidegauge.sources import fetching, requests
from tidegauge.sources.dashboards import DASHBOARD_FORMAT, extract_runnable_targets
from tidegauge.sources.fetching import (
    ResponseSource,
    RequestLog,
    HttpResponseSource,
    replay_latest_valid,
    replay_latest,
    replay_until_valid,
)
from tidegauge.sources.json_formats import (
    FRAME_STATUS_FORMAT,
    INSTANT_QUERY,
    RANGE_QUERY,
    get_failed_responses,
    flatten_frames,
    frame_points,
    filter_responses_with_points,
    extract_metric_names,
    raise_on_failure,
    extract_frames,
    classify_responses,
)
from tidegauge.sources.remote_table import read_remote_table, create_replay_servers
from tidegauge.sources.tables import (
    DASHBOARD_DOCS_SCHEMA,
    DASHBOARD_INDEX_SCHEMA,
    DATASOURCES_SCHEMA,
    FRAME_RESPONSES_SCHEMA,
    NAME_RESPONSES_SCHEMA,
    QUERY_RESPONSES_SCHEMA,
    SCRAPE_TEXTS_SCHEMA,
)

REQUEST_KEY = ("run_id", "metric")
TABLE_KEY = ("datasource_uid", "metric")
FETCH_ORDER = ("fetched_at", "response_id", "frame_pos", "point_pos")


def backfill_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a range and an instant rate query for each metric in each extraction run.

    The JSON payloads, one per run and metric, are written to ``requests``. Runs with invalid time bounds
    are written to ``mistyped_runs``.
    """
    configure(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    name_responses = spark.read.schema(NAME_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/name_responses.parquet"
    )
    runs = requests.with_run_bounds(name_responses)
    datasources = spark.read.schema(DATASOURCES_SCHEMA).parquet(
        f"{data_dir}/datasources.parquet"
    )
    rate_requests = requests.build_rate_requests(
        extract_metric_names(runs.dropna(subset=["from_ms", "to_ms"])), datasources
    )
    payloads = rate_requests.select(*REQUEST_KEY, "server", "path", "payload")
    run_concurrently(
        spark,
        lambda: payloads.write.parquet(f"{output_root}/requests", mode="overwrite"),
        lambda: _write_mistyped_runs(runs, output_root),
    )
    is_instant_by_ref_id = F.create_map(
        F.lit(RANGE_QUERY), F.lit(False), F.lit(INSTANT_QUERY), F.lit(True)
    )
    return rate_requests.select(
        *REQUEST_KEY,
        F.explode(is_instant_by_ref_id).alias("ref_id", "is_instant"),
        "datasource_uid",
        "datasource_type",
        "expr",
        "from_ms",
        "to_ms",
        "interval_ms",
        "max_points",
    )


def sliced_backfill_requests(
    spark: SparkSession, data_dir: str, max_points: int = requests.MAX_POINTS
) -> DataFrame:
    """Build full-resolution backfill requests, splitting each run's range into slices of at most ``max_points`` steps."""
    configure(spark, data_dir)
    name_responses = spark.read.schema(NAME_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/name_responses.parquet"
    )
    runs = requests.with_run_bounds(name_responses).where(
        F.col("from_ms") <= F.col("to_ms")
    )
    slices = requests.slice_ranges(
        extract_metric_names(runs), max_points * requests.INTERVAL_MS
    )
    datasources = spark.read.schema(DATASOURCES_SCHEMA).parquet(
        f"{data_dir}/datasources.parquet"
    )
    rate_requests = requests.build_rate_requests(
        slices, datasources, max_points=max_points
    )
    return rate_requests.select(
        *REQUEST_KEY, "datasource_uid", "datasource_type", "expr", "from_ms", "to_ms"
    )


def extract_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    source: ResponseSource | None = None,
) -> DataFrame:
    """Extract all metrics from the datasources that dashboards use, and return the written tables.

    Usable responses are written to ``archive`` as JSON, and their points to one CSV table per datasource
    and metric in ``metrics``. Failed metrics are recorded in ``failed_metrics`` without failing the job.
    With ``strict``, a failed dashboard fetch raises an error. A rerun overwrites all outputs.
    """
    configure(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    dashboard_docs = spark.read.schema(DASHBOARD_DOCS_SCHEMA).parquet(
        f"{data_dir}/dashboard_docs.parquet"
    )
    failed_dashboards = get_failed_responses(dashboard_docs, DASHBOARD_FORMAT)
    failed_dashboards.write.parquet(
        f"{output_root}/failed_dashboards", mode="overwrite"
    )
    if strict:
        raise_on_failure(failed_dashboards)

    referenced_datasources = (
        extract_runnable_targets(dashboard_docs).select("datasource_uid").distinct()
    )
    name_responses = spark.read.schema(NAME_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/name_responses.parquet"
    )
    runs = requests.with_run_bounds(name_responses).join(
        referenced_datasources, "datasource_uid", "semi"
    )
    datasources = spark.read.schema(DATASOURCES_SCHEMA).parquet(
        f"{data_dir}/datasources.parquet"
    )
    rate_requests = requests.build_rate_requests(
        extract_metric_names(runs), datasources
    )
    source = source or HttpResponseSource.from_settings(spark)
    if source is None:
        recorded_responses = spark.read.schema(FRAME_RESPONSES_SCHEMA).parquet(
            f"{data_dir}/frame_responses.parquet"
        )
        source = replay_latest_valid(
            recorded_responses, REQUEST_KEY, FRAME_STATUS_FORMAT
        )

    responses = classify_responses(source(rate_requests), FRAME_STATUS_FORMAT)
    responses = responses.select(
        *TABLE_KEY, "run_id", "response_id", "http_status", "verdict", "body"
    ).checkpoint()
    usable_responses = responses.where(F.col("verdict").isin("ok", "query_error")).drop(
        "verdict"
    )
    frames = extract_frames(usable_responses).select(
        *TABLE_KEY, "run_id", "frame_pos", "label_map", "points", "frame"
    )
    tables = CsvTables(
        f"{output_root}/metrics", TABLE_KEY, "ts timestamp_ltz, value double"
    )
    failed_metrics = responses.where(F.col("verdict") != "ok").drop("body")
    # Rebalance so that a small table is written as one file and a large one is split across many tasks.
    archive_writer = (
        usable_responses.drop("http_status")
        .hint("rebalance", *TABLE_KEY)
        .write.partitionBy(*TABLE_KEY)
        .mode("overwrite")
    )
    run_concurrently(
        spark,
        lambda: failed_metrics.write.parquet(
            f"{output_root}/failed_metrics", mode="overwrite"
        ),
        lambda: archive_writer.option("partitionOverwriteMode", "static").json(
            f"{output_root}/archive"
        ),
        lambda: tables.write(
            frames.checkpoint(),
            frame_points,
            order=["run_id", "frame_pos", "point_pos"],
        ),
    )
    return tables.read(spark).select(*TABLE_KEY, "ts", "value", "labels")


def resume_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: int = 2,
    source: ResponseSource | None = None,
) -> DataFrame:
    """Send all rate requests for a backfill, and return the outcome of each.

    Outcomes and successful responses are persisted to the request log in ``ledger``. Requests are sent in ``runs``
    batches. Each batch, and any later call, resumes from the log alone, so completed requests are never resent.
    Responses come from ``source``, falling back to the configured servers and then to recorded responses.
    """
    configure(spark, data_dir)
    source = source or HttpResponseSource.from_settings(spark)
    if source is None:
        recorded_responses = spark.read.schema(FRAME_RESPONSES_SCHEMA).parquet(
            f"{data_dir}/frame_responses.parquet"
        )
        source = replay_until_valid(
            recorded_responses, REQUEST_KEY, FRAME_STATUS_FORMAT
        )

    name_responses = spark.read.schema(NAME_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/name_responses.parquet"
    )
    runs_with_bounds = requests.with_run_bounds(name_responses)
    datasources = spark.read.schema(DATASOURCES_SCHEMA).parquet(
        f"{data_dir}/datasources.parquet"
    )
    rate_requests = requests.build_rate_requests(
        extract_metric_names(runs_with_bounds), datasources
    )
    request_schema = "run_id long, metric string, datasource_uid string"
    request_log = RequestLog(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/ledger",
        request_schema,
        REQUEST_KEY,
        FRAME_STATUS_FORMAT,
    )
    for remaining_batches in range(runs, 0, -1):
        request_log.run(rate_requests, source, share=1 / remaining_batches)
    return request_log.outcomes().drop("body")


def refresh_metric_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Refresh each (datasource, metric) partition in ``tables`` from its latest response that contains points.

    Responses are loaded in ``runs`` batches, oldest first. Dynamic partition overwrite replaces only the
    partitions that a batch has points for, so failed or absent metrics keep their existing data.
    """
    configure(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/tables"
    schema = "datasource_uid string, metric string, response_id long, ts timestamp_ltz, value double, labels string"
    data_columns = ["response_id", "ts", "value", "labels"]
    Folder(spark, path).create()
    responses = spark.read.schema(FRAME_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/frame_responses.parquet"
    )
    for batch in _split_by_fetch_time(responses, runs):
        order_columns = ["fetched_at", "response_id"]
        latest_responses = newest_per_key(
            filter_responses_with_points(batch).select(*TABLE_KEY, *order_columns),
            TABLE_KEY,
            order_columns,
        )
        points = flatten_frames(
            batch.join(latest_responses.select("response_id"), "response_id", "semi")
        )
        (
            points.select(*TABLE_KEY, *data_columns)
            .hint("rebalance", *TABLE_KEY)
            .write.option("partitionOverwriteMode", "dynamic")
            .partitionBy(*TABLE_KEY)
            .parquet(path, mode="overwrite")
        )
    # Partition paths don't distinguish empty strings from null. These columns are never null, so restore the former.
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*TABLE_KEY, *data_columns)
        .fillna("", list(TABLE_KEY))
    )


def upsert_metric_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Upsert overlapping extractions into ``history``, keeping the most recently fetched version of each point.

    Responses are merged in ``runs`` batches, each of which writes only its own points. A batch reads only
    the segments that overlap its fetch time range, and skips the responses already stored there.
    """
    configure(spark, data_dir)
    point_key = [*TABLE_KEY, "labels", "ts"]
    schema = """datasource_uid string, metric string, labels string, ts timestamp_ltz, value double,
                fetched_at timestamp_ltz, response_id long, frame_pos int, point_pos int"""
    deduplicate = partial(newest_per_key, keys=point_key, newest_by=FETCH_ORDER)
    history = MergeOnReadTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/history",
        schema,
        deduplicate,
        ["ts", "fetched_at"],
    )
    responses = spark.read.schema(FRAME_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/frame_responses.parquet"
    )
    for batch in _split_by_fetch_time(responses, runs):
        fetch_range = batch.agg(key_range_agg(batch, "fetched_at")).first()[0]
        existing_keys = (
            history.changes(within={"fetched_at": [fetch_range]})
            .select("response_id", "fetched_at")
            .distinct()
        )
        new_responses = batch.join(existing_keys, existing_keys.columns, "anti")
        history.append(
            deduplicate(
                flatten_frames(new_responses).select(*point_key, "value", *FETCH_ORDER)
            )
        )
    return history.read().select(*point_key, "value", "response_id")


def remote_metric_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metric: str = defaults.CALLS,
    start: Instant = defaults.REMOTE_START,
    end: Instant = defaults.REMOTE_END,
    slice_steps: int = requests.MAX_POINTS,
    strict: bool = True,
    servers: HttpResponseSource | None = None,
) -> DataFrame:
    """Read one metric's rates over an inclusive time range from every datasource, fetching only the slices needed.

    Responses come from ``servers``, falling back to the configured servers and then to the latest recorded
    version of each point. Every request and its outcome is published to ``requests``. With ``strict``,
    a failed slice then raises an error.
    """
    configure(spark, data_dir)
    servers = servers or HttpResponseSource.from_settings(spark)
    if servers is None:
        recorded_responses = spark.read.schema(FRAME_RESPONSES_SCHEMA).parquet(
            f"{data_dir}/frame_responses.parquet"
        )
        point_key = [*TABLE_KEY, "labels", "ts"]
        recorded_points = flatten_frames(
            recorded_responses.where(F.col("metric") == metric)
        ).select(*point_key, "value", *FETCH_ORDER)
        servers = create_replay_servers(
            newest_per_key(recorded_points, point_key, FETCH_ORDER),
            resolve_output_dir(spark, None),
        )

    datasources = spark.read.schema(DATASOURCES_SCHEMA).parquet(
        f"{data_dir}/datasources.parquet"
    )
    table = read_remote_table(
        datasources, servers, slice_steps=slice_steps, with_requests=True
    )
    rows = table.where(
        (F.col("metric") == metric)
        & F.col("ts").between(timestamp_literal(start), timestamp_literal(end))
    ).checkpoint()
    sent_requests = rows.where(F.col("request").isNotNull()).select(
        *TABLE_KEY, "request.*"
    )
    report = publish(sent_requests, f"{resolve_output_dir(spark, output_dir)}/requests")
    if strict:
        raise_on_failure(report.where(F.col("verdict") != "ok"))
    return rows.where(F.col("request").isNull()).drop("request")


def points_from_frames(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten all rate responses into a ``metric_points`` table, in fetch order.

    ``output_dir`` can then be used as the input to any cleaning, detection or forecasting job.
    """
    configure(spark, data_dir)
    responses = spark.read.schema(FRAME_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/frame_responses.parquet"
    )
    samples = flatten_frames(responses)
    points = stack_points(samples, FETCH_ORDER)
    path = f"{resolve_output_dir(spark, output_dir)}/metric_points.parquet"
    points.write.parquet(path, mode="overwrite")
    return spark.read.schema(points.schema).parquet(path)


def live_metric_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: Instant = defaults.PERIOD_START,
    end: Instant = defaults.PERIOD_END,
    source: ResponseSource | None = None,
) -> DataFrame:
    """Crawl a monitoring stack in parallel, write responses to ``answers`` by request kind, and list every request.

    The crawl fetches indexed dashboards followed by their range and instant query results, and each run's
    metric names followed by their rate frames. It also scrapes the known scrape targets. Responses come
    from ``source``, falling back to the configured servers and then to recorded responses.
    Runs with invalid time bounds are written to ``mistyped_runs``.
    """
    configure(spark, data_dir)
    dashboard_index = spark.read.schema(DASHBOARD_INDEX_SCHEMA).parquet(
        f"{data_dir}/dashboard_index.parquet"
    )
    name_responses = spark.read.schema(NAME_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/name_responses.parquet"
    )
    datasources = spark.read.schema(DATASOURCES_SCHEMA).parquet(
        f"{data_dir}/datasources.parquet"
    )
    scrapes = spark.read.schema(SCRAPE_TEXTS_SCHEMA).parquet(
        f"{data_dir}/scrape_texts.parquet"
    )
    source = source or HttpResponseSource.from_settings(spark)

    def get_response_source(kind: fetching.RequestKind) -> ResponseSource:
        if source is not None:
            return source
        if kind == fetching.DASHBOARD_REQUEST:
            dashboard_docs = spark.read.schema(DASHBOARD_DOCS_SCHEMA).parquet(
                f"{data_dir}/dashboard_docs.parquet"
            )
            recorded_responses = dashboard_docs.withColumn(
                "response_id", F.col("dashboard_id")
            )
        elif kind == fetching.METRIC_NAMES_REQUEST:
            recorded_responses = name_responses.withColumn(
                "response_id", F.col("run_id")
            )
        elif kind == fetching.FRAMES_REQUEST:
            recorded_responses = spark.read.schema(FRAME_RESPONSES_SCHEMA).parquet(
                f"{data_dir}/frame_responses.parquet"
            )
        elif kind == fetching.SCRAPE_REQUEST:
            recorded_responses = scrapes.distinct().withColumn(
                "response_id", F.col("scrape_id")
            )
        else:
            query_responses = spark.read.schema(QUERY_RESPONSES_SCHEMA).parquet(
                f"{data_dir}/query_responses.parquet"
            )
            recorded_responses = query_responses.where(
                F.col("query_kind")
                == ("range" if kind == fetching.RANGE_REQUEST else "instant")
            )
        return replay_latest(kind.with_subject(recorded_responses), ["subject"])

    output_root = resolve_output_dir(spark, output_dir)
    _write_mistyped_runs(requests.with_run_bounds(name_responses), output_root)
    crawler = fetching.Crawler(get_response_source, f"{output_root}/answers")
    crawl_results = run_concurrently(
        spark,
        lambda: crawler.dashboards(dashboard_index, start, end),
        lambda: crawler.runs(name_responses, datasources),
        lambda: crawler.targets(scrapes),
    )
    output_columns = [
        "kind",
        "subject",
        F.url_decode(F.substring_index("path", "?", 1)).alias("path"),
        "http_status",
        "verdict",
    ]
    return reduce(
        DataFrame.unionByName,
        (responses.select(*output_columns) for responses in chain(*crawl_results)),
    )


def _write_mistyped_runs(runs: DataFrame, out: str) -> None:
    invalid_runs = runs.where(F.col("from_ms").isNull() | F.col("to_ms").isNull())
    invalid_runs.select("run_id", "from_text", "to_text").write.parquet(
        f"{out}/mistyped_runs", mode="overwrite"
    )


def _split_by_fetch_time(responses: DataFrame, runs: int) -> list[DataFrame]:
    """Split responses by fetch time into ``runs`` batches of roughly equal size."""
    if runs == 1:
        return [responses]
    fetched_at_s = F.unix_seconds("fetched_at")
    probabilities = [i / runs for i in range(1, runs)]
    boundaries = responses.select(fetched_at_s.alias("second")).approxQuantile(
        "second", probabilities, 0.01
    )
    return [
        responses.where((fetched_at_s >= low) & (fetched_at_s < high))
        for low, high in pairwise([-math.inf, *boundaries, math.inf])
    ]

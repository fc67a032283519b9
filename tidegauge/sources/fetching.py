"""Fetch responses for DataFrames of requests: live HTTP, replay, crawling and resumable backfills."""

from __future__ import annotations

import base64
import math
import os
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.core.tasks import extend_table, result_schema
from tidegauge.core.workspace import checkpoint_with_metrics, run_concurrently
from tidegauge.functions import Instant
from tidegauge.sinks.stored_tables import MergeOnReadTable, key_range_agg
from tidegauge.sources import requests
from tidegauge.sources.dashboards import DASHBOARD_FORMAT, extract_panel_targets
from tidegauge.sources.json_formats import (
    FRAME_STATUS_FORMAT,
    METRIC_NAMES_FORMAT,
    RESULTS_FORMAT,
    BodyFormat,
    extract_metric_names,
    classify_responses,
    classify_text_responses,
)
from tidegauge.sources.requests import DASHBOARD_SERVER, METRIC_STORE, SCRAPE_TARGET

# Live fetching: send a DataFrame of requests in parallel from the executors.

# Columns that every response source appends to a request. Only recorded responses have a ``response_id``.
RESPONSE_SCHEMA = "attempts int, response_id long, http_status int, body string"

ResponseSource = Callable[[DataFrame], DataFrame]

# HTTP statuses that indicate a transient failure. None means no response was received.
_RETRYABLE_STATUSES = {None, 408, 429, 500, 502, 503, 504}
# Responses can be large, so tasks yield them in small Arrow batches.
_BATCH_ROWS = 64


@dataclass(frozen=True)
class Endpoint:
    """A server URL and its credentials. ``{instance}`` in the URL is replaced with the request's instance."""

    url: str
    token: str | None = field(default=None, repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)

    def request(
        self, path: str, payload: str | None, instance: str | None = None
    ) -> Request:
        """Build a GET request, or a POST if there is a payload. Credentials are not forwarded on redirects."""
        base_url = self.url.rstrip("/").replace(
            "{instance}", quote(instance or "", safe=":[]")
        )
        request = Request(base_url + path)
        if payload is not None:
            request.data = payload.encode()
            request.add_header("Content-Type", "application/json")
        if self.token:
            request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        elif self.user:
            credentials = base64.b64encode(
                f"{self.user}:{self.password or ''}".encode()
            ).decode()
            request.add_unredirected_header("Authorization", f"Basic {credentials}")
        return request


def send(request: Request, timeout_s: float) -> tuple[int | None, str | None]:
    """Send a request and return ``(status, body)``, or ``(None, None)`` if no complete response was received."""
    try:
        try:
            response = urlopen(request, timeout=timeout_s)
        except HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpResponseSource:
    """A ``ResponseSource`` that calls live servers, with at most ``tasks * threads`` concurrent requests.

    Transient failures are retried with exponential backoff. Permanent failures are returned as
    ordinary rows, so they don't fail the job.
    """

    endpoints: Mapping[str, Endpoint]
    tasks: int = 16
    threads: int = 4
    max_attempts: int = 3
    timeout_s: float = 60.0
    pause_s: float = 1.0
    transport: Callable[[Request, float], tuple[int | None, str | None]] = send

    @classmethod
    def from_settings(cls, spark: SparkSession) -> HttpResponseSource | None:
        """Create a source from the ``spark.tidegauge.<server>.url`` settings, or return None if none is set.

        ``spark.tidegauge.fetch.tasks`` and ``spark.tidegauge.fetch.threads`` set the parallelism.
        Credentials are read from environment variables to keep them out of Spark's logs:
        ``TIDEGAUGE_<SERVER>_TOKEN``, falling back to ``TIDEGAUGE_<SERVER>_USER`` and ``..._PASSWORD``.
        """
        endpoints = {}
        for server in (DASHBOARD_SERVER, METRIC_STORE, SCRAPE_TARGET):
            if url := spark.conf.get(f"spark.tidegauge.{server}.url", None):
                prefix = f"TIDEGAUGE_{server.upper()}"
                token, user, password = (
                    os.environ.get(f"{prefix}_{name}")
                    for name in ("TOKEN", "USER", "PASSWORD")
                )
                endpoints[server] = Endpoint(url, token, user, password)
        tasks = int(spark.conf.get("spark.tidegauge.fetch.tasks", str(cls.tasks)))
        threads = int(spark.conf.get("spark.tidegauge.fetch.threads", str(cls.threads)))
        return cls(endpoints, tasks, threads) if endpoints else None

    def __call__(self, requests: DataFrame) -> DataFrame:
        """Send the requests eagerly and checkpoint the responses, so later actions don't resend them."""
        schema, arrow_schema = result_schema(
            requests, requests.columns, RESPONSE_SCHEMA
        )

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(self.threads) as pool:
                for batch in batches:
                    for chunk in pa.table(batch).to_batches(_BATCH_ROWS):
                        attempts, statuses, bodies = zip(
                            *pool.map(self.answer, chunk.to_pylist())
                        )
                        response_cols = {
                            "attempts": attempts,
                            "http_status": statuses,
                            "body": bodies,
                        }
                        response_cols["response_id"] = [None] * len(chunk)
                        yield from extend_table(
                            pa.table(chunk), response_cols, arrow_schema
                        ).to_batches()

        return (
            requests.repartition(self.tasks)
            .mapInArrow(fetch_partition, schema)
            .checkpoint()
        )

    def answer(self, row: dict) -> tuple[int, int | None, str | None]:
        """Send one request with retries, and return the attempt count and the final status and body."""
        endpoint = self.endpoints.get(row["server"])
        if endpoint is None or row["path"] is None:
            return 0, None, None
        request = endpoint.request(row["path"], row["payload"], row.get("instance"))
        attempt = 1
        status, body = self.transport(request, self.timeout_s)
        while status in _RETRYABLE_STATUSES and attempt < self.max_attempts:
            time.sleep(self.pause_s * 2 ** (attempt - 1))
            attempt += 1
            status, body = self.transport(request, self.timeout_s)
        return attempt, status, body


# Response sources that replay recorded responses instead of calling a server.
#
# Requests are joined to responses on ``keys``. A request with no recorded response has 0 attempts.


def replay_latest(responses: DataFrame, keys: Sequence[str]) -> ResponseSource:
    """Replay the response with the highest ``response_id`` for each request."""
    selected_ids = responses.groupBy(*keys).agg(
        F.lit(1).alias("attempts"), F.max("response_id").alias("response_id")
    )
    return _make_replay_source(selected_ids, responses, keys)


def replay_latest_valid(
    responses: DataFrame, keys: Sequence[str], body_format: BodyFormat
) -> ResponseSource:
    """Replay the latest valid response for each request, falling back to the latest if none is valid."""
    preferred_id = F.coalesce(
        F.max(F.when(F.col("doc").isNotNull(), F.col("response_id"))),
        F.max("response_id"),
    )
    selected_ids = (
        classify_responses(responses, body_format)
        .groupBy(*keys)
        .agg(F.lit(1).alias("attempts"), preferred_id.alias("response_id"))
    )
    return _make_replay_source(selected_ids, responses, keys)


def replay_until_valid(
    responses: DataFrame, keys: Sequence[str], body_format: BodyFormat
) -> ResponseSource:
    """Simulate retries by replaying each request's responses in order until one is valid or none remain."""
    final_id = F.coalesce(
        F.min(F.when(F.col("doc").isNotNull(), F.col("response_id"))),
        F.max("response_id"),
    ).alias("final_id")
    final_ids = classify_responses(responses, body_format).groupBy(*keys).agg(final_id)
    attempts = (
        responses.select(*keys, "response_id")
        .join(final_ids, list(keys))
        .where(F.col("response_id") <= F.col("final_id"))
    )
    selected_ids = attempts.groupBy(*keys).agg(
        F.count("*").cast("int").alias("attempts"),
        F.max("response_id").alias("response_id"),
    )
    return _make_replay_source(selected_ids, responses, keys)


def _make_replay_source(
    selected_ids: DataFrame, responses: DataFrame, keys: Sequence[str]
) -> ResponseSource:
    """Build a replay source. Responses are selected by ID alone, so bodies are only joined on a unique key."""
    selected = selected_ids.join(
        responses.select("response_id", "http_status", "body"), "response_id"
    )
    selected = selected.select(*keys, "attempts", "response_id", "http_status", "body")
    return lambda requests: (
        requests.join(selected, list(keys), "left").withColumn(
            "attempts", F.coalesce("attempts", F.lit(0))
        )
    )


# Crawling a monitoring stack: the responses to one kind of request are the input for the next.


@dataclass(frozen=True)
class RequestKind:
    """The key columns and response format of a request type. ``body_format`` is None for plain text."""

    name: str
    keys: tuple[str, ...]
    body_format: BodyFormat | None

    def with_subject(self, rows: DataFrame) -> DataFrame:
        """Add a ``subject`` column that concatenates the key columns with ``/``."""
        return rows.withColumn("subject", F.concat_ws("/", *self.keys))


DASHBOARD_REQUEST = RequestKind("dashboard", ("dashboard_id",), DASHBOARD_FORMAT)
RANGE_REQUEST = RequestKind("range", ("expr",), RESULTS_FORMAT)
INSTANT_REQUEST = RequestKind("instant", ("expr",), RESULTS_FORMAT)
METRIC_NAMES_REQUEST = RequestKind("names", ("run_id",), METRIC_NAMES_FORMAT)
FRAMES_REQUEST = RequestKind("frames", ("run_id", "metric"), FRAME_STATUS_FORMAT)
SCRAPE_REQUEST = RequestKind("scrape", ("job", "instance"), None)


@dataclass(frozen=True)
class Crawler:
    """Crawls a monitoring stack and saves the responses to ``<path>/<kind>``.

    Each method returns one DataFrame of responses per request kind. Rows include the
    request columns, ``kind``, ``subject`` and ``verdict``.
    """

    source_for: Callable[[RequestKind], ResponseSource]
    path: str

    def dashboards(
        self, index: DataFrame, start: Instant, end: Instant
    ) -> list[DataFrame]:
        """Fetch the indexed dashboards, then run range and instant queries for their expressions."""
        dashboard_ids = index.select("dashboard_id", "dashboard_uid").distinct()
        dashboard_responses = self._fetch(
            DASHBOARD_REQUEST, requests.build_dashboard_requests(dashboard_ids)
        )
        expressions = (
            extract_panel_targets(dashboard_responses.where(F.col("verdict") == "ok"))
            .where(F.col("expr") != "")
            .select("expr")
            .distinct()
        )
        query_responses = run_concurrently(
            index.sparkSession,
            lambda: self._fetch(
                RANGE_REQUEST, requests.build_history_requests(expressions, start, end)
            ),
            lambda: self._fetch(
                INSTANT_REQUEST, requests.build_instant_requests(expressions)
            ),
        )
        return [dashboard_responses, *query_responses]

    def runs(self, runs: DataFrame, datasources: DataFrame) -> list[DataFrame]:
        """Fetch the metric names for each run with valid time bounds, then the rate frames for each metric."""
        valid_runs = (
            requests.with_run_bounds(runs)
            .select("run_id", "datasource_uid", "from_ms", "to_ms")
            .dropna()
        )
        name_responses = self._fetch(
            METRIC_NAMES_REQUEST, requests.build_metric_name_requests(valid_runs)
        )
        metrics = extract_metric_names(name_responses).select(
            *valid_runs.columns, "metric"
        )
        return [
            name_responses,
            self._fetch(
                FRAMES_REQUEST, requests.build_rate_requests(metrics, datasources)
            ),
        ]

    def targets(self, targets: DataFrame) -> list[DataFrame]:
        """Scrape each distinct ``job`` and ``instance`` pair."""
        return [
            self._fetch(
                SCRAPE_REQUEST,
                requests.build_scrape_requests(
                    targets.select(*SCRAPE_REQUEST.keys).distinct()
                ),
            )
        ]

    def _fetch(self, kind: RequestKind, requests_df: DataFrame) -> DataFrame:
        responses = self.source_for(kind)(
            kind.with_subject(requests_df).dropDuplicates(["subject"])
        )
        if kind.body_format:
            classified = classify_responses(responses, kind.body_format).drop("doc")
        else:
            # A target that responds is up, even if the response body is empty.
            classified = classify_text_responses(responses).replace(
                "no_body", "ok", "verdict"
            )
        result = classified.withColumn("kind", F.lit(kind.name))
        path = f"{self.path}/{kind.name}"
        result.write.parquet(path, mode="overwrite")
        return result.sparkSession.read.schema(result.schema).parquet(path)


# A persistent log of completed requests, which makes long backfills resumable.

# Cap the batch count, since every batch scans all pending requests.
MAX_FETCH_BATCHES = 32


@dataclass(frozen=True)
class RequestLog:
    """A log of request outcomes, committed in batches with one directory per batch.

    A request's outcome and archived body share a row, so they are committed atomically. Uncommitted
    batches are ignored and their requests are resent. The commit log stores the min/max of ``keys``
    for each batch, so a run skips batches that can't contain any of its requests.
    ``request_schema`` declares the request columns to persist and must include ``keys``.
    """

    spark: SparkSession
    path: str
    request_schema: str
    keys: Sequence[str]
    body_format: BodyFormat

    def outcomes(self) -> DataFrame:
        """Return one row per completed request. ``state`` is ``done``, ``failed`` or ``unanswered``."""
        return self._waves().read()

    def archive(self) -> DataFrame:
        """Return one row per ``done`` request, including its response body."""
        return self.outcomes().where(F.col("state") == "done")

    def run(
        self,
        requests: DataFrame,
        source: ResponseSource,
        wave_size: int = 100_000,
        share: float = 1.0,
    ) -> None:
        """Send pending requests in batches of about ``wave_size``, or larger to stay within ``MAX_FETCH_BATCHES``.

        A ``share`` below 1 samples that fraction of the pending requests, to spread the load over several runs.
        """
        key_ranges = requests.agg(
            *(key_range_agg(requests, key) for key in self.keys)
        ).first()
        completed = self._waves().changes(
            within={key: [interval] for key, interval in zip(self.keys, key_ranges)}
        )
        pending = requests.join(completed.select(*self.keys), list(self.keys), "anti")
        # Salt the hash differently on each run, since the remaining requests all hashed above the previous cutoff.
        salted_hash = F.xxhash64(*self.keys, F.lit(len(self._waves().segments())))
        with_sample_key = pending.withColumn(
            "_turn", F.pmod(salted_hash, F.lit(2**30)) / 2**30 / share
        )
        sampled, stats = checkpoint_with_metrics(
            with_sample_key.where(F.col("_turn") < 1), requests=F.count("*")
        )
        batch_count = min(math.ceil(stats["requests"] / wave_size), MAX_FETCH_BATCHES)
        for batch in range(batch_count):
            responses = classify_responses(
                source(
                    sampled.where(F.floor(F.col("_turn") * batch_count) == batch).drop(
                        "_turn"
                    )
                ),
                self.body_format,
            )
            outcomes = responses.withColumns(
                {
                    "state": (
                        F.when(F.col("doc").isNotNull(), "done")
                        .when(F.col("attempts") == 0, "unanswered")
                        .otherwise("failed")
                    ),
                    "body": F.when(F.col("doc").isNotNull(), F.col("body")),
                }
            )
            self._waves().append(outcomes)

    def _waves(self) -> MergeOnReadTable:
        schema = f"{self.request_schema}, state string, {RESPONSE_SCHEMA}"
        return MergeOnReadTable(self.spark, self.path, schema, sorted_by=self.keys)

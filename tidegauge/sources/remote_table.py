"""Expose metric rates from remote servers as a Spark table with filter pushdown.

Spark pushes filters on ``datasource_uid``, ``metric`` and ``ts`` down to a Python data source. The source splits the
remaining time range into slices that one request can return at full resolution, with one partition per slice. Slices
are aligned to a fixed grid and don't overlap, so each point is returned exactly once regardless of the filters.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import timedelta
from itertools import batched, product
from urllib.request import Request

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import datasource as pushed
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidegauge.core.files import unique_dir_name
from tidegauge.functions import Instant, micros
from tidegauge.sources.dashboards import get_latest_datasources
from tidegauge.sources.fetching import Endpoint, HttpResponseSource
from tidegauge.sources.json_formats import RANGE_QUERY, FetchError
from tidegauge.sources.requests import (
    DASHBOARD_SERVER,
    INTERVAL_MS,
    MAX_POINTS,
    RATE_PATH,
)

_POINTS_SCHEMA = "datasource_uid string, metric string, labels string, ts timestamp_ltz, value double"
_REQUEST_SCHEMA = """request struct<from_ms: long, to_ms: long, payload: string, attempts: int, http_status: int,
                             verdict: string, points: long>"""
_DAY_MS = micros(timedelta(days=1)) // 1000


def read_remote_table(
    datasources: DataFrame,
    servers: HttpResponseSource,
    metrics: Sequence[str] | None = None,
    start: Instant | None = None,
    end: Instant | None = None,
    slice_steps: int = MAX_POINTS,
    with_requests: bool = False,
) -> DataFrame:
    """Read the datasources as a table of ``datasource_uid``, ``metric``, ``labels``, ``ts`` and ``value``.

    The metrics and both time bounds must be known at scan time, either from the arguments or from filters.
    Every action refetches the data, and a failed slice raises ``FetchError``. With ``with_requests``, failures are
    reported instead: each request adds a row with null labels whose ``request`` column holds the request details
    and its ``verdict``. Calling this function enables filter pushdown for Python data sources in the session.
    """
    if not 0 < slice_steps <= MAX_POINTS:
        raise ValueError(f"a slice has 1 to {MAX_POINTS} steps")
    datasource_types = get_latest_datasources(datasources, "datasource_uid").select(
        "datasource_uid", "datasource_type"
    )
    bounds = (None if bound is None else micros(bound) for bound in (start, end))
    scope = Scope(
        dict(datasource_types.collect()),
        None if metrics is None else frozenset(metrics),
        *bounds,
    )
    format_name = unique_dir_name("metric-servers")

    class RemoteMetricsDataSource(DataSource):
        """Captures the servers in a closure rather than as options, keeping their credentials out of Spark's logs."""

        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> str:
            return (
                f"{_POINTS_SCHEMA}, {_REQUEST_SCHEMA}"
                if with_requests
                else _POINTS_SCHEMA
            )

        def reader(self, schema: StructType) -> DataSourceReader:
            return SliceReader(
                servers, scope, slice_steps * INTERVAL_MS, to_arrow_schema(schema)
            )

    spark = datasources.sparkSession
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(RemoteMetricsDataSource)
    # Always apply a filter: an unfiltered scan would reuse the partitions of the last filtered scan.
    return spark.read.format(format_name).load().where(F.col("ts").isNotNull())


@dataclass(frozen=True)
class Scope:
    """Datasources (with their types), metrics and an inclusive microsecond range to scan. None means unrestricted."""

    datasources: Mapping[str, str | None]
    metrics: frozenset[str] | None = None
    first: int | None = None
    last: int | None = None

    def narrowed(self, predicate: Filter) -> "Scope":
        """Return the scope restricted by a pushed-down filter. Unsupported filters leave it unchanged."""
        match predicate:
            case pushed.EqualTo(column, value) | pushed.EqualNullSafe(
                column, value
            ) if (value is not None):
                return self.narrowed(pushed.In(column, (value,)))
            case pushed.In(("datasource_uid",), uids):
                return replace(
                    self,
                    datasources={
                        uid: ds_type
                        for uid, ds_type in self.datasources.items()
                        if uid in uids
                    },
                )
            case pushed.In(("metric",), names):
                metrics = frozenset(names) - {None}
                return replace(
                    self,
                    metrics=metrics if self.metrics is None else metrics & self.metrics,
                )
            case pushed.In(("ts",), times) if any(times):
                return self._between(
                    min(map(micros, filter(None, times))),
                    max(map(micros, filter(None, times))),
                )
            case pushed.GreaterThan(("ts",), ts) | pushed.GreaterThanOrEqual(
                ("ts",), ts
            ):
                return self._between(
                    micros(ts) + isinstance(predicate, pushed.GreaterThan), self.last
                )
            case pushed.LessThan(("ts",), ts) | pushed.LessThanOrEqual(("ts",), ts):
                return self._between(
                    self.first, micros(ts) - isinstance(predicate, pushed.LessThan)
                )
        return self

    def slices(self, slice_ms: int) -> list[tuple[int, int]]:
        """Return inclusive millisecond ranges, step-aligned so that a server always evaluates the same timestamps."""
        if not self.datasources or self.metrics == frozenset():
            return []
        if None in (self.metrics, self.first, self.last):
            raise ValueError(
                "name the metrics and both ends of the time range, as arguments or in filters"
            )
        from_ms = -(-self.first // 1000)
        to_ms = self.last // 1000
        starts = (
            range(from_ms - from_ms % slice_ms, to_ms + 1, slice_ms)
            if from_ms <= to_ms
            else ()
        )
        return [
            (
                max(start, from_ms - from_ms % INTERVAL_MS),
                min(start + slice_ms - 1, to_ms),
            )
            for start in starts
        ]

    def _between(self, from_us: int | None, to_us: int | None) -> "Scope":
        from_us = from_us if self.first is None else max(from_us, self.first)
        return replace(
            self,
            first=from_us,
            last=to_us if self.last is None else min(to_us, self.last),
        )


@dataclass
class SliceReader(DataSourceReader):
    """Reads one time slice per partition, fetching every metric from every datasource in concurrent batches."""

    servers: HttpResponseSource
    scope: Scope
    slice_ms: int
    schema: pa.Schema

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        """Use the filters only to prune requests, and return them all so Spark still applies them to the rows."""
        for predicate in filters:
            self.scope = self.scope.narrowed(predicate)
        return filters

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(bounds) for bounds in self.scope.slices(self.slice_ms)]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        targets = (
            product(self.scope.datasources, sorted(self.scope.metrics))
            if partition
            else ()
        )
        with ThreadPoolExecutor(self.servers.threads) as pool:
            for chunk in batched(targets, self.servers.threads):
                for batches in pool.map(
                    lambda target: self._fetch(*target, *partition.value), chunk
                ):
                    yield from batches

    def _fetch(
        self, uid: str, metric: str, from_ms: int, to_ms: int
    ) -> list[pa.RecordBatch]:
        payload = build_range_payload(
            uid, self.scope.datasources[uid], metric, from_ms, to_ms
        )
        request = {"server": DASHBOARD_SERVER, "path": RATE_PATH, "payload": payload}
        attempts, status, body = self.servers.answer(request)
        verdict, points = _parse_response_points(status, body)
        from_us = max(from_ms * 1000, self.scope.first)
        to_us = to_ms * 1000
        rows = [
            (labels, ts, value, None)
            for (labels, ts), value in points.items()
            if from_us <= ts <= to_us
        ]
        if "request" in self.schema.names:
            rows.append(
                (
                    None,
                    from_us,
                    None,
                    (from_ms, to_ms, payload, attempts, status, verdict, len(rows)),
                )
            )
        elif verdict != "ok":
            raise FetchError(
                f"{verdict} for {metric} of {uid} from {from_ms} to {to_ms} ms"
            )
        columns = [[uid] * len(rows), [metric] * len(rows), *map(list, zip(*rows))]
        return (
            [pa.record_batch(columns[: len(self.schema)], schema=self.schema)]
            if rows
            else []
        )


def build_range_payload(
    uid: str, datasource_type: str | None, metric: str, from_ms: int, to_ms: int
) -> str:
    """Build the JSON request body that queries a metric's rate over a time range."""
    query = {
        "refId": RANGE_QUERY,
        "expr": f"rate({metric}[$__rate_interval])",
        "range": True,
        "datasource": (
            {"uid": uid}
            if datasource_type is None
            else {"type": datasource_type, "uid": uid}
        ),
        "intervalMs": INTERVAL_MS,
        "maxDataPoints": MAX_POINTS,
    }
    return json.dumps({"queries": [query], "from": str(from_ms), "to": str(to_ms)})


def _parse_response_points(
    status: int | None, body: str | None
) -> tuple[str, dict[tuple[str, int], float | None]]:
    """Return a response's verdict and its values keyed by (labels, epoch microseconds), keeping the last duplicate."""
    if status != 200:
        return "no_answer" if status is None else "http_error", {}
    points = {}
    try:
        result = json.loads(body or "")["results"][RANGE_QUERY]
        for frame in result.get("frames") or ():
            _, value_field, *_ = (
                *((frame.get("schema") or {}).get("fields") or ()),
                {},
                {},
            )
            timestamps, values, *_ = (
                *((frame.get("data") or {}).get("values") or ()),
                (),
                (),
            )
            labels = _serialize_labels(value_field.get("labels") or {})
            for ts_ms, value in zip(timestamps, values):
                points[labels, round(ts_ms) * 1000] = (
                    None if value is None else float(value)
                )
    except json.JSONDecodeError:
        return "not_json", {}
    except (AttributeError, KeyError, TypeError, ValueError):
        return "query_error", {}
    return ("ok", points) if result.get("error") is None else ("query_error", {})


def _serialize_labels(labels: Mapping[str, str]) -> str:
    """Serialize labels to match ``functions.labels_json``, which uses uppercase hex digits in Unicode escapes."""
    non_empty_labels = {name: value for name, value in labels.items() if value}
    compact_json = json.dumps(
        non_empty_labels, ensure_ascii=False, separators=(",", ":"), sort_keys=True
    )
    return re.sub(
        r"\\\\|\\u(\w{4})",
        lambda escape: rf"\u{escape[1].upper()}" if escape[1] else escape[0],
        compact_json,
    )


def create_replay_servers(points: DataFrame, path: str) -> HttpResponseSource:
    """Write the points to ``path`` and return stub servers that replay them.

    ``path`` must be a new directory that PyArrow can access.
    """
    recorded = points.select(
        "datasource_uid", "metric", "labels", F.unix_millis("ts").alias("ms"), "value"
    )
    by_day = recorded.withColumn("day", F.floor(F.col("ms") / _DAY_MS)).hint(
        "rebalance", "day"
    )
    by_day.sortWithinPartitions(
        "day", "datasource_uid", "metric", "ms"
    ).write.partitionBy("day").parquet(path)

    def handle_request(request: Request, timeout_s: float) -> tuple[int, str]:
        payload = json.loads(request.data)
        query = payload["queries"][0]
        from_ms = int(payload["from"])
        to_ms = int(payload["to"])
        predicate = (
            (pc.field("datasource_uid") == query["datasource"]["uid"])
            & (
                pc.field("metric")
                == query["expr"].removeprefix("rate(").rpartition("[")[0]
            )
            & (pc.field("ms") >= from_ms)
            & (pc.field("ms") <= to_ms)
        )
        (fs, root), frames = pyarrow.fs.FileSystem.from_uri(path), []
        for day in fs.get_file_info(
            [
                f"{root}/day={day}"
                for day in range(from_ms // _DAY_MS, to_ms // _DAY_MS + 1)
            ]
        ):
            if day.type == pyarrow.fs.FileType.Directory:
                table = pq.read_table(
                    day.path, filesystem=fs, filters=predicate, partitioning=None
                )
                series = table.group_by("labels", use_threads=False).aggregate(
                    [("ms", "list"), ("value", "list")]
                )
                frames += map(_build_frame, series.to_pylist())
        return 200, json.dumps({"results": {RANGE_QUERY: {"frames": frames}}})

    return HttpResponseSource(
        {DASHBOARD_SERVER: Endpoint("replay://recorded")}, transport=handle_request
    )


def _build_frame(series: dict) -> dict:
    fields = [
        {"name": "Time"},
        {"name": "Value", "labels": json.loads(series["labels"])},
    ]
    return {
        "schema": {"fields": fields},
        "data": {"values": [series["ms_list"], series["value_list"]]},
    }

"""Test the remote table source. Responses are replayed from files or stubbed, so no socket is opened."""

import json
import math
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.cases import parametrize_jobs
from tests.rows import START, column
from tidegauge.core.files import read_published
from tidegauge.functions import labels_json, micros
from tidegauge.plans.extraction import remote_metric_table
from tidegauge.sources.json_formats import FetchError
from tidegauge.sources.remote_table import (
    build_range_payload,
    read_remote_table,
    create_replay_servers,
)
from tidegauge.sources.requests import build_rate_requests
from tidegauge.sources.tables import DATASOURCES_SCHEMA

HOUR = timedelta(hours=1)
# Timestamps on slice boundaries, just before them, and between two steps.
TIMES = [
    START + hour * HOUR + timedelta(milliseconds=offset_ms)
    for hour in range(1, 5)
    for offset_ms in (-1, 0, 7001)
]
LABELS = {"z": 'a "b" \\u001f \x1f\n📦', "empty": "", "É": "1", "a": "2"}


@pytest.fixture(scope="module")
def datasources(spark):
    return spark.createDataFrame(
        [(1, "a", "A", "old"), (2, "a", "A", "new"), (3, "b", "B", "new")],
        DATASOURCES_SCHEMA,
    )


@pytest.fixture(scope="module")
def held(spark):
    rows = [
        (uid, metric, ts, i / 3 or None)
        for uid in "abc"
        for metric in ("m", "n:x")
        for i, ts in enumerate(TIMES)
    ]
    labels = labels_json(F.from_json(F.lit(json.dumps(LABELS)), "map<string, string>"))
    points_df = spark.createDataFrame(
        rows, "datasource_uid string, metric string, ts timestamp, value double"
    )
    return points_df.select(
        "datasource_uid", "metric", labels.alias("labels"), "ts", "value"
    ).checkpoint()


@pytest.fixture(scope="module")
def servers(held, tmp_path_factory):
    return create_replay_servers(held, f"{tmp_path_factory.mktemp('servers')}/points")


@pytest.fixture(scope="module")
def table(datasources, servers):
    return read_remote_table(
        datasources,
        servers,
        ["m", "n:x"],
        START,
        START + 4.5 * HOUR,
        240,
        with_requests=True,
    )


@pytest.mark.parametrize(
    ("condition", "requests"),
    [
        ("metric = 'n:x' AND datasource_uid IN ('b', 'c')", 5),
        ("true", 20),
        ("ts BETWEEN '2025-03-01 02:00:00' AND '2025-03-01 03:00:00'", 8),
        (
            "ts > '2025-03-01 02:00:00' AND ts < '2025-03-01 03:00:00' AND metric = 'm'",
            2,
        ),
        ("ts = '2025-03-01 04:00:07.001' AND datasource_uid = 'a'", 2),
        ("metric = 'unknown'", 0),
    ],
)
def test_filter_pushdown_reduces_requests_and_preserves_results(
    table, held, condition, requests
):
    rows = table.where(condition).collect()
    expected = held.where("datasource_uid < 'c'").where(condition).collect()
    assert sorted(row[:5] for row in rows if not row.request) == sorted(
        map(tuple, expected)
    )
    assert sum(row.request.attempts for row in rows if row.request) == requests


def test_pruned_requests_are_never_sent(datasources, servers, tmp_path):
    log_path = tmp_path / "sent"
    original_transport = servers.transport

    def recording_transport(request, timeout_s):
        with log_path.open("a") as log_file:
            log_file.write(request.data.decode() + "\n")
        return original_transport(request, timeout_s)

    remote_df = read_remote_table(
        datasources, replace(servers, transport=recording_transport), slice_steps=240
    )
    time_filter = F.col("ts").between(START + HOUR, START + 2.5 * HOUR)
    assert (
        remote_df.where("metric = 'm' AND datasource_uid = 'a'")
        .where(time_filter)
        .count()
        == 5
    )
    start_ms = micros(START + HOUR) // 1000
    slices = (start_ms, start_ms + 3_599_999), (
        start_ms + 3_600_000,
        start_ms + 5_400_000,
    )
    assert sorted(log_path.read_text().splitlines()) == [
        build_range_payload("a", "new", "m", *bounds) for bounds in slices
    ]
    with pytest.raises(PySparkException, match="name the metrics"):
        remote_df.where(time_filter).collect()


def test_slice_payload_matches_backfill_request(spark, datasources):
    ranges_df = spark.createDataFrame(
        [("a", "m", 5, 9)],
        "datasource_uid string, metric string, from_ms long, to_ms long",
    )
    backfill_payload = json.loads(
        build_rate_requests(ranges_df, datasources).first().payload
    )
    assert json.loads(
        build_range_payload("a", "new", "m", 5, 9)
    ) == backfill_payload | {"queries": backfill_payload["queries"][:1]}


def test_failed_slice_raises_instead_of_returning_no_rows(
    spark, datasources, servers, tmp_path
):
    responses = [
        (None, None),
        (403, "{}"),
        (200, '{"results": {"A'),
        (200, '{"results": {"A": {"error": "busy"}}}'),
    ]
    responses += [
        (200, "[]"),
        (200, '{"results": {"A": {"frames": [{}, {"data": {"values": [[1]]}}]}}}'),
    ]

    def failing_transport(request, timeout_s):
        return responses[int(json.loads(request.data)["from"]) // 3_600_000 % 24]

    failing_servers = replace(servers, transport=failing_transport, pause_s=0)
    time_range = (START, START + 5 * HOUR)
    with pytest.raises(PySparkException, match="FetchError"):
        read_remote_table(
            datasources, failing_servers, ["m"], *time_range, 240
        ).collect()
    datasources.where("datasource_uid = 'b'").write.parquet(
        f"{tmp_path}/datasources.parquet"
    )
    with pytest.raises(FetchError):
        remote_metric_table(
            spark,
            str(tmp_path),
            f"{tmp_path}/out",
            "m",
            *time_range,
            240,
            servers=failing_servers,
        )
    verdicts = column(
        read_published(spark, f"{tmp_path}/out/requests"), "verdict", "from_ms"
    )
    assert verdicts == [
        "no_answer",
        "http_error",
        "not_json",
        "query_error",
        "query_error",
        "ok",
    ]


@parametrize_jobs("remote_metric_table", "sample")
def test_job_reports_one_request_per_datasource_and_slice(spark, run):
    request_log = (
        read_published(spark, f"{run.output}/requests")
        .toPandas()
        .sort_values("from_ms")
    )
    assert set(request_log.datasource_uid) == set(
        run.sql("FROM datasources").datasource_uid
    )
    assert (
        request_log.points.sum() == len(run.rows)
        and (request_log.to_ms - request_log.from_ms).max() < 1539 * 15_000
    )
    for _, slices in request_log.groupby("datasource_uid"):
        assert len(slices) <= math.ceil(14 * 86_400 / (1539 * 15)) + 1
        assert slices.from_ms.tolist()[1:] == (slices.to_ms + 1).tolist()[:-1]

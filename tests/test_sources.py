"""Tests for file readers and HTTP fetchers. All hosts, credentials and malformed bodies are synthetic."""

import base64
import io
import json
from urllib.error import HTTPError, URLError
from urllib.request import Request

import pytest

from tests import odd_tables
from tests.cases import parametrize_jobs
from tests.rows import column
from tidegauge.plans import cleaning, detection, extraction
from tidegauge.sources import fetching, text_formats
from tidegauge.sources.fetching import Endpoint, HttpResponseSource
from tidegauge.sources.json_formats import (
    METRIC_NAMES_FORMAT,
    flatten_frames,
    read_saved_responses,
    classify_responses,
)

REQUEST_SCHEMA = "point_id long, server string, path string, payload string"


def test_response_body_must_be_single_strict_json_object(spark):
    success_body = '{"status":"success"}'
    invalid = [
        success_body + "x",
        success_body + "}",
        f"{success_body},{success_body}",
        f"[{success_body}]",
        "{'status':'success'}",
        '{"a":NaN}',
        '{"a":1,}',
        "null",
        "3",
        " ",
    ]
    valid = [f"\n {success_body}\n", '{"data":7,"status":"success"}', "{}"]
    responses_df = spark.createDataFrame(
        [(i, 200, body) for i, body in enumerate(invalid + valid)],
        ["point_id", "http_status", "body"],
    )
    assert column(classify_responses(responses_df, METRIC_NAMES_FORMAT), "verdict") == [
        "not_json"
    ] * len(invalid) + ["ok", "ok", "query_error"]


def test_csv_directory_matches_table_input_with_small_splits(spark, tmp_path):
    files = odd_tables.metric_files()
    for file_id, _, name, text in files:
        (tmp_path / "csv" / str(file_id)).mkdir(parents=True)
        (tmp_path / "csv" / str(file_id) / name).write_bytes(text.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "150")
    samples_df, rejected_df = text_formats.parse_records(
        text_formats.read_csv_records(session, f"{tmp_path}/csv")
    )
    expected_df = cleaning.read_metric_csv(
        spark, odd_tables.write_tables(tmp_path, metric_files=files)
    )
    assert sorted(
        map(str, samples_df.drop("file_id", "datasource_uid", "label_map").collect())
    ) == sorted(map(str, expected_df.drop("file_id").collect()))
    expected_reasons = [
        "bad_header",
        "bad_time",
        "bad_time",
        "field_count",
        "field_count",
        "bad_time",
    ]
    assert column(rejected_df, "reason", "row_no") == expected_reasons


def test_detects_anomalies_in_exported_files(spark, tmp_path):
    lines = [
        f"2025-03-01 00:00:0{second},{value},api"
        for second, value in enumerate([1, 2, 3, 4, 100])
    ]
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "hits.csv").write_text(
        "\n".join(["Time,Value,job", *lines])
    )
    cleaning.points_from_files(
        spark, str(tmp_path), f"{tmp_path}/tables", csv_folder=f"{tmp_path}/exports"
    )
    anomalies_df = detection.iqr_anomalies(spark, f"{tmp_path}/tables")
    assert anomalies_df.select(
        "point_id", "metric", "series_id", "job", "value"
    ).collect() == [(5, "hits", 1, "api", 100)]


def test_flattens_saved_responses(spark, tmp_path):
    (tmp_path / "a+b c.json").write_text(
        odd_tables.make_frames_response(
            odd_tables.make_frame({"job": "api"}, [0, 15, 30], [0.5, None])
        )
    )
    points_df = flatten_frames(read_saved_responses(spark, str(tmp_path))).select(
        "file_name", "labels", "value"
    )
    assert points_df.collect() == [
        ("a+b c.json", '{"job":"api"}', value) for value in (0.5, None)
    ]


def test_parses_saved_exposition_pages_without_truncation(spark, tmp_path):
    long_text = r"\"a, b\" " * 20_000
    (tmp_path / "page.txt").write_text(
        f'a 1\nlong{{text="{long_text}"}} 2\ntwice{{k="1",k="2"}} 3\nlate 4 {10**20}\n'
    )
    samples_df, rejected_df = text_formats.parse_samples(
        text_formats.read_pages(spark, str(tmp_path))
    )
    assert list(map(json.loads, column(samples_df, "labels", "line_no"))) == [
        {},
        {"text": '"a, b" ' * 20_000},
        {"k": "2"},
    ]
    assert rejected_df.select("line_no", "reason").collect() == [(4, "bad_time")]


def test_http_source_sends_credentials_and_returns_failures_as_rows(spark):
    attempts = {}

    def fake_transport(request, timeout_s):
        attempts[request.selector] = attempts.get(request.selector, 0) + 1
        if request.selector == "/down" or (
            request.selector == "/flaky" and attempts["/flaky"] < 2
        ):
            return None, None
        echo = [
            request.get_method(),
            request.full_url,
            request.get_header("Authorization"),
        ]
        return (404 if request.selector == "/absent" else 200), json.dumps(echo)

    endpoints = {
        "a": Endpoint("https://a.invalid/", token="made-up"),
        "b": Endpoint("https://b.invalid", user="u", password="made-up"),
    }
    request_rows = [
        ("a", "/x", None),
        ("b", "/flaky", "{}"),
        ("a", "/down", None),
        ("a", "/absent", None),
        ("unknown", "/", None),
    ]
    requests_df = spark.createDataFrame(
        [(i, *request) for i, request in enumerate(request_rows)], REQUEST_SCHEMA
    )
    responses = sorted(
        HttpResponseSource(endpoints, tasks=2, pause_s=0, transport=fake_transport)(
            requests_df
        ).collect()
    )
    assert [(row.attempts, row.http_status) for row in responses] == [
        (1, 200),
        (2, 200),
        (3, None),
        (1, 404),
        (0, None),
    ]
    assert json.loads(responses[0].body) == [
        "GET",
        "https://a.invalid/x",
        "Bearer made-up",
    ]
    assert json.loads(responses[1].body) == [
        "POST",
        "https://b.invalid/flaky",
        f"Basic {base64.b64encode(b'u:made-up').decode()}",
    ]
    assert "made-up" not in repr(endpoints)


@pytest.mark.parametrize(
    ("failure", "expected"),
    [
        (HTTPError("", 503, "", {}, io.BytesIO(b"busy")), (503, "busy")),
        (URLError("refused"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_send_does_not_raise_on_request_failure(monkeypatch, failure, expected):
    def failing_urlopen(request, timeout):
        raise failure

    monkeypatch.setattr(fetching, "urlopen", failing_urlopen)
    assert fetching.send(Request("https://a.invalid"), 1) == expected


def test_reads_endpoints_and_credentials_from_runtime_config(spark, monkeypatch):
    assert HttpResponseSource.from_settings(spark) is None
    session = spark.newSession()
    session.conf.set("spark.tidegauge.store.url", "https://store.invalid")
    monkeypatch.setenv("TIDEGAUGE_STORE_TOKEN", "made-up")
    session.conf.set("spark.tidegauge.fetch.tasks", "3")
    source = HttpResponseSource.from_settings(session)
    assert (source.endpoints, source.tasks) == (
        {"store": Endpoint("https://store.invalid", token="made-up")},
        3,
    )


@parametrize_jobs("live_metric_scan", "odd")
def test_replayed_scan_uses_latest_recorded_response_per_request(run):
    outcomes = {(row.kind, row.subject): row.verdict for row in run.rows.itertuples()}
    assert len(outcomes) == len(run.rows)
    expected = {
        ("dashboard", "1"): "ok",
        ("dashboard", "6"): "http_error",
        ("dashboard", "99"): "no_answer",
        ("names", "7"): "not_json",
        ("frames", "1/up"): "not_json",
        ("frames", "1/a:b"): "ok",
        ("frames", "1/silent"): "no_answer",
        ("range", "up"): "ok",
        ("range", "failing"): "query_error",
        ("instant", "up"): "ok",
        ("scrape", "node/b:9100"): "http_error",
        ("scrape", "node/c:9100"): "ok",
    }
    assert {request: outcomes[request] for request in expected} == expected
    assert not {("names", "2"), ("range", "nested"), ("range", "")} & outcomes.keys()
    assert {"/api/dashboards/uid/uid 1", "/api/v1/query_range", "/metrics"} < set(
        run.rows.path
    )


def test_scan_fetches_data_for_discovered_queries_and_metric_names(spark, tmp_path):
    def fake_transport(request, timeout_s):
        response = {
            "status": "success",
            "url": request.full_url,
            "posted": json.loads(request.data or "null"),
        }
        if "/dashboards/" in request.selector:
            response["dashboard"] = {
                "panels": [{"targets": [{"expr": 'up{a="b c"}'}] * 2}]
            }
        if "__name__" in request.selector:
            response["data"] = ["up"]
        return 200, json.dumps(response)

    data_dir = odd_tables.write_tables(
        tmp_path,
        dashboard_index=[(1, "a/b", "Board", None)],
        name_responses=[
            (1, "main", "1970-01-01 01:00:00", "1970-01-01 01:01:00", 60, None, None)
        ],
        datasources=[(1, "main", "Main", "prometheus")],
        scrape_texts=odd_tables.scrape_texts()[:2],
    )
    urls = {
        "dashboards": "https://d.invalid",
        "store": "https://s.invalid",
        "scrape": "http://{instance}",
    }
    source = HttpResponseSource(
        {name: Endpoint(url) for name, url in urls.items()},
        tasks=1,
        transport=fake_transport,
    )
    scan_df = extraction.live_metric_scan(
        spark, data_dir, f"{tmp_path}/out", "1970-01-01", "1970-01-02", source
    )
    assert column(scan_df, "verdict", "kind") == ["ok"] * 6

    saved_responses = {
        kind: json.loads(
            spark.read.parquet(f"{tmp_path}/out/answers/{kind}").first().body
        )
        for kind in column(scan_df, "kind", "kind")
    }
    assert {kind: response["url"] for kind, response in saved_responses.items()} == {
        "dashboard": "https://d.invalid/api/dashboards/uid/a%2Fb",
        "names": "https://d.invalid/api/datasources/uid/main/resources/api/v1/label/__name__/values?start=0&end=60",
        "frames": "https://d.invalid/api/ds/query",
        "range": "https://s.invalid/api/v1/query_range?query=up%7Ba%3D%22b%20c%22%7D&start=0&end=86400&step=12000s",
        "instant": "https://s.invalid/api/v1/query?query=up%7Ba%3D%22b%20c%22%7D",
        "scrape": "http://a:9100/metrics",
    }
    query = {
        "expr": "rate(up[$__rate_interval])",
        "datasource": {"type": "prometheus", "uid": "main"},
    }
    query |= {"intervalMs": 15000, "maxDataPoints": 1539}
    expected_queries = [
        query | {"refId": "A", "range": True},
        query | {"refId": "A-Instant", "instant": True},
    ]
    assert saved_responses["frames"]["posted"] == {
        "queries": expected_queries,
        "from": "0",
        "to": "60000",
    }

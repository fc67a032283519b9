"""Small input tables covering edge cases. All rows, including the corrupted ones, are synthetic test data."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidegauge.sources.tables import SCHEMAS

END = datetime(2025, 3, 17)
END_MS = 1_742_169_600_000
SPECIAL_CHARS_TEXT = ' say "hi", C:\\new {x} ü 📦 '


def write_tables(folder: Path, **tables: list) -> str:
    """Write each table to Parquet with timezone-naive timestamps. Rows are dicts or tuples in column order."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(
            StructType.fromDDL(SCHEMAS[name].replace("timestamp_ltz", "timestamp_ntz"))
        )
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder: Path) -> str:
    return write_tables(
        folder,
        metric_points=metric_points(),
        raw_samples=raw_samples(),
        series_labels=series_labels(),
        metric_files=metric_files(),
        name_responses=name_responses(),
        frame_responses=frame_responses(),
        query_responses=query_responses(),
        scrape_texts=scrape_texts(),
        dashboard_docs=dashboard_docs(),
        dashboard_index=[
            (number, f"uid {number}", f"Board {number}", None)
            for number in (1, 1, 2, 3, 4, 5, 6, 7, 99)
        ],
        datasources=[
            (1, "main", "Main", "old"),
            (2, "main", "Main", "prometheus"),
            (3, "007", "main", "remote"),
        ],
        events=events(),
    )


def metric_points() -> list[dict]:
    rng, rows = np.random.default_rng(7), []

    def add_series(
        metric,
        series_id,
        values,
        step_s=15.0,
        start=datetime(2025, 3, 12, 20),
        **labels,
    ):
        for index, value in enumerate(values):
            sampled_labels = {
                name: text for name, text in labels.items() if rng.random() > 0.01
            }
            point = {
                "metric": metric,
                "series_id": series_id,
                "ts": start + timedelta(seconds=index * step_s),
            }
            rows.append(
                point
                | {
                    "point_id": 3 * len(rows) - 5,
                    "datasource_uid": "main",
                    "value": value,
                }
                | sampled_labels
            )

    def span_labels(service, route, status):
        common_labels = {
            "job": "collector",
            "span_kind": "SPAN_KIND_SERVER",
            "http_method": "GET",
        }
        request_labels = {
            "service_name": service,
            "instance": f"{service}:80",
            "http_route": route,
            "http_status_code": status,
        }
        return common_labels | request_labels

    def seasonal_values(count):
        return (
            10
            + 0.002 * np.arange(count)
            + np.sin(np.arange(count) * math.tau / 240)
            + rng.normal(0, 0.2, count)
        )

    long_series = seasonal_values(2050)
    long_series[[300, 301, 1500]] += 9
    long_series[1200:] += 3
    series_with_gaps = [None, math.nan, 1.0, None, math.inf, 7.0, -math.inf, None]
    add_series("calls_total", 1, long_series, **span_labels("shop", "/api/cart", "200"))
    add_series(
        "calls_total",
        2,
        seasonal_values(560),
        2400,
        datetime(2025, 3, 1),
        **span_labels("Shop", SPECIAL_CHARS_TEXT, "500"),
    )
    add_series("calls_total", 3, series_with_gaps, **span_labels("", "", ""))
    add_series("calls_total", 4, [None] * 3)
    add_series(
        "calls_total", 5, [0.0] * 30 + [-0.0, -4.0], **span_labels("shop ", "/", "2xx")
    )
    add_series("calls_total", 6, [2.5], start=datetime(2025, 2, 28, 23, 59, 59))
    # Duplicates of earlier points: identical timestamps, a 4 ms offset, and many points at one timestamp.
    add_series(
        "calls_total", 1, [50.0, None, 11.0], **span_labels("shop", "/api/cart", "200")
    )
    add_series(
        "calls_total", 1, [12.0, 13.0], start=datetime(2025, 3, 12, 20, 0, 0, 4000)
    )
    add_series("calls_total", 3, rng.normal(5, 1, 40), 0)
    add_series(
        "duration_milliseconds_bucket",
        1,
        seasonal_values(480),
        60,
        le="+Inf",
        **span_labels("shop", "/api/cart", "404"),
    )
    add_series(
        "duration_milliseconds_bucket",
        7,
        seasonal_values(21),
        le="2.5",
        **span_labels("pay", "/api/pay", "200"),
    )
    add_series(
        "duration_milliseconds_sum",
        8,
        rng.lognormal(4, 1, 479),
        **span_labels("shop", "/api/cart", "200"),
    )
    add_series(
        "duration_milliseconds_count",
        9,
        [0.0] * 25 + [*seasonal_values(300)],
        **span_labels("shop", "/api/cart", "200"),
    )
    for host in range(4):
        add_series(
            "scrape_duration_seconds",
            10 + host,
            rng.uniform(0, 1, 9 + host),
            instance=f"host-{host}",
            job="node",
        )
    add_series("up", 20, [0.1] * 500, job="node")
    add_series("never finite", 21, [None, math.nan, math.inf])
    add_series("lone:ü", 22, [3.0], start=datetime(2025, 3, 14))
    add_series("", 23, [1.0, 2.0, 4.0, 4.0, -8.0], 400)
    # More buckets for the first histogram: a negative rate, one bound in two formats, and one in scientific notation.
    for series_id, (bound, rate) in enumerate(
        [("1", -1.0), ("10", 4.0), ("10.0", 3.0), ("50", 6.0), ("1e2", 9.0)], 30
    ):
        add_series(
            "duration_milliseconds_bucket",
            series_id,
            [rate, 2 * rate],
            400,
            le=bound,
            **span_labels("shop", "/", "200"),
        )
    return [rows[index] for index in rng.permutation(len(rows))]


def raw_samples() -> list[tuple]:
    rng, rows = np.random.default_rng(8), []

    def add_samples(series_ref, offsets_s, values, delay_s=1):
        for offset_s, value in zip(offsets_s, values):
            ts = END + timedelta(milliseconds=int(offset_s * 1000))
            rows.append(
                (len(rows), series_ref, ts, value, ts + timedelta(seconds=delay_s))
            )

    for series_ref in (1, 2, 5, 6, 99):
        offsets_s = np.delete(
            np.arange(-12_000, 60, 15) + rng.uniform(0, 1, 804), np.s_[300:340]
        )
        add_samples(
            series_ref, offsets_s, np.cumsum(rng.poisson(4, len(offsets_s))) % 500.0
        )
    add_samples(3, [-400, -360], [9.0, 9.0])
    add_samples(4, [-300, -45, -30, -15, 0, 1], [1.0, 10.0, 20.0, 5.0, math.nan, 30.0])
    add_samples(
        7,
        [-172_830, -172_815, -172_800, -86_400, -43.5, -28.5],
        [-5.0, 1.0, 2.0, 0.0, 0.0, 0.0],
    )
    add_samples(8, [-50, -20], [None, math.inf])
    # Rewrites of existing timestamps, one with a null value, and a late sample that reveals a counter reset.
    add_samples(4, [-30, -15, -40], [22.0, None, 2.0], delay_s=80_000)
    return rows + rows[::50]


def series_labels() -> list[tuple]:
    def make_labels(**labels):
        return [{"name": name, "value": value} for name, value in labels.items()]

    cart_labels = make_labels(
        span_kind="SPAN_KIND_SERVER",
        service_name="shop",
        http_status_code="200",
        http_route="/api/cart",
    )
    error_labels = make_labels(
        span_kind="SPAN_KIND_SERVER",
        service_name="shop",
        http_status_code="500",
        span_name=SPECIAL_CHARS_TEXT,
    )
    return [
        (1, "main", "duration_milliseconds_sum", cart_labels),
        (
            2,
            "main",
            "duration_milliseconds_count",
            cart_labels[::-1] + make_labels(job=""),
        ),
        (3, "main", "duration_milliseconds_sum", cart_labels),
        (4, "main", "duration_milliseconds_sum", error_labels),
        (5, "main", "calls_total", cart_labels + make_labels(Value="two\nlines")),
        (6, "007", "calls_total", []),
        (7, "main", "duration_milliseconds_count", error_labels),
        (8, "007", "up", make_labels(tenant="a", kind="b")),
        (9, "main", "calls_total", make_labels(only_without_samples="x")),
    ]


def metric_files() -> list[tuple]:
    lines = [
        " job ,Value, Time,code",
        "a,,2025-03-01 00:00:00,200",
        "a,1,2025-03-01 00:00:15,200",
        "",
        "a,1.2.3,2025-03-01 00:00:45,200",
        "a,7e0,2025-03-01 00:01:00.25,200",
        "a,NaN,2025-03-01 00:00:30,200",
        '"x ""y"", z\\",-inf,2025-03-01 00:00:00,',
        ' b ," 5",2025-03-01 00:00:00,""',
        " b ,.5,2025-03-01 00:00:00,",
        "a,1,2025-02-30 00:00:00,200",
        "a,1,2025-03-01T00:00:00,200",
        "a,1,2025-03-01 00:00:00",
        "a,1,2025-03-01 00:00:00,200,extra",
        " job ,Value, Time,code",
    ]
    return [
        (1, "main", "calls.csv.csv", "\n".join(lines)),
        (
            2,
            "main",
            "calls.csv.csv",
            "Time,Value,zone\r\n2025-03-01 00:00:00,1e999,Süd\r\n2025-03-01 00:00:00,+2.,Süd\r\n",
        ),
        (3, "main", "up.csv", "Time,Value\n2025-03-01 00:00:00,0\n"),
        (4, "main", "up.csv", "time,Value\n2025-03-01 00:00:00,1\n"),
        (5, "main", "up.csv", "Time,Value,job\n"),
        (6, "main", "up.csv", ""),
    ]


def name_responses() -> list[tuple]:
    def make_body(*metrics):
        return json.dumps({"status": "success", "data": metrics})

    start = "2025-03-09 02:30:00"
    end = "2025-03-10 02:30:00"
    return [
        (
            1,
            "main",
            start,
            end,
            -330,
            200,
            make_body("a:b", "up", "up", "Up", "failing", "silent"),
        ),
        (2, "main", "2025-02-30 00:00:00", end, None, 200, make_body("up", "a:b")),
        (3, "007", start, start, None, 200, make_body("up")),
        (4, "unused", end, start, 60, 200, make_body("up")),
        (5, "main", start, "now", 0, 500, make_body("up")),
        (6, "main", start, end, 0, 200, '{"status":"error"}'),
        (7, "main", start, end, 0, 200, make_body("up")[:-2]),
        (8, "main", start, end, 0, None, None),
    ]


def make_frame(labels: dict | None, offsets_s: list, values: list) -> dict:
    fields = [
        {"name": "Time"},
        {"name": "Value"} | ({} if labels is None else {"labels": labels}),
    ]
    return {
        "schema": {"fields": fields},
        "data": {
            "values": [[END_MS + 1000 * offset_s for offset_s in offsets_s], values]
        },
    }


def make_frames_response(*range_frames: dict) -> str:
    return json.dumps(
        {
            "results": {
                "A": {"frames": range_frames},
                "A-Instant": {"frames": [make_frame({}, [0], [1])]},
            }
        },
        indent=1,
    )


def frame_responses() -> list[tuple]:
    edge_case_labels = {
        "z": SPECIAL_CHARS_TEXT,
        "Time": "a\r\nb\n",
        "empty": "",
        "a,b": "#",
    }
    valid_body = make_frames_response(
        make_frame({"job": "x", "zone": "y"}, [-90_000, -15, 0], [1e-7, None, 2.5e12])
    )
    responses = [
        (1, "main", "up", 0, 503, valid_body),
        (1, "main", "up", 1, 200, valid_body),
        (
            1,
            "main",
            "up",
            2,
            200,
            make_frames_response(
                make_frame({"zone": "y", "job": "x"}, [0, 0, 15], [3, None])
            ),
        ),
        (1, "main", "up", 3, 200, valid_body[:-9]),
        (
            1,
            "main",
            "a:b",
            1,
            200,
            make_frames_response(
                {},
                make_frame(edge_case_labels, [0], [1, 2]),
                make_frame(None, [5], [4]),
                {"data": {"values": [[1]]}},
            ),
        ),
        (1, "main", "Up", 1, 200, '{"results":{"A":{"error":"too many samples"}}}'),
        (1, "main", "failing", 4, None, None),
        (1, "main", "failing", 5, 200, valid_body + " trailing text"),
        (2, "main", "up", 2, 200, valid_body),
        (2, "main", "a:b", 9, 200, make_frames_response()),
        (
            3,
            "007",
            "up",
            8,
            200,
            make_frames_response(make_frame({}, [0], [5]), make_frame({}, [0], [5])),
        ),
        (4, "unused", "up", 0, 200, valid_body),
        (4, "unused", "up", 9, 200, f"[{valid_body}]"),
        (
            99,
            "main",
            "calls_total",
            1,
            200,
            make_frames_response(
                make_frame(edge_case_labels, [-90_000, -86_400, -86_399], [1, 2, 3])
            ),
        ),
        (
            99,
            "main",
            "calls_total",
            2,
            200,
            make_frames_response(
                make_frame(edge_case_labels, [-90_000, -90_007], [None, 4])
            ),
        ),
    ]
    return [
        (response_id, run_id, uid, metric, END + timedelta(hours=hour), status, body)
        for response_id, (run_id, uid, metric, hour, status, body) in enumerate(
            responses, 1
        )
    ]


def query_responses() -> list[tuple]:
    def make_body(*entries, status="success"):
        return json.dumps({"status": status, "data": {"result": entries}})

    labels = {"__name__": "up", "job": SPECIAL_CHARS_TEXT, "empty": ""}
    range_body = make_body(
        {"metric": labels, "values": [[1.0006, "1e3"], [2, "NaN"], [2, "+Inf"]]},
        {"values": []},
        {"values": [[3, "x"]]},
    )
    instant_entries = [
        {"metric": labels, "value": [1742169600.5, "2.5"]},
        {"value": [5, "-Inf"]},
        {"metric": {}},
    ]
    responses = [
        ("range", 1, "up", 500, range_body),
        ("range", 1, "up", 200, range_body),
        ("range", 1, "failing", 200, make_body(status="error")),
        ("range", 1, "empty", 200, make_body({"metric": labels})),
        ("range", None, "up", 200, range_body),
        ("instant", None, "up", 200, make_body(*instant_entries, instant_entries[0])),
        (
            "instant",
            None,
            SPECIAL_CHARS_TEXT,
            200,
            make_body(*instant_entries, status="error"),
        ),
        ("instant", None, "", 200, '{"status":"success"}'),
        ("instant", None, "x", 200, "<html>"),
        ("instant", None, "y", None, None),
    ]
    return [
        (
            response_id,
            kind,
            dashboard_id,
            expr,
            END + timedelta(milliseconds=290 * response_id),
            status,
            body,
        )
        for response_id, (kind, dashboard_id, expr, status, body) in enumerate(
            responses, 1
        )
    ]


def scrape_texts() -> list[tuple]:
    lines = [
        "# TYPE hits counter",
        'hits{job="api"} 3',
        'hits{job="api"} 4.\r',
        "up\t1 \t1704067200000",
        r'hits{span="GET /a, {b}",note="two\nlines \\n \"q\"",none="",} -1e3',
        "",
        "  padded{} NaN  ",
        " # an indented comment",
        "orphan",
        "9lives 1",
        'cut{kind="open 1',
        'joined{a="1"b="2"} 1',
        r'unknown_escape{a="\t"} 1',
        "word one",
        "trailing ",
    ]
    scrape = (1, "node", "a:9100", END, 200, "\n".join(lines))
    return [
        scrape,
        scrape,
        (2, "node", "b:9100", END, 500, "up 1"),
        (3, "node", "c:9100", END, 200, None),
        (4, "node", "a:9100", END, 200, ""),
    ]


def dashboard_docs() -> list[tuple]:
    def make_target(expr, uid="main", kind="prometheus"):
        return {"expr": expr, "datasource": {"uid": uid, "type": kind}}

    panels = [
        {
            "id": 1,
            "title": "",
            "type": "graph",
            "datasource": "Main",
            "targets": [
                make_target('\t calls_total\n{job="x"}', kind=None),
                make_target("up"),
            ],
        },
        {
            "id": 1,
            "title": None,
            "datasource": {"uid": "main"},
            "targets": [
                make_target(""),
                make_target("sum(rate(x{a}))", "007"),
                {"expr": "up"},
                {},
            ],
        },
        {
            "type": "graph",
            "datasource": "MAIN",
            "targets": [
                make_target("failing"),
                make_target("empty"),
                make_target("up"),
                make_target("up"),
            ],
        },
        {
            "id": 4,
            "type": "row",
            "datasource": "",
            "panels": [{"id": 5, "targets": [make_target("nested", "unused")]}],
        },
        {"id": 6, "datasource": None, "targets": []},
        {"id": 7, "datasource": '{"uid":"main"}'},
    ]
    rows = [
        {"panels": panels[:1]},
        {},
        {"panels": [{"id": 9, "targets": [make_target("legacy", "unused")]}]},
    ]
    bodies = [
        {"panels": panels},
        {"rows": rows},
        {"panels": [], "rows": rows},
        {},
        None,
    ]
    responses = [(200, json.dumps({"dashboard": body})) for body in bodies]
    responses += [(403, responses[0][1]), (200, responses[0][1][:-1]), responses[0]]
    return [
        (dashboard_id, END - timedelta(milliseconds=1), *response)
        for dashboard_id, response in enumerate(responses, 1)
    ]


def events() -> list[tuple]:
    events_with_spike = [
        (
            1,
            END + timedelta(minutes=50 * step),
            1,
            "view",
            90.0 if step == 7 else step % 3,
            None,
        )
        for step in range(40)
    ]
    constant_events = [
        (2, END + timedelta(hours=step), 1, "View", 0.1, None) for step in range(30)
    ]
    invalid_events = [
        (3, None, 1, "view", 1.0, None),
        (4, END, 1, None, 1.0, None),
        (5, END - timedelta(hours=5), 1, "view", math.nan, None),
    ]
    return events_with_spike + constant_events + invalid_events

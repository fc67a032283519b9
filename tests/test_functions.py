"""Test the column expression helpers."""

import csv
import json
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidegauge.functions import (
    bucket_start,
    csv_cells,
    csv_line,
    from_epoch,
    label_map,
    label_matches,
    labels_json,
    metric_prefix,
    parse_decimal,
    parse_digits,
    parse_time,
    reconstruction_error,
    to_epoch,
    utc_wall_time,
)
from tidegauge.model import PerMetric


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(function(F.col("x"))).collect()]


def test_numeric_parsers_accept_only_plain_numbers(spark):
    inputs = [
        "1",
        "-.5e1",
        "2.",
        "007",
        " 1",
        "1\n",
        "1d",
        "0x1",
        "NaN",
        "inf",
        "1e999",
        "٣",
        "",
        None,
    ]
    assert (
        apply_column_function(spark, parse_decimal, inputs)
        == [1, -5, 2, 7] + [None] * 10
    )
    assert (
        apply_column_function(spark, parse_digits, inputs)
        == [1, None, None, 7] + [None] * 10
    )


def test_timestamp_parsing_ignores_session_time_zone(spark):
    ny_session = spark.newSession()
    ny_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    # The first timestamp falls in New York's daylight saving time gap.
    inputs = [
        "2025-03-09 02:30:00.25",
        "2025-02-30 00:00:00",
        "2025-03-01 24:00:00",
        "2025-3-1 00:00:00",
    ]
    assert apply_column_function(
        ny_session, lambda x: utc_wall_time(parse_time(x)).cast("string"), inputs
    ) == [inputs[0], None, None, None]
    assert apply_column_function(
        ny_session,
        lambda x: to_epoch(parse_time(x, "+05:30"), "s"),
        ["1970-01-01 05:30:01"],
    ) == [1]


def test_epoch_conversion_and_time_bucketing(spark):
    seconds = [1.0006, -1.0, float("nan"), 1e30]
    assert apply_column_function(
        spark, lambda x: to_epoch(from_epoch(x, "s"), "ms"), seconds, "double"
    ) == [1001, -1000, None, None]
    bucket_starts = apply_column_function(
        spark,
        lambda x: to_epoch(bucket_start(from_epoch(x, "s"), timedelta(minutes=5)), "s"),
        [-1, 0, 299],
        "int",
    )
    assert bucket_starts == [-300, 0, 0]


def test_metric_prefix_returns_text_before_first_brace(spark):
    expressions = [' \thits\n{a="{"}', "sum(rate(x{a}))", "a b ", "{}"]
    assert apply_column_function(spark, metric_prefix, expressions) == [
        "hits",
        "sum(rate(x",
        "a b",
        "",
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a", \\ü', max_size=4), min_size=1, max_size=4),
        min_size=30,
        max_size=30,
    )
)
def test_csv_lines_round_trip(spark, rows):
    lines = apply_column_function(spark, csv_line, rows, "array<string>")
    assert list(csv.reader(lines)) == rows
    assert apply_column_function(spark, csv_cells, lines) == rows


def test_labels_serialize_to_canonical_json(spark):
    labels = {"b": 'q"\\\n/📦', "B": " ", "a": "", "ü": "1"}
    expected = json.dumps(
        {k: v for k, v in labels.items() if v},
        sort_keys=True,
        ensure_ascii=False,
        separators=(",", ":"),
    )
    assert apply_column_function(
        spark, labels_json, [labels, {"a": None}, None], "map<string, string>"
    ) == [expected, "{}", "{}"]


def test_label_map_keeps_last_value_for_duplicate_keys(spark):
    actual = apply_column_function(
        spark,
        lambda names: label_map(names, F.lit(["1", "2", "3"])),
        [["a", "b", "a"]],
        "array<string>",
    )
    assert actual == [{"a": "3", "b": "2"}]


@pytest.mark.parametrize(
    ("operator", "text", "passes"),
    [
        ("=", "", [0, 0, 1]),
        ("!=", "/api/x", [0, 1, 1]),
        ("=~", "/api/.*|/a", [1, 0, 0]),
        ("!~", ".+", [0, 0, 1]),
    ],
)
def test_label_matchers_treat_missing_label_as_empty(spark, operator, text, passes):
    label_sets = [{"route": "/api/x"}, {"route": "/a/api/x"}, {}]
    assert (
        apply_column_function(
            spark,
            lambda x: label_matches("route", operator, text, x),
            label_sets,
            "map<string, string>",
        )
        == passes
    )


def test_reconstruction_error_is_mean_squared_error(spark):
    assert apply_column_function(
        spark,
        lambda x: reconstruction_error(x, F.lit([1.0, 0.0])),
        [[0.0, 3.0]],
        "array<double>",
    ) == [5]


def test_per_metric_settings_accept_mapping(spark):
    df = spark.createDataFrame([("a",), ("b",)], "metric string")
    assert [
        value
        for (value,) in df.select(
            PerMetric.of({"default": 1, "b": 2.5}).column()
        ).collect()
    ] == [1, 2.5]

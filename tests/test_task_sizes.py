"""Tests that rows per task stay bounded as tables grow and that joins don't shuffle label strings."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import write_edge_case_tables
from tests.rows import column, get_physical_plan, make_points_df
from tidegauge import session as settings
from tidegauge.core.layouts import WholeGroupLayout
from tidegauge.core.lookups import Lookup
from tidegauge.core.sequences import build_sequences
from tidegauge.functions import get_json_label, labels_json
from tidegauge.model import SERIES_KEY
from tidegauge.operators.cleaning import clean, clean_labelled
from tidegauge.operators.preparation import FeatureEncoder, auto_features
from tidegauge.plans.catalog import JOBS
from tidegauge.plans.table_stages import clean_tables
from tidegauge.session import MAX_BROADCAST_BYTES, configure
from tidegauge.sinks.csv_tables import CsvTables

SORTING_JOBS = [
    "clean_series",
    "seasonal_residual_anomalies",
    "service_anomaly_counts",
    "classical_decompose",
    "bitmap_scores",
]
SHUFFLING_JOBS = [
    "fill_gaps",
    "clean_stacked_table",
    "stream_resample_sum",
    "stream_frame_ingest",
    "counter_rate",
    "stream_rolling_zscore",
]


@pytest.mark.parametrize("name", SORTING_JOBS)
def test_series_are_partitioned_by_row_count(spark, tmp_path, monkeypatch, name):
    session = configure(spark.newSession())
    original_number = WholeGroupLayout.number
    partition_sizes = []
    session.conf.set("spark.tidegauge.rowsPerSort", "400")
    points_df = make_points_df(
        session, *np.random.default_rng(0).normal(size=(160, 50))
    )
    points_df.write.parquet(f"{tmp_path}/metric_points.parquet")

    def number_spy(layout, df):
        numbered_df = original_number(layout, df)
        partition_stats_df = numbered_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("rows"), F.max("pos")
        )
        partition_sizes.extend(
            partition.rows for partition in partition_stats_df.collect()
        )
        return numbered_df

    monkeypatch.setattr(WholeGroupLayout, "number", number_spy)
    JOBS[name](session, str(tmp_path))
    assert 0 < max(partition_sizes) <= 1000


@pytest.mark.parametrize("name", SHUFFLING_JOBS)
def test_partitions_stay_small_and_count_scales_with_input_size(
    spark, tmp_path, monkeypatch, name
):
    session = spark.newSession()
    data_dir = write_edge_case_tables(tmp_path)
    input_bytes = sum(path.stat().st_size for path in tmp_path.iterdir())
    monkeypatch.setattr(settings, "_INPUT_BYTES_PER_PARTITION", input_bytes // 12)
    assert not JOBS[name](session, data_dir).isEmpty()
    assert (
        session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        == "12"
    )
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "8m"


def test_configure_preserves_higher_partition_count_and_explicit_sizes(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    overrides = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "5000",
        "spark.sql.files.maxPartitionBytes": "1g",
    }
    for name, value in overrides.items():
        session.conf.set(name, value)
    monkeypatch.setattr(settings, "_INPUT_BYTES_PER_PARTITION", 1000)
    configure(session, write_edge_case_tables(tmp_path))
    assert {name: session.conf.get(name) for name in overrides} == overrides


@pytest.fixture
def long_labels(spark):
    """Return points with 50 label combinations whose strings together exceed the broadcast size limit."""
    session = configure(spark.newSession())
    session.conf.set(MAX_BROADCAST_BYTES, "20000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return make_points_df(session, range(200)).withColumn(
        "host", F.lpad((F.col("point_id") % 50).cast("string"), 999, "h")
    )


def test_auto_features_avoids_sort_merge_join_with_long_labels(long_labels, capsys):
    features_df = auto_features(long_labels, ["value", "host"]).with_squared_length()
    assert "SortMergeJoin" not in get_physical_plan(features_df, capsys)
    assert sum(column(features_df, "squared_length")) == pytest.approx(200 * 51)


@pytest.fixture
def shuffled_lookups(monkeypatch):
    """Record the join keys of each lookup that is joined on label values and is too large to broadcast."""
    original_attach_to = Lookup.attach_to
    shuffled_keys = []

    def attach_to_spy(lookup, *args, **kwargs):
        if "_texts" in lookup.keys and not lookup.is_small:
            shuffled_keys.append(lookup.keys)
        return original_attach_to(lookup, *args, **kwargs)

    monkeypatch.setattr(Lookup, "attach_to", attach_to_spy)
    return shuffled_keys


def test_maps_differing_only_in_null_position_get_distinct_join_keys(spark):
    label_maps = [
        {"a": None, "b": "c"},
        {"a": "b", "c": None},
        {"a": "b", "b": "b"},
        {"a": "x", "b": "b"},
        {},
    ]
    df = spark.createDataFrame(
        [
            (point_id, "m", 0.0, label_map)
            for point_id, label_map in enumerate(label_maps)
        ],
        "point_id long, metric string, value double, labels map<string, string>",
    )
    features = auto_features(df, ["value", "labels"])
    assert features.table.select("_texts").distinct().count() == 5
    assert "string" not in features.table.schema["_texts"].dataType.simpleString()
    label_values = column(features.rows(texts=F.col("categories.text")), "texts")
    assert label_values == [["b", "c"], ["b", "b"], ["b", "b"], ["x", "b"], ["b", "b"]]


def test_encoder_avoids_sort_merge_join_and_distinguishes_null_positions(
    long_labels, capsys
):
    is_first_half = F.col("point_id") < 100
    df = long_labels.withColumns(
        {
            "left": F.when(is_first_half, F.col("host")),
            "right": F.when(~is_first_half, F.col("host")),
        }
    )
    encoded_df = FeatureEncoder(["value"], ["left", "right"]).fit(df).transform(df)
    assert "SortMergeJoin" not in get_physical_plan(encoded_df, capsys)
    one_hot_indices = column(encoded_df, "hot_slots")
    assert len(one_hot_indices) == 200 and len(set(map(tuple, one_hot_indices))) == 100


@pytest.fixture
def unguessed(spark):
    """Return labelled points with auto-broadcast disabled, so only tables of measured size are broadcast."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    labels = {
        "host": (F.col("point_id") % 50).cast("string"),
        "job": F.lit("collector"),
    }
    return make_points_df(session, range(200)).withColumns(labels)


@pytest.fixture
def checkpointed_plans(unguessed, monkeypatch):
    """Record the physical plan of every checkpointed DataFrame."""
    original_checkpoint = type(unguessed).checkpoint
    plans = []

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(type(unguessed), "checkpoint", checkpoint_spy)
    return plans


def test_auto_features_avoids_skewed_join_on_frequent_label_value(
    unguessed, checkpointed_plans
):
    features_df = auto_features(
        unguessed, ["value", "host", "job"]
    ).with_squared_length()
    assert sum(column(features_df, "squared_length")) == pytest.approx(200 * 51)
    assert checkpointed_plans and not any(
        "SortMergeJoin" in plan for plan in checkpointed_plans
    )


def test_labels_are_parsed_once_per_distinct_label_set(spark, capsys):
    label_sets = [
        {"a": "x", "code": "200"},
        {"a": "x", "code": "null"},
        {"a": 'y","code":"1', "b": "z"},
        {"b": "w"},
        {},
    ]
    df = spark.createDataFrame(
        [(i, "m", float(i), label_sets[i % 5]) for i in range(13)],
        "point_id long, metric string, value double, given map<string, string>",
    ).withColumn("labels", labels_json("given"))
    parsed_labels = F.map_filter(
        F.from_json("labels", "map<string, string>"), lambda name, _: name != "code"
    )
    per_row_df = auto_features(
        df.withColumn("texts", parsed_labels), ["value", "texts"]
    ).with_squared_length()
    per_set_df = auto_features(
        df, ["value"], label_sets={"labels": parsed_labels}
    ).with_squared_length()
    assert column(per_set_df, "squared_length") == pytest.approx(
        column(per_row_df, "squared_length")
    )
    assert "from_json" in get_physical_plan(
        per_row_df, capsys
    ) and "from_json" not in get_physical_plan(per_set_df, capsys)
    assert column(df.withColumn("code", get_json_label("code")), "code")[:5] == [
        "200",
        "null",
        None,
        None,
        None,
    ]


def test_encoder_avoids_skewed_join_on_frequent_label_value(
    unguessed, checkpointed_plans
):
    encoded_df = (
        FeatureEncoder(["value"], ["host", "job"]).fit(unguessed).transform(unguessed)
    )
    assert sorted(column(encoded_df, "hot_slots")[:50]) == [
        [index, 51] for index in range(1, 51)
    ]
    joins = [
        line
        for plan in checkpointed_plans
        for line in plan.splitlines()
        if "SortMergeJoin" in line
    ]
    assert checkpointed_plans and not any("column_name" in join for join in joins)


def test_clean_tables_serializes_labels_once_per_series_chunk(
    spark, tmp_path, monkeypatch
):
    values = [None if i % 8 == 7 else i for i in range(2500)]
    labels = {
        "datasource_uid": F.lit("d"),
        "label_map": F.create_map(F.lit("job"), F.lit('a,"b')),
    }
    tables = CsvTables(
        f"{tmp_path}/raw",
        ["datasource_uid", "metric"],
        "ts timestamp_ltz, value double",
    )
    tables.write(make_points_df(spark, values).withColumns(labels))
    original_write, chunk_counts = CsvTables.write, []

    def write_spy(sink, series, *args, **kwargs):
        chunk_counts.append(series.count())
        original_write(sink, series, *args, **kwargs)

    monkeypatch.setattr(CsvTables, "write", write_spy)
    report_df = clean_tables(spark, tables.path, f"{tmp_path}/cleaned")
    assert chunk_counts == [3] and report_df.collect() == [("d", "m", 2500, 312, 0)]
    cleaned_df = CsvTables.open(spark, f"{tmp_path}/cleaned").read(spark)
    assert column(cleaned_df, "value", "position") == list(range(2500))
    assert column(cleaned_df, "label_map", "position") == [{"job": 'a,"b'}] * 2500


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_sort_includes_labels_only_for_series_with_changing_labels(
    request, capsys, session
):
    jobs_by_series = {
        0: [None, "a", None, "a", None],
        1: ["a", None, "", None, "b", None],
        2: [None] * 2,
        None: [None, "c"] * 8,
    }
    series_job_pairs = [
        (series_id, job) for series_id, jobs in jobs_by_series.items() for job in jobs
    ]
    points_df = request.getfixturevalue(session).createDataFrame(
        [
            (i, "m", series_id, None if i % 3 else float(i), job)
            for i, (series_id, job) in enumerate(series_job_pairs)
        ],
        "point_id long, metric string, series_id long, value double, job string",
    )
    expected_df = clean(
        build_sequences(points_df, SERIES_KEY, ["point_id"]), other=["job"]
    ).rows.select(*points_df.columns)
    assert sorted(
        clean_labelled(points_df, SERIES_KEY, ["point_id"], ["job"]).collect()
    ) == sorted(expected_df.collect())
    constant_labels_df = clean_labelled(
        points_df.where(F.col("series_id") != 1), SERIES_KEY, ["point_id"], ["job"]
    )
    assert column(constant_labels_df, "job") == ["a"] * 5 + [None] * 2
    assert "lead(job" in get_physical_plan(
        expected_df, capsys
    ) and "lead(job" not in get_physical_plan(constant_labels_df, capsys)


def test_sort_excludes_fill_values_from_other_blocks(cramped, capsys):
    job_label = F.element_at(
        F.create_map(F.lit(10), F.lit("a"), F.lit(30), F.lit("b")),
        F.col("point_id").cast("int"),
    )
    points_df = make_points_df(cramped, [None, 1, *[None] * 36, 38, None]).withColumn(
        "job", job_label
    )
    filled_df = clean(
        build_sequences(points_df, ["metric"], ["point_id"]), other=["job"]
    ).rows
    plan_nodes = get_physical_plan(filled_df, capsys).split("\n\n")
    sort_and_exchange_nodes = [
        node
        for node in plan_nodes
        if re.match(r"\(\d+\) (Sort|Exchange)\n", node) and "point_id" in node
    ]
    assert sort_and_exchange_nodes and not any(
        "_far" in node for node in sort_and_exchange_nodes
    )
    assert (
        sum("hashpartitioning(_block" in node for node in sort_and_exchange_nodes) == 1
    )
    assert not any(
        "hashpartitioning(metric" in node and "_block" in node
        for node in sort_and_exchange_nodes
    )
    assert column(filled_df, "value") == pytest.approx([1, *range(1, 39), 38])
    assert column(filled_df, "job") == ["a"] * 11 + ["b"] * 29

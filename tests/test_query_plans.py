"""Test physical plan properties that affect performance at scale."""

import re

import numpy as np
import pytest

from tests.cases import constrained_session, sample_data_dir
from tests.rows import get_physical_plan, make_points_df
from tidegauge.plans.catalog import JOBS


@pytest.fixture
def plan(spark, capsys):
    return lambda job: get_physical_plan(JOBS[job](spark, sample_data_dir()), capsys)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("flatten_frames", 0),
        ("zscore_anomalies", 0),
        ("iqr_anomalies", 0),
        ("fill_gaps", 1),
        ("sigma_band_anomalies", 1),
        ("bitmap_scores", 1),
        ("ema_derivative_scores", 1),
        ("level_shifts", 1),
        ("series_seasons", 1),
        ("classical_decompose", 1),
        ("counter_rate", 2),
        ("align_to_steps", 2),
    ],
)
def test_plan_has_expected_shuffle_count_and_stays_in_jvm(plan, name, shuffles):
    physical_plan = plan(name)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", physical_plan, re.MULTILINE)) == shuffles
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", physical_plan
    )


def test_time_range_and_metric_filters_are_pushed_down(plan):
    pushed_filters = " ".join(
        re.findall(
            "PushedFilters: .*", plan("select_samples") + plan("counter_rate_at")
        )
    )
    assert "EqualTo(metric,duration_milliseconds_count)" in pushed_filters
    assert (
        "GreaterThanOrEqual(ts," in pushed_filters
        and "GreaterThan(ts," in pushed_filters
    )


def test_unused_label_columns_are_pruned(plan):
    assert "service_name" not in plan("rolling_zscore_anomalies")


@pytest.mark.parametrize(
    "name",
    ["seasonal_residual_anomalies", "service_anomaly_counts", "anomaly_intervals"],
)
def test_blockwise_series_is_checkpointed_at_most_twice(
    spark, tmp_path, monkeypatch, name
):
    session = constrained_session(spark, 2000)
    num_points = 3000
    row_counts = []
    points_df = make_points_df(
        session,
        np.random.default_rng(0).normal(size=num_points)
        + 9 * (np.arange(num_points) > 1500),
    )
    points_df.write.parquet(f"{tmp_path}/metric_points.parquet")
    original_checkpoint = type(points_df).checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(type(points_df), "checkpoint", checkpoint_spy)
    assert JOBS[name](session, str(tmp_path)).count() > 0
    assert num_points <= sum(row_counts) < 2.1 * num_points


@pytest.mark.parametrize(
    "name", ["flatten_frames", "flatten_range_results", "panel_query_listing"]
)
def test_json_body_is_parsed_once(plan, name):
    assert plan(name).count("from_json(") == 1

"""Test that oversized groups are split across tasks and give the same results as small groups."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql import functions as F

from tests.rows import column, get_physical_plan, make_points_df
from tidegauge.core.layouts import BlockedGroupLayout, Reduction, WholeGroupLayout
from tidegauge.core.lookups import Lookup
from tidegauge.core.quantiles import exact_quantiles
from tidegauge.core.sequences import plan_layout, build_sequences
from tidegauge.core.workspace import resolve_output_dir, ensure_checkpoint_dir
from tidegauge.model import SERIES_KEY
from tidegauge.operators.cleaning import clean


def test_only_oversized_groups_are_split_into_blocks(cramped):
    def get_layout_types(*lengths):
        return [
            type(layout)
            for layout, _ in plan_layout(
                make_points_df(cramped, *map(range, lengths)), SERIES_KEY
            ).parts
        ]

    assert get_layout_types(12, 5) == [WholeGroupLayout]
    assert get_layout_types(13, 3, 3, 3, 3, 3) == [WholeGroupLayout, BlockedGroupLayout]
    assert get_layout_types(40, 5) == [BlockedGroupLayout]


def test_positions_totals_and_windows_are_correct_for_both_layouts(cramped):
    values = [np.arange(length) ** 2.0 for length in (20, 5, *[3, 2, 1] * 5)]
    series = build_sequences(
        make_points_df(cramped, *values), SERIES_KEY, ["ts"]
    ).with_totals(total=F.sum("value"))
    windowed = series.sliding(
        lambda df, window: df.withColumn(
            "near", F.sum("value").over(window.rowsBetween(-4, 2))
        ),
        4,
        2,
    )
    result = windowed.rows.toPandas().sort_values("point_id")
    assert_array_equal(
        result.pos, np.concatenate([np.arange(len(group)) for group in values])
    )
    assert_array_equal(result.total, [group.sum() for group in values for _ in group])
    assert_array_equal(
        result.near,
        [
            group[max(i - 4, 0) : i + 3].sum()
            for group in values
            for i in range(len(group))
        ],
    )


def test_task_receives_only_its_block_of_skewed_group_with_tied_timestamps(cramped):
    series = build_sequences(
        make_points_df(cramped, range(300), step_s=0), SERIES_KEY, ["ts", "point_id"]
    )
    block_sizes = series.map_arrays(
        ["value"],
        lambda block: {"seen": np.full_like(block["value"], len(block["value"]))},
        "seen double",
        1,
    )
    assert column(block_sizes.rows, "pos") == list(range(300))
    assert max(column(block_sizes.rows, "seen")) == 3 + 2


def test_fills_gaps_spanning_multiple_blocks(cramped):
    values = [None] * 7 + [1] + [None] * 39 + [81] + [None] * 9
    filled = clean(
        build_sequences(
            make_points_df(cramped, values, [None] * 20), SERIES_KEY, ["ts"]
        )
    )
    assert column(filled.rows, "value") == pytest.approx(
        [1] * 7 + list(range(1, 82, 2)) + [81] * 9 + [None] * 20
    )


def test_tree_reduction_merges_partial_states_in_order(cramped):
    reduction = Reduction(
        ["value"],
        start=lambda block, context: {"values": block["value"][context:]},
        merge=lambda states: {
            "values": np.concatenate([state["values"] for state in states])
        },
        finish=lambda state: {"values": state["values"][None]},
        added="values array<double>",
        context=2,
    )
    merged = build_sequences(
        make_points_df(cramped, range(250)), SERIES_KEY, ["ts"]
    ).summarise(reduction)
    assert merged.first()["values"] == list(range(250))


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_quantiles_are_exact(session, request):
    rng = np.random.default_rng(0)
    groups = [
        rng.standard_cauchy(500),
        1e9 + rng.integers(0, 300, 500) * 1e-6,
        np.repeat([-1.0, -0.0, 0.0, 5e-324, 1e300], 41),
        np.array([7.0]),
    ]
    quantiles = {"least": 0.0, "q1": 0.25, "high": 0.999, "most": 1.0}
    points = make_points_df(
        request.getfixturevalue(session), *groups, [None, np.nan, np.inf]
    )
    actual = (
        exact_quantiles(points, ["series_id"], "value", quantiles)
        .toPandas()
        .sort_values("series_id")
    )
    assert_allclose(
        actual[list(quantiles)],
        [np.quantile(group, list(quantiles.values())) for group in groups],
        rtol=1e-15,
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, cramped, capsys):
    for session, is_broadcast in ((spark, True), (cramped, False)):
        df = session.createDataFrame(
            [(0, None), (1, "a"), (2, None)], "point_id long, service string"
        )
        joined_df = Lookup(df.groupBy("service").count(), ["service"]).attach_to(df)
        assert (
            "BroadcastExchange" in get_physical_plan(joined_df, capsys)
        ) == is_broadcast
        assert column(joined_df, "count") == [2, 1, 2]


def test_lookup_size_includes_nested_strings(spark):
    table = spark.range(10).selectExpr(
        "id", "array(named_struct('text', repeat('ü', 500))) AS nested"
    )
    assert 10_000 < Lookup(table, ["id"]).measured["bytes"] < 11_000


def test_default_output_dir_is_under_shared_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir", "") in ensure_checkpoint_dir(spark)
    output_dirs = pd.Series([resolve_output_dir(spark, None) for _ in range(2)])
    assert (
        output_dirs.str.startswith(ensure_checkpoint_dir(spark)).all()
        and output_dirs.is_unique
    )

"""Helpers for building small DataFrames of metric points and inspecting results."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from tidegauge.model import POINT_SCHEMA

START = datetime(2025, 3, 1, tzinfo=UTC)


def make_points_df(spark, *series: Iterable, step_s: float = 15) -> DataFrame:
    """Build a DataFrame with one series of metric ``m`` per iterable, assigning IDs in input order."""
    rows = []
    for series_id, values in enumerate(series):
        for index, value in enumerate(values):
            float_value = None if value is None else float(value)
            rows.append(
                (
                    len(rows),
                    "m",
                    series_id,
                    START + timedelta(seconds=index * step_s),
                    float_value,
                )
            )
    return spark.createDataFrame(rows[::-1], POINT_SCHEMA)


def column(df: DataFrame, name: str, order_by: str = "point_id") -> list:
    """Collect the values of column ``name``, sorted by column ``order_by``."""
    return [
        value
        for _, value in sorted(
            df.select(order_by, name).collect(), key=lambda row: row[0]
        )
    ]


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the formatted physical plan as a string."""
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out

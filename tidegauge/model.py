"""The data model shared by all operators.

A *point* is a row with ``ts`` and ``value``; ``point_id`` is unique and breaks ties between equal timestamps.
Operators take ``by``, the grouping columns: ``METRIC_KEY`` groups all series of a metric together, and
``SERIES_KEY`` treats each series separately.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

METRIC_KEY = ("metric",)
# The id comes first because it is faster to compare than the metric name when sorting.
SERIES_KEY = ("series_id", "metric")

POINT_ID_COLUMNS = ("point_id", "metric", "series_id", "ts")
POINT_COLUMNS = (*POINT_ID_COLUMNS, "value")
POINT_SCHEMA = (
    "point_id long, metric string, series_id long, ts timestamp_ltz, value double"
)

# The label columns of a metric table, in schema order.
LABELS = (
    "exported_instance",
    "exported_job",
    "http_method",
    "http_route",
    "http_status_code",
    "instance",
    "job",
    "service_name",
    "span_kind",
    "span_name",
    "status_code",
    "le",
)
TEXT_LABELS = tuple(name for name in LABELS if name != "http_status_code")
# All other labels are stored in a single JSON string column.
OTHER_LABELS = "other_labels"

# A value must exceed a bound by this much to be flagged, so floating-point error can't trigger a flag.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class PerMetric:
    """A setting with a default value and per-metric overrides."""

    default: Any
    exceptions: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def of(cls, setting: Any) -> PerMetric:
        """Accept a ``PerMetric``, a plain value, or ``{"default": ..., metric: ...}``."""
        if isinstance(setting, cls):
            return setting
        if isinstance(setting, Mapping):
            overrides = dict(setting)
            return cls(overrides.pop("default"), overrides)
        return cls(setting)

    @property
    def values(self) -> list[Any]:
        """The default value followed by all override values."""
        return [self.default, *self.exceptions.values()]

    def column(self) -> Column:
        """Return the setting for each row's ``metric``. That column is only required if there are overrides."""
        expr = _literal(self.default)
        for metric, value in self.exceptions.items():
            expr = F.when(F.col("metric") == metric, _literal(value)).otherwise(expr)
        return expr


def _literal(value: Any) -> Column:
    return F.lit(list(value) if isinstance(value, tuple) else value)

"""Queries on stored series: selections, sums and ratios, as-of lookups, counter rates and histogram quantiles."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.core.sequences import build_sequences
from tidegauge.functions import (
    Instant,
    timestamp_literal,
    is_finite,
    get_label,
    label_matches,
    labels_json,
    full_match,
    micros,
)
from tidegauge.model import TOLERANCE

# Selecting stored series by their labels, and combining time-aligned series.

# A label name, an operator supported by ``label_matches``, and a value or pattern.
Matcher = tuple[str, str, str]


def select_series(
    series: DataFrame, metrics: str | Sequence[str], matchers: Sequence[Matcher] = ()
) -> DataFrame:
    """Return the series of the given metric or metrics that satisfy all label matchers."""
    selected = series.where(
        F.col("metric").isin(metrics if isinstance(metrics, str) else list(metrics))
    )
    for matcher in matchers:
        selected = selected.where(label_matches(*matcher))
    return selected


def samples_of(samples: DataFrame, series: DataFrame) -> DataFrame:
    """Return the samples of the given series. Labels are best joined later, when fewer rows are left."""
    return samples.join(series, "series_ref", "semi")


def filter_time_range(df: DataFrame, start: Instant, end: Instant) -> DataFrame:
    """Filter to rows with ``ts`` between ``start`` and ``end``, inclusive. The predicate is pushed down to the scan."""
    return df.where(
        F.col("ts").between(timestamp_literal(start), timestamp_literal(end))
    )


def active_metrics(samples: DataFrame, series: DataFrame) -> DataFrame:
    """Return the number of series with samples, and the first and last timestamp, per datasource and metric."""
    time_ranges = samples.groupBy("series_ref").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    metrics = time_ranges.join(series, "series_ref").groupBy("datasource_uid", "metric")
    return metrics.agg(
        F.count("*").alias("series_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def with_labels(df: DataFrame, series: DataFrame, names: Sequence[str]) -> DataFrame:
    """Filter to rows of the given series and append the named labels. Missing labels become empty strings."""
    return df.join(
        series.select("series_ref", *[get_label(name).alias(name) for name in names]),
        "series_ref",
    )


def sum_by(aligned: DataFrame, by: Sequence[str], column: str = "value") -> DataFrame:
    """Sum ``column`` into ``total`` and count the series, per group and ``ts``."""
    return aligned.groupBy(*by, "ts").agg(
        F.sum(column).alias("total"), F.count("*").alias("series_count")
    )


def ratio(
    aligned: DataFrame, series: DataFrame, numerator: str, denominator: str
) -> DataFrame:
    """Divide one metric by another, pairing the series that have the same datasource and labels.

    A label set produces a row for each ``ts`` at which exactly one series of each metric has a value.
    The row has the numerator's ``series_ref``, and ``value`` is null if the denominator is 0.
    """
    operands = _label_set_digests(select_series(series, [numerator, denominator]))
    operands = operands.select(
        "series_ref", "label_set", (F.col("metric") == numerator).alias("above")
    )
    pairs = aligned.join(operands, "series_ref").groupBy("label_set", "ts")
    ratios = pairs.agg(
        ((F.count("*") == 2) & (F.count_if("above") == 1)).alias("is_pair"),
        F.max(F.when(F.col("above"), F.col("series_ref"))).alias("series_ref"),
        F.try_divide(
            F.max(F.when(F.col("above"), F.col("value"))),
            F.max(F.when(~F.col("above"), F.col("value"))),
        ).alias("value"),
    )
    return ratios.where(F.col("is_pair")).select("series_ref", "ts", "value")


def ambiguous_series(series: DataFrame) -> DataFrame:
    """Return series with duplicate datasource, metric and labels, which ``ratio`` can't pair."""
    hashed = _label_set_digests(series).select(
        "series_ref",
        "datasource_uid",
        "metric",
        "label_set",
        labels_json("labels").alias("labels"),
    )
    duplicate_keys = (
        hashed.groupBy("metric", "label_set")
        .agg(F.count("*").alias("series_count"))
        .where(F.col("series_count") > 1)
    )
    return hashed.join(duplicate_keys, ["metric", "label_set"]).drop("label_set")


def rank_descending(
    df: DataFrame, by: Sequence[str], max_group_size: int | None = None
) -> DataFrame:
    """Append a 1-based ``rank`` per group and ``ts``: ``value`` descending, nulls last, ties broken by ``series_ref``."""
    with_sort_keys = df.withColumns(
        {"_is_null": F.col("value").isNull(), "_negated": 0 - F.col("value")}
    )
    ranked = build_sequences(
        with_sort_keys,
        ["ts", *by],
        ["_is_null", "_negated", "series_ref"],
        max_group_size,
    ).rows
    return ranked.select(*df.columns, (F.col("pos") + 1).cast("int").alias("rank"))


def _label_set_digests(series: DataFrame) -> DataFrame:
    """Append ``label_set``, a hash of the datasource and labels that is much cheaper to shuffle than the labels."""
    key_json = F.to_json(F.array("datasource_uid", labels_json("labels")))
    return series.withColumn("label_set", F.unhex(F.sha2(key_json, 256)))


# Evaluating series at regular steps: as-of lookups and counter rates.
#
# Each step has a lookback window. Instead of joining samples to a time grid, each sample is exploded to the
# few steps whose window contains it, so the cost scales with the sample count and gaps cost nothing.

STORED_SERIES_KEY = ("series_ref",)

LOOKBACK = timedelta(minutes=5)
SCRAPE_INTERVAL = timedelta(seconds=15)

# Series are partitioned into slices of this many lookback windows, so a long series is spread across tasks.
_LOOKBACKS_PER_SLICE = 32


@dataclass(frozen=True)
class Steps:
    """Evaluation times spaced ``every`` apart, from ``start`` to ``end``. Aligned to the epoch if there is no start."""

    every: timedelta
    start: Instant | None = None
    end: Instant | None = None

    @classmethod
    def at(cls, time: Instant) -> Steps:
        """Create a single step at ``time``."""
        return cls(timedelta(seconds=1), time, time)

    @classmethod
    def capped(
        cls,
        start: Instant,
        end: Instant,
        max_points: int,
        min_interval: timedelta = SCRAPE_INTERVAL,
    ) -> Steps:
        """Create the smallest whole-second steps that divide the range into at most ``max_points`` intervals."""
        seconds = math.ceil((micros(end) - micros(start)) / 1e6 / max_points)
        return cls(max(min_interval, timedelta(seconds=seconds)), start, end)

    def rate_window(self, scrape_interval: timedelta = SCRAPE_INTERVAL) -> timedelta:
        """Return the shortest window that covers four scrapes and misses no increase between two steps."""
        return max(self.every + scrape_interval, 4 * scrape_interval)

    def time_of(self, index: Column) -> Column:
        """Convert a step index to epoch microseconds."""
        return (micros(self.start) if self.start else 0) + index * F.lit(
            micros(self.every)
        ).cast("long")

    def seeing(self, samples: DataFrame, lookback: timedelta) -> DataFrame:
        """Keep samples in ``(step - lookback, step]`` for any step, adding that step range as ``_first`` and ``_last``."""
        step_us = micros(self.every)
        origin = micros(self.start) if self.start else 0
        offset = F.unix_micros("ts") - origin
        first = _floor_div(offset + (step_us - 1), step_us)
        last = _floor_div(offset + (micros(lookback) - 1), step_us)
        if self.start:
            samples = samples.where(
                F.col("ts")
                > F.timestamp_micros(F.lit(micros(self.start) - micros(lookback)))
            )
            first = F.greatest(first, F.lit(0))
        if self.end:
            samples = samples.where(F.col("ts") <= timestamp_literal(self.end))
            last = F.least(last, F.lit((micros(self.end) - origin) // step_us))
        return samples.withColumns({"_first": first, "_last": last}).where(
            F.col("_first") <= F.col("_last")
        )

    def sliced(self, samples: DataFrame, lookback: timedelta) -> DataFrame:
        """Replicate each sample from ``seeing`` to every ``_slice`` it overlaps, clipping its step range to the slice."""
        slice_size = _LOOKBACKS_PER_SLICE * math.ceil(lookback / self.every)
        exploded = samples.withColumn(
            "_slice",
            F.explode(
                F.sequence(
                    _floor_div(F.col("_first"), slice_size),
                    _floor_div(F.col("_last"), slice_size),
                )
            ),
        )
        return exploded.withColumns(
            {
                "_first": F.greatest("_first", F.col("_slice") * slice_size),
                "_last": F.least("_last", (F.col("_slice") + 1) * slice_size - 1),
            }
        )


def align(
    samples: DataFrame,
    steps: Steps,
    lookback: timedelta = LOOKBACK,
    by: Sequence[str] = STORED_SERIES_KEY,
) -> DataFrame:
    """Return each series' latest finite sample (``sample_ts``, ``value``) within ``lookback`` of every step ``ts``.

    Steps without a sample are omitted. Timestamp ties are broken by the highest ``sample_id``.
    """
    # Only the latest sample between two steps can be selected, so pre-aggregate to avoid shuffling the rest.
    in_range = steps.seeing(samples.where(is_finite("value")), lookback)
    latest = in_range.groupBy(*by, "_first").agg(
        F.max("_last").alias("_last"),
        F.max(F.struct("ts", "sample_id", "value")).alias("_newest"),
    )
    next_first_step = F.lead("_first").over(
        Window.partitionBy(*by, "_slice").orderBy("_newest.ts")
    )
    step_ranges = (
        steps.sliced(latest, lookback)
        .withColumn("_last", F.least("_last", next_first_step - 1))
        .where(F.col("_first") <= F.col("_last"))
    )
    step_time = F.timestamp_micros(steps.time_of(F.col("_step")))
    return step_ranges.withColumn(
        "_step", F.explode(F.sequence("_first", "_last"))
    ).select(
        *by,
        step_time.alias("ts"),
        F.col("_newest.ts").alias("sample_ts"),
        F.col("_newest.value").alias("value"),
    )


def value_at(
    samples: DataFrame,
    time: Instant,
    lookback: timedelta = LOOKBACK,
    by: Sequence[str] = STORED_SERIES_KEY,
) -> DataFrame:
    """Return the ``ts`` and ``value`` of each series' latest finite sample in ``(time - lookback, time]``."""
    in_range = Steps.at(time).seeing(samples.where(is_finite("value")), lookback)
    latest = in_range.groupBy(*by).agg(
        F.max(F.struct("ts", "sample_id", "value")).alias("_newest")
    )
    return latest.select(*by, "_newest.ts", "_newest.value")


def rate(
    samples: DataFrame,
    steps: Steps,
    window: timedelta | None = None,
    by: Sequence[str] = STORED_SERIES_KEY,
) -> DataFrame:
    """Compute the per-second ``rate`` of counters at every step ``ts`` whose window has at least two ``samples``.

    A decrease is a counter reset, so the previous value is added to the ``increase``. The increase is then
    extrapolated to the window boundaries, unless the series appears to start or end inside the window, and
    never back past the time at which the counter was zero. Timestamps must be unique within a series.
    """
    window = window or steps.rate_window()
    window_us = micros(window)
    end = steps.time_of(F.col("_step"))
    sliced = steps.sliced(steps.seeing(samples, window), window).withColumn(
        "_time", F.unix_micros("ts")
    )
    slice_window = Window.partitionBy(*by, "_slice").orderBy("_time")
    lagged = sliced.withColumns(
        {
            "_earlier": F.lag("value").over(slice_window),
            "_earlier_time": F.lag("_time").over(slice_window),
        }
    )
    step_groups = lagged.withColumn(
        "_step", F.explode(F.sequence("_first", "_last"))
    ).groupBy(*by, "_slice", "_step")
    step_stats = step_groups.agg(
        F.count("*").cast("int").alias("samples"),
        F.min_by("value", "_time").alias("first_value"),
        (
            F.max_by("value", "_time")
            - F.min_by("value", "_time")
            + F.sum(
                F.when(
                    (F.col("value") < F.col("_earlier"))
                    & (F.col("_earlier_time") > end - window_us),
                    F.col("_earlier"),
                ).otherwise(0)
            )
        ).alias("increase"),
        (F.max("_time") - F.min("_time")).alias("span"),
        (F.min("_time") - (end - window_us)).alias("to_start"),
        (end - F.max("_time")).alias("to_end"),
    )

    def extrapolate(to_boundary: Column) -> Column:
        # Integer microseconds keep the comparison with 1.1 times the mean sample interval exact.
        return F.when(
            10 * to_boundary * (F.col("samples") - 1) >= 11 * F.col("span"),
            F.col("span") / (F.col("samples") - 1) / 2,
        ).otherwise(to_boundary)

    to_zero = F.when(
        (F.col("increase") > 0) & (F.col("first_value") >= 0),
        F.col("span") * F.col("first_value") / F.col("increase"),
    )
    extrapolated_span = (
        F.col("span")
        + F.least(extrapolate(F.col("to_start")), to_zero)
        + extrapolate(F.col("to_end"))
    )
    return step_stats.where(F.col("samples") >= 2).select(
        *by,
        F.timestamp_micros(end).alias("ts"),
        "samples",
        "increase",
        (
            F.col("increase")
            * extrapolated_span
            / F.col("span")
            / window.total_seconds()
        ).alias("rate"),
    )


def rate_at(
    samples: DataFrame,
    time: Instant,
    window: timedelta,
    by: Sequence[str] = STORED_SERIES_KEY,
) -> DataFrame:
    """Compute ``rate`` at a single instant."""
    return rate(samples, Steps.at(time), window, by).drop("ts")


def _floor_div(dividend: Column, divisor: int) -> Column:
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


# Quantiles from cumulative histograms, whose buckets are series with an upper bound ``le``.

_BUCKET_BOUND_PATTERN = r"\+Inf|[0-9]+(?:\.[0-9]+)?"


def histogram_quantiles(
    points: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's ``total`` (the rate of the ``+Inf`` bucket) and a column for each named quantile.

    A bucket's rate is the sum of its series' mean values, clamped to be non-negative and monotonic across buckets.
    A quantile is interpolated within its bucket; in the ``+Inf`` bucket it is the highest finite bound. Groups
    without a finite bound, or without a positive total, are omitted.
    """
    valid_points = points.where(full_match("le", _BUCKET_BOUND_PATTERN)).withColumn(
        "bound", F.col("le").try_cast("double")
    )
    means = valid_points.groupBy(*by, "bound", "series_id").agg(
        F.avg("value").alias("rate")
    )
    bound_window = Window.partitionBy(*by).orderBy("bound")
    buckets = means.groupBy(*by, "bound").agg(
        F.greatest(F.sum("rate"), F.lit(0)).alias("rate")
    )
    buckets = buckets.withColumns(
        {
            "rate": F.max("rate").over(bound_window),
            "total": F.max("rate").over(Window.partitionBy(*by)),
        }
    )
    buckets = buckets.withColumns(
        {
            "low": F.lag("bound", 1, 0.0).over(bound_window),
            "low_rate": F.lag("rate", 1, 0.0).over(bound_window),
        }
    )

    def estimate_quantile(probability: float) -> Column:
        target = probability * F.col("total")
        interpolated = F.col("low") + (
            (F.col("bound") - F.col("low"))
            * F.try_divide(
                target - F.col("low_rate"), F.col("rate") - F.col("low_rate")
            )
        )
        reaches_target = F.col("rate") >= target * (1 - TOLERANCE)
        return F.min_by(
            F.when(F.col("bound") == float("inf"), F.col("low")).otherwise(
                interpolated
            ),
            F.when(reaches_target, F.col("bound")),
        )

    quantile_exprs = {
        name: estimate_quantile(probability) for name, probability in quantiles.items()
    }
    is_valid = (
        (F.max("bound") == float("inf")) & (F.count("*") > 1) & (F.max("total") > 0)
    )
    groups = buckets.groupBy(*by).agg(
        F.max("total").alias("total"),
        *[column.alias(name) for name, column in quantile_exprs.items()],
        is_valid.alias("_is_whole"),
    )
    return groups.where(F.col("_is_whole")).drop("_is_whole")

"""Detect persistent level shifts, as distinct from transient spikes and gradual trends or seasonality.

A point is a candidate if the median of the window before it and that of the window starting at it differ widely
relative to the windows' spread. A linear trend scores about 2.7 deviations and a sine wave 3.5, regardless of slope
or amplitude. The medians differ for many points around a shift, so the changepoint is placed where the rank
separation of the two windows is highest (Mann and Whitney, 1947). Input values are never summed, so results do not
depend on row order.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tidegauge.core.columns import evaluate_once
from tidegauge.core.sequences import Sequences
from tidegauge.model import TOLERANCE

# Interquartile range of a normal distribution, in standard deviations.
IQR_PER_SIGMA = 1.349
MIN_WINDOW = 5


def find_shifts(
    series: Sequences, window: int = 31, threshold: float = 5.0
) -> DataFrame:
    """Return the first point of each new level, with the window medians ``level_before`` and ``level_after``.

    ``score`` is the distance between the medians in standard deviations, estimated from the larger of the two
    interquartile ranges; it is null if both are 0. ``separation`` is 1 if the windows' value ranges do not overlap,
    and 0 if their distributions are the same.

    Values must be finite. A shift needs ``window`` points on each side, and shifts are at least ``window`` points
    apart. Ties in separation are broken by the largest single-step change, then by the earliest position.
    """
    if window < MIN_WINDOW:
        raise ValueError(f"a window needs at least {MIN_WINDOW} points")
    before = F.col("_sides.before")
    after = F.col("_sides.after")
    median_diff = _median(after, window) - _median(before, window)
    robust_sd = (
        F.greatest(
            _interquartile_range(before, window), _interquartile_range(after, window)
        )
        / IQR_PER_SIGMA
    )

    def select_changepoints(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        def collect_values(start: int, end: int) -> Column:
            return F.collect_list("value").over(window_spec.rowsBetween(start, end))

        diff = F.col("value") - F.lag("value").over(window_spec)
        windowed_df = df.withColumns(
            {
                "_before": collect_values(-window, -1),
                "_after": collect_values(0, window - 1),
                "_jump": diff,
            }
        )
        sorted_windows = F.struct(
            F.sort_array("_before").alias("before"),
            F.sort_array("_after").alias("after"),
        )
        candidates = (
            windowed_df.where(F.size("_before") + F.size("_after") == 2 * window)
            .select(*df.columns, "_jump", evaluate_once(sorted_windows).alias("_sides"))
            .where(F.abs(median_diff) - threshold * robust_sd > TOLERANCE)
            .select(
                *df.columns,
                _median(before, window).alias("level_before"),
                _median(after, window).alias("level_after"),
                F.try_divide(F.abs(median_diff), robust_sd).alias("score"),
                (
                    F.signum(median_diff)
                    * _net_increasing_pairs(before, after)
                    / window**2
                ).alias("separation"),
                (F.signum(median_diff) * F.col("_jump")).alias("_jump"),
            )
        )
        neighbour_window = window_spec.orderBy("pos").rangeBetween(
            1 - window, window - 1
        )
        best_pos = F.max_by("pos", F.struct("separation", "_jump", -F.col("pos"))).over(
            neighbour_window
        )
        return (
            candidates.withColumn("_best", best_pos)
            .where(F.col("_best") == F.col("pos"))
            .drop("_best", "_jump")
        )

    return series.sliding(select_changepoints, before=2 * window, after=2 * window).rows


def _median(sorted_values: Column, count: int) -> Column:
    return sorted_values[(count - 1) // 2] / 2 + sorted_values[count // 2] / 2


def _interquartile_range(sorted_values: Column, count: int) -> Column:
    return sorted_values[count - 1 - count // 4] - sorted_values[count // 4]


def _net_increasing_pairs(before: Column, after: Column) -> Column:
    """Return the number of increasing (earlier, later) pairs minus the number of decreasing ones."""

    def add_pair_signs(total: Column, later: Column) -> Column:
        return F.aggregate(
            before, total, lambda acc, earlier: acc + F.signum(later - earlier)
        )

    return F.aggregate(after, F.lit(0.0), add_pair_signs)

"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects a group's distinct values in a single task. This module instead uses
a histogram, pre-aggregated map-side, to find the bin (cell) containing each target rank. Only that
bin is revisited: it is subdivided until it is small enough, and then its values are collected. Two
scans are usually enough, and no other rows are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.core.lookups import Lookup
from tidegauge.session import max_group_rows

# The initial histogram is logarithmic, so it needs no bounds. Refinements split a bin into equal-width bins.
CELLS_PER_DOUBLING = 32
CELLS_PER_REFINEMENT = 4096


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    interpolate: bool = True,
) -> DataFrame:
    """Return one row per group that has a finite value, with a column for each named quantile.

    For n sorted values, quantile p is at position p(n-1). Fractional positions are interpolated linearly,
    or take the lower value if ``interpolate`` is false. ``df`` is scanned more than once.
    """
    values_df = _select_finite_values(df, by, column)
    oversized_count = F.count_if(
        (F.col("_low") < F.col("_high"))
        & (F.col("_size") > max_group_rows(df.sparkSession))
    )
    targets = Lookup(
        _initial_targets(values_df, by, list(quantiles.values())),
        by,
        crowded=oversized_count,
    )
    while targets.measured["crowded"]:
        targets = Lookup(
            _refine_targets(values_df, targets), by, crowded=oversized_count
        )

    def get_target_value(target: int) -> Column:
        # A bin of identical values doesn't need to be collected, regardless of its size.
        is_target = F.col("_target") == target
        has_spread = F.col("_low") < F.col("_high")
        sorted_values = F.sort_array(
            F.collect_list(F.when(is_target & has_spread, F.col("_value")))
        )
        rank = F.max(F.when(is_target & has_spread, F.col("_rank"))).cast("int")
        return F.coalesce(
            F.get(sorted_values, rank), F.max(F.when(is_target, F.col("_low")))
        )

    def build_quantile_expr(index: int) -> Column:
        lower = get_target_value(2 * index)
        upper = get_target_value(2 * index + 1)
        fraction = F.max(F.when(F.col("_target") == 2 * index, F.col("_fraction")))
        return lower + fraction * (upper - lower) if interpolate else lower

    quantile_exprs = {
        name: build_quantile_expr(index) for index, name in enumerate(quantiles)
    }
    return (
        _filter_to_target_cells(values_df, targets)
        .groupBy(*by)
        .agg(*[column.alias(name) for name, column in quantile_exprs.items()])
    )


def approximate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Approximate ``exact_quantiles`` in a single scan. Each rank is off by at most ``rank_error`` times n."""
    estimates = F.percentile_approx(
        "_value", list(quantiles.values()), int(2 / rank_error)
    )
    estimates_df = (
        _select_finite_values(df, by, column)
        .groupBy(*by)
        .agg(estimates.alias("_found"))
    )
    return estimates_df.select(
        *by,
        *[F.col("_found")[index].alias(name) for index, name in enumerate(quantiles)]
    )


def _select_finite_values(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    return df.select(*by, F.col(column).cast("double").alias("_value")).where(
        F.abs("_value") < float("inf")
    )


def _cell_aggregates() -> list[Column]:
    return [
        F.count("*").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


def _initial_targets(
    values_df: DataFrame, by: Sequence[str], probabilities: list[float]
) -> DataFrame:
    """Return the lower and upper target ranks for each quantile, each with the bin that contains it."""
    bin_cols = [
        F.signum("_value").alias("_sign"),
        F.floor(F.log2(F.abs("_value")) * CELLS_PER_DOUBLING).alias("_cell"),
    ]
    bins_df = values_df.groupBy(*by, *bin_cols).agg(*_cell_aggregates())
    window = Window.partitionBy(*by).orderBy("_low")
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bins_df = bins_df.withColumns(
        {
            "_through": F.sum("_size").over(window),
            "_total": F.sum("_size").over(group_window),
        }
    )
    positions = F.array(
        *[float(p) * (F.col("_total") - 1) for p in probabilities for _ in range(2)]
    )
    targets_df = bins_df.select("*", F.posexplode(positions).alias("_target", "_place"))
    ranks_df = targets_df.withColumns(
        {
            "_fraction": F.col("_place") % 1,
            "_rank": F.when(F.col("_target") % 2 == 0, F.floor("_place")).otherwise(
                F.ceil("_place")
            ),
        }
    )
    return _locate_rank_cells(ranks_df, by)


def _refine_targets(values_df: DataFrame, targets: Lookup) -> DataFrame:
    """Subdivide each target's bin and narrow the target to the sub-bin that contains its rank."""
    target_keys = [*targets.keys, "_target"]
    bin_index = F.floor(
        F.try_divide(F.col("_value") - F.col("_low"), F.col("_high") - F.col("_low"))
        * CELLS_PER_REFINEMENT
    )
    bins_df = (
        _filter_to_target_cells(values_df, targets)
        .groupBy(*target_keys, "_fraction", "_rank", bin_index)
        .agg(*_cell_aggregates())
    )
    window = Window.partitionBy(*target_keys).orderBy("_low")
    return _locate_rank_cells(
        bins_df.withColumn("_through", F.sum("_size").over(window)), targets.keys
    )


def _filter_to_target_cells(values_df: DataFrame, targets: Lookup) -> DataFrame:
    return targets.attach_to(values_df, "inner").where(
        F.col("_value").between(F.col("_low"), F.col("_high"))
    )


def _locate_rank_cells(bins_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the bin that contains each rank, and make the rank relative to the start of that bin."""
    matched_df = bins_df.withColumn(
        "_rank", F.col("_rank") - (F.col("_through") - F.col("_size"))
    ).where((F.col("_rank") >= 0) & (F.col("_rank") < F.col("_size")))
    return matched_df.select(
        *by, "_target", "_fraction", "_rank", "_size", "_low", "_high"
    )

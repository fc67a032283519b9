"""Two strategies for partitioning ordered groups across tasks. See ``Sequences`` for the operations."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from tidegauge.core.columns import quoted
from tidegauge.core.lookups import Lookup
from tidegauge.core.tasks import Arrays, map_groups, tree_merge_states, serialise_arrays

WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]
Aggregates = Mapping[str, Column]
Searches = Mapping[str, str]

_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


class Reduction(NamedTuple):
    """An aggregation that reduces a group to a few rows using fixed-size state.

    ``start`` receives a block's ``columns`` and ``pos`` in order, plus the number of leading rows
    (at most ``context``) that overlap earlier blocks. ``merge`` combines the states of consecutive
    blocks, and ``finish`` converts the group's final state into the ``added`` columns.
    """

    columns: Sequence[str]
    start: Callable[[Arrays, int], Arrays]
    merge: Callable[[list[Arrays]], Arrays]
    finish: Callable[[Arrays], dict]
    added: str
    context: int = 0


@dataclass(frozen=True)
class WholeGroupLayout:
    """Processes each group in a single task. All operations are plain windows that share one shuffle and sort."""

    by: tuple[str, ...]
    order: tuple[str, ...]

    def number(self, df: DataFrame) -> DataFrame:
        window = self._window()
        length = F.count("*").over(window.rowsBetween(*_ALL_ROWS))
        return df.withColumns(
            {"pos": F.row_number().over(window).cast("long") - 1, "length": length}
        )

    def one_per_place(self, df: DataFrame, rank_col: str, lowest: bool) -> DataFrame:
        window = self._window().orderBy(*self.order, rank_col)
        shift = F.lag if lowest else F.lead
        is_duplicate = reduce(
            and_, (shift(name).over(window) == F.col(name) for name in self.order)
        )
        return (
            df.withColumn("_repeats", is_duplicate)
            .where(~F.col("_repeats").eqNullSafe(True))
            .drop("_repeats")
        )

    def sliding(
        self, df: DataFrame, func: WindowStep, before: int, after: int
    ) -> DataFrame:
        return func(df, self._window())

    def totals(
        self,
        df: DataFrame,
        subgroup_cols: Sequence[str],
        aggregates: Aggregates,
        overall: Aggregates,
    ) -> DataFrame:
        group_window = self._window().rowsBetween(*_ALL_ROWS)
        subgroup_window = (
            Window.partitionBy(*self.by, *subgroup_cols)
            if subgroup_cols
            else group_window
        )
        return _with_window_aggregates(
            _with_window_aggregates(df, subgroup_window, aggregates),
            group_window,
            overall,
        )

    def nearest(self, df: DataFrame, earlier: Searches, later: Searches) -> DataFrame:
        return df.withColumns(_nearest_value_columns(self._window(), earlier, later))

    def highest_before(self, df: DataFrame, output_col: str, column: str) -> DataFrame:
        return df.withColumn(
            output_col, F.max(column).over(self._window().rowsBetween(*_PRECEDING_ROWS))
        )

    def grouped(self, df: DataFrame, context_rows: int) -> GroupedData:
        return df.groupBy(*self.by)

    def reduce(self, df: DataFrame, reduction: Reduction) -> DataFrame:
        def reduce_group(group: Arrays) -> dict:
            return reduction.finish(reduction.start(group, 0))

        return map_groups(
            df.select(*self.by, "pos", *reduction.columns),
            self.by,
            reduce_group,
            reduction.added,
            "pos",
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(*self.order)


@dataclass(frozen=True)
class BlockedGroupLayout:
    """Splits each group (at most ``longest`` rows) into blocks of ``block_rows`` consecutive rows.

    Each block receives either copies of its neighbouring rows or a summary of the other blocks.
    """

    by: tuple[str, ...]
    order: tuple[str, ...]
    longest: int
    block_rows: int

    def number(self, df: DataFrame) -> DataFrame:
        """Number rows within sorted range partitions, then offset by the group's row count in earlier partitions."""
        keys = [*self.by, *self.order]
        sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        indexed_df = sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        ).checkpoint()
        stats_df = indexed_df.groupBy(*self.by, "_range").agg(
            F.count("*").alias("_size"), (F.max("_row") + 1).alias("_end")
        )
        window = Window.partitionBy(*self.by).orderBy("_range")
        offsets_df = stats_df.withColumns(
            {
                "_shift": F.sum("_size").over(window) - F.col("_end"),
                "length": F.sum("_size").over(window.rowsBetween(*_ALL_ROWS)),
            }
        )
        joined_df = Lookup(
            offsets_df.drop("_size", "_end"), [*self.by, "_range"]
        ).attach_to(indexed_df)
        return joined_df.select(
            *map(quoted, df.columns),
            (F.col("_row") + F.col("_shift")).alias("pos"),
            "length",
        )

    def one_per_place(self, df: DataFrame, rank_col: str, lowest: bool) -> DataFrame:
        """Deduplicate using map-side aggregation, which scales to any number of duplicates per key."""
        keys = [*self.by, *self.order]
        agg_func = F.min_by if lowest else F.max_by
        deduped_df = df.groupBy(*keys).agg(
            *[
                agg_func(name, rank_col).alias(name)
                for name in df.columns
                if name not in keys
            ]
        )
        return deduped_df.select(*df.columns)

    def sliding(
        self, df: DataFrame, func: WindowStep, before: int, after: int
    ) -> DataFrame:
        return (
            func(self._with_context(df, before, after), self._window())
            .where(F.col("_own"))
            .drop("_block", "_own")
        )

    def totals(
        self,
        df: DataFrame,
        subgroup_cols: Sequence[str],
        aggregates: Aggregates,
        overall: Aggregates,
    ) -> DataFrame:
        """Aggregate in a separate, column-pruned pass, then replicate the totals per block to salt the join."""
        keys = [*self.by, *subgroup_cols]
        df = self._in_blocks(df)
        totals_df = df.groupBy(*keys).agg(
            *[column.alias(name) for name, column in aggregates.items()],
            F.max("_block").alias("_block"),
            F.min("pos").alias("_first"),
        )
        totals_df = _with_window_aggregates(
            totals_df.withColumnRenamed("_first", "pos"),
            Window.partitionBy(*self.by),
            overall,
        ).drop("pos")
        salted_df = totals_df.withColumn(
            "_block", F.explode(F.sequence(F.lit(0), "_block"))
        )
        return Lookup(salted_df, [*keys, "_block"]).attach_to(df).drop("_block")

    def nearest(self, df: DataFrame, earlier: Searches, later: Searches) -> DataFrame:
        """Find the nearest non-null values, recursing on the much shorter sequence of block boundary values."""
        boundary_aggs = {
            f"_edge{name}": agg_func(
                quoted(column), F.when(F.col(quoted(column)).isNotNull(), F.col("pos"))
            )
            for agg_func, searches in ((F.max_by, earlier), (F.min_by, later))
            for name, column in searches.items()
        }
        df = self._in_blocks(df)
        boundaries_df = (
            df.groupBy(*self.by, "_block")
            .agg(*[column.alias(name) for name, column in boundary_aggs.items()])
            .withColumnRenamed("_block", "pos")
        )
        earlier_searches, later_searches = (
            {f"_far{name}": f"_edge{name}" for name in side}
            for side in (earlier, later)
        )
        cross_block_df = self._layout_of_blocks().nearest(
            boundaries_df, earlier_searches, later_searches
        )
        cross_block_lookup = Lookup(
            cross_block_df.drop(*boundary_aggs).withColumnRenamed("pos", "_block"),
            ["_block", *self.by],
        )
        in_block_cols = _nearest_value_columns(self._window(), earlier, later)
        # Join the values from other blocks last, to avoid carrying them on every row through the shuffle and sort.
        df = cross_block_lookup.attach_to(df.withColumns(in_block_cols))
        df = df.withColumns(
            {name: F.coalesce(name, f"_far{name}") for name in in_block_cols}
        )
        return df.drop("_block", *(f"_far{name}" for name in in_block_cols))

    def highest_before(self, df: DataFrame, output_col: str, column: str) -> DataFrame:
        df = self._in_blocks(df)
        block_max_df = df.groupBy(*self.by, F.col("_block").alias("pos")).agg(
            F.max(column).alias("_peak")
        )
        cross_block_df = self._layout_of_blocks().highest_before(
            block_max_df, output_col, "_peak"
        )
        df = Lookup(
            cross_block_df.drop("_peak").withColumnRenamed("pos", "_block"),
            [*self.by, "_block"],
        ).attach_to(df)
        in_block_max = F.max(column).over(self._window().rowsBetween(*_PRECEDING_ROWS))
        return df.withColumn(output_col, F.greatest(output_col, in_block_max)).drop(
            "_block"
        )

    def grouped(self, df: DataFrame, context_rows: int) -> GroupedData:
        return self._with_context(df, context_rows, context_rows).groupBy(
            "_block", *self.by
        )

    def reduce(self, df: DataFrame, reduction: Reduction) -> DataFrame:
        def init_state(block: Arrays) -> dict:
            return {
                "state": [
                    serialise_arrays(
                        reduction.start(block, int(np.argmax(block["_own"])))
                    )
                ]
            }

        blocks_df = self._with_context(df, reduction.context, 0).withColumnRenamed(
            "_block", "_part"
        )
        blocks_df = blocks_df.select(
            *self.by, "_part", "_own", "pos", *reduction.columns
        )
        states_df = map_groups(
            blocks_df, [*self.by, "_part"], init_state, "state binary", "pos"
        )
        return tree_merge_states(
            states_df,
            self.by,
            self._block_count(),
            reduction.merge,
            reduction.finish,
            reduction.added,
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy("_block", *self.by).orderBy("pos")

    def _block_count(self) -> int:
        return math.ceil(self.longest / self.block_rows)

    def _layout_of_blocks(self) -> "Layout":
        if self._block_count() <= self.block_rows:
            return WholeGroupLayout(self.by, ("pos",))
        return BlockedGroupLayout(
            self.by, ("pos",), self._block_count(), self.block_rows
        )

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_block", F.floor(F.col("pos") / self.block_rows))

    def _with_context(self, df: DataFrame, before: int, after: int) -> DataFrame:
        """Assign each row to its block (flagged ``_own``) and replicate it to blocks that need it as context."""
        block_size = max(self.block_rows, before + after)
        first_block = F.floor(F.greatest(F.col("pos") - after, F.lit(0)) / block_size)
        last_block = F.floor(
            F.least(F.col("pos") + before, F.col("length") - 1) / block_size
        )
        replicated_df = df.withColumn(
            "_block", F.explode(F.sequence(first_block, last_block))
        )
        return replicated_df.withColumn(
            "_own", F.col("_block") == F.floor(F.col("pos") / block_size)
        )


Layout = WholeGroupLayout | BlockedGroupLayout


def _with_window_aggregates(
    df: DataFrame, window: WindowSpec, aggregates: Aggregates
) -> DataFrame:
    return df.withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )


def _nearest_value_columns(
    window: WindowSpec, earlier: Searches, later: Searches
) -> dict[str, Column]:
    # Avoid an unbounded following frame, which Spark would re-evaluate for every row.
    preceding = window.rowsBetween(*_PRECEDING_ROWS)
    previous_cols = {
        name: F.last(quoted(column), True).over(preceding)
        for name, column in earlier.items()
    }
    # Use a SQL expression because PySpark's ``lead`` has no option to ignore nulls.
    next_cols = {
        name: F.expr(f"lead({quoted(column)}) IGNORE NULLS").over(window)
        for name, column in later.items()
    }
    return previous_cols | next_cols

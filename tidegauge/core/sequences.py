"""Ordered computation on groups of any size.

A window processes each group in a single task, which fails when the data is heavily skewed towards
one series or metric. Group sizes are therefore computed first. Groups that fit in a task use plain
windows. Larger ones are numbered using range partitioning and split into blocks, with identical
results. Operators are written once against ``Sequences`` and work with either layout.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.core.layouts import (
    Aggregates,
    BlockedGroupLayout,
    Layout,
    Reduction,
    Searches,
    WholeGroupLayout,
    WindowStep,
)
from tidegauge.core.lookups import Lookup
from tidegauge.core.tasks import Arrays, extend_table, result_schema, to_arrays
from tidegauge.core.workspace import checkpoint_with_metrics
from tidegauge.session import core_count, max_group_rows, rows_per_sort

_BLOCKS_PER_TASK = 4


def build_sequences(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    max_length: int | None = None,
) -> Sequences:
    """Number each group's rows by ``order``, which must be unique within the group.

    If an upper bound on the group size is known, pass it as ``max_length`` to skip computing group sizes.
    """
    return plan_layout(df, by, max_length).ordered_by(order)


def build_materialised_sequences(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> Sequences:
    """Like ``build_sequences``, but checkpoint ``df`` so it is computed only once. Small inputs skip group sizing."""
    df, metrics = checkpoint_with_metrics(df, count=F.count("*"))
    fits_in_task = metrics["count"] <= max_group_rows(df.sparkSession)
    return build_sequences(df, by, order, metrics["count"] if fits_in_task else None)


def plan_layout(
    df: DataFrame, by: Sequence[str], max_length: int | None = None
) -> Sequences:
    """Decide which groups to split into blocks. The result is not yet ordered or numbered."""
    by, row_limit = tuple(by), max_group_rows(df.sparkSession)
    block_rows = max(row_limit // _BLOCKS_PER_TASK, 2)
    # If any group must be split, split every group larger than one block to balance the tasks.
    is_large = F.col("_size") > block_rows
    large_group_rows = 0
    total_rows = 0
    if max_length is None:
        metrics = (
            F.max("_size"),
            F.sum(F.when(is_large, F.col("_size"))),
            F.sum("_size"),
        )
        max_length, large_group_rows, total_rows = (
            metric or 0 for metric in _group_sizes(df, by).select(*metrics).first()
        )

    whole_layout = WholeGroupLayout(by, ())
    blocked_layout = BlockedGroupLayout(by, (), max_length, block_rows)
    if max_length <= row_limit:
        return Sequences(
            by,
            max_length,
            ((whole_layout, _repartition_by_row_count(df, by, total_rows)),),
        )
    if 2 * large_group_rows >= total_rows:
        return Sequences(by, max_length, ((blocked_layout, df),))
    large_groups = Lookup(_group_sizes(df, by).where(is_large).drop("_size"), by)
    small_groups_df = _repartition_by_row_count(
        large_groups.attach_to(df, "anti"), by, total_rows - large_group_rows
    )
    return Sequences(
        by,
        max_length,
        (
            (whole_layout, small_groups_df),
            (blocked_layout, large_groups.attach_to(df, "semi")),
        ),
    )


def max_group_size(df: DataFrame, by: Sequence[str]) -> int:
    """Return the number of rows in the largest group."""
    return _group_sizes(df, by).select(F.coalesce(F.max("_size"), F.lit(0))).first()[0]


def _repartition_by_row_count(
    df: DataFrame, by: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition large inputs based on row count rather than compressed size. Later windows reuse this shuffle."""
    num_partitions = math.ceil(row_count / rows_per_sort(df.sparkSession))
    return (
        df.repartition(num_partitions, *by)
        if by and num_partitions > core_count(df.sparkSession)
        else df
    )


def _group_sizes(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(F.count("*").alias("_size"))


@dataclass(frozen=True)
class Sequences:
    """Ordered groups of at most ``longest`` rows. Each row has a zero-based ``pos`` and its group's ``length``."""

    by: tuple[str, ...]
    longest: int
    parts: tuple[tuple[Layout, DataFrame], ...]

    @property
    def rows(self) -> DataFrame:
        """The rows of all groups as a single DataFrame."""
        return reduce(DataFrame.unionByName, (df for _, df in self.parts))

    def ordered_by(self, order: Sequence[str]) -> Sequences:
        """Renumber the rows by ``order``, which must be unique within each group."""
        return self._with_order(order)._numbered()

    def one_per(self, order: Sequence[str], rank_col: str, lowest: bool) -> Sequences:
        """Like ``ordered_by``, but deduplicate on ``order``, keeping the row with the lowest or highest ``rank_col``."""
        return (
            self._with_order(order)
            ._each(lambda layout, df: layout.one_per_place(df, rank_col, lowest))
            ._numbered()
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Sequences:
        """Apply a row-wise transformation. It must preserve the ordering columns and leave no gaps in ``pos``."""
        return self._each(lambda _, df: func(df))

    def with_columns(self, **columns: Column) -> Sequences:
        """Add or replace columns using row-wise expressions."""
        return self.transform(lambda df: df.withColumns(columns))

    def drop(self, *columns: str) -> Sequences:
        """Drop the given columns."""
        return self.transform(lambda df: df.drop(*columns))

    def groups_where(self, condition: Column) -> Sequences:
        """Filter entire groups. ``condition`` must be constant within each group."""
        return self.transform(lambda df: df.where(condition))

    def where(self, condition: Column) -> Sequences:
        """Filter rows and renumber them."""
        return self.transform(
            lambda df: df.where(condition).drop("pos", "length")
        )._numbered()

    def skip(self, count: int | Column) -> Sequences:
        """Drop the first ``count`` rows of each group. If ``count`` is a column, it must be constant per group."""
        remaining = self.transform(lambda df: df.where(F.col("pos") >= count))
        return remaining.with_columns(
            pos=F.col("pos") - count, length=F.col("length") - count
        )

    def sliding(self, func: WindowStep, before: int = 0, after: int = 0) -> Sequences:
        """Apply window functions that look at most ``before`` rows back and ``after`` rows ahead."""
        return self._each(lambda layout, df: layout.sliding(df, func, before, after))

    def with_totals(
        self,
        *subgroup_cols: str,
        overall: Aggregates | None = None,
        **aggregates: Column,
    ) -> Sequences:
        """Add aggregates over each group, or over subgroups defined by the low-cardinality ``subgroup_cols``.

        ``overall`` aggregates across subgroups. It may reference their aggregates, and must select each
        subgroup's first row by ``pos``.
        """
        return self._each(
            lambda layout, df: layout.totals(
                df, subgroup_cols, aggregates, overall or {}
            )
        )

    def with_nearest(self, earlier: Searches, later: Searches) -> Sequences:
        """Add the nearest non-null value before or after each row, at any distance.

        Both arguments map output column names to source column names.
        """
        return self._each(lambda layout, df: layout.nearest(df, earlier, later))

    def with_highest_before(self, output_col: str, column: str) -> Sequences:
        """Add the running maximum of ``column`` within the group, excluding the current row, as ``output_col``."""
        return self._each(
            lambda layout, df: layout.highest_before(df, output_col, column)
        )

    def map_arrays(
        self,
        columns: Sequence[str],
        func: Callable[[Arrays], Arrays],
        added_schema: str,
        context_rows: int,
    ) -> Sequences:
        """Apply ``func`` to ``columns`` as ordered arrays, and append the columns declared in ``added_schema``.

        Each row's result may depend on up to ``context_rows`` rows on either side.
        """

        def apply_with_layout(layout: Layout, df: DataFrame) -> DataFrame:
            schema, arrow_schema = result_schema(df, df.columns, added_schema)

            def process_block(block: pa.Table) -> pa.Table:
                block = block.sort_by("pos")
                result = extend_table(
                    block, func(to_arrays(block, columns)), arrow_schema
                )
                return (
                    result.filter(block["_own"])
                    if "_own" in block.column_names
                    else result
                )

            return layout.grouped(df, context_rows).applyInArrow(process_block, schema)

        return self._each(apply_with_layout)

    def summarise(self, reduction: Reduction) -> DataFrame:
        """Aggregate each group to a few rows using ``reduction``."""
        return self._each(lambda layout, df: layout.reduce(df, reduction)).rows

    def in_blocks(self, block_rows: int) -> Sequences:
        """Return the same rows with every group split into blocks of ``block_rows`` rows."""
        return replace(
            self,
            parts=(
                (
                    BlockedGroupLayout(self.by, ("pos",), self.longest, block_rows),
                    self.rows,
                ),
            ),
        )

    def _with_order(self, order: Sequence[str]) -> Sequences:
        parts = tuple(
            (replace(layout, order=tuple(order)), df.drop("pos", "length"))
            for layout, df in self.parts
        )
        return replace(self, parts=parts)

    def _numbered(self) -> Sequences:
        return self._each(lambda layout, df: layout.number(df))

    def _each(self, func: Callable[[Layout, DataFrame], DataFrame]) -> Sequences:
        return replace(
            self, parts=tuple((layout, func(layout, df)) for layout, df in self.parts)
        )

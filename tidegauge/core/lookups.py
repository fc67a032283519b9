"""Join per-group statistics and models back to their source rows.

The rows are skewed towards a few groups, and the number of groups may grow with the data, so the
lookup table is materialised and sized first. Small tables are broadcast to avoid a shuffle. Large
tables use a shuffle join, where adaptive query execution splits the skewed keys.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tidegauge.core.columns import quoted
from tidegauge.core.workspace import checkpoint_with_metrics
from tidegauge.session import max_broadcast_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and add a broadcast hint if its measured size is within the broadcast threshold."""
    df, metrics = checkpoint_with_metrics(df, bytes=_total_bytes(df))
    return (
        F.broadcast(df)
        if metrics["bytes"] <= max_broadcast_bytes(df.sparkSession)
        else df
    )


class Lookup:
    """A checkpointed lookup table of known size. ``measured`` holds its row count and any additional metrics."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], /, **metrics: Column):
        has_null_key = reduce(or_, (F.col(quoted(key)).isNull() for key in keys))
        base_metrics = {
            "count": F.count("*"),
            "bytes": _total_bytes(rows),
            "null_keys": F.count_if(has_null_key),
        }
        self.keys = tuple(keys)
        self.rows, self.measured = checkpoint_with_metrics(
            rows, **base_metrics, **metrics
        )
        self.is_small = self.measured["bytes"] <= max_broadcast_bytes(rows.sparkSession)

    def attach_to(
        self, rows: DataFrame, how: str = "left", columns: Sequence[str] = ()
    ) -> DataFrame:
        """Join this table's ``columns`` (all by default) to ``rows`` on the lookup keys."""
        lookup_df = self.rows.select(*self.keys, *columns) if columns else self.rows
        lookup_df = F.broadcast(lookup_df) if self.is_small else lookup_df
        return join_groups(
            rows, lookup_df, self.keys, how, match_nulls=self.measured["null_keys"] > 0
        )


def join_groups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = True,
) -> DataFrame:
    """Perform a null-safe equi-join, so that null keys match as they do in ``groupBy``.

    If either side has no null keys, disabling ``match_nulls`` lets the join reuse an existing partitioning.
    """
    aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    key_pairs = [(F.col(quoted(key)), F.col(alias)) for key, alias in aliases.items()]
    conditions = [
        key.eqNullSafe(alias) if match_nulls else key == alias
        for key, alias in key_pairs
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _total_bytes(df: DataFrame) -> Column:
    row_bytes = sum(
        _estimate_byte_size(F.col(quoted(field.name)), field.dataType)
        for field in df.schema
    )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def _estimate_byte_size(value: Column, data_type: DataType) -> Column:
    """Estimate the number of bytes that ``value`` occupies in a row."""
    slot_bytes = F.lit(8).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return slot_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, StructType):
        return sum(
            _estimate_byte_size(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            3 * slot_bytes,
            lambda acc, x: acc + _estimate_byte_size(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, slot_bytes)
    if isinstance(data_type, MapType):
        return _estimate_byte_size(F.to_json(value), StringType())
    return slot_bytes

"""Helpers for running NumPy code inside Spark tasks, always on a bounded number of rows."""

import io
import math
from collections.abc import Callable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tidegauge.core.lookups import Lookup
from tidegauge.session import core_count, max_group_rows

Arrays = dict[str, np.ndarray]

# Maximum number of partial results merged by a single task.
FAN_IN = 32


def serialise_arrays(arrays: Arrays) -> bytes:
    """Serialise named arrays for a binary column, as consecutive ``.npy`` records."""
    buffer = io.BytesIO()
    for array in (list(arrays), *arrays.values()):
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def deserialise_arrays(payload: bytes) -> Arrays:
    """Deserialise named arrays written by ``serialise_arrays``."""
    buffer = io.BytesIO(payload)
    return {str(name): np.load(buffer) for name in np.load(buffer)}


def to_arrays(table: pa.Table, columns: Sequence[str]) -> Arrays:
    """Convert Arrow columns to NumPy: nulls to NaN, timestamps to microseconds, and equal-length lists to a matrix."""
    arrays = {}
    for name in columns:
        column = table[name].combine_chunks()
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.int64())
        if pa.types.is_list(column.type):
            flat_values = column.flatten().to_numpy(zero_copy_only=False)
            arrays[name] = flat_values.reshape(
                len(column), len(flat_values) // max(len(column), 1)
            )
        else:
            arrays[name] = column.to_numpy(zero_copy_only=False)
    return arrays


def to_table(columns: dict, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from NumPy arrays, Arrow columns or lists. The inverse of ``to_arrays``."""

    def to_arrow_array(values, data_type: pa.DataType):
        if isinstance(values, pa.Array | pa.ChunkedArray):
            return values
        if isinstance(values, np.ndarray) and values.ndim == 2:
            offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            return pa.ListArray.from_arrays(
                offsets, to_arrow_array(values.ravel(), data_type.value_type), data_type
            )
        return pa.array(values, data_type, from_pandas=True)

    return pa.table(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def extend_table(table: pa.Table, added_cols: dict, schema: pa.Schema) -> pa.Table:
    """Build a table matching ``schema``, taking each column from ``added_cols`` and falling back to ``table``."""
    return to_table(dict(zip(table.column_names, table.columns)) | added_cols, schema)


def result_schema(
    df: DataFrame, passthrough_cols: Sequence[str], added_schema: str
) -> tuple[StructType, pa.Schema]:
    """Return Spark and Arrow schemas for the ``passthrough_cols`` of ``df`` followed by the ``added_schema`` fields."""
    fields = [StructField(name, df.schema[name].dataType) for name in passthrough_cols]
    schema = StructType(fields + StructType.fromDDL(added_schema).fields)
    return schema, to_arrow_schema(schema)


def map_groups(
    df: DataFrame,
    by: Sequence[str],
    func: Callable[[Arrays], dict],
    added_schema: str,
    order_col: str | None = None,
) -> DataFrame:
    """Apply ``func`` to each group and return its output rows along with the group keys.

    Each group is loaded into memory, so the caller must bound the group size.
    """
    schema, arrow_schema = result_schema(df, by, added_schema)
    value_cols = [name for name in df.columns if name not in by]

    def process_group(group: pa.Table) -> pa.Table:
        result = func(
            to_arrays(group.sort_by(order_col) if order_col else group, value_cols)
        )
        key_indices = np.zeros(len(next(iter(result.values()))), np.int64)
        return to_table(
            {key: group[key].take(key_indices) for key in by} | result, arrow_schema
        )

    return df.groupBy(*by).applyInArrow(process_group, schema)


def map_serialised_rows(
    df: DataFrame, keys: Sequence[str], func: Callable[..., dict], added_schema: str
) -> DataFrame:
    """Apply ``func`` to each row without a shuffle, and return its output rows along with the keys.

    Non-key columns are passed as keyword arguments, with binary values deserialised.
    """
    value_cols = [name for name in df.columns if name not in keys]
    schema, arrow_schema = result_schema(df, keys, added_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                fields = ((name, batch[name][row_index].as_py()) for name in value_cols)
                result = func(
                    **{
                        name: (
                            deserialise_arrays(value)
                            if isinstance(value, bytes)
                            else value
                        )
                        for name, value in fields
                    }
                )
                key_indices = np.full(len(next(iter(result.values()))), row_index)
                yield from to_table(
                    {key: batch[key].take(key_indices) for key in keys} | result,
                    arrow_schema,
                ).to_batches()

    return df.mapInArrow(process_batches, schema)


def safe_cogroup(
    left: DataFrame, right: DataFrame, by: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames that may share lineage, avoiding ambiguous column references."""
    return left.groupBy(*by).cogroup(right.toDF(*right.columns).groupBy(*by))


def repartition_across_cores(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition by group with a fixed partition count, so small but compute-heavy groups aren't coalesced."""
    return df.repartition(2 * core_count(df.sparkSession), *by)


def tree_merge_states(
    partials_df: DataFrame,
    by: Sequence[str],
    max_parts: int,
    merge: Callable[[list[Arrays]], Arrays],
    finish: Callable[[Arrays], dict],
    added_schema: str,
) -> DataFrame:
    """Tree-reduce each group's serialised ``state`` rows in ``_part`` order, then apply ``finish``.

    ``_part`` is zero-based, and ``max_parts`` is the maximum number of parts in any group.
    """

    def merge_states(group: Arrays) -> Arrays:
        return merge([deserialise_arrays(state) for state in group["state"]])

    def merge_branch(group: Arrays) -> dict:
        return {"state": [serialise_arrays(merge_states(group))]}

    while max_parts > FAN_IN:
        branches_df = partials_df.withColumn(
            "_branch", F.floor(F.col("_part") / FAN_IN)
        )
        states_df = map_groups(
            branches_df, [*by, "_branch"], merge_branch, "state binary", "_part"
        )
        partials_df = states_df.withColumnRenamed("_branch", "_part")
        max_parts = math.ceil(max_parts / FAN_IN)
    return map_groups(
        partials_df,
        by,
        lambda group: finish(merge_states(group)),
        added_schema,
        "_part",
    )


def apply_models(
    df: DataFrame,
    models: Lookup,
    columns: Sequence[str],
    evaluate: Callable[[Arrays, Arrays], np.ndarray],
    output_col: str,
    assemble: Callable[[list[Arrays]], Arrays] = itemgetter(0),
) -> DataFrame:
    """Add ``evaluate(model, columns)`` to every point as ``output_col``, or null if its group has no model.

    ``models`` holds one serialised ``model`` per group, or several parts that ``assemble`` combines. A small lookup
    is broadcast to avoid a shuffle. Otherwise each group is salted into bounded shards, each with a copy of the model.
    """
    by = list(models.keys)
    schema, arrow_schema = result_schema(df, df.columns, f"{output_col} double")

    def compute_scores(table: pa.Table, model: Arrays | None) -> np.ndarray:
        if model is None or not len(table):
            return np.full(len(table), np.nan)
        return evaluate(model, to_arrays(table, columns))

    def score_shard(shard: pa.Table, model_table: pa.Table) -> pa.Table:
        model = (
            assemble(
                [
                    deserialise_arrays(payload.as_py())
                    for payload in model_table["model"]
                ]
            )
            if len(model_table)
            else None
        )
        return extend_table(
            shard, {output_col: compute_scores(shard, model)}, arrow_schema
        )

    if not models.is_small:
        return _cogroup_shards_with_models(df, models).applyInArrow(score_shard, schema)

    models_by_key = {
        key: assemble(parts)
        for key, parts in collect_arrays_by_key(models, "model").items()
    }
    broadcast_models = df.sparkSession.sparkContext.broadcast(models_by_key)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            scores = np.empty(len(table))
            for key, indices in row_indices_by_key(table, by):
                scores[indices] = compute_scores(
                    table.select(columns).take(indices), broadcast_models.value.get(key)
                )
            yield from extend_table(
                table, {output_col: scores}, arrow_schema
            ).to_batches()

    return df.mapInArrow(score_batches, schema)


def collect_arrays_by_key(lookup: Lookup, column: str) -> dict[tuple, list[Arrays]]:
    """Collect ``column`` to the driver and deserialise it, grouped by key. The lookup must be known to be small."""
    arrays_by_key: dict[tuple, list[Arrays]] = {}
    for *key, payload in lookup.rows.select(*lookup.keys, column).collect():
        arrays_by_key.setdefault(tuple(key), []).append(deserialise_arrays(payload))
    return arrays_by_key


def row_indices_by_key(
    table: pa.Table, by: list[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each group's key and row indices."""
    indexed_table = table.select(by).append_column(
        "_place", pa.array(np.arange(len(table)))
    )
    groups = indexed_table.group_by(by, use_threads=False).aggregate(
        [("_place", "list")]
    )
    for key, indices in zip(groups.select(by).to_pylist(), groups["_place_list"]):
        yield tuple(key.values()), indices.values.to_numpy()


def _cogroup_shards_with_models(df: DataFrame, models: Lookup) -> PandasCogroupedOps:
    by = models.keys
    row_limit = max_group_rows(df.sparkSession)
    shard_counts = Lookup(
        df.groupBy(*by).agg(F.ceil(F.count("*") / row_limit).alias("_shards")), by
    )
    salted_df = (
        shard_counts.attach_to(df)
        .withColumn("_shard", F.pmod(F.xxhash64("point_id"), "_shards"))
        .drop("_shards")
    )
    replicated_models_df = shard_counts.attach_to(models.rows, "inner").select(
        *by,
        "model",
        F.explode(F.sequence(F.lit(0), F.col("_shards") - 1)).alias("_shard"),
    )
    return safe_cogroup(salted_df, replicated_models_df, [*by, "_shard"])

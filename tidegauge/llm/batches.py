"""Helpers for running NumPy on size-bounded Arrow batches inside Spark tasks.

Text lengths vary by orders of magnitude, so batches are split by byte size, or at group boundaries after a sorted
shuffle. Batch functions return a dict of columns. Variable-length lists are represented as a flat array
of values plus offsets.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidegauge.session import core_count

Batches = Iterator[pa.RecordBatch]

TEXT_BYTES_PER_BATCH = 1 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_TASKS_PER_CORE, _UNITS_PER_TASK = 8, 16


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes regardless of text length, unless already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(8 * TEXT_BYTES_PER_BATCH))


def task_count(spark: SparkSession, unit_count: int) -> int:
    """Choose a task count that uses all cores and bounds task size, for work units of a few megabytes each."""
    return max(
        min(unit_count, _TASKS_PER_CORE * core_count(spark)),
        math.ceil(unit_count / _UNITS_PER_TASK),
        1,
    )


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Transform each partition by applying ``func`` to an iterator of its non-empty Arrow batches."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if len(batch)):
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )
        release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release unused pool memory. Workers are reused, so allocators would otherwise retain earlier tasks' peaks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to batches holding about one megabyte of the ``text`` column each."""
    return map_partitions(
        df, lambda batches: map(func, split_text_batches(batches)), schema
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = TEXT_BYTES_PER_BATCH
) -> Batches:
    """Split batches so that each exceeds ``max_bytes`` of ``text`` by at most one row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        yield from slices(batch, run_offsets(byte_offsets // max_bytes))


def slices(batch: pa.RecordBatch, offsets: np.ndarray) -> Batches:
    """Yield the slices of a batch between consecutive offsets."""
    return (
        batch.slice(start, length) for start, length in zip(offsets, np.diff(offsets))
    )


def map_group_batches(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Repartition by integer keys and call ``func`` with batches of complete groups and their group offsets.

    Small groups are batched together. Each group is held in memory, so the caller must bound its size.
    """

    def process_partition(batches: Batches) -> Iterator[dict]:
        for batch in _align_batches_to_groups(batches, keys):
            yield from func(batch, _group_offsets(batch, keys))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def _group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return run_offsets(*(batch[key].to_numpy() for key in keys))


def _align_batches_to_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    """Yield batches of complete groups, buffering each batch's last group since it may continue in the next."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        offsets = _group_offsets(batch, keys)
        if buffered and all(buffered[0][key][0] == batch[key][0] for key in keys):
            buffered.append(batch.slice(0, offsets[1]))
            offsets = offsets[1:]
        if len(offsets) > 1:
            if buffered:
                yield pa.concat_batches(buffered)
            if len(offsets) > 2:
                yield batch.slice(offsets[0], offsets[-2] - offsets[0])
            buffered = [batch.slice(offsets[-2])]
    if buffered:
        yield pa.concat_batches(buffered)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows with equal keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with the raw bytes of each list, without copying the values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return lists.flatten().to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list in an Arrow list array."""
    return np.diff(lists.offsets.to_numpy())

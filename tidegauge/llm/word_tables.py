"""Join every word in a corpus to a vocabulary table with one entry per distinct word.

The vocabulary grows with the corpus, so the table can't be broadcast, and exploding to one row per word would be
many times the size of the text. Instead, texts are hash-partitioned into *blocks* and the table into *buckets*, both
of bounded size. Each block sends one lookup request per bucket for its distinct words, which also avoids skew from
frequent words. Responses preserve the request order and are joined to the texts by position.

Block assignment and row order depend only on row contents, so a retried task produces the same requests.
"""

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from zstandard import ZstdCompressor, ZstdDecompressor

from tidegauge.core.tasks import safe_cogroup
from tidegauge.llm.batches import (
    binary_array,
    to_bytes_and_offsets,
    map_texts,
    lengths_to_offsets,
    release_memory,
    run_offsets,
)
from tidegauge.session import core_count

BLOCK_BYTES = 16 << 20

_LOOKUP_REQUEST_SCHEMA = "block int, bucket int, words binary, counts binary"
_LOOKUP_RESPONSE_SCHEMA = "block int, bucket int, entries binary"
_COUNT_DTYPE = np.dtype("<u4")


class EncodedTexts(NamedTuple):
    """Dictionary-encoded texts: ``codes`` index into the ``distinct`` words, and ``offsets`` mark text boundaries.

    When word order doesn't matter, a text may list each word once, with its count in ``repeats``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    repeats: np.ndarray | None = None


def join_word_table(
    texts: DataFrame,
    normalise: Callable[[pa.Array], Iterable[bytes]],
    tokenise: Callable[[pa.Array], EncodedTexts],
    build_entries: Callable[[pa.Array, np.ndarray], pa.Array],
    build_output: Callable[[pa.Array, EncodedTexts, pa.Array], Iterable[dict]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Join rows of ``id`` and non-null ``text`` to the vocabulary table and return the rows from ``build_output``.

    Texts go through ``normalise`` and then ``tokenise``. ``build_entries`` receives each distinct word in the corpus
    once, with its number of occurrences in the encoded texts, and returns its entry as bytes. ``build_output``
    receives a block's ids, its encoded texts, and the entries for its distinct words.
    """
    corpus_bytes = texts.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
    num_blocks = max(
        math.ceil(corpus_bytes / block_bytes), core_count(texts.sparkSession)
    )
    to_request_table, to_response_table, to_result_table = map(
        _make_table_builder, (_LOOKUP_REQUEST_SCHEMA, _LOOKUP_RESPONSE_SCHEMA, schema)
    )

    def compress(batch: pa.RecordBatch) -> dict:
        return {
            "id": batch["id"],
            "text": list(map(ZstdCompressor(1).compress, normalise(batch["text"]))),
        }

    def tokenise_block(block: pa.Table) -> tuple[pa.Array, EncodedTexts, np.ndarray]:
        block = block.sort_by("text")
        words = tokenise(
            pa.array(
                map(ZstdDecompressor().decompress, block["text"].to_pylist()),
                pa.large_binary(),
            )
        )
        hashes = np.fromiter(
            map(crc32, words.distinct.cast(pa.large_binary()).to_numpy(False)), np.int64
        )
        return block["id"].combine_chunks(), words, hashes % num_blocks

    def build_requests(key: tuple, block: pa.Table) -> pa.Table:
        _, words, buckets = tokenise_block(block)
        counts = np.bincount(words.codes, minlength=len(buckets))
        order = np.argsort(buckets, kind="stable")
        indices_by_bucket = np.split(order, run_offsets(buckets[order]))[1:-1]
        requests = {
            "block": [key[0].as_py()] * len(indices_by_bucket),
            "bucket": [buckets[indices[0]] for indices in indices_by_bucket],
            "words": [
                _pack_binary(words.distinct.take(indices))
                for indices in indices_by_bucket
            ],
            "counts": [
                ZstdCompressor(1).compress(_byte_shuffle(counts[indices]))
                for indices in indices_by_bucket
            ],
        }
        return to_request_table([requests])

    def build_responses(requests: pa.Table) -> pa.Table:
        requested_words = list(map(_unpack_binary, requests["words"].to_pylist()))
        counts = [
            _byte_unshuffle(ZstdDecompressor().decompress(packed))
            for packed in requests["counts"].to_pylist()
        ]
        words = pa.concat_arrays(requested_words).dictionary_encode()
        table = build_entries(
            words.dictionary,
            np.bincount(words.indices, np.concatenate(counts)).astype(np.int64),
        )
        indices_by_request = np.split(
            words.indices.to_numpy(),
            lengths_to_offsets(list(map(len, requested_words))),
        )[1:-1]
        entries = [_pack_binary(table.take(indices)) for indices in indices_by_request]
        key_columns = {
            name: requests[name].combine_chunks() for name in ("block", "bucket")
        }
        return to_response_table([key_columns | {"entries": entries}])

    def join_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        ids, words, buckets = tokenise_block(block)
        entries_by_bucket = map(
            _unpack_binary, responses.sort_by("bucket")["entries"].to_pylist()
        )
        entries = pa.chunked_array(
            list(entries_by_bucket), pa.large_binary()
        ).combine_chunks()
        return to_result_table(
            build_output(
                ids, words, entries.take(np.argsort(np.argsort(buckets, kind="stable")))
            )
        )

    blocks_df = (
        map_texts(
            texts,
            compress,
            f"id {texts.schema['id'].dataType.simpleString()}, text binary",
        )
        .withColumn(
            "block", F.pmod(F.xxhash64("id", "text"), F.lit(num_blocks)).cast("int")
        )
        .repartitionById(num_blocks, "block")
    )
    requests_df = (
        blocks_df.groupBy("block")
        .applyInArrow(build_requests, _LOOKUP_REQUEST_SCHEMA)
        .repartitionById(num_blocks, "bucket")
    )
    responses_df = (
        requests_df.groupBy("bucket")
        .applyInArrow(build_responses, _LOOKUP_RESPONSE_SCHEMA)
        .repartitionById(num_blocks, "block")
    )
    return safe_cogroup(blocks_df, responses_df, ["block"]).applyInArrow(
        join_responses, schema
    )


def _make_table_builder(schema: str) -> Callable[[Iterable[dict]], pa.Table]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_table(parts: Iterable[dict]) -> pa.Table:
        batches = [
            pa.record_batch(
                [part[name] for name in arrow_schema.names], schema=arrow_schema
            )
            for part in parts
        ]
        release_memory()
        return pa.Table.from_batches(batches, arrow_schema)

    return build_table


def _pack_binary(values: pa.Array) -> bytes:
    """Serialise binary values into one compressed blob: the value count, then the lengths, then the data."""
    data, offsets = to_bytes_and_offsets(values)
    header = len(values).to_bytes(_COUNT_DTYPE.itemsize, "little") + _byte_shuffle(
        np.diff(offsets)
    )
    return ZstdCompressor(1).compress(header + data.tobytes())


def _unpack_binary(packed: bytes) -> pa.Array:
    payload = ZstdDecompressor().decompress(packed)
    data_start = _COUNT_DTYPE.itemsize * (
        1 + int.from_bytes(payload[: _COUNT_DTYPE.itemsize], "little")
    )
    lengths = _byte_unshuffle(payload[_COUNT_DTYPE.itemsize : data_start])
    return binary_array(
        np.frombuffer(payload, np.uint8)[data_start:], lengths_to_offsets(lengths)
    )


def _byte_shuffle(values: np.ndarray) -> bytes:
    """Transpose integers into byte planes, least significant first. Small values produce long runs of zeros."""
    return (
        values.astype(_COUNT_DTYPE)
        .view(np.uint8)
        .reshape(-1, _COUNT_DTYPE.itemsize)
        .T.tobytes()
    )


def _byte_unshuffle(planes: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(planes, np.uint8).reshape(_COUNT_DTYPE.itemsize, -1).T.tobytes(),
        _COUNT_DTYPE,
    )

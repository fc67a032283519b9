"""Tokenize text into compressed token files or best-fit packed training sequences.

Token files store a corpus as one stream, ordered by document id. ``<path>/segments`` has one file per ``part``
(a range partition of ids), and ``<path>/parts`` stores each part's start offset in the stream. Parquet is the
container, so Spark's writers can commit the files on any file system and task retries leave no duplicates.

Each record is a patched frame-of-reference (PFOR) segment (Zukowski et al. 2006) with the ids and lengths of its
documents. A block of 256 values is stored as its minimum and the deltas from it, at a bit width that fits most
of them. The upper bits of the outliers go to an exception list. The segment layout is little-endian:

- the header: the magic bytes ``PFR1``, the number of values, and the bytes per exception;
- the block index: each block's minimum, first plane and first exception, followed by a sentinel entry;
- the bit planes: for each bit of a block's width, 32 bytes holding that bit of every delta;
- the exceptions: their positions within their blocks, one byte each, followed by their upper bits.

Packing uses bounded-space online best fit (Csirik and Johnson 2001), run in parallel on independent shards of
documents called lanes.
"""

import json
import math
import os
import re
import struct
from codecs import charmap_decode
from collections import defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidegauge.core.lookups import broadcast_if_small
from tidegauge.core.workspace import resolve_output_dir
from tidegauge.llm.batches import (
    Batches,
    binary_array,
    to_bytes_and_offsets,
    list_array,
    map_partitions,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
    slices,
    task_count,
    split_text_batches,
)

END_ID = 2
SEQUENCE_LENGTH = 1024
# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

BLOCK_SIZE = 256
_MAGIC = b"PFR1"
_HEADER_FORMAT = "<4sII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_INDEX_ENTRY_DTYPE = np.dtype(
    [("minimum", "<u4"), ("plane", "<u4"), ("exception", "<u4")]
)
_PLANE_BYTES = BLOCK_SIZE // 8
_SEGMENT_SCHEMA = "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, data binary"
_PART_SCHEMA = "part int, part_start long"

_PIECE_SCHEMA = "id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
_SEQUENCE_BITS = 32

_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_BYTES = 40
# End of the Latin, Greek and Cyrillic blocks. All Unicode versions in use agree on which of these are letters.
_STABLE_SCRIPTS_END = "\u0530"
# A byte-level vocabulary maps visible Latin-1 bytes to themselves, and the rest to code points from 256 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
_BYTE_CHARACTERS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids to ``<output_dir>/tokens``, then read back and checksum them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = f"{resolve_output_dir(spark, output_dir)}/tokens"
    write_token_files(documents, path, END_ID)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return each piece's placement."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack_documents(documents, END_ID, SEQUENCE_LENGTH).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path to ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Tokenizes texts without truncation and appends ``end_id`` to each.

    Byte-level BPE never merges across the space before a word, so encoding each distinct word once
    gives the same ids as encoding the whole text. Other tokenizer types receive the texts unsplit.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._end_id = end_id
        self._by_word = _supports_per_word_encoding(json.loads(definition))
        # Cache encoded words in two Arrow columns, which use a third of the memory of a dict.
        self._remembered = self._encoded(pa.array([], pa.large_binary()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        data, text_offsets = to_bytes_and_offsets(texts)
        split_offsets = (
            _word_offsets(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        words = binary_array(data, split_offsets).dictionary_encode()
        ids, byte_offsets = to_bytes_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        offsets = (
            byte_offsets[np.searchsorted(split_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.insert(
            ids.view(TOKEN_ID_DTYPE), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        word_indices = pc.index_in(self._remembered["word"], words)
        cache_hits = word_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words)), cache_hits)
        new_entries = self._encoded(words.take(cache_misses))
        ids = pa.concat_arrays(
            [
                self._remembered["ids"].filter(word_indices.is_valid()),
                new_entries["ids"],
            ]
        )
        if len(self._remembered) < _WORD_CACHE_SIZE:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_entries["word"]), _MAX_CACHED_WORD_BYTES
            )
            self._remembered = pa.concat_batches(
                [self._remembered, new_entries.filter(is_cacheable)]
            )
        return ids.take(np.argsort(np.append(cache_hits, cache_misses)))

    def _encoded(self, words: pa.Array) -> pa.RecordBatch:
        packed_ids = (
            struct.pack(f"<{len(ids)}I", *ids)
            for ids in map(self._encode_one, np.asarray(words))
        )
        return pa.record_batch(
            {"word": words, "ids": pa.array(packed_ids, pa.large_binary())}
        )

    def _encode_one(self, word: bytes) -> list[int]:
        text = word.decode(errors="replace")
        if (
            self._by_word
            and text.removeprefix(" ").isalpha()
            and (text.isascii() or max(text) < _STABLE_SCRIPTS_END)
        ):
            # Alphabetic words can skip pre-tokenization, which takes longer than the BPE merges.
            return [
                token.id
                for token in self._model.tokenize(
                    charmap_decode(word, "strict", _BYTE_CHARACTERS)[0]
                )
            ]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def broadcast_encoder(
    spark: SparkSession, path: str | None, end_id: int
) -> Callable[[], Encoder]:
    """Broadcast a vocabulary file and return a function that tasks call to get their worker's ``Encoder``."""
    definition = Path(path or vocabulary_path()).read_text(encoding="utf-8")
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"], end_id)
        return state["encoder"]

    return get_encoder


def _supports_per_word_encoding(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    has_splittable_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or not re.fullmatch(r"<[\w|/]+>", token["content"])
        for token in definition.get("added_tokens", [])
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return is_byte_level and not (
        pre_tokenizer["add_prefix_space"]
        or definition.get("normalizer")
        or has_splittable_tokens
    )


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits, based on ASCII and accented letters."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # The two-byte characters from U+00C0 to U+027F are letters, except the multiplication and division signs.
    is_accented = (
        (data[:-1] - np.uint8(0xC3) < 7)
        & (data[1:] >> 6 == 2)
        & (data[1:] | 0x20 != 0xB7)
    )
    is_letter[:-1] |= is_accented
    is_letter[1:] |= is_accented
    is_visible = is_letter | ((data > ord(" ")) & (data <= ord("~")))
    is_newline = data == ord("\n")
    is_whitespace = is_newline | (data == ord(" "))
    is_punctuation = (data == ord(".")) | (data == ord(","))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[:-2] |= is_whitespace[:-1] & is_letter[1:] & ~is_boundary[1:-1]
    is_boundary[1:-1] |= (
        (is_visible[:-1] & is_whitespace[1:])
        | (is_letter[:-1] & is_punctuation[1:])
        | (is_newline[:-1] & is_letter[1:])
    )
    return np.flatnonzero(is_boundary)


def write_token_files(
    documents: DataFrame,
    path: str,
    end_id: int,
    vocabulary: str | None = None,
    percentile: float = 0.9,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token stream to a new directory.

    Null or empty text encodes to just ``end_id``, and a very long text produces a large segment. Every row is
    written: null ids sort first, and rows that share an id are ordered by text. Other columns are
    ignored. Empty input produces an empty stream. An existing stream is never overwritten.
    """
    spark = documents.sparkSession
    get_encoder = broadcast_encoder(spark, vocabulary, end_id)

    def to_segments(batches: Batches) -> Iterator[dict]:
        tokens_written = 0
        for batch in split_text_batches(batches):
            ids, offsets = get_encoder().encode(batch["text"])
            yield {
                "part": batch["part"][:1],
                "offset": [tokens_written],
                "n_tokens": [len(ids)],
                "doc_ids": list_array(batch["id"], np.array([0, len(batch)])),
                "lengths": [np.diff(offsets)],
                "data": [encode_segment(ids, percentile)],
            }
            tokens_written += len(ids)

    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )
    sorted_texts = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    segments = map_partitions(
        sorted_texts.withColumn("part", F.spark_partition_id()),
        to_segments,
        _SEGMENT_SCHEMA,
    )
    segments.write.option("parquet.enable.dictionary", "false").parquet(
        f"{path}/segments", compression="none"
    )

    # There is only one total per write task, so an unpartitioned window is safe for the running sum.
    written_segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")
    part_sizes = written_segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` in the stream, ``n_tokens`` and ``ids`` (little-endian uint32)."""

    def to_documents(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for segment in batch.to_pylist():
                offsets = lengths_to_offsets(segment["lengths"])
                yield {
                    "doc_id": segment["doc_ids"],
                    "start": segment["start"] + offsets[:-1],
                    "n_tokens": segment["lengths"],
                    "ids": binary_array(
                        decode_segment(segment["data"]).astype(TOKEN_ID_DTYPE), offsets
                    ),
                }

    segments = _read_segments_with_offsets(spark, path).select(
        "start", "doc_ids", "lengths", "data"
    )
    return map_partitions(
        segments, to_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as rows of ``start`` and ``ids``, decoding only overlapping blocks."""

    def decode_batch(batch: pa.RecordBatch) -> dict:
        decoded = [
            decode_segment(row["data"], row["skip"], row["end"])
            for row in batch.to_pylist()
        ]
        return {
            "start": batch["first"],
            "ids": [ids.astype(TOKEN_ID_DTYPE).tobytes() for ids in decoded],
        }

    overlap_start = F.greatest("start", F.lit(start))
    overlap_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
    overlapping = _read_segments_with_offsets(spark, path).where(
        overlap_start < overlap_end
    )
    segment_ranges = overlapping.select(
        "data",
        overlap_start.alias("first"),
        (overlap_start - F.col("start")).alias("skip"),
        (overlap_end - F.col("start")).alias("end"),
    )
    return map_partitions(
        segment_ranges,
        lambda batches: map(decode_batch, batches),
        "start long, ids binary",
    )


def _read_segments_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored segments and add each one's global ``start`` offset in the stream."""
    segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")
    parts = broadcast_if_small(spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts"))
    return segments.join(parts, "part", "left").withColumn(
        "start", F.col("part_start") + F.col("offset")
    )


def encode_segment(values: np.ndarray, percentile: float = 0.9) -> bytes:
    """Encode a PFOR segment. Each block uses the smallest bit width that fits ``percentile`` of its deltas."""
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    minimums = blocks.min(axis=1)
    deltas = blocks - minimums[:, None]
    percentile_deltas = np.sort(deltas, axis=1)[
        :, max(math.ceil(percentile * BLOCK_SIZE), 1) - 1
    ]
    widths = np.frexp(percentile_deltas)[1].astype(np.uint32)

    overflow = (deltas >> widths[:, None]).ravel()
    outliers = np.flatnonzero(overflow != 0)
    upper_bits = overflow[outliers]
    upper_bits = upper_bits.astype(
        np.min_scalar_type(upper_bits.max(initial=0)).newbyteorder("<")
    )

    index = np.zeros(len(blocks) + 1, _INDEX_ENTRY_DTYPE)
    index["minimum"][:-1] = minimums
    index["plane"] = lengths_to_offsets(widths)
    index["exception"] = np.searchsorted(outliers, np.arange(len(index)) * BLOCK_SIZE)

    planes = np.empty((index["plane"][-1], _PLANE_BYTES), np.uint8)
    for bit in range(widths.max(initial=0)):
        active_blocks = np.flatnonzero(widths > bit)
        planes[index["plane"][active_blocks] + bit] = np.packbits(
            deltas[active_blocks] & (1 << bit) != 0, axis=1
        )

    header = struct.pack(_HEADER_FORMAT, _MAGIC, len(values), upper_bits.itemsize)
    sections = index, planes, (outliers % BLOCK_SIZE).astype(np.uint8), upper_bits
    return header + b"".join(section.tobytes() for section in sections)


def decode_segment(
    segment: bytes, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the values in ``[start, stop)``, unpacking only the blocks that contain them."""
    count, index, planes, exception_positions, upper_bits = _parse_segment(segment)
    start, stop, _ = slice(start, stop).indices(count)
    if stop <= start:
        return np.empty(0, np.uint32)
    entries = index[start // BLOCK_SIZE : math.ceil(stop / BLOCK_SIZE) + 1]
    widths = np.diff(entries["plane"])

    blocks = np.zeros((len(widths), BLOCK_SIZE), np.uint32)
    for bit in range(widths.max()):
        active_blocks = np.flatnonzero(widths > bit)
        blocks[active_blocks] |= (
            np.unpackbits(planes[entries["plane"][active_blocks] + bit], axis=1).astype(
                np.uint32
            )
            << bit
        )

    exception_blocks = offsets_to_parent_indices(entries["exception"])
    exception_slice = slice(*entries["exception"][[0, -1]])
    blocks[exception_blocks, exception_positions[exception_slice]] |= (
        upper_bits[exception_slice].astype(np.uint32) << widths[exception_blocks]
    )
    blocks += entries["minimum"][:-1, None]
    return blocks.ravel()[start % BLOCK_SIZE :][: stop - start]


def _parse_segment(
    segment: bytes,
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    magic, count, exception_bytes = struct.unpack_from(_HEADER_FORMAT, segment)
    if magic != _MAGIC:
        raise ValueError("not a frame-of-reference segment")
    index = np.frombuffer(
        segment, _INDEX_ENTRY_DTYPE, math.ceil(count / BLOCK_SIZE) + 1, _HEADER_BYTES
    )
    _, plane_count, exception_count = index[-1].tolist()
    payload = np.frombuffer(segment, np.uint8, offset=_HEADER_BYTES + index.nbytes)
    planes, exception_positions, upper_bits = np.split(
        payload, np.cumsum([plane_count * _PLANE_BYTES, exception_count])
    )
    if len(payload) != plane_count * _PLANE_BYTES + exception_count * (
        1 + exception_bytes
    ):
        raise ValueError("the segment's length doesn't match its index")
    return (
        count,
        index,
        planes.reshape(-1, _PLANE_BYTES),
        exception_positions,
        upper_bits.view(f"<u{exception_bytes}"),
    )


def pack_documents(
    documents: DataFrame,
    end_id: int,
    sequence_length: int = 1024,
    vocabulary: str | None = None,
    open_bins: int = 1024,
    lane_bytes: int = 8 << 20,
    keep_order: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and pack into sequences of at most ``sequence_length`` tokens.

    Only longer documents are split; every piece but the first is full length. Returns one row per piece: the
    id column, ``piece``, ``start`` within its document, ``length``, ``ids`` (little-endian uint32),
    ``sequence_id`` and ``offset``. Packing is online: each placement is final before the next piece is considered.

    Documents are hash-partitioned into lanes of about ``lane_bytes`` of text, each with its own bins. Each lane is
    sorted by descending byte length, then by id and text, so task retries are deterministic. ``keep_order`` skips
    the shuffle: each partition is a lane and must have a deterministic row order, as when read from a file.

    Null or empty text encodes to just ``end_id``. Every row is packed, including duplicates and rows with a null
    id. Ties go to the most recently used bin. Other columns are ignored. Empty input produces empty output.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, vocabulary, end_id)
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )

    def pack_partition(batches: Batches) -> Iterator[dict]:
        lane, packer = None, None
        lane_batches = (
            lane_batch
            for batch in batches
            for lane_batch in slices(batch, run_offsets(batch["lane"].to_numpy()))
        )
        for batch in split_text_batches(lane_batches):
            if batch["lane"][0].as_py() != lane:
                lane = batch["lane"][0].as_py()
                packer = BinPacker(sequence_length, open_bins, lane << _SEQUENCE_BITS)
            yield _pack_batch(batch, get_encoder(), packer)

    texts_with_lane = (
        texts.withColumn("lane", F.spark_partition_id())
        if keep_order
        else _partition_by_lane(texts, lane_bytes)
    )
    return map_partitions(
        texts_with_lane, pack_partition, _PIECE_SCHEMA
    ).withColumnRenamed("id", id_column)


def _partition_by_lane(texts: DataFrame, lane_bytes: int) -> DataFrame:
    lane_count = math.ceil(
        (texts.agg(F.sum(F.octet_length("text")) + F.count("*")).first()[0] or 1)
        / lane_bytes
    )
    return (
        texts.withColumn(
            "lane", F.pmod(F.xxhash64("id", "text"), F.lit(lane_count)).cast("int")
        )
        .repartitionById(task_count(texts.sparkSession, lane_count), "lane")
        .sortWithinPartitions("lane", -F.octet_length("text"), "id", "text")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return, per ``sequence_id``, the concatenated ``ids`` and the piece ``lengths`` needed for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("parts.length").alias("lengths"),
    )


class BinPacker:
    """Online best-fit bin packer with at most ``max_open_bins`` open bins.

    Bit ``n`` of the ``_free_spaces`` bitset is set when an open bin has exactly ``n`` free slots.
    """

    def __init__(self, capacity: int, max_open_bins: int, first_id: int = 0):
        self.capacity = capacity
        self._limit = max_open_bins
        self._next_id = first_id
        self._free_spaces = 0
        self._by_free_space: dict[int, list[int]] = defaultdict(list)
        self._count = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fitting bin, or a new one if none fits. Return the bin id and offset."""
        if fit_mask := self._free_spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self.capacity, self._next_id
            self._next_id += 1
        if free_space > length:
            self._put(bin_id, free_space - length)
        if self._count > self._limit:
            self._close_fullest()
        return bin_id, self.capacity - free_space

    def _close_fullest(self) -> None:
        self._take(_lowest_set_bit(self._free_spaces))

    def _put(self, bin_id: int, free_space: int) -> None:
        self._by_free_space[free_space].append(bin_id)
        self._free_spaces |= 1 << free_space
        self._count += 1

    def _take(self, free_space: int) -> int:
        bin_ids = self._by_free_space[free_space]
        if len(bin_ids) == 1:
            self._free_spaces ^= 1 << free_space
        self._count -= 1
        return bin_ids.pop()


def _pack_batch(batch: pa.RecordBatch, encoder: Encoder, packer: BinPacker) -> dict:
    ids, offsets = encoder.encode(batch["text"])
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // packer.capacity)
    piece_offsets = lengths_to_offsets(piece_counts)
    lengths = np.full(piece_offsets[-1], packer.capacity)
    lengths[piece_offsets[:-1]] = doc_lengths - (piece_counts - 1) * packer.capacity
    placements = np.array([packer.place(length) for length in lengths.tolist()])

    doc_indices = offsets_to_parent_indices(piece_offsets)
    token_offsets = lengths_to_offsets(lengths)
    return {
        "id": batch["id"].take(doc_indices),
        "piece": ranges(np.zeros_like(piece_counts), piece_counts),
        "start": token_offsets[:-1] - offsets[doc_indices],
        "length": lengths,
        "ids": binary_array(ids, token_offsets),
        "sequence_id": placements[:, 0],
        "offset": placements[:, 1],
    }


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1

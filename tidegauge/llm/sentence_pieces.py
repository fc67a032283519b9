"""SentencePiece (Kudo and Richardson 2018) encoding via a lookup table of distinct chunks, and decoding.

SentencePiece represents whitespace as a word-start marker. A *chunk* is a run of markers plus the text up to the
next marker. As long as no piece contains a marker after a non-marker character, no piece spans two chunks. Each
distinct chunk in the corpus is therefore tokenised once, and its token ids are joined back by chunk position.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidegauge.llm.batches import (
    binary_array,
    to_bytes_and_offsets,
    limit_arrow_batch_size,
    lengths_to_offsets,
    run_offsets,
)
from tidegauge.llm.tokens import TOKEN_ID_DTYPE, vocabulary_path
from tidegauge.llm.word_tables import BLOCK_BYTES, EncodedTexts, join_word_table

MODEL_FILE = "piece_bpe_32k.model"
WORD_START_MARKER = "▁"

# Later protobuf fields override earlier ones, so appending this to a model disables its normaliser (field 3):
# no character map (2), no dummy prefix (3), and no removal of extra whitespace (4).
_IDENTITY_NORMALISER_SPEC = b"\x1a\x06" b"\x12\x00" b"\x18\x00" b"\x20\x00"
_CHUNK_BATCH_SIZE = 100_000


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Encode each document with BOS and EOS tokens, decode it, and hash both the token ids and the decoded text."""
    tokeniser = SentencePieces.load(spark, model or vocabulary_path(MODEL_FILE))
    encoded = tokeniser.encode(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(tokeniser.decode("ids"), 256).alias("decoded_sha256"),
    )


class SentencePieces:
    """A tokeniser backed by a broadcast model. Token ids are stored in binary columns as little-endian uint32."""

    def __init__(self, model: Broadcast):
        self._model = model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentencePieces":
        """Load and broadcast a model file. Raise ``ValueError`` if its pieces can span word boundaries."""
        model = Path(path).read_bytes()
        processor = _load_processor(model)
        pieces = processor.id_to_piece(list(range(len(processor))))
        if WORD_START_MARKER not in pieces or any(
            re.search(f"[^{WORD_START_MARKER}]{WORD_START_MARKER}| ", piece)
            for piece in pieces
        ):
            raise ValueError(f"the pieces of {path} can reach across white space")
        limit_arrow_batch_size(spark)
        return cls(spark.sparkContext.broadcast(model))

    def encode(
        self,
        documents: DataFrame,
        add_bos: bool = True,
        add_eos: bool = True,
        block_bytes: int = BLOCK_BYTES,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each row's id column, the ``ids`` SentencePiece produces for its full text, and ``n_tokens``.

        ``add_bos`` and ``add_eos`` add BOS and EOS tokens if the model defines them; null or empty texts get no other
        tokens. Sampling is off, so identical texts get identical ids. Each input row yields one output row, including
        duplicates and rows with a null id. Other columns are ignored. Empty input produces empty output.
        """

        def assemble_ids(
            row_ids: pa.Array, chunks: EncodedTexts, lookup_table: pa.Array
        ) -> Iterator[dict]:
            processor = _load_processor(self._model.value)
            for start, stop in pairwise(
                run_offsets(chunks.offsets[:-1] // _CHUNK_BATCH_SIZE)
            ):
                positions = chunks.offsets[start : stop + 1]
                data, bounds = to_bytes_and_offsets(
                    lookup_table.take(chunks.codes[positions[0] : positions[-1]])
                )
                ids = data.view(_token_id_dtype(processor)).astype(TOKEN_ID_DTYPE)
                offsets = bounds[positions - positions[0]]
                offsets //= _token_id_dtype(processor).itemsize
                for enabled, special_id, side in (
                    (add_bos, processor.bos_id(), 0),
                    (add_eos, processor.eos_id(), 1),
                ):
                    if enabled and special_id >= 0:
                        ids = np.insert(
                            ids, offsets[side : stop - start + side], special_id
                        )
                        offsets += np.arange(len(offsets))
                yield {
                    "id": row_ids[start:stop],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_array(ids, offsets),
                }

        texts = documents.select(
            F.col(id_column).cast("long").alias("id"),
            F.coalesce(text_column, F.lit("")).alias("text"),
        )
        schema = "id long, n_tokens long, ids binary"
        encoded = join_word_table(
            texts,
            self._marked,
            split_chunks,
            self._segmented,
            assemble_ids,
            schema,
            block_bytes,
        )
        return encoded.withColumnRenamed("id", id_column)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text with SentencePiece. Null input returns null."""

        @F.arrow_udf("string")
        def decode_batch(column: pa.Array) -> pa.Array:
            processor = _load_processor(self._model.value)

            def decode_row(row: pa.Scalar) -> str | None:
                return (
                    processor.decode(
                        np.frombuffer(row.as_py(), TOKEN_ID_DTYPE).tolist()
                    )
                    if row.is_valid
                    else None
                )

            return pa.array(map(decode_row, column), pa.string())

        return decode_batch(ids)

    def _marked(self, texts: pa.Array) -> Iterator[bytes]:
        """Apply the model's normaliser to each text and replace word-start markers with spaces."""
        processor = _load_processor(self._model.value)
        for text in texts.cast(pa.large_binary()).to_pylist():
            yield processor.normalize(text).replace(WORD_START_MARKER.encode(), b" ")

    def _segmented(self, chunks: pa.Array, _: np.ndarray) -> pa.Array:
        processor = _load_processor(self._model.value + _IDENTITY_NORMALISER_SPEC)
        encoded_batches = []
        for batch in batched(chunks.to_numpy(zero_copy_only=False), _CHUNK_BATCH_SIZE):
            ids_per_chunk = processor.encode(list(batch), num_threads=1)
            ids = np.fromiter(
                chain.from_iterable(ids_per_chunk), _token_id_dtype(processor)
            )
            encoded_batches.append(
                binary_array(ids, lengths_to_offsets(list(map(len, ids_per_chunk))))
            )
        return pa.concat_arrays(encoded_batches)


def split_chunks(marked: pa.Array) -> EncodedTexts:
    """Split texts before each run of spaces and dictionary-encode the resulting chunks."""
    data, text_offsets = to_bytes_and_offsets(marked)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = binary_array(data, chunk_offsets).dictionary_encode()
    return EncodedTexts(
        chunks.dictionary,
        chunks.indices.to_numpy(),
        np.searchsorted(chunk_offsets, text_offsets),
    )


@lru_cache(maxsize=2)
def _load_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _token_id_dtype(processor: SentencePieceProcessor) -> np.dtype:
    """Return the smallest dtype that fits every token id, for use in the lookup table."""
    return np.min_scalar_type(len(processor) - 1)

import re
import struct
from collections import Counter
from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_nulls_first,
    collect_sorted,
    random_text,
    make_df,
)
from tests.rows import get_physical_plan
from tidegauge.llm.sentence_pieces import (
    MODEL_FILE,
    SentencePieces,
    sentencepiece_round_trip,
    split_chunks,
)
from tidegauge.llm.tokens import vocabulary_path
from tidegauge.llm.word_tables import join_word_table

WHITESPACE_CASES = [
    " ",
    "  ",
    " a",
    "a ",
    "a  b",
    " " * 37 + "x" + " " * 18,
    "▁",
    "▁a ▁ b▁",
    "a\n b\r\n",
    "<s> </s><unk>",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=vocabulary_path(MODEL_FILE))


@pytest.fixture(scope="module")
def pieces(spark):
    return SentencePieces.load(spark, vocabulary_path(MODEL_FILE))


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def test_job_digests_match_sentencepiece_library(spark, data_dir, library):
    expected = []
    for doc_id, text in collect_sorted(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    ):
        ids = library.encode(text, add_bos=True, add_eos=True)
        digests = (
            sha256(data).hexdigest()
            for data in (as_bytes(ids), library.decode(ids).encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted(sentencepiece_round_trip(spark, data_dir), "*") == expected


@pytest.mark.parametrize(("block_bytes", "marks"), [(1 << 24, True), (60_000, False)])
def test_encode_and_decode_match_library_on_edge_cases(
    spark, library, pieces, block_bytes, marks
):
    fuzz_texts = ["".join(Random(n).choices("ath  ▁\né字🙂1", k=n)) for n in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *WHITESPACE_CASES,
        *fuzz_texts,
        random_text(1, 120_000),
        "x" * 50_000,
    ]
    rows = [*enumerate(texts), (3, "one"), (3, "other"), (None, "no id"), (None, None)]
    encoded_df = pieces.encode(
        make_df(spark, rows).repartition(3), marks, marks, block_bytes
    )

    reference_ids = [
        (doc_id, library.encode(text or "", add_bos=marks, add_eos=marks))
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(ids), as_bytes(ids), library.decode(ids))
        for doc_id, ids in reference_ids
    ]
    assert collect_sorted(
        encoded_df.withColumn("text", pieces.decode("ids")), "*"
    ) == sort_nulls_first(expected)


def test_respects_model_whitespace_normalisation(spark, tmp_path):
    # The appended bytes enable the normaliser's remove_extra_whitespaces option.
    (tmp_path / "tidy.model").write_bytes(
        Path(vocabulary_path(MODEL_FILE)).read_bytes() + b"\x1a\x02\x20\x01"
    )
    processor = SentencePieceProcessor(model_file=f"{tmp_path}/tidy.model")
    encoded_df = SentencePieces.load(spark, f"{tmp_path}/tidy.model").encode(
        make_documents_df(spark, WHITESPACE_CASES), False, False
    )
    assert processor.encode("a  b ") == processor.encode("a b")
    assert collect_sorted(encoded_df, "doc_id", "ids") == list(
        enumerate(map(as_bytes, processor.encode(WHITESPACE_CASES)))
    )


def test_rejects_model_with_piece_spanning_words(spark, tmp_path):
    # The appended bytes add one piece and its score to the vocabulary.
    piece = b"\x0a\x08" + "of▁the".encode() + b"\x15" + struct.pack("<f", -1)
    model = (
        Path(vocabulary_path(MODEL_FILE)).read_bytes()
        + bytes([0x0A, len(piece)])
        + piece
    )
    (tmp_path / "phrases.model").write_bytes(model)
    with pytest.raises(ValueError, match="across white space"):
        SentencePieces.load(spark, f"{tmp_path}/phrases.model")


def test_word_table_processes_each_distinct_chunk_once_and_reuses_shuffle(
    spark, capsys
):
    texts = [random_text(n, 50, 300) for n in range(100)]
    processed_count = spark.sparkContext.accumulator(0)

    def to_binary(text_batch):
        return text_batch.cast("binary").to_pylist()

    def build_entries(chunks, counts):
        processed_count.add(len(chunks))
        return pa.array([b"%d" % count for count in counts])

    def build_output(ids, chunks, entries):
        return [{"chunk": chunks.distinct, "count": entries}]

    texts_df = make_documents_df(spark, texts).selectExpr("doc_id AS id", "text")
    joined_df = join_word_table(
        texts_df,
        to_binary,
        split_chunks,
        build_entries,
        build_output,
        "chunk string, count string",
        2000,
    )
    expected = Counter(chunk for text in texts for chunk in re.findall(" *[^ ]+", text))
    assert {(chunk, int(count)) for chunk, count in joined_df.collect()} == set(
        expected.items()
    )
    assert processed_count.value == len(
        expected
    ) and "ReusedExchange" in get_physical_plan(joined_df, capsys)


def test_handles_empty_input_empty_texts_and_null_token_ids(spark, pieces):
    assert pieces.encode(make_documents_df(spark, [])).count() == 0
    assert (
        collect_sorted(pieces.encode(make_documents_df(spark, [None, ""])), "ids")
        == [(as_bytes([1, 2]),)] * 2
    )
    assert collect_sorted(
        spark.createDataFrame([(None,), (b"",)], "ids binary"), pieces.decode("ids")
    ) == [(None,), ("",)]

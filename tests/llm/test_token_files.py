import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_nulls_first,
    collect_sorted,
    random_text,
    make_df,
)
from tidegauge.llm.tokens import (
    Encoder,
    decode_segment,
    encode_segment,
    read_token_files,
    read_token_range,
    token_files,
    vocabulary_path,
    write_token_files,
)

FRAGMENTS = [
    *" \n\t\r.,'s1é×字\u00a0\u2003\x85\x1c",
    "  ",
    "\n\n",
    "The",
    "'ll",
    "🙂",
    "<|endoftext|>",
    "...",
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(vocabulary_path()).read_text(encoding="utf-8"), 2)


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_encoding_matches_library_for_low_code_points(encoder, ids_of):
    text = "".join(
        f" {char}{char}.  {char} \n\n{char}, a{char}s"
        for char in map(chr, range(0x600))
    )
    assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = vocabulary_path("word_bpe_49k.json")
    text = "Don't  STOP.\nNow, 12 é"
    ids, _ = Encoder(Path(path).read_text(encoding="utf-8"), 0).encode(
        pa.array(["", text])
    )
    assert ids.tolist() == [
        0,
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        0,
    ]


@settings(deadline=None)
@given(
    st.integers(0, 1500),
    st.integers(0, 32),
    st.sampled_from([0, 0.5, 0.9, 1]),
    st.slices(1600),
)
def test_segment_round_trip_with_full_and_partial_decode(count, bits, percentile, span):
    rng = np.random.default_rng(count)
    values = rng.integers(0, 1 << bits, count) >> rng.integers(0, bits + 1, count)
    segment = encode_segment(values, percentile)
    assert np.array_equal(decode_segment(segment), values)
    assert np.array_equal(
        decode_segment(segment, span.start, span.stop), values[span.start : span.stop]
    )


def test_outliers_and_high_minimum_do_not_increase_bit_width():
    values = 1_000_000 + np.arange(25_600) % 8
    values[::100] = 2**32 - 1
    assert 8 * len(encode_segment(values)) / len(values) < 4
    # Deliberately truncate the segment to trigger the length check.
    with pytest.raises(ValueError, match="length"):
        decode_segment(encode_segment(values)[:-1])


def test_files_store_token_stream_in_doc_id_order(spark, ids_of, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (3, "again"),
        (-5, random_text(1, 250_000)),
        (50, "last"),
    ]
    path = str(tmp_path / "tokens")
    write_token_files(make_df(spark, rows), path, end_id=2)
    expected = [(doc_id, ids_of(text)) for doc_id, text in sort_nulls_first(rows)]
    actual = collect_sorted(read_token_files(spark, path), "start", "doc_id", "ids")
    assert [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for _, doc_id, ids in actual
    ] == expected

    stream = [token for _, ids in expected for token in ids]
    parts = collect_sorted(
        read_token_range(spark, path, 300_001, len(stream) - 3), "start", "ids"
    )
    assert (
        np.frombuffer(b"".join(ids for _, ids in parts), "<u4").tolist()
        == stream[300_001:-3]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_df(spark, rows), path, end_id=2)


def test_job_matches_reference_across_many_parts(cramped, data_dir, ids_of):
    doc_ids, texts = zip(
        *collect_sorted(
            cramped.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    token_ids = [np.array(ids_of(text), "<u4") for text in texts]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert collect_sorted(token_files(cramped, data_dir), "*") == list(expected)


def test_empty_input_writes_empty_stream(spark, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path / "tokens"), end_id=2)
    assert read_token_files(spark, str(tmp_path / "tokens")).count() == 0

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_nulls_first,
    collect_sorted,
    random_text,
    make_df,
)
from tidegauge.llm.tokens import (
    BinPacker,
    assemble_sequences,
    best_fit_packing,
    pack_documents,
)


def reference_pieces(doc_id, ids, capacity):
    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
    for piece, end in enumerate(ends):
        start = max(end - capacity, 0)
        yield doc_id, piece, start, end - start, np.array(
            ids[start:end], "<u4"
        ).tobytes()


def sequence_lengths(pieces_df):
    lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        pieces_df, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_packer_matches_linear_search(lengths, max_open_bins):
    packer, free_spaces = BinPacker(20, max_open_bins), []
    for length in lengths:
        free = min((space for space in free_spaces if space >= length), default=20)
        assert packer.place(length)[1] == 20 - free
        if free < 20:
            free_spaces.remove(free)
        free_spaces = sorted(filter(None, [*free_spaces, free - length]))[
            -max_open_bins:
        ]


def test_packs_every_row_regardless_of_partitioning(spark, ids_of):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (20, random_text(1, 30_000)),
    ]
    rows += [
        (21, " a" * 63),
        (22, " a" * 64),
        *((100 + n, random_text(n, n % 40)) for n in range(200)),
    ]
    packed_df, rerun_df = (
        pack_documents(make_df(spark, rows).repartition(n), 2, 64, lane_bytes=40_000)
        for n in (1, 7)
    )
    expected = [
        piece
        for doc_id, text in rows
        for piece in reference_pieces(doc_id, ids_of(text), 64)
    ]
    assert collect_sorted(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_nulls_first(expected)
    assert max(sequence_lengths(packed_df)) == 64 and collect_sorted(
        packed_df, "*"
    ) == collect_sorted(rerun_df, "*")

    ids_by_sequence = defaultdict(bytes)
    for sequence_id, _, ids in collect_sorted(
        packed_df, "sequence_id", "offset", "ids"
    ):
        ids_by_sequence[sequence_id] += ids
    assert collect_sorted(assemble_sequences(packed_df), "sequence_id", "ids") == list(
        ids_by_sequence.items()
    )


def reference_best_fit(lengths, capacity, max_open_bins):
    """Run online best-fit packing over a list of open bins, ordered most recently used first."""
    bins, next_bin_id = [], 0
    for length in lengths:
        candidates = [(bin_id, free) for bin_id, free in bins if free >= length]
        bin_id, free = min(
            candidates, key=lambda entry: entry[1], default=(next_bin_id, capacity)
        )
        yield bin_id, capacity - free
        next_bin_id += not candidates
        bins = [
            entry
            for entry in [(bin_id, free - length), *bins]
            if entry[1] and entry != (bin_id, free)
        ]
        if len(bins) > max_open_bins:
            bins.remove(min(bins, key=lambda entry: entry[1]))


@pytest.mark.parametrize("keep_order", [False, True])
@pytest.mark.parametrize("batch_rows", [1, 10_000])
def test_placements_match_reference_best_fit_at_any_batch_size(
    spark, ids_of, batch_rows, keep_order
):
    session = spark.newSession()
    rows = [(n, random_text(n, n * 7 % 45)) for n in range(150)]
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    packed_df = pack_documents(
        make_df(session, rows).coalesce(1), 2, 64, open_bins=5, keep_order=keep_order
    )
    ordered_rows = rows if keep_order else sorted(rows, key=lambda row: -len(row[1]))
    pieces = [
        piece
        for doc_id, text in ordered_rows
        for piece in reference_pieces(doc_id, ids_of(text), 64)
    ]
    expected = [
        (*piece[:2], *placement)
        for piece, placement in zip(
            pieces, reference_best_fit([p[3] for p in pieces], 64, 5)
        )
    ]
    assert collect_sorted(
        packed_df, "doc_id", "piece", "sequence_id", "offset"
    ) == sorted(expected)


def test_job_packs_with_high_utilisation(spark, data_dir, ids_of):
    packed_df = best_fit_packing(spark, data_dir)
    texts = collect_sorted(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    pieces = [
        piece
        for doc_id, text in texts
        for piece in reference_pieces(doc_id, ids_of(text), 1024)
    ]
    assert collect_sorted(packed_df, *packed_df.columns[:5]) == [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in pieces
    ]
    lengths = sequence_lengths(packed_df)
    assert max(lengths) == 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_documents_df(spark, []), end_id=2).count() == 0

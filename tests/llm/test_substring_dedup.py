from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from tests.cases import constrained_session
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    random_text,
    make_df,
    split_words,
)
from tidegauge.llm.substring_dedup import (
    TokenizedBatch,
    find_full_depth_nodes,
    partition_suffixes,
    remove_repeated_passages,
    split_by_local_repeats,
    substring_dedup,
)


def reference_substring_dedup(documents, window):
    seen, result = set(), []
    for doc_id, text in sorted(documents):
        words = split_words(text)
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        result.append((doc_id, len(words), len(removed), deduped_text))
        seen.update(ngrams)
    return result


def make_corpus():
    passage = random_text(1, 60)
    long_text = random_text(2, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(n, n % 20)}\n{passage} {random_text(-n, n % 7)}"
            for n in range(10, 150)
        ),
    ]
    texts += [
        long_text,
        long_text.replace(" w7 ", " changed "),
        "la " * 2000,
        "la " * 13,
        "la " * 12,
        f"{random_text(3, 30)} " * 3,
    ]
    return texts + [
        random_text(4, 13),
        random_text(4, 12),
        random_text(4, 14),
        *(random_text(n, 300, vocabulary=2) for n in range(20)),
    ]


def with_batch_size(session, batch_rows: int):
    """Set the Arrow batch size. Small batches separate duplicates, so only the partitioned suffix tree finds them."""
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    return session


@pytest.mark.parametrize(
    ("is_cramped", "batch_rows", "window", "group_size"),
    [
        (False, 10_000, 13, 200_000),
        (False, 1, 13, 100),
        (True, 1, 5, 100),
        (False, 3, 1, 500),
    ],
)
def test_passage_removal_matches_ngram_reference(
    spark, is_cramped, batch_rows, window, group_size
):
    session = with_batch_size(
        constrained_session(spark, 12) if is_cramped else spark.newSession(), batch_rows
    )
    texts = make_corpus()
    deduped_df = remove_repeated_passages(
        make_documents_df(session, texts), window, group_size
    )
    assert collect_sorted(
        deduped_df, "doc_id", "n_words", "n_removed", "text"
    ) == reference_substring_dedup(enumerate(texts), window)


def test_job_matches_reference_across_multiple_waves(spark, data_dir, monkeypatch):
    monkeypatch.setattr("tidegauge.llm.substring_dedup._SMALLEST_WAVE_BYTES", 1)
    reference = reference_substring_dedup(
        collect_sorted(
            spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
        ),
        13,
    )
    expected = [
        (*metadata, sha256(deduped_text.encode()).hexdigest())
        for *metadata, deduped_text in reference
    ]
    assert (
        collect_sorted(
            substring_dedup(with_batch_size(spark.newSession(), 1), data_dir), "*"
        )
        == expected
    )


def test_full_depth_nodes_require_suffixes_from_two_documents():
    suffixes = np.array(
        [[0, 1, 2], [0, 1, 3], [0, 1, 2], [4, 4, 4], [4, 4, 4], [0, 1, 2]]
    )
    assert sorted(
        zip(*find_full_depth_nodes(suffixes, np.array([9, 1, 7, 5, 5, 9])))
    ) == [(0, 7), (2, 7), (5, 7)]


def test_batch_local_dedup_forwards_only_first_copy_and_changed_windows():
    texts = [b"a b c d "] * 99 + [b"a b x d "]
    split = split_by_local_repeats(
        pa.record_batch({"id": range(100), "start": [10] * 100, "text": texts}), 2
    )
    spans = [tuple(row.values()) for row in pa.table(split).to_pylist()]
    duplicates = [(n, 10, 4, None) for n in range(1, 99)]
    assert spans == [
        (0, 10, 4, b"a b c d "),
        *duplicates,
        (99, 10, 2, None),
        (99, 11, 3, b"b x d "),
    ]


def test_frequent_prefixes_are_extended_until_groups_fit_size_limit(spark):
    texts = [" of the ".join(random_text(n, 100).split()) for n in range(100)]
    batch = TokenizedBatch(pa.array(texts))
    suffixes = batch.run_starts(13)
    partitioning = partition_suffixes(
        spark.createDataFrame(enumerate(texts), ["id", "text"]), len(suffixes), 13, 1000
    )
    group_sizes = Counter(partitioning.groups(batch, suffixes).tolist())
    assert min(group_sizes) >= 0 and max(group_sizes.values()) <= 1000
    assert partitioning.crowded[0].any() and partitioning.crowded[1].any()


def test_returns_maximal_spans_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "c d e"),
        (3, "x a b c d e y a b"),
        (None, "a b"),
        (None, "x a"),
    ]
    actual = collect_sorted(
        remove_repeated_passages(make_df(spark, rows), window=2),
        "doc_id",
        "text",
        "starts",
        "ends",
    )
    unchanged = [(None, "a b", [], []), (None, "x a", [], []), (1, "a b c d", [], [])]
    assert actual == [*unchanged, (2, "e", [0], [2]), (3, "x y", [1, 7], [6, 9])]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(spark, texts):
    assert collect_sorted(
        remove_repeated_passages(make_documents_df(spark, texts)), "text", "n_words"
    ) == [("", 0)] * len(texts)

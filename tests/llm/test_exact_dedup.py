import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    random_text,
    make_df,
)
from tests.rows import get_physical_plan
from tidegauge.llm.document_dedup import ExactDedup

LONG_TEXT = random_text(1, 200_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a b",
    "a \t\nb",
    "a\tb",
    " a b",
    "a b ",
    "A b",
    "a\u00a0b",
    " ",
    LONG_TEXT,
    LONG_TEXT + "x",
    LONG_TEXT,
]
TEXTS += ["hot"] * 90 + [f"text {n % 70}" for n in range(100)]


@pytest.mark.parametrize(
    ("session", "hash_bytes"), [("spark", 16), ("spark", 0), ("cramped", 1)]
)
def test_groups_by_normalised_text_despite_hash_collisions(
    request, session, hash_bytes
):
    normalised = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in TEXTS]
    expected = [
        (
            n,
            normalised.index(text),
            normalised.count(text),
            normalised.index(text) == n,
            sha256(text.encode()).hexdigest(),
        )
        for n, text in enumerate(normalised)
    ]
    dedup = ExactDedup(hash_bytes=hash_bytes)
    documents = make_documents_df(request.getfixturevalue(session), TEXTS)
    assert (
        collect_sorted(
            dedup.mark(documents),
            "doc_id",
            "keep_id",
            "group_size",
            "kept",
            "text_sha256",
        )
        == expected
    )
    expected_deduplicated = [
        (n, TEXTS[n]) for n, keep_id, *_ in expected if n == keep_id
    ]
    assert (
        collect_sorted(dedup.drop_copies(documents), "doc_id", "text")
        == expected_deduplicated
    )


def test_deduplicates_identical_rows_and_orders_null_ids_last(spark):
    documents = make_df(
        spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (1, "c")]
    )
    documents = documents.withColumn("kept", F.lit("mine"))
    result = ExactDedup().drop_copies(documents)
    assert result.columns == documents.columns
    assert collect_sorted(result, "doc_id", "text", "kept") == [
        (None, "b", "mine"),
        (1, "a", "mine"),
        (1, "c", "mine"),
    ]

    marked = collect_sorted(
        ExactDedup().mark(documents).where("hash = 'extra'"),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )
    assert marked == [
        *[(None, None, 2, True)] * 2,
        (None, 1, 3, False),
        (1, 1, 1, True),
        *[(1, 1, 3, True)] * 2,
    ]


def test_handles_empty_input_and_uses_no_python_udfs(spark, capsys):
    for method in (ExactDedup().mark, ExactDedup().drop_copies):
        assert method(make_documents_df(spark, [])).count() == 0
        assert not re.search(
            "EvalPython|Arrow|Pandas",
            get_physical_plan(method(make_documents_df(spark, "aab")), capsys),
        )

import re
from collections import Counter, defaultdict
from itertools import groupby

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted, random_text, make_df
from tidegauge.llm import source_divergence as module
from tidegauge.llm.source_divergence import (
    SOURCE_DIVERGENCE_SQL,
    DivergenceAudit,
    sort_words,
    source_divergence,
)

SCHEMA = "doc_id long, text string, lang string, source string"
WORDS = st.builds(
    lambda length, suffix: b"a" * length + suffix.encode(),
    st.sampled_from([1, 6, 7, 8, 15, 62, 64, 200]),
    st.text("abé"),
)


def reference_report(rows, min_documents):
    doc_freqs = defaultdict(Counter)
    term_counts = defaultdict(lambda: defaultdict(Counter))
    for _, text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        doc_freqs[lang or ""].update(set(terms))
        term_counts[lang or ""][source or ""].update(terms)

    def smoothed_shares(counts, vocab):
        total = sum(counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}

    def divergence(p, q):
        return (p - q) ** 2 // (p + q)

    report = []
    for lang, sources in term_counts.items():
        vocab = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]
        overall = smoothed_shares(sum(sources.values(), Counter()), vocab)
        shares_by_source = {
            source: smoothed_shares(counts, vocab) for source, counts in sources.items()
        }
        for source, p in shares_by_source.items():
            pairs = {
                name: sum(divergence(p[t], q[t]) for t in vocab)
                for name, q in shares_by_source.items()
                if name != source
            }
            terms = {
                t: divergence(p[t], overall[t])
                for t in vocab
                if sources[source][t] and p[t] > overall[t]
            }
            for part, items, limit in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(items, key=lambda item: (-items[item], item.encode()))[
                    :limit
                ]
                report += [
                    (lang, source, part, item, items[item], rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(report)


@settings(deadline=None)
@given(st.lists(WORDS, max_size=60))
def test_sort_words_is_stable_and_groups_equal_words(words):
    buffer = np.frombuffer(b"\0".join(words) + bytes(8), np.uint8)
    lengths = np.array(list(map(len, words)), int)
    ends = np.cumsum(lengths + 1) - 1
    order, run_starts = sort_words(buffer, ends - lengths, ends)
    assert order.tolist() == sorted(range(len(words)), key=words.__getitem__)
    assert np.diff(run_starts, append=len(words)).tolist() == [
        len(list(run)) for _, run in groupby(sorted(words))
    ]


def test_job_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        assert_same_rows(
            source_divergence(spark, data_dir).toArrow(),
            pa.table(conn.sql(SOURCE_DIVERGENCE_SQL)),
        )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_edge_cases_match_reference_with_single_and_multiple_tiles(
    request, monkeypatch, session
):
    sources = ["hot", "hot", "hot", "B", "é", "🙂", "￿", "", None]
    texts = [
        re.sub(
            r"\d", lambda digit: "aBcÉé字_gh."[int(digit[0])], random_text(n, 30, 150)
        )
        for n in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 4,
        "tie Tied " * 40_000,
        *["x" * 100_000 + suffix for suffix in "aaaaaab"],
    ]
    rows = [
        (n, text, ["en", None][n % 2], sources[n % 9]) for n, text in enumerate(texts)
    ]
    rows += [
        *rows[:5],
        (None, "wa", "", "B"),
        (900, "123", "en", "mute"),
        (901, "a", "xx", "a"),
        (902, "b", "xx", "b"),
    ]
    rows += [(903, "alone", "yy", "only")] * 3 + [
        (904, "p q r", "zz", name) for name in "abc"
    ]

    audit = DivergenceAudit(min_documents=3)
    if session == "cramped":
        monkeypatch.setattr(module, "_SHARES_PER_TILE", 60)
        audit = DivergenceAudit(min_documents=3, shard_bytes=90_000, tile_sources=3)
    assert collect_sorted(
        audit.report(make_df(request.getfixturevalue(session), rows, SCHEMA)), "*"
    ) == reference_report(rows, 3)


def test_share_calculation_avoids_long_overflow(spark):
    count, total = 3 * 10**13 + 1, 9 * 10**13 + 7
    counts_df = spark.createDataFrame(
        [(count, total, 1)], "count long, total long, terms long"
    )
    assert (
        counts_df.select(DivergenceAudit()._share(F.col("count"), "total")).first()[0]
        == 1 + 10**9 // 3
    )


def test_empty_input_returns_no_rows(spark):
    assert DivergenceAudit().report(make_df(spark, [], SCHEMA)).count() == 0

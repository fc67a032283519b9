"""Tests for shared helpers: grouped batches, salted joins, prefix sums and connected components."""

import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_sorted,
    reference_connected_components,
    split_words,
)
from tidegauge.llm.batches import map_group_batches, split_text_batches
from tidegauge.llm.groups import connected_components, join_salted, to_star_edges
from tidegauge.llm.mixing import with_prefix_sum
from tidegauge.llm.substring_dedup import TokenizedBatch


def test_groups_are_not_split_across_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = session.range(900).selectExpr("bigint(sqrt(id)) AS key")

    def count_group_rows(batch, offsets):
        return [{"key": batch["key"].take(offsets[:-1]), "rows": np.diff(offsets)}]

    counts_df = map_group_batches(df, ["key"], count_group_rows, "key long, rows long")
    assert collect_sorted(counts_df, "key", "rows") == [
        (key, 2 * key + 1) for key in range(30)
    ]


def test_batches_exceed_size_limit_by_at_most_one_text():
    texts = ["x" * length for length in (0, 4, 4, 4, 50, 1, 0)]
    batches = [
        batch["text"].to_pylist()
        for batch in split_text_batches([pa.record_batch({"text": texts})], 10)
    ]
    assert sum(batches, []) == texts and all(
        len("".join(batch[:-1])) < 10 for batch in batches
    )


@settings(deadline=None)
@given(st.lists(st.text("ab \n\t\x0bé\u00a0", max_size=20), min_size=1, max_size=5))
def test_extracts_and_hashes_word_ngrams(texts):
    tokenized = TokenizedBatch(pa.array(texts))
    starts = tokenized.run_starts(2)
    bigrams = [
        f"{first} {second} ".encode()
        for text in texts
        for first, second in pairwise(split_words(text))
    ]
    assert (
        tokenized.joined(
            starts, np.full(len(starts), 2), np.arange(len(starts) + 1)
        ).to_pylist()
        == bigrams
    )
    hashes = tokenized.hashes(starts, 2).tolist()
    assert len(set(zip(bigrams, hashes))) == len(set(bigrams)) == len(set(hashes))


def test_salted_join_preserves_skewed_unmatched_and_null_keys(spark):
    df = spark.range(300).selectExpr(
        "id", "CASE WHEN id < 200 THEN 0 WHEN id < 299 THEN id END AS key"
    )
    joined = join_salted(
        df, spark.range(250).selectExpr("id AS key", "-id AS value"), ["key"], "id"
    )
    assert collect_sorted(joined, "id", "value") == [
        (n, 0 if n < 200 else -n if n < 250 else None) for n in range(300)
    ]


def test_prefix_sum_carries_across_buckets(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS side")
    totals = with_prefix_sum(
        df, "before", F.col("id"), ["side"], ["id"], F.expr("id div 7")
    ).where("side = 1")
    assert collect_sorted(totals, "id", "before") == list(
        zip(range(1, 100, 2), accumulate(range(1, 100, 2), initial=0))
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20)), max_size=30))
def test_star_edges_point_to_component_minimum(edges):
    star_edges = to_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = {
        node: root
        for node, root in reference_connected_components(range(-9, 21), edges).items()
        if node != root
    }
    assert dict(zip(star_edges["node"], star_edges["lower"])) == expected


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_connected_components_on_path_and_star_graphs(request, session):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(100, 160)),
        (201, 200),
        (201, 200),
    ]
    df = request.getfixturevalue(session).createDataFrame(
        [sorted(edge)[::-1] for edge in edges], ["node", "lower"]
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_sorted(connected_components(df), "node", "component")
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )

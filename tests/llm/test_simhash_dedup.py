import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    reference_connected_components,
    random_text,
    make_df,
    split_words,
)
from tests.rows import get_physical_plan
from tidegauge.core.tasks import deserialise_arrays
from tidegauge.llm import document_dedup
from tidegauge.llm.document_dedup import (
    Forest,
    drop_near_duplicates,
    fingerprint_components,
    search_trees,
    build_shard_trees,
    simhash_components,
    simhash_dedup,
)
from tidegauge.session import MAX_GROUP_ROWS

UINT64_MASK = 2**64 - 1


def plain_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_components(fingerprints: dict, radius=2):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) & UINT64_MASK).bit_count() <= radius
    ]
    return sorted(reference_connected_components(fingerprints, edges).items())


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a B c d",
        "A b C d",
        "É x y",
        "é x y",
        random_text(1, 130_000),
        random_text(1, 130_000) + " more",
    ]
    components_df = simhash_components(make_documents_df(spark, texts))
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    assert {
        n: value & UINT64_MASK
        for n, value in collect_sorted(components_df, "doc_id", "fingerprint")
    } == fingerprints
    assert collect_sorted(
        components_df, "doc_id", "component_id"
    ) == reference_components(fingerprints)


def test_job_matches_all_pairs_comparison(spark, data_dir):
    texts = collect_sorted(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    fingerprints = {n: plain_fingerprint(text) for n, text in texts}
    expected = [
        (n, f"{fingerprints[n]:016x}", component_id)
        for n, component_id in reference_components(fingerprints)
    ]
    assert collect_sorted(simhash_dedup(spark, data_dir), "*") == expected


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_tree_search_returns_exactly_the_pairs_within_radius(radius):
    values = np.random.default_rng(radius).integers(0, 1 << 12, 700)
    values[5] = ~values[0]
    forest = Forest.build(values, np.array([0, 600, 601, 700]))
    roots = np.repeat([0, 600, 601], [600, 1, 99])
    matches = [
        pair
        for queries, nodes in forest.search(values, roots, radius)
        for pair in zip(queries, nodes)
    ]
    within_radius = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= radius
    )
    assert sorted(matches) == list(
        zip(*np.nonzero(within_radius & (roots[:, None] == roots)))
    )


def test_uniform_fingerprints_use_broadcast_trees_and_prune_most_comparisons(
    spark, capsys, monkeypatch
):
    trees_df = build_shard_trees(
        spark.range(5000).selectExpr("id AS node", "xxhash64(id) AS fingerprint"),
        5000,
        2,
    )
    assert "BroadcastHashJoin" in get_physical_plan(search_trees(trees_df, 2), capsys)
    hamming, comparisons = document_dedup.hamming, []
    monkeypatch.setattr(
        document_dedup,
        "hamming",
        lambda left, right: comparisons.append(len(left)) or hamming(left, right),
    )
    for row in trees_df.collect():
        tree, comparisons[:] = deserialise_arrays(row.tree), []
        nodes = tree.pop("nodes")
        n_matches = sum(
            len(queries)
            for queries, _ in Forest(**tree).search(tree["fingerprints"], 0 * nodes, 2)
        )
        assert (
            700 < n_matches == len(nodes) < 1300
            and sum(comparisons) < 0.15 * len(nodes) ** 2
        )


@pytest.mark.parametrize("trees", ["broadcast", "shuffled"])
def test_skewed_bucket_preserves_connected_components(spark, cramped, trees):
    session = cramped
    if trees == "broadcast":
        session = spark.newSession()
        session.conf.set(MAX_GROUP_ROWS, "25")
    rng = random.Random(3)
    fingerprints = {
        n: sum(rng.randrange(2) << bit for bit in range(0, 42, 3)) for n in range(90)
    }
    fingerprints |= dict.fromkeys(range(100, 140), -1)
    components_df = fingerprint_components(
        session.createDataFrame(fingerprints.items(), "id long, fingerprint long"), 2
    )
    assert collect_sorted(components_df, "id", "component_id") == reference_components(
        fingerprints
    )


def test_keeps_one_row_per_component(spark):
    text = random_text(1, 3000)
    other_text = random_text(2, 50)
    documents_df = make_df(
        spark,
        [
            (5, text),
            (3, text + " end"),
            (3, text + " end"),
            (4, other_text),
            (None, other_text),
        ],
    )
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns and collect_sorted(
        deduped_df, "doc_id"
    ) == [(None,), (3,), (4,)]
    components = collect_sorted(
        simhash_components(documents_df), "doc_id", "component_id"
    )
    assert components == [(None, 4), (3, 3), (3, 3), (4, 4), (5, 3)]


def test_empty_input_returns_no_rows(spark):
    assert simhash_components(make_documents_df(spark, [])).count() == 0

from functools import reduce

import numpy as np
import pytest

from tests.llm.corpora import collect_sorted, reference_connected_components, make_df
from tidegauge.llm.embedding_dedup import (
    ProductCode,
    embedding_components,
    compute_scope_centres,
)

SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """Generate random unit vectors with exactly the given cosine similarity to ``vectors``."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalise(
        noise - (noise * vectors).sum(-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_returns_all_codewords_above_threshold():
    code = ProductCode(15, 900, 1)
    vectors = l2_normalise(np.random.default_rng(0).standard_normal((50, 15)))
    scores = code.block_scores(vectors)
    dot_products = np.array(
        [reduce(np.add.outer, scores[:, index]).ravel() for index in range(50)]
    )
    thresholds = np.minimum(
        code.height, dot_products.max(axis=1, keepdims=True) - 0.4 * code.spread
    )
    assert sorted(zip(*code.decode(vectors, 0.4))) == list(
        zip(*np.nonzero(dot_products >= thresholds))
    )


@pytest.mark.parametrize(
    ("dimensions", "filters"),
    [(8, 100), (64, 1), (64, 100), (64, 1_000_000), (384, 10_000)],
)
def test_pairs_at_similarity_threshold_share_a_filter(dimensions, filters):
    rng = np.random.default_rng(1)
    code = ProductCode(dimensions, filters, 42)
    vectors = l2_normalise(rng.standard_normal((5000, dimensions)))
    left, right = (
        set(zip(*code.decode(side, 0.4)))
        for side in (vectors, make_vectors_at_cosine(vectors, 0.98, rng))
    )
    assert len({index for index, _ in left & right}) >= 0.999 * len(vectors)
    assert len(left) < 30 * len(vectors)


def test_anisotropic_vectors_produce_few_candidate_pairs(spark):
    rng, n_vectors = np.random.default_rng(3), 80_000
    vectors = make_vectors_at_cosine(
        np.tile(l2_normalise(rng.standard_normal(64)), (n_vectors, 1)), 0.7**0.5, rng
    )
    sample_df = spark.createDataFrame(
        [(1, row) for row in vectors[:5000].tolist()],
        "scope long, vector array<double>",
    )
    scope_centre = compute_scope_centres(sample_df).first()
    code = ProductCode(64, scope_centre.zoom * n_vectors // 64, 42)
    near_duplicates = make_vectors_at_cosine(vectors[:5000], 0.98, rng)
    left, right = (
        code.decode_from(scope_centre.viewpoint, side, 0.4)
        for side in (vectors, near_duplicates)
    )
    assert np.square(np.bincount(left[1])).sum() < 0.1 * n_vectors**2
    assert (
        len({index for index, _ in set(zip(*left)) & set(zip(*right))}) >= 0.99 * 5000
    )


@pytest.mark.parametrize("block_rows", [768, 16])
def test_edges_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    base = l2_normalise(rng.standard_normal((300, 32)))
    centre = l2_normalise(rng.standard_normal(32))
    chain = reduce(
        lambda acc, _: [*acc, make_vectors_at_cosine(acc[-1], 0.985, rng)],
        range(12),
        [base[0]],
    )
    cluster = make_vectors_at_cosine(
        np.tile(centre, (200, 1)), rng.uniform(0.985, 1, (200, 1)), rng
    )
    matches = make_vectors_at_cosine(base[1:30], 0.981, rng)
    near_misses = make_vectors_at_cosine(base[30:60], 0.979, rng)
    vectors = rng.permutation(
        np.vstack(
            [base, chain, cluster, cluster[:20], matches, near_misses, 3 * base[60:70]]
        )
    )
    labels = rng.choice(2, len(vectors), p=[0.85, 0.15])

    adjacency = (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    df = make_df(
        spark, list(zip(component_ids, vectors.tolist(), labels.tolist())), SCHEMA
    )
    actual = collect_sorted(
        embedding_components(df, block_rows=block_rows), *RESULT_COLUMNS
    )
    assert actual == [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]


def test_invalid_or_incomparable_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    singletons = [(n, 0, n, True) for n, _, _ in rows]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (None, [1.0, 2.0], 1),
    ]
    rows += [(40, [2.0], 1), (41, [5.0], 1)]
    connected = [
        (30, 2, 30, True),
        (30, 2, 30, True),
        (31, 2, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    actual = collect_sorted(
        embedding_components(make_df(spark, rows, SCHEMA)), *RESULT_COLUMNS
    )
    assert actual == [(None, 0, None, True), *singletons, *connected]


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(make_df(spark, [], SCHEMA)).count() == 0

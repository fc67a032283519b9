import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    random_text,
    make_df,
)
from tidegauge.llm.block_max import BlockMaxIndex
from tidegauge.llm.toxicity import ToxicityScorer, select_discriminative_terms, toxicity

# Made-up insults used to generate synthetic toxic documents.
INSULTS = ["grump", "snarg", "blort", "fnarr"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed):
    return f"{random_text(seed, 40, 300)} {' '.join(random.Random(seed).choices(INSULTS, k=3))}"


EXAMPLES = [
    make_toxic_text(n) if n % 5 == 0 else random_text(n, 40, 300) for n in range(300)
]


@pytest.fixture
def labels(spark):
    edge_cases = [(0, 0), (1, None), (None, 1), (9999, 1)]
    return make_df(
        spark, [(n, int(n % 5 == 0)) for n in range(300)] + edge_cases, LABEL_SCHEMA
    )


@pytest.mark.parametrize("levels", [2, 1000])
def test_index_returns_exact_top_k_even_with_ties(levels):
    rng = np.random.default_rng(levels)
    matrix = (
        rng.integers(1, levels + 1, (5000, 30))
        * (rng.random((5000, 30)) < 0.6 / np.arange(1, 31))
        / 4
    )
    rows, terms = np.nonzero(matrix)
    offsets = np.searchsorted(rows, np.arange(5001))
    index = BlockMaxIndex.build(terms, matrix[rows, terms], offsets, 30)
    query_ids, neighbour_ids, dot_products = index.nearest(
        terms, matrix[rows, terms], offsets[:501], 10
    )
    for query_id, query in enumerate(matrix[:500]):
        scores = matrix @ query
        top_k = np.argsort(-scores, kind="stable")[: min(10, np.count_nonzero(scores))]
        assert np.array_equal(neighbour_ids[query_ids == query_id], top_k)
        assert np.array_equal(dot_products[query_ids == query_id], scores[top_k])


def test_index_skips_blocks_below_top_k_threshold():
    class ReadTrackingIndex(BlockMaxIndex):
        def _read_blocks(self, read_mask, *args):
            blocks_read.extend(np.flatnonzero(read_mask))
            super()._read_blocks(read_mask, *args)

    blocks_read = []
    weights = np.linspace(0.1, 1, 64_000)
    index = ReadTrackingIndex.build(
        np.zeros(64_000, int), weights, np.arange(64_001), 1
    )
    assert index.nearest(np.array([0]), np.array([1.0]), np.array([0, 1]), 3)[
        1
    ].tolist() == [63_999, 63_998, 63_997]
    assert len(blocks_read) < 20


def dense_vectors(texts):
    """Build L2-normalised TF-IDF vectors over all words and insult stems, upweighting the insults and their stems."""
    boosted_terms = {*INSULTS, *(f"{word[:4]}*" for word in INSULTS)}
    counts = []
    for words in (re.findall(r"[^\W_]+", (text or "").lower()) for text in texts):
        counts.append(
            Counter(
                [
                    *words,
                    *(
                        stem
                        for word in words
                        if (stem := f"{word[:4]}*") in boosted_terms
                    ),
                ]
            )
        )
    terms = sorted(set().union(*counts))
    tf = np.array([[count[term] for term in terms] for count in counts])
    idf = 1 + np.log((1 + len(texts)) / (1 + np.count_nonzero(tf, axis=0)))
    weights = (
        (np.sign(tf) + np.log(tf.clip(1)))
        * idf
        * [4 if term in boosted_terms else 1 for term in terms]
    )
    return weights / np.linalg.norm(weights, axis=1, keepdims=True).clip(1e-9)


def log_odds_of(cosines):
    nearest = np.argsort(-cosines)[:15]
    toxic, clean = (
        np.square(cosines[nearest[(nearest % 5 == 0) == is_toxic]]).sum()
        for is_toxic in (True, False)
    )
    return math.log((0.1 + toxic) / (0.9 + clean))


def test_neighbours_similarities_and_scores_match_dense_reference(spark, labels):
    texts = [
        *EXAMPLES,
        make_toxic_text(1000),
        "You SNARG, you blort!",
        f"{random_text(5, 100_000, 300)} {' '.join(INSULTS * 50)}",
    ]
    texts += [
        random_text(1001, 40, 900),
        random_text(6, 100_000, 300),
        *EDGE_CASE_TEXTS,
    ]
    scored = (
        ToxicityScorer()
        .score(make_documents_df(spark, texts), labels)
        .orderBy("doc_id")
        .collect()
    )
    assert [n for n, score, _ in scored if score >= 0.7] == [
        *range(0, 300, 5),
        300,
        301,
        302,
    ]
    assert all(0 < score < 0.1 for _, score, _ in scored[303:])

    vectors = dense_vectors(texts)
    cosines = vectors @ vectors[:300].T
    for doc_cosines, (_, _, evidence) in zip(cosines, scored):
        assert [vote.similarity for vote in evidence] == pytest.approx(
            np.sort(doc_cosines[doc_cosines > 0])[:-16:-1], rel=1e-9
        )
        assert [vote.similarity for vote in evidence] == pytest.approx(
            [doc_cosines[vote.example_id] for vote in evidence]
        )
        assert all(vote.toxic == (vote.example_id % 5 == 0) for vote in evidence)

    # Platt scaling: all scores lie on one logistic curve, fitted to the examples' leave-one-out log-odds.
    scores = np.array([row.score for row in scored])
    log_odds = list(map(log_odds_of, cosines))
    coefficients = np.polyfit(log_odds, np.log(scores / (1 - scores)), 1)
    assert 1 / (1 + np.exp(-np.polyval(coefficients, log_odds))) == pytest.approx(
        scores
    )
    loo_log_odds = np.array(
        [log_odds_of(doc_cosines) for doc_cosines in cosines[:300] * (1 - np.eye(300))]
    )
    residuals = np.where(np.arange(300) % 5 == 0, 61 / 62, 1 / 242) - 1 / (
        1 + np.exp(-np.polyval(coefficients, loo_log_odds))
    )
    assert [residuals @ loo_log_odds, residuals.sum()] == pytest.approx(
        [0, 0], abs=0.01
    )


def test_drops_only_verified_duplicate_examples_and_breaks_ties_deterministically(
    spark,
):
    footer = random_text(0, 30)
    duplicated_text = random_text(1, 300)
    texts = [f"body{n} " * 5 + f"a{n} b{n} c{n} {footer}" for n in range(60)] + [
        f"{duplicated_text} end{n}" for n in range(40)
    ]
    labels_df = make_df(
        spark, [(n, n % 2 * (n < 60)) for n in range(100)], LABEL_SCHEMA
    )
    examples_df = make_documents_df(spark, texts)
    queries_df = make_documents_df(spark, [footer] * 2)
    all_neighbours_df = ToxicityScorer(neighbours=999).score(
        make_documents_df(spark, [footer + duplicated_text]), labels_df, examples_df
    )
    neighbour_ids = {vote.example_id for vote in all_neighbours_df.first().evidence}
    assert neighbour_ids >= set(range(60)) and len(neighbour_ids) in (61, 62)
    tied_dfs = [
        ToxicityScorer().score(queries_df, labels_df, examples_df.repartition(n))
        for n in (1, 5)
    ]
    first, *others = (
        row
        for scored_df in tied_dfs
        for row in collect_sorted(scored_df, "score", "evidence")
    )
    assert others == [first] * 3 and len({vote.similarity for vote in first[1]}) == 1


def test_unseen_forms_of_known_insults_are_recognised(spark, labels):
    texts = [*EXAMPLES, f"{random_text(1, 30, 300)} grumpish snargs and blorters"]
    assert (
        collect_sorted(
            ToxicityScorer().score(make_documents_df(spark, texts), labels),
            "doc_id",
            "score",
        )[-1][1]
        > 0.7
    )


def test_significant_term_with_small_effect_size_is_not_discriminative(spark):
    label_expr = "id % 10 = 0"
    text_expr = f"concat_ws(' ', if(id % 7 < if({label_expr}, 5, 4), 'the', NULL), if(id % 100 = 0, 'fnarr', NULL))"
    examples_df = spark.range(40_000).selectExpr(
        f"{label_expr} AS label", f"{text_expr} AS text"
    )
    assert select_discriminative_terms(examples_df, 10.83, 1) == [
        "fnar*",
        "fnarr",
        "the",
    ]
    assert select_discriminative_terms(examples_df, 10.83, 5) == ["fnar*", "fnarr"]


def test_filters_each_row_by_its_text_and_caps_example_sample(spark, labels):
    clean_rows = [(None, "fine"), (1, "fine"), (5, "fine"), (5, "fine"), (6, None)]
    documents_df = make_df(
        spark,
        [
            (1, make_toxic_text(7)),
            (1, make_toxic_text(7)),
            (None, make_toxic_text(8)),
            *clean_rows,
        ],
    )
    scorer = ToxicityScorer(max_examples=250, max_postings=6000)
    examples_df = make_documents_df(spark, EXAMPLES)
    filtered_df = scorer.drop_toxic(documents_df, labels, 0.7, examples_df)
    assert (
        filtered_df.columns == documents_df.columns
        and collect_sorted(filtered_df, "doc_id", "text") == clean_rows
    )
    all_words_df = make_documents_df(spark, [" ".join(EXAMPLES)])
    evidence = (
        ToxicityScorer(neighbours=999, max_postings=1000)
        .score(all_words_df, labels, examples_df)
        .first()["evidence"]
    )
    # Each example has at most 46 postings: one per distinct word and one per insult stem.
    word_sets = [set(EXAMPLES[vote.example_id].split()) for vote in evidence]
    assert (
        1000 - 46
        < sum(len(words) + len(words & set(INSULTS)) for words in word_sets)
        <= 1000
    )


def test_handles_empty_documents_and_empty_labels(spark, labels):
    assert ToxicityScorer().score(make_documents_df(spark, []), labels).count() == 0
    untrained_scores_df = ToxicityScorer().score(
        make_documents_df(spark, ["a", None]), make_df(spark, [], LABEL_SCHEMA)
    )
    assert collect_sorted(untrained_scores_df, "score", "evidence") == [
        (0.5, []),
        (0.5, []),
    ]


def test_held_out_accuracy_and_calibration(spark):
    dataset_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels_df = spark.read.parquet(f"{dataset_dir}/labels.parquet")
    rows = (
        toxicity(spark, dataset_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (
        rows.toxic[rows.predicted == 1].mean() > 0.97
        and rows.predicted[rows.toxic == 1].mean() > 0.88
    )
    assert ((rows.score - rows.toxic) ** 2).mean() < 0.015 and abs(
        rows.score.mean() - rows.toxic.mean()
    ) < 0.015

import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted, make_df, split_words
from tests.rows import get_physical_plan
from tidegauge.llm.mixing import MixConfig, mix_sources, permute_index

SCHEMA = "doc_id long, text string, source string"
MIX = MixConfig(
    weights=(5, 2, 1), budget=1.5, max_epochs=2, block_words=16, shard_blocks=20
)
SIZES = {
    "B": [30] * 10,
    "a": [7] * 200 + [5000],
    "é": [40] * 50,
    "": [0],
    None: [25] * 52,
}
ROWS = [
    (n, " ".join(f"{n}:{position}" for position in range(size)), source)
    for n, (source, size) in enumerate(
        (source, size) for source, sizes in SIZES.items() for size in sizes
    )
]
# In code point order the source weights are 5, 2, 1, 5 and 2. Only "a" stays below the two-epoch cap.
TARGETS = {"": 0, "B": 600, "a": 7800, "é": 4000, None: 2600}


@pytest.fixture(scope="module")
def mixture(spark):
    return mix_sources(make_df(spark, ROWS, SCHEMA), MIX)


def test_sources_meet_targets_within_max_epochs(mixture, capsys):
    words_by_source = Counter()
    for (_, text, source), row in zip(
        ROWS, mixture.usage().orderBy("doc_id").collect(), strict=True
    ):
        assert (row["size"], row.source_size) == (
            len(split_words(text)),
            sum(SIZES[source]),
        )
        assert (
            row.target == pytest.approx(TARGETS[source])
            and row["size"] <= row.taken <= 2 * row["size"]
        )
        words_by_source[source] += row.taken
    assert words_by_source == TARGETS
    assert not re.search(
        "EvalPython|Arrow|Pandas", get_physical_plan(mixture.usage(), capsys)
    )


def test_block_contents_match_usage_counts(mixture):
    blocks = mixture.blocks().orderBy("shard", "slot").collect()
    assert [(row.shard, row.slot) for row in blocks] == [
        divmod(index, 20) for index in range(len(blocks))
    ]
    assert (
        max(len(row.words) for row in blocks) == 16
        and sum(len(row.words) < 16 for row in blocks) <= 8
    )
    word_counts = Counter(word for row in blocks for word in row.words)
    assert max(word_counts.values()) == 2
    by_document = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert sorted(by_document.items()) == collect_sorted(
        mixture.usage().where("taken > 0"), "doc_id", "taken"
    )

    # A source's block count per shard should have the variance of a multinomial sample.
    counts = np.bincount([row.shard for row in blocks if row.source == "a"])[:-1]
    assert 0.5 < counts.var() / (20 * 0.52 * 0.48) < 2


def spark_xxhash64(*values):
    """Reproduce Spark's ``xxhash64``, where each value's hash seeds the next. Numbers need a fixed-width NumPy type."""
    seed = 42
    for value in (value for value in values if value is not None):
        seed = xxh64_intdigest(
            value.encode() if isinstance(value, str) else value.tobytes(), seed
        )
    return np.uint64(seed).astype(np.int64)


def reference_permute_index(index, size, key):
    for round_number in np.arange(1, 49, dtype=np.int32):
        partner = (spark_xxhash64(key, round_number) % size - index) % size
        index = (
            partner
            if spark_xxhash64(key, round_number, np.int64(max(index, partner))) < 0
            else index
        )
    return index


def reference_blocks():
    """Compute the expected source and words of every slot sequentially."""
    schedule = []
    queues = {}
    seed = np.int32(MIX.seed)
    for source, remaining in TARGETS.items():
        docs = sorted(
            (spark_xxhash64(seed, np.int64(n), source, text), text)
            for n, text, src in ROWS
            if src == source
        )
        words = " ".join(text for _, text in docs).split()
        source_key = spark_xxhash64(np.int32(source is None), source)
        queue, (n_full, remainder) = queues.setdefault(source, []), divmod(
            len(words), 16
        )
        while remaining:
            epoch, i = divmod(len(queue), n_full + bool(remainder))
            block = (
                reference_permute_index(
                    i, n_full, spark_xxhash64(seed, source_key, np.int64(epoch))
                )
                if i < n_full
                else i
            )
            schedule.append(
                (spark_xxhash64(seed, source_key, np.int64(len(queue))), source)
            )
            queue.append(words[16 * block :][: min(16, remaining)])
            remaining -= len(queue[-1])
    return [(source, queues[source].pop(0)) for _, source in sorted(schedule)]


def test_mixture_matches_sequential_reference(mixture):
    expected = reference_blocks()
    assert [
        row[2:]
        for row in collect_sorted(mixture.blocks(), "shard", "slot", "source", "words")
    ] == expected
    sampled = [
        tuple(map(int, word.split(":"))) for _, words in expected for word in words
    ]
    assert collect_sorted(
        mixture.usage().where("taken > 0"), "doc_id", "taken"
    ) == sorted(Counter(n for n, _ in sampled).items())
    sizes = [len(split_words(text)) for _, text, _ in ROWS]
    assert [row.doc_id for row in mixture.whole_documents().collect()] == [
        n for n, pos in sampled if pos == sizes[n] // 2
    ]


def test_usage_is_independent_of_row_order_and_partitioning(mixture, cramped):
    rerun = mix_sources(make_df(cramped, ROWS[::-1], SCHEMA).repartition(5), MIX)
    assert collect_sorted(rerun.usage(), "*") == collect_sorted(mixture.usage(), "*")


def test_whole_documents_repeat_in_proportion_to_usage(mixture):
    mixed_df = mixture.whole_documents()
    copies = Counter(collect_sorted(mixed_df, "doc_id", "text", "source"))
    assert mixed_df.columns == mixture.documents.columns and set(copies) <= set(ROWS)
    for row, (_, size, taken) in zip(
        ROWS, collect_sorted(mixture.usage(), "doc_id", "size", "taken")
    ):
        assert abs(copies[row] * size - taken) < max(size, 1)


def test_permute_index_is_a_permutation_for_any_size(spark):
    indices_df = spark.range(1, 60).selectExpr(
        "id AS size", "explode(sequence(0L, id - 1)) AS place"
    )
    mapped = collect_sorted(
        indices_df.withColumn(
            "to", permute_index(F.col("place"), F.col("size"), F.lit(7))
        ),
        "size",
        "to",
        "place",
    )
    assert [row[:2] for row in mapped] == [
        (size, new_index) for size in range(1, 60) for new_index in range(size)
    ]
    assert sum(new_index == index for _, new_index, index in mapped) < 120


def test_named_weights_with_edge_case_texts_and_duplicate_rows(spark):
    rows = (
        [(n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
        + [(None, "a b", None)] * 2
        + [(99, "c", "other")]
    )
    mixed = mix_sources(
        make_df(spark, rows, SCHEMA),
        replace(MIX, weights={"odd": 1, None: 1}, budget=9),
    )
    expected = [
        (n, 2 * len(split_words(text))) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert collect_sorted(mixed.usage(), "doc_id", "taken") == [
        (None, 4),
        (None, 4),
        *expected,
        (99, 0),
    ]
    assert mixed.whole_documents().where("doc_id IS NULL").count() == 4
    sampled_words = sorted(
        word for row in mixed.blocks().collect() for word in row.words
    )
    assert sampled_words == sorted(
        2 * [word for _, text, _ in rows[:-1] for word in split_words(text)]
    )


def test_empty_input_returns_no_rows(spark):
    empty = mix_sources(make_df(spark, [], SCHEMA), MIX)
    assert empty.usage().count() == empty.blocks().count() == 0

"""Toxicity scoring by k-nearest-neighbour voting over labelled examples, using exact TF-IDF cosine similarity.

A word is a lower-cased run of letters and digits, and every word in the corpus is a separate feature. With plain
TF-IDF, the nearest texts would merely share a language or a topic, so words associated with toxicity are boosted.
Toxic *stems* (the first four or six letters of a word) are added as boosted features too, which lets a few labels
generalise to unseen word forms.

The examples are broadcast, and each worker builds a block-max inverted index from them. The document frequency
table grows with the corpus, so it is joined to the texts instead of being broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tidegauge.core.lookups import broadcast_if_small
from tidegauge.core.workspace import (
    ensure_checkpoint_dir,
    resolve_output_dir,
    shuffles_released,
)
from tidegauge.llm.batches import (
    Batches,
    binary_array,
    to_bytes_and_offsets,
    list_array,
    map_partitions,
    map_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    release_memory,
    run_offsets,
    split_text_batches,
)
from tidegauge.llm.block_max import BlockMaxIndex
from tidegauge.llm.word_tables import EncodedTexts, join_word_table

THRESHOLD = 0.7
STEM_LENGTHS = (4, 6)

# Shingle size in words, and the Jaccard similarity at which two examples count as near-duplicates.
_SHINGLE_WORDS, _COPY_SIMILARITY = 5, 0.8
# Examples with more terms than this are proportionally less likely to be indexed.
_LONG_EXAMPLE_TERMS = 1000
_BLOCK_BYTES = 8 << 20
_NEWTON_STEPS = 50
# Pseudo-counts added to every text's votes, so that distant neighbours have little influence.
_PRIOR_TOXIC, _PRIOR_CLEAN = 0.1, 0.9
_EVIDENCE_SCHEMA = (
    "evidence array<struct<example_id: long, similarity: double, toxic: boolean>>"
)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on the labels that aren't held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(
        ~is_held_out(F.col("doc_id"))
    )
    scored = ToxicityScorer().score(documents, labels)
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the holdout set, the third whose labels are reserved for evaluation."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


@dataclass(frozen=True)
class ToxicityScorer:
    """A k-NN classifier that weights ``neighbours`` votes by squared cosine and is calibrated on its examples.

    It trains on a deterministic sample of at most ``max_examples`` labelled rows, with verified near-duplicates
    removed. The index holds as many complete examples as fit in ``max_postings`` entries, which bounds the broadcast.
    A term is scaled by ``emphasis`` if it multiplies the odds of toxicity by ``min_odds_ratio`` and its G statistic
    reaches ``min_evidence``, whose default corresponds to p = 0.001. All other words keep their plain TF-IDF weight.
    """

    neighbours: int = 15
    max_examples: int = 40_000
    max_postings: int = 2_000_000
    min_evidence: float = 10.83
    min_odds_ratio: float = 5.0
    emphasis: float = 4.0
    id_column: str = "doc_id"
    text_column: str = "text"
    label_column: str = "toxic"

    def score(
        self,
        documents: DataFrame,
        labels: DataFrame,
        labelled_texts: DataFrame | None = None,
    ) -> DataFrame:
        """Return each row's id, a ``score`` from 0 to 1, and its nearest examples as ``evidence``.

        ``labels`` holds 0 or 1 for ids in ``labelled_texts``, which defaults to ``documents``.
        Document frequencies are computed over all documents. A score depends only on the row's full text, so
        duplicate rows get the same score. A null or empty text has no neighbours and is scored from the prior. Null
        labels are ignored, and conflicting labels resolve to 1. Without examples every score is 0.5. Similarity
        ties are broken by index order, which is independent of partitioning. Other columns are ignored.
        Empty input gives empty output.
        """
        row_id = F.col(self.id_column).cast("long")
        return self._scored(
            documents, row_id, labels, labelled_texts
        ).withColumnRenamed("id", self.id_column)

    def drop_toxic(
        self,
        documents: DataFrame,
        labels: DataFrame,
        threshold: float,
        labelled_texts: DataFrame | None = None,
    ) -> DataFrame:
        """Return the rows whose own text scores below ``threshold``, regardless of id, with all columns unchanged."""
        key = F.struct(
            F.col(self.id_column).cast("long").alias("id"),
            F.xxhash64(self.text_column).alias("text"),
        )
        scored = self._scored(documents, key, labels, labelled_texts)
        toxic_keys = broadcast_if_small(
            scored.where(F.col("score") >= threshold).select("id").distinct()
        )
        keyed = documents.select(key.alias("id"), F.struct("*").alias("row"))
        return keyed.join(toxic_keys, "id", "anti").select("row.*")

    def _scored(
        self,
        documents: DataFrame,
        key: Column,
        labels: DataFrame,
        labelled: DataFrame | None,
    ) -> DataFrame:
        spark = documents.sparkSession
        row_id = F.col(self.id_column).cast("long").alias("id")
        ensure_checkpoint_dir(spark)
        text = F.make_valid_utf8(F.coalesce(self.text_column, F.lit(""))).alias("text")
        labelled = (documents if labelled is None else labelled).select(row_id, text)
        labels = labels.select(
            row_id, F.col(self.label_column).cast("boolean").alias("label")
        )
        texts = documents.select(key.alias("id"), text)
        with shuffles_released(spark):
            examples = self._examples(labelled, labels)
            toxic_terms = pa.array(
                select_discriminative_terms(
                    examples, self.min_evidence, self.min_odds_ratio
                ),
                pa.large_string(),
            )
            index_data = self._indexed(examples, toxic_terms)
            doc_freqs, num_docs = _document_frequencies(
                texts, index_data["words"][0], toxic_terms
            )
        corpus_stats = {
            "holders": doc_freqs,
            "documents": num_docs,
            "telling": toxic_terms,
        }
        index_broadcast = spark.sparkContext.broadcast(
            {"given": index_data | corpus_stats}
        )
        release_memory()

        def get_index() -> ExampleIndex:
            # Workers reuse a broadcast value across tasks, so the built index is cached on it.
            if "jury" not in (cache := index_broadcast.value):
                cache["jury"] = ExampleIndex(
                    **cache["given"], emphasis=self.emphasis, neighbours=self.neighbours
                )
            return cache["jury"]

        def score_leave_one_out(batches: Batches) -> Iterator[dict]:
            return (
                get_index().left_out(batch["id"][0].as_py(), len(batch))
                for batch in batches
            )

        def score_batch(
            ids: pa.Array, words: EncodedTexts, entries: pa.Array
        ) -> list[dict]:
            return [
                {"id": ids}
                | get_index().vote(
                    words, to_bytes_and_offsets(entries)[0].view(np.int64)
                )
            ]

        def encode_counts(_: pa.Array, counts: np.ndarray) -> pa.Array:
            return binary_array(counts, np.arange(len(counts) + 1))

        calibration_data = map_partitions(
            spark.range(len(index_data["ids"])),
            score_leave_one_out,
            "log_odds double, label boolean",
        ).toArrow()
        slope, intercept = _fit_platt_scaling(
            *(values.to_numpy() for values in calibration_data.columns)
        ).tolist()
        callbacks = (
            lambda raw_texts: normalise_texts(raw_texts).to_pylist(),
            partial(terms_of, wanted_stems=toxic_terms),
            encode_counts,
            score_batch,
        )
        schema = f"id {texts.schema['id'].dataType.simpleString()}, log_odds double, {_EVIDENCE_SCHEMA}"
        score = 1 / (1 + F.exp(-(slope * F.col("log_odds") + intercept)))
        return join_word_table(texts, *callbacks, schema, _BLOCK_BYTES).select(
            "id", score.alias("score"), "evidence"
        )

    def _examples(self, texts: DataFrame, labels: DataFrame) -> DataFrame:
        """Sample examples as ``id``, ``label`` and ``text``. Identical texts are deduplicated before the shuffle."""

        def add_signatures(batch: pa.RecordBatch) -> dict:
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            min_hashes, max_hashes = zip(
                *((min(hashes), max(hashes)) for hashes in map(_shingle_hashes, texts))
            )
            return dict(zip(batch.column_names, batch.columns)) | {
                "lowest": min_hashes,
                "highest": max_hashes,
            }

        sampled_labels = (
            labels.dropna()
            .groupBy("id")
            .agg(F.max("label").alias("label"))
            .join(texts, "id", "semi")
            .orderBy(F.xxhash64("id"), "id")
            .limit(self.max_examples)
        )
        schema = "label boolean, lowest long, highest long, id long, text string"
        with_signatures = map_texts(
            texts.join(broadcast_if_small(sampled_labels), "id"), add_signatures, schema
        )
        deduplicated = with_signatures.groupBy(
            "label", "lowest", "highest", "text"
        ).agg(F.min("id").alias("id"))
        sorted_examples = deduplicated.repartition(
            "label", "lowest"
        ).sortWithinPartitions(*with_signatures.columns)
        examples = map_partitions(
            sorted_examples,
            _drop_near_duplicates,
            "id long, label boolean, text string",
        )
        # Stored as Parquet, the texts take a third of the space of a checkpoint.
        examples.write.parquet(
            path := resolve_output_dir(texts.sparkSession, None), compression="zstd"
        )
        return texts.sparkSession.read.schema(examples.schema).parquet(path)

    def _indexed(self, examples: DataFrame, telling: pa.Array) -> dict:
        """Sample examples to fill the index; return ``words``, ``ids``, ``labels`` and ``lots`` (sampling hashes)."""

        def count_terms(batch: pa.RecordBatch) -> dict:
            words = terms_of(normalise_texts(batch["text"]), telling)
            return dict(zip(batch.column_names, batch.columns)) | {
                "size": np.diff(words.offsets),
                "terms": list_array(words.distinct.take(words.codes), words.offsets),
                "counts": list_array(words.repeats, words.offsets),
            }

        hashed = examples.withColumn("lot", F.xxhash64("text", "label"))
        sort_key = F.abs(F.col("lot").cast("double")) * F.greatest(
            "size", F.lit(_LONG_EXAMPLE_TERMS)
        )
        sizes = map_texts(hashed, count_terms, "lot long, size long").where(
            F.col("size") > 0
        )
        ranked = (
            sizes.withColumn("turn", sort_key)
            .toArrow()
            .sort_by([("turn", "ascending"), ("lot", "ascending")])
        )
        sampled_hashes = ranked.filter(
            np.cumsum(ranked["size"]) <= self.max_postings
        ).select(["lot"])
        sampled = hashed.join(
            broadcast_if_small(examples.sparkSession.createDataFrame(sampled_hashes)),
            "lot",
            "semi",
        )

        schema = "id long, label boolean, lot long, size long, terms array<string>, counts array<int>"
        table = map_texts(sampled, count_terms, schema).toArrow()
        terms, counts = (pc.list_flatten(table[name]) for name in ("terms", "counts"))
        codes = pc.index_in(terms, vocabulary := pc.unique(terms)).to_numpy()
        words = (
            vocabulary.cast(pa.large_string()),
            codes,
            lengths_to_offsets(table["size"]),
            counts.to_numpy(),
        )
        return {"words": words} | {
            f"{name}s": np.array(table[name]) for name in ("id", "label", "lot")
        }


class ExampleIndex:
    """A nearest-neighbour index over the labelled examples.

    ``holders`` is the document frequency of each distinct term in ``words``, and ``documents`` is the corpus size.
    ``telling`` lists the discriminative terms to boost, and ``lots`` holds the examples' sampling hashes.
    """

    def __init__(
        self,
        words: tuple,
        ids: np.ndarray,
        labels: np.ndarray,
        lots: np.ndarray,
        holders: np.ndarray,
        documents: int,
        telling: pa.Array,
        emphasis: float,
        neighbours: int,
    ):
        self._documents = documents
        self._telling = telling
        self._emphasis = emphasis
        self._neighbours = neighbours
        self._vocabulary, codes, offsets, _ = words
        weights = self._weights(EncodedTexts(*words), holders)
        sizes = np.diff(offsets)
        # Cluster examples by their highest-impact common term to tighten the block-max bounds.
        impact_keys = (
            np.rint(weights * np.bincount(codes)[codes]).astype(np.int64) << 32 | codes
        )
        order = np.lexsort(
            (
                lots,
                sizes,
                np.maximum.reduceat(impact_keys, offsets[:-1]).astype(np.int32),
            )
        )
        positions = ranges(offsets[order], sizes[order])
        self._vectors = (
            codes[positions],
            weights[positions],
            lengths_to_offsets(sizes[order]),
        )
        self._index = BlockMaxIndex.build(*self._vectors, len(self._vocabulary))
        self._ids = ids[order]
        self._labels = labels[order]

    def vote(self, words: EncodedTexts, holders: np.ndarray) -> dict:
        """Return each text's ``log_odds`` and ``evidence``. Out-of-vocabulary terms only contribute to its norm."""
        positions = pc.index_in(self._vocabulary, words.distinct)
        term_ids = np.full(len(words.distinct), -1)
        term_ids[positions.drop_null().to_numpy()] = np.flatnonzero(
            positions.is_valid()
        )
        in_vocab = np.flatnonzero(term_ids[words.codes] >= 0)
        num_queries = len(words.offsets) - 1
        weights = self._weights(words, holders)[in_vocab]
        offsets = np.searchsorted(in_vocab, words.offsets)
        query_ids, rows, cosines = self._index.nearest(
            term_ids[words.codes[in_vocab]], weights, offsets, self._neighbours
        )
        fields = [self._ids[rows], cosines, self._labels[rows]]
        votes = pa.StructArray.from_arrays(
            fields, ["example_id", "similarity", "toxic"]
        )
        evidence = list_array(
            votes, np.searchsorted(query_ids, np.arange(num_queries + 1))
        )
        return {
            "log_odds": self._log_odds(query_ids, rows, cosines, num_queries),
            "evidence": evidence,
        }

    def left_out(self, start: int, count: int) -> dict:
        """Return the ``label`` and leave-one-out ``log_odds`` of ``count`` consecutive examples from ``start``."""
        codes, weights, offsets = self._vectors
        matches = self._index.nearest(
            codes, weights, offsets[start : start + count + 1], self._neighbours + 1
        )
        query_ids, rows, cosines = (
            values[start + matches[0] != matches[1]] for values in matches
        )
        is_top_k = (
            np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids)
            < self._neighbours
        )
        log_odds = self._log_odds(query_ids, rows, cosines * is_top_k, count)
        return {"log_odds": log_odds, "label": self._labels[start : start + count]}

    def _weights(self, words: EncodedTexts, holders: np.ndarray) -> np.ndarray:
        """Compute ``(1 + log count) * idf`` per term, boost the discriminative terms, and L2-normalise each text."""
        idf = 1 + np.log((1 + self._documents) / (1 + holders))
        boosted_idf = idf * np.where(
            pc.is_in(words.distinct, self._telling), self._emphasis, 1
        )
        weights = (1 + np.log(words.repeats)) * boosted_idf[words.codes]
        text_indices = offsets_to_parent_indices(words.offsets)
        return weights / np.sqrt(np.bincount(text_indices, weights**2))[text_indices]

    def _log_odds(
        self,
        query_ids: np.ndarray,
        rows: np.ndarray,
        cosines: np.ndarray,
        num_queries: int,
    ) -> np.ndarray:
        toxic, clean = (
            np.bincount(
                query_ids, cosines**2 * (self._labels[rows] == label), num_queries
            )
            for label in (True, False)
        )
        return np.log((_PRIOR_TOXIC + toxic) / (_PRIOR_CLEAN + clean))


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lower-case the texts, replace non-word characters with spaces, and return them as bytes."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN ]+ ?", " "
    ).cast(pa.large_binary())


def terms_of(texts: pa.Array, wanted_stems: pa.Array | None = None) -> EncodedTexts:
    """Extract the distinct words and stems of each text returned by ``normalise_texts``.

    Stems are suffixed with ``*`` and restricted to ``wanted_stems``, if given.
    """
    tokens = pc.ascii_split_whitespace(texts.view(pa.large_string()))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    text_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
    codes = words.indices.to_numpy()

    def extract_stems(length: int) -> pa.Array:
        candidates = pc.utf8_rpad(
            pc.utf8_slice_codeunits(words.dictionary, 0, length), length + 1, "*"
        )
        is_long_enough = pc.greater_equal(pc.utf8_length(words.dictionary), length)
        return pc.if_else(
            (
                is_long_enough
                if wanted_stems is None
                else pc.is_in(candidates, wanted_stems)
            ),
            candidates,
            None,
        )

    stems = pa.concat_arrays(list(map(extract_stems, STEM_LENGTHS))).dictionary_encode()
    vocabulary = pa.concat_arrays([words.dictionary, stems.dictionary])
    pairs = [text_indices * len(vocabulary) + codes]
    for stem_codes in (
        stems.indices.fill_null(-1).to_numpy().reshape(len(STEM_LENGTHS), -1)
    ):
        with_stem = np.flatnonzero((stem_codes >= 0)[codes])
        pairs.append(
            text_indices[with_stem] * len(vocabulary)
            + len(words.dictionary)
            + stem_codes[codes[with_stem]]
        )
    pairs = np.sort(np.concatenate(pairs))
    runs = run_offsets(pairs)
    text_indices, codes = np.divmod(pairs[runs[:-1]], len(vocabulary))
    return EncodedTexts(
        vocabulary,
        codes,
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        np.diff(runs),
    )


def select_discriminative_terms(
    examples: DataFrame, min_g_statistic: float, min_odds_ratio: float
) -> list[str]:
    """Return the terms in ``text`` that multiply the odds of the boolean ``label`` by at least ``min_odds_ratio``.

    Terms must also pass the G-test (Dunning 1993). That test alone is not enough: in a large sample, the slightest
    difference in length or language between the classes makes every common word significant.
    """

    def count_documents(batch: pa.RecordBatch) -> dict:
        words = terms_of(normalise_texts(batch["text"]))
        is_positive = batch["label"].to_numpy(zero_copy_only=False)[
            offsets_to_parent_indices(words.offsets)
        ]
        positive_freq = np.bincount(
            words.codes[is_positive], minlength=len(words.distinct)
        )
        return {
            "term": words.distinct,
            "positive": positive_freq,
            "holders": np.bincount(words.codes),
        }

    num_examples, num_positive = examples.agg(F.count("*"), F.count_if("label")).first()
    positive_freq = F.col("positive")
    doc_freq = F.col("holders")
    split_log_likelihood = _log_likelihood(positive_freq, doc_freq) + _log_likelihood(
        num_positive - positive_freq, num_examples - doc_freq
    )
    selected_terms = (
        map_texts(
            examples.select("label", "text"),
            count_documents,
            "term string, positive long, holders long",
        )
        .groupBy("term")
        .agg(F.sum(positive_freq).alias("positive"), F.sum(doc_freq).alias("holders"))
        .where(
            positive_freq * (num_examples - num_positive)
            >= min_odds_ratio * num_positive * (doc_freq - positive_freq)
        )
        .withColumn(
            "evidence",
            2
            * (
                split_log_likelihood
                - _log_likelihood(F.lit(num_positive), F.lit(num_examples))
            ),
        )
        .where(F.col("evidence") >= min_g_statistic)
    )
    return sorted(row["term"] for row in selected_terms.collect())


def _document_frequencies(
    texts: DataFrame, vocabulary: pa.Array, telling: pa.Array
) -> tuple[np.ndarray, int]:
    """Return the document frequency of each term in ``vocabulary``, and the total number of texts."""
    vocab_broadcast = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count_documents(batches: Batches) -> Iterator[dict]:
        doc_freqs = np.zeros(len(vocab_broadcast.value) + 1, np.int64)
        for batch in split_text_batches(batches, _BLOCK_BYTES):
            words = terms_of(normalise_texts(batch["text"]), telling)
            positions = pc.index_in(vocab_broadcast.value, words.distinct).fill_null(
                len(words.distinct)
            )
            doc_freqs += np.append(
                np.bincount(words.codes, minlength=len(words.distinct) + 1)[positions],
                len(batch),
            )
        yield {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}

    counts = (
        map_partitions(texts.select("text"), count_documents, "term int, holders long")
        .groupBy("term")
        .sum("holders")
        .toArrow()
    )
    doc_freqs = np.bincount(
        *(column.to_numpy() for column in counts.columns), len(vocabulary) + 1
    )
    return doc_freqs[:-1], int(doc_freqs[-1])


def _shingles(text: bytes) -> Iterator[bytes]:
    words = text.split() or [b""]
    return map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(_SHINGLE_WORDS, len(words))))),
    )


def _shingle_hashes(text: bytes) -> list[int]:
    return list(map(xxh32_intdigest, _shingles(text)))


def _drop_near_duplicates(batches: Batches) -> Iterator[dict]:
    """Drop near-duplicates from rows sorted by label and by minimum and maximum shingle hash.

    Near-duplicates tend to share these hashes and so to be adjacent, but that only makes them candidates.
    A row is dropped if its exact Jaccard similarity to the last retained row reaches the threshold.
    """
    last_kept, last_shingles = {}, None
    for batch in batches:
        keep_mask = np.ones(len(batch), bool)
        for i, row in enumerate(batch.to_pylist()):
            shingles = None
            if (row["label"], row["lowest"]) == (
                last_kept.get("label"),
                last_kept.get("lowest"),
            ):
                shingles = set(_shingles(row["text"].encode()))
                last_shingles = last_shingles or set(
                    _shingles(last_kept["text"].encode())
                )
                keep_mask[i] = len(shingles & last_shingles) < _COPY_SIMILARITY * len(
                    shingles | last_shingles
                )
            if keep_mask[i]:
                last_kept, last_shingles = row, shingles
        yield dict(zip(batch.column_names, batch.filter(keep_mask).columns))


def _fit_platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept of the sigmoid that maps ``log_odds`` to a calibrated probability (Platt 1999)."""
    features = np.column_stack([log_odds, np.ones(len(labels))])
    num_positive = np.count_nonzero(labels)
    targets = np.where(
        labels,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    coefficients, ridge = np.zeros(2), 1e-3
    for _ in range(_NEWTON_STEPS):
        probabilities = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        hessian = features.T @ (
            features * (probabilities * (1 - probabilities))[:, None]
        ) + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (targets - probabilities) - ridge * coefficients
        )
        coefficients += step / max(1, np.abs(step).max())
    return coefficients


def _log_likelihood(successes: Column, trials: Column) -> Column:
    def xlogx(count: Column) -> Column:
        return F.when(count > 0, count * F.log(count)).otherwise(0.0)

    return xlogx(successes) + xlogx(trials - successes) - xlogx(trials)

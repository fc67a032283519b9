"""Exact substring deduplication across documents, using prefix-partitioned suffix trees.

1. A lossless winnowing prefilter (Schleimer, Wilkerson and Aiken 2003) skips unique text, which could only
   add leaves near the root. Each window's *anchor* is the shorter n-gram inside it with the minimum hash.
   Equal windows have equal anchors, so a window whose anchor occurs once in the corpus is unique.
2. Similar candidate passages are co-located and deduplicated locally, so copies shuffle their suffixes once.
3. The suffix tree is built as subtrees that each fit in a task (Mansour et al. 2011). Suffixes are partitioned by
   their first word, or by a longer prefix if that group is oversized. The tree is truncated at a fixed depth: a
   full-depth node with leaves in several documents is a duplicate, and longer duplicates are chains of those.
4. Duplicates are merged into maximal spans per document and removed from its text.

The trees compare the actual words, so a hash collision never causes text to be removed.
"""

import math
from collections.abc import Iterator
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.core.lookups import broadcast_if_small
from tidegauge.core.workspace import (
    checkpoint_with_metrics,
    ensure_checkpoint_dir,
    shuffles_released,
)
from tidegauge.llm.batches import (
    Batches,
    binary_array,
    to_bytes_and_offsets,
    flatten_lists,
    list_lengths,
    list_array,
    map_group_batches,
    map_partitions,
    map_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
    splitmix64_mix,
    slices,
    split_text_batches,
)
from tidegauge.llm.groups import join_salted, deduplicate_by_id
from tidegauge.session import max_broadcast_bytes

SPAN_BUNDLE_SCHEMA = (
    "bucket long, ids array<long>, starts array<int>, lengths array<int>"
)
_PASSAGE_SCHEMA = "id long, start int, size int, text binary"
_SUFFIX_SCHEMA = "bucket long, ids array<long>, starts array<int>, words binary"
_CLEANED_SCHEMA = "id long, text string, n_words long, n_removed long, starts array<int>, ends array<int>"

_TEXT_BYTES_PER_BUCKET = 8 << 20
_SMALLEST_WAVE_BYTES = 256 << 20
_ANCHOR_FRACTION = 0.6
_FREQUENT_HASH_SLOTS = 1 << 18
_SAMPLES_PER_GROUP = 2048
_TOO_COMMON = -1
_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in 13-grams that also occur in an earlier document, and hash the remaining text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    cleaned = remove_repeated_passages(documents, window=13)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 13,
    group_size: int = 200_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word in an n-gram of ``window`` words that also occurs in a document with a smaller id.

    Returns one row per document: the id column, the remaining ``text`` (words joined by one space), ``n_words``,
    ``n_removed``, and the ``starts`` and ``ends`` of the maximal removed spans, as word offsets. N-grams are
    matched against the original input, and repeats confined to one document are kept. ``group_size`` is the
    approximate maximum number of suffixes per subtree.

    Null text is treated as empty, and text is never truncated. Rows that share an id are deduplicated to
    the text that sorts first. Rows with a null id are returned but excluded from matching.
    Other columns are ignored. Empty input produces empty output.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )
    texts = deduplicate_by_id(texts, "id", "text")
    with shuffles_released(documents.sparkSession):
        duplicate_spans = broadcast_if_small(
            _find_duplicate_spans(
                texts.where(F.col("id").isNotNull()), window, group_size
            )
        )
    return map_texts(
        texts.join(duplicate_spans, "id", "left"), _remove_spans, _CLEANED_SCHEMA
    ).withColumnRenamed("id", id_column)


def _find_duplicate_spans(texts: DataFrame, window: int, group_size: int) -> DataFrame:
    """Return, per ``id``, the ``starts`` and ``ends`` of spans duplicated from an earlier document."""
    corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    bucket_count = math.ceil(corpus_bytes / _TEXT_BYTES_PER_BUCKET)
    candidate_docs = texts.join(
        broadcast_if_small(find_candidate_spans(texts, window, bucket_count)), "id"
    )
    candidate_passages = map_texts(
        candidate_docs,
        partial(_extract_passages, window=window),
        f"{_PASSAGE_SCHEMA}, likeness long",
    ).checkpoint()

    colocated = candidate_passages.repartitionByRange(
        "likeness", "id", "start"
    ).sortWithinPartitions("likeness")
    is_local_duplicate = F.col("text").isNull()
    passages, metrics = checkpoint_with_metrics(
        map_texts(
            colocated, partial(split_by_local_repeats, depth=window), _PASSAGE_SCHEMA
        ),
        suffixes=F.coalesce(
            F.sum(F.when(~is_local_duplicate, F.col("size") - (window - 1))), F.lit(0)
        ),
        bytes=F.coalesce(F.sum(F.octet_length("text")), F.lit(1)),
    )
    tree = SuffixTree(
        passages.where(~is_local_duplicate),
        metrics["suffixes"],
        window,
        group_size,
        bucket_count,
    )

    # Each word is shuffled once per suffix containing it. Running in waves caps shuffle files at the corpus size.
    wave_count = math.ceil(
        window * metrics["bytes"] / max(corpus_bytes, _SMALLEST_WAVE_BYTES)
    )
    span_bundles = [
        tree.repeats_in_subtrees(wave, wave_count).checkpoint()
        for wave in range(wave_count)
    ]
    if tree.has_common_windows:
        span_bundles.append(tree.repeats_of_common_windows())
    span_bundles.append(bundle_spans(passages.where(is_local_duplicate), bucket_count))
    return merge_spans(reduce(DataFrame.union, span_bundles))


def _extract_passages(batch: pa.RecordBatch, window: int) -> dict:
    """Extract one passage per span. ``likeness`` is the MinHash of its windows, often shared by similar passages."""
    words = TokenizedBatch(batch["text"])
    rows = np.repeat(np.arange(len(batch)), list_lengths(batch["starts"]))
    starts = flatten_lists(batch["starts"])
    batch_starts = words.offsets[rows] + starts
    sizes = flatten_lists(batch["ends"]) - starts
    hashes = words.hashes(ranges(batch_starts, sizes - window + 1), window).view(
        np.int64
    )
    min_hashes = np.minimum.reduceat(
        hashes, lengths_to_offsets(sizes - window + 1)[:-1]
    )
    texts = words.joined(batch_starts, sizes, np.arange(len(rows) + 1))
    return {
        "id": batch["id"].take(rows),
        "start": starts,
        "size": sizes,
        "text": texts,
        "likeness": min_hashes,
    }


def _remove_spans(batch: pa.RecordBatch) -> dict:
    spans = {name: batch[name].fill_null([]) for name in ("starts", "ends")}
    cleaned = {"text": [], "n_words": [], "n_removed": []}
    for text, starts, ends in zip(
        batch["text"].cast(pa.large_binary()),
        *(bounds.to_pylist() for bounds in spans.values()),
    ):
        words = text.as_py().split()
        kept_chunks = (
            words[start:end] for start, end in zip([0, *ends], [*starts, len(words)])
        )
        cleaned["text"].append(
            b" ".join(b" ".join(chunk) for chunk in kept_chunks if chunk)
        )
        cleaned["n_words"].append(len(words))
        cleaned["n_removed"].append(sum(ends) - sum(starts))
    return {"id": batch["id"]} | cleaned | spans


class TokenizedBatch:
    """Texts split on ASCII whitespace. Word indices are batch-wide, and ``offsets`` marks the text boundaries."""

    def __init__(self, texts: pa.Array):
        data, text_offsets = to_bytes_and_offsets(texts)
        data = np.insert(data, text_offsets[1:], _SPACE)
        is_space = (data == _SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))
        is_word_end = is_space & ~np.roll(is_space, 1)
        self.offsets = np.searchsorted(
            np.flatnonzero(is_word_end), text_offsets + np.arange(len(text_offsets))
        )
        self._data = np.where(is_space, np.uint8(_SPACE), data)[is_word_end | ~is_space]
        self._bounds = spaced_word_offsets(self._data)

    def run_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words that lies within a single text."""
        return ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - length + 1, 0)
        )

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each batch-wide word index to a text index and a position within that text."""
        text_indices = np.searchsorted(self.offsets, word_indices, "right") - 1
        return text_indices, word_indices - self.offsets[text_indices]

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return 64-bit rolling hashes of n-grams. They are safe for partitioning, but do not prove equality."""
        prefix_sums, inverse_powers = self._rolling
        return splitmix64_mix(
            (prefix_sums[starts + length] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def joined(
        self, starts: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Concatenate the word spans in each group delimited by ``offsets``, with a space after every word."""
        data, word_offsets = to_bytes_and_offsets(
            binary_array(self._data, self._bounds).take(ranges(starts, lengths))
        )
        return binary_array(data, word_offsets[lengths_to_offsets(lengths)[offsets]])

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.broadcast_to(np.uint64(base), len(self._data) + 1))

        terms = compute_powers(_HASH_BASE)
        terms[1:] *= self._data
        return (
            np.cumsum(terms, out=terms)[self._bounds],
            compute_powers(pow(_HASH_BASE, -1, 1 << 64))[self._bounds],
        )


def spaced_word_offsets(data: np.ndarray) -> np.ndarray:
    """Return the word boundary offsets in a buffer of space-terminated words."""
    return np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])


def find_candidate_spans(texts: DataFrame, window: int, bucket_count: int) -> DataFrame:
    """Given rows of ``id`` and ``text``, return merged spans covering every window that occurs more than once."""

    def emit_anchors(batches: Batches) -> Iterator[dict]:
        frequent_hashes = np.zeros(_FREQUENT_HASH_SLOTS, np.uint64)
        for batch in split_text_batches(batches):
            words = TokenizedBatch(batch["text"])
            if not len(window_starts := words.run_starts(window)):
                continue
            hashes, first_windows, counts = _select_anchors(
                words, window_starts, window
            )
            rows, starts = words.locate(first_windows)
            # Once a task has emitted an anchor twice, later occurrences are known duplicates and can go to any bucket.
            is_frequent = _flag_frequent_hashes(hashes, frequent_hashes)
            buckets = (
                np.where(
                    is_frequent,
                    splitmix64_mix(hashes + first_windows.astype(np.uint64)),
                    hashes >> 32,
                )
                % bucket_count
            )
            spans = {
                "ids": batch["id"].to_numpy()[rows],
                "starts": starts,
                "lengths": counts + window - 1,
            }
            yield bundle_by_bucket(
                buckets, **spans, hashes=hashes.astype(np.int32), is_common=is_frequent
            )

    def keep_repeated_anchors(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[dict]:
        for bucket in slices(batch, offsets):
            _, inverse, counts = np.unique(
                flatten_lists(bucket["hashes"]), return_inverse=True, return_counts=True
            )
            is_repeated = (counts[inverse] > 1) | flatten_lists(bucket["is_common"])
            spans = (
                flatten_lists(bucket[name])[is_repeated]
                for name in ("ids", "starts", "lengths")
            )
            yield bundle_by_document(*spans, bucket_count)

    # Bucket assignment depends on row order, so sort to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions("id")
    anchors = map_partitions(
        sorted_texts,
        emit_anchors,
        f"{SPAN_BUNDLE_SCHEMA}, hashes array<int>, is_common array<boolean>",
    )
    return merge_spans(
        map_group_batches(
            anchors, ["bucket"], keep_repeated_anchors, SPAN_BUNDLE_SCHEMA
        )
    )


def _select_anchors(
    words: TokenizedBatch, window_starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor's hash, the first window that selects it, and the number of consecutive windows that do."""
    anchor_length = math.ceil(_ANCHOR_FRACTION * window)
    hashes = words.hashes(
        np.arange(words.offsets[-1] - anchor_length + 1), anchor_length
    )
    anchor_starts = (
        window_starts
        + sliding_window_view(hashes, window - anchor_length + 1).argmin(axis=1)[
            window_starts
        ]
    )
    offsets = run_offsets(anchor_starts)
    return (
        hashes[anchor_starts[offsets[:-1]]],
        window_starts[offsets[:-1]],
        np.diff(offsets),
    )


def _flag_frequent_hashes(
    hashes: np.ndarray, frequent_hashes: np.ndarray
) -> np.ndarray:
    """Flag hashes already seen twice in this batch or cached in ``frequent_hashes``. Updates the cache in place."""
    order = np.argsort(hashes)
    offsets = run_offsets(hashes[order])
    is_frequent = frequent_hashes[hashes % len(frequent_hashes)] == hashes
    is_frequent[order] |= (
        np.arange(len(hashes)) - offsets[offsets_to_parent_indices(offsets)] >= 2
    )
    frequent_hashes[hashes[is_frequent] % len(frequent_hashes)] = hashes[is_frequent]
    return is_frequent


class SuffixPartitioning(NamedTuple):
    """Hash partitioning of prefixes into cells for each of ``lengths``. ``crowded`` bitmaps mark oversized cells."""

    lengths: list[int]
    crowded: np.ndarray

    def cells(
        self, words: TokenizedBatch, suffixes: np.ndarray, level: int
    ) -> np.ndarray:
        """Hash the first ``lengths[level]`` words of each suffix to a cell."""
        return (
            words.hashes(suffixes, self.lengths[level]) % (8 * self.crowded.shape[1])
        ).astype(np.int64)

    def groups(self, words: TokenizedBatch, suffixes: np.ndarray) -> np.ndarray:
        """Return a group id for each suffix's first cell that isn't oversized, or -1 if all of its cells are."""
        group_ids = np.full(len(suffixes), _TOO_COMMON)
        unassigned = np.arange(len(suffixes))
        for level, bitmap in enumerate(self.crowded):
            cells = self.cells(words, suffixes[unassigned], level)
            fits = bitmap[cells >> 3] >> (cells & 7) & 1 == 0
            group_ids[unassigned[fits]] = level * 8 * len(bitmap) + cells[fits]
            unassigned = unassigned[~fits]
        return group_ids


def partition_suffixes(
    passages: DataFrame, suffix_count: int, depth: int, group_size: int
) -> SuffixPartitioning:
    """Find the cells with over ``group_size`` suffixes. Sizes are sampled estimates and never affect correctness."""
    bitmap_bytes = math.ceil(2 * max(suffix_count, 1) / group_size / 8)
    lengths = sorted({min(2**power, depth) for power in range(depth.bit_length() + 1)})
    # Skip the shortest prefix lengths if the bitmaps would exceed the broadcast limit.
    lengths = lengths[
        -max(max_broadcast_bytes(passages.sparkSession) // bitmap_bytes, 1) :
    ]
    stride = max(group_size // _SAMPLES_PER_GROUP, 1)

    def count_cells(batch: pa.RecordBatch) -> dict:
        words = TokenizedBatch(batch["text"])
        partitioning = SuffixPartitioning(lengths, np.empty((0, bitmap_bytes)))
        suffixes = words.run_starts(depth)
        sample = suffixes[
            splitmix64_mix((suffixes + batch["id"][0].as_py()).astype(np.uint64))
            % stride
            == 0
        ]
        cells = [
            level * 8 * bitmap_bytes + partitioning.cells(words, sample, level)
            for level in range(len(lengths))
        ]
        return dict(zip(("cell", "count"), np.unique(cells, return_counts=True)))

    bit_masks = F.array(*[F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64)])
    oversized = (
        map_texts(passages, count_cells, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") * stride > group_size)
        .groupBy(F.shiftright("cell", 6).alias("place"))
        .agg(F.bit_or(bit_masks[F.col("cell") % 64]).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(math.ceil(len(lengths) * bitmap_bytes / 8), "<i8")
    bitmap[oversized["place"].to_numpy()] = oversized["bits"].to_numpy()
    return SuffixPartitioning(
        lengths,
        bitmap.view(np.uint8)[: len(lengths) * bitmap_bytes].reshape(
            len(lengths), bitmap_bytes
        ),
    )


def find_full_depth_nodes(
    suffixes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a subtree top-down (Giegerich, Kurtz and Stoye 2003) from a matrix with one suffix per row.

    Returns the rows under full-depth internal nodes that span several documents, and the minimum document
    id of each row's node. Single-document branches cannot contain such a node, so they are pruned.
    """
    rows = np.arange(len(suffixes))
    nodes = np.zeros(len(suffixes), np.int64)
    alphabet_size = suffixes.max(initial=0) + 1
    for next_words in suffixes.T:
        edges = nodes * alphabet_size + next_words[rows]
        order = np.argsort(edges, kind="stable")
        rows = rows[order]
        child_offsets = run_offsets(edges[order])
        nodes = offsets_to_parent_indices(child_offsets)
        row_doc_ids = doc_ids[rows]
        is_multi_document = np.zeros(len(child_offsets), bool)
        is_multi_document[nodes[row_doc_ids != row_doc_ids[child_offsets[nodes]]]] = (
            True
        )
        rows = rows[is_multi_document[nodes]]
        nodes = nodes[is_multi_document[nodes]]
    leaf_offsets = run_offsets(nodes)
    return rows, np.repeat(
        np.minimum.reduceat(doc_ids[rows], leaf_offsets[:-1]), np.diff(leaf_offsets)
    )


def split_by_local_repeats(passages: pa.RecordBatch, depth: int) -> dict:
    """Split passages into spans by whether their windows occur in an earlier document of the same batch.

    Duplicate spans need no further matching and get a null ``text``. The earlier document's windows
    represent them downstream.
    """
    words = TokenizedBatch(passages["text"])
    suffixes = words.run_starts(depth)
    positions = _suffix_positions(passages, words, suffixes)
    rows, min_doc_ids = find_full_depth_nodes(
        sliding_window_view(_dictionary_encode_words(passages["text"]), depth)[
            suffixes
        ],
        positions["ids"],
    )
    is_duplicate = np.zeros(len(suffixes), bool)
    is_duplicate[rows] = positions["ids"][rows] > min_doc_ids

    offsets = run_offsets(words.locate(suffixes)[0], is_duplicate)
    first_indices = offsets[:-1]
    sizes = np.diff(offsets) + depth - 1
    texts = words.joined(
        suffixes[first_indices],
        sizes * ~is_duplicate[first_indices],
        np.arange(len(offsets)),
    )
    spans = {
        "id": positions["ids"][first_indices],
        "start": positions["starts"][first_indices],
        "size": sizes,
    }
    return spans | {"text": pc.if_else(is_duplicate[first_indices], None, texts)}


class SuffixTree:
    """Distributed suffix tree over ``passages``: rows of document ``id``, ``start`` word offset and ``text``.

    Its methods return the ``depth``-word windows that also occur in an earlier document, bundled into
    ``span_buckets`` buckets.
    """

    def __init__(
        self,
        passages: DataFrame,
        suffix_count: int,
        depth: int,
        group_size: int,
        span_buckets: int,
    ):
        partitioning = partition_suffixes(passages, suffix_count, depth, group_size)
        self.has_common_windows = bool(partitioning.crowded[-1].any())
        self._partitioning = passages.sparkSession.sparkContext.broadcast(
            tuple(partitioning)
        )
        self._passages = passages
        self._depth = depth
        self._span_buckets = span_buckets

    def repeats_in_subtrees(self, wave: int, wave_count: int) -> DataFrame:
        """Build the subtrees assigned to one of ``wave_count`` waves and return their duplicate windows."""
        partitioning = self._partitioning
        depth = self._depth
        span_buckets = self._span_buckets

        def emit_suffixes(batch: pa.RecordBatch) -> dict:
            words = TokenizedBatch(batch["text"])
            suffixes = words.run_starts(depth)
            group_ids = SuffixPartitioning(*partitioning.value).groups(words, suffixes)
            in_wave = (group_ids != _TOO_COMMON) & (group_ids % wave_count == wave)
            bundles = bundle_by_bucket(
                group_ids[in_wave],
                firsts=suffixes[in_wave],
                **_suffix_positions(batch, words, suffixes[in_wave]),
            )
            suffix_starts = flatten_lists(bundles["firsts"])
            offsets = bundles["firsts"].offsets.to_numpy()
            return bundles | {
                "words": words.joined(
                    suffix_starts, np.full(len(suffix_starts), depth), offsets
                )
            }

        def find_subtree_duplicates(
            batch: pa.RecordBatch, offsets: np.ndarray
        ) -> Iterator[dict]:
            duplicates = [
                _later_occurrences(group, depth) for group in slices(batch, offsets)
            ]
            ids, starts = map(np.concatenate, zip(*duplicates))
            yield bundle_by_document(
                ids, starts, np.full(len(ids), depth), span_buckets
            )

        return map_group_batches(
            map_texts(self._passages, emit_suffixes, _SUFFIX_SCHEMA),
            ["bucket"],
            find_subtree_duplicates,
            SPAN_BUNDLE_SCHEMA,
        )

    def repeats_of_common_windows(self) -> DataFrame:
        """Return the duplicate windows in cells that are still oversized at full depth.

        Each such prefix is already a full-depth node, so a salted join keeps its leaves distributed.
        """
        partitioning = self._partitioning
        depth = self._depth

        def emit_leaves(batch: pa.RecordBatch) -> dict:
            words = TokenizedBatch(batch["text"])
            suffixes = words.run_starts(depth)
            suffixes = suffixes[
                SuffixPartitioning(*partitioning.value).groups(words, suffixes)
                == _TOO_COMMON
            ]
            paths = words.joined(
                suffixes, np.full(len(suffixes), depth), np.arange(len(suffixes) + 1)
            )
            return _suffix_positions(batch, words, suffixes) | {"path": paths}

        leaves = map_texts(
            self._passages, emit_leaves, "path binary, ids long, starts int"
        )
        nodes = leaves.groupBy("path").agg(F.min("ids").alias("earliest"))
        duplicates = join_salted(leaves, nodes, ["path"], "ids").where(
            F.col("ids") > F.col("earliest")
        )
        spans = duplicates.select(
            F.col("ids").alias("id"),
            F.col("starts").alias("start"),
            F.lit(depth).alias("size"),
        )
        return bundle_spans(spans, self._span_buckets)


def _suffix_positions(
    passages: pa.RecordBatch, words: TokenizedBatch, suffixes: np.ndarray
) -> dict:
    rows, positions = words.locate(suffixes)
    return {
        "ids": passages["id"].to_numpy()[rows],
        "starts": passages["start"].to_numpy()[rows] + positions,
    }


def _dictionary_encode_words(texts: pa.Array) -> np.ndarray:
    """Dictionary-encode words as integers. Every word in ``texts`` must end in exactly one space."""
    data, _ = to_bytes_and_offsets(texts)
    return (
        binary_array(data, spaced_word_offsets(data))
        .dictionary_encode()
        .indices.to_numpy()
    )


def _later_occurrences(
    group: pa.RecordBatch, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    suffixes = _dictionary_encode_words(group["words"]).reshape(-1, depth)
    ids = flatten_lists(group["ids"])
    starts = flatten_lists(group["starts"])
    rows, min_doc_ids = find_full_depth_nodes(suffixes, ids)
    duplicate_rows = rows[ids[rows] > min_doc_ids]
    return ids[duplicate_rows], starts[duplicate_rows]


def bundle_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> dict:
    """Collect each column into one list per ``bucket``, which is far cheaper to shuffle than individual rows."""
    order = np.argsort(buckets, kind="stable")
    offsets = run_offsets(buckets[order])
    list_columns = {
        name: list_array(values[order], offsets) for name, values in columns.items()
    }
    return {"bucket": buckets[order][offsets[:-1]].astype(np.int64)} | list_columns


def bundle_by_document(
    ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, bucket_count: int
) -> dict:
    """Bundle spans by a hash of the document id, so all spans of a document share a bucket."""
    return bundle_by_bucket(
        splitmix64_mix(ids.astype(np.uint64)) % bucket_count,
        ids=ids,
        starts=starts,
        lengths=lengths,
    )


def bundle_spans(spans: DataFrame, bucket_count: int) -> DataFrame:
    """Convert rows of ``id``, ``start`` and ``size`` to bundles bucketed by document."""

    def bundle_batch(batch: pa.RecordBatch) -> dict:
        return bundle_by_document(
            *(values.to_numpy() for values in batch.columns), bucket_count
        )

    return map_partitions(
        spans.select("id", "start", "size"),
        lambda batches: map(bundle_batch, batches),
        SPAN_BUNDLE_SCHEMA,
    )


def merge_spans(bundles: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per ``id`` and return their sorted ``starts`` and ``ends``."""

    def merge_batch(batch: pa.RecordBatch, _: np.ndarray) -> list[dict]:
        ids, starts, lengths = (
            flatten_lists(batch[name]) for name in ("ids", "starts", "lengths")
        )
        order = np.lexsort((starts, ids))
        ids, starts, ends = ids[order], starts[order], (starts + lengths)[order]
        # Offset each document past the previous one so a single running maximum works for all of them.
        doc_base = offsets_to_parent_indices(run_offsets(ids)) << 32
        running_max_end = np.maximum.accumulate(doc_base + ends)
        first_indices = np.flatnonzero(
            np.concatenate([[True], (doc_base + starts)[1:] > running_max_end[:-1]])
        )
        offsets = run_offsets(ids[first_indices])
        merged = {
            "starts": starts[first_indices],
            "ends": np.maximum.reduceat(ends, first_indices),
        }
        return [
            {"id": ids[first_indices][offsets[:-1]]}
            | {name: list_array(bounds, offsets) for name, bounds in merged.items()}
        ]

    return map_group_batches(
        bundles, ["bucket"], merge_batch, "id long, starts array<int>, ends array<int>"
    )

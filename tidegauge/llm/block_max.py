"""An inverted index for exact, batched top-k inner product search.

The search uses block-max MaxScore (Ding and Suel 2011; Chakrabarti, Chaudhuri and Ganti 2011). The short posting lists
of rare terms are scanned in full. The long posting lists of frequent terms are split into blocks of rows, each storing
the maximum weight per term. These maxima bound a block's score contribution, so a query scores the blocks with the
highest upper bounds first, then only the remaining blocks that could still contain a top-k row.
"""

from typing import NamedTuple

import numpy as np

from tidegauge.llm.batches import lengths_to_offsets, offsets_to_parent_indices, ranges

BLOCK_ROWS = 64

# A term is frequent if it occurs in at least this fraction of the rows, and in at least BLOCK_ROWS rows.
_FREQUENT_FRACTION = 1 / 16
_SCORES_PER_BATCH = 1 << 20
# Floating-point rounding error depends on summation order and must not affect tie-breaking.
_KEPT_BITS, _SLACK = 40, 1 - 1e-9


class BlockMaxIndex(NamedTuple):
    """Block-max inverted index. ``offsets`` delimits each rare term's postings in ``rows`` and ``weights``.

    ``numbers`` maps each term to its frequent-term ID, or -1 if it is rare. ``blocks`` holds, per block of rows,
    the IDs of the frequent terms that occur in it and their weights.
    """

    offsets: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    numbers: np.ndarray
    maxima: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(
        cls,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        term_count: int,
    ) -> "BlockMaxIndex":
        """Build an index from sparse rows in CSR format. Weights must be positive."""
        rows = offsets_to_parent_indices(offsets)
        doc_freqs = np.bincount(terms, minlength=term_count)
        row_count = len(offsets) - 1
        is_frequent = doc_freqs >= max(_FREQUENT_FRACTION * row_count, BLOCK_ROWS)
        frequent_ids = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
        is_frequent_posting = is_frequent[terms]

        maxima = np.zeros((is_frequent.sum(), row_count // BLOCK_ROWS + 1))
        blocks = []
        frequent_postings = np.flatnonzero(is_frequent_posting)
        split_indices = np.searchsorted(
            rows[frequent_postings], np.arange(1, maxima.shape[1]) * BLOCK_ROWS
        )
        for block, postings in enumerate(np.split(frequent_postings, split_indices)):
            block_terms, term_indices = np.unique(
                frequent_ids[terms[postings]], return_inverse=True
            )
            block_weights = np.zeros((len(block_terms), BLOCK_ROWS))
            block_weights[term_indices, rows[postings] % BLOCK_ROWS] = weights[postings]
            maxima[block_terms, block] = block_weights.max(axis=1)
            blocks.append((block_terms, block_weights))

        rare_postings = np.flatnonzero(~is_frequent_posting)[
            np.argsort(terms[~is_frequent_posting], kind="stable")
        ]
        return cls(
            lengths_to_offsets(doc_freqs * ~is_frequent),
            rows[rare_postings],
            weights[rare_postings],
            frequent_ids,
            maxima,
            blocks,
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return query, row and score arrays for each query's top ``k`` positive scores. Ties go to earlier rows."""
        batch_size = max(_SCORES_PER_BATCH // (len(self.blocks) * BLOCK_ROWS), 1)
        results = []
        scores = np.empty(
            (min(batch_size, len(offsets) - 1), len(self.blocks), BLOCK_ROWS)
        )
        for start in range(0, len(offsets), batch_size):
            batch_offsets = offsets[start : start + batch_size + 1]
            queries = (
                terms[batch_offsets[0] : batch_offsets[-1]],
                weights[batch_offsets[0] : batch_offsets[-1]],
                batch_offsets - batch_offsets[0],
            )
            self._read_short_lists(*queries, scores)
            query_indices, *matches = self._search_blocks(
                *queries, scores[: len(batch_offsets) - 1], k
            )
            results.append((start + query_indices, *matches))
        return list(map(np.concatenate, zip(*results)))

    def _read_short_lists(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Initialise ``scores`` from rare-term postings, one query at a time so its scores stay in the CPU cache."""
        starts = self.offsets[terms]
        lengths = self.offsets[terms + 1] - self.offsets[terms]
        for query_scores, query_slice in zip(scores, map(slice, offsets, offsets[1:])):
            postings = ranges(starts[query_slice], lengths[query_slice])
            products = weights[query_slice].repeat(
                lengths[query_slice]
            ) * self.weights.take(postings)
            query_scores.reshape(-1)[:] = np.bincount(
                self.rows.take(postings), products, query_scores.size
            )

    def _search_blocks(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        scores: np.ndarray,
        k: int,
    ) -> list[np.ndarray]:
        # Rare terms (ID -1) all map to an extra last column, which is ignored.
        query_weights = np.zeros((len(scores), len(self.maxima) + 1))
        query_weights[offsets_to_parent_indices(offsets), self.numbers[terms]] = weights
        max_scores = scores.max(axis=2)
        max_gains = query_weights[:, :-1] @ self.maxima
        upper_bounds = max_scores + max_gains
        is_first_pass = upper_bounds >= _kth_highest(upper_bounds, k)
        self._read_blocks(
            is_first_pass & (max_gains > 0), query_weights, scores, max_scores
        )
        is_candidate = upper_bounds >= _SLACK * _kth_highest(max_scores, k)
        self._read_blocks(
            is_candidate & ~is_first_pass & (max_gains > 0),
            query_weights,
            scores,
            max_scores,
        )

        thresholds = np.maximum(
            _SLACK * _kth_highest(max_scores, k), np.finfo(float).tiny
        )
        queries, blocks = np.nonzero(max_scores >= thresholds)
        pair_indices, row_offsets = np.nonzero(
            scores[queries, blocks] >= thresholds[queries]
        )
        queries = queries[pair_indices]
        blocks = blocks[pair_indices]
        mantissas, exponents = np.frexp(scores[queries, blocks, row_offsets])
        rounded_scores = np.ldexp(
            np.rint(np.ldexp(mantissas, _KEPT_BITS)), exponents - _KEPT_BITS
        )
        top_k = np.lexsort((-rounded_scores, queries))[
            np.arange(len(queries)) - np.searchsorted(queries, queries) < k
        ]
        return [
            queries[top_k],
            (blocks * BLOCK_ROWS + row_offsets)[top_k],
            rounded_scores[top_k],
        ]

    def _read_blocks(
        self,
        should_score: np.ndarray,
        query_weights: np.ndarray,
        scores: np.ndarray,
        max_scores: np.ndarray,
    ) -> None:
        for block in np.flatnonzero(should_score.any(axis=0)):
            queries, (block_terms, block_weights) = (
                np.flatnonzero(should_score[:, block]),
                self.blocks[block],
            )
            scores[queries, block] = full_scores = (
                scores[queries, block]
                + query_weights[queries].take(block_terms, axis=1) @ block_weights
            )
            max_scores[queries, block] = full_scores.max(axis=1)


def _kth_highest(values: np.ndarray, k: int) -> np.ndarray:
    """Return each row's k-th highest value as a column vector, or zeros if rows have fewer than ``k`` values."""
    return (
        np.partition(values, -k)[:, -k, None]
        if values.shape[1] >= k
        else np.zeros((len(values), 1))
    )

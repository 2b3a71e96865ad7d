"""Exact top-k dot product search over sparse, non-negative vectors with a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
"""

import numpy as np

# Round scores to this many decimals so that ties do not depend on summation order.
_DECIMALS = 12
_TOLERANCE = 10.0**-_DECIMALS
_BATCH_GROWTH_FACTOR = 4


class BlockMaxIndex:
    """Inverted index that stores each term's maximum weight per block of example ids.

    All posting lists share the same block boundaries. A search can skip more blocks when similar
    examples have nearby ids.
    """

    def __init__(
        self,
        examples: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
        block_size: int = 64,
    ):
        blocks, positions = np.divmod(examples, block_size)
        self._block_size = block_size
        self._maxima = np.zeros((term_count, blocks.max(initial=0) + 1))
        np.maximum.at(self._maxima, (terms, blocks), weights)
        list_ids = np.cumsum(self._maxima > 0, axis=0)[terms, blocks] - 1
        order = np.lexsort((terms, blocks))
        self._lists = list_ids[order]
        self._places = positions[order]
        self._weights = weights[order]
        self._offsets = np.searchsorted(
            blocks[order], np.arange(self._maxima.shape[1] + 1)
        )

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """Return up to `k` top matches per query as arrays of query, example and positive score.

        Each query scans blocks in descending order of upper bound, more of them in each round, and
        prunes blocks whose bound is below its k-th score. Ties go to the lowest example id. Queries
        that scan the same block in a round are scored together.
        """
        bounds = queries @ self._maxima
        queries_by_term = np.ascontiguousarray(queries.T)
        block_ranks = np.argsort(np.argsort(-bounds, axis=1), axis=1)
        top_k = (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)
        thresholds = np.full(len(queries), _TOLERANCE)
        start, stop = 0, 1
        while (
            to_scan := (block_ranks >= start)
            & (bounds + _TOLERANCE > thresholds[:, None])
        ).any():
            to_scan &= block_ranks < stop
            block_matches = [
                self._score(
                    block,
                    np.flatnonzero(to_scan[:, block]),
                    queries_by_term,
                    thresholds,
                )
                for block in np.flatnonzero(to_scan.any(axis=0))
            ]
            rows, examples, scores = map(np.concatenate, zip(top_k, *block_matches))
            order = np.lexsort((examples, -scores, rows))
            ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
            top_idx = order[ranks < k]
            kth_idx = order[ranks == k - 1]
            top_k, thresholds[rows[kth_idx]] = (
                rows[top_idx],
                examples[top_idx],
                scores[top_idx],
            ), scores[kth_idx]
            start, stop = stop, stop * _BATCH_GROWTH_FACTOR
        return top_k

    def _score(
        self,
        block: int,
        rows: np.ndarray,
        queries_by_term: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Score one block for the given query rows and return matches that meet the thresholds."""
        terms = np.flatnonzero(self._maxima[:, block])
        block_slice = slice(self._offsets[block], self._offsets[block + 1])
        postings = np.zeros((self._block_size, len(terms)))
        postings[self._places[block_slice], self._lists[block_slice]] = self._weights[
            block_slice
        ]
        scores = postings @ queries_by_term[terms[:, None], rows]
        positions, columns = np.nonzero(scores + _TOLERANCE > thresholds[rows])
        match_scores = scores[positions, columns].round(_DECIMALS)
        return rows[columns], block * self._block_size + positions, match_scores

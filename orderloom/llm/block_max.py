"""Exact top-k search by inner product over sparse vectors, with a block-max inverted index."""

import numpy as np

from orderloom.llm.tasks import concat_ranges, run_starts

_BLOCK_SIZE = 64
_INITIAL_BLOCKS = 8


class BlockMaxIndex:
    """Posting lists split into blocks, each storing its maximum weight (Ding and Suel, 2011).

    Blocks cover the same example id ranges for all terms, so a query can compute an upper bound on
    every block's score at once and skip blocks that cannot beat the current k-th result.
    """

    def __init__(self, terms: np.ndarray, example_ids: np.ndarray, weights: np.ndarray):
        """Build the index from (term, example id, weight) postings. Weights must be positive."""
        order = np.lexsort((example_ids, terms))
        terms, (blocks, self._places) = terms[order], np.divmod(
            example_ids[order], _BLOCK_SIZE
        )
        self._weights = weights[order]
        self._ranges = blocks.max(initial=0) + 1
        self._starts = run_starts(terms * self._ranges + blocks)
        self._sizes = np.diff(self._starts, append=len(terms))
        self._terms, self._blocks = terms[self._starts], blocks[self._starts]
        self._maxima = np.maximum.reduceat(self._weights, self._starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of up to ``k`` examples that share a term with the query.

        Results are sorted by descending score, with ties broken by lowest id.
        """
        starts = np.searchsorted(self._terms, terms)
        lengths = np.searchsorted(self._terms, terms, "right") - starts
        entries = concat_ranges(starts, lengths)
        query_weights = np.repeat(weights, lengths)
        upper_bounds = np.bincount(
            self._blocks[entries], query_weights * self._maxima[entries], self._ranges
        )
        block_order = np.argsort(-upper_bounds, kind="stable")
        block_ranks = np.argsort(block_order)[self._blocks[entries]]
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_start = 0
        num_candidate_blocks = np.count_nonzero(upper_bounds)
        while batch_start < num_candidate_blocks:
            batch_end = min(4 * batch_start + _INITIAL_BLOCKS, num_candidate_blocks)
            in_batch = (batch_start <= block_ranks) & (block_ranks < batch_end)
            sizes = self._sizes[entries[in_batch]]
            postings = concat_ranges(self._starts[entries[in_batch]], sizes)
            slots = (
                np.repeat(block_ranks[in_batch] - batch_start, sizes) * _BLOCK_SIZE
                + self._places[postings]
            )
            batch_scores = np.bincount(
                slots,
                np.repeat(query_weights[in_batch], sizes) * self._weights[postings],
            )
            slots = np.flatnonzero(
                batch_scores >= scores[-1] if len(top_ids) == k else batch_scores
            )
            example_ids = (
                block_order[batch_start + slots // _BLOCK_SIZE] * _BLOCK_SIZE
                + slots % _BLOCK_SIZE
            )
            top_ids = np.append(top_ids, example_ids)
            scores = np.append(scores, batch_scores[slots])
            top_indices = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_indices]
            scores = scores[top_indices]
            batch_start = batch_end
            if len(top_ids) == k:
                num_candidate_blocks = np.count_nonzero(upper_bounds >= scores[-1])
        return top_ids, scores

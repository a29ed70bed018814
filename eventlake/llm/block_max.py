"""Exact nearest-neighbor search over sparse unit vectors using a block-max inverted index.

See Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011), and Mallia,
Suel and Tonellotto, "Faster learned sparse retrieval with block-max pruning" (2024).
"""

from typing import NamedTuple

import numpy as np

from eventlake.llm.text import offsets_to_parent_indices, concat_ranges

BLOCK_SIZE = 32

_INITIAL_BLOCKS = 8


class BlockMaxIndex(NamedTuple):
    """Inverted index with posting lists split into one segment per block of consecutive vectors.

    ``term_offsets`` delimits each term's segments. Each segment has a block ID, a maximum weight
    and a range in ``posting_offsets``. Each posting has a vector ID and a weight.
    """

    term_offsets: np.ndarray
    blocks: np.ndarray
    maxima: np.ndarray
    posting_offsets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls,
        offsets: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
    ) -> "BlockMaxIndex":
        """Index vectors with positive weights. Search is faster if similar vectors are adjacent."""
        term_order = np.argsort(terms, kind="stable")
        terms = terms[term_order]
        vectors = offsets_to_parent_indices(offsets)[term_order]
        weights = weights[term_order]
        blocks = vectors // BLOCK_SIZE
        segment_starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        term_offsets = np.searchsorted(terms[segment_starts], np.arange(term_count + 1))
        maxima = np.maximum.reduceat(weights, segment_starts)
        posting_offsets = np.append(segment_starts, len(terms))
        return cls(
            term_offsets,
            blocks[segment_starts],
            maxima,
            posting_offsets,
            vectors,
            weights,
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and cosine similarities of up to ``k`` nearest vectors, best first.

        Only vectors that share a term with the query are considered. Blocks are scored in
        descending order of upper bound until none can beat the k-th result. Ties are broken by
        lowest vector ID.
        """
        sizes = self.term_offsets[terms + 1] - self.term_offsets[terms]
        segments = concat_ranges(self.term_offsets[terms], sizes)
        query_weights = np.repeat(weights, sizes)
        blocks = self.blocks[segments]
        bounds = np.bincount(blocks, query_weights * self.maxima[segments])
        pending = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]

        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        batch_size = _INITIAL_BLOCKS
        while len(pending):
            in_batch = np.zeros(len(bounds), bool)
            in_batch[pending[:batch_size]] = True
            ids, scores = self._scored(
                segments[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            top_ids = np.append(top_ids, ids)
            top_scores = np.append(top_scores, scores)
            top_k = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[top_k]
            top_scores = top_scores[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                may_win_tie = (bounds[pending] == top_scores[-1]) & (
                    pending * BLOCK_SIZE < top_ids[-1]
                )
                pending = pending[(bounds[pending] > top_scores[-1]) | may_win_tie]
        return top_ids, top_scores

    def _scored(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.posting_offsets[segments + 1] - self.posting_offsets[segments]
        postings = concat_ranges(self.posting_offsets[segments], sizes)
        ids, inverse = np.unique(self.vectors[postings], return_inverse=True)
        return ids, np.bincount(
            inverse, np.repeat(query_weights, sizes) * self.weights[postings]
        )

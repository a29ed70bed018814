"""Multi-pattern search over a stream of word ids.

See Wu and Manber, "A fast algorithm for multi-pattern searching" (1994). The stream is split into
lanes whose cursors all advance in a single vectorized operation.
"""

from typing import NamedTuple

import numpy as np

from eventlake.llm.text import concat_ranges

_BLOCK_WORDS = 3
_LANE_WORDS = 256


class WuManber(NamedTuple):
    """Wu-Manber lookup tables for patterns given as zero-padded rows of positive word ids.

    Only the first ``span`` words of each pattern are used to find candidates. ``shifts`` holds how
    far a cursor can skip, given the last block of words in its window. ``keys`` buckets the
    patterns by the hash of the last block of their span (the suffix), and sorts each bucket by the
    hash of the preceding words (the prefix).
    """

    patterns: np.ndarray
    keys: np.ndarray
    shifts: np.ndarray
    span: int
    block: int

    @classmethod
    def of(cls, patterns: np.ndarray) -> tuple["WuManber", np.ndarray]:
        """Build the tables and return them with the original index of each sorted pattern."""
        span = int(np.count_nonzero(patterns, axis=1).min())
        block_size = min(_BLOCK_WORDS, (span + 1) // 2)
        table_size = 2 ** min((8 * span * len(patterns)).bit_length(), 24)
        stream = patterns.ravel()
        starts = np.arange(len(patterns)) * patterns.shape[1]
        shifts = np.full(table_size, span - block_size + 1, np.min_scalar_type(span))
        for offset in range(span - block_size + 1):
            shifts[
                _hash_windows(stream, starts + offset, block_size) & (table_size - 1)
            ] = (span - block_size - offset)
        keys = cls(patterns, starts, shifts, span, block_size).keys_at(stream, starts)
        order = np.argsort(keys)
        return cls(patterns[order], keys[order], shifts, span, block_size), order

    def keys_at(self, stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix hash (high bits) and prefix hash of each span at ``starts`` into a key."""
        prefix_len = self.span - self.block
        return _hash_windows(
            stream, starts + prefix_len, self.block
        ) << 31 | _hash_windows(stream, starts, prefix_len)

    def find(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match.

        ``stream`` must end with zero padding as wide as a pattern row.
        """
        starts = self.unskipped(stream)
        keys = self.keys_at(stream, starts)
        lower_bounds = np.searchsorted(self.keys, keys)
        sizes = np.searchsorted(self.keys, keys, "right") - lower_bounds
        starts = np.repeat(starts, sizes)
        pattern_indices = concat_ranges(lower_bounds, sizes)
        for offset in range(self.patterns.shape[1]):
            expected = self.patterns[pattern_indices, offset]
            is_match = (expected == 0) | (expected == stream[starts + offset])
            starts = starts[is_match]
            pattern_indices = pattern_indices[is_match]
        return starts, pattern_indices

    def unskipped(self, stream: np.ndarray) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        size = len(stream) - self.patterns.shape[1]
        cursors = np.arange(0, size, _LANE_WORDS)
        ends = np.minimum(cursors + _LANE_WORDS, size)
        candidates = [cursors[:0]]
        while len(cursors):
            suffix_hashes = _hash_windows(
                stream, cursors + (self.span - self.block), self.block
            )
            shifts = self.shifts[suffix_hashes & (len(self.shifts) - 1)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
        return np.concatenate(candidates)


def _hash_windows(stream: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return 31-bit hashes of the windows of ``width`` words that begin at ``starts``."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        combined = (
            combined + stream[starts + offset].astype(np.uint64)
        ) * 0x9E3779B97F4A7C15
    return (combined >> 33).view(np.int64)

"""Per-text and pairwise computations for near-duplicate detection."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from eventlake.llm.text import (
    from_byte_buffer,
    sizes_to_offsets,
    offsets_to_parent_indices,
    splitmix64,
    hash_shingles,
    make_struct_array,
)


@dataclass(frozen=True)
class MinMaxHash:
    """Detect texts whose word shingle sets have a Jaccard similarity of at least ``percent``.

    A signature stores both the minimum and the maximum shingle hash under each permutation, so its
    ``bands * band_rows`` values need half as many permutations. Each value matches between two sets
    with probability equal to their Jaccard similarity, and a permutation's two values are
    negatively correlated, which lowers the variance. See Ji et al., "Min-max hash for Jaccard
    similarity" (2013). With the default bands, the false negative rate (no matching band) is about
    1 in 190,000 at exactly 80% similarity, and 1 in 160 million at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 6

    def __post_init__(self) -> None:
        if self.bands % 2 or not 0 < self.percent <= 100:
            raise ValueError("bands must be even, and percent from 1 to 100")

    def signatures(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one signature column per non-empty hash set: its minima, then its maxima."""
        num_perms = self.bands * self.band_rows // 2
        factors, shifts = (
            splitmix64(np.arange(2 * num_perms)).astype(np.uint32).reshape(2, -1)
        )
        values = (hashes >> 32).astype(np.uint32)
        permuted = np.empty_like(values)
        minima, maxima = np.empty((2, num_perms, len(starts)), np.uint32)
        for factor, shift, min_row, max_row in zip(factors | 1, shifts, minima, maxima):
            np.multiply(values, factor, out=permuted)
            permuted += shift
            np.minimum.reduceat(permuted, starts, out=min_row)
            np.maximum.reduceat(permuted, starts, out=max_row)
        return np.vstack([minima, maxima])

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_shingles`` and LSH ``buckets`` (one per band, none if blank)."""
        hashes, offsets = hash_shingles(texts, self.shingle_words)
        sizes = np.diff(offsets)
        signatures = self.signatures(hashes, offsets[:-1][sizes > 0])
        band_keys = splitmix64(np.arange(self.bands))[:, None]
        for row in range(self.band_rows):
            band_keys = splitmix64(band_keys ^ signatures[row :: self.band_rows])
        bucket_offsets = sizes_to_offsets((sizes > 0) * self.bands)
        buckets = pa.ListArray.from_arrays(
            bucket_offsets, band_keys.T.ravel().view(np.int64)
        )
        return make_struct_array(n_shingles=sizes, buckets=buckets)

    def parities(self, texts: pa.Array) -> pa.Array:
        """Build parity bitmaps with four to eight bits per shingle; each shingle flips one bit.

        Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on
        the size of their sets' symmetric difference. See Sandes, Teodoro and Melo, "Bitmap filter"
        (2020).
        """
        hashes, offsets = hash_shingles(texts, self.shingle_words)
        widths = 4 << np.ceil(np.log2(np.maximum(np.diff(offsets), 16))).astype(
            np.int64
        )
        bit_offsets = sizes_to_offsets(widths)
        rows = offsets_to_parent_indices(offsets)
        bits = np.zeros(bit_offsets[-1], np.uint8)
        np.add.at(
            bits,
            bit_offsets[rows] + (hashes.view(np.int64) & widths[rows] - 1),
            np.uint8(1),
        )
        return from_byte_buffer(np.packbits(bits & 1), bit_offsets // 8)

    def possible_links(
        self, sizes: np.ndarray, components: np.ndarray, parities: list[bytes]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's index with its candidate matches among later sets, closest first.

        Sets must be sorted by ascending size. A pair is pruned only if both sets are in the same
        component or their similarity is provably below the threshold.
        """
        bitmaps = [np.frombuffer(parity, np.uint64) for parity in parities]
        widths, starts = np.unique(
            [len(bitmap) for bitmap in bitmaps], return_index=True
        )
        for width, start, end in zip(widths, starts, [*starts[1:], len(sizes)]):
            stop = np.searchsorted(sizes, 100 * sizes[end - 1] // self.percent, "right")
            folded = np.array(
                [
                    np.bitwise_xor.reduce(bitmap.reshape(-1, width))
                    for bitmap in bitmaps[start:stop]
                ]
            )
            for i in range(start, end):
                candidates = i + np.flatnonzero(components[i:stop] != components[i])
                diff_bits = np.bitwise_count(
                    folded[candidates - start] ^ folded[i - start]
                )
                scaled_dist = diff_bits.sum(axis=1, dtype=np.int64) * (
                    100 + self.percent
                )
                is_close = scaled_dist <= (sizes[candidates] + sizes[i]) * (
                    100 - self.percent
                )
                if is_close.any():
                    yield i, candidates[is_close][
                        np.argsort(scaled_dist[is_close], kind="stable")
                    ]

    def are_linked(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Check each pair of UTF-8 texts against the threshold using exact Jaccard similarity."""

        @lru_cache(maxsize=2)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            shifted = (words[offset:] for offset in range(self.shingle_words))
            return set(zip(*shifted)) or {tuple(words)}

        def is_near_duplicate(left_text: pa.Scalar, right_text: pa.Scalar) -> bool:
            left = get_shingles(left_text.as_py())
            right = get_shingles(right_text.as_py())
            overlap = len(left & right)
            return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

        return pa.array(
            list(map(is_near_duplicate, left_texts, right_texts)), pa.bool_()
        )

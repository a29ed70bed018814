"""Compact MinHash fingerprints for estimating text similarity.

Each shingle is hashed once and assigned to a bin, which keeps its minimum hash (Li, Owen and Zhang,
"One permutation hashing", 2012). Empty bins are filled from non-empty ones (Shrivastava, "Optimal
densification for fast and accurate minwise hashing", 2017), and only the lowest bits of each bin
are stored (Li and König, "b-bit minwise hashing", 2010).
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from eventlake.llm.text import (
    from_byte_buffer,
    to_byte_buffer,
    map_text_batches,
    offsets_to_parent_indices,
    splitmix64,
    hash_shingles,
)

_EMPTY_BIN = 2**63


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``bins * bits`` bits, comparable only under identical settings.

    With the defaults, a fingerprint is 256 bytes and estimates have a standard error below 0.024.
    """

    shingle_words: int = 5
    bins: int = 512
    bits: int = 4

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.bins < 64 or self.bins % 8:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and bins a multiple of 8 from 64 up"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the binary fingerprint of the full text, normalizing ASCII case and whitespace.

        Text shorter than a shingle is treated as one shingle. Null or blank text yields all zeros.
        """
        return map_text_batches(text, self._fingerprints, "binary", max_bytes=2**20)

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingles from their fingerprints.

        The estimate corrects for random bin collisions, which occur once in ``2 ** bits`` times.
        Blank text scores 1 against blank text and 0 against anything else. Null counts as blank.
        """

        @arrow_udf("double")
        def estimate(left: pa.Array, right: pa.Array) -> pa.Array:
            left_bins = self._unpacked(left)
            right_bins = self._unpacked(right)
            collision_prob = 2.0**-self.bits
            corrected = ((left_bins == right_bins).mean(axis=1) - collision_prob) / (
                1 - collision_prob
            )
            return pa.array(
                np.maximum(corrected, 0)
                * (left_bins.any(axis=1) == right_bins.any(axis=1))
            )

        return estimate(left, right)

    @property
    def _size(self) -> int:
        return self.bins * self.bits // 8

    @property
    def _shifts(self) -> np.ndarray:
        return np.arange(0, 8, self.bits, dtype=np.uint8)

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = hash_shingles(texts, self.shingle_words)
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN, np.uint64)
        values, bin_ids = np.divmod(hashes, self.bins)
        np.minimum.at(
            min_hashes,
            offsets_to_parent_indices(offsets) * self.bins + bin_ids.astype(np.int64),
            values,
        )
        has_words = np.diff(offsets) > 0
        dense = self._densified(min_hashes.reshape(-1, self.bins)[has_words])

        # Rehash per bin so that bins filled from the same value do not have correlated collisions.
        low_bits = np.zeros((len(texts), self.bins), np.uint8)
        low_bits[has_words] = splitmix64(dense ^ splitmix64(np.arange(self.bins))) & (
            2**self.bits - 1
        )
        shifted = low_bits.reshape(-1, len(self._shifts)).T << self._shifts[:, None]
        return from_byte_buffer(
            np.bitwise_or.reduce(shifted), np.arange(len(texts) + 1) * self._size
        )

    def _densified(self, min_hashes: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin in its deterministic probe sequence."""
        dense = min_hashes.copy()
        row_ids, bin_ids = np.nonzero(min_hashes == _EMPTY_BIN)
        for attempt in count(1):
            if not len(row_ids):
                return dense
            probe_bins = (
                splitmix64(attempt * self.bins + np.arange(self.bins)) % self.bins
            )
            fill_values = min_hashes[row_ids, probe_bins.astype(np.int64)[bin_ids]]
            dense[row_ids, bin_ids] = fill_values
            row_ids = row_ids[fill_values == _EMPTY_BIN]
            bin_ids = bin_ids[fill_values == _EMPTY_BIN]

    def _unpacked(self, fingerprints: pa.Array) -> np.ndarray:
        data, offsets = to_byte_buffer(fingerprints.fill_null(bytes(self._size)))
        if (np.diff(offsets) != self._size).any():
            raise ValueError(f"these fingerprints were not made by {self}")
        rows = data.reshape(-1, self._size)
        return np.hstack([rows >> shift & (2**self.bits - 1) for shift in self._shifts])


def with_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's text. No shuffle is required."""
    return docs.withColumn("fingerprint", fingerprinter.fingerprint("text"))

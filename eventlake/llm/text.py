"""Vectorized conversion of Arrow text batches to byte buffers, words and sliding word windows."""

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 * 2**20
MAX_SLICE_TEXTS = 2**14

_NOT_ALPHANUMERIC = bytes(range(0x20)) + string.punctuation.encode() + b"\x7f"
_TO_SPACES = bytes.maketrans(_NOT_ALPHANUMERIC, b" " * len(_NOT_ALPHANUMERIC))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over slices of whole texts, about ``max_bytes`` each, to bound task memory."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + (
        max_bytes // MAX_SLICE_TEXTS + 1
    )
    slice_ids = sizes_to_offsets(sizes)[:-1] // max_bytes
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def map_text_batches(
    text: Column | str,
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``batch_fn`` to each slice of texts in an Arrow UDF, treating nulls as empty."""

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = (texts[rows].fill_null("") for rows in iter_slices(texts, max_bytes))
        result = pa.concat_arrays([batch_fn(chunk) for chunk in chunks])
        # Python workers outlive their tasks, so release unused memory for other processes.
        pa.default_memory_pool().release_unused()
        return result

    # Mark the UDF nondeterministic so Spark does not duplicate the call in downstream filters.
    return arrow_udf(process_batch, result_type).asNondeterministic()(text)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.record_batch(fields).to_struct_array()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as one contiguous byte buffer, along with their offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a 64-bit bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64, copy=False) + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase A-Z and split on ASCII whitespace. Return null for texts with no words."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def replace_punctuation(texts: pa.Array) -> pa.Array:
    """Replace every non-alphanumeric ASCII character with a space."""
    data, offsets = to_byte_buffer(texts)
    return from_byte_buffer(data.tobytes().translate(_TO_SPACES), offsets).view(
        pa.string()
    )


class Words(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = split_words(texts)
        encoded = word_lists.flatten().dictionary_encode()
        sizes = word_lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), sizes_to_offsets(sizes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        unique_words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
            self.ids
        ]

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in another vocabulary, or -1 if it is missing."""
        return (
            pc.index_in(self.vocabulary, vocabulary).fill_null(-1).to_numpy()[self.ids]
        )


class Windows(NamedTuple):
    """Sliding windows of ``width`` words. Shorter texts have one window; empty texts have none.

    ``stream`` holds one value per word, with ``width`` zeros of padding after each text. The
    windows of text ``i`` begin at ``starts[offsets[i]:offsets[i + 1]]``.
    """

    width: int
    stream: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, word_offsets: np.ndarray, width: int) -> "Windows":
        sizes = np.diff(word_offsets)
        offsets = sizes_to_offsets(sizes + width)
        stream = np.zeros(offsets[-1] + width, values.dtype)
        stream[concat_ranges(offsets[:-1], sizes)] = values
        counts = np.maximum(sizes - width + 1, sizes > 0)
        return cls(
            width, stream, concat_ranges(offsets[:-1], counts), sizes_to_offsets(counts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each window. The stream must contain word hashes."""
        size = len(self.stream) - self.width
        combined = np.zeros(size, np.uint64)
        for offset in range(self.width):
            combined *= 0xD1342543DE82EF95
            combined += self.stream[offset : size + offset]
        return splitmix64(combined[self.starts])


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit word shingle hashes of each text, and the per-text offsets."""
    words = Words.of(texts)
    windows = Windows.of(words.hashes(), words.offsets, width)
    hashes = windows.hashes()
    text_indices = offsets_to_parent_indices(windows.offsets)
    for text_hashes in np.split(hashes, windows.offsets[1:-1]):
        text_hashes.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
    return hashes[is_first], sizes_to_offsets(is_first)[windows.offsets]

"""TF-IDF vectorization of texts over words and their stems.

A stem is a fixed-length prefix of a longer word, so stemming is language-independent.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventlake.llm.text import Words, replace_punctuation

STEM_LENGTHS = (3, 4, 5, 6)

_STEM_MARKER = "-"


class TermCounts(NamedTuple):
    """Sparse document-term matrix in coordinate (COO) format, sorted by text index.

    The term ``vocabulary[terms[i]]`` occurs ``counts[i]`` times in text ``texts[i]``.
    """

    vocabulary: pa.Array
    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array | None = None) -> "TermCounts":
        """Count terms case-insensitively, restricted to ``vocabulary`` if one is given."""
        words = Words.of(replace_punctuation(texts))
        word_forms = _expand_with_stems(pc.utf8_lower(words.vocabulary))
        if vocabulary is None:
            encoded = word_forms.dictionary_encode()
            vocabulary = encoded.dictionary
            vocab_indices = encoded.indices
        else:
            vocab_indices = pc.index_in(word_forms, vocabulary)
        word_term_ids = (
            vocab_indices.fill_null(-1).to_numpy().reshape(len(STEM_LENGTHS) + 1, -1)
        )

        positions = np.flatnonzero((word_term_ids >= 0).any(axis=0)[words.ids])
        text_indices = np.searchsorted(words.offsets, positions, "right") - 1
        term_ids = word_term_ids[:, words.ids[positions]]
        keys, counts = np.unique(
            (text_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
        )
        return cls(vocabulary, keys >> 32, keys & (2**32 - 1), counts)

    def offsets(self, num_texts: int) -> np.ndarray:
        """Return the start offset of each text's entries, followed by the final end offset."""
        return np.searchsorted(self.texts, np.arange(num_texts + 1))

    def unit_weights(self, idf: np.ndarray) -> np.ndarray:
        """Return TF-IDF weights with log-scaled term frequencies, L2-normalized per text."""
        weights = (1 + np.log(self.counts)) * idf[self.terms]
        return weights / np.sqrt(np.bincount(self.texts, weights**2))[self.texts]


def subtract_longer_term_counts(counts: dict[str, list[int]]) -> dict[str, np.ndarray]:
    """Subtract each term's counts from those of its longest stem in ``counts``, clipping at 0."""
    adjusted = {term: np.array(term_counts) for term, term_counts in counts.items()}
    for term, term_counts in counts.items():
        word = term.removesuffix(_STEM_MARKER)
        stems = (
            word[:length] + _STEM_MARKER
            for length in STEM_LENGTHS
            if length < len(word)
        )
        if longest_stem := max(counts.keys() & stems, key=len, default=None):
            adjusted[longest_stem] = np.maximum(adjusted[longest_stem] - term_counts, 0)
    return adjusted


def _expand_with_stems(words: pa.Array) -> pa.Array:
    """Return the words followed by their stems of each length (null where a word is too short)."""
    lengths = pc.utf8_length(words)
    stems = (
        pc.if_else(
            pc.greater(lengths, length), pc.utf8_slice_codeunits(words, 0, length), None
        )
        for length in STEM_LENGTHS
    )
    marked_stems = (
        pc.binary_join_element_wise(stem, _STEM_MARKER, "") for stem in stems
    )
    return pa.concat_arrays([words, *marked_stems])

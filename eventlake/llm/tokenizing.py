"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from eventlake.llm.text import (
    from_byte_buffer,
    to_byte_buffer,
    sizes_to_offsets,
    iter_slices,
)

_PIECES_PER_CALL = 64
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


class TextEncoder:
    """Encodes each text as packed ``id_type`` token ids, without adding special tokens.

    Byte-level tokenizers never merge a word with the whitespace or punctuation that follows it, so
    texts are split at those boundaries and each distinct piece is encoded once per batch. The ids
    match those from encoding the full text, which is the fallback for all other tokenizers.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._by_pieces = _respects_word_boundaries(config)
        added_token_chars = "".join(
            token["content"] for token in config.get("added_tokens", [])
        )
        self._marks = "".join(
            char for char in string.punctuation if char not in added_token_chars
        )
        self.id_count = (
            max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )
        self.id_type = np.dtype("<u2" if self.id_count <= 2**16 else "<u4")

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self._by_pieces:
            return self._of_whole(texts)

        pieces, offsets_by_slice = [], []
        for rows in iter_slices(texts):
            data, offsets = to_byte_buffer(texts[rows])
            split_mask = _find_split_points(data, self._marks)
            split_mask[offsets] = True
            split_points = np.flatnonzero(split_mask)
            pieces.append(from_byte_buffer(data, split_points))
            offsets_by_slice.append(np.searchsorted(split_points, offsets))
        dict_array = pa.chunked_array(pieces).dictionary_encode().combine_chunks()
        ids_by_piece = self._of_pieces(dict_array.dictionary)

        encoded = []
        for start, text_offsets in zip(
            sizes_to_offsets(list(map(len, pieces))), offsets_by_slice
        ):
            ids, offsets = to_byte_buffer(
                ids_by_piece.take(dict_array.indices.slice(start, text_offsets[-1]))
            )
            encoded.append(from_byte_buffer(ids, offsets[text_offsets]))
        return pa.concat_arrays(encoded)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Byte-level tokens use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(self.id_count, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    def _of_whole(self, texts: pa.Array) -> pa.Array:
        def encode_text(text: str) -> bytes:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            return np.array(encoding.ids, self.id_type).tobytes()

        return pa.array(list(map(encode_text, texts.to_pylist())), pa.binary())

    def _of_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in groups, concatenating those whose boundary is a valid split point."""
        data, offsets = to_byte_buffer(pieces)
        is_group_start = ~_find_split_points(data, self._marks)[offsets]
        is_group_start[::_PIECES_PER_CALL] = True
        ids, _ = to_byte_buffer(
            self._of_whole(
                from_byte_buffer(data, offsets[is_group_start]).view(pa.string())
            )
        )
        token_offsets = sizes_to_offsets(self._token_bytes[ids.view(self.id_type)])
        return from_byte_buffer(
            ids, np.searchsorted(token_offsets, offsets) * self.id_type.itemsize
        )


def _respects_word_boundaries(config: dict) -> bool:
    """Check that a tokenizer is plain byte-level BPE, with no option acting across whitespace."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(map(config.get, ["normalizer", "truncation", "padding"]))
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(
            token["content"].isascii()
            and token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config.get("added_tokens", [])
        )
    )


def _find_split_points(data: np.ndarray, punctuation: str) -> np.ndarray:
    """Return a mask of byte offsets where whitespace starts or punctuation follows [A-Za-z0-9]."""

    def char_mask(characters: str) -> np.ndarray:
        lookup_table = bytes(chr(byte) in characters for byte in range(256))
        return np.frombuffer(data.tobytes().translate(lookup_table), bool)

    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    for byte in _UNICODE_SPACE_BYTES:
        split_mask[2:-1] &= data[:-2] != byte
    split_mask[1:-1] |= (
        char_mask(string.ascii_letters + string.digits)[:-1]
        & char_mask(punctuation)[1:]
    )
    return split_mask

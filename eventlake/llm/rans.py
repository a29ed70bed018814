"""Static range asymmetric numeral system (rANS) codec for blocks of token ids.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014).
Token ``i`` of a block belongs to lane ``i % lanes``. Each lane has its own 64-bit state, and all
lanes share one stream of 32-bit words. The block layout (little-endian) is:

    header       "rANS", tokens (u64), lanes (u32), steps per segment (u32), CRC-32 of these (u32)
    checkpoints  per segment: word offset (u64), CRC-32 of its ids as u32 (u32), lane states (u64)
    words        the shared stream (u32)

Each segment can be decoded and verified independently, starting from its checkpoint.
"""

import struct
import zlib

import numpy as np

SCALE_BITS = 20
MAX_LANES = 2048
SEGMENT_STEPS = 512

_MAGIC = b"rANS"
_HEADER_FORMAT = "<4sQII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_HEADER_WITH_CHECKSUM_BYTES = _HEADER_BYTES + 4
_STATE_LOWER_BOUND = 2**32


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


def quantize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies summing to ``2 ** SCALE_BITS``; nonzero counts stay nonzero."""
    is_nonzero = counts > 0
    free_slots = 2**SCALE_BITS - is_nonzero.sum()
    if free_slots < 0:
        raise ValueError(f"at most {2**SCALE_BITS} different tokens can be coded")
    frequencies = is_nonzero + (counts / max(counts.sum(), 1) * free_slots).astype(
        np.int64
    )
    frequencies[counts.argmax()] += 2**SCALE_BITS - frequencies.sum()
    return frequencies


class RansCodec:
    """Encode and decode blocks using a table from ``quantize_frequencies``, indexed by token id."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._firsts = np.cumsum(self._frequencies) - self._frequencies
        ids = np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies)))
        self._id_of_slot = np.repeat(ids, frequencies)

    def encode(self, ids: np.ndarray, segment_steps: int = SEGMENT_STEPS) -> bytes:
        """Encode ids as one block, in reverse so that they decode in their original order."""
        num_lanes = min(len(ids) // segment_steps + 1, MAX_LANES)
        segment_size = num_lanes * segment_steps
        checkpoints = np.zeros(
            -(-len(ids) // segment_size), _checkpoint_dtype(num_lanes)
        )
        lane_states = np.full(num_lanes, _STATE_LOWER_BOUND, np.uint64)
        words, words_written = [], 0
        for start in reversed(range(0, len(ids), num_lanes)):
            symbols = ids[start : start + num_lanes].astype(np.intp)
            states = lane_states[: len(symbols)]
            frequencies = self._frequencies[symbols]
            if not frequencies.all():
                raise ValueError("an id has no frequency")
            renorm_lanes = np.flatnonzero(states >> (64 - SCALE_BITS) >= frequencies)
            words.append(states[renorm_lanes].astype("<u4").tobytes())
            words_written += len(renorm_lanes)
            states[renorm_lanes] >>= 32
            states += (
                states // frequencies * (2**SCALE_BITS - frequencies)
                + self._firsts[symbols]
            )
            if start % segment_size == 0:
                checksum = zlib.crc32(ids[start : start + segment_size].astype("<u4"))
                checkpoints[start // segment_size] = (
                    words_written,
                    checksum,
                    lane_states,
                )
        checkpoints["first_word"] = words_written - checkpoints["first_word"]
        header = struct.pack(_HEADER_FORMAT, _MAGIC, len(ids), num_lanes, segment_steps)
        return b"".join(
            [header, _checksum(header), checkpoints.tobytes(), *reversed(words)]
        )

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return a block's ids in ``[start, stop)``, decoding only the overlapping segments."""
        header = block[:_HEADER_BYTES]
        if header[:4] != _MAGIC or block[
            _HEADER_BYTES:_HEADER_WITH_CHECKSUM_BYTES
        ] != _checksum(header):
            raise CorruptBlockError("the block has no valid header")
        _, num_tokens, num_lanes, segment_steps = struct.unpack(_HEADER_FORMAT, header)
        segment_size = num_lanes * segment_steps
        stop = num_tokens if stop is None else min(stop, num_tokens)
        ids = np.empty(num_tokens, "<u4")
        try:
            num_segments = -(-num_tokens // segment_size)
            checkpoints = np.frombuffer(
                block,
                _checkpoint_dtype(num_lanes),
                num_segments,
                _HEADER_WITH_CHECKSUM_BYTES,
            )
            words = np.frombuffer(
                block, "<u4", offset=_HEADER_WITH_CHECKSUM_BYTES + checkpoints.nbytes
            )
            end_states = [
                *checkpoints["states"][1:],
                np.full(num_lanes, _STATE_LOWER_BOUND, np.uint64),
            ]
            for i in range(start // segment_size, -(-stop // segment_size)):
                segment, checkpoint = (
                    ids[i * segment_size :][:segment_size],
                    checkpoints[i],
                )
                states = self._fill(segment, checkpoint, words)
                if (
                    zlib.crc32(segment) != checkpoint["checksum"]
                    or (states != end_states[i]).any()
                ):
                    raise ValueError(f"segment {i} is damaged")
        except ValueError as error:
            raise CorruptBlockError(f"the block cannot be decoded: {error}") from error
        return ids[start:stop]

    def _fill(
        self, ids: np.ndarray, checkpoint: np.void, words: np.ndarray
    ) -> np.ndarray:
        """Decode one segment into ``ids`` and return the final lane states."""
        lane_states = checkpoint["states"].copy()
        pos = int(checkpoint["first_word"])
        for start in range(0, len(ids), len(lane_states)):
            states = lane_states[: len(ids) - start]
            slots = states & (2**SCALE_BITS - 1)
            symbols = self._id_of_slot[slots.view(np.int64)].astype(np.intp)
            ids[start : start + len(symbols)] = symbols
            states >>= SCALE_BITS
            states *= self._frequencies[symbols]
            states += slots - self._firsts[symbols]
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            states[renorm_lanes] = (
                states[renorm_lanes] << 32 | words[pos : pos + len(renorm_lanes)]
            )
            pos += len(renorm_lanes)
        return lane_states


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("first_word", "<u8"), ("checksum", "<u4"), ("states", "<u8", (num_lanes,))]
    )


def _checksum(data: bytes) -> bytes:
    return zlib.crc32(data).to_bytes(4, "little")

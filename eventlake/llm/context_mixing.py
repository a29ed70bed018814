"""Bit-level text prediction using logistic context mixing.

See Mahoney, "Adaptive weighing of context models for lossless data compression" (2005). Each order
counts the zeros and ones that followed its context and predicts their log odds. A gate selects the
mixing weights based on the bit position and the number of orders that have seen the context. An
adaptive probability map (APM) then refines the mixed prediction.

A prediction depends only on a byte's gram: the byte and the five preceding bytes. Each distinct
gram in a chunk of text is therefore evaluated only once.

Counts are keyed by n-gram, which packs an order, a context of that many bytes and the next byte
into one integer, so contexts never collide. Sorted n-grams with a common bit prefix are adjacent,
so the zero and one counts for the next bit are two range sums.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventlake.llm.text import (
    MAX_SLICE_TEXTS,
    to_byte_buffer,
    sizes_to_offsets,
    concat_ranges,
    iter_slices,
    split_words,
)

ORDERS = (1, 2, 3, 4, 5)
# Batch size for gram extraction, in bytes of text.
GRAM_BYTES = 4 * 2**20

_UNSEEN_COUNT = np.float32(0.3)
_WELL_KNOWN = 30
_GATES = 8 * (len(ORDERS) + 1) ** 2
_MAX_LOG_ODDS = 12
_MAP_POINTS = 2 * _MAX_LOG_ODDS + 2
_STEP_GRAMS = 2048
_LOOKUP_STEPS = 16
_MAX_TABLE_GRAMS = 2**21
_FIRST_STRETCH_BYTES = 2048
_LEARNING_RATE = 0.06
_BITS_AFTER = np.arange(7, -1, -1)[:, None]
# Costs are quantized to multiples of this many bits so sums are exact and order-independent.
_COST_UNIT = 2.0**-20


class Grams(NamedTuple):
    """The ``distinct`` grams in a batch of texts, their counts (``uses``) and the text ``sizes``.

    ``users`` holds the text index of each occurrence, grouped by gram. Each text is normalized to
    its ASCII-lowercased words, joined by single spaces and terminated by a newline. The context
    before the start of a text is padded with newlines.
    """

    distinct: np.ndarray
    uses: np.ndarray
    users: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Grams":
        """Extract grams, packing each with its text index into 64 bits to group them in one sort."""
        if len(texts) > MAX_SLICE_TEXTS:
            raise ValueError(f"at most {MAX_SLICE_TEXTS} texts can be read at once")
        lines = pc.binary_join(split_words(texts), " ").fill_null("")
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise(7 * "\n", lines, "\n", "")
        )
        byte_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        in_text = np.ones(len(byte_windows), bool)
        in_text[offsets[1:-1, None] - np.arange(1, 8)] = False

        keys = byte_windows[in_text].byteswap(inplace=True)
        sizes = np.diff(offsets) - 7
        keys <<= 16
        keys |= np.repeat(np.arange(len(texts)).astype(np.uint16), sizes)
        keys.sort()
        text_indices = keys.astype(np.uint16)
        keys >>= 16
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return cls(
            keys[starts].view(np.int64),
            np.diff(starts, append=len(keys)),
            text_indices,
            sizes,
        )

    def only(self, mask: np.ndarray) -> "Grams":
        """Filter the distinct grams by a boolean mask, keeping the same texts."""
        text_indices = self.users[np.repeat(mask, self.uses)]
        return Grams(self.distinct[mask], self.uses[mask], text_indices, self.sizes)

    def by_text(self) -> pa.ListArray:
        """Group the grams by text, with one entry per occurrence."""
        occurrences = np.repeat(self.distinct, self.uses)[
            np.argsort(self.users, kind="stable")
        ]
        offsets = sizes_to_offsets(np.bincount(self.users, minlength=len(self.sizes)))
        return pa.ListArray.from_arrays(offsets, occurrences)


def extract_ngrams(grams: np.ndarray, order: int) -> np.ndarray:
    """Return each gram's n-gram of the given order. Dropping its last byte gives the context key."""
    return grams & 256 ** (order + 1) - 1 | order << 48


class _GramTable:
    """A sorted lookup table from gram to numeric value."""

    def __init__(self, kind: type = float):
        self.grams = np.empty(0, np.int64)
        self.values = np.empty(0, kind)

    def add(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Insert missing grams with the value 0. The input must be sorted.

        Return the table index of each input gram and a mask of the newly inserted ones.
        """
        indices = np.searchsorted(self.grams, grams)
        is_new = np.append(self.grams, -1)[indices] != grams
        self.grams = np.insert(self.grams, indices[is_new], grams[is_new])
        self.values = np.insert(self.values, indices[is_new], 0)
        return indices + np.cumsum(is_new) - is_new, is_new

    def is_full(self) -> bool:
        """Check whether the table has reached the per-task size limit."""
        return len(self.grams) >= _MAX_TABLE_GRAMS


class _Prediction(NamedTuple):
    """Forward-pass arrays of shape [bit, gram], or [order, bit, gram] for ``inputs``."""

    bits: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    points: np.ndarray
    beyond_point: np.ndarray
    refined: np.ndarray


class ContextMixer(NamedTuple):
    """Context mixing model: sorted n-grams with counts, a weight per order and gate, and the APM."""

    counts: np.ndarray
    ngrams: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> "ContextMixer":
        """Create an untrained model that assigns every byte a cost of eight bits."""
        return cls(
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.full(len(ORDERS) * _GATES, 1.2 / len(ORDERS), np.float32),
            np.zeros(256 * _MAP_POINTS, np.float32),
        )

    def knows(self, contexts: np.ndarray) -> np.ndarray:
        """Return a mask of the contexts for which the model has counts."""
        return self._spans(contexts)[1] > 0

    def followers(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted n-grams that match any of the given contexts, and their counts."""
        contexts = np.sort(contexts)
        indices = concat_ranges(
            *self._spans(contexts[np.diff(contexts, prepend=-1) > 0])
        )
        return self.ngrams[indices], self.counts[indices]

    def bit_counts(self, grams: np.ndarray) -> np.ndarray:
        """Return the observed zero and one counts for each [order, bit, gram]."""
        result = np.empty((2, len(ORDERS), 8, len(grams)), np.float32)
        for order_index, order in enumerate(ORDERS):
            keys, inverse = np.unique(extract_ngrams(grams, order), return_inverse=True)
            ngrams, counts = self.followers(keys >> 8)
            prefix_sums = sizes_to_offsets(counts)
            pairs = np.empty((2, 8, len(keys)), np.float32)
            low = prefix_sums[np.searchsorted(ngrams, keys & ~255)]
            high = prefix_sums[np.searchsorted(ngrams, keys | 255, "right")]
            for bit, shift in enumerate(range(7, -1, -1)):
                split_keys = (keys >> shift | 1) << shift
                middle = prefix_sums[np.searchsorted(ngrams, split_keys)]
                is_one = keys >= split_keys
                pairs[0, bit], pairs[1, bit] = middle - low, high - middle
                low = np.where(is_one, middle, low)
                high = np.where(is_one, high, middle)
            result[:, order_index] = pairs.take(inverse, axis=2)
        return result

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """Return the cost in bits of encoding the last byte of each gram."""
        costs = np.empty(len(grams))
        steps = [
            slice(start, start + _STEP_GRAMS)
            for start in range(0, len(grams), _STEP_GRAMS)
        ]
        for step, prediction in self.predict_in_steps(grams, steps):
            error_log_odds = np.minimum(
                prediction.refined * (1 - 2 * prediction.bits.astype(np.float32)), 80
            )
            costs[step] = np.log1p(np.exp(error_log_odds)).sum(axis=0, dtype=np.float64)
        return np.ceil(costs / np.log(2) / _COST_UNIT) * _COST_UNIT

    def predict(self, grams: np.ndarray) -> _Prediction:
        """Predict the log odds of a one for each bit of each gram's last byte.

        The result also includes the intermediate values of the forward pass.
        """
        return self._mix(grams, self.bit_counts(grams))

    def predict_in_steps(
        self, grams: np.ndarray, steps: list[slice]
    ) -> Iterator[tuple[slice, _Prediction]]:
        """Lazily yield each mini-batch slice and its prediction, using the latest weights and APM."""
        for start in range(0, len(steps), _LOOKUP_STEPS):
            lookup_steps = steps[start : start + _LOOKUP_STEPS]
            batches = [np.ascontiguousarray(grams[step]) for step in lookup_steps]
            ends = np.cumsum(list(map(len, batches)))
            counts = np.split(self.bit_counts(np.concatenate(batches)), ends, axis=-1)
            yield from zip(lookup_steps, map(self._mix, batches, counts))

    def _mix(self, grams: np.ndarray, bit_counts: np.ndarray) -> _Prediction:
        bit_prefixes = (grams & 255 | 256) >> (_BITS_AFTER + 1)
        zeros, ones = bit_counts + _UNSEEN_COUNT
        inputs = np.log(ones / zeros)
        totals = zeros + ones

        num_seen, num_frequent = (
            (totals > n).sum(axis=0, dtype=np.uint8) for n in (1, _WELL_KNOWN)
        )
        gates = _BITS_AFTER * (_GATES // 8) + (
            num_seen * np.uint8(len(ORDERS) + 1) + num_frequent
        )
        mixed = (self.weights.reshape(-1, _GATES).take(gates, axis=1) * inputs).sum(
            axis=0
        )

        position = mixed.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS) + _MAX_LOG_ODDS
        points = bit_prefixes * _MAP_POINTS + position.astype(np.int32)
        fraction = position - np.floor(position)
        lower = self.corrections.take(points)
        upper = self.corrections[1:].take(points)
        refined = mixed + lower + fraction * (upper - lower)
        bits = grams >> _BITS_AFTER & 1
        return _Prediction(bits, inputs, gates, mixed, points, fraction, refined)

    def _spans(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.searchsorted(self.ngrams, contexts << 8)
        return starts, np.searchsorted(self.ngrams, (contexts + 1) << 8) - starts


class Scorer:
    """Scores texts with a frozen model, caching the costs of recent grams."""

    def __init__(self, model: ContextMixer):
        self.model, self._costs = model, _GramTable()

    def bits(self, grams: Grams) -> np.ndarray:
        """Return the cost in bits of encoding each text."""
        if self._costs.is_full():
            self._costs = _GramTable()
        indices, is_new = self._costs.add(grams.distinct)
        self._costs.values[indices[is_new]] = self.model.costs(grams.distinct[is_new])
        occurrence_costs = np.repeat(self._costs.values[indices], grams.uses)
        return np.bincount(grams.users, occurrence_costs, len(grams.sizes)).astype(
            float
        )


class OnlineTrainer:
    """Trains a model online, predicting each chunk of text before adding it to the counts.

    The weights and APM are updated with AdaGrad to minimize encoding cost. Each chunk is about as
    large as all previous chunks combined, so its predictions are based on meaningful counts.
    """

    def __init__(self) -> None:
        self.model = ContextMixer.untrained()
        self.bytes_seen = self._bytes_held = 0
        self._stretch = _GramTable(np.int64)
        self._held = _GramTable(np.int64)
        self._weight_energy = np.ones(len(self.model.weights))
        self._map_energy = np.ones(len(self.model.corrections))

    def learn(
        self, batches: Iterable[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Train on all texts and yield n-grams with partial counts that sum to the input totals.

        Counts are flushed early when they reach the per-task size limit. The weights and APM then
        continue training on the counts from subsequent texts.
        """
        for texts in batches:
            while len(texts):
                text_slice = next(
                    iter_slices(
                        texts, min(_FIRST_STRETCH_BYTES + self._bytes_held, GRAM_BYTES)
                    )
                )
                self._read(texts[text_slice])
                texts = texts[text_slice.stop :]
                if (
                    self._stretch.values.sum() >= self._bytes_held
                    or self._stretch.is_full()
                ):
                    self._end_stretch()
                if self._held.is_full():
                    yield self._hand_over()
        self._end_stretch()
        yield self._hand_over()

    def _read(self, texts: pa.Array) -> None:
        grams = Grams.of(texts)
        indices, _ = self._stretch.add(grams.distinct)
        self._stretch.values[indices] += grams.uses

    def _end_stretch(self) -> None:
        grams = self._stretch.grams
        uses = self._stretch.values
        self._train(grams, uses.astype(np.float32))
        for order in ORDERS:
            ngrams, inverse = np.unique(
                extract_ngrams(grams, order), return_inverse=True
            )
            indices, _ = self._held.add(ngrams)
            np.add.at(self._held.values, indices[inverse], uses)
        self.bytes_seen += int(uses.sum())
        self._bytes_held += int(uses.sum())
        self._stretch = _GramTable(np.int64)

    def _hand_over(self) -> tuple[np.ndarray, np.ndarray]:
        flushed, self._held, self._bytes_held = self._held, _GramTable(np.int64), 0
        return flushed.grams, flushed.values

    def _train(self, grams: np.ndarray, uses: np.ndarray) -> None:
        model = self.model._replace(counts=self._held.values, ngrams=self._held.grams)
        stride = -(-len(grams) // _STEP_GRAMS)
        steps = [slice(start, None, stride) for start in range(stride)]
        for step, prediction in model.predict_in_steps(grams, steps):
            self._adapt(prediction, uses[step])

    def _adapt(self, prediction: _Prediction, uses: np.ndarray) -> None:
        targets = prediction.bits.astype(np.float32)
        gates = prediction.gates.ravel()
        points = prediction.points.ravel()

        def compute_residuals(log_odds: np.ndarray) -> np.ndarray:
            return uses * (targets - 0.5 - 0.5 * np.tanh(0.5 * log_odds))

        order_gradients = prediction.inputs * compute_residuals(prediction.mixed)
        gradient = np.concatenate(
            [np.bincount(gates, grad.ravel(), _GATES) for grad in order_gradients]
        )
        _apply_adagrad_step(self.model.weights, gradient, self._weight_energy)

        residuals = compute_residuals(prediction.refined).ravel()
        size = len(self.model.corrections)
        upper_grad = residuals * prediction.beyond_point.ravel()
        gradient = np.bincount(points, residuals - upper_grad, size) + np.bincount(
            points + 1, upper_grad, size
        )
        _apply_adagrad_step(self.model.corrections, gradient, self._map_energy)


def _apply_adagrad_step(
    params: np.ndarray, gradient: np.ndarray, squared_grad_sum: np.ndarray
) -> None:
    squared_grad_sum += gradient**2
    params += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)

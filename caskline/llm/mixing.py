"""A byte-level model that mixes hashed-context bit predictors, based on Mahoney's logistic mixing (2005).

Each byte is predicted bit by bit. Each predictor looks up how often 0 and 1 followed the previous one to four
bytes and the current partial byte. A gate, determined by the bit position and the number of known contexts,
selects the weights that mix their log-odds, and an adaptive probability map (APM) refines the result. During
scoring, a gain on each of these inputs is updated online from the text's preceding bytes.

Everything except the gains depends only on the n-gram (a byte and the four before it), so it is computed once
per distinct n-gram.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caskline.llm.batches import buffers, sizes_to_offsets, positions_within_runs
from caskline.llm.scramble import hash_uint64

ORDERS = 4
BLOCK_BYTES = 512
ADAPTATION_RATE = 0.3

# Start- and end-of-text marker. This byte never occurs in valid UTF-8.
_EDGE = b"\xff"
_PSEUDO_COUNT = np.float32(0.4)
_GATES = 8 * (2 * ORDERS + 1)
_MAP_STEPS = 16
_TRUSTED_COUNT = 16
_LEARNING_RATES = 0.08, 0.03
_GRAMS_PER_UPDATE = 512
_GRAMS_AT_ONCE = 4096
_MAX_WINDOW_BYTES = 8 << 20
_MAX_WINDOW_GRAMS = 400_000


def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one ASCII-lowercased n-gram for each byte and end-of-text marker, and the n-gram count per text."""
    lowercased = pc.ascii_lower(texts.cast(pa.string())).cast(pa.binary())
    data, offsets = buffers(
        pc.binary_join_element_wise(_EDGE * ORDERS, lowercased, _EDGE, b"")
    )
    windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    in_bounds = np.ones(len(data), bool)
    in_bounds[offsets[1:, None] - np.arange(1, ORDERS + 1)] = False
    ngrams = windows[in_bounds]
    ngrams &= (1 << 8 * ORDERS + 8) - 1
    return ngrams, np.diff(offsets) - ORDERS


def compute_bit_contexts(
    ngrams: np.ndarray, table_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the counter index per order, the partial byte and the sign for each bit of each n-gram's last byte.

    A context's counters for 0 and 1 are adjacent in the table.
    """
    marked_bytes = (ngrams >> 8 * ORDERS).astype(np.int32)[:, None] | 256
    bit_prefixes = marked_bytes >> np.arange(7, -1, -1, dtype=np.int32)
    orders = np.arange(1, ORDERS + 1, dtype=np.uint64)
    contexts = (ngrams[:, None] & (1 << 8 * ORDERS) - 1) >> 8 * (
        ORDERS - orders
    ) | orders << 8 * ORDERS
    base_indices = hash_uint64(contexts, table_bits).astype(np.int32) << 1
    return (
        base_indices[:, None, :] ^ bit_prefixes[:, :, None],
        bit_prefixes >> 1,
        (2 * (bit_prefixes & 1) - 1).astype(np.float32),
    )


@dataclass
class Mixer:
    """Mixing weights for each gate, and APM corrections for each partial byte and log-odds bin."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def of(cls, parameters: np.ndarray | None = None) -> "Mixer":
        """Build a mixer from a :meth:`parameters` vector, defaulting to uniform weights and zero corrections."""
        if parameters is None:
            parameters = np.append(
                np.full(_GATES * ORDERS, 1 / ORDERS), np.zeros(256 * _MAP_STEPS)
            )
        weights, corrections = np.split(
            parameters.astype(np.float32), [_GATES * ORDERS]
        )
        return cls(weights.reshape(_GATES, ORDERS), corrections)

    def parameters(self) -> np.ndarray:
        """Return all learned parameters as a flat vector."""
        return np.append(self.weights, self.corrections)

    def learn(self, counts: np.ndarray, ngrams: np.ndarray, uses: np.ndarray) -> None:
        """Run one online AdaGrad pass on the log loss, weighting each n-gram by its count in ``uses``.

        Each bit is predicted from leave-one-out counts; otherwise the mixer would overfit to long contexts.
        """
        param_groups = self.weights.reshape(-1), self.corrections
        squared_grad_sums = [np.ones(len(params)) for params in param_groups]
        for start in range(0, len(ngrams), _GRAMS_PER_UPDATE):
            batch_slice = slice(start, start + _GRAMS_PER_UPDATE)
            log_odds, gates, apm_indices, signs, inputs = self._forward(
                counts, ngrams[batch_slice], own=1
            )
            errors = uses[batch_slice, None] / (
                1 + np.exp(inputs.sum(axis=2, dtype=float))
            )
            weight_indices = gates[:, :, None] * ORDERS + np.arange(ORDERS)
            sparse_grads = (weight_indices, errors[:, :, None] * log_odds), (
                apm_indices,
                errors * signs,
            )
            for params, squared_grad_sum, rate, (indices, grad_values) in zip(
                param_groups, squared_grad_sums, _LEARNING_RATES, sparse_grads
            ):
                gradient = np.bincount(
                    indices.ravel(), grad_values.ravel(), len(params)
                )
                squared_grad_sum += gradient * gradient
                params += rate * gradient / np.sqrt(squared_grad_sum)

    def inputs(self, counts: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """Return the log-odds contribution of each predictor and the APM for each bit of each n-gram."""
        inputs = np.empty((len(ngrams), 8, ORDERS + 1), np.float32)
        for start in range(0, len(ngrams), _GRAMS_AT_ONCE):
            batch_slice = slice(start, start + _GRAMS_AT_ONCE)
            inputs[batch_slice] = self._forward(counts, ngrams[batch_slice], own=0)[-1]
        return inputs

    def _forward(
        self, counts: np.ndarray, ngrams: np.ndarray, own: int
    ) -> tuple[np.ndarray, ...]:
        counter_indices, partial_bytes, signs = compute_bit_contexts(
            ngrams, len(counts).bit_length() - 2
        )
        target_counts = counts.take(counter_indices) - own
        opposite_counts = counts.take(counter_indices ^ 1)
        log_odds = np.log(
            (target_counts + _PSEUDO_COUNT) / (opposite_counts + _PSEUDO_COUNT)
        )
        context_counts = target_counts + opposite_counts
        ones = np.ones(ORDERS, np.float32)
        confidence = (
            (
                np.minimum(context_counts, 1) + (context_counts >= _TRUSTED_COUNT)
            ).reshape(-1, ORDERS)
            @ ones
        ).reshape(-1, 8)
        gates = confidence.astype(np.intp) * 8 + np.arange(8)
        weighted_log_odds = log_odds * self.weights.take(gates, axis=0)
        log_odds_of_one = signs * (
            weighted_log_odds.reshape(-1, ORDERS) @ ones
        ).reshape(-1, 8)
        apm_indices = partial_bytes * _MAP_STEPS + (
            log_odds_of_one + _MAP_STEPS / 2 + 0.5
        ).clip(0, _MAP_STEPS - 1).astype(np.intp)
        return (
            log_odds,
            gates,
            apm_indices,
            signs,
            np.dstack([weighted_log_odds, signs * self.corrections.take(apm_indices)]),
        )


def compute_code_lengths(
    texts: pa.Array, counts: np.ndarray, mixer: Mixer, rate: float = ADAPTATION_RATE
) -> np.ndarray:
    """Return the code length of each text in bits, including its end-of-text marker.

    Each text's gains start at 1 and take a gradient step after each block is scored. Predictions never depend
    on later bits or on other texts in the batch.
    """
    ngrams, sizes = extract_ngrams(texts)
    block_counts = -(-sizes // BLOCK_BYTES)
    text_indices = np.repeat(np.arange(len(sizes)), block_counts)
    block_offsets = np.append(
        sizes_to_offsets(sizes)[text_indices]
        + positions_within_runs(block_counts) * BLOCK_BYTES,
        len(ngrams),
    )
    gains = np.ones((len(sizes), ORDERS + 1), np.float32)
    nats = np.zeros(len(sizes))
    for text_index, inputs in zip(
        text_indices.tolist(), _iter_block_inputs(ngrams, block_offsets, counts, mixer)
    ):
        error_odds = np.exp(np.minimum(inputs @ -gains[text_index], 60))
        normalizer = error_odds + 1
        nats[text_index] += np.log(normalizer).sum()
        gains[text_index] += (error_odds / normalizer) @ inputs * (rate / len(inputs))
    return nats / np.log(2)


def _iter_block_inputs(
    ngrams: np.ndarray, block_offsets: np.ndarray, counts: np.ndarray, mixer: Mixer
) -> Iterator[np.ndarray]:
    """Yield the per-bit inputs of each block, recursively halving any window too large to hold in memory."""
    if block_offsets[-1] - block_offsets[0] <= _MAX_WINDOW_BYTES:
        encoded = pa.array(
            ngrams[block_offsets[0] : block_offsets[-1]]
        ).dictionary_encode()
        if len(encoded.dictionary) <= _MAX_WINDOW_GRAMS:
            inputs = mixer.inputs(counts, encoded.dictionary.to_numpy())
            for block in np.split(
                encoded.indices.to_numpy(), block_offsets[1:-1] - block_offsets[0]
            ):
                yield inputs.take(block, axis=0).reshape(-1, ORDERS + 1)
            return
        del encoded
    middle = len(block_offsets) // 2
    yield from _iter_block_inputs(ngrams, block_offsets[: middle + 1], counts, mixer)
    yield from _iter_block_inputs(ngrams, block_offsets[middle:], counts, mixer)

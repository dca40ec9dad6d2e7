"""Vectorized per-batch computations for context mixing (Mahoney, 2005).

A *gram* is a byte n-gram packed into one integer: a target byte in the lowest bits, preceded by its
context. The prediction for a byte depends only on its gram, so duplicate grams are evaluated once.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SHIFTS = np.arange(7, -1, -1)

# Number of byte values that share a bit prefix, for prefix lengths 0 to 8.
PREFIX_SPANS = 256 >> np.arange(9)

# Additive smoothing for both counts of a predictor, so that its probability is never 0 or 1.
PRIOR_COUNT = np.float32(0.3)

# Number of confidence levels per predictor; the summed levels select the mixer's weights.
LEVELS = 4

# The refiner has one cell per partial byte and rounded mixed log-odds, clipped to this magnitude.
MAX_LOG_ODDS = 12

MIXER_RATE, REFINER_RATE = 0.06, 0.03
STEP_GRAMS = 256


def hash64(values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each unsigned value."""
    values = values * HASH_MULTIPLIER
    return (values ^ (values >> np.uint64(32))) * HASH_MULTIPLIER


def bits_and_nodes(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each target byte's bits, most significant first, and the bit prefix before each."""
    with_sentinel = (grams[:, None] & 255) | 256
    return (with_sentinel >> SHIFTS) & 1, with_sentinel >> (SHIFTS + 1)


def gram_keys(grams: np.ndarray, orders: Sequence[int]) -> np.ndarray:
    """Pack a key per order and gram: the order, ``order`` context bytes and the target byte."""
    return np.array(
        [grams & ((1 << 8 * (order + 1)) - 1) | (order << 56) for order in orders]
    )


def prefix_counts(
    keys: np.ndarray, occurrences: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Count how often each query key's context is followed by the first 0 to 8 bits of its byte.

    ``keys`` must be sorted and include all counted keys that share a context with a query key.
    """
    cumulative_counts = np.concatenate([[0], occurrences.cumsum()])
    start_keys = query_keys & -PREFIX_SPANS[:, None]
    end_indices = keys.searchsorted(start_keys + PREFIX_SPANS[:, None])
    return (
        cumulative_counts[end_indices]
        - cumulative_counts[keys.searchsorted(start_keys)]
    ).T


class PrefixCounters(NamedTuple):
    """Sorted gram ``keys`` and the prefix counts for each key (``seen``)."""

    keys: np.ndarray
    seen: np.ndarray


class BitPredictions(NamedTuple):
    """Per-bit predictor outputs: ``log_odds``, and the ``gates`` that select the mixer weights."""

    bits: np.ndarray
    nodes: np.ndarray
    log_odds: np.ndarray
    gates: np.ndarray


def predict_bits(
    counters: PrefixCounters,
    orders: Sequence[int],
    grams: np.ndarray,
    leave_out: bool = False,
) -> BitPredictions:
    """Predict each bit at every context order. ``counters`` must contain the grams' keys.

    ``leave_out`` excludes the target bit from the counts (leave-one-out), so that training text
    behaves like unseen text and the mixer does not overfit to contexts that occur only there.
    """
    bits, nodes = bits_and_nodes(grams)
    counts = counters.seen[counters.keys.searchsorted(gram_keys(grams, orders))]
    ones = np.where(bits, counts[..., 1:], counts[..., :-1] - counts[..., 1:])
    zeros = counts[..., :-1] - ones
    if leave_out:
        zeros, ones = zeros - (1 - bits), ones - bits
    levels = np.minimum(
        np.log2(2 + 2 * (zeros + ones)).astype(np.int64) // 2, LEVELS - 1
    )
    log_odds = np.log((ones + PRIOR_COUNT) / (zeros + PRIOR_COUNT))
    return BitPredictions(bits, nodes, log_odds, levels.sum(axis=0) * 8 + SHIFTS)


class Mixer:
    """A gated logistic mixer with an adaptive map that refines its output.

    ``parameters`` is a flat vector; ``weights`` and ``corrections`` are views into it.
    """

    def __init__(self, n_orders: int, parameters: np.ndarray | None = None):
        n_weights = n_orders * ((LEVELS - 1) * n_orders + 1) * 8
        if parameters is None:
            parameters = np.zeros(n_weights + 256 * (2 * MAX_LOG_ODDS + 1))
            parameters[:n_weights] = 1 / n_orders
        self.parameters = parameters
        self.weights = parameters[:n_weights].reshape(n_orders, -1)
        self.corrections = parameters[n_weights:]

    def cost(self, predictions: BitPredictions) -> np.ndarray:
        """Return the code length in bits of each gram's target byte."""
        mixed, cells = self._mix(predictions)
        negative_margin = (1 - 2 * predictions.bits) * (mixed + self.corrections[cells])
        return np.log2(1 + np.exp(negative_margin)).sum(axis=1)

    def learn(
        self,
        predictions: BitPredictions,
        occurrences: np.ndarray,
        grad_sq_sum: np.ndarray,
    ) -> None:
        """Take one AdaGrad step on a batch, accumulating squared gradients in ``grad_sq_sum``."""
        mixed, cells = self._mix(predictions)

        def compute_error(log_odds: np.ndarray) -> np.ndarray:
            return (predictions.bits - 1 / (1 + np.exp(-log_odds))) * occurrences[
                :, None
            ]

        gates = predictions.gates.ravel()
        n_gates = self.weights.shape[1]
        grad_parts = [
            np.bincount(gates, x.ravel(), n_gates)
            for x in compute_error(mixed) * predictions.log_odds
        ]
        residual = compute_error(mixed + self.corrections[cells])
        grad_parts.append(
            np.bincount(cells.ravel(), residual.ravel(), len(self.corrections))
        )
        gradient = np.concatenate(grad_parts)
        grad_sq_sum += gradient**2
        step = gradient / np.sqrt(grad_sq_sum + 1)
        self.weights += MIXER_RATE * step[: self.weights.size].reshape(
            self.weights.shape
        )
        self.corrections += REFINER_RATE * step[self.weights.size :]

    def _mix(self, predictions: BitPredictions) -> tuple[np.ndarray, np.ndarray]:
        mixed = (
            self.weights.take(predictions.gates, axis=1) * predictions.log_odds
        ).sum(axis=0)
        bins = (
            np.rint(mixed.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS)).astype(np.int64)
            + MAX_LOG_ODDS
        )
        return mixed, predictions.nodes * (2 * MAX_LOG_ODDS + 1) + bins

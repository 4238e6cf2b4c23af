"""PAQ-style context mixing model that predicts text bit by bit.

An event is a target byte and its preceding context, packed into 64 bits with the target as the most
significant byte. For each of its eight bits, six predictors look up their context's bit counts in a
hash table. A mixer combines their logits using a weight set selected by a gate, and an adaptive
probability map (APM) refines the result. See Mahoney, "Adaptive weighing of context models for
lossless data compression" (2005).
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from backpay.llm.batches import (
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
    texts_to_bytes,
)

# Context order in bytes -> address bits of its table. These contexts are few and shared by all tasks.
SHORT_ORDERS = {0: 8, 1: 16, 2: 19, 3: 21}
SHORT_SLOTS = sum(1 << bits for bits in SHORT_ORDERS.values())
# These contexts are truncated at the space before the current word, and their cardinality grows with the corpus.
# Prediction from whole preceding words is handled by ``word_guesses``.
LONG_ORDERS = (5, 7)
# Number of leading bytes in a text fragment that serve only as context and are not predicted.
LEAD_BYTES = max(SHORT_ORDERS)

_HISTORY_BYTES = max(LONG_ORDERS)
_N_INPUTS = len(SHORT_ORDERS) + len(LONG_ORDERS) + 1
_PSEUDO_COUNT = 0.1
_CONFIDENCE_STEPS = (1, 2, 4, 16, 64)
# A gate encodes the available context length and the bucketed counts of the three longest contexts.
_GATE_SHAPE = len(LONG_ORDERS) + 1, *[len(_CONFIDENCE_STEPS) + 1] * 3
_KNOTS = np.arange(-12, 13)
_PRIOR_CURVATURE = 20.0
_MAX_STEP = 0.25
_MIN_UPDATES, _EVENTS_PER_UPDATE = 64, 2_048


def trailing_bytes(
    data: np.ndarray, positions: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Pack the ``sizes`` bytes (at most eight) ending at each position into 64 bits, last byte most significant."""
    windows = np.ndarray(len(data) + 1, "<i8", np.pad(data, (8, 0)), strides=(1,))
    return windows[positions + 1] & (-1 << 64 - 8 * sizes)


def byte_events(fragments: pa.Array) -> Ragged:
    """Build one event per byte of each fragment after its first ``LEAD_BYTES``, which must include a space."""
    fragment_bytes = texts_to_bytes(fragments)
    data = fragment_bytes.values
    sizes = np.maximum(fragment_bytes.sizes - LEAD_BYTES, 0)
    positions = concat_ranges(fragment_bytes.offsets[:-1] + LEAD_BYTES, sizes)
    last_space = np.maximum.accumulate(
        np.arange(len(data), dtype=np.int32) * (data == ord(" "))
    )
    context_lengths = (positions - last_space[positions - 1]).clip(
        LEAD_BYTES, _HISTORY_BYTES
    )
    return Ragged(
        trailing_bytes(data, positions, context_lengths + 1), sizes_to_offsets(sizes)
    )


def _bits(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree node (a leading 1, then the byte's preceding bits) and the value of each bit of each event."""
    byte = (events[:, None] >> 56) & 255 | 256
    return byte >> np.arange(8, 0, -1), (byte >> np.arange(7, -1, -1)) & 1


def _contexts(events: np.ndarray, order: int) -> np.ndarray:
    return (events >> 8 * (_HISTORY_BYTES - order)) & ((1 << 8 * order) - 1)


def long_contexts(events: np.ndarray) -> np.ndarray:
    """Return the context bytes shared by all long contexts of each event."""
    return _contexts(events, min(LONG_ORDERS))


def _short_slots(events: np.ndarray, nodes: np.ndarray) -> Iterator[np.ndarray]:
    table_offset = 0
    for order, address_bits in SHORT_ORDERS.items():
        keys = _contexts(events, order)[:, None] << 8 | nodes
        if 8 * (order + 1) > address_bits:
            keys = (splitmix64(keys) >> np.uint64(64 - address_bits)).view(np.int64)
        yield table_offset + keys
        table_offset += 1 << address_bits


def short_counter_updates(
    events: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the short-context counters to update, indexed as ``2 * slot + bit``, and their increments."""
    nodes, bits = _bits(events)
    counters = np.hstack([2 * slots + bits for slots in _short_slots(events, nodes)])
    codes, unique_counters = pd.factorize(counters.ravel())
    return unique_counters, np.bincount(
        codes, np.repeat(counts, counters.shape[1])
    ).astype(np.int64)


class Evidence(NamedTuple):
    """Mixer features per event and bit: predictor logits, gate index, preceding bits, and target bit."""

    inputs: np.ndarray
    gates: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray

    def take(self, indices: np.ndarray) -> "Evidence":
        """Select the events at the given indices."""
        return Evidence(*(array.take(indices, axis=-2) for array in self))


def gather_evidence(
    events: np.ndarray, counts: np.ndarray, short_counts: np.ndarray, unseen: bool
) -> Evidence:
    """Compute mixer features for distinct events that occur ``counts`` times in the training text.

    All events that share their last ``min(LONG_ORDERS)`` bytes of context must be passed together.
    ``short_counts`` holds the zero and one counts of every short-context slot. With ``unseen``, each
    event's own occurrence is excluded (leave-one-out), so that the mixer generalizes to new text.
    """
    nodes, bits = _bits(events)

    def iter_bit_counts() -> Iterator[np.ndarray]:
        for slots in _short_slots(events, nodes):
            yield short_counts.take(slots, axis=0)
        for order in LONG_ORDERS:
            slots, keys = pd.factorize(
                (_contexts(events, order)[:, None] << 8 | nodes).ravel()
            )
            table = np.bincount(
                2 * slots + bits.ravel(), np.repeat(counts, 8), 2 * len(keys)
            )
            yield table.astype(np.float32).reshape(-1, 2).take(
                slots.reshape(bits.shape), axis=0
            )

    held_out_ones = bits.astype(np.float32) * unseen
    held_out_zeros = (1 - held_out_ones) * unseen
    inputs = np.ones((_N_INPUTS, *bits.shape), np.float32)
    length_bucket = sum(_contexts(events, order) & 0xFFFF != 0 for order in LONG_ORDERS)
    gates = np.repeat(length_bucket[:, None], 8, axis=1)
    for index, bit_counts in enumerate(iter_bit_counts()):
        zeros = bit_counts[..., 0] - held_out_zeros
        ones = bit_counts[..., 1] - held_out_ones
        inputs[index] = np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT))
        if index >= len(SHORT_ORDERS) - 1:
            total = zeros + ones
            confidence = sum(
                (total >= threshold).view(np.int8) for threshold in _CONFIDENCE_STEPS
            )
            gates = gates * _GATE_SHAPE[-1] + confidence
    return Evidence(inputs, gates, nodes, bits)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits.clip(-30, 30)))


class Mixer:
    """A gated logistic mixer followed by an adaptive probability map.

    Both are trained online, with one Newton step per mini-batch. Unlike a fixed learning rate, this
    handles events weighted by millions of occurrences. The accumulated Hessian also gives the
    precision of each weight, which is used to merge mixers trained in different tasks.
    """

    def __init__(
        self, n_gates: int = math.prod(_GATE_SHAPE), n_inputs: int = _N_INPUTS
    ):
        self.weights = np.zeros((n_gates, n_inputs))
        self.weights[:, :-1] = 1 / (n_inputs - 1)
        self.corrections = np.zeros(256 * len(_KNOTS))
        self._curvature = np.zeros((n_gates, n_inputs, n_inputs))
        self._correction_curvature = np.zeros_like(self.corrections)

    def copy(self) -> "Mixer":
        """Return a mixer with the same weights and corrections, and its accumulated Hessians reset to zero."""
        clone = Mixer(*self.weights.shape)
        clone.weights, clone.corrections = self.weights.copy(), self.corrections.copy()
        return clone

    def bits(self, evidence: Evidence) -> np.ndarray:
        """Return the code length of each event in bits."""
        refined_logits, _ = self._refine(self._mix(evidence), evidence.nodes)
        return -np.log2(_sigmoid(refined_logits * (2 * evidence.bits - 1))).sum(axis=1)

    def learn(
        self, contexts: np.ndarray, counts: np.ndarray, evidence: Evidence
    ) -> None:
        """Train for one epoch, in a pseudorandom order that keeps events with the same context together."""
        order = np.argsort(splitmix64(contexts), kind="stable")
        n_updates = min(len(order), max(_MIN_UPDATES, len(order) // _EVENTS_PER_UPDATE))
        for batch_indices in np.array_split(order, n_updates):
            self._update(evidence.take(batch_indices), counts[batch_indices, None])

    def summary(self) -> np.ndarray:
        """Return the Hessians and precision-weighted parameters as a flat array that can be summed across mixers."""
        scaled_weights = np.einsum("gij,gj->gi", self._curvature, self.weights)
        scaled_corrections = self._correction_curvature * self.corrections
        parts = (
            self._curvature,
            scaled_weights,
            self._correction_curvature,
            scaled_corrections,
        )
        return np.concatenate([part.ravel() for part in parts])

    def adopt(self, summed_stats: np.ndarray) -> None:
        """Set the parameters to the regularized, precision-weighted average given by summed mixer summaries."""
        split_points = np.cumsum(
            [self._curvature.size, self.weights.size, self.corrections.size]
        )
        hessian, scaled_weights, correction_hessian, scaled_corrections = np.split(
            summed_stats, split_points
        )
        scaled_weights = (
            scaled_weights.reshape(self.weights.shape) + _PRIOR_CURVATURE * self.weights
        )
        self.weights = self._solve(
            hessian.reshape(self._curvature.shape), scaled_weights
        )
        self.corrections = scaled_corrections / (correction_hessian + _PRIOR_CURVATURE)

    @staticmethod
    def _solve(hessian: np.ndarray, rhs: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            hessian + _PRIOR_CURVATURE * np.eye(rhs.shape[-1]), rhs[..., None]
        )[..., 0]

    def _mix(self, evidence: Evidence) -> np.ndarray:
        pairs = zip(self.weights.T, evidence.inputs)
        return sum(weights.take(evidence.gates) * inputs for weights, inputs in pairs)

    def _refine(self, logits: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, list]:
        """Return the APM-corrected logits, and the indices and interpolation weights of the two nearest knots."""
        position = (logits - _KNOTS[0]).clip(0, len(_KNOTS) - 1.001)
        knot = position.astype(np.int64)
        cell = nodes * len(_KNOTS) + knot
        neighbors = [(cell, knot + 1 - position), (cell + 1, position - knot)]
        return (
            logits
            + sum(self.corrections[cells] * weights for cells, weights in neighbors),
            neighbors,
        )

    def _update(self, evidence: Evidence, counts: np.ndarray) -> None:
        def compute_derivatives(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            prob = _sigmoid(logits)
            return counts * (evidence.bits - prob), counts * prob * (1 - prob)

        mixed_logits = self._mix(evidence)
        refined_logits, neighbors = self._refine(mixed_logits, evidence.nodes)
        error, hessian = compute_derivatives(refined_logits)
        gradient = np.zeros_like(self.corrections)
        for cells, weights in neighbors:
            gradient += np.bincount(
                cells.ravel(), (weights * error).ravel(), len(gradient)
            )
            self._correction_curvature += np.bincount(
                cells.ravel(), (weights * hessian).ravel(), len(gradient)
            )
        correction_steps = gradient / (self._correction_curvature + _PRIOR_CURVATURE)
        self.corrections += correction_steps.clip(-_MAX_STEP, _MAX_STEP)

        gate_order = np.argsort(
            evidence.gates.astype(np.int16), axis=None, kind="stable"
        )
        gates, error, hessian = (
            arr.take(gate_order)
            for arr in (evidence.gates, *compute_derivatives(mixed_logits))
        )
        inputs = (
            evidence.inputs.reshape(len(evidence.inputs), -1)
            .take(gate_order, axis=1)
            .astype(np.float64)
        )
        offsets = run_offsets(gates)
        active_gates = gates[offsets[:-1]]
        for gate, gate_slice in zip(active_gates, map(slice, offsets, offsets[1:])):
            self._curvature[gate] += (
                inputs[:, gate_slice] * hessian[gate_slice]
            ) @ inputs[:, gate_slice].T
        steps = self._solve(
            self._curvature[active_gates],
            np.add.reduceat(inputs * error, offsets[:-1], axis=1).T,
        )
        self.weights[active_gates] += steps / np.maximum(
            1, np.linalg.norm(steps, axis=1, keepdims=True) / _MAX_STEP
        )

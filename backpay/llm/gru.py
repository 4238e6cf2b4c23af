"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a window.

Gates use hard sigmoid and candidates use softsign, which NumPy computes ten times faster than sigmoid
and tanh. Windows are the columns of an array of byte values, padded with ``PAD``, and are processed
as a batch one time step at a time. See Kocmi and Bojar, "LanideNN" (EACL 2017).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PAD = 256
_GATE_SLOPE = 0.25
_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTION_SLICES = (slice(None), slice(None, None, -1))


class Weights(NamedTuple):
    """Model parameters. The first axis is the direction; the size-3 axis is update gate, reset gate, candidate."""

    of_byte: np.ndarray
    of_state: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


def init_weights(n_classes: int, hidden_size: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights. Padding forces the update gate to zero, so it never changes the hidden state."""

    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    w_input = sample_normal(0.1, 2, 3, PAD + 1, hidden_size)
    w_input[:, _UPDATE] -= 1
    w_input[:, _UPDATE, PAD] = -1e4
    scale = hidden_size**-0.5
    w_hidden = sample_normal(scale, 2, 3, hidden_size, hidden_size)
    w_output = sample_normal(scale, 2, n_classes, hidden_size)
    return Weights(w_input, w_hidden, w_output, np.zeros((n_classes, 1), np.float32))


def _forward_pass(
    weights: Weights, direction: int, windows: np.ndarray
) -> Iterator[_Step]:
    w_input = weights.of_byte[direction]
    w_hidden = weights.of_state[direction]
    state = np.zeros((windows.shape[1], w_hidden.shape[-1]), w_hidden.dtype)
    for byte_ids in windows[_DIRECTION_SLICES[direction]]:
        input_proj = w_input.take(byte_ids, axis=1)
        hidden_proj = state @ w_hidden
        gates = input_proj[:_CANDIDATE]
        candidate = input_proj[_CANDIDATE]
        gates += hidden_proj[:_CANDIDATE]
        gates *= _GATE_SLOPE
        gates += 0.5
        gates.clip(0, 1, out=gates)
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        candidate /= 1 + np.abs(candidate)
        previous_state = state
        state = state + gates[_UPDATE] * (candidate - state)
        yield _Step(previous_state, gates, hidden_proj[_CANDIDATE], candidate, state)


def _classify(
    weights: Weights, windows: np.ndarray, steps_by_direction: list
) -> np.ndarray:
    scores = np.tile(weights.class_bias, (len(windows), 1, windows.shape[1]))
    for w_output, order, steps in zip(
        weights.to_class, _DIRECTION_SLICES, steps_by_direction
    ):
        for position_scores, step in zip(scores[order], steps):
            position_scores += w_output @ step.after.T
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= (windows != PAD)[:, None] / scores.sum(axis=1, keepdims=True)
    return scores


def predict_position_probs(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return probabilities with shape (position, class, window). Padded positions are all zero."""
    return _classify(
        weights,
        windows,
        [_forward_pass(weights, direction, windows) for direction in (0, 1)],
    )


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean per-byte cross-entropy using backpropagation through time."""
    steps_by_direction = [
        list(_forward_pass(weights, direction, windows)) for direction in (0, 1)
    ]
    valid_mask = windows != PAD
    d_logits = _classify(weights, windows, steps_by_direction)
    d_logits[:, labels, np.arange(len(labels))] -= valid_mask
    d_logits /= valid_mask.sum()

    grads = Weights(*map(np.zeros_like, weights))
    grads.class_bias[:, 0] = d_logits.sum(axis=(0, 2))
    for direction, (order, steps) in enumerate(
        zip(_DIRECTION_SLICES, steps_by_direction)
    ):
        w_hidden_t = weights.of_state[direction].transpose(0, 2, 1)
        d_state = np.zeros_like(steps[0].after)
        d_inputs = []
        for d_step_logits, step in zip(d_logits[order][::-1], reversed(steps)):
            grads.to_class[direction] += d_step_logits @ step.after
            d_state += d_step_logits.T @ weights.to_class[direction]
            d_candidate = (
                d_state * step.gates[_UPDATE] * np.square(1 - np.abs(step.candidate))
            )
            d_update = d_state * (step.candidate - step.before)
            d_input = np.stack([d_update, d_candidate * step.recalled, d_candidate])
            d_input[:_CANDIDATE] *= (step.gates > 0) & (step.gates < 1)
            d_input[:_CANDIDATE] *= _GATE_SLOPE
            d_inputs.append(d_input)
            d_hidden_proj = d_input.copy()
            d_hidden_proj[_CANDIDATE] *= step.gates[_RESET]
            grads.of_state[direction] += step.before.T @ d_hidden_proj
            d_state = d_state * (1 - step.gates[_UPDATE]) + (
                d_hidden_proj @ w_hidden_t
            ).sum(axis=0)
        one_hot = (
            windows[order][::-1].ravel()
            == np.arange(PAD + 1, dtype=windows.dtype)[:, None]
        )
        grads.of_byte[direction] = one_hot.astype(d_logits.dtype) @ np.concatenate(
            d_inputs, axis=1
        )
    return grads


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    batch_size: int = 64,
    learning_rate: float = 0.04,
    seed: int = 0,
) -> Weights:
    """Train the network with Adam, using each window's label as the target for all of its bytes."""
    rng = np.random.default_rng(seed)
    weights = init_weights(labels.max() + 1, hidden_size, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=batch_size)
        grads = compute_gradients(
            weights, windows[:, batch_indices], labels[batch_indices]
        )
        clip_divisor = max(
            1.0, float(np.sqrt(sum(np.square(grad).sum() for grad in grads)))
        )
        current_lr = learning_rate * min(1, 2 * (steps + 1 - step) / steps)
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (grad / clip_divisor - m)
            v += 0.01 * (np.square(grad / clip_divisor) - v)
            param -= (
                current_lr
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
            )
    return weights

"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a window.

Gates and candidate states use the softsign activation, which NumPy computes four times faster than
tanh. Windows are the columns of a matrix, padded with ``PADDING``. The input weights for padding
stay zero, so the backward direction reaches the last real byte with a zero hidden state.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PADDING = 256
NUM_SYMBOLS = 257
GATES = UPDATE, RESET, CANDIDATE = range(3)
NUM_DIRECTIONS = 2
MAX_GRADIENT_NORM = 1.0


class Network(NamedTuple):
    """The network weights, or arrays of the same shapes such as their gradients."""

    inputs: np.ndarray  # gate x (direction, symbol) x unit
    recurrent: np.ndarray  # gate x direction x unit x unit
    output: np.ndarray  # direction x label x unit
    bias: np.ndarray  # label x 1


def init_network(num_units: int, num_labels: int, rng: np.random.Generator) -> Network:
    """Randomly initialise a network with ``num_units`` hidden units per direction."""
    inputs = rng.normal(0, 0.3, (len(GATES), NUM_DIRECTIONS * NUM_SYMBOLS, num_units))
    inputs[:, PADDING::NUM_SYMBOLS] = 0
    recurrent = rng.normal(
        0, 0.5 * num_units**-0.5, (len(GATES), NUM_DIRECTIONS, num_units, num_units)
    )
    output = rng.normal(0, num_units**-0.5, (NUM_DIRECTIONS, num_labels, num_units))
    weights = inputs, recurrent, output, np.zeros((num_labels, 1))
    return Network(*(values.astype(np.float32) for values in weights))


def probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return label probabilities (position x label x window), with zeros at padded positions.

    ``windows`` holds the input symbols as position x window.
    """
    return _predict_positions(
        network,
        _compute_hidden_states(network, _bidirectional_inputs(windows)),
        windows,
    )


def compute_gradient(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute the gradient of mean per-position cross-entropy by backpropagation through time."""
    symbols, tape = _bidirectional_inputs(windows), []
    states = _compute_hidden_states(network, symbols, tape)
    valid_mask = windows != PADDING
    d_logits = _predict_positions(network, states, windows)
    d_logits[:, labels, np.arange(len(labels))] -= valid_mask
    d_logits /= int(valid_mask.sum())
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_states = d_direction_logits.swapaxes(2, 3) @ network.output

    d_inputs = np.empty((len(windows), len(GATES), *states.shape[1:]), states.dtype)
    d_recurrent = np.zeros_like(network.recurrent)
    d_state = 0
    for step, (gates, recurrent_candidate, candidate) in reversed(
        list(enumerate(tape))
    ):
        d_state = d_state + d_states[step]
        prev_state = states[step]
        d_preactivations = d_inputs[step]
        d_preactivations[CANDIDATE] = (
            d_state * gates[UPDATE] * np.square(1 - np.abs(candidate))
        )
        d_preactivations[UPDATE] = d_state * (candidate - prev_state)
        d_preactivations[RESET] = d_preactivations[CANDIDATE] * recurrent_candidate
        d_preactivations[:CANDIDATE] *= 2 * np.square(0.5 - np.abs(gates - 0.5))
        d_recurrent_terms = d_preactivations.copy()
        d_recurrent_terms[CANDIDATE] *= gates[RESET]
        d_recurrent += prev_state.swapaxes(1, 2) @ d_recurrent_terms
        d_state_via_gates = (d_recurrent_terms @ network.recurrent.swapaxes(2, 3)).sum(
            axis=0
        )
        d_state = d_state * (1 - gates[UPDATE]) + d_state_via_gates

    num_rows, num_units = network.inputs.shape[1:]
    flat_indices = (symbols[..., None] * num_units + np.arange(num_units)).ravel()
    gate_grads = [
        np.bincount(flat_indices, d_inputs[:, gate].ravel(), num_rows * num_units)
        for gate in GATES
    ]
    d_input_weights = np.reshape(gate_grads, network.inputs.shape).astype(states.dtype)
    d_input_weights[:, PADDING::NUM_SYMBOLS] = 0
    d_output = (d_direction_logits @ states[1:]).sum(axis=0)
    return Network(
        d_input_weights, d_recurrent, d_output, d_logits.sum(axis=(0, 2))[:, None]
    )


def train(
    network: Network, batches: Iterable[tuple], learning_rates: Iterable[float]
) -> None:
    """Train in place using Adam with gradient clipping.

    Each step consumes one ``(windows, labels)`` batch and one learning rate.
    """
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
        grads = compute_gradient(network, *batch)
        norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        for weights, grad, (mean, mean_sq) in zip(network, grads, moments):
            grad *= MAX_GRADIENT_NORM / max(norm, MAX_GRADIENT_NORM)
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad**2 - mean_sq)
            weights -= (
                lr
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-7)
            )


def _bidirectional_inputs(windows: np.ndarray) -> np.ndarray:
    """Return input weight row indices (step x direction x window) in processing order."""
    return np.stack([windows, windows[::-1] + NUM_SYMBOLS], axis=1).astype(np.intp)


def _softsign(values: np.ndarray) -> np.ndarray:
    divisor = np.abs(values)
    divisor += 1
    values /= divisor
    return values


def _compute_hidden_states(
    network: Network, symbols: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return the initial zero state followed by the hidden state after each step.

    If given, ``tape`` records the activations needed for backpropagation.
    """
    num_steps, *batch_shape = symbols.shape
    states = np.empty(
        (num_steps + 1, *batch_shape, network.inputs.shape[2]), network.inputs.dtype
    )
    states[0] = 0
    for step_symbols, prev_state, state in zip(symbols, states, states[1:]):
        input_terms = network.inputs.take(step_symbols, axis=1)
        recurrent_terms = prev_state @ network.recurrent
        gates = input_terms[:CANDIDATE]
        candidate = input_terms[CANDIDATE]
        gates += recurrent_terms[:CANDIDATE]
        _softsign(gates)
        gates += 1
        gates *= 0.5
        candidate += gates[RESET] * recurrent_terms[CANDIDATE]
        np.subtract(_softsign(candidate), prev_state, out=state)
        state *= gates[UPDATE]
        state += prev_state
        if tape is not None:
            tape.append((gates, recurrent_terms[CANDIDATE], candidate))
    return states


def _predict_positions(
    network: Network, states: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    direction_logits = network.output @ states[1:].swapaxes(2, 3)
    logits = direction_logits[:, 0] + direction_logits[::-1, 1]
    logits += network.bias
    logits -= logits.max(axis=1, keepdims=True)
    probs = np.exp(logits, out=logits)
    probs *= (windows != PADDING)[:, None] / probs.sum(axis=1, keepdims=True)
    return probs

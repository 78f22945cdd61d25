"""A NumPy bidirectional LSTM for binary sequence labelling, trained with Adam.

Sequences are concatenated into one flat array. Each time step processes all still-active sequences together,
so no padding or truncation is needed.
"""

from collections.abc import Iterable, Iterator

import numpy as np

Weights = dict[str, np.ndarray]
Batch = tuple[np.ndarray, np.ndarray, np.ndarray]

DIRECTIONS = ("forward", "backward")


def init_weights(num_features: int, hidden_size: int, seed: int) -> Weights:
    rng = np.random.default_rng(seed)
    shapes = {"embed": (num_features, hidden_size), "output": (3 * hidden_size,)}
    shapes |= {
        f"{direction}_{part}": (hidden_size, 4 * hidden_size)
        for direction in DIRECTIONS
        for part in ("input", "state")
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    # Gate order is input, forget, output, candidate. A bias of 1 makes the forget gate retain state initially.
    weights |= {
        f"{direction}_bias": np.repeat([0.0, 1, 0, 0], hidden_size)
        for direction in DIRECTIONS
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _time_steps(offsets: np.ndarray, direction: str) -> Iterator[np.ndarray]:
    """Yield item indices per step, longest sequence first, so active sequences are a prefix of the previous step's."""
    order = np.argsort(-np.diff(offsets), kind="stable")
    lengths = np.diff(offsets)[order]
    starts, stride = (
        (offsets[order], 1) if direction == "forward" else (offsets[order + 1] - 1, -1)
    )
    for step, num_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    ):
        yield starts[:num_active] + stride * step


def _forward_pass(
    weights: Weights,
    direction: str,
    embedded: np.ndarray,
    offsets: np.ndarray,
    tape: list | None,
) -> np.ndarray:
    """Compute the hidden state for each item. If given, ``tape`` records the activations needed for backpropagation."""
    hidden_size = embedded.shape[1]
    inputs = embedded @ weights[f"{direction}_input"] + weights[f"{direction}_bias"]
    states = np.empty_like(embedded)
    state = cell = np.zeros((len(offsets) - 1, hidden_size), embedded.dtype)
    for indices in _time_steps(offsets, direction):
        prev_state = state[: len(indices)]
        prev_cell = cell[: len(indices)]
        preactivations = (
            (inputs[indices] + prev_state @ weights[f"{direction}_state"])
            .reshape(-1, 4, hidden_size)
            .swapaxes(0, 1)
        )
        gates = _sigmoid(preactivations[:3])
        candidate = np.tanh(preactivations[3])
        cell = gates[0] * candidate + gates[1] * prev_cell
        states[indices] = state = gates[2] * np.tanh(cell)
        if tape is not None:
            tape.append(
                (indices, prev_state, prev_cell, gates, candidate, np.tanh(cell))
            )
    return states


def _backward_pass(
    weights: Weights, direction: str, tape: list, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gate pre-activation gradients and the previous hidden state for each item."""
    hidden_size = d_states.shape[1]
    d_preactivations = np.empty((len(d_states), 4 * hidden_size), d_states.dtype)
    prev_states = np.empty_like(d_states)
    d_state_next, d_cell_next = np.zeros(
        (2, len(tape[0][0]), hidden_size), d_states.dtype
    )
    for indices, prev_state, prev_cell, gates, candidate, tanh_cell in reversed(tape):
        active = slice(len(indices))
        d_state = d_states[indices] + d_state_next[active]
        d_cell = d_state * gates[2] * (1 - tanh_cell**2) + d_cell_next[active]
        d_gates = (
            np.array([d_cell * candidate, d_cell * prev_cell, d_state * tanh_cell])
            * gates
            * (1 - gates)
        )
        d_preactivations[indices] = d_step = np.concatenate(
            [*d_gates, d_cell * gates[0] * (1 - candidate**2)], axis=1
        )
        prev_states[indices] = prev_state
        d_state_next[active] = d_step @ weights[f"{direction}_state"].T
        d_cell_next[active] = d_cell * gates[1]
    return d_preactivations, prev_states


def logits(weights: Weights, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the log odds of the positive class for each item."""
    embedded = np.tanh(features @ weights["embed"])
    states = [
        _forward_pass(weights, direction, embedded, offsets, None)
        for direction in DIRECTIONS
    ]
    return np.hstack([embedded, *states]) @ weights["output"]


def gradients(
    weights: Weights, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
    embedded = np.tanh(features @ weights["embed"])
    tapes: dict[str, list] = {direction: [] for direction in DIRECTIONS}
    hidden = np.hstack(
        [
            embedded,
            *[
                _forward_pass(weights, name, embedded, offsets, tape)
                for name, tape in tapes.items()
            ],
        ]
    )
    d_logits = (_sigmoid(hidden @ weights["output"]) - labels) / len(labels)
    d_embedded, *d_states = np.hsplit(np.outer(d_logits, weights["output"]), 3)
    grads = {"output": d_logits @ hidden}
    for (direction, tape), d_direction_states in zip(
        tapes.items(), d_states, strict=True
    ):
        d_preactivations, prev_states = _backward_pass(
            weights, direction, tape, d_direction_states
        )
        grads[f"{direction}_input"], grads[f"{direction}_state"] = (
            embedded.T @ d_preactivations,
            prev_states.T @ d_preactivations,
        )
        grads[f"{direction}_bias"] = d_preactivations.sum(axis=0)
        d_embedded = d_embedded + d_preactivations @ weights[f"{direction}_input"].T
    return grads | {"embed": features.T @ (d_embedded * (1 - embedded**2))}


def fit(
    weights: Weights, batches: Iterable[Batch], steps: int, learning_rate: float = 0.02
) -> Weights:
    """Return the weights after up to ``steps`` Adam updates, one per batch, with linear learning rate decay to zero."""
    weights, first_moments, second_moments = (
        dict(weights),
        dict.fromkeys(weights, 0.0),
        dict.fromkeys(weights, 0.0),
    )
    for step, batch in zip(range(1, steps + 1), batches, strict=False):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradients(weights, *batch).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            weights[name] = weights[name] - step_size * first_moments[name] / (
                np.sqrt(second_moments[name]) + 1e-7
            )
    return weights

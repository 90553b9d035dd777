"""A bidirectional LSTM in NumPy for binary sequence labelling.

Sequences are concatenated into one matrix. Each timestep processes only the sequences that are
still active, so no padding is needed and a very long sequence adds no cost to the others.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from gradewood.llm.words import lengths_to_offsets

Weights = dict[str, np.ndarray]

DIRECTIONS = ("forward", "backward")


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights. Gates are concatenated as input, forget, output and candidate."""
    weights = {"bias": np.zeros(1)}
    for direction in DIRECTIONS:
        weights[f"{direction} input"] = rng.normal(
            0, 0.1, (input_size, 4 * hidden_size)
        )
        weights[f"{direction} state"] = rng.normal(
            0, 0.1, (hidden_size, 4 * hidden_size)
        )
        weights[f"{direction} bias"] = np.zeros(4 * hidden_size)
        weights[f"{direction} output"] = rng.normal(0, 0.1, hidden_size)
    return {name: values.astype(np.float32) for name, values in weights.items()}


def compute_logits(
    weights: Weights, vectors: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the logit of each element, conditioned on its full sequence in both directions."""
    logits = np.repeat(weights["bias"], len(vectors))
    for direction in DIRECTIONS:
        for rows, state, _ in _iter_timesteps(weights, direction, vectors, lengths):
            logits[rows] += state @ weights[f"{direction} output"]
    return logits


def compute_gradients(
    weights: Weights, vectors: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
    activations = {
        direction: list(_iter_timesteps(weights, direction, vectors, lengths))
        for direction in DIRECTIONS
    }
    logits = np.repeat(weights["bias"], len(vectors))
    for direction, steps in activations.items():
        for rows, state, _ in steps:
            logits[rows] += state @ weights[f"{direction} output"]
    d_logits = (_sigmoid(logits) - labels) / len(labels)

    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    grads["bias"] += d_logits.sum()
    for direction, steps in activations.items():
        w_out = weights[f"{direction} output"]
        w_rec = weights[f"{direction} state"]
        d_state_next, d_cell_next = np.zeros(
            (2, len(lengths), len(w_out)), vectors.dtype
        )
        for (
            rows,
            state,
            (prev_state, prev_cell, i_gate, f_gate, o_gate, candidate, tanh_cell),
        ) in steps[::-1]:
            active = slice(len(rows))
            d_state = np.outer(d_logits[rows], w_out) + d_state_next[active]
            d_cell = d_state * o_gate * (1 - tanh_cell**2) + d_cell_next[active]
            d_gates = np.hstack(
                [
                    d_cell * candidate * i_gate * (1 - i_gate),
                    d_cell * prev_cell * f_gate * (1 - f_gate),
                    d_state * tanh_cell * o_gate * (1 - o_gate),
                    d_cell * i_gate * (1 - candidate**2),
                ]
            )
            d_state_next[active], d_cell_next[active] = (
                d_gates @ w_rec.T,
                d_cell * f_gate,
            )
            grads[f"{direction} output"] += d_logits[rows] @ state
            grads[f"{direction} state"] += prev_state.T @ d_gates
            grads[f"{direction} input"] += vectors[rows].T @ d_gates
            grads[f"{direction} bias"] += d_gates.sum(axis=0)
    return grads


def train(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    hidden_size: int,
    epochs: int,
    seed: int,
    batch_size: int = 32,
    lr: float = 0.02,
    weight_decay: float = 0.05,
) -> Weights:
    """Train on (vectors, labels) pairs with AdamW, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    weights = init_weights(examples[0][0].shape[1], hidden_size, rng)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2)
    )
    # Bucket by length, since a batch takes as many timesteps as its longest sequence.
    by_length = sorted(examples, key=lambda example: len(example[1]))
    batches = [
        by_length[i : i + batch_size] for i in range(0, len(by_length), batch_size)
    ]
    schedule = np.concatenate([rng.permutation(len(batches)) for _ in range(epochs)])
    for step, batch_idx in enumerate(schedule, 1):
        vectors, labels = zip(*batches[batch_idx])
        lengths = np.array([len(sequence) for sequence in labels])
        grads = compute_gradients(
            weights, np.vstack(vectors), lengths, np.concatenate(labels)
        )
        step_size = (
            lr
            * (1 - (step - 1) / len(schedule))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in grads.items():
            exp_avg[name] += 0.1 * (grad - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (grad**2 - exp_avg_sq[name])
            weights[name] *= 1 - step_size * weight_decay
            weights[name] -= (
                step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-5)
            )
    return weights


def _iter_timesteps(
    weights: Weights, direction: str, vectors: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, tuple]]:
    """Yield the row indices, hidden states and backprop cache of each timestep in one direction."""
    order = np.argsort(-lengths, kind="stable")
    offsets = lengths_to_offsets(lengths)
    lengths_desc = lengths[order]
    starts, stride = (
        (offsets[order], 1) if direction == "forward" else (offsets[order + 1] - 1, -1)
    )
    w_in, w_rec, bias = (
        weights[f"{direction} {name}"] for name in ("input", "state", "bias")
    )
    dim = len(w_rec)
    state, cell = np.zeros((2, len(lengths), dim), vectors.dtype)
    for step, n_active in enumerate(
        np.searchsorted(-lengths_desc, -np.arange(lengths_desc[0]))
    ):
        rows = starts[:n_active] + stride * step
        prev_state = state[:n_active]
        prev_cell = cell[:n_active]
        gates = vectors[rows] @ w_in + prev_state @ w_rec + bias
        i_gate, f_gate, o_gate = (
            _sigmoid(gates[:, :-dim]).reshape(n_active, 3, dim).swapaxes(0, 1)
        )
        candidate = np.tanh(gates[:, -dim:])
        cell = f_gate * prev_cell + i_gate * candidate
        tanh_cell = np.tanh(cell)
        state = o_gate * tanh_cell
        yield rows, state, (
            prev_state,
            prev_cell,
            i_gate,
            f_gate,
            o_gate,
            candidate,
            tanh_cell,
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)

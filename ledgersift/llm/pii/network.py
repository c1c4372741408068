"""A character-level BiLSTM-CRF (Huang, Xu and Yu, 2015) implemented in NumPy.

Arrays are time-major with the window (batch) axis last, so each gate is one contiguous block. The
network runs on every character of a corpus, so the gates use softsign at a fifth the cost of tanh.
"""

import string
from typing import NamedTuple, Self

import numpy as np

from ledgersift.llm.chains import forward_backward

# A character's input features are the classes it belongs to. The single letters are those in "at"
# and "dot". Non-ASCII characters are mapped to the last ASCII code.
_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.hexdigits,
    string.whitespace + "\0",
    string.punctuation,
    "\x7f",
    "@",
    ".",
    "-_/",
    "+",
    "([{<)]}>",
    "=:",
    "\"'",
    "a",
    "d",
    "o",
    "t",
)
_CHAR_FEATURES = np.array(
    [[chr(code) in char_class for code in range(128)] for char_class in _CHAR_CLASSES]
    + [[True] * 128],
    np.float32,
)


def encode_code_points(points: np.ndarray) -> np.ndarray:
    """Encode code points as input character ids; 0 is used for padding."""
    return np.minimum(points, 127).astype(np.uint8)


class Tagger(NamedTuple):
    """BiLSTM-CRF parameters. The first axis of ``gates`` and ``readout`` is the LSTM direction.

    ``gates`` maps the hidden state and the input to the input, forget and output gates and the
    cell candidate; ``readout`` and ``bias`` map both hidden states to an emission score per tag.
    """

    gates: np.ndarray
    readout: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def initial(cls, n_hidden: int, n_tags: int, rng: np.random.Generator) -> Self:
        """Initialize with random weights and a positive forget-gate bias."""
        gate_weights = rng.normal(
            0, 0.5, (2, 4 * n_hidden, n_hidden + len(_CHAR_FEATURES))
        )
        gate_weights[:, n_hidden : 2 * n_hidden, -1] += 2
        readout = rng.normal(0, 0.3, (2, n_tags, n_hidden))
        params = (gate_weights, readout, np.zeros((n_tags, 1)), 2 * np.eye(n_tags) - 2)
        return cls(*(param.astype(np.float32) for param in params))

    def scores(self, char_ids: np.ndarray) -> np.ndarray:
        """Compute emission scores of shape (time, tag, window) from ``char_ids`` (time, window)."""
        scores = np.tile(self.bias, (len(char_ids), 1, char_ids.shape[1]))
        features = _CHAR_FEATURES.astype(self.gates.dtype)
        n_hidden = self.readout.shape[-1]
        for gate_weights, readout, direction in zip(
            self.gates, self.readout, (1, -1), strict=True
        ):
            inputs = np.zeros(
                (gate_weights.shape[1], char_ids.shape[1]), gate_weights.dtype
            )
            cell = np.zeros_like(inputs[:n_hidden])
            for step_ids, step_scores in zip(
                char_ids[::direction], scores[::direction], strict=True
            ):
                features.take(step_ids, axis=1, out=inputs[n_hidden:], mode="clip")
                _, cell, _, inputs[:n_hidden] = _lstm_step(gate_weights, inputs, cell)
                step_scores += readout @ inputs[:n_hidden]
        return scores

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """Viterbi-decode each window, returning tags of shape (time, window)."""
        path_scores = scores.copy()
        for step in range(1, len(path_scores)):
            path_scores[step] += (
                path_scores[step - 1][:, None] + self.transitions[:, :, None]
            ).max(axis=0)
        tags = np.empty((len(path_scores), path_scores.shape[2]), np.int8)
        next_transition = 0
        for step in reversed(range(len(path_scores))):
            tags[step] = step_tags = (path_scores[step] + next_transition).argmax(
                axis=0
            )
            next_transition = self.transitions.take(step_tags, axis=1)
        return tags

    def loss_and_gradient(
        self, char_ids: np.ndarray, tags: np.ndarray
    ) -> tuple[float, Self]:
        """Return the negative log-likelihood of ``tags`` and its gradient, computed by BPTT."""
        (n_steps, n_windows), n_hidden = char_ids.shape, self.readout.shape[-1]
        inputs = np.zeros(
            (n_steps + 1, 2, self.gates.shape[2], n_windows), self.gates.dtype
        )
        inputs[:-1, :, n_hidden:] = _stack_bidirectional(
            _CHAR_FEATURES[:, char_ids].swapaxes(0, 1)
        )
        cell = np.zeros_like(inputs[0, :, :n_hidden])
        cache = []
        for step in range(n_steps):
            activations, new_cell, cell_activation, hidden = _lstm_step(
                self.gates, inputs[step], cell
            )
            cache.append((activations, cell, cell_activation))
            inputs[step + 1, :, :n_hidden], cell = hidden, new_cell

        hidden = inputs[1:, :, :n_hidden]
        direction_scores = self.readout @ hidden
        scores = direction_scores[:, 0] + direction_scores[::-1, 1] + self.bias
        loss, d_scores, d_transitions = _crf_loss(scores, self.transitions, tags)
        d_direction_scores = _stack_bidirectional(d_scores)
        d_outputs = self.readout.mT @ d_direction_scores

        d_gate_weights = np.zeros_like(self.gates)
        d_hidden = 0
        d_cell = 0
        for step in reversed(range(n_steps)):
            activations, prev_cell, cell_activation = cache[step]
            input_gate, forget_gate, output_gate, candidate = _split_gates(activations)
            d_hidden = d_hidden + d_outputs[step]
            d_cell = d_cell + d_hidden * output_gate * (1 - abs(cell_activation)) ** 2
            gate_grads = [
                d_cell * candidate,
                d_cell * prev_cell,
                d_hidden * cell_activation,
            ]
            d_gates = np.concatenate([*gate_grads, d_cell * input_gate], axis=1)
            d_gates[:, :-n_hidden] *= (
                2 * (0.5 - abs(activations[:, :-n_hidden] - 0.5)) ** 2
            )
            d_gates[:, -n_hidden:] *= (1 - abs(candidate)) ** 2
            d_gate_weights += d_gates @ inputs[step].mT
            d_hidden = self.gates[:, :, :n_hidden].mT @ d_gates
            d_cell = d_cell * forget_gate

        d_readout = (d_direction_scores @ hidden.mT).sum(axis=0)
        d_bias = d_scores.sum(axis=(0, 2))[:, None]
        return loss, type(self)(d_gate_weights, d_readout, d_bias, d_transitions)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _split_gates(activations: np.ndarray) -> list[np.ndarray]:
    n_hidden = activations.shape[-2] // 4
    return [
        activations[..., start : start + n_hidden, :]
        for start in range(0, 4 * n_hidden, n_hidden)
    ]


def _softsign(values: np.ndarray) -> np.ndarray:
    scale = np.abs(values)
    scale += 1
    return np.divide(values, scale, out=scale)


def _lstm_step(
    gate_weights: np.ndarray, inputs: np.ndarray, cell: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run one LSTM step; return the gate activations, cell, cell activation and hidden state."""
    activations = _softsign(gate_weights @ inputs)
    gate_values = activations[..., : 3 * cell.shape[-2], :]
    gate_values *= 0.5
    gate_values += 0.5
    input_gate, forget_gate, output_gate, candidate = _split_gates(activations)
    cell = forget_gate * cell + input_gate * candidate
    cell_activation = _softsign(cell)
    return activations, cell, cell_activation, output_gate * cell_activation


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the CRF loss and its gradients with respect to the scores and transitions."""
    n_steps, n_tags, n_windows = scores.shape
    emissions = scores.transpose(2, 0, 1).reshape(-1, n_tags)
    true_tags = tags.T.ravel()
    emissions, positions = emissions - emissions.max(axis=1, keepdims=True), np.arange(
        len(emissions)
    )
    offsets = np.arange(0, len(emissions) + 1, n_steps)
    d_scores, d_transitions, log_partition = forward_backward(
        np.ones(n_tags, emissions.dtype),
        np.exp(transitions),
        np.exp(emissions),
        positions,
        offsets,
    )
    d_scores[positions, true_tags] -= 1
    np.subtract.at(d_transitions, (tags[:-1], tags[1:]), 1)
    loss = (
        log_partition
        - emissions[positions, true_tags].sum()
        - transitions[tags[:-1], tags[1:]].sum()
    )
    d_scores = np.ascontiguousarray(
        d_scores.reshape(n_windows, n_steps, -1).transpose(1, 2, 0)
    )
    return float(loss), d_scores, d_transitions

"""A NumPy bidirectional LSTM that outputs one logit per sequence element.

Sequences are packed in time-major order, longest first, so the active sequences at each time step
are a prefix of the batch. This avoids padding, so one very long sequence costs only its own length.
Both directions are computed together along a leading axis of size two.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from cartlens.llm import ragged


class BiLstm(NamedTuple):
    """Model weights. The gate order is input, forget, output, candidate."""

    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, input_size: int, hidden_size: int, seed: int = 0) -> "BiLstm":
        normal = np.random.default_rng(seed).standard_normal
        gate_bias = np.zeros((2, 1, 4 * hidden_size))
        gate_bias[..., hidden_size : 2 * hidden_size] = 1
        weights = (
            normal((2, input_size, 4 * hidden_size)) * 0.1,
            normal((2, hidden_size, 4 * hidden_size)) * 0.1,
            gate_bias,
            normal((2, hidden_size, 1)) * 0.3,
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def logits(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one logit per row of ``features``; sequence i starts at row ``offsets[i]``."""
        return _ForwardPass(self, features, offsets).logits

    def gradient(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> "BiLstm":
        """Compute the gradient of the mean cross-entropy loss, ignoring rows with a NaN label."""
        fwd = _ForwardPass(self, features, offsets)
        d_logits = np.nan_to_num(sigmoid(fwd.logits) - labels) / max(
            1, np.isfinite(labels).sum()
        )
        return fwd.backward(d_logits.astype(fwd.logits.dtype))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def train(
    model: BiLstm,
    batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float = 0.03,
    weight_decay: float = 0.05,
) -> BiLstm:
    """Run AdamW on ``steps`` (features, offsets, labels) batches with linear LR decay to zero."""
    model = BiLstm(*map(np.copy, model))
    first_moments = [*map(np.zeros_like, model)]
    second_moments = [*map(np.zeros_like, model)]
    for step, batch in zip(range(1, steps + 1), batches):
        grads = model.gradient(*batch)
        clip_scale = 1 / max(
            1.0, float(np.sqrt(sum((grad**2).sum() for grad in grads)))
        )
        for weight, grad, m, v in zip(model, grads, first_moments, second_moments):
            m += 0.1 * (clip_scale * grad - m)
            v += 0.01 * ((clip_scale * grad) ** 2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
            weight -= (
                learning_rate
                * (1 - (step - 1) / steps)
                * (update + weight_decay * weight)
            )
    return model


class _ForwardPass:
    """A forward pass over one batch that caches its activations for backpropagation."""

    def __init__(
        self, model: BiLstm, features: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._model, self._features = model, features
        self._rows, self._steps = _pack_sequences(offsets)
        hidden_size = model.from_state.shape[1]
        gates = np.stack(
            [(features @ w)[rows] for w, rows in zip(model.from_input, self._rows)]
        )
        gates += model.gate_bias
        cells, states = np.zeros((2, 2, len(features), hidden_size), gates.dtype)
        for curr, prev in self._steps:
            step_gates = gates[:, curr]
            if prev:
                step_gates += states[:, prev] @ model.from_state
            step_gates[..., : 3 * hidden_size] = sigmoid(
                step_gates[..., : 3 * hidden_size]
            )
            in_gate, forget_gate, out_gate, candidate = _split_gates(step_gates)
            np.tanh(candidate, out=candidate)
            cells[:, curr] = in_gate * candidate + (
                forget_gate * cells[:, prev] if prev else 0
            )
            states[:, curr] = out_gate * np.tanh(cells[:, curr])
        self._gates = gates
        self._cells = cells
        self._states = states
        self.logits = np.full(len(features), model.bias[0])
        for rows, direction_logits in zip(self._rows, states @ model.readout):
            self.logits[rows] += direction_logits[:, 0]

    def backward(self, d_logits: np.ndarray) -> BiLstm:
        """Backpropagate through time, given the loss gradient with respect to the logits."""
        model = self._model
        gates = self._gates
        cells = self._cells
        states = self._states
        packed_d_logits = d_logits[self._rows][..., None]
        d_states = packed_d_logits * model.readout.mT
        d_cells, prev_states, d_gates = map(np.zeros_like, (cells, states, gates))
        cell_tanh = np.tanh(cells)
        activation_derivs = gates * (1 - gates)
        _split_gates(activation_derivs)[3][:] = 1 - _split_gates(gates)[3] ** 2
        for curr, prev in reversed(self._steps):
            in_gate, forget_gate, out_gate, candidate = _split_gates(gates[:, curr])
            d_in_gate, d_forget_gate, d_out_gate, d_candidate = _split_gates(
                d_gates[:, curr]
            )
            d_cell = d_cells[:, curr] + d_states[:, curr] * out_gate * (
                1 - cell_tanh[:, curr] ** 2
            )
            d_in_gate[:], d_candidate[:] = d_cell * candidate, d_cell * in_gate
            d_out_gate[:] = d_states[:, curr] * cell_tanh[:, curr]
            d_forget_gate[:] = d_cell * cells[:, prev] if prev else 0
            d_gates[:, curr] *= activation_derivs[:, curr]
            if prev:
                d_cells[:, prev] = d_cell * forget_gate
                d_states[:, prev] += d_gates[:, curr] @ model.from_state.mT
                prev_states[:, curr] = states[:, prev]
        return BiLstm(
            from_input=self._features[self._rows].mT @ d_gates,
            from_state=prev_states.mT @ d_gates,
            gate_bias=d_gates.sum(axis=1, keepdims=True),
            readout=states.mT @ packed_d_logits,
            bias=d_logits.sum(keepdims=True),
        )


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    size = gates.shape[-1] // 4
    return [gates[..., start : start + size] for start in range(0, 4 * size, size)]


def _pack_sequences(
    offsets: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice | None]]]:
    """Return time-major row indices per direction and (current, previous) slices per time step."""
    lengths = np.diff(offsets)
    seq_ids = ragged.parent_indices(offsets)
    positions = np.arange(offsets[-1]) - offsets[seq_ids]
    forward = np.lexsort((seq_ids, -lengths[seq_ids], positions))
    backward = (offsets[seq_ids + 1] - 1 - positions)[forward]
    step_offsets = ragged.run_offsets(positions[forward]).tolist()
    steps = [
        (
            slice(start, stop),
            slice(prev_start, prev_start + stop - start) if start else None,
        )
        for prev_start, start, stop in zip(
            [0, *step_offsets], step_offsets, step_offsets[1:]
        )
    ]
    return np.stack([forward, backward]), steps

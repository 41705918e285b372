"""Forward and backward passes of a single-layer LSTM binary classifier, for one minibatch within a task.

A minibatch is a packed sequence of time steps, longest text first: step t holds one vector for each text
with more than t words. There is no padding, so every text is classified at its own last word.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate, pairwise

import numpy as np

_PANEL_VALUES = 32_768
# Converting a Python scalar takes NumPy longer than the arithmetic on a few rows.
_HALF = np.array(0.5, np.float32)
_ONE = np.array(1, np.float32)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _split_gates(rows: np.ndarray) -> np.ndarray:
    """Return a view with one matrix for each of the four gates."""
    return rows.reshape(len(rows), 4, -1).swapaxes(0, 1)


class _BlockedMatrix:
    """A matrix laid out for repeated multiplication with a few rows, its columns split into equal-width ``parts``.

    These products spend much of their time on memory access, so the matrix is packed once into narrow, contiguous panels.
    """

    def __init__(self, matrix: np.ndarray, parts: int):
        n_rows = len(matrix)
        width = matrix.shape[1] // parts
        panel_width = next(
            size
            for size in range(max(_PANEL_VALUES // n_rows, 1), 0, -1)
            if width % size == 0
        )
        self._matrix = matrix
        self._shape = (parts, -1, width // panel_width, panel_width)
        self._panels = np.ascontiguousarray(
            matrix.reshape(n_rows, parts, -1, panel_width).transpose(1, 2, 0, 3)
        )

    def multiply(self, rows: np.ndarray, out: np.ndarray) -> None:
        """Write ``rows @ matrix`` to the contiguous array ``out``, one part after another."""
        if len(rows) == 1:
            np.matmul(rows, self._matrix, out=out.reshape(1, -1))
        else:
            np.matmul(rows, self._panels, out=out.reshape(self._shape).swapaxes(1, 2))


def _forward_step(
    gates: np.ndarray, cell: np.ndarray, tanh_cell: np.ndarray, hidden: np.ndarray
) -> None:
    """Run one forward time step in place, replacing the pre-activations in ``gates`` with their activations."""
    sigmoids = gates[:3]
    sigmoids *= _HALF
    np.tanh(gates, out=gates)
    sigmoids *= _HALF
    sigmoids += _HALF
    input_gate = gates[0]
    forget_gate = gates[1]
    output_gate = gates[2]
    candidate = gates[3]
    cell *= forget_gate
    cell += input_gate * candidate
    np.multiply(output_gate, np.tanh(cell, out=tanh_cell), out=hidden)


def _backward_step(
    gates: np.ndarray,
    prev_cell: np.ndarray,
    tanh_cell: np.ndarray,
    grad_cell: np.ndarray,
    grad_hidden: np.ndarray,
) -> np.ndarray:
    """Backpropagate one time step and return the gate pre-activation gradients. Updates ``grad_cell`` in place."""
    input_gate = gates[0]
    forget_gate = gates[1]
    output_gate = gates[2]
    candidate = gates[3]
    grad_cell += grad_hidden * output_gate * (_ONE - tanh_cell * tanh_cell)
    grad_gates = np.empty(gates.shape, gates.dtype)
    np.multiply(grad_cell, candidate, out=grad_gates[0])
    np.multiply(grad_cell, prev_cell, out=grad_gates[1])
    np.multiply(grad_hidden, tanh_cell, out=grad_gates[2])
    np.multiply(grad_cell * input_gate, _ONE - candidate * candidate, out=grad_gates[3])
    sigmoids = gates[:3]
    grad_sigmoids = grad_gates[:3]
    grad_sigmoids *= sigmoids
    grad_sigmoids *= _ONE - sigmoids
    grad_cell *= forget_gate
    return grad_gates


class Lstm:
    """LSTM parameters as named views of one flat weight vector. The gate order is input, forget, output, candidate."""

    def __init__(self, width: int, units: int, flat: np.ndarray | None = None):
        sizes = [width * 4 * units, units * 4 * units, 4 * units, units, 1]
        self.width, self.units = width, units
        self.flat = np.zeros(sum(sizes), np.float32) if flat is None else flat
        input_weights, recurrent_weights, self.bias, self.output, self.output_bias = (
            np.split(self.flat, np.cumsum(sizes[:-1]))
        )
        self.reading = input_weights.reshape(width, -1)
        self.recurrent = recurrent_weights.reshape(units, -1)

    @classmethod
    def initial(cls, width: int, units: int, horizon: int, seed: int) -> Lstm:
        """Create a network with Xavier weights and gate biases for memory time scales of up to ``horizon`` words.

        This is the chrono initialisation of Tallec and Ollivier (2018). Without it the start of a
        long review is forgotten before the loss is computed, and training takes many more steps.
        Such units change little over a short post, so the output weights start large enough to compensate.
        """
        network = cls(width, units)
        rng = np.random.default_rng(seed)
        for weights in (network.reading, network.recurrent):
            weights[:] = rng.normal(0, np.sqrt(2 / sum(weights.shape)), weights.shape)
        forget_bias = np.log(rng.uniform(1, horizon, units))
        network.bias[: 2 * units] = np.concatenate([-forget_bias, forget_bias])
        network.output[:] = rng.normal(0, horizon / 6 / np.sqrt(units), units)
        return network

    def read(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the gates' input projections. They do not depend on the state, so all words are projected at once."""
        projections = vectors @ self.reading
        projections += self.bias
        return projections

    def probabilities(
        self, projections: Iterable[np.ndarray], batch_size: int
    ) -> np.ndarray:
        """Return each text's positive-class probability, given the per-step input projections from ``read``."""
        hidden, cell, tanh_cell = np.zeros((3, batch_size, self.units), self.flat.dtype)
        for t, projection in enumerate(projections):
            n_active = len(projection)
            if t:
                gates = hidden[:n_active] @ _split_gates(self.recurrent)
                gates += _split_gates(projection)
            else:
                # The initial state is zero, so skip the recurrent matmul, one of only a few in a short post.
                gates = _split_gates(projection).copy()
            _forward_step(
                gates, cell[:n_active], tanh_cell[:n_active], hidden[:n_active]
            )
        return _sigmoid(hidden @ self.output + self.output_bias)

    def gradient(
        self,
        steps: Sequence[np.ndarray],
        is_positive: np.ndarray,
        aux_loss_steps: Sequence[int] = (),
        embeddings: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the gradient of the mean cross-entropy, in the same layout as ``flat``.

        For each word count in ``aux_loss_steps``, longer texts add an auxiliary loss after that many words.
        If ``embeddings`` is given, the steps hold its row indices, and a repeated word is projected only once.
        """
        words = np.concatenate(steps)
        embeddings, ids = (
            (words, np.arange(len(words)))
            if embeddings is None
            else (embeddings, words)
        )
        spans = list(pairwise(accumulate(map(len, steps), initial=0)))
        grads = Lstm(self.width, self.units, np.zeros_like(self.flat))

        def backprop_output(hidden: np.ndarray) -> np.ndarray:
            grad_logits = (
                _sigmoid(hidden @ self.output + self.output_bias)
                - is_positive[: len(hidden)]
            ) / len(is_positive)
            grads.output += grad_logits @ hidden
            grads.output_bias += grad_logits.sum()
            return np.outer(grad_logits, self.output)

        hidden, cell = np.zeros((2, len(is_positive), self.units), self.flat.dtype)
        prev_hidden, prev_cell, tanh_cell = np.empty(
            (3, len(ids), self.units), self.flat.dtype
        )
        # This buffer holds gate activations in the forward pass; the backward pass overwrites them with gradients.
        grad_gates = np.empty((len(ids), 4 * self.units), self.flat.dtype)
        projections = self.read(embeddings)
        forward_matrix = _BlockedMatrix(self.recurrent, parts=4)
        for start, end in spans:
            step, n_active = slice(start, end), end - start
            prev_hidden[step], prev_cell[step] = hidden[:n_active], cell[:n_active]
            gates = grad_gates[step].reshape(4, n_active, -1)
            forward_matrix.multiply(hidden[:n_active], gates)
            gates += _split_gates(projections.take(ids[step], axis=0))
            _forward_step(gates, cell[:n_active], tanh_cell[step], hidden[:n_active])

        grad_hidden = backprop_output(hidden)
        grad_cell = np.zeros_like(cell)
        backward_matrix = _BlockedMatrix(self.recurrent.T, parts=1)
        for t, (start, end) in reversed(list(enumerate(spans))):
            step, n_active = slice(start, end), end - start
            gates = grad_gates[step].reshape(4, n_active, -1)
            step_grads = _backward_step(
                gates,
                prev_cell[step],
                tanh_cell[step],
                grad_cell[:n_active],
                grad_hidden[:n_active],
            )
            _split_gates(grad_gates[step])[:] = step_grads
            backward_matrix.multiply(grad_gates[step], grad_hidden[:n_active])
            if t in aux_loss_steps:
                grad_hidden[:n_active] += backprop_output(prev_hidden[step])

        np.matmul(embeddings[ids].T, grad_gates, out=grads.reading)
        np.matmul(prev_hidden.T, grad_gates, out=grads.recurrent)
        grad_gates.sum(axis=0, out=grads.bias)
        return grads.flat

"""Forward and backward passes of a five-class recursive network, run on a batch of parse trees within a task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

NUM_CLASSES = 5


@dataclass(frozen=True)
class Forest:
    """A batch of equal-depth trees. Leaves index ``vectors``; each level is a (parent indices, parent count) pair."""

    vectors: np.ndarray
    leaves: np.ndarray
    levels: Sequence[tuple[np.ndarray, int]]


class RecursiveNetwork:
    """A network that applies a shared composition function to the sum of each node's children.

    The layer weights are views into one flat weight vector.
    """

    def __init__(self, width: int, units: int, flat: np.ndarray | None = None):
        shapes = [
            (width, units),
            (units,),
            (units, units),
            (units, NUM_CLASSES),
            (NUM_CLASSES,),
        ]
        end_offsets = np.cumsum([np.prod(shape) for shape in shapes])
        self.width, self.units = width, units
        self.flat = np.zeros(end_offsets[-1], np.float32) if flat is None else flat
        views = (
            part.reshape(shape)
            for part, shape in zip(
                np.split(self.flat, end_offsets[:-1]), shapes, strict=True
            )
        )
        (
            self.reading,
            self.reading_bias,
            self.composing,
            self.output,
            self.output_bias,
        ) = views

    @classmethod
    def initial(cls, width: int, units: int, seed: int) -> RecursiveNetwork:
        """Initialise input and output weights randomly. Composition starts as half the sum to avoid saturating tanh."""
        network = cls(width, units)
        rng = np.random.default_rng(seed)
        network.reading[:] = rng.normal(0, 1 / width, network.reading.shape)
        network.composing[:] = np.eye(units) / 2
        network.output[:] = rng.normal(size=network.output.shape)
        return network

    def probabilities(self, forest: Forest) -> np.ndarray:
        """Return the class probabilities at the root of each tree."""
        return self._classify(self._forward(forest)[-1][1])

    def gradient(self, forest: Forest, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy at the roots, in the same layout as ``flat``."""
        (_, leaves), *inner_levels = self._forward(forest)
        roots = inner_levels[-1][1]
        d_logits = (
            self._classify(roots) - np.eye(NUM_CLASSES, dtype=roots.dtype)[labels]
        ) / len(labels)
        grads = RecursiveNetwork(self.width, self.units, np.zeros_like(self.flat))
        grads.output[:], grads.output_bias[:] = roots.T @ d_logits, d_logits.sum(axis=0)

        d_nodes = d_logits @ self.output.T
        for (child_sums, nodes), (parents, _) in zip(
            reversed(inner_levels), reversed(forest.levels), strict=True
        ):
            d_inputs = d_nodes * (1 - nodes**2)
            grads.composing += child_sums.T @ d_inputs
            d_nodes = (d_inputs @ self.composing.T)[parents]
        d_inputs = d_nodes * (leaves > 0)
        grads.reading[:], grads.reading_bias[:] = forest.vectors[
            forest.leaves
        ].T @ d_inputs, d_inputs.sum(axis=0)
        return grads.flat

    def _forward(self, forest: Forest) -> list[tuple[np.ndarray | None, np.ndarray]]:
        """Return the child sums and node activations of each level, from the leaves up."""
        states = [
            (
                None,
                np.maximum(forest.vectors @ self.reading + self.reading_bias, 0)[
                    forest.leaves
                ],
            )
        ]
        for parents, num_parents in forest.levels:
            group_starts = np.flatnonzero(np.diff(parents, prepend=-1))
            child_sums = np.zeros((num_parents, self.units), self.flat.dtype)
            child_sums[parents[group_starts]] = np.add.reduceat(
                states[-1][1], group_starts
            )
            states.append((child_sums, np.tanh(child_sums @ self.composing)))
        return states

    def _classify(self, roots: np.ndarray) -> np.ndarray:
        logits = roots @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

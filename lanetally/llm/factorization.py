"""A factorisation machine (Rendle, 2010) for binary classification on sparse rows.

The interaction weight of two features is the dot product of their low-rank factor vectors.
All pairwise interactions can then be summed in linear time: the sum over i < j of
(v_i . v_j) x_i x_j equals (|sum of v_i x_i|^2 - sum of |v_i x_i|^2) / 2.
"""

import math
from dataclasses import dataclass
from itertools import chain

import numpy as np

from lanetally.llm.texts import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_positions,
    segment_sums,
)


@dataclass(frozen=True)
class SparseRows:
    """Feature indices and their values in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = segment_positions(self.offsets[indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.features[entries], self.values[entries]
        )


@dataclass(frozen=True)
class FactorizationMachine:
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        targets: np.ndarray,
        n_features: int,
        rank: int = 8,
        epochs: int = 5,
        min_steps: int = 800,
        batch_size: int = 64,
        learning_rate: float = 0.2,
        penalty: float = 1.0,
    ) -> "FactorizationMachine":
        """Minimise the log loss on ``targets`` in [0, 1] using Adagrad with an L2 ``penalty``.

        Each epoch visits every row once; small inputs get extra ``epochs`` to reach ``min_steps``.
        Training is deterministic for a given row order. With no rows, the model predicts 0.5.
        """
        rng = np.random.default_rng(0)
        factors = rng.normal(0, 0.01 if len(targets) else 0, (n_features, rank))
        model = cls(
            np.zeros(1), np.zeros(n_features, np.float32), factors.astype(np.float32)
        )
        parameters = model.bias, model.weights, model.factors
        accumulators = [np.full_like(parameter, 0.01) for parameter in parameters]
        if not (n_batches := math.ceil(len(targets) / batch_size)):
            return model
        epochs = max(epochs, math.ceil(min_steps / n_batches))
        permutations = (rng.permutation(len(targets)) for _ in range(epochs))
        for batch in chain.from_iterable(
            np.array_split(order, n_batches) for order in permutations
        ):
            gradients = model.gradients(rows.take(batch), targets[batch])
            for parameter, accumulator, gradient in zip(
                parameters, accumulators, gradients
            ):
                gradient += penalty / len(targets) * parameter
                accumulator += gradient**2
                parameter -= learning_rate * gradient / np.sqrt(accumulator)
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradients(self, rows: SparseRows, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to bias, weights and factors."""
        probabilities, terms, sums = self._forward(rows)
        errors = (probabilities - targets) / len(targets)
        row_ids = offsets_to_segment_ids(rows.offsets)
        entry_grads = errors[row_ids] * rows.values

        def sum_by_feature(entry_values: np.ndarray) -> np.ndarray:
            return np.bincount(rows.features, entry_values, len(self.weights)).astype(
                np.float32
            )

        other_term_sums = (sums[row_ids] - terms).T
        factor_grads = np.stack(
            [sum_by_feature(entry_grads * column) for column in other_term_sums], axis=1
        )
        return [errors.sum(keepdims=True), sum_by_feature(entry_grads), factor_grads]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        sums = segment_sums(terms, rows.offsets)
        unary_terms = (
            self.weights[rows.features] * rows.values - _squared_norms(terms) / 2
        )
        logits = (
            self.bias
            + segment_sums(unary_terms, rows.offsets)
            + _squared_norms(sums) / 2
        )
        return np.exp(-np.logaddexp(0, -logits)), terms, sums


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)

"""A second-order factorization machine for binary classification (Rendle, ICDM 2010)."""

import math
from dataclasses import dataclass

import numpy as np

from twinprint.llm.gradients import Adam, log_odds, sigmoid
from twinprint.llm.words import Runs, concat_ranges
from twinprint.settings import SEED


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix stored as each row's feature indices and their values (``strengths``)."""

    features: Runs
    strengths: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        counts = self.features.counts[indices]
        entries = concat_ranges(self.features.starts[indices], counts)
        return SparseRows(
            Runs(self.features.values[entries], counts), self.strengths[entries]
        )

    def sums(self, table: np.ndarray, power: int = 1) -> np.ndarray:
        """Return ``table @ (X**power).T`` for this matrix X; ``table`` has a column per feature."""
        weights = self.strengths**power
        features = self.features
        return np.stack(
            [
                features.reduce(np.add, row.take(features.values) * weights)
                for row in table
            ]
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """Per-feature weights and latent ``factors`` columns whose dot products weight interactions."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self.forward(rows)[0]

    def forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability of label 1 and the factor sums for each row.

        The pairwise interaction term is (square of the sum - sum of the squares) / 2.
        """
        factor_sums = rows.sums(self.factors)
        sum_of_squares = rows.sums(
            (self.factors**2).sum(axis=0, keepdims=True), power=2
        )[0]
        interactions = ((factor_sums**2).sum(axis=0) - sum_of_squares) / 2
        return (
            sigmoid(self.bias + rows.sums(self.weights[None])[0] + interactions),
            factor_sums,
        )


@dataclass(frozen=True)
class FactorizationTrainer:
    """Mini-batch trainer that minimizes logistic loss.

    The L2 penalties are relative to the loss summed over all rows, so regularization weakens as
    the sample grows.
    """

    rank: int = 8
    epochs: int = 5
    min_steps: int = 600
    batch_size: int = 256
    learning_rate: float = 0.2
    weight_l2: float = 0.03
    factor_l2: float = 8.0
    seed: int = SEED

    def fit(
        self, rows: SparseRows, labels: np.ndarray, n_features: int
    ) -> FactorizationMachine:
        """Fit on feature indices below ``n_features``. With no rows, every prediction is 0.5."""
        rng = np.random.default_rng(self.seed)
        init_factors = rng.normal(0, 0.01 * (len(labels) > 0), (self.rank, n_features))
        model = FactorizationMachine(
            np.array([log_odds(labels)]), np.zeros(n_features), init_factors
        )
        optimizers = [Adam(model.bias), Adam(model.weights), Adam(model.factors)]
        steps = max(
            self.min_steps, math.ceil(self.epochs * len(labels) / self.batch_size)
        )
        for step in range(steps if len(labels) else 0):
            batch = rng.choice(
                len(labels), min(self.batch_size, len(labels)), replace=False
            )
            grads = self.gradients(model, rows.take(batch), labels[batch], len(labels))
            learning_rate = self.learning_rate * (1 - step / steps)
            # A factor appears in one term per feature in the row, so use a lower learning rate.
            for optimizer, grad, lr_scale in zip(
                optimizers, grads, (1, 1, 0.1), strict=True
            ):
                optimizer.descend(grad, learning_rate * lr_scale)
        return model

    def gradients(
        self,
        model: FactorizationMachine,
        rows: SparseRows,
        labels: np.ndarray,
        sample_size: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bias, weight and factor gradients of the batch's mean regularized loss."""
        probs, factor_sums = model.forward(rows)
        errors = (probs - labels) / len(labels)
        row_idx = rows.features.owners
        entry_grads = errors[row_idx] * rows.strengths

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(rows.features.values, values, len(model.weights))

        factor_grads = np.stack(
            [sum_by_feature(entry_grads * sums[row_idx]) for sums in factor_sums]
        )
        factor_grads = factor_grads - model.factors * sum_by_feature(
            entry_grads * rows.strengths
        )
        return (
            errors.sum(keepdims=True),
            sum_by_feature(entry_grads) + self.weight_l2 * model.weights / sample_size,
            factor_grads + self.factor_l2 * model.factors / sample_size,
        )

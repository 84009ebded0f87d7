"""Logistic regression with non-negative weights and a penalty on paired differences."""

from dataclasses import dataclass

import numpy as np

_NUM_ITERATIONS = 1000
# A featureless pseudo-observation with this label keeps the bias finite when a class is missing.
_PRIOR_RATE = 0.05


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    height: int
    width: int

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.column], self.height)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * vector[self.row], self.width)

    def minus(self, other: "SparseRows") -> "SparseRows":
        packed_coords = np.concatenate(
            [matrix.row << 32 | matrix.column for matrix in (self, other)]
        )
        packed_coords, inverse = np.unique(packed_coords, return_inverse=True)
        value = np.bincount(inverse, np.concatenate([self.value, -other.value]))
        row, column = np.divmod(packed_coords[value != 0], 1 << 32)
        return SparseRows(row, column, value[value != 0], self.height, self.width)

    def curvature(self) -> np.ndarray:
        """Return a diagonal upper bound on the Gram matrix `X.T @ X`."""
        abs_values = np.abs(self.value)
        row_l1_norms = np.bincount(self.row, abs_values, self.height)
        return np.bincount(self.column, abs_values * row_l1_norms[self.row], self.width)


def sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_paired_logistic(
    features: SparseRows,
    labels: np.ndarray,
    pair_diffs: SparseRows,
    sparsity: float,
    pairing: float,
) -> tuple[np.ndarray, float]:
    """Fit the model by accelerated projected gradient descent and return its weights and bias.

    The objective is the summed log loss, plus an L1 penalty weighted by `sparsity`, plus
    `pairing` times the squared logit difference for each row of `pair_diffs`.
    """
    curvature = features.curvature() / 2 + 2 * pairing * pair_diffs.curvature() + 1e-9
    curvature = np.append(curvature, (features.height + 1) / 2)
    params = lookahead = np.zeros(features.width + 1)
    for step in range(_NUM_ITERATIONS):
        weights, bias = lookahead[:-1], lookahead[-1]
        residuals = sigmoid(features.times(weights) + bias) - labels
        gradient = features.transposed_times(residuals) + sparsity
        gradient = gradient + 2 * pairing * pair_diffs.transposed_times(
            pair_diffs.times(weights)
        )
        next_params = (
            lookahead
            - np.append(gradient, residuals.sum() + sigmoid(bias) - _PRIOR_RATE)
            / curvature
        )
        next_params[:-1] = np.maximum(next_params[:-1], 0)
        params, lookahead = next_params, next_params + step / (step + 3) * (
            next_params - params
        )
    return params[:-1], float(params[-1])

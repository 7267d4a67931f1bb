"""Golub-Kahan-Lanczos bidiagonalisation of a tall matrix ``X`` distributed across the executors.

See Golub and Kahan, "Calculating the singular values and pseudo-inverse of a matrix" (1965). Right
vectors ``v`` and left vectors ``u`` are computed alternately,

    alpha[j] * u[j] = X v[j] - beta[j - 1] * u[j - 1]
    beta[j] * v[j + 1] = X' u[j] - alpha[j] * v[j]

and each is reorthogonalised against all earlier vectors on its side. The alphas and betas form a
small bidiagonal matrix whose leading singular values converge to those of ``X``.

A left vector has one entry per row, so it is never materialized. It is represented by weights ``w``
such that ``u = X w``, and each task computes the entries for its own rows on demand.
"""

from collections.abc import Callable

import numpy as np

# One pass over the rows. Given weights w, it computes u = X w and returns X' u and the squared norm
# of u.
MatVecFn = Callable[[np.ndarray], tuple[np.ndarray, float]]

# As in damped least squares, X is augmented with the identity scaled by this fraction of a typical
# singular value. This preserves the right singular vectors, shifts every squared singular value by
# a known amount, and keeps the weights bounded even if X is rank-deficient.
DAMPING = 0.05

# Norms below this fraction of the largest singular value are treated as rounding error.
TOLERANCE = 1e-14


def top_singular_vectors(
    matvec: MatVecFn, length: int, squared_norm: float, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` squared singular values of ``X`` and their right vectors as rows.

    ``X`` has ``length`` columns and squared Frobenius norm ``squared_norm``, which must be nonzero.
    Each step is one pass over the data, with at most one step per column. The second copy of a
    repeated singular value only appears after the first has converged, so iteration continues until
    the result has been stable for half of the steps.
    """
    solver = Bidiagonalisation(matvec, length, DAMPING**2 * squared_norm / length, seed)
    values, last_change_step = np.empty(0), 0
    for step in range(1, length + 1):
        solver.step()
        prev_values, (values, vectors, residuals) = values, solver.triplets(k)
        tolerance = TOLERANCE * values[0]
        if (
            len(values) > len(prev_values)
            or max(*residuals, *(values - prev_values)) > tolerance
        ):
            last_change_step = step
        elif step >= 2 * last_change_step:
            break
    return values**2 - solver.shift, vectors


class Bidiagonalisation:
    """Iteration state for ``X`` with ``sqrt(shift)`` times the identity stacked below it.

    ``right``, ``weights`` and ``images`` have one row per step, holding ``v``, the weights of
    ``u``, and the transposed matrix times ``u``, respectively.
    """

    def __init__(self, matvec: MatVecFn, length: int, shift: float, seed: int):
        self._products = matvec
        self._chance = np.random.default_rng(seed)
        self.shift = shift
        self.right = self.weights = self.images = np.empty((0, length))
        self.alphas, self.betas = [], []
        self._next = self._chance.standard_normal(length)

    def step(self) -> None:
        """Compute the next right and left vectors in one pass over the rows."""
        right = self._next / np.linalg.norm(self._next)
        weights = right - self.betas[-1] * self.weights[-1] if self.betas else right
        image, squared_norm = self._products(weights)
        image = image + self.shift * weights
        squared_norm += self.shift * weights @ weights

        # Inner products with all earlier left vectors can be computed from their weights.
        inner_products = self.weights @ image
        alpha = np.sqrt(squared_norm - inner_products @ inner_products)
        self.weights = np.vstack(
            (self.weights, (weights - inner_products @ self.weights) / alpha)
        )
        self.images = np.vstack(
            (self.images, (image - inner_products @ self.images) / alpha)
        )
        self.right = np.vstack((self.right, right))
        self.alphas.append(alpha)

        self._next = self._off_right(self.images[-1] - alpha * right)
        self.betas.append(np.linalg.norm(self._next))
        if self.betas[-1] <= TOLERANCE * max(self.alphas):
            # The basis spans an invariant subspace, so restart from a random orthogonal vector.
            self.betas[-1] = 0.0
            self._next = self._off_right(self._chance.standard_normal(len(right)))

    def triplets(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the current top ``k`` singular values, their right vectors and residuals."""
        bidiagonal = np.diag(self.alphas) + np.diag(self.betas[:-1], 1)
        left, values, right = np.linalg.svd(bidiagonal)
        residuals = self.betas[-1] * np.abs(left[-1, :k])
        return values[:k], right[:k] @ self.right, residuals

    def _off_right(self, vector: np.ndarray) -> np.ndarray:
        """Orthogonalise against all right vectors. A second pass removes rounding error."""
        for _ in range(2):
            vector = vector - (self.right @ vector) @ self.right
        return vector

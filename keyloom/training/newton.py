"""Newton-CG solver for the local subproblem of one class on one shard.

A row's *slack* is ``target - sign * w.x``. Its *dual variable* (``forces``) is the slope of its
loss. The sum of the signed rows, weighted by their duals, gives the *dual weights* (``pull``).

Each solve is one step of the method of multipliers (Rockafellar, 1976): a proximal term keeps the
duals close to their previous values. This smooths the hinge and keeps the Newton systems well
conditioned for any cost and feature scale, while the duals still converge to the exact solution.

Most duals stay at a bound. The solver shrinks the problem to the active rows and their features
(Joachims, 1999), and stops only when a full check confirms that every excluded row is still at
its bound.
"""

from typing import NamedTuple

import numpy as np

# Hitting an iteration limit only makes a solve less accurate; the next sweep continues from it.
_MAX_STEPS = 50
_MAX_CG_STEPS = 500
# Factor by which a linear solve reduces its squared residual.
_CG_RESIDUAL_REDUCTION = 25
# A row is excluded from the active set while its slack is this far from where its dual would
# leave its bound.
SHRINKING_MARGIN = 0.05


class HingeLoss(NamedTuple):
    cost: float
    squared: bool

    @property
    def largest_force(self) -> float:
        return np.inf if self.squared else self.cost

    @property
    def give(self) -> float:
        """Ratio of slack to dual variable at the optimum (the dual problem's diagonal term)."""
        return 1 / (2 * self.cost) if self.squared else 0.0

    def of(self, slack: np.ndarray) -> np.ndarray:
        return self.cost * np.maximum(slack, 0) ** (2 if self.squared else 1)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges ``[start, start + length)``."""
    indices = (starts - lengths.cumsum() + lengths).repeat(lengths)
    indices += np.arange(len(indices))
    return indices


class SparseRows:
    """A sparse matrix in compressed sparse row (CSR) format. Rows must not be empty."""

    def __init__(
        self, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int
    ):
        self.lengths = lengths
        self.columns = columns
        self.values = values
        self.width = width
        self.starts = lengths.cumsum() - lengths

    def times(self, weights: np.ndarray) -> np.ndarray:
        # Columns are always in range, and "wrap" takes a third of the time of bounds checking.
        products = weights.take(self.columns, mode="wrap")
        products *= self.values
        return np.add.reduceat(products, self.starts)

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        products = row_weights.repeat(self.lengths)
        products *= self.values
        return np.bincount(self.columns, products, self.width).astype(float, copy=False)

    def with_values(self, values: np.ndarray) -> "SparseRows":
        return SparseRows(self.lengths, self.columns, values, self.width)

    def squared(self) -> "SparseRows":
        return self.with_values(self.values**2)

    def where(self, mask: np.ndarray) -> "SparseRows":
        if mask.all():
            return self
        lengths = self.lengths[mask]
        indices = spans(self.starts[mask], lengths)
        return SparseRows(
            lengths, self.columns[indices], self.values[indices], self.width
        )

    def narrowed(self) -> tuple["SparseRows", np.ndarray]:
        """Drop empty columns; return the new matrix and the original indices of its columns."""
        column_map = np.zeros(self.width, np.int64)
        column_map[self.columns] = 1
        used = np.flatnonzero(column_map)
        column_map[used] = np.arange(len(used))
        return (
            SparseRows(self.lengths, column_map[self.columns], self.values, len(used)),
            used,
        )


class Springs(NamedTuple):
    """Smoothed hinge loss terms, whose duals are ``sharpness * slack`` clipped to ``[0, caps]``.

    Each row represents ``copies`` identical examples, possibly zero.
    """

    rows: SparseRows
    signs: np.ndarray
    copies: np.ndarray
    sharpness: np.ndarray
    caps: np.ndarray

    def where(self, mask: np.ndarray) -> "Springs":
        return Springs(self.rows.where(mask), *(field[mask] for field in self[1:]))

    def forces(self, slack: np.ndarray) -> np.ndarray:
        return np.minimum(np.maximum(self.sharpness * slack, 0), self.caps)

    def pull(self, forces: np.ndarray) -> np.ndarray:
        return self.rows.weighted_sum(self.copies * self.signs * forces)


def solve_subproblem(terms: Springs, start, slack, penalty, center, reduction: float):
    """Minimize the loss terms plus ``penalty * (w - center)^2 / 2``.

    ``slack`` is evaluated at the initial weights ``start``. The squared gradient norm is reduced
    by a factor of ``reduction``. Returns the weights, the duals and the dual weights.
    """
    present = terms.copies > 0
    at_lower = slack < -SHRINKING_MARGIN
    at_upper = terms.sharpness * (slack - SHRINKING_MARGIN) > terms.caps
    weights, threshold = start, None
    while True:
        is_active = present & ~at_lower & ~at_upper
        dual_weights = np.zeros_like(start)
        if at_upper.any():
            capped = terms.where(at_upper)
            dual_weights = capped.pull(capped.caps)
        # Excluded rows add a constant gradient, so weights outside active rows have a closed form.
        updated = center + dual_weights / penalty
        active = terms.where(is_active)
        rows, used = active.rows.narrowed()
        solver = _NewtonSolver(active._replace(rows=rows), penalty[used], updated[used])
        updated[used], active_duals, active_dual_weights, threshold = solver.solve(
            weights[used], slack[is_active], threshold, reduction
        )

        weights, slack = updated, slack - terms.signs * terms.rows.times(
            updated - weights
        )
        duals = terms.forces(slack)
        is_violated = present & (
            at_lower & (duals > 0) | at_upper & (duals < terms.caps)
        )
        if not is_violated.any():
            duals[is_active] = active_duals
            dual_weights[used] += active_dual_weights
            return weights, duals * present, dual_weights
        at_lower &= slack < -SHRINKING_MARGIN
        at_upper &= terms.sharpness * (slack - SHRINKING_MARGIN) > terms.caps


class _NewtonSolver(NamedTuple):
    springs: Springs
    penalty: np.ndarray
    center: np.ndarray

    def solve(self, weights, slack, threshold: float | None, reduction: float):
        """Take Newton steps until the squared gradient norm is at most ``threshold``.

        Returns the weights, the duals, the dual weights and the threshold that was used.
        """
        terms, penalty, center = self
        squares = terms.rows.squared()
        for remaining in reversed(range(_MAX_STEPS)):
            duals = terms.forces(slack)
            dual_weights = terms.pull(duals)
            gradient = penalty * (weights - center) - dual_weights
            error = gradient @ (gradient / penalty)
            threshold = threshold or error / reduction
            if error <= threshold or not remaining:
                return weights, duals, dual_weights, threshold
            curvature = terms.copies * terms.sharpness * self._is_curved(duals)
            direction = _conjugate_gradient(
                terms.rows, squares, curvature, penalty, -gradient
            )
            margin_delta = terms.signs * terms.rows.times(direction)
            reg_slope = (penalty * direction) @ (weights - center)
            reg_curvature = (penalty * direction) @ direction
            step = (
                self._line_search(slack, margin_delta, reg_slope, reg_curvature)
                if reg_curvature
                else 0
            )
            weights = weights + step * direction
            slack = slack - step * margin_delta

    def _is_curved(self, forces: np.ndarray) -> np.ndarray:
        return (forces > 0) & (forces < self.springs.caps)

    def _line_search(self, slack, margin_delta, reg_slope, reg_curvature) -> float:
        """Find the step size at which the derivative is zero, using bracketed Newton steps."""
        low, high, step = 0.0, np.inf, 1.0
        weighted_delta = self.springs.copies * margin_delta
        row_curvatures = weighted_delta * margin_delta * self.springs.sharpness
        for _ in range(_MAX_STEPS):
            duals = self.springs.forces(slack - step * margin_delta)
            curvature = reg_curvature + row_curvatures @ self._is_curved(duals)
            update = (
                duals @ weighted_delta - reg_slope - step * reg_curvature
            ) / curvature
            if abs(update) <= 1e-3 * step:
                return step + update
            low, high = (step, high) if update > 0 else (low, step)
            step = step + update if low < step + update < high else (low + high) / 2
        return step


def _conjugate_gradient(rows: SparseRows, squares: SparseRows, scale, penalty, rhs):
    """Approximately solve ``(diag(penalty) + rows.T @ diag(scale) @ rows) x = rhs``.

    The preconditioner is the damped diagonal of Hsia, Chiang and Lin (2018).
    """
    solution, residual = np.zeros_like(rhs), rhs
    preconditioner = penalty + 0.01 * squares.weighted_sum(scale)
    direction = residual / preconditioner
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(_MAX_CG_STEPS):
        if sq_norm <= initial_sq_norm / _CG_RESIDUAL_REDUCTION:
            break
        hessian_product = penalty * direction + rows.weighted_sum(
            scale * rows.times(direction)
        )
        step = sq_norm / (direction @ hessian_product)
        solution = solution + step * direction
        residual = residual - step * hessian_product
        preconditioned = residual / preconditioner
        prev_sq_norm = sq_norm
        sq_norm = residual @ preconditioned
        direction = preconditioned + sq_norm / prev_sq_norm * direction
    return solution

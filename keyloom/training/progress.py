"""Convergence tracking: compute each fit's duality gap from the metrics reported by a sweep."""

import numpy as np

from keyloom.training.problem import TrainingProblem


class ConvergenceTracker:
    """Tracks the best lower bound on each fit's objective and the best multiple of its weights.

    ``gaps`` holds the relative duality gaps, which bound how far each fit is from its optimum.
    """

    def __init__(self, problem: TrainingProblem):
        self._problem = problem
        self._floors = np.zeros(len(problem.fits))
        self.multiples = np.ones(len(problem.fits))
        self.gaps = np.full(len(problem.fits), np.inf)

    @property
    def proven(self) -> np.ndarray:
        return self.gaps <= self._problem.tolerance

    def update(self, metrics: np.ndarray) -> None:
        """Update the lower bounds and gaps from ``metrics``, which has one row per fit.

        A row holds the two terms of the dual objective, ``linear - quadratic``, followed by the
        primal objective at each multiple of the weights.
        """
        linear, quadratic = metrics[:, 0], metrics[:, 1]
        objectives = np.where(np.isnan(metrics[:, 2:]), np.inf, metrics[:, 2:])
        if self._problem.by_forces:
            self._floors = linear - quadratic
        else:
            self._floors = np.fmax(self._floors, self._best_duals(linear, quadratic))
        self.multiples = np.take(self._problem.multiples, objectives.argmin(axis=1))
        abs_gaps = objectives.min(axis=1) - self._floors
        self.gaps = np.where(abs_gaps <= 0, 0.0, np.inf)
        np.divide(
            abs_gaps,
            self._floors,
            out=self.gaps,
            where=(abs_gaps > 0) & (self._floors > 0),
        )

    def _best_duals(self, linear: np.ndarray, quadratic: np.ndarray) -> np.ndarray:
        """Return ``t * linear - t^2 * quadratic`` at the best feasible scaling t of the duals."""
        optimal_t = np.divide(
            linear, 2 * quadratic, out=np.ones_like(linear), where=quadratic > 0
        )
        upper_bounds = [np.inf if fit.loss.squared else 1 for fit in self._problem.fits]
        feasible_t = np.clip(optimal_t, 0, upper_bounds)
        return feasible_t * linear - feasible_t**2 * quadratic

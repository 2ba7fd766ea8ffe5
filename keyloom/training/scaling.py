"""Shard equilibration, which keeps outlier values from slowing down convergence.

Every column has a *scale*, the typical magnitude of its values across all shards. A row with a
value far above its column's scale is divided by a factor. Its target is divided and its cost
multiplied to match, so the objective is unchanged.
"""

from typing import NamedTuple

import numpy as np

from keyloom.training.newton import SparseRows

# Larger scales would exceed the numeric range of the sums that shards exchange.
_MAX_SCALE = 1e12
# A row is scaled down if one of its values exceeds this multiple of its column's scale.
_ROW_NORM_LIMIT = 4.0
# Conflicting rescaled rows converge slowly, so after this many sweeps the limit doubles and the
# extra margin halves with each sweep.
_WARMUP_SWEEPS = 20


def compute_column_stats(rows: SparseRows) -> np.ndarray:
    """Return each column's entry count and sum of inverse magnitudes (magnitudes are at least 1).

    The first column, which is present in every row, uses the largest magnitude in the row.
    """
    magnitudes = np.abs(rows.values)
    np.maximum(magnitudes, 1, out=magnitudes)
    magnitudes[rows.starts] = np.maximum.reduceat(magnitudes, rows.starts)
    inverses = np.divide(1, magnitudes, out=magnitudes)
    return np.stack([np.bincount(rows.columns), np.bincount(rows.columns, inverses)])


def compute_column_scales(
    counts: np.ndarray, inverse_sums: np.ndarray, bias: float
) -> np.ndarray:
    """Compute column scales from the ``compute_column_stats`` totals of all shards.

    Scales are harmonic means, which are robust to large outliers. Each is smoothed with one
    pseudo-count of the typical row magnitude, so a column's only value is compared against that.
    """
    prior = max(inverse_sums[0] / counts[0], 1 / _MAX_SCALE)
    scales = np.minimum((counts + 1) / (inverse_sums + prior), _MAX_SCALE)
    scales[0] = max(bias, 1)
    return scales


class EquilibratedRows(NamedTuple):
    """``rows`` are the input rows divided by ``factors``. ``sizes`` are their squared norms.

    Even a small margin violation is very costly for a rescaled row, so its target is raised by a
    fraction of the tolerance (``cushions``). Convergence is always measured on the true targets.
    """

    rows: SparseRows
    squares: SparseRows
    factors: np.ndarray
    sizes: np.ndarray
    cushions: np.ndarray


def equilibrate(rows: SparseRows, scales: np.ndarray, sweep: int) -> EquilibratedRows:
    """Scale down outlier rows, and compute row norms as if their columns had a common scale."""
    if scales.max() == 1 and np.abs(rows.values).max() <= _ROW_NORM_LIMIT:
        squares = rows.squared()
        ones = np.ones(len(rows.lengths))
        sq_norms = np.add.reduceat(squares.values, rows.starts)
        return EquilibratedRows(rows, squares, ones, sq_norms, 0 * ones)
    growth = 2 ** np.clip(sweep - _WARMUP_SWEEPS, 0, np.log2(_MAX_SCALE))
    entry_scales = scales[rows.columns]
    limits = _ROW_NORM_LIMIT * np.minimum(growth * entry_scales, _MAX_SCALE)
    factors = np.maximum(
        np.maximum.reduceat(np.abs(rows.values) / limits, rows.starts), 1
    )
    scaled = rows.with_values(rows.values / np.repeat(factors, rows.lengths))

    # Exclude the bias from a row's common scale, since it keeps its own.
    inverse_sums = np.add.reduceat(
        np.where(rows.columns > 0, 1 / entry_scales, 0), rows.starts
    )
    row_scales = np.repeat(
        (rows.lengths - 1) / np.maximum(inverse_sums, 1 / _MAX_SCALE), rows.lengths
    )
    normalized = np.where(
        rows.columns > 0, scaled.values * row_scales / entry_scales, scaled.values
    )
    sq_norms = np.add.reduceat(normalized**2, rows.starts)
    return EquilibratedRows(
        scaled, scaled.squared(), factors, sq_norms, (1 - 1 / factors) / growth
    )

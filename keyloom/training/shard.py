"""Executor side of ``consensus``: pack a shard, report its statistics and run local ADMM updates.

This module and its imports depend only on NumPy and Arrow and are shipped with the task, so
executors do not need the package installed. Arrays have one row per fit.

For each fit and feature, a shard sends three values up the tree: its proposed weight times its ADMM
penalty (rho), that penalty, and its dual weight (the dual-weighted sum of its signed rows). It
receives the consensus weight, which is the ratio of the first two sums.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keyloom.training import scaling
from keyloom.training.messages import TreeMessage
from keyloom.training.newton import SparseRows, Springs, solve_subproblem, spans
from keyloom.training.problem import TrainingProblem
from keyloom.training.tree import EXTERNAL_NODE, keys_to_indices, indices_to_keys

# Proposals overshoot the local optimum by this factor, which speeds up convergence.
OVER_RELAXATION = 1.8
# Estimate for a dual that is not known yet, as a fraction of the row's unit dual (see _propose).
_EXPECTED_DUAL = 0.3
# Per-sweep decay of a row's recent dual. A sudden drop in the ADMM penalty would cause overshoot.
_DUAL_DECAY = 0.8
# A dual's step size combines these multiples of its unit dual and of its recent value, so that it
# can reach any magnitude in a few sweeps.
_NORM_STEP_FACTOR = 8
_DUAL_STEP_FACTOR = 12
# After the steady sweeps, the ADMM penalty follows a cosine schedule with this period.
_STEADY_SWEEPS = 40
_CYCLE_SWEEPS = 120
# Number of feature statistics rows at the start of a shard's initial message.
_N_FEATURE_STATS = 3


class PackedShard(NamedTuple):
    """A shard as a sparse matrix, with the per-row data needed by one group of fits.

    ``copies`` counts the examples each row represents, in total and then per trial. ``offsets`` and
    ``forces`` (the initial duals) are empty unless provided, and use NaN for null.
    """

    keys: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    ids: np.ndarray
    truth: np.ndarray
    copies: np.ndarray
    offsets: np.ndarray
    forces: np.ndarray


class TaskState(NamedTuple):
    """State kept between sweeps: each feature's shard count and scale, and each row's duals."""

    holders: np.ndarray
    scales: np.ndarray
    forces: np.ndarray
    recent_forces: np.ndarray


class _ConsensusPoint(NamedTuple):
    """Consensus weights, their scores, and the shard's ADMM multipliers (``tension``)."""

    weights: np.ndarray
    scores: np.ndarray
    tension: np.ndarray


def pack_shard(problem: TrainingProblem, examples: pa.Table) -> list[PackedShard]:
    """Pack a shard's examples into one ``PackedShard`` per group of fits.

    Rows are sorted by id and columns by key, so the result does not depend on the input order.
    The bias is the first column and the first entry of every row.

    Entries are written to their final positions one batch at a time, to avoid a sorted copy.
    """
    order = np.argsort(examples["id"].to_numpy(), kind="stable")
    sizes = pc.list_value_length(examples["indices"]).to_numpy().astype(np.int64)
    lengths = sizes[order] + 1
    starts = np.empty_like(sizes)
    starts[order] = lengths.cumsum() - lengths + 1

    def flatten_column(name: str, bias_entry: np.generic) -> np.ndarray:
        flattened = np.full(lengths.sum(), bias_entry)
        offset = 0
        for batch in examples[name].chunks:
            batch_rows = slice(offset, offset + len(batch))
            offset = offset + len(batch)
            entries = pc.list_flatten(batch).to_numpy(zero_copy_only=False)
            flattened[spans(starts[batch_rows], sizes[batch_rows])] = entries
        return flattened

    def to_matrix(name: str) -> np.ndarray:
        return (
            pc.list_flatten(examples[name])
            .to_numpy()
            .reshape(len(examples), -1)[order]
            .T
        )

    keys, columns = _factorize_keys(
        indices_to_keys(flatten_column("indices", np.int64(0)))
    )
    matrix = (
        keys,
        lengths,
        columns,
        flatten_column("amounts", np.float64(max(problem.bias, 0))),
    )
    row_data = (
        examples["id"].to_numpy()[order],
        examples["label"].to_numpy()[order],
        to_matrix("copies"),
    )
    offsets = to_matrix("offsets")
    duals = to_matrix("forces")
    n_groups = problem.tree.n_groups
    return [
        PackedShard(
            *matrix, *row_data, offsets[group::n_groups], duals[group::n_groups]
        )
        for group in range(n_groups)
    ]


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the inverse indices, using half the memory of ``np.unique``."""
    distinct = np.sort(keys)
    distinct = distinct[np.append(True, distinct[1:] != distinct[:-1])]
    return distinct, np.searchsorted(distinct, keys).astype(
        np.min_scalar_type(len(distinct))
    )


def agree(problem: TrainingProblem, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's consensus weights and half the squared norm of each fit's dual weights.

    If ``by_forces`` is set, the summed dual weights are the model and follow the consensus weights.
    """
    proposals, rho, dual_weights = np.split(sums, 3)
    consensus = (
        np.vstack([proposals / rho, dual_weights])
        if problem.by_forces
        else proposals / rho
    )
    return consensus, np.square(dual_weights, dtype=float).sum(axis=1) / 2


def build_weights_table(
    problem: TrainingProblem, multiples: np.ndarray, node: int, keys, sums
) -> pa.Table:
    """Return the non-zero weights of a root node as ``(trial, label, idx, weight)``."""
    slots = problem.slots(node)
    weights = agree(problem, sums)[0][-len(slots) :] * multiples[slots, None]
    fits, columns = np.nonzero(weights)
    trials, labels = np.array([problem.fits[slot][:2] for slot in slots], np.int32).T
    arrays = (
        trials[fits],
        labels[fits],
        keys_to_indices(keys)[columns],
        weights[fits, columns],
    )
    return pa.table(list(arrays), names=["trial", "label", "idx", "weight"])


def announce_weights(problem: TrainingProblem, weights: pa.Table) -> TreeMessage:
    """Build a root node's warm-start message from ``(node, trial, label, idx, weight)`` rows."""
    node = weights["node"][0].as_py()
    names = ("trial", "label", "idx", "weight")
    trials, labels, indices, values = (weights[name].to_numpy() for name in names)
    keys, columns = np.unique(indices_to_keys(indices), return_inverse=True)
    fits = [problem.fits[slot] for slot in problem.slots(node)]
    sums = np.zeros((_N_FEATURE_STATS + 2 * len(fits), len(keys)))
    for row, fit in zip(sums[-len(fits) :], fits):
        fit_mask = (trials == fit.trial) & (labels == fit.label)
        row[columns[fit_mask]] = values[fit_mask]
    return TreeMessage(node, EXTERNAL_NODE, keys, sums)


class ShardTask:
    """Trains one group of fits on one shard."""

    def __init__(self, problem: TrainingProblem, task_id: int, packed: PackedShard):
        self.problem = problem
        self._number = task_id
        self._packed = packed
        self.slots = problem.slots(task_id)
        self._fits = [problem.fits[slot] for slot in self.slots]
        columns = packed.columns.astype(np.int64)
        self._rows = SparseRows(
            packed.lengths, columns, packed.values, len(packed.keys)
        )

    def announce(self) -> list[TreeMessage]:
        """Build the initial messages, which report the shard's features and column statistics.

        If initial duals were provided, their dual weights follow, then placeholder rows for the
        initial weights.
        """
        warm_start = np.zeros((2 * len(self._packed.forces), self._rows.width))
        for fit_idx, duals in enumerate(self._packed.forces):
            signs, _, counts = self._roles(fit_idx)
            warm_start[fit_idx] = self._rows.weighted_sum(
                counts * signs * np.nan_to_num(duals)
            )
        sums = np.vstack(
            [
                np.ones(self._rows.width),
                scaling.compute_column_stats(self._rows),
                warm_start,
            ]
        )
        return self.problem.tree.send_up(0, self._number, self._packed.keys, sums)

    def begin(
        self, sent: np.ndarray, sums: np.ndarray
    ) -> tuple[TaskState, list[TreeMessage]]:
        """Compute the first proposals from this task's initial message and the global sums.

        Initial duals restore the solver state however the rows are now partitioned: a shard's ADMM
        multipliers are its local dual weights minus its share of the global ones.
        """
        shard_counts = sums[0]
        scales = scaling.compute_column_scales(
            *sums[1:_N_FEATURE_STATS], self.problem.bias
        )
        if len(self._packed.forces):
            (local_dual_weights, _), (dual_weights, consensus) = (
                np.split(x[_N_FEATURE_STATS:], 2) for x in (sent, sums)
            )
            initial_duals = self._packed.forces
            multipliers = local_dual_weights - dual_weights / shard_counts
        else:
            initial_duals = np.full((len(self._fits), len(self._packed.ids)), np.nan)
            consensus = multipliers = np.zeros((len(self._fits), self._rows.width))
        state = TaskState(
            shard_counts, scales, np.nan_to_num(initial_duals), initial_duals.copy()
        )
        outputs = np.empty((3, *consensus.shape), self.problem.precision)
        equilibrated = scaling.equilibrate(self._rows, scales, 1)
        for fit_idx in range(len(self._fits)):
            point = _ConsensusPoint(
                consensus[fit_idx],
                equilibrated.rows.times(consensus[fit_idx]),
                multipliers[fit_idx],
            )
            outputs[:, fit_idx] = self._propose(fit_idx, 1, equilibrated, state, point)
        return state, self._send(outputs)

    def advance(
        self,
        sweep: int,
        frozen: np.ndarray,
        memory: TaskState,
        sent: np.ndarray,
        reply: TreeMessage,
    ) -> tuple[TaskState, list[TreeMessage], np.ndarray]:
        """Compute the next proposals and this shard's convergence metrics for the previous sweep.

        Fits marked in ``frozen`` resend their previous proposals.
        """
        memory, outputs = TaskState(*(field.copy() for field in memory)), np.stack(
            np.split(sent, 3)
        )
        equilibrated = scaling.equilibrate(self._rows, memory.scales, sweep)
        metrics = np.zeros((len(self.problem.fits), 2 + len(self.problem.multiples)))
        for fit_idx, (slot, weights) in enumerate(
            zip(self.slots, self.model(reply.sums))
        ):
            with np.errstate(over="ignore", invalid="ignore"):
                scores = self._rows.times(weights)
                metrics[slot] = self._measure(fit_idx, memory, weights, scores)
            if not frozen[slot]:
                start = reply.sums[fit_idx].astype(float)
                if self.problem.by_forces or equilibrated.rows is not self._rows:
                    scores = equilibrated.rows.times(start)
                point = _ConsensusPoint(
                    start,
                    scores,
                    tension=outputs[0, fit_idx] - outputs[1, fit_idx] * start,
                )
                outputs[:, fit_idx] = self._propose(
                    fit_idx, sweep, equilibrated, memory, point
                )
        metrics[self.slots, 1] += reply.totals
        return memory, self._send(outputs), metrics

    def model(self, consensus: np.ndarray) -> np.ndarray:
        """Extract the weights used for convergence checks and for the final model."""
        return consensus[-len(self._fits) :].astype(float)

    def held_out(self, weights: np.ndarray) -> pa.Table:
        """Return ``(trial, id, label, copies, prediction, score)`` for each trial's held-out rows.

        The prediction is the top-scoring label among this task's fits; ties go to the smallest.
        """
        packed, tables = self._packed, []
        trials, labels = np.array([fit[:2] for fit in self._fits], np.int32).T
        for trial in np.unique(trials):
            held_out_counts = packed.copies[0] - packed.copies[1 + trial]
            mask = held_out_counts > 0
            rows = self._rows.where(mask)
            scores = np.array(
                [
                    rows.times(class_weights)
                    for class_weights in weights[trials == trial]
                ]
            )
            columns = {
                "trial": np.full(mask.sum(), trial),
                "id": packed.ids[mask],
                "label": packed.truth[mask],
                "copies": held_out_counts[mask],
                "prediction": labels[trials == trial][scores.argmax(axis=0)],
                "score": scores.max(axis=0),
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    def supports(
        self, weights: np.ndarray, memory: TaskState, safe_margin: float
    ) -> pa.Table:
        """Return ``(label, id, sign, coefficient, margin)`` for candidate support vectors.

        These are the rows that have a positive dual or exceed their target by at most
        ``safe_margin``.
        """
        tables = []
        for fit_idx, fit in enumerate(self._fits):
            signs, targets, counts = self._roles(fit_idx)
            margins = signs * self._rows.times(weights[fit_idx]) - targets
            mask = (counts > 0) & (
                (memory.forces[fit_idx] > 0) | (margins <= safe_margin)
            )
            columns = {
                "label": np.full(mask.sum(), fit.label, np.int32),
                "id": self._packed.ids[mask],
                "sign": signs[mask].astype(np.int32),
                "coefficient": memory.forces[fit_idx][mask],
                "margin": margins[mask],
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    def _roles(self, fit_idx: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's sign, target margin and example count for one fit."""
        packed, fit = self._packed, self._fits[fit_idx]
        signs = np.where(packed.truth == fit.label, 1.0, -1.0)
        counts = packed.copies[1 + fit.trial]
        if not len(packed.offsets):
            return signs, np.ones(len(signs)), counts.astype(float)
        targets = 1 - signs * packed.offsets[fit_idx]
        return signs, np.nan_to_num(targets), np.where(np.isnan(targets), 0.0, counts)

    def _measure(
        self, fit_idx: int, memory: TaskState, weights: np.ndarray, scores: np.ndarray
    ) -> list:
        """Compute ``ConvergenceTracker`` metrics on all rows, without shrinking or rescaling."""
        (signs, targets, counts), loss = self._roles(fit_idx), self._fits[fit_idx].loss
        duals = memory.forces[fit_idx]
        margins = np.where(counts > 0, signs * scores, 0)
        l2_penalty = (weights / memory.holders) @ weights / 2
        objectives = (
            counts @ loss.of(targets - multiple * margins) + multiple**2 * l2_penalty
            for multiple in self.problem.multiples
        )
        return [
            (counts * duals) @ targets,
            counts @ duals**2 * loss.give / 2,
            *objectives,
        ]

    def _propose(
        self,
        fit_idx: int,
        sweep: int,
        scaled: scaling.EquilibratedRows,
        memory: TaskState,
        point: _ConsensusPoint,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the local ADMM update for one fit, and update its duals in ``memory`` in place."""
        (rows, squares, factors, sq_norms, extra_margins), (
            start,
            scores,
            multipliers,
        ) = (scaled, point)
        loss = self._fits[fit_idx].loss
        signs, targets, counts = self._roles(fit_idx)
        # The unit dual is roughly the value at which a row would reach its target on its own.
        unit_duals = 1 / (counts * sq_norms + 0.1 / loss.cost)
        duals = memory.forces[fit_idx] * factors
        recent_duals = np.maximum(
            duals, _DUAL_DECAY * memory.recent_forces[fit_idx] * factors
        )
        is_new = np.isnan(recent_duals)
        weighted_duals = counts * np.where(
            is_new, _EXPECTED_DUAL * unit_duals, recent_duals
        )
        recent_duals[is_new] = 0

        l2_share = 1 / memory.holders
        is_shared = memory.holders > 1
        rho = _compute_admm_penalty(
            l2_share, squares.weighted_sum(weighted_duals), sweep
        )
        penalty = l2_share + is_shared * rho
        center = is_shared * (rho * start - multipliers) / penalty

        scaled_targets = targets / factors + extra_margins * self.problem.tolerance
        step_sizes = _NORM_STEP_FACTOR * unit_duals + _DUAL_STEP_FACTOR * recent_duals
        slack = scaled_targets - signs * scores + duals / step_sizes
        dual_slopes = 1 / (1 / step_sizes + loss.give / factors / factors)
        terms = Springs(rows, signs, counts, dual_slopes, loss.largest_force * factors)
        # Inexact local solves must become increasingly accurate for ADMM to converge.
        reduction = 10 ** np.clip(sweep / 3, 3, 9)
        weights, duals, dual_weights = solve_subproblem(
            terms, start, slack, penalty, center, reduction
        )

        memory.forces[fit_idx], memory.recent_forces[fit_idx] = (
            duals / factors,
            recent_duals / factors,
        )
        relaxation = np.where(is_shared, OVER_RELAXATION if sweep > 1 else 1, 1)
        return (
            rho * (start + relaxation * (weights - start)) + multipliers,
            rho,
            dual_weights,
        )

    def _send(self, outputs: np.ndarray) -> list[TreeMessage]:
        sums = outputs.reshape(-1, self._rows.width)
        return self.problem.tree.send_up(0, self._number, self._packed.keys, sums)


def _compute_admm_penalty(
    l2_share: np.ndarray, curvature: np.ndarray, sweep: int
) -> np.ndarray:
    """Compute the per-feature ADMM penalty (rho) on deviations from the consensus weights.

    ADMM converges fastest when rho grows with the square root of the curvature (Giselsson and Boyd,
    2017), and linearly with it where many rows constrain a weight. The duals indicate which rows
    contribute curvature. When feature scales vary widely, no single value suits all directions, so
    long runs cycle through weaker penalties.
    """
    base_rho = (
        2 * np.sqrt(l2_share**2 + 4 * np.sqrt(l2_share) * curvature) + curvature / 5
    )
    phase = 2 * np.pi * max(sweep - _STEADY_SWEEPS, 0) / _CYCLE_SWEEPS
    return base_rho ** float(0.55 + 0.45 * np.cos(phase))

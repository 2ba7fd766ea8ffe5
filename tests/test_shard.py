"""Tests of the training tasks on small generated problems, with message passing simulated."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.training import newton
from tests import brute_force
from tests.brute_force import (
    BIAS_INDEX,
    ExactSvm,
    hinge_lower_bound,
    filter_labeled,
    primal_objective,
)
from tests.by_hand import fit
from tests.helpers import make_noisy_examples

VALUES = st.sampled_from([0.0, 1e-6, 0.3, 1.0, -1.0, 40.0, -3000.0])
VECTORS = st.dictionaries(st.sampled_from([1, 2, 3, 4, 2**40]), VALUES)
EXAMPLES = st.lists(
    st.tuples(st.none(), st.integers(0, 2), VECTORS), min_size=1, max_size=25
)
TOLERANCE = 0.001


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(EXAMPLES, st.sampled_from([0.125, 8.0]), st.sampled_from([0.0, 1.0]))
def test_solution_is_coordinate_wise_optimal(examples, cost, bias):
    weights, _ = fit(examples, cost, bias, tolerance=TOLERANCE)
    objective = primal_objective(weights, examples, 1, cost, bias=bias)
    for idx, weight in weights.items():
        for delta in (-1, -1e-2, -1e-4, 1e-4, 1e-2, 1):
            perturbed_objective = primal_objective(
                weights | {idx: weight + delta}, examples, 1, cost, bias=bias
            )
            assert objective <= (1 + TOLERANCE) * perturbed_objective


def read_scaled_examples(data_dir, scale):
    return [
        (row_id, label, {idx: scale * value for idx, value in vector.items()})
        for row_id, label, vector in filter_labeled(brute_force.examples(data_dir))
    ]


@pytest.mark.parametrize(("scale", "n_shards"), [(0.01, 4), (1, 4), (1, 32), (100, 4)])
def test_converges_quickly_across_feature_scales_and_shard_counts(
    data_dir, scale, n_shards
):
    examples = read_scaled_examples(data_dir, scale)
    weights, n_sweeps = fit(examples, cost=8, n_shards=n_shards, tolerance=0.008)
    _, n_hinge_sweeps = fit(examples, n_shards=n_shards, squared=False, tolerance=0.02)
    assert max(n_sweeps, n_hinge_sweeps) <= 30
    assert (
        primal_objective(weights, examples, 1, 8)
        <= 1.008 * ExactSvm(examples, 8).minimum[1]
    )


def test_converges_with_feature_values_a_million_times_the_bias(data_dir):
    examples = read_scaled_examples(data_dir, 1e6)
    weights, _ = fit(examples, cost=8, n_shards=4, tolerance=0.008)
    assert (
        primal_objective(weights, examples, 1, 8)
        < primal_objective({}, examples, 1, 8) / 10
    )


def test_offset_is_added_to_score_and_null_offset_excludes_example():
    examples = [(None, 1, {}), (None, 1, {}), (None, 2, {7: 1.0})]
    weights, _ = fit(examples, offsets=[0.25, None, None], tolerance=1e-7)
    assert weights == {BIAS_INDEX: pytest.approx(0.5, abs=1e-3)}
    assert fit(examples, offsets=[None] * 3) == ({}, 1)


FOUR_ROWS = [
    (0, 1, {1: 1.0, 2: 0.5}),
    (1, 2, {1: -1.0}),
    (2, 1, {2: 1.0}),
    (3, 2, {1: 0.4}),
]


@pytest.mark.parametrize("squared", [True, False])
@pytest.mark.parametrize("sign", [1, -1])
@pytest.mark.parametrize(
    ("examples", "idx"),
    [
        (FOUR_ROWS, 1),
        (FOUR_ROWS, 9),
        (filter_labeled(make_noisy_examples(300))[3:], 15),
    ],
)
def test_sweep_count_is_insensitive_to_outlier_magnitude(examples, idx, sign, squared):
    (row_id, label, vector), *other_examples = examples
    power = 1 + squared
    sweep_counts = []
    objectives = []
    for magnitude in (1e3, 1e6, 1e20, 1e200):
        with_outlier = [
            (row_id, label, vector | {idx: sign * magnitude}),
            *other_examples,
        ]
        weights, n_sweeps = fit(with_outlier, squared=squared, tolerance=0.008)
        sweep_counts.append(n_sweeps)
        objectives.append(primal_objective(weights, with_outlier, 1, 1, power))
    assert max(sweep_counts) <= min(min(sweep_counts) + 2, 20)
    assert max(objectives) <= 1.012 * min(objectives)


def test_objective_matches_exact_solver_with_outlier_value():
    examples = [(9, 2, {1: 500.0, 2: 1.0}), *FOUR_ROWS]
    weights, _ = fit(examples, tolerance=1e-5)
    assert (
        primal_objective(weights, examples, 1, 1)
        <= (1 + 1e-5) * ExactSvm(examples, 1).minimum[1]
    )


def test_shrinking_reaches_same_duality_gap_with_less_work(monkeypatch):
    examples = filter_labeled(make_noisy_examples(2000))
    lower_bound = hinge_lower_bound(examples, 1, 1)
    original_times = newton.SparseRows.times
    entry_counts = []

    def counting_times(rows, weights):
        entry_counts.append(len(rows.values))
        return original_times(rows, weights)

    def measure_entries_per_sweep(margin: float) -> float:
        entry_counts.clear()
        monkeypatch.setattr(newton, "SHRINKING_MARGIN", margin)
        weights, n_sweeps = fit(examples, squared=False, tolerance=0.02)
        assert primal_objective(weights, examples, 1, 1, power=1) <= 1.02 * lower_bound
        return sum(entry_counts) / n_sweeps

    monkeypatch.setattr(newton.SparseRows, "times", counting_times)
    assert measure_entries_per_sweep(
        newton.SHRINKING_MARGIN
    ) < 0.6 * measure_entries_per_sweep(np.inf)


def test_incorrectly_shrunk_row_is_restored_to_active_set():
    rows = newton.SparseRows(
        np.array([1, 1]), np.array([0, 0]), np.array([1.0, 1.0]), 1
    )
    ones, signs = np.ones(2), np.array([1.0, -1.0])
    loss_terms = newton.Springs(rows, signs, ones, 10 * ones, np.inf * ones)
    initial_weights = np.zeros(1)
    slack = np.array([3.0, -1.0])
    weights, duals, _ = newton.solve_subproblem(
        loss_terms, initial_weights, slack, np.ones(1), initial_weights, 1e12
    )
    assert weights == pytest.approx([40 / 21]) and duals.all()

"""Tests for the SVM trainer on small problems with a known optimum."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from keyloom.operators.examples import compute_profile
from keyloom.operators.scoring import Scorer
from keyloom.sources.model_files import load_model, save_model
from keyloom.sources.tables import load_table
from keyloom.storage import Generation
from keyloom.training import consensus, problem
from keyloom.training.consensus import TrainingSpec
from keyloom.training.settings import HINGE, SQUARED_HINGE, SvmSettings
from keyloom.training.svm import continue_training, train_binary, train_one_vs_rest
from tests.brute_force import (
    ExactSvm,
    hinge_lower_bound,
    filter_labeled,
    primal_objective,
    split,
)
from tests.comparison import rows
from tests.helpers import (
    create_examples_df,
    create_model,
    make_noisy_examples,
    weights_by_class,
)

OPPOSING_EXAMPLES = [(1, 1, {1: 1.0}), (2, 2, {1: -1.0})]
# The objective is strongly convex, so this tolerance keeps each weight's error below 0.001.
TIGHT_TOLERANCE = 1e-6


def approx_weight(weight: float):
    return pytest.approx(weight, abs=1e-3)


@pytest.mark.parametrize("cost", [1, 8])
def test_squared_hinge_matches_closed_form_optimum(spark, cost):
    settings = SvmSettings(cost, bias=0, tolerance=TIGHT_TOLERANCE)
    model = train_one_vs_rest(create_examples_df(spark, OPPOSING_EXAMPLES), settings)
    weight = 4 * cost / (1 + 4 * cost)
    assert rows(model.weights) == [
        (1, 1, approx_weight(weight)),
        (2, 1, approx_weight(-weight)),
    ]
    assert (model.labels, model.n_dim, model.bias) == ((1, 2), 1, 0)


@pytest.mark.parametrize("cost", [0.25, 1])
def test_hinge_matches_closed_form_optimum(spark, cost):
    settings = SvmSettings(cost, bias=-1, loss=HINGE, tolerance=TIGHT_TOLERANCE)
    [(_, _, weight)] = train_binary(
        create_examples_df(spark, OPPOSING_EXAMPLES), 1, settings
    ).weights.collect()
    assert weight == pytest.approx(min(1, 2 * cost), abs=1e-3)


def test_trains_target_class_without_positive_examples(spark):
    model = train_binary(
        create_examples_df(spark, [(1, 2, {})]),
        1,
        SvmSettings(tolerance=TIGHT_TOLERANCE),
    )
    assert rows(model.weights) == [(1, 0, approx_weight(-2 / 3))]


@pytest.mark.parametrize(("loss", "weight"), [(SQUARED_HINGE, 400 / 801), (HINGE, 1)])
def test_duplicate_examples_all_contribute_to_loss(spark, loss, weight):
    duplicates = [(row_id, 1 if row_id % 4 else 2, {5: 1.0}) for row_id in range(400)]
    settings = SvmSettings(bias=0, loss=loss, tolerance=TIGHT_TOLERANCE)
    [row] = train_binary(
        create_examples_df(spark, duplicates), 1, settings
    ).weights.collect()
    assert row == (1, 5, pytest.approx(weight, abs=1e-3))


def test_unlabeled_input_produces_empty_model(spark):
    model = train_one_vs_rest(create_examples_df(spark, [(1, None, {1: 1.0})]))
    assert (model.labels, rows(model.weights)) == ((), [])


def test_shards_converge_after_cache_eviction(shuffling_spark, monkeypatch):
    shard_counts = []
    original_agreed = consensus._agreed

    def agreed_with_cache_eviction(shards, states, tree, consensus_fn):
        shard_counts.append(tree.n_shards)
        if len(shard_counts) == 3:
            shards.unpersist(blocking=True)
        return original_agreed(shards, states, tree, consensus_fn)

    monkeypatch.setattr(consensus, "_agreed", agreed_with_cache_eviction)
    examples = make_noisy_examples(300)
    settings = SvmSettings(cost=8, bias=2, shard_entries=600)
    model = train_one_vs_rest(create_examples_df(shuffling_spark, examples), settings)

    assert len(shard_counts) > 3 and set(shard_counts) == {3}
    exact_svm = ExactSvm(examples, 8, bias=2)
    weights = weights_by_class(model)
    for label in exact_svm.labels:
        objective = primal_objective(
            weights[label], filter_labeled(examples), label, 8, bias=2
        )
        assert objective <= (1 + settings.tolerance) * exact_svm.minimum[label]


def test_shards_converge_with_hinge_loss(spark):
    examples = filter_labeled(make_noisy_examples(300))
    settings = SvmSettings(loss=HINGE, tolerance=0.03, shard_entries=400)
    weights = weights_by_class(
        train_binary(create_examples_df(spark, examples), 1, settings)
    )[1]
    assert primal_objective(
        weights, examples, 1, 1, power=1
    ) <= 1.03 * hinge_lower_bound(examples, 1, 1)


def test_sharding_distributes_rows_without_skew_from_duplicates(spark, data_dir):
    examples_df = load_table(spark, data_dir, "examples").where("label IS NOT NULL")
    profile = compute_profile(examples_df)
    duplicates_df = examples_df.limit(1).select(
        "*", F.explode(F.array_repeat(F.lit(0), profile.n_rows))
    )
    specs = [TrainingSpec((1,), 1.0)]
    n_shards = consensus._problem(spark, specs, profile, SvmSettings()).tree.n_shards
    sharded_df = consensus._shard_examples(
        examples_df.union(duplicates_df.drop("col")), specs, n_shards
    )
    by_partition = sharded_df.groupBy(F.spark_partition_id())
    partition_counts = by_partition.agg(
        F.count("*"), F.expr("sum(copies[0])")
    ).collect()
    assert sum(n_examples for *_, n_examples in partition_counts) == 2 * profile.n_rows
    assert max(n_rows for _, n_rows, _ in partition_counts) < 0.65 * profile.n_rows


def test_deep_multi_block_tree_converges_and_supports_warm_start(spark, monkeypatch):
    monkeypatch.setattr(problem, "FAN_IN", 2)
    monkeypatch.setattr(problem, "WEIGHTS_PER_BLOCK", 100)
    examples = filter_labeled(make_noisy_examples(60))
    specs = [TrainingSpec((1,), 1.0)]
    examples_df = create_examples_df(spark, examples).withColumn(
        "forces", F.expr("array(double(NULL))")
    )
    profile = compute_profile(examples_df)
    settings = SvmSettings(tolerance=0.02, shard_entries=70)
    with consensus.solve(examples_df, specs, profile, settings) as solution:
        weights_df = solution.weights()
        supports_df = solution.supports(safe_margin=1e9)
    assert solution.problem.tree == (5, 1, 2, (0, 1, 2, 2))
    weights_by_idx = {idx: weight for *_, idx, weight in weights_df.collect()}
    assert (
        primal_objective(weights_by_idx, examples, 1, 1)
        <= 1.02 * ExactSvm(examples, 1).minimum[1]
    )

    warm_start_df = examples_df.drop("forces").join(
        supports_df.selectExpr("id", "array(coefficient) forces"), "id"
    )
    with consensus.solve(
        warm_start_df, specs, profile, settings, weights_df
    ) as warm_solution:
        assert warm_solution.n_sweeps == 1 < solution.n_sweeps


def test_iteration_shuffles_only_messages(spark, monkeypatch):
    plans = []

    def checkpoint_with_plan_capture(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return Generation(df)

    monkeypatch.setattr(consensus, "Generation", checkpoint_with_plan_capture)
    train_binary(create_examples_df(spark, make_noisy_examples(30)), 1)
    assert len(plans) > 3 and not any(
        "ENSURE_REQUIREMENTS" in plan for plan in plans[1:]
    )


def test_dropping_stale_checkpoint_deletes_only_its_files(spark):
    stale = Generation(spark.range(3))
    current = Generation(spark.range(4))
    stale.drop()
    assert not Path(stale._path.removeprefix("file:")).exists()
    assert current.rows.count() == 4


def test_saved_binary_model_predicts_by_score_sign(spark, tmp_path):
    trained_model = train_binary(
        create_examples_df(spark, OPPOSING_EXAMPLES), 2, SvmSettings(bias=0)
    )
    save_model(trained_model, str(tmp_path))
    model = load_model(spark, str(tmp_path))
    predictions = rows(
        Scorer(model).predict(
            create_examples_df(spark, [*OPPOSING_EXAMPLES, (3, None, {})])
        )
    )
    assert (model.labels, model.target) == ((-1, 1), 2)
    assert [sign for _, sign, _ in predictions] == [-1, 1, -1]
    assert [score for *_, score in predictions] == pytest.approx(
        [-0.8, 0.8, 0], abs=0.04
    )


def test_continue_training_regularizes_toward_base_weights(spark):
    base_model = create_model(spark, [(1, 1, 0.25), (1, 9, 3.0), (3, 1, -2.0)], bias=0)
    examples_df = create_examples_df(spark, [(1, 2, {1: 1.0}), (2, None, {9: 1.0})])
    model = continue_training(
        base_model, examples_df, SvmSettings(tolerance=TIGHT_TOLERANCE)
    )
    expected = [
        (1, 1, approx_weight(-7 / 12)),
        (1, 9, 3.0),
        (2, 1, approx_weight(2 / 3)),
        (3, 1, -2.0),
    ]
    assert (rows(model.weights), model.labels, model.n_dim) == (expected, (1, 2, 3), 9)
    assert rows(continue_training(base_model, examples_df.limit(0)).weights) == rows(
        base_model.weights
    )


@pytest.mark.parametrize(
    "setting", [{"cost": 0}, {"tolerance": -1}, {"loss": "logistic"}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        SvmSettings(**setting)

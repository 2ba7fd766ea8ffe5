"""Tests that training task memory stays bounded regardless of example and class counts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyloom.operators.examples import DatasetProfile, compute_profile
from keyloom.storage import Generation
from keyloom.training import consensus, messages, problem, visits
from keyloom.training.consensus import TrainingSpec
from keyloom.training.newton import HingeLoss
from keyloom.training.problem import FAN_IN, BinaryFit, TrainingProblem, lay_out
from keyloom.training.settings import SvmSettings
from keyloom.training.shard import PackedShard
from keyloom.training.svm import train_binary
from keyloom.training.tree import Tree
from tests.helpers import create_examples_df, make_noisy_examples


@pytest.mark.parametrize("n_fits", [1, 33, 99])
@pytest.mark.parametrize("n_rows", [10**5, 10**6, 10**7])
def test_estimated_task_memory_stays_under_32_mb(n_fits, n_rows):
    width, n_entries = 100_000, 80 * n_rows
    tree = lay_out(
        n_fits, n_rows, n_entries, width, SvmSettings().shard_entries, cores=12
    )
    state_bytes = -(-n_fits // tree.n_groups) * 16 * (width + n_rows / tree.n_shards)
    assert 12 * n_entries / tree.n_shards + state_bytes < 32e6


@pytest.mark.parametrize("given", [["offsets"], ["offsets", "forces"]])
@pytest.mark.parametrize("n_classes", [33, 1000])
def test_shard_size_accounts_for_offsets_and_dual_coefficients(spark, given, n_classes):
    examples_df = create_examples_df(spark, [(1, 1, {1: 1.0})])
    examples_df = examples_df.withColumns(
        dict.fromkeys(given, F.array_repeat(F.lit(0.0), n_classes))
    )
    profile = DatasetProfile(
        tuple(range(n_classes)), n_rows=10**6, n_entries=2 * 10**6, max_idx=100
    )
    training_problem = consensus._problem(
        spark, [TrainingSpec(profile.labels, 1)], profile, SvmSettings(), examples_df
    )
    assert (
        8 * len(given) * n_classes * profile.n_rows / training_problem.tree.n_shards
        <= 32e6
    )


def test_shard_is_emitted_as_one_compressed_batch_per_task():
    row = {
        "shard": 1,
        "label": 0,
        "indices": [1, 2, 3, 4],
        "amounts": [0.5] * 4,
        "copies": [1, 1],
    }
    row |= {"offsets": [0.0] * 3, "forces": [0.0] * 3}
    examples = pa.Table.from_pylist([row | {"id": row_id} for row_id in range(1000)])
    fits = tuple(BinaryFit(0, label, HingeLoss(1.0, True)) for label in range(3))
    batches = list(
        visits.first(
            TrainingProblem(fits, Tree(2, 3, FAN_IN, (0, 0)), 1.0, 0.01), examples
        )
    )

    assert [batch["task"].to_pylist() for batch in batches] == [[3], [4], [5]]
    compressed = batches[0]["examples"][0].as_buffer()
    packed = PackedShard(*messages.decode(messages.decompress(compressed)))
    assert np.array_equal(packed.values, [1, 0.5, 0.5, 0.5, 0.5] * 1000)
    assert len(compressed) < packed.values.nbytes / 4


def test_shards_with_few_distinct_features_are_not_replicated_per_class(
    spark, monkeypatch
):
    monkeypatch.setattr(problem, "WEIGHTS_PER_BLOCK", 100)
    entry_sql = "named_struct('idx', at * 1000000L + id % 4, 'value', 0.2 + id / 1e4)"
    features = F.expr(f"transform(sequence(1, 19), at -> {entry_sql}) AS features")
    examples_df = spark.range(200).select(F.expr("int(id % 4) AS label"), features)
    profile = compute_profile(examples_df)
    settings = SvmSettings(tolerance=1, shard_entries=2000)
    with consensus.solve(
        examples_df, [TrainingSpec(profile.labels, 1.0)], profile, settings
    ) as solution:
        assert solution.problem.tree[:2] == (2, 1)


def test_shards_are_persisted_disk_only_without_initial_state(spark, monkeypatch):
    cache_info = set()
    original_agreed = consensus._agreed

    def agreed_with_cache_capture(shards, *args):
        cache_info.add(
            (
                *shards.columns,
                shards.storageLevel.useDisk,
                shards.storageLevel.useMemory,
            )
        )
        return original_agreed(shards, *args)

    monkeypatch.setattr(consensus, "_agreed", agreed_with_cache_capture)
    train_binary(create_examples_df(spark, [(1, 1, {1: 1.0}), (2, 2, {1: -1.0})]), 1)
    assert cache_info == {("task", "examples", True, False)}


def test_shuffles_from_previous_iterations_are_released(spark, monkeypatch):
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    shuffle_counts = []
    retained_dfs = []
    original_agreed = consensus._agreed

    def agreed_with_shuffle_count(*args):
        shuffle_counts.append(tracker.shuffleStatuses().size())
        return original_agreed(*args)

    monkeypatch.setattr(consensus, "_agreed", agreed_with_shuffle_count)
    monkeypatch.setattr(
        consensus, "Generation", lambda df: retained_dfs.append(df) or Generation(df)
    )
    train_binary(create_examples_df(spark, make_noisy_examples(30)), 1)
    assert len(shuffle_counts) > 2 and max(shuffle_counts) == shuffle_counts[0]


@pytest.mark.parametrize("width", [24_000, 300_000])
def test_full_precision_weights_do_not_increase_task_memory(spark, monkeypatch, width):
    class PlanningComplete(Exception):
        pass

    def stop_after_planning(sharded_df, training_problem):
        raise PlanningComplete(training_problem.tree)

    monkeypatch.setattr(consensus, "_pack", stop_after_planning)
    profile = DatasetProfile(
        tuple(range(33)), n_rows=10**6, n_entries=10**8, max_idx=width
    )
    examples_df = create_examples_df(spark, [(1, 1, {1: 1.0})])
    specs = [TrainingSpec(profile.labels, 1)]
    monkeypatch.setattr(consensus, "_shard_width", lambda *_: width)
    with pytest.raises(PlanningComplete) as exc_info:
        consensus.solve(
            examples_df, specs, profile, SvmSettings(), by_forces=True
        ).__enter__()
    [tree] = exc_info.value.args
    assert (
        33 / tree.n_groups * (40 * width + 16 * profile.n_rows / tree.n_shards) <= 16e6
    )

"""The number of shard copies held by a packing task does not grow with runs or classes."""

from keyloom.operators.examples import filter_labeled
from keyloom.training import consensus, visits
from keyloom.training.consensus import TrainingSpec
from keyloom.training.newton import HingeLoss
from keyloom.training.problem import FAN_IN, BinaryFit, TrainingProblem
from keyloom.training.tree import Tree
from tests.helpers import create_examples_df, make_noisy_examples


def test_shard_is_stored_once_and_distributed_to_tasks_of_all_runs(spark):
    specs = [TrainingSpec((0, 1, 7), 1.0)] * 3
    fits = tuple(
        BinaryFit(run, label, HingeLoss(1.0, True))
        for run in range(3)
        for label in (0, 1, 7)
    )
    sharded_df = consensus._shard_examples(
        filter_labeled(create_examples_df(spark, make_noisy_examples(60))), specs, 2
    )
    packed_table = consensus._pack(
        sharded_df, TrainingProblem(fits, Tree(2, 9, FAN_IN, (0, 0)), 1.0, 0.01)
    ).toArrow()

    stored_shards = packed_table.sort_by("task")["examples"].drop_null().to_pylist()
    assert len(stored_shards) == 2
    copies = [
        batch.to_pylist()
        for batch in visits.hand_out(packed_table.sort_by("task").to_batches())
    ]
    assert copies == [
        [{"task": task, "examples": stored_shards[task // 9]}] for task in range(18)
    ]

"""Tests that warm-start weights load in batches whose size is independent of the class count."""

import numpy as np

from keyloom.training import consensus, messages, shard
from keyloom.training.newton import HingeLoss
from keyloom.training.problem import FAN_IN, BinaryFit, TrainingProblem
from keyloom.training.tree import Tree, keys_to_indices


def test_task_receives_warm_start_weights_for_one_class_group(spark, monkeypatch):
    original_announce_weights = shard.announce_weights

    def checked_announce_weights(problem, weights):
        if len(weights["label"].unique()) > 2:
            raise MemoryError("the weights of several groups came together")
        return original_announce_weights(problem, weights)

    monkeypatch.setattr(shard, "announce_weights", checked_announce_weights)
    fits = tuple(BinaryFit(0, label, HingeLoss(1.0, True)) for label in range(6))
    problem = TrainingProblem(fits, Tree(2, 3, FAN_IN, (0, 1)), 1.0, 0.01)
    columns = (
        "0 AS trial",
        "int(id % 6) AS label",
        "id div 6 AS idx",
        "double(id) AS weight",
    )
    messages_df = consensus._warm_start_messages(
        spark.range(120).selectExpr(*columns), problem
    )

    received = messages.read(messages_df.toArrow())
    assert [message.node for message in received] == list(range(6))
    assert sum(len(message.keys) for message in received) == 60
    for node, _, keys, sums, _ in received:
        assert np.array_equal(
            sums[-2:], np.add.outer(problem.slots(node), 6 * keys_to_indices(keys))
        )

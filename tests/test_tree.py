"""Tests for the aggregation tree that sums the shards' local updates."""

from itertools import chain

import numpy as np
import pytest

from keyloom.training.problem import FAN_IN, WEIGHTS_PER_BLOCK, lay_out
from keyloom.training.tree import Tree, keys_to_indices, indices_to_keys
from tests import brute_force
from tests.brute_force import ExactSvm, filter_labeled, primal_objective
from tests.by_hand import all_reduce, reduce_up_tree, fit


def make_random_outboxes(tree: Tree, n_features: int = 2000) -> dict:
    rng, outboxes = np.random.default_rng(0), {}
    for task in range(tree.n_nodes(0)):
        keys = np.unique(indices_to_keys(rng.integers(n_features, size=200)))
        outboxes[task] = tree.send_up(0, task, keys, rng.random((2, len(keys))))
    return outboxes


def test_indices_round_trip_through_keys():
    indices = np.array([0, 1, 2, 2**40, 2**63 - 1])
    assert keys_to_indices(indices_to_keys(indices)).tolist() == indices.tolist()


@pytest.mark.parametrize("n_shards", [1, 3, 4, 10, 28])
def test_all_reduce_returns_sums_for_each_shards_features(n_shards):
    tree = Tree.over(n_shards, n_groups=2, fan_in=3, shard_blocks=0.5, model_blocks=9)
    outboxes = make_random_outboxes(tree)
    expected = np.zeros((2, 2, 2000))
    for message in chain(*outboxes.values()):
        expected[message.sender % 2][:, keys_to_indices(message.keys)] += message.sums

    replies = all_reduce(
        tree, chain(*outboxes.values()), lambda sums: (sums, sums.sum(axis=1))
    )
    for task, outbox in outboxes.items():
        assert replies[task].keys.tolist() == [
            key for message in outbox for key in message.keys
        ]
        expected_sums = expected[task % 2][:, keys_to_indices(replies[task].keys)]
        assert np.allclose(replies[task].sums, expected_sums)
    assert np.allclose(
        sum(reply.totals for reply in replies.values()), expected.sum(axis=(0, 2))
    )


@pytest.mark.parametrize(("n_shards", "n_messages"), [(4, 4), (32, 34), (256, 272)])
def test_message_count_scales_linearly_with_shards(n_shards, n_messages):
    tree = lay_out(
        1, 10 * n_shards, 190 * n_shards, max_idx=2000, shard_entries=200, cores=1
    )
    levels = reduce_up_tree(tree, chain(*make_random_outboxes(tree).values()))
    inbox_sizes = [len(inbox) for level in levels for inbox in level.values()]
    assert (tree.n_shards, sum(inbox_sizes)) == (n_shards, n_messages)
    assert max(inbox_sizes) <= FAN_IN


def test_message_count_is_subquadratic_when_model_grows_with_data():
    def messages_per_task(n_shards: int) -> float:
        n_features = n_shards * 10**6
        tree = lay_out(
            33, n_shards * 10**5, n_shards * 7_900_000, n_features, 8_000_000, 4000
        )
        fits_per_group = -(-33 // tree.n_groups)
        assert fits_per_group * n_features >> tree.block_bits[-1] <= WEIGHTS_PER_BLOCK
        splits = enumerate(np.diff(tree.block_bits))
        return sum(
            tree.n_nodes(level) << bits for level, bits in splits
        ) / tree.n_nodes(0)

    assert messages_per_task(16**5) < 3 * messages_per_task(16**3)


def test_converges_with_hundreds_of_shards(data_dir):
    examples = filter_labeled(brute_force.examples(f"{data_dir}/../sf0.01"))
    weights, n_iterations = fit(examples, cost=8, n_shards=256, tolerance=0.008)
    assert n_iterations <= 30
    assert (
        primal_objective(weights, examples, 1, 8)
        <= 1.008 * ExactSvm(examples, 8).minimum[1]
    )

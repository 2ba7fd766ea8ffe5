"""Run the training tasks without Spark by routing their messages in-process."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import pyarrow as pa

from keyloom.training import shard
from keyloom.training.messages import TreeMessage
from keyloom.training.newton import HingeLoss
from keyloom.training.problem import FAN_IN, BinaryFit, TrainingProblem
from keyloom.training.progress import ConvergenceTracker
from keyloom.training.settings import SvmSettings
from keyloom.training.tree import Tree, sum_by_key, hand_down, concat_messages


class FitResult(NamedTuple):
    weights: dict[int, float]
    n_sweeps: int


def group_by_node(messages: Iterable[TreeMessage]) -> dict[int, list[TreeMessage]]:
    inboxes = defaultdict(list)
    for message in sorted(messages, key=lambda msg: msg[:2]):
        inboxes[message.node].append(message)
    return inboxes


def reduce_up_tree(
    tree: Tree, outbox: Iterable[TreeMessage]
) -> list[dict[int, list[TreeMessage]]]:
    """Return the messages each node receives from its children, for every level above the shards."""
    levels = [group_by_node(outbox)]
    for level in range(1, tree.height):
        outboxes = (
            tree.send_up(level, node, *sum_by_key(inbox))
            for node, inbox in levels[-1].items()
        )
        levels.append(
            group_by_node(
                message for node_outbox in outboxes for message in node_outbox
            )
        )
    return levels


def all_reduce(
    tree: Tree, outbox: Iterable[TreeMessage], finalize=lambda sums: (sums,)
) -> dict:
    """Aggregate the messages up the tree and return the reply sent back to each shard."""
    levels = reduce_up_tree(tree, outbox)
    root_sums = {node: sum_by_key(inbox) for node, inbox in levels[-1].items()}
    results = {
        node: (None, None, keys, *finalize(sums))
        for node, (keys, sums) in root_sums.items()
    }
    for level in reversed(levels):
        replies = group_by_node(
            msg for node in level for msg in hand_down(level[node], *results[node][2:])
        )
        results = {node: concat_messages(inbox) for node, inbox in replies.items()}
    return results


def build_tasks(
    problem: TrainingProblem, examples: Sequence[tuple], offsets=()
) -> dict[int, shard.ShardTask]:
    dedup_keys = ((label, tuple(vector.items())) for _, label, vector in examples)
    counts = Counter(
        zip(dedup_keys, [(offset,) for offset in offsets] or [()] * len(examples))
    )
    rows = [
        (i, label, list(dict(vector)), dict(vector).values(), [n, n], offset, [])
        for i, (((label, vector), offset), n) in enumerate(counts.items())
    ]
    long_type = pa.int64()
    double_list = pa.list_(pa.float64())
    names = "id", "label", "indices", "amounts", "copies", "offsets", "forces"
    types = (
        long_type,
        pa.int32(),
        pa.list_(long_type),
        double_list,
        pa.list_(long_type),
        double_list,
        double_list,
    )
    table = pa.table(list(map(list, zip(*rows))), schema=pa.schema(zip(names, types)))
    n_shards, n_groups, *_ = problem.tree
    shards = (table[shard_id::n_shards] for shard_id in range(min(n_shards, len(rows))))
    packed = (
        group
        for shard_table in shards
        for group in shard.pack_shard(problem, shard_table)
    )
    return {
        task_id: shard.ShardTask(problem, task_id, group)
        for task_id, group in enumerate(packed)
    }


def solve(problem: TrainingProblem, tasks: dict[int, shard.ShardTask]) -> FitResult:
    """Return the first fit's weights and the number of sweeps needed for all fits to converge."""
    tracker = ConvergenceTracker(problem)

    def exchange(outboxes: dict[int, list[TreeMessage]], *finalize) -> dict[int, tuple]:
        replies = all_reduce(problem.tree, chain(*outboxes.values()), *finalize)
        return {
            task_id: (concat_messages(outboxes[task_id]).sums, replies[task_id])
            for task_id in tasks
        }

    exchanged = exchange({task_id: task.announce() for task_id, task in tasks.items()})
    state = {
        task_id: task.begin(exchanged[task_id][0], exchanged[task_id][1].sums)
        for task_id, task in tasks.items()
    }
    for n_sweeps in range(1, SvmSettings.max_sweeps + 1):
        exchanged = exchange(
            {task_id: state[task_id][1] for task_id in tasks},
            partial(shard.agree, problem),
        )
        results = {
            task_id: task.advance(
                n_sweeps + 1, tracker.proven, state[task_id][0], *exchanged[task_id]
            )
            for task_id, task in tasks.items()
        }
        tracker.update(sum(metrics for *_, metrics in results.values()))
        if tracker.proven.all():
            roots = reduce_up_tree(
                problem.tree, (msg for _, outbox in state.values() for msg in outbox)
            )[-1]
            weights_table = pa.concat_tables(
                shard.build_weights_table(
                    problem, tracker.multiples, node, *sum_by_key(inbox)
                )
                for node, inbox in roots.items()
            )
            first_fit_rows = (
                row
                for row in weights_table.to_pylist()
                if row["label"] == problem.fits[0].label
            )
            return FitResult(
                {row["idx"]: row["weight"] for row in first_fit_rows}, n_sweeps
            )
        state = {task_id: result[:2] for task_id, result in results.items()}
    raise AssertionError("the shards did not agree")


def fit(
    examples, cost=1.0, bias=1.0, offsets=(), n_shards=2, squared=True, tolerance=0.001
):
    """Fit class 1 against the rest and return its weights and the number of sweeps."""
    tree = Tree.over(n_shards, 1, FAN_IN, shard_blocks=0.125, model_blocks=4)
    problem = TrainingProblem(
        (BinaryFit(0, 1, HingeLoss(cost, squared)),), tree, bias, tolerance
    )
    return solve(problem, build_tasks(problem, examples, offsets))

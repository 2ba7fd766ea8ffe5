"""The problem definition shared by all tasks of a training job, and its partitioning into tasks."""

import math
from typing import NamedTuple

import numpy as np

from keyloom.training.newton import HingeLoss
from keyloom.training.tree import Tree

MIN_SHARDS = 2
# An extra core is not worth its overhead if it processes fewer rows than this per sweep.
ROWS_PER_CORE = 4000
FAN_IN = 16
# Together with FAN_IN, this keeps the input of each tree node under 200 MB.
WEIGHTS_PER_BLOCK = 1 << 19
# Packing this many offsets or duals takes about as much memory as packing one entry.
INPUT_BYTES_PER_ENTRY = 4
# A weight that is derived from the duals is exchanged as five doubles instead of four floats.
DUAL_SIZE_FACTOR = 2.5


class BinaryFit(NamedTuple):
    """A one-vs-rest fit for one class, on the training rows of one trial."""

    trial: int
    label: int
    loss: HingeLoss


class TrainingProblem(NamedTuple):
    """A set of fits. Task ``shard * n_groups + group`` trains one group of them on one shard.

    The objective is evaluated at several ``multiples`` of the consensus weights or, if
    ``by_forces`` is set, at the weights derived from the dual variables.
    """

    fits: tuple[BinaryFit, ...]
    tree: Tree
    bias: float
    tolerance: float
    by_forces: bool = False

    @property
    def n_tasks(self) -> int:
        return self.tree.n_nodes(0)

    @property
    def multiples(self) -> tuple[float, ...]:
        # Where the loss is steep, a small margin violation costs more than scaling the weights up
        # slightly.
        return (
            (1,)
            if self.by_forces
            else (1, 1 + self.tolerance / 16, 1 + self.tolerance / 4)
        )

    @property
    def precision(self) -> type:
        """The dtype of the sums that tasks exchange. Weights derived from duals need float64."""
        return np.float64 if self.by_forces else np.float32

    def slots(self, node: int) -> range:
        """Return the indices into ``fits`` that are assigned to a task or tree node."""
        return range(node % self.tree.n_groups, len(self.fits), self.tree.n_groups)


def lay_out(
    n_fits: int,
    n_rows: int,
    n_entries: int,
    max_idx: int,
    shard_entries: int,
    cores: int,
    shard_width: float = math.inf,
    n_given: int = 0,
    by_forces: bool = False,
) -> Tree:
    """Choose shard and group counts so that each task fits in memory and every core has a task.

    A task's budget for weights and duals is about the same as its budget for entries. Spare cores
    go to extra groups first, because fits are independent of each other. ``shard_width`` is the
    number of distinct features in a shard; if unknown, every entry is assumed to be distinct. Each
    row has ``n_given`` input offsets and duals per fit, and a shard is packed with those of all
    groups. With ``by_forces``, weights take more memory, so tasks and nodes hold fewer of them.
    """
    n_entries += n_rows
    useful_cores = min(cores, n_rows * n_fits // ROWS_PER_CORE)
    n_packed = max(n_entries, n_rows * n_fits * n_given / INPUT_BYTES_PER_ENTRY)
    n_shards = max(
        math.ceil(n_packed / shard_entries), useful_cores // n_fits, MIN_SHARDS
    )

    n_features = min(max_idx + 1, n_entries)
    shard_features = min(n_features, n_entries / n_shards, shard_width)
    weight_size = DUAL_SIZE_FACTOR if by_forces else 1
    state_size = n_fits * (weight_size * shard_features + n_rows / n_shards)
    min_groups = math.ceil(state_size / max(shard_entries, WEIGHTS_PER_BLOCK))
    n_groups = min(n_fits, max(min_groups, useful_cores // n_shards))

    block_size = WEIGHTS_PER_BLOCK / weight_size / math.ceil(n_fits / n_groups)
    return Tree.over(
        n_shards, n_groups, FAN_IN, shard_features / block_size, n_features / block_size
    )

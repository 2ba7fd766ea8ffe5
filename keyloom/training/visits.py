"""Training tasks stored one per table row: packed examples, state and received replies."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from keyloom.training import messages, shard
from keyloom.training.messages import TreeMessage, compress, decode, encode, decompress
from keyloom.training.problem import TrainingProblem
from keyloom.training.shard import TaskState, PackedShard, ShardTask
from keyloom.training.tree import AggregatedMessages, hand_down, concat_messages

STATE_TYPE = pa.struct(
    {"memory": pa.binary(), "outbox": pa.list_(pa.struct(messages.SCHEMA))}
)
SHARDS_SCHEMA = pa.schema({"task": pa.int32(), "examples": pa.binary()})
TASKS_SCHEMA = pa.schema(
    [*SHARDS_SCHEMA, ("readers", pa.list_(pa.int32())), ("state", STATE_TYPE)]
)


class TaskInvocation(NamedTuple):
    """A task with its last ``sent`` values and their ``reply``. ``memory`` is initially None."""

    task: ShardTask
    memory: TaskState | None
    sent: np.ndarray
    reply: TreeMessage

    def weights(self, multipliers: np.ndarray) -> np.ndarray:
        return self.task.model(self.reply.sums) * multipliers[self.task.slots, None]


def first(problem: TrainingProblem, examples: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield the initial row of each task in a shard. A row stores the examples for its ``readers``.

    Spark keeps checkpoint rows on the heap while writing or reading them, so the first row stores
    the examples for all tasks, unless the tasks have their own offsets or dual variables (``forces``).
    """
    groups = shard.pack_shard(problem, examples)
    task_ids = [
        examples["shard"][0].as_py() * len(groups) + i for i in range(len(groups))
    ]
    if len(groups[0].offsets) or len(groups[0].forces):
        readers_per_row = [[task_id] for task_id in task_ids]
    else:
        readers_per_row = [task_ids]
    for task_id, packed, readers in zip_longest(
        task_ids, groups, readers_per_row, fillvalue=[]
    ):
        initial_state = states([((), ShardTask(problem, task_id, packed).announce())])
        payload = compress(encode(*packed)) if readers else None
        yield pa.record_batch(
            [[task_id], [payload], [readers], initial_state], schema=TASKS_SCHEMA
        )


def hand_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replicate each row's ``examples`` to its ``readers``, yielding one row at a time."""
    for batch in batches:
        for i, readers in enumerate(batch["readers"].to_pylist()):
            for task_id in readers:
                yield pa.record_batch(
                    [[task_id], batch["examples"][i : i + 1]], schema=SHARDS_SCHEMA
                )


def states(
    results: Iterable[tuple[Sequence[np.ndarray], list[TreeMessage]]],
) -> pa.Array:
    """Serialize each task's state and outbox into the ``state`` column.

    Spark holds many copies of a row during a sweep. Most dual variables are 0, so they are compressed.
    """
    serialized = [
        (compress(encode(*state)), messages.serialize_messages(outbox))
        for state, outbox in results
    ]
    return pa.array(serialized, STATE_TYPE)


def read(
    problem: TrainingProblem,
    task_ids: pa.Array,
    examples: pa.Array,
    state: pa.Array,
    inboxes: pa.Array,
) -> Iterator[TaskInvocation]:
    def read_and_concat(serialized: pa.ListScalar) -> TreeMessage:
        return concat_messages(
            messages.read(pa.Table.from_struct_array(serialized.values))
        )

    for task_id, packed, state_blob, outbox, inbox in zip(
        task_ids, examples, *state.flatten(), inboxes
    ):
        task = ShardTask(
            problem,
            task_id.as_py(),
            PackedShard(*decode(decompress(packed.as_buffer()))),
        )
        arrays = decode(decompress(state_blob.as_buffer()))
        yield TaskInvocation(
            task,
            TaskState(*arrays) if arrays else None,
            read_and_concat(outbox).sums,
            read_and_concat(inbox),
        )


def sweep(
    problem: TrainingProblem, number: int, resting: np.ndarray, *row: pa.Array
) -> tuple[pa.Scalar, np.ndarray | float]:
    """Return the next state of one row's task and its partial metrics for the current state."""
    [(task, state, sent, reply)] = read(problem, *row)
    if state is None:
        return states([task.begin(sent, reply.sums)])[0], 0.0
    *result, metrics = task.advance(number, resting, state, sent, reply)
    return states([result])[0], metrics


def answer(conclude: Callable, root: AggregatedMessages) -> Iterator[pa.RecordBatch]:
    """Apply ``conclude`` to a root node's sums and return the replies to its children."""
    return messages.to_record_batches(
        hand_down(root.requests, root.keys, *conclude(root.sums))
    )

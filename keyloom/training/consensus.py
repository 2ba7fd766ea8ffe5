"""Train linear SVMs with consensus ADMM (Boyd et al., 2011, section 7.2).

Examples are deduplicated and hash-partitioned into shards, which are packed once and then stay
cached in place. There is always more than one shard. A sweep (one ADMM iteration) is a single Spark
job with two phases:

1. The shards' local updates are summed in an aggregation ``tree``, and each shard receives the sums
   for its own features.
2. Each task refits a few classes on its shard, regularized toward these consensus weights, and
   emits updates for only the features that the shard contains.

No process ever holds all rows or the whole model, so both are limited only by cluster size. A shard
sends one value per feature regardless of its frequency, so there are no hot keys. A task's per-row
state stays in its partition and is never shuffled.

Each sweep returns a few sums per class. They give the primal objective at the consensus weights and
a dual lower bound on its minimum. Results are returned only once the duality gap is small enough.
"""

import logging
import pickle
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from keyloom.bounded import create_small_df
from keyloom.operators.examples import DatasetProfile
from keyloom.session import get_non_adaptive_session
from keyloom.storage import Generation, checkpoint, release_shuffles, reset_plan_stats
from keyloom.training import messages, shard, tree, visits
from keyloom.training.newton import HingeLoss
from keyloom.training.problem import BinaryFit, TrainingProblem, lay_out
from keyloom.training.progress import ConvergenceTracker
from keyloom.training.settings import SQUARED_HINGE, SvmSettings
from keyloom.training.tree import (
    AggregatedMessages,
    Tree,
    aggregate_messages,
    hand_down,
    concat_messages,
)
from keyloom.training.visits import TaskInvocation

for _name in ("messages", "newton", "problem", "scaling", "shard", "tree", "visits"):
    cloudpickle.register_pickle_by_value(sys.modules[f"{__package__}.{_name}"])

log = logging.getLogger(__name__)

_MESSAGE_SCHEMA = from_arrow_schema(messages.SCHEMA)
_SHARD_SCHEMA = from_arrow_schema(visits.SHARDS_SCHEMA)
_STATE_TYPE = from_arrow_type(visits.STATE_TYPE)


class ConvergenceError(RuntimeError):
    """Training reached the sweep limit before the duality gap was within tolerance."""


class _PickledFunction:
    """A function that is pickled once and reused by the tasks of every sweep."""

    def __init__(self, func: Callable, *args):
        self._pickled = cloudpickle.dumps(partial(func, *args))

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


class TrainingSpec(NamedTuple):
    """One-vs-rest fits for each of the sorted ``labels``, on the rows that match ``condition``."""

    labels: Sequence[int]
    cost: float
    condition: Column | None = None


class Solution(NamedTuple):
    """The converged result of a set of trials. Its methods all return checkpointed DataFrames."""

    spark: SparkSession
    problem: TrainingProblem
    states: DataFrame
    tasks: DataFrame
    multiples: np.ndarray
    n_sweeps: int

    def weights(self) -> DataFrame:
        """Return the nonzero weights as ``(trial, label, idx, weight)``."""
        problem = self.problem
        scale_factors = self.multiples

        def build_weight_batches(root: AggregatedMessages) -> list[pa.RecordBatch]:
            return shard.build_weights_table(
                problem, scale_factors, *root[:3]
            ).to_batches()

        roots = _aggregate_up_tree(self.states, problem.tree)[-1]
        schema = "trial int, label int, idx bigint, weight double"
        return self._stored(_reduce_at_nodes(roots, build_weight_batches, schema))

    def held_out(self) -> DataFrame:
        """Return ``(trial, label, copies, prediction, score)`` for each trial's held-out examples.

        The shards already hold these examples and their weights, so no join to the model is needed.
        The best prediction is selected per shard, so task size does not grow with the dataset.
        """
        scale_factors = self.multiples
        best_by_task = self._from_tasks(
            lambda invocation: invocation.task.held_out(
                invocation.weights(scale_factors)
            ),
            "trial int, id bigint, label int, copies bigint, prediction int, score double",
        )
        best_prediction = F.expr(
            "min_by(prediction, struct(-score, prediction)) AS prediction"
        )
        by_shard = _partition_by_shard(best_by_task, self.problem.tree.n_shards)
        by_example = by_shard.groupBy("id", "shard", "trial", "label", "copies")
        return by_example.agg(best_prediction, F.max("score").alias("score")).drop(
            "shard", "id"
        )

    def supports(self, safe_margin: float) -> DataFrame:
        """Return ``(label, id, sign, coefficient, margin)`` for examples passed with ``forces``.

        The coefficient is the example's dual variable. Examples with a zero coefficient are omitted
        if their margin, ``sign * score - 1``, exceeds ``safe_margin``.
        """
        scale_factors = self.multiples
        return self._from_tasks(
            lambda invocation: invocation.task.supports(
                invocation.weights(scale_factors), invocation.memory, safe_margin
            ),
            "label int, id bigint, sign int, coefficient double, margin double",
        )

    def _from_tasks(
        self, task_fn: Callable[[TaskInvocation], pa.Table], schema: str
    ) -> DataFrame:
        problem = self.problem

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for invocation in visits.read(problem, *batch.columns):
                    yield from task_fn(invocation).to_batches()

        return self._stored(self.tasks.mapInArrow(process_partition, schema))

    def _stored(self, rows: DataFrame) -> DataFrame:
        return reset_plan_stats(checkpoint(rows), self.spark)


@contextmanager
def solve(
    examples: DataFrame,
    trials: Sequence[TrainingSpec],
    extent: DatasetProfile,
    settings: SvmSettings,
    start: DataFrame | None = None,
    by_forces: bool = False,
) -> Iterator[Solution]:
    """Fit all trials together, sharing the same sweeps and packed shards.

    ``extent`` is the profile of the examples, which must all be labeled. They may have optional
    array columns with one value per label per trial:

    * ``offsets`` are added to the example's scores. A null excludes the example from that fit.
    * ``forces`` are the dual variables of a previous fit, or null for a new example. They require a
      unique ``id``, and that fit's ``(trial, label, idx, weight)`` as the warm ``start``.

    With ``by_forces``, the weights are exactly the sum of the examples weighted by their dual
    variables. That sum takes more sweeps to converge.
    """
    spark = examples.sparkSession
    problem = _problem(spark, trials, extent, settings, examples, by_forces)
    packed_generation = Generation(
        _pack(_shard_examples(examples, trials, problem.tree.n_shards), problem)
    )
    packed_df = reset_plan_stats(
        packed_generation.rows, get_non_adaptive_session(spark)
    )
    replicated_df = packed_df.select("readers", "examples").mapInArrow(
        visits.hand_out, _SHARD_SCHEMA
    )
    partitioned_df = replicated_df.repartitionById(problem.n_tasks, "task")
    # Persist to disk to leave heap space: Spark makes several untracked copies of each task's row.
    shards = partitioned_df.sortWithinPartitions("task").persist(StorageLevel.DISK_ONLY)
    generations = [packed_generation]
    try:
        tracker = ConvergenceTracker(problem)
        local_update_fn = _PickledFunction(visits.sweep, problem)
        consensus_fn = _PickledFunction(visits.answer, partial(shard.agree, problem))
        initial_tasks = _initialize_tasks(
            shards, packed_df.select("task", "state"), start, problem
        )
        generations.append(_run_sweep(initial_tasks, local_update_fn, 1, tracker)[0])
        for sweep_number in range(1, settings.max_sweeps + 1):
            # A sweep's metrics describe its input states, so those are yielded on convergence.
            states = generations[-1].rows
            tasks = _agreed(shards, states, problem.tree, consensus_fn)
            next_generation, metrics = _run_sweep(
                tasks, local_update_fn, sweep_number + 1, tracker
            )
            generations.append(next_generation)
            tracker.update(metrics)
            gap = tracker.gaps.max()
            log.info(
                "sweep %d of %d tasks: relative gap %.4g",
                sweep_number,
                problem.n_tasks,
                gap,
            )
            if tracker.proven.all():
                yield Solution(
                    spark, problem, states, tasks, tracker.multiples, sweep_number
                )
                return
            generations.pop(-2).drop()
        raise ConvergenceError(
            f"the relative gap is still {gap:.3g} after {sweep_number} sweeps"
        )
    finally:
        shards.unpersist()
        for generation in generations:
            generation.drop()


def _problem(
    spark: SparkSession,
    trials: Sequence[TrainingSpec],
    extent: DatasetProfile,
    settings: SvmSettings,
    examples: DataFrame | None = None,
    by_forces: bool = False,
) -> TrainingProblem:
    """Build the fits and their layout, scanning ``examples`` only if that could save tasks."""
    fits = [
        BinaryFit(
            trial_idx, label, HingeLoss(trial.cost, settings.loss == SQUARED_HINGE)
        )
        for trial_idx, trial in enumerate(trials)
        for label in trial.labels
    ]
    sizes = extent.n_rows, extent.n_entries, extent.max_idx, settings.shard_entries
    n_optional_cols = (
        0 if examples is None else len({"offsets", "forces"} & set(examples.columns))
    )
    n_cores = spark.sparkContext.defaultParallelism
    plan_layout = partial(
        lay_out,
        len(fits),
        *sizes,
        n_cores,
        n_given=n_optional_cols,
        by_forces=by_forces,
    )
    layout = plan_layout()
    if examples is not None and plan_layout(shard_width=1).n_groups < layout.n_groups:
        layout = plan_layout(shard_width=_shard_width(examples, layout.n_shards))
    return TrainingProblem(
        tuple(fits), layout, settings.bias, settings.tolerance, by_forces
    )


def _shard_width(examples: DataFrame, n_shards: int) -> int:
    """Estimate the maximum number of distinct features per hashed shard, including the bias."""
    shard_col = F.pmod(F.xxhash64("label", "features"), n_shards).alias("shard")
    entries = examples.select(shard_col, "features.idx").selectExpr(
        "shard", "explode_outer(idx) AS idx"
    )
    widths = entries.groupBy("shard").agg(F.approx_count_distinct("idx").alias("width"))
    [(max_width,)] = widths.agg(F.max("width")).collect()
    return (max_width or 0) + 1


def _shard_examples(
    examples: DataFrame, trials: Sequence[TrainingSpec], n_shards: int
) -> DataFrame:
    """Return the distinct examples with their ``copies`` counts, partitioned by ``shard``."""
    optional_exprs = (
        (
            name
            if name in examples.columns
            else f"cast(array() AS array<double>) AS {name}"
        )
        for name in ("offsets", "forces")
    )
    select_exprs = [
        "label",
        "features.idx AS indices",
        "features.value AS amounts",
        *optional_exprs,
    ]
    masks = [
        F.lit(True if trial.condition is None else trial.condition) for trial in trials
    ]
    if "forces" in examples.columns:
        copies = F.array(F.lit(True), *masks).cast("array<bigint>")
        distinct_df = examples.select(
            *map(F.expr, select_exprs), copies.alias("copies"), "id"
        )
        return _partition_by_shard(distinct_df, n_shards)
    count_flags = F.array(F.lit(True), *masks).alias("counted")
    return _deduplicate_examples(
        examples.select(*map(F.expr, select_exprs), count_flags),
        1 + len(masks),
        n_shards,
    )


def _deduplicate_examples(
    examples: DataFrame, n_counts: int, n_shards: int
) -> DataFrame:
    """Deduplicate and shard examples, summing each ``counted`` flag into ``copies``.

    The aggregation holds whole vectors in memory, so it runs in one task per shard. Duplicates are
    pre-aggregated per input partition, so a very frequent example does not skew one task.
    """
    key_cols = examples.drop("counted").columns
    count_indices = range(n_counts)
    with_source_df = examples.withColumn("source", F.spark_partition_id())
    salted_df = with_source_df.withColumn("part", F.xxhash64("source", *key_cols))
    partial_counts = F.array(
        *(F.count_if(F.col("counted")[i]) for i in count_indices)
    ).alias("copies")
    partial_df = (
        salted_df.repartition(n_shards, "part")
        .groupBy("part", *key_cols)
        .agg(partial_counts)
    )
    keyed_df = partial_df.withColumn(
        "id", F.xxhash64("label", "indices", "amounts", "offsets")
    )
    total_counts = F.array(*(F.sum(F.col("copies")[i]) for i in count_indices)).alias(
        "copies"
    )
    return (
        _partition_by_shard(keyed_df, n_shards)
        .groupBy("shard", "id", *key_cols)
        .agg(total_counts)
    )


def _partition_by_shard(examples: DataFrame, n_shards: int) -> DataFrame:
    sharded_df = examples.withColumn("shard", F.pmod("id", n_shards).cast("int"))
    return sharded_df.repartitionById(n_shards, "shard")


def _pack(sharded_df: DataFrame, problem: TrainingProblem) -> DataFrame:
    """Build one row per task: its initial ``state`` and packed ``examples`` for any ``readers``."""

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from visits.first(problem, pa.Table.from_batches(batches))

    return sharded_df.groupBy("shard").applyInArrow(
        pack_shard, from_arrow_schema(visits.TASKS_SCHEMA)
    )


def _warm_start_messages(start: DataFrame, problem: TrainingProblem) -> DataFrame:
    """Build one message per root that adds the warm-start weights to the shards' initial sums."""

    @F.arrow_udf("bigint")
    def get_root_block(indices: pa.Array) -> pa.Array:
        return pa.array(
            problem.tree.blocks(
                problem.tree.height, tree.indices_to_keys(indices.to_numpy())
            )
        )

    def build_message(weights: pa.Table) -> pa.Table:
        return messages.table([shard.announce_weights(problem, weights)])

    n_groups = problem.tree.n_groups
    fit_groups = [
        (fit.trial, fit.label, fit_idx % n_groups)
        for fit_idx, fit in enumerate(problem.fits)
    ]
    groups_df = create_small_df(
        start.sparkSession, fit_groups, "trial int, label int, group_no int"
    )
    joined_df = start.join(F.broadcast(groups_df), ["trial", "label"])
    routed_df = joined_df.withColumn(
        "node", get_root_block("idx") * n_groups + F.col("group_no")
    )
    return checkpoint(
        routed_df.groupBy("node").applyInArrow(build_message, _MESSAGE_SCHEMA)
    )


def _run_sweep(
    tasks: DataFrame,
    local_update_fn: Callable,
    sweep_number: int,
    tracker: ConvergenceTracker,
) -> tuple[Generation, np.ndarray]:
    """Return the tasks' next states and the summed convergence metrics of their current states.

    The states are checkpointed to shared storage, so losing an executor costs only part of one
    sweep. The metrics are accumulated in the final stage, where Spark counts a retried task once.
    """
    metrics_acc = tasks.sparkSession.sparkContext.accumulator(0.0)
    converged = tracker.proven

    @F.arrow_udf(_STATE_TYPE)
    def update_state(
        task: pa.Array, rows: pa.Array, state: pa.Array, inbox: pa.Array
    ) -> pa.Scalar:
        next_state, metrics = local_update_fn(
            sweep_number, converged, task, rows, state, inbox
        )
        metrics_acc.add(metrics)
        return next_state

    # An aggregate is the only kind of Python UDF that Spark knows to preserve the partitioning.
    state = update_state("task", "examples", "state", "inbox").alias("state")
    states = tasks.groupBy("task").agg(state)
    generation = Generation(states)
    release_shuffles(states)
    return generation, metrics_acc.value


def _initialize_tasks(
    shards: DataFrame,
    states: DataFrame,
    start: DataFrame | None,
    problem: TrainingProblem,
) -> DataFrame:
    """Return ``(task, examples, state, inbox)`` with the sums of the shards' initial messages."""
    if start is not None:
        start = reset_plan_stats(
            _warm_start_messages(start, problem), shards.sparkSession
        )
    levels = _aggregate_up_tree(states, problem.tree, start)
    inboxes = _scatter_down_tree(
        levels, problem.tree, partial(visits.answer, lambda sums: (sums,))
    )
    partitioned_states = states.repartitionById(problem.n_tasks, "task")
    return shards.join(partitioned_states, "task").join(inboxes, "task")


def _agreed(
    shards: DataFrame, states: DataFrame, layout: Tree, agree: Callable
) -> DataFrame:
    """Return ``(task, examples, state, inbox)`` with the consensus weights for ``states``.

    Shards and states are co-partitioned, so only the messages are shuffled.
    """
    inboxes = _scatter_down_tree(_aggregate_up_tree(states, layout), layout, agree)
    return shards.join(states, "task").join(inboxes, "task")


def _scatter_down_tree(
    levels: list[DataFrame], layout: Tree, reply_fn: Callable
) -> DataFrame:
    """Apply ``reply_fn`` at the roots and return each shard's slice as ``(task, inbox)``.

    On the way down, a node reads only the keys of its messages, to route features to their senders.
    """

    def forward_replies(inbox: pa.Table, parent_replies: pa.Table) -> pa.Table:
        combined = concat_messages(messages.read(parent_replies))
        return messages.table(hand_down(messages.read(inbox), *combined[2:]))

    *inner_levels, roots = levels
    replies = _reduce_at_nodes(roots, reply_fn)
    for level, inboxes in reversed(list(enumerate(inner_levels, start=1))):
        requests = inboxes.withColumn(
            "arrays", F.expr("substring(arrays, 1, key_bytes)")
        )
        partitioned_replies = _partition_by_node(replies, layout, level)
        cogrouped = requests.groupBy("node").cogroup(
            partitioned_replies.groupBy("node")
        )
        replies = cogrouped.applyInArrow(forward_replies, _MESSAGE_SCHEMA)
    task_replies = replies.selectExpr("node AS task", "struct(*) AS reply")
    by_task = task_replies.repartitionById(layout.n_nodes(0), "task").groupBy("task")
    return by_task.agg(F.expr("collect_list(reply) AS inbox"))


def _aggregate_up_tree(
    states: DataFrame, layout: Tree, root_messages: DataFrame | None = None
) -> list[DataFrame]:
    """Return the inboxes of each level above the shards, adding ``root_messages`` to the last."""

    def aggregate_level(inboxes: DataFrame, level: int) -> DataFrame:
        return _reduce_at_nodes(
            inboxes,
            lambda node: messages.to_record_batches(layout.send_up(level, *node[:3])),
        )

    levels = []
    outgoing_df = reset_plan_stats(states).selectExpr("inline(state.outbox)")
    for level in range(1, layout.height):
        levels.append(_partition_by_node(outgoing_df, layout, level))
        outgoing_df = aggregate_level(levels[-1], level)
    if root_messages is not None:
        outgoing_df = outgoing_df.union(root_messages)
    return [*levels, _partition_by_node(outgoing_df, layout, layout.height)]


def _reduce_at_nodes(
    inboxes: DataFrame, node_fn: Callable, schema: StructType | str = _MESSAGE_SCHEMA
) -> DataFrame:
    """Sum each node's messages and return the batches that ``node_fn`` produces from the sums.

    Messages are streamed, so a node never holds them all in memory. They are added in sender order,
    so the sums do not depend on arrival order.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, node_messages in groupby(
            messages.stream(batches), key=lambda message: message.node
        ):
            yield from node_fn(aggregate_messages(node_messages))

    return inboxes.sortWithinPartitions("node", "sender").mapInArrow(
        process_partition, schema
    )


def _partition_by_node(messages_df: DataFrame, layout: Tree, level: int) -> DataFrame:
    return messages_df.repartitionById(
        min(layout.n_nodes(level), layout.n_nodes(0)), "node"
    )

"""Helpers for building small test inputs and inspecting job output."""

import random
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from keyloom.bounded import create_small_df
from keyloom.model import WEIGHTS_SCHEMA, LinearModel
from keyloom.sources.tables import EXAMPLES_SCHEMA

Example = tuple[int, int | None, Mapping[int, float]]


def create_examples_df(spark: SparkSession, examples: Iterable[Example]) -> DataFrame:
    rows = [
        (row_id, label, sorted(vector.items())) for row_id, label, vector in examples
    ]
    return create_small_df(spark, rows, EXAMPLES_SCHEMA)


def make_noisy_examples(count: int) -> list[Example]:
    """Generate three overlapping classes, including empty, duplicate, unlabeled and outlier rows."""
    rng = random.Random(7)
    examples = [
        (-1, 0, {}),
        (-2, 1, {}),
        (-3, None, {5: 9.0}),
        (-4, 7, {3: 0.0, 2**40: -2.0}),
    ]
    for row_id in range(count):
        label = rng.choice([0, 0, 0, 1, 1, 7])
        class_indices = [10 * label + rng.randint(1, 14) for _ in range(2)]
        indices = [*class_indices, *(rng.randint(1, 400) for _ in range(2))]
        examples.append(
            (row_id, label, {idx: rng.uniform(0.2, 0.8) for idx in indices})
        )
    return examples + [(-10 - i, *examples[9][1:]) for i in range(3)]


def weights_by_class(model: LinearModel) -> dict[int, dict[int, float]]:
    weights = defaultdict(dict)
    for label, idx, weight in model.weights.collect():
        weights[label][idx] = weight
    return weights


def create_model(
    spark: SparkSession, weights: list[tuple], bias: float = 1.0
) -> LinearModel:
    return LinearModel.from_weights(
        create_small_df(spark, weights, WEIGHTS_SCHEMA), bias
    )


def write_text_file(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Read the lines of all data files in a directory, in filename order."""
    files = sorted(Path(output_dir).glob("[!._]*"))
    return b"".join(file.read_bytes() for file in files).decode().split("\n")[:-1]


def submit_queries(spark: SparkSession, data_dir: str, queries: Iterable[Callable]):
    """Yield a dict of futures by query. Queries run concurrently, since one leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(lambda q=query: q(spark, data_dir).toArrow())
            for query in queries
        }
        pool.shutdown(cancel_futures=True)


def max_shuffle_records_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the maximum number of shuffle records read by a single task."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_infos = map(
        tracker.getJobInfo, sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    )
    stage_tasks = [
        store.taskList(stage_id, 0, 10_000)
        for info in job_infos
        for stage_id in info.stageIds
    ]
    metrics = (
        tasks.apply(i).taskMetrics()
        for tasks in stage_tasks
        for i in range(tasks.size())
    )
    return max(
        m.get().shuffleReadMetrics().recordsRead() for m in metrics if m.isDefined()
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )

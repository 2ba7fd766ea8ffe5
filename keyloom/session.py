"""Helpers for creating Spark sessions and running independent jobs concurrently."""

import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 4

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -XX:MetaspaceSize=512m"
if sys.platform == "linux":
    _LOCAL_JVM_OPTIONS += " -XX:+UseTransparentHugePages"


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("keyloom")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Recording the Python call site of each column costs several JVM round trips.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Iterative jobs cycle through more generated classes than the default cache holds.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Streaming count state grows with the vocabulary, so store it on disk instead of the heap.
        .config("spark.sql.streaming.stateStore.providerClass", _ROCKSDB_PROVIDER)
    )
    return builder.config(map=dict(settings or {})).getOrCreate()


def local_session(cores: int | str = "*", memory: str = "8g") -> SparkSession:
    """Return a local-mode session tuned for throughput, with one shuffle partition per core."""
    spark = get_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": f"{_LOCAL_JVM_OPTIONS} -Xms{memory}",
            # Every sort and aggregation first zeroes a full memory page, 64 MB by default.
            "spark.buffer.pageSize": "4m",
            # With isolation, planner and tasks each compile their own copy of generated code.
            "spark.sql.artifact.isolation.enabled": "false",
        }
    )
    spark.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    return spark


def get_non_adaptive_session(spark: SparkSession) -> SparkSession:
    """Return a session with AQE disabled, for iterative jobs that manage their own partitioning.

    It shares the SparkContext of ``spark``. Without AQE, each step runs as a single job and its
    checkpoint preserves partitioning, so the next step can join to it without a shuffle.
    """
    return _get_shared_non_adaptive_session(spark.sparkContext)


@lru_cache(maxsize=1)
def _get_shared_non_adaptive_session(context: SparkContext) -> SparkSession:
    """Return one cached session for all jobs, since each session starts its own Python workers."""
    session = SparkSession(context).newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # These jobs have large rows, and each Arrow batch is copied several times off-heap.
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return session


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently and return their results in order.

    This lets one job's short stages use cores that another leaves idle. If a job fails, its
    exception is raised after the running jobs finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]

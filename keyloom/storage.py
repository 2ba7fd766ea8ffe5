"""Shared scratch storage, checkpointing and file system utilities."""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SETUP_LOCK = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    Only a local session may leave the setting unset; it falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if current_dir is None or not _is_within_dir(
                spark, current_dir, configured_dir
            ):
                sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="keyloom-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and return the result with the aggregates observed during the write.

    The metrics need no extra job. They are collected in the final stage, where a retried task is
    counted only once.
    """
    observation = Observation()
    metric_cols = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return checkpoint(rows.observe(observation, *metric_cols)), observation.get


def reset_plan_stats(
    materialized_df: DataFrame, spark: SparkSession | None = None
) -> DataFrame:
    """Rebuild a materialized DataFrame without its plan statistics, optionally in another session.

    A checkpoint inherits the size estimate of its plan. If each iteration self-joins the previous
    result, the number of digits in that estimate would double every iteration.
    """
    spark = spark or materialized_df.sparkSession
    jdf = materialized_df._jdf
    create_args = jdf.queryExecution().toRdd(), jdf.schema(), False
    return DataFrame(spark._jsparkSession.internalCreateDataFrame(*create_args), spark)


def release_shuffles(rows: DataFrame) -> None:
    """Free the shuffle files of materialized ``rows`` without waiting for garbage collection."""
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)


class Generation:
    """A checkpoint of one iteration, which can be deleted once the next one is written."""

    def __init__(self, rows: DataFrame):
        self.rows = checkpoint(rows)
        self._path = (
            self.rows._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
        )

    def drop(self) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(
            self.rows.sparkSession, self._path
        )
        file_system.delete(hadoop_path, True)


class ScratchTable:
    """A Parquet table in a new scratch directory. Unlike a checkpoint, it is compressed and columnar."""

    def __init__(self, rows: DataFrame, prefix: str):
        path = new_scratch_path(rows.sparkSession, prefix)
        rows.write.parquet(path)
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, on the file system Spark would resolve it to."""
    return _resolve_hadoop_path(spark, path)[1].toUri().toASCIIString()


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the ``_SUCCESS`` marker of a completed Spark write."""
    file_system, marker = _resolve_hadoop_path(spark, f"{directory}/_SUCCESS")
    return file_system.exists(marker)


def has_files(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    return bool(_glob_status(spark, pattern))


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files that match a glob pattern, excluding directories."""
    files = (status for status in _glob_status(spark, pattern) if status.isFile())
    return sorted(file.getPath().toString() for file in files)


def glob_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the ``glob_files`` paths mapped to their sizes in bytes, using a single listing."""
    files = (status for status in _glob_status(spark, pattern) if status.isFile())
    return dict(sorted((file.getPath().toString(), file.getLen()) for file in files))


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the files Spark would read: ``path`` itself, or the non-hidden files directly in it."""
    return glob_files(spark, path) or glob_files(spark, f"{path}/[^_.]*")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only ``path``."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def check_inputs_not_overwritten(
    spark: SparkSession, targets: str | Sequence[str | None], *inputs: str | None
) -> None:
    """Raise ``ValueError`` if overwriting any target would delete one of the ``inputs``.

    An input may be a glob pattern, in which case every match is checked.
    """
    patterns = list(filter(None, inputs))
    sources = [_qualify_path(spark, pattern) for pattern in patterns]
    sources += [
        status.getPath().toString()
        for pattern in patterns
        for status in _glob_status(spark, pattern)
    ]
    for target in [targets] if isinstance(targets, str) else filter(None, targets):
        target_dir = f"{_qualify_path(spark, target)}/"
        for source in sources:
            if f"{source}/".startswith(target_dir):
                raise ValueError(
                    f"writing to {target} would replace the input {source}"
                )


def _glob_status(spark: SparkSession, pattern: str) -> Sequence:
    """Return the Hadoop ``FileStatus`` of each file and directory that matches a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and the fully qualified ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def _qualify_path(spark: SparkSession, path: str) -> str:
    return _resolve_hadoop_path(spark, path)[1].toString().rstrip("/")


def _is_within_dir(spark: SparkSession, path: str, directory: str) -> bool:
    return f"{_qualify_path(spark, path)}/".startswith(
        f"{_qualify_path(spark, directory)}/"
    )

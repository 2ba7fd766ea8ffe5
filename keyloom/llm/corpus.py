"""Shared column, partitioning and row-wrapping helpers for corpus operators."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's minimum file split size. Inputs with less data than this per core leave cores idle.
_MIN_SPLIT_BYTES = 4 << 20
# Partitions smaller than this do not justify the overhead of a task.
_MIN_TASK_BYTES = 512 << 10
_MAX_DOC_ID = 2**63 - 1
# Each Arrow batch is copied several times in transit, always in off-heap executor memory.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB, unless a size is already configured.

    Jobs call this once to reduce executor memory usage. Operators never modify the session.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to have split it across all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if _MIN_TASK_BYTES < size_bytes < parallelism * _MIN_SPLIT_BYTES:
        return df.repartition(min(parallelism, math.ceil(size_bytes / _MIN_TASK_BYTES)))
    return df


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as bigint and ``text`` as string, repartitioning small inputs."""
    return repartition_if_small(documents).select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )


def document_key() -> Column:
    """Build a non-null composite key from the document id and a hash of the text.

    The key sorts by id, with null ids last.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("content")).alias(
        "identity"
    )


def wrap_rows(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest each row in a ``row`` struct alongside ``extra_cols`` to avoid column name collisions."""
    return documents.select(F.struct("*").alias("row"), *extra_cols)


def unwrap_rows(df: DataFrame) -> DataFrame:
    """Restore the original columns nested by ``wrap_rows``."""
    return df.select("row.*")

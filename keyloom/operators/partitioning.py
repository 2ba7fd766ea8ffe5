"""Helpers for repartitioning rows before they are exploded."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.storage import checkpoint

# A task needs about 300 MB to count or sort this many tokens or entries.
ITEMS_PER_PARTITION = 1_000_000
# Fraction of rows sampled to estimate the exploded size. Affects load balancing only, never results.
_SAMPLE_FRACTION = 0.02


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input that has too few partitions to use every core.

    Repartitioning by ``keys`` avoids a shuffle in a later aggregation on the same keys.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    has_enough_partitions = rows.rdd.getNumPartitions() >= n_cores + bool(keys)
    return rows if has_enough_partitions else rows.repartition(n_cores, *keys)


def estimate_explode_partitions(rows: DataFrame, array_col: Column | str) -> int:
    """Estimate the partitions needed for each to fit in memory after exploding ``array_col``."""
    [(n_sampled_items,)] = (
        rows.sample(_SAMPLE_FRACTION, seed=0)
        .agg(F.sum(F.array_size(array_col)))
        .collect()
    )
    min_partitions = math.ceil(
        (n_sampled_items or 0) / _SAMPLE_FRACTION / ITEMS_PER_PARTITION
    )
    return max(min_partitions, _get_parallelism(rows))


def by_id(rows: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Repartition by ``id``, by default keeping at least the input's parallelism.

    A text is far smaller than its n-grams. Shuffling before tokenization lets later per-id
    counts, windows and vector packing run without another shuffle.
    """
    return rows.repartition(n_partitions or _get_parallelism(rows), "id")


def checkpoint_for_explode(rows: DataFrame, array_cols: Sequence[Column]) -> DataFrame:
    """Checkpoint with partitions that fit in memory after exploding any of ``array_cols``."""
    return checkpoint(
        by_id(rows, estimate_explode_partitions(rows, F.concat(*array_cols)))
    )


def _get_parallelism(rows: DataFrame) -> int:
    return max(
        rows.sparkSession.sparkContext.defaultParallelism, rows.rdd.getNumPartitions()
    )

"""Consecutive row numbering and ranking without a single-partition window.

Rows are divided into runs that are already ordered within a partition. Only per-run statistics are
collected to the driver; a row's number is its position in its run plus all earlier runs' lengths.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keyloom.bounded import collect_with_limit, create_small_df
from keyloom.operators.lookup import lookup_join, row_bytes
from keyloom.storage import checkpoint, checkpoint_with_metrics

# A run is a partition or a file split. Two million splits of 128 MB hold 256 TB.
MAX_RUNS = 2_000_000
# The maximum number of distinct items that Spark's approx_top_k sketch can count exactly.
MAX_PARTITIONS = 1_000_000
# monotonically_increasing_id stores the row's position within its partition in the low 33 bits.
IDS_PER_PARTITION = 1 << 33


class NumberedRows(NamedTuple):
    """Numbered rows, with the ``last`` row number and the total ``size`` in bytes."""

    rows: DataFrame
    last: int
    size: int


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers as ``output_col``, ordered by ``order_by``."""
    return add_row_numbers_with_stats(df, order_by, output_col).rows


def add_row_numbers_with_stats(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> NumberedRows:
    """Add row numbers, collecting row counts and byte size while checkpointing the sorted rows."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partition_id = f"int(_place div {IDS_PER_PARTITION})"
    indexed, metrics = checkpoint_with_metrics(
        sorted_df.withColumn("_place", F.monotonically_increasing_id()),
        lengths=F.expr(
            f"approx_top_k({partition_id}, {MAX_PARTITIONS}, {MAX_PARTITIONS})"
        ),
        n_rows=F.count("*"),
        size=F.sum(row_bytes(df) + 8),
    )
    row_counts = dict(metrics["lengths"])
    if sum(row_counts.values()) != metrics["n_rows"]:
        raise ValueError(f"found more than {MAX_PARTITIONS} partitions")
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    offset_sql = f"cast(split('{','.join(map(str, offsets))}', ',') AS array<bigint>)[{partition_id}]"
    row_number = F.expr(f"{offset_sql} + _place % {IDS_PER_PARTITION}").alias(
        output_col
    )
    return NumberedRows(
        indexed.select(row_number, *df.columns), metrics["n_rows"], metrics["size"] or 0
    )


def add_row_numbers_by_run(df: DataFrame, run_col: str, output_col: str) -> DataFrame:
    """Add 1-based row numbers without a shuffle, ordered by ``run_col`` and then by input order.

    Each run's rows must be contiguous within one partition. ``output_col`` replaces ``run_col``.
    """
    indexed = checkpoint(df.withColumn("_place", F.monotonically_increasing_id()))
    run_stats = indexed.groupBy(run_col).agg(F.min("_place"), F.count("*"))
    offsets, next_number = [], 1
    for key, first_id, length in collect_with_limit(
        run_stats, MAX_RUNS, "partitions or file splits"
    ):
        offsets.append((key, next_number - first_id))
        next_number += length
    schema = StructType([indexed.schema[run_col], StructField("_shift", LongType())])
    size = sum(48 + len(str(key).encode()) for key, _ in offsets)
    with_offsets = lookup_join(
        indexed, create_small_df(df.sparkSession, offsets, schema), [run_col], size=size
    )
    return with_offsets.select(
        F.expr("_place + _shift").alias(output_col), *df.columns
    ).drop(run_col)


def rank_within_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group. Large groups span multiple tasks."""
    numbered = add_row_numbers(df, [group_col, *order_by], "_number")
    group_starts = numbered.groupBy(group_col).agg(F.min("_number").alias("_start"))
    return lookup_join(numbered, group_starts, [group_col]).select(
        *df.columns, F.expr("_number - _start + 1").alias("rank")
    )

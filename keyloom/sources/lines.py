"""Read and write UTF-8 text files as ``(position, line)`` DataFrames.

``position`` orders lines by file name, then by their order within the file.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.text import is_nonblank, trim_text
from keyloom.operators.numbering import (
    IDS_PER_PARTITION,
    add_row_numbers,
    add_row_numbers_by_run,
)

log = logging.getLogger(__name__)

# Part file numbers are padded to five digits. Beyond that, name order would not match line order.
MAX_ORDERED_FILES = 100_000

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_POSITION_SQL = """
    named_struct(
        'file_name', if(contains(_metadata.file_path, '%'),
                        url_decode(replace(_metadata.file_path, '+', '%2B')),
                        _metadata.file_path),
        'split_start', _metadata.file_block_start,
        'place', monotonically_increasing_id()) AS position
"""


class ParseResult(NamedTuple):
    """Records parsed from valid lines, and the ``(position, line)`` of rejected lines."""

    rows: DataFrame
    rejected: DataFrame

    def settle(
        self, rejects_path: str | None = None, strict: bool = False
    ) -> DataFrame:
        """Handle rejected lines and return the valid records.

        Rejected lines are written to ``rejects_path`` if given; otherwise their count is logged.
        If ``strict`` is set, any rejected line raises ``ValueError``.
        """
        if rejects_path is not None:
            write_lines(self.rejected, "line", rejects_path)
        if strict:
            for position, line in self.rejected.take(1):
                raise ValueError(f"invalid line {line!r} at {position}")
        elif rejects_path is None and (n_invalid := self.rejected.count()):
            log.warning("skipping %d invalid lines", n_invalid)
        return self.rows


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read lines from files, directories or glob patterns."""
    return spark.read.text(paths).selectExpr(_POSITION_SQL, "value AS line")


def nonblank_lines(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and trim the rest."""
    return lines_df.where(is_nonblank("line")).withColumn("line", trim_text("line"))


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``(id, line)`` numbered from 1 by ``position``. The input need not be sorted."""
    return add_row_numbers(
        lines_df.select("position", "line"), ["position"], "id"
    ).drop("position")


def read_numbered_lines(
    spark: SparkSession, path: str, skip_blank: bool = False
) -> DataFrame:
    """Read ``(id, line)`` rows, numbered from 1 across files.

    Each input split is read in order, so no shuffle is needed. With ``skip_blank``, lines are
    trimmed and blank lines are dropped before numbering.
    """
    lines_df = read_lines(spark, path)
    if skip_blank:
        lines_df = nonblank_lines(lines_df)
    split_key = F.struct("position.file_name", "position.split_start")
    return add_row_numbers_by_run(
        lines_df.select(split_key.alias("split"), "line"), "split", "id"
    )


def write_lines(
    df: DataFrame,
    line: Column | str,
    path: str,
    order: Sequence[Column | str] = (),
    n_files: int | None = None,
    file_prefix: str = "part",
    append: bool = False,
    folders: Sequence[str] = (),
) -> None:
    """Write one ``line`` per row to a directory, overwriting it unless ``append`` is set.

    With ``order``, the output is globally sorted when files are read in name order, and
    ``n_files`` optionally caps the file count. ``folders`` lists the output partition columns.
    """
    if order:
        df = _range_partition_and_sort(df, order, n_files)
    # Readers strip a BOM at the start of a file, so write it twice if it is part of the data.
    is_first_line = f"monotonically_increasing_id() % {IDS_PER_PARTITION} = 0"
    bom = f"'{BYTE_ORDER_MARK}'"
    escaped_line = (
        f"if({is_first_line} AND startswith(line, {bom}), {bom} || line, line) AS line"
    )
    (
        df.withColumn("line", F.coalesce(line, F.lit("")))
        .selectExpr(*folders, escaped_line)
        .write.mode("append" if append else "overwrite")
        .partitionBy(*folders)
        .option("mapreduce.output.basename", file_prefix)
        .text(path)
    )


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str], n_files: int | None
) -> DataFrame:
    n_partitions = n_files or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    if n_files is None and n_partitions <= MAX_ORDERED_FILES:
        return df.orderBy(*order)
    partitioned_df = df.repartitionByRange(min(n_partitions, MAX_ORDERED_FILES), *order)
    return partitioned_df.sortWithinPartitions(*order)

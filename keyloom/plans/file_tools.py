"""Text file utilities: line numbering, counting, auditing, compaction and format conversion."""

import logging
import math
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.text import after_tab, before_tab
from keyloom.operators.records import (
    count_nonblank,
    count_key_overlap,
    find_field_count_mismatches,
)
from keyloom.sources import delimited
from keyloom.sources.delimited import write_delimited
from keyloom.sources.lines import (
    nonblank_lines,
    read_lines,
    read_numbered_lines,
    write_lines,
)
from keyloom.sources.raw_files import TITLE_WIDTH
from keyloom.storage import (
    checkpoint,
    list_data_files,
    escape_glob,
    glob_file_sizes,
    check_inputs_not_overwritten,
)

log = logging.getLogger(__name__)

MERGED_FILE_BYTES = 128 << 20


class AuditResult(NamedTuple):
    bad_lines: DataFrame
    n_bad: int


def number_files(
    spark: SparkSession, source: str, target: str, *, skip_blank: bool = False
) -> DataFrame:
    """Write the lines of text files as ``id<TAB>line``, with consecutive ids in file order."""
    check_inputs_not_overwritten(spark, target, source)
    numbered_lines = read_numbered_lines(spark, source, skip_blank)
    write_delimited(numbered_lines, delimited.NUMBERED_LINES, target, order=["id"])
    return numbered_lines


def count_lines(spark: SparkSession, source: str) -> DataFrame:
    """Count the non-blank lines in text files."""
    return count_nonblank(read_lines(spark, source))


def audit_lines(numbered_lines: DataFrame, n_fields: int) -> AuditResult:
    """Find and count the lines that do not have ``n_fields`` fields."""
    bad_lines = checkpoint(find_field_count_mismatches(numbered_lines, n_fields))
    audit = AuditResult(bad_lines, bad_lines.count())
    log.info("%d lines do not have %d fields", audit.n_bad, n_fields)
    return audit


def audit_files(
    spark: SparkSession, source: str, report: str, *, n_fields: int = TITLE_WIDTH
) -> AuditResult:
    """Write the lines that have the wrong number of fields as ``line_no,line``."""
    check_inputs_not_overwritten(spark, report, source)
    audit = audit_lines(read_numbered_lines(spark, source), n_fields)
    write_delimited(audit.bad_lines, delimited.BAD_LINES, report, order=["line_no"])
    return audit


def count_keyword_overlap(keyword_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """Return one row counting the distinct keywords (first fields) in each input and in both."""
    keyword = before_tab("line").alias("keyword")
    overlap = count_key_overlap(
        keyword_lines.select(keyword), user_lines.select(keyword), "keyword"
    )
    return overlap.toDF("n_keywords", "n_user_keywords", "n_shared")


def buyer_coverage(spark: SparkSession, keywords: str, users: str) -> DataFrame:
    """Count the keywords that appear in both the keyword files and the buyer files."""
    return count_keyword_overlap(read_lines(spark, keywords), read_lines(spark, users))


def compact_files(
    spark: SparkSession,
    pattern: str,
    target: str,
    *,
    n_files: int | None = None,
    append: bool = False,
    allow_no_match: bool = False,
) -> None:
    """Compact the files that match a glob pattern, preserving all lines and their order.

    Matching directories are skipped. Without ``n_files``, output files are about 128 MB each and
    never outnumber the source files. Each appending run uses a higher sequence number in its file
    names, so appended lines are read last.
    """
    file_sizes = glob_file_sizes(spark, pattern)
    if not file_sizes and not allow_no_match:
        raise FileNotFoundError(f"no file matches {pattern}")
    check_inputs_not_overwritten(spark, target, pattern)
    n_files_by_size = max(1, math.ceil(sum(file_sizes.values()) / MERGED_FILE_BYTES))
    write_lines(
        read_lines(spark, [escape_glob(path) for path in file_sizes]),
        "line",
        target,
        order=["position"],
        n_files=n_files or min(n_files_by_size, len(file_sizes)),
        file_prefix=_next_file_prefix(list_data_files(spark, target) if append else []),
        append=append,
    )


def export_libsvm(spark: SparkSession, source: str, target: str) -> None:
    """Convert keyed example files to LIBSVM format by dropping ids and blank lines.

    The rest of each line is not parsed, so numbers keep their original formatting.
    """
    check_inputs_not_overwritten(spark, target, source)
    lines = nonblank_lines(read_lines(spark, source))
    write_lines(lines, after_tab(F.col("line")), target, order=["position"])


def _next_file_prefix(existing_paths: list[str]) -> str:
    last_name = existing_paths[-1].rpartition("/")[2] if existing_paths else ""
    sequence_match = re.match(r"merged-(\d+)-", last_name)
    prefix = f"merged-{int(sequence_match[1]) + 1 if sequence_match else 0:08d}"
    if prefix <= last_name:
        raise ValueError(f"appended files would be read before {last_name}")
    return prefix

"""Read examples from either a Parquet table or keyed text files."""

from pyspark.sql import DataFrame, SparkSession

from keyloom.functions.sparse import VECTOR_TYPE
from keyloom.operators.records import deduplicate_by_key
from keyloom.sources.lines import read_lines
from keyloom.sources.sparse_files import (
    get_number_patterns,
    parse_keyed,
    parse_keyed_labels,
)
from keyloom.sources.tables import is_parquet_path
from keyloom.storage import checkpoint

_TABLE_POSITION_SQL = """
    named_struct('file_name', _metadata.file_path, 'row', _metadata.row_index,
                 'place', monotonically_increasing_id()) AS position
"""


def read_example_rows(
    spark: SparkSession,
    path: str,
    rejects_path: str | None = None,
    short_numbers: bool = False,
) -> DataFrame:
    """Return ``(position, id, label, features)`` for every valid row, including duplicate ids.

    ``position.place`` is unique per row. Parquet tables may name the id column ``keyword_id`` and
    may omit ``label``. ``short_numbers`` rejects text lines that exceed ``SHORT_NUMBERS`` limits.
    """
    if not is_parquet_path(spark, path):
        return parse_keyed(
            read_lines(spark, path), get_number_patterns(short_numbers)
        ).settle(rejects_path)
    df = spark.read.parquet(path)
    return df.selectExpr(
        _TABLE_POSITION_SQL,
        f"bigint({'id' if 'id' in df.columns else 'keyword_id'}) AS id",
        f"int({'label' if 'label' in df.columns else 'NULL'}) AS label",
        f"cast(features AS {VECTOR_TYPE}) AS features",
    )


def read_examples(
    spark: SparkSession, path: str, rejects_path: str | None = None
) -> DataFrame:
    """Return ``(id, label, features)`` deduplicated by id, keeping the first occurrence."""
    df = read_example_rows(spark, path, rejects_path)
    return checkpoint(deduplicate_by_key(df, "id", ["position"]).drop("position"))


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(id, label)`` for every row, without parsing or validating its features."""
    if is_parquet_path(spark, path):
        return read_example_rows(spark, path).select("id", "label")
    return parse_keyed_labels(read_lines(spark, path)).settle().drop("position")


def with_surrogate_ids(df: DataFrame) -> DataFrame:
    """Assign each row a unique surrogate ``id`` and keep the original id as ``key``."""
    return df.selectExpr("position.place AS id", "id AS key", "label", "features")

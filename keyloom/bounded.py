"""Helpers for moving small, bounded tables such as class lists between Spark and the driver."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def collect_with_limit(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small aggregate to the driver, raising ``ValueError`` if it exceeds ``limit`` rows.

    Rows are sorted by the first column, which lets Spark fetch them in a single job.
    """
    rows = df.orderBy(df.columns[0]).take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"found more than {limit} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow, so reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

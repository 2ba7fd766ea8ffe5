"""Helpers that convert the standard tables to the input formats the jobs expect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.model import LinearModel
from keyloom.sources.lines import write_lines
from keyloom.sources.raw_files import parse_titles
from keyloom.sources.tables import load_lines, load_table
from keyloom.storage import new_scratch_path


def write_text_files(
    spark: SparkSession, data_dir: str, table: str, kind: str | None = None
) -> str:
    """Write archived lines in order to evenly sized files and return their new directory.

    If ``kind`` is given, only lines of that kind are written.
    """
    lines = load_lines(spark, data_dir, table)
    output_dir = new_scratch_path(spark, table)
    selected_lines = lines if kind is None else lines.where(F.col("kind") == kind)
    write_lines(
        selected_lines,
        "line",
        output_dir,
        order=["file_name", "byte_offset"],
        file_prefix=table,
    )
    return output_dir


def restore_archived_files(
    spark: SparkSession, data_dir: str, table: str, name_prefix: str
) -> str:
    """Restore each archived file to its own partition and return a glob for ``name_prefix``.

    File names are hex-encoded, which preserves their sort order and is safe on any file system.
    """
    lines = load_lines(spark, data_dir, table)
    output_dir = new_scratch_path(spark, table)
    lines_with_hex_name = lines.withColumn("name", F.hex("file_name"))
    write_lines(
        lines_with_hex_name,
        "line",
        output_dir,
        order=["name", "byte_offset"],
        folders=["name"],
    )
    return f"{output_dir}/name={name_prefix.encode().hex().upper()}*/part-*"


def load_stored_model(spark: SparkSession, data_dir: str) -> LinearModel:
    return LinearModel.from_weights(load_table(spark, data_dir, "model_weights"))


def load_valid_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the title records, quarantining lines with the wrong number of fields."""
    parsed = parse_titles(load_lines(spark, data_dir, "title_lines"))
    return parsed.settle(new_scratch_path(spark, "rejected-titles"))


def select_with_keyword_id(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``id`` as ``keyword_id``, its name in the standard tables, followed by ``columns``."""
    return df.selectExpr("id AS keyword_id", *columns)

"""Read and write Parquet tables: the standard tables of a data directory, and job outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.sparse import VECTOR_TYPE
from keyloom.model import WEIGHTS_SCHEMA
from keyloom.storage import has_files

EXAMPLES_SCHEMA = f"id bigint, label int, features {VECTOR_TYPE}"

_LINES_SCHEMA = "file_name string, byte_offset bigint, line string"

SCHEMAS = {
    "keyword_lines": _LINES_SCHEMA,
    "title_lines": _LINES_SCHEMA,
    "user_lines": _LINES_SCHEMA,
    "example_lines": f"{_LINES_SCHEMA}, kind string",
    "model_lines": _LINES_SCHEMA,
    "keywords": "keyword_id bigint, keyword string, label int",
    "keyword_users": "keyword string, user_name string",
    "examples": f"keyword_id bigint, label int, features {VECTOR_TYPE}",
    "feature_entries": "keyword_id bigint, block_no int, idx bigint, value double",
    "model_weights": WEIGHTS_SCHEMA,
    "term_dictionary": "term string, idx bigint, idf double",
    "lexicon": "word string",
    "documents": "doc_id bigint, text string",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a standard table, renaming ``keyword_id`` to the ``id`` that operators expect."""
    df = read_table(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])
    return df.withColumnRenamed("keyword_id", "id")


def load_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table of raw text lines and add a ``position`` column as their sort key."""
    position = F.struct("file_name", "byte_offset")
    return load_table(spark, data_dir, name).withColumn("position", position)


def is_parquet_path(spark: SparkSession, path: str) -> bool:
    """Return whether a path refers to Parquet files rather than text."""
    return path.endswith(".parquet") or has_files(spark, f"{path}/*.parquet")


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

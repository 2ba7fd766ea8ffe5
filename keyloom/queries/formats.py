"""Queries that read and write keyword, title, buyer, example, model and dictionary files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.vectors import unpack_vectors
from keyloom.plans import exchange
from keyloom.queries import sql
from keyloom.queries.inputs import (
    select_with_keyword_id,
    load_stored_model,
    write_text_files,
)
from keyloom.sources import delimited
from keyloom.sources.delimited import read_delimited, write_delimited
from keyloom.sources.lines import read_lines
from keyloom.sources.model_files import load_model, write_text_model
from keyloom.sources.sparse_files import parse_keyed, write_keyed, encode_label
from keyloom.sources.tables import load_table
from keyloom.storage import new_scratch_path

PARSED_KEYWORDS_SQL = f"FROM {sql.PARSED_KEYWORDS}"


def split_label_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to the raw keyword lines and split each into keyword and label."""
    source = write_text_files(spark, data_dir, "keyword_lines")
    return exchange.split_keyword_files(
        spark, source, new_scratch_path(spark, "delivery")
    )


TITLE_RECORDS_SQL = f"SELECT keyword, titles FROM {sql.TITLES}"


def scan_title_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the title lines that contain a keyword and nine or ten titles."""
    source = write_text_files(spark, data_dir, "title_lines")
    output_dir = new_scratch_path(spark, "titles")
    return exchange.import_titles(
        spark, source, f"{output_dir}/table", rejects=f"{output_dir}/rejected"
    )


USER_PAIRS_SQL = """
    SELECT f[1] AS keyword, f[2] AS user_name
    FROM (SELECT string_split(rtrim(line, chr(9)), chr(9)) AS f FROM user_lines) WHERE len(f) = 2
"""


def scan_user_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the buyer lines that have exactly two fields: a keyword and a buyer."""
    source = write_text_files(spark, data_dir, "user_lines")
    output_dir = new_scratch_path(spark, "pairs")
    return exchange.import_users(
        spark, source, f"{output_dir}/table", rejects=f"{output_dir}/rejected"
    )


KEYED_ENTRIES_SQL = f"SELECT id, label, idx, value FROM {sql.KEYED_ENTRIES}"


def scan_keyed_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the keyed example files and return their entries, quarantining malformed lines."""
    return _import_entries(spark, data_dir, "keyed")


_LIBSVM_BODIES = f"""(
    SELECT id AS line_no, id, {sql.trim("line")} AS body
    FROM {sql.numbered(sql.example_lines("plain"))})"""
LIBSVM_ENTRIES_SQL = (
    f"SELECT id, label, idx, value FROM {sql.sparse_entries(_LIBSVM_BODIES)}"
)


def scan_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the LIBSVM files and return their entries, with line numbers as ids."""
    return _import_entries(spark, data_dir, "plain")


def _import_entries(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    source = write_text_files(spark, data_dir, "example_lines", layout)
    output_dir = new_scratch_path(spark, layout)
    examples = exchange.import_examples(
        spark,
        source,
        f"{output_dir}/table",
        layout=layout,
        rejects=f"{output_dir}/rejected",
        short_numbers=True,
    )
    return unpack_vectors(examples)


WRITTEN_ENTRIES_SQL = f"""
    SELECT keyword_id, coalesce(label, -999) AS written_label, idx, value FROM {sql.EXAMPLE_ENTRIES}
"""


def write_keyed_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the examples as keyed text files, read them back and return their entries."""
    target = new_scratch_path(spark, "keyed")
    write_keyed(load_table(spark, data_dir, "examples"), target)
    reloaded_examples = parse_keyed(read_lines(spark, target)).settle(strict=True)
    entries = unpack_vectors(
        reloaded_examples.withColumn("written_label", encode_label("label"))
    )
    return select_with_keyword_id(entries, "written_label", "idx", "value")


WRITTEN_SLOTS_SQL = """
    SELECT label, if(idx = 0, n_dim + 1, idx) AS slot, weight, n_dim + 1 AS n_slots, n_dim,
           (SELECT count(DISTINCT label)::INTEGER FROM model_weights) AS n_classes
    FROM (SELECT *, max(idx) OVER () AS n_dim FROM model_weights) WHERE abs(weight) >= 1e-4
"""


def write_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the weight table as a dense text model and return its non-zero weights by slot.

    Reading the model back validates every line's length against the header.
    """
    target = new_scratch_path(spark, "text-model")
    write_text_model(load_stored_model(spark, data_dir), target)
    reloaded_model = load_model(spark, target)
    n_slots = f"{reloaded_model.n_dim + 1}L"
    return reloaded_model.weights.selectExpr(
        "label",
        f"if(idx = 0, {n_slots}, idx) AS slot",
        "weight",
        f"{n_slots} AS n_slots",
        f"{reloaded_model.n_dim}L AS n_dim",
        f"{len(reloaded_model.labels)} AS n_classes",
    )


TEXT_MODEL_WEIGHTS_SQL = f"FROM {sql.TEXT_MODEL} WHERE weight <> 0"


def scan_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the dense text model as a sparse weight table."""
    source = write_text_files(spark, data_dir, "model_lines")
    model = exchange.import_model(spark, source, new_scratch_path(spark, "model"))
    header_columns = {
        "n_dim": F.lit(model.n_dim).cast("bigint"),
        "bias": F.lit(model.bias),
    }
    return model.weights.withColumns(header_columns)


ROUND_TRIP_DICTIONARY_SQL = """
    SELECT term, idx, idf, row_number() OVER (ORDER BY idx) AS positional_idx FROM term_dictionary
"""


def exchange_dictionary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the dictionary through both text formats and join the results on ``term``."""
    dictionary = load_table(spark, data_dir, "term_dictionary")

    def round_trip(line_format: delimited.LineFormat) -> DataFrame:
        path = new_scratch_path(spark, "dictionary")
        write_delimited(dictionary, line_format, path)
        return read_delimited(spark, line_format, path)

    positional_indices = round_trip(delimited.POSITIONAL_DICTIONARY).selectExpr(
        "term", "idx AS positional_idx"
    )
    return round_trip(delimited.DICTIONARY).join(positional_indices, "term")

"""Queries that number, count, audit and compact the raw text files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.text import before_tab
from keyloom.operators import records
from keyloom.plans import file_tools
from keyloom.queries import sql
from keyloom.queries.inputs import (
    select_with_keyword_id,
    restore_archived_files,
    write_text_files,
)
from keyloom.sources import delimited
from keyloom.sources.delimited import write_delimited
from keyloom.sources.lines import nonblank_lines, number_lines, read_numbered_lines
from keyloom.sources.raw_files import NUMBERED_KEYWORD_WIDTH
from keyloom.sources.tables import load_lines, load_table
from keyloom.storage import new_scratch_path

RAW_TABLES = ("keyword_lines", "title_lines", "user_lines", "example_lines")

NUMBERED_LINES_SQL = f"FROM {sql.numbered('title_lines')}"


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids in file order to all title lines, including blank ones."""
    source = write_text_files(spark, data_dir, "title_lines")
    return file_tools.number_files(spark, source, new_scratch_path(spark, "numbered"))


NUMBERED_NONBLANK_LINES_SQL = f"FROM {sql.numbered(sql.nonblank('keyword_lines'))}"


def assign_row_ids_nonblank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the keyword lines and assign consecutive ids to the non-blank ones."""
    source = write_text_files(spark, data_dir, "keyword_lines")
    return file_tools.number_files(
        spark, source, new_scratch_path(spark, "numbered"), skip_blank=True
    )


NONBLANK_COUNTS_SQL = " UNION ALL ".join(f"""SELECT '{table}' AS source, file_name,
               count(*) FILTER ({sql.trim("line")} <> '') AS n_nonblank
        FROM {table} GROUP BY file_name""" for table in RAW_TABLES)


def count_nonblank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-blank lines in each raw file, to check that the input data is complete."""
    tables = (
        load_table(spark, data_dir, table).selectExpr(
            f"'{table}' AS source", "file_name", "line"
        )
        for table in RAW_TABLES
    )
    return records.count_nonblank(
        reduce(DataFrame.union, tables), by=["source", "file_name"]
    )


BAD_KEYWORD_LINES_SQL = f"""
    SELECT id AS line_no, (len(string_split(line, chr(9))) + 1)::INTEGER AS n_fields,
           id || chr(9) || line AS line
    FROM {sql.numbered(sql.nonblank("keyword_lines"))} WHERE n_fields <> 3
"""


def audit_keyword_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered keyword lines that do not have three fields (id, keyword, label)."""
    numbered_lines = number_lines(
        nonblank_lines(load_lines(spark, data_dir, "keyword_lines"))
    )
    lines_with_ids = numbered_lines.withColumn("line", F.concat_ws("\t", "id", "line"))
    return file_tools.audit_lines(lines_with_ids, NUMBERED_KEYWORD_WIDTH).bad_lines


BAD_TITLE_LINES_SQL = f"""
    SELECT id AS line_no, len(string_split(text, chr(9)))::INTEGER AS n_fields, text AS line
    FROM (SELECT id, {sql.trim("line")} AS text FROM {sql.numbered("title_lines")})
    WHERE n_fields <> 11
"""


def audit_title_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title lines that do not consist of a keyword and exactly ten titles."""
    source = write_text_files(spark, data_dir, "title_lines")
    return file_tools.audit_files(
        spark, source, new_scratch_path(spark, "audit")
    ).bad_lines


MERGED_LINES_SQL = f"""
    SELECT row_number() OVER ({sql.LINE_ORDER}) AS line_no, line
    FROM example_lines WHERE file_name GLOB 'keyed-*'
"""


def compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the files matching ``keyed-*`` and return the lines of the output files."""
    pattern = restore_archived_files(spark, data_dir, "example_lines", "keyed-")
    target = new_scratch_path(spark, "merged")
    file_tools.compact_files(spark, pattern, target, allow_no_match=True)
    return read_numbered_lines(spark, target).withColumnRenamed("id", "line_no")


LIBSVM_LINES_SQL = f"""
    SELECT id AS line_no, substr(line, strpos(line, chr(9)) + 1) AS line
    FROM {sql.numbered(sql.nonblank(sql.example_lines("keyed")))}
"""


def export_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the keyed example files to LIBSVM format and return the written lines."""
    target = new_scratch_path(spark, "libsvm")
    file_tools.export_libsvm(
        spark, write_text_files(spark, data_dir, "example_lines", "keyed"), target
    )
    return read_numbered_lines(spark, target).withColumnRenamed("id", "line_no")


SHARED_KEYWORDS_SQL = """
    WITH a AS (SELECT DISTINCT split_part(line, chr(9), 1) FROM keyword_lines),
         b AS (SELECT DISTINCT split_part(line, chr(9), 1) FROM user_lines)
    SELECT (SELECT count(*) FROM a) AS n_keywords, (SELECT count(*) FROM b) AS n_user_keywords,
           (SELECT count(*) FROM (FROM a INTERSECT FROM b)) AS n_shared
"""


def key_overlap_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keywords that appear in both the raw keyword files and the buyer files."""
    return file_tools.count_keyword_overlap(
        load_lines(spark, data_dir, "keyword_lines"),
        load_lines(spark, data_dir, "user_lines"),
    )


FIRST_TITLE_LINES_SQL = f"""
    SELECT split_part(line, chr(9), 1) AS keyword, file_name, byte_offset, line
    FROM title_lines WHERE contains(line, chr(9))
    QUALIFY row_number() OVER (PARTITION BY keyword {sql.LINE_ORDER}) = 1
"""


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate title lines by keyword, keeping the first if it was fetched more than once."""
    lines = load_table(spark, data_dir, "title_lines").where(
        F.col("line").contains("\t")
    )
    keyed_lines = lines.withColumn("keyword", before_tab("line"))
    return records.deduplicate_by_key(
        keyed_lines, "keyword", ["file_name", "byte_offset"]
    )


USERS_BY_ID_SQL = """
    SELECT keyword_id, coalesce(string_agg(user_name, chr(9) ORDER BY user_name), '') AS payloads,
           count(user_name) AS n_payloads
    FROM keywords LEFT JOIN keyword_users USING (keyword) GROUP BY keyword_id
"""


def rekey_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join buyers to keywords on the keyword text and aggregate them per keyword id."""
    keywords = load_table(spark, data_dir, "keywords")
    pairs = load_table(spark, data_dir, "keyword_users")
    users_by_id = records.rekey_by_id(keywords, pairs, "keyword", "user_name")
    write_delimited(
        users_by_id, delimited.PAYLOADS, new_scratch_path(spark, "buyers-by-id")
    )
    return select_with_keyword_id(users_by_id, "payloads", "n_payloads")

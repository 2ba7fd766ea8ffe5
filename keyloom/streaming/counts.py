"""Streaming aggregations that incrementally update dictionaries and feature lift.

Spark's state store holds the running counts, and each micro-batch upserts those that changed.
Thresholds and ratios depend on the running totals, so they are applied at read time. Each job
stores its checkpoint and output table in ``job_dir`` and resumes from there.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.operators.dictionaries import (
    explode_distinct_terms,
    filter_valid_user_pairs,
    with_idf,
)
from keyloom.operators.lift import feature_lift, feature_occurrences
from keyloom.streaming.batches import start
from keyloom.streaming.tables import UpsertTable

_TERM_KEYS = {"term": "string"}
_USER_KEYS = {"user_name": "string"}
_FEATURE_CLASS_KEYS = {"idx": "bigint", "label": "int"}


def count_terms(
    texts: DataFrame, tokens: Column, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Count each term's document frequency. The null term tracks the total number of documents."""
    terms = texts.select(
        explode_distinct_terms(F.array_append(tokens, F.lit(None).cast("string")))
    )
    return _start_count_query(terms, _TERM_KEYS, job_dir, interval)


def read_current_dictionary(
    spark: SparkSession, job_dir: str, min_df: int = 2
) -> DataFrame:
    """Return ``(term, df, idf)`` over all texts processed so far by ``count_terms``."""
    counts = (
        _counts_table(spark, _TERM_KEYS, job_dir).read().withColumnRenamed("n", "df")
    )
    [(n_docs,)] = counts.where("term IS NULL").agg(F.sum("df")).collect()
    return with_idf(
        counts.where("term IS NOT NULL").where(F.col("df") >= min_df), n_docs or 0
    )


def count_users(
    pairs: DataFrame, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Count purchases per user."""
    return _start_count_query(
        filter_valid_user_pairs(pairs), _USER_KEYS, job_dir, interval
    )


def read_current_users(
    spark: SparkSession, job_dir: str, min_count: int = 2
) -> DataFrame:
    """Return ``(user_name, n)`` over all pairs processed so far by ``count_users``."""
    return (
        _counts_table(spark, _USER_KEYS, job_dir).read().where(F.col("n") >= min_count)
    )


def count_features(
    examples: DataFrame, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Count labeled examples per feature and class."""
    return _start_count_query(
        feature_occurrences(examples), _FEATURE_CLASS_KEYS, job_dir, interval
    )


def read_current_lift(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return ``(idx, n, lift)`` over all examples processed so far by ``count_features``."""
    return feature_lift(_counts_table(spark, _FEATURE_CLASS_KEYS, job_dir).read())


def _start_count_query(
    stream: DataFrame, key_schema: dict[str, str], job_dir: str, interval: str | None
) -> StreamingQuery:
    counts = stream.groupBy(*key_schema).agg(F.count("*").alias("n"))
    return start(
        counts,
        _counts_table(stream.sparkSession, key_schema, job_dir).upsert,
        job_dir,
        interval,
    )


def _counts_table(
    spark: SparkSession, key_schema: dict[str, str], job_dir: str
) -> UpsertTable:
    key_ddl = ", ".join(f"{name} {data_type}" for name, data_type in key_schema.items())
    return UpsertTable(
        spark, f"{job_dir}/counts", f"{key_ddl}, n bigint", list(key_schema)
    )

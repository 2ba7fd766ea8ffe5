"""Dictionaries that map terms and users to feature indices.

``tokens`` is always an array expression over the rows of ``texts``: a tokenizer applied to a text
column, or a pre-tokenized column. Indices are assigned from 1 in term order, so the same input
produces the same dictionary on any cluster.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.text import trim_text
from keyloom.operators.lookup import row_bytes
from keyloom.operators.numbering import (
    NumberedRows,
    add_row_numbers_with_stats,
    add_row_numbers,
)
from keyloom.operators.partitioning import spread

# Terms that appear in at least this fraction of the texts are too common to be informative.
MAX_DF_RATIO = Fraction(9, 10)


def explode_distinct_terms(tokens: Column) -> Column:
    """Explode tokens into one ``term`` per distinct token, deduplicating before any shuffle."""
    return F.explode(F.array_distinct(tokens)).alias("term")


def document_frequency(texts: DataFrame, tokens: Column, min_df: int = 2) -> DataFrame:
    """Return ``(term, df)`` for the terms that appear in at least ``min_df`` texts."""
    terms = spread(texts).select(explode_distinct_terms(tokens))
    return (
        terms.groupBy("term").agg(F.count("*").alias("df")).where(F.col("df") >= min_df)
    )


def with_idf(
    frequencies: DataFrame, n_docs: int, max_share: Fraction | None = MAX_DF_RATIO
) -> DataFrame:
    """Add ``idf = ln(n_docs / df)`` and keep the terms in less than ``max_share`` of the texts."""
    if max_share is not None:
        frequencies = frequencies.where(
            F.col("df") * max_share.denominator < n_docs * max_share.numerator
        )
    return frequencies.withColumn("idf", F.log(n_docs / F.col("df")))


def fit_dictionary(
    texts: DataFrame,
    tokens: Column,
    min_df: int = 2,
    max_share: Fraction | None = MAX_DF_RATIO,
    n_docs: int | None = None,
) -> DataFrame:
    """Return ``(term, idx, df, idf)`` for the terms within the document frequency limits.

    ``n_docs`` is the corpus size used for the IDF; it defaults to the row count of ``texts``.
    """
    return fit_dictionary_with_stats(texts, tokens, min_df, max_share, n_docs).rows


def fit_dictionary_with_stats(
    texts: DataFrame,
    tokens: Column,
    min_df: int = 2,
    max_share: Fraction | None = MAX_DF_RATIO,
    n_docs: int | None = None,
) -> NumberedRows:
    """Like ``fit_dictionary``, but also return the maximum index and size observed while fitting."""
    n_docs = texts.count() if n_docs is None else n_docs
    filtered_terms = with_idf(
        document_frequency(texts, tokens, min_df), n_docs, max_share
    )
    numbered = add_row_numbers_with_stats(filtered_terms, ["term"], "idx")
    return numbered._replace(rows=numbered.rows.select("term", "idx", "df", "idf"))


def compute_dictionary_stats(dictionary: DataFrame) -> NumberedRows:
    """Return a dictionary with its maximum index and size in bytes, computed in a single pass."""
    [(max_idx, size_bytes)] = dictionary.agg(
        F.max("idx"), F.sum(row_bytes(dictionary))
    ).collect()
    return NumberedRows(dictionary, max_idx or 0, size_bytes or 0)


def dictionary_except(dictionary: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows of ``dictionary`` whose term is not in ``other``, preserving their indices."""
    return dictionary.join(other.select("term"), "term", "left_anti")


def filter_valid_user_pairs(pairs: DataFrame) -> DataFrame:
    """Keep the keyword-buyer pairs whose ``user_name`` is neither null nor empty."""
    return pairs.where("user_name != ''")


def fit_user_dictionary(pairs: DataFrame, min_count: int = 2) -> DataFrame:
    """Return ``(user_name, idx, n)`` for names that occur verbatim in ``min_count`` or more pairs."""
    counts = (
        filter_valid_user_pairs(pairs).groupBy("user_name").agg(F.count("*").alias("n"))
    )
    users = counts.where(F.col("n") >= min_count)
    return add_row_numbers(users, ["user_name"], "idx").select("user_name", "idx", "n")


def normalize_user_names(users: DataFrame) -> DataFrame:
    """Return ``(user_name, idx)`` with names trimmed and deduplicated, keeping the lowest index."""
    trimmed = filter_valid_user_pairs(
        users.withColumn("user_name", trim_text("user_name"))
    )
    return trimmed.groupBy("user_name").agg(F.min("idx").alias("idx"))

"""Sparse vectors built from tokens and buyers, in exploded (one row per entry) or packed form.

A vector built from one text is bounded by that text's token count, so it is normalized with a
window over its id. Vectors aggregated from many rows have no such bound and use ``l2_normalize``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.arrays import value_counts
from keyloom.functions.text import trim_text
from keyloom.operators.dictionaries import (
    explode_distinct_terms,
    fit_dictionary,
    normalize_user_names,
)
from keyloom.operators.lookup import lookup_join, lookup_by_frequency
from keyloom.operators.partitioning import by_id, estimate_explode_partitions, spread
from keyloom.storage import ScratchTable, checkpoint


def term_frequency(
    texts: DataFrame, tokens: Column, n_partitions: int | None = None
) -> DataFrame:
    """Return ``(id, term, n, tf)`` with each term's count and relative frequency per text."""
    return (
        by_id(texts, n_partitions or estimate_explode_partitions(texts, tokens))
        .select("id", tokens.alias("tokens"))
        .selectExpr("id", "size(tokens) AS n_tokens", "tokens")
        # With a plain explode, Spark infers a size filter that would run the tokenizer twice.
        .selectExpr("id", "n_tokens", "explode_outer(tokens) AS term")
        .where("term IS NOT NULL")
        .groupBy("id", "term")
        .agg(F.expr("count(*) AS n"), F.expr("count(*) / max(n_tokens) AS tf"))
    )


def lookup_terms(
    terms: DataFrame,
    dictionary: DataFrame,
    dictionary_bytes: int | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Inner join ``terms`` to the dictionary on ``term``, adding ``idx`` and ``idf``.

    ``dictionary_bytes`` is the dictionary's size, if known. Its ``df`` column, if present, is used
    to identify hot keys. If the input is partitioned by id into ``n_partitions``, so is the result.
    """
    counts = (
        dictionary.selectExpr("term", "df AS count")
        if "df" in dictionary.columns
        else None
    )
    table = dictionary.select("term", "idx", "idf")
    join_terms = partial(
        lookup_by_frequency, terms, table, "term", "inner", dictionary_bytes, counts
    )
    return (
        join_terms(partial(by_id, n_partitions=n_partitions))
        if n_partitions
        else join_terms()
    )


def _lookup_distinct_terms(
    texts: DataFrame,
    tokens: Column,
    dictionary: DataFrame,
    dictionary_bytes: int | None = None,
) -> DataFrame:
    n_partitions = estimate_explode_partitions(texts, tokens)
    terms = by_id(texts, n_partitions).select("id", explode_distinct_terms(tokens))
    return lookup_terms(terms, dictionary, dictionary_bytes, n_partitions)


def tfidf_entries(
    texts: DataFrame,
    tokens: Column,
    dictionary: DataFrame,
    dictionary_bytes: int | None = None,
) -> DataFrame:
    """Return L2-normalized TF-IDF vectors as ``(id, term, idx, tf, idf, value)``."""
    n_partitions = estimate_explode_partitions(texts, tokens)
    matched = lookup_terms(
        term_frequency(texts, tokens, n_partitions),
        dictionary,
        dictionary_bytes,
        n_partitions,
    )
    return with_normalized_value(matched, "idf", "tf").select(
        "id", "term", "idx", "tf", "idf", "value"
    )


def corpus_tfidf(documents: DataFrame, tokens: Column) -> DataFrame:
    """Fit a dictionary on long documents and return their TF-IDF as ``(id, term, idx, value)``.

    Each document is tokenized once, map-side. Only its term counts are materialized and shuffled.
    """
    term_counts = spread(documents).select("id", value_counts(tokens).alias("counts"))
    stored_counts = ScratchTable(term_counts, "term-counts").rows
    dictionary = fit_dictionary(stored_counts, F.col("counts.value"))
    n_partitions = estimate_explode_partitions(stored_counts, "counts.n")
    terms = by_id(stored_counts, n_partitions).selectExpr(
        "id", "inline(counts) AS (term, n)"
    )
    matched = lookup_terms(terms, dictionary, n_partitions=n_partitions)
    return with_normalized_value(matched, "idf", "n").select(
        "id", "term", "idx", "value"
    )


def idf_entries(texts: DataFrame, tokens: Column, dictionary: DataFrame) -> DataFrame:
    """Return L2-normalized IDF vectors as ``(id, term, idx, value)``, ignoring duplicate terms."""
    matched = _lookup_distinct_terms(texts, tokens, dictionary)
    return with_normalized_value(matched, "idf").select("id", "term", "idx", "value")


def binary_vectors(
    texts: DataFrame,
    tokens: Column,
    dictionary: DataFrame,
    dictionary_bytes: int | None = None,
) -> DataFrame:
    """Return ``(id, features)`` with ``1 / sqrt(k)`` for a text's k distinct dictionary terms."""
    matched = _lookup_distinct_terms(texts, tokens, dictionary, dictionary_bytes)
    return binary_vectors_from_indices(
        matched.groupBy("id").agg(F.expr("sort_array(collect_list(idx)) AS idx"))
    )


def binary_vectors_from_indices(indices: DataFrame, key: str = "id") -> DataFrame:
    """Convert ``idx`` arrays to L2-normalized binary vectors, returning ``key`` and ``features``.

    Aggregating only the indices takes less than half the time of normalizing and packing entries.
    """
    value_sql = "array_repeat(try_divide(1, sqrt(size(idx))), size(idx)) AS value"
    return indices.selectExpr(key, "idx", value_sql).selectExpr(
        key, "arrays_zip(idx, value) features"
    )


def with_normalized_value(df: DataFrame, weight: str, factor: str = "1") -> DataFrame:
    """Add ``value``, the product of two SQL expressions, L2-normalized per id.

    ``weight`` may have any magnitude, because it is divided by the id's maximum absolute weight
    before squaring. All-zero vectors stay zero.
    """
    scaled_sql = (
        f"try_divide({weight}, max(abs({weight})) OVER (PARTITION BY id)) * {factor}"
    )
    normalized_sql = (
        "nvl(try_divide(value, sqrt(sum(value * value) OVER (PARTITION BY id))), 0)"
    )
    return df.withColumn("value", F.expr(scaled_sql)).withColumn(
        "value", F.expr(normalized_sql)
    )


def match_users(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Return distinct ``(keyword, user_name, idx)`` rows, with a null ``idx`` for unknown buyers.

    Names are trimmed before being joined to the ``users`` dictionary.
    """
    purchases = pairs.where("keyword IS NOT NULL").withColumn(
        "user_name", trim_text("user_name")
    )
    return checkpoint(
        lookup_join(
            purchases.distinct(), normalize_user_names(users), ["user_name"], "left"
        )
    )


def user_entries(buyers: DataFrame) -> DataFrame:
    """Return L2-normalized binary vectors of known buyers as ``(keyword, user_name, idx, value)``.

    A keyword with no known buyers keeps one row of nulls. Buyers are counted rather than collected
    into an array, so a keyword may have any number of them.
    """
    counts = checkpoint(buyers.groupBy("keyword").agg(F.count("idx").alias("n_known")))
    entries = lookup_join(
        buyers.where("idx IS NOT NULL"), counts, ["keyword"]
    ).selectExpr("keyword", "user_name", "idx", "1 / sqrt(n_known) AS value")
    without_buyers = counts.where("n_known = 0").select("keyword")
    return entries.unionByName(without_buyers, allowMissingColumns=True)


def l2_normalize(entries: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Scale each vector (entries grouped by ``keys``) to unit length. Zero vectors are unchanged.

    Sums of squares are computed at three scales in one pass, and each vector uses the scale at
    which its sum neither overflows nor underflows.
    """
    sums_of_squares = entries.groupBy(*keys).agg(
        F.expr("max(abs(value)) AS largest"),
        F.expr("sum(pow(value * 1e-200, 2)) AS shrunk"),
        F.expr("sum(pow(value, 2)) AS plain"),
        F.expr("sum(pow(value * 1e200, 2)) AS grown"),
    )
    norms = sums_of_squares.selectExpr(
        *keys,
        "CASE WHEN largest > 1e100 THEN 1e-200 WHEN largest < 1e-100 THEN 1e200 ELSE 1 END _scale",
        """sqrt(CASE WHEN largest > 1e100 THEN shrunk WHEN largest < 1e-100 THEN grown
                     ELSE plain END) _length""",
    )
    normalized = F.expr("if(_length > 0, value * _scale / _length, value)")
    return (
        lookup_join(entries, norms, keys)
        .withColumn("value", normalized)
        .select(*entries.columns)
    )


def pack_vectors(
    entries: DataFrame, keys: Sequence[str] = ("id",), carry: Sequence[str] = ()
) -> DataFrame:
    """Aggregate entries into one ``features`` array per key, sorted by index, skipping null ``idx``.

    Columns listed in ``carry`` are included as extra struct fields in each entry.
    """
    fields = ", ".join(["idx", "value", *carry])
    collect_sql = f"collect_list(struct({fields})) FILTER (WHERE idx IS NOT NULL)"
    return entries.groupBy(*keys).agg(F.expr(f"sort_array({collect_sql}) AS features"))


def unpack_vectors(vectors: DataFrame) -> DataFrame:
    """Explode to one row per entry, keeping other columns. An empty vector yields one null entry."""
    other_cols = [name for name in vectors.columns if name != "features"]
    return vectors.select(*other_cols, F.inline_outer("features"))


def unpack_with_names(vectors: DataFrame, feature_names: DataFrame) -> DataFrame:
    """Unpack vectors and left join the columns of ``feature_names``, such as the term, on ``idx``."""
    return lookup_by_frequency(unpack_vectors(vectors), feature_names, "idx", "left")


def join_vectors(df: DataFrame, vectors: DataFrame, how: str = "left") -> DataFrame:
    """Join packed vectors to ``df`` on id. Unmatched rows get an empty vector."""
    return df.join(vectors, "id", how).withColumn(
        "features", F.expr("nvl(features, array())")
    )

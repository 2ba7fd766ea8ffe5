"""Exploding texts into tokens and entries keeps partition sizes bounded and shuffles few rows."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.tokenizers import words
from keyloom.operators import lookup, partitioning, vectors
from keyloom.operators.dictionaries import fit_dictionary
from keyloom.operators.lookup import BROADCAST_LIMIT_KEY
from tests.comparison import rows
from tests.helpers import get_executed_plan


@pytest.fixture
def small_partitions(monkeypatch):
    monkeypatch.setattr(partitioning, "ITEMS_PER_PARTITION", 1000, raising=False)


@pytest.fixture
def narrow_spark(spark):
    """A session whose broadcast limit fits only the common words of ``create_texts_df``."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "2000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def n_shuffled(monkeypatch) -> list[int]:
    """Record the number of rows shuffled by each lookup join."""
    counts, original_join = [], lookup._salted_join

    def counting_join(shuffled_df, *args):
        counts.append(shuffled_df.count())
        return original_join(shuffled_df, *args)

    monkeypatch.setattr(lookup, "_salted_join", counting_join)
    return counts


def create_texts_df(spark) -> DataFrame:
    """Create texts with three common words (one repeated) and a rare word shared by two texts."""
    terms = (
        "'a' || id % 2, 'a' || id % 2, 'b' || id % 3, 'c' || id % 5, 'rare' || id div 2"
    )
    return spark.range(2000).selectExpr("id", f"concat_ws(' ', {terms}) AS keyword")


def max_partition_size(df: DataFrame) -> int:
    sizes_df = df.localCheckpoint().groupBy(F.spark_partition_id()).count()
    return max(size for _, size in sizes_df.collect())


def test_term_frequency_keeps_partition_size_bounded(spark, small_partitions):
    counts_df = vectors.term_frequency(create_texts_df(spark), words("keyword"))
    assert max_partition_size(counts_df) < 1500
    assert rows(counts_df.groupBy("n", "tf").count()) == [
        (1, 0.2, 6000),
        (2, 0.4, 2000),
    ]


def test_large_dictionary_lookup_shuffles_only_rare_terms(
    spark, narrow_spark, n_shuffled
):
    def build_entries(session) -> DataFrame:
        texts_df = create_texts_df(session).union(session.sql("SELECT -1, 'unknown'"))
        dictionary_df = fit_dictionary(texts_df, words("keyword"))
        vectors_df = vectors.binary_vectors(texts_df, words("keyword"), dictionary_df)
        packed_df = vectors.join_vectors(
            texts_df.select("id"), vectors_df
        ).localCheckpoint()
        return vectors.unpack_with_names(packed_df, dictionary_df.select("idx", "term"))

    assert rows(build_entries(narrow_spark)) == rows(build_entries(spark))
    assert len(n_shuffled) == 2 and max(n_shuffled) <= 2001


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_by_frequency_matches_plain_join(narrow_spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN id % 4 WHEN 1 THEN id END AS key"
    facts_df = narrow_spark.range(3000).selectExpr("id", key_expr)
    lookup_df = narrow_spark.range(2000).selectExpr(
        "nullif(id % 1500, 2) AS key", "id AS found"
    )
    joined_df = lookup.lookup_by_frequency(facts_df, lookup_df, "key", how)
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", how))


def test_corpus_tfidf_weights_common_terms_without_shuffle(
    spark, narrow_spark, n_shuffled, small_partitions
):
    entries_df = vectors.corpus_tfidf(create_texts_df(narrow_spark), words("keyword"))
    assert rows(entries_df) == rows(
        vectors.corpus_tfidf(create_texts_df(spark), words("keyword"))
    )
    assert n_shuffled == [2000] and max_partition_size(entries_df) < 2000
    assert "Exchange" not in get_executed_plan(entries_df).split("Union")[0]

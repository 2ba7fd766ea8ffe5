"""Queries that count terms and buyers and build feature dictionaries from them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.tokenizers import tokenize_fields, word_pairs, words
from keyloom.operators import dictionaries
from keyloom.operators.dictionaries import fit_dictionary, fit_user_dictionary
from keyloom.plans.feature_steps import subtract_dictionary
from keyloom.plans.features import CHAR_NGRAMS, WORD_PAIRS, Recipe
from keyloom.queries import sql
from keyloom.queries.inputs import load_valid_titles
from keyloom.session import run_concurrently
from keyloom.sources import delimited
from keyloom.sources.delimited import write_delimited
from keyloom.sources.raw_files import first_titles
from keyloom.sources.tables import load_table
from keyloom.storage import checkpoint, new_scratch_path

WORD_PAIR_FREQUENCIES_SQL = f"""
    SELECT term, df, (SELECT count(*) FROM keywords) AS n_docs
    FROM {sql.dictionary(sql.WORD_PAIRS, drop_universal=False)}
"""


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency of words and word pairs found in at least two keywords."""
    keywords = load_table(spark, data_dir, "keywords")
    frequencies = dictionaries.document_frequency(keywords, word_pairs("keyword"))
    return frequencies.withColumn("n_docs", F.lit(keywords.count()).cast("bigint"))


CHAR_NGRAM_DICTIONARY_SQL = f"FROM {sql.dictionary(sql.CHAR_NGRAMS, min_df=10)}"


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the character n-gram dictionary, excluding rare and near-universal terms."""
    keywords = load_table(spark, data_dir, "keywords")
    return _fit_and_save_dictionary(
        keywords, CHAR_NGRAMS, new_scratch_path(spark, "dictionary")
    )


WORD_DICTIONARY_SQL = f"FROM {sql.dictionary(sql.WORDS, drop_universal=False)}"


def keyword_idf_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a word dictionary with an explicit corpus size, here the ``keywords`` row count."""
    keywords = load_table(spark, data_dir, "keywords")
    dictionary = fit_dictionary(
        keywords, words("keyword"), max_share=None, n_docs=keywords.count()
    )
    write_delimited(
        dictionary,
        delimited.POSITIONAL_DICTIONARY,
        new_scratch_path(spark, "dictionary"),
    )
    return dictionary


_TITLE_WORDS = (
    f"(SELECT keyword AS id, {sql.words('text')} AS tokens FROM {sql.FIRST_TITLES})"
)
TITLE_DICTIONARY_SQL = f"FROM {sql.dictionary(_TITLE_WORDS, drop_universal=False)}"


def title_idf_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a word dictionary, treating all of a keyword's titles as one document."""
    titles = checkpoint(first_titles(load_valid_titles(spark, data_dir)))
    dictionary = fit_dictionary(
        titles, tokenize_fields("titles", words), max_share=None
    )
    write_delimited(
        dictionary,
        delimited.POSITIONAL_DICTIONARY,
        new_scratch_path(spark, "dictionary"),
    )
    return dictionary


USER_DICTIONARY_SQL = f"FROM {sql.USERS}"


def user_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a feature index to each buyer that occurs more than once."""
    users = fit_user_dictionary(load_table(spark, data_dir, "keyword_users"))
    write_delimited(users, delimited.USER_DICTIONARY, new_scratch_path(spark, "users"))
    return users


EXCLUSIVE_WORD_PAIRS_SQL = f"""
    SELECT term, idx, idf FROM {sql.dictionary(sql.WORD_PAIRS)}
    ANTI JOIN {sql.dictionary(sql.CHAR_NGRAMS, min_df=10)} USING (term)
"""


def vocabulary_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the word-pair terms that are also character n-grams, to avoid duplicate features."""
    keywords = load_table(spark, data_dir, "keywords")
    paths = {
        recipe: new_scratch_path(spark, recipe.name)
        for recipe in (CHAR_NGRAMS, WORD_PAIRS)
    }
    run_concurrently(
        spark,
        (partial(_fit_and_save_dictionary, keywords, *args) for args in paths.items()),
    )
    remaining_terms = subtract_dictionary(spark, paths[CHAR_NGRAMS], paths[WORD_PAIRS])
    return remaining_terms.select("term", "idx", "idf")


def _fit_and_save_dictionary(
    keywords: DataFrame, recipe: Recipe, path: str
) -> DataFrame:
    dictionary = fit_dictionary(keywords, recipe.tokenizer("keyword"), recipe.min_df)
    write_delimited(dictionary, delimited.DICTIONARY, path)
    return dictionary

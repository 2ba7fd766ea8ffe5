"""Queries that tokenize keywords and search result titles."""

from pyspark.sql import DataFrame, SparkSession

from keyloom.functions.tokenizers import (
    Tokenizer,
    char_ngrams,
    chars,
    word_pairs,
    words,
)
from keyloom.operators.partitioning import spread
from keyloom.operators.segmentation import segment
from keyloom.plans.feature_steps import title_tokens
from keyloom.queries import sql
from keyloom.queries.inputs import select_with_keyword_id, load_valid_titles
from keyloom.sources import delimited
from keyloom.sources.delimited import write_delimited
from keyloom.sources.raw_files import first_titles
from keyloom.sources.tables import load_table
from keyloom.storage import checkpoint, new_scratch_path

_TOKEN_COLUMNS = ("array_join(tokens, ' ') AS tokens", "size(tokens) AS n_tokens")
_TOKEN_COLUMNS_SQL = (
    "coalesce(array_to_string(tokens, ' '), '') AS tokens, len(tokens)::INT AS n_tokens"
)
_SELECT_KEYWORD_TOKENS_SQL = f"SELECT id AS keyword_id, {_TOKEN_COLUMNS_SQL}"

WORD_TOKENS_SQL = f"{_SELECT_KEYWORD_TOKENS_SQL} FROM {sql.WORDS}"


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each keyword into lowercase words."""
    return _tokenize(spark, data_dir, words)


CHAR_TOKENS_SQL = (
    f"{_SELECT_KEYWORD_TOKENS_SQL} FROM {sql.tokenized(sql.chars('keyword'))}"
)


def tokenize_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each keyword into individual letters and digits."""
    return _tokenize(spark, data_dir, chars)


CHAR_NGRAM_TOKENS_SQL = f"{_SELECT_KEYWORD_TOKENS_SQL} FROM {sql.CHAR_NGRAMS}"


def tokenize_char_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each keyword into character n-grams of length one to four."""
    return _tokenize(spark, data_dir, char_ngrams)


WORD_PAIR_TOKENS_SQL = f"{_SELECT_KEYWORD_TOKENS_SQL} FROM {sql.WORD_PAIRS}"


def tokenize_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each keyword into words and ordered word pairs."""
    return _tokenize(spark, data_dir, word_pairs)


LEXICON_TOKENS_SQL = f"{_SELECT_KEYWORD_TOKENS_SQL} FROM {sql.LEXICON_WORDS}"


def tokenize_words_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each keyword into words, using the lexicon to segment unspaced Han text."""
    keywords_df = load_table(spark, data_dir, "keywords")
    return _save_tokens(segment(keywords_df, load_table(spark, data_dir, "lexicon")))


TITLE_TOKENS_SQL = f"""
    SELECT keyword, tokenizer, {_TOKEN_COLUMNS_SQL}
    FROM (SELECT keyword, unnest(['words', 'chars']) AS tokenizer,
                 unnest([{sql.words("text")}, {sql.chars("text")}]) AS tokens
          FROM {sql.FIRST_TITLES})
"""


def tokenize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each keyword's result titles into one word sequence and one character sequence."""
    titles_df = spread(checkpoint(first_titles(load_valid_titles(spark, data_dir))))

    def tokenize_and_save(tokenizer: str) -> DataFrame:
        tokens_df = checkpoint(title_tokens(titles_df, tokenizer))
        write_delimited(
            tokens_df,
            delimited.KEYWORD_TOKENS,
            new_scratch_path(spark, f"title-{tokenizer}"),
        )
        return tokens_df.selectExpr(
            "keyword", f"'{tokenizer}' AS tokenizer", *_TOKEN_COLUMNS
        )

    return tokenize_and_save("words").union(tokenize_and_save("chars"))


def _tokenize(spark: SparkSession, data_dir: str, tokenizer: Tokenizer) -> DataFrame:
    keywords_df = spread(load_table(spark, data_dir, "keywords"))
    return _save_tokens(keywords_df.select("id", tokenizer("keyword").alias("tokens")))


def _save_tokens(tokens_df: DataFrame) -> DataFrame:
    tokens_df = checkpoint(tokens_df)
    write_delimited(
        tokens_df, delimited.TOKENS, new_scratch_path(tokens_df.sparkSession, "tokens")
    )
    return select_with_keyword_id(tokens_df, *_TOKEN_COLUMNS)

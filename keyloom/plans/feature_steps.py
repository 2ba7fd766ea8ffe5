"""Individual feature extraction steps, each reading and writing text files.

``features`` chains the common steps in memory. Use these standalone steps to persist intermediate
files or to supply pre-tokenized input.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.sparse import max_feature_index
from keyloom.functions.text import after_tab, before_tab
from keyloom.functions.tokenizers import TOKENIZERS, tokenize_fields, add_token_pairs
from keyloom.operators.blocks import concat_vectors, offsets_after
from keyloom.operators.dictionaries import (
    dictionary_except,
    fit_dictionary,
    fit_user_dictionary,
)
from keyloom.operators.partitioning import spread
from keyloom.operators.records import deduplicate_by_key, rekey_by_id
from keyloom.operators.segmentation import segment
from keyloom.operators.vectors import (
    join_vectors,
    binary_vectors,
    user_entries,
    idf_entries,
    match_users,
    pack_vectors,
    tfidf_entries,
)
from keyloom.plans.features import FeatureSet
from keyloom.sources import delimited
from keyloom.sources.delimited import read_delimited, write_delimited
from keyloom.sources.lines import ParseResult, read_lines
from keyloom.sources.raw_files import (
    first_titles,
    parse_titles,
    parse_token_lines,
    parse_user_pairs,
)
from keyloom.sources.sparse_files import (
    parse_keyed_labels,
    parse_vectors,
    write_entries,
    write_keyed,
    write_vectors,
)
from keyloom.storage import checkpoint, list_data_files, check_inputs_not_overwritten

TokenizerName = Literal["words", "chars", "char_ngrams", "word_pairs"]


def tokenize_keywords(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    tokenizer: TokenizerName = "words",
    lexicon: str | None = None,
) -> None:
    """Tokenize ``id<TAB>keyword`` lines into ``id<TAB>token token ...`` lines.

    ``lexicon`` is the path to files with one word per line, used to segment unspaced Han text.
    """
    check_inputs_not_overwritten(spark, target, source, lexicon)
    keywords = read_delimited(spark, delimited.NUMBERED_KEYWORDS, source, unique="id")
    if lexicon is None:
        tokens = spread(keywords).withColumn("tokens", TOKENIZERS[tokenizer]("keyword"))
    elif tokenizer in ("words", "word_pairs"):
        tokens = segment(
            keywords, read_lines(spark, lexicon).selectExpr("line AS word")
        )
        if tokenizer == "word_pairs":
            tokens = tokens.withColumn("tokens", add_token_pairs("tokens"))
    else:
        raise ValueError(f"the {tokenizer} tokenizer does not use a lexicon")
    write_delimited(tokens, delimited.TOKENS, target)


def title_tokens(titles: DataFrame, tokenizer: TokenizerName) -> DataFrame:
    """Return ``(keyword, tokens)`` with the tokens of each keyword's titles, in title order."""
    tokens = tokenize_fields("titles", TOKENIZERS[tokenizer])
    return titles.select("keyword", tokens.alias("tokens"))


def tokenize_titles(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    tokenizer: TokenizerName = "words",
    rejects: str | None = None,
    strict: bool = False,
) -> None:
    """Tokenize title files into one ``keyword<TAB>token token ...`` line per keyword."""
    check_inputs_not_overwritten(spark, [target, rejects], source)
    titles = first_titles(
        parse_titles(read_lines(spark, source)).settle(rejects, strict)
    )
    write_delimited(title_tokens(titles, tokenizer), delimited.KEYWORD_TOKENS, target)


def rekey_files(spark: SparkSession, keywords: str, source: str, target: str) -> None:
    """Rekey ``keyword<TAB>payload`` lines into one ``id<TAB>payloads`` line per keyword id."""
    check_inputs_not_overwritten(spark, target, keywords, source)
    numbered_keywords = read_delimited(spark, delimited.NUMBERED_KEYWORDS, keywords)
    payloads = (
        read_lines(spark, source)
        .where(F.col("line").contains("\t"))
        .select(before_tab("line").alias("keyword"), after_tab("line").alias("payload"))
    )
    write_delimited(
        rekey_by_id(numbered_keywords, payloads, "keyword", "payload"),
        delimited.PAYLOADS,
        target,
    )


def vectorize_tokens(
    spark: SparkSession,
    source: str,
    dictionary: str,
    target: str,
    *,
    binary: bool = False,
    min_df: int = 2,
    rejects: str | None = None,
) -> FeatureSet:
    """Convert token files to L2-normalized TF-IDF or binary vectors.

    If the ``dictionary`` path has no data files, a dictionary is fitted and written there. An
    existing one is reused unchanged, so that later files get the same indices and weights.
    """
    check_inputs_not_overwritten(spark, [target, rejects], source, dictionary)
    documents = checkpoint(parse_token_lines(read_lines(spark, source)).settle(rejects))
    tokens = F.col("tokens")
    if not list_data_files(spark, dictionary):
        fitted_dictionary = fit_dictionary(documents, tokens, min_df)
        write_delimited(
            fitted_dictionary, delimited.DICTIONARY, dictionary, append=True
        )
    terms = read_delimited(spark, delimited.DICTIONARY, dictionary)
    if binary:
        vectors = checkpoint(binary_vectors(documents, tokens, terms))
    else:
        vectors = checkpoint(pack_vectors(tfidf_entries(documents, tokens, terms)))
    write_vectors(vectors, target)
    return FeatureSet(vectors, terms.select("idx", "term"))


def fit_idf_dictionary(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    titles: bool = False,
    n_docs: int | None = None,
) -> None:
    """Write ``term<TAB>idf`` for every term that occurs in at least two token records.

    The records are ``id<TAB>keyword<TAB>token|token<TAB>label`` lines or, with ``titles``, a
    keyword and its titles with U+0011 between tokens. ``n_docs`` defaults to the record count.
    """
    check_inputs_not_overwritten(spark, target, source)
    line_format = delimited.TITLE_TOKENS if titles else delimited.LABELED_TOKENS
    tokens = F.flatten("tokens") if titles else F.col("tokens")
    records = read_delimited(spark, line_format, source)
    dictionary = fit_dictionary(records, tokens, max_share=None, n_docs=n_docs)
    write_delimited(dictionary, delimited.POSITIONAL_DICTIONARY, target)


def vectorize_by_idf(
    spark: SparkSession, source: str, dictionary: str, target: str
) -> None:
    """Convert labeled token records to keyed examples weighted by a ``term<TAB>idf`` dictionary."""
    check_inputs_not_overwritten(spark, target, source, dictionary)
    records = read_delimited(spark, delimited.LABELED_TOKENS, source, unique="id")
    terms = read_delimited(spark, delimited.POSITIONAL_DICTIONARY, dictionary)
    vectors = pack_vectors(idf_entries(records, F.col("tokens"), terms))
    write_keyed(join_vectors(records.select("id", "label"), vectors), target)


def subtract_dictionary(spark: SparkSession, other: str, dictionary: str) -> DataFrame:
    """Remove the terms in ``other`` from the stored ``dictionary``, overwriting it in place."""
    check_inputs_not_overwritten(spark, dictionary, other)
    terms, other_terms = (
        read_delimited(spark, delimited.DICTIONARY, path)
        for path in (dictionary, other)
    )
    remaining_terms = checkpoint(dictionary_except(terms, other_terms))
    write_delimited(remaining_terms, delimited.DICTIONARY, dictionary)
    return remaining_terms


def fit_users(spark: SparkSession, source: str, target: str) -> None:
    """Write ``user<TAB>count`` for every buyer that occurs more than once in the buyer files."""
    check_inputs_not_overwritten(spark, target, source)
    pairs = parse_user_pairs(read_lines(spark, source)).settle()
    write_delimited(fit_user_dictionary(pairs), delimited.USER_DICTIONARY, target)


def vectorize_users(
    spark: SparkSession, source: str, dictionary: str, target: str
) -> None:
    """Vectorize buyer files into one ``keyword<TAB>idx:value ...`` line per keyword."""
    check_inputs_not_overwritten(spark, target, source, dictionary)
    pairs = parse_user_pairs(read_lines(spark, source)).settle()
    users = read_delimited(spark, delimited.USER_DICTIONARY, dictionary)
    write_entries(user_entries(match_users(pairs, users)), target, key="keyword")


def merge_blocks(
    spark: SparkSession,
    labels: str,
    target: str,
    blocks: list[str],
    *,
    offsets: list[int] | None = None,
) -> None:
    """Join a label file and several vector files into one keyed example per id.

    Each block's indices are shifted by its entry in ``offsets``. By default they are shifted just
    past the largest index in the preceding blocks.
    """
    check_inputs_not_overwritten(spark, target, labels, *blocks)
    vectors = [
        _deduplicate_by_id(parse_vectors(read_lines(spark, path))) for path in blocks
    ]
    if offsets is None:
        widths = [
            block.agg(F.max(max_feature_index("features"))).first()[0] or 0
            for block in vectors
        ]
        offsets = offsets_after(widths)
    labels_df = _deduplicate_by_id(parse_keyed_labels(read_lines(spark, labels)))
    write_keyed(concat_vectors(labels_df, vectors, offsets, "full"), target)


def _deduplicate_by_id(parsed: ParseResult) -> DataFrame:
    return deduplicate_by_key(parsed.settle(strict=True), "id", ["position"]).drop(
        "position"
    )

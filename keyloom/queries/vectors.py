"""Queries that weight, normalize and assemble sparse vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.sparse import with_bias
from keyloom.functions.tokenizers import char_ngrams, words
from keyloom.operators import vectors
from keyloom.operators.dictionaries import fit_user_dictionary
from keyloom.operators.vectors import join_vectors, pack_vectors, unpack_vectors
from keyloom.plans.feature_steps import vectorize_tokens
from keyloom.queries import sql
from keyloom.queries.inputs import select_with_keyword_id, write_text_files
from keyloom.sources.sparse_files import write_entries, write_keyed, write_vectors
from keyloom.sources.tables import load_table
from keyloom.storage import checkpoint, new_scratch_path

CHAR_NGRAM_TF_SQL = f"""
    SELECT id AS keyword_id, term, n, tf FROM {sql.term_counts(sql.CHAR_NGRAMS)}
"""


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and relative frequency of each character n-gram per keyword."""
    tf_df = vectors.term_frequency(
        load_table(spark, data_dir, "keywords"), char_ngrams("keyword")
    )
    return select_with_keyword_id(tf_df, "term", "n", "tf")


KNOWN_WORDS_SQL = f"""
    SELECT id AS keyword_id, term, idx, tf, idf
    FROM {sql.term_counts(sql.WORDS)} JOIN term_dictionary USING (term)
"""


def vocabulary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's words that match the stored dictionary, before weighting."""
    tf_df = vectors.term_frequency(
        load_table(spark, data_dir, "keywords"), words("keyword")
    )
    matched_df = vectors.lookup_terms(
        tf_df, load_table(spark, data_dir, "term_dictionary")
    )
    return select_with_keyword_id(matched_df, "term", "idx", "tf", "idf")


STORED_TFIDF_SQL = f"""
    SELECT id AS keyword_id, idx, tf, idf, value
    FROM {sql.vectors(sql.WORDS, "term_dictionary", "tf * idf")}
"""


def tfidf_stored_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build TF-IDF vectors using the indices and IDF weights of a previously fitted dictionary."""
    keywords_df = load_table(spark, data_dir, "keywords")
    dictionary_df = load_table(spark, data_dir, "term_dictionary")
    entries_df = vectors.tfidf_entries(keywords_df, words("keyword"), dictionary_df)
    vectors_df = checkpoint(pack_vectors(entries_df, carry=["tf", "idf"]))
    write_vectors(vectors_df, new_scratch_path(spark, "vectors"))
    return select_with_keyword_id(
        unpack_vectors(vectors_df), "idx", "tf", "idf", "value"
    )


_TOKEN_RECORDS = f"""(
    SELECT try_cast(split_part(line, chr(9), 1) AS BIGINT) AS id,
           regexp_extract_all(
               regexp_replace(first(line {sql.LINE_ORDER}), '^[0-9]+\t?', ''), '[^ ]+') AS tokens
    FROM {sql.nonblank(sql.example_lines("tokens"))}
    WHERE regexp_full_match(split_part(line, chr(9), 1), '[0-9]{{1,18}}') GROUP BY id)"""
TOKEN_FILE_TFIDF_SQL = (
    f"SELECT id, term, idx, value FROM {sql.tfidf_vectors(_TOKEN_RECORDS)}"
)


def tfidf_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a dictionary on the token files and write their TF-IDF vectors."""
    input_path = write_text_files(spark, data_dir, "example_lines", "tokens")
    output_dir = new_scratch_path(spark, "tfidf")
    features = vectorize_tokens(
        spark,
        input_path,
        f"{output_dir}/dictionary",
        f"{output_dir}/vectors",
        rejects=f"{output_dir}/rejected",
    )
    return vectors.unpack_with_names(*features).select("id", "term", "idx", "value")


_DOCUMENT_WORDS = f"(SELECT doc_id AS id, {sql.words('text')} AS tokens FROM documents)"
DOCUMENT_TFIDF_SQL = f"""
    SELECT id AS doc_id, term, idx, value FROM {sql.tfidf_vectors(_DOCUMENT_WORDS)}
"""


def tfidf_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an L2-normalized TF-IDF vector for each document."""
    documents_df = load_table(spark, data_dir, "documents").withColumnRenamed(
        "doc_id", "id"
    )
    entries_df = vectors.corpus_tfidf(documents_df, words("text"))
    return entries_df.selectExpr("id AS doc_id", "term", "idx", "value")


IDF_EXAMPLES_SQL = f"""
    SELECT id AS keyword_id, label, idx, value
    FROM {sql.KEYWORDS} LEFT JOIN {sql.vectors(sql.WORDS, "term_dictionary", "idf")} USING (id)
"""


def idf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one IDF-weighted example per keyword, even if all its words are out of vocabulary."""
    keywords_df = load_table(spark, data_dir, "keywords")
    dictionary_df = load_table(spark, data_dir, "term_dictionary")
    vectors_df = pack_vectors(
        vectors.idf_entries(keywords_df, words("keyword"), dictionary_df)
    )
    examples_df = checkpoint(
        join_vectors(keywords_df.select("id", "label"), vectors_df)
    )
    write_keyed(examples_df, new_scratch_path(spark, "examples"))
    return select_with_keyword_id(unpack_vectors(examples_df), "label", "idx", "value")


USER_VECTORS_SQL = f"""
    FROM (SELECT DISTINCT keyword FROM keyword_users WHERE keyword IS NOT NULL)
    LEFT JOIN {sql.USER_VECTORS} USING (keyword)
"""


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature vector for each distinct keyword from the users who bought it."""
    keyword_users_df = load_table(spark, data_dir, "keyword_users")
    entries_df = vectors.user_entries(
        vectors.match_users(keyword_users_df, fit_user_dictionary(keyword_users_df))
    )
    write_entries(entries_df, new_scratch_path(spark, "vectors"), key="keyword")
    return entries_df


NORMALIZED_ENTRIES_SQL = """
    SELECT keyword_id, block_no, idx,
           coalesce(x / sqrt(sum(x * x) OVER (PARTITION BY keyword_id, block_no)), 0) AS value
    FROM (SELECT *, value / nullif(max(abs(value)) OVER (PARTITION BY keyword_id, block_no), 0) x
          FROM (SELECT DISTINCT * FROM feature_entries))
"""


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize the side features per keyword and feature block."""
    entries_df = checkpoint(load_table(spark, data_dir, "feature_entries").distinct())
    normalized_df = vectors.l2_normalize(entries_df, ["id", "block_no"])
    return select_with_keyword_id(normalized_df, "block_no", "idx", "value")


PACKED_VECTORS_SQL = """
    SELECT keyword_id, block_no, list({'idx': idx, 'value': value} ORDER BY idx) AS features
    FROM (SELECT DISTINCT * FROM feature_entries) GROUP BY keyword_id, block_no
"""


def assemble_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate side feature entries into one sorted sparse vector per keyword and block."""
    entries_df = load_table(spark, data_dir, "feature_entries").distinct()
    return select_with_keyword_id(
        pack_vectors(entries_df, ["id", "block_no"]), "block_no", "features"
    )


ENTRIES_WITH_BIAS_SQL = f"""
    FROM {sql.EXAMPLE_ENTRIES} WHERE idx IS NOT NULL
    UNION ALL SELECT keyword_id, label, 0, 1 FROM examples
"""


def append_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's entries with the constant bias feature added at index 0."""
    examples_df = load_table(spark, data_dir, "examples")
    with_bias_df = examples_df.withColumn("features", with_bias(F.col("features"), 1.0))
    return select_with_keyword_id(unpack_vectors(with_bias_df), "label", "idx", "value")

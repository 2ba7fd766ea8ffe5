"""Queries that apply the corpus operators to a directory of standard tables.

Every query takes ``(spark, data_dir)`` and reads its tables in full. Where the result can be
expressed in SQL, a ``*_SQL`` constant next to the query holds the DuckDB equivalent, and the tests
compare the two.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.bounded import create_small_df
from keyloom.llm import quality, toxicity
from keyloom.llm.corpus import configure_arrow_batch_size
from keyloom.llm.decontamination import find_contamination
from keyloom.llm.language import identify_languages, train_language_model
from keyloom.llm.license_notices import create_notices_df
from keyloom.llm.licenses import scan_licenses
from keyloom.llm.neighbours import nearest_neighbours
from keyloom.llm.packing import pack_documents
from keyloom.llm.pii import pseudonymise
from keyloom.llm.repeats import remove_duplicate_units
from keyloom.llm.search import build_index, search
from keyloom.llm.simhash import find_near_duplicates
from keyloom.llm.text_statistics import compute_text_statistics
from keyloom.llm.urls import apply_url_rules
from keyloom.storage import ScratchTable

log = logging.getLogger(__name__)

SECRET_CONFIG_KEY = "spark.keyloom.pseudonym.secret"
TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a standard table, first calling ``configure_arrow_batch_size`` on the session."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_tokenizer_path() -> str:
    """Return the standard tokenizer's path under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymisation secret, or a public default safe only for testing."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can undo the pseudonyms", SECRET_CONFIG_KEY
        )
    return secret or "public trial secret"


def assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold for training and evaluation by hashing its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed piece."""
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's minimum id (Hamming distance <= 3)."""
    components = find_near_duplicates(
        load_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matched items."""
    documents = load_table(spark, data_dir, "documents")
    benchmark = load_table(spark, data_dir, "benchmark")
    return find_contamination(documents, benchmark, window_words=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width, words[n:n + 9] AS run
    FROM texts, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS t(n)
    WHERE side = 'item' AND len(words) > 0
), runs AS (
    SELECT id, unnest(generate_series(1, len(words) - width + 1)) AS n,
           unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS run
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE side = 'document'
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM runs JOIN windows USING (run), unnest(range(n, n + width)) AS t(place) GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE side = 'document'
"""


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the common license notices that each document contains."""
    return scan_licenses(
        load_table(spark, data_dir, "documents"), create_notices_df(spark)
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages, returning each text with the offsets of its removed spans."""
    deduplicated = remove_duplicate_units(load_table(spark, data_dir, "documents"))
    offsets_expr = (
        "array_join(transform(removed, span -> span.start || '-' || span.end), ',')"
    )
    return deduplicated.selectExpr(
        "doc_id", "text", "n_removed", f"{offsets_expr} AS removed_spans"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = load_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        embeddings.where("vec_id % 100 = 0"), embeddings, k=10
    )
    return neighbours.withColumnRenamed("distance", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out the labels of one of three folds."""
    documents = load_table(spark, data_dir, "documents")
    held_out = assign_fold(3) == 1
    model = toxicity.train_toxicity(
        documents, load_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one of five folds from training."""
    documents = load_table(spark, data_dir, "documents")
    held_out = assign_fold(5) == 0
    predictions = identify_languages(
        documents, train_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    pieces = pack_documents(
        load_table(spark, data_dir, "documents"), get_tokenizer_path(), capacity=1024
    )
    return with_checksums(pieces).drop("token_ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule from ``URL_RULES``."""
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(load_table(spark, data_dir, "pages"), rules)


URL_VERDICTS_SQL = f"""
WITH places AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, places.host, places.path, rules.host || rules.path AS rule,
       coalesce(rules.verdict, 'allow') AS verdict
FROM places LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) AS rules(host, path, verdict)
    ON ends_with('.' || places.host, '.' || rules.host) AND starts_with(places.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms."""
    pseudonymised = pseudonymise(
        load_table(spark, data_dir, "documents"), get_pseudonym_secret(spark)
    )
    return pseudonymised.withColumn("kinds", F.array_join("kinds", ","))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out the labels of one of five folds."""
    text_stats = ScratchTable(
        compute_text_statistics(load_table(spark, data_dir, "documents")), "statistics"
    ).rows
    held_out = assign_fold(5) == 0
    model = quality.train_quality(
        text_stats, load_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int")
    return quality.score_quality(text_stats, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    index = build_index(load_table(spark, data_dir, "documents"))
    return search(index, load_table(spark, data_dir, "benchmark"), k=50)


BEST_DOCUMENTS_SQL = r"""
WITH terms AS (
    SELECT side, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE side = 'document' GROUP BY id, term
), totals AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_documents // n_terms)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE side = 'item')
    JOIN postings USING (term), totals GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""

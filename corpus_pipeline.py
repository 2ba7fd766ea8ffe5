"""Convert raw documents to packed training sequences: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage consumes the full output of the previous one. Its result is written as Parquet to shared
storage, so losing an executor never recomputes an earlier stage. Every stage processes texts
without truncation and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.corpus import configure_arrow_batch_size
from keyloom.llm.decontamination import drop_contaminated
from keyloom.llm.packing import pack_documents
from keyloom.llm.pii import pseudonymise_text_column
from keyloom.llm.queries import (
    SECRET_CONFIG_KEY,
    load_table,
    get_pseudonym_secret,
    get_tokenizer_path,
    with_checksums,
)
from keyloom.llm.simhash import drop_near_duplicates
from keyloom.llm.toxicity import drop_toxic, train_toxicity
from keyloom.session import get_session
from keyloom.storage import ScratchTable


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table.

    Nothing is dropped unless the labels cover both classes. Null text is scored as an empty
    string, and long texts are scored as a whole.
    """
    return drop_toxic(docs, train_toxicity(docs, load_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Null and empty texts form a single cluster. Identical rows are also reduced to one.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with ``benchmark``. Keep null and empty texts."""
    return drop_contaminated(
        docs, load_table(spark, sf_dir, "benchmark"), window_words=10
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII in ``text`` and recompute ``n_chars``. All rows and nulls are preserved."""
    pseudonymised_df = pseudonymise_text_column(docs, get_pseudonym_secret(spark))
    if "n_chars" not in docs.columns:
        return pseudonymised_df
    return pseudonymised_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences. Null text is treated as an empty document."""
    configure_arrow_batch_size(spark)
    return with_checksums(pack_documents(docs, get_tokenizer_path(), capacity=1024))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = ScratchTable(stage(spark, docs, sf_dir), name).rows
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into token sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    session = get_session()
    if not session.conf.get(SECRET_CONFIG_KEY, None):
        parser.error(f"set {SECRET_CONFIG_KEY}, or anyone can undo the pseudonyms")
    run(session, arguments.data_dir).write.parquet(arguments.output)

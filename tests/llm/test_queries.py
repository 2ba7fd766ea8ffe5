"""Test the queries for label leakage and side effects on the session configuration."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keyloom.llm import queries
from keyloom.llm.corpus import repartition_if_small
from tests.comparison import rows
from tests.llm.helpers import generate_text

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize(
    ("query", "n_folds", "held_out"),
    [
        (queries.toxicity_scores, 3, 1),
        (queries.document_languages, 5, 0),
        (queries.quality_scores, 5, 0),
    ],
)
def test_held_out_labels_do_not_affect_scores(
    spark, tmp_path, query, n_folds, held_out
):
    doc_ids = list(range(90))
    texts = [generate_text(30, n, "abcdefgh") + " ZORBLAX" * (n % 2) for n in doc_ids]

    def compute_scores(dir_name: str, label_values: list[int]) -> list[float]:
        (input_dir := tmp_path / dir_name).mkdir()
        documents = {
            "doc_id": doc_ids,
            "text": texts,
            "lang": [f"x{label}" for label in label_values],
        }
        labels = {"doc_id": doc_ids, "toxic": label_values, "quality": label_values}
        pq.write_table(pa.table(documents), input_dir / "documents.parquet")
        pq.write_table(pa.table(labels), input_dir / "labels.parquet")
        return [
            score
            for _, score in rows(query(spark, str(input_dir)).select("doc_id", "score"))
        ]

    flipped_labels = [
        n % 2 ^ (zlib.crc32(str(n).encode()) % n_folds == held_out) for n in doc_ids
    ]
    expected = compute_scores("true", [n % 2 for n in doc_ids])
    assert len(set(expected)) > 1 and compute_scores(
        "flipped", flipped_labels
    ) == pytest.approx(expected)


def test_arrow_batch_size_is_set_only_by_jobs_and_only_when_unset(spark, data_dir):
    session = spark.newSession()
    repartition_if_small(session.range(3))
    assert session.conf.get(MAX_BATCH_BYTES_KEY, None) is None
    queries.load_table(session, data_dir, "documents")
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == str(4 << 20)
    session.conf.set(MAX_BATCH_BYTES_KEY, "1000")
    queries.load_table(session, data_dir, "documents")
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "1000"

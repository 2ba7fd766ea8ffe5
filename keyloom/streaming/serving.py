"""Apply a saved dictionary or model to streaming input.

Each job stores its checkpoint and output table in ``job_dir`` and resumes from there.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keyloom.model import LinearModel
from keyloom.operators.examples import filter_unlabeled
from keyloom.operators.lookup import measure_table_bytes
from keyloom.operators.scoring import Scorer
from keyloom.operators.vectors import binary_vectors, unpack_vectors
from keyloom.streaming.batches import start
from keyloom.streaming.tables import BatchTable, UpsertTable


def vectors_table(spark: SparkSession, job_dir: str) -> BatchTable:
    return BatchTable(
        spark, f"{job_dir}/vectors", "id bigint, idx bigint, value double"
    )


def predictions_table(spark: SparkSession, job_dir: str) -> BatchTable:
    return BatchTable(
        spark, f"{job_dir}/predictions", "id bigint, prediction int, score double"
    )


def labels_table(spark: SparkSession, job_dir: str) -> UpsertTable:
    schema = "id bigint, keyword string, label int, predicted boolean"
    return UpsertTable(spark, f"{job_dir}/labels", schema, ["id"])


def vectorize(
    texts: DataFrame,
    tokens: Column,
    dictionary: DataFrame,
    job_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append binary term vectors for incoming texts to ``vectors_table``."""
    table = vectors_table(texts.sparkSession, job_dir)
    dictionary_bytes = measure_table_bytes(dictionary)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(
            unpack_vectors(
                binary_vectors(batch_df, tokens, dictionary, dictionary_bytes)
            ),
            batch_id,
        )

    return start(texts, process_batch, job_dir, interval)


def predict_unlabeled(
    examples: DataFrame, model: LinearModel, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append predictions for incoming unlabeled examples to ``predictions_table``."""
    table = predictions_table(examples.sparkSession, job_dir)
    scorer = Scorer(model, reused=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(scorer.predict(batch_df), batch_id)

    return start(filter_unlabeled(examples), process_batch, job_dir, interval)


def relabel_keywords(
    keywords: DataFrame,
    examples: DataFrame,
    model: LinearModel,
    job_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Initialize ``labels_table`` from ``keywords`` and upsert a prediction per incoming example.

    Updates omit the ``keyword`` column, so the stored value is preserved and a micro-batch never
    has to scan the whole table.
    """
    table = labels_table(examples.sparkSession, job_dir)
    scorer = Scorer(model, reused=True)
    table.initialize(
        keywords.selectExpr("id", "keyword", "label", "false AS predicted")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = scorer.predict(batch_df).selectExpr(
            "id", "prediction AS label", "true AS predicted"
        )
        table.upsert(updates, batch_id)

    return start(examples, process_batch, job_dir, interval)

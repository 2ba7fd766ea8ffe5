"""Test that results are unchanged when all executor state is lost mid-job."""

import pytest
from pyspark.sql import SparkSession

from keyloom.llm import queries
from keyloom.llm.manifest import build_manifest, verify_manifest
from tests.comparison import rows


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached tables to simulate losing every executor."""
    spark_env = getattr(spark._jvm, "org.apache.spark.SparkEnv").get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    spark.catalog.clearCache()


def verified_manifest(spark: SparkSession, data_dir: str):
    documents_df = queries.load_table(spark, data_dir, "documents")
    return verify_manifest(documents_df, build_manifest(documents_df))


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_components,
        queries.benchmark_contamination,
        queries.texts_without_repeats,
        queries.embedding_neighbours,
        queries.packed_pieces,
        queries.url_verdicts,
        queries.license_matches,
        queries.toxicity_scores,
        queries.document_languages,
        queries.pseudonymised_texts,
        queries.quality_scores,
        queries.best_documents,
        verified_manifest,
    ],
)
def test_executor_loss_around_checkpoints_does_not_change_results(
    spark, data_dir, monkeypatch, query
):
    expected = rows(query(spark, data_dir))
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_with_executor_loss(df):
        # Planning the DataFrame runs its shuffles, so the loss forces them to be recomputed.
        df._jdf.queryExecution().toRdd()
        simulate_executor_loss(spark)
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)
    result_df = query(spark, data_dir)
    assert rows(result_df) == expected
    simulate_executor_loss(spark)
    assert rows(result_df) == expected

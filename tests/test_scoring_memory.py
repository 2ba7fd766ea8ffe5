"""Scoring with a model that is too large to broadcast uses bounded memory per task."""

from pyspark.sql import functions as F

from keyloom.model import LinearModel
from keyloom.operators import scoring
from keyloom.operators.lookup import BROADCAST_LIMIT_KEY
from keyloom.operators.scoring import Scorer
from tests.helpers import create_examples_df, create_model, make_noisy_examples


def test_chunk_size_stays_bounded_for_model_with_few_classes(shuffling_spark):
    entry_expr = "named_struct('idx', at, 'value', 0.5D)"
    features_expr = f"transform(sequence(1L, 1000L), at -> {entry_expr}) AS features"
    examples_df = shuffling_spark.range(3000).selectExpr("id", features_expr)
    weights_df = shuffling_spark.range(1001).selectExpr(
        "1 AS label", "id AS idx", "1D AS weight"
    )
    scored_df = Scorer(LinearModel(weights_df, (1,), 1000)).predict(examples_df)

    partition_counts = (
        scored_df.groupBy(F.spark_partition_id(), "score").count().collect()
    )
    assert {row.score for row in partition_counts} == {501}
    assert sum(row["count"] for row in partition_counts) == 3000
    assert max(row["count"] for row in partition_counts) < 1200


def test_scores_are_exact_when_examples_and_weights_span_many_batches(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    examples = [*make_noisy_examples(60), (1000, None, {}), (1001, None, {2**40: 1.0})]
    weights = {
        (label, idx): (idx - label) / 8 for label in (1, 2) for idx in range(0, 200, 2)
    }
    model = create_model(
        session, [(*key, weight) for key, weight in weights.items()], bias=1
    )

    def compute_expected_scores(vector: dict) -> list[float]:
        totals = [0.0, 0.0]
        for idx, value in sorted(({0: 1.0} | vector).items()):
            totals = [
                total + value * weights.get((label, idx), 0)
                for label, total in enumerate(totals, 1)
            ]
        return totals

    actual = Scorer(model).score_arrays(create_examples_df(session, examples)).collect()
    assert dict(actual) == {
        row_id: compute_expected_scores(vector) for row_id, _, vector in examples
    }


def test_weight_partition_count_scales_with_model_size(shuffling_spark, monkeypatch):
    monkeypatch.setattr(scoring, "ITEMS_PER_PARTITION", 1000)
    columns = "int(id % 4) AS label", "id div 4 AS idx", "double(id % 4) AS weight"
    model = LinearModel(
        shuffling_spark.range(8000).selectExpr(*columns), (0, 1, 2, 3), 1999
    )

    partition_counts = (
        Scorer(model)
        ._by_feature.groupBy(F.spark_partition_id(), "weights")
        .count()
        .collect()
    )
    assert all(row.weights == [0, 1, 2, 3] for row in partition_counts)
    assert sum(row["count"] for row in partition_counts) == 2000
    assert max(row["count"] for row in partition_counts) < 350

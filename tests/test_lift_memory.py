"""Reweighting by lift keeps the number of entries per task bounded."""

from pyspark.sql import functions as F

from keyloom.operators import partitioning
from keyloom.operators.lift import reweight_by_lift


def test_reweighting_scales_partition_count_with_entry_count(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ITEMS_PER_PARTITION", 4000)
    features_expr = (
        "transform(sequence(1L, 4L), at -> named_struct('idx', at, 'value', 9D))"
    )
    examples_df = spark.range(8000).selectExpr(
        "id", "1 AS label", f"{features_expr} AS features"
    )
    reweighted_df = reweight_by_lift(
        examples_df, spark.range(5).selectExpr("id AS idx", "3D AS lift")
    )

    partition_counts = (
        reweighted_df.groupBy(F.spark_partition_id(), "features.value")
        .count()
        .collect()
    )
    assert all(row.value == [0.5] * 4 for row in partition_counts)
    assert sum(row["count"] for row in partition_counts) == 8000
    assert max(row["count"] for row in partition_counts) < 1500

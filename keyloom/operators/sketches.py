"""Single-pass estimates for sizing a job before it runs. Each scans all rows in bounded memory."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.partitioning import spread

# Sketches with 2**14 entries have a standard error below 1%.
_LOG_NOMINAL_ENTRIES = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def estimate_vocabulary_size(texts: DataFrame, tokens: Column) -> DataFrame:
    """Return one row with the exact ``n_tokens`` and the approximate distinct count ``n_terms``."""
    return (
        spread(texts)
        .select(F.explode(tokens).alias("term"))
        .selectExpr(
            "count(*) AS n_tokens",
            f"hll_sketch_estimate(hll_sketch_agg(xxhash64(term), {_LOG_NOMINAL_ENTRIES})) AS n_terms",
        )
    )


def estimate_frequent_terms(
    texts: DataFrame, tokens: Column, support: float = 0.01, error: float = 0.0005
) -> DataFrame:
    """Return ``(term, df_estimate, n_docs)`` for terms in at least fraction ``support`` of texts.

    Uses lossy counting. Each batch prunes terms that occur in at most fraction ``error`` of its
    rows, so the long tail is never shuffled and estimates undercount by at most ``error * n_docs``.
    Terms with a relative document frequency below ``support - error`` are never reported.
    """
    if not 0 <= error < support:
        raise ValueError("the error must be smaller than the share")

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column(0).flatten().value_counts()
            frequent = counts.filter(
                pc.greater(counts.field("counts"), error * batch.num_rows)
            )
            yield pa.record_batch(frequent.flatten(), names=["term", "df"])

    n_docs = texts.count()
    return (
        spread(texts)
        .select(F.array_distinct(tokens).alias("terms"))
        .mapInArrow(count_batch_terms, "term string, df bigint")
        .groupBy("term")
        .agg(F.sum("df").alias("df_estimate"))
        .where(F.col("df_estimate") >= (support - error) * n_docs * (1 - 1e-12))
        .withColumn("n_docs", F.lit(n_docs).cast("bigint"))
    )


def estimate_key_overlap(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Estimate the number of distinct non-null keys per side and in both, as one row."""
    tagged = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    # Hash the keys first, since the sketch would ignore the empty string.
    sketch_template = (
        f"theta_sketch_agg(if({{}}, xxhash64({key}), NULL), {_LOG_NOMINAL_ENTRIES})"
    )
    return (
        tagged.where(F.col(key).isNotNull())
        .selectExpr(
            sketch_template.format("is_left") + " AS a",
            sketch_template.format("NOT is_left") + " AS b",
        )
        .selectExpr(
            "theta_sketch_estimate(a) AS n_left",
            "theta_sketch_estimate(b) AS n_right",
            "theta_sketch_estimate(theta_intersection(a, b)) AS n_both",
        )
        .selectExpr("n_left", "n_right", "least(n_both, n_left, n_right) AS n_shared")
    )


def estimate_score_quantiles(
    predictions: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate score quantiles per predicted class, as ``(prediction, pct, n_rows, score)``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        predictions.groupBy("prediction")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("score", quantiles, _PERCENTILE_ACCURACY).alias(
                "scores"
            ),
        )
        .selectExpr("prediction", "n_rows", "posexplode(scores) AS (slot, score)")
        .select(
            "prediction",
            F.get(F.lit(list(percentiles)), "slot").alias("pct"),
            "n_rows",
            "score",
        )
    )

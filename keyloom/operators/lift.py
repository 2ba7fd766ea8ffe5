"""Feature lift: how strongly each feature is associated with a single class."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.bounded import collect_with_limit, create_small_df
from keyloom.model import MAX_CLASSES
from keyloom.operators.examples import filter_labeled
from keyloom.operators.lookup import lookup_join
from keyloom.operators.partitioning import by_id, estimate_explode_partitions
from keyloom.operators.vectors import (
    pack_vectors,
    unpack_vectors,
    with_normalized_value,
)
from keyloom.storage import checkpoint


def feature_occurrences(examples: DataFrame) -> DataFrame:
    """Return ``(idx, label)`` for every entry of each labeled example, regardless of its value."""
    return filter_labeled(examples).selectExpr("explode(features.idx) AS idx", "label")


def feature_class_counts(examples: DataFrame) -> DataFrame:
    """Count the examples of each class that have each feature, as ``(idx, label, n)``."""
    return (
        feature_occurrences(examples)
        .groupBy("idx", "label")
        .agg(F.count("*").alias("n"))
    )


def feature_lift(counts: DataFrame) -> DataFrame:
    """Compute ``(idx, n, lift)`` from per-feature, per-class counts.

    Lift is the feature's highest relative frequency in any class, divided by its overall relative
    frequency. It is 1 for a feature whose class distribution matches that of all entries.
    """
    counts = checkpoint(counts)
    totals = collect_with_limit(
        counts.groupBy("label").agg(F.sum("n")), MAX_CLASSES, "classes"
    )
    n_entries = sum(total for _, total in totals)
    # The limit above bounds the size of this table, so it is safe to broadcast.
    class_totals = create_small_df(
        counts.sparkSession, totals, "label int, class_total bigint"
    )
    return (
        counts.join(F.broadcast(class_totals), "label")
        .groupBy("idx")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr(f"max(n / class_total) / (sum(n) / {n_entries}) AS lift"),
        )
    )


def reweight_by_lift(examples: DataFrame, lift: DataFrame) -> DataFrame:
    """Replace each feature value with ``ln(lift)`` and L2-normalize the vectors.

    Features missing from ``lift`` default to a weight of 1 before normalization.
    """
    vectors = examples.select("id", "label", "features")
    entries = unpack_vectors(
        by_id(vectors, estimate_explode_partitions(vectors, "features"))
    ).drop("value")
    with_lift = lookup_join(entries, lift.select("idx", "lift"), ["idx"], "left")
    return pack_vectors(
        with_normalized_value(with_lift, "nvl(ln(lift), 1)"), ["id", "label"]
    )

"""Linear models, represented as a weight table plus metadata."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.bounded import collect_with_limit

WEIGHTS_SCHEMA = "label int, idx bigint, weight double"

# Feature indices start at 1; index 0 is reserved for the constant bias feature.
BIAS_IDX = 0
# Weights below this magnitude are pruned from stored multi-class models.
NEGLIGIBLE_WEIGHT = 0.0001
# The class list is the only part of a model that is collected to the driver.
MAX_CLASSES = 10_000
# The labels of a binary model.
REST, TARGET = -1, 1


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight vector per class.

    ``weights`` has one ``(label, idx, weight)`` row per weight; missing weights are 0. ``labels``
    lists every class in ascending order, including those without weights. ``n_dim`` is the largest
    feature index. If ``bias`` is positive, every example has that value at index 0. When known,
    ``loss`` and ``blocks`` record the loss function and feature blocks used in training.

    A binary model is a one-vs-rest classifier for the ``target`` class. Its labels are -1 and +1,
    and only +1 has weights, so +1 is predicted if and only if its score is positive.
    """

    weights: DataFrame
    labels: tuple[int, ...]
    n_dim: int
    bias: float = 1.0
    loss: str | None = None
    blocks: tuple[str, ...] = ()
    target: int | None = None

    @classmethod
    def from_weights(cls, weights: DataFrame, bias: float = 1.0) -> "LinearModel":
        """Build a model from a weight table, inferring its classes and dimension."""
        max_indices = weights.groupBy("label").agg(F.max("idx").alias("max_idx"))
        classes = collect_with_limit(max_indices, MAX_CLASSES, "classes")
        n_dim = max((row.max_idx for row in classes), default=0)
        return cls(weights, tuple(row.label for row in classes), n_dim, bias)

    def pruned(self, threshold: float = NEGLIGIBLE_WEIGHT) -> "LinearModel":
        """Return a copy without weights below ``threshold`` in magnitude, keeping all classes."""
        return replace(self, weights=self.weights.where(F.abs("weight") >= threshold))

    def check_classes(self) -> None:
        """Raise ``ValueError`` if the weights have a duplicate ``(label, idx)`` or unknown label."""
        counts = self.weights.groupBy("label", "idx").count()
        invalid = counts.where(
            (F.col("count") > 1) | ~F.col("label").isin(*self.labels)
        )
        for row in invalid.take(1):
            raise ValueError(
                f"class {row.label} does not have exactly one weight vector"
            )

    def strongest(self, n_weights: int) -> DataFrame:
        """Return each class's top positive weights as ``(label, rank_no, idx, weight)``.

        Ranks start at 1, and ties go to the smaller index. Each task keeps a running top-k per
        class, so a partition is never fully materialized or sorted.
        """

        def select_partition_top_k(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = []
            for batch in batches:
                rows = pa.Table.from_batches([*top_k, batch])
                labels, indices, weights = (
                    column.to_numpy() for column in rows.columns
                )
                order = np.lexsort((indices, -weights, labels))
                ranks = np.arange(len(order)) - np.searchsorted(
                    labels[order], labels[order]
                )
                top_k = rows.take(order[ranks < n_weights]).to_batches()
            yield from top_k

        rank_expr = "row_number() OVER (PARTITION BY label ORDER BY weight DESC, idx) AS rank_no"
        positive_weights = self.weights.where(F.col("weight") >= NEGLIGIBLE_WEIGHT)
        candidates = positive_weights.select("label", "idx", "weight").mapInArrow(
            select_partition_top_k, WEIGHTS_SCHEMA
        )
        return candidates.selectExpr("label", rank_expr, "idx", "weight").where(
            f"rank_no <= {n_weights}"
        )

    def active_features(self) -> DataFrame:
        """Return one row with the number of features and how many are nonzero in any class."""
        n_positions = self.n_dim + (self.bias > 0)
        return self.weights.where("weight != 0").agg(
            F.lit(n_positions).cast("bigint").alias("n_positions"),
            F.count_distinct("idx").alias("n_active"),
        )

"""Scoring examples with a linear model."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from keyloom.functions.arrays import int_array_sql
from keyloom.functions.sparse import with_bias
from keyloom.model import LinearModel
from keyloom.operators.lookup import can_broadcast
from keyloom.operators.partitioning import ITEMS_PER_PARTITION, spread
from keyloom.storage import checkpoint

# Maximum weights per task (64 MB) when scoring with a large model.
WEIGHTS_PER_TASK = 1 << 23
# Maximum vector entries per task, even when there are few classes.
ENTRIES_PER_TASK = 1 << 20


class Scorer:
    """Scores examples with a linear model.

    Weights are pivoted to one row per feature, covering all classes. A small model is broadcast.
    For a larger one, each chunk of examples receives only the rows for its distinct indices.
    Either way, each example is summed in a single task and entries are never shuffled per class.

    Set ``reused`` to checkpoint the pivoted weights when scoring multiple datasets.
    """

    def __init__(self, model: LinearModel, reused: bool = False):
        self._model = model
        self._labels = int_array_sql(model.labels)
        spark = model.weights.sparkSession
        row_bytes = 48 + 8 * len(model.labels)
        self._is_small = can_broadcast(spark, (model.n_dim + 1) * row_bytes)
        self._by_feature = _group_weights_by_feature(model, self._is_small)
        if reused or not self._is_small:
            self._by_feature = checkpoint(self._by_feature)
        if not self._is_small:
            self._is_small = can_broadcast(spark, self._by_feature.count() * row_bytes)

    def score_arrays(
        self, examples: DataFrame, keys: Sequence[str] = ("id",)
    ) -> DataFrame:
        """Return ``keys`` and ``scores``, the raw margins in the order of the model's labels.

        ``keys`` must uniquely identify an example and may include extra pass-through columns.
        """
        features = with_bias(F.col("features"), self._model.bias)
        if self._model.labels and not self._is_small:
            vectors = examples.select(*keys, features.alias("features"))
            return _score_by_chunk(
                vectors, keys, self._by_feature, len(self._model.labels)
            )
        entries = spread(examples, *keys).select(*keys, F.inline_outer(features))
        with_weights = entries.join(F.broadcast(self._by_feature), "idx", "left")
        margins = (
            f"nvl(sum(value * weights[{i}]), 0)" for i in range(len(self._model.labels))
        )
        scores_sql = f"cast(array({', '.join(margins)}) AS array<double>) AS scores"
        return with_weights.groupBy(*keys).agg(F.expr(scores_sql))

    def class_scores(
        self, examples: DataFrame, keys: Sequence[str] = ("id",)
    ) -> DataFrame:
        """Return ``keys``, ``label`` and ``score``, with one row per example and class."""
        return (
            self.score_arrays(examples, keys)
            .selectExpr(*keys, "posexplode(scores) AS (slot, score)")
            .selectExpr(*keys, f"{self._labels}[slot] AS label", "score")
        )

    def predict(self, examples: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
        """Return ``keys``, ``prediction`` and ``score`` for each example's top-scoring class.

        Ties go to the smallest label. Both columns are null if the model has no classes. A binary
        model always reports the score of the +1 class, regardless of the prediction.
        """
        score_sql = (
            "array_max(scores)"
            if self._model.target is None
            else "element_at(scores, -1)"
        )
        prediction_sql = (
            f"get({self._labels}, int(array_position(scores, array_max(scores))) - 1)"
        )
        return self.score_arrays(examples, keys).selectExpr(
            *keys, f"{prediction_sql} AS prediction", f"{score_sql} AS score"
        )


def select_best_class(scores: DataFrame) -> DataFrame:
    """Reduce ``(id, label, score)`` to ``(id, prediction, score)``; ties go to the smallest label."""
    return scores.groupBy("id").agg(
        F.expr("min_by(label, struct(-score, label)) AS prediction"),
        F.max("score").alias("score"),
    )


def _group_weights_by_feature(model: LinearModel, is_small: bool) -> DataFrame:
    """Pivot to ``(idx, weights)``. Potentially large models are counted to bound partition size."""
    if not model.labels:
        return model.weights.selectExpr("idx", "array(weight) AS weights")
    # A pivot aggregates twice; repartitioning by feature first reduces that to a single shuffle.
    if is_small:
        partitioned = model.weights.repartition("idx")
    else:
        n_cores = model.weights.sparkSession.sparkContext.defaultParallelism
        min_partitions = math.ceil(model.weights.count() / ITEMS_PER_PARTITION)
        partitioned = model.weights.repartition(max(n_cores, min_partitions), "idx")
    pivoted = (
        partitioned.groupBy("idx").pivot("label", list(model.labels)).sum("weight")
    )
    weights_sql = ", ".join(f"nvl(`{label}`, 0)" for label in model.labels)
    return pivoted.selectExpr("idx", f"array({weights_sql}) AS weights")


def _score_by_chunk(
    vectors: DataFrame, keys: Sequence[str], feature_weights: DataFrame, n_classes: int
) -> DataFrame:
    """Score vectors in chunks, joining each feature's weights once per chunk to avoid key skew."""

    def score_chunk(vector_table: pa.Table, weight_table: pa.Table) -> pa.Table:
        features = vector_table["features"].combine_chunks()
        indices, values = pc.list_flatten(features).flatten()
        positions = pc.index_in(indices, weight_table["idx"]).fill_null(-1).to_numpy()
        has_weight = positions >= 0
        row_indices = pc.list_parent_indices(features).to_numpy()[has_weight]
        positions, values = positions[has_weight], values.to_numpy()[has_weight]
        weights = (
            pc.list_flatten(weight_table["weights"]).to_numpy().reshape(-1, n_classes)
        )
        margins = [
            np.bincount(row_indices, values * coef[positions], len(vector_table))
            for coef in weights.T
        ]
        offsets = np.arange(len(vector_table) + 1, dtype=np.int32) * n_classes
        scores = pa.ListArray.from_arrays(
            offsets, np.stack(margins, axis=1, dtype=float).ravel()
        )
        return vector_table.select(list(keys)).append_column("scores", scores)

    [(n_entries,)] = vectors.selectExpr("sum(greatest(size(features), 1))").collect()
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    entries_per_chunk = min(ENTRIES_PER_TASK, WEIGHTS_PER_TASK / n_classes)
    n_chunks = max(n_cores, math.ceil((n_entries or 0) / entries_per_chunk))
    chunk_sql = f"int(pmod(xxhash64({', '.join(keys)}), {n_chunks})) AS _chunk"
    chunk_features = vectors.selectExpr(
        chunk_sql, "explode(features.idx) AS idx"
    ).distinct()
    inputs = vectors.selectExpr(chunk_sql, "*"), chunk_features.join(
        feature_weights, "idx"
    )
    vector_groups, weight_groups = (
        df.repartitionById(n_chunks, "_chunk").groupBy("_chunk") for df in inputs
    )
    schema = vectors.select(*keys).schema.add("scores", ArrayType(DoubleType()))
    return vector_groups.cogroup(weight_groups).applyInArrow(score_chunk, schema)

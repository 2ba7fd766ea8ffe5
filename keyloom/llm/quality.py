"""A quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which makes the fit
linear. Each partition computes partial sums of the normal equations, Spark aggregates them, and
only the resulting small system is solved on the driver. All labeled rows are used.

Every labeled row then gets a leave-one-out score, which ridge regression gives in closed form.
Isotonic regression on these scores calibrates them into probabilities.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.text_statistics import STATISTIC_NAMES
from keyloom.operators.lookup import lookup_join
from keyloom.storage import checkpoint_with_metrics

THRESHOLD = 0.3

# Floor on the standard deviation, so that scaling does not amplify near-constant statistics.
_MIN_STDDEV = 0.01
# Ridge scores are clipped and binned for calibration. The labels lie well within the range.
_SCORE_BIN_WIDTH = 1 / 1024
_SCORE_RANGE = (-2, 3)
_ROWS_PER_BATCH = 4096


class FourierFeatures(NamedTuple):
    """Random features whose inner products approximate ``1 + exp(-|x - y|^2 / (2 * width^2))``."""

    center: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, center: np.ndarray, widths: np.ndarray, n_features: int, seed: int):
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(center), n_features)) / widths[:, None]
        return cls(center, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def of(self, statistics: pa.Array) -> np.ndarray:
        """Return the feature matrix, one row per text. The last column is a bias term of 1."""
        centered = (
            statistics.flatten().to_numpy().reshape(len(statistics), -1) - self.center
        )
        cosines = np.sqrt(2 / len(self.phases)) * np.cos(
            centered @ self.frequencies + self.phases
        )
        return np.column_stack([cosines, np.ones(len(cosines))])


class QualityModel(NamedTuple):
    """A fitted model. ``chances`` holds the probabilities at the ascending ridge scores ``knots``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray


def train_quality(
    text_stats: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 1.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to ``compute_text_statistics`` rows whose ``quality`` in ``labels`` is 0 or 1.

    The kernel width is ``bandwidth`` times the typical distance of a text from the mean, with each
    statistic scaled by its standard deviation. Null ids and other labels are ignored. Multiple
    labels for an id are averaged, and every duplicate of a text counts toward its sample weight.

    With a single class, every score equals that class. With no labeled rows, every score is 0.5.
    """
    examples, metrics = checkpoint_with_metrics(
        _build_training_examples(text_stats, labels),
        n_rows=F.count("*"),
        center=F.array(
            *(F.avg(F.col("statistics")[i]) for i in range(len(STATISTIC_NAMES)))
        ),
        spread=F.array(
            *(F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTIC_NAMES)))
        ),
    )
    center, stddev = np.nan_to_num(
        np.array([metrics["center"], metrics["spread"]], float)
    )
    widths = bandwidth * np.sqrt(len(STATISTIC_NAMES)) * np.maximum(stddev, _MIN_STDDEV)
    features = FourierFeatures.draw(center, widths, n_features, seed)
    if not metrics["n_rows"]:
        return QualityModel(
            features, np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5)
        )

    gram, moments = _compute_normal_equations(examples, features)
    # Avoid LU decomposition: OpenBLAS can hang in it after a process forks, as PySpark's does.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    inverse = eigenvectors / (np.maximum(eigenvalues, 0) + ridge) @ eigenvectors.T
    weights = inverse @ moments
    histogram = _compute_leave_one_out_scores(examples, features, weights, inverse)
    return QualityModel(features, weights, *fit_isotonic_curve(*histogram))


def score_quality(text_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for every ``compute_text_statistics`` row.

    The score is the probability that the quality is 1. Duplicate rows, null ids, and null, empty
    and very long texts are all scored, and identical texts get the same score. Empty input returns
    no rows.
    """

    @F.arrow_udf("double")
    def predict_quality(statistics: pa.Array) -> pa.Array:
        scores = np.concatenate(
            [
                model.features.of(chunk) @ model.weights
                for chunk in _iter_row_chunks(statistics)
            ]
        )
        # Round off floating-point noise that depends on a row's position in its batch.
        return pa.array(np.interp(scores, model.knots, model.chances).round(9))

    return text_stats.select("doc_id", predict_quality("statistics").alias("score"))


def fit_isotonic_curve(
    scores: np.ndarray, counts: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Return the knots and values of the isotonic fit to ``sums / counts`` at ascending ``scores``.

    Uses the pool adjacent violators algorithm (Ayer et al., 1955).
    """
    pools = []
    for high, count, total in zip(scores, counts, sums):
        low = high
        while pools and pools[-1][3] * count >= total * pools[-1][2]:
            low, _, prev_count, prev_total = pools.pop()
            count, total = count + prev_count, total + prev_total
        pools.append((low, high, count, total))
    value_by_knot = {
        knot: total / count for *bounds, count, total in pools for knot in bounds
    }
    return np.array(list(value_by_knot.items())).T


def _build_training_examples(text_stats: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(statistics, copies, quality)``, grouping duplicates so they are held out together."""
    valid_labels = labels.where("double(quality) IN (0, 1) AND doc_id IS NOT NULL")
    mean_labels = valid_labels.groupBy("doc_id").agg(
        F.expr("avg(double(quality)) AS quality")
    )
    labeled = lookup_join(
        text_stats.select("doc_id", "statistics"), mean_labels, ["doc_id"]
    )
    aggregates = F.count("*").alias("copies"), F.avg("quality").alias("quality")
    return labeled.groupBy("statistics").agg(*aggregates)


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, ...]:
    """Return the weighted Gram matrix ``X^T W X`` and the moment vector ``X^T W y``."""
    size = len(features.phases) + 2
    upper = np.triu_indices(size)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for feature_matrix, counts, labels in _iter_feature_batches(batches, features):
            augmented = (
                np.column_stack([feature_matrix, labels]) * np.sqrt(counts)[:, None]
            )
            products += augmented.T @ augmented
        upper_values = products[np.triu_indices(size)]
        indices = np.flatnonzero(upper_values)
        yield pa.record_batch({"cell": indices, "term": upper_values[indices]})

    partial_sums = examples.mapInArrow(compute_partial_sums, "cell bigint, term double")
    indices, sums = (
        column.to_numpy()
        for column in partial_sums.groupBy("cell").sum("term").toArrow().columns
    )
    products = np.zeros((size, size))
    products[upper[0][indices], upper[1][indices]] = products[
        upper[1][indices], upper[0][indices]
    ] = sums
    return products[:-1, :-1], products[:-1, -1]


def _compute_leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[np.ndarray]:
    """Return the binned leave-one-out scores, with the example count and label sum of each bin."""

    def compute_binned_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for feature_matrix, counts, labels in _iter_feature_batches(batches, features):
            leverage = counts * np.einsum(
                "ij,ij->i", feature_matrix @ inverse, feature_matrix
            )
            scores = labels - (labels - feature_matrix @ weights) / np.maximum(
                1 - leverage, 1e-12
            )
            binned = (
                np.rint(np.clip(scores, *_SCORE_RANGE) / _SCORE_BIN_WIDTH)
                * _SCORE_BIN_WIDTH
            )
            yield pa.record_batch(
                {"score": binned, "copies": counts, "total": counts * labels}
            )

    scored = examples.mapInArrow(
        compute_binned_scores, "score double, copies bigint, total double"
    )
    histogram = (
        scored.groupBy("score").sum("copies", "total").toArrow().sort_by("score")
    )
    return [column.to_numpy() for column in histogram.columns]


def _iter_feature_batches(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple]:
    for batch in batches:
        for chunk in _iter_row_chunks(batch):
            yield features.of(chunk[0]), chunk["copies"].to_numpy(), chunk[
                "quality"
            ].to_numpy()


def _iter_row_chunks(rows: pa.Array | pa.RecordBatch) -> Iterator:
    return (
        rows[start : start + _ROWS_PER_BATCH]
        for start in range(0, len(rows), _ROWS_PER_BATCH)
    )

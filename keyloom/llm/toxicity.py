"""A toxicity classifier: logistic regression on character n-grams that are scaled by their naive
Bayes log-count ratios (Wang and Manning, 2012).

Counting and fitting run as Spark jobs over a bounded sample of the labeled documents. The model has
at most one weight per hash bucket, and scores full texts map-side.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.llm.batches import iter_byte_chunks
from keyloom.llm.corpus import repartition_if_small, select_id_and_text
from keyloom.llm.ngrams import NgramHasher
from keyloom.storage import checkpoint

THRESHOLD = 0.7
NGRAMS = NgramHasher(shortest=3, longest=8, bits=22)

# Critical value of the G-test for independence of an n-gram and the label, at p = 0.001.
_MIN_EVIDENCE = 10.83
# A feature is the square root of an n-gram's count per this many n-grams (about 300 words). Every
# text's length is smoothed by about 60 words, so that a single word cannot dominate the score.
_REFERENCE_LENGTH = 5000
_LENGTH_SMOOTHING = 1000
# The gradient is cheap on the bounded sample, and this few tasks need no extra aggregation stage.
_FIT_TASKS = 4
# Relative convergence tolerance for the objective. Training fails if it hits the iteration limit.
_FIT_TOLERANCE = 1e-7
_MAX_FIT_STEPS = 2000

_EXAMPLES_SCHEMA = StructType().add("label", "integer").add("features", VectorUDT())
_EXAMPLES_ARROW_SCHEMA = to_arrow_schema(_EXAMPLES_SCHEMA)


class NgramFeatures(NamedTuple):
    """The discriminative n-gram buckets and their log-count ratios."""

    ngrams: NgramHasher
    buckets: np.ndarray
    ratios: np.ndarray

    def entries(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield a sparse COO matrix ``(n_rows, rows, feature_indices, values)`` per text chunk."""
        n_features = max(len(self.buckets), 1)
        bucket_to_feature = np.full(
            self.ngrams.n_buckets, -1, np.min_scalar_type(-n_features)
        )
        bucket_to_feature[self.buckets] = np.arange(len(self.buckets))
        for chunk in iter_byte_chunks(texts):
            lengths = np.full(len(chunk), _LENGTH_SMOOTHING)
            partial_counts = [np.empty((2, 0), np.int64)]
            for rows, buckets in self.ngrams.occurrences(chunk):
                lengths += np.diff(
                    rows.searchsorted(np.arange(len(chunk) + 1, dtype=rows.dtype))
                )
                feature_indices = bucket_to_feature.take(buckets)
                selected = np.flatnonzero(feature_indices >= 0)
                flat_indices = (
                    rows[selected].astype(np.int64) * n_features
                    + feature_indices[selected]
                )
                partial_counts.append(np.stack(np.unique_counts(flat_indices)))
            flat_indices, counts = np.hstack(partial_counts)
            flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
            rows, feature_indices = np.divmod(flat_indices, n_features)
            frequencies = (
                np.bincount(inverse, counts) * _REFERENCE_LENGTH / lengths[rows]
            )
            yield len(chunk), rows, feature_indices, np.sqrt(frequencies) * self.ratios[
                feature_indices
            ]


class ToxicityModel(NamedTuple):
    features: NgramFeatures
    weights: np.ndarray
    intercept: float


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    cost: float = 0.02,
    ngrams: NgramHasher = NGRAMS,
) -> ToxicityModel:
    """Train a model on the documents in ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_examples`` labeled ids are sampled by hash, each with its full text. Texts are
    deduplicated and count as toxic if any duplicate is. Null ids and labels are ignored. Every
    n-gram significantly associated with a class becomes a feature. If there are none, as with a
    single class or empty input, every score is the smoothed fraction of toxic examples, capped at
    0.5 so that an uninformative model rejects nothing at the default threshold.

    Class weights are balanced, so scores do not depend on the fraction of toxic texts in the
    training data and a threshold is comparable across label sets.
    """
    examples = checkpoint(_sample_examples(documents, labels, max_examples))
    [(n_examples, n_toxic)] = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).collect()
    features = _select_discriminative_ngrams(examples, ngrams)
    if not len(features.buckets):
        odds = (n_toxic + 1) / (n_examples - n_toxic + 1)
        return ToxicityModel(features, np.empty(0), math.log(min(odds, 1)))
    vectors = checkpoint(
        examples.mapInArrow(partial(_vectorize, features), _EXAMPLES_SCHEMA)
    )
    class_size = F.when(F.col("label") == 1, n_toxic).otherwise(n_examples - n_toxic)
    lr_model = LogisticRegression(
        weightCol="weight",
        regParam=1 / (cost * n_examples),
        standardization=False,
        tol=_FIT_TOLERANCE,
        maxIter=_MAX_FIT_STEPS,
    ).fit(
        vectors.withColumn("weight", n_examples / (2 * class_size)).coalesce(_FIT_TASKS)
    )
    if lr_model.summary.totalIterations >= _MAX_FIT_STEPS:
        raise RuntimeError(f"the fit has not converged after {_MAX_FIT_STEPS} steps")
    return ToxicityModel(features, lr_model.coefficients.toArray(), lr_model.intercept)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic, assuming equal class priors.

    A null or empty text has no features. Features are normalized by length, so a very long text
    with one toxic sentence scores as clean. To detect such passages, score each paragraph.
    """

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        dot_products = [
            np.bincount(rows, values * model.weights[feature_indices], n_rows)
            for n_rows, rows, feature_indices, values in model.features.entries(texts)
        ]
        return pa.array(
            np.exp(-np.logaddexp(0, -np.concatenate(dot_products) - model.intercept))
        )

    return toxicity(text)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for every row, including duplicates and rows with a null id."""
    return select_id_and_text(documents).select(
        "doc_id", toxicity_score("text", model).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns."""
    return repartition_if_small(documents).where(
        toxicity_score("text", model) < threshold
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample deduplicated ``(text, label)`` training examples, with one partition per core."""
    labels_by_id = labels.where("int(toxic) IN (0, 1)").groupBy("doc_id")
    matched_labels = labels_by_id.agg(F.expr("max(int(toxic)) AS label")).join(
        documents.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy("text").agg(F.max("label").alias("label"))
    return deduplicated.repartition(
        documents.sparkSession.sparkContext.defaultParallelism
    )


def _select_discriminative_ngrams(
    examples: DataFrame, ngrams: NgramHasher
) -> NgramFeatures:
    """Select n-grams by a G-test on their per-class document frequencies."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * ngrams.n_buckets, np.int32)
        for batch in batches:
            for label in (0, 1):
                for chunk in iter_byte_chunks(
                    batch["text"].filter(batch["label"].to_numpy() == label)
                ):
                    np.add.at(
                        counts,
                        2 * _distinct_buckets_per_text(ngrams, chunk) + label,
                        np.int32(1),
                    )
        clean, toxic = counts[::2], counts[1::2]
        seen_buckets = np.flatnonzero(clean | toxic).astype(np.int32)
        yield pa.record_batch(
            {
                "bucket": seen_buckets,
                "clean": clean[seen_buckets],
                "toxic": toxic[seen_buckets],
            }
        )

    partial_counts = examples.mapInArrow(
        count_ngrams, "bucket int, clean int, toxic int"
    )
    sums = F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    counts = checkpoint(partial_counts.groupBy("bucket").agg(*sums))
    [(total_clean, total_toxic)] = counts.agg(*sums).collect()
    if not total_clean or not total_toxic:
        return NgramFeatures(ngrams, np.empty(0, np.int32), np.empty(0))

    clean, toxic = F.col("clean"), F.col("toxic")
    toxic_fraction = total_toxic / (total_clean + total_toxic)
    g_statistic = 2 * sum(
        count
        * F.log(F.greatest(count, F.lit(1)) / ((clean + toxic) * expected_fraction))
        for count, expected_fraction in (
            (clean, 1 - toxic_fraction),
            (toxic, toxic_fraction),
        )
    )
    # One pseudo-count is split by class proportion, so an unseen n-gram has a log-count ratio of 0.
    log_count_ratio = F.log1p(toxic / toxic_fraction) - F.log1p(
        clean / (1 - toxic_fraction)
    )
    significant = counts.where(g_statistic > _MIN_EVIDENCE).select(
        "bucket", log_count_ratio
    )
    buckets, ratios = significant.toArrow().sort_by("bucket").columns
    return NgramFeatures(ngrams, buckets.to_numpy(), ratios.to_numpy())


def _distinct_buckets_per_text(ngrams: NgramHasher, texts: pa.Array) -> np.ndarray:
    """Return the n-gram buckets of the texts, deduplicated within each text."""

    def deduplicate(keys: np.ndarray) -> np.ndarray:
        keys.sort()
        return keys[np.diff(keys, prepend=-1) != 0]

    chunks = ngrams.occurrences(texts)
    keys = [
        deduplicate(rows.astype(np.int64) << ngrams.bits | buckets)
        for rows, buckets in chunks
    ]
    return (
        deduplicate(np.concatenate([np.empty(0, np.int64), *keys]))
        & ngrams.n_buckets - 1
    )


def _vectorize(
    features: NgramFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield labels and sparse feature vectors in the struct layout of MLlib's ``VectorUDT``."""
    fields = list(_EXAMPLES_ARROW_SCHEMA.field("features").type)
    for batch in batches:
        labels = batch["label"]
        for n_rows, rows, feature_indices, values in features.entries(batch["text"]):
            offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
            columns = [
                np.zeros(n_rows, np.int8),
                np.full(n_rows, len(features.buckets), np.int32),
                pa.ListArray.from_arrays(
                    offsets, feature_indices.astype(np.int32), fields[2].type
                ),
                pa.ListArray.from_arrays(offsets, values, fields[3].type),
            ]
            vectors = pa.StructArray.from_arrays(columns, fields=fields)
            yield pa.record_batch(
                [labels[:n_rows], vectors], schema=_EXAMPLES_ARROW_SCHEMA
            )
            labels = labels[n_rows:]

"""Test the quality classifier against reference implementations and on held-out labels."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyloom.bounded import create_small_df
from keyloom.llm import queries
from keyloom.llm.quality import (
    FourierFeatures,
    fit_isotonic_curve,
    score_quality,
    train_quality,
)
from keyloom.llm.text_statistics import compute_text_statistics
from keyloom.storage import checkpoint
from tests import brute_force
from tests.comparison import rows
from tests.llm.helpers import create_corpus_df, generate_text, with_conflicting_columns


def create_labels_df(spark, labels):
    return with_conflicting_columns(
        create_small_df(spark, labels, "doc_id bigint, quality int")
    )


def plain_statistics(text: str | None) -> list[float]:
    text = text or ""
    words = re.findall(rb"[^\0- ]+", text.encode().lower())
    lines = re.findall(r"[^\0\r\n]+", text)
    trigrams = list(zip(words, words[1:], words[2:]))
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    punctuation = ".,;:?'\"()-"
    char_classes = (
        r"\0- ",
        "A-Z",
        "0-9",
        punctuation,
        rf"^\0- 0-9A-Za-z\x80-\U0010ffff{punctuation}",
        r"^\0-\x7f",
    )
    ratios = [
        len(re.findall(f"[{char_class}]", text)) / max(len(text), 1)
        for char_class in char_classes
    ] + [
        sum(len(word) <= 3 for word in words) / n_words,
        max(Counter(words).values(), default=0) / n_words,
        (len(words) - len(set(words))) / n_words,
        (len(trigrams) - len(set(trigrams))) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
    ]
    length_stats = len(words), sum(map(len, words)) / n_words, len(words) / n_lines
    return [*map(math.log1p, length_stats), *map(math.sqrt, ratios)]


def reference_isotonic_regression(counts: np.ndarray, sums: np.ndarray) -> list[float]:
    def range_mean(first: int, last: int) -> float:
        return sums[first : last + 1].sum() / counts[first : last + 1].sum()

    indices = range(len(counts))
    return [
        max(min(range_mean(a, b) for b in indices[i:]) for a in indices[: i + 1])
        for i in indices
    ]


def make_synthetic_text(n: int) -> str:
    """Return a high-quality text for even n, otherwise a shorter or longer low-quality one.

    Using both extremes keeps the classes from being linearly separable.
    """
    return generate_text(60 if n % 2 == 0 else 8 if n % 4 == 1 else 500, n)


def test_text_statistics_match_reference(spark):
    texts = [
        None,
        "",
        " \n",
        "a",
        "b",
        "a b a b a",
        "b a b",
        "É😀 #1, OK?\r\nx\nx\n\0y",
    ]
    texts += ["z" * 10**5, generate_text(300_000, 1, "ab"), None, generate_text(50, 2)]
    actual = rows(
        compute_text_statistics(
            with_conflicting_columns(create_corpus_df(spark, enumerate(texts)))
        )
    )
    for (_, statistics), text in zip(actual, texts, strict=True):
        assert statistics == pytest.approx(plain_statistics(text), abs=1e-6)
    assert rows(compute_text_statistics(create_corpus_df(spark, [(1, None)]))) == [
        (1, plain_statistics(None))
    ]


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(np.ones(3), bandwidths, 20_000, seed=1).of(
        pa.array(list(points))
    )
    squared_distances = np.square((points[:, None] - points) / bandwidths).sum(axis=2)
    assert (
        np.abs(features @ features.T - 1 - np.exp(-squared_distances / 2)).max() < 0.03
    )


@pytest.mark.parametrize("seed", range(5))
def test_isotonic_curve_matches_reference(seed):
    rng = np.random.default_rng(seed)
    scores = np.arange(25.0)
    counts = rng.integers(1, 5, 25)
    sums = rng.binomial(counts, scores / 25)
    fitted = np.interp(scores, *fit_isotonic_curve(scores, counts, sums))
    assert fitted == pytest.approx(reference_isotonic_regression(counts, sums))


def test_model_matches_explicit_leave_one_out_refit(shuffling_spark):
    session = shuffling_spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    texts = [make_synthetic_text(n % 40) for n in range(50)]
    labels = np.array([n % 2 == 0 and n % 14 > 0 for n in range(50)], int)
    stats_df = checkpoint(
        compute_text_statistics(create_corpus_df(session, enumerate(texts)))
    )
    model = train_quality(
        stats_df, create_labels_df(session, list(enumerate(labels.tolist()))), 32
    )

    features = model.features.of(pa.array(map(plain_statistics, texts)))

    def fit_ridge(train_mask: np.ndarray) -> np.ndarray:
        x_train = features[train_mask]
        return np.linalg.solve(
            x_train.T @ x_train + 0.1 * np.eye(33), x_train.T @ labels[train_mask]
        )

    assert model.weights == pytest.approx(fit_ridge(labels >= 0), abs=1e-8)
    loo_scores = [
        x @ fit_ridge(np.array(texts) != text) for x, text in zip(features, texts)
    ]
    bin_scores, bin_indices = np.unique_inverse(
        np.rint(np.array(loo_scores) * 1024) / 1024
    )
    probabilities = reference_isotonic_regression(
        np.bincount(bin_indices), np.bincount(bin_indices, labels)
    )
    expected = np.interp(features @ model.weights, bin_scores, probabilities)
    actual = [score for _, score in rows(score_quality(stats_df, model))]
    assert actual == pytest.approx(expected, abs=1e-5)


def test_scores_unseen_and_edge_case_rows(spark, shuffling_spark):
    train_docs = [(n, make_synthetic_text(n)) for n in range(80)] + [
        (None, "no id"),
        (80, None),
        (0, "twin"),
    ]
    labels = [(n, 1 - n % 2) for n in range(80)] + [
        (None, 1),
        (2, None),
        (4, 7),
        (80, 0),
        (80, 0),
    ]
    stats_df = compute_text_statistics(create_corpus_df(shuffling_spark, train_docs))
    model = train_quality(stats_df, create_labels_df(shuffling_spark, labels))

    unseen_docs = [(n, make_synthetic_text(n)) for n in range(100, 120)]
    edge_case_docs = [
        (None, None),
        (200, ""),
        (200, ""),
        (201, generate_text(200_000, 1)),
    ]
    stats_df = compute_text_statistics(
        with_conflicting_columns(create_corpus_df(spark, unseen_docs + edge_case_docs))
    )
    null_row, *unseen_rows, empty_row, duplicate_row, long_row = rows(
        score_quality(stats_df, model)
    )
    assert [score >= 0.5 for _, score in unseen_rows] == [
        n % 2 == 0 for n, _ in unseen_docs
    ]
    assert (
        null_row[1] == empty_row[1] == duplicate_row[1] < 0.3 and 0 <= long_row[1] <= 1
    )
    assert rows(score_quality(stats_df.limit(0), model)) == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    stats_df = compute_text_statistics(
        create_corpus_df(spark, [(1, "some text"), (2, "OTHER")])
    )
    model = train_quality(stats_df, create_labels_df(spark, labels))
    assert rows(score_quality(stats_df, model)) == [(1, score), (2, score)]


def test_query_is_accurate_and_calibrated_without_label_leakage(
    spark, larger_dir, tmp_path
):
    labels_by_doc = {
        row["doc_id"]: row["quality"] for row in brute_force.table(larger_dir, "labels")
    }
    actual = rows(queries.quality_scores(spark, larger_dir))
    assert len(actual) == len(brute_force.table(larger_dir, "documents"))
    for doc_id, held_out, score, predicted in actual:
        assert (held_out, predicted) == (
            zlib.crc32(b"%d" % doc_id) % 5 == 0,
            score >= 0.3,
        )
    eval_rows = [
        (labels_by_doc[doc_id], *rest)
        for doc_id, is_held_out, *rest in actual
        if is_held_out and doc_id in labels_by_doc
    ]
    labels, scores, predictions = np.array(eval_rows).T
    assert (
        np.mean(labels == predictions) >= 0.95
        and np.mean((labels - scores) ** 2) <= 0.04
    )

    flipped_quality = F.when(
        queries.assign_fold(5) == 0, 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    labels = queries.load_table(spark, larger_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{larger_dir}/documents.parquet")
    assert rows(queries.quality_scores(spark, str(tmp_path))) == actual

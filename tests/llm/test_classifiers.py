"""Test character n-grams against a reference implementation, and both classifiers on held-out rows."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from keyloom.bounded import create_small_df
from keyloom.llm import queries, toxicity
from keyloom.llm.language import identify_languages, train_language_model
from keyloom.llm.ngrams import NgramHasher
from keyloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests import brute_force
from tests.comparison import rows
from tests.llm.helpers import create_corpus_df, generate_text, with_conflicting_columns

# A synthetic toxic word, and synthetic languages with different alphabets.
TOXIC_WORD = "zorblax"
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "αβγδεζηθ"}


def create_labels_df(spark, labels):
    return create_small_df(spark, labels, "doc_id bigint, toxic int")


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_ngrams_are_extracted_per_padded_word():
    texts = [
        "Hi, hi!",
        None,
        "",
        "...",
        "a",
        "É😀\u3000x_1",
        generate_text(30_000, 1, "abc"),
        "z" * 70_000,
    ]
    bucket_counts = [Counter() for _ in texts]
    for text_indices, buckets in NgramHasher(2, 4, 62).occurrences(pa.array(texts)):
        for text_index, bucket in zip(text_indices.tolist(), buckets.tolist()):
            bucket_counts[text_index][bucket] += 1
    for text, counts in zip(texts, bucket_counts):
        words = regex.findall(r"(?:[0-9a-z]|[^\x00-\x7f\s])+", (text or "").lower())
        word_size_pairs = ((f" {word} ", n) for word in words for n in (2, 3, 4))
        expected = Counter(
            padded[i : i + n]
            for padded, n in word_size_pairs
            for i in range(len(padded) - n + 1)
        )
        assert sorted(counts.values()) == sorted(expected.values())


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts = [
        generate_text(40, n, "abcdefgh") + f" {TOXIC_WORD}" * (n % 5 == 0)
        for n in range(200)
    ]
    documents = create_corpus_df(
        spark, [*enumerate(texts), (None, TOXIC_WORD), (200, None), (1, texts[1])]
    )
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (None, 1),
        (7, None),
        (200, 0),
        (5, 0),
    ]
    return train_toxicity(
        with_conflicting_columns(documents), create_labels_df(spark, labels)
    )


def test_drops_unseen_toxic_texts_and_keeps_clean_ones(spark, toxicity_model):
    texts = [
        generate_text(40, 999 + n, "abcdefgh") + f", {TOXIC_WORD.upper()}!" * (n % 2)
        for n in range(40)
    ]
    documents = with_conflicting_columns(create_corpus_df(spark, enumerate(texts)))
    assert drop_toxic(documents, toxicity_model).collect() == documents.collect()[::2]


def test_log_count_ratios_identify_toxic_ngrams(toxicity_model):
    features = toxicity_model.features
    toxic_buckets = np.hstack(
        list(features.ngrams.occurrences(pa.array([TOXIC_WORD])))
    )[1]
    assert set(features.buckets[features.ratios > 4]) == set(toxic_buckets)


def test_toxicity_scoring_handles_edge_cases(spark, toxicity_model):
    text_with_toxic_suffix = (
        generate_text(100_000, 1, "abcdefgh") + f" {TOXIC_WORD}" * 5000
    )
    documents = create_corpus_df(
        spark, [(None, None), (1, ""), (1, ""), (2, text_with_toxic_suffix)]
    )
    null_row, empty_row, duplicate_row, long_row = rows(
        score_toxicity(documents, toxicity_model)
    )
    assert (
        0 < null_row[1] == empty_row[1] == duplicate_row[1] < 0.2 and long_row[1] > 0.7
    )
    assert rows(score_toxicity(documents.limit(0), toxicity_model)) == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([0, 0], 0.25), ([1, 1], 0.5)]
)
def test_fewer_than_two_classes_falls_back_to_smoothed_prior_capped_at_half(
    spark, labels, score
):
    documents = create_corpus_df(spark, [(1, "some text"), (2, "other text")])
    model = train_toxicity(
        documents, create_labels_df(spark, list(enumerate(labels, 1)))
    )
    assert rows(score_toxicity(documents, model)) == [(1, score), (2, score)]


def reference_bucket_counts(text: str, hasher: NgramHasher) -> Counter:
    counts = Counter()
    for word in text.lower().split():
        code_points = [0, *map(ord, word), 0]
        for start in range(len(code_points)):
            state = 1
            for length, code_point in enumerate(
                code_points[start : start + hasher.longest], start=1
            ):
                state = (
                    ((state ^ state >> 32) + code_point) * 0x9E3779B97F4A7C15 % 2**64
                )
                if length >= hasher.shortest:
                    counts[state >> 64 - hasher.bits] += 1
    return counts


def test_toxicity_scores_match_reference_logistic_regression(spark):
    y_true = np.array([n % 3 == 0 for n in range(150)])
    toxic_words = [
        generate_text(1, n % 4, "xyz") * int(y_true[n] != (n % 20 == 0))
        for n in range(150)
    ]
    texts = [
        f"{generate_text(10 + n % 30, n, 'abcd')} {word}"
        for n, word in enumerate(toxic_words)
    ]
    documents = create_corpus_df(spark, enumerate(texts))
    model = train_toxicity(
        documents, create_labels_df(spark, list(enumerate(map(int, y_true))))
    )

    counters = [reference_bucket_counts(text, toxicity.NGRAMS) for text in texts]
    counts = np.array(
        [[counter[bucket] for bucket in model.features.buckets] for counter in counters]
    )
    toxic_fraction = np.average(y_true, weights=list(map(len, counters)))
    toxic_freqs, clean_freqs = (
        np.count_nonzero(counts[mask], axis=0) for mask in (y_true, ~y_true)
    )
    ratios = np.log(
        (1 + toxic_freqs / toxic_fraction) / (1 + clean_freqs / (1 - toxic_fraction))
    )
    rates = counts * [[5000 / (1000 + counter.total())] for counter in counters]
    inputs = np.column_stack([np.sqrt(rates) * ratios, np.ones(150)])
    costs = 0.02 * np.where(y_true, 1.5, 0.75)
    penalty = np.append(np.ones(len(ratios)), 0)
    weights = np.zeros(len(penalty))
    for _ in range(30):
        probs = 1 / (1 + np.exp(-inputs @ weights))
        hessian = inputs.T * (costs * probs * (1 - probs)) @ inputs + np.diag(penalty)
        gradient = inputs.T @ (costs * (probs - y_true)) + penalty * weights
        weights -= np.linalg.solve(hessian, gradient)
    actual = [score for _, score in rows(score_toxicity(documents, model))]
    assert len(ratios) > 20 and actual == pytest.approx(probs, abs=1e-3)


def test_toxicity_training_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_MAX_FIT_STEPS", 2)
    documents = create_corpus_df(
        spark, [(n, f"{generate_text(5, n)} {TOXIC_WORD * (n % 2)}") for n in range(60)]
    )
    with pytest.raises(RuntimeError, match="not converged"):
        train_toxicity(
            documents, create_labels_df(spark, [(n, n % 2) for n in range(60)])
        )


def test_toxicity_query_is_accurate_on_held_out_labels(spark, larger_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in brute_force.table(larger_dir, "labels")
    }
    predictions = queries.toxicity_scores(spark, larger_dir).collect()
    assert len(predictions) == len(brute_force.table(larger_dir, "documents"))
    assert all(row.held_out == (assign_fold(row.doc_id, 3) == 1) for row in predictions)
    assert all(row.predicted == (row.score >= 0.7) for row in predictions)
    confusion = Counter(
        (true_labels.get(row.doc_id), row.predicted)
        for row in predictions
        if row.held_out
    )
    assert (
        confusion[1, 1] >= 2 * confusion[1, 0]
        and confusion[0, 1] <= 0.02 * confusion[0, 0]
    )


@pytest.fixture(scope="module")
def language_model(spark):
    labeled_rows = [
        (generate_text(3000, 1, alphabet), lang) for lang, alphabet in ALPHABETS.items()
    ]
    edge_cases = [
        (None, "aa"),
        ("12 34", "digits"),
        ("unlabeled", None),
        labeled_rows[0],
    ]
    train_df = create_small_df(
        spark, labeled_rows + edge_cases, "text string, lang string"
    )
    return train_language_model(with_conflicting_columns(train_df))


def test_identifies_language_of_unseen_texts(spark, language_model):
    texts = [
        generate_text(size, 5, alphabet)
        for alphabet in ALPHABETS.values()
        for size in (12, 100_000)
    ]
    predictions = rows(
        identify_languages(create_corpus_df(spark, enumerate(texts)), language_model)
    )
    assert [lang for _, lang, *_ in predictions] == ["aa", "aa", "bb", "bb", "cc", "cc"]
    assert all(
        score > 0.9 and not rejected for *_, score, rejected in predictions[1::2]
    )


def test_language_scores_match_reference_mean_of_embeddings(spark, language_model):
    texts = [generate_text(3, n, "cdefghij") for n in range(20)]
    predictions = rows(
        identify_languages(create_corpus_df(spark, enumerate(texts)), language_model)
    )
    for text, (_, lang, score, _) in zip(texts, predictions, strict=True):
        buckets = list(reference_bucket_counts(text, language_model.ngrams).elements())
        exp_logits = np.exp(
            language_model.embeddings[buckets].mean(axis=0) @ language_model.output
        )
        assert lang == language_model.languages[exp_logits.argmax()]
        assert score == pytest.approx(exp_logits.max() / exp_logits.sum(), abs=1e-4)
    uniform_model = language_model._replace(output=0 * language_model.output)
    assert (
        rows(identify_languages(create_corpus_df(spark, [(1, "αβγ")]), uniform_model))[
            0
        ][1]
        == "aa"
    )


def test_learns_language_with_only_duplicate_texts(spark):
    texts = {
        "aa": generate_text(60, 1, ALPHABETS["aa"]),
        "cc": generate_text(600, 1, ALPHABETS["cc"]),
    }
    duplicates_df = spark.range(200_000).select(F.lit("aa"), F.lit(texts["aa"]))
    distinct_df = create_small_df(
        spark, list(texts.items()), "lang string, text string"
    )
    model = train_language_model(distinct_df.union(duplicates_df))
    test_df = create_corpus_df(spark, enumerate(texts.values()))
    assert [lang for _, lang, *_ in rows(identify_languages(test_df, model))] == list(
        texts
    )
    assert np.array_equal(
        model.embeddings, train_language_model(distinct_df).embeddings
    )


def test_rejects_unknown_scripts_and_marks_texts_without_letters_undetermined(
    spark, language_model
):
    documents = [
        (None, None),
        (1, ""),
        (1, "4 + 4 = 8 😀"),
        (2, generate_text(50, 1, "абвгдежз")),
    ]
    df = with_conflicting_columns(create_corpus_df(spark, documents))
    *rows_without_letters, (_, lang, _, rejected) = rows(
        identify_languages(df, language_model)
    )
    assert [row[1:] for row in rows_without_letters] == [("und", 0.0, True)] * 3
    assert lang in ALPHABETS and rejected
    assert rows(identify_languages(df.limit(0), language_model)) == []


@pytest.mark.parametrize(
    ("n_rows", "guess"), [(0, ("und", 0.0, True)), (1, ("xx", 1.0, False))]
)
def test_model_trained_on_zero_or_one_language(spark, n_rows, guess):
    documents = create_corpus_df(spark, [(1, "some text")])
    model = train_language_model(
        documents.withColumn("lang", F.lit("xx")).limit(n_rows)
    )
    assert rows(identify_languages(documents, model)) == [(1, *guess)]


def test_language_query_is_accurate_on_held_out_documents(spark, data_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in brute_force.table(data_dir, "documents")
    }
    predictions = queries.document_languages(spark, data_dir).collect()
    assert len(predictions) == len(true_langs)
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in predictions)
    assert (
        np.mean(
            [
                row.lang_pred == true_langs[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.97
    )
    assert np.mean([row.rejected for row in predictions]) <= 0.03


def test_language_scores_and_rejections_are_calibrated_on_unseen_passages(spark):
    # These synthetic languages share an alphabet and differ only in letter frequencies.
    alphabets = {"aa": "aaabbbccddeeff", "bb": "aabbccddeeefff"}
    labeled_rows = [
        (generate_text(40_000, n, alphabets[lang]), lang)
        for n, lang in enumerate(alphabets)
    ]
    train_df = create_small_df(spark, labeled_rows, "text string, lang string")
    model = train_language_model(train_df, false_rejections=0.1)
    y_true = np.array(list(alphabets) * 1500)
    texts = [generate_text(8, 10 + n, alphabets[lang]) for n, lang in enumerate(y_true)]
    predictions = rows(
        identify_languages(create_corpus_df(spark, enumerate(texts)), model)
    )
    _, y_pred, scores, rejected = map(np.array, zip(*predictions))
    is_correct = y_pred == y_true
    assert 0.6 < is_correct.mean() < 0.95
    for tercile in np.split(np.argsort(scores), 3):
        assert is_correct[tercile].mean() == pytest.approx(
            scores[tercile].mean(), abs=0.05
        )
    assert rejected[is_correct].mean() == pytest.approx(0.1, abs=0.04)

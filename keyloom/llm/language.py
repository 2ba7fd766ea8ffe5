"""Language identification from averaged subword embeddings (Joulin et al., 2017).

A text is represented by the mean embedding of its hashed character n-grams, and a linear softmax
classifier maps that to a probability per language. The model is trained with SGD on a bounded,
class-balanced sample of labeled passages; inference runs on full texts without a shuffle.

A holdout set is used for two calibration steps: temperature scaling of the probabilities, and a
threshold that rejects the least confident fraction of correct predictions. Embeddings are
initialized to zero, so text in an unseen script stays near the uniform distribution and is rejected.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.bounded import collect_with_limit, create_small_df
from keyloom.llm.corpus import repartition_if_small, select_id_and_text
from keyloom.llm.ngrams import NgramHasher

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
NGRAMS = NgramHasher(shortest=2, longest=5, bits=18)

_LETTER = r"\p{L}"
# Target passage length. Passages extend by up to 24 characters to finish the last word.
_PASSAGE_CHARACTERS = 48
_PASSAGE_PATTERN = rf"(?s).{{1,{_PASSAGE_CHARACTERS}}}\S{{0,24}}"
_HOLDOUT_INTERVAL = 10
_BATCH_SIZE = 64
# Per-example rates. Embeddings need a higher one, as each gets only its n-gram's gradient share.
_EMBEDDING_LEARNING_RATE = 20.0
_OUTPUT_LEARNING_RATE = 0.002
_TEMPERATURES = np.geomspace(0.25, 4, 17)


class LanguageModel(NamedTuple):
    languages: tuple[str, ...]
    ngrams: NgramHasher
    embeddings: np.ndarray
    output: np.ndarray
    threshold: float

    def logits(self, texts: pa.Array) -> np.ndarray:
        # Averaging commutes with the linear layer, so average on the side with fewer dimensions.
        project_first = len(self.languages) < len(self.output)
        table = self.embeddings @ self.output if project_first else self.embeddings
        sums = np.zeros((len(texts), table.shape[1]))
        counts = np.zeros(len(texts))
        for rows, buckets in self.ngrams.occurrences(texts):
            starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
            sums[rows[starts]] += np.add.reduceat(table.take(buckets, axis=0), starts)
            counts[rows[starts]] += np.diff(starts, append=len(rows))
        means = sums / np.maximum(counts, 1)[:, None]
        return means if project_first else means @ self.output


def train_language_model(
    documents: DataFrame,
    max_passages: int = 60_000,
    false_rejections: float = 0.01,
    dimensions: int = 16,
    epochs: int = 2,
    ngrams: NgramHasher = NGRAMS,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of ``documents``.

    Texts are split into short passages. Each language gets an equal quota of ``max_passages``,
    filled by its distinct passages with the smallest hashes, so duplicates have no effect. Rows
    with no language or no letters are ignored; if no rows remain, the model has no languages.

    The threshold rejects the fraction ``false_rejections`` of correctly classified holdout
    passages. Predictions with a probability of 0.5 or less are always rejected.
    """
    sample = _sample_passages(documents, max_passages)
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    passages = sample["passage"].combine_chunks()
    n_holdout = sum(sample["is_held"].to_pylist())
    shape = ngrams.n_buckets, dimensions, len(languages)
    weights = _fit_sgd(passages[n_holdout:], labels[n_holdout:], ngrams, shape, epochs)
    model = LanguageModel(tuple(languages.tolist()), ngrams, *weights, threshold=0.5)
    return (
        _calibrate_model(
            model, passages[:n_holdout], labels[:n_holdout], false_rejections
        )
        if n_holdout
        else model
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, rejected)`` for every row.

    ``lang_pred`` is the most probable language, with ties broken by name, and ``score`` is its
    probability. ``rejected`` flags low-confidence predictions. Texts that are null or have no
    letters are labeled ``und`` with score 0 and rejected, as are all texts if the model is empty.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        probs = _softmax(model.logits(texts))
        names = pa.array(model.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays([names, probs.max(axis=1)], ["lang", "score"])

    prediction = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model.languages:
        prediction = F.when(
            F.col("text").rlike(_LETTER), predict_language("text")
        ).otherwise(prediction)
    score = F.col("guess.score")
    rejected = (score < model.threshold) | (score <= 0.5)
    return (
        select_id_and_text(documents)
        .withColumn("guess", prediction)
        .select(
            "doc_id",
            F.col("guess.lang").alias("lang_pred"),
            score,
            rejected.alias("rejected"),
        )
    )


def _sample_passages(documents: DataFrame, max_passages: int) -> pa.Table:
    """Sample ``(lang, passage, is_held)`` rows, ordered by a hash of language and passage.

    Holdout passages come first. The first few passages of a language are never held out.
    """
    passage = F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0)).alias(
        "passage"
    )
    exploded = (
        repartition_if_small(documents)
        .select("lang", "text")
        .dropna()
        .select("lang", passage)
    )
    passages = exploded.where(F.col("passage").rlike(_LETTER))
    passages = passages.withColumn("lot", F.pmod(F.xxhash64("passage"), 2**53) / 2**53)
    counts_df = passages.groupBy("lang").agg(F.approx_count_distinct("lot"))
    counts = collect_with_limit(counts_df, MAX_LANGUAGES, "languages")
    quota = max(max_passages // max(len(counts), 1), 1)

    # Shuffle only passages whose hash may be among the smallest, with a wide margin for error.
    limits = [(lang, (1.5 * quota + 50) / max(count, 1)) for lang, count in counts]
    limits = create_small_df(
        documents.sparkSession, limits, "lang string, limit double"
    )
    candidates = (
        passages.join(F.broadcast(limits), "lang").where("lot < limit").distinct()
    )
    ranked = candidates.selectExpr(
        "*", "row_number() OVER (PARTITION BY lang ORDER BY lot, passage) n"
    )
    sample = ranked.where(f"n <= {quota}").selectExpr(
        "lang",
        "passage",
        f"n % {_HOLDOUT_INTERVAL} = 0 AS is_held",
        "xxhash64(lang, passage) turn",
    )
    return sample.toArrow().sort_by([("is_held", "descending"), ("turn", "ascending")])


def _fit_sgd(
    passages: pa.Array,
    labels: np.ndarray,
    ngrams: NgramHasher,
    shape: tuple[int, int, int],
    epochs: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and output weights using minibatch SGD with linear learning rate decay."""
    n_buckets, dimensions, n_languages = shape
    rng = np.random.default_rng(0)
    embeddings = np.zeros((n_buckets, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, n_languages)).astype(
        np.float32
    )
    starts = np.arange(0, len(labels), _BATCH_SIZE)
    schedule = np.concatenate([rng.permutation(starts) for _ in range(epochs)])
    for step, start in enumerate(schedule):
        buckets, frequencies = _bag_of_ngrams(
            passages[start : start + _BATCH_SIZE], ngrams
        )
        hidden = frequencies @ embeddings[buckets]
        errors = _softmax(hidden @ output)
        errors[np.arange(len(errors)), labels[start : start + _BATCH_SIZE]] -= 1
        errors *= 1 - step / len(schedule)
        embeddings[buckets] -= (
            _EMBEDDING_LEARNING_RATE * frequencies.T @ (errors @ output.T)
        )
        output -= _OUTPUT_LEARNING_RATE * hidden.T @ errors
    return embeddings, output


def _bag_of_ngrams(
    passages: pa.Array, ngrams: NgramHasher
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram buckets in use and a passage-by-bucket matrix of relative frequencies."""
    rows, buckets = np.hstack(
        [np.empty((2, 0), np.int64), *ngrams.occurrences(passages)]
    )
    buckets, columns = np.unique(buckets, return_inverse=True)
    frequencies = np.zeros(len(passages) * len(buckets), np.float32)
    np.add.at(
        frequencies,
        rows * len(buckets) + columns,
        1 / np.bincount(rows).astype(np.float32)[rows],
    )
    return buckets, frequencies.reshape(len(passages), len(buckets))


def _calibrate_model(
    model: LanguageModel,
    passages: pa.Array,
    labels: np.ndarray,
    false_rejections: float,
) -> LanguageModel:
    logits = model.logits(passages)
    label_idx = (np.arange(len(labels)), labels)
    temperature = max(
        _TEMPERATURES, key=lambda t: np.log(_softmax(logits / t)[label_idx]).sum()
    )
    confidences = _softmax(logits / temperature)[label_idx][
        logits.argmax(axis=1) == labels
    ]
    threshold = np.quantile(confidences, false_rejections) if len(confidences) else 1.0
    return model._replace(
        output=model.output / float(temperature), threshold=float(threshold)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)

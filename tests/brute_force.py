"""Single-machine reference implementations of the features and the SVM, for checking the Spark jobs.

The SVM is solved exactly in its dual form on a dense Gram matrix, so it shares neither code nor
method with the trainer. A vector is a dict from any feature key to a value.
"""

import hashlib
import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow.parquet as pq
import regex

BIAS_INDEX = 0


def table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def examples(data_dir: str) -> list[tuple[int, int | None, dict]]:
    return [
        (
            row["keyword_id"],
            row["label"],
            {item["idx"]: item["value"] for item in row["features"]},
        )
        for row in table(data_dir, "examples")
    ]


def filter_labeled(rows: Sequence[tuple]) -> list[tuple]:
    return [row for row in rows if row[1] is not None]


def split(rows: Sequence[tuple], seed: int = 1) -> tuple[list, list]:
    train, test = [], []
    for row in filter_labeled(rows):
        digest = hashlib.md5(f"{seed}:{row[0]}".encode()).hexdigest()
        (train if int(digest[:8], 16) % 5 else test).append(row)
    return train, test


def tokens(tokenizer: str, text: str | None) -> list[str]:
    cased_words = regex.findall(r"[\p{L}\p{N}]+", text or "")
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    if tokenizer == "words":
        return words
    if tokenizer == "chars":
        return list("".join(cased_words))
    if tokenizer == "word_pairs":
        return [
            word + other
            for i, word in enumerate(words)
            for other in ["", *words[i + 1 :]]
        ]
    windows = [word[i : i + 4] for word in cased_words for i in range(len(word))]
    return [window[:size] for window in windows for size in range(len(window), 0, -1)]


def l2_normalize(vector: dict) -> dict:
    norm = math.hypot(*vector.values()) or 1.0
    return {key: value / norm for key, value in vector.items()}


def vocabulary(tokenizer: str, texts: Sequence[str | None], min_df: int) -> set[str]:
    doc_freqs = Counter(term for text in texts for term in set(tokens(tokenizer, text)))
    return {
        term
        for term, df in doc_freqs.items()
        if df >= min_df and 10 * df < 9 * len(texts)
    }


def build_presence_vector(tokenizer: str, text: str | None, vocab: set[str]) -> dict:
    return l2_normalize(
        {(tokenizer, term): 1.0 for term in tokens(tokenizer, text) if term in vocab}
    )


def compute_lifts(rows: Sequence[tuple]) -> dict:
    counts = Counter((idx, label) for _, label, vector in rows for idx in vector)
    feature_counts = Counter(idx for idx, _ in counts.elements())
    class_counts = Counter(label for _, label in counts.elements())
    total, max_lifts = counts.total(), {}
    for (idx, label), n in counts.items():
        max_lifts[idx] = max(
            max_lifts.get(idx, 0),
            n / class_counts[label] / (feature_counts[idx] / total),
        )
    return max_lifts


def compute_gram_matrix(
    left: Sequence[tuple], right: Sequence[tuple], bias: float = 1.0
) -> np.ndarray:
    """Return the pairwise inner products of two lists of examples, including the bias feature."""

    def build_inverted_index(rows):
        index = {}
        for i, (_, _, vector) in enumerate(rows):
            for key, value in vector.items():
                index.setdefault(key, {})[i] = value
        return index

    gram = np.full((len(left), len(right)), bias**2, dtype=float)
    left_index = build_inverted_index(left)
    right_index = build_inverted_index(right)
    for key in left_index.keys() & right_index.keys():
        a, b = left_index[key], right_index[key]
        gram[np.ix_(list(a), list(b))] += np.outer(list(a.values()), list(b.values()))
    return gram


def primal_objective(
    weights: dict, rows, label: int, cost: float, power=2, bias=1.0
) -> float:
    loss = 0.0
    for _, true_label, vector in rows:
        score = sum(
            weights.get(key, 0) * value
            for key, value in {BIAS_INDEX: bias, **vector}.items()
        )
        loss += max(0, 1 - (score if true_label == label else -score)) ** power
    return sum(weight**2 for weight in weights.values()) / 2 + cost * loss


def weights_from_duals(duals: dict, rows: Sequence[tuple], label: int) -> dict:
    """Recover the primal weights, including the bias, from dual coefficients keyed by row id."""
    weights = Counter()
    for row_id, true_label, vector in rows:
        signed_dual = duals.get(row_id, 0) * (1 if true_label == label else -1)
        weights.update(
            {
                key: signed_dual * value
                for key, value in {BIAS_INDEX: 1, **vector}.items()
            }
        )
    return weights


def dual_objective(duals: dict, weights: dict) -> float:
    """Return the dual objective at a cost of 1, a lower bound on the primal objective."""
    return (
        sum(a - a**2 / 4 for a in duals.values())
        - math.hypot(*weights.values()) ** 2 / 2
    )


class ExactSvm:
    """A one-vs-rest SVM that minimizes the squared hinge objective exactly."""

    def __init__(self, rows: Sequence[tuple], cost: float, bias: float = 1.0):
        self.rows = filter_labeled(rows)
        self.cost = cost
        self.bias = bias
        self.labels = sorted({label for _, label, _ in self.rows})
        kernel = compute_gram_matrix(self.rows, self.rows, bias) + np.eye(
            len(self.rows)
        ) / (2 * cost)
        y_true = np.array([label for _, label, _ in self.rows])
        solutions = [
            _solve_dual(kernel, np.where(y_true == label, 1.0, -1.0))
            for label in self.labels
        ]
        self._coefficients = np.array(solutions).T
        self.minimum = dict(
            zip(self.labels, np.abs(self._coefficients).sum(axis=0) / 2)
        )

    def scores(self, rows: Sequence[tuple]) -> np.ndarray:
        return compute_gram_matrix(rows, self.rows, self.bias) @ self._coefficients

    def predict(self, rows: Sequence[tuple]) -> list[tuple[int, float]]:
        return [
            (self.labels[scores.argmax()], scores.max()) for scores in self.scores(rows)
        ]

    def accuracy(self, rows: Sequence[tuple], threshold: float = -math.inf) -> float:
        scored_rows = zip(rows, self.predict(rows))
        return np.mean(
            [
                row[1] == label and score > threshold
                for row, (label, score) in scored_rows
            ]
        )

    def macro_precision(self, rows: Sequence[tuple], threshold: float) -> float | None:
        hits = {row[1]: [] for row in rows}
        for row, (label, score) in zip(rows, self.predict(rows)):
            if score > threshold and label in hits:
                hits[label].append(row[1] == label)
        return (
            np.mean([np.mean(class_hits) for class_hits in hits.values()])
            if all(hits.values())
            else None
        )

    def weights(self, label: int) -> dict:
        weights = Counter()
        coefficients = self._coefficients[:, self.labels.index(label)]
        for (_, _, vector), coefficient in zip(self.rows, coefficients):
            if coefficient:
                weights.update(
                    {key: coefficient * value for key, value in vector.items()}
                )
        return weights

    def share_near_best(
        self, rows: Sequence[tuple], predicted_labels: Sequence[int]
    ) -> float:
        """Return the fraction of rows whose predicted label scores within 0.1 of the top score."""
        scored_labels = zip(self.scores(rows), predicted_labels, strict=True)
        return np.mean(
            [s[self.labels.index(label)] >= s.max() - 0.1 for s, label in scored_labels]
        )


def min_proximal_objective(
    prior_weights: dict, rows: Sequence[tuple], label: int
) -> float:
    """Return the minimum objective at a cost of 1 when regularizing toward ``prior_weights``."""
    signs = np.array(
        [1.0 if true_label == label else -1.0 for _, true_label, _ in rows]
    )
    scores = [
        sum(
            prior_weights.get(key, 0) * x
            for key, x in {BIAS_INDEX: 1, **row[2]}.items()
        )
        for row in rows
    ]
    targets = 1 - signs * scores
    kernel = compute_gram_matrix(rows, rows) + np.eye(len(rows)) / 2
    return np.abs(_solve_dual(kernel, signs, targets)) @ targets / 2


def _solve_dual(kernel: np.ndarray, signs: np.ndarray, targets=1.0) -> np.ndarray:
    """Solve the dual with an active-set method, iterating until the support vectors stop changing."""
    support = np.ones(len(signs), bool)
    signed_targets = signs * targets
    for _ in range(100):
        coefficients = np.zeros(len(signs))
        coefficients[support] = np.linalg.solve(
            kernel[np.ix_(support, support)], signed_targets[support]
        )
        violated = signs * (kernel @ coefficients) < targets - 1e-9
        next_support = np.where(support, signs * coefficients > 0, violated)
        if (next_support == support).all():
            return coefficients
        support = next_support
    raise AssertionError("the exact solver did not settle")


def hinge_lower_bound(rows: Sequence[tuple], label: int, cost: float) -> float:
    """Return a lower bound on the unsquared hinge objective, using dual coordinate ascent."""
    signs = np.array(
        [1.0 if true_label == label else -1.0 for _, true_label, _ in rows]
    )
    kernel = compute_gram_matrix(rows, rows) * np.outer(signs, signs)
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(40):
        for i in rng.permutation(len(rows)):
            duals[i] = min(
                max(duals[i] + (1 - kernel[i] @ duals) / kernel[i, i], 0), cost
            )
    return duals.sum() - duals @ kernel @ duals / 2

"""Train/test splitting and profiling of example datasets."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.bounded import collect_with_limit
from keyloom.functions.sparse import max_feature_index
from keyloom.model import MAX_CLASSES
from keyloom.storage import checkpoint_with_metrics


class TrainTestSplit(NamedTuple):
    train: DataFrame
    test: DataFrame


class DatasetProfile(NamedTuple):
    """Class labels and size statistics of the labeled examples."""

    labels: tuple[int, ...]
    n_rows: int
    n_entries: int
    max_idx: int


def filter_labeled(df: DataFrame) -> DataFrame:
    return df.where("label IS NOT NULL")


def filter_unlabeled(df: DataFrame) -> DataFrame:
    return df.where("label IS NULL")


def is_held_out(key: Column | str, n_folds: int, seed: int) -> Column:
    """Return a condition that is true for about ``1 / n_folds`` of the keys.

    The split hashes the string ``seed:key``, so it is independent of other rows and of
    partitioning, and can be reproduced in any engine that supports MD5.
    """
    if n_folds < 1:
        raise ValueError("fold must be at least 1")
    digest = F.md5(F.concat_ws(":", F.lit(seed), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % n_folds == 0


def holdout_split(
    df: DataFrame, n_folds: int = 5, seed: int = 1, key: str = "id"
) -> TrainTestSplit:
    """Hold out about ``1 / n_folds`` of the rows in a deterministic, unstratified split."""
    held_out = is_held_out(key, n_folds, seed)
    return TrainTestSplit(df.where(~held_out), df.where(held_out))


def compute_profile(examples: DataFrame) -> DatasetProfile:
    """Compute the statistics needed for training in one pass over the labeled examples."""
    return compute_profiles(examples, [F.lit(True)])[0]


def compute_profiles(
    examples: DataFrame, conditions: Sequence[Column]
) -> list[DatasetProfile]:
    """Profile the labeled examples matching each condition, all in a single pass."""
    stats_cols = (F.struct(*_profile_aggregates(condition)) for condition in conditions)
    per_class = filter_labeled(examples).groupBy("label").agg(F.array(*stats_cols))
    class_stats = collect_with_limit(per_class, MAX_CLASSES, "classes")

    def build_profile(i: int) -> DatasetProfile:
        stats_by_label = {
            label: stats[i] for label, stats in class_stats if stats[i].n_rows
        }
        n_rows, n_entries, max_idx = zip((0, 0, 0), *stats_by_label.values())
        return DatasetProfile(
            tuple(stats_by_label), sum(n_rows), sum(n_entries), max(max_idx)
        )

    return [build_profile(i) for i in range(len(conditions))]


def checkpoint_with_profile(examples: DataFrame) -> tuple[DataFrame, DatasetProfile]:
    """Checkpoint the examples and compute their profile in the same pass."""
    # The sketch uses bounded memory and is exact as long as it tracks every label.
    label_sketch = F.expr(f"approx_top_k(label, {MAX_CLASSES + 2}, {MAX_CLASSES + 2})")
    stats = F.struct(*_profile_aggregates(F.isnotnull("label")))
    checkpointed, metrics = checkpoint_with_metrics(
        examples, classes=label_sketch, extent=stats
    )
    class_counts = {
        label: count for label, count in metrics["classes"] if label is not None
    }
    if (
        len(class_counts) > MAX_CLASSES
        or sum(class_counts.values()) != metrics["extent"].n_rows
    ):
        raise ValueError(f"found more than {MAX_CLASSES} classes")
    return checkpointed, DatasetProfile(tuple(sorted(class_counts)), *metrics["extent"])


def _profile_aggregates(condition: Column) -> list[Column]:
    def when_matched(value: Column) -> Column:
        return F.when(condition, value)

    return [
        F.count_if(condition).alias("n_rows"),
        F.zeroifnull(F.sum(when_matched(F.size("features")))).alias("n_entries"),
        F.zeroifnull(F.max(when_matched(max_feature_index("features")))).alias(
            "max_idx"
        ),
    ]

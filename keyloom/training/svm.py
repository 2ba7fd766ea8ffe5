"""Train multi-class and binary linear SVMs on a DataFrame of examples."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.bounded import create_small_df
from keyloom.model import REST, TARGET, WEIGHTS_SCHEMA, LinearModel
from keyloom.operators.examples import DatasetProfile, filter_labeled, compute_profile
from keyloom.operators.scoring import Scorer
from keyloom.training.consensus import TrainingSpec, solve
from keyloom.training.settings import SvmSettings


def train_one_vs_rest(
    examples: DataFrame,
    settings: SvmSettings = SvmSettings(),
    profile: DatasetProfile | None = None,
) -> LinearModel:
    """Train one weight vector per distinct label, even if there are only two labels.

    Unlabeled examples are ignored, and negligible weights are pruned. Pass ``profile`` to reuse a
    precomputed profile of the examples.
    """
    profile = profile or compute_profile(examples)
    weights = _fit_weights(examples.select("label", "features"), profile, settings)
    model = LinearModel(
        weights, profile.labels, profile.max_idx, settings.bias, settings.loss
    )
    return model.pruned()


def binarize_labels(examples: DataFrame, target: int) -> DataFrame:
    """Map the ``target`` label to +1 and all other labels to -1. Null labels are preserved."""
    is_target = F.col("label") == target
    return examples.withColumn(
        "label", F.when(is_target, TARGET).when(~is_target, REST)
    )


def train_binary(
    examples: DataFrame, target: int, settings: SvmSettings = SvmSettings()
) -> LinearModel:
    """Train a single weight vector whose score is positive for the ``target`` label."""
    binary_df = binarize_labels(examples.select("label", "features"), target)
    profile = compute_profile(binary_df)._replace(labels=(TARGET,))
    weights = _fit_weights(binary_df, profile, settings)
    labels = (REST, TARGET)
    return LinearModel(
        weights, labels, profile.max_idx, settings.bias, settings.loss, target=target
    )


def continue_training(
    model: LinearModel, examples: DataFrame, settings: SvmSettings = SvmSettings()
) -> LinearModel:
    """Fit a model to new examples, regularizing towards its current weights.

    Unseen labels become new classes, initialized to 0. The model keeps its own bias, and
    negligible weights are pruned. A binary model expects examples labeled +1 or -1.
    """
    profile = compute_profile(examples)
    labels = tuple(sorted({*model.labels, *profile.labels}))
    fit_labels = labels if model.target is None else (TARGET,)
    labeled_df = filter_labeled(examples).select("id", "label", "features")
    scores_df = Scorer(replace(model, labels=fit_labels)).score_arrays(labeled_df)
    training_df = labeled_df.join(
        scores_df.withColumnRenamed("scores", "offsets"), "id"
    )
    deltas = _fit_weights(
        training_df,
        profile._replace(labels=fit_labels),
        replace(settings, bias=model.bias),
    )
    return replace(
        model,
        weights=add_weights(model.weights, deltas),
        labels=labels,
        n_dim=max(model.n_dim, profile.max_idx),
        loss=settings.loss,
    ).pruned()


def add_weights(weights: DataFrame, deltas: DataFrame) -> DataFrame:
    """Sum two weight tables by ``(label, idx)``."""
    return (
        weights.unionByName(deltas)
        .groupBy("label", "idx")
        .agg(F.sum("weight").alias("weight"))
    )


def _fit_weights(
    examples: DataFrame, profile: DatasetProfile, settings: SvmSettings
) -> DataFrame:
    if not profile.n_rows:
        return create_small_df(examples.sparkSession, [], WEIGHTS_SCHEMA)
    spec = TrainingSpec(profile.labels, settings.cost)
    with solve(filter_labeled(examples), [spec], profile, settings) as solution:
        return solution.weights().drop("trial")

"""Queries that apply, inspect and evaluate stored models."""

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators import metrics
from keyloom.operators.examples import filter_labeled
from keyloom.operators.scoring import Scorer, select_best_class
from keyloom.plans import modeling
from keyloom.queries import sql
from keyloom.queries.inputs import (
    select_with_keyword_id,
    load_stored_model,
    write_text_files,
)
from keyloom.sources import delimited
from keyloom.sources.delimited import write_delimited
from keyloom.sources.model_files import parse_text_model, save_model
from keyloom.sources.tables import load_lines, load_table
from keyloom.storage import new_scratch_path

THRESHOLDS = [-1.0, -0.5, 0.0, 0.5, 1.0]

CLASS_SCORES_SQL = f"SELECT keyword_id, label, score FROM {sql.SCORES}"


def score_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each example's raw score for every class of the stored model."""
    scorer = Scorer(load_stored_model(spark, data_dir))
    scores = scorer.class_scores(load_table(spark, data_dir, "examples"))
    return select_with_keyword_id(scores, "label", "score")


BEST_CLASSES_SQL = f"SELECT keyword_id, prediction, score FROM {sql.PREDICTIONS}"


def predict_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the highest-scoring class for each example using the stored model."""
    scorer = Scorer(load_stored_model(spark, data_dir))
    predictions = scorer.predict(load_table(spark, data_dir, "examples"))
    return select_with_keyword_id(predictions, "prediction", "score")


def argmax_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each example's highest-scoring class from a table of per-class scores."""
    scores = score_classes(spark, data_dir).withColumnRenamed("keyword_id", "id")
    return select_with_keyword_id(select_best_class(scores), "prediction", "score")


FILE_PREDICTIONS_SQL = f"""
    WITH entries AS {sql.KEYED_ENTRIES}
    SELECT id, w.label AS prediction, sum(coalesce(value, bias) * weight) AS score
    FROM (SELECT line_no, id, idx, value FROM entries
          UNION SELECT line_no, id, unnest([0, -1]), NULL FROM entries)
    JOIN (FROM {sql.TEXT_MODEL} UNION SELECT label, -1, 0, n_dim, bias FROM {sql.TEXT_MODEL}) w
    USING (idx)
    GROUP BY line_no, id, w.label
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY score DESC, prediction) = 1
"""


def predict_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the keyed example files with the text model."""
    examples_path = write_text_files(spark, data_dir, "example_lines", "keyed")
    model_path = write_text_files(spark, data_dir, "model_lines")
    output_dir = new_scratch_path(spark, "predictions")
    return modeling.predict_files(
        spark,
        examples_path,
        model_path,
        f"{output_dir}/result",
        rejects=f"{output_dir}/rejected",
        short_numbers=True,
    )


MERGED_LABELS_SQL = f"FROM {sql.MERGED_LABELS}"


def merge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final labeled keywords, with predictions overriding existing labels."""
    scorer = Scorer(load_stored_model(spark, data_dir))
    labeled_keywords = modeling.write_labeled_keywords(
        load_table(spark, data_dir, "keywords"),
        scorer.predict(load_table(spark, data_dir, "examples")),
        new_scratch_path(spark, "labels"),
    )
    return select_with_keyword_id(labeled_keywords, "keyword", "label", "predicted")


def _evaluation_ctes_sql(thresholds: list[float]) -> str:
    return f"""
        WITH levels AS (SELECT unnest({thresholds})::DOUBLE AS threshold),
        judged AS (SELECT *, unnest({thresholds})::DOUBLE AS threshold
                   FROM {sql.PREDICTIONS} WHERE truth IS NOT NULL),
        classes AS (
            SELECT threshold, label, n_truth, coalesce(n, 0) AS n_confident,
                   coalesce(correct, 0) AS n_correct, correct / n AS class_precision
            FROM (SELECT threshold, truth AS label, count(*) AS n_truth FROM judged GROUP BY ALL)
            LEFT JOIN (SELECT threshold, prediction AS label, count(*) AS n,
                              count(*) FILTER (prediction = truth) AS correct
                       FROM judged WHERE score > threshold GROUP BY ALL) USING (threshold, label))
    """


METRICS_BY_THRESHOLD_SQL = f"""{_evaluation_ctes_sql(THRESHOLDS)}
    SELECT threshold, count(truth) AS n_rows, count(*) FILTER (score > threshold) AS n_confident,
           count(*) FILTER (score > threshold AND prediction = truth) / nullif(n_rows, 0) accuracy,
           (SELECT if(min(n_confident) > 0, avg(class_precision), NULL)
            FROM classes WHERE classes.threshold = levels.threshold) AS macro_precision
    FROM levels LEFT JOIN judged USING (threshold) GROUP BY threshold
"""


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored model's predictions and evaluate them at several confidence thresholds."""
    examples = filter_labeled(load_table(spark, data_dir, "examples"))
    truth_path = f"{data_dir}/examples.parquet"
    predictions_path = new_scratch_path(spark, "predictions")
    predictions = Scorer(load_stored_model(spark, data_dir)).predict(examples)
    write_delimited(predictions, delimited.PREDICTIONS, predictions_path)
    return modeling.evaluate_files(spark, truth_path, predictions_path, THRESHOLDS)


CLASS_PRECISION_SQL = (
    f"{_evaluation_ctes_sql([0.0])} SELECT * EXCLUDE (threshold) FROM classes"
)


def class_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's per-class precision at a confidence threshold of 0.

    This shows which classes are predicted unreliably or have no confident predictions.
    """
    examples = filter_labeled(load_table(spark, data_dir, "examples"))
    labeled_predictions = Scorer(load_stored_model(spark, data_dir)).predict(
        examples, ["id", "label"]
    )
    return metrics.class_precision(labeled_predictions, [0.0]).drop("threshold")


PRUNED_WEIGHTS_SQL = (
    "SELECT label, idx, weight FROM model_weights WHERE abs(weight) >= 1e-4"
)


def prune_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune near-zero weights, save the model and return the remaining weights."""
    return save_model(
        load_stored_model(spark, data_dir).pruned(), new_scratch_path(spark, "model")
    ).weights


ACTIVE_FEATURES_SQL = f"""
    SELECT count(DISTINCT idx) AS n_positions, count(DISTINCT idx) FILTER (weight <> 0) AS n_active
    FROM {sql.TEXT_MODEL}
"""


def model_active_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the text model's feature indices that have a non-zero weight in at least one class."""
    return parse_text_model(
        load_lines(spark, data_dir, "model_lines")
    ).active_features()

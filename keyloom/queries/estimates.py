"""Fast approximate queries for sizing dictionaries and choosing thresholds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from keyloom.functions.tokenizers import TOKENIZERS, char_ngrams
from keyloom.operators import sketches
from keyloom.operators.examples import filter_unlabeled
from keyloom.operators.scoring import Scorer
from keyloom.queries.inputs import load_stored_model
from keyloom.sources.tables import load_table


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms in the ``keywords`` table for each tokenizer."""
    keywords = load_table(spark, data_dir, "keywords")
    sizes = (
        sketches.estimate_vocabulary_size(keywords, tokenizer("keyword")).selectExpr(
            f"'{name}' AS tokenizer", "*"
        )
        for name, tokenizer in TOKENIZERS.items()
    )
    return reduce(DataFrame.union, sizes)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which character n-grams occur in at least 1% of keywords."""
    return sketches.estimate_frequent_terms(
        load_table(spark, data_dir, "keywords"), char_ngrams("keyword")
    )


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many keywords in the ``keywords`` table have buyers."""
    keywords = load_table(spark, data_dir, "keywords")
    pairs = load_table(spark, data_dir, "keyword_users")
    overlap = sketches.estimate_key_overlap(keywords, pairs, "keyword")
    return overlap.toDF("n_keywords", "n_user_keywords", "n_shared")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the top score per class, to choose a pseudo-labeling threshold."""
    examples = filter_unlabeled(load_table(spark, data_dir, "examples"))
    predictions = Scorer(load_stored_model(spark, data_dir)).predict(examples)
    return sketches.estimate_score_quantiles(predictions, [50, 90, 99])

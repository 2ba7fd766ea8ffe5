"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.bounded import create_small_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "row identity found digest fingerprint score rank spans replaced key _salt a.b".split()


def create_corpus_df(
    spark: SparkSession, documents: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_df(spark, list(documents), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return df.select("*", *extra_columns, F.expr("map('k', NULL::int)").alias("a map"))


def generate_text(
    n_words: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )
    return " ".join(words)


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {}
    for left, right in edges:
        merged = component_by_node.setdefault(left, {left})
        if right not in merged:
            merged |= component_by_node.get(right, {right})
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}

"""Deduplication, data quality checks and joins for keyed records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.text import field_count, is_nonblank, trim_text
from keyloom.operators.gathering import join_per_key
from keyloom.operators.lookup import lookup_join
from keyloom.storage import checkpoint


def deduplicate_by_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per key by ``order_by``, combining duplicates before the shuffle."""
    value_cols = [name for name in df.columns if name != key]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(key).agg(first_row.alias("_first")).select(key, "_first.*")


def count_nonblank(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the non-blank lines as ``n_nonblank``, overall or per group."""
    return lines.groupBy(*by).agg(F.count_if(is_nonblank("line")).alias("n_nonblank"))


def find_field_count_mismatches(numbered_lines: DataFrame, n_fields: int) -> DataFrame:
    """Return ``(line_no, n_fields, line)`` for trimmed lines with an unexpected field count."""
    return (
        numbered_lines.select(
            F.col("id").alias("line_no"), trim_text("line").alias("line")
        )
        .select("line_no", field_count("line").alias("n_fields"), "line")
        .where(F.col("n_fields") != n_fields)
    )


def count_key_overlap(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count distinct non-null keys per side and in both, as one ``(n_left, n_right, n_shared)`` row."""
    tagged = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    return (
        tagged.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.expr("bool_or(is_left) AS in_left"),
            F.expr("bool_or(NOT is_left) AS in_right"),
        )
        .selectExpr(
            "count_if(in_left) AS n_left",
            "count_if(in_right) AS n_right",
            "count_if(in_left AND in_right) AS n_shared",
        )
    )


def rekey_by_id(
    texts: DataFrame, records: DataFrame, key: str, payload_col: str
) -> DataFrame:
    """Return ``(id, payloads, n_payloads)`` with each id's key's payloads, sorted and tab-joined.

    Duplicate payloads are shuffled as counts and expanded at the end. Payloads whose key has no id
    are dropped first, and a hot key's payloads are sorted and concatenated across multiple tasks.
    """
    ids = texts.select("id", key)
    grouped = (
        records.select(key, F.col(payload_col).alias("payload"))
        .dropna()
        .groupBy(key, "payload")
    )
    matched = checkpoint(
        lookup_join(grouped.count(), ids.select(key).distinct(), [key], "left_semi")
    )
    repeated_payload = F.expr(r"payload || repeat('\t' || payload, count - 1)")
    totals = matched.groupBy(key).agg(F.sum("count").alias("n_payloads"))
    concatenated = join_per_key(matched, key, "payload", repeated_payload, "\t").join(
        totals, key
    )
    return lookup_join(ids, checkpoint(concatenated), [key], "left").selectExpr(
        "id", "nvl(text, '') AS payloads", "nvl(n_payloads, 0) AS n_payloads"
    )


def merge_predictions(keywords: DataFrame, predictions: DataFrame) -> DataFrame:
    """Full outer join keywords and predictions into ``(id, keyword, label, predicted)``.

    A prediction overrides an existing label.
    """
    flagged = predictions.selectExpr("id", "prediction", "true AS predicted")
    return keywords.join(flagged, "id", "full").selectExpr(
        "id",
        "keyword",
        "nvl(prediction, label) AS label",
        "nvl(predicted, false) AS predicted",
    )

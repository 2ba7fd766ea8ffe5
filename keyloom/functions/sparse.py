"""Column expressions for sparse vectors stored as arrays of ``(idx, value)`` structs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.model import BIAS_IDX

VECTOR_TYPE = "array<struct<idx: bigint, value: double>>"


def sparse_entry(idx: Column, value: Column) -> Column:
    """Build one sparse vector entry. An index that overflows 64 bits becomes null."""
    return F.struct(
        idx.try_cast("bigint").alias("idx"), value.cast("double").alias("value")
    )


def with_bias(features: Column, bias: float) -> Column:
    """Prepend the bias feature, or return the vector unchanged if ``bias`` is not positive."""
    if bias <= 0:
        return features
    return F.concat(F.array(sparse_entry(F.lit(BIAS_IDX), F.lit(bias))), features)


def max_feature_index(features: Column | str) -> Column:
    """Return the feature index of the last entry, or null for an empty vector."""
    return F.try_element_at(features, F.lit(-1))["idx"]


def format_entries(features: Column | str) -> Column:
    """Format the entries as ``idx:value`` strings that round-trip without loss of precision."""
    return F.transform(
        features, lambda entry: F.concat_ws(":", entry["idx"], entry["value"])
    )


def parse_entries(entry_strings: Column) -> Column:
    """Parse an array of well-formed ``idx:value`` strings into a sparse vector."""
    return F.transform(
        entry_strings,
        lambda text: sparse_entry(
            F.substring_index(text, ":", 1), F.substring_index(text, ":", -1)
        ),
    )


def is_well_formed(features: Column | str) -> Column:
    """Check that the indices are positive and strictly increasing, and all values are finite."""

    def is_valid_entry(entry: Column, position: Column) -> Column:
        prev_idx = F.coalesce(F.get(features, position - 1)["idx"], F.lit(0))
        return (entry["idx"] > prev_idx) & (F.abs(entry["value"]) < float("inf"))

    return ~F.array_contains(F.transform(features, is_valid_entry), False)

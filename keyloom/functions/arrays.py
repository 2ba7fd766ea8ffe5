"""Helpers for array column expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression used inside an array lambda for every element.
    """
    return F.get(F.transform(F.array(value), body), 0)


def value_counts(values: Column) -> Column:
    """Count each distinct value of a null-free array, as ``(value, n)`` structs sorted by value."""

    def run_length_encode(sorted_values: Column) -> Column:
        def index_if_run_end(value: Column, index: Column) -> Column:
            return F.when(~value.eqNullSafe(F.get(sorted_values, index + 1)), index)

        def build_counts(run_ends: Column) -> Column:
            def build_entry(end: Column, run_index: Column) -> Column:
                prev_end = F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1))
                return F.struct(
                    sorted_values[end].alias("value"), (end - prev_end).alias("n")
                )

            return F.transform(run_ends, build_entry)

        return let(
            F.array_compact(F.transform(sorted_values, index_if_run_end)), build_counts
        )

    return let(F.sort_array(values), run_length_encode)


def int_array_sql(values: Iterable[int]) -> str:
    """Return the SQL literal for a possibly empty array of integers."""
    return (
        f"cast(array({', '.join(str(int(value)) for value in values)}) AS array<int>)"
    )

"""Skew-tolerant joins against lookup tables of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from keyloom.storage import checkpoint

BROADCAST_LIMIT_KEY = "spark.keyloom.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Fraction of rows sampled to detect hot keys. Affects load balancing only, never results.
_SAMPLE_FRACTION = 0.05
# A key is salted until its buckets are this many times smaller than an average partition.
_SALT_BUCKETS_PER_PARTITION = 4
# Key frequencies are bucketed on a log scale with this base; 64-bit counts need under 500 buckets.
_FREQUENCY_BUCKET_RATIO = 1.1


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    size: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table``; ``how`` is inner, left, left_semi or left_anti.

    The table is broadcast if it fits the session's limit. Otherwise both sides are shuffled and
    hot keys are salted. ``size`` is an upper bound on the table's size in bytes; if omitted,
    measuring the table costs an extra scan. ``counts`` holds each join key's expected ``count``
    in ``rows``; if omitted, salting costs an extra scan of ``rows``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if can_broadcast(
        rows.sparkSession, measure_table_bytes(table) if size is None else size
    ):
        return rows.join(F.broadcast(table), list(on), how)
    return _salted_join(
        rows, table, on, how, F.broadcast(find_skewed_keys(rows, on, counts))
    )


def lookup_by_frequency(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    size: int | None = None,
    counts: DataFrame | None = None,
    regroup: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Run an inner or left ``lookup_join`` on heavily skewed keys, such as terms in a corpus.

    If the table is too large to broadcast, its most frequent keys are still broadcast and only
    rows with other keys are shuffled. This scans ``rows`` twice. ``regroup`` repartitions the
    shuffled rows to match ``rows``, so the whole result keeps the input's partitioning.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup by frequency cannot be a {how} join")
    size = measure_table_bytes(table) if size is None else size
    if can_broadcast(rows.sparkSession, size):
        return lookup_join(rows, table, [key], how, size)
    if counts is None:
        counts = checkpoint(
            rows.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
        )
    frequent = _select_most_frequent_keys(table, key, counts)
    if frequent is None:
        return regroup(lookup_join(rows, table, [key], how, size, counts))
    rare_rows = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    rare_joined = regroup(lookup_join(rare_rows, table, [key], how, size, counts))
    return rows.join(F.broadcast(frequent), key).unionByName(rare_joined)


def _select_most_frequent_keys(
    table: DataFrame, key: str, counts: DataFrame
) -> DataFrame | None:
    """Return the table rows for as many top keys as can be broadcast twice, or None if none fit."""
    bucket = F.floor(F.log(_FREQUENCY_BUCKET_RATIO, F.max("count"))).alias("_step")
    bucketed = table.join(counts.where("count > 0").groupBy(key).agg(bucket), key)
    bucket_sizes = bucketed.groupBy("_step").agg(F.sum(row_bytes(table))).collect()
    min_bucket, total_bytes = None, 0
    for bucket_id, size in sorted(bucket_sizes, reverse=True):
        total_bytes += size
        if can_broadcast(table.sparkSession, 2 * total_bytes):
            min_bucket = bucket_id
    return (
        None
        if min_bucket is None
        else checkpoint(bucketed.where(f"_step >= {min_bucket}").drop("_step"))
    )


def can_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether a table of ``size`` bytes fits the session's broadcast limit."""
    return size <= int(
        spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT))
    )


def measure_table_bytes(table: DataFrame) -> int:
    """Scan the table and return its uncompressed size in bytes."""
    [(size,)] = table.agg(F.sum(row_bytes(table))).collect()
    return size or 0


def row_bytes(table: DataFrame) -> Column:
    """Return an expression for the uncompressed size of each row in bytes."""
    field_sizes = (
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in table.schema
    )
    return F.expr(f"16L + {' + '.join(field_sizes)}")


def _byte_size_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + nvl(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _byte_size_sql(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        item_size = _byte_size_sql("item", data_type.elementType)
        return (
            f"24 + nvl(aggregate({value}, 0L, (total, item) -> total + {item_size}), 0)"
        )
    return "8"


def _salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, hot: DataFrame
) -> DataFrame:
    """Join by salting each hot key's rows and replicating its table rows for every salt."""
    n_salts = F.coalesce("_n_salts", F.lit(1))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", F.xxhash64(*on)).join(hot, "_key", "left")

    # Derive the salt from the row's content so partitioning is deterministic across task retries.
    row_salt = F.pmod(F.xxhash64(*map(_to_hashable_column, rows.schema)), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    left = with_salt_count(rows).select(*rows.columns, row_salt.alias("_salt"))
    right = with_salt_count(table).select(*table.columns, all_salts.alias("_salt"))
    return left.join(right.hint("merge"), [*on, "_salt"], how).drop("_salt")


def _to_hashable_column(field: StructField) -> Column:
    """Return the column, serialized to JSON if it contains a map, which Spark cannot hash."""
    return (
        F.to_json(field.name)
        if "map<" in field.dataType.simpleString()
        else F.col(field.name)
    )


def find_skewed_keys(
    rows: DataFrame, on: Sequence[str], counts: DataFrame | None = None
) -> DataFrame:
    """Return ``(_key, _n_salts)`` for keys that need multiple salts; ``_key`` is their xxhash64.

    Each such key has more rows than one salt bucket should hold, so there are fewer skewed keys
    than buckets, regardless of data size.
    """
    n_buckets = _SALT_BUCKETS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_hash = F.xxhash64(*on).alias("_key")
    if counts is None:
        sampled_keys = rows.select(key_hash).sample(_SAMPLE_FRACTION, seed=0)
        counts = checkpoint(sampled_keys.groupBy("_key").count())
    else:
        counts = counts.select(key_hash, "count")
    [(total,)] = counts.agg(F.sum("count")).collect()
    n_salts = F.ceil(F.col("count") * (n_buckets / (total or 1)))
    return counts.select("_key", n_salts.alias("_n_salts")).where("_n_salts > 1")

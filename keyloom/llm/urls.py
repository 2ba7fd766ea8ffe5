"""URL allowlists and blocklists, applied with a sort-merge range join.

With its labels reversed, a host and all its subdomains form one key interval: the keys that start
with ``com.example.``. These intervals are either nested or disjoint. Rules and URLs are sorted
together, and a single sweep keeps a stack of the hosts with open intervals, each with its rules
indexed by path.

Keys are range-partitioned into roughly equal numbers of URLs, and each rule is replicated to every
partition its interval overlaps. Salting lets a skewed host span several partitions, and the rules
are never broadcast.
"""

import string
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Partition boundaries are estimated from this many sampled keys per range, truncated to this many
# bytes. They affect only partition balance, never results.
_SAMPLES_PER_RANGE = 20
_BOUNDARY_BYTES = 256


def extract_host_and_path(url: Column | str) -> list[Column]:
    """Extract ``host`` and ``path`` from a URL; both are empty if it is null or has no ``://``.

    The host runs from ``://`` to the first ``/``, ``?`` or ``#``, with A-Z lowercased. The path
    runs from there to the first ``?`` or ``#``.
    """
    host, path = (
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return [_ascii_lower(host).alias("host"), path.alias("path")]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: Literal["allow", "block"] = "allow"
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict)`` for every ``(page_id, url)`` row.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule (host plus path) takes precedence; ties
    go to the longer host, then to ``block``. ``rule`` is the matching rule's host and path, or null
    if no rule matches and ``default`` applies.

    A null or malformed URL has an empty host, which matches no rule. Duplicate pages are preserved.
    A null rule path matches every path; a rule without a host is ignored, and an unknown verdict
    raises an error. Empty ``pages`` returns no rows, and without rules every page gets the default.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    parsed_urls = pages.select("page_id", *extract_host_and_path("url"))
    keyed_urls = parsed_urls.withColumns(
        {"key": _host_key(), "salt": F.xxhash64("page_id", "path")}
    )
    n_ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    get_range_id = _build_range_partitioner(keyed_urls, n_ranges)

    # "/" sorts right after ".", so it gives the upper bound of the keys prefixed by a host's key.
    min_salt = F.lit(-(2**63))
    intervals = _validate_rules(rules).withColumns(
        {
            "key": _host_key(),
            "first": get_range_id(_host_key(), min_salt),
            "last": get_range_id(_host_key("/"), min_salt),
        }
    )
    replicated_rules = intervals.withColumn(
        "range", F.explode(F.sequence("first", "last"))
    )
    events = keyed_urls.withColumn("range", get_range_id("key", "salt")).unionByName(
        replicated_rules, allowMissingColumns=True
    )
    sorted_events = (
        events.select("range", "key", *parsed_urls.columns, "verdict")
        .repartitionById(n_ranges, "range")
        .sortWithinPartitions("key", F.asc_nulls_last("verdict"))
    )
    output_template = parsed_urls.withColumns(
        dict.fromkeys(("rule", "verdict"), F.lit(None).cast("string"))
    )
    return sorted_events.mapInArrow(
        partial(_sweep_url_events, default), output_template.schema.toNullable()
    )


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(suffix: str = ".") -> Column:
    labels = F.reverse(F.split("host", r"\."))
    return F.concat(F.array_join(labels, "."), F.lit(suffix)).cast("binary")


def _validate_rules(rules: DataFrame) -> DataFrame:
    error_message = F.concat_ws(
        " ", F.lit("a URL rule must allow or block, not"), "verdict"
    )
    verdict = F.when(F.col("verdict").isin(*VERDICTS), F.col("verdict"))
    return rules.where("host != ''").select(
        _ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        verdict.otherwise(F.raise_error(error_message)).alias("verdict"),
    )


def _build_range_partitioner(keyed_urls: DataFrame, n_ranges: int):
    """Build a UDF that maps a key and a salt to a range partition id."""
    sample_size = _SAMPLES_PER_RANGE * n_ranges
    sample = keyed_urls.sample(
        min(1.0, sample_size / max(keyed_urls.count(), 1)), seed=0
    )
    truncated = sample.select(F.substring("key", 1, _BOUNDARY_BYTES), "salt").orderBy(
        "salt"
    )
    candidates = sorted(
        (bytes(key), salt) for key, salt in truncated.take(2 * sample_size)
    )
    split_points = [
        candidates[len(candidates) * i // n_ranges]
        for i in range(1, n_ranges)
        if candidates
    ]
    boundaries = keyed_urls.sparkSession.sparkContext.broadcast(split_points)

    @F.arrow_udf("int")
    def get_range_id(keys: pa.Array, salts: pa.Array) -> pa.Array:
        salted_keys = zip(keys.to_pylist(), salts.to_pylist())
        return pa.array(
            [bisect_right(boundaries.value, salted_key) for salted_key in salted_keys],
            pa.int32(),
        )

    return get_range_id


class _ActiveHost:
    """A host whose interval is open during the sweep, with its rule verdicts indexed by path."""

    def __init__(self, key: bytes, host: str):
        self.key, self.host = key, host
        self.verdicts: dict[str, str] = {}
        self.lengths: set[int] = set()

    def add(self, path: str, verdict: str) -> None:
        self.verdicts[path] = verdict
        self.lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[int, int, str, str]]:
        """Yield the rules that match a path, as ``(rule length, host length, rule, verdict)``."""
        for length in self.lengths:
            if verdict := self.verdicts.get(prefix := path[:length]):
                yield len(self.host) + len(prefix), len(
                    self.host
                ), self.host + prefix, verdict


def _sweep_url_events(
    default: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each URL a verdict. Events must be sorted by key, then allow, block and URL rows."""
    stack: list[_ActiveHost] = []
    for batch in batches:
        best_matches = []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
        )
        for key, host, path, verdict in zip(*columns):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matches = (
                    match
                    for active_host in stack
                    for match in active_host.fitting(path)
                )
                best_matches.append(max(matches, default=(0, 0, None, default)))
                continue
            if not stack or stack[-1].key != key:
                stack.append(_ActiveHost(key, host))
            stack[-1].add(path, verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(
            ["page_id", "host", "path"]
        )
        rules, verdicts = (
            pa.array([match[i] for match in best_matches], urls["host"].type)
            for i in (2, 3)
        )
        yield urls.append_column("rule", rules).append_column("verdict", verdicts)

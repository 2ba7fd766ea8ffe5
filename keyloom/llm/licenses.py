"""License notice detection: MinHash LSH finds candidates and exact containment verifies them.

Each text is split into overlapping windows of word shingles. When a window's MinHash equals a
template's in any band, the template's shingles are counted in the text around that window.
Candidate generation runs map-side with built-in functions, so only promising regions are shuffled.

A window is much smaller than a text and may be much smaller than a template, so similarities are
low and one row per band needs the fewest hashes. Suppose a text contains ``k`` of a template's
``m`` shingles, each in some window of size ``w``. A band collides if one of them has the smallest
hash in the union of the template and its window. These ``k`` events are mutually exclusive, so the
collision probability per band is at least ``k / (m + w - 1)``, however the shingles are
distributed. The number of bands is derived from this bound for the worst-case template.

Related licenses share most of their wording, so one notice often matches several templates. Only
the best-fitting template is reported.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.arrays import let
from keyloom.functions.tokenizers import words
from keyloom.llm.corpus import select_id_and_text
from keyloom.operators.lookup import measure_table_bytes

# Broadcast size limit for template data, enough for about four million words.
MAX_TEMPLATE_BYTES = 32 << 20
# Maximum length of a match as a multiple of its template's length, to allow for insertions.
MAX_SPAN_FACTOR = 2
# Reported only for documents in which no other license is found.
NO_LICENSE = "LicenseRef-Proprietary"

_BAND_BYTES = 32


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame,
    min_containment: float = 0.8,
    shingle_words: int = 3,
    window: int = 8,
    stride: int = 6,
    miss_probability: float = 1e-6,
    template_bytes: int = MAX_TEMPLATE_BYTES,
) -> DataFrame:
    """Return ``(doc_id, license, containment, first_word, n_words)`` per document and license.

    ``templates`` has ``license`` and ``text`` columns, with any number of variants per license. A
    template matches when a document span of up to ``MAX_SPAN_FACTOR`` times its length contains at
    least the fraction ``min_containment`` of its distinct shingles. The false negative probability
    is at most ``miss_probability``. Words are case-insensitive alphanumeric runs, indexed from 0.

    A match is suppressed by any overlapping match with a higher *fit*: the number of matched
    shingles minus the missing and extra ones. Of a license's remaining matches, the one with the
    highest exact ``containment`` is reported, with ties broken by earliest position.

    Documents without a match, including null and empty texts, produce no rows. Texts are never
    truncated. Rows with the same id, or a null id, are reported together. Templates that are null
    or shorter than one shingle never match, and an empty table gives an empty result. The corpus is
    scanned once, so a template broadcast larger than ``template_bytes`` raises ``ValueError``.
    """
    if not 0 < stride <= window or not 0 < min_containment <= 1 or shingle_words < 1:
        raise ValueError(
            "windows must leave no gaps, and sizes and shares must be positive"
        )
    shingled = templates.select(
        "license", _hash_shingles("text", shingle_words).alias("sequence")
    )
    valid_templates = shingled.where("size(sequence) > 0").selectExpr(
        "xxhash64(license, sequence) AS template",
        "license",
        "array_distinct(sequence) AS wanted",
        f"{MAX_SPAN_FACTOR} * size(sequence) AS reach",
    )
    n_shingles = F.size("wanted")
    collision_prob = F.greatest(F.lit(1), F.floor(n_shingles * min_containment)) / (
        n_shingles + window - 1
    )
    [(min_collision_prob, n_templates)] = valid_templates.agg(
        F.min(collision_prob), F.count("*")
    ).collect()
    n_bands = compute_band_count(min_collision_prob or 1, miss_probability)
    total_bytes = (
        measure_table_bytes(valid_templates) + n_templates * n_bands * _BAND_BYTES
    )
    if total_bytes > template_bytes:
        raise ValueError(f"the templates need template_bytes={total_bytes} or more")

    shingles = _hash_shingles("text", shingle_words).alias("shingles")
    texts = select_id_and_text(documents).select(
        "doc_id", F.xxhash64("text").alias("content"), shingles
    )
    signatures = _compute_window_signatures(texts, window, stride, n_bands)
    matches = _verify_candidates(
        _find_candidate_regions(
            signatures, valid_templates, window, n_bands, min_containment
        )
    )
    best_matches = _select_best_matches(
        matches.where(F.col("containment") >= min_containment)
    )
    n_words = f"last - first + {shingle_words} AS n_words"
    return best_matches.selectExpr(
        "doc_id", "license", "containment", "first AS first_word", n_words
    )


def compute_band_count(collision_probability: float, miss_probability: float) -> int:
    """Return the fewest bands for which the false negative rate is at most ``miss_probability``."""
    if not 0 < miss_probability < 1:
        raise ValueError("the probability of a miss must lie between 0 and 1")
    if collision_probability >= 1:
        return 1
    return math.ceil(math.log(miss_probability) / math.log1p(-collision_probability))


def _hash_shingles(text_col: str, shingle_words: int) -> Column:
    """Hash every sequence of ``shingle_words`` consecutive words, preserving order."""

    def hash_tokens(tokens: Column) -> Column:
        def hash_shingle(first_token: Column, index: Column) -> Column:
            return F.xxhash64(
                first_token, *(tokens[index + n] for n in range(1, shingle_words))
            )

        n_shingles = F.greatest(F.size(tokens) - shingle_words + 1, F.lit(0))
        return F.transform(F.slice(tokens, 1, n_shingles), hash_shingle)

    return let(words(text_col), hash_tokens)


def _explode_bands(n_bands: int) -> Column:
    """Generate one row per ``band``, whose value is the XOR mask that seeds its hash function."""
    masks = ", ".join(f"xxhash64({band})" for band in range(n_bands))
    return F.expr(f"explode(array({masks}))").alias("band")


def _hash_for_band(shingle: Column) -> Column:
    return F.xxhash64(shingle.bitwiseXOR(F.col("band")))


def _compute_window_signatures(
    texts: DataFrame, window: int, stride: int, n_bands: int
) -> DataFrame:
    """Compute the ``minhash`` per window and band. These rows are never materialized or shuffled."""
    last_idx = F.size("shingles") - 1
    starts = F.when(last_idx >= 0, F.sequence(F.lit(0), last_idx, F.lit(stride)))
    windows = texts.withColumn("start", F.explode(starts))
    window_shingles = [
        F.get("shingles", F.least(F.col("start") + n, last_idx)) for n in range(window)
    ]
    hashes = [_hash_for_band(shingle) for shingle in window_shingles]
    minhash = F.least(*hashes) if window > 1 else hashes[0]
    return windows.select("*", _explode_bands(n_bands)).withColumn(
        "minhash", F.coalesce(minhash, F.lit(0))
    )


def _find_candidate_regions(
    signatures: DataFrame,
    templates: DataFrame,
    window: int,
    n_bands: int,
    min_containment: float,
) -> DataFrame:
    """Return the shingles ``around`` each window that collides with a template, from ``offset`` on.

    Windows that cannot reach ``min_containment`` are pruned, and neighboring windows are merged.
    """
    index = templates.select("template", "wanted", _explode_bands(n_bands)).select(
        "template", F.array_min(F.transform("wanted", _hash_for_band)).alias("minhash")
    )
    hits = signatures.join(F.broadcast(index), "minhash").join(
        F.broadcast(templates), "template"
    )
    nearby_shingles = (
        f"slice(shingles, greatest(start - reach, 0) + 1, 2 * reach + {window})"
    )
    containment_bound = F.expr(
        f"size(array_intersect({nearby_shingles}, wanted)) / size(wanted)"
    )
    offset = "int(greatest(start div reach - 1, 0) * reach)"
    region = f"slice(shingles, {offset} + 1, 3 * reach + {window}) AS around"
    output_cols = (
        "doc_id",
        "content",
        "license",
        "wanted",
        "reach",
        f"{offset} AS offset",
        region,
    )
    return (
        hits.where(containment_bound >= min_containment)
        .selectExpr(*output_cols)
        .distinct()
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Find each region's shortest span of up to ``reach`` shingles with maximal containment."""

    def score_span(first_shingle: Column, start: Column) -> Column:
        def build_sort_key(span: Column, matched: Column) -> Column:
            length = F.array_position(span, F.element_at(matched, -1)).cast("int")
            return F.struct(F.size("wanted") - F.size(matched), length, start)

        span = F.slice("around", start + 1, F.col("reach"))
        sort_key = let(
            span,
            lambda x: let(F.array_intersect(x, "wanted"), partial(build_sort_key, x)),
        )
        return F.when(F.array_contains("wanted", first_shingle), sort_key)

    best_span = F.inline(F.array(F.array_min(F.transform("around", score_span))))
    return candidates.select(
        "*", best_span.alias("n_missing", "length", "at")
    ).selectExpr(
        "doc_id",
        "content",
        "license",
        "(size(wanted) - n_missing) / size(wanted) AS containment",
        f"size(wanted) - 2 * n_missing - greatest(length - reach div {MAX_SPAN_FACTOR}, 0) AS fit",
        "offset + at AS first",
        "offset + at + length - 1 AS last",
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Drop matches overlapped by a better fit, then keep one per document and license."""
    is_best = "fit = max(fit) OVER (PARTITION BY doc_id, content, place)"
    has_license = f"bool_or(NOT license <=> '{NO_LICENSE}') OVER (PARTITION BY doc_id)"
    return (
        matches.repartition("doc_id", "content")
        .withColumn("place", F.expr("explode(sequence(first, last))"))
        .withColumn("is_best", F.expr(is_best))
        .groupBy(*matches.columns)
        .agg(F.bool_and("is_best").alias("is_best"))
        .where("is_best")
        .groupBy("doc_id", "license")
        .agg(
            F.expr(
                "min(struct(-containment AS lack, first, last, containment)) AS match"
            )
        )
        .selectExpr("doc_id", "license", "match.*", f"{has_license} AS is_granted")
        .where(f"NOT (is_granted AND license <=> '{NO_LICENSE}')")
    )

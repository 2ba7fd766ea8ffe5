"""Replacing personal data with pseudonyms of the same format.

Each validated value goes through a keyed permutation of all values of its format. Equal values so
get equal pseudonyms in every document and every run with the same secret, and distinct values stay
distinct, without a table of values and without a shuffle. Only built-in functions are used.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.arrays import let
from keyloom.llm.corpus import (
    wrap_rows,
    repartition_if_small,
    select_id_and_text,
    unwrap_rows,
)
from keyloom.llm.feistel import permute
from keyloom.llm.pii_formats import FORMATS, PiiFormat, split_card_match


def pseudonymise(
    documents: DataFrame,
    secret: str,
    formats: Sequence[PiiFormat] = FORMATS,
    inverse: bool = False,
) -> DataFrame:
    """``(doc_id, text, n_replaced, kinds)`` for every row, with pseudonyms in its text.

    ``kinds`` names the format of each replaced value, in order. Look-alikes that fail validation,
    such as a wrong check digit or 30 February, stay as they are. ``inverse`` restores the values,
    and their spelling too, but for leading zeros and for the abbreviation of a month. A card amid
    further groups of four digits may then be taken to start at another group.

    A null text stays null and an empty one empty. Rows are treated one by one, so repeated rows
    and null ids pass through, and a text of any length is searched whole. An empty table gives no
    rows. A key derived from ``secret`` is part of the query plan; whoever can read the plan can
    undo the pseudonyms.
    """
    rewritten = _replace_pii(select_id_and_text(documents), secret, formats, inverse)
    kinds = "array_compact(flatten(replaced).kind)"
    return rewritten.selectExpr(
        "doc_id", "text", f"size({kinds}) n_replaced", f"{kinds} kinds"
    )


def pseudonymise_text_column(
    documents: DataFrame, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """The rows with all their columns, and ``text`` as ``pseudonymise`` rewrites it."""
    rewritten = _replace_pii(
        wrap_rows(repartition_if_small(documents), F.col("text")),
        secret,
        formats,
        False,
    )
    return unwrap_rows(
        rewritten.select(F.col("row").withField("text", F.col("text")).alias("row"))
    )


def _replace_pii(
    rows: DataFrame, secret: str, formats: Sequence[PiiFormat], inverse: bool
) -> DataFrame:
    """Rewrite ``text`` and add ``replaced``: the ``value`` and ``kind`` of each match's parts."""
    if not secret or not formats:
        raise ValueError("pseudonyms need a secret and at least one format")
    key = hashlib.sha256(secret.encode()).hexdigest()
    pattern = f"(?<![0-9A-Za-z])(?:{'|'.join(each.pattern for each in formats)})"
    text = F.col("text")
    # Most texts hold no digit or at sign, which is far cheaper to see than that nothing matches.
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(pattern), 0))
    candidates = found.otherwise(F.array().cast("array<string>"))

    def replace_parts(match: Column) -> Column:
        parts = split_card_match(match)
        return F.transform(
            parts, lambda value: _build_replacement(value, key, formats, inverse)
        )

    replaced = F.transform(candidates, replace_parts)
    woven = F.zip_with(
        F.split(text, pattern),
        "replaced",
        lambda gap, parts: F.concat_ws("", gap, parts["value"]),
    )
    rewritten = F.when(F.size("replaced") > 0, F.array_join(woven, "")).otherwise(text)
    return rows.withColumn("replaced", replaced).withColumn("text", rewritten)


def _build_replacement(
    value: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    def of_kind(kind: Column) -> Column:
        def by_format(result) -> Column:
            return F.coalesce(
                *(F.when(kind == each.name, result(each)) for each in formats)
            )

        def of_number(number: Column) -> Column:
            permuted = permute(
                number.digits, number.radices, F.concat(F.lit(key), kind), inverse
            )
            pseudonym = let(
                permuted, lambda new: by_format(lambda each: each.write(value, new))
            )
            return F.struct(
                F.when(number.isNotNull(), pseudonym).otherwise(value).alias("value"),
                F.when(number.isNotNull(), kind).alias("kind"),
            )

        return let(by_format(lambda each: each.read(value)), of_number)

    kinds = (
        F.when(value.rlike(rf"\A(?:{each.pattern})\z"), each.name) for each in formats
    )
    return let(F.coalesce(*kinds), of_kind)

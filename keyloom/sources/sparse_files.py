"""Read and write sparse examples in three text formats.

* keyed: ``id<TAB>label idx:value ...``
* vectors: ``id<TAB>idx:value ...``
* plain, the LIBSVM format: ``label idx:value ...``

A line is accepted or rejected as a whole. Indices must be 1-based and strictly increasing, and
values must be finite.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.sparse import is_well_formed, parse_entries, format_entries
from keyloom.functions.text import before_tab, is_nonblank, trim_text
from keyloom.operators.gathering import Arranged, arrange, line_pieces
from keyloom.sources.keyed_lines import write_keyed_lines
from keyloom.sources.lines import ParseResult, write_lines
from keyloom.storage import checkpoint

# Sentinel label for unlabeled examples in the text formats.
NO_LABEL = -999

# Possessive quantifiers avoid a regex stack overflow on very long lines.
_VALUE_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+"


class NumberPatterns(NamedTuple):
    """Regex patterns for the ids, labels and indices that a parser accepts."""

    id: str
    label: str
    idx: str

    def entries(self) -> str:
        return rf"(?:[ \t]{self.idx}:{_VALUE_PATTERN})*+"


# Covers the full range of the column types, and therefore anything this library writes.
FULL_RANGE = NumberPatterns(
    id=r"-?[0-9]{1,19}", label=r"[+-]?[0-9]{1,10}", idx=r"[0-9]{1,19}"
)
# Stricter limits for files from other tools, where a longer number may indicate corruption.
SHORT_NUMBERS = NumberPatterns(
    id=r"[0-9]{1,18}", label=r"[+-]?[0-9]{1,9}", idx=r"[0-9]{1,9}"
)


def get_number_patterns(short_numbers: bool) -> NumberPatterns:
    return SHORT_NUMBERS if short_numbers else FULL_RANGE


def parse_keyed(lines: DataFrame, patterns: NumberPatterns = FULL_RANGE) -> ParseResult:
    """Parse keyed lines into ``(position, id, label, features)``.

    Positions are unique, but ids may have duplicates.
    """
    prefix_schema = {"id": "bigint", "label": "int"}
    return _decode_null_labels(
        _parse_sparse_lines(
            lines,
            rf"{patterns.id}\t{patterns.label}{patterns.entries()}",
            prefix_schema,
        )
    )


def parse_vectors(
    lines: DataFrame, patterns: NumberPatterns = FULL_RANGE
) -> ParseResult:
    """Parse unlabeled vector lines into ``(position, id, features)``."""
    return _parse_sparse_lines(
        lines, rf"{patterns.id}(?! ){patterns.entries()}", {"id": "bigint"}
    )


def parse_libsvm(
    numbered_lines: DataFrame, patterns: NumberPatterns = FULL_RANGE
) -> ParseResult:
    """Parse LIBSVM lines into ``(id, label, features)``, using line numbers as id and position."""
    lines = numbered_lines.withColumnRenamed("id", "position")
    parsed = _decode_null_labels(
        _parse_sparse_lines(
            lines, patterns.label + patterns.entries(), {"label": "int"}
        )
    )
    return parsed._replace(
        rows=parsed.rows.selectExpr("position AS id", "label", "features")
    )


def parse_keyed_labels(
    lines: DataFrame, patterns: NumberPatterns = FULL_RANGE
) -> ParseResult:
    """Parse keyed lines into ``(position, id, label)`` without validating their entries."""
    label = F.regexp_extract(
        trim_text("line"), rf"\A{patterns.id}\t({patterns.label})(?:[ \t]|\z)", 1
    )
    parsed_df = lines.where(is_nonblank("line")).withColumns(
        {
            "id": before_tab(trim_text("line")).try_cast("bigint"),
            "label": label.try_cast("int"),
        }
    )
    is_valid = F.expr("id IS NOT NULL AND label IS NOT NULL")
    valid_df = parsed_df.where(is_valid).select("position", "id", "label")
    return _decode_null_labels(
        ParseResult(valid_df, parsed_df.where(~is_valid).select("position", "line"))
    )


def write_keyed(
    examples: DataFrame,
    path: str,
    extra_entries: DataFrame | None = None,
    append: bool = False,
) -> None:
    """Write ``id<TAB>label idx:value ...`` lines.

    ``extra_entries`` holds any number of ``(id, idx, value)`` rows, which are written after the
    entries in that id's ``features`` column.
    """
    body = F.concat_ws(" ", encode_label("label"), format_entries("features"))
    if extra_entries is None:
        write_lines(examples, F.concat_ws("\t", "id", body), path, append=append)
        return
    prefixes = examples.select("id", F.lit(0).alias("idx"), body.alias("text"))
    texts = prefixes.union(extra_entries.select("id", "idx", _format_entry()))
    fragments = line_pieces(arrange(texts, "id", "idx"), "id", "idx", F.col("text"))
    write_keyed_lines(fragments, path, append=append)


def write_vectors(vectors: DataFrame, path: str) -> None:
    """Write ``id<TAB>idx:value ...`` lines."""
    body = F.concat_ws(" ", format_entries("features"))
    write_lines(vectors, F.concat_ws("\t", "id", body), path)


def write_entries(entries: DataFrame, path: str, key: str = "id") -> None:
    """Write one line per ``key`` from any number of ``idx`` and ``value`` rows.

    A row with a null ``idx`` adds no entry. Rows with a null key are dropped.
    """
    arranged = arrange(
        entries.select(key, "idx", "value").dropna(subset=key), key, "idx"
    )
    write_keyed_lines(line_pieces(arranged, key, "idx", _format_entry()), path)


def write_labeled_entries(examples: Arranged, path: str) -> None:
    """Write ``id<TAB>label idx:value ...`` lines from rows that are already arranged by id."""
    prefix = F.concat_ws("\t", "id", encode_label("label"))
    prefixed = Arranged(*(df.withColumn("head", prefix) for df in examples))
    write_keyed_lines(
        line_pieces(prefixed, "head", "idx", _format_entry()), path, tab=""
    )


def write_libsvm(examples: DataFrame, path: str) -> None:
    """Write LIBSVM lines in id order."""
    line = F.concat_ws(" ", encode_label("label"), format_entries("features"))
    write_lines(examples, line, path, order=["id"])


def encode_label(label: Column | str) -> Column:
    """Replace null labels with the ``NO_LABEL`` sentinel used by the text formats."""
    return F.coalesce(label, F.lit(NO_LABEL))


def _format_entry() -> Column:
    return F.expr("idx || ':' || value")


def _decode_null_labels(parsed: ParseResult) -> ParseResult:
    return parsed._replace(
        rows=parsed.rows.withColumn("label", F.nullif("label", F.lit(NO_LABEL)))
    )


def _parse_sparse_lines(
    lines: DataFrame, pattern: str, prefix_schema: dict[str, str]
) -> ParseResult:
    """Split lines into valid and rejected rows, checkpointing so each line is parsed only once.

    ``prefix_schema`` maps the fields before the entries to their types. A number that overflows
    its type makes the line invalid.
    """
    is_match = F.col("text").rlike(rf"\A{pattern}\z")
    entries = F.expr(f"slice(fields, {len(prefix_schema) + 1}, size(fields))")
    prefix_cols = {
        name: F.col("fields")[i].try_cast(prefix_schema[name])
        for i, name in enumerate(prefix_schema)
    }
    is_valid = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in prefix_schema))
    parsed_df = checkpoint(
        lines.where(is_nonblank("line"))
        .withColumn("text", trim_text("line"))
        .withColumn(
            "fields", F.when(is_match, F.expr(r"split(replace(text, '\t', ' '), ' ')"))
        )
        .withColumns({**prefix_cols, "features": parse_entries(entries)})
        .withColumn(
            "is_valid", F.coalesce(is_valid & is_well_formed("features"), F.lit(False))
        )
        .selectExpr(
            "position", *prefix_schema, "features", "if(is_valid, NULL, line) AS line"
        )
    )
    valid_df = parsed_df.where("line IS NULL").drop("line")
    return ParseResult(
        valid_df, parsed_df.where("line IS NOT NULL").select("position", "line")
    )

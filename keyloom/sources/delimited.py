"""Read and write the tab-separated dictionary, token and prediction files shared between jobs.

The files have no header, quoting or escaping, so every term is written and read verbatim.
"""

import re
from collections.abc import Sequence
from string import Formatter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from keyloom.operators.records import deduplicate_by_key
from keyloom.sources.lines import read_lines, read_numbered_lines, write_lines
from keyloom.storage import checkpoint


class LineFormat(NamedTuple):
    """A line template and the schema of its fields.

    Attributes:
        numbered_by: A column that is derived from the line number instead of being written.
        separators: Element delimiters for array fields, outermost array first.
    """

    template: str
    schema: str
    numbered_by: str | None = None
    separators: tuple[str, ...] = (" ",)


DICTIONARY = LineFormat("{idx}\t{term}\t{idf}", "idx bigint, term string, idf double")
POSITIONAL_DICTIONARY = LineFormat(
    "{term}\t{idf}", "term string, idf double", numbered_by="idx"
)
USER_DICTIONARY = LineFormat(
    "{user_name}\t{n}", "user_name string, n bigint", numbered_by="idx"
)
TOKENS = LineFormat("{id}\t{tokens}", "id bigint, tokens array<string>")
KEYWORD_TOKENS = LineFormat(
    "{keyword}\t{tokens}", "keyword string, tokens array<string>"
)
LABELED_TOKENS = LineFormat(
    "{id}\t{keyword}\t{tokens}\t{label}",
    "id bigint, keyword string, tokens array<string>, label int",
    separators=("|",),
)
TITLE_TOKENS = LineFormat(
    "{keyword}\t{tokens}",
    "keyword string, tokens array<array<string>>",
    separators=("\t", "\x11"),
)
LIFT = LineFormat("{idx}\t{lift}", "idx bigint, lift double")
PREDICTIONS = LineFormat(
    "{id}\t{prediction} {score}", "id bigint, prediction int, score double"
)
LABELED_KEYWORDS = LineFormat("{keyword}\t{label}", "keyword string, label int")
NUMBERED_LINES = LineFormat("{id}\t{line}", "id bigint, line string")
NUMBERED_KEYWORDS = LineFormat("{id}\t{keyword}", "id bigint, keyword string")
NUMBERED_LABELS = LineFormat("{id}\t{label}", "id bigint, label int")
PAYLOADS = LineFormat("{id}\t{payloads}", "id bigint, payloads string")
BAD_LINES = LineFormat("{line_no},{line}", "line_no bigint, line string")
LABELS = LineFormat("{label}", "label int")


def write_delimited(
    df: DataFrame,
    line_format: LineFormat,
    path: str,
    order: Sequence[str] = (),
    append: bool = False,
) -> None:
    """Write ``df`` in ``line_format`` using ``write_lines``. Nulls become empty strings."""
    schema = StructType.fromDDL(line_format.schema)
    parts = []
    for literal, name, _, _ in Formatter().parse(line_format.template):
        parts += [
            F.lit(literal),
            _format_field(F.col(name), schema[name].dataType, line_format.separators),
        ]
    order = [line_format.numbered_by] if line_format.numbered_by else order
    write_lines(df, F.concat_ws("", *parts), path, order, append=append)


def read_delimited(
    spark: SparkSession, line_format: LineFormat, path: str, unique: str | None = None
) -> DataFrame:
    """Read files in ``layout``. Empty lines are skipped, and a malformed line fails the job.

    An empty number is null. A text field may hold tabs if it is the layout's only one. Of the
    lines that agree in the field ``unique``, only the first counts.
    """
    schema = StructType.fromDDL(line_format.schema)
    if line_format.numbered_by:
        order_col = line_format.numbered_by
        lines_df = read_numbered_lines(spark, path).withColumnRenamed("id", order_col)
    else:
        order_col = "position"
        lines_df = read_lines(spark, path)

    # A single regex match prefixes each field with a newline, which cannot occur within a line.
    # The explode prevents Spark from re-evaluating the regex for every column and filter.
    replacement = "".join(f"\n${group}" for group in range(1, len(schema) + 1))
    raw_fields = F.split(
        F.regexp_replace("line", _build_line_pattern(line_format, schema), replacement),
        "\n",
    )
    split_df = lines_df.where("line != ''").withColumn(
        "pieces", F.explode(F.array(raw_fields))
    )
    parse_error = F.raise_error(F.concat(F.lit(f"malformed line in {path}: "), "line"))
    columns = []
    for group, field in enumerate(schema, start=1):
        text = F.coalesce(F.get("pieces", group), parse_error)
        columns.append(
            _parse_field(
                text, field.dataType, line_format.separators, parse_error
            ).alias(field.name)
        )
    parsed_df = split_df.select(order_col, *columns)
    if unique is not None:
        parsed_df = checkpoint(deduplicate_by_key(parsed_df, unique, [order_col]))
    return parsed_df.drop("position")


def _build_line_pattern(line_format: LineFormat, schema: StructType) -> str:
    """Build a regex that matches a full line, with one capture group per field."""
    parts = []
    for literal, name, _, _ in Formatter().parse(line_format.template):
        is_numeric = isinstance(schema[name].dataType, NumericType)
        parts += [re.escape(literal), r"([-+.\w]*)" if is_numeric else "(.*?)"]
    return rf"(?s)\A{''.join(parts)}\z"


def _format_field(
    value: Column, data_type: DataType, separators: Sequence[str]
) -> Column:
    if not isinstance(data_type, ArrayType):
        return value
    element_type = data_type.elementType
    if isinstance(element_type, ArrayType):
        value = F.transform(
            value, lambda item: _format_field(item, element_type, separators[1:])
        )
    return F.array_join(value, separators[0])


def _parse_field(
    text: Column, data_type: DataType, separators: Sequence[str], parse_error: Column
) -> Column:
    if isinstance(data_type, NumericType):
        return F.when(text != "", F.coalesce(text.try_cast(data_type), parse_error))
    if not isinstance(data_type, ArrayType):
        return text
    items = F.split(text, re.escape(separators[0]))
    element_type = data_type.elementType
    if isinstance(element_type, ArrayType):
        return F.transform(
            items,
            lambda item: _parse_field(item, element_type, separators[1:], parse_error),
        )
    return F.array_remove(items, "")

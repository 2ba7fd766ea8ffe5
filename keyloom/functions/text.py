"""Column expressions for trimming and splitting tab-separated lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text formats treat the space and all control characters below it as whitespace.
TRIM_CHARS = "".join(map(chr, range(0x21)))


def trim_text(text: Column | str) -> Column:
    """Strip ``TRIM_CHARS`` from both ends. Unicode spaces such as U+00A0 and U+3000 are kept."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def is_nonblank(text: Column | str) -> Column:
    """Check whether ``text`` contains any character outside ``TRIM_CHARS``."""
    return F.rlike(text, F.lit(r"[^\x00-\x20]"))


def split_tab_fields(line: Column | str) -> Column:
    """Split a line on tabs, dropping trailing empty fields."""
    return F.split(F.rtrim(line, F.lit("\t")), "\t")


def field_count(line: Column | str) -> Column:
    """Count the tab-separated fields in a line, including empty ones."""
    return F.size(F.split(line, "\t"))


def before_tab(line: Column | str) -> Column:
    """Return the text before the first tab, or the whole line if it has none."""
    return F.substring_index(line, "\t", 1)


def after_tab(line: Column | str) -> Column:
    """Return the text after the first tab, or the whole line if it has none."""
    return F.substr(line, F.instr(line, "\t") + 1)


def parse_digits(text: Column, data_type: str, max_digits: int | None = None) -> Column:
    """Cast a string of ASCII digits to ``data_type``; return null if it is invalid or too large."""
    pattern = rf"\A[0-9]{{1,{max_digits or ''}}}\z"
    return F.when(text.rlike(pattern), text.try_cast(data_type))

"""Parse and format dates in text, and map them to day numbers for a keyed permutation.

``05/03/1987`` can be read as day-first or month-first, whereas ``25/03/1987`` is unambiguous. A
pseudonym must parse with the same field order as the date it replaces, so early days (1 to 12 of
the month) and late days (13 onwards) are numbered and permuted separately.
"""

import datetime
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.functions.arrays import let

_EPOCH_DATE = datetime.date(1900, 1, 1)
_EARLY_DAYS = 12
# Dates are permuted within an era of about 200 years. Era 0 has the early days of 1900 to 2099, and
# the late days of those years and of the first months of 2100. This era range covers 1100 to 9899.
ERAS = (-4, 39)
_EARLY_RADICES = [200, 144]
_LATE_RADICES = [210, 211]
# Average late days per month. The cumulative count before any month falls short of the estimate
# from this average by less than _MAX_DRIFT.
_LATE_DAYS_PER_MONTH = 365.2425 / 12 - _EARLY_DAYS
_MAX_DRIFT = 6

_MONTHS = "January February March April May June July August September October November December"
_SHORT_MONTHS = [name[:3] for name in _MONTHS.split()]
_MONTH_PATTERN = (
    rf"(?i:{'|'.join(_MONTHS.split())}|(?:{'|'.join(_SHORT_MONTHS)}|Sept)\.?)"
)
_MONTH_WORD_PATTERN = "[A-Za-z]{3,}"
_ORDINAL_PATTERN = r"(?<=\d)(?i:st|nd|rd|th)"
_DAY_PATTERN = rf"\d{{1,2}}(?:{_ORDINAL_PATTERN})?"
_NUMERIC_DATE_PATTERN = r"\d{4}[-./]\d{1,2}[-./]\d{1,2}|\d{1,2}[-./]\d{1,2}[-./]\d{4}"
_NAMED_MONTH_DATE_PATTERN = rf"(?:{_DAY_PATTERN} (?i:of )?{_MONTH_PATTERN}|{_MONTH_PATTERN} {_DAY_PATTERN}),? \d{{4}}"

PATTERN = f"{_NUMERIC_DATE_PATTERN}|{_NAMED_MONTH_DATE_PATTERN}"


def parse(value: Column) -> Column:
    """Parse a match of ``PATTERN`` into a date, or null if it is not a valid calendar date."""
    iso_string = F.when(
        value.rlike(_MONTH_WORD_PATTERN), _parse_named_month_date(value)
    ).otherwise(_parse_numeric_date(value))
    return iso_string.try_cast("date")


def format_like(value: Column, date: Column) -> Column:
    """Format ``date`` in the same style as ``value``, a match of ``PATTERN``."""
    named_month_case = F.when(
        value.rlike(_MONTH_WORD_PATTERN), _format_named_month_date(value, date)
    )
    return named_month_case.otherwise(_format_numeric_date(value, date))


def get_radices(date: Column) -> Column:
    """Return the two radices that encode the day numbers of possible replacements for ``date``."""
    return F.when(_is_early_in_month(date), F.lit(_EARLY_RADICES)).otherwise(
        F.lit(_LATE_RADICES)
    )


def to_day_number(date: Column) -> Column:
    """Count the days since 1900 that precede ``date`` and are in its class (early or late)."""
    months = (F.year(date) - _EPOCH_DATE.year) * 12 + F.month(date) - 1
    early_number = _EARLY_DAYS * months + F.day(date) - 1
    late_number = F.datediff(date, F.lit(_EPOCH_DATE)) - _EARLY_DAYS * (months + 1)
    return F.when(_is_early_in_month(date), early_number).otherwise(late_number)


def from_day_number(day_number: Column, like: Column) -> Column:
    """Invert ``to_day_number``, returning a date in the same class (early or late) as ``like``."""
    epoch = F.lit(_EPOCH_DATE)
    early_date = F.add_months(epoch, F.floor(day_number / _EARLY_DAYS).cast("int"))
    early_date += F.pmod(day_number, _EARLY_DAYS)
    months = F.floor((day_number + _MAX_DRIFT) / _LATE_DAYS_PER_MONTH).cast("int")
    # If the month count is one too high, the estimate falls in the early days of the next month.
    estimate = epoch + (day_number + _EARLY_DAYS * (months + 1))
    late_date = let(
        estimate,
        lambda date: F.when(_is_early_in_month(date), date - _EARLY_DAYS).otherwise(
            date
        ),
    )
    return F.when(_is_early_in_month(like), early_date).otherwise(late_date)


def _parse_numeric_date(value: Column) -> Column:
    def to_iso_order(order: str) -> Column:
        return F.concat_ws(
            "-", *(F.split(value, "[-./]")[order.index(field)] for field in "yMd")
        )

    return _apply_field_order(value, to_iso_order)


def _format_numeric_date(value: Column, date: Column) -> Column:
    """Format ``date`` with the field order, separators and zero-padding of ``value``."""
    separators = F.split(value, r"\d+")

    def format_in_order(order: str) -> Column:
        fields = (
            F.date_format(date, "yyyy" if field == "y" else field * 2)
            for field in order
        )
        return F.concat(
            next(fields), separators[1], next(fields), separators[2], next(fields)
        )

    def match_padding(padded: Column) -> Column:
        unpadded = F.regexp_replace(padded, r"\b0", "")
        return F.when(value.rlike(r"\b\d\b"), unpadded).otherwise(padded)

    return let(_apply_field_order(value, format_in_order), match_padding)


def _parse_named_month_date(value: Column) -> Column:
    month_abbr = F.initcap(F.regexp_extract(value, _MONTH_WORD_PATTERN, 0).substr(1, 3))
    month = F.array_position(F.lit(_SHORT_MONTHS), month_abbr)
    year = F.substring(value, -4, 4)
    day = F.regexp_extract(value, r"\d+", 0)
    return F.concat_ws("-", year, month, day)


def _format_named_month_date(value: Column, date: Column) -> Column:
    """Format ``date`` with the field order, ordinal suffix, case and month style of ``value``."""
    is_abbreviated = value.rlike(r"(?i)\.|\b(?:sept|(?!may)[a-z]{3})\b")
    month = F.when(is_abbreviated, F.date_format(date, "MMM")).otherwise(
        F.date_format(date, "MMMM")
    )
    day = F.day(date)
    ordinal = F.when(day.isin(1, 21, 31), "st").when(day.isin(2, 22), "nd")
    replacements = {
        _MONTH_WORD_PATTERN: month,
        _ORDINAL_PATTERN: ordinal.when(day.isin(3, 23), "rd").otherwise("th"),
        r"\d+(?=\D)": day.cast("string"),
        r"\d{4}": F.year(date).cast("string"),
    }
    formatted = value
    for pattern, new in replacements.items():
        old = F.regexp_extract(value, pattern, 0)
        case_matched = F.when(old == F.upper(old), F.upper(new)).when(
            old == F.lower(old), F.lower(new)
        )
        formatted = F.regexp_replace(formatted, pattern, case_matched.otherwise(new))
    return formatted


def _is_early_in_month(date: Column) -> Column:
    return F.day(date) <= _EARLY_DAYS


def _apply_field_order(value: Column, build_expr: Callable[[str], Column]) -> Column:
    """Apply ``build_expr`` to the inferred field order. Ambiguous slash dates are month-first."""
    first, second = (F.split(value, "[-./]")[index].cast("int") for index in (0, 1))
    is_month_first = (second > 12) | (value.contains("/") & (first <= 12))
    year_first_case = F.when(value.rlike(r"^\d{4}"), build_expr("yMd"))
    return year_first_case.when(is_month_first, build_expr("Mdy")).otherwise(
        build_expr("dMy")
    )

"""Supported PII formats: how each is detected, validated, parsed into digits and reformatted."""

import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.functions.arrays import let
from keyloom.llm import pii_dates


class PiiFormat(NamedTuple):
    """The pattern, parser and formatter for one type of PII.

    ``read`` parses a match of ``pattern`` into a struct of ``digits`` and their ``radices``, or
    null if the match is invalid. ``write`` formats new digits in the layout of a match, and always
    produces a valid value. Every match must contain an ASCII digit or "@", and a match cannot start
    immediately after an ASCII letter or digit.
    """

    name: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _number(digits: Column, radices: Column, is_valid: Column | None = None) -> Column:
    number = F.struct(
        digits.cast("array<bigint>").alias("digits"),
        radices.cast("array<bigint>").alias("radices"),
    )
    return number if is_valid is None else F.when(is_valid, number)


def _decimal_number(digits: Column, is_valid: Column | None = None) -> Column:
    return _number(digits, F.array_repeat(F.lit(10), F.size(digits)), is_valid)


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<bigint>")


def _split_digit_groups(value: Column) -> Column:
    return F.split(value, "[^0-9]").cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the decimal digits of ``value`` with ``digits``, position by position."""
    separators = F.split(value, "[0-9]")
    digit_strings = digits.cast("array<string>")
    return F.concat_ws(
        "",
        F.zip_with(
            separators, digit_strings, lambda sep, digit: F.concat_ws("", sep, digit)
        ),
    )


def _add_boundary_guards(pattern: str, separators: str, suffix: str = "") -> str:
    """Stop ``pattern`` from matching within a word or a longer number joined by ``separators``."""
    lookbehind = f"(?<![0-9][{separators}])"
    lookahead = f"(?![0-9A-Za-z]|[{separators}][0-9])"
    return f"{lookbehind}(?:{pattern})" + (
        f"(?:(?={suffix})|{lookahead})" if suffix else lookahead
    )


def _luhn_remainder(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return F.when((index % 2 == 1) & (digit < 9), digit * 2 % 9).otherwise(digit)

    terms = F.transform(F.reverse(digits), apply_weight)
    return (
        F.aggregate(terms, F.lit(0).cast("bigint"), lambda total, term: total + term)
        % 10
    )


def _parse_card(value: Column) -> Column:
    digits = _extract_digits(value)
    return _decimal_number(
        F.slice(digits, 2, F.size(digits) - 2), _luhn_remainder(digits) == 0
    )


def _format_card(value: Column, digits: Column) -> Column:
    payload = F.concat(F.slice(_extract_digits(value), 1, 1), digits)
    check_digit = F.pmod(
        -_luhn_remainder(F.array_append(payload, F.lit(0).cast("bigint"))), 10
    )
    return _replace_digits(value, F.array_append(payload, check_digit))


def split_card_match(match: Column) -> Column:
    """Split a run of more than four 4-digit groups into parts; return other matches as one part.

    Any four consecutive groups in the run may be a card number. If valid candidates overlap, prefer
    the first that starts with a major network's leading digit, and otherwise the first.
    """

    def split_run(groups: Column) -> Column:
        def get_card_at(index: Column) -> Column:
            return F.concat(*(F.get(groups, index + n) for n in range(4)))

        def classify_candidate(group: Column, index: Column) -> Column:
            passes_luhn = _luhn_remainder(_extract_digits(get_card_at(index))) == 0
            network_label = F.when(group.rlike("^[3-6]"), "M").otherwise("v")
            return F.when(passes_luhn, network_label).otherwise(".")

        def build_parts(marker: Column, index: Column) -> Column:
            card_parts = F.array(
                get_card_at(index).substr(1, 19), get_card_at(index).substr(20, 1)
            )
            return F.when(marker == "C", card_parts).otherwise(
                F.array(F.when(marker != "-", groups[index]))
            )

        labels = F.array_join(F.transform(groups, classify_candidate), "")
        markers = F.split(F.regexp_replace(labels, "M...|v[^M]{3}", "C---"), "")
        return F.flatten(F.transform(markers, build_parts))

    groups = F.regexp_extract_all(match, F.lit(r"\d{4}.?"), 0)
    is_long_run = match.rlike(r"\A\d{4}(?:[ -]\d{4}){4,}+\z")
    return F.when(is_long_run, let(groups, split_run)).otherwise(F.array(match))


# The length of a country calling code is determined by its leading digits.
_COUNTRY_CODE = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
# Calling codes of countries with a standard national number length, keyed by that length.
_NATIONAL_DIGITS = {
    8: "45|47|65|852",
    9: "27|31|33|34|40|41|48|56|61|351|380|420|421",
    10: "1|7|30|44|52|57|58|90|91|98",
}
_NEXT_DIGIT = r"(?:[ ().-]{0,2}\d)"
_FIXED_LENGTH_PHONE_PATTERN = "|".join(
    rf"(?:{codes})(?: ?\(\d\))?+{_NEXT_DIGIT}{{{n_digits}}}"
    for n_digits, codes in _NATIONAL_DIGITS.items()
)


def _parse_phone(value: Column) -> Column:
    digits = _extract_digits(value)
    country_code = F.regexp_extract(value, rf"^\+({_COUNTRY_CODE}|\d)", 1)
    n_digits = F.least(F.lit(10), F.size(digits) - F.length(country_code))
    return _decimal_number(F.slice(digits, -n_digits, n_digits))


def _format_phone(value: Column, digits: Column) -> Column:
    old_digits = _extract_digits(value)
    return _replace_digits(
        value,
        F.concat(F.slice(old_digits, 1, F.size(old_digits) - F.size(digits)), digits),
    )


def _parse_social_security(value: Column) -> Column:
    area, group, serial = (_split_digit_groups(value)[index] for index in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return _number(digits, F.lit([898, 99, 9999]), is_valid)


def _format_social_security(_: Column, digits: Column) -> Column:
    area = digits[0] + 1 + (digits[0] >= 665).cast("int")
    return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


def _parse_ip(value: Column) -> Column:
    return _number(
        _split_digit_groups(value),
        F.lit([256] * 4),
        F.array_max(_split_digit_groups(value)) < 256,
    )


def _format_ip(_: Column, digits: Column) -> Column:
    return F.array_join(digits.cast("array<string>"), ".")


def _parse_date(value: Column) -> Column:
    def to_mixed_radix(day_number: Column, radices: Column) -> Column:
        day_of_era = F.pmod(day_number, radices[0] * radices[1])
        digits = F.array(F.floor(day_of_era / radices[1]), day_of_era % radices[1])
        era = F.floor(day_number / (radices[0] * radices[1]))
        return _number(digits, radices, era.between(*pii_dates.ERAS))

    def encode_date(date: Column) -> Column:
        return let(
            pii_dates.to_day_number(date),
            lambda n: to_mixed_radix(n, pii_dates.get_radices(date)),
        )

    return let(pii_dates.parse(value), encode_date)


def _format_date(value: Column, digits: Column) -> Column:
    def build_replacement_date(date: Column) -> Column:
        radices = pii_dates.get_radices(date)
        era = F.floor(pii_dates.to_day_number(date) / (radices[0] * radices[1]))
        day_number = ((era * radices[0] + digits[0]) * radices[1] + digits[1]).cast(
            "int"
        )
        return let(day_number, lambda n: pii_dates.from_day_number(n, like=date))

    return let(
        let(pii_dates.parse(value), build_replacement_date),
        lambda date: pii_dates.format_like(value, date),
    )


# Each character of an email's local part is replaced by one from the same alphabet; punctuation is
# preserved. Lower- and upper-case alphabets are aligned, so local parts that differ only in case
# get pseudonyms that differ only in case.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
    "ẞÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞŸ",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
    "АБВГДЕЁЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
)
# For any other character, the alphabet is its Unicode category within its page of code points.
_UNICODE_CATEGORIES = (r"\p{Ll}", r"\p{Lu}", r"\p{Lo}", r"\p{Nd}")
_UNICODE_PAGE_SIZE = 128
# Thai, Lao, kana and Han are written without spaces, so a switch to or from them ends a name.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u3000-\u30FF\u3400-\u9FFF\x{20000}-\x{3FFFF}"
_UNSPACED_LETTER = rf"[{_UNSPACED_SCRIPT_RANGES}&&[\p{{L}}\p{{M}}]]"
_LETTER = rf"[a-zA-Z0-9[\p{{L}}\p{{M}}\p{{Nd}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]"
_LOCAL_PART_PATTERN = (
    f"(?<![{_LETTER}._%+-])[{_LETTER}._%+-]++"
    f"|(?={_UNSPACED_LETTER})(?<!(?<![0-9A-Za-z]){_UNSPACED_LETTER}){_UNSPACED_LETTER}++"
)
_DOMAIN_LABEL_PATTERN = f"(?>[{_LETTER}-]++|{_UNSPACED_LETTER}++)"


def _extract_local_part_chars(value: Column) -> Column:
    return F.regexp_extract_all(F.substring_index(value, "@", 1), F.lit("."), 0)


def _get_alphabet(char: Column) -> Column:
    matching_alphabets = (
        F.when(F.lit(alphabet).contains(char), alphabet) for alphabet in _ALPHABETS
    )
    page_start = F.ascii(char) - F.ascii(char) % _UNICODE_PAGE_SIZE
    hex_codes = F.transform(
        F.sequence(page_start, page_start + _UNICODE_PAGE_SIZE - 1),
        lambda n: F.lpad(F.hex(n), 8, "0"),
    )
    page_chars = F.decode(F.unhex(F.array_join(hex_codes, "")), "UTF-32")
    reserved_chars = "".join(_ALPHABETS)
    exclude_pattern = F.coalesce(
        *(
            F.when(char.rlike(category), f"[^{category}]|[{reserved_chars}]")
            for category in _UNICODE_CATEGORIES
        )
    )
    return F.coalesce(
        *matching_alphabets,
        F.when(page_start > 0, F.regexp_replace(page_chars, exclude_pattern, "")),
        char,
    )


def _parse_email(value: Column) -> Column:
    def encode_char(char: Column) -> Column:
        return let(
            _get_alphabet(char),
            lambda alphabet: F.struct(F.instr(alphabet, char) - 1, F.length(alphabet)),
        )

    return let(
        F.transform(_extract_local_part_chars(value), encode_char),
        lambda pairs: _number(pairs["col1"], pairs["col2"]),
    )


def _format_email(value: Column, digits: Column) -> Column:
    def decode_char(old_char: Column, digit: Column) -> Column:
        return F.substring(_get_alphabet(old_char), digit.cast("int") + 1, 1)

    local_part = F.array_join(
        F.zip_with(_extract_local_part_chars(value), digits, decode_char), ""
    )
    return F.concat_ws("@", local_part, F.substring_index(value, "@", -1))


# The local part, in any script, is permuted. The domain is preserved and must contain a letter.
EMAIL = PiiFormat(
    "email",
    rf"(?:{_LOCAL_PART_PATTERN})@(?=[0-9.-]*+\p{{L}}){_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})++",
    _parse_email,
    _format_email,
)
# Four 4-digit groups, plus any following groups that do not start a value in another format.
_GROUPED_CARD_PATTERN = (
    r"\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{4}(?![\w@%+]|[./]\w|-(?!\d{4}\b)\w| \d{6}))*+"
)
# 13 to 19 digits that pass the Luhn check. The first digit identifies the network and is preserved.
CARD = PiiFormat(
    "card",
    _add_boundary_guards(
        rf"\d{{13,19}}|{_GROUPED_CARD_PATTERN}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}", "."
    ),
    _parse_card,
    _format_card,
)
# North American numbers with separators, and international numbers of 8 to 15 digits after a "+".
# At most the last ten digits are permuted, so a number gets the same pseudonym with or without its
# country code.
PHONE = PiiFormat(
    "phone",
    _add_boundary_guards(
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        rf"|\+(?:{_FIXED_LENGTH_PHONE_PATTERN}|[1-9]{_NEXT_DIGIT}{{7,14}})",
        ".-",
    ),
    _parse_phone,
    _format_phone,
)
# US Social Security numbers whose area, group and serial are within the issuable ranges.
SOCIAL_SECURITY = PiiFormat(
    "social_security",
    _add_boundary_guards(r"\d{3}-\d{2}-\d{4}", "-"),
    _parse_social_security,
    _format_social_security,
)
IP_ADDRESS = PiiFormat(
    "ip_address",
    _add_boundary_guards(r"\d{1,3}(?:\.\d{1,3}){3}", "."),
    _parse_ip,
    _format_ip,
)
# Numeric dates with the year first or last, and dates with an English month name, such as
# "5th of March 1987" and "Mar 5, 1987". A time may follow.
DATE = PiiFormat(
    "date",
    _add_boundary_guards(pii_dates.PATTERN, ".", r"T\d"),
    _parse_date,
    _format_date,
)

FORMATS = (EMAIL, CARD, PHONE, SOCIAL_SECURITY, IP_ADDRESS, DATE)

"""Parsers for numbers, dates and labels in string columns. Invalid input yields null.

Spark's casts are too permissive (they accept '7d', 'NaN', '2024-1' and time zones), so each value
is validated against a regex first.
"""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    lit,
    regexp_replace,
    reverse,
    rlike,
    split,
    translate,
    trim,
    when,
)

from wattmix.functions.arithmetic import is_finite

_NUMBER_PATTERN = r" *[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *"
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = _YEAR_PATTERN + r"-\d\d-\d\d"


def _matches_fully(text: str, pattern: str) -> Column:
    return rlike(text, lit(rf"\A{pattern}\z"))


def _cast_if_matches(text: str, pattern: str, data_type: str) -> Column:
    return when(_matches_fully(text, pattern), col(text).try_cast(data_type))


def _parse_finite_number(text: str, pattern: str) -> Column:
    value = as_double(text)
    return when(_matches_fully(text, pattern) & is_finite(value), expr(value))


def as_double(column: str) -> str:
    """Return SQL for a lenient cast to double. Adding zero normalizes -0.0 to 0.0."""
    return f"try_cast({column} AS DOUBLE) + 0D"


def is_number_text(text: str) -> Column:
    """Return whether text is digits with an optional sign, decimal point, exponent and padding."""
    return _matches_fully(text, _NUMBER_PATTERN)


def parse_number(text: str) -> Column:
    """Parse a finite number in the format accepted by ``is_number_text``."""
    return _parse_finite_number(text, _NUMBER_PATTERN)


def parse_json_number(text: str) -> Column:
    """Parse a finite number in JSON syntax."""
    return _parse_finite_number(text, _JSON_NUMBER_PATTERN)


def parse_integer(text: str) -> Column:
    """Parse an integer with an optional sign."""
    return _cast_if_matches(text, r"[+-]?\d+", "bigint")


def parse_decimal_comma(text: str) -> Column:
    """Parse an unsigned number with an optional decimal comma."""
    return when(
        _matches_fully(text, r"\d+(?:,\d+)?"), translate(text, ",", ".").cast("double")
    )


def parse_iso_date(text: str) -> Column:
    """Parse a valid date in strict YYYY-MM-DD format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_day_first_date(text: str) -> Column:
    """Parse a valid date in strict DD/MM/YYYY format."""
    iso_date = array_join(reverse(split(text, "/")), "-")
    return when(
        _matches_fully(text, r"\d\d/\d\d/" + _YEAR_PATTERN), iso_date.try_cast("date")
    )


def parse_instant(text: str) -> Column:
    """Parse a local timestamp in YYYY-MM-DD HH:MM:SS format, separated by 'T' or a space."""
    return _cast_if_matches(
        text, _DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d", "timestamp_ntz"
    )


def normalize_label(label: str) -> Column:
    """Trim and lowercase a label, and strip both precomposed and combining accents."""
    # Spark lacks Unicode decomposition, so map letters of alphabetic scripts to their base letter.
    letters = filter(str.isalpha, map(chr, range(0x2200)))
    base_letters = {
        letter: unicodedata.normalize("NFD", letter.lower())[0] for letter in letters
    }
    replacements = {
        letter: base for letter, base in base_letters.items() if letter != base
    }
    normalized = translate(
        trim(label), "".join(replacements), "".join(replacements.values())
    )
    return regexp_replace(normalized, r"\p{M}", "")

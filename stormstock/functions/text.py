"""Strict parsing of string columns: whitespace, numbers and county codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, nullif, regexp_extract, substring, when

# Unicode whitespace and the separators U+001C to U+001F. U+3000 is the highest such code point.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?"


def strip_to_null(text: Column) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return nullif(btrim(text, lit(_WHITESPACE)), lit(""))


def _extract_full_match(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it fully matches the pattern, otherwise an empty string.

    Spark's casts alone are too permissive: they accept ``5d``, ``NaN`` and ``0x1p3`` as doubles.
    """
    return regexp_extract(text, rf"(?U)\A\s*+({pattern})\s*+\z", 1)


def whole_number(text: Column) -> Column:
    """Parse a signed 32-bit integer from ASCII digits, returning null if invalid."""
    return _extract_full_match(text, _INTEGER_PATTERN).try_cast("int")


def finite_number(text: Column) -> Column:
    """Parse a finite double from ASCII decimal notation, returning null if invalid."""
    number = _extract_full_match(text, _DECIMAL_PATTERN).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def is_county_code(text: Column) -> Column:
    """Check whether the text is exactly five ASCII digits."""
    return text.rlike(r"\A[0-9]{5}\z")


def county_of_same_code(code: Column) -> Column:
    """Extract the county FIPS code from a SAME broadcast code.

    Returns null unless the code is five digits, optionally prefixed with one zero.
    """
    return when(code.rlike(r"\A0?[0-9]{5}\z"), substring(code, -5, 5))

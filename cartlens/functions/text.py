"""Trim raw strings and parse timestamps and numbers from them."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    lit,
    nullif,
    regexp_extract,
    replace,
    url_decode,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_TIME = rf"{_DATE}(?:[T ]{_CLOCK})?"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def empty_to_null(text: Column) -> Column:
    """Convert empty strings, which represent missing values in flat files, to null."""
    return nullif(text, lit(""))


def strip(text: Column) -> Column:
    """Trim whitespace. Empty strings become null; whitespace-only strings become empty."""
    return btrim(empty_to_null(text), lit(WHITE_SPACE))


def unescape_uri(text: Column) -> Column:
    """Percent-decode a file URI component, preserving plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _match_or_null(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it fully matches ``pattern``, else null.

    Spark's casts accept formats that are invalid in the export (``2024``, ``12:30``, ``1d``, time
    zone suffixes), so the format is checked first and the cast only validates the value.
    """
    padding = r"\p{IsWhite_Space}*+"
    return nullif(
        regexp_extract(text, rf"\A{padding}({pattern}){padding}\z", 1), lit("")
    )


def parse_time(text: Column) -> Column:
    """Parse an ISO date or naive datetime as ``timestamp_ntz``; null if parsing fails."""
    return _match_or_null(text, _TIME).try_cast("timestamp_ntz")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal or scientific number as ``double``; null for ``NaN``, ``$5``, etc."""
    number = _match_or_null(text, _NUMBER).try_cast("double")
    return when(F.abs(number) < math.inf, number)

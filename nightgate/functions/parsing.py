"""Strict parsers for feed values.

Spark's casts are too permissive for validation: they accept `2026` as a date and `1d` as a number.
Each parser first validates the expected format, ignoring leading and trailing spaces, and returns null
for invalid input. None of them fails a job or depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract, regexp_replace, when
from pyspark.sql.types import DataType

from nightgate.schemas import BIGINT, DATE, MONEY, TIME

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_PLAIN_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER_PATTERN = rf"{_PLAIN_NUMBER_PATTERN}(?:[eE][+-]?\d++)?"


def _anchor_pattern(pattern: str) -> str:
    return rf"\A *+{pattern} *+\z"


def is_number(text: Column) -> Column:
    """Return whether `text` is numeric: digits with an optional sign, decimal point and exponent."""
    return text.rlike(_anchor_pattern(_NUMBER_PATTERN))


def parse_number(text: Column) -> Column:
    """Parse a number of any magnitude as a double."""
    return when(is_number(text), text.try_cast("double"))


def read_money(text: Column) -> Column:
    """Parse an amount to the nearest cent, rounding half away from zero. Return null on overflow."""
    money_type = MONEY.simpleString()
    amount = text.try_cast(money_type)
    # A large exponent can expand to a billion digits, so check the magnitude as a double first.
    magnitude = F.abs(parse_number(text))
    return (
        when(text.rlike(_anchor_pattern(_PLAIN_NUMBER_PATTERN)), amount)
        .when(magnitude < 1e-3, lit(0).cast(money_type))
        .when(magnitude < 1e17, amount)
    )


def read_bigint(text: Column) -> Column:
    """Parse a signed 64-bit integer."""
    return when(text.rlike(_anchor_pattern(r"[+-]?\d++")), text.try_cast("bigint"))


def read_date(text: Column) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return when(text.rlike(_anchor_pattern(_DATE_PATTERN)), text.try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """Parse a valid calendar date in YYYYMMDD format, as used in file names."""
    return read_date(regexp_replace(text, r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3"))


def read_time(text: Column) -> Column:
    """Parse a `timestamp_ntz`, dropping any trailing `Z` or UTC offset without converting the time."""
    return regexp_extract(
        text,
        _anchor_pattern(f"({_DATE_PATTERN}[T ]{_TIME_PATTERN}){_TIMEZONE_PATTERN}?"),
        1,
    ).try_cast("timestamp_ntz")


_PARSERS = {DATE: read_date, TIME: read_time, MONEY: read_money, BIGINT: read_bigint}


def read_as(text: Column, kind: DataType) -> Column:
    """Parse `text` as the data type `kind`: DATE, TIME, MONEY or BIGINT."""
    return _PARSERS[kind](text)

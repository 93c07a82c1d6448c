"""Parsers for dirty text fields. Malformed input yields null regardless of session config."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Strict yyyy-MM-dd HH:mm:ss. Year 0000 is rejected because it is not a valid calendar year.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_YEAR_PREFIX_PATTERN = r"\A[\p{Cntrl} ]*(?!0000)\d{4}(?!\d)"
_OUTER_WHITESPACE_PATTERN = r"\A[\s\p{Z}]++|[\s\p{Z}]++\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN)\z"
_CSV_FIELD_PATTERN = r',((?:"[^"]*+")++(?=,|\z)|[^,]*)'


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def parse_date(text: Column) -> Column:
    """Parse a year, year-month or year-month-day string as a date, ignoring any trailing time."""
    text = F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")
    return F.when(text.rlike(_YEAR_PREFIX_PATTERN), text.try_cast("date"))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def is_int32(text: Column) -> Column:
    """Check whether the text is an optionally signed integer that fits in 32 bits."""
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("int").isNotNull()


def is_decimal(text: Column) -> Column:
    """Check whether the text is a decimal number with optional sign and exponent, or ``NaN``."""
    return text.rlike(_DECIMAL_PATTERN)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line, keeping quotes. Unlike ``from_csv``, this preserves the field count."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing double quotes from a CSV field."""
    return F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")

"""Lenient parsing of the text fields of raw review exports.

Every raw field arrives as text. These expressions decide, value by value,
whether a field is missing and whether it holds a number, so that the result
never depends on which other rows share a file or a chunk.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that pandas' CSV reader treats as missing by default; a raw
# field equal to one of them (case-sensitive, untrimmed) counts as absent.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Optional sign, digits, optional fraction, optional exponent, with
# surrounding white space allowed.
DECIMAL_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\s*$"

# Unix seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range in
# which a time can be written with a four-digit year.
MIN_UNIX_SECONDS = -62135596800
MAX_UNIX_SECONDS = 253402300799

# Bounds inside which a double's integer part fits a BIGINT.
_LONG_BOUND = 9.2e18

# How a message writes its time: ISO-8601 with a numeric UTC offset.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssxxx"
# What a message time may look like when it is read back.
ISO_OFFSET_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def is_missing(col: Column, na_tokens=NA_TOKENS) -> Column:
    """True when the raw value is null or one of the NA tokens (never null)."""
    return col.isNull() | F.coalesce(col.isin(list(na_tokens)), F.lit(False))


def as_double(col: Column) -> Column:
    """The value as a finite double, or null when it is not a decimal number."""
    stripped = F.regexp_replace(col, r"^\s+|\s+$", "")
    d = F.when(col.rlike(DECIMAL_PATTERN), stripped.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def is_numeric(col: Column) -> Column:
    """True when the value is a finite decimal number (never null)."""
    return F.coalesce(as_double(col).isNotNull(), F.lit(False))


def integer_part(d: Column) -> Column:
    """Integer part (towards zero) of a double as BIGINT; null when out of range."""
    return F.when(
        F.abs(d) < F.lit(_LONG_BOUND),
        F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d)).cast("bigint"),
    )


def whole_number(col: Column) -> Column:
    """Integer part (towards zero) of decimal text as BIGINT, exact to the last digit.

    Null for other text, and for numbers beyond the BIGINT range.
    """
    stripped = F.regexp_replace(col, r"^\s+|\s+$", "")
    digits = F.regexp_extract(stripped, r"^([+-]?[0-9]+)(\.[0-9]*)?$", 1)
    scaled = F.when(stripped.rlike(DECIMAL_PATTERN), stripped.try_cast("decimal(38,18)"))
    return F.when(digits != "", digits.try_cast("bigint")).otherwise(scaled.try_cast("bigint"))


def format_message_time(ts: Column) -> Column:
    """A timestamp written as 'YYYY-MM-DDTHH:MM:SS+00:00' (session zone UTC)."""
    return F.date_format(ts, MESSAGE_TIME_FORMAT)


def json_object_text(value: Column) -> Column:
    """The bytes as text when they are exactly one JSON object, else null.

    JSON functions stop reading at the end of the first value, so other text
    after it would go unnoticed. Wrapped in an array, such text adds an element
    or breaks the syntax unless it starts with a bracket; wrapped in an object,
    it adds a key or breaks the syntax unless it starts with a brace.
    """
    text = value.cast("string")
    items = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    keys = F.json_object_keys(F.concat(F.lit('{"message":'), text, F.lit("}")))
    return F.when(text.rlike(r"^\s*\{") & (items == 1) & (F.size(keys) == 1), text)


def parse_message_time(text: Column) -> Column:
    """ISO-8601 text with an offset as a timestamp; any other text gives null."""
    return F.try_to_timestamp(text, F.lit(ISO_OFFSET_PARSE_FORMAT))


def timestamp_literal(value) -> Column:
    """A timestamp literal from a datetime (naive means UTC) or ISO text."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        value = value.astimezone(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
        return F.to_timestamp(F.lit(value))
    if isinstance(value, Column):
        return value
    return F.to_timestamp(F.lit(str(value)))

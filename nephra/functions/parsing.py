"""Strict parsers for string columns. Each returns null for invalid input, regardless of ANSI mode.

A plain cast is too permissive for measurements: it accepts ``' 5 '``, ``'5d'`` and ``'NaN'`` as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when

_NUMBER_PATTERN = r"\A[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?+[0-9]++)?\z"
_IDENTIFIER_PATTERN = r"\A[0-9]{1,18}\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_SECONDS_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_ISO_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?\z"
)


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal number with an optional sign and exponent and no surrounding characters."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_identifier(text: Column) -> Column:
    """Parse an identifier of 1 to 18 ASCII digits as a bigint."""
    return when(text.rlike(_IDENTIFIER_PATTERN), text.try_cast("bigint"))


def parse_time_to_the_second(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return when(text.rlike(_TIMESTAMP_SECONDS_PATTERN), text.try_cast("timestamp_ntz"))


def parse_iso_time(text: Column) -> Column:
    """Parse a valid ISO date with an optional time of day and no time zone."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_or_fail(text: Column, sql_type: str, source: str) -> Column:
    """Parse text as ``sql_type``, preserving nulls. Invalid input fails the job with an error naming ``source``."""
    if sql_type == "string":
        return text
    parser = {"double": parse_number, "timestamp_ntz": parse_iso_time}.get(sql_type)
    value = parser(text) if parser else text.try_cast(sql_type)
    error_message = concat(lit(f"unreadable {sql_type} in {source}: "), text)
    return when(text.isNotNull(), coalesce(value, raise_error(error_message)))

"""Conversions from raw strings and doubles to warehouse types.

Spark's casts are too permissive (they accept "2024-3", "2F", "1\\t"), so each conversion validates the exact
format first. Invalid input returns null, regardless of the session's ANSI mode or time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_NUMBER_PATTERN = r"\A\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATETIME_PATTERN = r"\A.{10} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?\z"
_DATE_LENGTH = len("yyyy-MM-dd")
_TIME_LENGTH = len("HH:mm:ss")


def to_identifier(text: Column) -> Column:
    """Parse ASCII digits as a 64-bit integer, allowing an optional sign and surrounding spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_number(text: Column) -> Column:
    """Parse a numeric string as a double."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def to_count(number: Column) -> Column:
    """Cast to a 32-bit integer, truncating toward zero. Return null for non-finite or out-of-range values."""
    return number.try_cast("int")


def to_date(text: Column) -> Column:
    """Parse a string that exactly matches yyyy-MM-dd as a date."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_date_prefix(text: Column) -> Column:
    """Parse a leading yyyy-MM-dd date, ignoring the rest of the string."""
    return to_date(F.substring(text, 1, _DATE_LENGTH))


def normalize_iso_datetime(iso_datetime: Column) -> Column:
    """An ISO moment without its markers: `2024-03-10T02:30:00Z` becomes `2024-03-10 02:30:00`."""
    return F.replace(F.replace(iso_datetime, F.lit("T"), F.lit(" ")), F.lit("Z"))


def extract_date(datetime_str: Column) -> Column:
    """Parse the date before the first space in a normalized datetime string."""
    return to_date(F.substring_index(datetime_str, " ", 1))


def extract_time(datetime_str: Column, date: Column) -> Column:
    """Extract HH:mm:ss from a normalized datetime string if `date` is not null. Date-only strings return midnight.

    Uses a substring because a timestamp cast would apply the session time zone and shift times in DST gaps.
    """
    time = F.when(F.length(datetime_str) == _DATE_LENGTH, "00:00:00").when(
        datetime_str.rlike(_DATETIME_PATTERN),
        F.substring(datetime_str, _DATE_LENGTH + 2, _TIME_LENGTH),
    )
    return F.when(date.isNotNull(), time)

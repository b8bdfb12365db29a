"""Strict parsers for string values in logger and form files. Invalid values become null.

Spark's casts are too permissive for logger data: the truncated `2018-09-28T05:` would parse as 05:00. Each parser
therefore validates the format first and relies on the cast only for calendar and range checks.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"^ *{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:Z\z|(?:\.\d{{1,6}})?(?:Z|[+-]\d\d:\d\d)? *\z)"
_DECIMAL_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_ZONED_TIMESTAMP_PATTERN = r"^.{19}[.\d]*+[Z+-]"
_ID_PATTERN = r"^\d{1,18}\z"


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with at least second precision. Assume UTC if it has no time zone."""
    trimmed = F.trim(text)
    with_zone = F.when(
        text.endswith("Z") | trimmed.rlike(_ZONED_TIMESTAMP_PATTERN), text
    ).otherwise(F.concat(trimmed, F.lit("Z")))
    return F.when(text.rlike(_TIMESTAMP_PATTERN), with_zone.try_cast("timestamp_ltz"))


def parse_timestamp_with_formats(text: Column, patterns: Sequence[str]) -> Column:
    """Parse a timestamp using the first regex in `patterns` that succeeds. Fractional seconds and a zone may follow."""
    iso_template = "${year}-${month}-${day}T${hour}:${minute}:${second}"
    candidates = F.array(
        *(
            F.regexp_replace(text, f"^ *(?:{pattern})", iso_template)
            for pattern in patterns
        )
    )
    return F.get(
        F.array_compact(F.transform(candidates.cast("array<string>"), parse_instant)), 0
    )


def written_date(text: Column) -> Column:
    """Extract the date part of a valid timestamp string. If it has a UTC offset, this is the logger's local date."""
    return F.when(
        parse_instant(text).isNotNull(),
        F.substring(F.trim(text), 1, 10).try_cast("date"),
    )


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, with an optional exponent, as a double."""
    # Fast path: if a value starts with 1-9 and ends in a digit, the cast accepts only decimals, so most skip the regex.
    is_simple = (
        (text >= "1") & (text < ":") & F.substring(text, -1, 1).between("0", "9")
    )
    number = text.try_cast("double")
    return F.when(
        (F.abs(number) < float("inf")) & (is_simple | text.rlike(_DECIMAL_PATTERN)),
        number,
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict YYYY-MM-DD format."""
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_date_stamp(text: Column) -> Column:
    """Parse a YYYYMMDD date stamp from a file name, ignoring hyphens and underscores."""
    digits = F.translate(text, "-_", "")
    return parse_date(F.regexp_replace(digits, r"^(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3"))


def parse_id(text: Column) -> Column:
    """Parse a mission id consisting only of digits, at most 18."""
    return F.when(text.rlike(_ID_PATTERN), text.try_cast("long"))

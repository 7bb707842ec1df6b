"""Strict date parsing, and calendar arithmetic that is independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    substring_index,
    trunc,
    try_to_date,
    unix_seconds,
    when,
)

ISO_DATE = "yyyy-MM-dd"

# Date formats accepted by the warehouse load, in the order they are tried.
DATE_FORMATS = (ISO_DATE, "MM/dd/yyyy", "yyyyMMdd")

UNKNOWN_MONTH = "unknown"

_DATE_PART_PATTERNS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def parse_date(text: Column, date_format: str = ISO_DATE) -> Column:
    """Parse a date, or return null unless the entire text is a valid date in that exact format."""
    parts = re.findall(r"y+|M+|d+|.", date_format)
    # Casting parses ISO dates several times faster than a formatter does.
    date = (
        text.try_cast("date")
        if date_format == ISO_DATE
        else try_to_date(text, date_format)
    )
    if all(part in _DATE_PART_PATTERNS or part in "-/. _" for part in parts):
        pattern = "".join(
            _DATE_PART_PATTERNS.get(part) or re.escape(part) for part in parts
        )
        return when(text.rlike(rf"\A{pattern}\z"), date)
    return when(F.date_format(date, date_format) == text, date)


def parse_any_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first matching format, or return null if none matches."""
    return coalesce(*(parse_date(text, date_format) for date_format in formats))


def detect_date_format(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Return the format that `parse_any_date` would use to parse the text."""
    return coalesce(*(when(parse_date(text, fmt).isNotNull(), fmt) for fmt in formats))


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that is independent of the system and session time zones."""
    return lit(as_utc(dt).isoformat()).cast("timestamp")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_label(date: Column) -> Column:
    """Return the month partition value: ``yyyy-MM``, or ``unknown`` for a null date."""
    label = substring_index(date.cast("string"), "-", 2)
    return coalesce(label, lit(UNKNOWN_MONTH))

"""Parse the gold layer's CSV dialect and cast its fields to warehouse types.

Double-quoted fields may contain commas, line breaks and quotes escaped by doubling. Backslashes
are literal. An unquoted empty field is null, ``""`` is an empty string, and nothing is trimmed.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from tillhouse.functions.dates import DATE_FORMATS, parse_any_date
from tillhouse.functions.logic import any_of

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"(?i)\A(?:[+-]?(?:(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|inf|infinity)|nan)\z"


def is_well_quoted(record: Column) -> Column:
    """Check whether every quote opens a field, closes one or is escaped inside one."""
    return record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def split_record(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    is_plain = ~any_of(record.contains(char) for char in '"\r\n')
    return when(is_plain, split(record, ",")).when(is_well_quoted(record), fields)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. An unquoted empty field becomes null."""
    content = substring(field, 2, length(field) - 2)
    unescaped = replace(content, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def try_cast_strict(
    text: Column, data_type: str, date_formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Cast text to a warehouse type, or return null unless it is a strictly valid value."""
    if data_type == "string":
        return text
    if data_type == "date":
        return parse_any_date(text, date_formats)
    pattern = {"int": _INTEGER_PATTERN, "double": _NUMBER_PATTERN}[data_type]
    return when(text.rlike(pattern), text.try_cast(data_type))

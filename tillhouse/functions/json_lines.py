"""Parse a line of text as exactly one JSON object.

Spark's parser stops after the first value and unpacks arrays. To detect this, each line is wrapped
in a two-element array, followed by a sentinel. Trailing content then either causes a syntax error
or displaces the sentinel. The wrapper's field names are randomly generated in each process, so
input lines cannot spoof them.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    transform,
    when,
)

_WRAPPER_KEY = f"m{uuid.uuid4().hex[:15]}"
_LENIENT_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": f"{_WRAPPER_KEY}_doubtful",
}
_STRICT_OPTIONS = {**_LENIENT_OPTIONS, "allowNonNumericNumbers": "false"}


def is_blank(line: Column) -> Column:
    """Check whether the line has only spaces, tabs and an optional trailing carriage return."""
    # Nearly every line has an early comma, so this usually short-circuits before the regex.
    return ~line.contains(",") & line.rlike(r"\A[ \t]*\r?\z")


def _parse(wrapped: Column, data_type: str, options: dict[str, str]) -> Column:
    item_type = data_type.replace("struct<", f"struct<{_WRAPPER_KEY} string, ", 1)
    return from_json(
        wrapped,
        f"{_WRAPPER_KEY} array<{item_type}>, {_WRAPPER_KEY}_doubtful string",
        options,
    )


def _first_item(parsed: Column) -> Column:
    items = parsed[_WRAPPER_KEY]
    return when(get(items, 1)[_WRAPPER_KEY].isNotNull(), get(items, 0))


def parse_line(line: Column, data_type: str) -> Column:
    """Parse the line as a ``data_type`` struct or map. Unwrap it with `extract_complete_object`."""
    wrapped = concat(
        lit(f'{{"{_WRAPPER_KEY}":['), line, lit(f',{{"{_WRAPPER_KEY}":""}}]}}')
    )
    return _parse(wrapped, data_type, _STRICT_OPTIONS)


def read_leniently(wrapped: Column, data_type: str) -> Column:
    """Reparse a well-formed line, also accepting the strings "NaN" and "Infinity" as numbers."""
    return get(_parse(wrapped, data_type, _LENIENT_OPTIONS)[_WRAPPER_KEY], 0)


def extract_complete_object(
    parsed: Column, reparse: Callable[[Column], Column] | None = None
) -> Column:
    """Unwrap a `parse_line` result, or return null unless the line was one complete JSON object.

    A field with a type mismatch becomes null without affecting the others. If given, ``reparse``
    supplies the value for such lines from the wrapped text that `read_leniently` accepts.
    """
    # A syntax error inside a value can look like a type mismatch, so records flagged as corrupt
    # are parsed again to validate only their syntax.
    corrupt_record = parsed[f"{_WRAPPER_KEY}_doubtful"]
    syntax_check = _parse(
        corrupt_record, f"struct<{_WRAPPER_KEY}_absent string>", _STRICT_OPTIONS
    )[_WRAPPER_KEY]
    is_well_formed = get(syntax_check, 1)[_WRAPPER_KEY].isNotNull()
    fallback = reparse(corrupt_record) if reparse else _first_item(parsed)
    return when(corrupt_record.isNull(), _first_item(parsed)).when(
        is_well_formed, fallback
    )


def read_object(
    line: Column, data_type: str, reparse: Callable[[Column], Column]
) -> Column:
    """Parse and unwrap the line in a single-row generator, so Spark cannot inline or re-evaluate it."""
    parsed = array(parse_line(line, data_type))
    return explode(
        transform(parsed, lambda item: extract_complete_object(item, reparse))
    )

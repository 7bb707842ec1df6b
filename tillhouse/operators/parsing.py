"""Parse JSON lines and CSV records into columns, and serialise sales back to JSON."""

from collections.abc import Mapping, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    explode,
    get,
    get_json_object,
    struct,
    to_json,
    when,
)

from tillhouse.functions.csv_fields import split_record, unquote
from tillhouse.functions.json_lines import is_blank, read_leniently, read_object
from tillhouse.functions.logic import is_false_or_null
from tillhouse.functions.money import is_finite
from tillhouse.model import RAW_SCHEMA, RAW_TYPES, Table

_RAW_STRUCT = f"struct<{RAW_SCHEMA}>"

# Spark also parses these as infinity, but the raw format allows only Infinity and -Infinity.
_INFINITY_ALIASES = ("+INF", "-INF", "+Infinity")


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that Spark cannot inline it into downstream filters."""
    return explode(array(value))


@cache
def _parse_sale_struct() -> Column:
    parse_with_quoted_nan = partial(read_leniently, data_type=_RAW_STRUCT)
    return read_object(col("line_text"), _RAW_STRUCT, parse_with_quoted_nan)


@cache
def _raw_field(name: str) -> Column:
    value = col("sale")[name]
    if RAW_TYPES[name] == "double":
        raw_text = get_json_object("line_text", f"$.{name}")
        value = when(is_finite(value) | value.isNull(), value).when(
            ~raw_text.isin(*_INFINITY_ALIASES), value
        )
    return value.alias(name)


def parse_sales(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each non-blank ``line_text`` into the 14 typed raw fields, plus the ``keep`` columns.

    A field with the wrong type becomes null, and a line that is not a JSON object yields 14 nulls.
    Include ``is_object`` in ``keep`` to distinguish such a line from an object that has none of
    the expected fields.
    """
    return (
        lines.filter(~is_blank(col("line_text")))
        .withColumn("sale", _parse_sale_struct())
        .withColumn("is_object", col("sale").isNotNull())
        .select(*keep, *map(_raw_field, RAW_TYPES))
    )


def to_sale_json(overrides: Mapping[str, Column] | None = None) -> Column:
    """Serialise a sale as a raw point-of-sale JSON line, with optional field overrides."""
    fields = {name: col(name).cast(data_type) for name, data_type in RAW_TYPES.items()}
    fields.update(overrides or {})
    record = struct(*(value.alias(name) for name, value in fields.items()))
    return to_json(record, {"ignoreNullFields": "false"})


def split_records(
    records: DataFrame, table: Table, keep: Sequence[str] = ()
) -> DataFrame:
    """Split ``record_text`` into the table's columns as strings, plus the ``keep`` columns.

    Adds ``is_malformed``, which flags records with invalid quoting or the wrong number of fields.
    """
    fields = col("fields")
    return records.withColumn(
        "fields", evaluate_once(split_record(col("record_text")))
    ).select(
        *keep,
        *(
            unquote(get(fields, index)).alias(name)
            for index, name in enumerate(table.columns)
        ),
        is_false_or_null(array_size(fields) == len(table.columns)).alias(
            "is_malformed"
        ),
    )


def parse_gold_records(
    records: DataFrame, table: Table, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply `split_records` to one table's records in ``gold_records``, skipping header rows."""
    in_folder = col("object_key").startswith(f"gold/{table.gold_folder}/")
    return split_records(
        records.filter(in_folder & (col("record_no") != 1)), table, keep
    )

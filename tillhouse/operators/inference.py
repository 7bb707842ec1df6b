"""Schema inference for JSON Lines data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    create_map,
    explode_outer,
    lit,
    parse_json,
    regexp_replace,
    schema_of_variant,
    size,
    sort_array,
    transform_values,
    when,
)

from tillhouse.functions.json_lines import read_leniently, read_object

# Keyed by the first three letters of the type that Spark infers for a JSON value.
_TYPES_BY_PREFIX = {
    "BIG": "bigint",
    "DEC": "double",
    "DOU": "double",
    "BOO": "boolean",
    "OBJ": "struct",
    "ARR": "array",
    "STR": "string",
}
_JSON_STRING_PATTERN = r'(?:[^"\\]++|\\.)*+'


def _parse_top_level_values(wrapped: Column) -> Column:
    """Parse the top-level fields when variant parsing fails, e.g. on a duplicate nested key.

    Strings, objects and arrays are returned empty, which is enough to detect their type.
    """
    stripped_json = regexp_replace(
        wrapped, rf'("{_JSON_STRING_PATTERN}"\s*:)|("){_JSON_STRING_PATTERN}"', "$1$2$2"
    )

    def to_shallow_variant(_name: Column, json: Column) -> Column:
        empty_container = when(json.startswith("{"), "{}").when(
            json.startswith("["), "[]"
        )
        return parse_json(empty_container.when(json == "", '""').otherwise(json))

    return transform_values(
        read_leniently(stripped_json, "map<string, string>"), to_shallow_variant
    )


def detect_field_types(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each type (``kind``) observed per top-level JSON field in ``line_text``.

    The types are bigint, double, boolean, struct, array, string and null. ``n_fields`` is the size
    of the smallest object containing that field and type. An empty object produces a null
    ``column_name``. All lines are scanned, and each task emits one row per field and type.
    """
    fields = read_object(
        col("line_text"), "map<string, variant>", _parse_top_level_values
    )
    type_map = create_map(
        *(lit(part) for entry in _TYPES_BY_PREFIX.items() for part in entry)
    )
    return (
        lines.select(*by, fields.alias("fields"))
        .filter(col("fields").isNotNull())
        .withColumn("n_fields", size("fields"))
        .select(*by, "n_fields", explode_outer("fields").alias("column_name", "value"))
        .groupBy(
            *by, "column_name", schema_of_variant("value").substr(1, 3).alias("kind")
        )
        .agg(F.min("n_fields").alias("n_fields"))
        .withColumn("kind", type_map[col("kind")])
    )


def resolve_common_types(field_types: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Resolve the output of `detect_field_types` to one ``data_type`` per field, ignoring nulls.

    A mix of bigint and double widens to double. Fields with no common type fall back to string.
    """
    types = sort_array(collect_set("kind"))
    is_mixed_numeric = types == lit(["bigint", "double"])
    data_type = when(size(types) == 1, types[0]).when(is_mixed_numeric, "double")
    return field_types.groupBy(*by, "column_name").agg(
        data_type.otherwise("string").alias("data_type"),
        F.min("n_fields").alias("n_fields"),
    )


def infer_fields(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Infer the common type of each JSON field in ``line_text``, per ``by`` group."""
    return resolve_common_types(detect_field_types(lines, by), by)

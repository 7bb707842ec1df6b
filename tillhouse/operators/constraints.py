"""Validate CSV fields against the warehouse's type, length and primary key constraints."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    length,
    lit,
    when,
)

from tillhouse.functions.csv_fields import try_cast_strict
from tillhouse.functions.dates import DATE_FORMATS
from tillhouse.model import SALE_TYPES, MAX_LENGTHS, Table, quote_identifier
from tillhouse.operators.joins import union_all


def _constraint_rules(
    table: Table, get_typed_column: Callable[[str], Column]
) -> Iterator[tuple[str, str, Column]]:
    """Yield (rule, column name, condition) for each constraint on well-formed records."""
    for name in table.columns:
        raw_value = col(name)
        if name in MAX_LENGTHS:
            yield "too_long", name, length(raw_value) > MAX_LENGTHS[name]
        else:
            yield "bad_value", name, raw_value.isNotNull() & get_typed_column(
                name
            ).isNull()
    if table.key:
        yield "null_key", table.key, col(table.key).isNull()
        yield "duplicate_key", table.key, col(table.key).isNotNull()


@cache
def fault_counts(table: Table) -> tuple[Column, ...]:
    """Return aggregate expressions that count violations, aliased by rule, table and column.

    Covers every `count_violations` rule except duplicate_key. The input must also contain the
    cast values in a ``typed`` struct column.
    """
    is_malformed = col("is_malformed")
    conditions = {
        f"{rule} in {table.name}.{column}": condition & ~is_malformed
        for rule, column, condition in _constraint_rules(table, col("typed").getField)
        if rule != "duplicate_key"
    }
    conditions[f"malformed in {table.name}.*"] = is_malformed
    return tuple(
        count_if(condition).alias(label) for label, condition in conditions.items()
    )


def count_duplicate_keys(df: DataFrame, table: Table) -> int:
    """Count rows that repeat a non-null primary key, excluding each key's first occurrence."""
    return df.select(count(table.key) - count_distinct(table.key)).first()[0]


@cache
def _explode_violation_candidates(
    table: Table, date_formats: tuple[str, ...]
) -> Column:
    """Return a generator column that emits (rule, column_name, key) per rule a record matches.

    Every non-null primary key is emitted as a candidate duplicate. The expression is large, so
    it is cached.
    """

    def build_candidate(rule: str, column: str) -> Column:
        key = quote_identifier(column) if rule == "duplicate_key" else "''"
        return expr(
            f"struct('{rule}' AS rule, '{column}' AS column_name, {key} AS key)"
        )

    def cast_column(name: str) -> Column:
        return try_cast_strict(col(name), SALE_TYPES[name], date_formats)

    candidates = (
        when(condition, build_candidate(rule, column))
        for rule, column, condition in _constraint_rules(table, cast_column)
    )
    malformed = when(col("is_malformed"), array(build_candidate("malformed", "*")))
    return inline(malformed.otherwise(array(*candidates)))


def count_violations(
    records_by_table: Mapping[Table, DataFrame],
    by: Sequence[str] = (),
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Count violations as ``n_records``, grouped by ``by``, table_name, rule and column_name.

    Each DataFrame must contain its table's columns as strings, plus ``is_malformed``. The rules
    are malformed, bad_value, too_long, null_key and duplicate_key; malformed records are excluded
    from the other rules. All rules are checked in a single pass, and zero counts are omitted.
    """
    candidates = union_all(
        df.select(*by, _explode_violation_candidates(table, tuple(date_formats)))
        .filter(col("rule").isNotNull())
        .withColumn("table_name", lit(table.name))
        for table, df in records_by_table.items()
    )
    group_cols = [*by, "table_name", "rule", "column_name"]
    allowed_count = (col("rule") == "duplicate_key").cast("int")
    return (
        candidates.groupBy(*group_cols, "key")
        .count()
        .filter(col("count") > allowed_count)
        .groupBy(*group_cols)
        .agg(F.sum(col("count") - allowed_count).alias("n_records"))
    )

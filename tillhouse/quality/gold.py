"""Data quality checks for gold exports, stored as one row per CSV record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from tillhouse.functions.dates import DATE_FORMATS, detect_date_format, parse_any_date
from tillhouse.model import DIMENSIONS, FACT_SALES, STAR_TABLES, Table
from tillhouse.operators.constraints import count_violations
from tillhouse.operators.joins import union_all
from tillhouse.operators.parsing import parse_gold_records
from tillhouse.operators.ranking import number_rows
from tillhouse.operators.versions import compare_with_previous_version


def count_export_violations(records: DataFrame) -> DataFrame:
    """Count the records that violate each warehouse constraint, per export."""
    parsed = {
        table: parse_gold_records(records, table, keep=["exported_at"])
        for table in STAR_TABLES
    }
    return count_violations(parsed, by=["exported_at"])


def profile_date_formats(
    records: DataFrame, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Parse each distinct date string in the fact files once, reporting its format and value."""
    date_text = col("date_text")
    return (
        parse_gold_records(records, FACT_SALES)
        .filter(~col("is_malformed") & col("date").isNotNull())
        .groupBy(col("date").alias("date_text"))
        .agg(count("*").alias("n_records"))
        .select(
            date_text,
            detect_date_format(date_text, formats).alias("matched_format"),
            parse_any_date(date_text, formats).alias("parsed_date"),
            "n_records",
        )
    )


def count_export_changes(records: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged keys per dimension between consecutive exports.

    A load overwrites the dimension, so removed keys would be deleted from the warehouse.
    Malformed records and null keys are excluded. Duplicate keys use the attributes that sort first.
    """

    def extract_key_values(table: Table) -> DataFrame:
        parsed = parse_gold_records(records, table, keep=["exported_at"])
        return parsed.filter(~col("is_malformed") & col(table.key).isNotNull()).select(
            "exported_at",
            lit(table.name).alias("table_name"),
            col(table.key).alias("key"),
            array(*table.attributes).alias("value"),
        )

    exports = number_rows(records.select("exported_at").distinct(), ["exported_at"])
    old, new = col("old_value"), col("new_value")
    return (
        compare_with_previous_version(
            union_all(map(extract_key_values, DIMENSIONS)),
            exports,
            ["table_name", "key"],
            "value",
        )
        .groupBy("exported_at", "table_name")
        .agg(
            count_if(old.isNull()).alias("n_added"),
            count_if(new.isNull()).alias("n_removed"),
            count_if(old != new).alias("n_changed"),
            count_if(old == new).alias("n_kept"),
        )
    )

"""Cleaning rules that transform raw rows into silver rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    dayofmonth,
    lit,
    month,
    year,
)

from tillhouse.functions.dates import parse_date, utc_date
from tillhouse.functions.logic import all_of
from tillhouse.functions.money import line_total
from tillhouse.model import INGESTION_DAY_COLUMNS, REQUIRED_IDS, SALE_FIELDS, SALE_TYPES

POSITIVE_FIELDS = ("quantity_sold", "unit_price")


def has_ids(id_cols: Sequence[str] = REQUIRED_IDS) -> Column:
    """Check that all id columns are non-null. An empty string is a valid id."""
    return all_of(col(name).isNotNull() for name in id_cols)


def is_positive(*columns: str) -> Column:
    """Check that all given columns are greater than zero. NaN passes; null does not."""
    return all_of(col(name) > 0 for name in columns)


def deduplicate(raw_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on the ``within`` columns and all raw fields, adding an ``n_copies`` count.

    Nulls compare equal, as do NaNs. Partial aggregation collapses duplicates before the shuffle.
    """
    return raw_df.groupBy(*within, *SALE_FIELDS).agg(count("*").alias("n_copies"))


def row_count_metrics() -> list[Column]:
    """Return the rows_read and rows_kept aggregate expressions for the output of `deduplicate`."""
    return [
        coalesce(F.sum("n_copies"), lit(0)).alias("rows_read"),
        count_if(has_ids() & is_positive(*POSITIVE_FIELDS)).alias("rows_kept"),
    ]


def drop_null_ids(df: DataFrame, id_cols: Sequence[str] = REQUIRED_IDS) -> DataFrame:
    """Drop rows with a null in any of the id columns."""
    return df.filter(has_ids(id_cols))


def drop_non_positive(
    df: DataFrame, columns: Sequence[str] = POSITIVE_FIELDS
) -> DataFrame:
    """Keep only rows where all given columns are greater than zero."""
    return df.filter(is_positive(*columns))


def recompute_totals(df: DataFrame) -> DataFrame:
    """Overwrite the source total_amount with quantity times unit price."""
    return df.withColumn(
        "total_amount", line_total(col("quantity_sold"), col("unit_price"))
    )


def parse_dates(df: DataFrame) -> DataFrame:
    """Parse the date strictly as yyyy-MM-dd. Rows that fail to parse are kept with a null date."""
    return df.withColumn("date", parse_date(col("date")))


def apply_cleaning_rules(deduplicated_df: DataFrame) -> DataFrame:
    """Apply all cleaning rules that follow deduplication. Other columns pass through."""
    return parse_dates(
        recompute_totals(drop_non_positive(drop_null_ids(deduplicated_df)))
    )


def clean(raw_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the valid sales from typed raw rows, deduplicated per ``within`` group.

    Deduplication runs first, so two rows that differ only in the source total are both kept.
    """
    return apply_cleaning_rules(deduplicate(raw_df, within).drop("n_copies"))


def add_ingestion_columns(
    df: DataFrame, ingested_at: Column | None = None
) -> DataFrame:
    """Add ``ingested_at`` (default: now) and the silver partition columns for its UTC date."""
    ingestion_date = utc_date(col("ingested_at"))
    date_parts = (
        year(ingestion_date),
        month(ingestion_date),
        dayofmonth(ingestion_date),
    )
    timestamped_df = df.withColumn(
        "ingested_at", current_timestamp() if ingested_at is None else ingested_at
    )
    return timestamped_df.withColumns(
        dict(zip(INGESTION_DAY_COLUMNS, date_parts, strict=True))
    )


def cast_to_schema(df: DataFrame, types: Mapping[str, str] = SALE_TYPES) -> DataFrame:
    """Select and cast the columns in ``types``. Values that cannot be cast become null."""
    return df.select(
        *(
            col(name).try_cast(data_type).alias(name)
            for name, data_type in types.items()
        )
    )

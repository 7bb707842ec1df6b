"""Data quality checks for cleaned sales in the silver layer."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    length,
    lit,
    octet_length,
    struct,
    when,
)

from tillhouse.functions.dates import utc_date
from tillhouse.functions.logic import any_of
from tillhouse.functions.money import from_cents, sum_cents
from tillhouse.model import (
    DIMENSIONS,
    FACT_SALES,
    INGESTION_DAY_COLUMNS,
    MAX_LENGTHS,
    Table,
)
from tillhouse.operators.joins import join_null_safe, find_new_rows, union_all
from tillhouse.operators.ranking import with_quantiles
from tillhouse.operators.star import build_fact_table, filter_to_sales_period


def find_conflicting_attributes(silver: DataFrame) -> DataFrame:
    """Find the keys in each dimension that have conflicting attribute values."""

    def count_rows_per_variant(table: Table) -> DataFrame:
        counts = silver.groupBy(*table.columns).count()
        key = col(table.key).alias("key_value")
        return counts.select(lit(table.name).alias("table_name"), key, "count")

    return (
        union_all(map(count_rows_per_variant, DIMENSIONS))
        .groupBy("table_name", "key_value")
        .agg(
            count("*").alias("n_variants"),
            F.sum("count").alias("n_rows"),
            (F.max("count") / F.sum("count")).alias("top_share"),
        )
        .filter(col("n_variants") > 1)
    )


def reconcile(silver: DataFrame, facts: DataFrame) -> DataFrame:
    """Report the silver row count and revenue missing from the fact table, per ingestion day."""
    missing = find_new_rows(
        build_fact_table(silver), filter_to_sales_period(facts, silver)
    )
    missing_flags = missing.withColumn("is_missing", lit(True))
    is_missing = col("is_missing").isNotNull()
    missing_cents = sum_cents(when(is_missing, col("total_amount")))
    return (
        join_null_safe(silver, missing_flags, FACT_SALES.columns, "left")
        .groupBy(*INGESTION_DAY_COLUMNS)
        .agg(
            count("*").alias("n_rows"),
            count_if(~is_missing).alias("n_loaded"),
            count_if(is_missing).alias("n_missing"),
            from_cents(missing_cents).alias("missing_revenue"),
        )
    )


def compute_arrival_lags(silver: DataFrame) -> DataFrame:
    """Compute the exact median, p90, maximum and mean days from sale to ingestion, per store."""
    lag, n_rows = col("lag"), col("n_rows")
    histogram = silver.groupBy(
        "store_id", datediff(utc_date(col("ingested_at")), "date").alias("lag")
    ).agg(count("*").alias("n_rows"))
    quantiles = {"median_lag": Fraction(1, 2), "p90_lag": Fraction(9, 10)}
    return (
        with_quantiles(histogram, ["store_id"], "lag", quantiles)
        .groupBy("store_id")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(when(lag.isNull(), n_rows).otherwise(0)).alias("n_undated"),
            *(F.max(name).alias(name) for name in quantiles),
            F.max(lag).alias("max_lag"),
            (F.sum(lag * n_rows) / F.sum(when(lag.isNotNull(), n_rows))).alias(
                "mean_lag"
            ),
        )
    )


def count_length_violations(silver: DataFrame) -> DataFrame:
    """Count rows that exceed the warehouse's string length limits, per ingestion day and column.

    Cleaning does not check lengths, and a single oversized value in an export fails the whole load.
    """
    lengths = (
        struct(lit(name), lit(limit), length(name))
        for name, limit in MAX_LENGTHS.items()
    )
    # Prefilter on byte length: it is an upper bound on character length and needs no string scan.
    may_exceed_limit = any_of(
        octet_length(name) > limit for name, limit in MAX_LENGTHS.items()
    )
    return (
        silver.filter(may_exceed_limit)
        .select(
            *INGESTION_DAY_COLUMNS,
            inline(array(*lengths)).alias("column_name", "width", "length"),
        )
        .filter(col("length") > col("width"))
        .groupBy(*INGESTION_DAY_COLUMNS, "column_name", "width")
        .agg(count("*").alias("n_rows"), F.max("length").alias("max_length"))
    )

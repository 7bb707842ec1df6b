"""Merge silver into the warehouse while preserving existing history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, length, lit, when

from tillhouse.functions.logic import is_false_or_null
from tillhouse.model import DIM_CUSTOMER, FACT_SALES, Table, to_ddl
from tillhouse.operators.joins import find_new_rows
from tillhouse.operators.ranking import first_per_group
from tillhouse.operators.star import (
    build_dimension_history,
    build_fact_table,
    filter_to_sales_period,
)
from tillhouse.plans.load import LoadRefused
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


def merge_customers(existing: DataFrame, silver: DataFrame) -> DataFrame:
    """Return every customer in either input with its resolved name and merge ``action``.

    Uses the latest ingested name, with ties broken in ascending order. Nulls never overwrite a name.
    """
    incoming = col("incoming_name")
    candidates = silver.groupBy(
        "customer_id", col("customer_name").alias("incoming_name")
    ).agg(F.max("ingested_at").alias("last_seen_at"))
    latest = first_per_group(
        candidates, ["customer_id"], [incoming.isNull(), desc("last_seen_at"), incoming]
    )
    action = (
        when(is_false_or_null(col("is_known")), "inserted")
        .when(
            incoming.isNotNull() & ~incoming.eqNullSafe(col("customer_name")), "updated"
        )
        .otherwise("unchanged")
    )
    return (
        existing.withColumn("is_known", lit(True))
        .join(latest, "customer_id", "full")
        .select(
            "customer_id",
            coalesce(incoming, "customer_name").alias("customer_name"),
            action.alias("action"),
        )
    )


def _validate_column_lengths(df: DataFrame, table: Table, warehouse: Warehouse) -> None:
    """Raise `LoadRefused` if any value exceeds its column's maximum length."""
    max_lengths = warehouse.widths(table.name)
    count_exprs = (
        count_if(length(name) > limit).alias(name)
        for name, limit in max_lengths.items()
    )
    counts = df.select(*count_exprs).first().asDict() if max_lengths else {}
    if errors := [
        f"too_long in {table.name}.{name}: {n}" for name, n in counts.items() if n
    ]:
        raise LoadRefused("silver", errors)


def upsert_customers(silver: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the customer dimension and return the `merge_customers` result, including actions.

    A value exceeding its column length fails the whole merge. Any failure preserves existing rows.
    """
    merged = materialize(merge_customers(warehouse.read(DIM_CUSTOMER.name), silver))
    _validate_column_lengths(merged, DIM_CUSTOMER, warehouse)
    warehouse.replace({DIM_CUSTOMER.name: merged})
    return merged


def insert_new_sales(silver: DataFrame, warehouse: Warehouse) -> None:
    """Insert the distinct silver sales that are not already in the fact table.

    All nine columns are compared because unrelated sales can share a transaction ID. Each call
    compares against the current table contents, so reruns and restarts are idempotent.
    """
    _validate_column_lengths(silver, FACT_SALES, warehouse)
    warehouse.finish_append(FACT_SALES.name)
    existing = filter_to_sales_period(warehouse.read(FACT_SALES.name), silver)
    warehouse.append(FACT_SALES.name, find_new_rows(build_fact_table(silver), existing))


def write_dimension_history(
    silver: DataFrame, table: Table, warehouse: Warehouse
) -> DataFrame:
    """Write a dimension's SCD Type 2 history to ``<dimension>_history`` and return that table."""
    name = f"{table.name}_history"
    versions = build_dimension_history(silver, table)
    warehouse.create(name, to_ddl(dict(versions.dtypes)))
    warehouse.replace({name: versions})
    return warehouse.read(name)

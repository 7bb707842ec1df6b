"""Erase customers from silver and the warehouse, retaining their sales in anonymised form."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillhouse.model import DIM_CUSTOMER, FACT_SALES, WALK_IN_CUSTOMER
from tillhouse.operators.joins import union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.files import FileSystem
from tillhouse.sources.silver import Silver
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Warehouse table tracking the customer IDs whose erasure has started but not completed.
PENDING_ERASURES = "pending_erasures"


def find_inactive_customers(since: date, *sales: DataFrame) -> DataFrame:
    """Return the ``customer_id`` of each customer whose latest dated sale is before ``since``."""
    dates = union_all(df.select("customer_id", "date") for df in sales)
    last_sales = dates.groupBy("customer_id").agg(F.max("date").alias("date"))
    return last_sales.filter(col("date") < since).select("customer_id")


def anonymise(sales: DataFrame, ids: DataFrame) -> DataFrame:
    """Reassign sales matching the distinct ``ids`` to the walk-in account and null their names."""
    replacements = {"customer_id": WALK_IN_CUSTOMER, "customer_name": None}
    masked_columns = {
        name: when(col("is_erased"), replacement).otherwise(col(name))
        for name, replacement in replacements.items()
        if name in sales.columns
    }
    flagged = sales.join(ids.withColumn("is_erased", lit(True)), "customer_id", "left")
    return flagged.withColumns(masked_columns).select(*sales.columns)


def _erase_from_silver(silver: Silver, ids: DataFrame) -> None:
    silver.finish_rewrite()
    if partitions := silver.partitions_of(
        silver.read().join(ids, "customer_id", "left_semi")
    ):
        silver.rewrite(partitions, anonymise(silver.read(partitions), ids))


def _erase_from_warehouse(warehouse: Warehouse, ids: DataFrame) -> None:
    warehouse.finish_append(FACT_SALES.name)
    updated_tables = {
        FACT_SALES.name: anonymise(warehouse.read(FACT_SALES.name), ids),
        DIM_CUSTOMER.name: warehouse.read(DIM_CUSTOMER.name).join(
            ids, "customer_id", "left_anti"
        ),
    }
    for name, df in updated_tables.items():
        if not warehouse.read(name).join(ids, "customer_id", "left_semi").isEmpty():
            warehouse.replace({name: df})
        warehouse.forget_replaced_rows(name)


def erase_customers(customers: DataFrame, silver_path: str, database: str) -> list[str]:
    """Erase every ``customer_id`` in ``customers`` (of any size), except the walk-in account.

    Only affected silver partitions and warehouse tables are rewritten, and previous table versions
    are overwritten too. The IDs are persisted first, so the next call also completes any
    interrupted erasure. Raw and gold files are not modified.

    Returns the staging directories that crashed jobs left in the three tables. They may contain
    copies of rows, but must be removed by an operator because another job may still be using them.
    """
    spark = customers.sparkSession
    silver = Silver(spark, silver_path)
    warehouse = Warehouse(spark, database)
    warehouse.create_tables([FACT_SALES, DIM_CUSTOMER])
    warehouse.create(PENDING_ERASURES, "customer_id string")
    pending_ids = (
        warehouse.read(PENDING_ERASURES)
        .union(customers.select("customer_id"))
        .distinct()
    )
    warehouse.replace(
        {PENDING_ERASURES: pending_ids.filter(col("customer_id") != WALK_IN_CUSTOMER)}
    )

    ids = warehouse.read(PENDING_ERASURES)
    steps = [
        lambda: _erase_from_silver(silver, ids),
        lambda: _erase_from_warehouse(warehouse, ids),
    ]
    run_concurrently(spark, lambda step: step(), steps)
    warehouse.replace({PENDING_ERASURES: ids.limit(0)})
    warehouse.forget_replaced_rows(PENDING_ERASURES)

    table_paths = [
        silver.path,
        *map(warehouse.location, (FACT_SALES.name, DIM_CUSTOMER.name)),
    ]
    staging_paths = [
        path
        for root in table_paths
        for path in FileSystem(spark, root).work_folders(root)
    ]
    for path in staging_paths:
        log.warning(
            "%s was left by a stopped job and may still name erased customers", path
        )
    return staging_paths

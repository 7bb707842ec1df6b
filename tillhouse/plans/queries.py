"""Jobs that run directly on a dataset's tables, then read back and return what they wrote.

Output is written to a new directory under the session's checkpoint directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import DIM_PRODUCT, FACT_SALES, SALE_FIELDS
from tillhouse.operators.star import union_star_tables
from tillhouse.plans.generate import generate_batch, with_defects
from tillhouse.plans.layouts import MonthlyFacts
from tillhouse.plans.merge import write_dimension_history
from tillhouse.plans.publish import publish_history
from tillhouse.sources import files
from tillhouse.sources.gold import export_csv, read_star
from tillhouse.sources.raw import read_sales
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import create_scratch_warehouse


def csv_export(spark: SparkSession, dataset: str) -> DataFrame:
    """Export the fact table to gold as CSV and read it back."""
    gold_path = new_scratch_path(spark, "gold")
    export_csv(
        read_table(spark, dataset, "fact_sales"),
        files.join(gold_path, FACT_SALES.gold_folder),
    )
    return read_star(spark, gold_path, [FACT_SALES])[FACT_SALES.name]


def star_full_rebuild(spark: SparkSession, dataset: str) -> DataFrame:
    """Rebuild the gold star schema from all of silver, using the latest attributes per key."""
    gold_path = new_scratch_path(spark, "gold")
    publish_history(read_table(spark, dataset, "silver_sales"), gold_path)
    return union_star_tables(read_star(spark, gold_path))


def dim_product_history(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the SCD Type 2 history of product names and categories."""
    silver = read_table(spark, dataset, "silver_sales")
    return write_dimension_history(silver, DIM_PRODUCT, create_scratch_warehouse(spark))


def fact_partition_by_date(spark: SparkSession, dataset: str) -> DataFrame:
    """Partition the fact table by sale month and return a summary of each partition."""
    monthly = MonthlyFacts(spark, new_scratch_path(spark, "monthly-facts"))
    monthly.store(read_table(spark, dataset, "fact_sales"))
    return monthly.contents()


def synthetic_sales(
    spark: SparkSession,
    dataset: str,
    batch_time: datetime = datetime(2025, 10, 13, 6),
    n_stores: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Generate sales for the first ``n_stores`` stores, matching the fact table's row count."""
    stores = read_table(spark, dataset, "dim_store").orderBy("store_id").take(n_stores)
    n_rows = read_table(spark, dataset, "fact_sales").count()
    landing = new_scratch_path(spark, "landing")
    key = generate_batch(spark, landing, n_rows, stores, batch_time, seed)
    return read_sales(spark, landing, [key]).select(*SALE_FIELDS)


def inject_defects(spark: SparkSession, dataset: str) -> DataFrame:
    """Convert silver sales to raw JSON lines, sampling 5% of them for defect injection."""
    lines = with_defects(read_table(spark, dataset, "silver_sales"))
    return lines.select("transaction_id", "total_amount", "is_picked", "line_text")

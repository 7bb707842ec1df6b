"""Standalone queries that demonstrate each step from raw rows to the star schema on a dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.batch_names import batch_epoch, parse_batch_time, is_batch
from tillhouse.functions.dates import timestamp_literal
from tillhouse.model import DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE
from tillhouse.operators import cleaning, star
from tillhouse.operators.measures import count_rows_per_stage
from tillhouse.operators.parsing import parse_sales
from tillhouse.sources.tables import read_repartitioned, read_table


def _read_raw_sales(spark: SparkSession, dataset: str) -> DataFrame:
    """Read and parse the lines of all batches, returning object_key and the typed fields."""
    lines = read_repartitioned(spark, dataset, "raw_lines", "line_id")
    return parse_sales(lines.filter(is_batch(col("object_key"))), keep=["object_key"])


def filename_epoch(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each landed file with its filename timestamp in epoch seconds, or null if absent."""
    keys = read_table(spark, dataset, "raw_lines").select("object_key").distinct()
    return keys.withColumn("batch_epoch", batch_epoch(col("object_key")))


def dedup_rows(spark: SparkSession, dataset: str) -> DataFrame:
    """Deduplicate rows within each batch and count the occurrences of each."""
    return cleaning.deduplicate(_read_raw_sales(spark, dataset), within=["object_key"])


def drop_null_keys(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the raw rows in which all four IDs are non-null."""
    return cleaning.drop_null_ids(_read_raw_sales(spark, dataset))


def filter_positive(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the raw rows with a positive quantity and price."""
    return cleaning.drop_non_positive(_read_raw_sales(spark, dataset))


def recompute_total(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the raw rows with the total recomputed as quantity times price."""
    return cleaning.recompute_totals(_read_raw_sales(spark, dataset))


def parse_sale_date(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the raw rows with their dates parsed."""
    return cleaning.parse_dates(_read_raw_sales(spark, dataset))


def ingest_stamp(spark: SparkSession, dataset: str) -> DataFrame:
    """Add ingestion columns to the raw rows, using the timestamp in each batch's filename."""
    return cleaning.add_ingestion_columns(
        _read_raw_sales(spark, dataset), parse_batch_time(col("object_key"))
    )


def clean_sales(
    spark: SparkSession, dataset: str, ingested_at: datetime = datetime(2025, 10, 13, 6)
) -> DataFrame:
    """Return the silver rows that each batch would produce in a run at ``ingested_at``."""
    cleaned = cleaning.clean(_read_raw_sales(spark, dataset), within=["object_key"])
    return cleaning.add_ingestion_columns(cleaned, timestamp_literal(ingested_at))


def stage_row_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the row counts of the raw, cleaned and silver stages."""
    counts = cleaning.deduplicate(
        _read_raw_sales(spark, dataset), within=["object_key"]
    ).agg(*cleaning.row_count_metrics())
    raw_stages = counts.toDF("raw", "cleaned").unpivot([], None, "stage", "n_rows")
    return raw_stages.union(
        count_rows_per_stage({"silver": read_table(spark, dataset, "silver_sales")})
    )


def enforce_types(spark: SparkSession, dataset: str) -> DataFrame:
    """Cast silver sales to the column types of the gold layer."""
    return cleaning.cast_to_schema(read_table(spark, dataset, "silver_sales"))


def fact_sales(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the fact table from all silver sales."""
    return star.build_fact_table(read_table(spark, dataset, "silver_sales"))


def dim_store(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the store dimension from silver, with one row per store."""
    return star.dimension(read_table(spark, dataset, "silver_sales"), DIM_STORE)


def dim_product(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the product dimension from silver, with one row per product."""
    return star.dimension(read_table(spark, dataset, "silver_sales"), DIM_PRODUCT)


def dim_customer(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the customer dimension from silver, with one row per customer."""
    return star.dimension(read_table(spark, dataset, "silver_sales"), DIM_CUSTOMER)


def build_star(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the fact table and the three dimensions from all silver sales and union them."""
    return star.union_star_tables(star.split_star(enforce_types(spark, dataset)))

"""Business reports over a dataset's fact table and dimensions."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import DIM_STORE, FACT_SALES, Table
from tillhouse.operators.sampling import stratified_sample
from tillhouse.operators.star import join_star
from tillhouse.reports import customers, estimates, products, sales, tables
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import read_star_tables, read_table, table_path
from tillhouse.sources.warehouse import Warehouse


def _read_facts(spark: SparkSession, dataset: str) -> DataFrame:
    return read_table(spark, dataset, "fact_sales")


def _register_table(spark: SparkSession, dataset: str, table: Table) -> str:
    """Register an external table in a per-dataset database and return its qualified name."""
    database = f"dataset_{hashlib.sha256(dataset.encode()).hexdigest()[:16]}"
    warehouse = Warehouse(spark, database, new_scratch_path(spark, "catalog"))
    warehouse.create(table.name, table.schema, table_path(dataset, table.name))
    spark.catalog.refreshTable(warehouse.full_name(table.name))
    return warehouse.full_name(table.name)


def fact_count(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the rows in the fact table."""
    return tables.count_rows(spark, _register_table(spark, dataset, FACT_SALES))


def table_preview(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the first ten stores, ordered by ``store_id``."""
    return tables.preview(
        spark, _register_table(spark, dataset, DIM_STORE), ["store_id"]
    )


def star_join(spark: SparkSession, dataset: str) -> DataFrame:
    """Join every sale to its store, product and customer attributes."""
    return join_star(read_star_tables(spark, dataset))


def revenue_by_store(spark: SparkSession, dataset: str) -> DataFrame:
    """Aggregate sales count, units and revenue by store."""
    return sales.aggregate_sales(read_star_tables(spark, dataset), DIM_STORE.columns)


def sales_by_dimension(spark: SparkSession, dataset: str) -> DataFrame:
    """Aggregate sales count, units and revenue by city and category."""
    return sales.aggregate_sales(read_star_tables(spark, dataset), ["city", "category"])


def sales_cube(spark: SparkSession, dataset: str) -> DataFrame:
    """Aggregate sales by city, category and payment method, including all subtotals."""
    return sales.cube(
        read_star_tables(spark, dataset), ["city", "category", "payment_method"]
    )


def category_monthly_growth(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute monthly revenue, month-over-month growth and year-to-date revenue per category."""
    return sales.compute_monthly_growth(
        _read_facts(spark, dataset), read_table(spark, dataset, "dim_product")
    )


def payment_mix_by_store(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each payment method's share of sales and revenue per store."""
    return sales.compute_payment_mix(_read_facts(spark, dataset))


def store_daily_trend(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute gap-filled daily revenue per store, with a 7-day moving average and running total."""
    return sales.compute_daily_trend(_read_facts(spark, dataset))


def top_products_per_category(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return products.get_top_products(
        _read_facts(spark, dataset), read_table(spark, dataset, "dim_product")
    )


def product_abc_classes(spark: SparkSession, dataset: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return products.assign_abc_classes(_read_facts(spark, dataset))


def category_price_elasticity(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate the own-price elasticity of quantity per sale for each category."""
    products_df = read_table(spark, dataset, "dim_product")
    return products.estimate_price_elasticity(_read_facts(spark, dataset), products_df)


def top_customers_per_store(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top ten customers by revenue for each store."""
    customers_df = read_table(spark, dataset, "dim_customer")
    return customers.get_top_customers(_read_facts(spark, dataset), customers_df)


def customer_lifetime_summary(spark: SparkSession, dataset: str) -> DataFrame:
    """Summarise each customer's spend, activity, longest purchase gap and most frequent store."""
    customers_df = read_table(spark, dataset, "dim_customer")
    return customers.summarise_customer_lifetimes(
        _read_facts(spark, dataset), customers_df
    )


def customer_rfm_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(_read_facts(spark, dataset))


def cohort_retention(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the share of each monthly acquisition cohort that buys again in later months."""
    return customers.compute_cohort_retention(_read_facts(spark, dataset))


def new_and_returning_customers(spark: SparkSession, dataset: str) -> DataFrame:
    """Count new-to-chain, new-to-store and returning customers per store and month."""
    return customers.count_new_and_returning_customers(_read_facts(spark, dataset))


def approx_distinct_customers(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate distinct customers per store and month, including totals."""
    return estimates.estimate_distinct_customers(_read_facts(spark, dataset))


def approx_rolling_customers(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate rolling 30-day distinct customers per store from persisted daily sketches."""
    path = new_scratch_path(spark, "daily-sketches")
    estimates.write_daily_sketches(_read_facts(spark, dataset), path)
    return estimates.estimate_rolling_customers(spark, path)


def approx_amount_quantiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate the median and upper percentiles of the sale amount in each category."""
    products_df = read_table(spark, dataset, "dim_product")
    return estimates.estimate_amount_quantiles(_read_facts(spark, dataset), products_df)


def approx_best_sellers(spark: SparkSession, dataset: str) -> DataFrame:
    """Return products that account for at least 0.5% of all sales, with estimated counts."""
    return estimates.estimate_best_sellers(_read_facts(spark, dataset))


def stratified_sales_sample(
    spark: SparkSession, dataset: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible 5% sample of sales, stratified by store, with sampling weights."""
    return stratified_sample(
        _read_facts(spark, dataset), "store_id", one_in=20, seed=seed
    )

"""Helpers for preparing model training data from the sales history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, struct

from tillhouse.model import WALK_IN_CUSTOMER
from tillhouse.operators.measures import filter_dated_sales


def filter_known_customer_sales(sales: DataFrame) -> DataFrame:
    """Return the dated sales of known customers.

    The walk-in account is excluded because it combines the purchases of many people.
    """
    return filter_dated_sales(sales).filter(col("customer_id") != WALK_IN_CUSTOMER)


def build_basket_items(sales: DataFrame) -> DataFrame:
    """Map known-customer sales to (basket, item) rows, with a basket per customer, store and day."""
    basket_key = struct("customer_id", "store_id", "date")
    return filter_known_customer_sales(sales).select(
        basket_key.alias("basket"), col("product_id").alias("item")
    )


def get_holdout_cutoff(sales: DataFrame, n_days: int) -> date | None:
    """Return the cutoff that holds out the last ``n_days`` for testing; None if no sale is dated."""
    (max_date,) = sales.select(F.max("date")).first()
    return max_date and max_date - timedelta(days=n_days)


def with_age(sales: DataFrame, cutoff: date | None) -> DataFrame:
    """Return dated sales with their ``age`` in days before the cutoff (negative if after it)."""
    return filter_dated_sales(sales).withColumn("age", datediff(lit(cutoff), "date"))

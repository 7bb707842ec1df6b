"""Data quality checks for the warehouse fact table."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillhouse.functions.money import is_finite
from tillhouse.model import DIMENSIONS, FACT_SALES, Table
from tillhouse.operators.joins import union_all
from tillhouse.operators.measures import summarise, with_revenue
from tillhouse.operators.ranking import with_quantiles
from tillhouse.operators.star import Star
from tillhouse.sources.scratch import materialize


def find_duplicate_transaction_ids(sales: DataFrame) -> DataFrame:
    """Find repeated transaction IDs and classify them as exact copies, collisions or both."""
    n_rows = col("n_rows")
    n_distinct = col("n_distinct_sales")
    kind = when(n_distinct == 1, "copies").when(n_distinct == n_rows, "collision")
    # Duplicate IDs are rare, so find them first to avoid comparing every column of every sale.
    duplicate_ids = materialize(
        sales.groupBy("transaction_id").count().filter(col("count") > 1)
    )
    return (
        sales.join(duplicate_ids, "transaction_id", "left_semi")
        .hint("rebalance")
        .groupBy(*FACT_SALES.columns)
        .count()
        .groupBy("transaction_id")
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_distinct_sales"))
        .withColumn("kind", kind.otherwise("mixed"))
    )


def find_orphan_keys(star: Star) -> DataFrame:
    """Return fact table foreign keys with no dimension row, with their sales count and revenue."""

    def find_orphans(table: Table) -> DataFrame:
        per_key = summarise(star[FACT_SALES.name], table.key)
        return per_key.join(star[table.name], table.key, "left_anti").select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("key_value"),
            "n_sales",
            "cents",
        )

    return with_revenue(union_all(map(find_orphans, DIMENSIONS)))


def with_median_price(prices: DataFrame) -> DataFrame:
    """Keep valid prices and add each product's lower median, given ``n_rows`` per product and price."""
    valid = prices.filter(is_finite(col("unit_price")) & (col("unit_price") > 0))
    return with_quantiles(
        valid, ["product_id"], "unit_price", {"median_price": Fraction(1, 2)}
    )


def find_price_outliers(sales: DataFrame, factor: float = 4) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their product's median."""
    price = col("unit_price")
    median = col("median_price")
    is_outlier = (price > median * factor) | (price * factor < median)
    prices = sales.groupBy("product_id", "unit_price").agg(count("*").alias("n_rows"))
    outlier_prices = with_median_price(prices).filter(is_outlier)
    # Outliers are rare. Materialize them so Spark knows their size and can use a broadcast join.
    outlier_sales = sales.join(
        materialize(outlier_prices), ["product_id", "unit_price"]
    )
    return outlier_sales.select(*FACT_SALES.columns, "median_price")

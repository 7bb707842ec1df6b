"""Approximate aggregations that use bounded-size sketches to avoid shuffling every ID or value."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import is_finite
from tillhouse.operators.measures import filter_dated_sales

# 2 ** 14 registers: at most 16 kB per sketch, and a standard error of about 0.8%.
SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Per-partition sketches are first merged in this many groups, so no single task merges them all.
MERGE_GROUPS = 64


def _build_customer_sketches(sales: DataFrame, *by: Column | str) -> DataFrame:
    # Hash the IDs because HLL sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), SKETCH_BITS)
    return (
        filter_dated_sales(sales)
        .groupBy(*by)
        .agg(count("*").alias("n_sales"), sketch.alias("customers"))
    )


def estimate_distinct_customers(sales: DataFrame) -> DataFrame:
    """Estimate distinct customers over a cube of store and month. Null keys mark totals."""
    return (
        _build_customer_sketches(
            sales, "store_id", month_start("date").alias("sale_month")
        )
        .cube("store_id", "sale_month")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def write_daily_sketches(sales: DataFrame, path: str) -> None:
    """Write a new table with the sales count and an HLL sketch of customers per store and day."""
    _build_customer_sketches(sales, "store_id", "date").write.parquet(path)


def estimate_rolling_customers(
    spark: SparkSession, path: str, n_days: int = 30
) -> DataFrame:
    """Compute rolling sales counts and customer estimates from `write_daily_sketches` output."""
    schema = "store_id string, date date, n_sales bigint, customers binary"
    window = (
        Window.partitionBy("store_id")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - n_days, 0)
    )
    approx_customers = hll_sketch_estimate(hll_union_agg("customers").over(window))
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(
            "store_id",
            "date",
            F.sum("n_sales").over(window).alias("n_sales"),
            approx_customers.alias("approx_customers"),
        )
    )


def estimate_amount_quantiles(
    sales: DataFrame,
    products: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate sale amount quantiles per category, with relative rank error up to ``rank_error``."""
    estimates = percentile_approx(
        "total_amount", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        sales.filter(is_finite(col("total_amount")))
        .join(products, "product_id", "left")
        .groupBy("category")
        .agg(
            count("*").alias("n_sales"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def estimate_best_sellers(
    sales: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find every product with at least ``min_share`` of the total sales count, in a single pass.

    Estimates never undercount, and overcount by at most ``max_error`` times the total sales count.
    """
    n_tracked = math.ceil(3.5 / max_error)
    n_candidates = math.ceil(1 / (min_share - max_error))
    partial_sketches = sales.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        count("*").alias("n_sales"),
        expr(f"approx_top_k_accumulate(product_id, {n_tracked})").alias("sketch"),
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_tracked}), {n_candidates})"
    # Group by a constant so that empty input yields no rows instead of merging zero sketches.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(F.sum("n_sales").alias("total_sales"), expr(top_k_expr).alias("top"))
        .select(inline("top").alias("product_id", "approx_sales"), "total_sales")
        .filter(col("approx_sales") / col("total_sales") >= min_share)
    )

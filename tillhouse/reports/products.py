"""Product reports: revenue rankings, ABC classification and price elasticity."""

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    log,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
)

from tillhouse.functions.money import is_finite, ratio
from tillhouse.operators.cleaning import drop_non_positive
from tillhouse.operators.measures import summarise, with_revenue
from tillhouse.operators.ranking import compute_running_totals, top_n_per_group

# Cumulative revenue share thresholds for class A, and for classes A and B combined.
A_SHARE = Fraction(80, 100)
AB_SHARE = Fraction(95, 100)


def get_top_products(
    sales: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products by revenue in each category, treating null as its own category."""
    enriched = summarise(sales, "product_id").join(products, "product_id", "left")
    ranked = top_n_per_group(
        enriched, ["category"], [desc("cents"), "product_id"], limit
    )
    return with_revenue(
        ranked.select(
            "category", "place", "product_id", "product_name", "units", "cents"
        )
    )


def assign_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products by revenue and classify each by the cumulative share of those ranked higher."""
    ranked, totals = compute_running_totals(
        summarise(sales, "product_id").select("product_id", "cents"),
        [desc("cents"), "product_id"],
        {"place": lit(1), "cents_so_far": col("cents")},
    )
    total_cents = totals["cents_so_far"]
    preceding_cents = col("cents_so_far") - col("cents")
    abc_class = (
        when(preceding_cents < Decimal(math.ceil(total_cents * A_SHARE)), "A")
        .when(preceding_cents < Decimal(math.ceil(total_cents * AB_SHARE)), "B")
        .otherwise("C")
    )
    has_revenue = lit(total_cents > 0)
    share = ratio(col("cents_so_far"), lit(float(total_cents)))
    return with_revenue(
        ranked.select(
            "product_id",
            "cents",
            "place",
            when(has_revenue, share).alias("cumulative_share"),
            when(has_revenue, abc_class).alias("abc_class"),
        )
    )


def estimate_price_elasticity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Regress log quantity on log price per category, with product fixed effects.

    The slope is the ratio of the summed per-product co-moments, so one aggregation by product
    avoids having to centre every sale on its product's means.
    """
    price = col("unit_price")
    log_price = log(price)
    log_quantity = log("quantity_sold")
    repriced_products = (
        drop_non_positive(sales.filter(is_finite(price)))
        .groupBy("product_id")
        .agg(
            count("*").alias("n_sales"),
            regr_sxy(log_quantity, log_price).alias("sum_xy"),
            regr_sxx(log_quantity, log_price).alias("sum_xx"),
            (F.min(price) < F.max(price)).alias("is_repriced"),
        )
        .filter("is_repriced")
    )
    return (
        repriced_products.join(products, "product_id", "left")
        .groupBy("category")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            count("*").alias("n_products"),
            try_divide(F.sum("sum_xy"), F.sum("sum_xx")).alias("elasticity"),
        )
    )

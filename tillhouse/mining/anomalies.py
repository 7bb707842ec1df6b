"""Anomaly scoring to prioritize sales for manual review.

Each component score approximates a negative log-likelihood, given the other sales of the same
product, customer or store. The components are on the same scale, so they can be summed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    element_at,
    greatest,
    lit,
    log,
    try_divide,
    when,
)

from tillhouse.functions.logic import is_false_or_null
from tillhouse.functions.money import is_finite, line_total
from tillhouse.operators.cleaning import POSITIVE_FIELDS, is_positive
from tillhouse.operators.joins import join_aggregate, join_null_safe
from tillhouse.quality.facts import with_median_price
from tillhouse.sources.scratch import materialize

# Pseudocount of typical sales, to smooth the estimates for products or customers with few sales.
PRIOR_SALES = 10

# Pseudocount added to the frequency of each store and payment method.
PRIOR_CHOICES = 4

# Log-scale spreads: a lower bound for prices, and priors for quantities and amounts.
MIN_PRICE_SPREAD = 0.1
QUANTITY_SPREAD = 0.5
AMOUNT_SPREAD = 1.2

# Fixed scores for invalid or incomplete records.
FAULTY_AMOUNT, MISSING_DETAIL = 15.0, 3.0


def _has_valid_price() -> Column:
    return is_positive(*POSITIVE_FIELDS) & is_finite(col("unit_price"))


def _log_amount() -> Column:
    return when(_has_valid_price(), log("quantity_sold") + log("unit_price"))


def _moment_terms(value: Column) -> dict[str, Column]:
    """Return a value's contributions to its group's count, sum and sum of squares."""
    return {"n": when(value.isNotNull(), 1), "total": value, "squares": value * value}


def _sum_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [F.sum(value).alias(name) for name, value in columns.items()]


def _deviation_score(value: Column, prior_spread: float) -> Column:
    """Score a value against its group's leave-one-out mean and variance.

    Expects columns with the group's summed `_moment_terms`, including those of the value itself.
    """
    n, total, squares = (
        col(name) - term for name, term in _moment_terms(value).items()
    )
    mean = try_divide(total, n)
    variance = (squares - total * mean + PRIOR_SALES * prior_spread**2) / (
        n + PRIOR_SALES
    )
    return (value - mean) * (value - mean) / (2 * variance) * n / (n + 1)


def _compute_price_baselines(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's median price and spread.

    The spread of a product with few sales is shrunk toward that of its category.
    """
    deviation = F.abs(log("unit_price") - log("median_price")) * col("n_rows")
    per_product = materialize(
        with_median_price(prices)
        .groupBy("product_id", "median_price")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum(deviation).alias("deviation"))
        .join(products.select("product_id", "category"), "product_id", "left")
    )
    per_category = per_product.groupBy("category").agg(
        (F.sum("deviation") / F.sum("n_rows")).alias("usual")
    )
    spread = (col("deviation") + PRIOR_SALES * col("usual")) / (
        col("n_rows") + PRIOR_SALES
    )
    return join_null_safe(per_product, per_category, ["category"], "inner").select(
        "product_id",
        "median_price",
        greatest(spread, lit(MIN_PRICE_SPREAD)).alias("spread"),
    )


def _compute_product_baselines(sales: DataFrame, products: DataFrame) -> DataFrame:
    moments = _moment_terms(log("quantity_sold"))
    by_price = sales.groupBy("product_id", "unit_price")
    prices = materialize(
        by_price.agg(count("*").alias("n_rows"), *_sum_columns(moments))
    )
    return (
        prices.groupBy("product_id")
        .agg(*_sum_columns({name: col(name) for name in moments}))
        .join(_compute_price_baselines(prices, products), "product_id", "left")
        .join(
            products.select("product_id", lit(True).alias("is_listed")),
            "product_id",
            "left",
        )
    )


def _compute_behavior_baselines(
    sales: DataFrame, key: str, choice_col: str
) -> DataFrame:
    """Compute the ``rarity`` of each choice per key, and the moments of the key's log amounts."""
    measures = {"n_sales": lit(1), **_moment_terms(_log_amount())}
    per_choice = materialize(
        sales.groupBy(key, choice_col).agg(*_sum_columns(measures))
    )
    per_key = per_choice.groupBy(key).agg(
        *_sum_columns({name: col(name) for name in measures})
    )
    choice_counts = per_choice.select(key, choice_col, col("n_sales").alias("n_alike"))
    rarity = log((col("n_sales") + PRIOR_CHOICES) / (col("n_alike") + PRIOR_CHOICES))
    return join_aggregate(choice_counts, per_key, key).withColumn("rarity", rarity)


def _product_anomaly_scores() -> dict[str, Column]:
    expected_total = line_total(col("quantity_sold"), col("unit_price"))
    has_valid_total = _has_valid_price() & (
        F.abs(col("total_amount") - expected_total) < 0.015
    )
    price_deviation = F.abs(log("unit_price") - log("median_price"))
    return {
        "faulty_amount": when(is_false_or_null(has_valid_total), FAULTY_AMOUNT),
        "missing_date": when(col("date").isNull(), MISSING_DETAIL),
        "unknown_product": when(col("is_listed").isNull(), MISSING_DETAIL),
        "price_for_product": when(_has_valid_price(), price_deviation / col("spread")),
        "quantity_for_product": _deviation_score(log("quantity_sold"), QUANTITY_SPREAD),
    }


def _add_anomaly_scores(
    sales: DataFrame,
    baselines: DataFrame,
    join_keys: Sequence[str],
    scores: Mapping[str, Column],
) -> DataFrame:
    """Join sales to their baselines and add the score columns, replacing null scores with zero."""
    score_cols = (
        coalesce(value, lit(0.0)).alias(name) for name, value in scores.items()
    )
    return join_null_safe(sales, materialize(baselines), join_keys, "inner").select(
        *sales.columns, *score_cols
    )


def score_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add each sale's ``suspicion_score`` and the name of its top component, ``main_reason``."""
    scored = _add_anomaly_scores(
        sales,
        _compute_product_baselines(sales, products),
        ["product_id"],
        _product_anomaly_scores(),
    )
    amount_score = _deviation_score(_log_amount(), AMOUNT_SPREAD)
    rarity = col("rarity")
    behavior_scores = {
        ("customer_id", "store_id"): {
            "amount_for_customer": amount_score,
            "store_for_customer": rarity,
        },
        ("store_id", "payment_method"): {
            "amount_for_store": amount_score,
            "payment_for_store": rarity,
        },
    }
    for join_keys, scores in behavior_scores.items():
        scored = _add_anomaly_scores(
            scored, _compute_behavior_baselines(sales, *join_keys), join_keys, scores
        )

    score_cols = [name for name in scored.columns if name not in sales.columns]
    max_position = array_position(array(*score_cols), greatest(*score_cols)).cast("int")
    return scored.select(
        *sales.columns,
        F.round(sum(map(col, score_cols)), 3).alias("suspicion_score"),
        element_at(lit(score_cols), max_position).alias("main_reason"),
    )

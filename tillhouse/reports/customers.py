"""Customer reports on spend, purchase frequency and retention."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lit,
    min_by,
    months_between,
    posexplode,
    struct,
    when,
)

from tillhouse.functions.dates import month_start
from tillhouse.operators.measures import filter_dated_sales, summarise, with_revenue
from tillhouse.operators.ranking import compute_running_totals, top_n_per_group
from tillhouse.sources.scratch import materialize

N_SCORES = 5


def get_top_customers(
    sales: DataFrame, customers: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top customers by revenue for each store."""
    per_customer = summarise(sales, "store_id", "customer_id")
    ranked = top_n_per_group(
        per_customer, ["store_id"], [desc("cents"), "customer_id"], limit
    )
    enriched = ranked.join(customers, "customer_id", "left")
    return with_revenue(
        enriched.select(
            "store_id", "place", "customer_id", "customer_name", "n_sales", "cents"
        )
    )


def summarise_customer_lifetimes(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarise spend, activity, longest gap and most-used store per customer in either table."""
    date = col("date")
    previous_date = lag(date).over(Window.partitionBy("customer_id").orderBy(date))
    n_sales_at_store = F.sum("n_sales").over(
        Window.partitionBy("customer_id", "store_id")
    )
    is_new_day = ~date.eqNullSafe(col("date_before"))
    store_sort_key = struct(-col("n_at_store"), "store_id")
    customer_metrics = (
        summarise(sales, "customer_id", "store_id", "date")
        .withColumn("date_before", previous_date)
        .withColumn("n_at_store", n_sales_at_store)
        .groupBy("customer_id")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            F.sum("cents").alias("cents"),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
            count_if(is_new_day).alias("active_days"),
            F.max(when(is_new_day, datediff(date, "date_before"))).alias(
                "longest_gap_days"
            ),
            min_by("store_id", store_sort_key).alias("usual_store_id"),
        )
    )
    all_customers = customers.join(customer_metrics, "customer_id", "full")
    return with_revenue(all_customers.fillna(0, ["n_sales", "cents", "active_days"]))


def compute_rfm_metrics(sales: DataFrame) -> DataFrame:
    """Compute recency_days, active_days and cents for each customer with a dated sale.

    Recency is relative to the latest sale date overall. The aggregate is materialized, so reusing
    the result does not rescan the sales.
    """
    per_customer = materialize(
        summarise(filter_dated_sales(sales), "customer_id", "date")
        .groupBy("customer_id")
        .agg(
            F.max("date").alias("last_date"),
            count("*").alias("active_days"),
            F.sum("cents").alias("cents"),
        )
    )
    (latest_date,) = per_customer.select(F.max("last_date")).first()
    recency = datediff(lit(latest_date), "last_date").alias("recency_days")
    return per_customer.select("customer_id", recency, "active_days", "cents")


def _compute_score_thresholds(
    customers: DataFrame, metrics: list[Column]
) -> list[list[int]]:
    """Return the four thresholds per metric that a customer must exceed to score 2, 3, 4 and 5.

    With N customers, a score above k requires at least k * N / 5 customers with a lower value.
    This is equivalent to exceeding the value at position ceil(k * N / 5) in ascending order.
    """
    values = customers.select(posexplode(array(*metrics)).alias("merit", "value"))
    histogram, totals = compute_running_totals(
        values.groupBy("merit", "value").count(),
        ["merit", "value"],
        {"end": col("count")},
    )
    n_customers = totals["end"] // len(metrics)
    cutoff_ranks = [
        math.ceil(Fraction(k * n_customers, N_SCORES)) for k in range(1, N_SCORES)
    ]
    # The running count spans all metrics, so each preceding metric adds an offset of n_customers.
    positions = [
        [i * n_customers + rank for rank in cutoff_ranks] for i in range(len(metrics))
    ]

    def get_value_at(position: int) -> Column:
        return min_by("value", when(col("end") >= position, col("end")))

    return list(
        histogram.select(*(array(*map(get_value_at, row)) for row in positions)).first()
    )


def compute_rfm_scores(sales: DataFrame) -> DataFrame:
    """Score recency, frequency and spend by exact quintile (1 to 5). Ties get the same score."""
    customers = compute_rfm_metrics(sales)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("active_days"),
        "m_score": col("cents"),
    }
    all_thresholds = _compute_score_thresholds(customers, list(metrics.values()))
    scores = {
        name: sum(
            ((metric > lit(threshold)).cast("int") for threshold in thresholds),
            start=lit(1),
        )
        for (name, metric), thresholds in zip(
            metrics.items(), all_thresholds, strict=True
        )
    }
    return with_revenue(customers.withColumns(scores))


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    month = col("sale_month")
    cohort = col("cohort_month")
    activity = (
        summarise(
            filter_dated_sales(sales),
            "customer_id",
            month_start("date").alias("sale_month"),
        )
        .withColumn(
            "cohort_month", F.min(month).over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            cohort, months_between(month, cohort).cast("int").alias("months_since")
        )
        .agg(count("*").alias("n_customers"), F.sum("cents").alias("cents"))
    )
    cohort_size = F.max("n_customers").over(Window.partitionBy(cohort))
    retention = (col("n_customers") / cohort_size).alias("retention")
    return with_revenue(
        activity.select(cohort, "months_since", "n_customers", retention, "cents")
    )


def count_new_and_returning_customers(sales: DataFrame) -> DataFrame:
    """Count new-to-chain, new-to-store and returning customers per store and month."""
    month = col("sale_month")
    is_first_month = month == col("first_month")
    is_first_store_month = month == col("first_month_here")
    return (
        filter_dated_sales(sales)
        .select("customer_id", "store_id", month_start("date").alias("sale_month"))
        .distinct()
        .withColumn("first_month", F.min(month).over(Window.partitionBy("customer_id")))
        .withColumn(
            "first_month_here",
            F.min(month).over(Window.partitionBy("customer_id", "store_id")),
        )
        .groupBy("store_id", month)
        .agg(
            count_if(is_first_month).alias("n_new_to_chain"),
            count_if(is_first_store_month & ~is_first_month).alias("n_new_to_store"),
            count_if(~is_first_store_month).alias("n_returning"),
        )
    )

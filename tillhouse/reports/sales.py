"""Sales aggregations by store, location, category, payment method and time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    grouping_id,
    lag,
    lead,
    lit,
    sequence,
    when,
    year,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import from_cents, ratio
from tillhouse.model import DIMENSIONS, FACT_SALES
from tillhouse.operators.joins import is_broadcastable
from tillhouse.operators.measures import (
    MEASURES,
    filter_dated_sales,
    roll_up,
    summarise,
    sum_measures,
    with_revenue,
)
from tillhouse.operators.star import Star


def _aggregate_measures(star: Star, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate measures by ``group_cols``, reading and joining only the required dimensions.

    Small dimensions are broadcast-joined to the fact table, which needs no shuffle. Before joining
    a large dimension, sales are pre-aggregated by the columns still needed to avoid join key skew.
    """
    sales_df, large_dims = star[FACT_SALES.name], {}
    for table in DIMENSIONS:
        if required_cols := [name for name in table.attributes if name in group_cols]:
            dim_df = star[table.name].select(table.key, *required_cols)
            if is_broadcastable(dim_df):
                sales_df = sales_df.join(dim_df, table.key, "left")
            else:
                large_dims[table.key] = dim_df
    if not large_dims:
        return summarise(sales_df, *group_cols)

    summary_df = summarise(
        sales_df,
        *(name for name in sales_df.columns if name in {*group_cols, *large_dims}),
    )
    for join_key, dim_df in large_dims.items():
        summary_df = summary_df.join(dim_df, join_key, "left")
    return roll_up(summary_df, *group_cols)


def aggregate_sales(star: Star, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate sales count, units and revenue by any fact or dimension columns."""
    return with_revenue(_aggregate_measures(star, group_cols))


def cube(star: Star, group_cols: Sequence[str]) -> DataFrame:
    """Compute the `aggregate_sales` measures for every subset of ``group_cols``.

    ``grouping_level`` is a bitmask of the rolled-up columns, with the last column as the least
    significant bit. It distinguishes subtotals from actual nulls. Subtotals are computed from the
    finest-grained aggregate rather than from the fact rows.
    """
    grouping_level = grouping_id().cast("int").alias("grouping_level")
    cube_df = (
        _aggregate_measures(star, group_cols)
        .cube(*group_cols)
        .agg(grouping_level, *sum_measures())
    )
    return with_revenue(cube_df.select("grouping_level", *group_cols, *MEASURES))


def compute_monthly_growth(sales_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Compute monthly revenue, month-over-month growth and year-to-date revenue per category."""
    month, cents = col("sale_month"), col("cents")
    per_product_df = summarise(
        filter_dated_sales(sales_df),
        "product_id",
        month_start("date").alias("sale_month"),
    )
    monthly_df = roll_up(
        per_product_df.join(products_df, "product_id", "left"), "category", "sale_month"
    )

    category_window = Window.partitionBy("category").orderBy(month)
    is_consecutive_month = lag(month).over(category_window) == add_months(month, -1)
    previous_cents = when(is_consecutive_month, lag(cents).over(category_window))
    ytd_window = Window.partitionBy("category", year(month)).orderBy(month)
    return monthly_df.select(
        "category",
        month,
        from_cents(cents).alias("revenue"),
        from_cents(previous_cents).alias("previous_revenue"),
        ratio(cents - previous_cents, previous_cents).alias("growth"),
        from_cents(F.sum(cents).over(ytd_window)).alias("year_to_date"),
    )


def compute_payment_mix(sales_df: DataFrame) -> DataFrame:
    """Compute each payment method's share of sales and revenue per store."""
    n_sales, cents = col("n_sales"), col("cents")
    store_window = Window.partitionBy("store_id")
    return summarise(sales_df, "store_id", "payment_method").select(
        "store_id",
        "payment_method",
        n_sales,
        from_cents(cents).alias("revenue"),
        (n_sales / F.sum(n_sales).over(store_window)).alias("sales_share"),
        ratio(cents, F.sum(cents).over(store_window)).alias("revenue_share"),
    )


def compute_daily_trend(sales_df: DataFrame) -> DataFrame:
    """Compute daily revenue per store, with a 7-day moving average and a running total.

    Missing dates between a store's first and last sale are filled with zeros.
    """
    date = col("date")
    daily_df = summarise(
        filter_dated_sales(sales_df), "store_id", date.alias("sale_date")
    )
    next_sale_date = lead("sale_date").over(
        Window.partitionBy("store_id").orderBy("sale_date")
    )
    is_sale_day = date == col("sale_date")
    gap_filled_df = (
        daily_df.withColumn("until", coalesce(date_sub(next_sale_date, 1), "sale_date"))
        .withColumn("offset", explode(sequence(lit(0), datediff("until", "sale_date"))))
        .withColumn("date", date_add("sale_date", "offset"))
        .withColumns(
            {name: when(is_sale_day, col(name)).otherwise(0) for name in MEASURES}
        )
    )
    store_window = Window.partitionBy("store_id").orderBy(date)
    rolling_window = store_window.rowsBetween(-6, 0)
    return gap_filled_df.select(
        "store_id",
        date,
        "n_sales",
        from_cents(col("cents")).alias("revenue"),
        from_cents(
            ratio(F.sum("cents").over(rolling_window), count("*").over(rolling_window))
        ).alias("average_7d"),
        from_cents(F.sum("cents").over(store_window)).alias("running_revenue"),
    )

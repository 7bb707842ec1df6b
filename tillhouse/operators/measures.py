"""Sales measures: n_sales, units and revenue.

Revenue is kept as integer ``cents`` until `with_revenue`, so partial aggregates sum exactly.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.money import from_cents, sum_cents
from tillhouse.operators.joins import union_all

MEASURES = ("n_sales", "units", "cents")


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Return the sales with a non-null date."""
    return sales.filter(col("date").isNotNull())


def summarise(sales: DataFrame, *by: Column | str) -> DataFrame:
    """Aggregate the measures per group. Spark prunes the input columns of unused measures."""
    return sales.groupBy(*by).agg(
        count("*").alias("n_sales"),
        F.sum("quantity_sold").alias("units"),
        sum_cents(col("total_amount")).alias("cents"),
    )


def sum_measures() -> list[Column]:
    """Return a sum expression per measure, for merging partial aggregates."""
    return [F.sum(name).alias(name) for name in MEASURES]


def roll_up(summary: DataFrame, *by: Column | str) -> DataFrame:
    """Roll up a summary's measures to a coarser grain."""
    return summary.groupBy(*by).agg(*sum_measures())


def with_revenue(summary: DataFrame) -> DataFrame:
    """Replace the ``cents`` column with ``revenue`` in currency units."""
    revenue = from_cents(col("cents"))
    return summary.withColumn("cents", revenue).withColumnRenamed("cents", "revenue")


def control_totals() -> list[Column]:
    """Return the aggregate expressions used to reconcile a load: n_rows and revenue."""
    revenue = from_cents(sum_cents(col("total_amount")))
    return [count("*").alias("n_rows"), revenue.alias("revenue")]


def count_rows_per_stage(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named DataFrame as (stage, n_rows)."""
    return union_all(
        df.select(lit(name).alias("stage"), count("*").alias("n_rows"))
        for name, df in stages.items()
    )

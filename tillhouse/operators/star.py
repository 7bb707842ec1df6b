"""Split sales into a star schema of fact and dimension tables, and join them back together."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, lit, row_number, struct

from tillhouse.model import DIMENSIONS, FACT_SALES, SALE_FIELDS, Table
from tillhouse.operators.joins import union_all
from tillhouse.operators.ranking import ascending, first_per_group

Star = Mapping[str, DataFrame]


def build_fact_table(sales: DataFrame) -> DataFrame:
    """Return one fact row per sale, keeping duplicates."""
    return sales.select(*FACT_SALES.columns)


def filter_to_sales_period(facts: DataFrame, sales: DataFrame) -> DataFrame:
    """Keep facts in the date range of ``sales`` or with a null date, so the scan skips the rest."""
    min_date, max_date = sales.select(F.min("date"), F.max("date")).first()
    return facts.filter(col("date").isNull() | col("date").between(min_date, max_date))


def dimension(sales: DataFrame, table: Table) -> DataFrame:
    """Build a dimension with one row per key, taken from the sale whose attributes sort first."""
    candidates = sales.select(*table.columns).distinct()
    return first_per_group(candidates, [table.key], ascending(table.attributes))


def newest_dimension(silver: DataFrame, table: Table) -> DataFrame:
    """Build a `dimension` from each key's latest rows, with the ingestion time in last_seen_at."""
    candidates = silver.groupBy(*table.columns).agg(
        F.max("ingested_at").alias("last_seen_at")
    )
    return get_latest_dimension_rows(candidates, table)


def get_latest_dimension_rows(candidates: DataFrame, table: Table) -> DataFrame:
    """Return the dimension row with the latest ``last_seen_at`` for each key."""
    order_by = [col("last_seen_at").desc_nulls_last(), *ascending(table.attributes)]
    return first_per_group(candidates, [table.key], order_by)


def split_star(
    sales: DataFrame,
    build_dimension: Callable[[DataFrame, Table], DataFrame] = dimension,
) -> Star:
    """Return the four star schema tables by name. Each reads only the sales columns it needs."""
    dimensions = {
        table.name: build_dimension(sales, table).select(*table.columns)
        for table in DIMENSIONS
    }
    return {**dimensions, FACT_SALES.name: build_fact_table(sales)}


def join_star(star: Star) -> DataFrame:
    """Left join the fact table to its dimensions, leaving attributes null for unmatched keys."""
    sales = star[FACT_SALES.name]
    for table in DIMENSIONS:
        sales = sales.join(star[table.name], table.key, "left")
    return sales.select(*SALE_FIELDS)


def union_star_tables(star: Star) -> DataFrame:
    """Union all four tables into one DataFrame, labelled by ``table_name``."""
    labelled = (df.withColumn("table_name", lit(name)) for name, df in star.items())
    return union_all(labelled).select("table_name", *SALE_FIELDS)


def build_dimension_history(silver: DataFrame, table: Table) -> DataFrame:
    """Build an SCD Type 2 history with each key's versions and their validity intervals.

    A key's snapshot for an ingestion run is its most frequent combination of attributes in that
    run. A version is valid until a later run has a different snapshot. The windows hold one row
    per run, regardless of key skew.
    """
    attribute_counts = silver.groupBy(*table.columns, "ingested_at").count()
    by_frequency = [desc("count"), *ascending(table.attributes)]
    snapshots = first_per_group(
        attribute_counts, [table.key, "ingested_at"], by_frequency
    )

    window = Window.partitionBy(table.key).orderBy("ingested_at")
    attributes = struct(*table.attributes)
    changes = snapshots.withColumn(
        "is_change", ~attributes.eqNullSafe(lag(attributes).over(window))
    )
    versions = changes.filter("is_change").select(
        table.key,
        row_number().over(window).alias("version"),
        *table.attributes,
        col("ingested_at").alias("valid_from"),
        lead("ingested_at").over(window).alias("valid_to"),
    )
    return versions.withColumn("is_current", col("valid_to").isNull())

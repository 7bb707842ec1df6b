"""Tables updated incrementally as rows are appended to silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import month_label
from tillhouse.model import Table
from tillhouse.operators.measures import summarise, with_revenue
from tillhouse.operators.star import newest_dimension, get_latest_dimension_rows
from tillhouse.sources import files
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import (
    STATE_PARTITIONS,
    create_aggregation_session,
    read_silver_stream,
    start,
)

MIN_BUCKETS = 16
ROWS_PER_BUCKET = 250_000


def _daily_sales_table(spark: SparkSession, path: str) -> PartitionedTable:
    schema = (
        "store_id string, date date, store_name string, n_sales bigint, units bigint, "
        "revenue double, sale_month string"
    )
    return PartitionedTable(spark, path, schema, ["sale_month"])


def start_store_daily_sales(
    spark: SparkSession,
    silver_path: str,
    stores_df: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    every: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain sales totals per store and sale date, enriched with names from the store dimension.

    Sales can arrive up to a year late, so there is no watermark; state holds one row per store and
    date. Updated groups contain full totals, so the upsert is idempotent.
    """
    table = _daily_sales_table(spark, table_path)

    def upsert_batch(updates_df: DataFrame) -> None:
        enriched_df = with_revenue(updates_df).join(stores_df, "store_id", "left")
        output_df = enriched_df.withColumn("sale_month", month_label(col("date")))
        table.upsert(output_df, ["store_id", "date"])

    sales_df = read_silver_stream(
        create_aggregation_session(spark, state_partitions), silver_path
    )
    return start(
        summarise(sales_df, "store_id", "date"),
        upsert_batch,
        checkpoint,
        every,
        "update",
    )


def read_store_daily_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """Read daily totals per store (store_id, date, store_name, n_sales, units, revenue)."""
    return _daily_sales_table(spark, table_path).read().drop("sale_month")


def live_table_name(table: Table) -> str:
    """Return the name of the warehouse table that `start_dimension_upsert` maintains."""
    return f"{table.name}_live"


class LiveDimension:
    """A dimension table hash-partitioned by key, so updating a key rewrites only one bucket.

    The table is seeded from ``initial_df``, whose row count fixes the number of buckets.
    """

    def __init__(self, warehouse: Warehouse, table: Table, initial_df: DataFrame):
        self._table = table
        self._name = warehouse.full_name(live_table_name(table))
        path = files.join(warehouse.root, live_table_name(table))
        schema = f"{table.schema}, last_seen_at timestamp"
        self._folder = PartitionedTable(
            warehouse.spark, path, f"{schema}, part int", ["part"]
        )
        fs = files.FileSystem(warehouse.spark, path)
        metadata_path = files.join(path, "_n_parts")
        self._n_parts = int(fs.read_text(metadata_path) or 0)
        if not self._n_parts:
            self._n_parts = MIN_BUCKETS + initial_df.count() // ROWS_PER_BUCKET
            self._folder.overwrite(self._in_parts(initial_df))
            fs.write_text(metadata_path, str(self._n_parts))
        warehouse.create(live_table_name(table), schema, path)

    def upsert(self, silver_df: DataFrame) -> None:
        """Upsert silver rows into the dimension. The result is independent of arrival order."""
        updates_df = self._in_parts(newest_dimension(silver_df, self._table))
        self._folder.merge(
            updates_df,
            lambda old, new: get_latest_dimension_rows(old.union(new), self._table),
        )
        self._folder.spark.catalog.refreshTable(self._name)

    def _in_parts(self, df: DataFrame) -> DataFrame:
        bucket = pmod(F.hash(self._table.key), lit(self._n_parts))
        return df.withColumn("part", bucket).to(self._folder.schema)


def start_dimension_upsert(
    silver_path: str,
    table: Table,
    initial_df: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a dimension with the most recently ingested attributes per key (SCD Type 1).

    The table is seeded from ``initial_df`` and has no VARCHAR length limits. ``last_seen_at``
    prevents late-arriving older rows from overwriting newer ones.
    """
    dimension = LiveDimension(warehouse, table, initial_df)
    updates_df = read_silver_stream(warehouse.spark, silver_path).select(
        *table.columns, "ingested_at"
    )
    return start(updates_df, dimension.upsert, checkpoint, every)

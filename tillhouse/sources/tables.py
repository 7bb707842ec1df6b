"""Read tables from a dataset directory, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import (
    JOB_LOG_SCHEMA,
    OBJECT_EVENT_SCHEMA,
    SILVER_SCHEMA,
    STAR_TABLES,
)
from tillhouse.sources import files

SCHEMAS = {
    "raw_lines": "line_id bigint, object_key string, line_text string",
    "silver_sales": SILVER_SCHEMA,
    "gold_records": (
        "record_id bigint, exported_at timestamp, object_key string, record_no bigint, "
        "record_text string"
    ),
    **{table.name: table.schema for table in STAR_TABLES},
    "object_events": OBJECT_EVENT_SCHEMA,
    "job_logs": JOB_LOG_SCHEMA,
}


def table_path(dataset: str, name: str) -> str:
    """Return the path of a table in the dataset."""
    return files.join(dataset, f"{name}.parquet")


def read_table(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    """Read a table from the dataset.

    The explicit schema avoids a schema inference job and makes Spark read timestamps stored
    without a time zone as UTC.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(dataset, name))


def read_star_tables(spark: SparkSession, dataset: str) -> dict[str, DataFrame]:
    """Read the dataset's fact and dimension tables, keyed by name."""
    return {table.name: read_table(spark, dataset, table.name) for table in STAR_TABLES}


def read_repartitioned(
    spark: SparkSession, dataset: str, name: str, column: str
) -> DataFrame:
    """Read a text table, repartitioning by ``column`` if it has too few partitions for the cores.

    Text compresses so well that a split Spark considers small can take one task a long time to
    parse. Large tables already have enough partitions and are not shuffled.
    """
    df = read_table(spark, dataset, name)
    num_cores = spark.sparkContext.defaultParallelism
    needs_repartition = df.rdd.getNumPartitions() < num_cores / 2
    return df.repartition(num_cores, column) if needs_repartition else df

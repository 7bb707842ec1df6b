"""Remove duplicate silver rows caused by ingestion reruns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_date

from tillhouse.functions.logic import is_false_or_null
from tillhouse.model import INGESTION_DAY_COLUMNS, SALE_FIELDS
from tillhouse.operators.joins import join_null_safe
from tillhouse.sources.partitioned import Partition
from tillhouse.sources.scratch import materialize
from tillhouse.sources.silver import Silver, day_of


def _find_reingested_sales(silver: DataFrame) -> DataFrame:
    """Return sales with multiple ingestion timestamps, along with their ingestion date range."""
    day = make_date(*INGESTION_DAY_COLUMNS)
    return (
        silver.groupBy(*SALE_FIELDS)
        .agg(
            F.min("ingested_at").alias("first_at"),
            F.max("ingested_at").alias("last_at"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
        .filter(col("first_at") < col("last_at"))
    )


def _get_affected_partitions(silver: Silver, reingested: DataFrame) -> list[Partition]:
    date_ranges = reingested.groupBy("first_day").agg(F.max("last_day")).collect()
    return [
        partition
        for partition in silver.partitions()
        if any(first <= day_of(partition) <= last for first, last in date_ranges)
    ]


def deduplicate_reruns(spark: SparkSession, silver_path: str) -> list[date]:
    """Keep only the rows from each sale's earliest ingestion and return the dates rewritten.

    Sales are matched on all 14 fields. Duplicates within one run are retained because cleaning
    can make distinct rows identical. Only duplicate detection scans all of silver. Partitions
    with rows to remove are rewritten and compacted, and an interruption causes no data loss.
    """
    silver = Silver(spark, silver_path)
    silver.finish_rewrite()
    reingested = materialize(_find_reingested_sales(silver.read()))
    is_rerun = col("ingested_at") > col("first_at")

    def join_reingested(partitions: list[Partition]) -> DataFrame:
        return join_null_safe(silver.read(partitions), reingested, SALE_FIELDS, "left")

    to_rewrite = silver.partitions_of(
        join_reingested(_get_affected_partitions(silver, reingested)).filter(is_rerun)
    )
    if to_rewrite:
        silver.rewrite(
            to_rewrite, join_reingested(to_rewrite).filter(is_false_or_null(is_rerun))
        )
    return sorted(map(day_of, to_rewrite))

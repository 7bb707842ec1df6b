"""Ingest raw sales batches into the silver layer."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.batch_names import parse_batch_time
from tillhouse.functions.dates import as_utc, timestamp_literal, utc_date
from tillhouse.operators import cleaning
from tillhouse.sources import raw
from tillhouse.sources.scratch import materialize
from tillhouse.sources.silver import Silver, partition_for_day

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """Object key and row counts for an ingested batch."""

    object_key: str
    rows_read: int
    rows_kept: int


def ingest_batch(
    spark: SparkSession,
    landing: str,
    object_key: str,
    silver_path: str,
    at: datetime,
    *,
    is_retry: bool = False,
) -> IngestResult:
    """Clean one batch and append it to the silver partition for the date of ``at``.

    The batch is read once and shuffled once; row counts are collected during the write. A retry
    appends only the rows not written by an earlier attempt with the same timestamp.
    """
    observation = Observation()
    sales = raw.read_sales(spark, landing, [object_key])
    # Observe after the shuffle so that counts stay exact when lost map tasks are recomputed.
    deduplicated = cleaning.deduplicate(sales).observe(
        observation, *cleaning.row_count_metrics()
    )
    silver = Silver(spark, silver_path)
    df = (
        cleaning.add_ingestion_columns(
            cleaning.apply_cleaning_rules(deduplicated), timestamp_literal(at)
        )
        .withColumn("object_key", lit(object_key))
        .to(silver.schema)
    )
    if is_retry:
        silver.finish_rewrite()
        existing = silver.read([partition_for_day(as_utc(at).date())])
        df = df.exceptAll(existing.filter(col("ingested_at") == timestamp_literal(at)))
    silver.note_batch(object_key)
    silver.append(df, regroup=False)

    result = IngestResult(object_key, **observation.get)
    log.info("rows read: %d", result.rows_read)
    log.info("rows kept: %d", result.rows_kept)
    return result


def ingest_latest_batch(
    spark: SparkSession, landing: str, silver_path: str, at: datetime | None = None
) -> IngestResult:
    """Ingest the batch with the latest timestamp in its name. Repeated calls append it again."""
    object_key = raw.get_latest_batch_key(spark, landing)
    log.info("picked batch %s", object_key)
    return ingest_batch(
        spark, landing, object_key, silver_path, at or datetime.now(UTC)
    )


def clean_batches(sales: DataFrame, without: DataFrame | None = None) -> DataFrame:
    """Clean each batch independently into silver rows, taking the ingestion time from its name.

    ``without`` holds existing silver rows of those batches to exclude, regardless of ingestion time.
    """
    cleaned = cleaning.clean(sales, within=["object_key"])
    if without is not None:
        cleaned = cleaned.exceptAll(without.select(*cleaned.columns))
    timestamped = cleaning.add_ingestion_columns(
        cleaned, parse_batch_time(col("object_key"))
    )
    return timestamped.withColumn("recovered_line", lit(None).cast("bigint"))


def backfill(spark: SparkSession, landing: str, silver_path: str) -> None:
    """Reprocess all landed batches, rebuilding the silver partitions for the dates in their names.

    This picks up batches that were never the latest when a run started. Other partitions and
    sales recovered from quarantine are preserved. The backfill is idempotent.
    """
    silver = Silver(spark, silver_path)
    silver.finish_rewrite()
    df = clean_batches(raw.read_batches(spark, landing))
    partitions = set()
    batches = raw.list_batches(spark, landing).select(
        "object_key", utc_date(col("batch_ts"))
    )
    for object_key, day in batches.toLocalIterator():
        silver.note_batch(object_key)
        partitions.add(partition_for_day(day))
    if partitions & set(silver.partitions()):
        # Unlike dropna, this filter is pushed down, so Parquet skips row groups with no matches.
        recovered = silver.read(partitions).filter(col("recovered_line").isNotNull())
        df = df.unionByName(materialize(recovered))
    silver.overwrite_partitions(df)

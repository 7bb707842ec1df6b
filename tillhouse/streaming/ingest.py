"""Stream incoming batches into silver and refresh the downstream warehouse."""

from collections.abc import Callable
from contextlib import suppress
from datetime import UTC, datetime
from itertools import compress

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, isnull
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.ingest import clean_batches
from tillhouse.plans.load import LoadRefused, replace_tables
from tillhouse.plans.publish import publish_newest_day
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake, run_name
from tillhouse.sources.raw import read_sales, stream_batches
from tillhouse.sources.silver import EmptySilverError, Silver
from tillhouse.streaming.runner import start

FILES_PER_MICRO_BATCH = 10_000


def ingest_micro_batch(batch_df: DataFrame, landing: str, silver: Silver) -> None:
    """Ingest each source batch with rows in ``batch_df`` into silver exactly once.

    A batch may be partially ingested already, after a crash or because its files arrived
    separately. Such a batch is reread in full from the landing directory to deduplicate across its
    files, and only the missing rows are appended. The ingestion ledger identifies these batches,
    so new batches need no scan of silver. The number of collected keys is bounded by the number of
    files in the micro-batch.
    """
    observation = Observation()
    keys_metric = collect_set("object_key").alias("batches")
    with silver.appending() as staging_table:
        staging_table.overwrite(
            clean_batches(batch_df).observe(observation, keys_metric)
        )
        partitions = staging_table.partitions()
        # Spark drops the observation when it optimizes away an empty shuffle.
        keys = observation.get["batches"] if partitions else []
        if known_keys := list(
            compress(keys, run_concurrently(silver.spark, silver.may_hold, keys))
        ):
            is_known = col("object_key").isin(known_keys)
            existing_df = silver.read(partitions).filter(
                is_known & isnull("recovered_line")
            )
            missing_df = clean_batches(
                read_sales(silver.spark, landing, known_keys), without=existing_df
            )
            staging_table.rewrite(
                partitions,
                staging_table.read().filter(~is_known).unionByName(missing_df),
            )
        run_concurrently(silver.spark, silver.note_batch, keys)


def start_ingest(
    spark: SparkSession,
    landing: str,
    silver_path: str,
    checkpoint: str,
    *,
    every: str | None = None,
    max_files: int = FILES_PER_MICRO_BATCH,
) -> StreamingQuery:
    """Clean each incoming batch and write it to silver, partitioned by the date in its name.

    The partition does not depend on when a batch arrives or is replayed. The query is stateless,
    so late batches are never dropped.
    """
    silver = Silver(spark, silver_path)
    sales_df = stream_batches(spark, landing, max_files)
    return start(
        sales_df, lambda df: ingest_micro_batch(df, landing, silver), checkpoint, every
    )


def _run_refresh(
    spark: SparkSession, lake: Lake, database: str, ingest: Callable[[], object]
) -> None:
    with lake.noticed(run_name("refresh", datetime.now(UTC))):
        ingest()
        publish_newest_day(spark, lake.silver, lake.gold)
        replace_tables(spark, lake.gold, lake.warehouse(database).database)


def refresh_warehouse(
    spark: SparkSession, lake_root: str, database: str, checkpoint: str
) -> None:
    """Ingest all available batches into silver, then publish and load its latest partition.

    Each call writes a success or failure notification to the lake.
    """
    lake = Lake(spark, lake_root)

    def ingest_available() -> None:
        start_ingest(spark, lake.landing, lake.silver, checkpoint).awaitTermination()

    _run_refresh(spark, lake, database, ingest_available)


def start_refresh(
    spark: SparkSession, lake_root: str, database: str, checkpoint: str, *, every: str
) -> StreamingQuery:
    """Start a long-running version of `refresh_warehouse` that refreshes as new files arrive.

    A load validation error or empty silver table writes a failure notification without stopping
    the query.
    """
    lake = Lake(spark, lake_root)
    silver = Silver(spark, lake.silver)

    def process_batch(batch_df: DataFrame) -> None:
        with suppress(LoadRefused, EmptySilverError):
            _run_refresh(
                spark,
                lake,
                database,
                lambda: ingest_micro_batch(batch_df, lake.landing, silver),
            )

    sales_df = stream_batches(spark, lake.landing, FILES_PER_MICRO_BATCH)
    return start(sales_df, process_batch, checkpoint, every)

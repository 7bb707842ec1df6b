"""Uploads and existing batches, derived from object store events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, unix_seconds

from tillhouse.functions.batch_names import parse_batch_time, is_batch
from tillhouse.operators.ranking import first_per_group

CREATED = "Object Created"
LAKE_BUCKET = "lake-main"
LANDING_PREFIX = "raw/"
SALES_PREFIX = "raw/sales/"


def filter_upload_events(
    events: DataFrame, bucket: str = LAKE_BUCKET, prefix: str = SALES_PREFIX
) -> DataFrame:
    """Return events that should trigger a workflow run, with redeliveries. Supports streaming."""
    return events.filter(
        (col("detail_type") == CREATED)
        & (col("bucket_name") == bucket)
        & col("object_key").startswith(prefix)
    ).select("event_id", "event_time", "object_key", "size_bytes")


def list_existing_batches(
    events: DataFrame, bucket: str = LAKE_BUCKET, prefix: str = LANDING_PREFIX
) -> DataFrame:
    """List batches whose latest event is a creation. ``is_latest`` flags the next run's input."""
    key = col("object_key")
    batch_events = events.filter(
        (col("bucket_name") == bucket) & key.startswith(prefix) & is_batch(key)
    )
    existing = (
        first_per_group(
            batch_events, ["object_key"], [desc("event_time"), desc("event_id")]
        )
        .filter(col("detail_type") == CREATED)
        .withColumn("batch_ts", parse_batch_time(key))
    )
    latest_key = existing.orderBy(desc("batch_ts"), key).select(key).limit(1).scalar()
    return existing.select(
        "object_key",
        "batch_ts",
        unix_seconds("batch_ts").alias("batch_epoch"),
        "size_bytes",
        (key == latest_key).alias("is_latest"),
    )

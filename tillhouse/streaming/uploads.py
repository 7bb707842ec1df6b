"""Track uploads from object store events through to warehouse load completion.

Events can be duplicated or arrive months late, so streaming state cannot be bounded by a
watermark. State is stored in tables partitioned by day instead, and each micro-batch reads only
the partitions relevant to its rows.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import utc_date
from tillhouse.model import JOB_LOG_SCHEMA, OBJECT_EVENT_SCHEMA
from tillhouse.monitoring.objects import LAKE_BUCKET, SALES_PREFIX, filter_upload_events
from tillhouse.monitoring.runs import finished_loads, compute_load_delays
from tillhouse.session import cached
from tillhouse.sources import files
from tillhouse.sources.partitioned import Partition, PartitionedTable
from tillhouse.streaming.runner import read_parquet_stream, start

LOAD_DEADLINE = timedelta(hours=1)


def _queue_table(spark: SparkSession, path: str) -> PartitionedTable:
    schema = "event_id bigint, event_time timestamp, object_key string, size_bytes bigint, day date"
    return PartitionedTable(spark, path, schema, ["day"])


def start_upload_triggers(
    spark: SparkSession,
    events_path: str,
    queue_path: str,
    checkpoint_path: str,
    *,
    bucket: str = LAKE_BUCKET,
    prefix: str = SALES_PREFIX,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that enqueues one workflow request per upload, ignoring duplicate events."""
    requests = filter_upload_events(
        read_parquet_stream(spark, events_path, OBJECT_EVENT_SCHEMA), bucket, prefix
    )
    requests = requests.withColumn("day", utc_date(col("event_time")))
    return start(
        requests, _queue_table(spark, queue_path).insert_missing, checkpoint_path, every
    )


def read_queue(spark: SparkSession, queue_path: str) -> DataFrame:
    """Return event_id, event_time, object_key and size_bytes for each queued request."""
    return _queue_table(spark, queue_path).read().drop("day")


def _delays_table(spark: SparkSession, path: str) -> PartitionedTable:
    schema = (
        "event_id bigint, object_key string, uploaded_at timestamp, loaded_at timestamp, "
        "delay_ms bigint, day date"
    )
    return PartitionedTable(spark, path, schema, ["day"])


def _partitions_for_days(days: set[date]) -> list[Partition]:
    return [(day.isoformat(),) for day in sorted(days)]


def _update_load_delays(
    batch_df: DataFrame,
    delays_table: PartitionedTable,
    loads_table: PartitionedTable,
    within: timedelta,
) -> None:
    """Append the batch's finished loads, then recompute delays for the affected upload days."""
    is_upload = col("event_id").isNotNull()
    day_offsets = [timedelta(days=n_days) for n_days in range(within.days + 2)]
    delays_table.finish_rewrite()
    with cached(batch_df):
        batch_days = (
            batch_df.select(is_upload.alias("is_upload"), "day").distinct().collect()
        )
        upload_days = {row.day for row in batch_days if row.is_upload}
        load_days = {row.day for row in batch_days if not row.is_upload}
        if load_days:
            loads_table.append(batch_df.filter(~is_upload).distinct())

        affected_days = upload_days | {
            day - offset for day in load_days for offset in day_offsets
        }
        if affected_days:
            existing_delays = delays_table.read(_partitions_for_days(affected_days))
            candidate_loads = loads_table.read(
                _partitions_for_days(
                    {day + offset for day in affected_days for offset in day_offsets}
                )
            )
            uploads = existing_delays.unionByName(
                batch_df.filter(is_upload), allowMissingColumns=True
            )
            updated_delays = compute_load_delays(
                uploads, candidate_loads.drop("day"), within
            )
            updated_delays = updated_delays.withColumn(
                "day", utc_date(col("uploaded_at"))
            )
            delays_table.rewrite(_partitions_for_days(affected_days), updated_delays)


def start_load_delays(
    spark: SparkSession,
    events_path: str,
    logs_path: str,
    delays_path: str,
    checkpoint_path: str,
    *,
    within: timedelta = LOAD_DEADLINE,
    bucket: str = LAKE_BUCKET,
    prefix: str = SALES_PREFIX,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that records whether and when each upload was loaded into the warehouse.

    Each upload is written immediately, with a null ``loaded_at`` until it is matched to a load
    that finished inside the ``within`` window. Upload and load events may arrive in either order.
    """
    uploads = filter_upload_events(
        read_parquet_stream(spark, events_path, OBJECT_EVENT_SCHEMA), bucket, prefix
    ).select("event_id", "object_key", col("event_time").alias("uploaded_at"))
    loads = finished_loads(read_parquet_stream(spark, logs_path, JOB_LOG_SCHEMA))
    events = uploads.unionByName(loads, allowMissingColumns=True)
    events = events.withColumn("day", utc_date(coalesce("uploaded_at", "ts")))

    delays_table = _delays_table(spark, delays_path)
    loads_path = files.join(checkpoint_path, "finished_loads")
    loads_table = PartitionedTable(
        spark, loads_path, "run_id bigint, ts timestamp, day date", ["day"]
    )
    return start(
        events,
        lambda batch_df: _update_load_delays(
            batch_df, delays_table, loads_table, within
        ),
        checkpoint_path,
        every,
    )


def read_load_delays(spark: SparkSession, delays_path: str) -> DataFrame:
    """Return event_id, object_key, uploaded_at, loaded_at and delay_ms for each upload."""
    return _delays_table(spark, delays_path).read().drop("day")

"""Monitor job logs and maintain a table with one alert per time window with errors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import month_label, utc_date
from tillhouse.model import JOB_LOG_SCHEMA
from tillhouse.monitoring.errors import (
    ERROR_TERMS,
    PERIOD_SECONDS,
    ALARM_THRESHOLD,
    detect_alarms,
)
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.streaming.runner import (
    STATE_PARTITIONS,
    create_aggregation_session,
    read_parquet_stream,
    start,
)


def _alerts_table(spark: SparkSession, path: str) -> PartitionedTable:
    schema = (
        "window_start timestamp, window_end timestamp, error_count bigint, month string"
    )
    return PartitionedTable(spark, path, schema, ["month"])


def start_error_alarm(
    spark: SparkSession,
    logs_path: str,
    alerts_path: str,
    checkpoint: str,
    *,
    terms: Sequence[str] = ERROR_TERMS,
    period_seconds: int = PERIOD_SECONDS,
    threshold: int = ALARM_THRESHOLD,
    every: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Emit an alert as soon as a window reaches the threshold, and keep its count up to date.

    There is no watermark, so late log lines are always counted. State holds one count per window
    with errors, so it grows with time rather than with log volume.
    """
    table = _alerts_table(spark, alerts_path)

    def upsert_batch(updates_df: DataFrame) -> None:
        month = month_label(utc_date(col("window_start")))
        table.upsert(updates_df.withColumn("month", month), ["window_start"])

    logs_df = read_parquet_stream(
        create_aggregation_session(spark, state_partitions), logs_path, JOB_LOG_SCHEMA
    )
    return start(
        detect_alarms(logs_df, terms, period_seconds, threshold),
        upsert_batch,
        checkpoint,
        every,
        "update",
    )


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Read all alerts (window_start, window_end, error_count)."""
    return _alerts_table(spark, alerts_path).read().drop("month")

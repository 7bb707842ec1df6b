"""Source and sink helpers shared by all streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model import SALE_FIELDS, SILVER_TYPES, to_ddl
from tillhouse.sources.files import FILE_STREAM_OPTIONS, escape_glob

BatchWriter = Callable[[DataFrame], None]

STATE_PARTITIONS = 4


def read_parquet_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .options(**FILE_STREAM_OPTIONS)
        .parquet(escape_glob(path))
    )


def read_silver_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream sales appended to silver. Rewriting a partition causes its rows to be read again."""
    return read_parquet_stream(
        spark, path, to_ddl(SILVER_TYPES, [*SALE_FIELDS, "ingested_at"])
    )


def start(
    df: DataFrame,
    writer: BatchWriter,
    checkpoint: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``writer``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.foreachBatch(lambda batch_df, _batch_id: writer(batch_df))
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def create_aggregation_session(
    spark: SparkSession, state_partitions: int
) -> SparkSession:
    """Create a session for a streaming aggregation, isolating its config from other jobs.

    A query keeps one state store per shuffle partition, fixed when it first starts. The usual
    setting is sized for full tables and is far too high for a few aggregates per day.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return session

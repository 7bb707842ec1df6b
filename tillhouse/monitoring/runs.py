"""Workflow run history, reconstructed from job logs.

A run's id is the id of its triggering upload event. Log lines may be duplicated or out of order.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    posexplode,
    regexp_extract,
    struct,
    substr,
    when,
)

from tillhouse.functions.logic import is_false_or_null
from tillhouse.monitoring.errors import ERROR_TERMS, is_error
from tillhouse.operators.ranking import compute_running_totals

STARTED = "stage started"
FINISHED = "stage finished"
FAILED = "stage failed"
PICKED_BATCH_PREFIX = "picked batch "

# The stages that write or read the gold folders.
GOLD_STAGES = ("publish", "load")


def _last_non_null(value: Column) -> Column:
    """Return an aggregate expression for the last non-null value, ordered by ts and log_id."""
    entry = struct("ts", "log_id", value.alias("value"))
    return F.max(when(value.isNotNull(), entry))["value"]


def _parse_logged_count(label: str) -> Column:
    digits = regexp_extract("message", rf"\A{label}: ([0-9]{{1,18}})\z", 1)
    return when(col("message").startswith(label) & (digits != ""), digits).cast(
        "bigint"
    )


def _millis_between(start: str, end: str) -> Column:
    return expr(f"(unix_micros({end}) - unix_micros({start})) div 1000")


def _is_load_finished() -> Column:
    return (col("stage") == "load") & (col("message") == FINISHED)


def summarise_stages(logs: DataFrame) -> DataFrame:
    """Return one row per run and stage, with its attempts, duration, status and row counts."""
    message = col("message")
    status = (
        when(message == FINISHED, "finished")
        .when(message == FAILED, "failed")
        .when(message == STARTED, "unfinished")
    )
    stages = (
        logs.filter(col("run_id").isNotNull() & col("stage").isNotNull())
        .groupBy("run_id", "stage")
        .agg(
            count_distinct(when(message == STARTED, col("log_id"))).alias("n_attempts"),
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            coalesce(_last_non_null(status), lit("unfinished")).alias("status"),
            _last_non_null(_parse_logged_count("rows read")).alias("rows_read"),
            _last_non_null(_parse_logged_count("rows kept")).alias("rows_kept"),
        )
    )
    return stages.select(
        "run_id",
        "stage",
        "n_attempts",
        "started_at",
        "ended_at",
        _millis_between("started_at", "ended_at").alias("duration_ms"),
        "status",
        "rows_read",
        "rows_kept",
    )


def find_silent_failures(
    logs: DataFrame, terms: Sequence[str] = ERROR_TERMS
) -> DataFrame:
    """Return runs that never finished loading and logged no error, each with its last log line."""
    runs = (
        logs.filter(col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(
            bool_or(is_error(terms) | _is_load_finished()).alias("is_accounted_for"),
            F.max(struct("ts", "log_id", "stage", "message")).alias("last"),
        )
    )
    return runs.filter(is_false_or_null(col("is_accounted_for"))).select(
        "run_id",
        when(col("last.message") == FAILED, "failed")
        .otherwise("unfinished")
        .alias("outcome"),
        *(
            col(f"last.{name}").alias(f"last_{name}")
            for name in ("ts", "stage", "message")
        ),
    )


def find_skipped_or_repeated_batches(uploads: DataFrame, logs: DataFrame) -> DataFrame:
    """Return uploaded object keys selected by no run (skipped) or by multiple runs (repeated)."""
    upload_stats = uploads.groupBy("object_key").agg(
        count_distinct("event_id").alias("n_uploads"),
        F.min("event_time").alias("first_uploaded_at"),
    )
    run_counts = (
        logs.filter(
            (col("stage") == "clean") & col("message").startswith(PICKED_BATCH_PREFIX)
        )
        .groupBy(
            substr("message", lit(len(PICKED_BATCH_PREFIX) + 1)).alias("object_key")
        )
        .agg(count_distinct("run_id").alias("n_runs"))
    )
    n_runs = coalesce("n_runs", lit(0))
    return (
        upload_stats.join(run_counts, "object_key", "left")
        .filter(n_runs != 1)
        .select(
            "object_key",
            when(n_runs == 0, "skipped").otherwise("repeated").alias("finding"),
            n_runs.alias("n_runs"),
            "n_uploads",
            "first_uploaded_at",
        )
    )


def finished_loads(logs: DataFrame) -> DataFrame:
    """Return the run_id and ts of each log line reporting a finished load. Supports streaming."""
    return logs.filter(_is_load_finished() & col("run_id").isNotNull()).select(
        "run_id", "ts"
    )


def compute_load_delays(
    uploads: DataFrame, loads: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Return each upload's first load time and delay, or nulls if not loaded within ``max_delay``.

    ``uploads`` has event_id, object_key and uploaded_at; ``loads`` comes from `finished_loads`.
    """
    upload_cols = ["event_id", "object_key", "uploaded_at"]
    is_on_time = col("ts").between(
        col("uploaded_at"), col("uploaded_at") + lit(max_delay)
    )
    # Use an inner join plus a union, because Spark cannot split a skewed run_id in a left join.
    return (
        uploads.select(*upload_cols)
        .distinct()
        .join(loads.distinct(), (col("event_id") == col("run_id")) & is_on_time)
        .unionByName(uploads.select(*upload_cols), allowMissingColumns=True)
        .groupBy(*upload_cols)
        .agg(F.min("ts").alias("loaded_at"))
        .withColumn("delay_ms", _millis_between("uploaded_at", "loaded_at"))
    )


def find_overlapping_runs(
    logs: DataFrame, stages: Sequence[str] = GOLD_STAGES
) -> DataFrame:
    """Return runs that were in the given stages concurrently with ``n_overlapping`` other runs.

    Runs share the gold folders, so an overlapping run may have loaded a mix of two exports. A run's
    overlap count is the number of other runs started by its end, minus those that ended before its
    start. Running totals over the start and end events compute this without a self-join.
    """
    intervals = (
        logs.filter(col("run_id").isNotNull() & col("stage").isin(*stages))
        .groupBy("run_id")
        .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"))
    )
    boundaries = intervals.select(
        "*", posexplode(array("started_at", "ended_at")).alias("ends", "ts")
    )
    end_flag = col("ends")
    running_counts, _ = compute_running_totals(
        boundaries,
        ["ts", "ends", "run_id"],
        {"n_begun": 1 - end_flag, "n_ended": end_flag},
    )
    overlap_delta = when(end_flag == 1, col("n_begun") - 1).otherwise(-col("n_ended"))
    return (
        running_counts.groupBy(*intervals.columns)
        .agg(F.sum(overlap_delta).alias("n_overlapping"))
        .filter(col("n_overlapping") > 0)
    )

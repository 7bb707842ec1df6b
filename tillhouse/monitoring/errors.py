"""Error detection and alarms for job logs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    regexp_replace,
    substring_index,
    unix_seconds,
    window,
)

from tillhouse.functions.logic import any_of
from tillhouse.operators.ranking import number_rows

# Alarm settings: error keywords, evaluation period, and the error count that triggers the alarm.
ERROR_TERMS = ("ERROR", "Error", "Exception", "Failed", "RuntimeError")
PERIOD_SECONDS = 60
ALARM_THRESHOLD = 1


def is_error(terms: Sequence[str] = ERROR_TERMS) -> Column:
    """Check whether the message contains any of the terms as a case-sensitive substring."""
    return any_of(col("message").contains(term) for term in terms)


def filter_error_lines(
    logs: DataFrame, terms: Sequence[str] = ERROR_TERMS
) -> DataFrame:
    """Return the log lines that count towards the error alarm."""
    return logs.filter(is_error(terms))


def count_per_window(
    error_logs: DataFrame, period_seconds: int = PERIOD_SECONDS
) -> DataFrame:
    """Return window_start, window_end and error_count per non-empty window. Supports streaming."""
    return (
        error_logs.groupBy(window("ts", f"{period_seconds} seconds"))
        .agg(count("*").alias("error_count"))
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "error_count",
        )
    )


def detect_alarms(
    logs: DataFrame,
    terms: Sequence[str] = ERROR_TERMS,
    period_seconds: int = PERIOD_SECONDS,
    threshold: int = ALARM_THRESHOLD,
) -> DataFrame:
    """Return the windows whose error count is at or above the threshold."""
    counts = count_per_window(filter_error_lines(logs, terms), period_seconds)
    return counts.filter(col("error_count") >= threshold)


def group_alarm_episodes(alarm_windows: DataFrame) -> DataFrame:
    """Merge consecutive one-minute windows from `detect_alarms` into one row per episode."""
    # Gaps and islands: consecutive minutes have a constant offset from their row numbers.
    episode_key = unix_seconds("window_start") - col("place") * 60
    return (
        number_rows(alarm_windows, ["window_start"])
        .groupBy(episode_key.alias("run"))
        .agg(
            F.min("window_start").alias("alarm_start"),
            F.max("window_end").alias("alarm_end"),
            count("*").alias("n_minutes"),
            F.sum("error_count").alias("error_count"),
            F.max("error_count").alias("peak_count"),
        )
        .drop("run")
    )


def group_by_signature(error_logs: DataFrame) -> DataFrame:
    """Group errors by signature: the message's first line, with each number replaced by ``#``."""
    signature = regexp_replace(substring_index("message", "\n", 1), "[0-9]+", "#")
    return error_logs.groupBy(signature.alias("signature")).agg(
        count("*").alias("n_lines"),
        count_distinct("run_id").alias("n_runs"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )

"""Monitoring reports over a dataset's job_logs and object_events."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.monitoring import errors, objects, runs
from tillhouse.sources.tables import read_table


def error_log_filter(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the log lines that count towards the error alarm."""
    return errors.filter_error_lines(read_table(spark, dataset, "job_logs"))


def error_count_window(spark: SparkSession, dataset: str) -> DataFrame:
    """Count error lines per one-minute window, omitting empty windows."""
    return errors.count_per_window(error_log_filter(spark, dataset))


def error_alarm(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the one-minute windows in which the error alarm was active."""
    return errors.detect_alarms(read_table(spark, dataset, "job_logs"))


def alarm_episodes(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each interval from when the alarm triggered until it cleared."""
    return errors.group_alarm_episodes(error_alarm(spark, dataset))


def error_signatures(spark: SparkSession, dataset: str) -> DataFrame:
    """Count occurrences and affected runs for each error signature."""
    return errors.group_by_signature(error_log_filter(spark, dataset))


def stage_run_summary(spark: SparkSession, dataset: str) -> DataFrame:
    """Summarise attempts, duration, status and row counts for each run and stage."""
    return runs.summarise_stages(read_table(spark, dataset, "job_logs"))


def unalarmed_failures(spark: SparkSession, dataset: str) -> DataFrame:
    """Find runs that never finished loading but raised no alarm."""
    return runs.find_silent_failures(read_table(spark, dataset, "job_logs"))


def overlapping_runs(spark: SparkSession, dataset: str) -> DataFrame:
    """Find runs that accessed the gold folders concurrently and may have mixed exports."""
    return runs.find_overlapping_runs(read_table(spark, dataset, "job_logs"))


def skipped_and_repeated_batches(spark: SparkSession, dataset: str) -> DataFrame:
    """Find uploads that were skipped or reprocessed because each run reads the latest batch."""
    uploads = objects.filter_upload_events(read_table(spark, dataset, "object_events"))
    return runs.find_skipped_or_repeated_batches(
        uploads, read_table(spark, dataset, "job_logs")
    )


def batch_listing(spark: SparkSession, dataset: str) -> DataFrame:
    """List the batches in the data lake and flag the one that the next run would read."""
    return objects.list_existing_batches(read_table(spark, dataset, "object_events"))

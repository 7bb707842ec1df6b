"""Independent DuckDB SQL reference implementations of this package's queries, used in tests."""

from tillhouse.operators.sql import BATCH_TIME

_IS_ERROR = "regexp_matches(message, 'ERROR|Error|Exception|Failed|RuntimeError')"

UPLOADS = """
    SELECT DISTINCT event_id, event_time, object_key, size_bytes FROM object_events
    WHERE detail_type = 'Object Created' AND bucket_name = 'lake-main'
        AND starts_with(object_key, 'raw/sales/')"""

ERROR_LOG_FILTER_SQL = f"SELECT * FROM job_logs WHERE {_IS_ERROR}"

ERROR_COUNT_WINDOW_SQL = f"""
    SELECT date_trunc('minute', ts) AS window_start,
        date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end, count(*) AS error_count
    FROM job_logs WHERE {_IS_ERROR} GROUP BY 1, 2"""

ERROR_ALARM_SQL = f"{ERROR_COUNT_WINDOW_SQL} HAVING count(*) >= 1"

ALARM_EPISODES_SQL = f"""
    WITH minutes AS (
        SELECT *,
            window_start IS DISTINCT FROM lag(window_end) OVER (ORDER BY window_start) AS opens
        FROM ({ERROR_ALARM_SQL}))
    SELECT min(window_start) AS alarm_start, max(window_end) AS alarm_end, count(*) AS n_minutes,
        sum(error_count)::BIGINT AS error_count, max(error_count) AS peak_count
    FROM (SELECT *, sum(opens::INT) OVER (ORDER BY window_start) AS episode FROM minutes)
    GROUP BY episode"""

ERROR_SIGNATURES_SQL = f"""
    SELECT regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS signature,
        count(*) AS n_lines, count(DISTINCT run_id) AS n_runs,
        min(ts) AS first_seen, max(ts) AS last_seen
    FROM job_logs WHERE {_IS_ERROR} GROUP BY 1"""

STAGE_RUN_SUMMARY_SQL = """
    SELECT run_id, stage, count(*) FILTER (message = 'stage started') AS n_attempts,
        min(ts) AS started_at, max(ts) AS ended_at,
        (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000 AS duration_ms,
        CASE last(message ORDER BY ts, log_id)
                FILTER (message IN ('stage started', 'stage finished', 'stage failed'))
            WHEN 'stage finished' THEN 'finished' WHEN 'stage failed' THEN 'failed'
            ELSE 'unfinished' END AS status,
        (last(message[12:] ORDER BY ts, log_id)
            FILTER (regexp_full_match(message, 'rows read: [0-9]{1,18}')))::BIGINT AS rows_read,
        (last(message[12:] ORDER BY ts, log_id)
            FILTER (regexp_full_match(message, 'rows kept: [0-9]{1,18}')))::BIGINT AS rows_kept
    FROM (SELECT DISTINCT * FROM job_logs WHERE run_id IS NOT NULL AND stage IS NOT NULL)
    GROUP BY run_id, stage"""

UNALARMED_FAILURES_SQL = f"""
    SELECT run_id, CASE message WHEN 'stage failed' THEN 'failed' ELSE 'unfinished' END AS outcome,
        ts AS last_ts, stage AS last_stage, message AS last_message
    FROM job_logs ANTI JOIN (
        FROM job_logs WHERE {_IS_ERROR} OR (stage = 'load' AND message = 'stage finished')
    ) USING (run_id)
    WHERE run_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ts DESC, log_id DESC) = 1"""

SKIPPED_AND_REPEATED_BATCHES_SQL = f"""
    SELECT object_key,
        CASE WHEN count(run_id) = 0 THEN 'skipped' ELSE 'repeated' END AS finding,
        count(DISTINCT run_id) AS n_runs, count(DISTINCT event_id) AS n_uploads,
        min(event_time) AS first_uploaded_at
    FROM ({UPLOADS})
    LEFT JOIN (FROM job_logs WHERE stage = 'clean') ON message = 'picked batch ' || object_key
    GROUP BY object_key HAVING n_runs <> 1"""

BATCH_LISTING_SQL = f"""
    WITH latest AS (
        SELECT *, {BATCH_TIME} AS batch_ts FROM object_events WHERE bucket_name = 'lake-main'
        QUALIFY row_number() OVER (
            PARTITION BY object_key ORDER BY event_time DESC, event_id DESC) = 1)
    SELECT object_key, batch_ts, epoch(batch_ts)::BIGINT AS batch_epoch, size_bytes,
        row_number() OVER (ORDER BY batch_ts DESC, object_key) = 1 AS is_latest
    FROM latest
    WHERE detail_type = 'Object Created' AND starts_with(object_key, 'raw/')
        AND batch_ts IS NOT NULL"""

OVERLAPPING_RUNS_SQL = """
    WITH spans AS (
        SELECT run_id, min(ts) AS started_at, max(ts) AS ended_at
        FROM job_logs WHERE stage IN ('publish', 'load') GROUP BY run_id)
    SELECT a.*, count(*) AS n_overlapping
    FROM spans a JOIN spans b
        ON a.run_id <> b.run_id AND a.started_at <= b.ended_at AND b.started_at <= a.ended_at
    GROUP BY ALL"""

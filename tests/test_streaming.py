"""Check that streaming output is unaffected by arrival order, restarts and replays."""

import os
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    to_multiset,
    inject_failure,
    make_df,
    line,
    make_log_row,
    sale,
    upload,
    utc,
    write_lines,
    write_parquet,
)
from tillhouse.model import DIM_PRODUCT
from tillhouse.plans.ingest import ingest_latest_batch
from tillhouse.plans.load import LoadRefused
from tillhouse.sources.files import FileSystem
from tillhouse.sources.lake import Lake
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.sources.silver import Silver
from tillhouse.streaming import alarm, ingest, live_tables, uploads

FIRST = "sales_20251001_080000.json"
SECOND = "sales_20251002_235959.json"


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox [1]"
    input_dir.mkdir()
    return input_dir


def crash_and_replay(
    start_stream, monkeypatch, owner, method_name: str, **failure_options
) -> None:
    """Inject a sink failure into a micro-batch, then restart the stream."""
    inject_failure(monkeypatch, owner, method_name, **failure_options)
    with pytest.raises(StreamingQueryException, match="Crash"):
        start_stream().awaitTermination()
    start_stream().awaitTermination()


def test_each_batch_is_ingested_exactly_once(
    spark, inbox, target, checkpoint, monkeypatch
):
    def start_stream():
        return ingest.start_ingest(spark, str(inbox), target, checkpoint)

    write_lines(inbox / SECOND, line(), line())
    write_lines(inbox / "sales_old.json", line())
    start_stream().awaitTermination()

    write_lines(inbox / FIRST, line(), line(total_amount=1))
    write_lines(inbox / "again" / SECOND, line())
    os.utime(inbox / FIRST, (1e9, 1e9))
    crash_and_replay(start_stream, monkeypatch, FileSystem, "move")
    assert to_multiset(Silver(spark, target).read(), "object_key", "sales_day") == {
        (FIRST, 1): 2,
        (SECOND, 2): 1,
        (f"again/{SECOND}", 2): 1,
    }


def test_ingesting_new_batch_reads_no_existing_files(
    spark, inbox, tmp_path, target, checkpoint
):
    write_lines(inbox / FIRST, line())
    ingest.start_ingest(spark, str(inbox), target, checkpoint).awaitTermination()
    # Deliberately corrupted for the test: reading this file would fail the stream.
    (existing_file,) = (tmp_path / "target").rglob("*.parquet")
    original_bytes = existing_file.read_bytes()
    existing_file.write_bytes(b"no Parquet")
    write_lines(inbox / "_re,sent [2]" / FIRST, line())
    ingest.start_ingest(spark, str(inbox), target, checkpoint).awaitTermination()
    existing_file.write_bytes(original_bytes)
    assert to_multiset(Silver(spark, target).read(), "object_key") == {
        FIRST: 1,
        f"_re,sent [2]/{FIRST}": 1,
    }


def test_new_batches_are_registered_without_being_read_back(
    spark, inbox, target, checkpoint, monkeypatch
):
    write_lines(inbox / FIRST, line(), line())
    write_lines(inbox / SECOND, line(city=None))
    inject_failure(monkeypatch, PartitionedTable, "read")
    ingest.start_ingest(spark, str(inbox), target, checkpoint).awaitTermination()
    assert all(map(Silver(spark, target).may_hold, [FIRST, SECOND]))


def test_batch_is_registered_only_after_first_valid_sale(
    spark, inbox, target, checkpoint
):
    silver = Silver(spark, target)
    resent_batch = f"again/{FIRST}"

    def ingest_and_list_batches() -> list[str]:
        ingest.start_ingest(spark, str(inbox), target, checkpoint).awaitTermination()
        return list(filter(silver.may_hold, [FIRST, SECOND, resent_batch]))

    # These lines are deliberately invalid test data.
    write_lines(inbox / FIRST / "part-0", "", "not json", line(transaction_id=None))
    write_lines(inbox / SECOND / "part-0")
    assert ingest_and_list_batches() == []
    write_lines(inbox / FIRST / "part-1", line(), line())
    write_lines(inbox / SECOND / "part-1", line(store_id=None))
    assert ingest_and_list_batches() == [FIRST]
    write_lines(inbox / FIRST / "part-2", line(), line(city=None))
    write_lines(inbox / resent_batch, line())
    assert ingest_and_list_batches() == [FIRST, resent_batch]
    expected = [(FIRST, "Alder"), (FIRST, None), (resent_batch, "Alder")]
    assert to_multiset(silver.read(), "object_key", "city") == Counter(expected)


def test_multipart_batch_is_deduplicated_across_micro_batches(
    spark, inbox, target, checkpoint
):
    parts = [
        [line(), line(city="Birch")],
        [line()],
        [line(total_amount=1), line(city="Birch")],
    ]
    for i, lines in enumerate(parts):
        write_lines(inbox / FIRST / f"part-{2 - i}", *lines)
        if i != 1:
            stream = ingest.start_ingest(
                spark, str(inbox), target, checkpoint, max_files=1
            )
            stream.awaitTermination()
    assert to_multiset(Silver(spark, target).read(), "city") == {"Alder": 2, "Birch": 1}


def test_warehouse_refresh_loads_latest_day(spark, tmp_path, checkpoint, warehouse):
    def refresh_and_count_transactions() -> Counter:
        ingest.refresh_warehouse(spark, str(tmp_path), warehouse.database, checkpoint)
        return to_multiset(warehouse.read("fact_sales"), "transaction_id")

    write_lines(tmp_path / "raw" / SECOND, line())
    assert refresh_and_count_transactions() == {"t1": 1}
    write_lines(tmp_path / "raw" / FIRST, line(transaction_id="older"))
    write_lines(tmp_path / "raw" / "sales_20251002_000000.json", line())
    assert refresh_and_count_transactions() == {"t1": 2}
    assert refresh_and_count_transactions() == {"t1": 2}

    write_lines(tmp_path / "raw" / "sales_20251003_000000.json", line(city="x" * 101))
    with pytest.raises(LoadRefused):
        refresh_and_count_transactions()
    assert warehouse.read("fact_sales").count() == 2
    assert to_multiset(Lake(spark, str(tmp_path)).read_notices(), "outcome") == {
        "success": 3,
        "failure": 1,
    }


def test_refresh_stream_continues_after_validation_failure(
    spark, tmp_path, checkpoint, warehouse
):
    write_lines(tmp_path / "raw" / "notes.txt", "no batch yet")
    stream = ingest.start_refresh(
        spark, str(tmp_path), warehouse.database, checkpoint, every="1 second"
    )
    try:
        stream.processAllAvailable()
        for name, city, n_loaded in [(FIRST, "x" * 101, 0), (SECOND, "Alder", 1)]:
            write_lines(tmp_path / "upload", line(city=city))
            (tmp_path / "upload").rename(tmp_path / "raw" / name)
            stream.processAllAvailable()
            assert warehouse.read("fact_sales").count() == n_loaded
    finally:
        stream.stop()
    assert to_multiset(Lake(spark, str(tmp_path)).read_notices(), "outcome") == {
        "failure": 2,
        "success": 1,
    }


def test_stream_does_not_duplicate_rows_from_batch_job(
    spark, inbox, target, checkpoint
):
    write_lines(inbox / FIRST, line())
    ingest_latest_batch(spark, str(inbox), target, utc("2025-10-01 09:00"))
    ingest.start_ingest(spark, str(inbox), target, checkpoint).awaitTermination()
    assert Silver(spark, target).read().count() == 1


def test_late_errors_count_in_event_time_window(
    spark, inbox, target, checkpoint, monkeypatch
):
    def start_stream():
        return alarm.start_error_alarm(spark, str(inbox), target, checkpoint)

    on_time_row = make_log_row(1, "2025-10-01 00:00:00", "ERROR and Exception")
    log_rows = [on_time_row, make_log_row(2, "2025-10-09 00:01:00", "a\nValueError")]
    write_parquet(inbox / "1.parquet", "job_logs", log_rows)
    start_stream().awaitTermination()

    late_row = make_log_row(3, "2025-10-01 00:00:59.999", "Failed")
    log_rows = [on_time_row, late_row, make_log_row(4, "2025-10-02", "failed")]
    write_parquet(inbox / "2.parquet", "job_logs", log_rows)
    crash_and_replay(
        start_stream, monkeypatch, PartitionedTable, "_overwrite", after=True
    )
    assert to_multiset(alarm.read_alerts(spark, target)) == {
        (utc("2025-10-01 00:00"), utc("2025-10-01 00:01"), 3): 1,
        (utc("2025-10-09 00:01"), utc("2025-10-09 00:02"), 1): 1,
    }


def test_alarm_stream_uses_custom_terms_period_and_threshold(
    spark, inbox, target, checkpoint
):
    settings = {
        "terms": ["slow"],
        "period_seconds": 3600,
        "threshold": 2,
        "every": "1 second",
    }
    stream = alarm.start_error_alarm(spark, str(inbox), target, checkpoint, **settings)
    try:
        for i, expected in enumerate([{}, {2: 1}]):
            event_time = f"2025-10-01 08:{i}0"
            log_rows = [
                make_log_row(i, event_time, message) for message in ("slow", "ERROR")
            ]
            write_parquet(inbox / "_writing", "job_logs", log_rows)
            (inbox / "_writing").rename(inbox / f"{i}.parquet")
            stream.processAllAvailable()
            assert (
                to_multiset(alarm.read_alerts(spark, target), "error_count") == expected
            )
    finally:
        stream.stop()


def test_each_upload_is_queued_exactly_once(
    spark, inbox, target, checkpoint, monkeypatch
):
    def start_stream():
        return uploads.start_upload_triggers(spark, str(inbox), target, checkpoint)

    first = upload(1, "2025-01-01", size_bytes=None)
    ignored = [
        upload(3, "2025-10-01", detail_type="Object Deleted"),
        upload(4, "2025-10-01", bucket_name="lake-test"),
        upload(5, "2025-10-01", object_key="raw/sales_archive/x"),
    ]
    write_parquet(
        inbox / "1.parquet",
        "object_events",
        [first, first, upload(2, "2025-10-01"), *ignored],
    )
    start_stream().awaitTermination()
    write_parquet(
        inbox / "2.parquet", "object_events", [first, upload(6, "2024-01-01")]
    )
    crash_and_replay(start_stream, monkeypatch, PartitionedTable, "append", after=True)
    assert to_multiset(uploads.read_queue(spark, target), "event_id") == Counter(
        [1, 2, 6]
    )


def test_uploads_join_loads_in_any_arrival_order(
    spark, tmp_path, target, checkpoint, monkeypatch
):
    events_dir = tmp_path / "events"
    logs_dir = tmp_path / "logs"

    def start_stream():
        return uploads.start_load_delays(
            spark, str(events_dir), str(logs_dir), target, checkpoint
        )

    def write_inputs(
        filename: str, upload_ids: list[int], loads: list[tuple[int, str]]
    ) -> None:
        event_rows = [upload(event_id, "2025-09-30 23:30") for event_id in upload_ids]
        write_parquet(events_dir / filename, "object_events", event_rows)
        log_rows = [
            make_log_row(run_id, ts, "stage finished", run_id, "load")
            for run_id, ts in loads
        ]
        write_parquet(logs_dir / filename, "job_logs", log_rows)

    write_inputs(
        "1.parquet", [1, 3, 4], [(2, "2025-10-01 00:30"), (3, "2025-10-01 00:00")]
    )
    start_stream().awaitTermination()
    delays = to_multiset(
        uploads.read_load_delays(spark, target), "event_id", "delay_ms"
    )
    assert delays == Counter([(1, None), (3, 1_800_000), (4, None)])

    write_inputs(
        "2.parquet",
        [],
        [(1, "2025-10-01 00:00:00.0009"), (4, "2025-10-01 00:30:00.001")],
    )
    start_stream().awaitTermination()
    write_inputs(
        "3.parquet", [2, 2, 3], [(3, "2025-09-30 23:30"), (4, "2025-09-30 23:29:59")]
    )
    crash_and_replay(start_stream, monkeypatch, PartitionedTable, "_overwrite")
    delays = to_multiset(
        uploads.read_load_delays(spark, target), "event_id", "delay_ms"
    )
    assert delays == Counter([(1, 1_800_000), (2, 3_600_000), (3, 0), (4, None)])


def test_store_daily_sales_update_on_silver_append(
    spark, inbox, target, checkpoint, monkeypatch
):
    silver = Silver(spark, str(inbox))
    stores_df = make_df(spark, "dim_store", [("S1", "Registered name", None)])

    def start_stream():
        return live_tables.start_store_daily_sales(
            spark, silver.path, stores_df, target, checkpoint
        )

    rows = [sale(), sale(date=None), sale(store_id="S2", total_amount=1e17)]
    silver.append(make_df(spark, "silver_sales", rows).to(silver.schema))
    start_stream().awaitTermination()
    silver.append(make_df(spark, "silver_sales", rows[:2]).to(silver.schema))
    crash_and_replay(start_stream, monkeypatch, PartitionedTable, "upsert", after=True)
    assert to_multiset(live_tables.read_store_daily_sales(spark, target)) == {
        ("S1", date(2025, 3, 14), "Registered name", 2, 6, 119.94): 1,
        ("S1", None, "Registered name", 2, 6, 119.94): 1,
        ("S2", date(2025, 3, 14), None, 1, 3, 1e17): 1,
    }


def test_upsert_ignores_stale_product_rows(
    spark, inbox, checkpoint, warehouse, monkeypatch
):
    initial_df = make_df(
        spark, "dim_product", [("P1", "Old", "Old"), ("P2", "Unsold", None)]
    )

    def start_stream():
        return live_tables.start_dimension_upsert(
            str(inbox), DIM_PRODUCT, initial_df, warehouse, checkpoint
        )

    rows = [
        sale("2025-10-02", product_name="B", category=None),
        sale("2025-10-02", product_name=None),
    ]
    write_parquet(inbox / "1.parquet", "silver_sales", rows)
    start_stream().awaitTermination()
    rows = [sale("2025-10-01", product_name="A"), sale("2025-10-01", product_id="P3")]
    write_parquet(inbox / "2.parquet", "silver_sales", rows)
    crash_and_replay(
        start_stream, monkeypatch, PartitionedTable, "_overwrite", after=True
    )
    assert to_multiset(warehouse.read("dim_product_live")) == {
        ("P1", "B", None, utc("2025-10-02")): 1,
        ("P2", "Unsold", None, None): 1,
        ("P3", "Lamp", "Furniture", utc("2025-10-01")): 1,
    }


def test_single_product_upsert_rewrites_one_file(spark, warehouse):
    initial_df = make_df(
        spark, "dim_product", [(f"P{i}", "Old", None) for i in range(200)]
    )
    dimension = live_tables.LiveDimension(warehouse, DIM_PRODUCT, initial_df)
    files_before = set(warehouse.read("dim_product_live").inputFiles())
    dimension.upsert(make_df(spark, "silver_sales", [sale()]))
    assert (
        len(files_before - set(warehouse.read("dim_product_live").inputFiles()))
        == 1
        < len(files_before)
    )
    assert to_multiset(warehouse.read("dim_product_live"), "product_name") == {
        "Old": 199,
        "Lamp": 1,
    }

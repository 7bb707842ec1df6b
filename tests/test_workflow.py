"""Test the workflow end to end, including failures and restarts."""

import json

import pytest

from tests.building import Crash, to_multiset, inject_failure, line, utc, write_lines
from tillhouse.plans.load import LoadRefused
from tillhouse.plans.workflow import WorkflowRun, run_workflow
from tillhouse.sources.files import FileSystem
from tillhouse.sources.lake import Lake
from tillhouse.sources.silver import Silver

RUN_TIME = utc("2025-10-13 06:00")
EXPECTED_REPORT = {
    ("raw", 42, None): 1,
    ("cleaned", 40, None): 1,
    ("silver", 40, 2398.8): 1,
    ("dim_store", 1, None): 1,
    ("dim_product", 1, None): 1,
    ("dim_customer", 20, None): 1,
    ("fact_sales", 40, 2398.8): 1,
}


@pytest.fixture
def root(tmp_path):
    # The rows in each pair differ only in the supplied total, so they are identical after cleaning.
    near_duplicates = [
        line(customer_id=f"C{n}", total_amount=total)
        for n in range(20)
        for total in (1, 2)
    ]
    write_lines(
        tmp_path / "lake/raw/sales/sales_20251012_080000.json",
        *near_duplicates,
        near_duplicates[0],
        "junk",
    )
    return tmp_path / "lake"


def snapshot_mtimes(directory) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_workflow_reports_every_stage_and_is_idempotent(
    spark, root, tmp_path, warehouse
):
    assert (
        to_multiset(run_workflow(spark, str(root), warehouse.database, RUN_TIME))
        == EXPECTED_REPORT
    )
    assert warehouse.read("raw_sales").count() == 42
    mtimes_before = snapshot_mtimes(tmp_path)
    assert (
        to_multiset(run_workflow(spark, str(root), warehouse.database, RUN_TIME))
        == EXPECTED_REPORT
    )
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_workflow_resumes_after_crash_at_each_step(spark, root, warehouse):
    lake = Lake(spark, str(root))
    for crash_step in (
        "discover",
        "clean",
        "clean",
        "publish",
        "dim_store",
        "dim_customer",
        "load",
    ):

        def inject_crash(step: str, crash_step: str = crash_step) -> None:
            if step == crash_step:
                raise Crash(crash_step)

        with pytest.raises(Crash):
            WorkflowRun(spark, str(root), warehouse.database, RUN_TIME).execute(
                inject_crash
            )
        assert to_multiset(lake.read_notices(), "outcome", "detail") == {
            ("failure", f"Crash: {crash_step}"): 1
        }
        if crash_step == "clean":
            write_lines(
                root / "raw/sales/sales_20251013_080000.json",
                line(transaction_id="newer"),
            )

    assert (
        to_multiset(run_workflow(spark, str(root), warehouse.database, RUN_TIME))
        == EXPECTED_REPORT
    )
    assert to_multiset(lake.read_notices(), "outcome") == {"success": 1}


def test_rerun_completes_partially_written_batch(
    spark, root, warehouse, monkeypatch, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    inject_failure(monkeypatch, FileSystem, "move", call_no=2)
    with pytest.raises(Crash):
        run_workflow(spark, str(root), warehouse.database, RUN_TIME)
    assert 0 < Silver(spark, str(root / "silver")).read().count() < 40
    assert (
        to_multiset(run_workflow(spark, str(root), warehouse.database, RUN_TIME))
        == EXPECTED_REPORT
    )


def test_workflow_tolerates_unexpected_files_and_stores_tables_in_lake(spark, root):
    wide_record = json.dumps({f"f{i}": i for i in range(10_001)})
    write_lines(root / "raw/_notes.json", wide_record, '{"till":{"lane":1,"Lane":2}}')
    assert (
        to_multiset(run_workflow(spark, str(root), "in_the_lake", RUN_TIME))
        == EXPECTED_REPORT
    )
    (path,) = spark.table("in_the_lake.dim_store").inputFiles()
    assert f"{root}/warehouse/" in path


def test_stage_failure_skips_downstream_stages(spark, tmp_path, warehouse):
    write_lines(tmp_path / "raw/notes.txt", line())
    with pytest.raises(FileNotFoundError):
        run_workflow(spark, str(tmp_path), warehouse.database, RUN_TIME)
    assert not (tmp_path / "gold").exists()
    assert to_multiset(Lake(spark, str(tmp_path)).read_notices(), "outcome") == {
        "failure": 1
    }


def test_validation_failure_preserves_previous_load(spark, root, warehouse):
    run_workflow(spark, str(root), warehouse.database, RUN_TIME)
    write_lines(root / "raw/sales/sales_20251013_080000.json", line(city="x" * 101))
    with pytest.raises(LoadRefused):
        run_workflow(spark, str(root), warehouse.database, utc("2025-10-14"))
    assert warehouse.read("fact_sales").count() == 40
    assert to_multiset(Lake(spark, str(root)).read_notices(), "outcome") == {
        "success": 1,
        "failure": 1,
    }
